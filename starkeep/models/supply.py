"""Supply star schema with a composite grain: quantity shipped per order, part and supplier."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starkeep.operators.joins import lookup_join
from starkeep.runtime.frames import aggregate
from starkeep.schema.star import Dimension, Fact, Frames, StarModel
from starkeep.schema.tables import Field, Table

_GRAIN = ("l_orderkey", "l_partkey", "l_suppkey")


def _nullable_fields(**types: str) -> tuple[Field, ...]:
    return tuple(
        Field(name, type_name, nullable=True) for name, type_name in types.items()
    )


def customers_with_nation(source: Frames) -> DataFrame:
    """Denormalize the nation name into customers. Customers without a matching nation are excluded."""
    nations = source["nation"].selectExpr("n_nationkey AS c_nationkey", "n_name")
    return lookup_join(source["customer"], nations, ["c_nationkey"])


def dated_orders(source: Frames) -> DataFrame:
    """Return orders with their date and with join keys renamed to match shipments and customers."""
    orders = source["orders"]
    return orders.selectExpr(
        "o_orderkey AS l_orderkey",
        "o_custkey AS c_custkey",
        "date(o_orderdate) AS order_date",
    )


def shipments(source: Frames) -> DataFrame:
    """Aggregate line items by order, part and supplier. Identical line items count as separate shipments."""
    totals = aggregate(
        source["lineitem"],
        _GRAIN,
        "count(*) AS line_count",
        "sum(l_quantity) AS total_quantity",
    )
    totals_with_orders = lookup_join(totals, dated_orders(source), ["l_orderkey"])
    return totals_with_orders.selectExpr(
        "*", "l_partkey AS p_partkey", "l_suppkey AS s_suppkey"
    )


SUPPLY = StarModel(
    sources=(
        Table(
            "customer",
            (
                Field("c_custkey", "bigint"),
                *_nullable_fields(c_name="string", c_nationkey="int"),
            ),
        ),
        Table(
            "nation", (Field("n_nationkey", "int"), *_nullable_fields(n_name="string"))
        ),
        Table(
            "supplier",
            (Field("s_suppkey", "bigint"), *_nullable_fields(s_name="string")),
        ),
        Table(
            "part", (Field("p_partkey", "bigint"), *_nullable_fields(p_name="string"))
        ),
        Table(
            "orders",
            (
                Field("o_orderkey", "bigint"),
                *_nullable_fields(o_custkey="bigint"),
                Field("o_orderdate", "timestamp_ntz"),
            ),
        ),
        Table(
            "lineitem",
            (
                *(Field(name, "bigint") for name in _GRAIN),
                *_nullable_fields(l_quantity="double"),
            ),
        ),
    ),
    dimensions=(
        Dimension(
            name="customer",
            dim_id=1,
            business_key="c_custkey",
            attributes=_nullable_fields(c_name="string", n_name="string"),
            sources=("customer", "nation"),
            members=customers_with_nation,
        ),
        Dimension(
            name="supplier",
            dim_id=2,
            business_key="s_suppkey",
            attributes=_nullable_fields(s_name="string"),
            sources=("supplier",),
            members=lambda source: source["supplier"],
        ),
        Dimension(
            name="part",
            dim_id=3,
            business_key="p_partkey",
            attributes=_nullable_fields(p_name="string"),
            sources=("part",),
            members=lambda source: source["part"],
        ),
    ),
    fact=Fact(
        name="fact_supply",
        grain=tuple(Field(name, "bigint") for name in _GRAIN),
        measures=(
            Field("line_count", "bigint"),
            *_nullable_fields(total_quantity="double"),
        ),
        day="order_date",
        rows=shipments,
        days=dated_orders,
    ),
)
