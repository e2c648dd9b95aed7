from __future__ import annotations

import pytest

from starkeep.operators.gate import insert_faults
from starkeep.runtime.frames import create_local_df
from starkeep.schema.tables import Field, Rule, Table

SHOPS = Table("shops", (Field("shop_key", "bigint"),))


def visits(code_type: str) -> Table:
    fields = (
        Field("visit_key", "bigint"),
        Field("shop_key", "bigint"),
        Field("code", code_type),
        Field("note", "string", nullable=True, max_length=3),
        Field("is_open", "boolean"),
    )
    checks = (Rule("note", "domain", "note = 'bad'"),)
    return Table(
        "visits",
        fields,
        unique=("shop_key", "code"),
        unique_where="is_open",
        parents=(SHOPS,),
        checks=checks,
    )


# The existing rows deliberately violate constraints; this must not fail validation of the new rows.
EXISTING_ROWS = [
    (1, 1, 7, "too long", True),
    (2, 1, 7, None, True),
    (3, 99, 8, None, True),
    (4, 1, 9, None, False),
]
VALID_ROW = (10, 64, 7, "ok", True)


@pytest.mark.parametrize("code_type", ["bigint", "string"])
@pytest.mark.parametrize(
    ("added", "fault"),
    [
        (
            [(11, 1, 9, None, True), (12, 1, 7, None, False), (13, 1, 6, None, True)],
            None,
        ),
        (
            [(11, 1, 7, None, True)],
            "repeated unique key in 1 of the new rows, such as shop_key 1, code 7",
        ),
        (
            [(11, *VALID_ROW[1:]), (12, *VALID_ROW[1:])],
            "repeated unique key in 3 of the new rows, such as shop_key 64, code 7",
        ),
        (
            [(10, 1, 1, None, True)],
            "repeated key in 2 of the new rows, such as visit_key 10",
        ),
        (
            [(11, 65, 1, None, True)],
            "key missing from shops in 1 of the new rows, such as shop_key 65",
        ),
        (
            [(11, 1, None, None, False)],
            "code breaks not_null in 1 of the new rows, such as shop_key 1, code None",
        ),
        (
            [(11, 1, 1, "long", True)],
            "note breaks max_length in 1 of the new rows, such as shop_key 1, code 1",
        ),
        (
            [(11, 1, 1, "bad", True)],
            "note breaks domain in 1 of the new rows, such as shop_key 1, code 1",
        ),
    ],
)
def test_reports_each_constraint_violation(spark, code_type, added, fault):
    table = visits(code_type)

    def make_df(rows):
        return create_local_df(spark, rows, visits("bigint").ddl).selectExpr(
            *table.typed_columns
        )

    parents = {"shops": create_local_df(spark, [(1,), (64,)], SHOPS.ddl)}
    assert insert_faults(
        table, make_df([VALID_ROW, *added]), make_df(EXISTING_ROWS), parents
    ) == ([f"visits: {fault}"] if fault else [])
