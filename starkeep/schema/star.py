"""Star schema components: SCD Type 2 dimensions, a hash ledger, a date dimension and a fact table."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from starkeep.functions.dates import date_key_to_month_key
from starkeep.functions.hashing import hash_payload, row_hash
from starkeep.schema.tables import Field, Rule, Table

Frames = Mapping[str, DataFrame]

LEDGER = "hash_ledger"

# Dimension tables are partitioned by is_current; these are the partition values.
CURRENT_PARTITION = "true"
CLOSED_PARTITION = "false"

CALENDAR = Table(
    "dim_date",
    (
        Field("date_key", "bigint"),
        Field("calendar_date", "date"),
        Field("year_number", "smallint"),
        Field("month_number", "tinyint"),
        Field("month_name", "string", max_length=10),
        Field("weekday_number", "tinyint"),
        Field("weekday_name", "string", max_length=10),
        Field("week_number", "tinyint"),
        Field("day_number", "tinyint"),
        Field("quarter_number", "tinyint"),
        Field("quarter_name", "string", max_length=2),
    ),
    unique=("date_key",),
)

VALIDITY = (
    Field("valid_from", "timestamp_ntz"),
    Field("valid_to", "timestamp_ntz"),
    Field("is_current", "boolean"),
)


@dataclass(frozen=True)
class DateNames:
    """Localised month and weekday names for the date dimension, starting with January and Monday."""

    months: tuple[str, ...]
    weekdays: tuple[str, ...]


# The Swedish month and weekday names.
SWEDISH = DateNames(
    months=tuple(
        "januari februari mars april maj juni juli augusti september oktober november december".split()
    ),
    weekdays=tuple("måndag tisdag onsdag torsdag fredag lördag söndag".split()),
)


@dataclass(frozen=True)
class Dimension:
    """A Type 2 slowly changing dimension (SCD).

    `members` transforms the tables named in `sources` into rows containing the business key and tracked
    attributes; exact duplicates are allowed. Attributes without a formula are tracked, so a change to
    any of them creates a new version. The first tracked attribute is the member's name. `dim_id`
    identifies the dimension in the hash ledger.
    """

    name: str
    dim_id: int
    business_key: str
    attributes: tuple[Field, ...]
    sources: tuple[str, ...]
    members: Callable[[Frames], DataFrame]

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def tracked(self) -> list[str]:
        return [field.name for field in self.attributes if field.formula is None]

    @property
    def payload(self) -> str:
        return hash_payload(self.business_key, *self.tracked)

    @property
    def row_hash(self) -> str:
        return row_hash(self.business_key, *self.tracked)

    @cached_property
    def table(self) -> Table:
        """The dimension table, partitioned by `is_current` so that updates never rewrite closed versions."""
        return Table(
            f"dim_{self.name}",
            (
                Field(self.key, "bigint"),
                Field(self.business_key, "bigint"),
                *self.attributes,
                *VALIDITY,
            ),
            unique=(self.business_key,),
            unique_where="is_current",
            partition_by="is_current",
            sort_by=(self.business_key, "valid_from"),
        )


@dataclass(frozen=True)
class Fact:
    """An insert-only fact table.

    `rows` transforms the source into one row per `grain` (exact duplicates are allowed), with each
    dimension's business key, the `day` column and the input columns for `measures`. `days` returns the
    `day` values the date dimension must cover, which may include dates with no facts yet. If the grain
    is the integer key of a single source table, setting `grain_source` to that table lets a load filter
    out previously loaded rows before any other processing. Facts are partitioned by the month of `day`.
    """

    name: str
    grain: tuple[Field, ...]
    measures: tuple[Field, ...]
    day: str
    rows: Callable[[Frames], DataFrame]
    days: Callable[[Frames], DataFrame]
    checks: tuple[Rule, ...] = ()
    grain_source: str | None = None

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def grain_columns(self) -> list[str]:
        return [field.name for field in self.grain]


@dataclass(frozen=True)
class StarModel:
    """The source, dimension and fact definitions needed to load a star schema."""

    sources: tuple[Table, ...]
    dimensions: tuple[Dimension, ...]
    fact: Fact
    date_names: DateNames = SWEDISH

    @cached_property
    def ledger_table(self) -> Table:
        """The hash ledger, partitioned by `dim_id` so that updating one dimension never rewrites another's hashes."""
        dim_ids = ", ".join(str(dimension.dim_id) for dimension in self.dimensions)
        return Table(
            LEDGER,
            (
                Field("ledger_key", "bigint"),
                Field("dim_id", "tinyint"),
                Field("business_key", "bigint"),
                Field("row_hash", "binary", max_length=32),
                Field("logged_at", "timestamp_ntz"),
            ),
            unique=("dim_id", "business_key"),
            checks=(Rule("dim_id", "domain", f"dim_id NOT IN ({dim_ids})"),),
            partition_by="dim_id",
            sort_by=("business_key",),
        )

    @cached_property
    def fact_table(self) -> Table:
        parents = (*(dimension.table for dimension in self.dimensions), CALENDAR)
        key_fields = (
            Field(name, "bigint")
            for name in (self.fact.key, *(parent.key for parent in parents))
        )
        return Table(
            self.fact.name,
            (*key_fields, *self.fact.grain, *self.fact.measures),
            unique=tuple(self.fact.grain_columns),
            parents=parents,
            checks=self.fact.checks,
            partition_by=date_key_to_month_key(CALENDAR.key),
            sort_by=(CALENDAR.key,),
        )

    @property
    def tables(self) -> tuple[Table, ...]:
        return (*self.fact_table.parents, self.ledger_table, self.fact_table)

    @property
    def member_sources(self) -> list[str]:
        """The names of the source tables that the dimensions are built from."""
        return list(
            dict.fromkeys(
                name for dimension in self.dimensions for name in dimension.sources
            )
        )
