"""Table definitions with the column types and constraints that plain files do not enforce."""

from __future__ import annotations

from dataclasses import dataclass

from starkeep.functions.text import exceeds_length, utf16_length


@dataclass(frozen=True)
class Rule:
    """A row-level validation rule. `length` is an optional SQL expression reporting the invalid value's length."""

    column: str
    name: str
    broken_when: str
    length: str = "NULL"


@dataclass(frozen=True)
class Field:
    """A column definition. If `formula` is set, the column is derived from other columns in the same row."""

    name: str
    type: str
    nullable: bool = False
    max_length: int | None = None
    formula: str | None = None

    @property
    def expression(self) -> str:
        """The SQL select expression for this column."""
        return f"{self.formula} AS {self.name}" if self.formula else self.name

    @property
    def rules(self) -> list[Rule]:
        rules = (
            []
            if self.nullable
            else [Rule(self.name, "not_null", f"{self.name} IS NULL")]
        )
        if self.max_length is not None and self.type == "binary":
            length_expr = f"octet_length({self.name})"
            rules.append(
                Rule(
                    self.name,
                    "max_length",
                    f"{length_expr} > {self.max_length}",
                    length_expr,
                )
            )
        elif self.max_length is not None:
            violation_expr = exceeds_length(self.name, self.max_length)
            rules.append(
                Rule(self.name, "max_length", violation_expr, utf16_length(self.name))
            )
        return rules


@dataclass(frozen=True)
class Table:
    """A table definition whose first field is the primary key.

    `unique` is a unique constraint on the rows matching `unique_where`. Each table in `parents`
    defines a foreign key on that parent's primary key column. Row-level rules apply to the rows
    matching `checked_where`. `partition_by` is the partition expression; each partition can be
    rewritten independently. `sort_by` sorts the rows within each file so that scans can skip pages.
    """

    name: str
    fields: tuple[Field, ...]
    unique: tuple[str, ...] = ()
    unique_where: str = "true"
    parents: tuple[Table, ...] = ()
    checks: tuple[Rule, ...] = ()
    checked_where: str = "true"
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def identity(self) -> tuple[str, ...]:
        """The natural key columns that identify a row in the source."""
        return self.unique or (self.key,)

    @property
    def has_surrogate_key(self) -> bool:
        """Whether the primary key is generated at load time, in which case new keys must exceed all earlier ones."""
        return self.key not in self.identity

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def typed_columns(self) -> list[str]:
        """Select expressions that cast the columns to their declared types, in schema order."""
        return [
            f"cast({field.name} AS {field.type}) AS {field.name}"
            for field in self.fields
        ]

    @property
    def rules(self) -> list[Rule]:
        return [rule for field in self.fields for rule in field.rules] + list(
            self.checks
        )
