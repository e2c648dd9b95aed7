from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest

from starkeep.functions import dates, hashing, money, text
from starkeep.operators.calendar import (
    get_calendar_bounds,
    generate_calendar,
    missing_days,
)
from starkeep.runtime.frames import create_local_df
from starkeep.schema.star import CALENDAR, DateNames
from tests.odd_tables import (
    LARGEST_PRICE,
    NAMES,
    UNSTORABLE_NAMES,
    calendar_row,
    fingerprint,
)
from tests.support import rows_of


def evaluate(spark, expression: str, values: list, ddl: str = "x string") -> list:
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0]
        for row in create_local_df(spark, rows, ddl).selectExpr(expression).collect()
    ]


def test_hash_payload_counts_utf16_units_excluding_trailing_spaces(spark):
    values = ["Acme", "Acme  ", "", None, "\U0001f600", "a\t"]
    expected = ["7|4:Acme", "7|4:Acme  ", "7|0:", "7|:", "7|2:\U0001f600", "7|2:a\t"]
    assert evaluate(spark, hashing.hash_payload("7", "x"), values) == expected


def test_hash_is_sha256_of_utf16(spark):
    names = NAMES + UNSTORABLE_NAMES
    hashes = evaluate(spark, hashing.row_hash("-5", "x", "'Kiosk'"), names)
    assert hashes == [fingerprint(-5, name, "Kiosk") for name in names]
    assert len(set(hashes)) == len(names)


def test_delimiters_in_values_do_not_cause_hash_collisions(spark):
    values = [("a|1:b", "c"), ("a", "b|1:c")]
    first, second = evaluate(
        spark, hashing.row_hash("1", "x", "y"), values, "x string, y string"
    )
    assert first != second


def test_last_name(spark):
    names = [
        "Kim Lee",
        "Ana de la Cruz",
        "Solo",
        "Kim ",
        " Kim",
        "",
        "No\u00a0Break",
        None,
    ]
    assert evaluate(spark, text.last_name("x"), names) == [
        "Lee",
        "Cruz",
        None,
        "",
        "Kim",
        None,
        None,
        None,
    ]


def test_length_limits_count_utf16_units(spark):
    values = ["abcd", "abcd ", "åäöå", "\U0001f600" * 2, "\U0001f600" * 2 + "a", None]
    assert evaluate(spark, text.exceeds_length("x", 4), values) == [
        False,
        True,
        False,
        False,
        True,
        None,
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_amounts_at_decimal_overflow_boundary(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    lines = [
        (-1, LARGEST_PRICE),
        (2, LARGEST_PRICE),
        (-(2**31), Decimal(4_000_000)),
        (2**31 - 1, Decimal(4_700_000)),
    ]
    ddl = "q int, p decimal(18,2)"
    amounts = [-LARGEST_PRICE, None, -(2**31) * 4_000_000, None]
    assert evaluate(spark, money.line_amount("q", "p"), lines, ddl) == amounts
    assert evaluate(spark, money.amount_overflows("q", "p"), lines, ddl) == [
        False,
        True,
        False,
        True,
    ]


def test_timestamps_ignore_dst_and_truncate_fractional_seconds(spark):
    values = [
        datetime(2024, 3, 31, 2, 30, 0, 999999),
        datetime(1969, 12, 31, 23, 59, 59, 5),
        dates.END_OF_TIME,
    ]
    ddl = "x timestamp_ntz"
    assert evaluate(spark, dates.format_timestamp("x"), values, ddl) == [
        f"{ts:%Y-%m-%d %H:%M:%S}" for ts in values
    ]
    seconds = [(ts - datetime(1970, 1, 1)) // timedelta(seconds=1) for ts in values]
    assert evaluate(spark, dates.epoch_seconds("x"), values, ddl) == seconds
    assert evaluate(spark, dates.ceil_to_date("x"), values, ddl) == [
        date(2024, 4, 1),
        date(1970, 1, 1),
        date.max,
    ]


def test_timezone_aware_timestamps_are_rejected():
    with pytest.raises(ValueError, match="no zone"):
        dates.timestamp_literal(datetime.now(UTC))


def bounds(spark, first_day: date | None, last_day: date | None):
    return create_local_df(
        spark, [(first_day, last_day)], "first_day date, last_day date"
    )


def test_calendar_over_full_28_year_cycle(spark):
    days = [date(1995, 1, 1) + timedelta(offset) for offset in range(29 * 366)]
    generated = rows_of(generate_calendar(bounds(spark, days[0], days[-1])))
    assert generated == [calendar_row(day) for day in days]
    assert max(row[CALENDAR.columns.index("week_number")] for row in generated) == 54


@pytest.mark.parametrize(
    ("first", "last"), [(None, None), (date(2024, 1, 2), date(2024, 1, 1))]
)
def test_calendar_is_empty_for_null_or_reversed_bounds(spark, first, last):
    assert rows_of(generate_calendar(bounds(spark, first, last))) == []


def test_calendar_uses_localised_names(spark):
    names = DateNames(
        tuple(f"mois d'{n}" for n in range(1, 13)),
        tuple(f"jour {n}" for n in range(1, 8)),
    )
    calendar_df = generate_calendar(
        bounds(spark, date(2024, 8, 4), date(2024, 8, 4)), names
    )
    assert rows_of(calendar_df, "month_name", "weekday_name") == [
        ("mois d'8", "jour 7")
    ]


def test_only_missing_days_are_added(spark):
    orders_df = create_local_df(
        spark, [(date(2024, 2, 27),), (None,), (date(2024, 2, 29),)], "day date"
    )
    assert rows_of(get_calendar_bounds(orders_df, "day")) == [
        (date(2024, 2, 27), date(2025, 2, 28))
    ]
    existing_df = generate_calendar(
        bounds(spark, date(2024, 2, 28), date(2025, 2, 27))
    ).filter("date_key <> 20240606")
    assert rows_of(missing_days(existing_df, orders_df, "day"), "date_key") == [
        (20240227,),
        (20240606,),
        (20250228,),
    ]
