"""Date dimension generation. The table size is bounded by the number of days, regardless of source volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starkeep.functions import dates
from starkeep.schema.star import CALENDAR, SWEDISH, DateNames


def get_calendar_bounds(
    df: DataFrame, date_col: str, months_ahead: int = 12
) -> DataFrame:
    """Return one row with `first_day` (the earliest date) and `last_day` (the latest date plus `months_ahead`).

    Both are null if the input has no dates.
    """
    return df.selectExpr(
        f"min({date_col}) AS first_day",
        f"add_months(max({date_col}), {months_ahead}) AS last_day",
    )


def generate_calendar(bounds: DataFrame, date_names: DateNames = SWEDISH) -> DataFrame:
    """Generate a calendar row for each day from `first_day` to `last_day`, inclusive."""
    date_col = "calendar_date"
    days = bounds.filter("first_day <= last_day").selectExpr(
        f"explode(sequence(first_day, last_day)) AS {date_col}"
    )
    return days.selectExpr(
        date_col,
        f"{dates.date_key(date_col)} AS date_key",
        f"year({date_col}) AS year_number",
        f"month({date_col}) AS month_number",
        f"{_elt_expr(date_names.months, 'month_number')} AS month_name",
        f"{dates.weekday_number(date_col)} AS weekday_number",
        f"{_elt_expr(date_names.weekdays, 'weekday_number')} AS weekday_name",
        f"{dates.week_number(date_col)} AS week_number",
        f"day({date_col}) AS day_number",
        f"quarter({date_col}) AS quarter_number",
        f"{dates.quarter_name(date_col)} AS quarter_name",
    ).selectExpr(*CALENDAR.typed_columns)


def missing_days(
    calendar: DataFrame, df: DataFrame, date_col: str, date_names: DateNames = SWEDISH
) -> DataFrame:
    """Return the rows missing from the calendar, at either end or in gaps, up to a year after the latest `date_col`."""
    required_days = generate_calendar(get_calendar_bounds(df, date_col), date_names)
    return required_days.join(
        calendar.select("calendar_date"), "calendar_date", "left_anti"
    ).selectExpr(*CALENDAR.columns)


def _elt_expr(values: Sequence[str], index_expr: str) -> str:
    return f"elt({index_expr}, {', '.join(map(repr, values))})"
