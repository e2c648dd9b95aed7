"""Operators on half-open validity intervals: `valid_from` is inclusive and `valid_to` is exclusive.

They do not assume that intervals are well formed or that a member has few versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from starkeep.functions.dates import OPEN_END, ceil_to_date
from starkeep.operators.joins import lookup_join, allow_skew_split
from starkeep.operators.ordered import scan
from starkeep.runtime.frames import aggregate, max_group_size, union_by_name
from starkeep.runtime.scratch import pin, checkpoint_with_metrics

_RANKS_PER_BLOCK = 256
_DAYS_PER_PERIOD = 32


def find_overlapping_pairs(
    versions: DataFrame, member_key: Sequence[str], key: str
) -> DataFrame:
    """Return each pair of a member's overlapping versions as `lower_key` and `higher_key`.

    Two versions overlap if each starts strictly before the other ends. A sweep line ranks versions
    by start and finds the last rank that starts before each one ends. A version is joined only to
    the ranks in between, so the cost scales with the number of overlaps instead of being quadratic
    in the number of versions.
    """
    events = _build_sweep_events(versions, member_key, key)
    overlaps = _join_overlapping_starts(
        events, events.filter("is_start = 1 AND started > 1"), member_key, key
    )
    return overlaps.selectExpr(
        *member_key,
        f"least({key}, later_key) AS lower_key",
        f"greatest({key}, later_key) AS higher_key",
    )


def count_overlaps(
    versions: DataFrame, member_key: Sequence[str], key: str
) -> DataFrame:
    """Count overlapping `pairs` per member without enumerating them, omitting members that have none.

    A version overlaps every well-formed version that starts within its interval, so the count is a
    difference of running totals. Only versions with reversed bounds are checked individually.
    """
    events = _build_sweep_events(versions, member_key, key)
    count_deltas = events.filter("valid_from < valid_to").selectExpr(
        *member_key, "IF(is_start = 1, -upright, upright) AS pairs"
    )
    reversed_starts = events.filter("is_start = 1 AND valid_from > valid_to")
    reversed_overlaps = _join_overlapping_starts(
        events, reversed_starts, member_key, key
    ).selectExpr(*member_key, "1L AS pairs")
    return aggregate(
        count_deltas.union(reversed_overlaps), member_key, "sum(pairs) AS pairs"
    ).filter("pairs > 0")


def _find_overlap_candidates(
    versions: DataFrame, member_key: Sequence[str], key: str
) -> DataFrame:
    """Return all versions of the members that have a possible overlap or a null bound.

    A version that overlaps any later one also ends after the next one starts, so comparing adjacent
    versions is sufficient.
    """
    projected = versions.select(*member_key, key, "valid_from", "valid_to")
    with_previous_end = scan(
        projected,
        within=member_key,
        order_by=["valid_from", "valid_to", key],
        previous={"last_end": "valid_to"},
    )
    candidate_versions = with_previous_end.filter(
        "valid_from < last_end OR valid_from IS NULL OR valid_to IS NULL"
    )
    candidate_members = pin(
        candidate_versions.select(*member_key)
        .distinct()
        .toDF(*(f"_{column}" for column in member_key))
    )
    return projected.join(
        candidate_members,
        expr(" AND ".join(f"{column} <=> _{column}" for column in member_key)),
        "left_semi",
    )


def _build_sweep_events(
    versions: DataFrame, member_key: Sequence[str], key: str
) -> DataFrame:
    """Return one event per interval start and end, with running counts of the versions started so far.

    `started` counts all versions, and `upright` counts those with `valid_from <= valid_to`.
    Members whose versions are sequential and non-overlapping are excluded.
    """
    events = pin(_find_overlap_candidates(versions, member_key, key)).selectExpr(
        *member_key,
        key,
        "valid_from",
        "valid_to",
        "stack(2, valid_from, 1, valid_to, 0) AS (moment, is_start)",
    )
    running_counts = {
        "started": "is_start",
        "upright": "IF(valid_from <= valid_to, is_start, 0)",
    }
    # Ends sort before starts at the same timestamp, so adjacent versions do not count as overlapping.
    return scan(
        events,
        within=member_key,
        order_by=["moment", "is_start", "valid_to", "valid_from", key],
        sums=running_counts,
    )


def _join_overlapping_starts(
    events: DataFrame, start_events: DataFrame, member_key: Sequence[str], key: str
) -> DataFrame:
    """Join each version to the later versions in `start_events` that it overlaps, identified by `later_key`."""
    ranked = aggregate(
        events,
        [*member_key, key, "valid_from"],
        "max(IF(is_start = 1, started, NULL)) AS rank",
        "max(IF(is_start = 0, started, NULL)) AS reach",
    )
    blocks_expr = f"explode(sequence((rank + 1) div {_RANKS_PER_BLOCK}, reach div {_RANKS_PER_BLOCK})) AS block"
    later_versions = start_events.selectExpr(
        *member_key,
        f"started div {_RANKS_PER_BLOCK} AS block",
        "started",
        f"{key} AS later_key",
        "valid_to AS later_end",
    )
    candidate_pairs = (
        ranked.filter("reach > rank")
        .selectExpr("*", blocks_expr)
        .join(later_versions, [*member_key, "block"])
    )
    return candidate_pairs.filter(
        "started > rank AND started <= reach AND valid_from < later_end"
    )


def build_daily_timeline(
    versions: DataFrame,
    member_key: Sequence[str],
    key: str,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Build disjoint date ranges `[from_day, until_day)`, each with the version valid at midnight on those days.

    Where versions overlap, the highest key takes precedence. Versions are first reduced to whole days,
    so each member's window size is bounded by the calendar. Most ranges have no overlaps and need no
    further work. The rest are grouped into islands of overlapping ranges, each resolved independently.
    """
    date_ranges = aggregate(
        versions,
        [
            *member_key,
            f"{ceil_to_date('valid_from')} AS from_day",
            f"{ceil_to_date('valid_to')} AS until_day",
        ],
        f"max(struct({', '.join([key, *columns])})) AS version",
    ).filter("from_day < until_day")
    window = f"PARTITION BY {', '.join(member_key)} ORDER BY from_day, until_day"
    max_previous_end = f"max(until_day) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_overlap_flags = date_ranges.selectExpr(
        "*",
        f"(from_day < {max_previous_end}) IS TRUE AS meets_earlier",
        f"(lead(from_day) OVER ({window}) < until_day) IS TRUE AS meets_later",
    )
    islands = with_overlap_flags.selectExpr(
        *date_ranges.columns,
        "meets_earlier OR meets_later AS is_contested",
        f"count_if(NOT meets_earlier) OVER ({window} ROWS UNBOUNDED PRECEDING) AS island",
    )
    islands, metrics = checkpoint_with_metrics(
        islands, contested="count_if(is_contested)"
    )
    parts = [islands.filter("NOT is_contested")]
    if metrics["contested"]:
        parts.append(
            pin(
                _resolve_overlaps(
                    islands.filter("is_contested"), [*member_key, "island"]
                )
            )
        )
    return union_by_name(
        part.selectExpr(*member_key, "from_day", "until_day", "version.*")
        for part in parts
    )


def _resolve_overlaps(date_ranges: DataFrame, island_key: Sequence[str]) -> DataFrame:
    """Split each island at every range boundary and assign each segment the highest version that covers it.

    To avoid a range join, each range is decomposed into aligned blocks of 1, 2, 4, ... days, at most
    two per size. A segment then looks up only the block of each size that contains its first day.
    """

    def explode_block_sizes(days_expr: str) -> str:
        return f"explode(sequence(0, length(bin({days_expr})) - 1)) AS size"

    block_bounds = date_ranges.selectExpr(
        "*", explode_block_sizes("datediff(until_day, from_day)")
    ).selectExpr(
        "*",
        "-shiftright(-unix_date(from_day), size) AS first",
        "shiftright(unix_date(until_day), size) AS beyond",
    )
    edge_blocks_expr = (
        "stack(2, first & 1, first, beyond & 1, beyond - 1) AS (is_unpaired, block)"
    )
    blocks = (
        block_bounds.filter("first < beyond")
        .selectExpr(*island_key, "size", "version", edge_blocks_expr)
        .filter("is_unpaired = 1")
    )
    max_version_per_block = aggregate(
        blocks, [*island_key, "size", "block"], "max(version) AS version"
    )

    boundaries = date_ranges.selectExpr(
        *island_key, "explode(array(from_day, until_day)) AS cut"
    ).distinct()
    window = f"PARTITION BY {', '.join(island_key)}"
    extent_expr = (
        f"datediff(max(cut) OVER ({window}), min(cut) OVER ({window})) AS extent"
    )
    segments = boundaries.selectExpr(
        "*", f"lead(cut) OVER ({window} ORDER BY cut) AS next_cut", extent_expr
    )
    segment_blocks = segments.selectExpr("*", explode_block_sizes("extent")).selectExpr(
        "*", "shiftright(unix_date(cut), size) AS block"
    )
    covering_versions = segment_blocks.join(
        max_version_per_block, [*island_key, "size", "block"]
    )
    return aggregate(
        covering_versions,
        [*island_key, "cut AS from_day", "next_cut AS until_day"],
        "max(version) AS version",
    )


def join_as_of(
    rows: DataFrame, day: str, timeline: DataFrame, member_key: Sequence[str]
) -> DataFrame:
    """Left join each row to the `build_daily_timeline` range that matches its member and contains its `day`.

    The timeline has no overlaps, so each row matches at most one range and needs no deduplication.
    If a member has many ranges, a period bucket is added to the join key to limit the comparisons.
    """
    join_keys = list(member_key)
    columns = [
        *rows.columns,
        *timeline.drop(*member_key, "from_day", "until_day").columns,
    ]
    if max_group_size(timeline, member_key) > _DAYS_PER_PERIOD:
        rows, timeline = _with_periods(rows, day, timeline, member_key)
        join_keys.append("period")
    date_ranges = allow_skew_split(timeline, join_keys).withColumnsRenamed(
        {column: f"_{column}" for column in join_keys}
    )
    key_condition = " AND ".join(f"{column} = _{column}" for column in join_keys)
    joined = rows.join(
        date_ranges,
        expr(f"{key_condition} AND from_day <= {day} AND {day} < until_day"),
        "left",
    )
    return joined.selectExpr(*columns)


def _with_periods(
    rows: DataFrame, day: str, timeline: DataFrame, member_key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a `period` to both sides: 0 for members with few ranges, otherwise a fixed-width date bucket.

    Dates after a member's last change fall into the same bucket as that change.
    """
    member_stats = aggregate(
        timeline, member_key, "count(*) AS spans", "max(from_day) AS last_change"
    )
    high_churn_members = pin(
        member_stats.filter(f"spans > {_DAYS_PER_PERIOD}").drop("spans")
    )

    def build_period_expr(date_expr: str) -> str:
        return f"IF(last_change IS NULL, 0, unix_date(least({date_expr}, last_change)) div {_DAYS_PER_PERIOD})"

    def add_period(df: DataFrame, period_expr: str) -> DataFrame:
        return lookup_join(df, high_churn_members, member_key, "left").selectExpr(
            *df.columns, f"{period_expr} AS period"
        )

    all_periods_expr = f"explode(sequence({build_period_expr('from_day')}, {build_period_expr('date_sub(until_day, 1)')}))"
    return add_period(rows, build_period_expr(day)), add_period(
        timeline, all_periods_expr
    )


def repair_timeline(
    versions: DataFrame, member_key: Sequence[str], key: str
) -> DataFrame:
    """Fix bounds and flags so that each member has no overlapping versions and at most one current version.

    Reversed bounds are swapped. Every version except a member's latest is then closed no later than the
    start of the next, and the latest is made open-ended if it is current. Gaps are preserved.
    """
    normalized = versions.withColumns(
        {
            "valid_from": expr("least(valid_from, valid_to)"),
            "valid_to": expr("greatest(valid_from, valid_to)"),
        }
    )
    newest_first = [desc(column) for column in ("valid_from", "valid_to", key)]
    with_next_start = scan(
        normalized,
        within=member_key,
        order_by=newest_first,
        previous={"next_start": "valid_from"},
    )
    return with_next_start.withColumns(
        {
            "valid_to": expr(
                f"IF(next_start IS NULL AND is_current, {OPEN_END}, least(valid_to, next_start))"
            ),
            "is_current": expr("next_start IS NULL AND is_current"),
        }
    ).selectExpr(*versions.columns)


def merge_adjacent_intervals(
    intervals: DataFrame, state_columns: Sequence[str]
) -> DataFrame:
    """Merge contiguous intervals that have the same values in all `state_columns`.

    Intervals with the same state may be exact duplicates but must not otherwise overlap. A start that
    is not another interval's end begins a merged interval, and likewise for ends. Only distinct bounds
    are collected, so for intervals between snapshots the set size is bounded by the number of snapshots.
    """
    bounds = aggregate(
        intervals,
        state_columns,
        "collect_set(valid_from) AS starts",
        "collect_set(valid_to) AS ends",
    )
    merged_bounds_expr = "arrays_zip(sort_array(array_except(starts, ends)), sort_array(array_except(ends, starts)))"
    return bounds.selectExpr(
        *state_columns, f"inline({merged_bounds_expr}) AS (valid_from, valid_to)"
    )
