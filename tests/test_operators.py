"""Test the skew-tolerant operators against brute-force results on inputs with one dominant group."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta
from functools import partial
from itertools import accumulate, combinations, groupby

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import desc

from starkeep.functions.dates import END_OF_TIME
from starkeep.operators import intervals, joins
from starkeep.operators.baskets import find_frequent_pairs
from starkeep.operators.components import find_connected_components
from starkeep.operators.idsets import find_duplicate_ids, find_new_ids
from starkeep.operators.keys import consecutive_keys, interleaved_keys
from starkeep.operators.ordered import scan
from starkeep.reports.customers import find_alias_groups
from starkeep.runtime.frames import max_group_size, create_local_df
from tests.support import rows_of

pytestmark = pytest.mark.usefixtures("many_partitions")

VERSIONS_SCHEMA = "key bigint, id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
START = datetime(2023, 1, 1)
EXTREME_IDS = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]


@pytest.fixture(params=[10**6, 0], ids=["windows", "slices"])
def any_scan(request, monkeypatch):
    """Force `scan` to use each of its two strategies in turn, including inside the interval operators."""
    scan_fn = partial(scan, max_rows_per_window=request.param)
    monkeypatch.setattr(intervals, "scan", scan_fn)
    return scan_fn


@pytest.fixture(params=[10**6, 0], ids=["broadcast", "shuffled"])
def any_join(request, monkeypatch, configure):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", request.param)
    configure({"spark.sql.autoBroadcastJoinThreshold": str(request.param or -1)})


def damaged_versions() -> list[tuple]:
    rng = random.Random(3)
    versions = []
    for key in range(900):
        valid_from = START + timedelta(hours=12 * rng.randrange(200))
        valid_to = (
            END_OF_TIME
            if rng.random() < 0.01
            else valid_from + timedelta(hours=12 * rng.randrange(-3, 6))
        )
        versions.append(
            (
                key,
                0 if key % 3 else rng.randrange(60),
                valid_from,
                valid_to,
                rng.random() < 0.2,
            )
        )
    return versions


def overlap(a: tuple, b: tuple) -> bool:
    return a[1] == b[1] and a[2] < b[3] and b[2] < a[3]


def test_scan_within_groups(spark, any_scan):
    rng = random.Random(1)
    groups, labels = [None, 1, 5, 5, 5, 5, 9], [None, "a", "b"]
    rows = [
        (rng.choice(groups), n, rng.randrange(-9, 9), rng.choice(labels))
        for n in range(300)
    ]
    expected = {}
    for _, group in groupby(
        sorted(rows, key=lambda row: (row[0] or 0, -row[1])), key=lambda row: row[0]
    ):
        _, row_numbers, values, labels = zip(*group, strict=True)
        expected |= zip(
            row_numbers,
            zip(accumulate(values), (None, *labels), strict=False),
            strict=True,
        )
    df = create_local_df(spark, rows, "g int, n int, v int, label string")
    result_df = any_scan(
        df,
        within=["g"],
        order_by=[desc("n")],
        sums={"total": "v"},
        previous={"before": "label"},
    )
    assert {row.n: (row.total, row.before) for row in result_df.collect()} == expected


def test_ungrouped_scan_with_fewer_rows_than_partitions(spark):
    assert rows_of(scan(spark.range(3), order_by=["id"], sums={"n": "1"})) == [
        (0, 1),
        (1, 2),
        (2, 3),
    ]


@pytest.mark.usefixtures("any_scan")
def test_overlapping_pairs(spark):
    versions = damaged_versions()
    expected = [
        (a[1], a[0], b[0]) for a, b in combinations(versions, 2) if overlap(a, b)
    ]
    df = create_local_df(spark, versions, VERSIONS_SCHEMA)
    assert rows_of(intervals.find_overlapping_pairs(df, ["id"], "key")) == sorted(
        expected
    )
    assert dict(rows_of(intervals.count_overlaps(df, ["id"], "key"))) == Counter(
        pair[0] for pair in expected
    )


@pytest.mark.usefixtures("any_scan")
def test_timeline_repair_produces_valid_intervals_and_is_idempotent(spark):
    repaired_df = intervals.repair_timeline(
        create_local_df(spark, damaged_versions(), VERSIONS_SCHEMA), ["id"], "key"
    )
    rows = rows_of(repaired_df)
    assert [row[:2] for row in rows] == [row[:2] for row in damaged_versions()]
    assert all(
        start <= end and (end == END_OF_TIME or not is_current)
        for _, _, start, end, is_current in rows
    )
    assert not any(overlap(a, b) for a, b in combinations(rows, 2))
    assert set(
        Counter(
            member_id for _, member_id, _, _, is_current in rows if is_current
        ).values()
    ) == {1}
    assert rows_of(intervals.repair_timeline(repaired_df, ["id"], "key")) == rows


@pytest.mark.usefixtures("any_join")
@pytest.mark.parametrize("stored", [30, 900], ids=["short histories", "long history"])
def test_as_of_join_selects_highest_effective_key(spark, stored):
    versions = damaged_versions()[:stored]
    timestamps = [START + timedelta(offset) for offset in (*range(-1, 104), 400, 5000)]
    lookups = [
        (lookup_id, ts.date())
        for lookup_id in (0, 0, 1, 7, 99, None)
        for ts in timestamps
    ] + [(0, None)]

    def get_effective_key(lookup_id, day):
        ts = day and datetime.combine(day, datetime.min.time())
        keys = [
            key
            for key, member_id, start, end, _ in versions
            if day and member_id == lookup_id and start <= ts < end
        ]
        return max(keys, default=None)

    timeline_df = intervals.build_daily_timeline(
        create_local_df(spark, versions, VERSIONS_SCHEMA), ["id"], "key"
    )
    assert (max_group_size(timeline_df, ["id"]) > 32) == (stored == 900)
    joined_df = intervals.join_as_of(
        create_local_df(spark, lookups, "id bigint, day date"),
        "day",
        timeline_df,
        ["id"],
    )
    assert Counter(rows_of(joined_df)) == Counter(
        (*lookup, get_effective_key(*lookup)) for lookup in lookups
    )


@pytest.mark.parametrize("assign", [interleaved_keys, consecutive_keys])
def test_keys_are_unique_and_independent_of_input_order_and_partitioning(spark, assign):
    df = spark.range(5000).selectExpr("IF(id % 3 = 0, id * 1000003, -id) AS id")
    keyed_rows = rows_of(assign(df, "key", 41, ["id"]))
    assert keyed_rows == rows_of(
        assign(df.orderBy(desc("id")).repartition(3), "key", 41, ["id"])
    )
    assert len({key for key, _ in keyed_rows}) == 5000
    assert keyed_rows[0][0] > 41


@pytest.mark.parametrize("assign", [interleaved_keys, consecutive_keys])
def test_key_assignment_deduplicates_and_rejects_conflicts(spark, assign):
    duplicates = [(1, None), (1, None), (2, 5), (2, 5), (2, 5)]
    keyed_df = assign(
        create_local_df(spark, duplicates, "id bigint, v int"), "key", 0, ["id"]
    )
    assert rows_of(keyed_df, "id", "v") == [(1, None), (2, 5)]
    with pytest.raises(PySparkException, match="different rows share id 1"):
        assign(
            create_local_df(spark, [*duplicates, (1, 6)], "id bigint, v int"),
            "key",
            0,
            ["id"],
        ).collect()


def test_rows_with_swapped_nulls_are_not_duplicates(spark):
    with pytest.raises(PySparkException, match="different rows share id 1"):
        joins.deduplicate_by_key(
            create_local_df(
                spark, [(1, 5, None), (1, None, 5)], "id int, a int, b int"
            ),
            ["id"],
        ).collect()


def test_daily_timeline_resolves_large_overlap_group(spark):
    def midnight_sql(offset: str) -> str:
        return f"timestamp_ntz '1969-01-01 00:00:00' + make_dt_interval(int({offset}))"

    bounds = (
        f"{midnight_sql('id % 3001')} AS valid_from",
        f"{midnight_sql('id % 3001 + id % 997')} AS valid_to",
    )
    timeline_df = intervals.build_daily_timeline(
        spark.range(100_000).selectExpr("1 AS member", "id", *bounds), ["member"], "id"
    )
    expected = [None] * 4000
    for key in range(100_000):
        expected[key % 3001 : key % 3001 + key % 997] = [key] * (key % 997)
    day_offsets = (
        "datediff(from_day, '1969-01-01')",
        "datediff(until_day, '1969-01-01')",
    )
    actual = [
        (day, key)
        for start, end, key in rows_of(timeline_df, *day_offsets, "id")
        for day in range(start, end)
    ]
    assert actual == [(day, key) for day, key in enumerate(expected) if key is not None]


def test_consecutive_keys_follow_natural_key_order(spark):
    df = create_local_df(
        spark, [(row_id,) for row_id in reversed(EXTREME_IDS)], "id bigint"
    )
    assert rows_of(consecutive_keys(df, "key", 10, ["id"])) == list(
        enumerate(EXTREME_IDS, 11)
    )


@pytest.mark.usefixtures("any_join")
def test_id_sets_across_bitmap_word_boundaries(spark):
    def make_df(ids):
        return create_local_df(spark, [(row_id,) for row_id in ids], "id bigint")

    existing_ids = EXTREME_IDS[::2] * 3 + EXTREME_IDS[1::4]
    assert rows_of(
        find_new_ids(make_df([*EXTREME_IDS, -1, 1]), make_df(existing_ids), "id")
    ) == [(-1,), (-1,), (1,), (2**63 - 1,)]
    assert rows_of(find_duplicate_ids(make_df(existing_ids), "id")) == [
        (row_id, 3) for row_id in EXTREME_IDS[::2]
    ]


def test_deduplicate_by_key_removes_duplicates_and_rejects_conflicts(spark):
    duplicates = [(1, None), (1, None), (2, 5)]
    assert rows_of(
        joins.deduplicate_by_key(
            create_local_df(spark, duplicates, "id int, v int"), ["id"]
        )
    ) == [(1, None), (2, 5)]
    with pytest.raises(PySparkException, match="different rows share id 2"):
        joins.deduplicate_by_key(
            create_local_df(spark, [*duplicates, (2, 6)], "id int, v int"), ["id"]
        ).collect()


def test_connected_components_of_long_shuffled_chains(spark):
    nodes = random.Random(5).sample(range(-200, 200), 400)
    chains = [nodes[:300], sorted(nodes[300:398]), nodes[398:]]
    edges = [
        (max(pair), min(pair))
        for chain in chains
        for pair in zip(chain, chain[1:], strict=False)
    ]
    expected = sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )
    assert (
        rows_of(
            find_connected_components(
                create_local_df(spark, edges + edges[:5], "high bigint, low bigint")
            )
        )
        == expected
    )


def test_alias_groups(spark):
    names = [
        (9, "A"),
        (4, " A "),
        (4, "B"),
        (7, "B"),
        (7, "C"),
        (2, "C"),
        (5, "a"),
        (6, None),
        (8, " "),
        (3, ""),
    ]
    names += [(customer_id, "Cash") for customer_id in range(100, 150)]
    expected = [(customer_id, 2, 4) for customer_id in (2, 4, 7, 9)] + [
        (customer_id, customer_id, 1) for customer_id in (3, 5, 6, 8)
    ]
    expected += [(customer_id, 100, 50) for customer_id in range(100, 150)]
    df = create_local_df(spark, names, "customer_id bigint, customer_name string")
    assert rows_of(find_alias_groups(df)) == sorted(expected)


@pytest.mark.parametrize("tile_size", [1, 8, 1000])
def test_frequent_pairs(spark, tile_size):
    rng = random.Random(7)
    baskets = [
        rng.sample(range(120), size)
        for size in (110, 40, 40, 25, 9, *rng.choices(range(1, 6), k=80))
    ]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    item_counts = Counter(item for _, item in rows)
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    expected = [
        (
            a,
            b,
            count,
            item_counts[a],
            item_counts[b],
            count * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count > 1
    ]
    df = create_local_df(
        spark, [*rows, *rows[:50], (None, 1), (999, None)], "basket bigint, item bigint"
    )
    assert rows_of(find_frequent_pairs(df, tile_size)) == sorted(expected)


def test_pairs_unique_to_one_large_basket_are_pruned(spark):
    large_df = spark.range(300_000).selectExpr("0L AS basket", "id AS item")
    small_df = create_local_df(
        spark, [(1, 5), (1, 299_999), (2, 5), (2, -1)], "basket bigint, item bigint"
    )
    assert rows_of(
        find_frequent_pairs(large_df.union(small_df)), "item_a", "item_b", "together"
    ) == [(5, 299_999, 2)]
