from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from starkeep.llm.exact import DigestIndex, drop_exact_duplicates, find_exact_duplicates
from starkeep.llm.queries import exact_duplicates
from starkeep.llm.rows import SaltedGroups
from starkeep.llm.sql import EXACT_DUPLICATES
from starkeep.operators import joins
from tests.llm.corpus import (
    collect_sorted,
    documents,
    edge_case_documents,
    sort_rows,
    physical_plan,
    split_words,
)
from tests.support import assert_matches_sql


def group_by_digest(rows) -> dict[str, list[tuple]]:
    """Group rows by text digest, with the row to keep first in each group."""
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        groups[hashlib.sha256("".join(split_words(text)).encode()).hexdigest()].append(
            (doc_id, text)
        )
    return groups


def test_edge_cases_and_ties_match_brute_force(spark):
    rows = [
        *edge_case_documents(),
        (21, "a b"),
        (20, "ab "),
        (22, "ab"),
        (23, "a\u00a0b"),
        (24, "😀 😀"),
        (25, "😀  😀"),
    ]
    expected = [
        (row[0], group[0][0], len(group), row == group[0], digest)
        for digest, group in group_by_digest(rows).items()
        for row in group
    ]
    result = find_exact_duplicates(documents(spark, rows))
    assert collect_sorted(
        result, "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    ) == sort_rows(expected)
    assert not re.search("Python|Arrow|Pandas|RDD", physical_plan(result))


@pytest.mark.parametrize("broadcast_limit", [-1, 1000])
def test_keeps_one_full_row_per_digest(spark, configure, monkeypatch, broadcast_limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    rows = [*edge_case_documents(), *[(30, "a row that comes three times")] * 3]
    docs = documents(spark, rows)
    deduped = drop_exact_duplicates(docs)
    assert deduped.columns == docs.columns
    assert collect_sorted(deduped, "doc_id", "text") == sort_rows(
        group[0] for group in group_by_digest(rows).values()
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []


def test_index_deduplicates_across_batches_and_is_idempotent(spark, tmp_path):
    location = str(tmp_path / "the team's index")
    second_batch = documents(
        spark, [(3, "o l d   text"), (4, "new"), (5, "n e w"), (2, "other")]
    )
    with DigestIndex(spark, location, buckets=3) as index:
        index.add(documents(spark, [(1, "old text"), (2, "other")]), "monday")
    for _ in range(2):
        with DigestIndex(spark, location) as index:
            actual = collect_sorted(
                index.add(second_batch, "tuesday"), "doc_id", "keep_id", "kept"
            )
            assert actual == [(2, 2, False), (3, 1, False), (4, 5, False), (5, 5, True)]
            assert collect_sorted(index.entries(), "keep_id", "batch") == [
                (1, "monday"),
                (2, "monday"),
                (5, "tuesday"),
            ]
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("digest_index")
    ]


def test_index_is_not_shuffled_in_joins_and_compacts_to_sorted_files(spark, tmp_path):
    docs = spark.range(300).selectExpr("id AS doc_id", "string(id) AS text")
    with DigestIndex(spark, str(tmp_path / "old"), 4) as old, DigestIndex(
        spark, str(tmp_path / "new"), 5
    ) as new:
        old.add(docs.where("doc_id < 200"), "first")
        old.add(docs.where("doc_id >= 100"), "second")
        plan = physical_plan(old.unseen(docs.selectExpr("binary(text) AS digest")))
        assert (
            re.search("SortMergeJoin .*LeftAnti", plan)
            and "Bucketed: true" in plan
            and plan.count("Exchange") == 1
        )
        old.compact_into(new)
    files = [
        pq.read_table(path)["digest"].to_pylist()
        for path in (tmp_path / "new").glob("*/*.parquet")
    ]
    assert (len(files), sum(map(len, files))) == (5, 300) and all(
        digests == sorted(digests) for digests in files
    )


def test_salting_spreads_skewed_group_across_partitions(
    spark, configure, many_partitions
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "24",
        }
    )
    groups = SaltedGroups(
        spark.range(9000).selectExpr("id", "IF(id % 3 = 0, -1, id) AS key"),
        "key",
        ["id"],
    )
    df = groups.hand_back(groups.aggregate("count(*) AS size"))
    partition_stats = (
        df.groupBy(spark_partition_id())
        .agg(count("*").alias("rows"), F.max("size").alias("size"))
        .collect()
    )
    assert (
        sum(stats.rows for stats in partition_stats) == 9000
        and max(stats.size for stats in partition_stats) == 3000
    )
    assert max(stats.rows for stats in partition_stats) < 1000


def test_query_matches_reference_sql(spark, sample_location):
    assert_matches_sql(
        exact_duplicates(spark, sample_location), EXACT_DUPLICATES, sample_location
    )
