from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starkeep.llm import contamination
from starkeep.llm.contamination import (
    MAX_INDEX_CHARS,
    closest_stretch,
    decontaminate,
    find_benchmark_matches,
)
from starkeep.llm.queries import benchmark_contamination, read_table
from starkeep.operators import joins
from tests.llm.corpus import (
    collect_sorted,
    documents,
    edge_case_documents,
    sort_rows,
    physical_plan,
    generate_text,
    stored,
)

ITEMS_SCHEMA = "item_id bigint, text string"
both_plans = pytest.mark.parametrize(
    "limit", [MAX_INDEX_CHARS, -1], ids=["index", "joins"]
)


def reference_fuzzy_search(pattern, text) -> tuple[int, int]:
    """Return the best substring match's edit distance and end offset, using textbook dynamic programming."""
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, symbol in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    prev_column[row] + (pattern_symbol != symbol),
                    prev_column[row + 1] + 1,
                    column[-1] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = ["zz"] * rng.randint(0, 1)
    return words


def matches(df) -> list[tuple]:
    return sort_rows(
        (row.doc_id, list(map(tuple, row.matches))) for row in df.collect()
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=100),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert closest_stretch(pattern, text) == reference_fuzzy_search(pattern, text)


@both_plans
@pytest.mark.parametrize("rate", [0.0, 0.2, 0.4])
def test_matches_agree_with_brute_force_search(spark, rate, limit):
    rng = random.Random(4)
    items = {
        i: rng.choices("abcdef", k=size)
        for i, size in enumerate([5, 9, 10, 14, 21, 33, 70])
    }
    texts = {}
    for i in range(90):
        injected_items = [
            apply_random_edits(rng, items[rng.randrange(7)], rng.randint(0, 9))
            for _ in range(i % 3)
        ]
        texts[i] = [
            word
            for item in injected_items
            for word in item + rng.choices("abcdef", k=rng.randint(0, 9))
        ]
    expected = []
    for doc_id, text in texts.items():
        candidates = [
            (reference_fuzzy_search(item, text), item_id, int(len(item) * rate))
            for item_id, item in items.items()
        ]
        expected.append(
            (
                doc_id,
                sorted(
                    (edits, item_id, end)
                    for (edits, end), item_id, max_edits in candidates
                    if edits <= max_edits
                ),
            )
        )
    docs = documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in texts.items()]
    )
    benchmark = documents(
        spark,
        [(item_id, " ".join(words)) for item_id, words in items.items()],
        ITEMS_SCHEMA,
    )
    assert matches(
        find_benchmark_matches(docs, benchmark, error_rate=rate, max_index_chars=limit)
    ) == sort_rows(expected)


def test_matching_normalizes_case_unicode_punctuation_and_whitespace(spark):
    # The benchmark questions are synthetic.
    items = documents(
        spark,
        [(1, "Wie groß ist das Café am Eck?"), (2, "天下第一关在哪里")],
        ITEMS_SCHEMA,
    )
    rows = [
        (1, "so: WIE  GROSS\nIST das cafe\u0301 -- am ECK!!"),
        (2, "请问天下第一关在哪里呢"),
    ]
    partial_rows = [(3, "wie groß ist"), (4, "das Café am Eck")]
    result = find_benchmark_matches(
        documents(spark, rows + partial_rows)
        .coalesce(1)
        .sortWithinPartitions("doc_id"),
        items,
    )
    assert matches(result) == [(1, [(0, 1, 8)]), (2, [(0, 2, 10)]), (3, []), (4, [])]


@both_plans
def test_drops_edge_case_rows_only_if_contaminated(spark, limit):
    prefix = " ".join(generate_text(4, 50).split()[:20])
    suffix = " ".join(generate_text(6, 60_000).split()[-30:])
    items = [
        (1, suffix),
        (1, suffix),
        (None, prefix),
        (2, None),
        (3, ""),
        (4, "One"),
        (5, generate_text(2, 50)),
    ]
    docs = documents(spark, edge_case_documents())
    clean_df = decontaminate(
        docs, documents(spark, items, ITEMS_SCHEMA), max_index_chars=limit
    )
    expected = [
        row
        for row in edge_case_documents()
        if row[1]
        not in (generate_text(4, 50), generate_text(6, 60_000), generate_text(2, 50))
    ]
    assert (clean_df.columns, collect_sorted(clean_df, "doc_id", "text")) == (
        docs.columns,
        sort_rows(expected),
    )


@both_plans
def test_empty_tables(spark, limit):
    docs = documents(spark, [(1, "a b c d e")])
    items = documents(spark, [(1, "a b c d e")], ITEMS_SCHEMA)
    assert matches(
        find_benchmark_matches(
            docs, documents(spark, [], ITEMS_SCHEMA), max_index_chars=limit
        )
    ) == [(1, [])]
    assert (
        decontaminate(documents(spark, []), items, max_index_chars=limit).collect()
        == []
    )


def test_small_benchmark_uses_single_scan_regardless_of_match_count(
    spark, sample_location, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    docs, items = (
        read_table(spark, sample_location, name) for name in ("documents", "benchmark")
    )
    clean_df = decontaminate(docs, items)
    assert (
        "Exchange" not in physical_plan(clean_df)
        and physical_plan(clean_df).count("FileScan") == 1
    )
    assert collect_sorted(clean_df, "doc_id") == collect_sorted(
        find_benchmark_matches(docs, items).filter("size(matches) = 0"), "doc_id"
    )


def test_saturated_filter_and_shuffle_joins_return_same_matches(
    spark, sample_location, configure, monkeypatch
):
    docs, items = (
        read_table(spark, sample_location, name) for name in ("documents", "benchmark")
    )
    duplicated_items = items.union(items.selectExpr("-item_id - 1", "text"))
    expected = matches(find_benchmark_matches(docs, duplicated_items))
    assert any(doc_matches for _, doc_matches in expected)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(contamination, "_MAX_FILTER_CELLS", 2)
    assert (
        matches(find_benchmark_matches(docs, duplicated_items, max_index_chars=0))
        == expected
    )


def test_query_flags_documents_containing_benchmark_items(spark, data_root):
    items = [
        text.casefold() for (text,) in stored(data_root / "sf0.01", "benchmark", "text")
    ]
    texts = stored(data_root / "sf0.01", "documents", "doc_id", "text")
    expected = [
        (doc_id, any(item in text.casefold() for item in items))
        for doc_id, text in texts
    ]
    assert any(flag for _, flag in expected)
    assert collect_sorted(
        benchmark_contamination(spark, str(data_root / "sf0.01")),
        "doc_id",
        "contaminated",
    ) == sort_rows(expected)
