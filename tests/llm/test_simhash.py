from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from starkeep.llm.queries import near_duplicates
from starkeep.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_hamming_edges,
    cluster_near_duplicates,
    plan_segments,
    split_into_segments,
)
from starkeep.runtime.frames import create_local_df
from tests.llm.corpus import (
    collect_sorted,
    documents,
    edge_case_documents,
    sort_rows,
    generate_text,
    stored,
)

ALL_BITS = 2**64 - 1


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def classes(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def find_close_pairs(nodes, distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(nodes, 2)
        if ((a ^ b) & ALL_BITS).bit_count() <= distance
    ]


def brute_force(rows) -> list[tuple]:
    """Return each row with its fingerprint and the representative row of its connected component."""
    fingerprints = [simhash(text) for _, text in rows]
    components = classes(fingerprints, find_close_pairs(set(fingerprints), 4))
    representatives = {}
    for row, fp in sorted(
        zip(rows, fingerprints), key=lambda pair: (pair[0][0] is None, pair[0][0] or 0)
    ):
        representatives.setdefault(components[fp], row)
    return [
        (row, fp, representatives[components[fp]])
        for row, fp in zip(rows, fingerprints)
    ]


def collect_hamming_links(spark, nodes, distance, segments, block_size) -> list[tuple]:
    df = create_local_df(spark, [(node,) for node in nodes], "fingerprint bigint")
    return collect_sorted(
        find_hamming_edges(
            df, distance, split_into_segments(segments, distance), block_size
        ),
        "high",
        "low",
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    base_text = generate_text(9, 1500)
    return [
        *edge_case_documents(),
        *((100 - i, f"{base_text} {generate_text(i, i)}") for i in range(25)),
    ]


def test_edge_case_components_match_brute_force(spark, rows):
    expected = [
        (row[0], signed(fp), representative[0], row == representative)
        for row, fp, representative in brute_force(rows)
    ]
    assert (
        len({(fp, component_id) for _, fp, component_id, _ in expected})
        > len({component_id for *_, component_id, _ in expected}) + 3
    )
    result = cluster_near_duplicates(documents(spark, rows))
    assert collect_sorted(
        result, "doc_id", "fingerprint", "component_id", "kept"
    ) == sort_rows(expected)


def test_keeps_one_full_row_per_component(spark, rows):
    docs = documents(spark, rows)
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert collect_sorted(deduped, "doc_id", "text") == sort_rows(
        {representative for *_, representative in brute_force(rows)}
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_single_shingle_fingerprint_equals_its_hash(spark):
    is_equal = fingerprint(lit(" Two\tWörds "), shingle_words=2) == xxhash64(
        lit("two wörds")
    )
    assert spark.range(1).select(is_equal).first()[0]


@pytest.mark.parametrize(
    ("distance", "segments", "block_size"),
    [(4, 2, 3), (4, 3, 1024), (4, 5, 2), (7, 3, 4), (0, 1, 8)],
)
def test_components_match_brute_force_across_search_settings(
    spark, many_partitions, distance, segments, block_size
):
    rng, nodes = random.Random(distance), set()
    for fp in [0, ALL_BITS, *(rng.getrandbits(64) for _ in range(120))]:
        for _ in range(4):
            nodes.add(signed(fp))
            fp ^= sum(
                1 << bit
                for bit in rng.sample(
                    range(64), rng.choice([1, distance, distance + 1])
                )
            )
    edges = collect_hamming_links(spark, nodes, distance, segments, block_size)
    assert classes(nodes, edges) == classes(nodes, find_close_pairs(nodes, distance))


def test_dense_component_emits_far_fewer_edges_than_pairs(spark):
    nodes = range(2048)
    edges = collect_hamming_links(spark, nodes, 4, 3, block_size=512)
    assert len(set(classes(nodes, edges).values())) == 1
    assert len(edges) < 5 * len(nodes) < len(find_close_pairs(nodes, 4)) / 50


def test_finds_neighbour_of_outlier_fingerprint_in_large_bucket(spark):
    outliers = [
        7 | 1 << 20 | 1 << 30 | 1 << 31 | 1 << 50,
        9 | 1 << 19 | 1 << 20 | 1 << 32 | 1 << 51,
    ]
    nodes = [*(value << 44 | 7 for value in range(40)), *range(40), *outliers]
    assert classes(nodes, collect_hamming_links(spark, nodes, 4, 3, 1024)) == classes(
        nodes, find_close_pairs(nodes, 4)
    )


def test_segments_widen_as_corpus_grows():
    assert [len(plan_segments(count, 4)) for count in (0, 10**7, 10**11)] == [3, 3, 2]
    with pytest.raises(ValueError):
        plan_segments(10, 64)


def test_query_matches_brute_force(spark, sample_location):
    reference = brute_force(stored(sample_location, "documents", "doc_id", "text"))
    expected = [
        (row[0], f"{fp:016x}", representative[0])
        for row, fp, representative in reference
    ]
    assert collect_sorted(
        near_duplicates(spark, sample_location), "doc_id", "fingerprint", "component_id"
    ) == sort_rows(expected)
