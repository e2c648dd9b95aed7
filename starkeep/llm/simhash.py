"""Near-duplicate clustering using SimHash fingerprints and multi-index hashing.

The search follows Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index
Hashing" (2012). Fingerprints are split into segments, each of which keys one hash table. Two similar
fingerprints must nearly match in at least one segment, so it is enough to probe a small Hamming
ball around each segment value and verify the full Hamming distance of the candidates.

Only distinct fingerprints are indexed, so exact duplicates add no search cost. A skewed bucket is
split into sorted blocks that are compared in separate tasks, each returning a spanning forest
instead of all matching pairs. Connectivity is fully preserved.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, posexplode
from xxhash import xxh64_intdigest

from starkeep.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    apply_in_text_batches,
    split_words,
    segment_sums,
)
from starkeep.llm.rows import (
    ID_ORDER,
    SaltedGroups,
    apply_dedup_decisions,
    select_keyed_texts,
)
from starkeep.operators.components import find_connected_components
from starkeep.runtime.frames import aggregate
from starkeep.runtime.scratch import pin, checkpoint_with_metrics

FINGERPRINT_BITS = 64
SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_SIZE = 1024

# Shuffling one probe costs about as much as this many comparisons.
_PROBE_COST = 200
# Blocks with at most this many members are prefiltered in the join, before any further shuffle.
_SCREENED_MEMBERS = 16


class Segment(NamedTuple):
    """A `width`-bit slice of a fingerprint starting at bit `shift`, searched within Hamming distance `radius`."""

    shift: int
    width: int
    radius: int

    def ball(self) -> list[int]:
        """Return the Hamming ball as full-width XOR masks, each flipping at most `radius` bits of the segment."""
        bits = [1 << bit for bit in range(self.shift, self.shift + self.width)]
        return [
            sum(flipped)
            for num_flips in range(self.radius + 1)
            for flipped in combinations(bits, num_flips)
        ]

    def mask(self) -> int:
        return ((1 << self.width) - 1) << self.shift


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text as a bigint.

    ASCII letters are lowercased and words are split on ASCII whitespace. Every shingle, including
    duplicates, is hashed with XXH64, and an output bit is set if it is set in more than half of the
    hashes. Text shorter than `shingle_words` forms a single shingle. Null or blank text hashes to zero.
    """
    return apply_in_text_batches(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint", text
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `fingerprint`, `component_id`, `kept` and `text_key` per row.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. `component_id` is
    the smallest id in the connected component (null only if all its ids are null), and `kept` flags
    that document. Blank texts are clustered like any other. Duplicate rows get the same result, and
    empty input returns no rows.
    """
    fingerprinted = select_keyed_texts(docs).withColumn(
        "fingerprint", fingerprint(col("text"), shingle_words)
    )
    by_fingerprint = SaltedGroups(
        pin(fingerprinted.drop("text")), "fingerprint", ["doc_id", "text_key"]
    )
    nodes, metrics = checkpoint_with_metrics(
        by_fingerprint.aggregate(f"min(struct({ID_ORDER})) AS first"), count="count(*)"
    )

    edges = find_hamming_edges(
        nodes, max_distance, plan_segments(metrics["count"], max_distance)
    )
    roots = find_connected_components(edges).withColumnRenamed("node", "fingerprint")
    nodes_with_roots = nodes.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    clusters = SaltedGroups(pin(nodes_with_roots), "root", ["fingerprint"])
    representatives = clusters.hand_back(
        clusters.aggregate("min(first) AS leader")
    ).select("fingerprint", "salts", "leader")
    kept_expr = "doc_id <=> leader.doc_id AND text_key = leader.text_key AS kept"
    return by_fingerprint.hand_back(representatives).selectExpr(
        "doc_id", "fingerprint", "leader.doc_id AS component_id", kept_expr, "text_key"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per cluster from `cluster_near_duplicates`, preserving all columns."""
    return apply_dedup_decisions(
        docs, cluster_near_duplicates(docs, shingle_words, max_distance)
    )


def split_into_segments(num_segments: int, max_distance: int) -> list[Segment]:
    """Split the fingerprint into segments such that the sum of `radius + 1` exceeds `max_distance`.

    By the pigeonhole principle, any pair within `max_distance` is within the radius of at least one segment.
    """
    widths = [
        len(range(i, FINGERPRINT_BITS, num_segments)) for i in range(num_segments)
    ]
    radii = [
        len(range(i, max_distance + 1, num_segments)) - 1 for i in range(num_segments)
    ]
    return [
        Segment(*fields)
        for fields in zip(accumulate(widths, initial=0), widths, radii, strict=False)
    ]


def plan_segments(num_fingerprints: int, max_distance: int) -> list[Segment]:
    """Choose the lowest-cost segmentation for the given number of distinct fingerprints.

    Every segmentation finds the same matches. Larger inputs call for wider segments, which keep
    buckets small at the cost of larger Hamming balls.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")

    def estimate_cost(segment: Segment) -> float:
        num_buckets = 2.0**segment.width
        ball_size = sum(
            math.comb(segment.width, num_flips)
            for num_flips in range(segment.radius + 1)
        )
        return ball_size * (
            min(num_fingerprints, num_buckets) * _PROBE_COST
            + num_fingerprints**2 / num_buckets
        )

    # With segments under 21 bits, too many unrelated texts in the same language would share a bucket.
    segment_counts = range(1, max(3, max_distance // 2 + 1) + 1)
    plans = (
        split_into_segments(count, max_distance)
        for count in segment_counts
        if count <= max_distance + 1
    )
    return min(
        plans, key=lambda segments: (sum(map(estimate_cost, segments)), -len(segments))
    )


def find_hamming_edges(
    nodes: DataFrame,
    max_distance: int,
    segments: Sequence[Segment],
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return (`high`, `low`) edges between the distinct `fingerprint` values.

    The edges produce the same connected components as the full set of pairs within `max_distance`.
    """
    blocks = pin(_build_segment_blocks(nodes, segments, block_size))
    # Join probes to block summaries only, to keep hot buckets cheap. Members are joined in later, per block.
    inline_members_expr = (
        f"IF(size(members) <= {_SCREENED_MEMBERS}, members, NULL) AS few"
    )
    summaries = blocks.selectExpr(
        "segment",
        "key",
        f"struct(lowest, in_all, in_any, {inline_members_expr}) AS block",
    )
    flip_masks = array(*(lit(_to_signed_int64(segment.ball())) for segment in segments))
    exploded = summaries.select("*", explode(flip_masks[col("segment")]).alias("flips"))
    # Probe in one direction so that each pair of buckets is compared only once.
    probes = exploded.filter("key ^ flips >= key").selectExpr(
        "segment", "key ^ flips AS key", "flips", "block AS asker"
    )

    probe_matches = probes.join(summaries, ["segment", "key"]).filter(
        "flips <> 0 OR asker.lowest <= block.lowest"
    )
    min_distance_expr = (
        "bit_count((asker.in_all & ~block.in_any) | (block.in_all & ~asker.in_any))"
    )
    has_edge_expr = f"exists(asker.few, a -> exists(block.few, b -> bit_count(a ^ b) BETWEEN 1 AND {max_distance}))"
    candidates = probe_matches.filter(
        f"IF({min_distance_expr} > {max_distance}, false, coalesce({has_edge_expr}, true))"
    )
    pairs = candidates.selectExpr(
        "segment", "asker.lowest AS asker", "block.lowest AS lowest"
    )
    pairs = pairs.join(
        blocks.selectExpr("segment", "lowest AS asker", "members AS askers"),
        ["asker", "segment"],
    )
    pairs = pairs.join(
        blocks.select("segment", "lowest", "members").hint("merge"),
        ["lowest", "segment"],
    )
    verify_pairs = partial(_verify_candidate_pairs, max_distance=max_distance)
    # A retried task may produce a different forest. Materialize before the shuffle to avoid mixing attempts.
    return pin(
        pairs.select("askers", "members").mapInArrow(
            verify_pairs, "high bigint, low bigint"
        )
    ).distinct()


def _build_segment_blocks(
    nodes: DataFrame, segments: Sequence[Segment], block_size: int
) -> DataFrame:
    """Build the segment indexes as blocks of consecutive fingerprints per bucket, with their bitwise AND and OR."""
    keys = array(
        *(
            col("fingerprint").bitwiseAND(int(mask))
            for mask in _to_signed_int64([s.mask() for s in segments])
        )
    )
    entries = nodes.select(posexplode(keys).alias("segment", "key"), "fingerprint")
    sorted_entries = entries.repartitionByRange(*entries.columns).sortWithinPartitions(
        *entries.columns
    )
    return aggregate(
        sorted_entries.selectExpr(
            "*", f"monotonically_increasing_id() div {block_size} AS number"
        ),
        ["segment", "key", "number"],
        "collect_list(fingerprint) AS members",
        "min(fingerprint) AS lowest",
        "bit_and(fingerprint) AS in_all",
        "bit_or(fingerprint) AS in_any",
    ).drop("number")


def _to_signed_int64(masks: Sequence[int]) -> np.ndarray:
    return np.array(masks, np.uint64).view(np.int64)


def _compute_fingerprints(texts: Sequence[str], shingle_words: int) -> pa.Array:
    buffer, word_offsets, doc_offsets = split_words(
        [text.encode().lower() for text in texts]
    )
    word_counts = np.diff(doc_offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    doc_indices, shingle_starts = expand_ranges(
        doc_offsets[:-1], doc_offsets[:-1] + shingle_counts
    )
    byte_ends = (
        word_offsets[
            np.minimum(shingle_starts + shingle_words, doc_offsets[doc_indices + 1])
        ]
        - 1
    )
    spans = zip(
        memoryview(word_offsets[shingle_starts]), memoryview(byte_ends), strict=True
    )
    hashes = np.fromiter(
        (xxh64_intdigest(buffer[start:end], SEED) for start, end in spans),
        np.uint64,
        len(byte_ends),
    )

    shingle_offsets = lengths_to_offsets(shingle_counts)
    fingerprints = np.zeros(len(texts), np.uint64)
    for shift in range(0, FINGERPRINT_BITS, 8):
        hash_bytes = (hashes >> shift).astype(np.uint8)
        for bit in range(8):
            fingerprints |= (
                2 * segment_sums((hash_bytes >> bit) & 1, shingle_offsets)
                > shingle_counts
            ).astype(np.uint64) << (shift + bit)
    return pa.array(fingerprints.view(np.int64))


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forests = [np.zeros((2, 0), np.int64)]
        for block_pair in zip(batch["askers"], batch["members"], strict=True):
            left, right = (block.values.to_numpy() for block in block_pair)
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            left_indices, right_indices = np.nonzero(
                (distances > 0) & (distances <= max_distance)
            )
            edges = np.stack([left[left_indices], right[right_indices]])
            forests.append(
                _reduce_to_star_forest(edges)
                if len(left_indices) > len(left) + len(right)
                else edges
            )
            if len(forests) > BLOCK_SIZE:
                forests = [_reduce_to_star_forest(np.hstack(forests))]
        yield pa.record_batch(
            list(_reduce_to_star_forest(np.hstack(forests))), ["high", "low"]
        )


def _reduce_to_star_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) edge array to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[roots]])[:, roots != np.arange(len(nodes))]
