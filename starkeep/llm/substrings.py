"""Exact substring deduplication using a count-min sketch prefilter and exact grouping of the candidates.

Documents are hash-partitioned once into blocks of similar size, then processed in three passes:

1. Each block builds a sketch of its windows. A block touches few of the corpus's counters, so its
   sketch is shuffled in sparse form, four bytes per distinct window. The sketches are merged per shard,
   and windows with an estimated count of at least two become candidate duplicates. The number of shards
   grows with the corpus, so the sketch never saturates, and it is never broadcast or collected.
2. Only the candidates are grouped by a 128-bit BLAKE2 digest of their words, which eliminates
   false positives. A count-min sketch never underestimates, so there are no false negatives.
3. Each block removes the words covered by its confirmed duplicate windows.

Windows are deduplicated within each block before the shuffle, so even a very frequent passage adds only
one entry per block to its shard. Every step is deterministic and can be recomputed if a partition is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starkeep.llm.arrays import (
    HASH_BASE,
    lengths_to_offsets,
    to_binary_array,
    expand_ranges,
    to_byte_buffer,
    iter_batch_slices,
    split_words,
    hash_spans,
    segment_sums,
)
from starkeep.llm.rows import select_keyed_texts
from starkeep.runtime.frames import aggregate

WINDOW_WORDS = 35

_MIN_BLOCK_BYTES = 1 << 22
_ROW_BYTES = 64
_BLOCKS_PER_SHARD = 4
_DIGEST_BYTES = 16
# Sentinel position for a window that occurs more than once within its block.
_MULTIPLE_OCCURRENCES = np.iinfo(np.uint32).max

_CLEANED_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>"


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    *,
    sketch_depth: int = 3,
    counters_per_window: float = 4.0,
    block_bytes: int | None = None,
) -> DataFrame:
    """Remove duplicate passages, returning `doc_id`, `n_words`, `n_removed`, `removed` and `kept_text` for each row.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it lies
    in a window of `window_words` words that also occurs elsewhere in the input, in the same text or
    another. All occurrences are removed, including the first. `removed` lists the spans of removed word
    positions, and `kept_text` joins the remaining words with single spaces. Null texts have no words,
    texts shorter than a window keep all their words, and duplicate rows count as separate occurrences.

    The other parameters affect performance only. Each of the sketch's `sketch_depth` rows has
    `counters_per_window` counters per window; the defaults give a false positive rate of about 1%.
    `block_bytes` defaults to 4 MB, and grows to 256 MB at 100 TB so that a block still has
    hundreds of windows for each shard. A task needs about 25 times a block's size in memory.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    texts = select_keyed_texts(docs)
    total_bytes = texts.selectExpr(
        f"coalesce(sum(octet_length(text) + {_ROW_BYTES}L), 0)"
    ).first()[0]
    block_bytes = block_bytes or max(_MIN_BLOCK_BYTES, math.isqrt(total_bytes * 400))
    num_blocks = max(
        math.ceil(total_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    tasks = _DedupTasks(
        window_words,
        math.ceil(num_blocks / _BLOCKS_PER_SHARD),
        sketch_depth,
        counters_per_window,
    )

    bucketed = texts.selectExpr(
        f"pmod(xxhash64(doc_id, text_key), {num_blocks}) AS block",
        "doc_id",
        "binary(text) AS text",
    )
    # All three passes reuse this shuffle.
    by_block = aggregate(
        bucketed.repartition("block"), bucketed.columns, "count(*) AS repeats"
    ).groupBy("block")

    sketches = by_block.applyInArrow(
        lambda rows: tasks.sketch(rows), "shard bigint, block bigint, entries binary"
    )
    estimates = sketches.groupBy("shard").applyInArrow(
        lambda parts: tasks.merge(parts), "shard bigint, block bigint, twice binary"
    )
    candidates = by_block.cogroup(estimates.groupBy("block")).applyInArrow(
        lambda rows, block_estimates: tasks.digest_suspects(rows, block_estimates),
        "shard bigint, block bigint, digests binary, places binary, suspects binary",
    )
    verification = candidates.groupBy("shard").applyInArrow(
        _find_false_positives, "block bigint, singles binary, suspects binary"
    )
    cleaned = by_block.cogroup(verification.groupBy("block")).applyInArrow(
        lambda rows, results: tasks.remove(rows, results),
        f"{_CLEANED_SCHEMA}, kept binary, repeats bigint",
    )
    exploded = cleaned.selectExpr("*", "explode(sequence(1, repeats))")
    return exploded.selectExpr(
        "doc_id", "n_words", "n_removed", "removed", "string(kept) AS kept_text"
    )


class _WindowBatch(NamedTuple):
    """A batch of rows tokenized by `split_words`, with each window's row, first word and position in the block."""

    rows: pa.Table
    spaced: bytes
    words: np.ndarray
    bounds: np.ndarray
    owners: np.ndarray
    firsts: np.ndarray
    places: slice


class _DedupTasks(NamedTuple):
    """The per-block and per-shard deduplication steps that run on executors."""

    window: int
    shards: int
    depth: int
    counters_per_window: float

    def sketch(self, rows: pa.Table) -> pa.Table:
        """Build a block's sparse sketch per shard. Each entry has 31 hash bits and one bit for a count above one."""
        cells, in_duplicate_row = self._cells(rows)
        unique_cells, counts = np.unique(
            np.concatenate([cells, cells[in_duplicate_row]]), return_counts=True
        )
        shards, offsets = _group_sorted_keys(unique_cells >> 31)
        entries = to_binary_array(
            (unique_cells << 1 | (counts > 1)).astype(np.uint32), offsets
        )
        return pa.table(
            {
                "shard": shards,
                "block": pa.repeat(rows["block"][0], len(shards)),
                "entries": entries,
            }
        )

    def merge(self, parts: pa.Table) -> pa.Table:
        """Merge one shard's partial sketches and flag the entries whose minimum counter is at least two."""
        data, offsets = to_byte_buffer(parts["entries"])
        entries = data.view(np.uint32)
        width = np.uint64(len(entries) * self.counters_per_window + 1)
        counts = (entries & 1) + 1
        is_candidate = np.ones(len(entries), bool)
        for row in range(1, self.depth + 1):
            slots = (
                ((entries >> 1) * np.uint64(pow(HASH_BASE, row, 1 << 64)) >> 32) * width
                >> 32
            ).view(np.int64)
            counters = np.zeros(width, np.uint32)
            np.add.at(counters, slots, counts)
            is_candidate &= counters.take(slots) > 1
        flags = [
            np.packbits(is_candidate[start:end]).tobytes()
            for start, end in pairwise(offsets // entries.itemsize)
        ]
        return parts.select(["shard", "block"]).append_column(
            "twice", pa.array(flags, pa.binary())
        )

    def digest_suspects(self, rows: pa.Table, estimates: pa.Table) -> pa.Table:
        """Return the digest and position of each distinct candidate window, grouped by shard.

        An extra row holds the block's candidate bitmap, so the final pass does not need to rehash the windows.
        """
        cells, in_duplicate_row = self._cells(rows)
        is_candidate = _flag_candidate_duplicates(cells, estimates)
        digest_buffer = bytearray()
        for batch in self._runs(rows):
            starts = batch.firsts[is_candidate[batch.places]]
            for start, end in zip(
                batch.words[starts].tolist(),
                batch.words[starts + self.window].tolist(),
                strict=True,
            ):
                digest_buffer += blake2b(
                    batch.spaced[start:end], digest_size=_DIGEST_BYTES
                ).digest()
        digests, codes = _distinct_digests(np.frombuffer(digest_buffer, np.uint8))
        positions = np.zeros(len(digests), np.uint32)
        positions[codes] = np.flatnonzero(is_candidate)
        positions[np.bincount(codes, 1 + in_duplicate_row[is_candidate]) > 1] = (
            _MULTIPLE_OCCURRENCES
        )

        digest_shards = (digests[:, 0] % np.uint64(self.shards)).view(np.int64)
        order = np.argsort(digest_shards)
        block = rows["block"][0]
        shards, offsets = _group_sorted_keys(digest_shards[order])
        offsets = np.append(offsets, offsets[-1])
        return pa.table(
            {
                "shard": np.append(shards, block.as_py() % self.shards),
                "block": pa.repeat(block, len(shards) + 1),
                "digests": to_binary_array(digests[order].ravel(), 2 * offsets),
                "places": to_binary_array(positions[order], offsets),
                "suspects": [None] * len(shards)
                + [np.packbits(is_candidate).tobytes()],
            }
        )

    def remove(self, rows: pa.Table, verification: pa.Table) -> pa.Table:
        """Remove the words covered by confirmed duplicate windows from the block's documents."""
        is_duplicate = np.unpackbits(
            to_byte_buffer(verification["suspects"].drop_null())[0]
        ).view(bool)
        is_duplicate[to_byte_buffer(verification["singles"])[0].view(np.uint32)] = False
        return pa.concat_tables(
            self._cut(batch, batch.firsts[is_duplicate[batch.places]])
            for batch in self._runs(rows)
        )

    def _runs(self, rows: pa.Table) -> Iterator[_WindowBatch]:
        """Yield the block's batches in a deterministic order, so a window's position identifies it across passes."""
        order = pc.sort_indices(rows, [("doc_id", "ascending"), ("text", "ascending")])
        position = 0
        for batch_slice in iter_batch_slices(
            pc.binary_length(rows["text"]).take(order)
        ):
            batch = rows.take(order[batch_slice])
            text, word_offsets, row_offsets = split_words(batch["text"].to_pylist())
            row_ids, starts = expand_ranges(
                row_offsets[:-1], row_offsets[1:] - self.window + 1
            )
            yield _WindowBatch(
                batch,
                text,
                word_offsets,
                row_offsets,
                row_ids,
                starts,
                slice(position, position + len(starts)),
            )
            position += len(starts)

    def _cells(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's shard and 31 hash bits packed into one integer, and whether its row is duplicated."""
        cells, in_duplicate_row = [], []
        for batch in self._runs(rows):
            word_hashes = hash_spans(
                np.frombuffer(batch.spaced, np.uint8), batch.words[:-1], batch.words[1:]
            )
            hashes = hash_spans(word_hashes, batch.firsts, batch.firsts + self.window)
            cells.append(
                (
                    ((hashes >> 32) * np.uint64(self.shards)) >> 32 << 31
                    | hashes & 0x7FFFFFFF
                ).view(np.int64)
            )
            in_duplicate_row.append(
                (batch.rows["repeats"].to_numpy() > 1)[batch.owners]
            )
        return np.concatenate(cells), np.concatenate(in_duplicate_row)

    def _cut(self, batch: _WindowBatch, window_starts: np.ndarray) -> pa.Table:
        count = len(batch.words)
        deltas = np.bincount(window_starts, minlength=count) - np.bincount(
            window_starts + self.window, minlength=count
        )
        covered = np.cumsum(deltas)[:-1] > 0
        extends_span = np.concatenate([[False], covered[1:] & covered[:-1], [False]])[
            :count
        ]
        extends_span[batch.bounds] = False
        starts = np.flatnonzero(covered & ~extends_span[:-1])
        ends = np.flatnonzero(covered & ~extends_span[1:]) + 1
        row_starts = batch.bounds[np.searchsorted(batch.bounds, starts, "right") - 1]
        spans = pa.StructArray.from_arrays(
            [starts - row_starts, ends - row_starts], ["start", "end"]
        )

        word_lengths = np.diff(batch.words)
        kept_text = np.frombuffer(batch.spaced, np.uint8)[
            np.repeat(~covered, word_lengths)
        ].tobytes()
        kept_offsets = lengths_to_offsets(
            segment_sums(word_lengths * ~covered, batch.bounds)
        )
        return pa.table(
            {
                "doc_id": batch.rows["doc_id"],
                "n_words": np.diff(batch.bounds),
                "n_removed": segment_sums(covered, batch.bounds),
                "removed": pa.ListArray.from_arrays(
                    np.searchsorted(starts, batch.bounds).astype(np.int32), spans
                ),
                "kept": pa.array(
                    [
                        kept_text[start:end][:-1]
                        for start, end in pairwise(kept_offsets)
                    ],
                    pa.binary(),
                ),
                "repeats": batch.rows["repeats"],
            }
        )


def _flag_candidate_duplicates(cells: np.ndarray, estimates: pa.Table) -> np.ndarray:
    """Return a mask of candidate windows. Each shard's flags are in the same order as the block's sketch entries."""
    unique_cells, codes = np.unique(cells, return_inverse=True)
    shard_sizes = np.diff(_group_sorted_keys(unique_cells >> 31)[1])
    data, offsets = to_byte_buffer(estimates.sort_by("shard")["twice"])
    _, bit_indices = expand_ranges(8 * offsets[:-1], 8 * offsets[:-1] + shard_sizes)
    return np.unpackbits(data).view(bool)[bit_indices][codes]


def _find_false_positives(parts: pa.Table) -> pa.Table:
    """Group one shard's candidates by digest and return the positions of those that occur only once."""
    _, codes = _distinct_digests(to_byte_buffer(parts["digests"])[0])
    data, offsets = to_byte_buffer(parts["places"])
    positions = data.view(np.uint32)
    is_unique = (np.bincount(codes)[codes] == 1) & (positions != _MULTIPLE_OCCURRENCES)
    false_positives = to_binary_array(
        positions[is_unique],
        lengths_to_offsets(is_unique)[offsets // positions.itemsize],
    )
    return pa.table(
        {
            "block": parts["block"],
            "singles": false_positives,
            "suspects": parts["suspects"],
        }
    )


def _distinct_digests(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode concatenated digests into distinct uint64 pairs and an index for each input digest."""
    digests = to_binary_array(
        data, np.arange(0, len(data) + 1, _DIGEST_BYTES)
    ).dictionary_encode()
    return (
        to_byte_buffer(digests.dictionary)[0].view(np.uint64).reshape(-1, 2),
        digests.indices.to_numpy(),
    )


def _group_sorted_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and group offsets of a sorted array of non-negative integers."""
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.append(starts, len(keys))
