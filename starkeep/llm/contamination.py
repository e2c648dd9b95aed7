"""Benchmark decontamination: find approximate matches of benchmark items in documents.

An item that allows k edits is split into k + 1 pieces, so any match must contain at least one piece
unchanged. Pieces are looked up by hash at every word position of every document. Each hit is then
verified by computing the exact edit distance with the bit-parallel algorithm of Myers (1999).

An edit inserts, deletes or replaces one word. A word is a sequence of letters and digits, or a single
ideograph. Comparison ignores case, Unicode normalisation form, punctuation and whitespace.

The plan depends on the benchmark size. A small benchmark is sent to the tasks as an in-memory index.
A large one remains a DataFrame, and its pieces are joined with the corpus positions that pass a
bounded-size Bloom filter. The joins are salted to avoid skew when an item occurs in many documents.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, sha2, size, unhex

from starkeep.llm.arrays import (
    lengths_to_offsets,
    character_table,
    expand_ranges,
    apply_in_batches,
    apply_in_text_batches,
    hash_spans,
    hash_tokens,
)
from starkeep.llm.rows import (
    salted_join,
    text_or_empty,
    select_keyed_texts,
    exclude_documents,
)
from starkeep.operators.joins import broadcast_if_small
from starkeep.runtime.frames import aggregate
from starkeep.runtime.scratch import pin, checkpoint_with_metrics

ERROR_RATE = 0.2
MIN_WORDS = 5
MAX_INDEX_CHARS = 1 << 23

# Maximum length of an anchor, the prefix used to look up a piece. This limits the n-gram lengths to scan.
_ANCHOR_WORDS = 6
_MATCH_ARROW_TYPE = pa.struct(
    {"distance": pa.int64(), "item_id": pa.int64(), "end_word": pa.int64()}
)
_MATCHES_SCHEMA = "array<struct<distance: bigint, item_id: bigint, end_word: bigint>>"
_DOCUMENT_KEY = ["doc_id", "text_key"]
# Per-item overhead in the size estimate, so a benchmark with many tiny items is not treated as small.
_ITEM_CHARS = 32
# The Bloom filter has one 64-bit cell per piece, up to 32 MB. Each piece sets three bits, indexed by its hash at these shifts.
_MAX_FILTER_CELLS = 1 << 22
_BIT_SHIFTS = (0, 6, 12)


class _ItemPieces(NamedTuple):
    """Word hashes and edit budgets for a batch of items, plus each piece's item, offset, anchor length and anchor hash."""

    words: np.ndarray
    bounds: np.ndarray
    budgets: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray


_ItemSplitter = Callable[[Sequence[str]], _ItemPieces]


class _Benchmark(NamedTuple):
    """Deduplicated, checkpointed items with their estimated size, splitter and character tables for tokenisation."""

    items: DataFrame
    chars: int
    cut: _ItemSplitter
    tables: Sequence[np.ndarray]


class _BenchmarkIndex(NamedTuple):
    """In-memory index of a small benchmark. Pieces are sorted by hash, and `present` is a bitmap of hash prefixes."""

    item_ids: list[int | None]
    words: np.ndarray
    bounds: np.ndarray
    budgets: np.ndarray
    piece_lengths: list[int]
    piece_hashes: np.ndarray
    piece_items: np.ndarray
    piece_offsets: np.ndarray
    present: np.ndarray


def find_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    *,
    error_rate: float = ERROR_RATE,
    min_words: int = MIN_WORDS,
    max_index_chars: int = MAX_INDEX_CHARS,
) -> DataFrame:
    """Return `doc_id`, `text_key` and `matches` for each document, with matches sorted by distance, then item id.

    `items` must have `item_id` and `text` columns. An item of n words matches if a span of the document
    is within `floor(n * error_rate)` edits of it. Each match holds the minimum edit `distance`, the
    `item_id` and `end_word`, the exclusive end offset in words of the first span at that distance.

    Null items never match. Neither do items shorter than `min_words` words, since short phrases occur
    by chance. `matches` is empty for null or empty documents, and for all documents if there are no
    items. Duplicate items and duplicate documents are counted once.

    `max_index_chars` selects the execution plan and does not affect the result. For benchmarks up to
    that size, documents are scanned once and are not shuffled. For larger ones, documents are scanned
    twice regardless of the item count, and no items are collected to the driver.
    """
    benchmark = _prepare_benchmark(items, error_rate, min_words)
    if benchmark.chars > max_index_chars:
        return _find_by_joins(select_keyed_texts(docs), benchmark)
    matches_expr = (
        "sort_array(array_distinct(flatten(collect_set(matches)))) AS matches"
    )
    return aggregate(
        select_keyed_texts(docs).withColumn(
            "matches", _find_by_index(col("text"), benchmark)
        ),
        _DOCUMENT_KEY,
        matches_expr,
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    *,
    error_rate: float = ERROR_RATE,
    min_words: int = MIN_WORDS,
    max_index_chars: int = MAX_INDEX_CHARS,
) -> DataFrame:
    """Return the rows for which `find_benchmark_matches` finds no match, preserving duplicates and all columns.

    For benchmarks up to `max_index_chars`, this is a single pass with no shuffle, however many rows are dropped.
    """
    benchmark = _prepare_benchmark(items, error_rate, min_words)
    if benchmark.chars > max_index_chars:
        return exclude_documents(
            docs,
            _find_by_joins(select_keyed_texts(docs), benchmark).filter(
                "size(matches) > 0"
            ),
        )
    return docs.filter(size(_find_by_index(text_or_empty(docs), benchmark)) == 0)


def closest_stretch(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to any span of `text`, and the end offset of the first such span.

    Uses Myers' algorithm, which stores one column of the distance matrix as two bit vectors: the positive
    and negative vertical deltas (`vp`, `vn`). `hp` and `hn` are the horizontal deltas, and `d0` marks
    zero diagonal deltas.
    """
    symbol_masks: dict[int, int] = defaultdict(int)
    for pos, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << pos
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vp, vn, distance = full_mask, 0, len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        d0 = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp, hn = (vn | ~(d0 | vp)) & full_mask, d0 & vp
        distance += (hp >> last_bit) - (hn >> last_bit)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = d0 & hp << 1 & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


def _prepare_benchmark(
    items: DataFrame, error_rate: float, min_words: int
) -> _Benchmark:
    if not 0 <= error_rate < 1 or min_words < 1:
        raise ValueError(
            "error_rate must be at least 0 and below 1, and min_words at least 1"
        )
    tables = character_table(r"[\p{L}\p{M}\p{N}]"), character_table(r"\p{Ideographic}")
    distinct_items = items.select(
        items["item_id"].cast("bigint").alias("item_id"),
        text_or_empty(items).alias("text"),
    ).distinct()
    checkpointed, metrics = checkpoint_with_metrics(
        distinct_items, chars=f"coalesce(sum(length(text) + {_ITEM_CHARS}L), 0)"
    )
    splitter = partial(_cut, error_rate=error_rate, min_words=min_words, tables=tables)
    return _Benchmark(checkpointed, metrics["chars"], splitter, tables)


def _find_by_index(text: Column, benchmark: _Benchmark) -> Column:
    """Return each text's matches in no particular order. Collects the benchmark to the driver, so it must be small."""
    rows = benchmark.items.collect()
    index = _build_index(
        [row.item_id for row in rows], benchmark.cut([row.text for row in rows])
    )
    return apply_in_text_batches(
        partial(_search_index, index=index, tables=benchmark.tables),
        _MATCHES_SCHEMA,
        text,
    )


def _find_by_joins(texts: DataFrame, benchmark: _Benchmark) -> DataFrame:
    """Run the join-based plan of `find_benchmark_matches`. Items with identical text are searched for only once."""
    items, _, splitter, tables = benchmark
    keyed_items = items.withColumn("item", unhex(sha2("text", 256)))
    parts_schema = "pattern array<bigint>, budget bigint, pieces array<struct<anchor: bigint, skip: bigint, length: bigint>>"
    parts = apply_in_text_batches(
        partial(_build_item_patterns, cut=splitter), parts_schema, col("text")
    ).alias("parts")
    patterns = pin(
        keyed_items.select("item", "text")
        .distinct()
        .select("item", parts)
        .select("item", "parts.*")
    )
    pieces = patterns.selectExpr(
        "item", "size(pattern) AS n_words", "budget", "inline(pieces)"
    )

    piece_count, lengths = pieces.selectExpr("count(*)", "collect_set(length)").first()
    prefilter = partial(
        _prefilter_anchors,
        cells=_build_bloom_filter(pieces, piece_count),
        lengths=sorted(lengths),
        tables=tables,
    )
    candidate_anchors = apply_in_text_batches(
        prefilter, "array<struct<anchor: bigint, place: bigint>>", col("text")
    )
    doc_anchors = pin(texts.select(*_DOCUMENT_KEY, candidate_anchors.alias("likely")))
    hits = salted_join(
        doc_anchors.selectExpr(*_DOCUMENT_KEY, "inline(likely)"), pieces, "anchor"
    )
    span_exprs = (
        "greatest(place - skip - budget, 0) AS start",
        "place - skip + n_words + budget AS reach",
    )
    spans, metrics = checkpoint_with_metrics(
        hits.selectExpr(*_DOCUMENT_KEY, "item", *span_exprs).distinct(),
        count="count(*)",
    )

    candidate_docs = texts.join(
        *_prepare_document_join(
            broadcast_if_small(spans.select(_DOCUMENT_KEY), metrics["count"])
        ),
        "left_semi",
    )
    words = apply_in_text_batches(
        partial(_hash_words, tables=tables), "array<bigint>", col("text")
    )
    doc_spans = (
        candidate_docs.distinct()
        .select(*_DOCUMENT_KEY, words.alias("words"))
        .join(*_prepare_document_join(spans))
    )
    candidate_spans = doc_spans.selectExpr(
        *_DOCUMENT_KEY,
        "item",
        "start",
        "slice(words, start + 1, reach - start) AS stretch",
    )
    scored_spans = salted_join(
        candidate_spans, patterns.drop("pieces"), "item", same_keys=spans
    ).withColumn(
        "closest",
        apply_in_batches(
            _verify_candidates,
            "distance bigint, until bigint",
            [col("stretch"), col("pattern")],
            pc.list_value_length,
        ),
    )
    best_match_expr = (
        "min(struct(closest.distance, start + closest.until AS end_word)) AS best"
    )
    verified_matches = aggregate(
        scored_spans, [*_DOCUMENT_KEY, "item", "budget"], best_match_expr
    ).filter("best.distance <= budget")
    matches_expr = "sort_array(collect_set(struct(best.distance, item_id, best.end_word))) AS matches"
    matched_docs = aggregate(
        verified_matches.join(keyed_items.select("item", "item_id"), "item"),
        _DOCUMENT_KEY,
        matches_expr,
    )
    all_docs = (
        doc_anchors.select(_DOCUMENT_KEY)
        .distinct()
        .join(*_prepare_document_join(matched_docs), "left")
    )
    return all_docs.select(
        *_DOCUMENT_KEY,
        coalesce("matches", array()).cast(_MATCHES_SCHEMA).alias("matches"),
    )


def _prepare_document_join(rows: DataFrame) -> tuple[DataFrame, Column]:
    """Return the right side and condition for a join on the document key, null-safe on `doc_id`."""
    renamed = rows.withColumnsRenamed({"doc_id": "their_id", "text_key": "their_key"})
    return renamed, expr("doc_id <=> their_id AND text_key = their_key")


def _build_bloom_filter(pieces: DataFrame, count: int) -> np.ndarray:
    cells = np.zeros(min(count + 1, _MAX_FILTER_CELLS), np.int64)
    bits_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(anchor, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    cell_expr = f"shiftrightunsigned(anchor, 32) * {len(cells)} div {1 << 32} AS cell"
    nonzero_cells = aggregate(
        pieces, [cell_expr], f"bit_or({bits_expr}) AS bits"
    ).toArrow()
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return cells.view(np.uint64)


def _to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _hash_words(texts: Sequence[str], tables: Sequence[np.ndarray]) -> pa.Array:
    words, bounds = _words(texts, tables)
    return _to_list_array(bounds, words.view(np.int64))


def _build_item_patterns(texts: Sequence[str], cut: _ItemSplitter) -> pa.Array:
    words, bounds, budgets, item_indices, offsets, lengths, hashes = cut(texts)
    pieces = pa.StructArray.from_arrays(
        [hashes.view(np.int64), offsets, lengths], ["anchor", "skip", "length"]
    )
    pieces_by_item = _to_list_array(
        lengths_to_offsets(np.bincount(item_indices, minlength=len(texts))), pieces
    )
    patterns = _to_list_array(bounds, words.view(np.int64))
    return pa.StructArray.from_arrays(
        [patterns, budgets, pieces_by_item], ["pattern", "budget", "pieces"]
    )


def _prefilter_anchors(
    texts: Sequence[str],
    cells: np.ndarray,
    lengths: Sequence[int],
    tables: Sequence[np.ndarray],
) -> pa.Array:
    """For each text, return the hash and position of every word n-gram that passes the Bloom filter."""
    words, bounds = _words(texts, tables)
    hits = [np.zeros((3, 0), np.int64)]
    for text_indices, positions, hashes in _iter_anchors(words, bounds, lengths):
        probed_cells = cells.take(_hashes_to_slots(hashes, len(cells)))
        is_hit = np.all(
            [probed_cells >> (hashes >> shift & 63) & 1 for shift in _BIT_SHIFTS],
            axis=0,
        )
        hits.append(
            [text_indices[is_hit], hashes[is_hit].view(np.int64), positions[is_hit]]
        )
    text_indices, anchors, positions = np.hstack(hits)
    order = np.argsort(text_indices, kind="stable")
    candidates = pa.StructArray.from_arrays(
        [anchors[order], (positions - bounds[text_indices])[order]], ["anchor", "place"]
    )
    return _to_list_array(
        lengths_to_offsets(np.bincount(text_indices, minlength=len(texts))), candidates
    )


def _verify_candidates(spans: pa.Array, patterns: pa.Array) -> pa.Array:
    inputs = (
        (words.values.to_numpy().tolist() for words in column)
        for column in (patterns, spans)
    )
    return pa.array(
        list(map(closest_stretch, *inputs)),
        pa.struct({"distance": pa.int64(), "until": pa.int64()}),
    )


def _words(
    texts: Sequence[str], tables: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    return hash_tokens(
        [unicodedata.normalize("NFKC", text).casefold() for text in texts], *tables
    )


def _hashes_to_slots(hashes: np.ndarray, num_slots: int) -> np.ndarray:
    return (((hashes >> 32) * np.uint64(num_slots)) >> 32).view(np.int64)


def _cut(
    texts: Sequence[str],
    error_rate: float,
    min_words: int,
    tables: Sequence[np.ndarray],
) -> _ItemPieces:
    """Split each item into k + 1 pieces, where k is its edit budget."""
    words, bounds = _words(texts, tables)
    lengths = np.diff(bounds)
    budgets = np.floor(lengths * error_rate + 1e-9).astype(np.int64)
    item_idx, piece_idx = expand_ranges(
        np.zeros_like(budgets), np.where(lengths >= min_words, budgets + 1, 0)
    )
    offsets, ends = (
        (piece_idx + step) * lengths[item_idx] // (budgets[item_idx] + 1)
        for step in (0, 1)
    )
    anchor_lengths = np.minimum(ends - offsets, _ANCHOR_WORDS)
    hashes = hash_spans(
        words, bounds[item_idx] + offsets, bounds[item_idx] + offsets + anchor_lengths
    )
    return _ItemPieces(
        words, bounds, budgets, item_idx, offsets, anchor_lengths, hashes
    )


def _iter_anchors(
    words: np.ndarray, bounds: np.ndarray, lengths: Sequence[int]
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each length, yield the text indices, positions and hashes of all word n-grams of that length."""
    for length in lengths:
        text_indices, positions = expand_ranges(bounds[:-1], bounds[1:] - length + 1)
        yield text_indices, positions, hash_spans(words, positions, positions + length)


def _build_index(item_ids: list[int | None], pieces: _ItemPieces) -> _BenchmarkIndex:
    words, bounds, budgets, item_indices, offsets, lengths, hashes = pieces
    present = np.zeros(32 * len(hashes) + 1, bool)
    present[_hashes_to_slots(hashes, len(present))] = True
    order = np.argsort(hashes)
    piece_fields = (
        np.unique(lengths).tolist(),
        hashes[order],
        item_indices[order],
        offsets[order],
    )
    return _BenchmarkIndex(item_ids, words, bounds, budgets, *piece_fields, present)


def _find_candidate_spans(
    words: np.ndarray, bounds: np.ndarray, index: _BenchmarkIndex
) -> list[list[int]]:
    """Return `[text_idx, item_idx, start, end]` for the spans around piece hits, merging overlapping spans."""
    hits = [np.zeros((4, 0), np.int64)]
    for text_indices, positions, hashes in _iter_anchors(
        words, bounds, index.piece_lengths
    ):
        candidates = np.flatnonzero(
            index.present.take(_hashes_to_slots(hashes, len(index.present)))
        )
        hit_idx, piece_idx = expand_ranges(
            *(
                np.searchsorted(index.piece_hashes, hashes[candidates], side)
                for side in ("left", "right")
            )
        )
        text_idx = text_indices[candidates[hit_idx]]
        item_idx = index.piece_items[piece_idx]
        aligned_starts = positions[candidates[hit_idx]] - index.piece_offsets[piece_idx]
        budgets = index.budgets[item_idx]
        span_ends = (
            aligned_starts
            + index.bounds[item_idx + 1]
            - index.bounds[item_idx]
            + budgets
        )
        hits.append(
            [
                text_idx,
                item_idx,
                np.maximum(aligned_starts - budgets, bounds[text_idx]),
                np.minimum(span_ends, bounds[text_idx + 1]),
            ]
        )

    spans: list[list[int]] = []
    for text_idx, item_idx, start, end in np.unique(np.hstack(hits).T, axis=0).tolist():
        if spans and spans[-1][:2] == [text_idx, item_idx] and start <= spans[-1][3]:
            spans[-1][3] = max(spans[-1][3], end)
        else:
            spans.append([text_idx, item_idx, start, end])
    return spans


def _search_index(
    texts: Sequence[str], index: _BenchmarkIndex, tables: Sequence[np.ndarray]
) -> pa.Array:
    words, bounds = _words(texts, tables)
    best_matches: list[dict[int, tuple]] = [{} for _ in texts]
    for text_idx, item_idx, start, end in _find_candidate_spans(words, bounds, index):
        pattern = index.words[index.bounds[item_idx] : index.bounds[item_idx + 1]]
        distance, match_end = closest_stretch(
            pattern.tolist(), words[start:end].tolist()
        )
        if (
            distance
            < best_matches[text_idx].get(item_idx, [index.budgets[item_idx] + 1])[0]
        ):
            best_matches[text_idx][item_idx] = (
                distance,
                index.item_ids[item_idx],
                start + match_end - bounds[text_idx],
            )
    return pa.array(
        [list(matches.values()) for matches in best_matches],
        pa.list_(_MATCH_ARROW_TYPE),
    )
