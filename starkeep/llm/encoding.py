"""Byte-level BPE encoding in overlapping chunks, and decoding.

Long texts are split into chunks that are pre-tokenised and encoded by separate tasks. A chunk may
start mid-word, so its first piece boundaries may be wrong. Because the split pattern has no
lookbehind, adjacent chunks that agree on one boundary also agree on all later ones. Both chunks
derive the same candidate split point from their overlap, the earlier chunk validates it, and each
encodes the pieces on its own side.

Texts that fit in a single chunk need no split point and are encoded without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length

from starkeep.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    apply_in_batches,
    apply_in_text_batches,
    to_byte_buffer,
    to_python_strings,
)
from starkeep.llm.bpe import (
    ENCODING_BATCH_BYTES,
    Vocabulary,
    encode_pieces,
    pretokenize,
)
from starkeep.llm.rows import select_keyed_texts
from starkeep.runtime.frames import aggregate

CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 512

_CHUNK_SCHEMA = "ids array<int>, synced boolean"
_RESULT_SCHEMA = "ids array<int>, decoded binary"


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
    *,
    round_trip: bool = False,
) -> DataFrame:
    """Return `doc_id` and token `ids` for every row, including duplicates. Null and empty texts produce no tokens.

    Regardless of chunk size, the result equals encoding the whole text at once without special tokens.
    If adjacent chunks fail to resynchronise, for example when one word spans the entire overlap, the
    text is re-encoded without chunking.

    With `round_trip`, a `decoded` column holds the result of applying `decode` to the final ids. It is
    computed in the same task to avoid sending the ids to a second Python worker.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("overlap_chars must be positive and at most chunk_chars")
    encoder = _Encoder(vocabulary, overlap_chars, round_trip)
    texts = select_keyed_texts(docs)
    is_long = octet_length("text") > chunk_chars

    encoded_chunk = apply_in_text_batches(
        encoder.chunks,
        _CHUNK_SCHEMA,
        col("core"),
        col("ahead"),
        col("number"),
        limit=ENCODING_BATCH_BYTES,
    )
    reassembled = aggregate(
        _split_into_chunks(
            texts.filter(is_long), chunk_chars, overlap_chars
        ).withColumn("part", encoded_chunk),
        ["doc_id", "digest", "repeats"],
        "flatten(sort_array(collect_list(struct(number, part.ids))).ids) AS ids",
        "bool_and(part.synced) AS synced",
    )
    finalized = reassembled.withColumn(
        "result",
        _apply_in_token_batches(
            encoder.finish, _RESULT_SCHEMA, col("ids"), col("synced")
        ),
    )
    long_docs = finalized.selectExpr(
        "doc_id", "result", "explode(sequence(1, repeats))"
    )
    encoded_text = apply_in_text_batches(
        encoder.single_chunks, _RESULT_SCHEMA, col("text"), limit=ENCODING_BATCH_BYTES
    )
    short_docs = texts.filter(~is_long).withColumn("result", encoded_text)
    columns = (
        ["doc_id", "result.ids", "result.decoded"]
        if round_trip
        else ["doc_id", "result.ids"]
    )
    return short_docs.select(columns).union(long_docs.select(columns))


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to their concatenated raw bytes, which may not be valid UTF-8.

    A null array decodes to empty bytes. An unknown id raises an error.
    """
    return _apply_in_token_batches(partial(_decode, vocabulary), "binary", ids)


class _Encoder(NamedTuple):
    """Executor-side encoding steps for batches of chunks or reassembled texts."""

    vocabulary: Vocabulary
    overlap: int
    round_trip: bool

    def chunks(
        self, cores: Sequence[str], lookaheads: pa.Array, chunk_indices: pa.Array
    ) -> pa.StructArray:
        """Return the token ids between each chunk's two split points, and whether both are valid piece boundaries."""
        segments, segment_boundaries, synced = [], [], []
        for core, lookahead, chunk_idx in zip(
            cores, to_python_strings(lookaheads), chunk_indices.to_pylist(), strict=True
        ):
            chunk = core + lookahead
            boundaries = pretokenize(self.vocabulary, chunk)
            start = self._seam(core[: self.overlap]) if chunk_idx else 0
            end = len(core) + (self._seam(lookahead) if lookahead else 0)
            synced.append(
                (not chunk_idx or start in boundaries)
                and (not lookahead or end in boundaries[:-2])
            )
            segments.append(chunk[start:end])
            segment_boundaries.append(
                np.unique(boundaries.clip(start, end)) - start
                if chunk_idx or lookahead
                else boundaries
            )
        ids = encode_pieces(self.vocabulary, segments, segment_boundaries)
        return pa.StructArray.from_arrays([ids, synced], ["ids", "synced"])

    def finish(self, ids: pa.Array, synced: pa.Array) -> pa.StructArray:
        """Re-encode texts whose chunks failed to resynchronise, and decode the result if `round_trip` is set.

        The encoded segments still cover such a text exactly, so decoding their ids recovers it.
        """
        if synced.false_count:
            texts = to_python_strings(
                _decode(self.vocabulary, pc.if_else(synced, None, ids))
            )
            reencoded = encode_pieces(
                self.vocabulary,
                texts,
                [pretokenize(self.vocabulary, text) for text in texts],
            )
            ids = pc.if_else(synced, ids, reencoded.cast(ids.type))
        decoded = (
            _decode(self.vocabulary, ids)
            if self.round_trip
            else pa.nulls(len(ids), pa.binary())
        )
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    def single_chunks(self, texts: Sequence[str]) -> pa.StructArray:
        return self.finish(
            *self.chunks(
                texts, pa.repeat("", len(texts)), pa.repeat(0, len(texts))
            ).flatten()
        )

    def _seam(self, overlap: str) -> int:
        """Return the overlap's middle boundary as the split point, ignoring the last two as possible truncation artefacts."""
        boundaries = pretokenize(self.vocabulary, overlap)[:-2]
        return boundaries[len(boundaries) // 2] if len(boundaries) else 0


def _split_into_chunks(
    texts: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Return one row per chunk, with its `core` text and its lookahead into the next chunk (`ahead`).

    The shuffle that distributes the chunks also deduplicates rows, counting them in `repeats`.
    """
    cores_expr = f"regexp_extract_all(text, '(?s).{{1,{chunk_chars}}}+', 0) AS cores"
    chunk_expr = f"struct(number, core, left(coalesce(get(cores, number + 1), ''), {overlap_chars}) AS ahead)"
    chunks = texts.selectExpr(
        "doc_id", "sha2(text, 256) AS digest", cores_expr
    ).selectExpr(
        "doc_id", "digest", f"inline(transform(cores, (core, number) -> {chunk_expr}))"
    )
    return aggregate(chunks, chunks.columns, "count(*) AS repeats")


def _decode(vocabulary: Vocabulary, ids: pa.Array) -> pa.Array:
    tokens = vocabulary.tokens.take(ids.flatten())
    if tokens.null_count:
        raise ValueError("an id is null or not in the vocabulary")
    data, offsets = to_byte_buffer(tokens)
    return to_binary_array(
        data,
        offsets[lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())],
    )


def _apply_in_token_batches(
    func: Callable[..., pa.Array], return_type: str, *columns: Column
) -> Column:
    return apply_in_batches(func, return_type, columns, pc.list_value_length)
