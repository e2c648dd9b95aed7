"""Byte-level BPE vocabulary and the executor-side encoding steps: pre-tokenisation and merging."""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Mapping, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken

from starkeep.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    character_table,
    to_byte_buffer,
)

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenisation regex for the default ranks file.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Encoding uses larger batches than other steps because each distinct piece is merged only once per batch.
ENCODING_BATCH_BYTES = 1 << 21

_NO_MERGE = np.iinfo(np.int32).max
_LONG_PIECE_BYTES = 32


class Vocabulary(NamedTuple):
    """Lookup tables for BPE encoding and decoding.

    `tokens[id]` holds a token's bytes. Two ids merge into `merged[i]` if `pairs[i]` equals
    `left * len(tokens) + right`.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    pattern: regex.Pattern
    too_new: np.ndarray


def load_vocabulary(
    path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Load a `.tiktoken` ranks file, by default the 50k file in `TOKENIZER_DIR`. Only the driver needs the file."""
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
        .read_bytes()
        .splitlines()
    )
    return make_vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)},
        pattern,
    )


def make_vocabulary(
    ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Build a vocabulary that uses the ranks as token ids.

    `ranks` must include all 256 single-byte tokens, and `pattern` must not use lookbehind.
    """
    tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    merges = {}
    for token, rank in ranks.items():
        tokens[rank] = token
        for split in range(1, len(token)):
            if token[:split] in ranks and token[split:] in ranks:
                merges[ranks[token[:split]] * len(tokens) + ranks[token[split:]]] = rank
    return Vocabulary(
        tokens=pa.array(tokens, pa.large_binary()),
        byte_ids=np.array([ranks[bytes([value])] for value in range(256)], np.int32),
        pairs=pd.Index(list(merges), dtype=np.int64),
        merged=np.array([*merges.values(), _NO_MERGE], np.int32),
        pattern=regex.compile(pattern),
        too_new=_chars_unknown_to_tiktoken(),
    )


def pretokenize(vocabulary: Vocabulary, text: str) -> np.ndarray:
    """Return the starting character offset of each split pattern match, followed by the text length."""
    if not text.isascii():
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        if (is_unknown := vocabulary.too_new.take(code_points)).any():
            text = (
                np.where(is_unknown, np.uint32(0xFFFD), code_points)
                .tobytes()
                .decode("utf-32-le")
            )
    boundaries = lengths_to_offsets(
        np.fromiter(
            map(len, vocabulary.pattern.findall(text, concurrent=False)), np.int64
        )
    )
    if boundaries[-1] != len(text):
        raise ValueError(
            "the split pattern must match every character and have no capturing group"
        )
    return boundaries


def encode_pieces(
    vocabulary: Vocabulary, texts: Sequence[str], boundaries: Sequence[np.ndarray]
) -> pa.ListArray:
    """Return the token ids of each text, applying BPE separately to each piece delimited by `boundaries`."""
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    char_offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    piece_offsets = char_offsets[
        lengths_to_offsets(np.concatenate([np.diff(offsets) for offsets in boundaries]))
    ]
    pieces = to_binary_array(data, piece_offsets).dictionary_encode()
    encoded = _merge_pieces(vocabulary, *to_byte_buffer(pieces.dictionary)).take(
        pieces.indices
    )
    return pa.ListArray.from_arrays(
        encoded.offsets.take(
            lengths_to_offsets([len(offsets) - 1 for offsets in boundaries])
        ),
        encoded.values,
    )


def _chars_unknown_to_tiktoken() -> np.ndarray:
    """Return a lookup table of letters and digits that are newer than tiktoken's Unicode version.

    These characters are pre-tokenised as symbols to match tiktoken.
    """
    alphanumeric = "".join(map(chr, np.flatnonzero(character_table(r"[\p{L}\p{N}]"))))
    byte_ranks = {bytes([value]): value for value in range(256)}
    probe = tiktoken.Encoding(
        "symbols",
        pat_str=r"[^\p{L}\p{N}]",
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    table = np.zeros_like(character_table(r"[\p{L}\p{N}]"))
    table[
        [ord(symbol) for symbol in probe.decode(probe.encode_ordinary(alphanumeric))]
    ] = True
    return table


def _lookup_pair_ranks(vocabulary: Vocabulary, ids: np.ndarray) -> np.ndarray:
    keys = ids[..., :-1].astype(np.int64) * len(vocabulary.tokens) + ids[..., 1:]
    return vocabulary.merged[vocabulary.pairs.get_indexer(keys.ravel())].reshape(
        keys.shape
    )


def _merge_pieces(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Merge the lowest-ranked pair in each piece (leftmost on ties) until no mergeable pair remains.

    Pieces with the same token count are stacked into a matrix for one vectorised merge step. Pieces
    that merged a pair are carried into the next iteration, which handles pieces one token shorter.
    """
    ids = vocabulary.byte_ids[data]
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    result = np.full(len(ids), -1, np.int32)
    for piece_idx in np.flatnonzero(lengths > _LONG_PIECE_BYTES):
        span = slice(offsets[piece_idx], offsets[piece_idx + 1])
        result[span] = _merge_long_piece(vocabulary, ids[span])

    max_width = min(lengths.max(initial=1), _LONG_PIECE_BYTES)
    row_starts = starts[:0]
    rows = np.zeros((0, max_width), np.int32)
    for width in range(max_width, 1, -1):
        columns = np.arange(width)
        new_starts = starts[lengths == width]
        row_starts = np.concatenate([row_starts, new_starts])
        rows = np.vstack([rows, ids[new_starts[:, None] + columns]])
        ranks = _lookup_pair_ranks(vocabulary, rows)
        merge_pos = ranks.argmin(axis=1, keepdims=True)
        min_ranks = np.take_along_axis(ranks, merge_pos, axis=1)
        can_merge = min_ranks[:, 0] != _NO_MERGE
        result[row_starts[~can_merge, None] + columns] = rows[~can_merge]
        np.put_along_axis(rows, merge_pos, min_ranks, axis=1)
        row_starts = row_starts[can_merge]
        rows = rows[can_merge[:, None] & (columns != merge_pos + 1)].reshape(
            -1, width - 1
        )
    result[row_starts] = rows[:, 0]
    result[starts[lengths == 1]] = ids[starts[lengths == 1]]
    return pa.ListArray.from_arrays(
        lengths_to_offsets(result >= 0)[offsets].astype(np.int32), result[result >= 0]
    )


def _merge_long_piece(vocabulary: Vocabulary, piece: np.ndarray) -> list[int]:
    """Apply the same BPE merges to one long piece using a heap. Positions removed by a merge are set to -1."""
    ids = [*piece.tolist(), -1]
    vocab_size = len(vocabulary.tokens)
    prev_pos = list(range(-1, len(piece)))
    next_pos = list(range(1, len(ids)))
    pair_ranks = [*_lookup_pair_ranks(vocabulary, piece).tolist(), _NO_MERGE]
    heap = sorted(
        (rank, pos) for pos, rank in enumerate(pair_ranks) if rank != _NO_MERGE
    )
    while heap:
        rank, pos = heapq.heappop(heap)
        if pair_ranks[pos] != rank:
            continue
        right = next_pos[pos]
        ids[pos], ids[right] = rank, -1
        pair_ranks[pos] = pair_ranks[right] = _NO_MERGE
        next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
        for left in (prev_pos[pos], pos):
            if left >= 0 and ids[next_pos[left]] >= 0:
                pair_ranks[left] = _NO_MERGE
                if (
                    key := ids[left] * vocab_size + ids[next_pos[left]]
                ) in vocabulary.pairs:
                    pair_ranks[left] = int(
                        vocabulary.merged[vocabulary.pairs.get_loc(key)]
                    )
                    heapq.heappush(heap, (pair_ranks[left], left))
    return ids[:-1]
