"""NumPy and Arrow helpers for vectorized text processing on executors.

Tasks process rows in small batches, so memory usage scales with the longest text rather than the partition size.
`offsets` always has one more entry than there are texts: text `i` spans `offsets[i]:offsets[i + 1]`.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

BATCH_BYTES = 1 << 18

# The three constants of the SplitMix64 generator.
HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def iter_batch_slices(sizes: pa.Array, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of rows whose sizes total roughly `limit`. Rows are never split."""
    cumulative_sizes = np.cumsum(sizes.fill_null(0).to_numpy() + 1, dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(cumulative_sizes // limit)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_indices.tolist(), len(sizes)])
        if end > start
    )


def apply_in_batches(
    func: Callable[..., pa.Array],
    return_type: str,
    columns: Sequence[Column],
    size_func: Callable[[pa.Array], pa.Array],
    limit: int = BATCH_BYTES,
) -> Column:
    """Apply `func` to `columns` as an Arrow UDF, in batches sized by calling `size_func` on the first column."""

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for batch_slice in iter_batch_slices(size_func(arrays[0]), limit):
                yield func(*(array[batch_slice] for array in arrays))

    return arrow_udf(evaluate, return_type)(*columns)


def apply_in_text_batches(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
    limit: int = BATCH_BYTES,
) -> Column:
    """Apply `func` in batches, passing the first column as Python strings and any others as Arrow arrays."""
    return apply_in_batches(
        lambda texts, *others: func(to_python_strings(texts), *others),
        return_type,
        columns,
        pc.binary_length,
        limit,
    )


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode an Arrow array to Python strings, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and positions."""
    lengths = np.maximum(ends - starts, 0)
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return range_indices, np.arange(len(range_indices)) + np.repeat(
        starts - lengths_to_offsets(lengths)[:-1], lengths
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment, returning zero for empty segments."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each value holds the raw bytes of one segment of `data`."""
    byte_offsets = (offsets * data.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of string or binary values, and their offsets."""
    values = values.cast(pa.large_binary())
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' code points and offsets, with a space added before each text and after the last."""
    code_points = np.frombuffer(
        " ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    return code_points, lengths_to_offsets([len(text) + 1 for text in texts])


@cache
def character_table(character_class: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by code point, for a regex character class."""
    table = np.zeros(sys.maxunicode + 1, bool)
    all_chars = (
        np.arange(len(table), dtype=np.uint32)
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for match in regex.finditer(f"{character_class}+", all_chars):
        table[match.start() : match.end()] = True
    return table


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values to spread their entropy across all bits."""
    for multiplier in _MIX_MULTIPLIERS:
        values = (values ^ (values >> 31)) * np.uint64(multiplier)
    return values ^ (values >> 31)


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent 64-bit rolling hash of each `values[start:end]` in constant time per span."""
    powers = np.cumprod(np.full(len(values) + 1, HASH_BASE, np.uint64))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values + np.uint64(1)) * powers[:-1], out=prefix_sums[1:])
    inverse_power = np.uint64(pow(HASH_BASE, -len(values), 1 << 64))
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[len(values) - starts]
        * inverse_power
    )


def hash_tokens(
    texts: Sequence[str], word_chars: np.ndarray, standalone_chars: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize texts and return all token hashes, along with each text's offsets into them.

    A token is one character in the `standalone_chars` lookup table, or a maximal run of others in `word_chars`.
    """
    code_points, offsets = to_code_points(texts)
    is_standalone = standalone_chars.take(code_points)
    is_word_char = word_chars.take(code_points) & ~is_standalone
    starts = (
        np.flatnonzero(is_standalone[1:] | (is_word_char[1:] & ~is_word_char[:-1])) + 1
    )
    ends = (
        np.flatnonzero(is_standalone[:-1] | (is_word_char[:-1] & ~is_word_char[1:])) + 1
    )
    return hash_spans(code_points, starts, ends), np.searchsorted(starts, offsets)


def split_words(texts: Sequence[bytes]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace. Return the space-terminated words, their byte offsets and each text's word range.

    Words `i` up to but excluding `j`, joined by spaces, are `normalized[word_offsets[i] : word_offsets[j] - 1]`.
    """
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    starts = np.flatnonzero(is_space[:-1] & ~is_space[1:])
    normalized = np.where(is_space, np.uint8(0x20), data)[1:][
        ~(is_space[:-1] & is_space[1:])
    ]
    word_offsets = np.concatenate([[0], np.flatnonzero(normalized == 0x20) + 1])
    return (
        normalized.tobytes(),
        word_offsets,
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in texts])),
    )
