from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starkeep.llm.arrays import (
    character_table,
    iter_batch_slices,
    split_words,
    hash_spans,
    to_python_strings,
    segment_sums,
    hash_tokens,
)

TEXTS = st.lists(st.text("ab é\t\n,\x00😀", max_size=12), max_size=6)


@settings(deadline=None)
@given(st.lists(st.none() | st.integers(0, 40), max_size=30))
def test_batch_slices_cover_every_row_once(sizes):
    assert [
        size
        for batch in iter_batch_slices(pa.array(sizes, pa.int32()), limit=25)
        for size in sizes[batch]
    ] == sizes


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(-5, 5), max_size=4), max_size=6))
def test_segment_sums_handles_empty_segments(segments):
    values = np.array([value for segment in segments for value in segment], np.int64)
    assert segment_sums(values, np.cumsum([0, *map(len, segments)])).tolist() == list(
        map(sum, segments)
    )


@settings(deadline=None)
@given(TEXTS)
def test_split_words_matches_bytes_split(texts):
    encoded = [text.encode() for text in texts]
    buffer, word_offsets, doc_offsets = split_words(encoded)
    words = [buffer[start : end - 1] for start, end in pairwise(word_offsets)]
    assert [words[start:end] for start, end in pairwise(doc_offsets)] == [
        text.split() for text in encoded
    ]


@settings(deadline=None)
@given(TEXTS)
def test_token_hashes_are_equal_iff_tokens_are_equal(texts):
    hashes, doc_offsets = hash_tokens(
        texts, character_table(r"\w"), character_table(r"[^\w\s]")
    )
    tokens = [re.findall(r"\w+|[^\w\s]", text) for text in texts]
    assert np.diff(doc_offsets).tolist() == list(map(len, tokens))
    pairs = set(
        zip(
            (token for doc_tokens in tokens for token in doc_tokens),
            hashes.tolist(),
            strict=True,
        )
    )
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.tolist()))


def test_span_hash_is_independent_of_surrounding_bytes():
    expected = hash_spans(np.array([7, 8, 9], np.uint8), np.array([0]), np.array([3]))
    assert (
        hash_spans(np.array([1, 2, 7, 8, 9, 3], np.uint8), np.array([2]), np.array([5]))
        == expected
    )


def test_replaces_invalid_utf8_bytes():
    # Synthetic input with deliberately invalid UTF-8.
    assert to_python_strings(pa.array([b"a\xffb", None]).view(pa.string())) == [
        "a\ufffdb",
        "",
    ]
