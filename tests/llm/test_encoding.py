from __future__ import annotations

import hashlib
import random
import sys

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from starkeep.llm.bpe import encode_pieces, make_vocabulary, pretokenize
from starkeep.llm.encoding import _Encoder, decode, encode
from starkeep.llm.queries import encoded_documents
from starkeep.runtime.frames import create_local_df
from tests.llm.corpus import (
    collect_sorted,
    documents,
    edge_case_documents,
    sort_rows,
    generate_text,
    stored,
)

# Fragments that combine to exercise every boundary between the split pattern's alternatives.
FRAGMENTS = [
    "'",
    "s",
    "re",
    "ll",
    "l",
    " ",
    "  ",
    "\n",
    "\t",
    "the",
    "é",
    "7",
    "123",
    "!",
    "😀",
    "\x1c",
]
FRAGMENTS.append("<|endoftext|>")
LONG_PIECES = st.text("aeinrst", min_size=20, max_size=150) | st.text(
    " -=\n.", max_size=150
)


def edge_case_texts(count: int) -> list[tuple[int, str]]:
    rng = random.Random(5)
    return [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 90))))
        for doc_id in range(count)
    ]


def encode_to_ids(vocabulary, texts) -> list[list[int]]:
    return encode_pieces(
        vocabulary, texts, [pretokenize(vocabulary, text) for text in texts]
    ).to_pylist()


@settings(deadline=None)
@given(st.lists(st.text() | LONG_PIECES, min_size=1))
def test_bpe_merges_match_tiktoken(vocabulary, tokenizer, texts):
    assert encode_to_ids(vocabulary, texts) == [
        tokenizer.encode_ordinary(text) for text in texts
    ]


def test_pretokenization_matches_tiktoken_across_unicode_blocks(vocabulary, tokenizer):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 37),
        *range(0xE000, sys.maxunicode, 37),
    ]
    text = "".join(
        f"{chr(code_point)}'s {chr(code_point)}1" for code_point in code_points
    )
    assert encode_to_ids(vocabulary, [text]) == [tokenizer.encode_ordinary(text)]


def test_rejects_pattern_that_skips_characters(ranks):
    with pytest.raises(ValueError):
        pretokenize(make_vocabulary(ranks, r"\w+"), "two words")


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, vocabulary, tokenizer):
    rows = [
        *edge_case_documents(),
        *[(11, "a😀 " * 30_000)] * 2,
        (12, f"{'long' * 20_000} {' ' * 40_000}end"),
    ]
    encoded = encode(documents(spark, rows), vocabulary, round_trip=True)
    expected = [
        (doc_id, tokenizer.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert collect_sorted(encoded, "doc_id", "ids", "decoded") == sort_rows(expected)


@pytest.mark.parametrize(("chunk", "overlap"), [(1, 1), (7, 5), (24, 16)])
def test_token_ids_are_independent_of_chunk_size(
    spark, vocabulary, tokenizer, chunk, overlap
):
    rows = edge_case_texts(300)
    encoded = encode(documents(spark, rows), vocabulary, chunk, overlap)
    expected = [(doc_id, tokenizer.encode_ordinary(text)) for doc_id, text in rows]
    assert collect_sorted(encoded, "doc_id", "ids") == sort_rows(expected)


def test_prose_chunks_concatenate_without_reencoding(vocabulary, tokenizer):
    text = generate_text(3, 2000)[:9950]
    chunks = [text[start : start + 200] for start in range(0, len(text), 200)]
    lookaheads = pa.array([chunk[:60] for chunk in [*chunks[1:], ""]])
    ids, synced = (
        _Encoder(vocabulary, 60, False)
        .chunks(chunks, lookaheads, pa.array(range(len(chunks))))
        .flatten()
    )
    assert (
        not synced.false_count
        and ids.flatten().to_pylist() == tokenizer.encode_ordinary(text)
    )


def test_encodes_correctly_when_chunk_boundaries_never_resync(spark, ranks):
    pattern = r"\d{1,3}|\D+"
    text = "".join(random.Random(1).choices("0123456789", k=400))
    reference_tokenizer = tiktoken.Encoding(
        "digits", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    encoded = encode(
        documents(spark, [(1, text)]), make_vocabulary(ranks, pattern), 50, 20
    )
    assert encoded.first().ids == reference_tokenizer.encode_ordinary(text)


def test_decode_returns_raw_bytes_and_rejects_unknown_ids(spark, vocabulary, tokenizer):
    partial_ids = tokenizer.encode_ordinary("😀")[:1]
    df = create_local_df(spark, [(partial_ids,), (None,), ([],)], "ids array<int>")
    assert [row[0] for row in df.select(decode(col("ids"), vocabulary)).collect()] == [
        b"\xf0\x9f\x98",
        b"",
        b"",
    ]
    with pytest.raises(PythonException):
        spark.range(1).select(decode(lit([10**6]), vocabulary)).collect()


def test_empty_table_returns_no_rows(spark, vocabulary):
    assert encode(documents(spark, []), vocabulary).collect() == []


def test_query_digests_match_tiktoken(spark, sample_location, tokenizer):
    expected = []
    for doc_id, text in stored(sample_location, "documents", "doc_id", "text"):
        ids = tokenizer.encode_ordinary(text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted(encoded_documents(spark, sample_location), "*") == sort_rows(
        expected
    )
