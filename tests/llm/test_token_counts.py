from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import array, col

from starkeep.llm.queries import section_token_counts
from starkeep.llm.token_counts import (
    ATTRIBUTION_RULES,
    count_tokens_by_section,
    concat_fields_with_sections,
)
from tests.llm.corpus import (
    collect_sorted,
    documents,
    edge_case_documents,
    sort_rows,
    stored,
)

SCHEMA_WITH_PARTS = "doc_id bigint, text string, parts array<struct<name: string, start: int, end: int>>"


def brute_force(tokenizer, text: str, sections: list[tuple], rule: str) -> tuple:
    byte_to_char = [
        position for position, character in enumerate(text) for _ in character.encode()
    ]
    spans = [
        set() if None in (start, end) else set(range(start, end)) & set(byte_to_char)
        for _, start, end in sections
    ]
    token_counts = Counter()
    crossing_counts = Counter()
    offset = 0
    for token in tokenizer.decode_tokens_bytes(tokenizer.encode_ordinary(text)):
        token_span, offset = set(
            byte_to_char[offset : offset + len(token)]
        ), offset + len(token)
        sort_keys = [
            {
                "majority": (-len(token_span & span), min(span)),
                "first": (min(span),),
                "last": (-min(span),),
            }[rule]
            + (i,)
            for i, span in enumerate(spans)
            if token_span & span
        ]
        section_index = min(sort_keys)[-1] if sort_keys else None
        token_counts[section_index] += 1
        crossing_counts[section_index] += (
            bool(sort_keys) and not token_span <= spans[section_index]
        )
    by_section = (
        [counts[i] for i in range(len(sections))]
        for counts in (token_counts, crossing_counts)
    )
    return token_counts.total(), token_counts[None], *by_section


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_random_sections_match_brute_force(spark, vocabulary, tokenizer, rule):
    rng = random.Random(2)
    rows = [(None, None, [("a", 0, 5)]), (None, "no sections", None), (None, "", [])]
    for doc_id in range(200):
        text = "".join(
            rng.choices(
                [" information", " a", "😀", "日本", "\n", "é"], k=rng.randint(0, 12)
            )
        )
        bounds = [None, *range(-2, len(text) + 3)]
        rows.append(
            (
                doc_id,
                text,
                [("p", *rng.choices(bounds, k=2)) for _ in range(rng.randint(0, 6))],
            )
        )
    result = count_tokens_by_section(
        documents(spark, rows, SCHEMA_WITH_PARTS), vocabulary, col("parts"), rule
    )
    expected = [
        (doc_id, *brute_force(tokenizer, text or "", sections or [], rule))
        for doc_id, text, sections in rows
    ]
    columns = (
        "doc_id",
        "n_tokens",
        "n_outside",
        "sections.n_tokens AS each",
        "sections.n_crossing",
    )
    assert collect_sorted(result, *columns) == sort_rows(expected)


def test_token_spanning_fields_follows_attribution_rule(spark, vocabulary):
    records = documents(
        spark,
        [(1, "in", None, "formation")],
        "doc_id bigint, title string, note string, body string",
    )
    text, sections = concat_fields_with_sections(
        {name: col(name) for name in ("title", "note", "body")}, separator=""
    )
    for rule, expected in {"first": [1, 0, 0], "majority": [0, 0, 1]}.items():
        result = count_tokens_by_section(
            records.withColumn("text", text), vocabulary, sections, rule
        )
        assert collect_sorted(result, "sections.name", "sections.n_tokens") == [
            (["title", "note", "body"], expected)
        ]


def test_edge_case_counts_sum_to_document_totals(spark, vocabulary, tokenizer):
    word_pattern = r"(?P<word>\S+)"
    result = count_tokens_by_section(
        documents(spark, edge_case_documents()), vocabulary, word_pattern
    )
    totals = [
        (doc_id, *[len(tokenizer.encode_ordinary(text or ""))] * 2)
        for doc_id, text in edge_case_documents()
    ]
    sum_expr = (
        "aggregate(sections.n_tokens, n_outside, (total, count) -> total + count)"
    )
    assert collect_sorted(result, "doc_id", "n_tokens", sum_expr) == sort_rows(totals)
    assert (
        count_tokens_by_section(
            documents(spark, []), vocabulary, word_pattern
        ).collect()
        == []
    )


def test_rejects_unknown_attribution_rule(spark, vocabulary):
    with pytest.raises(ValueError):
        count_tokens_by_section(documents(spark, []), vocabulary, array(), "nearest")


def test_query_attributes_every_token(spark, sample_location, tokenizer):
    result = (
        section_token_counts(spark, sample_location)
        .groupBy("doc_id", "doc_tokens")
        .sum("n_tokens")
    )
    texts = stored(sample_location, "documents", "doc_id", "text")
    totals = [
        (doc_id, *[len(tokenizer.encode_ordinary(text))] * 2) for doc_id, text in texts
    ]
    assert collect_sorted(result, "*") == sort_rows(totals)
