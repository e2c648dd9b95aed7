from __future__ import annotations

import math
import re
from collections import Counter
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col

from starkeep.llm.quality import (
    count_ngram_buckets,
    fit_log_ratios,
    score_importance,
    resample,
)
from starkeep.llm.queries import quality_selection, read_table
from tests.llm.corpus import (
    collect_sorted,
    documents,
    edge_case_documents,
    generate_text,
    stored,
)


def extract_ngrams(text: str) -> list:
    tokens = re.findall(r"\w+|[^\w\s]", text)
    return [*tokens, *zip([None, *tokens], tokens)]


def test_weights_are_log_ratio_of_target_and_raw_models(spark):
    raw = [
        (
            doc_id,
            generate_text(
                doc_id, 15, ["ka", "Lo", "!"] if doc_id % 2 else ["ka", "mi"]
            ),
        )
        for doc_id in range(12)
    ]
    target_counts, raw_counts = (
        Counter(gram for _, text in rows for gram in extract_ngrams(text))
        for rows in (raw[::2], raw)
    )
    scale = target_counts.total() / raw_counts.total()
    docs = documents(spark, raw)
    ratios = fit_log_ratios(
        documents(spark, raw[::2]), docs, buckets=1 << 21, smoothing=0.5
    )
    for text, (log_weight, n_grams) in docs.select(
        "text", score_importance(col("text"), ratios)
    ).collect():
        terms = [
            math.log((target_counts[gram] + 0.5) / (raw_counts[gram] * scale + 0.5))
            for gram in extract_ngrams(text)
        ]
        assert (log_weight, n_grams) == (pytest.approx(sum(terms)), len(terms))


def test_samples_documents_in_proportion_to_weights(spark):
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "IF(id % 2 = 0, 'heavy', 'light') AS text"
    )
    ratios = count_ngram_buckets(documents(spark, [(1, "heavy")])) * math.log(3) / 2
    sample = resample(docs, ratios, 1000).filter("selected").collect()
    assert len(sample) == 1000 and mean(
        row.doc_id % 2 == 0 for row in sample
    ) == pytest.approx(0.75, abs=0.04)


def test_ranks_edge_cases_by_sample_key_regardless_of_partitioning(
    spark, many_partitions
):
    docs = documents(spark, edge_case_documents())
    ratios = fit_log_ratios(docs.filter("doc_id = 6"), docs)
    rows = resample(docs, ratios, 5).orderBy("sample_rank").collect()
    assert [row.sample_rank for row in rows] == list(
        range(1, len(edge_case_documents()) + 1)
    )
    assert [row.selected for row in rows] == [rank < 5 for rank in range(len(rows))]
    assert [row.sample_key for row in rows] == sorted(
        (row.sample_key for row in rows), reverse=True
    )
    assert {
        (row.log_weight, row.n_grams) for row in rows if row.doc_id in (1, 2, 3)
    } == {(0, 0)}
    assert (
        resample(docs.coalesce(1), ratios, 5).orderBy("sample_rank").collect() == rows
    )
    assert resample(docs, ratios, 5, seed=1).orderBy("sample_rank").collect() != rows


def test_sample_size_is_exact_with_tied_duplicates(spark):
    result = resample(documents(spark, [(1, "same")] * 6), np.zeros(8), 4)
    assert collect_sorted(result, "selected") == [(False,)] * 2 + [(True,)] * 4


def test_empty_input_returns_zero_log_ratios_and_empty_sample(spark):
    docs = documents(spark, [(1, "a text")])
    empty_docs = documents(spark, [])
    assert (
        not fit_log_ratios(empty_docs, docs).any()
        and not fit_log_ratios(docs, empty_docs).any()
    )
    assert resample(empty_docs, np.zeros(8), 3).collect() == []


def test_selection_separates_held_out_documents_by_quality(spark, data_root):
    labels = dict(stored(data_root / "sf0.01", "labels", "doc_id", "quality"))
    docs = read_table(spark, str(data_root / "sf0.01"), "documents")
    target = docs.filter(
        docs.doc_id.isin(
            [doc_id for doc_id, label in labels.items() if label and doc_id % 2]
        )
    )
    rows = resample(
        docs, fit_log_ratios(target, docs), round(docs.count() * mean(labels.values()))
    ).collect()
    held_out = [row for row in rows if row.doc_id in labels and not row.doc_id % 2]
    assert mean(row.selected for row in held_out if labels[row.doc_id]) > 0.9
    assert mean(row.selected for row in held_out if not labels[row.doc_id]) < 0.4


def test_query_sample_fraction_matches_positive_label_rate(spark, sample_location):
    positive_rate = mean(
        label for (label,) in stored(sample_location, "labels", "quality")
    )
    rows = quality_selection(spark, sample_location).collect()
    assert len(rows) == len(stored(sample_location, "documents", "doc_id"))
    assert sum(row.selected for row in rows) == round(positive_rate * len(rows))
