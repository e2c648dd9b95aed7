from __future__ import annotations

import pytest

import corpus_pipeline
from starkeep.runtime.frames import create_local_df
from starkeep.runtime.scratch import pin
from tests.llm.corpus import collect_sorted, documents, sort_rows, generate_text

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"
ITEM = generate_text(50, 30)
LONG = generate_text(51, 3000)
CLEAN_DOCS = [
    (1, generate_text(1, 80), "ka"),
    (2, generate_text(2, 80), None),
    (None, generate_text(3, 80), "ka"),
    (3, f"{LONG} ", "ka"),
]
# Synthetic rows that each stage is expected to remove.
REMOVED_BY_STAGE = {
    "language_id": [
        (10, None, "ka"),
        (11, "", None),
        (12, "12 34", "ka"),
        (13, "Совсем другой язык", None),
    ],
    "exact_dedup": [CLEAN_DOCS[0], (0, LONG, "ka")],
    "near_dedup": [
        (20, f"{LONG} more", "ka"),
        (21, generate_text(2, 80).upper(), "ka"),
    ],
    "decontamination": [
        (
            30,
            f"{generate_text(4, 40)} {ITEM.replace(' ', ' new ', 2)} {generate_text(5, 40)}",
            "ka",
        )
    ],
}
ROWS = [*CLEAN_DOCS, *(row for rows in REMOVED_BY_STAGE.values() for row in rows)]


@pytest.fixture
def corpus(spark, tmp_path):
    def write_corpus(rows) -> str:
        benchmark = create_local_df(spark, [(1, ITEM)], "item_id bigint, text string")
        benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
        documents(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        return str(tmp_path)

    return write_corpus


def test_each_stage_removes_expected_rows_and_preserves_schema(spark, corpus):
    location = corpus(ROWS)
    docs = documents(spark, ROWS, DOCUMENTS_SCHEMA)
    expected = list(ROWS)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = pin(stage(spark, docs, location))
        for row in REMOVED_BY_STAGE[name]:
            expected.remove(row)
        assert (result.dtypes, collect_sorted(result, "doc_id", "text", "lang")) == (
            docs.dtypes,
            sort_rows(expected),
        ), name
        docs = result


def test_pipeline_tokenizes_clean_documents(spark, corpus, tokenizer):
    expected = [
        (doc_id, tokenizer.encode_ordinary(text)) for doc_id, text, _ in CLEAN_DOCS
    ]
    assert collect_sorted(
        corpus_pipeline.run(spark, corpus(ROWS)), "doc_id", "ids"
    ) == sort_rows(expected)


def test_empty_corpus_returns_no_rows(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([])).collect() == []
