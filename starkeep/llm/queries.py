"""Queries that run each operator on a full corpus table with production settings.

A corpus directory contains `documents` (doc_id, text, lang), `labels` (doc_id, quality), `benchmark`
(item_id, text) and `pages` (page_id, url, html), each stored as `<table>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from starkeep.llm.articles import extract_articles
from starkeep.llm.bpe import Vocabulary, load_vocabulary
from starkeep.llm.contamination import find_benchmark_matches
from starkeep.llm.encoding import encode
from starkeep.llm.exact import find_exact_duplicates
from starkeep.llm.language import identify_language, train_filter
from starkeep.llm.quality import fit_log_ratios, resample
from starkeep.llm.simhash import cluster_near_duplicates
from starkeep.llm.substrings import remove_repeated_passages
from starkeep.llm.token_counts import count_tokens_by_section
from starkeep.llm.urls import apply_url_rules
from starkeep.operators.joins import broadcast_if_small
from starkeep.runtime.frames import create_local_df

# Matches the opening sentence, then each remaining full or partial line. The matches cover the entire text.
SECTION_PATTERN = r"(?P<opening>\A[^.!?\n]*[.!?]+\s*)|(?P<paragraph>[^\n]+\n*|\n+)"

# Host and path rules, with their verdicts.
URL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def read_table(spark: SparkSession, corpus_path: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_path}/{table_name}.parquet")


def document_languages(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Predict each document's language. A 25% holdout set, flagged `held_out`, is excluded from training."""
    docs = read_table(spark, corpus_path, "documents")
    held_out = (crc32(docs["doc_id"].cast("string")) % 4).eqNullSafe(2)
    prediction = identify_language(train_filter(docs.filter(~held_out)), docs["text"])
    classified = docs.select(
        docs["doc_id"], held_out.alias("held_out"), prediction.alias("guess")
    )
    return classified.select("doc_id", "held_out", "guess.*")


def exact_duplicates(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Map each document to the canonical document with the same text, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, corpus_path, "documents")).drop(
        "text_key"
    )


def near_duplicates(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_table(spark, corpus_path, "documents"))
    return clusters.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def encoded_documents(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    return encode_and_verify(
        read_table(spark, corpus_path, "documents"), load_vocabulary()
    ).drop("ids")


def encode_and_verify(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row into `ids` and add the verification columns `n_tokens`, `ids_sha256` and `decoded_sha256`."""
    return encode(docs, vocabulary, round_trip=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def quality_selection(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Return each document's importance weight and whether it was sampled.

    The target set is the documents labelled as high quality. The sampling fraction is their share
    of all labelled documents, or 1 if there are no labels.
    """
    docs = read_table(spark, corpus_path, "documents")
    labels = read_table(spark, corpus_path, "labels")
    num_positive, num_labelled = labels.selectExpr(
        "count_if(quality = 1)", "count(quality)"
    ).first()
    target_docs = docs.join(
        broadcast_if_small(labels.filter("quality = 1").select("doc_id"), num_positive),
        "doc_id",
        "left_semi",
    )
    sample_size = round(
        docs.count() * (num_positive / num_labelled if num_labelled else 1)
    )
    return resample(docs, fit_log_ratios(target_docs, docs), sample_size).drop(
        "text_key"
    )


def benchmark_contamination(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Return each document's contamination flag, match count, and closest benchmark item with its distance in words."""
    matches = find_benchmark_matches(
        read_table(spark, corpus_path, "documents"),
        read_table(spark, corpus_path, "benchmark"),
    )
    return matches.selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "bigint(size(matches)) AS n_items",
        "get(matches, 0).item_id AS closest_item",
        "get(matches, 0).distance AS distance",
    )


def section_token_counts(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Count the tokens in each document's opening sentence and in each following paragraph.

    The counts sum to `doc_tokens`. A token that crosses a boundary is assigned to the section with
    most of its characters. A document without text yields one row with a null section and zero tokens.
    """
    token_counts = count_tokens_by_section(
        read_table(spark, corpus_path, "documents"),
        load_vocabulary(),
        SECTION_PATTERN,
        "majority",
    )
    sections = token_counts.selectExpr(
        "doc_id",
        "n_tokens AS doc_tokens",
        "posexplode_outer(sections) AS (section_number, s)",
    )
    return sections.selectExpr(
        "doc_id",
        "section_number",
        "s.name AS section",
        "s.start AS start_char",
        "s.end AS end_char",
        "coalesce(s.n_tokens, 0) AS n_tokens",
        "coalesce(s.n_crossing, 0) AS n_crossing",
        "doc_tokens",
    )


def page_articles(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_articles(read_table(spark, corpus_path, "pages"))


def url_verdicts(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Return each page's verdict under `URL_RULES`. Pages that match no rule are allowed."""
    rules = create_local_df(spark, URL_RULES, "rule string, verdict string")
    return apply_url_rules(read_table(spark, corpus_path, "pages"), rules)


def repeated_passages(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Return each document's number of words in repeated passages and a digest of the remaining text."""
    cleaned = remove_repeated_passages(read_table(spark, corpus_path, "documents"))
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )
