"""Quality-based data selection using importance resampling.

Implements Xie et al., "Data Selection for Language Models via Importance Resampling" (2023).
Two bag-of-n-grams models are fitted on hashed unigrams and bigrams, one on the target text and one
on the raw corpus. A document's importance weight is its likelihood ratio under the two models.
Adding Gumbel noise to the log weights and taking the top k samples k documents without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from starkeep.llm.arrays import (
    HASH_BASE,
    character_table,
    apply_in_text_batches,
    iter_batch_slices,
    mix64,
    to_python_strings,
    segment_sums,
    hash_tokens,
)
from starkeep.llm.rows import text_or_empty, select_keyed_texts
from starkeep.operators.ordered import scan
from starkeep.runtime.frames import aggregate
from starkeep.runtime.scratch import pin

BUCKETS = 1 << 18


def count_ngram_buckets(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Count the n-grams in each hash bucket across all documents.

    Tokens are case-sensitive words, single punctuation marks and single ideographs. Counts are
    pre-aggregated per partition, so each task emits, and the driver collects, at most `buckets` rows.
    """
    count_partition = partial(
        _count_partition_buckets, buckets=buckets, tables=_build_token_tables()
    )
    partial_counts = docs.select(text_or_empty(docs).alias("text")).mapInArrow(
        count_partition, "bucket bigint, uses bigint"
    )
    bucket_totals = aggregate(partial_counts, ["bucket"], "sum(uses) AS uses").toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[bucket_totals["bucket"].to_numpy()] = bucket_totals["uses"].to_numpy()
    return counts


def fit_log_ratios(
    target_docs: DataFrame,
    raw_docs: DataFrame,
    buckets: int = BUCKETS,
    smoothing: float = 5.0,
) -> np.ndarray:
    """Compute the log probability ratio of the target model to the raw model for each bucket.

    Raw counts are scaled to the target total, then `smoothing` is added to every bucket of both
    models. Low-count buckets therefore stay near zero, and all buckets are zero if either input is empty.
    """
    target_counts = count_ngram_buckets(target_docs, buckets)
    raw_counts = count_ngram_buckets(raw_docs, buckets)
    expected_counts = (
        raw_counts * (target_counts.sum() / raw_counts.sum())
        if raw_counts.any()
        else target_counts
    )
    return np.log(target_counts + smoothing) - np.log(expected_counts + smoothing)


def score_importance(text: Column, log_ratios: np.ndarray) -> Column:
    """Return a struct of `log_weight` and `n_grams` for the full text. Both are zero for null or blank text."""
    score_batch = partial(
        _compute_log_weights, log_ratios=log_ratios, tables=_build_token_tables()
    )
    return apply_in_text_batches(score_batch, "log_weight double, n_grams bigint", text)


def resample(
    docs: DataFrame, log_ratios: np.ndarray, sample_size: int, seed: int = 0
) -> DataFrame:
    """Return `doc_id`, `log_weight`, `n_grams`, `sample_key`, `sample_rank`, `selected` and `text_key` per row.

    Selects exactly `sample_size` rows, or all rows if there are fewer. The noise is derived from a
    hash of the id, text and seed, so the result is deterministic across retries and repartitioning.
    Duplicate rows share a sample key and get consecutive ranks. Ranking runs in parallel over range
    partitions, so it scales to any `sample_size`.
    """
    scored = select_keyed_texts(docs).select(
        "doc_id", "text_key", score_importance(col("text"), log_ratios).alias("weight")
    )
    uniform_expr = f"(shiftrightunsigned(xxhash64(doc_id, text_key, {seed:d}L), 12) + 0.5D) / {1 << 52}"
    sample_key_expr = f"weight.log_weight - ln(-ln({uniform_expr})) AS sample_key"
    keyed = pin(
        scored.selectExpr(
            "doc_id",
            "text_key",
            "weight.*",
            sample_key_expr,
            "monotonically_increasing_id() AS place",
        )
    )
    ranked = scan(
        keyed,
        order_by=[desc("sample_key"), "doc_id", "text_key", "place"],
        sums={"sample_rank": "1"},
    )
    selected_expr = f"sample_rank <= {sample_size:d} AS selected"
    return ranked.selectExpr(
        "doc_id",
        "log_weight",
        "n_grams",
        "sample_key",
        "sample_rank",
        selected_expr,
        "text_key",
    )


def _build_token_tables() -> tuple[np.ndarray, np.ndarray]:
    return character_table(r"\w"), character_table(r"(?:[^\w\s]|\p{Ideographic})")


def _hash_to_buckets(
    texts: Sequence[str], buckets: int, tables: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unigram and bigram bucket of each token, and each text's offsets into that array.

    The first token of a text forms its bigram with a start-of-text marker.
    """
    tokens, offsets = hash_tokens(texts, *tables)
    prev_tokens = np.concatenate([np.zeros(1, np.uint64), tokens])
    prev_tokens[offsets] = 1
    ngram_hashes = np.stack(
        [tokens, mix64(prev_tokens[:-1] * np.uint64(HASH_BASE) + tokens)], axis=1
    ).ravel()
    return (((ngram_hashes >> 32) * np.uint64(buckets)) >> 32).view(
        np.int64
    ), 2 * offsets


def _count_partition_buckets(
    batches: Iterator[pa.RecordBatch], buckets: int, tables: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for batch in batches:
        for batch_slice in iter_batch_slices(pc.binary_length(batch["text"])):
            np.add.at(
                counts,
                _hash_to_buckets(
                    to_python_strings(batch["text"][batch_slice]), buckets, tables
                )[0],
                1,
            )
    nonempty_buckets = np.flatnonzero(counts)
    yield pa.record_batch(
        {"bucket": nonempty_buckets, "uses": counts[nonempty_buckets]}
    )


def _compute_log_weights(
    texts: Sequence[str], log_ratios: np.ndarray, tables: Sequence[np.ndarray]
) -> pa.Array:
    bucket_ids, offsets = _hash_to_buckets(texts, len(log_ratios), tables)
    log_weights = segment_sums(log_ratios.take(bucket_ids), offsets)
    return pa.StructArray.from_arrays(
        [log_weights, np.diff(offsets)], ["log_weight", "n_grams"]
    )
