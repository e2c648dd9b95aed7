"""Shared Spark helpers for corpus operators: document keys, salting for skew, and document filtering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    explode,
    explode_outer,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from starkeep.operators.joins import broadcast_if_small, exceeds_broadcast_threshold
from starkeep.runtime.frames import aggregate
from starkeep.runtime.scratch import checkpoint_with_metrics

# Orders documents by id, nulls last. `text_key` breaks ties between different texts with the same id.
ID_ORDER = "doc_id IS NULL AS unnamed, doc_id, text_key"

# A skewed join key is split into salt buckets, sized so that this many fill an average partition.
_SALTS_PER_PARTITION = 4


def text_or_empty(docs: DataFrame) -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(docs["text"].cast("string"), lit(""))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text` and `text_key`, a text hash that distinguishes rows with duplicate or null ids."""
    text = text_or_empty(docs)
    doc_id = docs["doc_id"].cast("bigint")
    return docs.select(
        doc_id.alias("doc_id"), text.alias("text"), xxhash64(text).alias("text_key")
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class SaltedGroups:
    """Rows grouped by a potentially skewed key.

    Rows are partially aggregated before the shuffle. The aggregates are then joined back on the key
    and a salt, replicated only for the salts present in each group. This spreads a hot key across
    all partitions, while a single-row group needs only one aggregate row.
    """

    def __init__(self, rows: DataFrame, key: str, salt_columns: list[str]):
        self._key = key
        self._rows = rows.withColumn(
            "salt",
            pmod(xxhash64(*salt_columns), get_shuffle_partitions(rows.sparkSession)),
        )

    def aggregate(self, *agg_exprs: str) -> DataFrame:
        """Return one row per group with its key, the SQL aggregates and the `salts` column required by `hand_back`."""
        return aggregate(
            self._rows, [self._key], *agg_exprs, "collect_set(salt) AS salts"
        )

    def hand_back(self, groups: DataFrame) -> DataFrame:
        """Join each group's columns back onto its rows."""
        replicated_groups = groups.withColumn("salt", explode_outer("salts")).drop(
            "salts"
        )
        return self._rows.join(replicated_groups, [self._key, "salt"]).drop("salt")


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, same_keys: DataFrame | None = None
) -> DataFrame:
    """Inner join `rows` to a materialized lookup table on a key that may be heavily skewed in `rows`.

    Spark broadcasts `lookup` if its files are small. Otherwise, rows are counted per key, and keys
    that exceed a fixed fraction of an average partition are split into salt buckets of that size.
    Their rows are salted by content hash, and the matching `lookup` rows are replicated for each
    salt. The number of hot keys is bounded regardless of data size, so their hashes can be broadcast.

    Pass `same_keys` to count it instead of `rows` when it has the same key values and is cheaper to read.
    """
    if not exceeds_broadcast_threshold(lookup):
        return rows.join(lookup, key)
    max_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    key_counts = aggregate(
        same_keys or rows, [f"xxhash64({key}) AS hot_key"], "count(*) AS uses"
    )
    checkpointed_counts, metrics = checkpoint_with_metrics(
        key_counts, total="coalesce(sum(uses), 0)"
    )
    rows_per_salt = metrics["total"] // max_salts + 1
    hot_keys = checkpointed_counts.filter(f"uses > {rows_per_salt}").selectExpr(
        "hot_key", f"ceil(uses / {rows_per_salt}) AS salts"
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(
            broadcast_if_small(hot_keys, max_salts),
            expr(f"xxhash64({key}) = hot_key"),
            "left",
        )
        return with_salt_counts.select(*df.columns, salt.alias("salt"))

    num_salts = coalesce("salts", lit(1))
    salted_rows = add_salt(rows, pmod(xxhash64(*rows.columns), num_salts))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return salted_rows.join(replicated_lookup, [key, "salt"]).drop("salt")


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop documents whose (`doc_id`, `text_key`) appears in `exclusions`, preserving all columns.

    The excluded keys are counted first and broadcast if small enough, which avoids shuffling the text.
    """
    excluded_keys, metrics = checkpoint_with_metrics(
        exclusions.select("doc_id", "text_key").distinct(), count="count(*)"
    )
    return _join_on_document_key(
        docs, broadcast_if_small(excluded_keys, metrics["count"]), "left_anti"
    )


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents that `decisions` marks as `kept`, preserving all columns.

    `decisions` must have one row per row of `docs`. Kept rows with the same id and text are
    deduplicated, retaining the one that sorts first when cast to a string.
    """
    decision_counts = aggregate(
        decisions, ["doc_id", "text_key", "kept"], "count(*) AS repeats"
    )
    dropped_or_duplicated = decision_counts.filter("NOT kept OR repeats > 1").drop(
        "repeats"
    )
    affected_keys, metrics = checkpoint_with_metrics(
        dropped_or_duplicated, count="count(*)", repeated="count_if(kept)"
    )
    unique_docs = _join_on_document_key(
        docs, broadcast_if_small(affected_keys, metrics["count"]), "left_anti"
    )
    if not metrics["repeated"]:
        return unique_docs
    duplicate_docs = _join_on_document_key(
        docs,
        broadcast_if_small(affected_keys.filter("kept"), metrics["repeated"]),
        "left_semi",
    )
    keyed_rows = duplicate_docs.select(
        "doc_id",
        xxhash64(text_or_empty(duplicate_docs)).alias("text_key"),
        struct("*").alias("row"),
    )
    return unique_docs.union(
        aggregate(
            keyed_rows, ["doc_id", "text_key"], "min_by(row, string(row)) AS row"
        ).select("row.*")
    )


def _join_on_document_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    join_condition = docs["doc_id"].eqNullSafe(keys["doc_id"]) & (
        xxhash64(text_or_empty(docs)) == keys["text_key"]
    )
    return docs.join(keys, join_condition, how)
