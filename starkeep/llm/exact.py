"""Exact deduplication against a persistent digest index. Runs entirely in the JVM.

The index is a Parquet table bucketed and sorted by digest. Each batch is aggregated to one row per
digest and checked against the index with a sort-merge anti-join that does not shuffle the index.
New digests are then appended. Texts are read once and never shuffled.

Two texts are duplicates if they are identical after removing ASCII whitespace.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, lower, replace, sha2, unhex

from starkeep.llm.rows import (
    ID_ORDER,
    SaltedGroups,
    apply_dedup_decisions,
    get_shuffle_partitions,
    select_keyed_texts,
)
from starkeep.runtime.files import Folder
from starkeep.runtime.scratch import new_scratch_location, pin

WHITESPACE = " \t\n\v\f\r"

_LAYOUT_FILE = "layout.json"
_ENTRIES_DIR = "entries"


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 text with ASCII whitespace removed."""
    for char in WHITESPACE:
        text = replace(text, lit(char))
    return unhex(sha2(text, 256))


class DigestIndex:
    """Persistent index that maps each text digest seen so far to the document retained for it.

    The index is stored at `location` and persists across sessions. Use it as a context manager, which
    registers it as an external table for the duration of the block. A new index is created with
    `buckets` buckets, defaulting to the number of shuffle partitions; an existing index keeps its
    bucket count. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        self._spark = spark
        self._folder = Folder(spark, location)
        self._table = f"digest_index_{uuid.uuid4().hex}"
        if not self._folder.exists(_LAYOUT_FILE):
            self._folder.create(_ENTRIES_DIR)
            self._folder.write_new(
                _LAYOUT_FILE,
                json.dumps({"buckets": buckets or get_shuffle_partitions(spark)}),
            )
        self.buckets: int = json.loads(self._folder.read_text(_LAYOUT_FILE))["buckets"]

    def __enter__(self) -> DigestIndex:
        self._spark.sql(
            f"CREATE TABLE {self._table} (digest BINARY, keep_id BIGINT, keep_key BIGINT, batch STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets:d} BUCKETS LOCATION :folder",
            args={"folder": self._folder.path(_ENTRIES_DIR)},
        )
        return self

    def __exit__(self, *exc_info) -> None:
        self._spark.sql(f"DROP TABLE {self._table}")

    def entries(self) -> DataFrame:
        """Return one row per `digest`, with the retained document's `keep_id` and `keep_key` and the `batch` that added it."""
        return self._spark.table(self._table)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose `digest` is not in the index."""
        return df.join(
            self.entries().select("digest").hint("merge"), "digest", "left_anti"
        )

    def add(self, docs: DataFrame, batch: str) -> DataFrame:
        """Index a batch of documents and return a deduplication decision for each row.

        Returns `doc_id`, `keep_id`, `group_size` (the number of rows in the batch with that digest),
        `kept`, `text_sha256` and `text_key`. If a digest is already indexed, its existing document is
        retained. Otherwise the row with the most code points is retained, with ties broken by smallest
        id (nulls last). Null, empty and whitespace-only texts form one group. Identical rows get the
        same decision.

        Re-adding a batch under the same name is idempotent and returns the same result, so an
        interrupted call is safe to retry. An empty batch returns no rows.
        """
        hashed_docs = select_keyed_texts(docs).withColumns(
            {"digest": text_digest(col("text")), "length": length("text")}
        )
        salted_groups = SaltedGroups(
            pin(hashed_docs.drop("text")), "digest", ["doc_id"]
        )
        groups = pin(
            salted_groups.aggregate(
                f"min(struct(-length, {ID_ORDER})) AS best", "count(*) AS group_size"
            )
        )
        self._append(
            self.unseen(groups).select(
                "digest", "best.doc_id", "best.text_key", lit(batch)
            )
        )

        decisions = salted_groups.hand_back(
            groups.drop("best").join(self.entries().hint("merge"), "digest")
        )
        is_kept = expr("doc_id <=> keep_id AND text_key = keep_key") & (
            col("batch") == batch
        )
        hex_digest = lower(F.hex("digest")).alias("text_sha256")
        return decisions.select(
            "doc_id",
            "keep_id",
            "group_size",
            is_kept.alias("kept"),
            hex_digest,
            "text_key",
        )

    def compact_into(self, target: DigestIndex) -> None:
        """Copy the entries missing from `target` into it, writing one sorted file per target bucket.

        Each batch adds a file to every bucket, so compact into a new index once small files accumulate.
        """
        target._append(target.unseen(self.entries()))

    def _append(self, entries: DataFrame) -> None:
        entries.repartition(self.buckets, "digest").write.insertInto(self._table)


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Run `DigestIndex.add` on a standalone corpus, using a new index in the shared scratch directory."""
    spark = docs.sparkSession
    with DigestIndex(spark, new_scratch_location(spark, "digest-index")) as index:
        return index.add(docs, batch="corpus")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return exactly one row per distinct text, preserving all columns."""
    return apply_dedup_decisions(docs, find_exact_duplicates(docs))
