"""Corpus pipeline: language filtering, exact and near deduplication, decontamination and BPE encoding.

Each stage takes `(spark, docs, sf_dir)` and processes the previous stage's output. `sf_dir` is a
corpus directory containing `documents.parquet` and `benchmark.parquet`. Every stage except the last
preserves its input columns, including any extra ones, and returns no rows for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

With `--work FOLDER`, rerunning the command resumes after the last completed stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from starkeep.llm.bpe import load_vocabulary
from starkeep.llm.contamination import decontaminate
from starkeep.llm.exact import drop_exact_duplicates
from starkeep.llm.language import drop_unidentified, train_filter
from starkeep.llm.queries import encode_and_verify, read_table
from starkeep.llm.simhash import drop_near_duplicates
from starkeep.llm.stages import get_stage_progress, run_stages
from starkeep.runtime.scratch import new_scratch_location
from starkeep.runtime.session import build_session


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a filter on the labelled languages and drop texts that match none, are null or have no letters."""
    return drop_unidentified(docs, train_filter(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, ignoring whitespace differences. Keep the longest, breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per SimHash cluster (4-word shingles, Hamming distance at most 4)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item with up to 20% of its words edited. Null texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token `ids`, token count, and digests of the ids and decoded text. Null texts have no ids."""
    return encode_and_verify(docs, load_vocabulary())


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the corpus, writing each stage's output as Parquet and reading it back.

    Outputs go to `work_dir`, which defaults to a new shared scratch location. Stages completed there are skipped.
    """
    return run_stages(
        STAGES,
        read_table(spark, sf_dir, "documents"),
        sf_dir,
        work_dir or new_scratch_location(spark, "pipeline"),
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Clean a corpus and encode it.")
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    parser.add_argument(
        "--work", help="shared folder for the stages' results; name it again to resume"
    )
    arguments = parser.parse_args()
    session = build_session()
    work_folder = arguments.work or new_scratch_location(session, "pipeline")
    run(session, arguments.corpus, work_folder).write.parquet(arguments.output)
    get_stage_progress(session, work_folder).show(truncate=False)
