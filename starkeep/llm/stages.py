"""Sequential runner for corpus stages that can resume after the last completed stage.

Each stage attempt writes to its own Parquet directory, then writes a completion record pointing to it.
Only recorded directories are read, so partial output from a failed attempt is harmless. It is never deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starkeep.runtime.files import Folder
from starkeep.runtime.frames import create_local_df
from starkeep.runtime.scratch import observed

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_COMPLETION_RECORDS_DIR = "_finished"


def run_stages(
    stages: Sequence[Stage], docs: DataFrame, corpus_path: str, work_dir: str
) -> DataFrame:
    """Run each stage on the materialized output of the previous one and return the final output.

    Stages recorded as complete in `work_dir` are skipped. Raises `ValueError` if a record belongs to
    a different corpus or stage. The corpus must not change between attempts.
    """
    spark = docs.sparkSession
    folder = Folder(spark, work_dir)
    folder.create(_COMPLETION_RECORDS_DIR)
    for stage_number, (stage_name, stage_fn) in enumerate(stages, 1):
        record_path = f"{_COMPLETION_RECORDS_DIR}/{stage_number:03d}.json"
        stage_metadata = {
            "stage": stage_name,
            "corpus": Folder(spark, corpus_path).location,
        }
        if not folder.exists(record_path):
            attempt_dir = f"{stage_number:03d}-{stage_name}-{uuid.uuid4().hex[:12]}"
            result, observation = observed(
                stage_fn(spark, docs, corpus_path), count="count(*)"
            )
            result.write.parquet(folder.path(attempt_dir))
            folder.write_new(
                record_path,
                json.dumps(
                    {
                        **stage_metadata,
                        "folder": attempt_dir,
                        "rows": observation.get["count"],
                    }
                ),
            )
        record = json.loads(folder.read_text(record_path))
        if not stage_metadata.items() <= record.items():
            raise ValueError(
                f"{work_dir} holds {record['stage']} of {record['corpus']} as stage {stage_number}"
            )
        docs = spark.read.parquet(folder.path(record["folder"]))
    return docs


def get_stage_progress(spark: SparkSession, work_dir: str) -> DataFrame:
    """Return each completed `stage` in order, with its output row count (`rows`) and `location`."""
    folder = Folder(spark, work_dir)
    records = (
        json.loads(folder.read_text(f"{_COMPLETION_RECORDS_DIR}/{name}"))
        for name in folder.names(_COMPLETION_RECORDS_DIR)
    )
    rows = (
        (record["stage"], record["rows"], folder.path(record["folder"]))
        for record in records
    )
    return create_local_df(spark, rows, "stage string, rows bigint, location string")
