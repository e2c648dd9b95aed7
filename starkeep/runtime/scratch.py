"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from starkeep.runtime.files import Folder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_checkpoint_dir_lock = threading.Lock()
_temporary_checkpoints: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar(
    "temporary_pins", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it on the SparkContext if needed.

    Only local sessions may leave it unset. They fall back to a new temporary directory that is removed at exit.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        active_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or active_dir
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise ValueError(
                    f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="starkeep-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        if not active_dir:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_location(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame as Parquet in the checkpoint directory and read it back.

    This gives Spark accurate size statistics for join planning and enables column pruning.
    """
    spark = rows.sparkSession
    location = new_scratch_location(spark, "pinned")
    if (temp_checkpoints := _temporary_checkpoints.get()) is not None:
        temp_checkpoints.append((spark, location))
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


@contextmanager
def temporary_pins() -> Iterator[None]:
    """On exit, delete the checkpoints `pin` wrote in this block. Others are kept, as lazy results may need them."""
    temp_checkpoints: list[tuple[SparkSession, str]] = []
    token = _temporary_checkpoints.set(temp_checkpoints)
    try:
        yield
    finally:
        _temporary_checkpoints.reset(token)
        for spark, location in temp_checkpoints:
            parent, _, name = location.rpartition("/")
            Folder(spark, parent).remove(name)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage. Unlike `pin`, this preserves partitioning and row order."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def observed(rows: DataFrame, **measures: str) -> tuple[DataFrame, Observation]:
    """Attach an Observation that collects named SQL aggregates during the DataFrame's first action."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(expr(f"{sql} AS {name}") for name, sql in measures.items())
        ),
        observation,
    )


def checkpoint_with_metrics(rows: DataFrame, **measures: str) -> tuple[DataFrame, dict]:
    """Materialise a DataFrame with `pin` and collect named SQL aggregates in the same pass."""
    observed_df, observation = observed(rows, **measures)
    return pin(observed_df), observation.get
