"""Persist trained models as small Parquet tables, so that all batches of a corpus are scored consistently.

A model's size is bounded by its own parameters and does not grow with the corpus. Saving fails if
the location already exists.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import SparkSession

from starkeep.llm.language import LanguageFilter
from starkeep.runtime.frames import create_local_df

_FILTER_SCHEMA = "languages array<string>, false_positive_rates array<double>, slots bigint, planes binary"


def save_filter(spark: SparkSession, model: LanguageFilter, location: str) -> None:
    """Save a language filter from `train_filter`, even if it contains no languages."""
    row = (
        model.languages,
        model.false_positive_rates,
        model.planes.shape[1],
        model.planes.tobytes(),
    )
    create_local_df(spark, [row], _FILTER_SCHEMA).write.parquet(location)


def load_filter(spark: SparkSession, location: str) -> LanguageFilter:
    """Load a language filter exactly as it was saved."""
    row = spark.read.parquet(location).first()
    planes = np.frombuffer(row["planes"], np.uint8).reshape(-1, row["slots"])
    return LanguageFilter(
        row["languages"], planes, np.array(row["false_positive_rates"])
    )


def save_log_ratios(spark: SparkSession, log_ratios: np.ndarray, location: str) -> None:
    """Save the per-bucket log ratios from `fit_log_ratios`."""
    create_local_df(spark, [(log_ratios,)], "log_ratios array<double>").write.parquet(
        location
    )


def load_log_ratios(spark: SparkSession, location: str) -> np.ndarray:
    """Load the per-bucket log ratios exactly as they were saved."""
    return np.array(spark.read.parquet(location).first()["log_ratios"])
