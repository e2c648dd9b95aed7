from __future__ import annotations

import os
from pathlib import Path

import pytest

from starkeep.runtime.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        # Use a time zone with DST to expose accidental conversions of timezone-naive timestamps.
        "spark.sql.session.timeZone": "Europe/Stockholm",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Spread even small inputs over several shuffle partitions to simulate a cluster."""
    configure(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_location(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_location(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd tables"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_location(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        dict.fromkeys(generate_edge_case_tables(seed=1), ()),
    )
