"""Fixtures for the shared Spark session and the test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from bomlens.session import get_local_session
from tests import builders


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = get_local_session(memory="4g", settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return builders.write_dataset(
        tmp_path_factory.mktemp("odd"), **builders.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return builders.write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """Override Spark SQL settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Force large-table query plans on small inputs: many shuffle partitions and no automatic broadcast joins."""
    configure(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
