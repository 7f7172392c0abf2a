"""Shared fixtures for the Spark session and input directories."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators.joins import MAX_BROADCAST_BYTES_SETTING
from lapsewatch.operators.skew import MIN_HOT_ROWS_SETTING
from lapsewatch.session import get_session, session_settings
from lapsewatch.sources.schemas import INPUT_TABLES
from lapsewatch.sources.tables import create_small_df
from tests.helpers import write_inputs
from tests.odd_rows import make_edge_case_tables

# Settings that force small tables through the large-scale code paths.
LARGE_SCALE_SETTINGS = {
    MIN_HOT_ROWS_SETTING: "20",
    MAX_BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        yield


def get_dataset_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return get_dataset_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_dataset_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_dataset_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return an input directory with two patients and all other tables empty."""
    patients = [("P1", 40, 1, 0), ("P2", None, None, None)]
    return write_inputs(tmp_path_factory.mktemp("empty"), patients=patients)


@pytest.fixture
def table(spark: SparkSession) -> Callable[[str, Iterable[Sequence]], DataFrame]:
    """Return a factory that builds a DataFrame from rows, using the named input table's schema."""
    return lambda name, rows: create_small_df(spark, rows, INPUT_TABLES[name])
