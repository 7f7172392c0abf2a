"""Fixtures that split a few documents into small blocks and batches to simulate a large corpus."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from lapsewatch.llm.blocks import BLOCK_BYTES_CONF_KEY
from lapsewatch.session import session_settings


@pytest.fixture
def in_small_parts(spark: SparkSession, as_if_large: None) -> Iterator[None]:
    settings = {
        BLOCK_BYTES_CONF_KEY: "8000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
    }
    with session_settings(spark, settings):
        yield
