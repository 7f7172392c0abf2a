"""Shared Spark helpers for reading a corpus, batching texts and materialising intermediate results."""

import os
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewatch.llm.kernels import arrays
from lapsewatch.session import session_settings
from lapsewatch.sources.files import child
from lapsewatch.sources.workspace import resolve_output_folder

Columns = Mapping[str, pa.Array | np.ndarray | list]

# Batch size limits for a task. The byte limit is exceeded only if a single text is larger.
BATCH_BYTES = 1 << 20
BATCH_ROWS = 4_096

# A materialised step's shuffle files are never read again, so Spark can delete them immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_corpus_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read all columns of the Parquet table `name` from a corpus folder."""
    return spark.read.parquet(child(input_dir, f"{name}.parquet"))


def expose_package_to_workers(spark: SparkSession) -> None:
    """Add this package's location to the Python workers' PYTHONPATH in local mode.

    On a cluster the package must be installed on the executors or shipped with `--py-files`.
    """
    context = spark.sparkContext
    package_root = str(Path(__file__).resolve().parents[2])
    python_paths = context.environment.get("PYTHONPATH", "").split(os.pathsep)
    if (
        re.fullmatch(r"local(\[.*\])?", context.master)
        and package_root not in python_paths
    ):
        context.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [package_root, *python_paths])
        )


def clean_text() -> Column:
    """Return `text` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and the cleaned `text`, cast to the types that the kernels expect."""
    expose_package_to_workers(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), clean_text())


def materialise(df: DataFrame, step_name: str) -> DataFrame:
    """Write `df` to a new table in the shared folder and read it back, to survive executor loss."""
    spark = df.sparkSession
    path = resolve_output_folder(spark, None, step_name)
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to the Arrow schema that Spark expects for a task's output."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def split_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their `text` column, preserving row order."""
    for batch in batches:
        _, bounds = arrays.unpack_binary(batch["text"])
        for offset, n_rows in arrays.iter_row_slices(bounds, batch_bytes, BATCH_ROWS):
            yield batch.slice(offset, n_rows)


def map_batches(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Map each small batch of rows with a `text` column to any number of rows with schema `ddl`."""
    expose_package_to_workers(df.sparkSession)
    schema = ddl_to_arrow_schema(ddl)

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, batch_bytes):
            yield pa.RecordBatch.from_pydict(dict(kernel(batch)), schema)

    return df.mapInArrow(apply_kernel, ddl)


def map_documents(
    docs: DataFrame,
    kernel: Callable[[pa.Array], Columns],
    ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return `doc_id` and the `ddl` columns that `kernel` computes per text, without a shuffle."""
    return map_batches(
        select_id_and_text(docs),
        lambda batch: {"doc_id": batch["doc_id"], **kernel(batch["text"])},
        f"doc_id long, {ddl}",
        batch_bytes,
    )


def with_kernel_result(
    docs: DataFrame, kernel: Callable[[pa.Array], Columns], ddl: str
) -> DataFrame:
    """Return each input row as the struct `row`, and `kernel`'s result for its text as `found`.

    Only the text is sent to Python and nothing is shuffled. Separate structs avoid name collisions.
    """
    expose_package_to_workers(docs.sparkSession)
    schema = ddl_to_arrow_schema(ddl)

    def apply_kernel(texts: pa.Array) -> pa.Array:
        batches = split_batches(
            [pa.record_batch({"text": arrays.to_contiguous_array(texts)})]
        )
        results = [
            pa.RecordBatch.from_pydict(dict(kernel(batch["text"])), schema)
            for batch in batches
        ]
        return arrays.to_contiguous_array(
            pa.Table.from_batches(results, schema).to_struct_array()
        )

    kernel_result = F.arrow_udf(apply_kernel, StructType.fromDDL(ddl))(clean_text())
    # The explode blocks filter pushdown, which would otherwise make Spark run the kernel twice.
    return docs.select(
        F.struct("*").alias("row"), F.explode(F.array(kernel_result)).alias("found")
    )


def replace_text(kernel_results: DataFrame, text: Column) -> DataFrame:
    """Unnest `with_kernel_result` rows, updating their text and `n_chars` where `text` is non-null."""
    row = F.col("row").withField("text", F.coalesce(text, F.col("row.text")))
    row_schema = kernel_results.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = F.length(text).cast(row_schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(length, F.col("row.n_chars")))
    return kernel_results.select(row.alias("row")).select("row.*")


def sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` distinct rows with an id, by id hash for reproducibility on any cluster."""
    valid_labels = labels.where(F.col("doc_id").isNotNull()).distinct()
    return valid_labels.orderBy(F.xxhash64("doc_id"), *valid_labels.columns).limit(
        max_rows
    )
