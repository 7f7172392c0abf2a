"""Readers for the input tables and Parquet writers for job output."""

from collections.abc import Iterable, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewatch.sources.csv_folders import is_multiline_enabled, read_csv
from lapsewatch.sources.files import child, exists, list_names, validate_overwrite_path
from lapsewatch.sources.schemas import INPUT_TABLES


def candidate_table_paths(input_dir: str, name: str) -> list[str]:
    """Return the possible file or directory paths of an input table, in order of preference."""
    return [child(input_dir, f"{name}.parquet"), child(input_dir, f"{name}.csv")]


def resolve_table_path(spark: SparkSession, input_dir: str, name: str) -> str:
    """Return the first candidate path that exists for an input table."""
    for path in candidate_table_paths(input_dir, name):
        if exists(spark, path):
            return path
    raise FileNotFoundError(f"{input_dir} holds neither {name}.parquet nor {name}.csv")


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    path = resolve_table_path(spark, input_dir, name)
    if path.endswith(".csv"):
        return read_csv(spark, path, INPUT_TABLES[name], is_multiline_enabled(spark))
    return spark.read.schema(INPUT_TABLES[name]).parquet(path)


def read_tables(spark: SparkSession, input_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the order given."""
    return [read_table(spark, input_dir, name) for name in names]


def register_tables(spark: SparkSession, input_dir: str, *names: str) -> None:
    """Register each input table as a temporary view with the same name."""
    for name in names:
        read_table(spark, input_dir, name).createOrReplaceTempView(name)


def is_table_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the table at `path` has a `_SUCCESS` marker from a completed write."""
    return exists(spark, child(path, "_SUCCESS"))


def read_output_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a job's Parquet output, or return an empty DataFrame if it does not exist yet."""
    if not exists(spark, path):
        return create_small_df(spark, [], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` and read it back."""
    rows.write.parquet(
        validate_overwrite_path(rows.sparkSession, path), mode="overwrite"
    )
    return read_output_table(rows.sparkSession, path, rows.schema)


def append_new(rows: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Append only the rows whose keys are not already in the table, making the load idempotent."""
    spark = rows.sparkSession
    existing_df = read_output_table(spark, path, rows.schema)
    new_df = rows.join(existing_df, list(keys), "left_anti").select(*rows.columns)
    new_df.write.parquet(path, mode="append")
    return read_output_table(spark, path, rows.schema)


def overwrite_partitions(
    rows: DataFrame,
    path: str,
    partition_column: str,
    dates: Sequence[date] | None = None,
) -> DataFrame:
    """Overwrite a table partitioned by a date column and read back the full table.

    If `dates` is given, only those partitions are overwritten, including any that now have no rows.
    All other partitions are left unchanged.
    """
    spark = rows.sparkSession
    if dates is None:
        writer = rows.write.option("partitionOverwriteMode", "static")
        writer.parquet(
            validate_overwrite_path(spark, path),
            mode="overwrite",
            partitionBy=partition_column,
        )
        return read_output_table(spark, path, rows.schema)

    partition_dirs = [child(path, f"{partition_column}={day}") for day in dates]
    previous_files = {
        partition_dir: list_names(spark, partition_dir)
        for partition_dir in partition_dirs
    }
    writer = rows.where(F.col(partition_column).isin(*dates)).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(
        validate_overwrite_path(spark, path),
        mode="overwrite",
        partitionBy=partition_column,
    )
    for partition_dir, files in previous_files.items():
        # Dynamic partition overwrite skips partitions with no new rows, so truncate them explicitly.
        if files and files == list_names(spark, partition_dir):
            write_table(rows.drop(partition_column).limit(0), partition_dir)
    return read_output_table(spark, path, rows.schema)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as fitted parameters.

    Using Arrow gives the optimizer exact size statistics and avoids starting a Python worker.
    """
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
