"""Streaming readers for the input tables, and stream deduplication."""

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators.skew import get_shuffle_partitions
from lapsewatch.sources.csv_folders import stream_csv
from lapsewatch.sources.files import (
    child,
    set_sequential_mtimes,
    exists,
    fingerprint,
    is_folder,
    qualify_path,
    read_json,
    validate_overwrite_path,
    write_json,
)
from lapsewatch.sources.schemas import INPUT_TABLES
from lapsewatch.sources.tables import (
    read_table,
    create_small_df,
    resolve_table_path,
    write_table,
)

DEFAULT_BATCHES = 3
_MAX_FILES_PER_BATCH = 10_000

FIRST_ARRIVAL = "_first_arrival"


def read_file_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Stream files from the directory `path` using the schema of the input table `table_name`.

    Files are read as CSV if the directory name ends in `.csv`, and as Parquet otherwise.
    """
    if path.endswith(".csv"):
        return stream_csv(spark, path, INPUT_TABLES[table_name], files_per_batch)
    reader = spark.readStream.schema(INPUT_TABLES[table_name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _check_recorded_source(
    spark: SparkSession, table_name: str, work_dir: str, source: dict
) -> bool:
    """Return whether `work_dir` has source metadata for the table. Raise if it differs from `source`."""
    recorded_source = read_json(spark, child(work_dir, f"{table_name}.json"))
    if recorded_source not in (None, source):
        raise ValueError(
            f"The {table_name} table has changed since {work_dir} began; use a new folder"
        )
    return recorded_source is not None


def read_static_table(
    spark: SparkSession, input_dir: str, table_name: str, work_dir: str
) -> DataFrame:
    """Read a static input table that a job's output depends on. It must not change between runs."""
    source = {
        "files": fingerprint(spark, resolve_table_path(spark, input_dir, table_name))
    }
    if not _check_recorded_source(spark, table_name, work_dir, source):
        write_json(spark, child(work_dir, f"{table_name}.json"), source)
    return read_table(spark, input_dir, table_name)


def read_table_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    work_dir: str,
    batches: int = DEFAULT_BATCHES,
    max_files: float = _MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream an input table, spreading its existing data over about `batches` micro-batches.

    A directory is streamed in place, regardless of its initial file count, and files added later
    are picked up. A single file is split once into part files under `work_dir` and replayed in its
    original row order. It must not change afterwards.
    """
    path = resolve_table_path(spark, input_dir, table_name)
    df = read_table(spark, input_dir, table_name)
    is_directory = is_folder(spark, path)
    source = (
        {"folder": qualify_path(spark, path)}
        if is_directory
        else {"file": fingerprint(spark, path)}
    )
    staging_dir = child(work_dir, table_name)
    if not _check_recorded_source(spark, table_name, work_dir, source):
        if not is_directory:
            writer = df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / batches)
            )
            writer.parquet(
                validate_overwrite_path(spark, staging_dir), mode="overwrite"
            )
        write_json(spark, child(work_dir, f"{table_name}.json"), source)

    if not is_directory:
        path = staging_dir
        df = spark.read.schema(df.schema).parquet(staging_dir)
    files_per_batch = min(max(len(df.inputFiles()) // batches, 1), max_files)
    return read_file_stream(spark, path, table_name, files_per_batch)


def read_ordered_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    work_dir: str,
    sort_columns: Sequence[str],
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Like `read_table_stream`, but deduplicate and sort the rows added since the last call.

    New rows are sorted by `sort_columns` across all source files and staged under `work_dir` as part
    files with increasing modification times. Subsequent calls also write an empty part file to
    trigger a micro-batch, in case the job was stopped before its timers fired.
    """
    source_df = read_table_stream(
        spark, input_dir, table_name, work_dir, batches=1, max_files=math.inf
    )
    staging_dir = child(work_dir, "in_order")
    files_per_batch = math.ceil(get_shuffle_partitions(source_df) / batches)

    def write_sorted_batch(batch_df: DataFrame, batch_id: int) -> None:
        partitioned_df = batch_df.distinct().repartitionByRange(
            batches * files_per_batch, *sort_columns
        )
        write_table(
            partitioned_df.sortWithinPartitions(*sort_columns),
            child(staging_dir, f"delivery-{batch_id}"),
        )
        set_sequential_mtimes(spark, child(staging_dir, f"delivery-{batch_id}"))

    is_resumed = exists(spark, staging_dir)
    writer = source_df.writeStream.foreachBatch(write_sorted_batch).trigger(
        availableNow=True
    )
    writer.start(checkpointLocation=child(work_dir, "sorted")).awaitTermination()
    if is_resumed:
        write_table(
            create_small_df(spark, [], source_df.schema),
            child(staging_dir, f"tick-{uuid.uuid4().hex}"),
        )
    return read_file_stream(spark, child(staging_dir, "*"), table_name, files_per_batch)


def aggregate_with_first_arrival(
    stream_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream by `keys`, setting `FIRST_ARRIVAL` for groups seen in only one batch so far.

    In update mode Spark emits only the groups that a batch updates, so the flag is true exactly once
    per group. Batch timestamps are checkpointed, so a replayed batch produces the same result.
    """
    is_first_arrival = F.min("_batch_time") == F.max("_batch_time")
    timestamped_df = stream_df.withColumn("_batch_time", F.current_timestamp())
    return timestamped_df.groupBy(*keys).agg(
        *aggregates, is_first_arrival.alias(FIRST_ARRIVAL)
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream on its first column (the row ID), no matter how late duplicates arrive.

    Unlike `dropDuplicates`, partial aggregation collapses duplicates before the shuffle, so a row
    that is resent millions of times does not overload the task that holds its state.
    """
    id_column, *value_columns = stream_df.columns
    flagged_df = aggregate_with_first_arrival(
        stream_df, [id_column], *(F.first(name).alias(name) for name in value_columns)
    )
    return flagged_df.filter(FIRST_ARRIVAL).drop(FIRST_ARRIVAL)
