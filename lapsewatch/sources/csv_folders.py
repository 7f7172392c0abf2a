"""Lossless CSV I/O that preserves whitespace, quotes, line breaks, nulls and empty strings."""

import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from lapsewatch.sources.files import validate_overwrite_path

# Session config key that users set to declare that no input value contains a line break.
SINGLE_LINES_SETTING = "spark.lapsewatch.csvSingleLineRecords"

# Multiline CSV files are not splittable (one task per file), so cap the number of rows per file.
MAX_FILE_ROWS = 250_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite the CSV folder at `path`. Nulls become empty fields; empty strings are quoted."""
    output_path = validate_overwrite_path(rows.sparkSession, path)
    writer = rows.write.options(**_CSV_OPTIONS, maxRecordsPerFile=MAX_FILE_ROWS)
    writer.csv(output_path, mode="overwrite", lineSep="\n")


def _load_strict_csv(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    schema: StructType,
    multiline: bool,
) -> DataFrame:
    # Spark parses both empty fields and values equal to nullValue as null. A sentinel that never
    # occurs in the data keeps quoted empty strings distinct from null.
    null_sentinel = uuid.uuid4().hex
    df = reader.options(**_CSV_OPTIONS, columnPruning=False).csv(
        path,
        schema=schema,
        mode="FAILFAST",
        enforceSchema=False,
        nullValue=null_sentinel,
        multiLine=multiline,
    )
    # The parser only validates the columns a query selects, in the rows that pass its filters.
    # A generator blocks column pruning and predicate pushdown, so every record is fully validated.
    return df.select(F.inline(F.array(F.struct("*"))))


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = True
) -> DataFrame:
    """Read a CSV file or folder, failing if a header, field count or value violates `schema`.

    By default values may contain line breaks, so each file is read by a single task. This suits the
    size-capped files from `write_csv`. Pass `multiline=False` for large files with one record per
    line so that Spark can split them across tasks. Both LF and CRLF line endings are supported.
    """
    return _load_strict_csv(spark.read, path, schema, multiline)


def stream_csv(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Stream CSV files from an input table's folder, with the same validation as `read_csv`."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return _load_strict_csv(reader, path, schema, is_multiline_enabled(spark))


def is_multiline_enabled(spark: SparkSession) -> bool:
    """Return True unless the session is configured for single-line CSV records."""
    return spark.conf.get(SINGLE_LINES_SETTING, "false").lower() != "true"
