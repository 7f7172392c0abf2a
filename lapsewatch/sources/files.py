"""Hadoop FileSystem helpers for small metadata files and directory listings."""

import hashlib
import json
import re
import time
from typing import Any

from pyspark.sql import SparkSession

# Matches the entries Spark writes to a table or model directory.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-.*|\w+=.*|_.*|\..*\.crc|\.spark-staging-.*|metadata|stages"
)

# Captures the path, length (files only) and modification time from Hadoop's FileStatus.toString().
_FILE_STATUS_PATTERN = re.compile(
    r"\{path=([^;]*); isDirectory=(?:true|false; length=(\d+))[^{}]*?; modification_time=(\d+)"
)


def child(base_path: str, *names: str) -> str:
    """Join path segments onto `base_path`, which may be a URI."""
    return "/".join([str(base_path).rstrip("/"), *names])


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, using the session's defaults, for use outside Spark."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in `directory`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the listing as one string, since a Py4J call per entry is slow for large directories.
    jvm = spark._jvm
    paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)[1:-1]
    entries = listing.split(f",{child(fs.makeQualified(hadoop_path).toString(), '')}")
    return sorted(entry.rpartition("/")[2] for entry in entries if entry)


def validate_overwrite_path(spark: SparkSession, path: str) -> str:
    """Return `path` after checking that it is new or contains only Spark table or model output.

    This prevents a wrong output path from overwriting a user's own `test` or `scores` directory.
    """
    for name in list_names(spark, path):
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name):
            raise FileExistsError(
                f"Not replacing {path}: no job wrote its entry {name!r}"
            )
    return path


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def _parse_file_statuses(
    spark: SparkSession, statuses: Any
) -> list[tuple[str, str, str]]:
    """Return (path, length, mtime) strings for each FileStatus. Length is empty for directories.

    The listing is fetched from the JVM as one string. Falls back to per-entry Py4J calls if the
    file system or an unusual file name produces an unexpected format.
    """
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        statuses
    )
    matches = _FILE_STATUS_PATTERN.findall(listing)
    if len(matches) == listing.count("; isDirectory=") == len(statuses):
        return matches
    return [
        (
            status.getPath().toString(),
            "" if status.isDirectory() else str(status.getLen()),
            str(status.getModificationTime()),
        )
        for status in statuses
    ]


def fingerprint(spark: SparkSession, path: str) -> str | None:
    """Hash the name, size and modification time of every file at or under `path`.

    File contents are not read. Returns None if the path does not exist.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    # Sum the per-file digests so that the result is independent of listing order.
    digest_sum, pending_paths = 0, [hadoop_path]
    while pending_paths:
        statuses = fs.listStatus(pending_paths.pop())
        for index, (entry_path, length, mtime) in enumerate(
            _parse_file_statuses(spark, statuses)
        ):
            if not length:
                pending_paths.append(statuses[index].getPath())
            else:
                metadata = f"{entry_path.rpartition('/')[2]} {length} {mtime}"
                digest_sum += int.from_bytes(
                    hashlib.sha256(metadata.encode()).digest()[:16]
                )
    return f"{digest_sum:x}"


def set_sequential_mtimes(spark: SparkSession, directory: str) -> None:
    """Assign increasing modification times to a newly written table's files, in part-number order.

    The file stream source orders files by modification time, which would otherwise reflect task
    completion order.
    """
    part_files = [
        name for name in list_names(spark, directory) if name.startswith("part-")
    ]
    for mtime_ms, name in enumerate(
        sorted(part_files, key=len), time.time_ns() // 1_000_000
    ):
        fs, hadoop_path = _resolve_hadoop_path(spark, child(directory, name))
        fs.setTimes(hadoop_path, mtime_ms, -1)
        if fs.getFileStatus(hadoop_path).getModificationTime() != mtime_ms:
            raise OSError(
                f"The store of {directory} cannot date files, so it cannot keep them in order"
            )


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write one JSON object as a single UTF-8 file."""
    content = json.dumps(document, indent=2, ensure_ascii=False, allow_nan=False) + "\n"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content.encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a JSON object from a file. Returns None if the file is missing or partially written."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except ValueError:
        return None
    finally:
        stream.close()
