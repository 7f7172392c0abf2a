"""Write a corpus as compact binary token ID files and read them back with random access.

A folder holds `.pfor` files and a Parquet `manifest` that lists them in document ID order. Each
file has the following sections, with all metadata stored as 8-byte little-endian integers:

    blocks      concatenated token IDs of all documents, in patched frame-of-reference blocks
    index       byte offset of each block, followed by the end offset of the last block
    doc_ids     document IDs in ascending order
    bounds      offset of each document's first token, followed by the total token count
    footer      block count, document count and the magic bytes LWPFOR01
"""

import os
import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.corpus import (
    BATCH_BYTES,
    BATCH_ROWS,
    select_id_and_text,
    expose_package_to_workers,
    split_batches,
    materialise,
)
from lapsewatch.llm.kernels import arrays
from lapsewatch.llm.kernels.patched_frames import (
    IDS_PER_BLOCK,
    PERCENTILE,
    decode_blocks,
    encode_blocks,
)
from lapsewatch.llm.kernels.tokens import TOKEN_ID_DTYPE, encoder
from lapsewatch.operators.ordering import with_window_columns, sort_into_slices
from lapsewatch.sources.files import child, exists, qualify_path

TOKENS_PER_FILE = 1 << 27

_FOOTER_STRUCT = struct.Struct("<qq8s")
_MAGIC_BYTES = b"LWPFOR01"
_INT64_DTYPE = np.dtype("<i8")
_FILE_STATS_SCHEMA = "file string, first_doc_id long, part long, n_docs long, n_tokens long, n_bytes long"


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:") or ":/" not in path:
        return fs.LocalFileSystem(), os.path.abspath(path.removeprefix("file:"))
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


class _TokenFileWriter:
    """Streams documents to a new file, buffering only the token IDs of the last partial block."""

    def __init__(self, folder: str, percentile: float) -> None:
        # A retried task writes under a new name, and the manifest lists only the successful attempt.
        self.name = f"part-{uuid.uuid4().hex}.pfor"
        file_system, resolved_path = _resolve_filesystem(folder)
        file_system.create_dir(resolved_path)
        self._stream = file_system.open_output_stream(
            child(resolved_path, self.name), compression=None
        )
        self._percentile = percentile
        self._unfinished = np.empty(0, TOKEN_ID_DTYPE)
        self._block_sizes = []
        self._doc_ids = []
        self._lengths = []
        self.n_tokens = 0

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        encoded, block_sizes = encode_blocks(token_ids, self._percentile)
        self._stream.write(encoded)
        self._block_sizes.append(block_sizes)

    def add(
        self, doc_ids: np.ndarray, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append documents whose tokens are delimited by `offsets` in `token_ids`."""
        self._doc_ids.append(doc_ids.copy())
        self._lengths.append(np.diff(offsets))
        self.n_tokens += len(token_ids)
        token_ids = np.concatenate([self._unfinished, token_ids])
        aligned_length = len(token_ids) - len(token_ids) % IDS_PER_BLOCK
        self._write_blocks(token_ids[:aligned_length])
        self._unfinished = token_ids[aligned_length:]

    def finish(self, part: int) -> pa.RecordBatch:
        """Flush and close the file, and return its manifest entry."""
        self._write_blocks(self._unfinished)
        block_offsets = arrays.lengths_to_offsets(np.concatenate(self._block_sizes))
        doc_ids = np.concatenate(self._doc_ids)
        for section in (
            block_offsets,
            doc_ids,
            arrays.lengths_to_offsets(np.concatenate(self._lengths)),
        ):
            self._stream.write(section.astype(_INT64_DTYPE).tobytes())
        self._stream.write(
            _FOOTER_STRUCT.pack(len(block_offsets) - 1, len(doc_ids), _MAGIC_BYTES)
        )
        entry = {"file": self.name, "first_doc_id": doc_ids[0], "part": part}
        entry |= {
            "n_docs": len(doc_ids),
            "n_tokens": self.n_tokens,
            "n_bytes": self._stream.tell(),
        }
        self._stream.close()
        return pa.RecordBatch.from_pylist([entry])


class TokenFile:
    """Random-access reader for a token file. Document `doc_ids[i]` starts at token `bounds[i]`."""

    def __init__(self, path: str) -> None:
        file_system, resolved_path = _resolve_filesystem(path)
        self._file = file_system.open_input_file(resolved_path)
        footer_start = max(self._file.size() - _FOOTER_STRUCT.size, 0)
        footer = self._file.read_at(_FOOTER_STRUCT.size, footer_start)
        if len(footer) < _FOOTER_STRUCT.size or not footer.endswith(_MAGIC_BYTES):
            raise ValueError(f"{path} is not a complete token file")
        n_blocks, n_docs, _ = _FOOTER_STRUCT.unpack(footer)
        metadata_size = (n_blocks + 2 * n_docs + 2) * _INT64_DTYPE.itemsize
        metadata = np.frombuffer(
            self._file.read_at(metadata_size, footer_start - metadata_size),
            _INT64_DTYPE,
        )
        self._index, self.doc_ids, self.bounds = np.split(
            metadata, [n_blocks + 1, -n_docs - 1]
        )

    def __enter__(self) -> "TokenFile":
        return self

    def __exit__(self, *_: object) -> None:
        self._file.close()

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the tokens in `[start, end)`, fetching only the blocks that contain them."""
        if not 0 <= start <= end <= self.bounds[-1]:
            raise IndexError(f"The file has no tokens from {start} to {end}")
        block_offsets = self._index[
            start // IDS_PER_BLOCK : -(-end // IDS_PER_BLOCK) + 1
        ]
        encoded = self._file.read_at(
            int(block_offsets[-1] - block_offsets[0]), int(block_offsets[0])
        )
        token_ids = decode_blocks(
            np.frombuffer(encoded, np.uint8), block_offsets[:-1] - block_offsets[0]
        )
        return token_ids[start % IDS_PER_BLOCK :][: end - start]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    percentile: float = PERCENTILE,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and write the tokens to a new folder in `doc_id` order.

    Returns the manifest, where `start` is the total token count of all preceding files. The manifest
    is written last, so a folder without one is incomplete. A null or empty text encodes to `end_id`
    alone. Duplicate rows are written consecutively; rows with a null ID are dropped. A document is
    never split across files. The folder must be accessible to both Spark and PyArrow.

    An empty input reads back as empty. Other columns are ignored, regardless of their names.
    """
    spark = docs.sparkSession
    manifest_path = child(folder, "manifest")
    if exists(spark, manifest_path):
        raise FileExistsError(f"{folder} already holds token files")
    output_dir = qualify_path(spark, folder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, part = None, 0
        for batch in split_batches(batches, min(2 * BATCH_BYTES, tokens_per_file)):
            writer = writer or _TokenFileWriter(output_dir, percentile)
            token_ids, offsets = encoder(tokenizer_path).encode(batch["text"], end_id)
            writer.add(batch["doc_id"].to_numpy(), token_ids, offsets)
            if writer.n_tokens >= tokens_per_file:
                yield writer.finish(part)
                writer, part = None, part + 1
        if writer:
            yield writer.finish(part)

    sorted_docs = (
        docs.select("doc_id", "text")
        .filter(F.col("doc_id").isNotNull())
        .orderBy("doc_id")
    )
    file_stats = materialise(
        select_id_and_text(sorted_docs).mapInArrow(write_partition, _FILE_STATS_SCHEMA),
        "token-file-list",
    )
    sorted_stats = sort_into_slices(
        file_stats.withColumn("all", F.lit(0)), ["first_doc_id", "part"]
    )
    running_totals = with_window_columns(
        sorted_stats, ["all"], running={"so_far": F.col("n_tokens")}
    )
    manifest = running_totals.select(
        *file_stats.columns, (F.col("so_far") - F.col("n_tokens")).alias("start")
    )
    manifest.write.parquet(manifest_path)
    return spark.read.parquet(manifest_path)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's documents as `doc_id`, `start` (global offset), `n_tokens` and `token_ids`.

    `token_ids` is binary, with four little-endian bytes per ID. A truncated file raises an error.
    """
    expose_package_to_workers(spark)
    input_dir = qualify_path(spark, folder)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with TokenFile(child(input_dir, entry["file"])) as file:
                for first_doc, n_docs in arrays.iter_row_slices(
                    file.bounds, BATCH_BYTES // 2, BATCH_ROWS
                ):
                    offsets = file.bounds[first_doc : first_doc + n_docs + 1]
                    token_ids = file.read(offsets[0], offsets[-1])
                    yield pa.record_batch(
                        {
                            "doc_id": file.doc_ids[first_doc : first_doc + n_docs],
                            "start": entry["start"] + offsets[:-1],
                            "n_tokens": np.diff(offsets),
                            "token_ids": arrays.pack_binary(
                                token_ids, offsets - offsets[0]
                            ),
                        }
                    )

    manifest = spark.read.parquet(child(folder, "manifest")).select("file", "start")
    partitioned_by_file = manifest.repartitionByRange(max(manifest.count(), 1), "start")
    return partitioned_by_file.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, token_ids binary"
    )
