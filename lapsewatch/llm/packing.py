"""Pack documents into as few training sequences as possible with an island-model grouping genetic algorithm.

Pieces are hash-partitioned into pools of bounded size. Each pool is optimised by several islands,
which run as separate groups of a Spark stage. Between epochs, a shuffle migrates each island's best
packing to the next island in its pool. Islands only receive piece lengths. A full-length piece forms
its own sequence and is never shuffled; the tokens of the other pieces are shuffled once, at the end.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.corpus import (
    BATCH_BYTES,
    Columns,
    ddl_to_arrow_schema,
    select_id_and_text,
    map_batches,
    expose_package_to_workers,
    materialise,
)
from lapsewatch.llm.kernels import arrays
from lapsewatch.llm.kernels.grouping import BinPacking
from lapsewatch.llm.kernels.tokens import encoder
from lapsewatch.operators.skew import get_shuffle_partitions

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_INDIVIDUALS_SCHEMA = "pool long, island int, lengths array<long>, packing binary"
_PLACEMENTS_SCHEMA = "alone long, shared long, offset long"


@dataclass(frozen=True)
class SearchConfig:
    """Search budget per pool. Raising any limit improves the packing by only a fraction of a percent."""

    pieces_per_pool: int = 16_384
    islands: int = 3
    epochs: int = 2
    population: int = 6
    children_per_epoch: int = 60
    seed: int = 0


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it only if it exceeds `capacity` tokens.

    The first piece holds the remainder and all later pieces are full. The output columns are `doc_id`,
    `piece`, `start` (token offset within the document), `length` and `token_ids` (four little-endian
    bytes per token). A null or empty text yields only `end_id`. Every row is treated as a document,
    including duplicates and rows with a null id.

    Empty input returns no rows. Columns other than `doc_id` and `text` are ignored.
    """

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        token_ids, doc_offsets = encoder(tokenizer_path).encode(batch["text"], end_id)
        piece_offsets = arrays.lengths_to_offsets(-(-np.diff(doc_offsets) // capacity))
        doc_indices = arrays.segment_ids(piece_offsets)
        n_remaining_pieces = (
            piece_offsets[doc_indices + 1] - 1 - np.arange(len(doc_indices))
        )
        token_offsets = np.append(
            0, doc_offsets[doc_indices + 1] - n_remaining_pieces * capacity
        )
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": (np.arange(len(doc_indices)) - piece_offsets[doc_indices]).astype(
                np.int32
            ),
            "start": token_offsets[:-1] - doc_offsets[doc_indices],
            "length": np.diff(token_offsets),
            "token_ids": arrays.pack_binary(token_ids, token_offsets),
        }

    return map_batches(
        select_id_and_text(docs), tokenize_batch, _PIECES_SCHEMA, 2 * BATCH_BYTES
    )


def _load_population(
    individuals: pa.Table, capacity: int
) -> tuple[BinPacking, list[np.ndarray]]:
    """Return the rows' shared bin packing problem and their packings, sorted to be independent of shuffle order."""
    problem = BinPacking(individuals["lengths"][0].values.to_numpy(), capacity)
    packings = sorted(individuals["packing"].drop_null().to_pylist())
    return problem, [
        np.frombuffer(packing, np.int32).astype(np.int64) for packing in packings
    ]


def _run_epoch(
    islands: DataFrame, epoch: int, capacity: int, config: SearchConfig
) -> DataFrame:
    """Evolve each island for one epoch and migrate a copy of its best packing to the next island."""
    schema = ddl_to_arrow_schema(_INDIVIDUALS_SCHEMA)

    def evolve_island(key: tuple, individuals: pa.Table) -> pa.Table:
        pool, island = (part.as_py() for part in key)
        rng = np.random.default_rng([config.seed, pool, island, epoch])
        problem, population = _load_population(individuals, capacity)
        if not population:
            noise_levels = np.linspace(0, 0.1 * (island + 1), config.population)
            population = [problem.founder(noise, rng) for noise in noise_levels]
        ranked = problem.evolved(
            population, config.population, config.children_per_epoch, rng
        )
        packings = [
            packing.astype(np.int32).tobytes() for packing in [ranked[0], *ranked]
        ]
        target_islands = [(island + 1) % config.islands, *[island] * len(ranked)]
        lengths = individuals["lengths"].take([0] * len(target_islands))
        columns = {
            "pool": [pool] * len(target_islands),
            "island": target_islands,
            "packing": packings,
        }
        survivors = pa.table(columns | {"lengths": lengths}, schema=schema)
        return survivors if epoch + 1 < config.epochs else survivors.slice(0, 1)

    return islands.groupBy("pool", "island").applyInArrow(
        evolve_island, _INDIVIDUALS_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` so that no sequence exceeds `capacity`.

    `pieces` must have `doc_id`, `piece` and a `length` between 1 and `capacity`; any other length
    raises an error. Extra columns are passed through. No pool uses more sequences than best-fit
    decreasing would. Ties on length are broken by id and all randomness is seeded, so the same
    pieces share a sequence on any cluster and after any retry.

    Existing `sequence_id` and `offset` columns are overwritten, so the output can be repacked.
    Empty input returns no rows.
    """
    spark = pieces.sparkSession
    expose_package_to_workers(spark)
    # Each piece starts in its own sequence with an odd id. Shared sequences get even ids.
    initial_placement = {
        "sequence_id": 2 * F.monotonically_increasing_id() + 1,
        "offset": F.lit(0).cast("long"),
    }
    pieces = materialise(
        pieces.drop(*initial_placement).withColumns(initial_placement), "pieces"
    )
    length = F.col("length").cast("long")
    counts = (
        F.count("*"),
        F.count_if(length.between(1, capacity)),
        F.count_if(length < capacity),
    )
    n_pieces, n_valid, n_short = pieces.agg(*counts).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces are not 1 to {capacity} tokens long"
        )
    short_pieces = pieces.filter(length < capacity)
    n_pools = max(math.ceil(n_short / config.pieces_per_pool), 1)
    pool = F.pmod(
        F.xxhash64(F.coalesce("doc_id", "sequence_id"), "piece"), F.lit(n_pools)
    )

    islands = (
        short_pieces.groupBy(pool.alias("pool"))
        .agg(F.sort_array(F.collect_list(length)).alias("lengths"))
        .withColumn(
            "island", F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1)))
        )
        .withColumn("packing", F.lit(None).cast("binary"))
    )
    # The rows are small but CPU-heavy, so set the partition count explicitly rather than by data size.
    max_partitions = max(
        get_shuffle_partitions(pieces), 2 * spark.sparkContext.defaultParallelism
    )
    for epoch in range(max(config.epochs, 1)):
        repartitioned = islands.repartition(
            min(n_pools * config.islands, max_partitions), "pool", "island"
        )
        islands = _run_epoch(repartitioned, epoch, capacity, config)

    def assign_placements(key: tuple, rows: pa.Table, elites: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [(name, "ascending") for name in ("length", "doc_id", "piece")]
        )
        problem, packings = _load_population(elites, capacity)
        bins = min(packings, key=problem.cost)
        order = np.lexsort([-problem.lengths, bins])
        bins = bins[order]
        offsets = arrays.lengths_to_offsets(problem.lengths[order])[:-1]
        return pa.table(
            {
                "alone": rows["alone"].take(order),
                "shared": key[0].as_py() << 32 | 2 * bins,
                "offset": offsets - offsets[np.searchsorted(bins, bins)],
            }
        )

    join_key = F.col("sequence_id").alias("alone")
    pools = short_pieces.select(
        pool.alias("pool"), "length", "doc_id", "piece", join_key
    ).groupBy("pool")
    placements = pools.cogroup(islands.groupBy("pool")).applyInArrow(
        assign_placements, _PLACEMENTS_SCHEMA
    )
    updated_row = (
        F.col("row")
        .withField("sequence_id", F.col("shared"))
        .withField("offset", F.col("offset"))
    )
    joined = short_pieces.select(join_key, F.struct("*").alias("row")).join(
        placements, "alone"
    )
    return (
        joined.select(updated_row.alias("row"))
        .select("row.*")
        .union(pieces.filter(length == capacity))
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `token_ids` and its pieces' `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias("token_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
