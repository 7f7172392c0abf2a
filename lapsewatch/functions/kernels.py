"""NumPy kernels for bootstrapping and isotonic regression, each run on a bounded-size slice.

The module is pickled by value, so executors need NumPy and PyArrow but not this package.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB

# Output schemas of `resample_slice` and `pool_adjacent_violators`.
RESAMPLED_SLICES_SCHEMA = """
    model_name string, lowest_score double, resample long,
    positives double, negatives double, won double
"""
POOLED_BLOCKS_SCHEMA = "model_name string, first_step long, n long, positives long"


def _sample_uniform(seeds: np.ndarray, draw_indices: range) -> np.ndarray:
    """Return one row per seed with its SplitMix64 outputs at `draw_indices`, scaled to [0, 1)."""
    state = seeds.view(np.uint64)[:, None] + np.array(
        draw_indices, np.uint64
    ) * np.uint64(_GAMMA)
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        state ^= state >> np.uint64(shift)
        state *= np.uint64(multiplier)
    return (state >> np.uint64(11)) * 2.0**-53


def sample_poisson(
    means: np.ndarray, seeds: np.ndarray, draw_indices: range
) -> np.ndarray:
    """Sample one row of Poisson counts per integer mean, deterministically from that row's seed."""
    counts = np.zeros((len(means), len(draw_indices)))
    for mean in np.unique(means[means > 0]):
        half_width = int(10 * np.sqrt(mean)) + 10
        support = np.arange(max(mean - half_width, 0), mean + half_width)
        log_mass = np.cumsum(np.log(mean / np.maximum(support, 1)))
        cumulative = np.cumsum(np.exp(log_mass - log_mass.max()))
        row_mask = means == mean
        indices = np.searchsorted(
            cumulative / cumulative[-1], _sample_uniform(seeds[row_mask], draw_indices)
        )
        counts[row_mask] = support[indices]
    return counts


def resample_slice(score_counts: pa.Table, n_resamples: int) -> pa.Table:
    """Bootstrap one slice of a model's score counts, returning class sizes and `won` per resample.

    `won` is the number of concordant pairs within the slice, with ties counting as half.
    Resample 0 is the original data. The slice is identified by its `lowest_score`.
    """
    score_counts = score_counts.sort_by("score")
    seeds = score_counts["stream"].to_numpy()

    def resample_counts(column: str, first_draw: int) -> np.ndarray:
        original = score_counts[column].to_numpy()
        resampled = sample_poisson(
            original, seeds, range(first_draw, first_draw + n_resamples)
        )
        return np.column_stack([original, resampled])

    positives = resample_counts("positives", 1)
    negatives = resample_counts("negatives", 1 + n_resamples)
    return pa.table(
        {
            "model_name": pa.repeat(score_counts["model_name"][0], n_resamples + 1),
            "lowest_score": pa.repeat(score_counts["score"][0], n_resamples + 1),
            "resample": np.arange(n_resamples + 1),
            "positives": positives.sum(axis=0),
            "negatives": negatives.sum(axis=0),
            "won": (positives * (negatives.cumsum(axis=0) - negatives / 2)).sum(axis=0),
        }
    )


def _pool_adjacent_violators(
    first_step: np.ndarray, n: np.ndarray, positives: np.ndarray
) -> list[np.ndarray]:
    """Merge runs of blocks with non-increasing rates until a pass would remove under 5% of blocks.

    Rates are compared exactly by cross-multiplication, using Python integers if int64 could overflow.
    """
    if n.sum() >= 1 << 31:
        n = n.astype(object)
        positives = positives.astype(object)
    while True:
        is_increasing = positives[:-1] * n[1:] < positives[1:] * n[:-1]
        run_starts = np.flatnonzero(np.append(True, is_increasing))
        if len(run_starts) > 0.95 * len(first_step):
            return [first_step, n, positives]
        first_step = first_step[run_starts]
        n = np.add.reduceat(n, run_starts)
        positives = np.add.reduceat(positives, run_starts)


def pool_adjacent_violators(blocks: pa.Table) -> pa.Table:
    """Merge one model's adjacent blocks until their positive rates are strictly increasing.

    Vectorised passes do most of the work. The few remaining blocks are processed sequentially,
    since a heavily weighted block may still need to merge with a long increasing run.
    """
    blocks = blocks.sort_by("first_step")
    column_names = ("first_step", "n", "positives")
    remaining = _pool_adjacent_violators(
        *(blocks[name].to_numpy() for name in column_names)
    )
    pooled: list[tuple[int, int, int]] = []
    for first_step, n, positives in zip(
        *(column.tolist() for column in remaining), strict=True
    ):
        while pooled and pooled[-1][2] * n >= positives * pooled[-1][1]:
            first_step, prev_n, prev_positives = pooled.pop()
            n = n + prev_n
            positives = positives + prev_positives
        pooled.append((first_step, n, positives))
    model_names = pa.repeat(blocks["model_name"][0], len(pooled))
    return pa.table(
        [model_names, *map(pa.array, zip(*pooled))], names=["model_name", *column_names]
    )
