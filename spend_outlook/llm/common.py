"""Shared helpers for corpus operators: key salting and array operations on sorted batches within a task."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Salting for skewed joins. Rows are often joined to their group's aggregate, and one key may hold a third of them.
# ``compute_salt`` salts each row, ``collect_salts`` records the salts in each group, and ``explode_salts`` replicates
# the aggregate for a join on key and salt. This spreads hot keys across tasks without over-replicating small groups.

# One salt per bit of a long.
_NUM_SALTS = 64


def compute_salt(*columns: str) -> Column:
    """Compute a row's salt by hashing columns that distinguish it within its group."""
    return F.pmod(F.xxhash64(*columns), F.lit(_NUM_SALTS)).cast("int")


def collect_salts() -> Column:
    """Aggregate a group's ``salt`` values into the bitmask ``salts``."""
    return F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.col("salt"))
    ).alias("salts")


def explode_salts() -> Column:
    """Explode the bitmask ``salts`` into one row per ``salt``."""
    all_salts = F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1))
    return F.explode(
        F.filter(all_salts, lambda salt: F.getbit("salts", salt) == 1)
    ).alias("salt")


# Executor-side helpers


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous row in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``max_weight``. An oversized item gets its own slice."""
    cum_weights, start = np.cumsum(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cum_weights,
                    cum_weights[start] - weights[start] + max_weight,
                    "right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the numeric ``keys`` so that no group spans two batches.

    Unlike ``applyInArrow``, this yields thousands of small groups per batch. Groups must be of bounded size.
    """
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = np.flatnonzero(
            run_starts(*(batch[key].to_numpy() for key in keys))
        )[-1]
        if last_group_start:
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)
