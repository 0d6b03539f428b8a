"""Change point detection for persistent level shifts in a unit's spend.

The forecast handles level shifts poorly: it clips a recent shift as an outlier and extrapolates the rest as an ongoing
trend. This module segments each series by penalized least squares, with a penalty per segment. The segmentation is the
exact optimum (Jackson et al., "An Algorithm for Optimal Partitioning of Data on an Interval", 2005).

Spark packs and distributes the series as usual. Within each Arrow batch, segmentation is vectorized with NumPy across
all series of the same length.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spend_outlook.analysis.series import SERIES_KEYS, own_series
from spend_outlook.columns import array_mean
from spend_outlook.errors import SettingsError
from spend_outlook.settings import OPEN_MONTH, DEFAULT_SETTINGS, Source
from spend_outlook.sources import read_costs

# Pickle this module by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def spend_level_shifts(
    spark: SparkSession,
    tables: Source,
    open_month: str = OPEN_MONTH,
    min_months: int = 3,
    penalty: float = 2.0,
) -> DataFrame:
    """Return each month of every long direct-spend series, with its segment's start, mean and level shift."""
    series_df = own_series(
        read_costs(spark, tables), open_month, DEFAULT_SETTINGS.min_history
    )
    segments_df = segment_series(series_df, min_months, penalty)
    monthly_df = segments_df.select(
        "*", F.posexplode("values").alias("month_index", "spend")
    )
    month = F.add_months("period_start", "month_index").alias("month")
    return monthly_df.select(
        *SERIES_KEYS, month, "spend", "period_start", "period_mean", "level_shift"
    )


def segment_series(
    series_df: DataFrame, min_months: int = 3, penalty: float = 2.0
) -> DataFrame:
    """Split packed series into one row per segment: ``period_start``, ``values``, ``period_mean`` and ``level_shift``.

    Each segment spans at least ``min_months``. The segmentation minimizes the squared deviations of all n values from
    their segment means, plus ``penalty * ln(n)`` times the series variance per segment. A series that is constant or
    too short to split yields a single segment. ``level_shift`` is null for the first segment.
    """
    if min_months < 1 or penalty <= 0:
        raise SettingsError("A period needs at least one month, and a positive penalty")

    @F.arrow_udf("array<int>")
    def find_boundaries(spend: pa.Array) -> pa.Array:
        values = spend.flatten().to_numpy()
        lengths = spend.value_lengths().to_numpy()
        offsets = np.cumsum(lengths) - lengths
        boundaries = [None] * len(spend)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            segmentations = find_change_points(
                values[offsets[rows, None] + np.arange(length)], min_months, penalty
            )
            for row, segmentation in zip(rows, segmentations, strict=True):
                boundaries[row] = segmentation
        return pa.array(boundaries, pa.list_(pa.int32()))

    def build_segment(start: Column, index: Column) -> Column:
        values = F.slice("spend", start + 1, F.col("edges")[index + 1] - start)
        return F.struct(
            start.alias("start"),
            values.alias("values"),
            array_mean(values).alias("mean"),
        )

    return (
        series_df.select(
            *SERIES_KEYS,
            "first_month",
            "spend",
            find_boundaries("spend").alias("edges"),
        )
        .withColumn(
            "periods",
            F.transform(F.slice("edges", 1, F.size("edges") - 1), build_segment),
        )
        .select("*", F.posexplode_outer("periods").alias("number", "period"))
        .select(
            *SERIES_KEYS,
            F.add_months("first_month", "period.start").alias("period_start"),
            "period.values",
            F.col("period.mean").alias("period_mean"),
            (
                F.col("period.mean") - F.get("periods", F.col("number") - 1)["mean"]
            ).alias("level_shift"),
        )
    )


def find_change_points(
    values: np.ndarray, min_length: int, penalty: float
) -> list[list[int]]:
    """Return the optimal segment boundaries for each matrix row: 0, each change point, and the row length."""
    num_series, length = values.shape
    # Standardize so that the same segment penalty applies to every row. Subtracting the first value before the mean
    # preserves precision for small changes in large amounts, and makes a constant row exactly 0.
    centred = values - values[:, :1]
    centred -= centred.mean(axis=1, keepdims=True)
    stddev = centred.std(axis=1, keepdims=True)
    cumsums = np.cumulative_sum(
        centred / np.where(stddev > 0, stddev, 1), axis=1, include_initial=True
    )

    # Dynamic programming: track the minimum cost and last segment start for each prefix. The sum of squares is the
    # same for all segmentations, so a segment's cost reduces to its penalty minus its squared sum over its length.
    costs = np.full(cumsums.shape, np.inf)
    last_starts = np.zeros(cumsums.shape, int)
    costs[:, 0] = 0
    for end in range(min_length, length + 1):
        starts = slice(end - min_length + 1)
        candidates = costs[:, starts] - (
            cumsums[:, [end]] - cumsums[:, starts]
        ) ** 2 / (end - np.arange(starts.stop))
        last_starts[:, end] = candidates.argmin(axis=1)
        costs[:, end] = candidates[
            np.arange(num_series), last_starts[:, end]
        ] + penalty * np.log(length)

    segmentations = [[length] for _ in range(num_series)]
    for boundaries, backpointers in zip(segmentations, last_starts, strict=True):
        while boundaries[0]:
            boundaries.insert(0, int(backpointers[boundaries[0]]))
    return segmentations
