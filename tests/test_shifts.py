import math
from datetime import date
from functools import cache
from itertools import groupby, pairwise
from statistics import fmean, pvariance

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spend_outlook.analysis.series import clip_outliers, pack_series
from spend_outlook.analysis.shifts import (
    find_change_points,
    segment_series,
    spend_level_shifts,
)
from spend_outlook.crosscheck import sql_for
from tests.comparing import assert_same_rows, run_sql
from tests.samples import GAP, to_multiset, make_monthly_totals


def segmentation_cost(segments, values):
    penalty = 2 * math.log(len(values)) * np.var(values)
    return sum(np.var(segment) * len(segment) + penalty for segment in segments)


def min_segmentation_cost(values):
    @cache
    def min_suffix_cost(start):
        ends = range(start + 3, len(values) + 1)
        costs = (
            segmentation_cost([values[start:end]], values) + min_suffix_cost(end)
            for end in ends
        )
        return 0 if start == len(values) else min(costs, default=math.inf)

    return min_suffix_cost(0)


@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(1, 7)), min_size=3, max_size=5),
    st.sampled_from([0, 1e12]),
)
def test_change_points_are_optimal_even_for_small_shifts_on_large_baseline(
    runs, baseline
):
    values = np.array(
        [float(value) for value, run_length in runs for _ in range(run_length)]
    )
    (boundaries,) = find_change_points(values[None] + baseline, 3, 2.0)
    assert (boundaries[0], boundaries[-1]) == (0, len(values)) and min(
        np.diff(boundaries)
    ) >= 3
    assert segmentation_cost(
        [values[start:end] for start, end in pairwise(boundaries)], values
    ) <= min_segmentation_cost(values) * (1 + 1e-9)


def test_detects_sustained_shifts_but_not_spikes_or_constant_series(spark):
    series = {
        1: [10] * 12 + [-5, GAP, 0] * 4 + [30] * 12,
        2: [10] * 6 + [99] + [10] * 6,
        3: [0.1] * 30,
        4: [1, 50],
    }
    segments_df = segment_series(
        pack_series(make_monthly_totals(spark, series)), penalty=1
    )
    actual = {
        row[:2]: row[2:]
        for row in to_multiset(
            segments_df.select("bu_id", "period_start", "period_mean", "level_shift")
        )
    }
    assert actual == {
        (1, date(2020, 1, 1)): (10, None),
        (1, date(2021, 1, 1)): (0, -10),
        (1, date(2022, 1, 1)): (30, 30),
        (2, date(2020, 1, 1)): (219 / 13, None),
        (3, date(2020, 1, 1)): (pytest.approx(0.1), None),
        (4, date(2020, 1, 1)): (25.5, None),
    }


@pytest.mark.parametrize("tables", ["awkward_tables", "small_tables"])
def test_segmentation_covers_every_long_series_at_minimum_cost(spark, request, tables):
    folder = request.getfixturevalue(tables)
    series_columns = ["csp", "bu_id", "month", "spend"]
    actual = (
        spend_level_shifts(spark, folder)
        .toArrow()
        .sort_by([(name, "ascending") for name in series_columns])
    )
    assert_same_rows(
        actual.select(series_columns),
        run_sql(sql_for(clip_outliers), folder).select(series_columns),
    )

    for _, series_rows in groupby(
        actual.to_pylist(), lambda row: (row["csp"], row["bu_id"])
    ):
        segments, previous_mean = [], None
        for start, rows in groupby(series_rows, lambda row: row["period_start"]):
            rows = list(rows)
            segments.append([row["spend"] for row in rows])
            mean = fmean(segments[-1])
            shift = (
                None if previous_mean is None else pytest.approx(mean - previous_mean)
            )
            assert start == rows[0]["month"] and len(rows) >= 3
            assert [*{(row["period_mean"], row["level_shift"]) for row in rows}] == [
                (pytest.approx(mean), shift)
            ]
            previous_mean = mean
        values = np.concatenate(segments)
        assert (
            segmentation_cost(segments, values)
            <= min_segmentation_cost(values) * (1 + 1e-9)
            if pvariance(values)
            else len(segments) == 1
        )
