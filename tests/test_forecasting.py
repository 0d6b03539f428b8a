"""Tests for cleaning, model selection and forecasting: examples for every branch, plus property-based tests."""

from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from spend_outlook.analysis.models import (
    fit_series,
    forecast_amounts,
    explode_history_and_forecast,
    published_rows,
)
from spend_outlook.columns import first_day
from spend_outlook.settings import (
    REFIT_IDLE_SETTINGS,
    DEFAULT_SETTINGS,
    ForecastSettings,
    Smoothing,
)
from tests import textbook
from tests.samples import GAP, to_multiset, make_df, make_monthly_totals

NINE_MONTH_SERIES = [100, 130, 110, 150, 140, 170, 160, 190, 180]
IDLE_SERIES = [900, 600, 300, 0, 0, 0]

# Case name -> (monthly totals, expected model, cleaned history or None if unchanged, forecast at months 1, 2 and 12).
EXAMPLES = {
    "one month stays flat": ([250], "flat", None, (250, 250, 250)),
    "a line goes on": ([100, 120, 140], "linear", None, (160, 180, 380)),
    "a line stops at zero": ([300, 200, 100], "linear", None, (0, 0, 0)),
    "a gap is a zero": (
        [100, GAP, 300],
        "linear",
        [100, 0, 300],
        (333.3333, 433.3333, 1433.3333),
    ),
    "a credit is a zero": ([100, -50, 200], "linear", [100, 0, 200], (200, 250, 750)),
    "gaps are no history": (
        [10, 20, GAP, GAP, 50, 60, GAP, 80],
        "linear",
        [10, 20, 0, 0, 50, 60, 0, 80],
        (60.7143, 68.0952, 141.9048),
    ),
    "no spend at all": ([0, -5, 0, 0, -1, 0], "zero", [0] * 6, (0, 0, 0)),
    "constant": ([100] * 6, "damped", None, (100, 100, 100)),
    "growth levels off": (
        [100, 110, 120, 130, 140, 150],
        "damped",
        None,
        (154.0820, 159.4313, 178.5308),
    ),
    "start from the first change": (
        NINE_MONTH_SERIES,
        "damped",
        None,
        (188.7851, 192.4718, 205.6349),
    ),
    "start from a line": (
        [*NINE_MONTH_SERIES, 210],
        "damped",
        None,
        (210.2774, 217.2675, 242.2258),
    ),
    "a spike is clipped": (
        [100, 102, 98, 101, 99, 1000],
        "damped",
        [100, 102, 98, 101, 99, 105.5],
        (104.2462, 105.2468, 108.8197),
    ),
    "equal quartiles flatten": ([0, 0, 0, 0, 0, 600], "damped", [0] * 6, (0, 0, 0)),
    "a decline is refitted": (
        [600, 500, 400, 300, 200, 100],
        "damped_log",
        None,
        (94.2710, 73.2232, 29.4385),
    ),
    "winding down reaches zero": (
        [600, 500, 400, 300, 200, 10],
        "damped_log",
        None,
        (13.7945, 6.5300, 0),
    ),
    "a refit reaches its floor": (
        [1000, 800, 500, 20, 10, 8],
        "damped_log",
        None,
        (2.9483, 1.2859, 0.4),
    ),
    "idle goes negative": (
        IDLE_SERIES,
        "damped",
        None,
        (-120.5403, -168.1220, -338.0126),
    ),
}


def fit_and_collect(spark, series, forecast_settings=DEFAULT_SETTINGS):
    rows = fit_series(
        make_monthly_totals(spark, dict(enumerate(series))), settings=forecast_settings
    ).collect()
    return sorted(rows, key=lambda row: row.bu_id)


@pytest.fixture(scope="module")
def examples(spark):
    return dict(
        zip(
            EXAMPLES,
            fit_and_collect(spark, [example[0] for example in EXAMPLES.values()]),
            strict=True,
        )
    )


@pytest.mark.parametrize("name", EXAMPLES)
def test_fit_series_matches_expected_output(examples, name):
    totals, model, history, forecast = EXAMPLES[name]
    row = examples[name]
    assert row.model == model
    assert row.spend == (history or totals)
    assert len(row.forecast) == 12
    assert [row.forecast[0], row.forecast[1], row.forecast[11]] == pytest.approx(
        forecast, abs=1e-4
    )


def test_refits_idle_series_when_enabled(spark):
    (row,) = fit_and_collect(spark, [IDLE_SERIES], REFIT_IDLE_SETTINGS)
    assert (row.model, row.forecast) == ("damped_log", [0] * 12)


def test_custom_smoothing_parameters_and_horizon(spark):
    (row,) = fit_and_collect(
        spark,
        [NINE_MONTH_SERIES],
        ForecastSettings(horizon=3, smoothing=Smoothing(0.3, 0.1, 0.95)),
    )
    assert row.forecast == pytest.approx(
        textbook.damped_forecast(NINE_MONTH_SERIES, 3, 0.3, 0.1, 0.95)
    )


def test_damped_model_handles_single_observation(spark):
    (row,) = fit_and_collect(spark, [[40]], ForecastSettings(min_history=1))
    assert (row.model, row.forecast) == ("damped", [40] * 12)


def test_supports_series_keys_that_collide_with_internal_columns(spark):
    rows = [
        ("a", 1, date(2024, month, 9), Decimal(month * 5)) for month in (1, 1, 2, 2)
    ]
    rows += [(None, 1, date(2024, 1, 1), Decimal(9)), ("a", 1, None, Decimal(9))]
    sales_df = make_df(
        spark, rows, "model STRING, `shop no` INT, sold DATE, month DECIMAL(9,2)"
    )
    forecast_df = forecast_amounts(
        sales_df, ["model", "shop no"], "sold", "month", ForecastSettings(horizon=1)
    )
    assert forecast_df.columns == ["model", "shop no", "month", "spend", "is_forecast"]
    assert to_multiset(forecast_df) == to_multiset(
        ("a", 1, date(2024, month, 1), month * 10, month == 3) for month in (1, 2, 3)
    )


amounts = st.integers(-10_000, 10_000_000).map(lambda cents: cents / 100)
series_strategy = st.tuples(
    amounts,
    st.lists(st.one_of(amounts, st.sampled_from([0, GAP])), max_size=25),
    amounts,
).map(lambda parts: [parts[0], *parts[1], parts[2]])
series_list_strategy = st.lists(series_strategy, min_size=30, max_size=40)
# Each example runs a Spark job, so generate only a few and batch many series into each.
few_examples = settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


@few_examples
@given(series=series_list_strategy)
def test_random_series_match_numpy_reference(spark, series):
    for totals, row in zip(series, fit_and_collect(spark, series), strict=True):
        values = np.array([max(total or 0, 0) for total in totals], dtype=float)
        if row.model == "linear":
            coefficients = np.polyfit(range(len(values)), values, 1)
            assert row.forecast == pytest.approx(
                np.polyval(coefficients, len(values) + np.arange(12)).clip(0), abs=1e-6
            )
            continue
        q1, q3 = np.quantile(values, [0.25, 0.75])
        assert row.spend == pytest.approx(
            values.clip(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)), abs=1e-6
        )
        if row.model == "damped":
            assert row.forecast == pytest.approx(
                textbook.damped_forecast(row.spend), abs=1e-6
            )


@few_examples
@given(series=series_list_strategy)
def test_refit_idle_settings_produce_consecutive_months_and_non_negative_spend(
    spark, series
):
    rows = explode_history_and_forecast(
        fit_series(
            make_monthly_totals(spark, dict(enumerate(series))),
            settings=REFIT_IDLE_SETTINGS,
        )
    ).collect()
    assert min(row.spend for row in rows) >= 0
    assert to_multiset(
        (row.bu_id, row.month, row.is_forecast) for row in rows
    ) == to_multiset(
        (unit, first_day("202001", offset), offset >= len(totals))
        for unit, totals in enumerate(series)
        for offset in range(len(totals) + 12)
    )


def test_forecast_is_independent_of_row_order_and_other_series(spark):
    totals_df = make_monthly_totals(
        spark, {unit: example[0] for unit, example in enumerate(EXAMPLES.values())}
    )
    combined_result = to_multiset(
        published_rows(fit_series(totals_df.orderBy("cost").repartition(5)))
    )
    split_result = to_multiset(
        published_rows(fit_series(totals_df.filter(totals_df.bu_id < 9)))
    ) + to_multiset(published_rows(fit_series(totals_df.filter(totals_df.bu_id >= 9))))
    assert combined_result == split_result
