"""Edge-case tests for each query, using small inputs and hand-calculated expected results."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spend_outlook.analysis import (
    accuracy,
    charges,
    hierarchy,
    learning,
    models,
    planning,
    published,
    reconciliation,
    rollup,
    series,
)
from spend_outlook.columns import first_day, month_text
from spend_outlook.jobs import forecast, streaming, tasks
from tests.samples import (
    COSTS,
    GAP,
    OPEN_MONTH,
    PUBLISHED,
    UNITS,
    to_multiset,
    make_charge_rows,
    write_company,
    write_tables,
)

JAN, FEB, MAR, APR, MAY = (date(2024, month, 1) for month in range(1, 6))


def assert_rows(actual, expected):
    def normalize_rows(rows):
        return to_multiset(
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    assert normalize_rows(actual.collect()) == normalize_rows(expected)


def month_at(offset):
    """Return the first day of the month `offset` months after January 2020, when the test series start."""
    return first_day("202001", offset)


def make_monthly_costs(costs_by_unit):
    return [
        ("aws", unit, month_text("202001", offset), cost)
        for unit, costs in costs_by_unit.items()
        for offset, cost in enumerate(costs)
        if cost is not GAP
    ]


@pytest.fixture
def sales(tmp_path):
    """Return a function that writes input tables for a company with one business unit (20, Sales)."""

    def write_inputs(costs=(), **tables):
        defaults = {
            "business_units": [(20, "Sales", False, False)],
            "bu_hierarchy": [(20, 20)],
        }
        return write_tables(
            tmp_path, **{**defaults, "chargeback": make_charge_rows(costs), **tables}
        )

    return write_inputs


# Run planning


def test_unit_catalog(spark, tmp_path):
    costs = [
        *COSTS,
        *make_monthly_costs({11: [1, GAP, 1, 1], 20: [0, -1, 1, 1, 1]}),
        ("aws", 20, "202006", None),
    ]
    units = [
        *UNITS,
        (3, "", True, True),
        (21, None, None, False),
        (22, "No flags", None, None),
    ]
    catalog_df = rollup.unit_catalog(
        spark, write_company(tmp_path, costs, business_units=units), "Aws", OPEN_MONTH
    )
    expected = [
        (1, "All", "TOTAL", 9, True, False),
        (3, "", "TOTAL", 9, True, False),
        (10, "Engineering", "BU Level", 5, False, False),
        (11, "Platform", "BU Level", 5, False, False),
        (20, "Sales", "BU Level", 6, True, False),
        (21, None, "BU Level", 0, False, True),
    ]
    assert_rows(catalog_df, expected)


def test_run_summary(spark, tmp_path):
    published_rows = [
        (csp, 10, "202312", 1.0, False) for csp in ("AWS", "AWS", "aws", "gcp")
    ]
    costs = [*COSTS, *(("gcp", 20, f"2023{month:02d}", 0) for month in range(7, 13))]
    summary_df = planning.run_summary(
        spark,
        write_company(tmp_path, costs, published_forecast=published_rows),
        OPEN_MONTH,
    )
    assert_rows(
        summary_df,
        [("AWS", 7, 3, 0, 4, 1, 3 * 15, 2), ("GCP", 14, 3, 2, 4, 1, 19 + 13 + 18, 0)],
    )


def test_run_preflight(spark, tmp_path):
    costs = [*COSTS, ("azure", 10, "2024-01", 1), ("aws ", 10, OPEN_MONTH, 1)]
    data_dir = write_company(
        tmp_path,
        costs,
        published_forecast=[*PUBLISHED, ("gone", 10, "202312", None, False)],
    )
    expected = [
        ("AWS", 8, 0, 7, 1, 4, "ok", True),
        ("GCP", 1, 0, 2, 1, 4, "ok", True),
        ("AZURE", 0, 1, 0, 0, 4, "malformed_month", False),
        ("AWS ", 0, 0, 0, 0, 4, "no_spend", False),
        ("GONE", 0, 0, 0, 1, 4, "no_spend", True),
    ]
    assert_rows(planning.run_preflight(spark, data_dir, OPEN_MONTH), expected)


def test_misdated_horizons(spark, sales):
    costs = [
        ("a", 20, "202403", 1),
        ("b", 20, "202402", None),
        ("c", 20, "202001", 1),
        ("d", 20, "202405", 0),
    ]
    expected = [
        ("B", 20, "dormant", FEB, MAR, date(2025, 2, 1), 1),
        ("C", 20, "dormant", month_at(0), month_at(1), month_at(12), 12),
        ("D", 20, "future_dated", MAY, date(2024, 6, 1), date(2025, 5, 1), 0),
    ]
    assert_rows(planning.misdated_horizons(spark, sales(costs), OPEN_MONTH), expected)


def test_forecast_revision(spark, sales):
    previous = {
        "201912": (5, False),
        "202001": (100.004, False),
        "202002": (None, False),
        "202003": (100, True),
    }
    published_rows = [
        ("AWS", 20, month, *row)
        for month, row in {**previous, "202004": (100.01, True)}.items()
    ]
    data_dir = sales(
        make_monthly_costs({20: [100] * 3}),
        published_forecast=[*published_rows, ("aws", 20, "202005", 100, True)],
    )
    expected = [
        (20, "201912", 5, None, "removed"),
        (20, "202001", 100.004, 100, "same"),
        (20, "202002", None, 100, "changed"),
        (20, "202003", 100, 100, "realised"),
        (20, "202004", 100.01, 100, "changed"),
        *((20, month_text("202005", step), None, 100, "added") for step in range(11)),
    ]
    assert_rows(planning.forecast_revision(spark, data_dir), expected)


def test_idle_refit_difference(spark, sales):
    rows = sorted(
        planning.idle_refit_difference(
            spark, sales(make_monthly_costs({20: [900, 600, 300, 0, 0, 0]}))
        ).collect()
    )
    assert len(rows) == 12
    assert (rows[0], rows[-1]) == (
        ("AWS", 20, "202007", -120.54, 0),
        ("AWS", 20, "202106", -338.01, 0),
    )


def test_forecast_as_of(spark, sales):
    charge_rows = [
        (1, "aws", 20, "202401", Decimal(10), datetime(2024, 3, 4, 23, 59)),
        (2, "aws", 20, "202402", Decimal(20), datetime(2024, 3, 5)),
        (3, "aws", 20, "202403", Decimal(30), datetime(2024, 3, 1)),
    ]
    forecasts_df = planning.forecast_as_of(
        spark, sales(chargeback=charge_rows), run_months=["202402", "202403", "202404"]
    )
    expected_march = [
        ("202403", 20, month_text("202402", step), 10) for step in range(12)
    ]
    expected_april = [
        ("202404", 20, month_text("202404", step), 40 + 10 * step) for step in range(12)
    ]
    assert_rows(forecasts_df, expected_march + expected_april)


# Business unit hierarchy


def test_spend_reconciliation(spark, company):
    expected = [
        ("AWS", JAN, 162, 150, 12, 0, 7),
        ("AWS", FEB, 7, 0, 4, 3, 7),
        ("AWS", MAR, 200, 200, 0, 0, 0),
        ("GCP", JAN, 500, 500, 0, 0, 0),
    ]
    assert_rows(rollup.spend_reconciliation(spark, company, OPEN_MONTH), expected)


def test_top_members(spark, sales):
    costs = [
        ("aws", 2, "202304", 5),
        ("aws", 1, "202403", 5),
        ("aws", 3, "202401", None),
        ("aws", 4, "202401", -2),
    ]
    costs += [
        ("aws", 5, "202303", 99),
        ("aws", 5, OPEN_MONTH, 99),
        ("aws", 20, "202401", 99),
    ]
    top_df = rollup.top_members(
        spark,
        sales(costs, bu_hierarchy=[(20, unit) for unit in (1, 1, 2, 3, 4, 5)]),
        OPEN_MONTH,
    )
    assert_rows(
        top_df,
        [("AWS", 20, 1, 1, 5, 8), ("AWS", 20, 2, 2, 5, 8), ("AWS", 20, 3, 3, 0, 8)],
    )


def test_allocate_shared_cost(spark, tmp_path, caplog):
    costs = [
        *COSTS,
        ("aws", 20, "202401", -9),
        ("aws", 1, "202401", 3),
        ("gcp", None, "202401", -1),
    ]
    expected = [
        ("AWS", 10, JAN, 100, 10, 110),
        ("AWS", 11, JAN, 50, 5, 55),
        ("AWS", 20, JAN, -9, 0, -9),
        ("AWS", 11, MAR, 200, 0, 200),
        ("GCP", 10, JAN, 500, -1, 499),
    ]
    assert_rows(
        rollup.allocate_shared_cost(spark, write_company(tmp_path, costs), OPEN_MONTH),
        expected,
    )
    assert "No unit can share 7.000000 of 'AWS' in 202402" in caplog.text


def test_hierarchy_audit(spark, tmp_path):
    pairs = [
        (10, 10),
        (11, 11),
        (1, 10),
        (10, 11),
        (10, 11),
        (None, 99),
        (98, 10),
        (2, 10),
        (30, 10),
    ]
    expected = [
        ("repeated", 10, 11, 2),
        ("null_id", None, 99, 1),
        ("unlisted_member", None, 99, 1),
        ("unlisted_root", 98, 10, 1),
        ("excluded_root", 2, 10, 1),
        ("excluded_root", 30, 10, 1),
        ("no_self_pair", 20, 20, 0),
    ]
    assert_rows(
        hierarchy.hierarchy_audit(spark, write_company(tmp_path, bu_hierarchy=pairs)),
        expected,
    )


def test_missed_rollup_spend(spark, sales):
    costs = [
        ("aws", 1, "202401", 100),
        ("aws", 3, "202401", 7),
        ("aws", 20, "202401", None),
        ("aws", 2, "202402", 1),
    ]
    data_dir = sales(costs, bu_hierarchy=[(20, 1), (20, 2), (1, 3), (2, 3), (3, 20)])
    assert_rows(
        hierarchy.missed_rollup_spend(spark, data_dir), [("AWS", 20, JAN, 2, 7)]
    )


# Time series and models


def test_series_profile(spark, sales):
    expected = [
        ("AWS", 99, None, month_at(0), month_at(5), 6, 5, False, 9, month_at(1)),
        ("AWS", 20, "Sales", month_at(0), month_at(5), 6, 6, True, 0, month_at(0)),
    ]
    assert_rows(
        series.series_profile(
            spark, sales(make_monthly_costs({99: [1, 9, GAP, -4, 9, 2], 20: [-1] * 6}))
        ),
        expected,
    )


def test_rolling_spend(spark, sales):
    rolling_df = series.rolling_spend(
        spark, sales(make_monthly_costs({20: [30, -6, *[GAP] * 10, 12]}))
    )
    expected = [
        (30, None, 30, None),
        (0, -30, 15, None),
        (0, 0, 10, None),
        *[(0, 0, 0, None)] * 9,
        (12, 12, 4, 30),
    ]
    assert_rows(
        rolling_df,
        [("AWS", 20, month_at(offset), *row) for offset, row in enumerate(expected)],
    )


def test_recent_trend(spark, sales):
    expected = [
        ("AWS", 1, month_at(0), 7, 7, None, False),
        ("AWS", 2, month_at(2), 20, 40, -15, False),
        ("AWS", 3, month_at(2), 18, 40, -16, True),
        ("AWS", 4, month_at(3), 3, 41, 0, False),
    ]
    data_dir = sales(
        make_monthly_costs(
            {1: [7], 2: [50, 50, 20], 3: [50, 52, 18], 4: [3, 60, 60, 3]}
        )
    )
    assert_rows(series.recent_trend(spark, data_dir), expected)


def test_forecast_intervals(spark, sales):
    # Only the last month has a nonzero residual (60), giving a final level of 36 and a trend of 18.
    intervals_df = models.forecast_intervals(
        spark, sales(make_monthly_costs({20: [0, 0, 0, 0, 0, 60]}))
    ).filter(F.col("horizon") <= 2)
    sigma = math.sqrt(3600 / 6)
    margin_h1 = 1.96 * sigma
    margin_h2 = 1.96 * sigma * math.sqrt(1 + 0.84**2)
    expected = [
        ("AWS", 20, 1, month_at(6), 50.4, sigma, 50.4 - margin_h1, 50.4 + margin_h1),
        ("AWS", 20, 2, month_at(7), 61.92, sigma, 61.92 - margin_h2, 61.92 + margin_h2),
    ]
    assert_rows(intervals_df, expected)


def test_spend_anomalies(spark, sales):
    # A single nonzero residual is exactly 3 sigma in a 9-month series and 4 sigma in a 16-month series.
    data_dir = sales(
        make_monthly_costs(
            {1: [0] * 8 + [90], 2: [0] * 15 + [80], 3: [80] * 15 + [0], 4: [5] * 16}
        )
    )
    expected = [
        ("AWS", 2, month_at(15), 80, 0, 20, "above"),
        ("AWS", 3, month_at(15), 0, 80, 20, "below"),
    ]
    assert_rows(models.spend_anomalies(spark, data_dir), expected)


def test_forecast_bottom_up(spark, sales):
    data_dir = sales(
        make_monthly_costs({1: [10], 2: [GAP, 30]}),
        bu_hierarchy=[(20, 1), (20, 2), (20, 2)],
    )
    expected = [
        ("AWS", 20, month_at(2 + step), 50 + 20 * step, 40, 2) for step in range(11)
    ]
    assert_rows(
        reconciliation.forecast_bottom_up(spark, data_dir),
        [*expected, ("AWS", 20, month_at(13), 270, 30, 1)],
    )


# Forecast accuracy


def test_forecast_vs_billed_and_accuracy_by_horizon(spark, tmp_path):
    forecasts = [
        ("aws", 10, "202401", 150),
        ("AWS", 10, "202401", 140),
        ("AWS", 10, "202402", 20),
    ]
    forecasts += [
        ("AWS", 11, "202401", 60),
        ("AWS", 11, "202403", 200),
        ("AWS", 11, OPEN_MONTH, 1),
    ]
    forecasts += [
        ("AWS", 20, "202401", 1),
        ("AWS", 1, "202401", None),
        ("AWS", 1, "202402", 10),
    ]
    data_dir = write_company(
        tmp_path, published_forecast=[*PUBLISHED, *((*row, True) for row in forecasts)]
    )
    expected_comparison = [
        ("AWS", 10, JAN, 1, 150, 155, 5),
        ("AWS", 10, FEB, 2, 20, 0, -20),
        ("AWS", 11, JAN, 1, 60, 50, -10),
        ("AWS", 11, MAR, 3, 200, 200, 0),
        ("AWS", 1, FEB, 1, 10, 7, -3),
    ]
    assert_rows(
        accuracy.forecast_vs_billed(spark, data_dir, OPEN_MONTH), expected_comparison
    )
    expected_metrics = [
        ("AWS", "BU Level", 1, 2, 7.5, 7.5, -2.5, 15 / 205),
        ("AWS", "BU Level", 2, 1, 20, 20, -20, None),
        ("AWS", "BU Level", 3, 1, 0, 0, 0, 0),
        ("AWS", "TOTAL", 1, 1, 3, 3, -3, 3 / 7),
    ]
    assert_rows(
        accuracy.accuracy_by_horizon(spark, data_dir, OPEN_MONTH), expected_metrics
    )


def test_open_month_estimate(spark, sales):
    cutoff = datetime(2024, 4, 19)
    line_items = [
        ("aws", "202303", 500, datetime(2023, 3, 1)),
        ("aws", "202304", 10, datetime(2023, 4, 18, 23, 59)),
        ("aws", "202403", 30, datetime(2024, 3, 19)),
        ("aws", "202403", 500, cutoff),
        ("aws", "202404", 5, datetime(2024, 4, 18)),
        ("aws", "202404", 500, cutoff),
        ("gcp", "202404", 2, datetime(2024, 4, 1)),
    ]
    published_rows = [
        ("aws", 20, "202404", 12, True),
        ("AWS", 20, "202404", math.inf, True),
        ("AWS", 20, "202404", 99, False),
    ]
    charge_rows = [
        (0, csp, 20, month, Decimal(cost), loaded_at)
        for csp, month, cost, loaded_at in line_items
    ]
    estimates_df = accuracy.open_month_estimate(
        spark, sales(chargeback=charge_rows, published_forecast=published_rows), cutoff
    )
    assert_rows(
        estimates_df,
        [("AWS", 20, 5, 0.25, 20, 12, 8), ("GCP", 20, 2, None, None, None, None)],
    )


def test_backtest_models(spark, sales):
    # Every model predicts 10, underforecasting by 6 and then 12. The 11-month series is too short to backtest.
    metrics_df = accuracy.backtest_models(
        spark, sales(make_monthly_costs({1: [10] * 10 + [16, 22], 2: [10] * 11}))
    )
    model_names = ["last_value", "linear", "damped", "guarded"]
    assert_rows(
        metrics_df, [("AWS", 1, name, 3, math.sqrt(30), -3) for name in model_names]
    )


def test_backtest_rolling_origin(spark, sales):
    # Training on six months forecasts 10. Month seven raises the level to 16 and the trend to 3, forecasting 18.4.
    metrics_df = accuracy.backtest_rolling_origin(
        spark, sales(make_monthly_costs({1: [10] * 6 + [20, 10], 2: [10] * 6}))
    )
    assert_rows(metrics_df, [("AWS", 1, 2, 9.2, -0.8, 10), ("AWS", 2, 1, 0, 0, 0)])


def test_tune_shared_parameters(spark, sales):
    # The errors are the spike itself and the resulting overforecast of 100 * alpha * (1 + beta * phi) the next month.
    ranking_df = learning.tune_shared_parameters(
        spark, sales(make_monthly_costs({1: [0, 0, 0, 0, 100, 0], 2: [1, 9, 1, 9, 1]}))
    )
    best_params, worst_params = (
        map(Decimal, params)
        for params in (("0.2", "0.1", "0.8"), ("0.8", "0.5", "0.98"))
    )
    best_and_worst_df = ranking_df.filter(F.col("error_rank").isin(1, 36))
    assert_rows(
        best_and_worst_df,
        [("AWS", *best_params, 1, 121.6, 1), ("AWS", *worst_params, 1, 219.2, 36)],
    )


# Published forecast table

OVERLAPPING_PUBLISHED_ROWS = [
    ("AWS", 10, "202212", 1, False),
    ("AWS", 10, "202402", 5, False),
    ("aws", 10, "202402", 9, True),
    ("AWS", 10, "202404", -2, True),
    ("AWS", 10, "202404", -3, True),
    ("AWS", 10, "202405", None, True),
    ("AWS", 10, "202413", 8, True),
    ("GCP", 10, "202312", 4, True),
    ("GCP", 10, "202402", 6, True),
    ("GCP ", 10, "202402", 7, False),
]


def test_forecast_bounds(spark, sales):
    bounds_df = published.forecast_bounds(
        spark, sales(published_forecast=OVERLAPPING_PUBLISHED_ROWS), OPEN_MONTH
    )
    expected = [
        ("AWS", FEB, FEB, MAY, 2),
        ("GCP", None, date(2023, 12, 1), FEB, 0),
        ("GCP ", FEB, None, None, 0),
    ]
    assert_rows(bounds_df.drop("fo_business_unit_id"), expected)


def test_published_audit(spark, sales):
    valid_rows = [
        ("AWS", 1, month_text("202401", step), 0, step > 0) for step in range(13)
    ]
    out_of_order_rows = [
        ("AWS", 2, month_text("202401", step), 0, step < 12) for step in range(13)
    ]
    audit_df = published.published_audit(
        spark,
        sales(
            published_forecast=OVERLAPPING_PUBLISHED_ROWS[:7]
            + valid_rows
            + out_of_order_rows
        ),
    )
    expected = [
        ("AWS", 1, 13, 0, 0, 1, 12, 0, 0, True),
        ("AWS", 2, 13, 0, 0, 1, 12, 0, 0, False),
        ("AWS", 10, 6, 2, 14, 2, 3, 1, 2, False),
    ]
    assert_rows(audit_df, expected)


def test_annual_outlook(spark, sales):
    expected = [
        ("AWS", 10, 2022, 1, 0, 1, 0, 1, None),
        ("AWS", 10, 2024, 1, 1, 5, -2, 3, None),
        ("GCP", 10, 2023, 0, 1, 0, 4, 4, None),
        ("GCP", 10, 2024, 0, 1, 0, 6, 6, 4),
        ("GCP ", 10, 2024, 1, 0, 7, 0, 7, None),
    ]
    assert_rows(
        published.annual_outlook(
            spark, sales(published_forecast=OVERLAPPING_PUBLISHED_ROWS)
        ),
        expected,
    )


def test_provider_mix(spark, sales):
    expected = [
        (10, date(2022, 12, 1), 1, None, None, None, 1, 1, 0),
        (10, date(2023, 12, 1), None, None, 4, None, 4, 1, 1),
        (10, FEB, 5, None, 6, 7, 18, 3, 1),
        (10, APR, -2, None, None, None, -2, 1, 1),
    ]
    assert_rows(
        published.provider_mix(
            spark, sales(published_forecast=OVERLAPPING_PUBLISHED_ROWS)
        ),
        expected,
    )


def test_repair_published(spark, sales):
    extra_rows = [
        ("aws", 10, "202301", 1, False),
        ("aws", 11, "202301", math.nan, False),
        ("AWS", 11, "2023", 1, False),
    ]
    extra_rows += [("AWS", 10, "202402", 8, True), ("AWS", 10, "202404", None, False)]
    expected = [
        *OVERLAPPING_PUBLISHED_ROWS[:2],
        OVERLAPPING_PUBLISHED_ROWS[3],
        OVERLAPPING_PUBLISHED_ROWS[5],
        *OVERLAPPING_PUBLISHED_ROWS[7:],
        ("AWS", 11, "202301", None, False),
    ]
    assert_rows(
        forecast.repair_published(
            spark, sales(published_forecast=OVERLAPPING_PUBLISHED_ROWS + extra_rows)
        ),
        expected,
    )


def test_top_growth_units(spark, tmp_path):
    costs_by_unit = {
        1: (0, 900),
        10: (1, 3.004),
        11: (5, 4),
        20: (5, 1),
        9: (2, 4),
        12: (None, 900),
    }
    published_rows = [
        ("AWS", unit, "202401", actual, False)
        for unit, (actual, _) in costs_by_unit.items()
    ]
    published_rows += [
        ("aws", unit, "202412", predicted, True)
        for unit, (_, predicted) in costs_by_unit.items()
    ]
    data_dir = write_company(
        tmp_path, published_forecast=[*published_rows, ("AWS", 11, "202406", 900, True)]
    )
    expected = [
        (1, 9, None, 2, 4, 2),
        (2, 10, "Engineering", 1, 3.004, 2),
        (3, 11, "Platform", 5, 4, -1),
    ]
    assert_rows(
        published.top_growth_units(spark, data_dir, count=3).drop("csp"), expected
    )


# Charges and tasks


def test_charge_quality(spark, tmp_path):
    data_dir = write_company(
        tmp_path, [*COSTS, ("gcp", None, "202405", None), ("gcp", 10, "999999", 0)]
    )
    expected = [
        ("AWS", 10, 0, 1, 1, 0, 1, 0, 0, 1),
        ("GCP", 3, 1, 0, 0, 1, 0, 1, 1, 0),
        ("(none)", 1, 0, 0, 0, 0, 0, 0, 0, 0),
    ]
    assert_rows(charges.charge_quality(spark, data_dir, OPEN_MONTH), expected)


LOADED_CHARGES = [
    (1, "aws", None, "202401", Decimal(-4), datetime(2024, 2, 29, 23, 59)),
    (1, "aws", None, "202401", Decimal(-4), datetime(2024, 3, 1)),
    (1, "AWS", None, "202401", Decimal(-4), datetime(2024, 3, 1, 23, 59)),
    (2, "aws", 20, "202401", Decimal(20), datetime(2023, 12, 31)),
    (3, "aws", 20, "202402", None, datetime(2024, 3, 1)),
    (3, "aws", 20, "202402", None, datetime(2024, 3, 1)),
    (4, "aws", 20, "202300", Decimal(1), datetime(2024, 3, 1)),
    (5, None, 20, "202401", Decimal(1), datetime(2024, 3, 1)),
]


def test_repeated_charge_impact(spark, sales):
    impact_df = charges.repeated_charge_impact(spark, sales(chargeback=LOADED_CHARGES))
    assert_rows(impact_df, [("AWS", JAN, 4, 3, 8, -4), ("AWS", FEB, 2, 1, 0, 0)])


def test_late_charge_lag(spark, sales):
    expected = [
        (JAN, -1, 1, 20, 20, 2.5),
        (JAN, 1, 1, -4, 16, 2),
        (JAN, 2, 2, -8, 8, 1),
        (FEB, 1, 2, 0, 0, None),
    ]
    assert_rows(
        charges.late_charge_lag(spark, sales(chargeback=LOADED_CHARGES)).drop("csp"),
        expected,
    )


def test_stream_load_windows(spark, sales):
    expected = [
        (date(2023, 12, 31), 1, 20, 0, 0),
        (date(2024, 2, 29), 1, -4, 0, 0),
        (MAR, 5, -7, 2, -8),
    ]
    assert_rows(
        streaming.stream_load_windows(spark, sales(chargeback=LOADED_CHARGES)).drop(
            "csp"
        ),
        expected,
    )


def test_approx_heavy_units(spark, sales):
    costs = [
        ("aws", unit, None, None)
        for unit, count in {1: 997, 2: 2, 3: 1, None: 50}.items()
        for _ in range(count)
    ]
    assert_rows(
        charges.approx_heavy_units(spark, sales(costs)),
        [("AWS", 1, 997, 1000), ("AWS", 2, 2, 1000)],
    )


def test_task_rerun_list(spark, sales):
    runs = [
        (1, JAN, "failed"),
        (1, FEB, "success"),
        (1, MAR, "failed"),
        (1, MAR, "failed"),
        (1, APR, "started"),
    ]
    runs += [(2, JAN, "failed"), (2, JAN, "success"), (3, JAN, "started")]
    log_rows = [
        (client, None, "Import", "prod", day, status, None, datetime(2024, 5, 1))
        for client, day, status in runs
    ]
    expected = [
        (1, "Import", "prod", APR, FEB, 2, 1),
        (3, "Import", "prod", JAN, None, 1, 0),
    ]
    assert_rows(tasks.task_rerun_list(spark, sales(task_log=log_rows)), expected)


def test_stream_task_status(spark, sales):
    start = datetime(2024, 1, 1)
    end = datetime(2024, 1, 1, 0, 1, 0, 900_000)
    messages = [
        (4, 1, "success", end),
        (3, 1, "failed", end),
        (9, 1, "started", start),
        (9, 1, "started", start),
    ]
    reports = [
        (
            report_id,
            client,
            None,
            "Import",
            "prod",
            JAN,
            status,
            "why" if status == "failed" else None,
            sent_at,
        )
        for report_id, client, status, sent_at in [
            *messages,
            (5, 2, "failed", start),
            messages[1],
        ]
    ]
    expected = [(1, "success", None, 1, 1, 60), (2, "failed", "why", 0, 1, 0)]
    runs_df = streaming.stream_task_status(spark, sales(task_reports=reports))
    assert_rows(runs_df.drop("task_name", "environment", "run_date"), expected)
