"""Tests for each pipeline step, using small tables with hand-computed expected results."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from inspect import signature

import pytest

from spend_outlook.columns import first_day, month_text
from spend_outlook.errors import NoRowsError
from spend_outlook.jobs import stages
from tests.samples import make_charge_rows, write_tables

OPEN_MONTH = "202412"
JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))

# The company total, a division and its team, an unallocated-cost unit, an unflagged unit and a unit with no costs.
UNITS = [
    (1, "All", True, True),
    (10, "Division", False, False),
    (11, "", None, False),
    (12, "Holder", False, True),
    (13, "Unflagged", False, None),
    (14, "Idle", False, False),
]
HIERARCHY_PAIRS = [
    (1, 10),
    (10, 11),
    (10, 11),
    (10, 12),
    (11, 11),
    (12, 12),
    (13, 13),
    (None, 11),
    (14, None),
]


def make_single_unit_tables(*amounts):
    """Build tables for unit 10 with monthly amounts starting in January 2024. None means no charge that month."""
    costs = [
        ("aws", 10, month_text("202401", n), cost)
        for n, cost in enumerate(amounts)
        if cost is not None
    ]
    return {
        "chargeback": make_charge_rows(costs),
        "business_units": UNITS[1:2],
        "bu_hierarchy": [(10, 10)],
    }


TABLES = {
    "tree": {
        "business_units": UNITS,
        "bu_hierarchy": HIERARCHY_PAIRS,
        "chargeback": make_charge_rows(
            [
                ("aws", 11, "202401", 30),
                ("AWS", 11, "202401", -10),
                ("Aws", 12, "202401", 5),
                ("aws", None, "202402", 7),
                ("aws", 11, OPEN_MONTH, 99),
                ("aws ", 11, "202413", 99),
                (None, 11, None, 99),
            ]
        ),
        "staged_charges": [
            (1, 5, "aws", 10, 202401, " 1.5e1 "),
            (2, 6, None, 10, 202413, "$3"),
        ],
        "published_forecast": [
            ("aws", 10, "202401", 1234.5, False),
            ("AWS", 11, "202402", -121.4, True),
            ("AWS", 99, "202403", math.nan, True),
            ("AWS", 10, "2024", 1.0, False),
        ],
    },
    "gappy": make_single_unit_tables(40, None, -5, 10),
    "rising": make_single_unit_tables(1, 1.125),
    "silent": make_single_unit_tables(0, -1, 0, 0, 0, 0),
    "steady": make_single_unit_tables(*[7] * 6),
    "falling": make_single_unit_tables(*[100] * 5, 0),
}

AWS_10, AHEAD = ("AWS", 10), range(1, 13)
RISING = [(first_day("202401", n), 1 + n / 8, n >= 2) for n in range(14)]
RISING_CENTS = [
    1,
    1.12,
    1.25,
    1.38,
    1.5,
    1.62,
    1.75,
    1.88,
    2,
    2.12,
    2.25,
    2.38,
    2.5,
    2.62,
]
RISING_OUTPUT = [
    (*AWS_10, month_text("202401", n), cents, n >= 2)
    for n, cents in enumerate(RISING_CENTS)
]
GAP_SERIES_MONTHS = [(*AWS_10, first_day("202401", n)) for n in range(4)]
MONTHLY_ROWS = [
    ("AWS", 1, JAN, 3, 25),
    ("AWS", 1, FEB, 1, 7),
    ("AWS", 10, JAN, 3, 25),
    ("AWS", 11, JAN, 2, 20),
]
# A drop from 100 to 0 gives level 0.4 * ln(101) and trend -0.3 * ln(101). The trend is damped by 0.8 per month.
REFIT_FORECAST = [101 ** (0.4 - 1.2 * (1 - 0.8**horizon)) - 1 for horizon in AHEAD]

CASES = {
    (stages.typed_lines, "tree"): [
        (1, 5, "AWS", 10, "202401", 15),
        (2, 6, None, 10, None, None),
    ],
    (stages.provider_lines, "tree"): TABLES["tree"]["chargeback"][:5],
    (stages.lines_outside_open_month, "tree"): [
        TABLES["tree"]["chargeback"][n] for n in (0, 1, 2, 3, 5)
    ],
    (stages.billing_dates, "tree"): [
        *((n, "202401", JAN) for n in range(3)),
        *[
            (3, "202402", FEB),
            (4, OPEN_MONTH, date(2024, 12, 1)),
            (5, "202413", None),
            (6, None, None),
        ],
    ],
    (stages.unit_roles, "tree"): [
        (1, "total"),
        (10, "receiving"),
        (11, "receiving"),
        (14, "receiving"),
    ],
    (stages.hierarchy_pairs, "tree"): [
        (1, 10),
        (10, 11),
        (10, 12),
        (11, 11),
        (12, 12),
        (13, 13),
    ],
    (stages.pairs_below_totals, "tree"): [
        (10, 11),
        (10, 12),
        (11, 11),
        (12, 12),
        (13, 13),
    ],
    (stages.member_credits, "tree"): [
        ("AWS", 10, 11, JAN, 2, 20),
        ("AWS", 10, 12, JAN, 1, 5),
        ("AWS", 11, 11, JAN, 2, 20),
    ],
    (stages.named_member_credits, "tree"): [
        (10, "AWS", 11, JAN, 2, 20, "Division"),
        (10, "AWS", 12, JAN, 1, 5, "Division"),
        (11, "AWS", 11, JAN, 2, 20, ""),
    ],
    (stages.company_credits, "tree"): [("AWS", 1, JAN, 3, 25), ("AWS", 1, FEB, 1, 7)],
    (stages.receiving_unit_spend, "tree"): [("AWS", 10, JAN, 25), ("AWS", 11, JAN, 20)],
    (stages.company_spend, "tree"): [("AWS", 1, JAN, 25), ("AWS", 1, FEB, 7)],
    (stages.checked_monthly_spend, "tree"): MONTHLY_ROWS,
    (stages.ordered_monthly_spend, "tree"): [
        (*row, row_no) for row_no, row in enumerate(MONTHLY_ROWS, 1)
    ],
    (stages.observed_month_counts, "gappy"): [(*AWS_10, 3)],
    (stages.history_classes, "gappy"): [(*AWS_10, 3, False)],
    (stages.history_classes, "silent"): [(*AWS_10, 6, True)],
    (stages.catalog_history, "tree"): [
        (1, "All", "TOTAL", False),
        (10, "Division", "BU Level", False),
        (11, "", "BU Level", False),
        (14, "Idle", "BU Level", False),
    ],
    (stages.billed_units, "tree"): [
        (1, "All", "TOTAL"),
        (10, "Division", "BU Level"),
        (11, "", "BU Level"),
    ],
    (stages.month_positions, "gappy"): [
        (*month, n) for n, month in enumerate(GAP_SERIES_MONTHS)
    ],
    (stages.zero_filled_spend, "gappy"): [
        (*month, y) for month, y in zip(GAP_SERIES_MONTHS, [40, 0, -5, 10])
    ],
    (stages.non_negative_spend, "gappy"): [
        (*month, *expected)
        for month, expected in zip(
            GAP_SERIES_MONTHS, [(40, False), (0, False), (0, True), (10, False)]
        )
    ],
    (stages.log_scaled_spend, "gappy"): [
        (*month, *expected)
        for month, expected in zip(
            GAP_SERIES_MONTHS, [(3.713572, 40), (0, 0), (0, 0), (2.397895, 10)]
        )
    ],
    (stages.series_quartiles, "gappy"): [(*AWS_10, 0, 17.5)],
    (stages.latest_spend, "gappy"): [(*AWS_10, date(2024, 4, 1), 10)],
    (stages.recent_means, "gappy"): [(*AWS_10, 10 / 3)],
    (stages.mean_changes, "gappy"): [(*AWS_10, -10)],
    (stages.first_fit_summary, "steady"): [(*AWS_10, 7, 7)],
    (stages.floored_refits, "steady"): [],
    (stages.floored_refits, "falling"): [
        (*AWS_10, horizon, y, 0, max(y, 0)) for horizon, y in zip(AHEAD, REFIT_FORECAST)
    ],
    (stages.horizon_months, "rising"): [
        (*AWS_10, horizon, first_day("202402", horizon)) for horizon in AHEAD
    ],
    (stages.horizon_labels, "rising"): [
        (*AWS_10, horizon, first_day("202402", horizon), label)
        for horizon, label in zip(
            AHEAD, [*map(str, range(202403, 202413)), "202501", "202502"]
        )
    ],
    (stages.outlook_by_model, "rising"): [
        (*AWS_10, "linear", *month) for month in RISING
    ],
    (stages.outlook, "steady"): [
        (*AWS_10, first_day("202401", n), 7, n >= 6) for n in range(18)
    ],
    (stages.zero_outlooks, "silent"): [
        (*AWS_10, first_day("202401", n), 0, n >= 6) for n in range(18)
    ],
    (stages.zero_outlooks, "steady"): [],
    (stages.rounded_outlook, "rising"): [
        (*AWS_10, *month, cents) for month, cents in zip(RISING, RISING_CENTS)
    ],
    (stages.output_rows, "rising"): RISING_OUTPUT,
    (stages.first_output_rows, "rising"): RISING_OUTPUT[:5],
    (stages.named_published_rows, "tree"): [
        (10, "AWS", "2024", 1, False, "Division"),
        (10, "aws", "202401", 1234.5, False, "Division"),
        (11, "AWS", "202402", -121.4, True, ""),
        (99, "AWS", "202403", None, True, None),
    ],
    (stages.actual_and_forecast_lines, "tree"): [
        ("AWS", 10, JAN, False, 1234.5, None),
        ("AWS", 11, FEB, True, None, -121.4),
        ("AWS", 99, MAR, True, None, None),
    ],
    (stages.chart_labels, "tree"): [
        ("AWS", 10, "Division  (BU ID: 10)", "Jan 2024", "$1,234"),
        ("AWS", 11, "BU 11  (BU ID: 11)", "Feb 2024", "$-121"),
        ("AWS", 99, "BU 99  (BU ID: 99)", "Mar 2024", None),
    ],
}


@pytest.fixture(scope="module")
def step_rows(spark, tmp_path_factory):
    """Run all cases concurrently and map each case to a future holding its sorted rows."""
    folders = {
        name: write_tables(tmp_path_factory.mktemp(name), **tables)
        for name, tables in TABLES.items()
    }

    def run_step(step, dataset_name):
        options = (
            {"open_month": OPEN_MONTH}
            if "open_month" in signature(step).parameters
            else {}
        )
        return sorted(
            map(tuple, step(spark, folders[dataset_name], **options).collect())
        )

    with ThreadPoolExecutor(4) as pool:
        return {case: pool.submit(run_step, *case) for case in CASES}


@pytest.mark.parametrize(("step", "tables"), CASES)
def test_step_returns_expected_rows(step_rows, step, tables):
    def approx_if_float(value):
        return pytest.approx(value) if isinstance(value, float) else value

    assert [
        tuple(map(approx_if_float, row)) for row in step_rows[step, tables].result()
    ] == CASES[step, tables]


@pytest.mark.parametrize(
    ("emptied", "message"),
    [("chargeback", "no monthly spend"), ("business_units", "no unit")],
)
def test_checked_monthly_spend_raises_on_empty_input(spark, tmp_path, emptied, message):
    with pytest.raises(NoRowsError, match=message):
        stages.checked_monthly_spend(
            spark, write_tables(tmp_path, **{**TABLES["tree"], emptied: []})
        )
