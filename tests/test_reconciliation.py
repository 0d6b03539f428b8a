import numpy as np
import pytest
from pyspark.sql import functions as F

from spend_outlook.analysis import reconciliation
from spend_outlook.analysis.reconciliation import forecast_reconciled
from spend_outlook.columns import first_day
from spend_outlook.errors import SpendOutlookError
from spend_outlook.jobs.stages import hierarchy_pairs
from spend_outlook.schemas import HIERARCHY_SCHEMA
from spend_outlook.settings import OPEN_MONTH
from tests.samples import make_df, write_company


class ReconciliationProblem:
    """One provider's reconciliation as dense matrices, with a row per series and a column per month."""

    def __init__(self, rows, pairs):
        series = {}
        for row in sorted(rows, key=lambda row: row.month):
            series.setdefault((row.level, row.bu_id), []).append(row)
        for series_rows in series.values():
            assert [row.month for row in series_rows] == [
                first_day(OPEN_MONTH, step) for step in range(12)
            ]
        own_keys, unit_keys, total_keys = (
            [key for key in series if key[0] == level]
            for level in ("Own", "BU Level", "TOTAL")
        )
        # All company-wide units share the same series, so include it only once.
        for total_key in total_keys[1:]:
            assert [row[4:] for row in series[total_key]] == [
                pytest.approx(row[4:]) for row in series[total_keys[0]]
            ]
        keys = [*own_keys, *unit_keys, total_keys[0]]

        memberships = [
            [(root, unit) in pairs for _, unit in own_keys] for _, root in unit_keys
        ]
        self.summing = np.vstack(
            [np.eye(len(own_keys)), *memberships, np.ones(len(own_keys))]
        )
        self.base = np.array(
            [[row.base_forecast for row in series[key]] for key in keys]
        )
        self.reconciled = np.array(
            [[row.reconciled_forecast for row in series[key]] for key in keys]
        )
        self.own = slice(len(own_keys))
        self._scale = np.sqrt(
            self.summing
            @ (np.abs(self.base[self.own]).mean(axis=1, keepdims=True) + 0.01)
        )

    def summed(self, forecasts):
        return self.summing @ forecasts[self.own]

    def change(self, forecasts):
        return (((forecasts - self.base) / self._scale) ** 2).sum()

    def optimum(self):
        """Solve the non-negative least-squares problem by exact coordinate descent."""
        design = self.summing / self._scale
        bottom_level = self.base[self.own].copy()
        gram = design.T @ design
        target = design.T @ (self.base / self._scale)
        for _ in range(300):
            for member, row in enumerate(gram):
                bottom_level[member] = np.maximum(
                    bottom_level[member]
                    + (target[member] - row @ bottom_level) / row[member],
                    0,
                )
        return self.summing @ bottom_level


def build_problems(spark, folder, **kwargs):
    rows = forecast_reconciled(spark, folder, **kwargs).collect()
    pairs = {tuple(pair) for pair in hierarchy_pairs(spark, folder).collect()}
    return [
        ReconciliationProblem([row for row in rows if row.csp == provider], pairs)
        for provider in {row.csp for row in rows}
    ]


def test_reconciliation_is_optimal_with_cycles_and_multiple_parents(
    spark, awkward_tables, monkeypatch
):
    monkeypatch.setattr(reconciliation, "_MEMBERS_PER_SALT", 1)
    for problem in build_problems(spark, awkward_tables, tolerance=1e-8):
        assert problem.reconciled == pytest.approx(
            problem.summed(problem.reconciled), abs=1e-6
        )
        assert problem.reconciled == pytest.approx(problem.optimum(), abs=0.01)


def test_default_tolerance_gives_coherent_near_optimal_forecasts(spark, small_tables):
    actual_loss = optimal_loss = bottom_up_loss = 0
    for problem in build_problems(spark, small_tables):
        assert problem.reconciled == pytest.approx(
            problem.summed(problem.reconciled), abs=1e-6
        )
        assert problem.reconciled.min() >= 0
        actual_loss += problem.change(problem.reconciled)
        optimal_loss += problem.change(problem.optimum())
        bottom_up_loss += problem.change(problem.summed(problem.base))
    assert optimal_loss <= actual_loss < 1.001 * optimal_loss < bottom_up_loss


@pytest.mark.parametrize(
    "costs", [[], [("aws", unit, "202605", 10 * unit) for unit in (10, 11, 20, 99)]]
)
def test_coherent_forecasts_are_unchanged(spark, tmp_path, costs):
    rows = forecast_reconciled(spark, write_company(tmp_path, costs)).collect()
    assert bool(rows) == bool(costs)
    assert all(
        row.reconciled_forecast == pytest.approx(row.base_forecast) for row in rows
    )


def test_aggressive_step_applies_momentum_and_over_relaxation(spark, tmp_path):
    rows = [("AWS", 1, "Own", [10.0]), ("AWS", 2, "BU Level", [20.0])]
    base_df = make_df(
        spark, rows, "csp STRING, bu_id BIGINT, level STRING, forecast ARRAY<DOUBLE>"
    )
    reconciliation.reconcile(
        base_df, make_df(spark, [(2, 1)], HIERARCHY_SCHEMA), 1, 1.0, str(tmp_path)
    )
    # The member moves from 10 to 15. With two loss terms, momentum is 0.0961 and over-relaxation is 0.2192.
    (member,) = spark.read.parquet(f"{tmp_path}/step-1").collect()
    assert member.reconciled + member.ahead == pytest.approx(
        [15, 15 + 5 * (0.0961 + 0.2192)], abs=1e-3
    )


def test_diverging_aggressive_steps_fall_back_to_safe_steps(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        reconciliation, "_bold_step", lambda num_terms: (F.lit(5.0), F.lit(5.0))
    )
    rows = [
        ("AWS", 1, "Own", [10.0]),
        ("AWS", 2, "Own", [10.0]),
        ("AWS", 5, "Own", [7.0]),
    ]
    rows += [("AWS", 3, "BU Level", [40.0]), ("AWS", 4, "BU Level", [1.0])]
    base_df = make_df(
        spark, rows, "csp STRING, bu_id BIGINT, level STRING, forecast ARRAY<DOUBLE>"
    )
    result_df = reconciliation.reconcile(
        base_df,
        make_df(spark, [(3, 1), (3, 2), (4, 1)], HIERARCHY_SCHEMA),
        1,
        1e-2,
        str(tmp_path),
    )
    # (a - 10)^2 + (b - 10)^2 + (a + b - 40)^2 / 2 + (a - 1)^2 is minimised at a = 9 and b = 17. Unit 5 has no root.
    expected = {1: 9, 2: 17, 3: 26, 4: 9, 5: 7}
    assert {
        row.bu_id: row.reconciled[0] for row in result_df.collect()
    } == pytest.approx(expected, abs=0.1)


@pytest.mark.parametrize(("members_per_salt", "families"), [(100, 1), (10, 3)])
def test_iteration_emits_one_sum_per_member_group_and_omits_base_forecast(
    spark, tmp_path, monkeypatch, members_per_salt, families
):
    monkeypatch.setattr(reconciliation, "_MEMBERS_PER_SALT", members_per_salt)
    rows = [
        ("AWS", leaf, level, [spend])
        for leaf in range(30)
        for level, spend in (("Own", 10.0), ("BU Level", 13.0))
    ]
    rows += [("AWS", 99, "BU Level", [30 * 19.0])]
    base_df = make_df(
        spark, rows, "csp STRING, bu_id BIGINT, level STRING, forecast ARRAY<DOUBLE>"
    )
    pairs_df = make_df(
        spark,
        [(root, leaf) for leaf in range(30) for root in (leaf, 99)],
        HIERARCHY_SCHEMA,
    )
    result_df = reconciliation.reconcile(base_df, pairs_df, 1, 1e-2, str(tmp_path))
    # Each leaf converges to the mean of 10, 13 and 19.
    assert sorted(row.reconciled[0] for row in result_df.collect()) == pytest.approx(
        [14] * 60 + [30 * 14]
    )
    assert [
        spark.read.parquet(f"{tmp_path}/{direction}").count()
        for direction in ("upward", "downward")
    ] == [families] * 2
    assert "forecast" not in spark.read.parquet(f"{tmp_path}/step-1").columns


def test_non_finite_forecast_raises(spark, tmp_path):
    rows = [("AWS", 1, "Own", [float("nan")]), ("AWS", 2, "BU Level", [5.0])]
    base_df = make_df(
        spark, rows, "csp STRING, bu_id BIGINT, level STRING, forecast ARRAY<DOUBLE>"
    )
    with pytest.raises(SpendOutlookError, match="not finite"):
        reconciliation.reconcile(
            base_df, make_df(spark, [(2, 1)], HIERARCHY_SCHEMA), 1, 1e-3, str(tmp_path)
        )
