import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from spend_outlook.analysis.rollup import allocate_shared_cost, monthly_spend
from spend_outlook.jobs.stages import output_rows
from tests.samples import COSTS, HIERARCHY, OPEN_MONTH, write_company


def spend_by_unit(spark, folder):
    spend = {}
    for row in (
        monthly_spend(spark, folder, OPEN_MONTH).filter(F.col("csp") == "AWS").collect()
    ):
        spend.setdefault(row.bu_id, {})[row.month] = row.monthly_spent
    return spend


JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
COMPANY_SPEND = {JANUARY: 162, FEBRUARY: 7, MARCH: 200}
ENGINEERING_SPEND = {JANUARY: 155, MARCH: 200}
PLATFORM_SPEND = {JANUARY: 50, MARCH: 200}


def test_rollup_counts_members_once_and_company_total_includes_all_charges(
    spark, company
):
    assert spend_by_unit(spark, company) == {
        1: COMPANY_SPEND,
        10: ENGINEERING_SPEND,
        11: PLATFORM_SPEND,
    }


def test_unit_without_self_pair_excludes_own_cost(spark, tmp_path):
    folder = write_company(
        tmp_path, bu_hierarchy=[pair for pair in HIERARCHY if pair != (11, 11)]
    )
    assert spend_by_unit(spark, folder) == {1: COMPANY_SPEND, 10: ENGINEERING_SPEND}


def test_null_member_matches_neither_company_total_nor_null_unit_charges(
    spark, tmp_path
):
    folder = write_company(
        tmp_path,
        [*COSTS, ("aws", None, "202402", 1)],
        bu_hierarchy=[*HIERARCHY, (20, None)],
    )
    assert spend_by_unit(spark, folder) == {
        1: {**COMPANY_SPEND, FEBRUARY: 8},
        10: ENGINEERING_SPEND,
        11: PLATFORM_SPEND,
    }


def test_prepayment_shifts_horizon_and_zero_fills_open_month(spark, tmp_path):
    folder = write_company(tmp_path, [*COSTS, ("aws", 11, "202405", 10)])
    rows = (
        output_rows(spark, folder, OPEN_MONTH).filter(F.col("csp") == "AWS").collect()
    )
    assert {
        (row.spend, row.forecast_flag) for row in rows if row.year_month == OPEN_MONTH
    } == {(0, False)}
    assert min(row.year_month for row in rows if row.forecast_flag) == "202406"


def test_allocation_is_exact_to_six_decimals_for_small_and_large_pools(spark, tmp_path):
    rng = random.Random(0)
    max_cost = Decimal("999999999999.999999")
    weights = {unit: Decimal(rng.randrange(1, 10**18)) / 10**6 for unit in range(700)}
    pools = {
        "A": [Decimal("0.000005")],
        "B": [Decimal(-100)],
        "C": [max_cost] * 500,
        "D": [-max_cost] * 500,
    }
    costs = [
        (csp, unit, "202401", cost) for csp in pools for unit, cost in weights.items()
    ]
    costs += [
        (csp, None, "202401", cost)
        for csp, pool_costs in pools.items()
        for cost in pool_costs
    ]
    folder = write_company(
        tmp_path, costs, business_units=[(unit, None, None, False) for unit in weights]
    )
    rows = allocate_shared_cost(spark, folder).collect()
    for csp, pool_costs in pools.items():
        shares = {row.bu_id: row.shared_cost for row in rows if row.csp == csp}
        assert sum(shares.values()) == sum(pool_costs)
        rate = Fraction(sum(pool_costs)) / Fraction(sum(weights.values()))
        assert all(
            abs(Fraction(shares[unit]) - rate * Fraction(weight)) < 1e-6
            for unit, weight in weights.items()
        )
