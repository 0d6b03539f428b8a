"""Small test tables covering the edge cases the schemas allow. All names, messages and malformed text are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from spend_outlook.columns import first_day, month_text

PROVIDERS = ["aws", "AWS", "Aws", "azure", "gcp"]
EDGE_CASE_PROVIDERS = [
    None,
    "",
    "aws ",
    "GCP ",
    "007",
    "a/b=%20*",
    "wölkchen",
    "__HIVE_DEFAULT_PARTITION__",
    "x" * 300,
]
EDGE_CASE_MONTHS = [None, "", "202500", "202513", "189912", "220001"]
EDGE_CASE_MONTHS += ["2025-04", "202504\n", " 202504", "+20254", "２０２５０２"]
LONG_IDS = [-(2**63), -7, 0, 2**63 - 1]
UNIT_IDS = [*range(1, 25), *LONG_IDS]
UNIT_ID_CHOICES = [*UNIT_IDS, 98, 99, None]
UNIT_NAMES = [
    None,
    "",
    " ",
    " padded ",
    'the "quoted"\nunit',
    "Größe",
    "Sales",
    "Sales",
]
COST_TEXTS = [
    *(
        "12",
        "-0.5",
        "+3.25",
        " 7.5 ",
        "5.",
        ".75",
        "1e3",
        "2.5E-2",
        "0.0000005",
        "-0.0000005",
        "999999999999.999999",
    ),
    *(
        "999999999999.9999995",
        "1e12",
        "1e30",
        "NaN",
        "Infinity",
        "1,204.50",
        "2.5d",
        "$3",
        "",
        "-",
        ".",
        "1e",
        "\t4",
    ),
    *("4\n", "１２", "0x10", "1_000", None),
]


def _generate_amount(rng: random.Random, base_cost: float) -> Decimal:
    return Decimal(f"{base_cost * rng.uniform(0.7, 1.3):.6f}")


def _generate_charges(rng: random.Random) -> list[tuple]:
    charges = []
    for unit_id in UNIT_ID_CHOICES:
        for provider in rng.sample(PROVIDERS, 2):
            num_months = rng.choice([1, 2, 5, 6, 9, 10, 11, 14, 30, 40])
            end_offset = rng.choice([0, 0, 0, -1, -1, -3, -8, 2])
            base_cost = rng.uniform(1, 5000)
            growth = rng.choice([0.6, 0.9, 1.0, 1.1])
            idle_months = rng.choice([0, 0, 0, 3, 50])
            for month_index in range(num_months):
                if num_months > 6 and rng.random() < 0.15:
                    continue
                factor = (
                    0
                    if num_months - month_index <= idle_months
                    else rng.choice([*[1] * 15, 0, -1, 8])
                )
                cost = (
                    None
                    if rng.random() < 0.04
                    else _generate_amount(rng, base_cost * growth**month_index * factor)
                )
                charges.append(
                    (
                        provider,
                        unit_id,
                        month_text("202606", end_offset - num_months + 1 + month_index),
                        cost,
                    )
                )
    charges += [
        (provider, 5, "202603", _generate_amount(rng, 40))
        for provider in EDGE_CASE_PROVIDERS
    ]
    charges += [
        ("aws", 6, month, _generate_amount(rng, 40)) for month in EDGE_CASE_MONTHS
    ]
    charges += [
        ("ancient", 7, month, _generate_amount(rng, 40))
        for month in ("190001", "219912")
    ]
    charges += [
        ("only open", 7, "202606", Decimal(1)),
        ("cancelled", 7, "202601", Decimal(0)),
    ]
    rows = []
    for provider, unit_id, month, cost in charges:
        billing_date = (
            first_day(month) if month not in EDGE_CASE_MONTHS else date(2026, 4, 1)
        )
        loaded_at = datetime(billing_date.year, billing_date.month, 1) + timedelta(
            days=rng.choice([-40, 0, 4, 31, 35, 64, 200])
        )
        rows.append(
            (rng.randrange(-50, 2000), provider, unit_id, month, cost, loaded_at)
        )
    duplicates = [
        (*row[:5], row[5] + timedelta(days=rng.choice([0, 90])))
        for row in rng.sample(rows, 60)
    ]
    return rng.sample(rows + duplicates, len(rows) + len(duplicates))


def _generate_units(rng: random.Random) -> list[tuple]:
    flag_pairs = [
        (True, False),
        (True, True),
        (True, None),
        (None, None),
        (False, None),
        (False, True),
        (None, False),
    ]
    flag_pairs += [(False, False)] * (len(UNIT_IDS) - len(flag_pairs))
    return [
        (unit_id, rng.choice(UNIT_NAMES), *flags)
        for unit_id, flags in zip(UNIT_IDS, flag_pairs, strict=True)
    ]


def _generate_hierarchy(rng: random.Random) -> list[tuple]:
    self_loops = [
        (unit_id, unit_id) for unit_id in UNIT_ID_CHOICES if rng.random() < 0.8
    ]
    chain = [(unit_id, unit_id + 1) for unit_id in range(8, 20)]
    cycles = [
        (21, 22),
        (22, 23),
        (23, 21),
        (23, 24),
        (24, 23),
        (LONG_IDS[0], 99),
        (99, LONG_IDS[0]),
    ]
    random_edges = [
        (rng.choice(UNIT_ID_CHOICES), rng.choice(UNIT_ID_CHOICES)) for _ in range(14)
    ]
    return [
        *self_loops,
        *chain,
        *chain[:3],
        *cycles,
        *random_edges,
        (9, None),
        (None, 9),
        (1, 9),
        (10, 6),
    ]


def _generate_published_rows(rng: random.Random) -> list[tuple]:
    rows = [
        ("AWS", 50, month_text("202512", step), 10.5 + step, step > 0)
        for step in range(-3, 13)
    ]
    for unit_id in UNIT_ID_CHOICES[:-1]:
        for provider in rng.sample(
            ["AWS", "AWS", "aws", "AZURE", "Azure", "GCP", "gcp", "GCP ", "", "GONE"], 3
        ):
            last_actual_month = rng.choice(["202406", "202512", "202603"])
            for step in range(rng.choice([-15, -2, 1]), rng.choice([1, 13, 13])):
                edge_case_amounts = [
                    None,
                    float("nan"),
                    float("inf"),
                    -float("inf"),
                    -0.2,
                    0.0,
                    1234.5,
                    1235.5,
                    -120.54,
                ]
                spend = (
                    rng.choice(edge_case_amounts)
                    if rng.random() < 0.1
                    else round(rng.uniform(0, 4000), 2)
                )
                if rng.random() < 0.95:
                    rows.append(
                        (
                            provider,
                            unit_id,
                            month_text(last_actual_month, step),
                            spend,
                            step > 0,
                        )
                    )
    rows += [("AWS", 8, month, 1.0, True) for month in EDGE_CASE_MONTHS[1:]]
    return rows + rng.sample(rows[16:], 30)


def _staged(rng: random.Random) -> list[tuple]:
    months = [
        202605,
        202605,
        202401,
        190001,
        219912,
        None,
        0,
        -202605,
        202613,
        2605,
        20260501,
    ]
    return [
        (
            line_id,
            rng.choice([None, *range(60)]),
            rng.choice(PROVIDERS + EDGE_CASE_PROVIDERS[:3]),
            5,
            rng.choice(months),
            raw_cost,
        )
        for line_id, raw_cost in enumerate(COST_TEXTS * 4, -5)
    ]


def _generate_run_state(rng: random.Random) -> tuple:
    status = rng.choice(["started", "success", "failed"])
    return (
        rng.randrange(3),
        rng.choice([None, "one name", "another name"]),
        rng.choice(["Import", "import", "Import "]),
        rng.choice(["prod", ""]),
        date(2025, 12, 25) + timedelta(days=rng.choice([0, 1, 6, 7, 40])),
        status,
        (
            rng.choice([None, "", "first line\nsecond line"])
            if status == "failed"
            else None
        ),
        datetime(2026, 3, 22)
        + timedelta(seconds=rng.choice([-86400, 0, 0, 0.75, 1.5, 200 * 86400])),
    )


def _generate_shipments(rng: random.Random) -> list[tuple]:
    ship_dates = [None, datetime(1899, 12, 31), datetime(2200, 1, 1)]
    ship_dates += [
        datetime(2020, 1, 31, 23, 59) + timedelta(days=30 * step) for step in range(24)
    ]
    prices = [
        None,
        float("nan"),
        float("inf"),
        -50.0,
        *(rng.uniform(1, 900) for _ in range(20)),
    ]
    supplier_ids = [None, 1, *[2] * 9, *[3] * 20, *[4] * 90]
    return [
        (supplier_id, rng.choice(ship_dates), rng.choice(prices))
        for supplier_id in supplier_ids
    ]


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    reports = [(report_id, *_generate_run_state(rng)) for report_id in range(150)]
    return {
        "chargeback": _generate_charges(rng),
        "business_units": _generate_units(rng),
        "bu_hierarchy": _generate_hierarchy(rng),
        "published_forecast": _generate_published_rows(rng),
        "staged_charges": _staged(rng),
        "task_log": [_generate_run_state(rng) for _ in range(90)],
        "task_reports": reports + rng.sample(reports, 40),
        "lineitem": _generate_shipments(rng),
    }
