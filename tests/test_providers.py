"""Tests that the provider filter is pushed down to the file scan and matches every case variant."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from spend_outlook.jobs.forecast import spend_forecast
from spend_outlook.providers import is_provider, get_case_variants
from spend_outlook.sources import read_provider_costs
from tests.samples import OPEN_MONTH, to_multiset, make_df

STORED_PROVIDERS = [
    *("aws", "AWS", "aWs", "awſ", "aws ", " aws", "awß", "awss", "aw", "", None),
    *(
        "ıbm",
        "İbm",
        "ibm",
        "oﬃce",
        "oﬀice",
        "office",
        "ǰet",
        "J̌ET",
        "straße",
        "STRASSE",
        "oﬆ",
    ),
    *(
        "DigitalOcean",
        "dıgıtalocean",
        "digitalis",
        "ÜberCloud",
        "übercloud",
        "Яндекс",
        "яндекс",
    ),
    *("a_s", "a%", "o'cloud"),
]


def is_listed(text: str, name: str) -> bool:
    exact_variants, prefixes = get_case_variants(name)
    return text in exact_variants or text.startswith(tuple(prefixes))


def test_short_name_expands_to_all_case_variants():
    assert get_case_variants("GCP") == (
        ["GCP", "GCp", "GcP", "Gcp", "gCP", "gCp", "gcP", "gcp"],
        [],
    )


@given(st.text("aAsSſßfFiIıﬁﬃtﬆǰjŉé -", min_size=1, max_size=14) | st.text(min_size=1))
def test_case_variants_match_original_text_and_are_bounded(text):
    assert is_listed(text, text.upper())
    assert sum(map(len, get_case_variants(text.upper()))) <= 64


def test_case_variants_cover_all_characters_spark_uppercases_to_ascii(spark):
    code_points_df = spark.range(0x110000).filter(~F.col("id").between(0xD800, 0xDFFF))
    character = F.decode(F.unhex(F.lpad(F.hex("id"), 8, "0")), "UTF-32")
    uppercased_df = code_points_df.select(
        character.alias("text"), F.upper(character).alias("name")
    )
    ascii_rows = uppercased_df.filter(F.col("name").rlike(r"^\p{ASCII}")).collect()
    assert len(ascii_rows) > 128
    assert all(is_listed(text + "x", name + "X") for text, name in ascii_rows)


def test_provider_filter_matches_uppercase_comparison(spark, tmp_path):
    make_df(spark, [(text,) for text in STORED_PROVIDERS], "csp STRING").write.parquet(
        f"{tmp_path}/rows"
    )
    df = spark.read.parquet(f"{tmp_path}/rows")
    for name in {text.upper() for text in STORED_PROVIDERS if text}:
        assert to_multiset(df.filter(is_provider(name))) == to_multiset(
            (text,) for text in STORED_PROVIDERS if text and text.upper() == name
        )


@pytest.mark.parametrize(
    ("provider", "decoded"), [("aws", 2000), ("digitalocean", 1000), ("oracle", 0)]
)
def test_scan_skips_row_groups_of_other_providers(spark, tmp_path, provider, decoded):
    # The third row group's min/max statistics span the requested names, so only dictionary filtering can skip it.
    names = (
        ["aws"] * 1000
        + ["AWſ"] * 1000
        + ["ALIBABA", "zoho"] * 500
        + ["azure"] * 1000
        + ["DigitalOcean"] * 1000
    )
    charges = pa.table(
        {
            "csp": names,
            "business_unit_id": [1] * 5000,
            "month": [202401] * 5000,
            "cost": [1.0] * 5000,
        }
    )
    pq.write_table(charges, tmp_path / "chargeback.parquet", row_group_size=1000)
    costs_df = read_provider_costs(spark, str(tmp_path), provider, OPEN_MONTH)
    assert len(costs_df.collect()) == decoded
    scan = costs_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == decoded


def test_forecast_job_pushes_down_provider_filter(spark, company, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        plans.append(
            spark._jvm.PythonSQLUtils.explainString(
                writer._df._jdf.queryExecution(), "formatted"
            )
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    spend_forecast(spark, company, open_month=OPEN_MONTH)
    pushed_filters = re.findall(
        r"chargeback.parquet]\nPushedFilters: (.*)", "".join(plans)
    )
    assert pushed_filters and all(
        "In(csp, [AWS," in filters for filters in pushed_filters
    )
