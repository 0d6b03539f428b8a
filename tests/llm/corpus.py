"""Helpers for generating synthetic text and small test DataFrames."""

import random
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "id version row spans kept size count copies carried origin draw salt bucket component part start ids group host "
    "path words features vector rank label weight hash end slot wanted host_words fitting term position cell"
).split()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of random synthetic words. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ne",
        "su",
        "tor",
        "ven",
        "él",
        "ß",
        "da",
        "ri",
        "on",
    ]
    punctuation = [""] * 10 + [",", "."]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(punctuation)
        for _ in range(num_words)
    )


def edited(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def table(
    spark: SparkSession,
    rows: list[tuple],
    schema_ddl: str = "doc_id BIGINT, text STRING",
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_input_tables(path: Path, **tables: DataFrame) -> str:
    """Write each DataFrame as a Parquet input table under ``path`` and return that path."""
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    return sort_nulls_last(map(tuple, df.select(*columns or "*").collect()))


def sort_nulls_last(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def has_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
