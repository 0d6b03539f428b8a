"""Helpers for comparing a DataFrame with a reference SQL result, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, folder: str | Path) -> pa.Table:
    """Run SQL in DuckDB, with each Parquet table in the folder registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by all columns, with floating-point columns last since they may differ by rounding error."""
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats are compared with atol=1e-6 and rtol=1e-12."""
    left, right = (
        _sort_table(table.toArrow() if isinstance(table, DataFrame) else table)
        for table in (actual, expected)
    )
    assert left.column_names == right.column_names
    assert (
        left.num_rows == right.num_rows
    ), f"{left.num_rows} rows instead of {right.num_rows}"
    for name, actual_col, expected_col in zip(
        left.column_names, left.columns, right.columns, strict=True
    ):
        if pa.types.is_decimal(actual_col.type) and pa.types.is_decimal(
            expected_col.type
        ):
            actual_col = actual_col.cast(expected_col.type)
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type} instead of {expected_col.type}"
        if actual_col.equals(expected_col):
            continue
        if pa.types.is_floating(actual_col.type):
            both_null = (
                actual_col.is_null().to_numpy() & expected_col.is_null().to_numpy()
            )
            matches = both_null | np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-12, atol=1e-6
            )
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(
                        actual_col.to_pylist(), expected_col.to_pylist(), strict=True
                    )
                ]
            )
        mismatch_indices = np.flatnonzero(~matches)
        examples = [
            table.take(mismatch_indices[:3]).to_pylist() for table in (left, right)
        ]
        assert (
            not mismatch_indices.size
        ), f"{mismatch_indices.size} rows differ in {name}: {examples[0]} != {examples[1]}"
