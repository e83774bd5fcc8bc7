"""Helpers for comparing results regardless of row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from marketvane.sources.inputs import INPUT_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def as_pandas(result: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert a result to pandas with timezone-naive UTC timestamps."""
    return _normalize_types(result).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match within floating-point tolerance, ignoring row order."""
    actual, expected = _normalize_types(actual), _normalize_types(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    # Compare null counts in Arrow because pandas does not distinguish NaN from null.
    assert [c.null_count for c in actual.columns] == [
        c.null_count for c in expected.columns
    ]
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-7, atol=1e-10
    )


def _normalize_types(result: DataFrame | pa.Table) -> pa.Table:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    pdf = table.to_pandas()
    float_columns = list(pdf.select_dtypes("float"))
    exact_columns = [name for name in pdf if name not in float_columns]
    sorted_index = (
        pdf.round(dict.fromkeys(float_columns, 8))
        .sort_values(exact_columns + float_columns)
        .index
    )
    return pdf.loc[sorted_index].reset_index(drop=True)
