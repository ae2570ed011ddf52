"""Helpers for order-independent result comparison and query plan inspection."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tickwarden.plans.crosscheck import with_shared_views
from tickwarden.sources.schemas import RAW_TABLE_SCHEMAS


def run_sql(data_dir: Path | str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in RAW_TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def query_with_views(data_dir: Path | str, statement: str) -> pa.Table:
    """Run a DuckDB statement with the shared views available and return an Arrow table."""
    return run_sql(data_dir, with_shared_views(statement))


def select(data_dir: Path | str, statement: str) -> pd.DataFrame:
    """Return the result of ``query_with_views`` as a pandas DataFrame."""
    return query_with_views(data_dir, statement).to_pandas()


def to_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    """Convert ``data`` to an Arrow table with nullable columns and naive UTC timestamps."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    normalized_fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(normalized_fields))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order.

    ``tolerance`` is both the relative and the absolute tolerance for floating-point values.
    """
    actual = to_arrow_table(actual)
    expected = to_arrow_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows

    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields_floats_last:
        left, right = actual[field.name], expected[field.name]
        if left.equals(right):
            continue
        matches = left.is_null().to_numpy() == right.is_null().to_numpy()
        if pa.types.is_floating(field.type):
            matches &= np.isclose(
                left.to_numpy(), right.to_numpy(), tolerance, tolerance, True
            )
        else:
            matches &= [
                a == b for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True)
            ]
        first_mismatch = int(matches.argmin())
        assert matches.all(), (
            f"{field.name} differs in {(~matches).sum()} rows, first in "
            f"{actual.slice(first_mismatch, 1).to_pylist()} against {expected.slice(first_mismatch, 1).to_pylist()}"
        )


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df``. Once collected, it includes adaptive (AQE) changes."""
    return df._jdf.queryExecution().executedPlan().toString()
