"""Helpers for comparing Spark results with expected rows and DuckDB results on the same files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from bankstrata.plain_sql import expand_fragments


def run_duckdb_query(folder: Path | str, query: str) -> pa.Table:
    """Run a DuckDB query against a snapshot's tables."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(query))


def fetch_sql_rows(folder: Path | str, query: str) -> list[tuple]:
    """Expand shared SQL fragments, run the query and return its rows as tuples."""
    return [
        tuple(row.values())
        for row in run_duckdb_query(folder, expand_fragments(query)).to_pylist()
    ]


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert list(zip(actual_table.schema.names, actual_table.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert actual_table.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, optionally selecting `columns`, sorted ascending with nulls last."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return [tuple(row.values()) for row in sorted_table.to_pylist()]


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected
