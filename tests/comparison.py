"""Helpers for comparing Spark results with the library's reference SQL, run by DuckDB on the same files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tickerlake.sources.inputs import BRONZE_TABLES, DIVIDEND_REFETCHES, LANDED
from tickerlake.statements import load_statement

# A rounded value may differ by one step when the exact value is within floating-point error of a rounding tie.
ROUNDING_STEPS = {"tsr": 0.001, "return_value": 0.01}


def create_duckdb_connection(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for table in (*LANDED, DIVIDEND_REFETCHES, *BRONZE_TABLES):
        path = Path(data_dir, f"{table.name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def run_reference_sql(statement_name: str, data_dir: str | Path) -> pa.Table:
    """Run the named SQL statement in DuckDB and return the result as an Arrow table."""
    return (
        create_duckdb_connection(data_dir)
        .sql(load_statement(statement_name))
        .to_arrow_table()
    )


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, ordered: bool = False
) -> None:
    """Assert that columns, types and rows match, allowing for floating-point error due to summation order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    if not ordered:
        actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            pairs = zip(
                actual[name].to_pylist(), expected[name].to_pylist(), strict=True
            )
            mismatches = {
                idx: pair for idx, pair in enumerate(pairs) if not _is_close(*pair)
            }
            rounding_mismatches = [
                idx
                for idx, pair in mismatches.items()
                if _is_close(*pair, ROUNDING_STEPS.get(name, 0) * 1.001)
            ]
            within_tolerance = (
                len(rounding_mismatches) == len(mismatches) <= actual.num_rows // 200
            )
            idx = min(mismatches, default=0)
            assert (
                within_tolerance
            ), f"{name}: {actual.slice(idx, 1).to_pylist()} != {expected.slice(idx, 1).to_pylist()}"


def _is_close(actual: object, expected: object, tolerance: float = 0) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(
            actual, expected, rel_tol=1e-10, abs_tol=max(1e-10, tolerance)
        )
    return actual == expected
