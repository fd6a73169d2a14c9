"""Shared test helpers for locating sample data, building DataFrames and comparing results."""

import os
import re
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from starmart.schema import TableSpec
from starmart.sources.layouts import Source
from starmart.star import Star

LOADED_AT = datetime(2026, 3, 1, 6, tzinfo=UTC)

# Matches the header and indented body of an initial plan, which AQE replaces at run time.
_INITIAL_PLAN = re.compile(r"^( *)\+- == Initial Plan ==\n(?:\1   .*\n)*", re.MULTILINE)


def get_sample_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_arrow_table(rows: list[dict] | list[tuple], schema: StructType) -> pa.Table:
    """Build an Arrow table with the given schema. Columns missing from a dict row are null."""
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark: SparkSession, rows: list, schema: str | StructType) -> DataFrame:
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, struct), struct)


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    selected_df = rows.select(*columns) if columns else rows
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def create_staging_df(
    spark: SparkSession, source: Source, rows: list[dict]
) -> DataFrame:
    """Build a raw staging DataFrame. For dimension sources, `row_no` defaults to the row index."""
    return create_df(
        spark, [{"row_no": n} | row for n, row in enumerate(rows)], source.raw_schema
    )


def create_star(spark: SparkSession, tables: dict[TableSpec, list[dict]]) -> Star:
    return Star(lambda spec: create_df(spark, tables.get(spec, []), spec.struct))


def final_plan(rows: DataFrame) -> str:
    """Run the query and return its final AQE physical plan, including subqueries."""
    rows.collect()
    return _INITIAL_PLAN.sub("", rows._jdf.queryExecution().executedPlan().toString())


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match in any order, with a tolerance for doubles only."""
    actual_table = actual.toArrow()
    assert sorted(actual_table.column_names) == sorted(expected.column_names)
    expected = expected.select(actual_table.column_names)
    assert _get_column_types(actual_table) == _get_column_types(expected)
    assert actual_table.num_rows == expected.num_rows
    for row, expected_row in zip(
        _to_sorted_rows(actual_table), _to_sorted_rows(expected), strict=True
    ):
        if row != expected_row:
            assert row == tuple(_approx_if_float(value) for value in expected_row)


def _get_column_types(table: pa.Table) -> dict[str, str]:
    return {f.name: str(f.type).partition("[")[0] for f in table.schema}


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    columns = (column.to_pylist() for column in table.columns)
    return sorted(zip(*columns, strict=True), key=_sort_key)


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (0,) if v is None else (1,) if isinstance(v, float) else (1, v) for v in row
    ]


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )
