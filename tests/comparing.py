"""Helpers for comparing results regardless of row order and querying test data with DuckDB."""

import json
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadplume.functions.calendar import ROAD_HOUR_COLS
from roadplume.sources.tables import SCHEMAS, table_path


@cache
def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    return connection


def run_sql(data_dir: str, sql: str, **tables: pa.Table) -> pa.Table:
    """Run a DuckDB query over the tables in ``data_dir`` and any extra tables passed by name."""
    cursor = _connect_duckdb(str(data_dir)).cursor()
    for name, table in tables.items():
        cursor.register(name, table)
    return pa.table(cursor.sql(sql).arrow())


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, with nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def read_geojson_features(directory: Path) -> list[dict]:
    """Read features from a directory of FeatureCollection or GeoJSON Lines files without Spark."""
    if collection_paths := list(directory.glob("*.geojson")):
        return [
            feature
            for path in collection_paths
            for feature in json.loads(path.read_bytes())["features"]
        ]
    lines = [
        line
        for path in directory.glob("part-*")
        for line in path.read_bytes().splitlines()
    ]
    return [json.loads(line) for line in lines]


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of each part file under a directory, to detect rewrites."""
    mtimes = {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}
    assert mtimes, f"nothing was written to {directory}"
    return mtimes


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table, atol: float = 1e-9
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floats are compared with absolute tolerance ``atol`` and relative tolerance 1e-9.
    """
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=atol, err_msg=field.name
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {field.name}"


def assert_estimates_beat_baseline(
    estimates_df: DataFrame,
    estimate_col: str,
    training_table: pa.Table,
    target_col: str,
) -> None:
    """Assert that estimates are in the target's range and beat its hour-of-day mean on MSE."""
    training_pdf = training_table.to_pandas().rename(columns={target_col: "truth"})
    training_pdf["hourly_mean"] = training_pdf.groupby("hour").truth.transform("mean")
    estimates_pdf = (
        estimates_df.selectExpr(*ROAD_HOUR_COLS, f"{estimate_col} AS estimate")
        .toArrow()
        .to_pandas()
        .dropna()
    )
    assert estimates_pdf.estimate.between(
        training_pdf.truth.min(), training_pdf.truth.max()
    ).all()
    joined_pdf = training_pdf.merge(estimates_pdf, on=ROAD_HOUR_COLS)
    mse = (
        joined_pdf[["estimate", "hourly_mean"]]
        .sub(joined_pdf.truth, axis=0)
        .pow(2)
        .mean()
    )
    assert mse.estimate < mse.hourly_mean


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
