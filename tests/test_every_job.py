"""Test invariants shared by all jobs: empty-input handling and scalable query plans."""

import inspect
import re
from types import SimpleNamespace

import pytest

from roadplume import cli, storage
from roadplume.operators import overlay, ranking
from roadplume.plans import reports
from roadplume.sources import delimited
from roadplume.sources.deliveries import read_raw_files
from roadplume.sources.tables import read_table

JOBS = cli.discover_jobs()
EMPTY_INPUT_ROW_COUNTS = {
    "layer_bounds": 2,
    "regression_metrics": 2,
    "calibration_line": 2,
    "emission_mass_balance": 3,
    "build_tables_from_files": 6,
    "publish_emission_maps": 15,
}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def large_tables(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return session


def test_emissions_are_scanned_once_with_column_pruning(large_tables, tiny_dir):
    plan = get_physical_plan(reports.grid_year_total(large_tables, tiny_dir))
    (scan,) = [line for line in plan.splitlines() if "emissions.parquet" in line]
    assert "road_name" not in scan
    assert "hour" not in scan


def test_month_and_path_filters_are_pushed_down(large_tables, tiny_dir):
    for df, pushed_filter in [
        (
            read_table(large_tables, tiny_dir, "congestion", ["2020-09"]),
            "EqualTo(month,9)",
        ),
        (
            read_table(large_tables, tiny_dir, "camera_counts", ["2020-12"]),
            "LessThan(ts,2021-01",
        ),
        (
            delimited.read_congestion(
                read_raw_files(large_tables, tiny_dir, "congestion")
            ),
            "StringStartsWith(path,congestion/)",
        ),
    ]:
        assert pushed_filter in get_physical_plan(df)


def test_top_n_applies_partial_limit_before_shuffle(spark, tiny_dir):
    top_n_df = ranking.top_n_per_group(
        read_table(spark, tiny_dir, "congestion"), ["month"], ["cong"], 10
    )
    assert re.search(r"WindowGroupLimit.*Partial", get_physical_plan(top_n_df))


def test_materialize_writes_to_checkpoint_dir(spark):
    (path,) = storage.materialize(spark.range(1).coalesce(1), "ids").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=r"spark\.checkpoint\.dir"):
        storage.get_shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_cli_passes_options_and_saves_result(spark, tiny_dir, tmp_path):
    output_path = str(tmp_path / "cells")
    single_cell_args = ["--cell-width", "90000", "--cell-height", "90000"]
    cli.main(["grid_year_total", tiny_dir, *single_cell_args, "--save", output_path])
    assert [row.grid_id for row in spark.read.parquet(output_path).collect()] == [1]
