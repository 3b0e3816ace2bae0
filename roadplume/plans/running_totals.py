"""Incremental updates of each road's annual NOx estimate as monthly batches arrive."""

import hashlib
import time
from collections import Counter
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadplume import storage
from roadplume.functions import calendar
from roadplume.operators import emissions
from roadplume.operators.emissions import MEASURES, EmissionSums
from roadplume.parallel import run_concurrently
from roadplume.sources import tables
from roadplume.sources.stages import Stages

_CONTRIBUTION_SCHEMA = (
    "road_id bigint, n_days int, small_g double, large_g double, total_g double"
)


def refresh_year_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Incrementally update each road's annual NOx estimate, keeping a snapshot per month.

    A month is processed if its files changed in path, size or modification time since it was last
    built, and the result replaces its previous contribution. A month whose files were all deleted
    is dropped, while months from another data directory are kept. Pass ``months`` to force
    reprocessing of exactly those months instead. Each month is aggregated once into
    ``month_totals`` and the estimates in ``running_totals`` are accumulated from there, so earlier
    months' emissions are never reread and an interrupted run resumes where it stopped.
    """
    output_root = storage.resolve_output_dir(spark, output_dir)
    hourly_df = tables.read_table(spark, data_dir, "emissions")
    monthly_stages = Stages(spark, f"{output_root}/month_totals")
    if months is None:
        _sync_monthly_contributions(
            hourly_df, tables.location(spark, data_dir, "emissions"), monthly_stages
        )
    else:
        _write_monthly_contributions(
            hourly_df, dict.fromkeys(months, time.time_ns()), monthly_stages
        )
    running_totals_df = _refresh_running_totals(
        monthly_stages, f"{output_root}/running_totals"
    )
    return emissions.convert_grams(
        running_totals_df, "t", emissions.DAILY_GRAMS_TO_ANNUAL_TONNES
    )


def _sync_monthly_contributions(
    hourly_df: DataFrame, source: str, monthly_stages: Stages
) -> None:
    """Sync the monthly totals with the source files, scanning only new files for their months."""
    spark = hourly_df.sparkSession
    manifest_path = f"{monthly_stages.folder}/_months_of_files.json"
    previous_manifest = (storage.read_json(spark, manifest_path) or {}).get(source, {})
    fingerprint_col = F.expr(f"string({tables.FILE_FINGERPRINT})")
    current_files = tables.list_files(spark, [source]).select(fingerprint_col).collect()
    months_by_file = {
        fingerprint: previous_manifest.get(fingerprint, [])
        for (fingerprint,) in current_files
    }
    if new_fingerprints := months_by_file.keys() - previous_manifest:
        new_rows_df = hourly_df.filter(
            f"{tables.FILE_FINGERPRINT} IN ({', '.join(new_fingerprints)})"
        )
        months_by_file |= (
            new_rows_df.groupBy(fingerprint_col)
            .agg(F.collect_set(calendar.month_label()))
            .collect()
        )

    versions = Counter()
    for fingerprint, months in months_by_file.items():
        versions.update(dict.fromkeys(months, int(fingerprint)))
    stored_versions = _get_month_versions(monthly_stages)
    if changed_versions := {
        month: v
        for month, v in versions.items()
        if stored_versions.get(month) != str(v)
    }:
        _write_monthly_contributions(hourly_df, changed_versions, monthly_stages)
    for month in set(chain(*previous_manifest.values())) - versions.keys():
        monthly_stages.withdraw(month)
    storage.write_json(spark, manifest_path, {source: months_by_file})


def _write_monthly_contributions(
    hourly_df: DataFrame, versions: dict[str, int], monthly_stages: Stages
) -> None:
    """Aggregate the given months in one pass and write each with its source version."""
    filtered_df = hourly_df.filter(calendar.in_months(versions))
    monthly_df = storage.materialize(EmissionSums.of(filtered_df).monthly, "monthly")

    def write_month(month: str) -> None:
        totals_df = emissions.totals(
            monthly_df.filter(calendar.in_months([month])), emissions.ROAD_UNIT
        )
        replace(monthly_stages, version=str(versions[month])).table(
            month, lambda: totals_df
        )

    run_concurrently(
        hourly_df.sparkSession, [partial(write_month, month) for month in versions]
    )


def _get_month_versions(monthly_stages: Stages) -> dict[str, str]:
    """Return the source version of each completed month, in calendar order."""
    months = storage.list_names(monthly_stages.spark, monthly_stages.folder)
    versions = {month: monthly_stages.finished_version(month) for month in months}
    return {month: version for month, version in versions.items() if version}


def _refresh_running_totals(monthly_stages: Stages, totals_dir: str) -> DataFrame:
    """Recompute running totals whose input months changed, and return all as mean daily grams."""
    spark = monthly_stages.spark
    cumulative_hash = hashlib.sha256()
    snapshot_paths = []
    for month, version in _get_month_versions(monthly_stages).items():
        cumulative_hash.update(f"{month} {version}".encode())
        input_paths = [*snapshot_paths[-1:], f"{monthly_stages.folder}/{month}"]
        write_snapshot = partial(_write_sum, spark, input_paths, month)
        Stages(spark, totals_dir, cumulative_hash.hexdigest()).run(
            month, write_snapshot
        )
        snapshot_paths.append(f"{totals_dir}/{month}")

    totals_df = spark.read.schema(
        f"year int, month int, {_CONTRIBUTION_SCHEMA}"
    ).parquet(*snapshot_paths)
    return emissions.mean_per_day(totals_df)


def _write_sum(
    spark: SparkSession, parts: Sequence[str], month: str, path: str
) -> None:
    year, month_number = calendar.parse_month(month)
    agg_exprs = [
        F.expr("int(sum(n_days)) AS n_days"),
        *[F.sum(name).alias(name) for name in MEASURES],
    ]
    totals_df = (
        spark.read.schema(_CONTRIBUTION_SCHEMA)
        .parquet(*parts)
        .groupBy("road_id")
        .agg(*agg_exprs)
    )
    storage.write_table(
        totals_df.selectExpr(f"{year} AS year", f"{month_number} AS month", "*"), path
    )
