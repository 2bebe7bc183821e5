"""Jobs over saved forecast exports (``forecast_csv_lines``) and the export sink.

Each public function takes ``(spark, folder)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthcast.operators import reports
from monthcast.plans.outputs import shared_scratch
from monthcast.sources.forecast_sink import EXPORT_FILE, read_forecast_csv
from monthcast.sources.tables import TableSet


def _scan(spark: SparkSession, folder: str) -> DataFrame:
    return reports.forecast_csv_scan(TableSet(spark, folder).forecast_csv_lines)


def forecast_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    return _scan(spark, folder).select(*reports.SCAN_COLUMNS)


def forecast_preview(spark: SparkSession, folder: str) -> DataFrame:
    return reports.forecast_preview(_scan(spark, folder))


def first_n_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.first_n_series(_scan(spark, folder))


def union_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.union_forecasts(_scan(spark, folder))


def chart_series_data(spark: SparkSession, folder: str) -> DataFrame:
    return reports.chart_series_data(_scan(spark, folder))


def forecast_chart_report(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Chart data of the first ``n`` series of the newest export; fails if none."""
    newest = reports.newest_export(TableSet(spark, folder).forecast_csv_lines)
    return reports.chart_series_data(reports.forecast_csv_scan(newest), n)


def current_forecast_merge(spark: SparkSession, folder: str) -> DataFrame:
    return reports.current_forecast_merge(_scan(spark, folder))


def forecast_csv_sink(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Export the top-series forecast as one CSV file and read the file back.

    Writes under ``out_folder`` (default: a new folder under the shared
    checkpoint location).  With no forecast rows nothing is written and
    the result is empty.
    """
    from monthcast.plans.order_jobs import top_series_naive_forecast
    out_folder = out_folder or shared_scratch(spark, "forecast_exports")
    forecasts = top_series_naive_forecast(spark, folder, out_folder)
    return forecasts if forecasts.isEmpty() else read_forecast_csv(spark, f"{out_folder}/{EXPORT_FILE}")


def apply_forecast_exports(spark: SparkSession, lines: DataFrame, out_root: str) -> DataFrame:
    """Upsert new exports, in export order, into the current forecast table.

    ``out_root/current/run=<id>`` holds table versions and
    ``out_root/applied/run=<id>`` the exports each run applied (written
    last, the commit point).  A restart resumes after the last applied
    export; applying an export again changes nothing, since each key keeps
    the row of the latest (exported_ts, file_id, line_no).
    """
    from pyspark.sql import functions as F

    from monthcast.plans.outputs import read_current, read_versions, write_version
    from monthcast.session import materialize
    from monthcast.sources.forecast_sink import new_run_id

    run_id = new_run_id()
    applied = read_versions(spark, f"{out_root}/applied")
    current = read_current(spark, f"{out_root}/current")
    new_lines = lines if applied is None else lines.join(applied.select("file_id"), "file_id", "left_anti")
    scan = reports.forecast_csv_scan(new_lines).select(
        "product", "customer", "period", "forecast", "cluster", "file_id", "exported_ts", "line_no")
    if current is not None:
        scan = scan.unionByName(current)
    keys = ["product", "customer", "period"]
    latest = F.max_by(F.struct("forecast", "cluster", "file_id", "exported_ts", "line_no"),
                      F.struct("exported_ts", "file_id", "line_no"))
    merged = materialize(scan.groupBy(*keys).agg(latest.alias("v")).select(*keys, "v.*"))
    write_version(merged, f"{out_root}/current", run_id)
    write_version(new_lines.select("file_id").distinct(), f"{out_root}/applied", run_id)
    return merged.drop("line_no")
