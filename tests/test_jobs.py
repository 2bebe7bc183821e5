"""Jobs that own outputs: reruns, restarts and incremental loads."""

from __future__ import annotations

from pyspark.sql import functions as F

from monthcast.plans import export_jobs, history_jobs, order_jobs
from monthcast.plans.outputs import read_current
from monthcast.sources.tables import TableSet
from tests.compare import rows_of_spark
from tests.conftest import data_folder


def test_dense_demand_rerun_writes_same_table(spark, scratch_dir):
    folder = data_folder("odd")
    first = order_jobs.write_dense_demand(spark, folder, scratch_dir)
    second = order_jobs.write_dense_demand(spark, folder, scratch_dir)
    a, b = spark.read.parquet(first["demand"]), spark.read.parquet(second["demand"])
    assert rows_of_spark(a) == rows_of_spark(b) == rows_of_spark(order_jobs.order_lines_to_demand(spark, folder))
    reasons = {r.reason for r in spark.read.parquet(first["quarantine"]).select("reason").distinct().collect()}
    assert "missing_order_month" in reasons


def test_history_loader_is_incremental_and_idempotent(spark, scratch_dir):
    folder = data_folder("sf0.01")
    lines = TableSet(spark, folder).history_csv_lines
    ids = sorted(r.file_id for r in lines.select("file_id").distinct().collect())
    history_jobs.load_history_files(spark, lines.where(F.col("file_id").isin(ids[: len(ids) // 2])), scratch_dir)
    full = history_jobs.load_history_files(spark, lines, scratch_dir)
    again = history_jobs.load_history_files(spark, lines, scratch_dir)
    want = rows_of_spark(history_jobs.wide_history_to_demand(spark, folder))
    assert rows_of_spark(full) == want and rows_of_spark(again) == want


def test_forecast_exports_apply_in_order_once(spark, scratch_dir):
    folder = data_folder("sf0.01")
    lines = TableSet(spark, folder).forecast_csv_lines
    ids = sorted(r.file_id for r in lines.select("file_id").distinct().collect())
    export_jobs.apply_forecast_exports(spark, lines.where(F.col("file_id") == ids[-1]), scratch_dir)
    export_jobs.apply_forecast_exports(spark, lines, scratch_dir)
    export_jobs.apply_forecast_exports(spark, lines, scratch_dir)
    got = read_current(spark, f"{scratch_dir}/current").drop("line_no")
    want = export_jobs.current_forecast_merge(spark, folder)
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)


def test_export_writes_nothing_without_series(spark, scratch_dir):
    from monthcast.sources.forecast_sink import write_forecast_csv
    empty = order_jobs.top_series_naive_forecast(spark, data_folder("sf0.001")).limit(0)
    assert write_forecast_csv(empty, scratch_dir) is None
