"""Jobs over the raw wide history extracts (``history_csv_lines``).

Each public function takes ``(spark, folder)`` where ``folder`` holds
``history_csv_lines.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.operators import forecast as fc
from monthcast.operators import history as hist
from monthcast.operators import panel, select
from monthcast.plans.order_jobs import monthly_demand
from monthcast.plans.outputs import shared_scratch
from monthcast.session import materialize
from monthcast.sources.csv_folder import read_csv_folder
from monthcast.sources.forecast_sink import write_forecast_csv
from monthcast.sources.tables import TableSet


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return TableSet(spark, folder).history_csv_lines


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return hist.parsed_history(_lines(spark, folder))


def csv_encoding_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Every line decoded in its file's encoding, without its terminator."""
    from monthcast.sources.csv_lines import decode_lines
    return decode_lines(_lines(spark, folder)).select("file_id", "line_no", "encoding", "text")


def wide_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    return hist.wide_csv_scan(_parsed(spark, folder))


def history_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    return hist.history_file_validation(_parsed(spark, folder))


def select_period_columns(spark: SparkSession, folder: str) -> DataFrame:
    return hist.select_period_columns(_parsed(spark, folder))


def parse_month_label(spark: SparkSession, folder: str) -> DataFrame:
    return hist.month_label_table(_parsed(spark, folder))


def unpivot_months(spark: SparkSession, folder: str) -> DataFrame:
    return hist.unpivot_months(_parsed(spark, folder)).drop("first")


def drop_invalid_keys(spark: SparkSession, folder: str) -> DataFrame:
    return hist.drop_invalid_keys(hist.unpivot_months(_parsed(spark, folder)))


def dropped_month_labels(spark: SparkSession, folder: str) -> DataFrame:
    return hist.dropped_month_labels(_parsed(spark, folder))


def wide_history_to_demand(spark: SparkSession, folder: str) -> DataFrame:
    return hist.wide_history_to_demand(_lines(spark, folder))


def csv_folder_to_demand(spark: SparkSession, path: str) -> DataFrame:
    """Monthly demand from the wide CSV files in a folder, given only its path.

    Quoted fields may hold commas, quotes and line breaks.  Each file's own
    header dates its cells; files without the key columns or with a cell that
    is no number are left out, as by :func:`wide_history_to_demand`.
    """
    return hist.accepted_demand(read_csv_folder(spark, path))


def history_order_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Where the history files and the order lines disagree on a month's demand.

    One row per (product, customer, period) whose quantities differ by more
    than 1e-6; a key missing from one side counts as 0 there and has a null
    quantity.  The differences add up to the difference of the two totals.
    """
    history = wide_history_to_demand(spark, folder).withColumnRenamed("qty", "history_qty")
    orders = monthly_demand(spark, folder).withColumnRenamed("qty", "order_qty")
    difference = F.coalesce("history_qty", F.lit(0.0)) - F.coalesce("order_qty", F.lit(0.0))
    return (history.join(orders, ["product", "customer", "period"], "full_outer")
            .withColumn("difference", difference).where(F.abs("difference") > 1e-6))


def history_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many files each month-end run of the history loader loads, quarantines and skips.

    Runs go from the month of the first file's receipt to that of the last,
    months without new files included.  A file is handled by the run of the
    month in which its last line arrived, and skipped by all later ones.
    """
    lines = _lines(spark, folder)
    received = lines.groupBy("file_id").agg(F.trunc(F.max("received_ts"), "month").alias("run_month"))
    files = (received.join(hist.history_file_validation(hist.parsed_history(lines)), "file_id")
             .groupBy("run_month").agg(F.count_if(F.col("status") == "accepted").alias("files_loaded"),
                                       F.count_if(F.col("status") != "accepted").alias("files_quarantined")))
    files = materialize(files)  # one row per month
    months = files.agg(F.min("run_month").alias("a"), F.max("run_month").alias("b")).where("a is not null").select(
        F.explode(F.sequence("a", "b", F.expr("interval 1 month"))).alias("run_month"))
    handled = files.select(F.col("run_month").alias("month"), (F.col("files_loaded") + F.col("files_quarantined")).alias("n"))
    skipped = (months.join(handled, F.col("month") < F.col("run_month"), "left")
               .groupBy("run_month").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("files_skipped")))
    return (skipped.join(files, "run_month", "left").na.fill(0, ["files_loaded", "files_quarantined"])
            .select("run_month", "files_loaded", "files_quarantined", "files_skipped"))


def densify_panel(spark: SparkSession, folder: str) -> DataFrame:
    """History demand of every series over the full history calendar."""
    return panel.densify_panel(wide_history_to_demand(spark, folder))


def history_top_series_naive_forecast(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Top-10 products x top-5 customers of the history, seasonal naive, clipped, exported as one CSV file.

    The file lies in ``out_folder`` (default: a new shared folder).
    """
    dense = densify_panel(spark, folder)
    top = select.select_top_series(dense, 10, 5)
    wide = fc.expression_members(panel.pack_series(top), [fc.SeasonalNaive()])
    forecasts = materialize(fc.ensemble_table(wide, ["seasonal_naive"]).select("period", "product", "customer", "forecast"))
    write_forecast_csv(forecasts, out_folder or shared_scratch(spark, "forecast_exports"))
    return forecasts


def demand_forecast_run(spark: SparkSession, folder: str, out_folder: str | None = None,
                        n_products: int = 10, n_customers: int = 5) -> DataFrame:
    """The whole run on wide history files.

    Load every accepted history file into monthly demand, keep the series of
    the top products at the top customers (calendar built before the
    filter), segment them, forecast 12 months with the three-model
    ensemble, attach the clusters and export one CSV.  Returns the exported
    rows (period, product, customer, forecast, cluster).
    """
    from monthcast.plans.forecast_jobs import forecast_with_segments
    from monthcast.plans.order_jobs import top_series_panel_from
    from monthcast.operators.segment import segment_series

    demand = materialize(wide_history_to_demand(spark, folder))
    top_panel = materialize(top_series_panel_from(demand, n_products, n_customers))
    result = materialize(forecast_with_segments(top_panel, None, segment_series(top_panel)))
    write_forecast_csv(result, out_folder or shared_scratch(spark, "forecast_exports"))
    return result


def load_history_files(spark: SparkSession, lines: DataFrame, out_root: str) -> DataFrame:
    """Incrementally load history files into the demand table; return the table.

    Layout under ``out_root`` (each folder holds one version per run):

    * ``contributions/run=<id>``: demand rows of the files accepted in a run;
    * ``quarantine/run=<id>``: rejected files with their reason;
    * ``dropped_labels/run=<id>``: header columns that are not months;
    * ``ledger/run=<id>``: every file a run processed, written last.

    A run counts only once its ledger is written, so files of a run that
    stopped early are neither skipped nor counted on restart; files
    already in the ledger are skipped, so nothing is counted twice.  The
    demand table is the sum of the committed contributions, written as
    ``demand/run=<id>``.
    """
    from monthcast.plans.outputs import read_versions, write_version
    from monthcast.sources.forecast_sink import new_run_id

    run_id = new_run_id()
    ledger_root = f"{out_root}/ledger"
    ledger = read_versions(spark, ledger_root)
    new_lines = lines if ledger is None else lines.join(ledger.select("file_id"), "file_id", "left_anti")
    parsed = materialize(hist.parsed_history(new_lines))
    status = materialize(hist.history_file_validation(parsed))
    if status.isEmpty():
        committed = None
    else:
        accepted = status.where(F.col("status") == "accepted").select("file_id")
        cells = hist.drop_invalid_keys(hist.unpivot_months(parsed.join(accepted, "file_id", "left_semi")))
        write_version(hist.history_demand(cells), f"{out_root}/contributions", run_id)
        write_version(status.where(F.col("status") == "rejected"), f"{out_root}/quarantine", run_id)
        write_version(hist.dropped_month_labels(parsed), f"{out_root}/dropped_labels", run_id)
        write_version(status.select("file_id", "status"), ledger_root, run_id)
        committed = read_versions(spark, ledger_root).select("run").distinct()
    if committed is None and ledger is None:
        raise ValueError("no history files to load")
    committed = committed if committed is not None else ledger.select("run").distinct()
    contributions = read_versions(spark, f"{out_root}/contributions").join(committed, "run", "left_semi")
    demand = contributions.groupBy("product", "customer", "period").agg(F.sum("qty").alias("qty"))
    write_version(demand, f"{out_root}/demand", run_id)
    return spark.read.parquet(f"{out_root}/demand/run={run_id}")
