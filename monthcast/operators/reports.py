"""Saved forecast exports: reload, preview, merge and chart data.

Exports arrive as raw CSV lines (``forecast_csv_lines``), one file per
export, each with a header ``Fecha, Producto_Descripcion,
Cliente_Descripcion, Pronostico_Demanda`` and optionally ``Cluster_Grupo``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.sources import csv_lines as cl

# Header names of the export columns.
EXPORT_COLUMNS = {"period": "Fecha", "product": "Producto_Descripcion",
                  "customer": "Cliente_Descripcion", "forecast": "Pronostico_Demanda",
                  "cluster": "Cluster_Grupo"}

# Text of the chart titles and file names, as the report prints them.
CHART_TITLE_PREFIX = "Pronóstico de Demanda: "
CHART_CUSTOMER_PREFIX = "Cliente: "
CHART_FILE_PREFIX = "Grafica_"
NO_CLUSTER_LABEL = "N/A"


def forecast_csv_scan(lines: DataFrame) -> DataFrame:
    """One typed row per data line of every export, columns bound by header name."""
    parsed = cl.parse_lines(cl.decode_lines(lines, "UTF-8"))
    hdr = (parsed.where(F.col("line_no") == 0)
           .select("file_id", *[F.array_position("fields", name).cast("int").alias(f"_{col}")
                                for col, name in EXPORT_COLUMNS.items()]))
    recs = parsed.where(F.col("line_no") > 0).join(hdr, "file_id")
    fields = cl.null_na_tokens(F.col("fields"))

    def at(col):
        return cl.field_at(fields, F.col(f"_{col}"))

    extra = [c for c in ("file_name", "exported_ts") if c in lines.columns]
    return recs.select(
        "file_id", "line_no",
        F.try_to_date(at("period"), "yyyy-MM-dd").alias("period"),
        at("product").alias("product"), at("customer").alias("customer"),
        at("forecast").try_cast("double").alias("forecast"),
        at("cluster").try_cast("int").alias("cluster"),
        (F.col("_cluster") > 0).alias("has_cluster"), *extra)


SCAN_COLUMNS = ["file_id", "line_no", "period", "product", "customer", "forecast", "cluster"]


def forecast_preview(scan: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` data rows of each export (line numbers 1 to n)."""
    return scan.where(F.col("line_no") <= n).select(*SCAN_COLUMNS)


def union_forecasts(scan: DataFrame) -> DataFrame:
    """Every data row of every export, tagged with its file; nothing removed."""
    return scan.select("file_id", "line_no", "period", "product", "customer", "forecast")


def first_n_series(scan: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` distinct series of each export, in order of first appearance.

    The first line of each (file, series) is a partial aggregate; the
    per-file numbering is a row_number filtered to ``<= n``, which Spark
    plans with a per-partition group limit before the shuffle, so only n
    candidates per file and map partition move, however large a file is.
    """
    starts = (scan.groupBy("file_id", "product", "customer")
              .agg(F.min("line_no").alias("first_line_no")))
    w = Window.partitionBy("file_id").orderBy("first_line_no")
    return (starts.withColumn("turn", F.row_number().over(w)).where(F.col("turn") <= n)
            .select("file_id", (F.col("turn") - 1).cast("int").alias("series_no"),
                    "product", "customer", F.col("first_line_no").cast("int").alias("first_line_no")))


def chart_series_data(scan: DataFrame, n: int = 5) -> DataFrame:
    """Chart data for the first ``n`` series of each export.

    One row per data row of each selected series: its points, the
    cluster label of its first row (``N/A`` when the export has no cluster
    column or the cell is empty), the chart title and the chart file name.  The file name joins
    the series' first row position to the first 10 characters of the
    product, trimmed, with spaces replaced by underscores.
    """
    firsts = first_n_series(scan, n)
    first_rows = scan.select("file_id", F.col("line_no").alias("first_line_no"),
                             F.col("cluster").alias("_c0"), "has_cluster")
    series = firsts.join(first_rows, ["file_id", "first_line_no"])
    label = F.coalesce(F.when(F.col("has_cluster"), F.col("_c0").cast("string")), F.lit(NO_CLUSTER_LABEL))
    row_index = (F.col("first_line_no") - 1).cast("int")
    short = F.regexp_replace(F.substring(F.col("product"), 1, 10), r"(?U)^\s+|\s+$", "")
    chart_file = F.replace(F.concat(F.lit(CHART_FILE_PREFIX), F.col("row_index").cast("string"), F.lit("_"),
                                    short, F.lit(".png")), F.lit(" "), F.lit("_"))
    title = F.concat(F.lit(CHART_TITLE_PREFIX), F.col("product"), F.lit("\n"),
                     F.lit(CHART_CUSTOMER_PREFIX), F.col("customer"),
                     F.lit(" (Cluster "), F.col("cluster_label"), F.lit(")"))
    keyed = series.select(F.col("file_id").alias("_file"), F.col("product").alias("_product"),
                          F.col("customer").alias("_customer"), row_index.alias("row_index"),
                          label.alias("cluster_label"))
    same = ((F.col("file_id") == F.col("_file")) & F.col("product").eqNullSafe(F.col("_product"))
            & F.col("customer").eqNullSafe(F.col("_customer")))  # a series may lack a key
    return (scan.join(keyed, same)
            .select("file_id", "product", "customer", "period", "forecast", "row_index",
                    "cluster_label", chart_file.alias("chart_file"), title.alias("title")))


def current_forecast_merge(scan: DataFrame) -> DataFrame:
    """Apply exports in (exported_ts, file_id) order; the last value per key wins.

    Equivalent to upserting each export in turn: for each (product,
    customer, period) the row from the last applied export containing it
    is kept (within one export, the later line).  A ``max_by`` aggregate,
    so it combines map-side and needs one shuffle on the key.
    """
    order = F.struct("exported_ts", "file_id", "line_no")
    latest = F.max_by(F.struct("forecast", "cluster", "file_id", "exported_ts"), order)
    return (scan.groupBy("product", "customer", "period").agg(latest.alias("v"))
            .select("product", "customer", "period", "v.forecast", "v.cluster", "v.file_id",
                    "v.exported_ts"))


def newest_export(lines: DataFrame) -> DataFrame:
    """Lines of the export with the latest ``exported_ts`` (ties: larger file_id).

    Raises when there is no export at all, so a report never silently
    charts nothing (or older output).
    """
    newest = lines.select(F.max(F.struct("exported_ts", "file_id")).alias("k")).first()["k"]
    if newest is None:
        raise FileNotFoundError("no forecast export found: the report needs at least one")
    return lines.where(F.col("file_id") == F.lit(newest["file_id"]))
