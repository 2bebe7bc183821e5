"""Order lines to the monthly demand table, and simple aggregates over it.

The demand table has one row per (product, customer, period) with the
summed quantity.  A line may be loaded several times (exact copies or
re-sends), so every line is first reduced to one version.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.functions.columns import fill_missing_qty, month_start
from monthcast.operators import SERIES_KEYS

LINE_VALUE_COLUMNS = ("order_no", "order_ts", "customer_code", "product_code",
                      "qty_ordered", "qty_billed")


def latest_line_versions(lines: DataFrame, columns=LINE_VALUE_COLUMNS) -> DataFrame:
    """One row per ``line_id``: the values of its most recent load.

    Copies of a line agree in every column; a re-send carries a later
    ``loaded_ts`` and, should it differ, supersedes the older load.  The
    reduction is a ``max_by`` aggregate, so copies collapse in the
    map-side partial aggregate before the shuffle on ``line_id``, and a
    line loaded many times never becomes a large group.  Pass only the
    columns the caller needs: the struct hides them from column pruning.
    (String fields in the buffer make this a sort-based aggregate, which
    spills gracefully at any size.)
    """
    latest = F.max_by(F.struct(*columns), "loaded_ts").alias("v")
    return (lines.select("line_id", "loaded_ts", *columns)
            .groupBy("line_id").agg(latest)
            .select("line_id", *[F.col(f"v.{c}").alias(c) for c in columns]))


def order_line_dedup(lines: DataFrame) -> DataFrame:
    """One row per line with its load count, first and last load time."""
    cols = ("order_no", "order_ts", "customer_code", "product_code", "qty_ordered")
    return (lines.groupBy("line_id")
            .agg(F.count(F.lit(1)).cast("int").alias("n_loads"),
                 F.min("loaded_ts").alias("first_loaded_ts"),
                 F.max("loaded_ts").alias("last_loaded_ts"),
                 F.max_by(F.struct(*cols), "loaded_ts").alias("v"))
            .select("line_id", "n_loads", "first_loaded_ts", "last_loaded_ts",
                    *[F.col(f"v.{c}").alias(c) for c in cols]))


def fill_missing_demand(lines: DataFrame, metric: str = "qty_ordered") -> DataFrame:
    """Every distinct line with its quantity; null and NaN become 0."""
    return (latest_line_versions(lines, (metric,))
            .select("line_id", fill_missing_qty(metric).alias("qty")))


def keyed_lines(lines: DataFrame, metric: str = "qty_ordered") -> DataFrame:
    """Distinct lines with product code, customer code, order month and quantity.

    Lines with a null code or a null order time are dropped here (they can
    never form a series).
    """
    needed = ("order_ts", "customer_code", "product_code", metric)
    return (latest_line_versions(lines, needed)
            .where(F.col("order_ts").isNotNull()
                   & F.col("product_code").isNotNull()
                   & F.col("customer_code").isNotNull())
            .select("product_code", "customer_code",
                    month_start("order_ts").alias("period"),
                    fill_missing_qty(metric).alias("qty")))


def monthly_demand(lines: DataFrame, products: DataFrame, customers: DataFrame,
                   metric: str = "qty_ordered", group: str | None = None) -> DataFrame:
    """Monthly summed quantity per (product, customer) description pair.

    With ``group``, a column of one of the masters such as ``family`` or
    ``country``, each of its values gets its own demand, built from its own
    codes only; it becomes the first column.

    Plan: reduce lines to one version (shuffle on line_id), pre-aggregate
    by (product_code, customer_code, period) so the master joins see one
    row per code pair and month instead of one per line (this also
    flattens the hot customer), then join both masters on their unique
    codes (Spark picks broadcast or sort-merge by measured size) and sum
    again by description, since several codes may share a description.
    The months of a series stay in one partition, so that packing it needs
    no further shuffle.
    Unmatched codes and null descriptions are dropped by the inner joins.
    """
    by_codes = (keyed_lines(lines, metric)
                .groupBy("product_code", "customer_code", "period")
                .agg(F.sum("qty").alias("qty")))
    groups = [group] if group else []
    prod = (products.where(F.col("description").isNotNull())
            .select("product_code", F.col("description").alias("product"), *[g for g in groups if g in products.columns]))
    cust = (customers.where(F.col("description").isNotNull())
            .select("customer_code", F.col("description").alias("customer"), *[g for g in groups if g in customers.columns]))
    return (by_codes.join(prod, "product_code").join(cust, "customer_code")
            .repartition(*groups, "product", "customer")
            .groupBy(*groups, "product", "customer", "period")
            .agg(F.sum("qty").alias("qty")))


def dimension_totals(demand: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """All-time total per product and per customer, in one long table."""
    product_key, customer_key = keys
    parts = [demand.groupBy(k).agg(F.sum("qty").alias("total_qty"))
             .select(F.lit(name).alias("dimension"), F.col(k).alias("value"), "total_qty")
             for name, k in (("product", product_key), ("customer", customer_key))]
    return parts[0].unionByName(parts[1])


def series_last_period(demand: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """First and last month and the row count of every series."""
    return (demand.groupBy(*keys)
            .agg(F.min("period").alias("first_period"),
                 F.max("period").alias("last_period"),
                 F.count(F.lit(1)).cast("int").alias("n_periods")))


def distinct_series(demand: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """The distinct series keys."""
    return demand.select(*keys).distinct()


def min_history_filter(demand: DataFrame, n: int = 12, keys=SERIES_KEYS) -> DataFrame:
    """Keep whole series that have at least ``n`` rows (sparse months).

    A window count partitioned by the series key: one shuffle, and each
    window partition is one series, bounded by its number of months.
    """
    w = Window.partitionBy(*keys)
    return (demand.withColumn("_n", F.count(F.lit(1)).over(w))
            .where(F.col("_n") >= n).drop("_n"))


def training_cutoff(demand: DataFrame, cutoff: date | str = "2025-01-01") -> DataFrame:
    """Rows strictly before the cut-off date."""
    return demand.where(F.col("period") < F.to_date(F.lit(str(cutoff))))
