"""Jobs over the long order-line tables (order_lines and the two masters).

Each public function takes ``(spark, folder)`` and returns a DataFrame;
``folder`` holds ``order_lines.parquet``, ``product_master.parquet``,
``customer_accounts.parquet`` and, where used, ``holiday_calendar.parquet``
and ``forecast_csv_lines.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.operators import calendar as cal
from monthcast.operators import demand as dem
from monthcast.operators import forecast as fc
from monthcast.operators import panel, select
from monthcast.session import materialize
from monthcast.sources.tables import TableSet

N_PRODUCTS, N_CUSTOMERS = 10, 5


def demand_table(tables: TableSet, metric: str = "qty_ordered") -> DataFrame:
    return dem.monthly_demand(tables.order_lines, tables.product_master,
                              tables.customer_accounts, metric)


def monthly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly ordered pieces per (product, customer) description pair."""
    return demand_table(TableSet(spark, folder))


def billed_monthly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly billed pieces, on the same lines and keys as ordered pieces."""
    return demand_table(TableSet(spark, folder), "qty_billed")


def dimension_totals(spark: SparkSession, folder: str) -> DataFrame:
    return dem.dimension_totals(monthly_demand(spark, folder))


def series_last_period(spark: SparkSession, folder: str) -> DataFrame:
    return dem.series_last_period(monthly_demand(spark, folder))


def distinct_series(spark: SparkSession, folder: str) -> DataFrame:
    return dem.distinct_series(monthly_demand(spark, folder))


def regularize_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return panel.regularize_monthly(monthly_demand(spark, folder))


def min_history_filter(spark: SparkSession, folder: str, n: int = 12) -> DataFrame:
    return dem.min_history_filter(monthly_demand(spark, folder), n)


def training_cutoff(spark: SparkSession, folder: str, cutoff: str = "2025-01-01") -> DataFrame:
    return dem.training_cutoff(monthly_demand(spark, folder), cutoff)


def fill_missing_demand(spark: SparkSession, folder: str) -> DataFrame:
    return dem.fill_missing_demand(TableSet(spark, folder).order_lines)


def order_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return dem.order_line_dedup(TableSet(spark, folder).order_lines)


def order_lines_to_demand(spark: SparkSession, folder: str, compact: bool = False) -> DataFrame:
    """Dense demand: every series over the full calendar, zeros filled.

    With ``compact``, one row per series with its quantities by month.
    """
    return panel.densify_panel(monthly_demand(spark, folder), compact=compact)


def top_products(spark: SparkSession, folder: str, n: int = N_PRODUCTS) -> DataFrame:
    return select.top_products(monthly_demand(spark, folder), n)


def top_customers(spark: SparkSession, folder: str, n: int = N_CUSTOMERS) -> DataFrame:
    return select.top_customers(monthly_demand(spark, folder), n)


def filter_top_series(spark: SparkSession, folder: str) -> DataFrame:
    return select.select_top_series(monthly_demand(spark, folder), N_PRODUCTS, N_CUSTOMERS)


def series_lookup(spark: SparkSession, folder: str,
                  product: str = "Piñón cónico M8x25mm",
                  customer: str = "Distribuidora Tarnelvi del Norte S.A. de C.V.") -> DataFrame:
    return select.series_lookup(monthly_demand(spark, folder), product, customer)


def top_series_panel_from(demand: DataFrame, n_products: int = N_PRODUCTS,
                          n_customers: int = N_CUSTOMERS) -> DataFrame:
    """Dense history of the top series; calendar and rankings over all of ``demand``."""
    top = select.select_top_series(demand, n_products, n_customers)
    return panel.densify_panel(top, calendar_from=demand)


def top_series_panel(spark: SparkSession, folder: str) -> DataFrame:
    return top_series_panel_from(monthly_demand(spark, folder))


def series_profile_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return panel.series_profile_matrix(top_series_panel(spark, folder))


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    return cal.calendar_feature_table(monthly_demand(spark, folder))


def forecast_horizon(spark: SparkSession, folder: str) -> DataFrame:
    return cal.forecast_horizon(dem.series_last_period(monthly_demand(spark, folder)))


def holiday_features(spark: SparkSession, folder: str) -> DataFrame:
    """Holidays on the first day of each month of the top panel and its horizon."""
    tables = TableSet(spark, folder)
    months = cal.calendar_months(top_series_panel_from(demand_table(tables)))
    return cal.holiday_features(months, tables.holiday_calendar)


def _naive_wide(panel_df: DataFrame) -> DataFrame:
    return fc.expression_members(panel.pack_series(panel_df), [fc.SeasonalNaive()])


def top_series_naive_forecast(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Next 12 months of the top series by the seasonal naive member, clipped, exported as one CSV file.

    The file lies in ``out_folder`` (default: a new shared folder).
    """
    from monthcast.plans.outputs import shared_scratch
    from monthcast.sources.forecast_sink import write_forecast_csv
    wide = _naive_wide(top_series_panel(spark, folder))
    forecasts = materialize(fc.ensemble_table(wide, ["seasonal_naive"]).select("period", "product", "customer", "forecast"))
    write_forecast_csv(forecasts, out_folder or shared_scratch(spark, "forecast_exports"))
    return forecasts


def forecast_custom_model(spark: SparkSession, folder: str) -> DataFrame:
    """The seasonal-naive plug-in, fitted per series, over every dense series."""
    from monthcast.models import PluginModel, SeasonalNaiveModel
    packed = panel.pack_series(order_lines_to_demand(spark, folder, compact=True))
    wide = fc.run_kernels(packed, [PluginModel("seasonal_naive", SeasonalNaiveModel)])
    return (fc.member_table(wide, ["seasonal_naive"], clip=False)
            .select("product", "customer", "model", "period", "forecast"))


def clip_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    """Plug-in member forecasts floored at zero (null stays null)."""
    from monthcast.functions.columns import clip_non_negative as clip
    members = forecast_custom_model(spark, folder)
    return members.withColumn("forecast", clip("forecast"))


STAND_IN_MEMBERS = [fc.SeasonalNaive(name="seasonal"), fc.LastValue(), fc.SeasonalDrift()]


def ensemble_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Ensemble of seasonal naive, last value and seasonal drift on the top series."""
    packed = panel.pack_series(top_series_panel(spark, folder))
    wide = fc.expression_members(packed, STAND_IN_MEMBERS)
    return fc.ensemble_table(wide, [m.name for m in STAND_IN_MEMBERS])


def forecast_failure_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal and growth-ratio members with zero fallback, plus their ensemble."""
    members = [fc.SeasonalNaive(name="seasonal"), fc.SeasonalRatio()]
    names = [m.name for m in members]
    wide = fc.expression_members(panel.pack_series(top_series_panel(spark, folder)), members)
    ens = (fc.ensemble_table(wide, names)
           .select("product", "customer", F.lit("ensemble").alias("model"), "period",
                   "forecast", F.lit(None).cast("string").alias("error")))
    return fc.member_table(wide, names).unionByName(ens)


def naive_holdout_error(spark: SparkSession, folder: str, holdout: int = 12) -> DataFrame:
    """Seasonal-naive backtest of the top series over the last ``holdout`` months."""
    packed = panel.pack_series(top_series_panel(spark, folder))
    n = F.size("values")
    idx = F.sequence(n - holdout + 1, n)
    pairs = F.transform(idx, lambda i: F.struct(
        F.element_at("values", i).alias("a"),
        F.when(i - 12 >= 1, F.greatest(F.try_element_at("values", i - 12), F.lit(0.0))).alias("f")))
    s = packed.select("product", "customer", pairs.alias("p"))
    total = lambda expr: F.aggregate("p", F.lit(0.0), lambda acc, x: acc + expr(x))
    return s.select(
        "product", "customer",
        (total(lambda x: F.abs(x["a"] - x["f"])) / holdout).alias("mae"),
        total(lambda x: x["a"]).alias("actual_total"),
        total(lambda x: x["f"]).alias("forecast_total"),
    ).withColumn("bias", F.col("forecast_total") - F.col("actual_total"))


def run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Demand rows, series, dense rows and saved forecast rows, in one row."""
    tables = TableSet(spark, folder)
    demand = demand_table(tables)
    lo, hi = panel.calendar_bounds(demand)
    months = F.months_between(hi, lo).cast("long") + 1
    counts = demand.agg(F.count(F.lit(1)).alias("demand_rows"),
                        F.count_distinct("product", "customer").alias("series"))
    saved = tables.forecast_csv_lines.where(F.col("line_no") > 0).select(F.count(F.lit(1))).scalar()
    return counts.select("demand_rows", "series",
                         (F.col("series") * F.coalesce(months, F.lit(0))).alias("dense_rows"),
                         saved.alias("forecast_rows"))


def standardize_profiles(spark: SparkSession, folder: str) -> DataFrame:
    from monthcast.operators.segment import standardize_profiles as standardize
    return standardize(top_series_panel(spark, folder))


def pca_projection(spark: SparkSession, folder: str) -> DataFrame:
    from monthcast.operators import segment
    return segment.pca_projection(segment.standardize_profiles(top_series_panel(spark, folder)))


def kmeans_clusters(spark: SparkSession, folder: str) -> DataFrame:
    from monthcast.operators import segment
    return segment.segment_series(top_series_panel(spark, folder))


def segment_series(spark: SparkSession, folder: str) -> DataFrame:
    """Segments of every dense series (no top filter)."""
    from monthcast.operators import segment
    return segment.segment_series(order_lines_to_demand(spark, folder, compact=True))


def quarantined_lines(tables: TableSet) -> DataFrame:
    """Distinct lines that cannot form a series, with the reason."""
    lines = dem.latest_line_versions(tables.order_lines, ("order_ts", "customer_code", "product_code"))
    prod = tables.product_master.where(F.col("description").isNotNull()).select("product_code")
    cust = tables.customer_accounts.where(F.col("description").isNotNull()).select("customer_code")
    reason = (F.when(F.col("order_ts").isNull(), F.lit("missing_order_month"))
              .when(F.col("product_code").isNull(), F.lit("missing_product"))
              .when(F.col("customer_code").isNull(), F.lit("missing_customer"))
              .when(F.col("_p").isNull(), F.lit("unknown_product"))
              .when(F.col("_c").isNull(), F.lit("unknown_customer")))
    return (lines.join(prod.withColumn("_p", F.lit(1)), "product_code", "left")
            .join(cust.withColumn("_c", F.lit(1)), "customer_code", "left")
            .select("line_id", "order_ts", "product_code", "customer_code", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def write_dense_demand(spark: SparkSession, folder: str, out_root: str) -> dict[str, str]:
    """Write the dense demand table and the quarantined lines as new versions.

    Inputs are read with explicit schemas; each line id counts once.  The
    content depends only on the input, so a rerun writes the same table.
    Returns the written paths.
    """
    from monthcast.plans.outputs import write_version
    from monthcast.sources.forecast_sink import new_run_id
    tables = TableSet(spark, folder)
    run_id = new_run_id()
    dense = panel.densify_panel(materialize(demand_table(tables)))
    return {"quarantine": write_version(quarantined_lines(tables), f"{out_root}/quarantine", run_id),
            "demand": write_version(dense, f"{out_root}/dense_demand", run_id)}
