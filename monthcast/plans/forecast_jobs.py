"""Model-based forecasting jobs: members, ensemble, backtest and full runs.

The three members (additive, seasonal ARIMA, random forest) are fitted in
one pass of :func:`monthcast.operators.forecast.run_kernels` over packed
series; the wide result is materialised once, and the member table, the
ensemble and the export are all derived from it without refitting.
"""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.models import ensemble_models
from monthcast.operators import calendar as cal
from monthcast.operators import forecast as fc
from monthcast.operators import panel
from monthcast.operators.demand import monthly_demand, training_cutoff
from monthcast.operators.group_segment import dense_groups, segment_groups
from monthcast.operators.segment import segment_series
from monthcast.operators.select import select_top_series_of_groups
from monthcast.plans import order_jobs
from monthcast.session import materialize
from monthcast.sources.tables import TableSet

HOLIDAY_COUNTRY = "MX"


def holiday_context(panel_df: DataFrame, holiday_calendar: DataFrame | None,
                    country: str = HOLIDAY_COUNTRY, horizon: int = fc.HORIZON) -> dict:
    """Holidays on month starts of the panel calendar and horizon, for one country.

    One row per month and holiday at most, so the table is bounded by the
    calendar length and can travel to the tasks with the kernels.
    """
    if not country:
        return {"holidays": {}}
    months = cal.calendar_months(panel_df, horizon)
    rows = (cal.holiday_features(months, holiday_calendar)
            .where(F.col("country") == country)
            .select((F.year("period") * 12 + F.month("period") - 1).alias("m"), "holiday")
            .collect())
    table: dict[int, tuple] = {}
    for r in rows:
        table[r["m"]] = tuple(sorted(set(table.get(r["m"], ())) | {r["holiday"] or ""}))
    return {"holidays": table}


def fit_members(panel_df: DataFrame, holiday_calendar: DataFrame | None, models=None,
                horizon: int = fc.HORIZON, partitions: int | None = None) -> DataFrame:
    """Wide member frame for every series of a regular monthly panel, materialised."""
    models = models or ensemble_models()
    ctx = holiday_context(panel_df, holiday_calendar, horizon=horizon)
    wide = fc.run_kernels(panel.pack_series(panel_df), models, horizon,
                          partitions=partitions, context=ctx)
    return materialize(wide)


def member_names(models=None) -> list[str]:
    return [m.name for m in (models or ensemble_models())]


def _top_panel(spark: SparkSession, folder: str):
    tables = TableSet(spark, folder)
    return order_jobs.top_series_panel_from(order_jobs.demand_table(tables)), tables


def _single_member(spark: SparkSession, folder: str, index: int) -> DataFrame:
    panel_df, tables = _top_panel(spark, folder)
    model = ensemble_models()[index]
    wide = fit_members(panel_df, tables.holiday_calendar, [model])
    return fc.member_table(wide, [model.name], clip=False)


def forecast_additive(spark: SparkSession, folder: str) -> DataFrame:
    """Additive trend/season/holiday forecast of every top series, unclipped."""
    return _single_member(spark, folder, 0)


def forecast_sarima(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal ARIMA(1,1,1)(1,1,1,12) forecast of every top series, unclipped."""
    return _single_member(spark, folder, 1)


def forecast_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Random forest forecast of every top series, unclipped."""
    return _single_member(spark, folder, 2)


def forecast_member_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each member's clipped forecast per top series, with the error column."""
    panel_df, tables = _top_panel(spark, folder)
    return fc.member_table(fit_members(panel_df, tables.holiday_calendar), member_names())


def forecast_ensemble(spark: SparkSession, folder: str) -> DataFrame:
    """Ensemble forecast (mean of clipped members, failures as zeros) of the top series."""
    panel_df, tables = _top_panel(spark, folder)
    return fc.ensemble_table(fit_members(panel_df, tables.holiday_calendar), member_names())


def unfiltered_forecast_run(spark: SparkSession, folder: str) -> DataFrame:
    """Ensemble forecast of every series of the dense order-line panel."""
    tables = TableSet(spark, folder)
    dense = order_jobs.order_lines_to_demand(spark, folder)
    return fc.ensemble_table(fit_members(dense, tables.holiday_calendar), member_names())


def holdout_errors(panel_df: DataFrame, holiday_calendar: DataFrame | None,
                   holdout: int = 12, models=None) -> DataFrame:
    """Backtest: fit on all but the last ``holdout`` calendar months, score on them.

    One row per series and model (each member and ``ensemble``): mean
    absolute error, root mean squared error, actual and forecast totals
    and bias (forecast minus actual total).
    """
    models = models or ensemble_models()
    names = [m.name for m in models]
    _, hi = panel.calendar_bounds(panel_df)
    cut = F.add_months(hi, -holdout)
    train = panel_df.where(F.col("period") <= cut)
    actual = panel_df.where(F.col("period") > cut).select(
        "product", "customer", "period", F.col("qty").alias("actual"))
    wide = fit_members(train, holiday_calendar, models, horizon=holdout)
    members = fc.member_table(wide, names, horizon=holdout).select(
        "product", "customer", "model", "period", "forecast")
    ens = fc.ensemble_table(wide, names, horizon=holdout).select(
        "product", "customer", F.lit("ensemble").alias("model"), "period", "forecast")
    scored = members.unionByName(ens).join(actual, ["product", "customer", "period"])
    err = F.col("forecast") - F.col("actual")
    return (scored.groupBy("product", "customer", "model")
            .agg(F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
                 F.sum("actual").alias("actual_total"), F.sum("forecast").alias("forecast_total"))
            .withColumn("bias", F.col("forecast_total") - F.col("actual_total")))


def ensemble_holdout_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve-month holdout errors of the members and the ensemble on the top series."""
    panel_df, tables = _top_panel(spark, folder)
    return holdout_errors(panel_df, tables.holiday_calendar)


def forecast_with_segments(panel_df: DataFrame, holiday_calendar: DataFrame | None,
                           segments: DataFrame | None = None) -> DataFrame:
    """Ensemble forecast with each series' cluster attached (null without a segment).

    The left join keeps every forecast row once; clusters are labels only.
    """
    wide = fit_members(panel_df, holiday_calendar)
    forecasts = fc.ensemble_table(wide, member_names())
    if segments is None:
        segments = segment_series(panel_df)
    return fc.attach_clusters(forecasts, segments)


def country_forecast_run(spark: SparkSession, folder: str, cutoff: str = "2023-01-01", min_history: int = 12,
                         horizon: int = 18, clusters: int = 3, n_products: int = 10, n_customers: int = 5) -> DataFrame:
    """Forecast each country's top series as a run of its own, with its own holidays.

    Demand before ``cutoff`` is ranked, put on a calendar and segmented within
    each country.  Series with fewer than ``min_history`` months of demand
    take part in that but get no forecast; the others get the mean of the
    three members for ``horizon`` months.  All countries are worked on in the
    same jobs, and none sees another's orders or holidays.  Members that
    failed count as zeros and are named in a warning.
    """
    tables, keys = TableSet(spark, folder), ["country", "product", "customer"]
    demand = materialize(training_cutoff(monthly_demand(
        tables.order_lines, tables.product_master, tables.customer_accounts, group="country"), cutoff))
    top = select_top_series_of_groups(demand, "country", n_products, n_customers)
    dense = materialize(dense_groups(top, "country", calendar_from=demand))
    long_enough = top.groupBy(*keys).count().where(F.col("count") >= min_history)
    packed = materialize(panel.pack_series(dense.join(long_enough, keys, "left_semi"), keys))
    countries = [r["country"] for r in packed.select("country").distinct().orderBy("country").collect()]
    if not countries:
        return packed.select(*keys, F.lit(None).cast("date").alias("period"), F.lit(0.0).alias("forecast"), F.lit(0).alias("cluster"))
    holidays: dict[str, dict[int, tuple]] = {country: {} for country in countries}
    for country, month, name in sorted(tuple(r) for r in cal.holiday_features(cal.calendar_months(demand, horizon), tables.holiday_calendar).select(
            "country", F.year("period") * 12 + F.month("period") - 1, F.coalesce("holiday", F.lit(""))).distinct().collect()):
        if country in holidays:  # a row per country and month at most few times
            holidays[country][month] = (*holidays[country].get(month, ()), name)
    models, names = ensemble_models(), member_names()
    fitted = materialize(reduce(DataFrame.unionByName, [
        fc.run_kernels(packed.where(F.col("country") == country), models, horizon, keys, context={"holidays": holidays[country]})
        for country in countries]))
    failed = fc.member_table(fitted, names, horizon, keys=keys).where("error is not null").groupBy("country", "model").agg(
        F.count_distinct("product", "customer").alias("series"), F.min("error").alias("error")).collect()
    for row in failed:
        warnings.warn(f"{row['model']} failed for {row['series']} series of {row['country']}: {row['error']}")
    segments = segment_groups(dense, "country", k=clusters).select(*keys, "cluster")
    return (fc.ensemble_table(fitted, names, horizon, keys).join(segments, keys)
            .select(*keys, "period", "forecast", "cluster"))


def best_model_forecast(spark: SparkSession, folder: str, holdout: int = 12) -> DataFrame:
    """Forecast each top series by what forecast it best over the last ``holdout`` months.

    The ensemble and its members are fitted without these months and scored
    on them by mean absolute error; equal errors favour the ensemble, then
    the members in name order.  Only the winner is fitted again, on the whole
    history.  Columns: product, customer, model, holdout_mae, period, forecast.
    """
    panel_df, tables = _top_panel(spark, folder)
    return best_model_forecasts(materialize(panel_df), tables.holiday_calendar, holdout)


def best_model_forecasts(panel_df: DataFrame, holiday_calendar: DataFrame | None, holdout: int = 12, models=None) -> DataFrame:
    """:func:`best_model_forecast` for every series of a dense panel."""
    models, keys = models or ensemble_models(), ["product", "customer"]
    order = F.struct("mae", (F.col("model") != "ensemble").alias("single"), "model")
    best = materialize(holdout_errors(panel_df, holiday_calendar, holdout, models).groupBy(*keys).agg(F.min(order).alias("best"))
                       .select(*keys, "best.model", F.col("best.mae").alias("holdout_mae")))
    parts = []
    for name, members in [("ensemble", models), *((m.name, [m]) for m in models)]:
        chosen = panel_df.join(best.where(F.col("model") == name), keys, "left_semi")
        context = holiday_context(panel_df, holiday_calendar)
        wide = fc.run_kernels(panel.pack_series(chosen), members, context=context)
        parts.append(fc.ensemble_table(wide, [m.name for m in members]))
    return materialize(reduce(DataFrame.unionByName, parts)).join(best, keys).select(*keys, "model", "holdout_mae", "period", "forecast")
