"""Forecast members, failure fallback and the ensemble mean.

Every forecasting path produces the same *wide* frame: one row per series
with its keys, its ``origin`` (last history month) and, for each member
model ``m``, an array column ``m__fc`` of ``horizon`` forecasts and a
string column ``m__err`` that is non-null when the member failed.

Members come from two kinds of models:

* expression models (:class:`ExpressionModel`), written as Spark array
  expressions over a packed series, which never leave the JVM;
* kernel models (:mod:`monthcast.models`), NumPy code run by
  :func:`run_kernels` in Arrow-batched ``mapInPandas`` tasks, many series
  per batch.

Clipping, the zero fallback for failed members and the ensemble mean are
row-local array expressions on the wide frame: no shuffle is needed
after the members are computed, because all members of a series live on
one row.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthcast.operators import SERIES_KEYS, panel
from monthcast.session import ship_package_with_tasks

HORIZON = 12


# --------------------------------------------------------------------------
# Expression models
# --------------------------------------------------------------------------

class ExpressionModel:
    """A forecaster written as Spark expressions over a regular monthly series.

    ``values`` is the series' quantities in month order (gap-free), and
    ``h`` the 1-based step.  ``failure`` returns error text (or null) for
    the whole series.
    """

    name = "expression"

    def step(self, values: Column, h: Column) -> Column:
        raise NotImplementedError

    def failure(self, values: Column, horizon: int) -> Column:
        return F.lit(None).cast("string")


def _at(values: Column, offset_from_end: Column | int) -> Column:
    """values[n - offset] (offset 0 is the last month), null when out of range."""
    idx = F.size(values) - offset_from_end
    return F.when(idx >= 1, F.try_element_at(values, idx.cast("int")))


class SeasonalNaive(ExpressionModel):
    """Forecast for step h is the value 12 months before the target month."""

    name = "seasonal_naive"

    def __init__(self, season: int = 12, name: str | None = None):
        self.season = season
        if name:
            self.name = name

    def step(self, values, h):
        return _at(values, self.season - h)


class LastValue(ExpressionModel):
    """Every step repeats the last month."""

    name = "last"

    def step(self, values, h):
        return _at(values, 0)


class SeasonalDrift(ExpressionModel):
    """Last value plus h times the average monthly change over the last season."""

    name = "drift"

    def __init__(self, season: int = 12):
        self.season = season

    def step(self, values, h):
        last = _at(values, 0)
        return last + h * (last - _at(values, self.season)) / self.season


class SeasonalRatio(ExpressionModel):
    """Seasonal naive scaled by the growth of the last season over the one before.

    Fails when the earlier season sums to 0, is incomplete, or a forecast
    is not finite.
    """

    name = "ratio"

    def __init__(self, season: int = 12):
        self.season = season

    def _sums(self, values):
        n = F.size(values)
        s1 = F.aggregate(F.slice(values, F.greatest(n - self.season + 1, F.lit(1)), self.season),
                         F.lit(0.0), lambda a, x: a + x)
        s0 = F.aggregate(F.slice(values, F.greatest(n - 2 * self.season + 1, F.lit(1)),
                                 F.least(F.lit(self.season), n - self.season)),
                         F.lit(0.0), lambda a, x: a + x)
        return s1, s0

    def step(self, values, h):
        s1, s0 = self._sums(values)
        return F.try_divide(_at(values, self.season - h) * s1, s0)

    def failure(self, values, horizon):
        s1, s0 = self._sums(values)
        fc = F.transform(F.sequence(F.lit(1), F.lit(horizon)), lambda h: self.step(values, h))
        not_finite = F.exists(fc, lambda x: x.isNull() | F.isnan(x)
                              | (F.abs(x) == F.lit(float("inf"))))
        return (F.when(F.size(values) < 2 * self.season, F.lit("ratio: fewer than two seasons of history"))
                .when(s0 == 0, F.lit("ratio: previous season sums to zero"))
                .when(not_finite, F.lit("ratio: non-finite forecast")))


def _step_function(model: ExpressionModel, values: Column):
    return lambda h: model.step(values, h).cast("double")


def expression_members(packed: DataFrame, models: Sequence[ExpressionModel],
                       horizon: int = HORIZON, keys=SERIES_KEYS) -> DataFrame:
    """Wide member frame from packed series (``periods``, ``values`` arrays)."""
    values = F.col("values")
    cols = [*keys, F.element_at("periods", -1).alias("origin")]
    for m in models:
        cols.append(F.transform(F.sequence(F.lit(1), F.lit(horizon)),
                                _step_function(m, values)).alias(f"{m.name}__fc"))
        cols.append(m.failure(values, horizon).alias(f"{m.name}__err"))
    return packed.select(*cols)


# --------------------------------------------------------------------------
# Wide frame -> long tables
# --------------------------------------------------------------------------

def _clip_array(arr: Column) -> Column:
    return F.transform(arr, lambda x: F.when(x.isNotNull(), F.greatest(x, F.lit(0.0))))


def effective_member(name: str, horizon: int = HORIZON, clip: bool = True) -> Column:
    """A member's forecasts as they enter the ensemble: clipped, zeros on failure."""
    fc = F.col(f"{name}__fc")
    fc = _clip_array(fc) if clip else fc
    zeros = F.array_repeat(F.lit(0.0), horizon)
    return F.when(F.col(f"{name}__err").isNull(), fc).otherwise(zeros)


def ensemble_array(names: Sequence[str], horizon: int = HORIZON) -> Column:
    """Unweighted mean of the effective members, step by step.

    A failed member contributes zeros and stays in the denominator.
    """
    members = [effective_member(n, horizon) for n in names]
    total = F.transform(F.sequence(F.lit(0), F.lit(horizon - 1)),
                        lambda i: sum((F.element_at(a, i + 1) for a in members[1:]),
                                      F.element_at(members[0], i + 1)))
    return F.transform(total, lambda x: x / F.lit(float(len(names))))


def member_table(wide: DataFrame, names: Sequence[str], horizon: int = HORIZON,
                 clip: bool = True, keys=SERIES_KEYS) -> DataFrame:
    """Long table: one row per series, member and horizon month.

    ``forecast`` is the member's clipped value (or 0 when it failed) and
    ``error`` names the failure, null otherwise.
    """
    members = F.array(*[F.struct(F.lit(n).alias("model"),
                                 effective_member(n, horizon, clip).alias("fc"),
                                 F.col(f"{n}__err").alias("error")) for n in names])
    return (wide.select(*keys, "origin", F.explode(members).alias("_m"))
            .select(*keys, "origin", F.col("_m.model").alias("model"), F.col("_m.error").alias("error"),
                    F.posexplode(F.col("_m.fc")).alias("_i", "forecast"))
            .select(*keys, "model", F.add_months("origin", F.col("_i") + 1).alias("period"),
                    "forecast", "error"))


def ensemble_table(wide: DataFrame, names: Sequence[str], horizon: int = HORIZON,
                   keys=SERIES_KEYS) -> DataFrame:
    """Long ensemble: one row per series and horizon month."""
    return (wide.select(*keys, "origin", F.posexplode(ensemble_array(names, horizon)).alias("_i", "forecast"))
            .select(*keys, F.add_months("origin", F.col("_i") + 1).alias("period"), "forecast"))


def ensemble_mean(members: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Ensemble mean over a long member table (clipped members, failures as 0).

    For member tables computed elsewhere; one aggregate on (keys, period).
    """
    value = F.when(F.col("error").isNull(), F.greatest(F.col("forecast"), F.lit(0.0))).otherwise(F.lit(0.0)) \
        if "error" in members.columns else F.greatest(F.col("forecast"), F.lit(0.0))
    return members.groupBy(*keys, "period").agg(F.avg(value).alias("forecast"))


# --------------------------------------------------------------------------
# Kernel runner
# --------------------------------------------------------------------------

def run_kernels(packed: DataFrame, models: Sequence, horizon: int = HORIZON,
                keys=SERIES_KEYS, partitions: int | None = None,
                context: dict | None = None) -> DataFrame:
    """Fit every kernel model on every packed series; return the wide frame.

    ``packed`` has one row per regular (gap-free) monthly series with
    ``periods`` and ``values`` arrays, or is a compact panel.  Series are spread over
    ``partitions`` tasks by key hash (model fitting is CPU-bound while the
    packed rows are small, so the count must not be left to size-based
    coalescing), then each Arrow batch is split into groups of series that
    share a calendar and handed to each model's ``forecast_group``, which
    fits every series of the group separately (vectorised where the model
    allows) and returns forecasts and per-series errors.

    ``context`` carries small, bounded side inputs to the models (for
    example the holiday table of the calendar months).
    """
    ship_package_with_tasks()
    spark = packed.sparkSession
    if partitions is None:
        partitions = max(1, spark.sparkContext.defaultParallelism * 4)
    key_fields = [packed.schema[k] for k in keys]
    fields = [*key_fields, T.StructField("origin", T.DateType())]
    for m in models:
        fields.append(T.StructField(f"{m.name}__fc", T.ArrayType(T.DoubleType())))
        fields.append(T.StructField(f"{m.name}__err", T.StringType()))
    schema = T.StructType(fields)
    ctx = dict(context or {})
    key_names = list(keys)

    def fit_batches(batches):
        for batch in batches:
            yield _fit_batch(batch, models, horizon, key_names, ctx)

    columns = ["quantities", "first", "last"] if panel.is_compact(packed) else [F.get("periods", F.lit(0)).alias("first"), "values"]
    return (packed.select(*keys, *columns)
            .repartition(partitions, *keys)
            .mapInArrow(fit_batches, schema))


def _fit_batch(batch: pa.RecordBatch, models, horizon: int, keys, ctx) -> pa.RecordBatch:
    if "quantities" in batch.schema.names:
        first, months, filled = panel.month_matrix(batch)
    else:
        ends = batch["values"].offsets.to_numpy()
        first, months = panel.month_numbers(batch["first"]), np.diff(ends)
        filled = np.zeros((len(first), int(months.max(initial=0))))
        filled[np.arange(filled.shape[1]) < months[:, None]] = batch["values"].values[int(ends[0]):int(ends[-1])].to_numpy(zero_copy_only=False)
    results = {m.name: (np.zeros((len(first), horizon)), np.full(len(first), None, dtype=object)) for m in models}
    for start, length in sorted(set(zip(first.tolist(), months.tolist()))):
        rows = np.flatnonzero((first == start) & (months == length))
        history, future = np.arange(start, start + length), np.arange(start + length, start + length + horizon)
        for m in models:
            forecasts, errors = results[m.name]
            forecasts[rows], errors[rows] = safe_forecast_group(m, history, filled[rows, :length], future, ctx)
    origin = (first + months - 1 - 1970 * 12).astype("datetime64[M]").astype("datetime64[D]")
    out = {k: batch[k] for k in keys} | {"origin": pa.array(origin, pa.date32())}
    for name, (forecasts, errors) in results.items():
        out[f"{name}__fc"], out[f"{name}__err"] = panel.number_lists(forecasts), pa.array(errors.tolist(), pa.string())
    return pa.RecordBatch.from_pydict(out)


def safe_forecast_group(model, months: np.ndarray, y: np.ndarray, future: np.ndarray,
                        ctx: dict) -> tuple[np.ndarray, list]:
    """Run one model on a group of series; a failure never stops the others.

    Months are integer month indexes (year * 12 + month - 1).  A series
    whose forecast raises, or is not finite, gets zeros and an error text.
    """
    s, h = y.shape[0], len(future)
    try:
        preds, errors = model.forecast_group(months, y, future, ctx)
        preds = np.asarray(preds, dtype=float).reshape(s, h)
        errors = list(errors)
    except Exception:  # the group path failed: retry series one by one
        preds, errors = np.zeros((s, h)), [None] * s
        for j in range(s):
            try:
                p, e = model.forecast_group(months, y[j:j + 1], future, ctx)
                preds[j], errors[j] = np.asarray(p, dtype=float).reshape(h), list(e)[0]
            except Exception as exc:
                preds[j], errors[j] = 0.0, f"{model.name}: {type(exc).__name__}: {exc}"
    for j in np.flatnonzero(~np.isfinite(preds).all(axis=1) | np.array([e is not None for e in errors], dtype=bool)):
        if errors[j] is None:
            errors[j] = f"{model.name}: non-finite forecast"
        preds[j] = 0.0
    return preds, errors



def attach_clusters(forecasts: DataFrame, segments: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Left-join segment labels onto forecasts by series key.

    Every forecast row is kept exactly once with its forecast unchanged;
    series without a segment get a null cluster.  Segments are one row per
    series; Spark chooses the join strategy from their measured size.
    """
    seg = segments.select(*keys, F.col("cluster").cast("int").alias("cluster"))
    return forecasts.join(seg, list(keys), "left").select(
        "period", *keys, "forecast", "cluster")
