"""Regular monthly panels: densify, regularize and pack series.

A series never holds more rows than calendar months, so collecting one
series into an array (or a period -> qty map) is bounded by the calendar,
however skewed the raw lines were.  Each operator here is one shuffle on
the series key followed by row-local array work; no cross join and no
per-month join is needed.

A panel is either long (one row per series and month, column ``qty``) or
compact: one row per series with its ``quantities`` by month and the ``first``
and ``last`` month of the calendar.  Work on every series should ask for the
compact form: most months of most series are empty, and only the others are
then ever shuffled or stored.  :func:`month_matrix` fills the gaps in a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.operators import SERIES_KEYS
from monthcast.session import materialize


def one_month() -> Column:
    return F.expr("INTERVAL 1 MONTH")


def calendar_bounds(demand: DataFrame) -> tuple[Column, Column]:
    """Earliest and latest period of a table, as scalar-subquery columns."""
    return (demand.select(F.min("period")).scalar(),
            demand.select(F.max("period")).scalar())


def series_months(demand: DataFrame, keys) -> DataFrame:
    """One row per series: its quantities by month (``_m``), first and last month (``_lo``, ``_hi``)."""
    return demand.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("period", "qty"))).alias("_m"),
        F.min("period").alias("_lo"), F.max("period").alias("_hi"))


def _expand(packed: DataFrame, keys, months: Column) -> DataFrame:
    """One row per series and month of ``months``, an array of dates."""
    return (packed.select(*keys, "_m", F.explode(months).alias("period"))
            .select(*keys, "period",
                    F.coalesce(F.try_element_at("_m", F.col("period")), F.lit(0.0)).alias("qty")))


def is_compact(panel: DataFrame) -> bool:
    """Whether a panel has one row per series instead of one per series and month."""
    return "quantities" in panel.columns


def month_numbers(dates: pa.Array) -> np.ndarray:
    """Integer month indexes (``year * 12 + month - 1``) of a date array."""
    return dates.to_numpy(zero_copy_only=False).astype("datetime64[M]").astype(np.int64) + 1970 * 12


def month_matrix(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First month, number of months and quantities of the series in a batch of a compact panel.

    Row i of the quantities holds the months of series i from its first one
    on, 0 where it has none; shorter calendars leave the end unused.
    """
    first = month_numbers(batch["first"])
    months = month_numbers(batch["last"]) - first + 1
    ends = batch["quantities"].offsets.to_numpy()
    entries = slice(int(ends[0]), int(ends[-1]))
    series = np.repeat(np.arange(len(first)), np.diff(ends))
    at = month_numbers(batch["quantities"].keys[entries]) - first[series]
    qty = pc.fill_null(batch["quantities"].items[entries], 0.0).to_numpy(zero_copy_only=False)
    inside = (at >= 0) & (at < months[series])
    filled = np.zeros((len(first), int(months.max(initial=0))))
    filled[series[inside], at[inside]] = qty[inside]
    return first, months, filled


def number_lists(matrix: np.ndarray) -> pa.Array:
    """Each row of a matrix as a list."""
    rows, columns = matrix.shape
    return pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * columns, np.ascontiguousarray(matrix, dtype=float).ravel())


def densify_panel(demand: DataFrame, calendar_from: DataFrame | None = None,
                  keys=SERIES_KEYS, compact: bool = False) -> DataFrame:
    """Every series of ``demand`` over every month of the calendar, 0 where empty.

    The calendar runs from the earliest to the latest period of
    ``calendar_from`` (default: ``demand`` itself).  Pass the unfiltered
    demand there when ``demand`` is a filtered subset, so the calendar is
    built before the filter.  With ``compact`` there is one row per
    series, and what is stored are the months that have demand.
    """
    series = series_months(demand, keys)
    if compact or calendar_from is None:
        series = materialize(series)  # read again for the calendar
    if calendar_from is None:
        lo, hi = series.select(F.min("_lo")).scalar(), series.select(F.max("_hi")).scalar()
    else:
        lo, hi = calendar_bounds(calendar_from)
    if compact:
        return series.select(*keys, F.col("_m").alias("quantities"), lo.alias("first"), hi.alias("last"))
    # The calendar is built once, not for every series.
    calendar = series.sparkSession.range(1).select(F.sequence(lo, hi, one_month())).scalar()
    return _expand(series, keys, calendar)


def regularize_monthly(demand: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Fill each series' missing months between its own first and last month."""
    return _expand(series_months(demand, keys), keys, F.sequence("_lo", "_hi", one_month()))


def pack_series(panel: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """One row per series: ``periods`` and ``values`` arrays in month order.

    A compact panel is one row per series already and stays as it is.
    """
    if is_compact(panel):
        return panel
    entries = F.array_sort(F.collect_list(F.struct("period", "qty")))
    return (panel.groupBy(*keys).agg(entries.alias("_e"))
            .select(*keys, F.col("_e")["period"].alias("periods"),
                    F.col("_e")["qty"].alias("values")))


def unpack_series(packed: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Inverse of :func:`pack_series`."""
    return (packed.select(*keys, F.explode(F.arrays_zip("periods", "values")).alias("_z"))
            .select(*keys, F.col("_z.periods").alias("period"), F.col("_z.values").alias("qty")))


def series_profile_matrix(panel: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """One profile per series: its quantities in ascending month order."""
    return pack_series(panel, keys).select(*keys, F.col("values").alias("profile"))
