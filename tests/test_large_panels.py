"""Compact panels against long ones."""

from __future__ import annotations

import datetime as dt

import pytest

from monthcast.models import PluginModel, SeasonalNaiveModel
from monthcast.operators import forecast, panel, segment
from monthcast.operators.demand import monthly_demand


def test_compact_panel_gives_the_same_scores_and_forecasts(spark):
    rows = [(f"p{s}", "c", dt.date(2022 + m // 12, m % 12 + 1, 1), float(s * s + m * (s % 3))) for s in range(9) for m in range(s % 4, 15, 1 + s % 3)]
    demand = spark.createDataFrame(rows, "product string, customer string, period date, qty double")
    long, compact = panel.densify_panel(demand), panel.densify_panel(demand, compact=True)
    assert compact.count() == 9
    scores = [sorted(map(tuple, segment.pca_projection(segment.standardize_profiles(p)).collect())) for p in (long, compact)]
    for a, b in zip(*scores, strict=True):
        assert a[:2] == b[:2] and a[2:] == pytest.approx(b[2:], abs=1e-8)
    naive = [PluginModel("naive", SeasonalNaiveModel)]
    found = [sorted(map(tuple, forecast.run_kernels(panel.pack_series(p), naive).collect())) for p in (long, compact)]
    assert found[0] == found[1] and len(found[0]) == 9


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_packing_the_demand_of_order_lines_needs_no_further_shuffle(spark):
    day = dt.datetime(2024, 1, 5)
    lines = spark.createDataFrame([(1, day, day, "C1", "P1", 2.0), (2, day, day, "C1", "P2", 3.0)],
                                  "line_id long, loaded_ts timestamp_ntz, order_ts timestamp_ntz, customer_code string, "
                                  "product_code string, qty_ordered double")
    products = spark.createDataFrame([("P1", "pin"), ("P2", "pin")], "product_code string, description string")
    customers = spark.createDataFrame([("C1", "shop")], "customer_code string, description string")
    series = panel.series_months(monthly_demand(lines, products, customers), ["product", "customer"])
    assert _plan(series).count("Exchange hashpartitioning(product#") == 1
    assert [(r["product"], r["customer"], r["_m"]) for r in series.collect()] == [("pin", "shop", {dt.date(2024, 1, 1): 5.0})]


def test_calendar_is_built_once_for_all_series(spark):
    rows = [("a", "c", dt.date(2024, 1, 1), 1.0), ("b", "c", dt.date(2024, 3, 1), 2.0)]
    dense = panel.densify_panel(spark.createDataFrame(rows, "product string, customer string, period date, qty double"))
    assert "explode(sequence(" not in _plan(dense)
    assert sorted((r["product"], r["period"].month, r["qty"]) for r in dense.collect()) == [
        ("a", 1, 1.0), ("a", 2, 0.0), ("a", 3, 0.0), ("b", 1, 0.0), ("b", 2, 0.0), ("b", 3, 2.0)]
