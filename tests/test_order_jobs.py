"""Order-line jobs against their reference SQL."""

from __future__ import annotations

import pytest

from monthcast.plans import order_jobs, order_sql
from tests.compare import assert_same, duck
from tests.conftest import data_folder, oracle_folders

CASES = [
    "monthly_demand", "billed_monthly_demand", "dimension_totals", "series_last_period",
    "distinct_series", "run_counts", "regularize_monthly", "min_history_filter",
    "training_cutoff", "order_lines_to_demand", "top_products", "top_customers",
    "filter_top_series", "top_series_panel", "series_lookup", "series_profile_matrix",
    "calendar_features", "forecast_horizon", "holiday_features", "top_series_naive_forecast",
    "forecast_custom_model", "clip_non_negative", "ensemble_mean", "forecast_failure_fallback",
    "naive_holdout_error", "fill_missing_demand", "order_line_dedup",
]


@pytest.mark.parametrize("folder", oracle_folders())
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, folder, name):
    path = data_folder(folder)
    df = getattr(order_jobs, name)(spark, path)
    assert_same(df, duck(path), getattr(order_sql, name.upper()))
