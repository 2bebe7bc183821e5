"""Saved-export jobs against their reference SQL, and the sink round trip."""

from __future__ import annotations

import pytest

from monthcast.plans import export_jobs, export_sql, order_jobs
from tests.compare import assert_same, duck, rows_of_spark
from tests.conftest import data_folder, oracle_folders

CASES = ["forecast_csv_scan", "forecast_preview", "union_forecasts", "first_n_series",
         "chart_series_data", "forecast_chart_report", "current_forecast_merge"]


@pytest.mark.parametrize("folder", oracle_folders())
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, folder, name):
    path = data_folder(folder)
    assert_same(getattr(export_jobs, name)(spark, path), duck(path), getattr(export_sql, name.upper()))


def test_sink_round_trip_is_exact(spark, scratch_dir):
    path = data_folder("sf0.001")
    back = export_jobs.forecast_csv_sink(spark, path, out_folder=scratch_dir)
    direct = order_jobs.top_series_naive_forecast(spark, path)
    assert rows_of_spark(back, digits=17) == rows_of_spark(direct, digits=17)


def test_sink_keeps_quotes_commas_and_blanks(spark, scratch_dir):
    import datetime as dt

    from monthcast.sources.forecast_sink import read_forecast_csv, write_forecast_csv
    # Made-up keys for the test: quotes, commas, blanks and accents.
    rows = [(dt.date(2024, 1, 1), 'Tornillo 5/8" x, "largo"', " Norte ", 1.2e7),
            (dt.date(2024, 2, 1), "Piñón", "Sur", 3.2e-05), (dt.date(2024, 3, 1), "A", "B", 0.1 + 0.2)]
    df = spark.createDataFrame(rows, "period date, product string, customer string, forecast double")
    out = write_forecast_csv(df, scratch_dir)
    assert sorted(read_forecast_csv(spark, out).collect()) == sorted(df.collect())
    assert write_forecast_csv(df.limit(0), scratch_dir) is None
