"""CSV files by path, replaced exports, and reports on loaded files."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os
from collections import Counter

import numpy as np
import pytest
from monthcast.plans import history_jobs, order_jobs
from monthcast.sources.forecast_sink import read_forecast_csv, write_forecast_csv
from tests.conftest import data_folder
from tests.test_history_jobs import brute_force, read_files

RECORDS = [
    ["Cliente_Descripcion", "Producto_Descripcion", "Notas", "23-Jan", "23-Feb", "Total"],
    ["Ana, S.A.", 'Tubo 1/2"\nlargo', "two\nlines", "1.5", "", "x"],
    ["Ana, S.A.", 'Tubo 1/2"\nlargo', "again", "2", "4", ""],
    [" José ", "válvula", "", "-3", "NA", ""],
    ["NA", "dropped", "", "7", "7", ""],
]


def write(path, records, encoding, end="\n"):
    with open(path, "w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=end).writerows(records)


def test_folder_becomes_demand(spark, scratch_dir):
    write(f"{scratch_dir}/a.csv", RECORDS, "utf-8")
    write(f"{scratch_dir}/b.csv", [["Producto", "Cliente_Descripcion", "x", "23-Jan"], ["p", "c", "", "5"]], "utf-8")
    got = {(r["product"], r["customer"], r["period"].month): r["qty"] for r in history_jobs.csv_folder_to_demand(spark, scratch_dir).collect()}
    assert got == {('Tubo 1/2"\nlargo', "Ana, S.A.", 1): 3.5, ('Tubo 1/2"\nlargo', "Ana, S.A.", 2): 4.0,
                   ("válvula", " José ", 1): -3.0, ("válvula", " José ", 2): 0.0}


def test_export_replaces_the_previous_one(spark, scratch_dir):
    for value in (1.0, 2.5):
        rows = spark.createDataFrame([(dt.date(2024, 1, 1), 'a "b", c', " d ", value)], "period date, product string, customer string, forecast double")
        path = write_forecast_csv(rows, scratch_dir)
        assert glob.glob(f"{scratch_dir}/[!._]*") == [path] and read_forecast_csv(spark, path).collect() == rows.collect()
    assert write_forecast_csv(rows.limit(0), scratch_dir) is None and os.path.exists(path)


def test_reconciliation_adds_up(spark):
    folder = data_folder("sf0.001")
    rows = history_jobs.history_order_reconciliation(spark, folder).collect()
    totals = [sum(r["qty"] for r in job(spark, folder).select("qty").collect()) for job in (history_jobs.wide_history_to_demand, order_jobs.monthly_demand)]
    assert sum(r["difference"] for r in rows) == pytest.approx(totals[0] - totals[1], abs=1e-3)
    assert all(abs((r["history_qty"] or 0) - (r["order_qty"] or 0)) > 1e-6 for r in rows)


def test_load_report_counts_every_file_once(spark):
    folder = data_folder("sf0.001")
    accepted = Counter(row[3] == "accepted" for row in brute_force(folder)[1].values())
    runs = sorted(history_jobs.history_load_report(spark, folder).collect())
    assert sum(r["files_loaded"] for r in runs) == accepted[True] and sum(r["files_quarantined"] for r in runs) == accepted[False]
    seen = 0
    for r in runs:
        assert r["files_skipped"] == seen
        seen += r["files_loaded"] + r["files_quarantined"]
    assert seen == len(read_files(folder))
