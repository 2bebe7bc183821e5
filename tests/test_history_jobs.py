"""History-file jobs against a brute-force reading with Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from monthcast.functions.columns import NA_TOKENS
from monthcast.plans import history_jobs
from tests.compare import normalized, rows_of_spark
from tests.conftest import data_folder, oracle_folders

MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def month_of(label):
    if not re.fullmatch(r"[0-9]{2}-[A-Za-z]{3}", label) or label[3:].lower() not in MONTHS:
        return None
    yy = int(label[:2])
    return dt.date(1900 + yy if yy >= 69 else 2000 + yy, MONTHS.index(label[3:].lower()) + 1, 1)


def read_files(folder):
    table = pq.read_table(os.path.join(folder, "history_csv_lines.parquet")).to_pylist()
    files = defaultdict(list)
    for r in table:
        files[r["file_id"]].append(r)
    out = {}
    for fid, rows in files.items():
        rows.sort(key=lambda r: r["line_no"])
        data = b"".join(r["raw"] for r in rows)
        try:
            data.decode("utf-8")
            enc = "utf-8"
        except UnicodeDecodeError:
            enc = "latin-1"
        texts = []
        for r in rows:
            t = r["raw"].decode(enc)
            if t.endswith("\n"):
                t = t[:-1]
                if t.endswith("\r"):
                    t = t[:-1]
            texts.append((r["line_no"], t))
        parsed = [(ln, next(csv.reader([t])) if t else [""]) for ln, t in texts]
        out[fid] = {"name": rows[0]["file_name"], "enc": "UTF-8" if enc == "utf-8" else "ISO-8859-1",
                    "texts": texts, "lines": parsed}
    return out


def brute_force(folder):
    files = read_files(folder)
    status, demand = {}, defaultdict(float)
    for fid, f in files.items():
        header = dict(f["lines"])[0]
        n_records = len(f["lines"]) - 1
        if "Producto_Descripcion" not in header or "Cliente_Descripcion" not in header:
            status[fid] = (fid, f["name"], f["enc"], "rejected", "missing_key_column", n_records)
            continue
        pi, ci = header.index("Producto_Descripcion"), header.index("Cliente_Descripcion")
        months = [(p, month_of(header[p])) for p in range(3, min(84, len(header)))
                  if month_of(header[p]) and header.index(header[p]) == p]
        bad, cells = False, []
        for ln, fields in f["lines"]:
            if ln == 0:
                continue
            def get(i):
                v = fields[i] if i < len(fields) else None
                return None if v is None or v in NA_TOKENS else v
            for p, period in months:
                v = get(p)
                if v is not None and not NUMBER.match(v):
                    bad = True
                cells.append((get(pi), get(ci), period, v))
        if bad:
            status[fid] = (fid, f["name"], f["enc"], "rejected", "bad_quantity", n_records)
            continue
        status[fid] = (fid, f["name"], f["enc"], "accepted", None, n_records)
        for prod, cust, period, v in cells:
            if prod is not None and cust is not None:
                demand[(prod, cust, period)] += float(v) if v is not None else 0.0
    return files, status, demand


@pytest.fixture(scope="module", params=oracle_folders() + ["sf0.01"])
def case(request):
    folder = data_folder(request.param)
    return folder, brute_force(folder)


def test_encoding_and_text(spark, case):
    folder, (files, _, _) = case
    got = rows_of_spark(history_jobs.csv_encoding_fallback(spark, folder))
    want = normalized((fid, ln, f["enc"], t) for fid, f in files.items() for ln, t in f["texts"])
    assert got == want


def test_file_validation(spark, case):
    folder, (_, status, _) = case
    got = rows_of_spark(history_jobs.history_file_validation(spark, folder))
    assert got == normalized(status.values())


def test_history_demand(spark, case):
    folder, (_, _, demand) = case
    got = {(p, c, d): q for p, c, d, q in rows_of_spark(history_jobs.wide_history_to_demand(spark, folder))}
    assert got.keys() == demand.keys()
    for k, v in demand.items():
        assert got[k] == pytest.approx(v, abs=1e-9), k


def test_dense_panel_keeps_total(spark, case):
    folder, (_, _, demand) = case
    dense = history_jobs.densify_panel(spark, folder)
    rows = dense.collect()
    series = {(r["product"], r["customer"]) for r in rows}
    months = {r["period"] for r in rows}
    assert len(rows) == len(series) * len(months)
    assert sum(r["qty"] for r in rows) == pytest.approx(sum(demand.values()), abs=1e-6)


def test_month_labels():
    assert month_of("23-Jan") == dt.date(2023, 1, 1) and month_of("95-jan") == dt.date(1995, 1, 1)


def test_parse_month_label_rules(spark):
    from pyspark.sql import functions as F

    from monthcast.functions.columns import parse_month_label
    labels = ["23-Jan", "23-JAN", "23-jan", "95-Jan", "68-Dec", "69-Jan", "23-Ene", "Total",
              "23-Jan.1", "23-January", " 23-Jan", "3-Jan", "123-Jan", "23/Jan"]
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    got = dict(df.select("label", parse_month_label(F.col("label"))).collect())
    assert got == {x: month_of(x) if not x.startswith(" ") else None for x in labels}
