"""Stored versions: missing, half-written and unreadable ones; long CSV fields; charts without keys."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from monthcast.operators.reports import chart_series_data
from monthcast.operators.segment import kmeans_clusters
from monthcast.plans.outputs import read_current, read_versions, write_version
from monthcast.sources.csv_lines import split_fields


def test_missing_table_has_no_versions(spark, scratch_dir):
    assert read_versions(spark, f"{scratch_dir}/none") is None
    assert read_current(spark, f"{scratch_dir}/none") is None


def test_half_written_version_does_not_count(spark, scratch_dir):
    write_version(spark.range(3), scratch_dir, "a")
    partial = write_version(spark.range(1), scratch_dir, "b")
    os.rename(f"{partial}/_SUCCESS", f"{scratch_dir}/moved-mark")
    assert read_current(spark, scratch_dir).count() == 3
    assert read_versions(spark, scratch_dir).select("run").distinct().count() == 1


def test_failed_read_is_not_an_empty_table(spark):
    with pytest.raises(Exception, match="nowhere"):
        read_versions(spark, "nowhere://store/table")


def test_long_quoted_fields(spark):
    long = 'a,"b' * 50_000  # made up for the test
    line = '"' + long.replace('"', '""') + '",x,"y"'
    fields = spark.createDataFrame([(line,)], "t string").select(split_fields(F.col("t")).alias("f")).first()["f"]
    assert fields == [long, "x", "y"]


def test_chart_keeps_series_without_a_key(spark):
    rows = [(1, i, dt.date(2024, i, 1), None, "c", float(i), 2, True) for i in (1, 2)]
    scan = spark.createDataFrame(rows, "file_id long, line_no int, period date, product string, customer string, "
                                       "forecast double, cluster int, has_cluster boolean")
    assert chart_series_data(scan).count() == 2


def test_as_many_clusters_as_asked(spark):
    points = spark.createDataFrame([(str(i), "c", x, 0.0) for i, x in enumerate((0.0, 1.0, 1e4, 1e8))],
                                   "product string, customer string, pc1 double, pc2 double")
    assert kmeans_clusters(points, k=4).select("cluster").distinct().count() == 4


def _series(months, phi=0.6, theta=0.3, seed=3):
    """A made-up history whose double difference follows an ARMA(1, 1)."""
    rng = np.random.default_rng(seed)
    shock, w = rng.normal(size=months), np.zeros(months)
    for t in range(1, months):
        w[t] = phi * w[t - 1] + shock[t] + theta * shock[t - 1]
    y = np.zeros(months)
    for t in range(13, months):
        y[t] = w[t] + y[t - 1] + y[t - 12] - y[t - 13]
    return y
