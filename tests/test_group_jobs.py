"""Segmentation, rankings and forecasts of several groups at once against one run per group."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from monthcast.operators import segment
from monthcast.operators.group_segment import dense_groups, segment_groups
from monthcast.operators.select import select_top_series, select_top_series_of_groups
from monthcast.plans.forecast_jobs import best_model_forecasts


@pytest.fixture(scope="module")
def demand(spark):
    rng = random.Random(3)
    rows = []
    for group, series, months in (("a", 40, 14), ("b", 9, 20), ("c", 1, 5), ("d", 3, 1)):
        for s in range(series):
            for m in range(months):
                if rng.random() < 0.8 or m in (0, months - 1):
                    qty = float(rng.randrange(50) * (1 + s % 3 * 4) + m * (s % 2) * 9)
                    rows.append((group, f"p{s % 7}", f"c{s}", dt.date(2020 + m // 12, m % 12 + 1, 1), qty))
    return spark.createDataFrame(rows, "family string, product string, customer string, period date, qty double").cache()


def test_groups_equal_single_runs(demand):
    got = {(r["family"], r["product"], r["customer"]): r for r in segment_groups(dense_groups(demand, "family"), "family").collect()}
    assert len(got) == 53
    for family in "abcd":
        panel = dense_groups(demand.where(F.col("family") == family), "family").drop("family")
        scores = segment.pca_projection(segment.standardize_profiles(panel)).collect()
        mine = {k[1:]: r for k, r in got.items() if k[0] == family}
        assert len(scores) == len(mine)
        for r in scores:
            same = mine[r["product"], r["customer"]]
            assert same["pc1"] == pytest.approx(r["pc1"], abs=1e-6) and (same["pc2"] is None) == (r["pc2"] is None)
            assert same["pc2"] is None or same["pc2"] == pytest.approx(r["pc2"], abs=1e-6)
        check_clusters(mine)


def check_clusters(rows):
    """Non-empty clusters numbered by their smallest series, each series nearest to its own mean."""
    points = {k: (r["pc1"], r["pc2"] or 0.0, r["cluster"]) for k, r in rows.items()}
    numbers = sorted({c for *_, c in points.values()})
    assert numbers == list(range(min(4, len({p[:2] for p in points.values()}))))
    smallest = [min(k for k, p in points.items() if p[2] == c) for c in numbers]
    assert smallest == sorted(smallest)
    means = [[sum(p[i] for p in points.values() if p[2] == c) / sum(p[2] == c for p in points.values()) for i in (0, 1)] for c in numbers]
    for x, y, c in points.values():
        far = [(x - a) ** 2 + (y - b) ** 2 for a, b in means]
        assert far[c] <= min(far) + 1e-9


def test_top_series_are_ranked_within_each_group(demand):
    got = select_top_series_of_groups(demand, "family", 2, 3)
    for family in "abcd":
        own = demand.where(F.col("family") == family)
        assert sorted(got.where(F.col("family") == family).collect()) == sorted(select_top_series(own, 2, 3).select(own.columns).collect())


class Constant:
    """Forecasts one number for ever."""

    def __init__(self, name, value):
        self.name, self.value = name, value

    def forecast_group(self, months, y, future, ctx):
        import numpy as np
        return np.full((len(y), len(future)), float(self.value)), [None] * len(y)


def test_each_series_gets_the_model_that_was_nearest(spark):
    rows = [(name, "c", dt.date(2020 + m // 12, m % 12 + 1, 1), value) for name, value in (("low", 10.0), ("high", 90.0), ("middle", 50.0))
            for m in range(30)]
    panel = spark.createDataFrame(rows, "product string, customer string, period date, qty double")
    got = best_model_forecasts(panel, None, models=[Constant("ten", 10), Constant("ninety", 90)]).collect()
    assert len(got) == 36
    assert {(r["product"], r["model"], r["forecast"], r["holdout_mae"]) for r in got} == {
        ("low", "ten", 10.0, 0.0), ("high", "ninety", 90.0, 0.0), ("middle", "ensemble", 50.0, 0.0)}
