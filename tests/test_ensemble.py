"""Ensemble arithmetic on fixed member values, and the kernel runner on Spark."""

from __future__ import annotations

import datetime as dt

import numpy as np
from monthcast.operators import forecast as fc
from monthcast.operators.panel import pack_series


def test_clip_before_mean_and_failures_as_zero(spark):
    origin = dt.date(2023, 12, 1)
    rows = [  # (additive, sarima, forest) values and errors; one case per series
        ("plain", 9.0, None, 6.0, None, 3.0, None, 6.0),
        ("clip", 12.0, None, -3.0, None, 3.0, None, 5.0),
        ("fail", 12.0, None, 0.0, "sarima: raised", 6.0, None, 6.0),
        ("all", 0.0, "a", 0.0, "s", 0.0, "r", 0.0),
    ]
    data = [(name, "c", origin, [a] * 12, ae, [s] * 12, se, [r] * 12, re) for name, a, ae, s, se, r, re, _ in rows]
    wide = spark.createDataFrame(
        data, "product string, customer string, origin date, additive__fc array<double>, additive__err string, "
              "sarima__fc array<double>, sarima__err string, random_forest__fc array<double>, "
              "random_forest__err string")
    ens = fc.ensemble_table(wide, ["additive", "sarima", "random_forest"]).collect()
    want = {name: e for name, *_, e in rows}
    assert len(ens) == 48
    for r in ens:
        assert r.forecast == want[r.product]
    assert min(r.period for r in ens) == dt.date(2024, 1, 1)
