"""Segmentation: standardization SQL, PCA against numpy, k-means fixed-point laws."""

from __future__ import annotations

import numpy as np
import pytest

from monthcast.operators import segment
from monthcast.plans import order_jobs, order_sql
from tests.compare import assert_same, duck
from tests.conftest import data_folder, oracle_folders


@pytest.mark.parametrize("folder", oracle_folders())
def test_standardize_matches_sql(spark, folder):
    path = data_folder(folder)
    assert_same(order_jobs.standardize_profiles(spark, path), duck(path), order_sql.STANDARDIZE_PROFILES)


def test_standardize_fixture(spark):
    import datetime as dt
    d = dt.date(2024, 1, 1)
    df = spark.createDataFrame([("a", "x", d, 1.0), ("b", "x", d, 3.0), ("c", "x", d, 5.0),
                                ("a", "y", d, 5.0), ("b", "y", d, 5.0)],
                               "product string, customer string, period date, qty double")
    got = {(r.product, r.customer): r.z for r in segment.standardize_profiles(df.where("customer = 'x'")).collect()}
    assert got[("a", "x")] == pytest.approx(-1.224745, abs=1e-6) and got[("b", "x")] == 0
    assert got[("c", "x")] == pytest.approx(1.224745, abs=1e-6)
    assert {r.z for r in segment.standardize_profiles(df.where("customer = 'y'")).collect()} == {0.0}


def _z_matrix(spark, path):
    z = order_jobs.standardize_profiles(spark, path).collect()
    keys = sorted({(r.product, r.customer) for r in z})
    months = sorted({r.period for r in z})
    m = np.zeros((len(keys), len(months)))
    for r in z:
        m[keys.index((r.product, r.customer)), months.index(r.period)] = r.z
    return keys, m


def test_pca_matches_numpy(spark):
    path = data_folder("sf0.01")
    keys, zm = _z_matrix(spark, path)
    cov = zm.T @ zm / (zm.shape[0] - 1)
    vals, vecs = np.linalg.eigh(cov)
    vecs = vecs[:, ::-1][:, :2]
    for j in range(2):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] *= -1
    want = zm @ vecs
    got = {(r.product, r.customer): (r.pc1, r.pc2) for r in order_jobs.pca_projection(spark, path).collect()}
    for i, k in enumerate(keys):
        assert got[k] == pytest.approx(tuple(want[i]), abs=1e-6)


def test_kmeans_is_a_fixed_point(spark):
    path = data_folder("sf0.01")
    scores = {(r.product, r.customer): (r.pc1, r.pc2 or 0.0)
              for r in order_jobs.pca_projection(spark, path).collect()}
    clusters = {(r.product, r.customer): r.cluster for r in order_jobs.kmeans_clusters(spark, path).collect()}
    assert clusters.keys() == scores.keys()
    k = len(set(clusters.values()))
    assert k == min(4, len(set(scores.values())))
    assert sorted(set(clusters.values())) == list(range(k))
    pts = {c: np.array([scores[s] for s in clusters if clusters[s] == c]) for c in range(k)}
    cent = {c: pts[c].mean(axis=0) for c in range(k)}
    for s, c in clusters.items():
        p = np.array(scores[s])
        own = ((p - cent[c]) ** 2).sum()
        assert all(own <= ((p - cent[o]) ** 2).sum() + 1e-9 for o in range(k))
    firsts = [min(s for s in clusters if clusters[s] == c) for c in range(k)]
    assert firsts == sorted(firsts)


def test_kmeans_recovers_planted_groups(spark):
    rng = np.random.default_rng(0)
    rows = []
    for g, level in enumerate([10, 100, 500, 1000]):
        for i in range(10):
            rows.append((f"p{g}-{i:02d}", "c", float(level + rng.normal()), float(rng.normal())))
    df = spark.createDataFrame(rows, "product string, customer string, pc1 double, pc2 double")
    for parts in (1, 3, 8):
        got = {r.product: r.cluster for r in segment.kmeans_clusters(df.repartition(parts), partitions=parts).collect()}
        groups = {frozenset(p for p in got if got[p] == c) for c in set(got.values())}
        assert groups == {frozenset(f"p{g}-{i:02d}" for i in range(10)) for g in range(4)}


def test_small_inputs(spark):
    one = spark.createDataFrame([("a", "c", 1.0, None)], "product string, customer string, pc1 double, pc2 double")
    assert [r.cluster for r in segment.kmeans_clusters(one).collect()] == [0]
    three = spark.createDataFrame([("a", "c", 1.0, 0.0), ("b", "c", 5.0, 0.0), ("d", "c", 9.0, 1.0)],
                                  "product string, customer string, pc1 double, pc2 double")
    assert len({r.cluster for r in segment.kmeans_clusters(three).collect()}) == 3
