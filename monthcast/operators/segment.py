"""Segment series: standardize monthly profiles, project on principal
components, cluster with k-means.

Only bounded objects reach the driver: the months x months covariance
(inside MLlib's PCA), the component vectors and the k centroids.  The
series themselves stay distributed throughout.
"""

from __future__ import annotations

import warnings

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthcast.operators import SERIES_KEYS
from monthcast.operators.panel import is_compact, month_matrix, number_lists
from monthcast.session import materialize, ship_package_with_tasks

N_COMPONENTS, N_CLUSTERS, SEED = 2, 4, 42


def standardize_profiles(panel: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Z-score each month across series (population deviation; 0 if constant).

    The per-month statistics are one row per calendar month, so they are
    broadcast back to the panel rows.  A compact panel gives one row per series with the array ``zv``.
    """
    if is_compact(panel):
        return compact_profiles(panel, keys)
    stats = panel.groupBy("period").agg(F.avg("qty").alias("_mu"), F.stddev_pop("qty").alias("_sd"))
    z = F.when(F.col("_sd") == 0, F.lit(0.0)).otherwise((F.col("qty") - F.col("_mu")) / F.col("_sd"))
    return panel.join(F.broadcast(stats), "period").select(*keys, "period", z.alias("z"))


def _month_statistics(panel: DataFrame, groups: list[str]) -> dict[tuple, dict[int, tuple[float, float]]]:
    """Mean and population deviation of each month with demand over all series of a group.

    Months in which a series has no entry count as 0 in both.
    """
    series = {tuple(row)[:-1]: row[-1] for row in panel.groupBy(*groups).agg(F.count(F.lit(1))).collect()}
    each = panel.select(*groups, F.explode("quantities").alias("month", "qty")).groupBy(*groups, "month")
    found: dict[tuple, dict[int, tuple[float, float]]] = {}
    for *group, month, some, mean, variance in each.agg(F.count("qty"), F.avg("qty"), F.var_pop("qty")).collect():
        n = series[tuple(group)]
        spread = some / n * (variance + mean ** 2 * (n - some) / n) if some else 0.0
        found.setdefault(tuple(group), {})[month.year * 12 + month.month - 1] = (some * mean / n if some else 0.0, spread ** 0.5)
    return found


def compact_profiles(panel: DataFrame, keys=SERIES_KEYS, group: str | None = None) -> DataFrame:
    """Each series of a compact panel with the z-scores of its months as the array ``zv``.

    With ``group``, a column before the keys, each group has its own means and deviations.
    """
    ship_package_with_tasks()
    columns = [*([group] if group else []), *keys]
    statistics = _month_statistics(panel, columns[:1] if group else [])

    def standardized(batches):
        for batch in batches:
            first, months, filled = month_matrix(batch)
            names = np.array(batch[group].to_pylist() if group else [None] * len(first), dtype=object)
            for name in set(names):
                rows = np.flatnonzero(names == name)
                start, n = first[rows[0]], months[rows[0]]
                known = statistics.get((name,) if group else (), {})
                mean, spread = np.array([known.get(int(m), (0.0, 0.0)) for m in range(start, start + n)]).T
                z = np.where(spread == 0, 0.0, (filled[rows, :n] - mean) / np.where(spread == 0, 1.0, spread))
                yield pa.RecordBatch.from_arrays([*(batch[c].take(pa.array(rows)) for c in columns), number_lists(z)], [*columns, "zv"])

    schema = ", ".join(f"`{c}` {panel.schema[c].dataType.simpleString()}" for c in columns)
    return panel.select(*columns, "quantities", "first", "last").mapInArrow(standardized, f"{schema}, zv array<double>")


def _signed_components(pc: np.ndarray) -> np.ndarray:
    """Sign each component (column) so its largest-magnitude entry is positive."""
    out = pc.copy()
    for j in range(out.shape[1]):
        col = out[:, j]
        if col[np.argmax(np.abs(col))] < 0:
            out[:, j] = -col
    return out


def _dot(arr: Column, weights: list[float]) -> Column:
    w = F.array(*[F.lit(float(x)) for x in weights])
    return F.aggregate(F.zip_with(arr, w, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)


def pca_projection(z_long: DataFrame, keys=SERIES_KEYS, k: int = N_COMPONENTS) -> DataFrame:
    """Scores of each series on the leading principal components (unwhitened).

    ``c = min(k, series, months)`` components of the sample covariance of
    the z matrix; ``pc2`` is null when fewer than two exist.
    """
    rows = z_long
    if "zv" not in z_long.columns:
        entries = F.array_sort(F.collect_list(F.struct("period", "z")))
        rows = materialize(z_long.groupBy(*keys).agg(entries.alias("_e"))
                           .select(*keys, F.col("_e")["z"].alias("zv")))
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("zv")).alias("m")).first()
    n_series, n_months = int(stats["n"] or 0), int(stats["m"] or 0)
    c = min(k, n_series, n_months)
    if c < 1 or n_series < 2:
        return rows.select(*keys, F.lit(0.0).alias("pc1"), F.lit(None).cast("double").alias("pc2"))
    model = PCA(k=c, inputCol="features").fit(rows.select(array_to_vector("zv").alias("features")))
    pc = _signed_components(model.pc.toArray())
    scores = [_dot(F.col("zv"), pc[:, j].tolist()) for j in range(c)]
    pc2 = scores[1] if c >= 2 else F.lit(None).cast("double")
    return rows.select(*keys, scores[0].alias("pc1"), pc2.alias("pc2"))


def _nearest(centroids: list[tuple[float, float]]) -> Column:
    """Index of the nearest centroid (exact squared distance, first on ties)."""
    best_i, best_d = F.lit(0), None
    for i, (cx, cy) in enumerate(centroids):
        d = (F.col("x") - cx) ** 2 + (F.col("y") - cy) ** 2
        if best_d is None:
            best_d = d
        else:
            best_i = F.when(d < best_d, F.lit(i)).otherwise(best_i)
            best_d = F.least(best_d, d)
    return best_i


def _nearest_distance(centroids) -> Column:
    """Squared distance of a point to the nearest of the centroids."""
    each = [(F.col("x") - x) ** 2 + (F.col("y") - y) ** 2 for x, y in centroids]
    return F.least(*each) if len(each) > 1 else each[0]


def kmeans_clusters(scores: DataFrame, keys=SERIES_KEYS, k: int = N_CLUSTERS, seed: int = SEED,
                    max_iter: int = 300, partitions: int | None = None) -> DataFrame:
    """Cluster the score points into ``min(k, distinct points)`` groups.

    MLlib k-means (k-means|| start, fixed seed, fixed range partitioning
    so the start does not depend on task placement) gives the start;
    Lloyd steps with exact distances then run to a fixed point, so each
    series ends nearest its own cluster's mean.  Cluster ids are numbered
    by each cluster's smallest (product, customer) member.
    """
    spark = scores.sparkSession
    partitions = partitions or max(1, spark.sparkContext.defaultParallelism)
    points = materialize(scores.select(*keys, F.col("pc1").alias("x"),
                                       F.coalesce(F.col("pc2"), F.lit(0.0)).alias("y"))
                         .repartitionByRange(partitions, *keys).sortWithinPartitions(*keys))
    # Every step reads the bare coordinates only, from memory where they fit.
    places = points.select("x", "y").persist(StorageLevel.MEMORY_AND_DISK)
    kk = places.distinct().limit(k).count()
    if kk <= 1:
        places.unpersist()
        return points.select(*keys, F.lit(0).alias("cluster"))
    fitted = KMeans(k=kk, seed=seed, maxIter=max_iter, featuresCol="f").fit(
        places.select(array_to_vector(F.array("x", "y")).alias("f")))
    centroids = [(float(c[0]), float(c[1])) for c in fitted.clusterCenters()]
    for _ in range(max_iter):
        means = {r["cluster"]: (r["mx"], r["my"]) for r in
                 places.select("x", "y", _nearest(centroids).alias("cluster")).groupBy("cluster").agg(F.avg("x").alias("mx"), F.avg("y").alias("my")).collect()}
        updated = [means[i] for i in sorted(means)]
        if len(updated) < kk:  # a cluster is missing: start it at the point farthest from its centre
            away = _nearest_distance(updated)
            far = places.select("x", "y", away.alias("away")).orderBy(F.desc("away"), "x", "y").first()
            updated.append((far["x"], far["y"]))
        # Sums differ in their last digits with the order of the tasks; a series that moves shows far above that.
        if len(updated) == len(centroids) and np.allclose(updated, centroids, rtol=1e-13, atol=1e-13):
            break
        centroids = updated
    else:
        warnings.warn(f"k-means still moved after {max_iter} steps; its clusters are not a fixed point")
    places.unpersist()
    assigned = points.select(*keys, _nearest(centroids).alias("cluster"))
    order = (assigned.groupBy("cluster").agg(F.min(F.struct(*keys)).alias("_first"))
             .withColumn("_id", (F.row_number().over(Window.orderBy("_first")) - 1).cast("int")))
    return (assigned.join(F.broadcast(order.select("cluster", "_id")), "cluster")
            .select(*keys, F.col("_id").alias("cluster")))


def segment_series(panel: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Standardize, project on two components and cluster every series of ``panel``."""
    return kmeans_clusters(pca_projection(standardize_profiles(panel, keys), keys), keys)
