"""Segment the series of many groups at once, each group on its own.

Every step works on all groups in one job: the months are standardized per
group, principal components come from one small matrix per group, and the
k-means centres are a table with one row per group, which all groups' points
are compared with and moved by together.  So the number of Spark jobs does not
grow with the groups, and no group has to fit into one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthcast.operators import SERIES_KEYS
from monthcast.operators.panel import is_compact, series_months
from monthcast.operators.segment import N_CLUSTERS, _signed_components, compact_profiles
from monthcast.session import materialize, ship_package_with_tasks

PARTS = 32  # partial matrices of a group are added up in as many tasks first


def dense_groups(demand: DataFrame, group: str, keys=SERIES_KEYS, calendar_from: DataFrame | None = None,
                 compact: bool = False) -> DataFrame:
    """Every series over each month from its group's earliest to its latest, 0 where it has none.

    ``calendar_from`` (default: ``demand``) sets the months; pass the whole
    demand there when ``demand`` is a filtered part of it.  With ``compact``
    there is one row per series with its quantities by month.
    """
    if compact:
        series = materialize(series_months(demand, [group, *keys]))
        months = series if calendar_from is None else calendar_from.select(group, F.col("period").alias("_lo"), F.col("period").alias("_hi"))
        span = months.groupBy(group).agg(F.min("_lo").alias("_a"), F.max("_hi").alias("_b"))
        return series.join(F.broadcast(span), group).select(
            group, *keys, F.col("_m").alias("quantities"), F.col("_a").alias("first"), F.col("_b").alias("last"))
    span = (calendar_from if calendar_from is not None else demand).groupBy(group).agg(F.min("period").alias("_a"), F.max("period").alias("_b"))
    months = F.explode(F.sequence("_a", "_b", F.expr("interval 1 month"))).alias("period")
    series = demand.select(group, *keys).distinct().join(span, group).select(group, *keys, months)
    return series.join(demand, [group, *keys, "period"], "left").na.fill(0.0, ["qty"]).select(group, *keys, "period", "qty")


def _components(profiles: DataFrame, group: str) -> DataFrame:
    """The two leading principal components of each group, as far as it has them."""
    ship_package_with_tasks()
    kind = profiles.schema[group].dataType.simpleString()

    def products(batches):
        for batch in batches:
            part = TaskContext.get().partitionId() % PARTS
            rows = [(name, part, len(some), (m := np.stack(some["z"].to_numpy())).T @ m)
                    for name, some in batch.groupby(group, sort=False)]
            yield pd.DataFrame([(*row[:3], row[3].tobytes()) for row in rows], columns=[group, "part", "n", "product"])

    def added(some: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(p) for p in some["product"])
        return pd.DataFrame({group: some[group].iloc[:1], "part": 0, "n": [some["n"].sum()], "product": [total.tobytes()]})

    def leading(some: pd.DataFrame) -> pd.DataFrame:
        whole = added(some)
        matrix = np.frombuffer(whole["product"].iloc[0])
        months, n = int(len(matrix) ** 0.5), int(whole["n"].iloc[0])
        _, vectors = np.linalg.eigh(matrix.reshape(months, months) / max(n - 1, 1))
        found = _signed_components(vectors[:, ::-1][:, :min(2, n, months)]) if n > 1 else np.zeros((months, 1))
        return pd.DataFrame({group: whole[group], "components": [found.T.tolist()]})

    schema = f"`{group}` {kind}, part int, n long, product binary"
    parts = profiles.select(group, "z").mapInPandas(products, schema).groupBy(group, "part").applyInPandas(added, schema)
    return parts.groupBy(group).applyInPandas(leading, f"`{group}` {kind}, components array<array<double>>")


def _distance(centre) -> Column:
    return (F.col("pc1") - centre["x"]) ** 2 + (F.col("_y") - centre["y"]) ** 2


def _clusters(points: DataFrame, group: str, keys, k: int, steps: int) -> DataFrame:
    """k-means from far-apart points until no centre of any group moves.

    Centres are one row per group, so they go to the points, which stay where
    they are; the steps read the bare coordinates, from memory where they fit.
    """
    series, points = points, points.select(group, "pc1", "_y").persist(StorageLevel.MEMORY_AND_DISK)
    here = F.struct(F.col("pc1").alias("x"), F.col("_y").alias("y"))
    centres = materialize(points.groupBy(group).agg(F.array(F.max_by(here, F.struct(
        (F.col("pc1") ** 2 + F.col("_y") ** 2).alias("far"), here.alias("at")))).alias("centres")))
    nearest = F.array_min(F.transform("centres", lambda c, i: F.struct(_distance(c).alias("far"), i.alias("cluster"))))
    for _ in range(k - 1):
        away = points.join(F.broadcast(centres), group).withColumn("near", nearest)
        centres = materialize(away.groupBy(group).agg(
            F.any_value("centres").alias("centres"), F.max(F.struct(F.col("near.far").alias("far"), here.alias("at"))).alias("next"))
            .select(group, F.when(F.col("next.far") > 0, F.concat("centres", F.array("next.at"))).otherwise(F.col("centres")).alias("centres")))
    for _ in range(steps):
        placed = points.join(F.broadcast(centres), group).withColumn("near", nearest)
        moved = (placed.groupBy(group, "near.cluster").agg(
            F.struct(F.avg("pc1").alias("x"), F.avg("_y").alias("y")).alias("centre"), F.any_value("centres").alias("before"),
            F.max(F.struct(F.col("near.far").alias("far"), here.alias("at"))).alias("farthest"))
            .groupBy(group).agg(F.array_sort(F.collect_list(F.struct("cluster", "centre")))["centre"].alias("means"),
                                F.any_value("before").alias("before"), F.max("farthest").alias("farthest")))
        # A centre that lost all its points starts again at the point farthest from any.
        lost = F.size("means") < F.size("before")
        moved = materialize(moved.select(group, "before", F.when(lost, F.concat("means", F.array("farthest.at")))
                                         .otherwise(F.col("means")).alias("centres")))
        centres = moved.select(group, "centres")
        still = F.forall(F.zip_with("centres", "before", lambda a, b: (F.abs(a["x"] - b["x"]) <= 1e-12) & (F.abs(a["y"] - b["y"]) <= 1e-12)), lambda x: x)
        if moved.where(~still | (F.size("centres") != F.size("before"))).isEmpty():
            break
    points.unpersist()
    return series.join(F.broadcast(centres), group).select(group, *keys, "pc1", "pc2", nearest["cluster"].alias("_cluster"))


def segment_groups(panel: DataFrame, group: str, keys=SERIES_KEYS, k: int = N_CLUSTERS, steps: int = 300) -> DataFrame:
    """Scores and cluster of every series, each ``group`` segmented on its own.

    ``panel`` has every series of a group over the same months, as from
    :func:`dense_groups`; ``group`` is not null.  Columns: group, keys, pc1,
    pc2 (null when the group has only one component) and cluster, numbered
    from 0 by each cluster's smallest series.  A group has at most ``k``
    clusters and no more than different score points.
    """
    if not is_compact(panel):
        panel = dense_groups(panel, group, keys, compact=True)
    profiles = compact_profiles(panel, keys, group).withColumnRenamed("zv", "z")

    def score(i):
        weights = F.get("components", F.lit(i))
        return F.when(weights.isNotNull(), F.aggregate(F.zip_with("z", weights, lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x))

    points = materialize(profiles.join(F.broadcast(materialize(_components(profiles, group))), group).select(group, *keys, score(0).alias("pc1"), score(1).alias("pc2"))
                         .withColumn("_y", F.coalesce("pc2", F.lit(0.0))))
    placed = materialize(_clusters(points, group, keys, k, steps))
    numbers = (placed.groupBy(group, "_cluster").agg(F.min(F.struct(*keys)).alias("_first"))
               .withColumn("cluster", (F.row_number().over(Window.partitionBy(group).orderBy("_first")) - 1).cast("int")))
    return placed.join(F.broadcast(numbers), [group, "_cluster"]).select(group, *keys, "pc1", "pc2", "cluster")
