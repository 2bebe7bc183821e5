"""Jobs that segment series and keep their scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthcast.operators import segment
from monthcast.operators.demand import monthly_demand
from monthcast.operators.group_segment import dense_groups, segment_groups
from monthcast.plans.order_jobs import order_lines_to_demand
from monthcast.session import materialize
from monthcast.sources.tables import TableSet


def segment_series_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Principal-component scores and cluster of every dense series, to chart the segments."""
    scores = materialize(segment.pca_projection(segment.standardize_profiles(order_lines_to_demand(spark, folder, compact=True))))
    return scores.join(segment.kmeans_clusters(scores), ["product", "customer"]).select("product", "customer", "pc1", "pc2", "cluster")


def family_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Scores and cluster of every series within its product family.

    Families are segmented on their own, so those with large volumes do not
    decide the groups of the others.
    """
    tables = TableSet(spark, folder)
    demand = monthly_demand(tables.order_lines, tables.product_master, tables.customer_accounts, group="family")
    return segment_groups(dense_groups(demand, "family", compact=True), "family")
