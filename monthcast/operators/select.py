"""Top products, top customers and the top-series filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.operators import SERIES_KEYS


def top_by_total(demand: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` values of ``key`` with the largest total quantity.

    Equal totals rank by the key in ascending code-point order (Spark
    compares strings by UTF-8 bytes, which is code-point order), so a tie
    at the cut goes to the smaller text.  ``orderBy().limit(n)`` plans as a
    per-partition top-n merged on one task, so only n rows per partition
    travel; the rank is then numbered over those n rows.
    """
    order = [F.desc("total_qty"), F.asc(key)]
    top = (demand.groupBy(key).agg(F.sum("qty").alias("total_qty"))
           .orderBy(*order).limit(n))
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_products(demand: DataFrame, n: int = 10, key: str = "product") -> DataFrame:
    """The ``n`` products with the largest all-time demand."""
    return top_by_total(demand, key, n)


def top_customers(demand: DataFrame, n: int = 5, key: str = "customer") -> DataFrame:
    """The ``n`` customers with the largest all-time demand over all products."""
    return top_by_total(demand, key, n)


def filter_top_series(demand: DataFrame, products: DataFrame, customers: DataFrame,
                      keys=SERIES_KEYS) -> DataFrame:
    """Rows whose product is a top product and whose customer a top customer.

    Both lists hold at most n rows, so broadcasting them is bounded; the
    two left-semi joins keep ``demand`` rows unchanged without a shuffle.
    """
    product_key, customer_key = keys
    return (demand.join(F.broadcast(products.select(product_key)), product_key, "left_semi")
            .join(F.broadcast(customers.select(customer_key)), customer_key, "left_semi")
            .select(*demand.columns))


def select_top_series(demand: DataFrame, n_products: int = 10, n_customers: int = 5,
                      keys=SERIES_KEYS) -> DataFrame:
    """Top filter with both lists ranked over all of ``demand``."""
    product_key, customer_key = keys
    return filter_top_series(demand, top_by_total(demand, product_key, n_products),
                             top_by_total(demand, customer_key, n_customers), keys)


def series_lookup(demand: DataFrame, product: str, customer: str,
                  keys=SERIES_KEYS) -> DataFrame:
    """One series by exact (code point by code point) key equality."""
    product_key, customer_key = keys
    return demand.where((F.col(product_key) == F.lit(product))
                        & (F.col(customer_key) == F.lit(customer)))


def select_top_series_of_groups(demand: DataFrame, group: str, n_products: int = 10, n_customers: int = 5,
                                keys=SERIES_KEYS) -> DataFrame:
    """The top filter with both lists ranked within each ``group``."""
    for key, n in zip(keys, (n_products, n_customers)):
        order = Window.partitionBy(group).orderBy(F.desc("total_qty"), F.asc(key))
        top = (demand.groupBy(group, key).agg(F.sum("qty").alias("total_qty"))
               .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n))
        kept = (demand if key == keys[0] else kept).join(top.select(group, key), [group, key], "left_semi")
    return kept.select(*demand.columns)
