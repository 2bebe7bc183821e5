"""Explicit schemas and readers for the input tables.

Reading with a declared schema means no inference pass over the data and a
fixed schema for every downstream operator; the Parquet scan still prunes
columns and takes pushed-down filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDER_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("order_no", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("order_ts", T.TimestampNTZType()),
    T.StructField("loaded_ts", T.TimestampNTZType()),
    T.StructField("customer_code", T.StringType()),
    T.StructField("product_code", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("qty_ordered", T.DoubleType()),
    T.StructField("qty_billed", T.DoubleType()),
    T.StructField("line_note", T.StringType()),
])

PRODUCT_MASTER = T.StructType([
    T.StructField("product_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("launch_date", T.DateType()),
    T.StructField("active", T.BooleanType()),
])

CUSTOMER_ACCOUNTS = T.StructType([
    T.StructField("customer_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("created_date", T.DateType()),
])

HISTORY_CSV_LINES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("received_ts", T.TimestampNTZType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("raw", T.BinaryType()),
])

FORECAST_CSV_LINES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("exported_ts", T.TimestampNTZType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("raw", T.BinaryType()),
])

HOLIDAY_CALENDAR = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("holiday_date", T.DateType()),
    T.StructField("holiday_name", T.StringType()),
])

SCHEMAS = {
    "order_lines": ORDER_LINES,
    "product_master": PRODUCT_MASTER,
    "customer_accounts": CUSTOMER_ACCOUNTS,
    "history_csv_lines": HISTORY_CSV_LINES,
    "forecast_csv_lines": FORECAST_CSV_LINES,
    "holiday_calendar": HOLIDAY_CALENDAR,
}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one Parquet table (file or folder) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class TableSet:
    """The input tables of one data folder, read lazily by name.

    ``TableSet(spark, folder)`` reads ``<folder>/<name>.parquet``.  Each
    table is read once per TableSet, so a plan that uses a table twice
    shares one scan definition (Spark may still reuse the exchange).
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, f"{self.folder}/{name}.parquet", name)
        return self._cache[name]
