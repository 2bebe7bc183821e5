"""Keep the monthly demand table current while order lines stream in.

Plan: file-stream source of order lines -> state with the loads of each
line -> amounts to add and to take back -> stream-static joins with
the product and customer masters -> ``foreachBatch`` adds the changed keys to
the demand table.

A line counts with its latest load, whichever batch brings it: when a later
load arrives, the amount of the earlier one is taken back.  Late lines are
keyed by their order month, so they update that month's total.

The table is a series of changes.  Each batch writes only the keys it changes
(``run=e<epoch>-<time>``), and now and then one version sums up all before it
(``...-all``).  A batch replayed after a failure writes its changes again
under a later name, and only the last of an epoch counts.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from monthcast.functions.columns import fill_missing_qty, month_start
from monthcast.plans.outputs import finished_versions
from monthcast.sources.tables import ORDER_LINES

DEMAND_KEYS = ["product", "customer", "period"]
COMPACT_EVERY = 16  # batches between two versions that sum up all changes

def demand_changes(lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Amounts to add per (product, customer, period), and the number of lines they stand for."""
    now = F.current_timestamp()  # one moment per batch, the same when a batch is repeated
    load = F.struct("loaded_ts", (-F.unix_micros(now)).alias("arrived"), "product_code", "customer_code",
                    month_start("order_ts").alias("period"), fill_missing_qty("qty_ordered").alias("qty"))
    latest = lines.select("line_id", load.alias("load")).groupBy("line_id").agg(F.collect_set("load").alias("loads")).select(
        F.array_max("loads").alias("after"),
        F.array_max(F.filter("loads", lambda x: x["arrived"] != -F.unix_micros(now))).alias("before"))
    # The latest load counts; the one that did so before this batch is taken back.
    changes = (latest.where(F.col("before").isNull() | (F.col("after") != F.col("before")))
               .select(F.explode(F.array(F.struct(F.col("after").alias("load"), F.lit(1).alias("sign")),
                                         F.struct(F.col("before").alias("load"), F.lit(-1).alias("sign")))).alias("c"))
               .select("c.load.product_code", "c.load.customer_code", "c.load.period",
                       (F.col("c.load.qty") * F.col("c.sign")).alias("qty"), F.col("c.sign").cast("long").alias("lines"))
               .where("period is not null"))
    prod = (products.where(F.col("description").isNotNull())
            .select("product_code", F.col("description").alias("product")))
    cust = (customers.where(F.col("description").isNotNull())
            .select("customer_code", F.col("description").alias("customer")))
    return changes.join(prod, "product_code").join(cust, "customer_code").select(*DEMAND_KEYS, "qty", "lines")


def _current_versions(spark: SparkSession, table_root: str) -> list[str]:
    """The newest sum of all changes and the last version of every later epoch."""
    last = {name.split("-")[0]: name for name in finished_versions(spark, table_root)}
    names = [last[epoch] for epoch in sorted(last)]
    sums = [i for i, name in enumerate(names) if name.endswith("-all")]
    return names[sums[-1] if sums else 0:]


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*DEMAND_KEYS).agg(F.sum("qty").alias("qty"), F.sum("lines").alias("lines"))


def _all_changes(spark: SparkSession, table_root: str, names: list[str]) -> DataFrame:
    return spark.read.parquet(*[f"{table_root}/{name}" for name in names])


def read_demand_table(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The streamed demand table, or None before the first batch."""
    names = _current_versions(spark, table_root)
    if not names:
        return None
    return _summed(_all_changes(spark, table_root, names)).where("lines > 0").drop("lines")


def upsert_batch(table_root: str):
    """foreachBatch function that adds a batch's changes to the demand table."""

    def apply(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        changes, kind = _summed(batch), ""
        if epoch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            earlier = [name for name in _current_versions(spark, table_root) if name < f"run=e{epoch_id:012d}"]
            if earlier:
                changes, kind = _summed(_all_changes(spark, table_root, earlier).unionByName(changes)).where("lines != 0"), "-all"
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        changes.write.mode("errorifexists").parquet(f"{table_root}/run=e{epoch_id:012d}-{stamp}{kind}")

    return apply


def start_demand_stream(spark: SparkSession, source_folder: str, products: DataFrame,
                        customers: DataFrame, table_root: str, checkpoint_location: str,
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start the stream over Parquet order-line files arriving in ``source_folder``.

    Set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB
    provider to keep the lines' latest loads on disk instead of in memory.
    """
    reader = spark.readStream.schema(ORDER_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.option("recursiveFileLookup", "true").parquet(source_folder)
    writer = (demand_changes(lines, products, customers).writeStream
              .outputMode("update")
              .option("checkpointLocation", checkpoint_location)
              .foreachBatch(upsert_batch(table_root)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
