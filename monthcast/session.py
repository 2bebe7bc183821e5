"""Session helpers: recommended settings and lineage cutting."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the library relies on.  Adaptive execution re-plans joins and
# shuffle sizes at runtime; UTC keeps month arithmetic identical on every
# executor; Arrow carries packed series to the model kernels.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "monthcast",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    Expensive stages (model fits) must not be recomputed by every later
    action, and a lost executor must not force a refit of everything
    upstream.  With ``spark.checkpoint.dir`` set, the result is written to
    that shared folder (reliable checkpoint).  Without it, the result is
    persisted to memory and disk, which still survives executor loss by
    recomputation from lineage.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if folder:
        sc = spark.sparkContext
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def ship_package_with_tasks() -> None:
    """Pickle this package's code by value, so Python workers need not import it.

    Executors then run the kernels (and plug-in models defined in this
    package) without the package being installed on the cluster.
    """
    import monthcast
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(monthcast)
