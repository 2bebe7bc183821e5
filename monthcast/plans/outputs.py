"""Where jobs write: versioned output folders under a shared location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthcast.session import checkpoint_dir
from monthcast.sources.forecast_sink import new_run_id


def shared_scratch(spark: SparkSession, name: str) -> str:
    """A new folder for ``name`` under the cluster's shared checkpoint folder.

    Jobs that must write and read back (exports, ledgers) use it when the
    caller gives no output folder.  It is never a machine-local path: the
    folder comes from ``spark.checkpoint.dir``.
    """
    root = checkpoint_dir(spark)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; pass an output folder "
                           "or set it to a shared folder")
    return f"{root.rstrip('/')}/{name}/{new_run_id()}"


def write_version(df: DataFrame, root: str, run_id: str | None = None,
                  fmt: str = "parquet") -> str:
    """Write ``df`` as a new version ``run=<id>`` under ``root`` and return the path.

    Earlier versions are kept; readers take the newest (:func:`read_current`).
    """
    path = f"{root.rstrip('/')}/run={run_id or new_run_id()}"
    df.write.mode("errorifexists").format(fmt).save(path)
    return path


def finished_versions(spark: SparkSession, root: str) -> list[str]:
    """Names (``run=<id>``) of the versions under ``root`` that were written to the end.

    Spark puts ``_SUCCESS`` into a folder last, so a write that stopped
    half-way does not count.  A missing ``root`` has no versions; any other
    trouble with the storage is raised, never taken for an empty table.
    """
    jvm = spark.sparkContext._jvm
    marks = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/run=*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(status.getPath().getParent().getName() for status in found or [])


def read_versions(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame | None:
    """All finished versions with their ``run``, or None before the first."""
    names = finished_versions(spark, root)
    if not names:
        return None
    root = root.rstrip("/")
    return spark.read.format(fmt).option("basePath", root).load([f"{root}/{name}" for name in names])


def read_current(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame | None:
    """The newest finished version written by :func:`write_version`, or None before the first."""
    names = finished_versions(spark, root)
    return spark.read.format(fmt).load(f"{root.rstrip('/')}/{names[-1]}") if names else None
