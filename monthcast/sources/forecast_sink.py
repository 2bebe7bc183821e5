"""Forecast CSV export.

An export is one headed CSV file with the columns ``Fecha``,
``Producto_Descripcion``, ``Cliente_Descripcion``, ``Pronostico_Demanda``
and, when present, ``Cluster_Grupo``; rows sorted by product, customer
and date.  Each run writes its file aside and then puts it in the place of the
previous one in one step, so readers find a whole file at any time and a run
that fails leaves the old one.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column names of the exported CSV, in file order.
EXPORT_HEADER = {
    "period": "Fecha",
    "product": "Producto_Descripcion",
    "customer": "Cliente_Descripcion",
    "forecast": "Pronostico_Demanda",
    "cluster": "Cluster_Grupo",
}

EXPORT_FILE = "forecast.csv"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def new_run_id() -> str:
    """A sortable, unique id for one run's outputs."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"r{stamp}-{uuid.uuid4().hex[:8]}"


def write_forecast_csv(forecasts: DataFrame, folder: str) -> str | None:
    """Write ``forecasts`` as the one export in ``folder``, replacing the previous; return its path.

    Nothing is written (and None is returned) when there are no rows.  The
    rows are gathered into one sorted file, so they should be bounded, such
    as the forecasts of top series.  Pass stored or checkpointed rows, as
    they are read twice.
    """
    if forecasts.isEmpty():
        return None
    cols = [c for c in EXPORT_HEADER if c in forecasts.columns]
    out = forecasts.select(*[F.col(c).alias(EXPORT_HEADER[c]) for c in cols])
    order = [EXPORT_HEADER["product"], EXPORT_HEADER["customer"], EXPORT_HEADER["period"]]
    aside = f"{folder.rstrip('/')}/_writing-{new_run_id()}"
    out.repartition(1).sortWithinPartitions(*order).write.mode("errorifexists").options(**CSV_OPTIONS).csv(aside)
    target = f"{folder.rstrip('/')}/{EXPORT_FILE}"
    _replace_file(forecasts.sparkSession, aside, target)
    return target


def _replace_file(spark: SparkSession, aside: str, target: str) -> None:
    """Move the only part file of ``aside`` over ``target`` and remove what is left of ``aside``."""
    sc = spark.sparkContext
    hadoop, conf = sc._jvm.org.apache.hadoop.fs, sc._jsc.hadoopConfiguration()
    folder = hadoop.Path(aside)
    files = folder.getFileSystem(conf)
    part = files.globStatus(hadoop.Path(f"{aside}/part-*"))[0].getPath()
    rename = getattr(hadoop, "Options$Rename")
    how = sc._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    place = files.makeQualified(hadoop.Path(target))
    hadoop.FileContext.getFileContext(place.toUri(), conf).rename(files.makeQualified(part), place, how)
    files.delete(folder, True)


def read_forecast_csv(spark: SparkSession, path: str, with_cluster: bool = False) -> DataFrame:
    """Read an export written by :func:`write_forecast_csv` back into typed columns."""
    fields = [T.StructField("period", T.DateType()), T.StructField("product", T.StringType()),
              T.StructField("customer", T.StringType()), T.StructField("forecast", T.DoubleType())]
    if with_cluster:
        fields.append(T.StructField("cluster", T.IntegerType()))
    return spark.read.schema(T.StructType(fields)).options(**CSV_OPTIONS).csv(path)
