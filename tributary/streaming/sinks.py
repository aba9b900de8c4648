"""Micro-batch sinks that a retried batch cannot duplicate.

Each batch writes into folders keyed by its batch id (or by a key derived
from the data), with dynamic partition overwrite, so re-running a batch after
a failure replaces exactly what that batch wrote before.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import listing_settings, scoped_conf


def replace_table(df: DataFrame, path: str, by: str) -> None:
    """Store ``df`` under ``path`` with a folder for each value of ``by``, in place of what was there.

    Adaptive execution deals the rows by value, splits large values over several
    files and writes small ones with one, so one busy day is no single task's work.
    """
    (df.hint("rebalance", F.col(by)).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(by).parquet(path))


def one_file_each(df: DataFrame, path: str, by: str) -> None:
    """Store ``df`` under a new ``path`` with one folder, holding one file, for each value of ``by``."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df.repartition(parts, by).write.option("maxRecordsPerFile", 0).partitionBy(by).parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet",
                options: dict | None = None) -> None:
    """Store one micro-batch as ``path/batch_id=<id>`` (a retry overwrites it).

    The folder is written directly, so the rows keep the order ``df`` gives
    them; readers of ``path`` see ``batch_id`` as a partition column.
    """
    writer = df.write.mode("overwrite").format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(f"{path}/batch_id={batch_id}")


def stored_rows(spark, path: str, schema, fmt: str = "parquet", **options) -> DataFrame:
    """The rows stored under ``path``, as ``schema`` declares them; none where nothing has been stored yet."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    try:
        with scoped_conf(spark, listing_settings(spark)):
            return spark.read.schema(schema).options(**options).format(fmt).load(path).select(*schema.names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def state_before(spark, path: str, batch_id: int, schema: str) -> DataFrame:
    """What :func:`write_batch` stored for the batch just before; nothing for the first."""
    return stored_rows(spark, f"{path}/batch_id={batch_id - 1}", schema)


def publish_complete(path: str):
    """A ``foreachBatch`` function that republishes the whole result table.

    Each trigger's full result goes to ``path/batch_id=<id>``; readers take
    the highest id (see :func:`latest_published`).
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)
    return sink


def latest_published(spark, path: str) -> DataFrame:
    """The most recent complete result written by :func:`publish_complete`."""
    table = spark.read.parquet(path)
    last = table.agg(F.max("batch_id")).first()[0]
    return table.filter(F.col("batch_id") == F.lit(last)).drop("batch_id")


def sink_stream(sdf: DataFrame, checkpoint: str, mode: str = "complete", fmt: str = "console",
                trigger: dict | None = None, options: dict | None = None):
    """Start ``sdf`` into a built-in sink (console, memory, parquet, json, ...).

    Complete mode republishes the whole result each trigger; append mode
    publishes only new rows (file sinks accept append only).
    """
    writer = sdf.writeStream.outputMode(mode).format(fmt).option("checkpointLocation", checkpoint)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
