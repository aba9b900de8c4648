"""Upkeep of stored stream output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import epoch_bucket
from . import sinks


def _per_span(spark: SparkSession, folder: str, schema, ts: str, seconds: int) -> DataFrame:
    """Rows, files and a checksum of the rows for each span of time."""
    rows = sinks.stored_rows(spark, folder, schema)
    content = F.xxhash64(*[F.col(c) for c in rows.columns])
    return (rows.select(epoch_bucket(ts, seconds).alias("span_start"), F.input_file_name().alias("file"), content.alias("content"))
            .groupBy("span_start", "file").agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("content").cast("decimal(38, 0)")).alias("sum"))
            .groupBy("span_start").agg(F.sum("rows").alias("rows"), F.count("file").alias("files"), F.sum("sum").alias("sum")))


def compacted(spark: SparkSession, source: str, target: str, schema, ts: str, seconds: int) -> DataFrame:
    """Rewrite the files under ``source`` into one file per span of ``seconds`` under the new folder ``target``.

    Returns span_start, rows, files_before and files_after. Both folders are read back:
    a span whose rows differ, by number or checksum, fails the job. The source is left
    for its readers; drop it once they have moved to the target.
    """
    rows = sinks.stored_rows(spark, source, schema)
    sinks.one_file_each(rows.withColumn("span", F.unix_seconds(epoch_bucket(ts, seconds))), target, "span")
    before, after = (_per_span(spark, folder, schema, ts, seconds) for folder in (source, target))
    both = before.join(after.select("span_start", *[F.col(c).alias(f"new_{c}") for c in ("rows", "files", "sum")]), "span_start", "full").checkpoint()
    changed = both.where(~(F.col("rows").eqNullSafe(F.col("new_rows")) & F.col("sum").eqNullSafe(F.col("new_sum"))))
    if not changed.isEmpty():
        raise RuntimeError(f"rewriting {source} changed rows, first in {changed.first()}")
    return both.select("span_start", "rows", F.col("files").alias("files_before"), F.col("new_files").alias("files_after"))
