"""Global order without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import fresh_dir


def in_ranges(df: DataFrame, parts: int, *order: Column) -> DataFrame:
    """``df`` range-partitioned on ``order``, with the range number ``_part``.

    Spark picks range borders by sampling, so partitioning twice can give
    different ranges. The rows are written once, and every later pass reads the
    same range numbers.
    """
    path = fresh_dir(df.sparkSession, "ranges")
    ranged = df.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id())
    ranged.write.parquet(path)
    return df.sparkSession.read.schema(ranged.schema).parquet(path)


def number_rows(df: DataFrame, order: list[Column], parts: int, start=0, name: str = "seq") -> DataFrame:
    """Number rows 1, 2, 3, ... (plus ``start``) in ``order`` across the whole frame.

    Rows are range-partitioned on ``order``; each partition numbers its own
    rows and adds the count of all rows in earlier partitions (one small row
    per partition), so no task ever holds more than its own range. ``start``
    may be an int or a Column (a scalar subquery, say).
    """
    ranged = in_ranges(df, parts, *order)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_o")))
    inside = Window.partitionBy("_part").orderBy(*order)
    base = start if isinstance(start, Column) else F.lit(start)
    numbered = ranged.withColumn("_r", F.row_number().over(inside)).join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, (base + F.col("_o") + F.col("_r")).cast("long")).drop(
        "_part", "_o", "_r")


def running_totals(df: DataFrame, order: list[Column], parts: int, sums: list[str], within: tuple[str, ...] = ()) -> DataFrame:
    """Add ``cum_<column>`` for each of ``sums``: its total over all rows up to this one in ``order``.

    With ``within``, totals start anew for every value of those columns, and ``order``
    must begin with them. Each range of rows is summed by itself, then adds what earlier ranges
    hold (one small row per range and group), so a large group is no single task's work.
    """
    ranged = in_ranges(df, parts, *order)
    before = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_part", *within).agg(*[F.sum(s).alias(f"_t_{s}") for s in sums])
    offsets = totals.select("_part", *within, *[F.coalesce(F.sum(f"_t_{s}").over(before), F.lit(0)).alias(f"_o_{s}") for s in sums])
    inside = Window.partitionBy("_part", *within).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = ranged.select("*", *[F.sum(s).over(inside).alias(f"_r_{s}") for s in sums])
    return running.join(offsets, ["_part", *within]).select(
        *[F.col(c) for c in df.columns], *[(F.col(f"_r_{s}") + F.col(f"_o_{s}")).alias(f"cum_{s}") for s in sums])
