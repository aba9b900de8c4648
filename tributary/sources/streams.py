"""Streaming sources: file streams, replayed tables, socket lines, landed JSON.

Jobs take a streaming DataFrame and never care where it came from. For a
stored table, :func:`stream_table` reads the rows in any order, and
:func:`land_in_time_order` lands them slice by slice in arrival order, each
slice holding whole spans of ``align_seconds``. A job that drains each slice
before the next lands never splits a one-second (or five-second) arrival batch.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..functions.keys import epoch_bucket
from ..session import fresh_dir

# JSON timestamps keep microseconds (the default text keeps milliseconds).
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def stream_files(spark: SparkSession, folder: str, schema: StructType, fmt: str = "parquet",
                 files_per_trigger: int | None = 1, glob: str | None = None) -> DataFrame:
    """A file-stream source over ``folder`` with a declared schema.

    Files are taken oldest first; ``files_per_trigger`` bounds each
    micro-batch. ``glob`` restricts the files read (a single stored table in a
    folder of tables, for example).
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if fmt == "json":
        reader = reader.option("timestampFormat", JSON_TIMESTAMP_FORMAT)
    return reader.load(folder)


def stream_posts(spark: SparkSession, folder: str, files_per_trigger: int | None = 1000) -> DataFrame:
    """Landed JSON Lines posts as a stream with the declared nested post schema."""
    from ..schemas import POST_SCHEMA
    return stream_files(spark, folder, POST_SCHEMA, "json", files_per_trigger)


def stream_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Read a stored Parquet table, one file or a folder of files, as a stream.

    A drained job gets the whole table as one micro-batch.
    """
    schema = spark.read.parquet(table_path).schema
    path = table_path.rstrip("/")
    # A pattern that matches only the table itself: a plain path would have to be a folder.
    return stream_files(spark, f"{path[:-1]}[{path[-1]}]", schema, "parquet", None)


def land_in_time_order(df: DataFrame, ts: str, folder: str, slices: int = 4,
                       align_seconds: int = 60, rows_per_slice: int = 50_000_000) -> Iterator[int]:
    """Add ``df`` to a new ``folder`` in at least ``slices`` slices in ``ts`` order, cut at aligned spans.

    Each slice covers a contiguous time range whose edges are multiples of
    ``align_seconds`` since the epoch, so every arrival batch of that length
    or shorter lies in one of them. One pass over ``df`` deals its rows to the
    slices, whose number grows with the table; each is then read once. Rows without
    a time are left out: they never arrive. Yields each slice's number once it has
    landed, and lands the next when asked to go on. A table without rows lands as one
    empty slice.
    """
    span = df.agg(F.min(ts).alias("lo"), F.max(ts).alias("hi"), F.count(ts).alias("n")).first()
    if span.lo is None:
        df.limit(0).write.parquet(folder)
        yield 0
        return
    slices = max(slices, -(-span.n // rows_per_slice))
    lo = int(span.lo.timestamp()) // align_seconds * align_seconds
    hi = (int(span.hi.timestamp()) // align_seconds + 1) * align_seconds
    step = max(1, -(-((hi - lo) // align_seconds) // slices)) * align_seconds
    waiting = fresh_dir(df.sparkSession, "slices")
    number = F.floor((F.unix_seconds(ts) - lo) / step).alias("number")
    (df.filter(F.col(ts).isNotNull()).select(F.struct("*").alias("row"), number)
     .write.partitionBy("number").parquet(waiting))
    for i in range(-(-(hi - lo) // step)):
        part = df.sparkSession.read.schema(StructType([StructField("row", df.schema), StructField("number", LongType())])).parquet(waiting)
        part.where(F.col("number") == i).select("row.*").write.mode("append").parquet(folder)
        yield i


def land_json_by_second(df: DataFrame, ts: str, folder: str) -> None:
    """Write ``df`` as JSON Lines, one file per whole UTC second of ``ts``.

    Rows are hash-partitioned by their second into a fixed number of tasks, so
    each second's file is written by one task and the files are written in
    parallel; folders are named ``second=<epoch seconds>``.
    """
    second = F.unix_seconds(epoch_bucket(ts, 1))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.withColumn("second", second).repartition(parts, "second")
     .write.option("timestampFormat", JSON_TIMESTAMP_FORMAT)
     .partitionBy("second").json(folder))


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a TCP socket, each stamped with its arrival time.

    Spark's socket client keeps no offsets, so it suits demos only; the same
    ``(value, timestamp)`` shape comes from any stamped line table via
    :func:`stamped_lines`.
    """
    return (spark.readStream.format("socket").option("host", host).option("port", port)
            .option("includeTimestamp", True).load())


def stamped_lines(df: DataFrame, value: str, ts: str) -> DataFrame:
    """The ``(value, timestamp)`` shape of a socket stream from any line table."""
    return df.select(F.col(value).alias("value"), F.col(ts).alias("timestamp"))
