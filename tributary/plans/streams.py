"""Streaming jobs run end to end over stored tables.

Each plan streams its input table through the streaming job, in arrival order
where the result depends on it, and returns the job's stored output read back
as a DataFrame. Slices, state and output lie in a fresh run folder under the
checkpoint root.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..operators import posts as post_ops
from ..operators import words as w
from ..schemas import POST_SCHEMA
from ..session import fresh_dir, listing_settings, scoped_conf
from ..sources import streams as src
from ..sources.tables import read_table, table_path
from ..streaming import jobs, maintenance, sinks

def _replay(spark, data_dir, table, ts, run, job):
    """Run ``job`` (a stream in, its started query out) over ``table`` in ``ts`` order.

    The table arrives slice by slice; each is drained as one micro-batch before
    the next, and the job goes on from its own checkpoint.
    """
    df = read_table(spark, data_dir, table)
    for _ in src.land_in_time_order(df, ts, f"{run}/source"):
        jobs.run_to_end(job(src.stream_files(spark, f"{run}/source", df.schema, files_per_trigger=None)))


def _urgent_rows(spark, data_dir, folder):
    """The urgent requests stored under ``folder``; none where no batch had any."""
    schema = post_ops.urgent_requests(read_table(spark, data_dir, "posts")).select(*post_ops.URGENT_COLUMNS).schema
    return sinks.stored_rows(spark, folder, schema)


def event_body_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line events decoded to text lines as they stream in."""
    run = fresh_dir(spark, "event_body_lines")
    events = src.stream_table(spark, table_path(data_dir, "line_events"))
    jobs.run_to_end(jobs.event_body_lines(events, f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out").select("event_id", "arrived_at", "value")


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running token totals over the line-event stream."""
    run = fresh_dir(spark, "running_word_count")
    lines = w.decode_lines(src.stream_table(spark, table_path(data_dir, "line_events")))
    jobs.run_to_end(jobs.running_word_count(lines, f"{run}/out", f"{run}/checkpoint"))
    return sinks.latest_published(spark, f"{run}/out").select("word", "count")


def windowed_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts in 10-second windows sliding every 5 seconds on arrival time."""
    run = fresh_dir(spark, "windowed_word_count")
    lines = w.decode_lines(src.stream_table(spark, table_path(data_dir, "line_events")))
    jobs.run_to_end(jobs.windowed_word_count(lines, f"{run}/out", f"{run}/checkpoint", "arrived_at"))
    return (sinks.latest_published(spark, f"{run}/out")
            .select("window_start", "window_end", "word", "count")
            .orderBy("window_start", "word"))


def windowed_word_count_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed 10-second windows of token counts, each emitted once."""
    run = fresh_dir(spark, "windowed_word_count_watermarked")
    _replay(spark, data_dir, "line_events", "arrived_at", run, lambda events: jobs.windowed_word_count_watermarked(
        w.decode_lines(events), f"{run}/out", f"{run}/checkpoint", "arrived_at"))
    return sinks.stored_rows(spark, f"{run}/out", "window_start timestamp, window_end timestamp, word string, count long")


def socket_windowed_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed word counts over arrival-stamped lines, shaped as a socket stream.

    A socket source yields ``(value, timestamp)``; the line events are
    brought to that shape and counted in 10-second windows sliding every 5
    seconds of arrival time. :func:`tributary.sources.streams.socket_lines`
    reads a live socket into the same shape.
    """
    run = fresh_dir(spark, "socket_windowed_word_count")
    stamped = src.stamped_lines(
        w.decode_lines(src.stream_table(spark, table_path(data_dir, "line_events"))), "value", "arrived_at")
    jobs.run_to_end(jobs.windowed_word_count(stamped, f"{run}/out", f"{run}/checkpoint", "timestamp"))
    return sinks.latest_published(spark, f"{run}/out").select("window_start", "window_end", "word", "count")


def batch_word_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts per one-second arrival batch, written as text folders."""
    run = fresh_dir(spark, "batch_word_count_files")
    _replay(spark, data_dir, "line_events", "arrived_at", run, lambda events: jobs.batch_word_count_files(
        w.decode_lines(events), f"{run}/text", f"{run}/table", f"{run}/checkpoint"))
    return sinks.stored_rows(spark, f"{run}/table", "batch long, word string, count long").select(
        F.timestamp_seconds("batch").alias("batch_start"), "word", "count")


def tracked_post_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked posts archived as JSON Lines in five-second batches."""
    run = fresh_dir(spark, "tracked_post_archive")
    _replay(spark, data_dir, "posts", "received_at", run, lambda posts: jobs.archive_posts(
        posts, f"{run}/archive", f"{run}/checkpoint"))
    schema = StructType(POST_SCHEMA.fields + [StructField("batch_id", LongType()), StructField("batch", LongType())])
    archived = sinks.stored_rows(spark, f"{run}/archive", schema, "json", timestampFormat=src.JSON_TIMESTAMP_FORMAT)
    return archived.select(F.timestamp_seconds(F.col("batch") * 5).alias("batch_start"),
                           "post_id", "received_at")


def hashtag_running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running token totals over #france posts."""
    run = fresh_dir(spark, "hashtag_running_word_count")
    posts = src.stream_table(spark, table_path(data_dir, "posts"))
    jobs.run_to_end(jobs.hashtag_running_word_count(posts, f"{run}/out", f"{run}/checkpoint"))
    return sinks.latest_published(spark, f"{run}/out").select("word", "count")


def post_sequence_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """#france posts numbered from 1 in arrival order, with annotation domains."""
    run = fresh_dir(spark, "post_sequence_log")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    _replay(spark, data_dir, "posts", "received_at", run, lambda posts: jobs.post_sequence_log(
        posts, f"{run}/out", f"{run}/state", f"{run}/checkpoint", parts=parts))
    return spark.read.parquet(f"{run}/out").select("seq", "post_id", "received_at", "text", "domains")


def urgent_blood_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Urgent blood requests, deduplicated per second, appended batch by batch."""
    run = fresh_dir(spark, "urgent_blood_requests")
    _replay(spark, data_dir, "posts", "received_at", run, lambda posts: jobs.urgent_blood_requests(
        posts, f"{run}/out", f"{run}/checkpoint"))
    return _urgent_rows(spark, data_dir, f"{run}/out")


def urgent_requests_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The urgent-request job, interrupted inside its second batch and restarted.

    The job is made to stop after writing half of that micro-batch's rows, then
    started anew on the same checkpoint and output table. The interrupted
    batch is re-run and overwrites its partial folder, so the final table
    equals an uninterrupted run.
    """
    run = fresh_dir(spark, "urgent_requests_restart")
    arrived = []

    def job(posts):
        arrived.append(posts)
        if len(arrived) == 2:
            try:
                jobs.run_to_end(jobs.urgent_blood_requests(posts, f"{run}/out", f"{run}/checkpoint", fail_in_batch=1))
            except StreamingQueryException as stop:
                if "stopped inside batch" not in str(stop):
                    raise
        return jobs.urgent_blood_requests(posts, f"{run}/out", f"{run}/checkpoint")

    _replay(spark, data_dir, "posts", "received_at", run, job)
    return _urgent_rows(spark, data_dir, f"{run}/out")


def tracked_posts_per_minute_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked posts per minute of creation, dropping rows over 10 minutes late."""
    run = fresh_dir(spark, "tracked_posts_per_minute_watermarked")
    _replay(spark, data_dir, "posts", "received_at", run, lambda posts: jobs.tracked_posts_per_minute_watermarked(
        posts, f"{run}/out", f"{run}/state", f"{run}/checkpoint"))
    return (spark.read.parquet(f"{run}/out").groupBy("window_start", "window_end")
            .agg(F.sum("posts").alias("posts")))


def posts_json_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts landed as JSON Lines per arrival second, read back as a typed stream."""
    run = fresh_dir(spark, "posts_json_landing")
    src.land_json_by_second(read_table(spark, data_dir, "posts"), "received_at", f"{run}/landing")
    with scoped_conf(spark, listing_settings(spark)):
        stream = src.stream_posts(spark, f"{run}/landing", files_per_trigger=1000)
        jobs.run_to_end(jobs.land_posts_stream(stream, f"{run}/table", f"{run}/checkpoint"))
    return spark.read.schema(POST_SCHEMA).parquet(f"{run}/table")


def posts_stored_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post once, although the feed delivers some again in later batches."""
    run = fresh_dir(spark, "posts_stored_once")
    _replay(spark, data_dir, "posts", "received_at", run, lambda posts: jobs.posts_stored_once(
        posts, f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out").select("post_id", "created_at", "received_at", "text")


def urgent_hashtag_trends(spark: SparkSession, data_dir: str, seconds: int = 300) -> DataFrame:
    """The ten most used hashtags of urgent blood requests per five minutes, and how each rose or fell."""
    run = fresh_dir(spark, "urgent_hashtag_trends")
    _replay(spark, data_dir, "posts", "received_at", run, lambda posts: jobs.urgent_hashtag_counts(
        posts, f"{run}/counts", f"{run}/checkpoint", seconds))
    counts = sinks.stored_rows(spark, f"{run}/counts", "window_start timestamp, hashtag string, posts long")
    return post_ops.hashtag_trends(counts, seconds)


def posting_sessions(spark: SparkSession, data_dir: str, seconds: int = 300) -> DataFrame:
    """Each author's sessions of activity, to spot accounts that flood the feed or repeat themselves."""
    run = fresh_dir(spark, "posting_sessions")
    _replay(spark, data_dir, "posts", "received_at", run, lambda posts: jobs.author_activity(
        posts, f"{run}/activity", f"{run}/checkpoint", seconds))
    return post_ops.sessions(sinks.stored_rows(
        spark, f"{run}/activity", "user_id long, slot long, text string, first timestamp, last timestamp, posts long"), seconds)


def streamed_product_revenue(spark: SparkSession, data_dir: str, files: int = 12) -> DataFrame:
    """Running revenue per product over sales that land as a folder of at least ``files`` files."""
    run = fresh_dir(spark, "streamed_product_revenue")
    sales = read_table(spark, data_dir, "product_sales").select("product_id", "num_pieces_sold")
    sales.repartition(max(files, spark.sparkContext.defaultParallelism)).write.parquet(f"{run}/sales")
    landed = src.stream_files(spark, f"{run}/sales", sales.schema, files_per_trigger=max(files, spark.sparkContext.defaultParallelism) // 3)
    jobs.run_to_end(jobs.product_revenue(landed, read_table(spark, data_dir, "products"), f"{run}/out", f"{run}/checkpoint"))
    return sinks.latest_published(spark, f"{run}/out").select("product_id", "product_name", "sales_count", "revenue")


def urgent_requests_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored urgent requests, one file per second with any, rewritten into one file per minute."""
    run = fresh_dir(spark, "urgent_requests_compaction")
    requests = urgent_blood_requests(spark, data_dir)
    sinks.one_file_each(requests.withColumn("second", F.unix_seconds("batch_start")), f"{run}/by_second", "second")
    spans = maintenance.compacted(spark, f"{run}/by_second", f"{run}/by_minute", requests.schema, "batch_start", 60)
    return spans.select(F.col("span_start").alias("minute_start"), F.col("rows").alias("requests"), "files_before", "files_after")
