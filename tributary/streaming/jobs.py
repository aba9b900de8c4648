"""Structured Streaming jobs.

Each job takes a streaming DataFrame, output folders and a checkpoint folder,
and returns the started ``StreamingQuery``. ``trigger`` defaults to
``availableNow`` (drain what is there, then stop); a long-running deployment
passes e.g. ``{"processingTime": "1 second"}``.

Arrival batches (one second of ``received_at`` or ``arrived_at``, or five
seconds for the archive) are keys computed from the data, not the engine's
trigger boundaries. A micro-batch may carry many arrival batches, provided a
source never splits one (see :func:`tributary.sources.streams.land_in_time_order`),
and the results are the same as with one micro-batch per second, at a small
fraction of the per-trigger overhead. What must carry across micro-batches
(sequence offsets, the watermark) is read back from the stored output of
earlier batch ids, never from driver variables, so a retried batch
recomputes the same answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from ..functions import posts as pf
from ..functions.keys import epoch_bucket
from ..operators import posts as post_ops
from ..operators import sales as sale_ops
from ..operators import words as w
from ..operators.ordering import number_rows
from ..session import scoped_conf
from ..sources.streams import JSON_TIMESTAMP_FORMAT
from . import sinks

DRAIN = {"availableNow": True}
# State that outgrows the executors' memory lies on their disks, and its changes in the checkpoint.
DISK_STATE = {"spark.sql.streaming.stateStore.providerClass":
              "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


def _start(df_writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return (df_writer.option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DRAIN)).start())


def _each_batch(fn):
    """Run ``fn(batch, batch_id)`` on a persisted micro-batch."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            fn(batch, batch_id)
        finally:
            batch.unpersist()
    return run


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a draining query to finish; a failed batch raises here."""
    query.awaitTermination()


# ---- lines -----------------------------------------------------------------------

def event_body_lines(events: DataFrame, out: str, checkpoint: str, preview: int = 3,
                     trigger: dict | None = None) -> StreamingQuery:
    """Decode binary event bodies into text lines as they arrive.

    Every micro-batch is stored under ``out/batch_id=<id>``. Of each second's
    arrivals the first ``preview`` lines are printed, as a console sink would.
    """
    lines = w.decode_lines(events)

    def sink(batch, batch_id):
        sinks.write_batch(batch, out, batch_id)
        second = F.unix_seconds("arrived_at").alias("second")
        in_order = Window.partitionBy("second").orderBy("event_id")
        shown = (batch.select(second, "event_id", "value").withColumn("place", F.row_number().over(in_order))
                 .where(F.col("place") <= preview).orderBy("second", "place"))
        for row in shown.select(F.timestamp_seconds("second").alias("at"), "place", "value").toLocalIterator():
            if row.place == 1:
                print(f"--- {row.at}")
            print(row.value)
    return _start(lines.writeStream.foreachBatch(_each_batch(sink)), checkpoint, trigger)


def running_word_count(lines: DataFrame, out: str, checkpoint: str, value: str = "value",
                       trigger: dict | None = None) -> StreamingQuery:
    """Running token totals since the start, republished whole on each trigger."""
    counts = w.word_count(w.words(lines, value))
    return _start(counts.writeStream.outputMode("complete")
                  .foreachBatch(sinks.publish_complete(out)), checkpoint, trigger)


def windowed_word_count(lines: DataFrame, out: str, checkpoint: str, ts: str, value: str = "value",
                        size: str = "10 seconds", slide: str = "5 seconds",
                        trigger: dict | None = None) -> StreamingQuery:
    """Token counts per sliding window of ``ts``, whole result on each trigger.

    No watermark: every row counts and state grows with the number of
    windows; use :func:`windowed_word_count_watermarked` for unbounded runs.
    """
    counts = w.flatten_window(w.windowed_word_count(w.words(lines, value, keep=(ts,)), ts, size, slide),
                              "word", "count")
    return _start(counts.writeStream.outputMode("complete")
                  .foreachBatch(sinks.publish_complete(out)), checkpoint, trigger)


def windowed_word_count_watermarked(lines: DataFrame, out: str, checkpoint: str, ts: str,
                                    value: str = "value", delay: str = "10 seconds",
                                    size: str = "10 seconds", slide: str = "5 seconds",
                                    trigger: dict | None = None) -> StreamingQuery:
    """Sliding-window token counts, each window appended once when it closes.

    The watermark (latest ``ts`` seen minus ``delay``) evicts closed windows
    from state, so memory stays bounded however long the stream runs.
    """
    tokens = w.words(lines, value, keep=(ts,)).withWatermark(ts, delay)
    counts = w.flatten_window(w.windowed_word_count(tokens, ts, size, slide), "word", "count")
    return _start(counts.writeStream.outputMode("append").format("parquet").option("path", out),
                  checkpoint, trigger)


def batch_word_count_files(lines: DataFrame, text_out: str, table_out: str, checkpoint: str,
                           ts: str = "arrived_at", value: str = "value", seconds: int = 1,
                           trigger: dict | None = None) -> StreamingQuery:
    """Token counts per arrival batch, with no state carried between batches.

    Each arrival batch gets its own text folder ``batch=<epoch seconds>``
    holding ``(word,n)`` lines, inside the folder of the micro-batch that
    carried it (``batch_id=<id>``); the same counts are kept as a typed table.
    A retried micro-batch overwrites exactly its own folder.
    """
    keyed = lines.select(F.unix_seconds(epoch_bucket(ts, seconds)).alias("batch"), value)

    def sink(batch, batch_id):
        counts = w.word_count(w.words(batch, value, keep=("batch",), trimmed=True), "batch").persist()
        parts = int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        lines_out = (counts.repartition(parts, "batch")
                     .select(F.format_string("(%s,%d)", "word", "count").alias("value"), "batch"))
        (lines_out.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("batch").text(f"{text_out}/batch_id={batch_id}"))
        sinks.write_batch(counts, table_out, batch_id)
        counts.unpersist()
    return _start(keyed.writeStream.foreachBatch(_each_batch(sink)), checkpoint, trigger)


# ---- posts ---------------------------------------------------------------------------

def archive_posts(posts: DataFrame, out: str, checkpoint: str, terms=pf.TRACKED_TERMS,
                  seconds: int = 5, trigger: dict | None = None) -> StreamingQuery:
    """Save every tracked post as JSON Lines, one folder per arrival batch.

    Folders are ``batch=<n>`` with n the epoch second of the batch start
    divided by ``seconds``, inside the folder of the micro-batch that carried
    them (``batch_id=<id>``); each line is a JSON object with all post fields.
    A retried micro-batch overwrites exactly its own folder.
    """
    keyed = post_ops.tracked(posts, terms).withColumn(
        "batch", (F.unix_seconds(epoch_bucket("received_at", seconds)) / seconds).cast("long"))

    def sink(batch, batch_id):
        parts = int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        (batch.repartition(parts, "batch").write.mode("overwrite")
         .option("partitionOverwriteMode", "static").option("timestampFormat", JSON_TIMESTAMP_FORMAT)
         .option("ignoreNullFields", "false").partitionBy("batch").json(f"{out}/batch_id={batch_id}"))
    return _start(keyed.writeStream.foreachBatch(_each_batch(sink)), checkpoint, trigger)


def hashtag_running_word_count(posts: DataFrame, out: str, checkpoint: str,
                               tag: str = pf.DEFAULT_HASHTAG, trigger: dict | None = None) -> StreamingQuery:
    """Running token totals over the texts of posts carrying ``tag``."""
    lines = post_ops.tagged(posts, tag).select(F.col("text").alias("value"))
    return running_word_count(lines, out, checkpoint, trigger=trigger)


def post_sequence_log(posts: DataFrame, out: str, state: str, checkpoint: str,
                      tag: str = pf.DEFAULT_HASHTAG, parts: int = 8,
                      trigger: dict | None = None) -> StreamingQuery:
    """Number every received post carrying ``tag`` from 1, without gaps.

    Within a micro-batch, rows are numbered by arrival second, then
    created_at, post_id and received_at. The offset is the running total
    stored in ``state`` (one row per batch id) by the latest earlier batch,
    so a retried batch reuses its numbers and no batch re-reads the log.
    """
    rows = post_ops.tagged(posts, tag).select(
        epoch_bucket("received_at", 1).alias("second"), "created_at", "post_id", "received_at", "text",
        pf.annotation_domains("context_annotations").alias("domains"))

    def sink(batch, batch_id):
        spark = batch.sparkSession
        earlier = sinks.state_before(spark, state, batch_id, "through long").first()
        start = earlier.through if earlier else 0
        order = [F.col("second"), F.col("created_at"), F.col("post_id"), F.col("received_at")]
        numbered = number_rows(batch, order, parts, start)
        sinks.write_batch(numbered.select("seq", "post_id", "received_at", "text", "domains"),
                          out, batch_id)
        n = batch.count()
        sinks.write_batch(spark.range(1).select(F.lit(start + n).cast("long").alias("through")),
                          state, batch_id)
    return _start(rows.writeStream.foreachBatch(_each_batch(sink)), checkpoint, trigger)


def urgent_blood_requests(posts: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                          fail_in_batch: int | None = None) -> StreamingQuery:
    """Per arrival second: tracked urgent posts, flattened, one per text, sorted, appended.

    Empty micro-batches write nothing. Each micro-batch is stored as
    ``out/batch_id=<id>`` ordered by arrival second then creation time; a
    retry overwrites its own folder, so a restart adds no duplicates.
    ``fail_in_batch`` makes that batch stop after writing half its rows, to
    exercise recovery.
    """
    def sink(batch, batch_id):
        rows = post_ops.urgent_requests(batch)
        if rows.isEmpty():
            return
        ordered = post_ops.order_posts(rows, within=("batch_start",)).select(*post_ops.URGENT_COLUMNS)
        if fail_in_batch is not None and batch_id == fail_in_batch:
            sinks.write_batch(ordered.limit(max(1, ordered.count() // 2)), out, batch_id)
            raise RuntimeError(f"stopped inside batch {batch_id}")
        sinks.write_batch(ordered, out, batch_id)
    wanted = post_ops.urgent(post_ops.tracked(posts))
    return _start(wanted.writeStream.foreachBatch(_each_batch(sink)), checkpoint, trigger)


def posts_stored_once(posts: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                      shape=lambda new: new, keep=("received_at", "created_at", "text")) -> StreamingQuery:
    """Append every post once, however often and however late it is delivered again.

    State holds each post's first delivery and the times of the micro-batches that met
    it first and last. A micro-batch stores the posts that it is the first to meet. Its time is
    part of the checkpoint, so a retried one decides alike. Of deliveries in one
    micro-batch, the earliest received counts. ``shape`` makes what is stored of the new posts,
    whose columns are ``keep``, the time of receipt first.
    """
    met = (posts.select("post_id", F.struct(*keep).alias("delivery"),
                        F.current_timestamp().alias("now"))
           .groupBy("post_id").agg(F.min("delivery").alias("first"), F.min("now").alias("met"), F.max("now").alias("now")))

    def sink(batch, batch_id):
        new = batch.where("met = now").select("post_id", "first.*")
        sinks.write_batch(shape(new), out, batch_id)
    with scoped_conf(posts.sparkSession, DISK_STATE):
        return _start(met.writeStream.outputMode("update").foreachBatch(sink), checkpoint, trigger)


def urgent_hashtag_counts(posts: DataFrame, out: str, checkpoint: str, seconds: int = 300,
                          trigger: dict | None = None) -> StreamingQuery:
    """Hashtags of urgent blood requests per window of creation time, as partial counts per micro-batch.

    Every post counts once. A late one adds to the window in which it was created, so
    :func:`tributary.operators.posts.hashtag_trends` over all parts corrects what it told before.
    """
    return posts_stored_once(posts, out, checkpoint, trigger,
                             lambda new: post_ops.posts_per_hashtag(post_ops.urgent(post_ops.tracked(new)), seconds))


def author_activity(posts: DataFrame, out: str, checkpoint: str, seconds: int = 300,
                    trigger: dict | None = None) -> StreamingQuery:
    """What each author posted when, as partial counts per micro-batch; every post counts once.

    Sessions are not kept in state: :func:`tributary.operators.posts.sessions` reads them from all
    parts, so a post that arrives late extends a session, or joins two, without a correction.
    """
    return posts_stored_once(posts.withColumn("user_id", F.col("user.id")), out, checkpoint, trigger,
                             lambda new: post_ops.activity_by_slot(new, seconds), ("received_at", "created_at", "text", "user_id"))


def product_revenue(sales: DataFrame, products: DataFrame, out: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Running sale rows and revenue per product, republished whole on each trigger.

    Sales are summed by product in the stream's state; only the sums meet the stored
    products table, so a product that holds a tenth of all sales is one row there.
    """
    def sink(batch, batch_id):
        sinks.write_batch(sale_ops.revenue_per_product(batch, products), out, batch_id)
    return _start(sale_ops.sales_by_product(sales).writeStream.outputMode("complete").foreachBatch(sink), checkpoint, trigger)


def tracked_posts_per_minute_watermarked(posts: DataFrame, out: str, state: str, checkpoint: str,
                                         delay_seconds: int = 600, window: str = "1 minute",
                                         terms=pf.TRACKED_TERMS, trigger: dict | None = None) -> StreamingQuery:
    """Tracked posts per minute of creation time, dropping rows past the watermark.

    The watermark in force for an arrival second is the latest created_at of
    all rows in earlier seconds minus ``delay_seconds``. Within a
    micro-batch it is computed per arrival second from the batch's own rows;
    across micro-batches the latest created_at so far is read back from
    ``state``. Partial counts per batch go to ``out``; the total per window
    is their sum.
    """
    delay = F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")

    def sink(batch, batch_id):
        spark = batch.sparkSession
        earlier = sinks.state_before(spark, state, batch_id, "latest timestamp").first()
        carried = earlier and earlier.latest
        seen_before = Window.orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
        per_second = batch.groupBy("second").agg(F.max("created_at").alias("latest"))
        prior = F.max("latest").over(seen_before)
        if carried is not None:
            prior = F.greatest(prior, F.lit(carried))
        marks = per_second.select("second", (prior - delay).alias("watermark"))
        kept = (batch.filter("is_tracked").join(marks, "second")
                .filter(F.col("watermark").isNull() | (F.col("created_at") >= F.col("watermark"))))
        counts = (kept.groupBy(F.window("created_at", window))
                  .agg(F.count(F.lit(1)).alias("posts"))
                  .select(F.col("window.start").alias("window_start"),
                          F.col("window.end").alias("window_end"), "posts"))
        sinks.write_batch(counts, out, batch_id)
        latest = batch.agg(F.max("created_at").alias("latest"))
        if carried is not None:
            latest = latest.select(F.greatest("latest", F.lit(carried)).alias("latest"))
        sinks.write_batch(latest, state, batch_id)
    keyed = posts.select("created_at", epoch_bucket("received_at", 1).alias("second"),
                         pf.matches_any_term("text", terms).alias("is_tracked"))
    return _start(keyed.writeStream.foreachBatch(_each_batch(sink)), checkpoint, trigger)


def land_posts_stream(posts: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a post stream to a Parquet folder (exactly once, via the sink's log)."""
    return _start(posts.writeStream.format("parquet").option("path", out).outputMode("append"),
                  checkpoint, trigger)
