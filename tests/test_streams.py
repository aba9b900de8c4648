"""Streaming jobs drained end to end, compared with SQL or the batch operators."""

import collections

import pytest
from pyspark.sql import functions as F

from tributary.operators import words as w
from tributary.plans import lines, sql_statement, streams
from tributary.sources.tables import read_table
from tests.compare import assert_same, rows_of_spark
from tests.test_lines import python_lines, trimmed

SQL_STREAMS = ["tracked_post_archive", "hashtag_running_word_count", "post_sequence_log",
               "urgent_blood_requests", "urgent_requests_restart",
               "tracked_posts_per_minute_watermarked", "posts_json_landing"]


def test_event_body_lines(spark, small_dir):
    want = sorted(python_lines(small_dir))
    got = sorted((r.event_id, r.value) for r in streams.event_body_lines(spark, small_dir).collect())
    assert got == want


def test_running_count_equals_batch_count(spark, small_dir):
    assert rows_of_spark(streams.running_word_count(spark, small_dir)) == \
        rows_of_spark(lines.token_frequencies(spark, small_dir))


def test_windowed_counts_equal_batch_windows(spark, small_dir):
    decoded = w.decode_lines(read_table(spark, small_dir, "line_events"))
    batch = w.flatten_window(w.windowed_word_count(w.words(decoded, keep=("arrived_at",)), "arrived_at"),
                             "word", "count")
    want = rows_of_spark(batch)
    assert rows_of_spark(streams.windowed_word_count(spark, small_dir)) == want
    assert rows_of_spark(streams.socket_windowed_word_count(spark, small_dir)) == want
    last = read_table(spark, small_dir, "line_events").agg(F.max("arrived_at")).first()[0]
    closed = batch.filter(F.col("window_end") <= F.lit(last) - F.expr("INTERVAL 10 SECONDS"))
    assert rows_of_spark(streams.windowed_word_count_watermarked(spark, small_dir)) == rows_of_spark(closed)


def test_batch_word_count_files(spark, small_dir):
    import pyarrow.parquet as pq
    import os
    t = pq.read_table(os.path.join(small_dir, "line_events.parquet"), columns=["event_id", "arrived_at"])
    second = {e: int(ts.timestamp()) for e, ts in zip(t.column("event_id").to_pylist(),
                                                      t.column("arrived_at").to_pylist())}
    want = collections.Counter((second[e], tok) for e, line in python_lines(small_dir) for tok in trimmed(line))
    got = {(int(r.batch_start.timestamp()), r.word): r["count"]
           for r in streams.batch_word_count_files(spark, small_dir).collect()}
    assert got == dict(want)


def _two_part_replay(spark, data_dir, table, ts, run):
    """The stream after the first half of the table has arrived, then after the rest has."""
    from tributary.sources import streams as src
    df = read_table(spark, data_dir, table)
    for _ in src.land_in_time_order(df, ts, f"{run}/source", slices=2):
        yield src.stream_files(spark, f"{run}/source", df.schema, files_per_trigger=None)


def test_sequence_log_survives_restart(spark, small_dir):
    from tributary.session import fresh_dir
    from tributary.streaming import jobs
    run = fresh_dir(spark, "test_sequence_restart")
    for posts in _two_part_replay(spark, small_dir, "posts", "received_at", run):
        jobs.run_to_end(jobs.post_sequence_log(posts, f"{run}/out", f"{run}/state", f"{run}/checkpoint"))
    got = spark.read.parquet(f"{run}/out").select("seq", "post_id", "received_at", "text", "domains")
    assert_same(got, small_dir, sql_statement("post_sequence_log"))


def test_running_count_restart_counts_once(spark, small_dir):
    from tributary.session import fresh_dir
    from tributary.streaming import jobs, sinks
    run = fresh_dir(spark, "test_running_restart")
    for events in _two_part_replay(spark, small_dir, "line_events", "arrived_at", run):
        jobs.run_to_end(jobs.running_word_count(w.decode_lines(events), f"{run}/out", f"{run}/checkpoint"))
    got = sinks.latest_published(spark, f"{run}/out").select("word", "count")
    assert rows_of_spark(got) == rows_of_spark(lines.token_frequencies(spark, small_dir))


def test_windowed_counts_match_python(spark, small_dir):
    import os
    import pyarrow.parquet as pq
    t = pq.read_table(os.path.join(small_dir, "line_events.parquet"), columns=["event_id", "arrived_at"])
    second = {e: int(ts.timestamp() * 1_000_000) for e, ts in zip(t.column("event_id").to_pylist(),
                                                                  t.column("arrived_at").to_pylist())}
    want = collections.Counter()
    for e, line in python_lines(small_dir):
        us = second[e]
        start = us - us % 5_000_000
        for tok in line.split(" "):
            want[(start, tok)] += 1
            want[(start - 5_000_000, tok)] += 1
    got = {}
    for r in streams.windowed_word_count(spark, small_dir).collect():
        start = int(r.window_start.timestamp() * 1_000_000)
        assert int(r.window_end.timestamp() * 1_000_000) - start == 10_000_000
        got[(start, r.word)] = r["count"]
    assert got == dict(want)


def test_hashtag_running_count_restart_counts_once(spark, small_dir):
    from tributary.session import fresh_dir
    from tributary.streaming import jobs, sinks
    run = fresh_dir(spark, "test_hashtag_restart")
    for posts in _two_part_replay(spark, small_dir, "posts", "received_at", run):
        jobs.run_to_end(jobs.hashtag_running_word_count(posts, f"{run}/out", f"{run}/checkpoint"))
    got = sinks.latest_published(spark, f"{run}/out").select("word", "count")
    assert_same(got, small_dir, sql_statement("hashtag_running_word_count"))


def test_watermarked_windows_restart_emit_once(spark, small_dir):
    from tributary.session import fresh_dir
    from tributary.streaming import jobs
    run = fresh_dir(spark, "test_watermark_restart")
    for events in _two_part_replay(spark, small_dir, "line_events", "arrived_at", run):
        jobs.run_to_end(jobs.windowed_word_count_watermarked(w.decode_lines(events), f"{run}/out",
                                                             f"{run}/checkpoint", "arrived_at"))
    got = spark.read.parquet(f"{run}/out").select("window_start", "window_end", "word", "count")
    assert rows_of_spark(got) == rows_of_spark(streams.windowed_word_count_watermarked(spark, small_dir))


def test_tables_stored_as_folders_stream_whole(spark, small_dir):
    """A folder of seven files, and posts of which none is urgent."""
    from tributary.session import fresh_dir
    folder = fresh_dir(spark, "tables")
    events, posts = (read_table(spark, small_dir, t) for t in ("line_events", "posts"))
    events.repartition(7).write.parquet(f"{folder}/line_events.parquet")
    posts.withColumn("text", F.lit("calm")).repartition(3).write.parquet(f"{folder}/posts.parquet")
    assert streams.event_body_lines(spark, folder).count() == events.count()
    assert streams.urgent_blood_requests(spark, folder).count() == 0
    assert streams.urgent_requests_restart(spark, folder).count() == 0


def test_slices_land_in_order_of_whole_minutes(spark, small_dir):
    from tributary.session import fresh_dir
    from tributary.sources import streams as src
    posts, folder = read_table(spark, small_dir, "posts"), fresh_dir(spark, "slices")
    minute = F.date_trunc("minute", "received_at")
    landed = 0
    for n, _ in enumerate(src.land_in_time_order(posts, "received_at", folder, rows_per_slice=30), 1):
        latest, landed = spark.read.parquet(folder).agg(F.max(minute), F.count(F.lit(1))).first()
        assert landed == posts.where(minute <= F.lit(latest)).count()
    assert n > 4 and landed == posts.where("received_at is not null").count()
