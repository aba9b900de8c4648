"""Readers, sinks and helpers used by the jobs, on small files the tests write."""

from pyspark.sql import functions as F

from tributary.functions.keys import train_test_split
from tributary.operators.posts import order_posts
from tributary.plans import sql_over_views
from tributary.streaming.sinks import sink_stream


def test_order_posts_legacy_sorts_text_dates(spark):
    import datetime as dt
    df = spark.createDataFrame([(1, dt.datetime(2024, 3, 4, 0, 0, 0)), (2, dt.datetime(2024, 3, 8, 0, 0, 0))],
                               "post_id long, created_at timestamp")
    assert [r.post_id for r in order_posts(df).collect()] == [1, 2]
    assert [r.post_id for r in order_posts(df, legacy=True).collect()] == [2, 1]


def test_keyed_split_is_stable(spark):
    df = spark.range(1000).withColumnRenamed("id", "k")
    train, test = train_test_split(df, "k")
    assert train.count() + test.count() == 1000
    assert train.join(test, "k").count() == 0
    assert sorted(r.k for r in test.collect()) == sorted(r.k for r in train_test_split(df.repartition(7), "k")[1].collect())


def test_sql_over_views_and_memory_sink(spark, tmp_path):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "id long, v string")
    assert sql_over_views(spark, "SELECT count(*) AS n FROM a_view", a_view=a).first().n == 2
    a.write.parquet(str(tmp_path / "src"))
    stream = spark.readStream.schema(a.schema).parquet(str(tmp_path / "src"))
    q = sink_stream(stream.groupBy("v").agg(F.count(F.lit(1)).alias("n")), str(tmp_path / "ck"),
                    "complete", "memory", options={"queryName": "counts_by_v"})
    q.awaitTermination()
    assert sorted(tuple(r) for r in spark.table("counts_by_v").collect()) == [("x", 1), ("y", 1)]


def test_stream_table_reads_one_stored_table(spark, small_dir, tmp_path):
    import os
    from tributary.sources.streams import stream_table
    events = stream_table(spark, os.path.join(small_dir, "line_events.parquet"))
    q = sink_stream(events.select("event_id"), str(tmp_path / "ck"), "append", "memory",
                    options={"queryName": "streamed_events"})
    q.awaitTermination()
    want = spark.read.parquet(os.path.join(small_dir, "line_events.parquet")).count()
    assert spark.table("streamed_events").count() == want


def test_command_line_runs_a_job(spark, small_dir, tmp_path):
    import pytest
    from tributary.__main__ import find_job
    from tributary.plans import shop
    assert find_job("revenue_per_day") is shop.revenue_per_day
    for not_a_job in ("read_table", "heart_model", "_sales"):
        with pytest.raises(SystemExit):
            find_job(not_a_job)
