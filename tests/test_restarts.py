"""Streaming and storage jobs that are stopped, restarted or run again; made-up rows where the tables lack a case."""

import pytest
from pyspark.sql import functions as F

from tributary.operators import graph as g
from tributary.plans import graphs, posts, shop, sql_statement, streams
from tributary.session import fresh_dir
from tributary.sources import streams as src
from tributary.sources.tables import read_table
from tributary.streaming import jobs, maintenance, sinks
from tests.compare import assert_same, rows_of_spark

JOBS = {"clean_sales_load": shop.clean_sales_load, "top_sold_products": shop.top_sold_products,
        "streamed_product_revenue": streams.streamed_product_revenue, "request_spread": posts.request_spread,
        "steps_to_most_linked_person": graphs.steps_to_most_linked_person, "contact_suggestions": graphs.contact_suggestions}
EMPTY = ["post_sequence_log", "tracked_post_archive", "batch_word_count_files", "windowed_word_count_watermarked",
         "tracked_posts_per_minute_watermarked", "urgent_blood_requests", "urgent_requests_compaction", "posts_stored_once"]


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, small_dir, odd_dir, name):
    for d in (small_dir, odd_dir):
        assert_same(JOBS[name](spark, d), d, sql_statement(name))


@pytest.mark.parametrize("name", EMPTY)
def test_streams_of_empty_tables_are_empty(spark, small_dir, tmp_path, name):
    for t in ("posts", "line_events"):
        read_table(spark, small_dir, t).limit(0).write.parquet(f"{tmp_path}/{t}.parquet")
    assert getattr(streams, name)(spark, str(tmp_path)).count() == 0


def first_deliveries(df):
    best = df.groupBy("post_id").agg(F.min(F.struct("received_at", "created_at", "text")).alias("d"))
    return best.select("post_id", "d.created_at", "d.received_at", "d.text")


def test_posts_are_stored_once_over_restarts(spark, odd_dir):
    """Every slice is a new run of the query on the same checkpoint; one is delivered whole a second time."""
    run, df = fresh_dir(spark, "test_once"), read_table(spark, odd_dir, "posts")
    job = lambda: jobs.run_to_end(jobs.posts_stored_once(
        src.stream_files(spark, f"{run}/source", df.schema, files_per_trigger=None), f"{run}/out", f"{run}/checkpoint"))
    for i in src.land_in_time_order(df, "received_at", f"{run}/source", slices=3):
        job()
        if i == 1:
            df.withColumn("text", F.lit("again")).where("received_at < '2024-03-04 00:40:00'").write.mode("append").parquet(f"{run}/source")
            job()
    got = spark.read.parquet(f"{run}/out").select("post_id", "created_at", "received_at", "text")
    assert rows_of_spark(got) == rows_of_spark(first_deliveries(df))
    assert rows_of_spark(streams.posts_stored_once(spark, odd_dir)) == rows_of_spark(first_deliveries(df))


def test_revenue_counts_no_sale_twice_over_a_restart(spark, small_dir):
    run, sales = fresh_dir(spark, "test_revenue"), read_table(spark, small_dir, "product_sales")
    for early in (True, False):
        sales.where((F.col("order_id") % 2 == 0) == early).repartition(3).write.mode("append").parquet(f"{run}/sales")
        landed = src.stream_files(spark, f"{run}/sales", sales.schema, files_per_trigger=2)
        jobs.run_to_end(jobs.product_revenue(landed, read_table(spark, small_dir, "products"), f"{run}/out", f"{run}/checkpoint"))
    got = sinks.latest_published(spark, f"{run}/out").select("product_id", "product_name", "sales_count", "revenue")
    assert_same(got, small_dir, sql_statement("streamed_product_revenue"))


def test_sales_load_run_again_replaces_itself(spark, odd_dir):
    home, columns = fresh_dir(spark, "test_load"), ["order_id", "date", "status", "revenue"]
    sales, products = read_table(spark, odd_dir, "product_sales"), read_table(spark, odd_dir, "products")
    for rows in (sales.where("order_id % 3 = 0"), sales, sales):
        loaded = shop.load_clean_sales(rows, products, home)
    assert_same(loaded.select(*columns), odd_dir, sql_statement("clean_sales_load"))


def test_compaction_keeps_rows_and_notices_changes(spark, odd_dir, monkeypatch):
    requests = streams.urgent_blood_requests(spark, odd_dir)
    want = requests.groupBy(F.date_trunc("minute", "batch_start").alias("m")).agg(
        F.count(F.lit(1)), F.count_distinct("batch_start"), F.lit(1))
    assert rows_of_spark(streams.urgent_requests_compaction(spark, odd_dir)) == rows_of_spark(want)
    run = fresh_dir(spark, "test_compaction")
    sinks.one_file_each(requests.withColumn("second", F.unix_seconds("batch_start")), f"{run}/a", "second")
    for source, target in ("ab", "bc"):
        maintenance.compacted(spark, f"{run}/{source}", f"{run}/{target}", requests.schema, "batch_start", 60)
        assert rows_of_spark(sinks.stored_rows(spark, f"{run}/{target}", requests.schema)) == rows_of_spark(requests)
    whole = sinks.one_file_each
    monkeypatch.setattr(sinks, "one_file_each", lambda df, path, by: whole(df.withColumn("text", F.lit("x")), path, by))
    with pytest.raises(RuntimeError, match="changed rows"):
        maintenance.compacted(spark, f"{run}/a", f"{run}/d", requests.schema, "batch_start", 60)


def crowd():
    """Made-up relations: person 1 holds a tenth of all links in each direction; a chain leads to 1 from 900 on."""
    import random
    r = random.Random(5)
    edges = [(r.randrange(1, 80), r.randrange(1, 80)) for _ in range(500)]
    edges += [(r.randrange(2, 80), 1) for _ in range(60)] + [(1, r.randrange(2, 80)) for _ in range(60)]
    return edges + [(900 + i, 901 + i) for i in range(30)] + [(930, 1), (1, 2), (990, 991), (1, 995)]


def test_suggestions_do_not_depend_on_what_counts_as_busy(spark):
    edges = set(crowd())
    out = {}
    for a, b in edges:
        if a != b:
            out.setdefault(a, set()).add(b)
    want = []
    for p, contacts in out.items():
        shared = {}
        for q in contacts:
            for c in out.get(q, ()):
                if c != p and c not in contacts:
                    shared[c] = shared.get(c, 0) + 1
        best = sorted(shared.items(), key=lambda x: (-x[1], x[0]))[:5]
        want += [(p, i, c, n) for i, (c, n) in enumerate(best, 1)]
    df = spark.createDataFrame(crowd(), "src long, dst long")
    for busy in (10 ** 9, 200, 0):
        assert sorted(map(tuple, g.suggested_contacts(df, busy_paths=busy).collect())) == sorted(want)


def test_steps_along_a_long_chain(spark):
    df = spark.createDataFrame(crowd(), "src long, dst long")
    steps = {r.id: r.steps for r in g.steps_to(g.build_vertices(df), df, 1).collect()}
    assert steps[1] == 0 and [steps[900 + i] for i in range(31)] == list(range(31, 0, -1))
    assert steps[990] is None and steps[995] is None
    assert all(steps[a] <= steps[b] + 1 for a, b in crowd() if steps[b] is not None)
    assert {r.steps for r in g.steps_to(g.build_vertices(df), df.limit(0), None).collect()} == {None}
