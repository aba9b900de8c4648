"""Sessions of authors and the core of a graph, against plain versions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from tributary.operators import graph, posts as post_ops
from tributary.session import fresh_dir
from tributary.sources import streams as src
from tributary.sources.tables import read_table
from tributary.streaming import jobs, sinks


def test_late_posts_join_sessions_and_restarts_count_none_twice(spark):
    """Posts made up for the test; every delivery is a new run of the job on the same checkpoint."""
    run = fresh_dir(spark, "test_sessions")
    schema = "post_id long, received_at timestamp, created_at timestamp, text string, user struct<id: long>"
    at = lambda minute: f"timestamp '2024-03-04 10:{minute:02d}:00'"
    deliveries = [[(1, 0, 7), (2, 5, 7), (3, 15, 7), (4, 3, None)], [(5, 10, 7), (1, 0, 7)], [(6, 21, 7), (4, 3, 7), (7, 0, 8)]]
    sizes = []
    for k, posts in enumerate(deliveries):
        rows = " union all ".join(
            f"select {i}L, {at(30 + k)}, {at(m)}, 'text {i % 2}', struct(cast({u or 'null'} as long))" for i, m, u in posts)
        spark.sql(rows).toDF("post_id", "received_at", "created_at", "text", "user").select(
            "post_id", "received_at", "created_at", "text", F.col("user").cast("struct<id: long>").alias("user")
        ).write.mode("append").parquet(f"{run}/source")
        stream = src.stream_files(spark, f"{run}/source", spark.read.schema(schema).parquet(f"{run}/source").schema, files_per_trigger=None)
        jobs.run_to_end(jobs.author_activity(stream, f"{run}/activity", f"{run}/checkpoint"))
        activity = sinks.stored_rows(spark, f"{run}/activity", "user_id long, slot long, text string, first timestamp, last timestamp, posts long")
        found = post_ops.sessions(activity, 300).orderBy("user_id", "session_start").collect()
        sizes.append([(r.user_id, r.session_start.minute, r.session_end.minute, r.posts, r.texts) for r in found])
    assert sizes == [[(7, 0, 5, 2, 2), (7, 15, 15, 1, 1)], [(7, 0, 15, 4, 2)], [(7, 0, 15, 4, 2), (7, 21, 21, 1, 1), (8, 0, 0, 1, 1)]]


def plain_structure(edges):
    """Reachability by repeated search from every vertex."""
    ahead = {}
    for a, b in edges:
        ahead.setdefault(a, set()).add(b)
        ahead.setdefault(b, set())
    reach = {}
    for v in ahead:
        reach[v], open_ = {v}, [v]
        while open_:
            new = ahead[open_.pop()] - reach[v]
            reach[v] |= new
            open_ += new
    core = min(({w for w in reach[v] if v in reach[w]} for v in reach), key=lambda s: (-len(s), min(s)))
    some = min(core)
    return {(v, "core" if v in core else "in" if some in reach[v] else "out" if v in reach[some] else "other") for v in reach}


RINGS = [(b + i, b + (i + 1) % 3) for b in (30, 10, 20) for i in range(3)]  # three equal sets


@pytest.mark.parametrize("edges", [
    [(3, 4), (4, 5), (2, 2)],                                     # no set of two: the smallest id alone
    [*RINGS, (30, 10), (12, 20), (30, 9), (9, 9), (50, 51)],
    [(5, 6), (6, 5), (5, 7), (6, 8), (7, 5), *[(100 + i, 100 + (i + 1) % 9) for i in range(9)], (7, 100)],
], ids=["no_cycle", "equal_sets", "well_linked_small_set"])
def test_core_of_small_graphs(spark, edges):
    got = graph.core_and_sides(spark.createDataFrame(edges, "src long, dst long"))
    assert {tuple(r) for r in got.collect()} == plain_structure(edges)


def test_core_of_random_graph(spark):
    r = random.Random(5)
    edges = [(r.randrange(40), r.randrange(40)) for _ in range(55)]
    got = graph.core_and_sides(spark.createDataFrame(edges, "src long, dst long"))
    assert {tuple(x) for x in got.collect()} == plain_structure(edges)


def test_graph_without_edges_has_no_parts(spark):
    assert rows_of_spark(graph.core_and_sides(spark.createDataFrame([], "src long, dst long"))) == []
