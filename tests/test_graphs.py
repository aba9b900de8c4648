"""Graph jobs against plain SQL (PageRank as a recursive query), plus small cases."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tributary.operators import graph as g
from tributary.plans import graphs, sql_statement
from tests.compare import assert_same

GRAPH = {"parse_link_lines": graphs.parse_link_lines,
         "parse_title_lines": graphs.parse_title_lines,
         "titled_vertices": graphs.titled_vertices,
         "link_in_degree_top": graphs.link_in_degree_top,
         "in_degrees": graphs.in_degrees,
         "relation_out_degrees": graphs.relation_out_degrees,
         "vertices_aged_28": graphs.vertices_aged_28,
         "descending_edges": graphs.descending_edges,
         "relation_triplets": graphs.relation_triplets,
         "link_sentences": graphs.link_sentences,
         "people_graph_report": graphs.people_graph_report}


@pytest.mark.parametrize("name", sorted(GRAPH))
def test_graph_matches_sql(spark, small_dir, odd_dir, name):
    for d in (small_dir, odd_dir):
        assert_same(GRAPH[name](spark, d), d, sql_statement(name))


def test_small_graph_degrees_counts_and_sentences(spark):
    edges = spark.createDataFrame([(10, 11, 1), (12, 11, 5), (11, 10, 2), (12, 13, 3), (13, 11, 9)],
                                  "src long, dst long, attr int")
    people = spark.createDataFrame([(10, "Noor", 31), (11, "Ivo", 28), (12, "Tess", 28), (13, "Mika", 60)],
                                   "id long, name string, age int")
    assert {r.id: r.in_degree for r in g.in_degrees(edges).collect()} == {10: 1, 11: 3, 13: 1}
    assert g.count_vertices(people, F.col("age") == 28).first().n == 2
    assert g.count_edges(edges, F.col("src") > F.col("dst")).first().n == 3
    sentences = {r.sentence for r in g.describe_links(g.triplets(edges, people, attrs=("name",))).collect()}
    assert len(sentences) == 5 and "Tess is linked to Mika" in sentences


def test_pagerank_dangling_and_isolated(spark):
    edges = spark.createDataFrame([(1, 2), (1, 2), (2, 3), (3, 3)], "src long, dst long")
    verts = spark.createDataFrame([(1,), (2,), (3,), (4,)], "id long")
    ranks = {r.id: r.rank for r in g.pagerank(spark, verts, edges).collect()}
    assert set(ranks) == {1, 2, 3, 4}
    assert abs(sum(ranks.values()) - 4) < 1e-9
    assert ranks[1] == pytest.approx(ranks[4])


def python_pagerank(vertices, edges, tol=1e-4, reset=0.15):
    out = {}
    for s, _ in edges:
        out[s] = out.get(s, 0) + 1
    rank = {v: reset for v in vertices}
    delta = dict(rank)
    while True:
        msgs = {}
        for s, d in edges:
            if delta.get(s, 0) > tol:
                msgs[d] = msgs.get(d, 0.0) + delta[s] / out[s]
        if not msgs:
            break
        delta = {v: (1 - reset) * m for v, m in msgs.items()}
        for v, x in delta.items():
            rank[v] += x
    total = sum(rank.values())
    return {v: r * len(rank) / total for v, r in rank.items()}


def test_pagerank_with_a_hot_source_matches_brute_force(spark):
    import random
    rnd = random.Random(7)
    edges = [(0, rnd.randrange(1, 200)) for _ in range(900)]
    edges += [(rnd.randrange(1, 200), rnd.randrange(0, 200)) for _ in range(600)]
    edges += [(5, 5), (5, 6), (5, 6)]
    verts = sorted({v for e in edges for v in e} | {999})
    want = python_pagerank(verts, edges)
    got = {r.id: r.rank for r in g.pagerank(
        spark, spark.createDataFrame([(v,) for v in verts], "id long"),
        spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got.keys() == want.keys()
    for v in want:
        assert got[v] == pytest.approx(want[v], rel=1e-9)


def test_a_round_of_a_search_leaves_links_and_vertices_in_place(spark):
    links = spark.createDataFrame([(0, k) for k in range(1, 90)] + [(k, k + 1) for k in range(1, 90)], "id long, dst long")
    with g.Neighbours(links, ["id"]) as near:
        front = near.placed(spark.range(50)).checkpoint()
        found = near.of(front)
        assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
        assert sorted(map(tuple, found.collect())) == sorted((r.id, r.dst) for r in links.collect() if r.id < 50)


def test_pagerank_runs_few_jobs_a_round(spark):
    edges = [(k, (k * 7 + j) % 50) for k in range(50) for j in range(1, 4)]
    rounds = 1 + int(np.ceil(np.log(1e-4 / 0.15) / np.log(0.85)))  # all vertices have three links in and out
    spark.sparkContext.setJobGroup("ranks", "ranks")
    try:
        g.pagerank(spark, spark.range(50), spark.createDataFrame(edges, "src long, dst long")).collect()
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("ranks")) < 2 * rounds + 30
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
