"""Post jobs against plain SQL, plus the matching rules on small made-up posts."""

import pytest

from tributary.plans import posts
from tributary.functions import posts as pf

POSTS = ["flatten_posts", "post_hashtags", "tracked_posts", "hashtag_posts", "urgent_text_filter",
         "annotation_domains", "dedup_post_text", "urgent_posts_global_dedup",
         "urgent_posts_per_location", "hashtag_window_counts"]


def test_term_rules(spark):
    # Made-up post texts for the matching rules.
    texts = ["#Blood drive", "bloody mess", "B+ blood", "x#blood", "plasma_x", "#France,",
             "#francetv", "x#france", "france", "needle", "Urgent", "bloodblood", "sang blood!"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.text: (r.t, r.f, r.u) for r in df.select(
        "text", pf.matches_any_term("text").alias("t"), pf.has_hashtag("text").alias("f"),
        pf.contains_any("text").alias("u")).collect()}
    assert got["#Blood drive"][0] and got["B+ blood"][0] and got["x#blood"][0]
    assert got["sang blood!"][0]
    assert not got["bloody mess"][0] and not got["plasma_x"][0] and not got["bloodblood"][0]
    assert got["#France,"][1]
    assert not any(got[t][1] for t in ("#francetv", "x#france", "france"))
    assert got["needle"][2] and not got["Urgent"][2]


def test_hashtags_and_domains(spark):
    df = spark.createDataFrame(
        [("a #x #x  # a#b #help! ", [{"domain": {"name": "B"}}, {"domain": {"name": None}},
                                      {"domain": {"name": "A"}}, {"domain": {"name": "B"}}]),
         ("none", None), ("", [])],
        "text string, ann array<struct<domain:struct<name:string>>>")
    rows = df.select(pf.hashtags("text").alias("h"), pf.annotation_domains("ann").alias("d")).collect()
    assert rows[0].h == ["#x", "#x", "#", "#help!"] and rows[0].d == "B,A"
    assert rows[1].h == [] and rows[1].d == ""
    assert rows[2].d == ""


def test_approx_distinct_users_within_five_percent(spark, small_dir, odd_dir):
    import collections
    import os
    import pyarrow.parquet as pq
    for d in (small_dir, odd_dir):
        t = pq.read_table(os.path.join(d, "posts.parquet"), columns=["created_at", "user"]).to_pylist()
        exact = collections.defaultdict(set)
        for r in t:
            start = int(r["created_at"].timestamp()) // 60 * 60
            exact[start].add(r["user"]["id"] if r["user"] else None)
        got = {int(r.window_start.timestamp()): r.approx_users
               for r in posts.approx_distinct_users_per_window(spark, d).collect()}
        assert got.keys() == exact.keys()
        for k, users in exact.items():
            n = len({u for u in users if u is not None})
            assert abs(got[k] - n) <= 0.05 * n
