"""Property-graph operators on DataFrames.

A graph is a pair of DataFrames: ``vertices(id, ...)`` and
``edges(src, dst, ...)``, a directed multigraph with 64-bit ids. Degrees and
filters are single aggregates; triplets are two equi-joins; PageRank is an
iterative join-and-aggregate loop that only moves the vertices still
changing.
"""

from __future__ import annotations

import contextlib
import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root, scoped_conf

log = logging.getLogger(__name__)

RESET_PROB = 0.15
DEFAULT_TOL = 1e-4
LINKS_PER_TASK = 100_000


def build_vertices(edges: DataFrame, vertices: DataFrame | None = None, key: str = "id") -> DataFrame:
    """Vertex set: the given vertices plus every edge endpoint they lack.

    Endpoints without a vertex row get null attributes.
    """
    ends = (edges.select(F.col("src").alias(key))
            .unionByName(edges.select(F.col("dst").alias(key))).distinct())
    if vertices is None:
        return ends
    missing = ends.join(vertices.select(key), key, "left_anti")
    return vertices.unionByName(missing, allowMissingColumns=True)


def in_degrees(edges: DataFrame) -> DataFrame:
    """Incoming edges per vertex; vertices with none have no row."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """Outgoing edges per vertex; vertices with none have no row."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def count_vertices(vertices: DataFrame, predicate: Column) -> DataFrame:
    """One row: vertices passing ``predicate``."""
    return vertices.filter(predicate).agg(F.count(F.lit(1)).alias("n"))


def count_edges(edges: DataFrame, predicate: Column) -> DataFrame:
    """One row: edges passing ``predicate``."""
    return edges.filter(predicate).agg(F.count(F.lit(1)).alias("n"))


def triplets(edges: DataFrame, vertices: DataFrame, attrs=("name", "age"), key: str = "id") -> DataFrame:
    """Every edge with both endpoints' attributes (null where unknown).

    Left joins keep an edge whose endpoint has no vertex row, which is the
    same as joining to the full vertex set whose extra rows carry nulls.
    """
    v = vertices.select(key, *attrs)
    src_v = v.select(F.col(key).alias("src"), *[F.col(a).alias(f"src_{a}") for a in attrs])
    dst_v = v.select(F.col(key).alias("dst"), *[F.col(a).alias(f"dst_{a}") for a in attrs])
    return edges.join(src_v, "src", "left").join(dst_v, "dst", "left")


def describe_links(trip: DataFrame, name: str = "name") -> DataFrame:
    """A sentence per edge: '<src name> is linked to <dst name>' (null if a name is)."""
    return trip.select("src", "dst",
                       F.concat(F.col(f"src_{name}"), F.lit(" is linked to "),
                                F.col(f"dst_{name}")).alias("sentence"))


def with_default_title(vertices: DataFrame, titles: DataFrame, default: str = "xxxx",
                       keep=()) -> DataFrame:
    """Left join of titles onto vertices; a vertex without one gets ``default``.

    ``keep`` names vertex columns carried through besides ``id``.
    """
    return (vertices.join(titles, "id", "left")
            .select("id", *keep, F.coalesce(F.col("title"), F.lit(default)).alias("title")))


class Neighbours:
    """Links (``key`` columns and any others) laid out once for a search that follows them round by round.

    Links are cached by their key, and so are the rounds' vertices, which a checkpoint
    leaves where they are: in a round only what is sent along the links is shuffled.
    Vertices with very many links (more than a quarter of a task's share, so a few per
    task at most) have theirs spread over all tasks, and are themselves broadcast.

    Plans are not adapted inside the ``with`` block, since that would lose the layout.
    """

    def __init__(self, links: DataFrame, key: list[str]):
        self.links, self.key, self.kept = links, key, contextlib.ExitStack()

    def __enter__(self) -> Neighbours:
        spark = self.links.sparkSession
        checkpoint_root(spark)
        with self.kept:
            links = self._cached(self.links)
            per_key = links.groupBy(*self.key).agg(F.count(F.lit(1)).alias("links"))
            total = links.count()
            self.tasks = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + total // LINKS_PER_TASK)
            hubs = per_key.where(F.col("links") > max(1, total // (4 * self.tasks))).select(*self.key).checkpoint()
            self.has_hubs = not hubs.isEmpty()
            self.kept.enter_context(scoped_conf(spark, {
                "spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.shuffle.partitions": self.tasks}))
            self.hubs = self.placed(hubs).checkpoint()
            self.near = self._cached(self.placed(links.join(F.broadcast(hubs), self.key, "left_anti")).sortWithinPartitions(*self.key))
            self.far = self._cached(links.join(F.broadcast(hubs), self.key, "left_semi").repartition(self.tasks, *links.columns))
            self.near.count(), self.far.count()
            links.unpersist()
            self.kept = self.kept.pop_all()
        return self

    def __exit__(self, *error) -> None:
        self.kept.close()

    def _cached(self, df: DataFrame) -> DataFrame:
        df = df.persist()
        self.kept.callback(df.unpersist)
        return df

    def placed(self, df: DataFrame) -> DataFrame:
        """Rows dealt out by their key, as the links are."""
        return df.repartition(self.tasks, *self.key)

    def of(self, front: DataFrame) -> DataFrame:
        """``front`` joined to its links."""
        found = front.join(self.near, self.key)
        if self.has_hubs:
            hubs = front.join(self.hubs, self.key, "left_semi")
            found = found.unionByName(self.far.join(F.broadcast(hubs), self.key))
        return found


def pagerank(spark: SparkSession, vertex_ids: DataFrame, edges: DataFrame,
             tol: float = DEFAULT_TOL, reset: float = RESET_PROB, max_rounds: int = 10_000) -> DataFrame:
    """PageRank run until no vertex changes by more than ``tol``.

    Every vertex starts with rank = delta = ``reset``. In each round every
    vertex whose delta exceeds ``tol`` sends delta / out_degree along each
    out-edge; a receiver's new delta is (1 - reset) * sum and is added to its
    rank. When nothing is sent, ranks are scaled to sum to the vertex count.

    Scale: parallel edges are folded into one weight. A round shuffles only what is
    sent, summed per receiver before it moves (see ``Neighbours``).
    Each round's deltas are checkpointed to the shared checkpoint folder: the
    plan stays one round deep however many rounds run, and a lost executor
    costs at most one round. Ranks are the sum of all checkpointed deltas,
    taken once at the end.
    """
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    weighted = (edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("k")).join(out_deg, "src")
                .select(F.col("src").alias("id"), "dst", (F.col("k") / F.col("out_degree")).alias("w")))
    with Neighbours(weighted, ["id"]) as links:
        frontier = links.placed(vertex_ids.select("id")).select("id", F.lit(reset).alias("delta")).checkpoint()
        history = [frontier]
        while True:
            sent = links.of(frontier.where(F.col("delta") > tol)).groupBy(F.col("dst").alias("id")).agg(
                F.sum(F.col("delta") * F.col("w")).alias("s"))
            frontier = sent.select("id", ((1.0 - reset) * F.col("s")).alias("delta")).checkpoint()
            if frontier.isEmpty():
                break
            history.append(frontier)
            if len(history) > max_rounds:
                raise RuntimeError(f"PageRank did not converge in {max_rounds} rounds")
        log.info("PageRank converged after %d rounds", len(history))
        rank = reduce(DataFrame.union, history).groupBy("id").agg(F.sum("delta").alias("rank")).checkpoint()
    factor = rank.agg((F.count(F.lit(1)) / F.sum("rank")).alias("f")).first()["f"]
    return rank.select("id", (F.col("rank") * F.lit(factor)).alias("rank"))


def search(starts: DataFrame, links: DataFrame) -> DataFrame:
    """``id``, ``back`` and fewest ``steps`` of all that ``starts`` (id, back) reach along ``links`` (id, back, dst).

    Each round follows only the links of the vertices reached last, and is checkpointed:
    plans stay shallow and a lost executor costs one round. A link is followed once.
    """
    with Neighbours(links, ["id", "back"]) as links:
        front = reached = links.placed(starts.select("id", "back")).withColumn("steps", F.lit(0)).checkpoint()
        rounds = 0
        while not front.isEmpty():
            rounds += 1
            ahead = links.of(front.select("id", "back")).select(F.col("dst").alias("id"), "back").distinct()
            front = links.placed(ahead).join(reached, ["id", "back"], "left_anti").withColumn("steps", F.lit(rounds)).checkpoint()
            reached = reached.union(front)
            if rounds % 20 == 0:
                reached = reached.checkpoint()
        return reached


def steps_to(vertices: DataFrame, edges: DataFrame, target) -> DataFrame:
    """Fewest edges to follow from every vertex to ``target``; null where no chain leads there.

    The search runs backwards from the target.
    """
    links = edges.where("src != dst").select(F.col("dst").alias("id"), F.lit(True).alias("back"), F.col("src").alias("dst")).distinct()
    starts = vertices.where(F.col("id") == F.lit(target)).select("id", F.lit(True).alias("back"))
    return vertices.select("id").join(search(starts, links).select("id", "steps"), "id", "left").checkpoint()


def around(vertices: DataFrame, edges: DataFrame, centres: DataFrame) -> DataFrame:
    """``vertices`` with two flags: ``after``, a centre reaches the vertex, and ``before``, it reaches a centre.

    Both searches share their rounds.
    """
    links = edges.select(F.col("src").alias("id"), F.lit(False).alias("back"), "dst").union(edges.select("dst", F.lit(True), "src"))
    reached = search(centres.select("id", F.explode(F.array(F.lit(False), F.lit(True))).alias("back")), links)
    flags = reached.groupBy("id").agg(F.bool_or(~F.col("back")).alias("after"), F.bool_or("back").alias("before"))
    return vertices.join(flags, "id", "left").select(
        *vertices.columns, *[F.coalesce(flag, F.lit(False)).alias(flag) for flag in ("after", "before")])


def core_and_sides(edges: DataFrame) -> DataFrame:
    """``id`` and ``part`` of every vertex: 'core', 'in', 'out' or 'other'.

    The core is the largest set of vertices that all reach each other; of equally large
    sets, the one with the smallest id. Vertices that reach it are 'in', those it reaches 'out'.

    A well-linked vertex of the graph is its first centre. What reaches it and is reached
    by it is one set; any other set lies wholly before it, wholly after it, or apart. These parts are
    searched alike, all at once with a centre each, as long as one may hold a larger
    set: in a web graph, the first centre usually settles it. The number of rounds follows
    the longest shortest chain of links, not the number of vertices.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select("src", "dst").persist()
    links = edges.where("src != dst").distinct().persist()
    try:
        vertices = build_vertices(edges).checkpoint()
        least = vertices.agg(F.min("id").alias("id")).first().id
        best = (1, least)                      # size and smallest id of the largest set so far
        whole = None                           # the first centre's view of the whole graph, and its set
        parts, inside = vertices.withColumn("part", F.lit(0).cast("long")), links.withColumn("part", F.lit(0).cast("long"))
        while True:
            # Only a vertex with links both in and out can be one of a larger set.
            outgoing = inside.groupBy("part", F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out"))
            incoming = inside.groupBy("part", F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in"))
            weight = F.struct(F.least("out", "in"), F.xxhash64("id"))
            centres = outgoing.join(incoming, ["part", "id"]).groupBy("part").agg(F.max_by("id", weight).alias("id")).checkpoint()
            if centres.isEmpty():
                break
            seen = around(parts, inside, centres).checkpoint()
            found = seen.where("after and before").groupBy("part").agg(F.count(F.lit(1)).alias("size"), F.min("id").alias("least"))
            top = found.orderBy(F.desc("size"), "least").first()
            if whole is None:
                whole = (seen, top.least)
            best = min(best, (top["size"], top.least), key=lambda found: (-found[0], found[1]))
            rest = seen.where("not (after and before)").select("id", F.xxhash64("part", "after", "before").alias("part"))
            sizes = rest.groupBy("part").agg(F.count(F.lit(1)).alias("size"), F.min("id").alias("least"))
            worth = sizes.where((F.col("size") > 1) & ((F.col("size") > best[0]) | ((F.col("size") == best[0]) & (F.col("least") < best[1]))))
            parts = rest.join(worth.select("part"), "part", "left_semi").select("id", "part").checkpoint()
            if parts.isEmpty():
                break
            ends = lambda end: parts.select(F.col("id").alias(end), F.col("part").alias(f"{end}_part"))
            inside = (inside.select("src", "dst").join(ends("src"), "src").join(ends("dst"), "dst")
                      .where("src_part = dst_part").select("src", "dst", F.col("src_part").alias("part")).checkpoint())
        if whole is None or whole[1] != best[1]:
            whole = (around(vertices, links, vertices.where(F.col("id") == F.lit(best[1]))).checkpoint(), best[1])
        side = (F.when(F.col("after") & F.col("before"), "core").when(F.col("before"), "in")
                .when(F.col("after"), "out").otherwise("other"))
        return whole[0].select("id", side.alias("part"))
    finally:
        links.unpersist()
        edges.unpersist()


def suggested_contacts(edges: DataFrame, k: int = 5, busy_paths: int = 1_000_000) -> DataFrame:
    """For each vertex the ``k`` vertices, not yet linked to, that most of its contacts link to.

    A contact with many links in and many out would join every one of the first to
    every one of the second. Such busy contacts (more than ``busy_paths`` two-step
    paths) are left out of that join. Vertices with the same busy contacts share one
    ranked list instead: of it, each takes as many entries as it has contacts, which it
    may have to skip, and ``k`` + 1 more. The result is the same for any ``busy_paths``.
    """
    links = edges.where("src != dst").select("src", "dst").distinct().persist()
    outgoing = links.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out"))
    incoming = links.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in"))
    busy = outgoing.join(incoming, "id").where(F.col("out") * F.col("in") > busy_paths).select(F.col("id").alias("dst"))
    second = links.select(F.col("src").alias("via"), F.col("dst").alias("other"))

    calm = links.join(busy, "dst", "left_anti").select(F.col("src").alias("id"), F.col("dst").alias("via"))
    pairs = calm.join(second, "via").groupBy("id", "other").agg(F.count(F.lit(1)).alias("shared"))

    circles = (links.join(busy, "dst").groupBy(F.col("src").alias("id"))
               .agg(F.array_sort(F.collect_list("dst")).alias("circle")))
    # A pair met through calm contacts may share busy ones too.
    more = (pairs.join(circles, "id").select("id", "other", F.explode("circle").alias("via"))
            .join(second, ["via", "other"]).groupBy("id", "other").agg(F.count(F.lit(1)).alias("more")))
    pairs = pairs.join(more, ["id", "other"], "left").select(
        "id", "other", (F.col("shared") + F.coalesce("more", F.lit(0))).alias("shared"))

    listed = (circles.select("circle").distinct().select("circle", F.explode("circle").alias("via")).join(second, "via")
              .groupBy("circle", "other").agg(F.count(F.lit(1)).alias("shared")))
    best_first = Window.partitionBy("circle").orderBy(F.desc("shared"), "other")
    listed = listed.withColumn("place", F.row_number().over(best_first))
    asked = circles.join(outgoing, "id").select("id", "circle", F.explode(F.sequence(F.lit(1), (F.col("out") + 1 + k).cast("int"))).alias("place"))
    pairs = pairs.unionByName(asked.join(listed, ["circle", "place"]).select("id", "other", "shared"))

    new = (pairs.where("id != other").groupBy("id", "other").agg(F.max("shared").alias("shared"))
           .join(links.select(F.col("src").alias("id"), F.col("dst").alias("other")), ["id", "other"], "left_anti"))
    order = Window.partitionBy("id").orderBy(F.desc("shared"), "other")
    return new.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k).select(
        "id", "position", F.col("other").alias("suggested_id"), "shared")


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows by ``order`` with their position from 1.

    ``orderBy().limit()`` plans as a per-partition top-k merged on one task,
    so only k rows per partition move; the position is numbered over those k.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def ranked_words(titles: DataFrame, ranks: DataFrame, k: int = 10) -> DataFrame:
    """For every word of any title, the ``k`` best-ranked vertices whose title has it.

    Spark keeps only ``k`` vertices of a word per task before the shuffle, so a word that
    every title has costs no more than a rare one.
    """
    words = F.explode(F.array_distinct(F.split(F.lower("title"), " "))).alias("word")
    listed = titles.join(ranks, "id").select(words, "id", F.round("rank", 4).alias("score")).where("word != ''")
    best = Window.partitionBy("word").orderBy(F.desc("score"), "id")
    return listed.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k).select("word", "position", "id", "score")
