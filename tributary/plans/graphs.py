"""Link-graph and people-graph jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import graph as g
from ..session import fresh_dir
from ..sources.tables import read_table
from ..sources.text_lines import parse_edge_lines
from ..sources.text_lines import parse_title_lines as parse_titles


# ---- link graph: raw text lines ------------------------------------------------

def _links(spark, data_dir):
    return parse_edge_lines(read_table(spark, data_dir, "link_lines"))


def _titles(spark, data_dir):
    return parse_titles(read_table(spark, data_dir, "title_lines"))


def parse_link_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed edges from the raw edge-list text."""
    return _links(spark, data_dir)


def parse_title_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page id and title from the raw title lines."""
    return _titles(spark, data_dir)


def titled_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link-graph vertices with their titles, 'xxxx' where a page has none."""
    return g.with_default_title(g.build_vertices(_links(spark, data_dir)), _titles(spark, data_dir))


def page_rank_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every page of the link graph, to tolerance 0.0001.

    The parsed edges are cached while the ranks are computed (they feed the
    vertex set, the out-degrees and the weighted edges); the returned ranks
    are checkpointed, so nothing depends on the cache afterwards.
    """
    edges = _links(spark, data_dir).select("src", "dst").persist()
    try:
        return g.pagerank(spark, g.build_vertices(edges), edges)
    finally:
        edges.unpersist()


def page_rank_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The link-ranking job: the ten best-ranked titled pages.

    Ranked pages are joined to the parsed titles (pages without a title line
    drop out), then sorted by rank, title and id. The ten rows are written to
    a run folder and printed.
    """
    ranks = page_rank_scores(spark, data_dir)
    titled = ranks.join(_titles(spark, data_dir), "id")
    best = g.top_k(titled, 10, F.desc("rank"), F.asc("title"), F.asc("id"))
    out = fresh_dir(spark, "page_rank_top_titles")
    best.select("position", "id", "title", "rank").write.parquet(out)
    result = spark.read.parquet(out)
    result.orderBy("position").show(10, truncate=False)
    return result


def page_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search job: for every title word, the ten best-ranked pages whose title has it."""
    return g.ranked_words(_titles(spark, data_dir), page_rank_scores(spark, data_dir))


def link_graph_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """The site-structure job: the core of pages that all reach each other, and what leads into it or out of it."""
    return g.core_and_sides(_links(spark, data_dir))


def link_in_degree_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most linked-to pages with titles ('xxxx' if missing)."""
    deg = g.in_degrees(_links(spark, data_dir))
    best = g.top_k(deg, 10, F.desc("in_degree"), F.asc("id"))
    titled = g.with_default_title(best.select("id", "position", "in_degree"), _titles(spark, data_dir),
                                  keep=("position", "in_degree"))
    return titled.select("position", "id", "title", "in_degree")


# ---- people graph ---------------------------------------------------------------

def _people(spark, data_dir):
    return read_table(spark, data_dir, "people").select(F.col("person_id").alias("id"), "name", "age")


def _people_graph(spark, data_dir):
    relations = read_table(spark, data_dir, "relations")
    return g.build_vertices(relations, _people(spark, data_dir)), relations


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming relations per person vertex."""
    return g.in_degrees(read_table(spark, data_dir, "relations"))


def relation_out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outgoing relations per person vertex (high fan-out sources drive PageRank cost)."""
    return g.out_degrees(read_table(spark, data_dir, "relations"))


def vertices_aged_28(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of person vertices aged exactly 28."""
    vertices, _ = _people_graph(spark, data_dir)
    return g.count_vertices(vertices, F.col("age") == 28)


def descending_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of relations whose source id exceeds the destination id."""
    return g.count_edges(read_table(spark, data_dir, "relations"), F.col("src") > F.col("dst"))


def relation_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every relation with both endpoints' name and age.

    Endpoints without a people row carry null attributes, so the left joins
    to the people table give the same rows as joining the full vertex set.
    """
    relations = read_table(spark, data_dir, "relations")
    return g.triplets(relations, _people(spark, data_dir)).select(
        "src", "dst", "attr", "src_name", "src_age", "dst_name", "dst_age")


def link_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sentence per relation naming who is linked to whom."""
    relations = read_table(spark, data_dir, "relations")
    return g.describe_links(g.triplets(relations, _people(spark, data_dir), attrs=("name",)))


def people_graph_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The people-graph job: one row of counts, with side outputs.

    The in-degree rows and the link sentences are the printed side outputs;
    since they grow with the graph they are written in full as text to a run
    folder, and only a console preview of each is printed.
    """
    vertices, relations = _people_graph(spark, data_dir)
    out = fresh_dir(spark, "people_graph_report")
    deg = g.in_degrees(relations)
    deg.select(F.format_string("(%d,%d)", "id", "in_degree").alias("value")).write.text(f"{out}/in_degrees")
    sentences = g.describe_links(g.triplets(relations, _people(spark, data_dir), attrs=("name",)))
    sentences.select(F.coalesce("sentence", F.lit("")).alias("value")).write.text(f"{out}/sentences")
    written = spark.read.text(f"{out}/in_degrees")
    written.show(20, truncate=False)
    spark.read.text(f"{out}/sentences").show(20, truncate=False)
    return spark.range(1).select(
        written.agg(F.count(F.lit(1))).scalar().alias("in_degree_rows"),
        g.count_vertices(vertices, F.col("age") == 28).scalar().alias("aged_28"),
        g.count_edges(relations, F.col("src") > F.col("dst")).scalar().alias("descending_edges"),
        relations.agg(F.count(F.lit(1))).scalar().alias("triplets"))


def people_page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank over the people graph (isolated people included)."""
    relations = read_table(spark, data_dir, "relations").select("src", "dst").persist()
    try:
        vertices = g.build_vertices(relations, _people(spark, data_dir).select("id"))
        return g.pagerank(spark, vertices, relations)
    finally:
        relations.unpersist()


def steps_to_most_linked_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many relations lead from each person to the one with most incoming relations."""
    vertices, relations = _people_graph(spark, data_dir)
    top = g.in_degrees(relations).orderBy(F.desc("in_degree"), "id").first()
    return g.steps_to(vertices, relations, top and top.id)


def contact_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five new contacts for each person: those that most of their contacts are linked to."""
    return g.suggested_contacts(read_table(spark, data_dir, "relations"))
