"""N-gram Jaccard join: which documents share three quarters of their shingles.

A document is the set of its five-word shingles. Two documents link when their
sets' Jaccard similarity is at least 0.75; the result names each document's
connected component. The join is exact and depends on the size of the sets:

* Small sets list all subsets as large as the overlap a link needs. Two sets
  that share such a subset are linked, and of the sets sharing one the smallest
  is linked to every other that is linked at all, so each subset gives a star
  of links and no pairs.
* Large sets meet in inverted lists. Shingles are ordered by hash and a set
  enters only the lists of its first ones: as many as a link must share at
  least one of, and SLACK more, so that linked sets share 1 + slack lists.

Enumerating subsets costs more the larger a set is; ``boundary`` is the size up
to which it costs less than scanning lists.

First every set is compared with the one set that leads most of its lists, which
joins most near copies. Only pairs of different components are left, and only
sets that share enough lists. Their lists are drawn up anew by how rare each
shingle is, and long ones are worked off by drawing a few partners for each set
turn by turn, so a large family of near copies falls together without its pairs.
What is left is compared in full, but of sets that differ only in shingles of
their own, the smallest stands for all. A list entry also knows how much of its set
is still to come after it: two sets that first meet too late to reach the overlap
a link needs are no pair, which keeps apart texts around one common passage.
All links are checked on whole sets.

Equal sets are one node throughout, so exact copies cost nothing. Null and
empty texts have no shingles and link with nothing; a text of fewer than five
words is one shingle. Rows that repeat an id share a component if their texts
link. An empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

from math import comb

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.components import connected_components
from tributary.llm.shared import FILTERED_JOIN, kept_in_place, rows_of, stored, text_mark
from tributary.session import scoped_conf

N = 5
FEW = 8                  # mean number of hubs in a list up to which all are compared
DRAWN = 8
SCAN = 4                 # cost of one list entry, in subset signatures
ODD = np.uint64(0x9E3779B97F4A7C15)


def overlap(n: int, m: int) -> int:
    """Shingles that sets of n and m must share for a similarity of 0.75."""
    return -(-3 * (n + m) // 7)


def slack(n):
    return 2 + n // 10


def listed(n: int) -> int:
    """Number of lists that a set of n shingles enters."""
    return min(n, n + (-3 * n // 4) + 1 + slack(n))


def subset_sizes(n: int) -> list[int]:
    """Overlaps that a set of n shingles may need with a partner of any fitting size."""
    return sorted({overlap(n, m) for m in range(1, 2 * n + 1) if 4 * min(n, m) >= 3 * max(n, m)})


def boundary() -> int:
    """Largest set size for which subsets cost less than lists."""
    n = 1
    while sum(comb(n + 1, s) for s in subset_sizes(n + 1)) <= SCAN * listed(n + 1):
        n += 1
    return n


SMALL = boundary()


def _spread(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of a text's words. Only A-Z are lower-cased, and words end at ASCII white space."""
    from xxhash import xxh3_64_intdigest

    words = (text or "").encode().lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def shingled(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` words in a row."""
    out = np.full(len(words) - width + 1 if width else 0, width, np.uint64)
    for k in range(width):
        out = _spread(out * ODD + words[k:k + len(out)])
    return out


def shingle_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of a text's shingles, in order of place."""
    words = word_hashes(text)
    return shingled(words, min(N, len(words)))


def subset_keys(shingles: np.ndarray) -> list[int]:
    """Hashes of a small set's subsets, with the subset's size in the low four bits."""
    from itertools import combinations

    from xxhash import xxh3_64_intdigest

    return [xxh3_64_intdigest(np.array(c).tobytes()) >> 5 << 4 | size
            for size in subset_sizes(len(shingles)) for c in combinations(shingles, size)]


def _longs(values: list[np.ndarray]):
    """An Arrow column of arrays of longs."""
    import pyarrow as pa

    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    flat = np.concatenate([np.empty(0, np.uint64), *values]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def _profiles(batches):
    """doc_id, mark, node, n, lists and subsets of rows (doc_id, mark, text)."""
    import pyarrow as pa
    from xxhash import xxh3_64_intdigest

    met = set()  # equal sets enter the lists once in each task
    for batch in batches:
        nodes, sizes, lists, subsets = [], [], [], []
        for text in batch.column(2).to_pylist():
            s = np.unique(shingle_hashes(text))
            n, node = len(s), xxh3_64_intdigest(s.tobytes()) >> 1
            new = n > 0 and node not in met
            met.add(node)
            nodes.append(node if n else None)
            sizes.append(n)
            lists.append(s[:listed(n)] if new and 4 * n >= 3 * (SMALL + 1) else s[:0])
            subsets.append(np.array(subset_keys(s) if new and n <= SMALL else [], np.uint64))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int32()),
             _longs(lists), _longs(subsets)], ["doc_id", "mark", "node", "n", "lists", "subsets"])


def parity(shingles: np.ndarray) -> np.ndarray:
    """256 bits of a set, as four longs: whether an even or odd number of shingles falls on each.

    The bits of two sets differ in at most as many places as the sets do.
    """
    return np.packbits(np.bincount((shingles >> np.uint64(56)).astype(np.int64), minlength=256).astype(np.uint8) & 1).view(np.uint64)


def _sets(batches):
    """node, whole shingle set and its parity bits of rows (node, text)."""
    import pyarrow as pa

    for batch in batches:
        sets = [np.unique(shingle_hashes(t)) for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), _longs(sets), _longs(list(map(parity, sets)))], ["node", "shingles", "bits"])


def _needed(n: Column) -> Column:
    """Lists that linked sets share at least, where the smaller has n shingles."""
    return 1 + 2 + F.floor(n / 10)


def _sizes_fit(n: str, m: str) -> Column:
    return 4 * F.least(n, m) >= 3 * F.greatest(n, m)


def _within_reach(n: str, m: str, rest: Column) -> Column:
    """Whether sets of n and m can still reach the overlap of a link with ``rest`` shingles to come."""
    return 3 * (F.col(n) + F.col(m)) <= 7 * rest


def _small_links(profiles: DataFrame) -> DataFrame:
    """Links between small sets: each subset's smallest set with the others."""
    rows = profiles.select("node", "n", F.explode("subsets").alias("key"))
    lead = rows.groupBy("key").agg(F.min(F.struct("n", "node")).alias("lead"), F.max("node").alias("top"),
                                   F.min("node").alias("low")).where("low != top").select("key", "lead")
    need = F.ceil(3 * (F.col("n") + F.col("lead.n")) / 7)
    return rows.join(lead, "key").where((F.col("node") != F.col("lead.node")) & (F.col("key").bitwiseAND(15) >= need)) \
        .select(F.col("node").alias("a"), F.col("lead.node").alias("b")).distinct()


def _shares_enough() -> Column:
    """Whether a set of n shingles shares ``count`` lists, as many as a link needs at least."""
    return F.col("count") >= _needed(F.ceil(0.75 * F.col("n")))


def _shared_lists(profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(h, node, n) of lists with several sets, for sets that share enough of them to be linked.

    Also (node, n, count): how many lists each set shares.
    """
    one = Window.partitionBy("h")
    rows = profiles.select(F.explode("lists").alias("h"), "node", "n")
    rows = rows.select("h", "node", "n", F.min("node").over(one).alias("low"), F.max("node").over(one).alias("top"))
    rows = stored(rows.where("low != top").dropDuplicates(["h", "node"]).select("h", "node", "n"), "shared-lists")
    counts = stored(rows.groupBy("node", "n").count(), "list-counts")
    able = counts.where(_shares_enough())
    return stored(rows.join(able.select("node"), "node", "left_semi"), "candidate-lists"), counts


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough.

    ``sets`` stay where they are: only the pairs move to them. A set can be ``b`` of very many
    pairs, so these sets are read anew for a join that can split them over tasks.
    """
    pairs = stored(pairs, "pairs")
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = stored(sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
                   .join(pairs.select("b").distinct(), "b", "left_semi"), "partner-sets")
    both = pairs.join(left, "a").join(right, "b")
    both = both.select("a", "b", (F.size("of_a") + F.size("of_b")).alias("total"),
                       F.size(F.array_intersect("of_a", "of_b")).alias("common"))
    return both.where("100 * common >= 75 * (total - common)").select("a", "b")


def _family_pairs(lists: DataFrame) -> DataFrame:
    """Each set with the set that leads most of its lists."""
    lead = lists.groupBy("h").agg(F.min(F.struct("node", "n")).alias("lead"))
    led = lists.join(lead, "h").where("node != lead.node").groupBy(
        "node", "n", F.col("lead.node").alias("b"), F.col("lead.n").alias("m")).count()
    led = led.where(_sizes_fit("n", "m") & (2 * F.col("count") >= _needed(F.least("n", "m"))))
    return led.groupBy("node").agg(F.max(F.struct("count", "b")).alias("best")).select(
        F.col("node").alias("a"), F.col("best.b").alias("b"))


def _rarest_lists(lists: DataFrame, roots: DataFrame, sets: DataFrame) -> DataFrame:
    """(h, node, n, rest, hub) of the rarest shingles of sets that may have links beyond their component.

    ``rest`` counts the set's shingles from this one on, in order of rarity.

    Counted over the whole sets of these candidates, the rarest quarter of a
    set and one more hold a shingle of every set linked to it. Text that many
    documents share is common, so it brings few of them together here.

    Candidates whose shared shingles are the same have equal overlaps with any
    other set. The smallest of them is their hub: what links to one of them
    links to the hub, and hubs of linked sets are linked.
    """
    rows = lists.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = rows.groupBy("h").agg(F.min("root").alias("low"), F.max("root").alias("top")).where("low != top")
    able = stored(rows.join(mixed.select("h"), "h", "left_semi").groupBy("node", "n").count()
                  .where(_shares_enough()).select("node", "n"), "candidates")
    full = sets.join(able, "node").select("node", "n", F.explode("shingles").alias("h"))
    shared = full.groupBy("h").agg(F.count(F.lit(1)).alias("k")).where("k > 1")
    known = full.join(shared, "h").groupBy("node", "n").agg(F.array_sort(F.collect_list(F.struct("k", "h"))).alias("shared"))
    # Shingles of one set alone are the rarest and come first, without a list.
    room = (F.col("n") - F.ceil(0.75 * F.col("n")) + 1 - (F.col("n") - F.size("shared"))).cast("int")
    known = stored(known.select("node", "n", F.xxhash64(F.array_sort("shared.h")).alias("kernel"), F.size("shared").alias("known"),
                                F.slice("shared", F.lit(1), F.greatest(room, F.lit(0)))["h"].alias("rarest")), "rarest-shingles")
    hubs = known.groupBy("kernel").agg(F.min(F.struct("n", "node")).alias("hub")).select(
        F.col("hub.node").alias("node"), F.lit(True).alias("hub"))
    rarest = known.where(F.size("rarest") > 0).join(hubs, "node", "left").select(
        "node", "n", F.coalesce("hub", F.lit(False)).alias("hub"), "known", F.posexplode("rarest").alias("place", "h"))
    return stored(rarest.select("h", "node", "n", "hub", (F.col("known") - F.col("place")).alias("rest")), "rarest-lists")


def _mixed(lists: DataFrame, roots: DataFrame) -> DataFrame:
    """The lists that still hold several components, with their number of hubs.

    An entry that cannot reach a link even with its list's smallest set is left out.
    """
    rows = lists.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    per_list = rows.groupBy("h").agg(F.count_if("hub").alias("hubs"), F.min("n").alias("least"),
                                     F.min("root").alias("low"), F.max("root").alias("top"))
    rows = rows.join(per_list.where("low != top").select("h", "hubs", "least"), "h")
    return stored(rows.where(_within_reach("n", "least", F.col("rest"))).drop("least"), "mixed-lists")


def _drawn_pairs(rows: DataFrame, turn: int) -> DataFrame:
    """Each set with up to DRAWN sets that its lists draw as leaders this turn."""
    lead = rows.groupBy("h").agg(F.min(F.struct(F.xxhash64(F.lit(turn), "h", "node"), "node", "n", "rest", "root")).alias("lead"))
    led = rows.join(lead, "h").where((F.col("root") != F.col("lead.root")) & _sizes_fit("n", "lead.n")
                                     & _within_reach("n", "lead.n", F.least("rest", "lead.rest")))
    led = led.groupBy("node", F.col("lead.node").alias("b")).agg(F.count(F.lit(1)).alias("count"))
    best = led.groupBy("node").agg(F.slice(F.sort_array(F.collect_list(F.struct("count", "b")), False), 1, DRAWN).alias("best"))
    return best.select(F.col("node").alias("a"), F.explode("best.b").alias("b"))


def _few_differ(a: str, b: str) -> Column:
    """Whether parity bits leave room for a link: linked sets of n and m differ in (n + m) / 7 shingles at most."""
    differ = sum((F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(4)), F.lit(0))
    return 7 * differ <= F.col("n_a") + F.col("n_b")


def _all_pairs(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Every two sets of different components, one of them a hub, that may be linked by what their lists tell.

    The smaller set of a link holds a shared shingle among its rarest seventh,
    so only those entries look for partners of at least their size.
    """
    rows = rows.join(sets.select("node", "bits"), "node")
    side = lambda x, rows: rows.select("h", *[F.col(c).alias(f"{c}_{x}") for c in ("node", "n", "rest", "root", "hub", "bits")])
    smaller, larger = side("a", rows.where(_within_reach("n", "n", F.col("rest")))), side("b", rows)
    return smaller.join(larger, "h").where(
        (F.col("root_a") != F.col("root_b")) & (F.col("hub_a") | F.col("hub_b"))
        & F.expr("n_a < n_b OR n_a = n_b AND node_a < node_b") & _sizes_fit("n_a", "n_b")
        & _within_reach("n_a", "n_b", F.least("rest_a", "rest_b")) & _few_differ("bits_a", "bits_b")).select(
            F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def _joined(roots: DataFrame, links: DataFrame) -> DataFrame:
    return connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(links))


def _components(lists: DataFrame, sets: DataFrame, links: DataFrame) -> DataFrame:
    """Components of all links, from the links found so far.

    While lists hold many hubs, each turn compares every set with a few others drawn from
    its lists; what links falls together and leaves the lists. Once few are left, or a
    turn joins few of the components, every set is compared with all hubs of its lists.
    """
    roots = connected_components(links)
    lists = _rarest_lists(lists, roots, sets)
    before, turn = float("inf"), 0
    while True:
        rows = _mixed(lists, roots)
        entries, pairs, apart = rows.agg(F.count(F.lit(1)), F.sum("hubs"), F.count_distinct("root")).first()
        if not entries:
            return roots
        last = pairs <= FEW * entries or apart > 0.8 * before
        found = stored(_linked(_all_pairs(rows, sets) if last else _drawn_pairs(rows, turn), sets), f"found-links-{turn}")
        before, turn = apart, turn + 1
        if not found.isEmpty():
            roots = _joined(roots, found)
        if last:
            return roots


def similar_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id, kept (one row of each component) and mark of every row."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", text_mark(F.col("text")).alias("mark"), "text")
    profiles = stored(rows.mapInArrow(_profiles, f"doc_id {kind}, mark long, node long, n int, "
                                      "lists array<long>, subsets array<long>"), "shingle-profiles")
    lists, counts = _shared_lists(profiles)
    # One row of each set. The condition is applied to the stored rows, which lets Spark filter the texts by them.
    wanted = profiles.join(counts.select("node", "count"), "node").groupBy("node", "n", "count").agg(
        F.min(F.struct("doc_id", "mark")).alias("row"))
    wanted = stored(wanted.select("node", "n", "count", F.col("row.doc_id").alias("id"), F.col("row.mark").alias("row_mark")),
                    "set-rows").where(_shares_enough())
    texts = rows.join(wanted, (rows.mark == wanted.row_mark) & rows.doc_id.eqNullSafe(wanted.id)).select("node", "text")
    with scoped_conf(docs.sparkSession, FILTERED_JOIN):
        sets = kept_in_place(texts.mapInArrow(_sets, "node long, shingles array<long>, bits array<long>").dropDuplicates(["node"]))
    links = stored(_small_links(profiles).union(_linked(_family_pairs(lists), sets)), "family-links")
    roots = _components(lists, sets, links)
    sets.unpersist()
    placed = profiles.select("doc_id", "mark", "node", "n").join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    first = placed.where("root is not null").groupBy("root").agg(F.min(F.struct("doc_id", "mark")).alias("first"))
    out = placed.join(first, "root", "left")
    alone = F.col("first").isNull()
    return out.select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"),
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        (alone | (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("mark") == F.col("first.mark")))).alias("kept"),
        "mark")


def one_of_similar(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each component, with all its columns."""
    return rows_of(docs, similar_groups(docs).where("kept"))
