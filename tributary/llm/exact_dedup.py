"""Exact duplicates: equal texts found by a 128-bit content hash, then by bytes.

Texts are equal when they are the same after all ASCII white space is deleted.
Rows are grouped by hash; groups of several rows are then compared byte by
byte, and a group that holds different texts is divided by text. Of equal rows
the one with the longest original text stays, then the smallest id.

A null text counts as empty. Rows that repeat an id and a text are copies of
each other; ``one_of_each`` keeps one of them. A null id sorts first. An empty
table gives an empty result, and extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.shared import BLANKS, FILTERED_JOIN, rows_of, stored, text_mark
from tributary.session import scoped_conf


def squeezed(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS + "+", "")


def _key(body: Column, hash_chars: int) -> Column:
    return F.substring(F.sha2(body, 256), 1, hash_chars)


def _mixed_texts(docs: DataFrame, repeated: DataFrame, hash_chars: int) -> DataFrame:
    """The hashes that stand for more than one text among the rows ``repeated`` (doc_id, mark).

    Equal texts fold together in each task, so a large group is not one task's work.
    """
    texts = docs.select("doc_id", text_mark(F.col("text")).alias("mark"), squeezed(F.col("text")).alias("body"))
    repeated = repeated.select(F.col("doc_id").alias("id"), F.col("mark").alias("repeated_mark"))
    texts = texts.join(repeated, (texts.mark == repeated.repeated_mark) & texts.doc_id.eqNullSafe(repeated.id), "left_semi")
    with scoped_conf(docs.sparkSession, FILTERED_JOIN):
        texts = stored(texts.select(_key(F.col("body"), hash_chars).alias("key"), "body"), "repeated-texts")
    return texts.distinct().groupBy("key").count().where("count > 1").select("key")


def _grouped(members: DataFrame) -> DataFrame:
    """Each row with the row that stays of those with its key and body."""
    best = members.groupBy("key", "body").agg(
        F.min(F.struct((-F.col("n_points")).alias("shorter"), "doc_id", "mark")).alias("best"),
        F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    out = members.join(best, ["key", "body"], "left")
    keep_id = F.when(F.col("best").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id"))
    stays = F.col("best").isNull() | (F.col("doc_id").eqNullSafe(F.col("best.doc_id"))
                                      & (F.col("mark") == F.col("best.mark")))
    return out.select("doc_id", keep_id.alias("keep_id"),
                      F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                      stays.alias("kept"), "text_sha256", "mark")


def exact_groups(docs: DataFrame, hash_chars: int = 32) -> DataFrame:
    """One row per document with the row of its group that stays.

    ``docs`` has doc_id and text. Returns doc_id, keep_id, group_size, kept,
    text_sha256 (of the text without white space) and mark (``text_mark``).
    ``hash_chars`` hex digits of the digest form the grouping hash: 32 digits
    are 128 bits.
    """
    body = squeezed(F.col("text"))
    digests = stored(docs.select(
        "doc_id", F.sha2(body, 256).alias("text_sha256"),
        F.length(F.coalesce("text", F.lit(""))).alias("n_points"),
        text_mark(F.col("text")).alias("mark"),
    ).withColumn("key", F.substring("text_sha256", 1, hash_chars)), "text-digests")
    by_hash = stored(_grouped(digests.withColumn("body", F.lit(""))), "hash-groups")
    mixed = _mixed_texts(docs, by_hash.where("group_size > 1"), hash_chars)
    if mixed.isEmpty():
        return by_hash
    # Different texts met under one hash: the text itself joins the key.
    hit = docs.select("doc_id", squeezed(F.col("text")).alias("body"), text_mark(F.col("text")).alias("mark"))
    hit = (hit.withColumn("key", _key(F.col("body"), hash_chars))
           .join(mixed, "key", "left_semi").distinct()
           .select(F.col("doc_id").alias("hit_id"), F.col("mark").alias("hit_mark"), "body"))
    members = digests.join(hit, digests.doc_id.eqNullSafe(hit.hit_id)
                           & (digests.mark == hit.hit_mark), "left").drop("hit_id", "hit_mark")
    return _grouped(members.withColumn("body", F.coalesce("body", F.lit(""))))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    return rows_of(docs, exact_groups(docs).where("kept"))
