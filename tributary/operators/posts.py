"""Social-post monitoring: flattening, term filters, dedup and windowed counts.

Deduplication keeps one survivor per text with ``min`` over an ordering
struct. ``min`` is a partial aggregate, so a text repeated by thousands of
reposts is reduced map-side before the shuffle instead of landing whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import posts as pf
from ..functions.keys import epoch_bucket


def flatten_posts(posts: DataFrame) -> DataFrame:
    """The flat record the monitoring job stores, plus identifying columns."""
    return posts.select(
        "post_id", "received_at", "created_at",
        F.col("user.id").alias("id"),
        pf.format_post_date("created_at").alias("date"),
        F.col("user.name").alias("user"),
        "text",
        F.col("user.location").alias("location"),
        "retweet",
        pf.hashtags("text").alias("hashtags"))


def order_posts(df: DataFrame, legacy: bool = False, within: tuple[str, ...] = ()) -> DataFrame:
    """Posts in creation order (ties by post id), inside each group of equal ``within`` columns.

    ``legacy=True`` sorts by the Java-style date text instead, which orders
    alphabetically by weekday name first (Fri before Mon), as text dates do.
    """
    if legacy:
        return df.orderBy(*within, pf.format_post_date("created_at"), "post_id")
    return df.orderBy(*within, "created_at", "post_id")


def tracked(posts: DataFrame, terms=pf.TRACKED_TERMS) -> DataFrame:
    """Posts holding one of ``terms`` as a whole term, any case."""
    return posts.filter(pf.matches_any_term("text", terms))


def tagged(posts: DataFrame, tag: str = pf.DEFAULT_HASHTAG) -> DataFrame:
    """Posts carrying ``tag`` as a whole term, any case."""
    return posts.filter(pf.has_hashtag("text", tag))


def urgent(posts: DataFrame, needles=pf.URGENCY_WORDS) -> DataFrame:
    """Posts whose text contains an urgency word (case-sensitive substring)."""
    return posts.filter(pf.contains_any("text", needles))


def dedup_by_text(df: DataFrame, order: list, keep: list[str]) -> DataFrame:
    """One row per exact text, the survivor being the least by ``order``.

    ``order`` is a list of column expressions compared left to right;
    ``keep`` names the output columns (available in ``df``).
    """
    ordered = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                       *[F.col(k).alias(k) for k in keep])
    return (df.groupBy("text").agg(F.min(ordered).alias("_s"))
            .select("text", *[F.col(f"_s.{k}").alias(k) for k in keep]))


# How a shared post begins.
SHARE_PREFIX = r"\ART @[^ :]+: "


def nulls_last(c):
    return [F.col(c).isNull(), F.col(c)]


# Columns of the stored urgent-request table.
URGENT_COLUMNS = ["batch_start", "post_id", "id", "date", "user", "text", "location", "retweet", "hashtags"]


def urgent_requests(posts: DataFrame, batch_seconds: int = 1, columns=None) -> DataFrame:
    """Tracked, urgent posts, flattened and deduplicated on text per arrival batch.

    The batch is the ``batch_seconds``-long span of ``received_at`` aligned to
    the epoch. Within a batch one row per text survives: earliest
    ``created_at``, then smallest author id (nulls last), then smallest post
    id. The same text in another batch is kept again. ``columns`` limits the
    survivor's carried columns (all stored columns and ``created_at`` by
    default), which lets the scan read only what the caller needs.
    """
    flat = flatten_posts(urgent(tracked(posts))).withColumn(
        "batch_start", epoch_bucket("received_at", batch_seconds))
    order = F.struct(F.col("created_at"), F.col("id").isNull(), F.col("id"), F.col("post_id"))
    carried = [c for c in (columns or URGENT_COLUMNS + ["created_at"]) if c not in ("batch_start", "text")]
    best = (flat.groupBy("batch_start", "text")
            .agg(F.min(F.struct(order.alias("o"), *[F.col(c) for c in carried])).alias("_s")))
    return best.select("batch_start", "text", *[F.col(f"_s.{c}").alias(c) for c in carried])


def urgent_global_dedup(posts: DataFrame) -> DataFrame:
    """Tracked urgent posts, one per distinct text over the whole table."""
    rows = urgent(tracked(posts)).select("text", "post_id", F.col("user.id").alias("id"),
                                         "created_at", "received_at")
    order = [F.col("created_at"), *nulls_last("id"), F.col("post_id"), F.col("received_at")]
    return dedup_by_text(rows, order, ["post_id", "id", "created_at"])


def dedup_post_text(posts: DataFrame) -> DataFrame:
    """One post per distinct text: earliest created_at, post_id, received_at."""
    order = [F.col("created_at"), F.col("post_id"), F.col("received_at")]
    return dedup_by_text(posts, order, ["post_id", "created_at"])


def approx_distinct_users_per_window(posts: DataFrame, size: str = "1 minute", log_size: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct authors per tumbling window of created_at.

    The sketch has 2 to the power ``log_size`` registers; small groups are counted almost exactly.
    """
    return (posts.groupBy(F.window("created_at", size))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user.id", log_size)).alias("approx_users"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "approx_users"))


def hashtag_window_counts(posts: DataFrame, size: str = "10 seconds", slide: str = "5 seconds") -> DataFrame:
    """Hashtag occurrences per sliding window of created_at."""
    tags = posts.select("created_at", F.explode(pf.hashtags("text")).alias("hashtag"))
    return (tags.groupBy(F.window("created_at", size, slide), "hashtag")
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "hashtag", "count"))


def request_spread(posts: DataFrame) -> DataFrame:
    """Posts, shares and authors of each tracked, urgent request text.

    A share repeats a post's text behind ``RT @name: ``; without that prefix both are
    the same request. Posts and authors are reduced to one row per text and id
    before they are counted, so a request shared by millions is no single task's work.
    """
    rows = posts.select("post_id", F.col("user.id").alias("author"), "created_at",
                        F.regexp_replace("text", SHARE_PREFIX, "").alias("request"),
                        F.col("text").rlike(SHARE_PREFIX).alias("share"))
    rows = urgent(tracked(rows.withColumnRenamed("request", "text")))
    by_post = rows.groupBy("text", "post_id").agg(F.max("share").alias("share"), F.min("created_at").alias("created_at"))
    spread = by_post.groupBy("text").agg(F.count(F.lit(1)).alias("posts"), F.count_if("share").alias("shares"),
                                         F.min("created_at").alias("first_created_at"))
    authors = rows.select("text", "author").distinct().groupBy("text").agg(F.count("author").alias("authors"))
    return spread.join(authors, "text").select("text", "posts", "shares", "authors", "first_created_at")


def per_location(rows: DataFrame) -> DataFrame:
    """Rows per exact location value (null is its own group)."""
    return rows.groupBy("location").agg(F.count(F.lit(1)).alias("requests"))


def posts_per_hashtag(posts: DataFrame, seconds: int) -> DataFrame:
    """Posts with each hashtag per ``seconds``-long window of creation time; a repeated hashtag counts once."""
    tags = posts.select(epoch_bucket("created_at", seconds).alias("window_start"),
                        F.explode(F.array_distinct(pf.hashtags("text"))).alias("hashtag"))
    return tags.groupBy("window_start", "hashtag").agg(F.count(F.lit(1)).alias("posts"))


def hashtag_trends(counts: DataFrame, seconds: int, k: int = 10) -> DataFrame:
    """The ``k`` most used hashtags of each window and their change since the window before.

    ``counts`` (window_start, hashtag, posts) may hold several partial counts of a window.
    """
    totals = counts.groupBy("window_start", "hashtag").agg(F.sum("posts").alias("posts"))
    earlier = Window.partitionBy("hashtag").orderBy("window_start")
    is_next = F.unix_seconds("window_start") - F.unix_seconds(F.lag("window_start").over(earlier)) == seconds
    change = F.col("posts") - F.when(is_next, F.lag("posts").over(earlier)).otherwise(0)
    best = Window.partitionBy("window_start").orderBy(F.desc("posts"), "hashtag")
    ranked = totals.withColumn("change", change).withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    return ranked.select("window_start", (F.col("window_start") + F.expr(f"INTERVAL {int(seconds)} SECONDS")).alias("window_end"),
                         "position", "hashtag", "posts", "change")


def activity_by_slot(posts: DataFrame, seconds: int) -> DataFrame:
    """Posts of each known author per ``seconds``-long slot of creation time and text, with the first and last of them."""
    slot = F.floor(F.unix_micros("created_at") / F.lit(seconds * 1_000_000)).alias("slot")
    return posts.where("user_id is not null").groupBy("user_id", slot, "text").agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last"), F.count(F.lit(1)).alias("posts"))


def sessions(activity: DataFrame, seconds: int) -> DataFrame:
    """Sessions of each author: posts created at most ``seconds`` after the one before.

    ``activity`` comes from :func:`activity_by_slot` and may hold a slot in several parts. Posts
    of one slot are never further apart than a session allows, so whole slots are put
    in order, not posts: an author who floods the feed has no more of them than any other.
    """
    slots = activity.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begins = slots.withColumn("begins", F.when(pause.isNull() | (pause > seconds * 1_000_000), F.col("first")))
    placed = begins.select("user_id", "slot", F.last("begins", ignorenulls=True).over(in_order).alias("session_start"))
    by_text = activity.join(placed, ["user_id", "slot"]).groupBy("user_id", "session_start", "text").agg(
        F.max("last").alias("last"), F.sum("posts").alias("posts"))
    return by_text.groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("posts").alias("posts"), F.count("text").alias("texts"))
