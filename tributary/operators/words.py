"""Token streams and word counts over text lines.

Counting is a partial aggregate: each task counts its own tokens before the
shuffle, so a very common token (the empty one, say) costs one row per task
rather than one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as tf


def decode_lines(events: DataFrame, body: str = "body", keep=("event_id", "arrived_at")) -> DataFrame:
    """Binary event bodies to text lines (invalid UTF-8 becomes U+FFFD)."""
    return events.select(*keep, tf.decode_utf8(body).alias("value"))


def tokens(lines: DataFrame, value: str = "value", keep=("event_id",), trimmed: bool = False) -> DataFrame:
    """One row per token with its position from 1 within the line."""
    split = tf.split_on_space_trimmed(value) if trimmed else tf.split_on_space(value)
    return (lines.select(*keep, F.posexplode(split).alias("pos", "word"))
            .select(*keep, (F.col("pos") + 1).cast("int").alias("position"), "word"))


def words(lines: DataFrame, value: str = "value", keep=(), trimmed: bool = False) -> DataFrame:
    """One row per token (no position), keeping ``keep`` columns."""
    split = tf.split_on_space_trimmed(value) if trimmed else tf.split_on_space(value)
    return lines.select(*keep, F.explode(split).alias("word"))


def word_count(tokens_df: DataFrame, *keys: str) -> DataFrame:
    """Occurrences per token (and optional grouping keys)."""
    return tokens_df.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("count"))


def windowed_word_count(tokens_df: DataFrame, ts: str, size: str = "10 seconds",
                        slide: str = "5 seconds") -> DataFrame:
    """Token counts per sliding, epoch-aligned, half-open window of ``ts``."""
    return (tokens_df.groupBy(F.window(ts, size, slide), "word")
            .agg(F.count(F.lit(1)).alias("count")))


def flatten_window(df: DataFrame, *rest: str) -> DataFrame:
    return df.select(F.col("window.start").alias("window_start"),
                     F.col("window.end").alias("window_end"), *rest)


def top_words(tokens_df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-empty tokens with their counts.

    Counts come from the distributed partial aggregate and the top ``k`` from
    a per-partition top-k merge, so the answer is exact (well inside any
    approximation bound) and only k rows per partition reach the final task.
    """
    counts = word_count(tokens_df.filter(F.col("word") != ""))
    return (counts.orderBy(F.desc("count"), F.asc("word")).limit(k)
            .select("word", F.col("count").alias("approx_count")))
