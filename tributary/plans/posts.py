"""Post-monitoring jobs over the post table, in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions import posts as pf
from ..operators import posts as ops
from ..sources.tables import read_table


def _posts(spark, data_dir):
    return read_table(spark, data_dir, "posts")


def flatten_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat post records as the monitoring job stores them."""
    return ops.flatten_posts(_posts(spark, data_dir))


def post_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space-separated hashtags of each post, in order."""
    return _posts(spark, data_dir).select("post_id", "received_at", pf.hashtags("text").alias("hashtags"))


def tracked_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts about blood donation, by the tracked terms."""
    return ops.tracked(_posts(spark, data_dir)).select("post_id", "received_at", "text")


def hashtag_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts tagged #france."""
    return ops.tagged(_posts(spark, data_dir)).select("post_id", "received_at", "text")


def urgent_text_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts holding an urgency word."""
    return ops.urgent(_posts(spark, data_dir)).select("post_id", "received_at", "text")


def annotation_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-joined distinct annotation domains per post."""
    return _posts(spark, data_dir).select(
        "post_id", "received_at", pf.annotation_domains("context_annotations").alias("domains"))


def dedup_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """One post per distinct text."""
    return ops.dedup_post_text(_posts(spark, data_dir)).select("text", "post_id", "created_at")


def urgent_posts_global_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked urgent posts deduplicated on text over the whole table."""
    return ops.urgent_global_dedup(_posts(spark, data_dir)).select("text", "post_id", "id", "created_at")


def urgent_posts_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored urgent blood requests per author location.

    The stored table is the per-second deduplicated urgent-request table; its
    batch key is a column of the data, so the table is derived here with the
    same operator the streaming job runs in each micro-batch.
    """
    return ops.per_location(ops.urgent_requests(_posts(spark, data_dir), columns=["location"]))


def approx_distinct_users_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct authors per one-minute window of creation time."""
    return ops.approx_distinct_users_per_window(_posts(spark, data_dir))


def hashtag_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag counts in 10-second windows sliding every 5 seconds."""
    return ops.hashtag_window_counts(_posts(spark, data_dir))


def request_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts, shares and different authors of each urgent blood request."""
    return ops.request_spread(_posts(spark, data_dir))
