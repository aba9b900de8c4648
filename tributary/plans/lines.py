"""Text-line jobs over binary line events, in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import words as w
from ..sources.tables import read_table


def _lines(spark, data_dir):
    return w.decode_lines(read_table(spark, data_dir, "line_events"))


def split_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space-separated tokens of each line, empty tokens kept."""
    return w.tokens(_lines(spark, data_dir))


def split_tokens_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens with trailing empty tokens dropped."""
    return w.tokens(_lines(spark, data_dir), trimmed=True)


def token_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each token over all lines."""
    return w.word_count(w.words(_lines(spark, data_dir)))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent non-empty tokens with their counts."""
    return w.top_words(w.words(_lines(spark, data_dir)), 20)
