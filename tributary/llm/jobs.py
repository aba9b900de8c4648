"""The training-data operations applied to the tables of a data folder.

Every job is a function of (spark, data_dir) and covers the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tributary.llm import (exact_dedup, jaccard_join, licences, line_windows, main_text, mixing, passages, perspectives,
                             quality, segmentation, token_alignment, token_counts)
from tributary.llm.shared import table


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the copy of its text that stays."""
    return exact_dedup.exact_groups(table(spark, data_dir, "documents")).drop("mark")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text statistics and whether the quality rules keep it."""
    return quality.quality_verdicts(table(spark, data_dir, "documents")).drop("mark")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's token count, and whether it exceeds a 1,024-token context."""
    return token_counts.token_counts(table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each conversation rendered once per participant, with loss masks."""
    return perspectives.perspective_views(table(spark, data_dir, "conversations"))


def sampled_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document as sampled SentencePiece ids, with a check that they decode to its text."""
    return segmentation.sampled_pieces(table(spark, data_dir, "documents"), tokenizer("piece_bpe_32k.model"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's mixing cell, raked weight and sampling decision."""
    return mixing.mixture(table(spark, data_dir, "documents")).drop("mark")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the passages of lines that an earlier place already has."""
    return line_windows.without_repeated_lines(table(spark, data_dir, "documents"))


def licence_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document declares."""
    return licences.licence_scan(table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's component of near-duplicates by five-word shingles."""
    return jaccard_join.similar_groups(table(spark, data_dir, "documents")).drop("mark", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document already has."""
    return passages.repeated_passages(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return main_text.extracted(table(spark, data_dir, "pages"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document's tokens under two vocabularies match."""
    return token_alignment.alignment(table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"),
                                     tokenizer("piece_bpe_32k.model"))
