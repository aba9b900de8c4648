"""A training corpus from raw documents, in stages.

Each stage takes (spark, docs, sf_dir) and returns the documents it leaves, with
their columns; the last returns the documents as token ids. ``run`` applies the
stages in order; every result is written as Parquet and read back as the next
stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.llm import exact_dedup, jaccard_join, mixing, quality, segmentation
from tributary.llm.jobs import tokenizer
from tributary.llm.shared import stored, table


def sound(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.sound_rows(docs)


def unique(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.one_of_each(docs)


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return jaccard_join.one_of_similar(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents sampled to the target weights of sources, languages and topics."""
    return mixing.sampled_rows(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as sampled SentencePiece ids."""
    return segmentation.sampled_pieces(docs, tokenizer("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", sound),
    ("exact dedup", unique),
    ("n-gram Jaccard join", distinct),
    ("mixing sources to target weights", mixed),
    ("SentencePiece encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents table taken through all stages."""
    docs = table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES[:-1]):
        docs = stored(stage(spark, docs, sf_dir), f"corpus-stage-{k}")
    return STAGES[-1][1](spark, docs, sf_dir)
