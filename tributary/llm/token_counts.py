"""Token counts of whole texts under a byte-level BPE tokenizer, in one map pass.

A text is cut at its blanks into pre-tokens, whose encoded lengths add up to
the text's. Lengths come from two tiers: a compact broadcast table of the
corpus's most frequent pre-tokens, and a cache in each Python worker that
encodes what the table lacks. Pre-tokens are never shuffled: the frequent ones
are found with a mergeable sketch of fixed size over all texts.

A null or empty text has no tokens. Every row gives one row; repeated rows and
null ids pass through, and extra columns are ignored.
"""

from __future__ import annotations

import math
import os
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Two white-space characters in a row: there the tokenizer's own splitting
# depends on what follows, so such a stretch is encoded as part of the text.
DOUBLE_BLANK = re.compile(r"\s\s")


def pieces(text: str) -> list[str]:
    """Pre-tokens of a text without double white space.

    Each stands for a blank and what follows it; one that begins with a line
    break stands for itself.
    """
    return text.replace("\n", " \n").split(" ")


def _with_blank(piece: str) -> str:
    return piece if piece[:1] == "\n" else " " + piece


class TokenLengths(dict):
    """Pre-token -> number of tokens; encodes what it lacks.

    ``frequent`` entries stay for good. Others are forgotten together when
    more than ``room`` have gathered, which bounds the worker's memory.
    """

    def __init__(self, tokenizer, frequent: dict[str, int], room: int = 1_000_000):
        super().__init__(frequent)
        self.tokenizer, self.frequent, self.room = tokenizer, frequent, room
        self.specials = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, piece: str) -> int:
        n = self.encoded(_with_blank(piece))
        if len(self) >= self.room + len(self.frequent):
            self.clear()
            self.update(self.frequent)
        self[piece] = n
        return n

    def count(self, text: str) -> int:
        if not text:
            return 0
        if any(s in text for s in self.specials):
            return self.encoded(text)
        if DOUBLE_BLANK.search(text):
            return self._by_stretch(text)
        first, *rest = pieces(text)
        return (self.encoded(first) if first else 0) + sum(map(self.__getitem__, rest))

    def _by_stretch(self, text: str) -> int:
        """Cut before single blanks that stand between two other characters."""
        first, *rest = SINGLE_BLANK.split(text)
        return self.encoded(first) + sum(map(self.__getitem__, rest))


SINGLE_BLANK = re.compile(r"(?<=\S) (?=\S)")


def load_tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


# The worker's cache outlives a task: Spark reuses Python workers.
_WORKER: dict[str, TokenLengths] = {}


def worker_lengths(tokenizer_json: str, frequent: dict[str, int]) -> TokenLengths:
    if tokenizer_json not in _WORKER:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _WORKER.clear()
        _WORKER[tokenizer_json] = TokenLengths(Tokenizer.from_str(tokenizer_json), frequent)
    return _WORKER[tokenizer_json]


def frequent_lengths(docs: DataFrame, tokenizer_path: str, size: int) -> dict[str, int]:
    """Token lengths of about the ``size`` most frequent pre-tokens of all texts.

    A sketch that tracks a fixed number of entries is filled in every task. Those of
    about the square root of all tasks meet first, then the merged ones, so no task reads
    every sketch, and what is broadcast stays the same at any corpus size.
    """
    tasks = docs.rdd.getNumPartitions()
    seen = docs.select(F.explode(F.split(F.regexp_replace("text", "\n", " \n"), " ")).alias("piece"),
                       (F.spark_partition_id() % max(1, math.isqrt(tasks))).alias("team"))
    merged = seen.where(F.length("piece") < 40).groupBy("team").agg(F.expr(f"approx_top_k_accumulate(piece, {4 * size})").alias("sketch"))
    # Grouped by a constant: a table without pre-tokens then has no sketch instead of an empty one, which cannot be read.
    top = merged.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {4 * size})").alias("sketch")).select(
        F.explode(F.expr(f"approx_top_k_estimate(sketch, {size})")).alias("found")).select("found.item").collect()
    tokenizer = load_tokenizer(tokenizer_path)
    found = [r["item"] for r in top if r["item"] is not None]
    coded = tokenizer.encode_batch([_with_blank(p) for p in found], add_special_tokens=False)
    return {p: len(c.ids) for p, c in zip(found, coded)}


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 1024,
                 frequent_size: int = 16_384) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (n_tokens > ``limit``) of every row.

    The tokenizer is a byte-level BPE file that splits text the GPT-2 way.
    Special strings inside a text count as the tokenizer's default does.
    """
    spark = docs.sparkSession
    # Each worker reads the tokenizer from the broadcast text, not from a local path.
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(
            (f.read(), frequent_lengths(docs, tokenizer_path, frequent_size)))

    def count(batches):
        import pyarrow as pa

        lengths = worker_lengths(*shared.value)
        for batch in batches:
            counts = [lengths.count(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(counts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long"
    return rows.mapInArrow(count, schema).withColumn("over_limit", F.col("n_tokens") > limit)
