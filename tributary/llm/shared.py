"""Helpers that the text operations share."""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.session import fresh_dir, scoped_conf

# The ASCII white space that separates words: space, tab, line breaks.
BLANKS = r"[\x20\x09-\x0D]"
BLOCK = 1_000_000        # bytes of text that a Python worker handles at once

# Before a join, Spark may drop rows that a Bloom filter of the other side rules out;
# by default only for large scans. The other side must be a table read with a condition.
# The filter has 8 MB at any data size: made for some millions of wanted rows, it lets
# more of the others through to the join as these become more.
FILTERED_JOIN = {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1t",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(8 * 2**23),
    "spark.sql.optimizer.runtimeFilter.number.threshold": "1",
}


def parts_of(batch, column: int, size: int = BLOCK):
    """Slices of an Arrow batch with about ``size`` bytes in a text or binary column."""
    from pyarrow import compute as pc

    number = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy().astype(np.int64)) // size
    ends = (np.flatnonzero(np.diff(number, append=-1)) + 1).tolist()
    for i, j in zip([0, *ends], ends):
        yield batch.slice(i, j - i)


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written once to the shared checkpoint folder and read back.

    Cuts the lineage: later passes read the files, which outlive any executor.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def kept_in_place(df: DataFrame) -> DataFrame:
    """The rows kept on the executors' disks, dealt out as the plan's last shuffle left them.

    Joins on that shuffle's key move only the other side. Call ``unpersist`` after the last one.
    """
    with scoped_conf(df.sparkSession, {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "false"}):
        return df.persist(StorageLevel.DISK_ONLY)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def words_of(text: Column) -> Column:
    """The words of a text: what lies between runs of ASCII white space."""
    words = F.split(F.coalesce(text, F.lit("")), BLANKS + "+")
    return F.filter(words, lambda w: w != "")


def text_mark(text: Column) -> Column:
    """A 64-bit mark that tells apart the texts of rows sharing an id."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def rows_of(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` named by ``kept`` (doc_id, mark), each once.

    ``mark`` is ``text_mark`` of the row's text. Whole rows travel as one
    struct, so extra columns of any name pass through. Of rows that repeat
    both id and text one stays.
    """
    left = docs.select(F.col("doc_id").alias("id"), text_mark(F.col("text")).alias("mark"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    right = kept.select(F.col("doc_id").alias("kept_id"), F.col("mark").alias("kept_mark"))
    found = left.join(right, left.id.eqNullSafe(right.kept_id) & (left.mark == right.kept_mark),
                      "left_semi")
    return found.dropDuplicates(["id", "mark"]).select("row.*")
