"""Parquet table scans.

Tables live one per Parquet file (or folder) under a data folder given by
the caller. Scans are lazy; Catalyst pushes filters and column pruning into
the Parquet reader, so callers select only the columns they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Load a Parquet file or folder with the schema of its footer."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load table ``name`` from ``data_dir``."""
    return scan_parquet(spark, table_path(data_dir, name))


def table_key(spark: SparkSession, path: str) -> str:
    """A short key naming a table's current contents: its path, total size and newest change."""
    import hashlib
    from pyspark.sql import functions as F
    stat = (spark.read.format("binaryFile").load(path)
            .agg(F.sum("length").alias("n"), F.max("modificationTime").alias("t")).first())
    return hashlib.md5(f"{path}|{stat.n}|{stat.t}".encode()).hexdigest()[:16]
