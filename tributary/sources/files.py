"""CSV and JSON Lines files: landing tables and reading them back typed.

CSV uses a header line and doubled quote marks inside quoted values (the
spreadsheet convention); values keep their leading and trailing spaces and
may span lines. JSON Lines keeps keys as written and matches them
case-sensitively on read, so a differently spelled key reads as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Read-side null text: an unquoted empty field is null, a quoted "" stays an
# empty string. Giving the reader a marker no value holds keeps the two apart.
NULL_MARKER = "\u0000"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header line."""
    df.write.options(**CSV_OPTIONS).csv(path)


def scan_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read CSV with a header; types from ``schema`` or, without one, inferred."""
    reader = (spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("mode", "FAILFAST")
              .option("nullValue", NULL_MARKER))
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema).option("enforceSchema", "false")
    return reader.csv(path)


def write_json(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON Lines (null fields are left out of each object)."""
    df.write.json(path)


def scan_json(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read JSON Lines with a declared schema."""
    return spark.read.schema(schema).json(path)


def check_row_count(source: DataFrame, landed: DataFrame, what: str) -> None:
    """Fail when a landed copy does not hold as many rows as its source."""
    a = source.agg(F.count(F.lit(1))).first()[0]
    b = landed.agg(F.count(F.lit(1))).first()[0]
    if a != b:
        raise RuntimeError(f"{what}: wrote {a} rows, read back {b}")
