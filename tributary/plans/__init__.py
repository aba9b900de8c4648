"""Runnable jobs: each takes (spark, data_dir) and returns a DataFrame.

A plan reads its input tables from ``data_dir`` (one Parquet file per table),
composes operators from :mod:`tributary.operators`, :mod:`tributary.ml` and
:mod:`tributary.streaming`, and returns the result lazily where it can.
Files with a ``.sql`` suffix beside a plan state the same result in plain SQL
over the input tables; the tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def sql_statement(name: str) -> str:
    """The plain-SQL statement of a plan's result, read from ``sql/<name>.sql``."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def sql_statement_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))


def sql_over_views(spark, sql: str, **tables):
    """Register each keyword DataFrame as a temporary view of that name and run ``sql``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
