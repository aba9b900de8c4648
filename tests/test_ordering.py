"""Numbering and curve areas on more rows than Spark samples whole."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tributary.operators.metrics import curve_metrics
from tributary.operators.ordering import number_rows


def test_numbers_run_from_one_without_gaps(spark):
    rows = spark.range(0, 300_000, 1, 16).select(F.xxhash64("id").alias("key"))
    found = number_rows(rows, [F.col("key")], 8).agg(
        F.min("seq"), F.max("seq"), F.count_distinct("seq"), F.count(F.lit(1))).first()
    assert tuple(found) == (1, 300_000, 300_000, 300_000)


def test_roc_area_equals_the_rank_formula(spark):
    n = 200_000
    scored = spark.range(0, n, 1, 16).select(
        (F.pmod(F.xxhash64("id"), F.lit(1 << 40)) / float(1 << 40)).alias("score"), (F.xxhash64("id", F.lit(1)) % 2 == 0).alias("label"))
    rows = scored.toPandas()
    ranks = rows.score.rank()
    pos = int(rows.label.sum())
    exact = (ranks[rows.label].sum() - pos * (pos + 1) / 2) / (pos * (n - pos))
    assert curve_metrics(scored, 8).first().auc_roc == pytest.approx(exact, abs=1e-9)
