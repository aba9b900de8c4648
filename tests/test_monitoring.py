"""Ranking, trend, drift and validation jobs against plain SQL and on small rows made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from tributary.functions.keys import fold_of, in_test_split
from tributary.operators import sales
from tributary.operators.drift import feature_drift
from tributary.operators.ordering import running_totals
from tributary.plans import graphs, models, shop, streams

JOBS = {"product_revenue_classes": shop.product_revenue_classes, "scoring_input_drift": models.scoring_input_drift,
        "urgent_hashtag_trends": streams.urgent_hashtag_trends, "page_search_index": graphs.page_search_index}


def test_running_totals_start_anew_in_each_group(spark):
    df = spark.range(200).select((F.col("id") % 3).alias("g"), "id", F.lit(2).alias("n"))
    got = running_totals(df, [F.asc("g"), F.asc("id")], 7, ["n"], ("g",)).collect()
    assert len(got) == 200 and all(r.cum_n == 2 * (r.id // 3 + 1) for r in got)


def test_products_without_any_sale_are_class_c(spark):
    products = spark.createDataFrame([(1, "a", 2.0), (2, "b", None)], "product_id long, product_name string, price double")
    none = spark.createDataFrame([], "order_id long, product_id long, date date, num_pieces_sold int")
    got = sales.revenue_classes(none, products, 4).orderBy("position").collect()
    assert [(r.product_id, r.position, r.cumulative_share, r["class"]) for r in got] == [(1, 1, None, "C"), (2, 2, None, "C")]


def test_drift_is_none_for_like_and_one_for_parted_values(spark):
    old = spark.createDataFrame([(1.0, 1.0, None), (2.0, 2.0, None)], "same double, above double, unknown double")
    new = spark.createDataFrame([(2.0, 8.0, 1.0), (1.0, 9.0, None)], old.schema)
    got = {r.feature: r for r in feature_drift(old, new, old.columns, 4).collect()}
    assert (got["same"].drift, got["above"].drift, got["unknown"].drift) == (0.0, 1.0, None)
    assert (got["unknown"].now_nulls, got["unknown"].before_mean, got["unknown"].now_mean) == (1, None, 1.0)
    assert {r.before_values for r in feature_drift(old.limit(0), new.limit(0), old.columns, 4).collect()} == {0}


def test_first_fold_is_the_test_split(spark):
    keys = spark.range(5000).select("id", fold_of("id").alias("fold"), in_test_split("id").alias("is_test"))
    assert keys.where("(fold = 1) != is_test or fold not between 1 and 5").isEmpty()
    assert keys.select("fold").distinct().count() == 5


def test_every_patient_is_held_out_once(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = models.heart_cross_validation(spark, d).orderBy("fold").collect()
    usable = sum(r.test_rows for r in got)
    assert [r.fold for r in got] == [1, 2, 3, 4, 5]
    assert all(r.train_rows + r.test_rows == usable and 0 <= r.auc_roc <= 1 for r in got)
