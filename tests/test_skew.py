"""A third of all sales on one product: results stay whole and the hot key is split."""

import contextlib
import datetime as dt
import io
import random

from tributary.plans import shop, sql_statement
from tributary.session import scoped_conf
from tests.compare import assert_same


def _skewed_tables(spark, folder):
    # Made-up shop rows: product 1 carries a third of all sales.
    rnd = random.Random(3)
    sales = []
    for i in range(30_000):
        pid = 1 if i % 3 == 0 else rnd.randrange(2, 400)
        if i % 97 == 0:
            pid = None
        day = dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randrange(0, 60))
        pieces = None if i % 211 == 0 else rnd.randrange(1, 20)
        sales.append((i, pid, rnd.randrange(1, 10), day, pieces, "x" * rnd.randrange(1, 30)))
    spark.createDataFrame(sales, "order_id long, product_id long, seller_id long, date date, "
                                 "num_pieces_sold int, bill_raw_text string").repartition(8).write.parquet(
        f"{folder}/product_sales.parquet")
    products = [(p, f"p{p}", None if p % 50 == 0 else float(p % 17)) for p in range(1, 390)]
    spark.createDataFrame(products, "product_id long, product_name string, price double").write.parquet(
        f"{folder}/products.parquet")
    spark.createDataFrame([(s, f"s{s}", 100) for s in range(1, 10)],
                          "seller_id long, seller_name string, daily_target long").write.parquet(
        f"{folder}/sellers.parquet")


def test_hot_product_is_split_and_results_are_whole(spark, tmp_path):
    folder = str(tmp_path)
    _skewed_tables(spark, folder)
    forced = {"spark.sql.autoBroadcastJoinThreshold": "-1",
              "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
              "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
              "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4096",
              "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with scoped_conf(spark, forced):
        joined = shop.sales_with_products(spark, folder)
        assert_same(joined, folder, sql_statement("sales_with_products"))
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            joined.explain()
        assert "isSkew=true" in buf.getvalue() or "skew" in buf.getvalue().lower()
        for name in ("average_revenue", "revenue_per_day", "sales_without_product", "sales_per_seller",
                     "distinct_products_per_day"):
            assert_same(getattr(shop, name)(spark, folder), folder, sql_statement(name))
