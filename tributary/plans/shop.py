"""Shop report jobs over products, product_sales and sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import sales as ops
from ..session import fresh_dir
from ..sources.tables import read_table
from ..streaming import sinks


def _sales(spark, data_dir):
    return read_table(spark, data_dir, "product_sales")


def _products(spark, data_dir):
    return read_table(spark, data_dir, "products")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each shop table."""
    return ops.table_counts({name: read_table(spark, data_dir, name)
                             for name in ("products", "product_sales", "sellers")})


def distinct_products_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different products sold on each date."""
    return ops.distinct_products_per_day(_sales(spark, data_dir))


def approx_distinct_products_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated different products per date, within a few percent."""
    return ops.approx_distinct_products_per_day(_sales(spark, data_dir))


def sales_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale rows on each date."""
    return ops.sales_per_day(_sales(spark, data_dir))


def average_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean revenue per sale row over sales matched to products."""
    return ops.average_revenue(_sales(spark, data_dir), _products(spark, data_dir))


def all_pairs_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price * pieces over all (sale, keyed product) pairs, in linear time."""
    return ops.all_pairs_revenue(_sales(spark, data_dir), _products(spark, data_dir))


def sales_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale with its product's name and price."""
    return ops.sales_with_products(_sales(spark, data_dir), _products(spark, data_dir))


def revenue_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and mean revenue per sale for each date."""
    return ops.revenue_per_day(_sales(spark, data_dir), _products(spark, data_dir))


def sales_without_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales quarantined for a null or unknown product."""
    return ops.sales_without_product(_sales(spark, data_dir), _products(spark, data_dir))


def sales_per_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale rows and pieces per seller, with the seller's name."""
    return ops.sales_per_seller(_sales(spark, data_dir), read_table(spark, data_dir, "sellers"))


def seller_daily_target_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces sold per seller and day against the seller's daily target."""
    return ops.seller_daily_target_attainment(_sales(spark, data_dir), read_table(spark, data_dir, "sellers"))


def late_sales_report(spark: SparkSession, data_dir: str, year_start: str = "2024-01-01") -> DataFrame:
    """Sales that arrived after their year had closed, per seller and month."""
    return ops.late_sales(_sales(spark, data_dir), year_start)


def top_sold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with most pieces sold, with their names."""
    return ops.top_sold(_sales(spark, data_dir), _products(spark, data_dir))


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All products ranked by revenue, in class A, B or C by the share of revenue they add up to."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return ops.revenue_classes(_sales(spark, data_dir), _products(spark, data_dir), parts)


def load_clean_sales(sales: DataFrame, products: DataFrame, home: str) -> DataFrame:
    """Store checked sales by date under ``home``: ``clean`` ones, and the others with their reason.

    A load replaces what an earlier one stored, so running it again adds nothing.
    The reread tables are returned as one.
    """
    spark = sales.sparkSession
    checked = ops.checked_sales(sales, products)
    is_clean = F.col("status") == "clean"
    for name, rows in (("clean", checked.where(is_clean)), ("quarantine", checked.where(~is_clean))):
        sinks.replace_table(rows, f"{home}/{name}", "date")
    stored = [sinks.stored_rows(spark, f"{home}/{name}", checked.schema) for name in ("clean", "quarantine")]
    return stored[0].unionByName(stored[1])


def clean_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales load: every order once, stored by date as clean or set aside with the reason."""
    return load_clean_sales(_sales(spark, data_dir), _products(spark, data_dir),
                            fresh_dir(spark, "clean_sales_load")).select("order_id", "date", "status", "revenue")


def sales_overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shop report: table sizes, per-day figures and mean revenue per sale.

    The per-day results are written as Parquet side outputs in a fresh run
    folder; the returned row comes from SQL over views named for this run
    (dropped afterwards, so a caller's own views are never replaced).
    """
    products, sales, sellers = (_products(spark, data_dir), _sales(spark, data_dir),
                                read_table(spark, data_dir, "sellers"))
    out = fresh_dir(spark, "sales_overview_report")
    ops.distinct_products_per_day(sales).write.parquet(f"{out}/distinct_products_per_day")
    ops.sales_per_day(sales).write.parquet(f"{out}/sales_per_day")
    tag = out.rsplit("-", 1)[-1]
    views = {name: f"{name}_{tag}" for name in ("products", "product_sales", "sellers")}
    for name, df in (("products", products), ("product_sales", sales), ("sellers", sellers)):
        df.createOrReplaceTempView(views[name])
    try:
        row = ops.overview_sql(spark, views["products"], views["product_sales"], views["sellers"])
        row.write.parquet(f"{out}/report")
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)
    return spark.read.parquet(f"{out}/report")
