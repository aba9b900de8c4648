"""Shop analytics over sales, products and sellers.

Sales are skewed (one product holds about a tenth of all rows), so every
operator that joins sales to products first aggregates sales by the join key
(and any grouping key). The hot product then becomes one partial-aggregate
row per map task before the shuffle, the join sees one row per product, and
adaptive execution broadcasts the products side only when its measured size
allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .graph import top_k
from .ordering import running_totals


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count (every row counted)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_products_per_day(sales: DataFrame) -> DataFrame:
    """Different non-null product ids per date (null date is its own row)."""
    return (sales.groupBy("date")
            .agg(F.countDistinct("product_id").alias("distinct_products_sold")))


def approx_distinct_products_per_day(sales: DataFrame, log_size: int = 14) -> DataFrame:
    """HyperLogLog sketch estimate of different products per date.

    Memory per group is fixed by ``log_size`` rather than by the number of
    products, so it suits sale tables far larger than the exact count does.
    Small groups are counted almost exactly.
    """
    return (sales.groupBy("date")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("product_id", log_size)).alias("approx_distinct_products")))


def sales_per_day(sales: DataFrame) -> DataFrame:
    """Sale rows per date, every row counted."""
    return sales.groupBy("date").agg(F.count(F.lit(1)).alias("sales_count"))


def sales_by_product(sales: DataFrame, *keys: str) -> DataFrame:
    """Partial sums of sales per product (and keys), before meeting products."""
    return (sales.filter(F.col("product_id").isNotNull())
            .groupBy(*keys, "product_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count("num_pieces_sold").alias("priced_rows"),
                 F.sum(F.col("num_pieces_sold").cast("long")).alias("pieces")))


def revenue_per_product(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Name, matched sale rows and revenue of every sold product, from :func:`sales_by_product` sums."""
    return totals.join(products.select("product_id", "product_name", F.col("price").cast("double").alias("price")),
                       "product_id").select(
        "product_id", "product_name", F.col("rows").alias("sales_count"),
        F.when(F.col("priced_rows") > 0, F.col("price") * F.col("pieces")).alias("revenue"))


def top_sold(sales: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with most pieces sold; only these meet the products table."""
    pieces = sales_by_product(sales).select("product_id", F.coalesce("pieces", F.lit(0)).alias("pieces"))
    best = top_k(pieces, k, F.desc("pieces"), F.asc("product_id"))
    return F.broadcast(best).join(products.select("product_id", "product_name"), "product_id", "left").select(
        "position", "product_id", "product_name", "pieces")


def checked_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order: whether it can be dated and priced, and its revenue.

    Rows with the same order id are repeated deliveries of one sale. ``status`` is
    ``clean`` or the first reason to set the sale aside. Orders are deduplicated on
    the columns that matter, without the raw bill text, before they meet products.
    """
    orders = sales.select("order_id", "product_id", "seller_id", "date", "num_pieces_sold").dropDuplicates(["order_id"])
    known = products.select("product_id", F.col("price").cast("double").alias("price"), F.lit(True).alias("known"))
    reason = (F.when(F.col("product_id").isNull(), "null_product").when(F.col("known").isNull(), "unknown_product")
              .when(F.col("date").isNull(), "null_date").when(F.col("num_pieces_sold").isNull(), "null_pieces")
              .when(F.col("price").isNull(), "null_price").otherwise("clean"))
    return orders.join(known, "product_id", "left").withColumn("status", reason).select(
        "order_id", "product_id", "seller_id", "date", "num_pieces_sold", "status",
        F.when(F.col("status") == "clean", F.col("price") * F.col("num_pieces_sold")).alias("revenue"))


def _price_table(products: DataFrame) -> DataFrame:
    return products.select("product_id", F.col("price").cast("double").alias("price"))


def average_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Mean of price * pieces over sales matched to a product, both non-null."""
    joined = sales_by_product(sales).join(_price_table(products), "product_id")
    usable = F.col("price").isNotNull()
    return joined.agg(
        (F.sum(F.when(usable, F.col("price") * F.col("pieces")))
         / F.sum(F.when(usable, F.col("priced_rows")))).alias("average_sales"))


def revenue_per_day(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Joined rows, revenue and mean revenue per sale for each date."""
    joined = sales_by_product(sales, "date").join(_price_table(products), "product_id")
    usable = F.col("price").isNotNull() & (F.col("priced_rows") > 0)
    revenue = F.sum(F.when(usable, F.col("price") * F.col("pieces")))
    priced = F.sum(F.when(usable, F.col("priced_rows")))
    return (joined.groupBy("date")
            .agg(F.sum("rows").alias("sales_count"),
                 revenue.alias("revenue"),
                 (revenue / priced).alias("average_sales")))


def all_pairs_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Mean price * pieces over every (sale row, keyed product) pair.

    The pairs' mean factorises into mean(price) * mean(pieces), so this runs
    as one aggregate over the two tables stacked, never forming a pair.
    """
    prices = products.filter(F.col("product_id").isNotNull()).select(
        F.col("price").cast("double").alias("price"), F.lit(None).cast("double").alias("pieces"))
    pieces = sales.select(F.lit(None).cast("double").alias("price"),
                          F.col("num_pieces_sold").cast("double").alias("pieces"))
    return prices.unionByName(pieces).agg(
        (F.avg("price") * F.avg("pieces")).alias("average_sales"))


def sales_with_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every sale row with its product's name and price (inner equi-join).

    Adaptive execution picks a broadcast of products when its measured size
    is below the threshold and otherwise splits the hot product's partition.
    """
    return (sales.join(products.select("product_id", "product_name", "price"), "product_id")
            .select("order_id", "product_id", "seller_id", "date", "num_pieces_sold",
                    "bill_raw_text", "product_name", "price"))


def sales_without_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sale rows that cannot be priced: null or unknown product id."""
    nulls = (sales.filter(F.col("product_id").isNull())
             .select("order_id", "product_id", F.lit("null_product").alias("reason")))
    unknown = (sales.filter(F.col("product_id").isNotNull())
               .join(products.select("product_id"), "product_id", "left_anti")
               .select("order_id", "product_id", F.lit("unknown_product").alias("reason")))
    return nulls.unionByName(unknown)


def sales_per_seller(sales: DataFrame, sellers: DataFrame) -> DataFrame:
    """Sale rows and pieces per seller, zero for sellers without sales."""
    per_seller = (sales.groupBy("seller_id")
                  .agg(F.count(F.lit(1)).alias("sales_count"),
                       F.sum(F.col("num_pieces_sold").cast("long")).alias("pieces")))
    return (sellers.select("seller_id", "seller_name")
            .join(per_seller, "seller_id", "left")
            .select("seller_id", "seller_name",
                    F.coalesce("sales_count", F.lit(0)).cast("long").alias("sales_count"),
                    F.coalesce("pieces", F.lit(0)).cast("long").alias("pieces")))


def seller_daily_target_attainment(sales: DataFrame, sellers: DataFrame) -> DataFrame:
    """Pieces each seller sold on each dated day against the seller's daily target.

    Sales are summed per (seller, date) first, so a busy seller becomes one
    row per day before meeting the (fixed-size) seller table. Rows without a
    date cannot count toward a day and are left out.
    """
    daily = (sales.filter(F.col("date").isNotNull())
             .groupBy("seller_id", "date")
             .agg(F.count(F.lit(1)).alias("sales_count"),
                  F.coalesce(F.sum(F.col("num_pieces_sold").cast("long")), F.lit(0)).alias("pieces")))
    return (daily.join(sellers.select("seller_id", "seller_name", "daily_target"), "seller_id")
            .select("seller_id", "seller_name", "date", "sales_count", "pieces", "daily_target",
                    (F.col("pieces") >= F.col("daily_target")).alias("target_met")))


def late_sales(sales: DataFrame, year_start: str) -> DataFrame:
    """Sale rows and pieces dated before ``year_start``, per seller and month of their date."""
    return (sales.filter(F.col("date") < F.to_date(F.lit(year_start)))
            .groupBy("seller_id", F.trunc("date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("late_rows"),
                 F.coalesce(F.sum(F.col("num_pieces_sold").cast("long")), F.lit(0)).alias("late_pieces")))


# The report row in SQL. Sales are summed per product before meeting
# products, so the join sees one row per product however skewed the sales.
OVERVIEW_SQL = """
SELECT (SELECT count(*) FROM {products}) AS products_rows,
       (SELECT count(*) FROM {sales}) AS sales_rows,
       (SELECT count(*) FROM {sellers}) AS sellers_rows,
       (SELECT sum(CAST(p.price AS DOUBLE) * a.pieces) / sum(a.priced_rows)
          FROM (SELECT product_id, sum(CAST(num_pieces_sold AS BIGINT)) AS pieces,
                       count(num_pieces_sold) AS priced_rows
                  FROM {sales} WHERE product_id IS NOT NULL GROUP BY product_id) a
          JOIN {products} p ON a.product_id = p.product_id
         WHERE p.price IS NOT NULL) AS average_sales
"""


def overview_sql(spark, products: str, sales: str, sellers: str) -> DataFrame:
    """The report row from SQL over named views: three sizes and mean revenue."""
    return spark.sql(OVERVIEW_SQL.format(products=products, sales=sales, sellers=sellers))


def revenue_classes(sales: DataFrame, products: DataFrame, parts: int, a_share: int = 80, b_share: int = 95) -> DataFrame:
    """Every product's rank by revenue, and its class by the share of the total that better ones hold.

    Orders are counted once, and only if they can be dated and priced. A product is in
    class A while those before it hold under ``a_share`` percent of all revenue, in B
    under ``b_share`` percent, else in C. Revenue is summed in whole cents, so shares
    are exact. Ranks and shares are running totals over ranges of products.
    """
    orders = sales.select("order_id", "product_id", "date", "num_pieces_sold").dropDuplicates(["order_id"])
    pieces = sales_by_product(orders.where("date is not null")).select("product_id", "pieces")
    cents = F.coalesce(F.round(F.col("price").cast("double") * 100).cast("long") * F.col("pieces"), F.lit(0))
    earned = products.select("product_id", "product_name", "price").join(pieces, "product_id", "left").select(
        "product_id", "product_name", cents.alias("revenue_cents"), F.lit(1).alias("one"))
    ranked = running_totals(earned, [F.desc("revenue_cents"), F.asc("product_id")], parts, ["revenue_cents", "one"])
    total = F.broadcast(earned.agg(F.sum("revenue_cents").alias("total")))
    share_before = 100 * (F.col("cum_revenue_cents") - F.col("revenue_cents"))
    is_sold = F.col("total") > 0
    return ranked.join(total).select(
        "product_id", "product_name", "revenue_cents", F.col("cum_one").alias("position"),
        F.when(is_sold, F.col("cum_revenue_cents") / F.col("total")).alias("cumulative_share"),
        F.when(is_sold & (share_before < a_share * F.col("total")), "A")
        .when(is_sold & (share_before < b_share * F.col("total")), "B").otherwise("C").alias("class"))
