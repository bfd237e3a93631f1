"""Baskets and products: the transaction-to-product bridge and product reports.

A payment's ``product_ids`` is a comma list (``3, 17, 17``). It is exploded
into one *line* per token position on the executors with ``posexplode``; the
catalogue is a fixed-size dimension that is broadcast after a bounded size
check. Counting reports aggregate lines per product id first and only then
meet the catalogue, so the catalogue join touches one row per product.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.money import exact_mean, parse_price, price_with_tax
from ..functions.rules import safe_cast, split_head_tail
from ..operators.current import current_payments, current_sales
from ..session import new_output_dir, shared_dir
from ..tables import read_table
from . import sql

ID_SEPARATOR = r"\s*,\s*"


def explode_basket(df: DataFrame, basket: str = "product_ids") -> DataFrame:
    """One row per token position of a basket list: ``position`` (1-based) and
    ``product_id`` (long, NULL for a non-integer token). NULL baskets give no row."""
    tokens = F.split(F.col(basket), ID_SEPARATOR, -1)
    return (df.select("*", F.posexplode(tokens).alias("_pos", "_tok"))
            .withColumn("position", (F.col("_pos") + 1).cast("int"))
            .withColumn("product_id", F.col("_tok").try_cast("long"))
            .drop("_pos", "_tok", basket))


def basket_lines(spark: SparkSession, source: str, accepted_only: bool = True,
                 columns: Iterable[str] = ()) -> DataFrame:
    """Basket lines of current payments (sales only by default)."""
    cols = list(dict.fromkeys(["product_ids", *columns]))
    cur = (current_sales(spark, source, cols) if accepted_only
           else current_payments(spark, source, cols))
    return explode_basket(cur.where(F.col("product_ids").isNotNull())).withColumnRenamed(
        "id", "transaction_id")


def catalogue(spark: SparkSession, source: str, *cols: str) -> DataFrame:
    """Products projected to ``cols`` and keyed by ``product_id``, broadcast when small."""
    products = read_table(spark, source, "products", ["id", *cols]).withColumnRenamed("id", "product_id")
    return products


def basket_bridge(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Write the transaction-to-product bridge with a unique surrogate key.

    ``bridge_id`` comes from ``monotonically_increasing_id``: unique across the
    output (partition index in the high bits) without a global sort.
    """
    lines = basket_lines(spark, source, accepted_only=False)
    bridge = lines.select(F.monotonically_increasing_id().alias("bridge_id"),
                          "transaction_id", "position", "product_id")
    target = output or new_output_dir(spark, "basket_bridge")
    bridge.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def product_counts_from_list(spark: SparkSession, source: str) -> DataFrame:
    """Current transactions listing each product id, repeats in a basket once."""
    lines = basket_lines(spark, source, accepted_only=False).where(F.col("product_id").isNotNull())
    return (lines.select("transaction_id", "product_id").distinct()
            .groupBy("product_id").agg(F.count(F.lit(1)).alias("transactions")))


PRODUCT_COUNTS_FROM_LIST_SQL = sql.BASKET_LINES + """
SELECT product_id, count(DISTINCT transaction_id) AS transactions FROM lines
WHERE product_id IS NOT NULL GROUP BY product_id"""


def product_sales_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Accepted transactions per catalogue product; unsold products show 0."""
    lines = basket_lines(spark, source).where(F.col("product_id").isNotNull())
    sold = (lines.select("transaction_id", "product_id").distinct()
            .groupBy("product_id").agg(F.count(F.lit(1)).alias("sales")))
    products = read_table(spark, source, "products", ["id", "product_name", "price", "colour"])
    return (products.withColumnRenamed("id", "product_id").join(sold, "product_id", "left")
            .select("product_id", "product_name", "price", "colour",
                    F.coalesce("sales", F.lit(0).cast("bigint")).alias("sales")))


PRODUCT_SALES_RANKING_SQL = sql.BASKET_LINES + """
SELECT p.id AS product_id, p.product_name, p.price, p.colour, count(DISTINCT l.transaction_id) AS sales
FROM products p LEFT JOIN lines l ON l.product_id = p.id AND l.declined = 0
GROUP BY p.id, p.product_name, p.price, p.colour"""


def flatten_sales_with_tax(spark: SparkSession, source: str, tax_rate: float = 21) -> DataFrame:
    """One row per accepted basket line with its product and price including tax."""
    lines = basket_lines(spark, source, columns=["amount"])
    products = catalogue(spark, source, "product_name", "price")
    return (lines.join(products, "product_id")
            .select("transaction_id", "position", F.col("amount").alias("ticket_amount"), "product_id",
                    "product_name", parse_price(F.col("price")).alias("price"))
            .withColumn("price_with_tax", price_with_tax(F.col("price"), tax_rate)))


PRICE_SQL = "TRY_CAST(trim(translate(p.price, '$€£¥', '')) AS DECIMAL(18,2))"

FLATTEN_SALES_WITH_TAX_SQL = sql.BASKET_LINES + f"""
SELECT l.transaction_id, CAST(l.position AS INTEGER) AS position, l.amount AS ticket_amount, l.product_id,
  p.product_name, {PRICE_SQL} AS price,
  round({PRICE_SQL} * 1.21, 2) AS price_with_tax
FROM lines l JOIN products p ON p.id = l.product_id WHERE l.declined = 0"""


def product_units(spark: SparkSession, source: str) -> DataFrame:
    """Accepted basket lines per product id, every repeat counted."""
    lines = basket_lines(spark, source).where(F.col("product_id").isNotNull())
    return lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("units"))


PRODUCT_UNITS_SQL = sql.BASKET_LINES + """
SELECT product_id, count(*) AS units FROM lines WHERE declined = 0 AND product_id IS NOT NULL GROUP BY product_id"""


def opening_products(spark: SparkSession, source: str) -> DataFrame:
    """For each product that opens a basket: sales that it opens, and how many of them go on with other products.

    Baskets whose first entry is not a number are left out.
    """
    first, rest = split_head_tail(F.col("product_ids"), ",")
    baskets = current_sales(spark, source, ["product_ids"]).select(safe_cast(F.trim(first), "bigint").alias("product_id"), rest.alias("rest"))
    return (baskets.where(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("baskets"), F.count("rest").alias("with_others")))


OPENING_PRODUCTS_SQL = sql.SALES + """
SELECT TRY_CAST(trim(split_part(product_ids, ',', 1)) AS BIGINT) AS product_id, count(*) AS baskets,
  count(*) FILTER (WHERE contains(product_ids, ',')) AS with_others
FROM sales WHERE TRY_CAST(trim(split_part(product_ids, ',', 1)) AS BIGINT) IS NOT NULL GROUP BY 1"""


def lines_per_product(spark: SparkSession, source: str) -> DataFrame:
    lines = basket_lines(spark, source).where(F.col("product_id").isNotNull())
    return lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))


def top_product_names(spark: SparkSession, source: str, k: int = 5) -> DataFrame:
    """The k product names with most accepted lines; equal names merge."""
    names = catalogue(spark, source, "product_name")
    per_name = (lines_per_product(spark, source).join(names, "product_id")
                .groupBy("product_name").agg(F.sum("lines").cast("bigint").alias("lines")))
    order = [F.desc("lines"), F.asc("product_name")]
    top = per_name.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "product_name", "lines")


TOP_PRODUCT_NAMES_SQL = sql.BASKET_LINES + """,
n AS (SELECT p.product_name, count(*) AS lines FROM lines l JOIN products p ON p.id = l.product_id
      WHERE l.declined = 0 GROUP BY p.product_name)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, product_name) AS INTEGER) AS rank, product_name, lines
FROM n ORDER BY lines DESC, product_name LIMIT 5"""


def top_products_by_turnover(spark: SparkSession, source: str, k: int = 15) -> DataFrame:
    """Top products by catalogue price summed over accepted lines.

    A product's price is constant, so its turnover is ``price * lines``: lines
    are counted per product first and the catalogue joins the counts.
    """
    return top_turnover_of(lines_per_product(spark, source), catalogue(spark, source, "product_name", "category", "price"), k)


def top_turnover_of(lines: DataFrame, products: DataFrame, k: int = 15) -> DataFrame:
    """Top-k products by ``price * lines`` from per-product line counts."""
    per = lines.join(products, "product_id")
    turnover = (F.coalesce(parse_price(F.col("price")), F.lit(0)) * F.col("lines")).cast("decimal(20,2)")
    ranked = per.select("product_id", "product_name", "category", turnover.alias("turnover"), "lines")
    order = [F.desc("turnover"), F.asc("product_id")]
    top = ranked.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "product_id", "product_name", "category", "turnover", "lines")


TOP_PRODUCTS_BY_TURNOVER_SQL = sql.BASKET_LINES + f""",
t AS (SELECT p.id AS product_id, p.product_name, p.category,
             sum(coalesce({PRICE_SQL}, 0)) AS turnover, count(*) AS lines
      FROM lines l JOIN products p ON p.id = l.product_id WHERE l.declined = 0
      GROUP BY p.id, p.product_name, p.category)
SELECT CAST(row_number() OVER (ORDER BY turnover DESC, product_id) AS INTEGER) AS rank,
  product_id, product_name, category, turnover, lines
FROM t ORDER BY turnover DESC, product_id LIMIT 15"""


def product_acquisition_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Per product: catalogue revenue, ticket spread, buyers and new-buyer share.

    A user's first purchase (earliest timestamp, then smallest id) is found with
    a partial aggregate per user and joined back on the transaction id.
    """
    sales = current_sales(spark, source, ["user_id", "timestamp", "amount", "product_ids"])
    firsts = (sales.groupBy("user_id").agg(F.min(F.struct("timestamp", "id")).alias("_f"))
              .select(F.col("_f.id").alias("id"), F.lit(True).alias("is_first")))
    flagged = sales.join(firsts, "id", "left").withColumn(
        "is_first", F.coalesce("is_first", F.lit(False)))
    lines = explode_basket(flagged.where(F.col("product_ids").isNotNull()))
    products = catalogue(spark, source, "price")
    joined = lines.join(products, "product_id").withColumn("price", parse_price(F.col("price")))
    per = (joined.groupBy("product_id")
           .agg(F.sum(F.coalesce("price", F.lit(0))).cast("decimal(20,2)").alias("revenue"),
                F.stddev_samp(F.col("amount").cast("double")).alias("ticket_std"),
                F.count_distinct("user_id").alias("buyers"),
                F.count_distinct(F.when(F.col("is_first"), F.col("user_id"))).alias("new_buyers")))
    return per.withColumn("new_buyer_pct",
                          F.try_divide(F.col("new_buyers") * F.lit(100.0), F.col("buyers")))


PRODUCT_ACQUISITION_METRICS_SQL = sql.BASKET_LINES + f""",
f AS (SELECT id AS first_id FROM cur WHERE declined = 0
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY "timestamp", id) = 1),
j AS (SELECT l.*, {PRICE_SQL} AS price, l.transaction_id IN (SELECT first_id FROM f) AS is_first
      FROM lines l JOIN products p ON p.id = l.product_id WHERE l.declined = 0)
SELECT product_id, sum(coalesce(price, 0)) AS revenue, stddev_samp(amount::DOUBLE) AS ticket_std,
  count(DISTINCT user_id) AS buyers, count(DISTINCT CASE WHEN is_first THEN user_id END) AS new_buyers,
  100.0 * count(DISTINCT CASE WHEN is_first THEN user_id END) / count(DISTINCT user_id) AS new_buyer_pct
FROM j GROUP BY product_id"""


def product_typology(spark: SparkSession, source: str) -> DataFrame:
    """Four growth types from revenue against its mean and new-buyer share
    against its median, over products with accepted lines."""
    shared_dir(spark)
    # Stored, so that payments aren't read and joined again for the mean and for the median.
    metrics = product_acquisition_metrics(spark, source).select("product_id", "revenue", "new_buyer_pct").checkpoint()
    mean_revenue = metrics.agg(exact_mean(F.sum("revenue"), F.count("revenue"))).scalar()
    median_share = metrics.agg(F.median("new_buyer_pct")).scalar()
    high_rev = F.col("revenue") >= mean_revenue
    high_share = F.col("new_buyer_pct") >= median_share
    typology = (F.when(high_rev & high_share, "acquisition").when(high_rev, "repeat purchase")
                .when(high_share, "emerging").otherwise("stagnant"))
    return metrics.withColumn("typology", typology)


PRODUCT_TYPOLOGY_SQL = PRODUCT_ACQUISITION_METRICS_SQL.replace(
    "\nSELECT product_id, sum(coalesce(price, 0)) AS revenue", ",\nm AS (\nSELECT product_id, sum(coalesce(price, 0)) AS revenue"
) + """)
SELECT product_id, revenue, new_buyer_pct,
  CASE WHEN revenue >= (SELECT avg(revenue) FROM m) AND new_buyer_pct >= (SELECT median(new_buyer_pct) FROM m) THEN 'acquisition'
       WHEN revenue >= (SELECT avg(revenue) FROM m) THEN 'repeat purchase'
       WHEN new_buyer_pct >= (SELECT median(new_buyer_pct) FROM m) THEN 'emerging' ELSE 'stagnant' END AS typology
FROM m"""
