"""Where sales flow: seller and buyer countries, local versus international.

A sale is *local* when the merchant's country and the cardholder's country are
both known and equal; a sale with an unknown country counts as international.
The merchant dimension is broadcast after a bounded size check (it is joined
on ``business_id``, the skewed key, so a broadcast avoids a hot shuffle
partition); cardholders are joined by ``user_id``. Country-level reports
aggregate to one row per country or country pair before any window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.money import percent
from ..operators.current import current_sales
from ..tables import read_table
from . import sql


def seller_countries(spark: SparkSession, source: str) -> DataFrame:
    return (read_table(spark, source, "merchants", ["company_id", "country"])
                           .select(F.col("company_id").alias("business_id"),
                                   F.col("country").alias("seller_country")))


def _buyer_countries(spark: SparkSession, source: str) -> DataFrame:
    return (read_table(spark, source, "cardholders", ["id", "country"])
                           .select(F.col("id").alias("user_id"),
                                   F.col("country").alias("buyer_country")))


def located_sales(spark: SparkSession, source: str) -> DataFrame:
    """Accepted sales with seller country, buyer country and a local flag."""
    sales = current_sales(spark, source, ["business_id", "user_id", "amount"])
    located = (sales.join(seller_countries(spark, source), "business_id", "left")
               .join(_buyer_countries(spark, source), "user_id", "left"))
    is_local = F.coalesce(F.col("seller_country") == F.col("buyer_country"), F.lit(False))
    return located.select("id", "amount", "seller_country", "buyer_country", is_local.alias("is_local"))


LOCATED_SQL = sql.SALES + """,
loc AS (SELECT s.id, s.amount, m.country AS seller_country, c.country AS buyer_country,
               coalesce(m.country = c.country, false) AS is_local
        FROM sales s LEFT JOIN merchants m ON m.company_id = s.business_id
        LEFT JOIN cardholders c ON c.id = s.user_id)"""

LOCATED_SALES_SQL = LOCATED_SQL + "\nSELECT * FROM loc"


def local_share(spark: SparkSession, source: str) -> DataFrame:
    """Local and international shares of accepted sales, by count and amount."""
    loc = located_sales(spark, source)
    local = F.col("is_local")
    agg = loc.agg(
        F.count_if(local).alias("l_n"), F.count_if(~local).alias("i_n"),
        F.coalesce(F.sum(F.when(local, F.col("amount"))), F.lit(0)).cast("decimal(20,2)").alias("l_a"),
        F.coalesce(F.sum(F.when(~local, F.col("amount"))), F.lit(0)).cast("decimal(20,2)").alias("i_a"))
    rows = F.array(F.struct(F.lit("local").alias("scope"), F.col("l_n").alias("sales"), F.col("l_a").alias("amount")),
                   F.struct(F.lit("international").alias("scope"), F.col("i_n").alias("sales"),
                            F.col("i_a").alias("amount")))
    both_n, both_a = F.col("l_n") + F.col("i_n"), F.col("l_a") + F.col("i_a")
    return (agg.select(F.inline(rows), both_n.alias("_tn"), both_a.alias("_ta"))
            .select("scope", "sales", "amount",
                    percent(F.col("sales"), F.col("_tn")).alias("sales_pct"),
                    percent(F.col("amount"), F.col("_ta")).alias("amount_pct")))


LOCAL_SHARE_SQL = LOCATED_SQL + """,
a AS (SELECT CASE WHEN is_local THEN 'local' ELSE 'international' END AS scope, count(*) AS sales,
             coalesce(sum(amount), 0) AS amount FROM loc GROUP BY 1),
f AS (SELECT s.scope, coalesce(a.sales, 0) AS sales, coalesce(a.amount, 0) AS amount
      FROM (VALUES ('local'), ('international')) s(scope) LEFT JOIN a USING (scope))
SELECT scope, sales, amount, 100.0 * sales / nullif(sum(sales) OVER (), 0) AS sales_pct,
  100.0 * amount::DOUBLE / nullif(sum(amount) OVER (), 0)::DOUBLE AS amount_pct FROM f"""


def country_summary(spark: SparkSession, source: str, side: str = "seller") -> DataFrame:
    """Per buyer or seller country: purchases, amount, local and international mix."""
    if side not in ("buyer", "seller"):
        raise ValueError("side must be 'buyer' or 'seller'")
    country = f"{side}_country"
    loc = located_sales(spark, source).where(F.col(country).isNotNull())
    per = (loc.groupBy(F.col(country).alias("country"))
           .agg(F.count(F.lit(1)).alias("purchases"),
                F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("amount"),
                F.count_if(F.col("is_local")).alias("local"),
                F.count_if(~F.col("is_local")).alias("international")))
    return per.select("*", percent(F.col("local"), F.col("purchases")).alias("local_pct"),
                      percent(F.col("international"), F.col("purchases")).alias("international_pct"))


COUNTRY_SUMMARY_SQL = LOCATED_SQL + """
SELECT seller_country AS country, count(*) AS purchases, coalesce(sum(amount), 0) AS amount,
  count(*) FILTER (WHERE is_local) AS local, count(*) FILTER (WHERE NOT is_local) AS international,
  100.0 * count(*) FILTER (WHERE is_local) / count(*) AS local_pct,
  100.0 * count(*) FILTER (WHERE NOT is_local) / count(*) AS international_pct
FROM loc WHERE seller_country IS NOT NULL GROUP BY 1"""


def revenue_flow_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Amount from each buyer country to each seller country; empty pairs are 0.

    The grid pairs every observed buyer country with every observed seller
    country. Both sides are sets of countries (bounded by the country list,
    not by data volume).
    """
    loc = located_sales(spark, source).where(
        F.col("buyer_country").isNotNull() & F.col("seller_country").isNotNull())
    cells = loc.groupBy("buyer_country", "seller_country").agg(F.sum("amount").alias("amount"))
    # The seller set is a set of countries (bounded by the country list): it is
    # attached to each buyer country as one array and exploded.
    sellers = cells.agg(F.array_sort(F.collect_set("seller_country"))).scalar()
    grid = (cells.select("buyer_country").distinct()
            .select("buyer_country", F.explode(sellers).alias("seller_country")))
    return (grid.join(cells, ["buyer_country", "seller_country"], "left")
            .select("buyer_country", "seller_country",
                    F.coalesce("amount", F.lit(0)).cast("decimal(20,2)").alias("amount")))


REVENUE_FLOW_MATRIX_SQL = LOCATED_SQL + """,
k AS (SELECT * FROM loc WHERE buyer_country IS NOT NULL AND seller_country IS NOT NULL),
g AS (SELECT b.buyer_country, s.seller_country FROM (SELECT DISTINCT buyer_country FROM k) b,
      (SELECT DISTINCT seller_country FROM k) s)
SELECT g.buyer_country, g.seller_country, coalesce(sum(k.amount), 0) AS amount
FROM g LEFT JOIN k USING (buyer_country, seller_country) GROUP BY 1, 2"""


def extreme_flow_cells(spark: SparkSession, source: str) -> DataFrame:
    """Largest and smallest cell of the buyer-by-seller matrix and their gap."""
    cells = revenue_flow_matrix(spark, source)
    top = cells.orderBy(F.desc("amount"), "buyer_country", "seller_country").limit(1)
    low = cells.orderBy(F.asc("amount"), "buyer_country", "seller_country").limit(1)
    both = (top.select(F.lit("max").alias("extreme"), "*")
            .unionByName(low.select(F.lit("min").alias("extreme"), "*")))
    span = F.max("amount").over(Window.partitionBy()) - F.min("amount").over(Window.partitionBy())
    return both.withColumn("gap", span.cast("decimal(20,2)"))


EXTREME_FLOW_CELLS_SQL = REVENUE_FLOW_MATRIX_SQL.replace(
    "SELECT g.buyer_country, g.seller_country, coalesce(sum(k.amount), 0) AS amount",
    ", c AS (SELECT g.buyer_country, g.seller_country, coalesce(sum(k.amount), 0) AS amount"
).replace("GROUP BY 1, 2", "GROUP BY 1, 2)") + """,
mx AS (SELECT 'max' AS extreme, * FROM c ORDER BY amount DESC, buyer_country, seller_country LIMIT 1),
mn AS (SELECT 'min' AS extreme, * FROM c ORDER BY amount, buyer_country, seller_country LIMIT 1)
SELECT *, (SELECT max(amount) - min(amount) FROM c) AS gap FROM (SELECT * FROM mx UNION ALL SELECT * FROM mn)"""


def pareto_by_country(spark: SparkSession, source: str) -> DataFrame:
    """Accepted amount per seller country with share and cumulative share."""
    return pareto_of(current_sales(spark, source, ["business_id", "amount"]), seller_countries(spark, source))


def pareto_of(sales: DataFrame, sellers: DataFrame) -> DataFrame:
    """Pareto table of ``sales`` (business_id, amount) by seller country."""
    per_merchant = sales.groupBy("business_id").agg(F.sum("amount").alias("amount"))
    per_country = (per_merchant.join(sellers, "business_id")
                   .where(F.col("seller_country").isNotNull())
                   .groupBy(F.col("seller_country").alias("country"))
                   .agg(F.sum("amount").cast("decimal(20,2)").alias("amount")))
    order = Window.orderBy(F.desc("amount"), F.asc("country"))
    share = percent(F.col("amount"), F.sum("amount").over(Window.partitionBy()))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (per_country.select(F.row_number().over(order).cast("int").alias("rank"), "country", "amount",
                               share.alias("share_pct"))
            .withColumn("cumulative_pct", F.sum("share_pct").over(running)))


PARETO_BY_COUNTRY_SQL = sql.SALES + """,
c AS (SELECT m.country, sum(s.amount) AS amount FROM sales s JOIN merchants m ON m.company_id = s.business_id
      WHERE m.country IS NOT NULL GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY amount DESC NULLS LAST, country) AS INTEGER) AS rank, country, amount,
             100.0 * amount::DOUBLE / (sum(amount) OVER ())::DOUBLE AS share_pct FROM c)
SELECT rank, country, amount, share_pct,
  sum(share_pct) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_pct FROM r"""
