"""Merchant reports: where sales happen, who sells above average, segments.

One merchant can hold a large share of all payments, so no report joins raw
sales rows to merchants on a hot key when it can avoid it: sales are first
reduced per ``business_id`` with a partial (map-side) aggregate, and only that
per-merchant table meets the merchant dimension. Global values (the overall
mean) are attached as scalar subqueries, which Spark computes once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import calendar_day
from ..functions.money import exact_mean, round_half_up
from ..operators.current import current_sales
from ..operators.profile import value_range
from ..session import new_output_dir
from ..tables import read_table
from . import sql


def sales_per_merchant(spark: SparkSession, source: str, sales: DataFrame | None = None) -> DataFrame:
    """Per business_id with sales: count, amount sum and non-NULL amount count."""
    if sales is None:
        sales = current_sales(spark, source, ["business_id", "amount"])
    return (sales.groupBy("business_id")
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.sum("amount").cast("decimal(20,2)").alias("amount_sum"),
                 F.count("amount").alias("amount_n")))


def _merchants(spark: SparkSession, source: str, *cols: str) -> DataFrame:
    return read_table(spark, source, "merchants", ["company_id", *cols])


def selling_countries(spark: SparkSession, source: str) -> DataFrame:
    """Distinct merchant countries with at least one accepted sale."""
    sellers = sales_per_merchant(spark, source).select(F.col("business_id").alias("company_id"))
    return (_merchants(spark, source, "country").join(sellers, "company_id", "left_semi")
            .select("country").distinct())


SELLING_COUNTRIES_SQL = sql.SALES + """
SELECT DISTINCT m.country FROM sales s JOIN merchants m ON s.business_id = m.company_id"""


def selling_country_count(spark: SparkSession, source: str) -> DataFrame:
    """Number of distinct non-NULL merchant countries with an accepted sale."""
    return selling_countries(spark, source).agg(F.count("country").alias("countries"))


SELLING_COUNTRY_COUNT_SQL = sql.SALES + """
SELECT count(DISTINCT m.country) AS countries FROM sales s JOIN merchants m ON s.business_id = m.company_id"""


def sales_of_country(spark: SparkSession, source: str, country: str = "Arvenia") -> DataFrame:
    """Accepted sales whose merchant is in ``country`` (exact, case-sensitive)."""
    ids = _merchants(spark, source, "country").where(F.col("country") == country)
    ids = ids.select(F.col("company_id").alias("business_id"))
    sales = current_sales(spark, source, ["business_id", "user_id", "timestamp", "amount"])
    return sales.join(ids, "business_id", "left_semi").select(
        "id", "business_id", "user_id", "timestamp", "amount")


SALES_OF_COUNTRY_SQL = sql.SALES + """
SELECT id, business_id, user_id, "timestamp", amount FROM sales
WHERE EXISTS (SELECT 1 FROM merchants m WHERE m.company_id = sales.business_id AND m.country = 'Arvenia')"""


def companies_without_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Merchants that appear in no stored payment, declined ones included."""
    used = read_table(spark, source, "payments", ["business_id"]).distinct()
    return (_merchants(spark, source, "company_name", "country")
            .join(used.withColumnRenamed("business_id", "company_id"), "company_id", "left_anti"))


COMPANIES_WITHOUT_TRANSACTIONS_SQL = """
SELECT company_id, company_name, country FROM merchants m
WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.business_id = m.company_id)"""


def companies_above_average(spark: SparkSession, source: str) -> DataFrame:
    """Merchants whose rounded mean sale exceeds the unrounded global mean.

    The global mean is the sum of the per-merchant sums over the sum of their
    counts, so the fact is scanned once.
    """
    per = sales_per_merchant(spark, source)
    overall = per.agg(exact_mean(F.sum("amount_sum"), F.sum("amount_n"))).scalar()
    avg_sale = round_half_up(exact_mean(F.col("amount_sum"), F.col("amount_n")))
    above = (per.select("business_id", avg_sale.alias("avg_sale"))
             .where(F.col("avg_sale") > overall))
    names = _merchants(spark, source, "company_name").withColumnRenamed("company_id", "business_id")
    return above.join(names, "business_id", "left").select(
        "business_id", "company_name", "avg_sale")


COMPANIES_ABOVE_AVERAGE_SQL = sql.SALES + """,
g AS (SELECT sum(amount) / count(amount) AS m FROM sales),
a AS (SELECT business_id, """ + sql.half_up_mean("amount") + """ AS avg_sale FROM sales GROUP BY business_id)
SELECT a.business_id, m.company_name, a.avg_sale FROM a LEFT JOIN merchants m ON m.company_id = a.business_id
WHERE a.avg_sale > (SELECT CAST(m AS DOUBLE) FROM g)"""


def company_volume_band(spark: SparkSession, source: str, threshold: int = 400) -> DataFrame:
    """Label each merchant name by whether it has at least ``threshold`` sales."""
    per = sales_per_merchant(spark, source).withColumnRenamed("business_id", "company_id")
    named = per.join(_merchants(spark, source, "company_name"), "company_id")
    return (named.groupBy("company_name").agg(F.sum("sales").cast("bigint").alias("sales"))
            .withColumn("band", F.when(F.col("sales") >= threshold, f"{threshold} or more")
                        .otherwise(f"fewer than {threshold}")))


COMPANY_VOLUME_BAND_SQL = sql.SALES + """
SELECT m.company_name, count(*) AS sales,
  CASE WHEN count(*) >= 400 THEN '400 or more' ELSE 'fewer than 400' END AS band
FROM sales s JOIN merchants m ON s.business_id = m.company_id GROUP BY m.company_name"""


def top_company_by_average(spark: SparkSession, source: str) -> DataFrame:
    """The merchant with the highest rounded mean sale (ties: smallest id)."""
    per = sales_per_merchant(spark, source).withColumnRenamed("business_id", "company_id")
    named = per.join(_merchants(spark, source, "company_name"), "company_id")
    ranked = (named.select("company_id", "company_name",
                           round_half_up(exact_mean(F.col("amount_sum"), F.col("amount_n"))).alias("avg_sale"))
              .where(F.col("avg_sale").isNotNull()))
    return ranked.orderBy(F.desc("avg_sale"), F.asc("company_id")).limit(1)


TOP_COMPANY_BY_AVERAGE_SQL = sql.SALES + """
SELECT m.company_id, m.company_name, """ + sql.half_up_mean("s.amount") + """ AS avg_sale
FROM sales s JOIN merchants m ON s.business_id = m.company_id
GROUP BY m.company_id, m.company_name HAVING count(s.amount) > 0
ORDER BY avg_sale DESC, m.company_id LIMIT 1"""


def merchant_amount_ranges(spark: SparkSession, source: str) -> DataFrame:
    """Smallest and largest sale of each merchant and the spread between them, to find where prices vary or amounts look mistyped."""
    return value_range(current_sales(spark, source, ["business_id", "amount"]), "amount", ["business_id"])


MERCHANT_AMOUNT_RANGES_SQL = sql.SALES + """
SELECT business_id, min(amount) AS "min", max(amount) AS "max", max(amount) - min(amount) AS spread FROM sales GROUP BY business_id"""


COMPANY_COLUMNS = ("company_name", "phone", "email", "country", "website", "merchant_category", "merchant_price_position")


def sales_with_company(spark: SparkSession, source: str, country: str | None = None,
                       day: str | dt.date | None = None) -> DataFrame:
    """Accepted sales with the details of their merchant, optionally of one country and one day.

    A country is compared exactly, so merchants without one only appear when
    no country is asked for.
    """
    columns = ["card_id", "business_id", "user_id", "timestamp", "amount", "product_ids", "lat", "longitude"]
    sales = current_sales(spark, source, columns)
    if day is not None:
        sales = sales.where(calendar_day("timestamp") == F.lit(str(day)).cast("date"))
    companies = _merchants(spark, source, *COMPANY_COLUMNS).withColumnRenamed("company_id", "business_id")
    if country is not None:
        companies = companies.where(F.col("country") == country)
    return sales.join(companies, "business_id").select("id", *columns, *COMPANY_COLUMNS)


SALES_WITH_COMPANY_SQL = sql.SALES + """
SELECT s.id, s.card_id, s.business_id, s.user_id, s."timestamp", s.amount, s.product_ids, s.lat, s.longitude,
  m.company_name, m.phone, m.email, m.country, m.website, m.merchant_category, m.merchant_price_position
FROM sales s JOIN merchants m ON s.business_id = m.company_id"""


DEFAULT_SALE_DATES = ("2015-04-29", "2018-07-20", "2024-03-13")


def sales_on_dates(spark: SparkSession, source: str,
                   dates: Sequence[str | dt.date] = DEFAULT_SALE_DATES,
                   lo: float = 350, hi: float = 400) -> DataFrame:
    """Accepted sales on listed days within an amount range, with merchant contacts."""
    sales = current_sales(spark, source, ["business_id", "timestamp", "amount"])
    picked = (sales.withColumn("day", calendar_day("timestamp"))
              .where(F.col("day").isin([F.lit(str(d)).cast("date") for d in dates])
                     & F.col("amount").between(lo, hi)))
    contacts = _merchants(spark, source, "company_name", "phone", "country").withColumnRenamed(
        "company_id", "business_id")
    return picked.join(contacts, "business_id", "inner").select(
        "id", "company_name", "phone", "country", "day", "amount")


SALES_ON_DATES_SQL = sql.SALES + """
SELECT s.id, m.company_name, m.phone, m.country, s.day, s.amount
FROM sales s JOIN merchants m ON s.business_id = m.company_id
WHERE s.day IN (DATE '2015-04-29', DATE '2018-07-20', DATE '2024-03-13') AND s.amount BETWEEN 350 AND 400"""


def avg_spend_by_iban(spark: SparkSession, source: str, company_name: str = "Nelru Ltd",
                      card_type: str = "credit") -> DataFrame:
    """Mean accepted amount per IBAN of one card type at merchants of one name."""
    ids = (_merchants(spark, source, "company_name").where(F.col("company_name") == company_name)
           .select(F.col("company_id").alias("business_id")))
    cards = (read_table(spark, source, "cards", ["id", "iban", "card_type"])
             .where(F.col("card_type") == card_type)
             .select(F.col("id").alias("card_id"), "iban"))
    sales = current_sales(spark, source, ["business_id", "card_id", "amount"])
    picked = sales.join(ids, "business_id", "left_semi").join(cards, "card_id")
    return (picked.groupBy("iban")
            .agg(round_half_up(exact_mean(F.sum("amount"), F.count("amount"))).alias("avg_spend"),
                 F.count(F.lit(1)).alias("n")))


AVG_SPEND_BY_IBAN_SQL = sql.SALES + f"""
SELECT c.iban, {sql.half_up_mean("s.amount")} AS avg_spend, count(*) AS n
FROM sales s JOIN cards c ON s.card_id = c.id
WHERE c.card_type = 'credit'
  AND s.business_id IN (SELECT company_id FROM merchants WHERE company_name = 'Nelru Ltd')
GROUP BY c.iban"""


def marketing_kpis(spark: SparkSession, source: str, premium_above: float = 260,
                   sales: DataFrame | None = None) -> DataFrame:
    """Per selling merchant: contact data, mean sale and Premium/Standard segment.

    ``sales``: current sales to use in place of those in the raw payments.
    """
    per = sales_per_merchant(spark, source, sales).withColumnRenamed("business_id", "company_id")
    mean = exact_mean(F.col("amount_sum"), F.col("amount_n"))
    scored = per.select("company_id", round_half_up(mean).alias("avg_sale"),
                        F.when(mean > premium_above, "Premium").otherwise("Standard").alias("segment"))
    return (_merchants(spark, source, "company_name", "phone", "country").join(scored, "company_id")
            .select("company_id", "company_name", "phone", "country", "avg_sale", "segment"))


def gold_marketing_kpis(spark: SparkSession, source: str, output: str | None = None,
                        premium_above: float = 260) -> DataFrame:
    """Write the gold marketing table and return it as stored."""
    target = output or new_output_dir(spark, "gold_marketing_kpis")
    marketing_kpis(spark, source, premium_above).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


GOLD_MARKETING_KPIS_SQL = sql.SALES + """,
a AS (SELECT business_id, sum(amount) / count(amount) AS m, """ + sql.half_up_mean("amount") + """ AS avg_sale
      FROM sales GROUP BY business_id)
SELECT m.company_id, m.company_name, m.phone, m.country, a.avg_sale,
  CASE WHEN a.m > 260 THEN 'Premium' ELSE 'Standard' END AS segment
FROM merchants m JOIN a ON a.business_id = m.company_id"""


def approx_distinct_buyers(spark: SparkSession, source: str, rsd: float = 0.01) -> DataFrame:
    """Per merchant: exact sales count and a HyperLogLog estimate of distinct buyers.

    The sketch has a fixed size per merchant and merges map-side, so the
    estimate costs the same for a hot merchant as for a quiet one.
    """
    sales = current_sales(spark, source, ["business_id", "user_id"])
    return (sales.groupBy("business_id")
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.approx_count_distinct("user_id", rsd).cast("double").alias("buyers_estimate")))


def approx_amount_quantiles(spark: SparkSession, source: str, accuracy: int = 10_000) -> DataFrame:
    """Per merchant: quartiles of sale amounts from a mergeable quantile sketch.

    The sketch returns actual amounts with rank error about ``n / accuracy``.
    """
    sales = current_sales(spark, source, ["business_id", "amount"]).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75], accuracy)
    return (sales.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("business_id", "n", *[F.col("_q")[i].cast("double").alias(n)
                                          for i, n in enumerate(["q25", "q50", "q75"])]))

