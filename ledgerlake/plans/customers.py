"""Customer value, purchase order, recency and card activity.

Per-user measures are partial aggregates keyed by ``user_id``; the cardholder
dimension is joined to the aggregated result, never to raw rows. Reports that
need a user's or card's first or last few payments use ``row_number() <= n``,
which Spark plans as a window group limit that keeps only n rows per key on
the map side before the shuffle, so a hot user or card cannot flood one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.dates import whole_days_between
from ..functions.money import exact_mean, round_half_up
from ..functions.text import full_name
from ..operators.current import current_payments, current_sales, is_sale
from ..operators.ranking import global_row_number
from ..operators.relational import priority_order
from ..operators.stats import integer_range, literal_table
from ..tables import read_table
from . import sql


def _cardholders(spark: SparkSession, source: str, *cols: str) -> DataFrame:
    return read_table(spark, source, "cardholders", ["id", *cols]).withColumnRenamed("id", "user_id")


def vip_customers(spark: SparkSession, source: str, spend_above: float = 500) -> DataFrame:
    """Cardholders whose accepted spend exceeds ``spend_above``."""
    sales = current_sales(spark, source, ["user_id", "amount"])
    per = (sales.groupBy("user_id")
           .agg(F.count(F.lit(1)).alias("purchases"),
                round_half_up(exact_mean(F.sum("amount"), F.count("amount"))).alias("avg_amount"),
                F.max("amount").alias("max_amount"),
                F.sum("amount").cast("decimal(20,2)").alias("total_amount"))
           .where(F.col("total_amount") > spend_above))
    people = _cardholders(spark, source, "name", "surname", "email")
    return (per.join(people, "user_id")
            .select("user_id", full_name(F.col("name"), F.col("surname")).alias("full_name"), "email",
                    "purchases", "avg_amount", "max_amount", "total_amount"))


VIP_CUSTOMERS_SQL = sql.SALES + """
SELECT s.user_id, c.name || ' ' || c.surname AS full_name, c.email, count(*) AS purchases,
  """ + sql.half_up_mean("s.amount") + """ AS avg_amount, max(s.amount) AS max_amount, sum(s.amount) AS total_amount
FROM sales s JOIN cardholders c ON c.id = s.user_id
GROUP BY s.user_id, c.name, c.surname, c.email HAVING sum(s.amount) > 500"""


def nth_purchase(spark: SparkSession, source: str, n: int = 3) -> DataFrame:
    """Time and amount of each cardholder's nth sale and the mean of the first n."""
    sales = current_sales(spark, source, ["user_id", "timestamp", "amount"])
    order = Window.partitionBy("user_id").orderBy("timestamp", "id")
    first = sales.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= n)
    per = (first.groupBy("user_id")
           .agg(F.count(F.lit(1)).alias("_k"),
                F.max(F.when(F.col("_rn") == n, F.col("timestamp"))).alias("nth_time"),
                F.max(F.when(F.col("_rn") == n, F.col("amount"))).alias("nth_amount"),
                round_half_up(exact_mean(F.sum("amount"), F.count("amount"))).alias("first_n_avg"))
           .where(F.col("_k") == n))
    people = _cardholders(spark, source, "name", "surname", "email")
    return per.join(people, "user_id").select(
        "user_id", "name", "surname", "email", "nth_time", "nth_amount", "first_n_avg")


NTH_PURCHASE_SQL = sql.SALES + """,
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY "timestamp", id) AS rn FROM sales),
f AS (SELECT user_id, count(*) AS k, max(CASE WHEN rn = 3 THEN "timestamp" END) AS nth_time,
             max(CASE WHEN rn = 3 THEN amount END) AS nth_amount,
             """ + sql.half_up_mean("amount") + """ AS first_n_avg
      FROM r WHERE rn <= 3 GROUP BY user_id)
SELECT f.user_id, c.name, c.surname, c.email, f.nth_time, f.nth_amount, f.first_n_avg
FROM f JOIN cardholders c ON c.id = f.user_id WHERE f.k = 3"""


def user_totals(spark: SparkSession, source: str, accepted_only: bool = True) -> DataFrame:
    cur = current_payments(spark, source, ["user_id", "amount", "declined"])
    if accepted_only:
        cur = cur.where(is_sale())
    return cur.groupBy("user_id").agg(F.sum("amount").cast("decimal(20,2)").alias("total_amount"))


def top_customers(spark: SparkSession, source: str, k: int = 15,
                  accepted_only: bool = True) -> DataFrame:
    """The k users with the largest total amount (ties: smaller user_id)."""
    order = [F.desc("total_amount"), F.asc("user_id")]
    top = (user_totals(spark, source, accepted_only).where(F.col("total_amount").isNotNull())
           .orderBy(*order).limit(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "user_id", "total_amount")


TOP_CUSTOMERS_SQL = sql.SALES + """,
t AS (SELECT user_id, sum(amount) AS total_amount FROM sales GROUP BY user_id HAVING sum(amount) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, user_id) AS INTEGER) AS rank, user_id, total_amount
FROM t ORDER BY total_amount DESC, user_id LIMIT 15"""


def frequent_users(spark: SparkSession, source: str, more_than: int = 80) -> DataFrame:
    """Users with more than ``more_than`` current payments, with first name."""
    cur = current_payments(spark, source, ["user_id"])
    per = (cur.groupBy("user_id").agg(F.count(F.lit(1)).alias("transactions"))
           .where(F.col("transactions") > more_than))
    return per.join(_cardholders(spark, source, "name"), "user_id", "left").select(
        "user_id", "name", "transactions")


FREQUENT_USERS_SQL = sql.CURRENT + """
SELECT t.user_id, c.name, t.n AS transactions FROM
  (SELECT user_id, count(*) AS n FROM cur GROUP BY user_id HAVING count(*) > 80) t
LEFT JOIN cardholders c ON c.id = t.user_id"""


def customer_recency(spark: SparkSession, source: str, accepted_only: bool = True) -> DataFrame:
    """Whole days from each user's last purchase to the latest payment time."""
    cur = current_payments(spark, source, ["user_id", "timestamp", "declined"])
    latest = cur.agg(F.max("timestamp")).scalar()
    buys = cur.where(is_sale()) if accepted_only else cur
    last = buys.groupBy("user_id").agg(F.max("timestamp").alias("last_purchase"))
    return last.withColumn("days_since", whole_days_between(F.col("last_purchase"), latest))


CUSTOMER_RECENCY_SQL = sql.SALES + """
SELECT user_id, max("timestamp") AS last_purchase,
  CAST(floor((epoch_us((SELECT max("timestamp") FROM cur)) - epoch_us(max("timestamp"))) / 86400000000) AS INTEGER) AS days_since
FROM sales GROUP BY user_id"""


def reactivation_segments(spark: SparkSession, source: str, lapsing: int = 100,
                          lost: int = 250) -> DataFrame:
    """Users by inactivity segment: active, lapsing and lost."""
    days = F.col("days_since")
    rec = customer_recency(spark, source).select(
        F.when(days < lapsing, "active").when(days <= lost, "lapsing")
        .when(days > lost, "lost").alias("segment"))
    counts = rec.groupBy("segment").agg(F.count(F.lit(1)).alias("users"))
    names = literal_table(spark, [("active",), ("lapsing",), ("lost",)], "segment string")
    full = names.join(counts, "segment", "left").withColumn(
        "users", F.coalesce("users", F.lit(0).cast("bigint")))
    total = F.sum("users").over(Window.partitionBy())
    return full.withColumn("share", F.try_divide(F.col("users").cast("double"), total))


REACTIVATION_SEGMENTS_SQL = sql.SALES + """,
r AS (SELECT user_id, floor((epoch_us((SELECT max("timestamp") FROM cur)) - epoch_us(max("timestamp"))) / 86400000000) AS d
      FROM sales GROUP BY user_id),
s AS (SELECT CASE WHEN d < 100 THEN 'active' WHEN d <= 250 THEN 'lapsing' ELSE 'lost' END AS segment FROM r),
n AS (SELECT seg.segment, count(s.segment) AS users
      FROM (VALUES ('active'), ('lapsing'), ('lost')) seg(segment) LEFT JOIN s USING (segment) GROUP BY 1)
SELECT segment, users, users / sum(users) OVER () AS share FROM n"""


def win_back_list(spark: SparkSession, source: str, lapsing: int = 100, lost: int = 250) -> DataFrame:
    """Inactive customers to contact, with their place on the list: lapsing ones before lost ones, the best customers first."""
    cur = current_payments(spark, source, ["user_id", "timestamp", "declined", "amount"])
    latest = cur.agg(F.max("timestamp")).scalar()
    buyers = cur.where(is_sale()).groupBy("user_id").agg(
        F.max("timestamp").alias("_last"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("total_spend"))
    days = whole_days_between(F.col("_last"), latest)
    inactive = (buyers.withColumn("days_since", days).where(F.col("days_since") >= lapsing)
                .withColumn("segment", F.when(F.col("days_since") <= lost, "lapsing").otherwise("lost")))
    listed = global_row_number(inactive, priority_order("segment", {"lapsing": 2, "lost": 1}, "total_spend", "user_id"), "position", kind="bigint")
    people = read_table(spark, source, "cardholders", ["id", "name", "surname", "email"]).withColumnRenamed("id", "user_id")
    return listed.join(people, "user_id", "left").select(
        "position", "user_id", "name", "surname", "email", "segment", "days_since", "total_spend")


WIN_BACK_LIST_SQL = sql.SALES + """,
r AS (SELECT user_id, coalesce(sum(amount), 0) AS total_spend,
        CAST(floor((epoch_us((SELECT max("timestamp") FROM cur)) - epoch_us(max("timestamp"))) / 86400000000) AS INTEGER) AS days_since
      FROM sales GROUP BY user_id)
SELECT row_number() OVER (ORDER BY days_since > 250, total_spend DESC, user_id) AS position, user_id, c.name, c.surname, c.email,
  CASE WHEN days_since <= 250 THEN 'lapsing' ELSE 'lost' END AS segment, days_since, total_spend
FROM r LEFT JOIN cardholders c ON c.id = r.user_id WHERE days_since >= 100"""


def inactivity_histogram(spark: SparkSession, source: str, bins: int = 40) -> DataFrame:
    """Equal-width histogram of days since each user's last accepted purchase."""
    days = customer_recency(spark, source).select("days_since")
    span = days.agg(F.struct(F.min("days_since").cast("double").alias("lo"),
                             F.max("days_since").cast("double").alias("hi"))).scalar()
    lo, hi = span.getField("lo"), span.getField("hi")
    width = (hi - lo) / F.lit(float(bins))
    raw = F.when(width == 0, F.lit(0)).otherwise(F.floor((F.col("days_since") - lo) / width))
    counts = (days.select(F.least(raw, F.lit(bins - 1)).cast("int").alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("users")))
    grid = integer_range(spark, bins, "bin")
    return (grid.join(counts, "bin", "left")
            .select("bin", (lo + F.col("bin") * width).alias("lower"),
                    (lo + (F.col("bin") + 1) * width).alias("upper"),
                    F.coalesce("users", F.lit(0).cast("bigint")).alias("users")))


def card_activity(spark: SparkSession, source: str, n: int = 3,
                  card_type: str = "credit") -> DataFrame:
    """Per used card of a type: its n most recent payments and how many were declined."""
    cards = (read_table(spark, source, "cards", ["id", "card_type"])
             .where(F.col("card_type") == card_type).select(F.col("id").alias("card_id")))
    cur = current_payments(spark, source, ["card_id", "timestamp", "declined"])
    recent_order = Window.partitionBy("card_id").orderBy(F.desc("timestamp"), F.desc("id"))
    recent = (cur.join(cards, "card_id", "left_semi")
              .withColumn("_rn", F.row_number().over(recent_order)).where(F.col("_rn") <= n))
    return (recent.groupBy("card_id")
            .agg(F.count(F.lit(1)).cast("int").alias("recent"),
                 F.count_if(F.col("declined") == 1).cast("int").alias("recent_declined")))


def card_status(spark: SparkSession, source: str, n: int = 3, card_type: str = "credit") -> DataFrame:
    """Cards of a type flagged inactive when their last n payments were all declined."""
    inactive = (F.col("recent") == n) & (F.col("recent_declined") == n)
    return card_activity(spark, source, n, card_type).withColumn(
        "status", F.when(inactive, "inactive").otherwise("active"))


CARD_STATUS_SQL = sql.CURRENT + """,
r AS (SELECT p.card_id, p.declined,
             row_number() OVER (PARTITION BY p.card_id ORDER BY p."timestamp" DESC, p.id DESC) AS rn
      FROM cur p JOIN cards c ON c.id = p.card_id WHERE c.card_type = 'credit'),
a AS (SELECT card_id, CAST(count(*) AS INTEGER) AS recent,
             CAST(count(*) FILTER (WHERE declined = 1) AS INTEGER) AS recent_declined
      FROM r WHERE rn <= 3 GROUP BY card_id)
SELECT card_id, recent, recent_declined,
  CASE WHEN recent = 3 AND recent_declined = 3 THEN 'inactive' ELSE 'active' END AS status FROM a"""


def active_card_count(spark: SparkSession, source: str, n: int = 3,
                      card_type: str = "credit") -> DataFrame:
    """Numbers of used cards of a type that are active and inactive."""
    status = card_status(spark, source, n, card_type)
    return status.agg(F.count_if(F.col("status") == "active").alias("active_cards"),
                      F.count_if(F.col("status") == "inactive").alias("inactive_cards"))


ACTIVE_CARD_COUNT_SQL = CARD_STATUS_SQL.replace(
    "SELECT card_id, recent, recent_declined,\n  CASE WHEN recent = 3 AND recent_declined = 3 THEN 'inactive' ELSE 'active' END AS status FROM a",
    "SELECT count(*) FILTER (WHERE NOT (recent = 3 AND recent_declined = 3)) AS active_cards,\n"
    "  count(*) FILTER (WHERE recent = 3 AND recent_declined = 3) AS inactive_cards FROM a")


INACTIVITY_HISTOGRAM_SQL = sql.SALES + """,
r AS (SELECT CAST(floor((epoch_us((SELECT max("timestamp") FROM cur)) - epoch_us(max("timestamp"))) / 86400000000) AS DOUBLE) AS d
      FROM sales GROUP BY user_id),
b AS (SELECT min(d) AS lo, max(d) AS hi, (max(d) - min(d)) / 40.0 AS w FROM r),
c AS (SELECT CAST(CASE WHEN b.w = 0 THEN 0 ELSE least(floor((r.d - b.lo) / b.w), 39) END AS INTEGER) AS bin, count(*) AS users
      FROM r, b GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, b.lo + g.bin * b.w AS lower, b.lo + (g.bin + 1) * b.w AS upper,
  coalesce(c.users, 0) AS users
FROM range(40) g(bin), b LEFT JOIN c ON c.bin = g.bin"""
