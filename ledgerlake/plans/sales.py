"""Sales over time: daily totals, trends, calendars and distributions.

Every report here starts from current payments (latest ``ingested_at`` per id)
and, where it speaks of sales, keeps ``declined = 0``. Per-day and per-month
results are aggregated with map-side partial aggregation first; windows that
span the whole history (previous day, running year total) run only on the
small per-day table, never on raw rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.dates import calendar_day, hour_slot, month_names, weekday_names
from ..functions.money import round_half_up
from ..functions.rules import redate_recent
from ..operators.current import current_payments, current_sales, is_sale
from ..operators.stats import exact_quantiles, literal_table
from ..session import new_output_dir
from ..streaming.jobs import run_daily_sales_stream
from ..tables import read_table, table_path
from . import sql


def daily_totals(sales: DataFrame) -> DataFrame:
    """Per calendar day: number of sales and their summed amount."""
    return (sales.groupBy(calendar_day("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.sum("amount").cast("decimal(20,2)").alias("total_sales")))


def daily_sales(spark: SparkSession, source: str) -> DataFrame:
    """Total accepted sales amount and number of sales per calendar day."""
    return daily_totals(current_sales(spark, source, ["timestamp", "amount"]))


DAILY_SALES_SQL = sql.SALES + """
SELECT day, count(*) AS sales, sum(amount) AS total_sales FROM sales GROUP BY day"""


def day_over_day(spark: SparkSession, source: str) -> DataFrame:
    """Each sales day beside the previous sales day's total and the % change.

    "Previous" is the previous row of the per-day table, not the previous
    calendar day. The change is computed in decimals and rounded half up.
    """
    days = daily_sales(spark, source).select("day", "total_sales")
    prev = F.lag("total_sales").over(Window.orderBy("day"))
    change = F.try_divide((F.col("total_sales") - F.col("previous_total")) * F.lit(100),
                          F.col("previous_total"))
    return (days.withColumn("previous_total", prev)
            .withColumn("pct_change", F.round(change, 2).cast("double"))
            .select("day", "total_sales", "previous_total", "pct_change"))


DAY_OVER_DAY_SQL = sql.SALES + """,
d AS (SELECT day, sum(amount) AS total_sales FROM sales GROUP BY day),
l AS (SELECT day, total_sales, lag(total_sales) OVER (ORDER BY day) AS previous_total FROM d)
SELECT day, total_sales, previous_total,
  CASE WHEN previous_total IS NULL OR previous_total = 0 OR total_sales IS NULL THEN NULL
       ELSE round(CAST((total_sales - previous_total) * 100 AS DECIMAL(38,10)) / previous_total, 2)::DOUBLE
  END AS pct_change
FROM l"""


def year_to_date(spark: SparkSession, source: str) -> DataFrame:
    """Running total of daily accepted sales that restarts every year."""
    days = daily_sales(spark, source).select("day", "total_sales")
    running = (Window.partitionBy(F.year("day")).orderBy("day")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return days.withColumn("ytd_total", round_half_up(F.sum("total_sales").over(running), 2, 20))


YEAR_TO_DATE_SQL = sql.SALES + """,
d AS (SELECT day, sum(amount) AS total_sales FROM sales GROUP BY day)
SELECT day, total_sales,
  sum(total_sales) OVER (PARTITION BY year(day) ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd_total
FROM d"""


def top_revenue_days(spark: SparkSession, source: str, k: int = 5,
                     year: int | None = None) -> DataFrame:
    """The k days with the highest accepted sales amount (ties: earlier day)."""
    days = daily_sales(spark, source).where(F.col("total_sales").isNotNull())
    if year is not None:
        days = days.where(F.year("day") == year)
    order = [F.desc("total_sales"), F.asc("day")]
    top = days.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "day", "total_sales")


TOP_REVENUE_DAYS_SQL = sql.SALES + """,
d AS (SELECT day, sum(amount) AS total_sales FROM sales GROUP BY day HAVING sum(amount) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, day) AS INTEGER) AS rank, day, total_sales
FROM d ORDER BY total_sales DESC, day LIMIT 5"""


def monthly_activity(spark: SparkSession, source: str, accepted_only: bool = False) -> DataFrame:
    """Number of current transactions per calendar month (``yyyy-MM``)."""
    cur = current_payments(spark, source, ["timestamp", "declined"])
    if accepted_only:
        cur = cur.where(is_sale())
    return (cur.groupBy(F.date_format("timestamp", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("transactions")))


MONTHLY_ACTIVITY_SQL = sql.CURRENT + """
SELECT strftime(timezone('UTC', "timestamp"), '%Y-%m') AS month, count(*) AS transactions
FROM cur GROUP BY 1"""


def yearly_activity(spark: SparkSession, source: str) -> DataFrame:
    """Transactions, sales and declines per calendar year."""
    cur = current_payments(spark, source, ["timestamp", "declined"])
    return (cur.groupBy(F.year("timestamp").alias("year"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.count_if(F.col("declined") == 0).alias("sales"),
                 F.count_if(F.col("declined") == 1).alias("declined")))


YEARLY_ACTIVITY_SQL = sql.CURRENT + """
SELECT CAST(year(timezone('UTC', "timestamp")) AS INTEGER) AS year, count(*) AS transactions,
  count(*) FILTER (WHERE declined = 0) AS sales, count(*) FILTER (WHERE declined = 1) AS declined
FROM cur GROUP BY 1"""


def sales_by_weekday(spark: SparkSession, source: str) -> DataFrame:
    """Accepted sales per weekday, Monday first; a weekday without sales is NULL."""
    sales = current_sales(spark, source, ["timestamp"])
    counts = (sales.groupBy((F.weekday("timestamp") + 1).alias("weekday_no"))
              .agg(F.count(F.lit(1)).alias("sales")))
    names = literal_table(spark, [(i + 1, n) for i, n in enumerate(weekday_names())],
                          "weekday_no int, weekday string")
    return names.join(counts, "weekday_no", "left").select("weekday_no", "weekday", "sales")


SALES_BY_WEEKDAY_SQL = sql.SALES + """,
c AS (SELECT isodow(timezone('UTC', "timestamp")) AS weekday_no, count(*) AS sales FROM sales GROUP BY 1),
w AS (SELECT * FROM (VALUES (1,'Monday'),(2,'Tuesday'),(3,'Wednesday'),(4,'Thursday'),(5,'Friday'),(6,'Saturday'),(7,'Sunday')) t(weekday_no, weekday))
SELECT CAST(w.weekday_no AS INTEGER) AS weekday_no, w.weekday, c.sales FROM w LEFT JOIN c USING (weekday_no)"""


def seasonality_matrix(spark: SparkSession, source: str,
                       years: Sequence[int] = tuple(range(2015, 2025))) -> DataFrame:
    """Accepted amount by month of year (rows) and calendar year (columns).

    Columns are fixed by ``years`` so no pass over the data is needed to find
    them; each cell is one conditional sum in a single aggregate.
    """
    sales = current_sales(spark, source, ["timestamp", "amount"])
    year = F.year("timestamp")
    cells = (sales.where(year.between(min(years), max(years)))
             .groupBy(F.month("timestamp").alias("month_no"))
             .agg(*[F.sum(F.when(year == y, F.col("amount"))).cast("decimal(20,2)").alias(f"y{y}")
                    for y in years]))
    months = literal_table(spark, [(i + 1, n) for i, n in enumerate(month_names())],
                           "month_no int, month string")
    return months.join(cells, "month_no", "left").select("month_no", "month", *[f"y{y}" for y in years])


SEASONALITY_MATRIX_SQL = sql.SALES + """,
m AS (SELECT * FROM range(1, 13) t(month_no))
SELECT CAST(m.month_no AS INTEGER) AS month_no, monthname(make_date(2001, m.month_no::INTEGER, 1)) AS month,
""" + ",\n".join(
    f"  sum(amount) FILTER (WHERE year(s.day) = {y}) AS y{y}" for y in range(2015, 2025)) + """
FROM m LEFT JOIN sales s ON month(s.day) = m.month_no
GROUP BY m.month_no"""


def time_slot_shares(spark: SparkSession, source: str) -> DataFrame:
    """Share of each year's transactions in each time slot of the day."""
    cur = current_payments(spark, source, ["timestamp"])
    counts = (cur.groupBy(F.year("timestamp").alias("year"), hour_slot(F.hour("timestamp")).alias("slot"))
              .agg(F.count(F.lit(1)).alias("transactions")))
    slots = F.array(*[F.lit(s) for s in ("Midnight", "Morning", "Afternoon", "Evening")])
    grid = counts.select("year").distinct().select("year", F.explode(slots).alias("slot"))
    full = (grid.join(counts, ["year", "slot"], "left")
            .withColumn("transactions", F.coalesce("transactions", F.lit(0).cast("bigint"))))
    total = F.sum("transactions").over(Window.partitionBy("year"))
    return full.withColumn("share", F.col("transactions") / total).select(
        "year", "slot", "transactions", "share")


TIME_SLOT_SHARES_SQL = sql.CURRENT + """,
c AS (SELECT CAST(year(timezone('UTC', "timestamp")) AS INTEGER) AS year,
             CASE WHEN hour(timezone('UTC', "timestamp")) < 6 THEN 'Midnight'
                  WHEN hour(timezone('UTC', "timestamp")) < 12 THEN 'Morning'
                  WHEN hour(timezone('UTC', "timestamp")) < 18 THEN 'Afternoon' ELSE 'Evening' END AS slot
      FROM cur),
g AS (SELECT y.year, s.slot FROM (SELECT DISTINCT year FROM c) y,
      (VALUES ('Midnight'),('Morning'),('Afternoon'),('Evening')) s(slot)),
n AS (SELECT g.year, g.slot, count(c.year) AS transactions FROM g LEFT JOIN c USING (year, slot) GROUP BY 1, 2)
SELECT year, slot, transactions, transactions / sum(transactions) OVER (PARTITION BY year) AS share FROM n"""


def sales_kpis(spark: SparkSession, source: str, year_min: int = 2015,
               year_max: int = 2024) -> DataFrame:
    """Turnover, transactions, distinct customers and mean ticket for a year range."""
    sales = current_sales(spark, source, ["timestamp", "amount", "user_id"])
    sales = sales.where(F.year("timestamp").between(year_min, year_max))
    return kpis_of(sales)


def kpis_of(sales: DataFrame) -> DataFrame:
    agg = sales.agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("turnover"),
                    F.count(F.lit(1)).alias("transactions"),
                    F.count_distinct("user_id").alias("customers"))
    mean = F.try_divide(F.col("turnover"), F.col("transactions").cast("decimal(20,0)"))
    return agg.withColumn("mean_ticket", round_half_up(mean, 2, 18))


SALES_KPIS_SQL = sql.SALES + """
SELECT coalesce(sum(amount), 0) AS turnover, count(*) AS transactions, count(DISTINCT user_id) AS customers,
  CASE WHEN count(*) = 0 THEN NULL ELSE
    ((2 * CAST(round(coalesce(sum(amount), 0) * 100) AS HUGEINT) + count(*)) // (2 * count(*))) / 100.0 END AS mean_ticket
FROM sales WHERE year(day) BETWEEN 2015 AND 2024"""


def recent_sales(spark: SparkSession, source: str, as_of: str | dt.date = "2025-01-01",
                 days: int = 30) -> DataFrame:
    """Accepted sales dated on or after ``as_of - days`` (no upper bound)."""
    cutoff = F.date_sub(F.lit(str(as_of)).cast("date"), days)
    sales = current_sales(spark, source, ["business_id", "user_id", "timestamp", "amount"])
    return (sales.where(calendar_day("timestamp") >= cutoff)
            .select("id", "business_id", "user_id", "timestamp", "amount"))


RECENT_SALES_SQL = sql.SALES + """
SELECT id, business_id, user_id, "timestamp", amount FROM sales
WHERE day >= DATE '2025-01-01' - INTERVAL 30 DAY"""


def amount_quartiles_by_hour(spark: SparkSession, source: str) -> DataFrame:
    """Exact amount quartiles per hour of day, split by declined value."""
    cur = current_payments(spark, source, ["timestamp", "declined", "amount"])
    rows = (cur.where(F.col("declined").isNotNull() & F.col("amount").isNotNull())
            .select(F.hour("timestamp").alias("hour"), "declined", "amount"))
    return exact_quantiles(rows, ["hour", "declined"], "amount", [0.25, 0.5, 0.75],
                           ["q1", "median", "q3"], count_name="n")


AMOUNT_QUARTILES_BY_HOUR_SQL = sql.CURRENT + """
SELECT CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour, declined, count(*) AS n,
  quantile_cont(amount::DOUBLE, 0.25) AS q1, quantile_cont(amount::DOUBLE, 0.5) AS median,
  quantile_cont(amount::DOUBLE, 0.75) AS q3
FROM cur WHERE declined IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2"""


def late_arrivals_by_day(spark: SparkSession, source: str, late_after_hours: float = 1.0) -> DataFrame:
    """Per business day: records, late records, largest delay and re-deliveries.

    Only aggregates, no join of raw rows: copies are first collapsed per
    (id, ingested_at) map-side, then each id's first arrival (its earliest
    ingestion, with the number of identical copies there and their day) is
    found per id. A row is a re-delivery unless it is one of those first
    copies, so re-deliveries per day are records minus first arrivals.
    """
    rows = read_table(spark, source, "payments", ["id", "timestamp", "ingested_at"]).withColumn(
        "day", calendar_day("timestamp"))
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("timestamp")
    late_us = int(late_after_hours * 3_600_000_000)
    per_day = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(delay_us > late_us).alias("late"),
        (F.max(delay_us) / F.lit(3_600_000_000.0)).alias("max_delay_hours"))
    arrivals = (rows.groupBy("id", "ingested_at").agg(F.count(F.lit(1)).alias("copies"), F.min("day").alias("day"))
                .groupBy("id").agg(F.min(F.struct("ingested_at", "day", "copies")).alias("_first"))
                .groupBy(F.col("_first.day").alias("day"))
                .agg(F.sum("_first.copies").cast("bigint").alias("first_arrivals")))
    return (per_day.join(arrivals, "day", "left")
            .select("day", "records", "late", "max_delay_hours",
                    (F.col("records") - F.coalesce("first_arrivals", F.lit(0))).alias("redelivered")))


LATE_ARRIVALS_BY_DAY_SQL = """
WITH f AS (SELECT id, min(ingested_at) AS first_in FROM payments GROUP BY id)
SELECT CAST(timezone('UTC', p."timestamp") AS DATE) AS day, count(*) AS records,
  count(*) FILTER (WHERE epoch_us(p.ingested_at) - epoch_us(p."timestamp") > 3600000000) AS late,
  max(epoch_us(p.ingested_at) - epoch_us(p."timestamp")) / 3600000000.0 AS max_delay_hours,
  count(*) FILTER (WHERE p.ingested_at > f.first_in) AS redelivered
FROM payments p LEFT JOIN f USING (id) GROUP BY 1"""


def rehearsal_payments(spark: SparkSession, source: str, as_of: str = "2025-01-01", days: int = 50) -> DataFrame:
    """Current payments moved into the ``days`` days before ``as_of``, to try out reports on recent sales with an old fact.

    A payment's new time follows from its id, so every run gives the same one.
    """
    return current_payments(spark, source).withColumn("timestamp", redate_recent(F.col("id"), as_of, days))


def daily_sales_refresh(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Keep a stored table of daily accepted sales in step with the fact.

    Each call reads the files that the fact has gained since the last call with
    the same ``output``, as one load, and changes only the days that their rows
    touch. Returns the stored totals.
    """
    root = output or new_output_dir(spark, "daily_sales_refresh")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # A stream reads a table of a single file only by a pattern.
    return run_daily_sales_stream(spark, table_path(source, "{payments}"), root, f"{root}/progress", files_per_load=None)


DAILY_SALES_REFRESH_SQL = sql.SALES + """
SELECT day, sum(amount) AS total_sales FROM sales GROUP BY day"""
