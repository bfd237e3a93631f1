"""Bronze, silver and gold layers of the payments lake, and table maintenance.

* Bronze: landed text files, one row per line (``text_feeds``).
* Silver: typed tables. Strict casts decide whether a line is usable; lines
  that fail them are kept in a quarantine table with file, line and reason.
* Gold: reporting tables (the marketing view) and the day-partitioned fact.

Plain Parquet has no in-place UPDATE, DELETE or MERGE, so every change is a
DataFrame transform written to a new location; nothing overwrites the table
being read. Upserts are one aggregate over the union of the fact and the
batch keyed by id (no join), so the merge costs a single shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import calendar_day, parse_month_name_date, parse_short_us_date
from ..functions.money import parse_price
from ..functions.text import first_integer, unquote
from ..operators.current import current_payments, is_sale
from ..session import new_output_dir
from ..sources.feeds import as_long, feed_lines
from ..sources.files import csv_load_typed
from ..tables import read_table, table_path
from . import sql
from .merchants import marketing_kpis
from .sales import RECENT_SALES_SQL

# Landed tables the layered load reads, named in the bronze layer.
BRONZE_TABLES = ("text_feeds", "payments", "merchants", "cardholders", "cards", "products")

TRANSACTION_FIELDS = ("transaction_id", "card_id", "business_id", "timestamp", "amount", "declined",
                      "product_ids", "user_id", "lat", "longitude")
# Split on ';' outside double quotes.
SEMICOLON_OUTSIDE_QUOTES = r';(?=(?:[^"]*"[^"]*")*[^"]*$)'
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _write(df: DataFrame, target: str) -> str:
    df.write.mode("overwrite").parquet(target)
    return target


# ---------------------------------------------------------------- silver transactions

def parse_transaction_lines(lines: DataFrame) -> DataFrame:
    """Semicolon CSV transaction lines (header lines skipped) parsed to typed
    fields plus a ``reason`` that is NULL for usable lines."""
    body = lines.where(F.col("line_no") > 1)
    parts = F.split(F.col("line"), SEMICOLON_OUTSIDE_QUOTES, -1)
    raw = body.select("file_name", "line_no", "line", *[
        unquote(F.try_element_at(parts, F.lit(i + 1))).alias(f"_{f}") for i, f in enumerate(TRANSACTION_FIELDS)])
    ts_ok = F.coalesce(F.col("_timestamp").rlike(TIMESTAMP_TEXT), F.lit(False))
    ts = F.when(ts_ok, F.try_to_timestamp(F.col("_timestamp"), F.lit("yyyy-MM-dd HH:mm:ss")))
    user = as_long(F.col("_user_id"))
    basket = F.when(F.coalesce(F.col("_product_ids"), F.lit("")) != "",
                    F.transform(F.split(F.col("_product_ids"), ", ", -1), lambda t: t.try_cast("long")))
    reason = (F.when(ts.isNull(), F.lit("timestamp is not yyyy-MM-dd HH:mm:ss"))
              .when(user.isNull(), F.lit("user_id is not an integer")))
    return raw.select(
        "file_name", "line_no", "line",
        F.col("_transaction_id").alias("transaction_id"), F.col("_card_id").alias("card_id"),
        F.col("_business_id").alias("business_id"), ts.alias("timestamp"),
        F.coalesce(F.trim("_amount").try_cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)")).alias("amount"),
        F.when(F.trim("_declined").rlike(r"^[+-]?\d+$"), F.trim("_declined").try_cast("int")).alias("declined"),
        basket.alias("product_ids"), user.alias("user_id"),
        F.trim("_lat").try_cast("double").alias("lat"), F.trim("_longitude").try_cast("double").alias("longitude"),
        F.col("_product_ids").alias("basket_text"), reason.alias("reason"))


SILVER_TRANSACTION_COLUMNS = ("file_name", "line_no", "transaction_id", "card_id", "business_id", "timestamp",
                              "amount", "declined", "product_ids", "user_id", "lat", "longitude")


def silver_transactions(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Landed transaction CSV lines as the typed silver fact; failures quarantined.

    Writes ``<output>/transactions`` and ``<output>/quarantine`` and returns
    the stored silver rows.
    """
    parsed = parse_transaction_lines(feed_lines(spark, source, "transactions_csv")).persist()
    target = output or new_output_dir(spark, "silver_transactions")
    _write(parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason"),
           f"{target}/quarantine")
    _write(parsed.where(F.col("reason").isNull()).select(*SILVER_TRANSACTION_COLUMNS), f"{target}/transactions")
    parsed.unpersist()
    return spark.read.parquet(f"{target}/transactions")


def transaction_quarantine(spark: SparkSession, source: str) -> DataFrame:
    """Landed transaction lines that fail the strict casts, with file, line and reason."""
    parsed = parse_transaction_lines(feed_lines(spark, source, "transactions_csv"))
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def transaction_batch(spark: SparkSession, source: str) -> DataFrame:
    """The landed batch reduced to one line per transaction id: the one with
    the greatest (file_name, line_no)."""
    parsed = parse_transaction_lines(feed_lines(spark, source, "transactions_csv")).where(F.col("reason").isNull())
    cols = ["card_id", "business_id", "timestamp", "amount", "declined", "basket_text", "user_id", "lat",
            "longitude"]
    latest = F.max(F.struct("file_name", "line_no", *cols)).alias("_b")
    return (parsed.groupBy(F.col("transaction_id").alias("id")).agg(latest)
            .select("id", *[F.col(f"_b.{c}").alias(c) for c in cols]))


MERGED_COLUMNS = ("id", "card_id", "business_id", "timestamp", "amount", "declined", "product_ids", "user_id",
                  "lat", "longitude", "channel", "device_type", "ingested_at", "from_batch")


def merge_batch(payments: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch into the fact by id, as one aggregate over the union.

    For ids in the batch the batch's values win; channel, device_type and
    ingested_at keep the fact's current values (NULL for new ids).
    """
    fact_cols = ["card_id", "business_id", "timestamp", "amount", "declined", "product_ids", "user_id", "lat",
                 "longitude", "channel", "device_type"]
    fact = payments.select("id", F.struct(F.col("ingested_at"), *[F.col(c) for c in fact_cols]).alias("_f"))
    bat = batch.select("id", F.struct(*[F.col(c) for c in batch.columns if c != "id"]).alias("_b"))
    merged = (fact.unionByName(bat, allowMissingColumns=True)
              .groupBy("id").agg(F.max("_f").alias("f"), F.max("_b").alias("b")))
    from_batch = F.col("b").isNotNull()

    def pick(name: str, batch_value: Column | None = None) -> Column:
        value = batch_value if batch_value is not None else F.col(f"b.{name}")
        return F.when(from_batch, value).otherwise(F.col(f"f.{name}")).alias(name)

    return merged.select(
        "id", pick("card_id"), pick("business_id"), pick("timestamp"),
        F.when(from_batch, F.col("b.amount")).otherwise(F.col("f.amount").cast("decimal(18,2)")).alias("amount"),
        pick("declined"), pick("product_ids", F.regexp_replace(F.col("b.basket_text"), '"', "")),
        pick("user_id"), pick("lat"), pick("longitude"),
        F.col("f.channel").alias("channel"), F.col("f.device_type").alias("device_type"),
        F.col("f.ingested_at").alias("ingested_at"), from_batch.alias("from_batch"))


def merge_transaction_batch(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Upsert the landed CSV batch into the fact and write the merged fact anew.

    Lines that fail the strict casts are written beside it, to a folder of the
    same name with ``_quarantine`` added.
    """
    payments = read_table(spark, source, "payments")
    merged = merge_batch(payments, transaction_batch(spark, source))
    target = output or new_output_dir(spark, "merged_payments")
    _write(transaction_quarantine(spark, source), f"{target}_quarantine")
    return spark.read.parquet(_write(merged.select(*MERGED_COLUMNS), target))


# ---------------------------------------------------------------- silver dimensions

def clean_products(products: DataFrame) -> DataFrame:
    """Typed products: currency-free decimal price, numeric warehouse, renamed columns."""
    return products.select(F.col("id").alias("product_id"), F.col("product_name").alias("name"),
                           parse_price(F.col("price")).alias("price"), "colour", "weight",
                           first_integer(F.col("warehouse_id")).alias("warehouse_id"),
                           F.col("price").alias("_raw_price"))


def silver_products(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Silver products; rows whose price is missing or not a number are reported."""
    cleaned = clean_products(read_table(spark, source, "products"))
    target = output or new_output_dir(spark, "silver_products")
    _write(cleaned.where(F.col("price").isNull()).select(
        "product_id", F.col("_raw_price").alias("price_text"),
        F.when(F.col("_raw_price").isNull(), "price missing").otherwise("price not a number").alias("reason")),
        f"{target}/quarantine")
    _write(cleaned.drop("_raw_price"), f"{target}/products")
    return spark.read.parquet(f"{target}/products")


SILVER_PRODUCTS_SQL = """
SELECT id AS product_id, product_name AS name, TRY_CAST(trim(translate(price, '$€£¥', '')) AS DECIMAL(18,2)) AS price,
  colour, weight, TRY_CAST(regexp_extract(warehouse_id, '[0-9]+') AS BIGINT) AS warehouse_id FROM products"""


def clean_cards(cards: DataFrame, pivot: int = 70) -> DataFrame:
    return cards.select(F.col("id").alias("card_id"), "user_id", "iban", "pan", "pin", "cvv", "track1", "track2",
                        parse_short_us_date(F.col("expiring_date"), pivot).alias("expiring_date"),
                        "card_type", "card_renewal_flag")


def silver_cards(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Silver cards: renamed id and expiry text parsed with a two-digit-year pivot."""
    target = output or new_output_dir(spark, "silver_cards")
    return spark.read.parquet(_write(clean_cards(read_table(spark, source, "cards")), target))


SILVER_CARDS_SQL = """
WITH p AS (SELECT *, regexp_extract(expiring_date, '^(\\d{1,2})/(\\d{1,2})/(\\d{2})$', ['m', 'd', 'y']) AS x FROM cards)
SELECT id AS card_id, user_id, iban, pan, pin, cvv, track1, track2,
  CASE WHEN x.y <> '' THEN TRY_CAST(printf('%04d-%02d-%02d',
       CASE WHEN CAST(x.y AS INTEGER) >= 70 THEN 1900 ELSE 2000 END + CAST(x.y AS INTEGER),
       CAST(x.m AS INTEGER), CAST(x.d AS INTEGER)) AS DATE) END AS expiring_date,
  card_type, card_renewal_flag FROM p"""

# Raw user files and the origin label of their rows.
USER_FILE_ORIGIN = {"european_users.csv": "Europe", "american_users.csv": "America"}


def clean_cardholders(users: DataFrame) -> DataFrame:
    origin = F.try_element_at(F.create_map(*[F.lit(x) for kv in USER_FILE_ORIGIN.items() for x in kv]),
                              F.col("source_file"))
    return users.select(F.col("id").alias("user_id"), "name", "surname", "phone", "email",
                        parse_month_name_date(F.col("birth_date")).alias("birth_date"), origin.alias("origin"),
                        "country", "city", "postal_code", "address")


def silver_cardholders(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Silver users: both user files stacked with an origin label and parsed birth date."""
    target = output or new_output_dir(spark, "silver_cardholders")
    return spark.read.parquet(_write(clean_cardholders(read_table(spark, source, "cardholders")), target))


# ---------------------------------------------------------------- gold and maintenance

PARTITIONED_COLUMNS = ("id", "card_id", "business_id", "timestamp", "amount", "declined", "product_ids",
                       "user_id", "lat", "longitude", "ingested_at")


def write_by_day(df: DataFrame, target: str, cluster: str = "business_id", partitions: int | None = None) -> str:
    """Write partitioned by ``day`` with rows ordered by ``cluster`` inside each day.

    Range partitioning on (day, cluster) spreads a busy day over several
    tasks and files while keeping each file's rows sorted, so Parquet row-group
    statistics on ``cluster`` stay tight.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(n, "day", cluster).sortWithinPartitions("day", cluster)
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("day").parquet(target))
    return target


def payments_by_day_write(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Store the current fact partitioned by calendar day, clustered by merchant."""
    cur = current_payments(spark, source, PARTITIONED_COLUMNS[1:], whole_rows=True).withColumn("day", calendar_day("timestamp"))
    target = output or new_output_dir(spark, "payments_by_day")
    write_by_day(cur.select(*PARTITIONED_COLUMNS, "day"), target)
    return spark.read.parquet(target).select(*PARTITIONED_COLUMNS, "day")


def payments_recent_by_partition(spark: SparkSession, source: str, as_of: str | dt.date = "2025-01-01",
                                 days: int = 30, stored: str | None = None) -> DataFrame:
    """Sales dated on or after ``as_of - days``, from the current fact stored by day.

    ``stored`` is the folder that :func:`payments_by_day_write` filled; without
    one the fact is stored first. The filter on ``day`` skips the folders of all
    earlier days.
    """
    fact = spark.read.parquet(stored) if stored else payments_by_day_write(spark, source)
    return (fact.where((F.col("day") >= F.date_sub(F.lit(str(as_of)).cast("date"), days)) & is_sale())
            .select("id", "business_id", "user_id", "timestamp", "amount"))


PAYMENTS_RECENT_BY_PARTITION_SQL = RECENT_SALES_SQL


# Columns of the exported CSV files, in file order; dates of birth, expiry dates and prices are still raw text.
EXPORT_SCHEMAS = {
    "payments": "id string, card_id string, business_id string, timestamp timestamp, amount decimal(10,2), declined int, "
                "product_ids string, user_id bigint, lat double, longitude double, discount_amount decimal(10,2), "
                "tax_amount decimal(10,2), shipping_amount decimal(10,2), channel string, campaign_id string, "
                "device_type string, is_international boolean, decline_reason string, distance_km double, "
                "ingested_at timestamp",
    "merchants": "company_id string, company_name string, phone string, email string, country string, website string, "
                 "merchant_category string, merchant_price_position string",
    "cardholders": "id bigint, name string, surname string, phone string, email string, birth_date string, "
                   "country string, city string, postal_code string, address string, signup_date date, "
                   "user_segment string, income_band string, source_file string",
    "cards": "id string, user_id bigint, iban string, pan string, pin string, cvv string, track1 string, "
             "track2 string, expiring_date string, card_type string, card_renewal_flag boolean",
    "products": "id bigint, product_name string, price string, colour string, weight double, warehouse_id string, "
                "category string, brand string, cost decimal(10,2), launch_date date",
}
# Payment exports hold baskets with commas, so their fields are split by semicolons.
EXPORT_SEPARATORS = {"payments": ";"}


def load_exports(spark: SparkSession, exports: str, output: str | None = None) -> dict[str, DataFrame]:
    """Load a folder of CSV exports, one subfolder a table, into stored typed tables.

    The user files lie in ``cardholders/source_file=<file>``, so that every user
    keeps the file that names the continent.
    """
    target = output or new_output_dir(spark, "exports")
    raw = {name: csv_load_typed(spark, f"{exports}/{name}", schema, EXPORT_SEPARATORS.get(name, ","))
           for name, schema in EXPORT_SCHEMAS.items()}
    typed = {"payments": raw["payments"], "merchants": raw["merchants"],
             "cardholders": clean_cardholders(raw["cardholders"]), "cards": clean_cards(raw["cards"]),
             "products": clean_products(raw["products"]).drop("_raw_price")}
    return {name: spark.read.parquet(_write(df, f"{target}/{name}")) for name, df in typed.items()}


def joined_exports(tables: dict[str, DataFrame]) -> DataFrame:
    """Every loaded payment of a known merchant with its company, the user's continent and birth date, and the card's expiry."""
    merchants = tables["merchants"].select(F.col("company_id").alias("business_id"), "company_name")
    users = tables["cardholders"].select("user_id", F.col("origin").alias("continent"), "birth_date")
    cards = tables["cards"].select("card_id", F.col("expiring_date").alias("card_expires"))
    return (tables["payments"].join(merchants.dropDuplicates(["business_id"]), "business_id")
            .join(users.dropDuplicates(["user_id"]), "user_id", "left")
            .join(cards.dropDuplicates(["card_id"]), "card_id", "left")
            .select("id", "timestamp", "amount", "declined", "product_ids", "company_name", "continent", "birth_date",
                    "card_expires"))


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows not matching ``condition``; rows where it is NULL are kept."""
    return df.where(~F.coalesce(condition, F.lit(False)))


# Sample transaction ids used as the default deletion list.
DEFAULT_REMOVED_IDS = ("9f30e70b-3231-9d19", "3fb01937-7610-66cf")


def payments_remove_ids(spark: SparkSession, source: str, ids: Sequence[str] = DEFAULT_REMOVED_IDS,
                        output: str | None = None) -> DataFrame:
    """Delete listed transactions from the fact and write the rest anew."""
    rows = read_table(spark, source, "payments", ["id", "business_id", "timestamp", "amount", "declined",
                                                  "ingested_at"])
    kept = delete_where(rows, F.col("id").isin(list(ids)))
    target = output or new_output_dir(spark, "payments_without_ids")
    return spark.read.parquet(_write(kept, target))


# Sample IBAN correction used as the default change list.
DEFAULT_IBAN_CHANGES = (("CcU-0000000000", "XK0000000000000001"),)


def update_from(df: DataFrame, changes: DataFrame, key: str, column: str) -> DataFrame:
    """Set ``column`` from ``changes`` (key, new value) where the key matches."""
    new = changes.select(F.col(key), F.col(column).alias("_new"), F.lit(True).alias("_hit"))
    joined = df.join(new, key, "left")
    return joined.withColumn(column, F.when(F.col("_hit"), F.col("_new")).otherwise(F.col(column))).drop(
        "_new", "_hit")


def cards_set_iban(spark: SparkSession, source: str,
                   changes: Sequence[tuple[str, str]] = DEFAULT_IBAN_CHANGES,
                   output: str | None = None) -> DataFrame:
    """Correct the IBAN of given cards and write the updated card table."""
    cards = read_table(spark, source, "cards", ["id", "user_id", "iban", "card_type"])
    fixes = spark.createDataFrame(list(changes), "id string, iban string")
    target = output or new_output_dir(spark, "cards_iban")
    return spark.read.parquet(_write(update_from(cards, fixes, "id", "iban"), target))


SECRET_CARD_COLUMNS = ("pan", "pin", "cvv", "track1", "track2")


def cards_without_secrets(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Publish the card table without card numbers, PINs, CVVs and track data."""
    cards = read_table(spark, source, "cards").drop(*SECRET_CARD_COLUMNS)
    target = output or new_output_dir(spark, "cards_published")
    return spark.read.parquet(_write(cards, target))


def register_table(spark: SparkSession, database: str, name: str, path: str, root: str) -> str:
    """Name a stored table ``database.name`` in the session catalogue (external
    table over ``path``); the database lives under ``root``. An existing entry
    is pointed at the new location, so reruns never touch earlier data."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/{database}.db'")
    qualified = f"{database}.{name}"
    if spark.catalog.tableExists(qualified):
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
    else:
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}'")
    if any(c.isPartition for c in spark.catalog.listColumns(qualified)):
        spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")
    return qualified


def layered_load(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """The scheduled bronze-silver-gold run: silver tables, merged fact,
    day-partitioned gold fact and gold marketing view, in one job.

    Returns one row per written table with its location and row count.
    """
    root = output or new_output_dir(spark, "layered_load")
    written = {
        "silver/transactions": silver_transactions(spark, source, f"{root}/silver/transactions"),
        "silver/products": silver_products(spark, source, f"{root}/silver/products"),
        "silver/cards": silver_cards(spark, source, f"{root}/silver/cards"),
        "silver/cardholders": silver_cardholders(spark, source, f"{root}/silver/cardholders"),
    }
    merged_path = f"{root}/silver/payments_merged"
    written["silver/payments_merged"] = merge_transaction_batch(spark, source, merged_path)
    merged = spark.read.parquet(merged_path)
    gold_fact = merged.withColumn("day", calendar_day("timestamp")).select(
        *[c for c in PARTITIONED_COLUMNS], "day")
    written["gold/payments_by_day"] = spark.read.parquet(write_by_day(gold_fact, f"{root}/gold/payments_by_day"))
    gold_view = marketing_kpis(spark, source, sales=merged.where(is_sale()))
    written["gold/marketing_kpis"] = spark.read.parquet(_write(gold_view, f"{root}/gold/marketing_kpis"))
    parquet_tables = {"silver/transactions": f"{root}/silver/transactions/transactions",
                      "silver/products": f"{root}/silver/products/products"}
    for name in written:
        layer, table = name.split("/")
        register_table(spark, layer, table, parquet_tables.get(name, f"{root}/{name}"), f"{root}/catalog")
    for table in BRONZE_TABLES:  # the landed inputs, named but never written
        register_table(spark, "bronze", table, table_path(source, table), f"{root}/catalog")
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name.replace("/", ".")).alias("table"),
                                                              F.lit(f"{root}/{name}").alias("path"), "rows")
             for name, df in written.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


PAYMENTS_BY_DAY_WRITE_SQL = sql.CURRENT + """
SELECT id, card_id, business_id, "timestamp", amount, declined, product_ids, user_id, lat, longitude, ingested_at,
  CAST(timezone('UTC', "timestamp") AS DATE) AS day FROM cur"""

PAYMENTS_REMOVE_IDS_SQL = ("SELECT id, business_id, \"timestamp\", amount, declined, ingested_at FROM payments "
                           "WHERE id IS NULL OR id NOT IN (" + ", ".join(f"'{i}'" for i in DEFAULT_REMOVED_IDS) + ")")

CARDS_SET_IBAN_SQL = ("SELECT id, user_id, CASE " + " ".join(f"WHEN id = '{c}' THEN '{i}'" for c, i in DEFAULT_IBAN_CHANGES)
                      + " ELSE iban END AS iban, card_type FROM cards")

CARDS_WITHOUT_SECRETS_SQL = "SELECT id, user_id, iban, expiring_date, card_type, card_renewal_flag FROM cards"

SILVER_CARDHOLDERS_SQL = """
SELECT id AS user_id, name, surname, phone, email, CAST(TRY_STRPTIME(birth_date, '%b %d, %Y') AS DATE) AS birth_date,
  CASE source_file WHEN 'european_users.csv' THEN 'Europe' WHEN 'american_users.csv' THEN 'America' END AS origin,
  country, city, postal_code, address FROM cardholders"""


_TX_PARSED = """
WITH l AS (SELECT file_name, line_no, line, string_split(line, ';') AS f FROM text_feeds
           WHERE feed = 'transactions_csv' AND line_no > 1),
u AS (SELECT file_name, line_no, line,
             list_transform(f, lambda x: regexp_replace(x, '^"(.*)"$', '\\1')) AS g FROM l),
p AS (SELECT file_name, line_no, line, g[1] AS transaction_id, g[2] AS card_id, g[3] AS business_id, g[7] AS basket_text,
        CASE WHEN regexp_full_match(g[4], '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
             THEN TRY_STRPTIME(g[4], '%Y-%m-%d %H:%M:%S') END AS ts,
        coalesce(TRY_CAST(trim(g[5]) AS DECIMAL(18,2)), 0) AS amount,
        CASE WHEN regexp_full_match(trim(g[6]), '[+-]?[0-9]+') THEN TRY_CAST(trim(g[6]) AS INTEGER) END AS declined,
        CASE WHEN coalesce(g[7], '') <> '' THEN list_transform(string_split(g[7], ', '), lambda t: TRY_CAST(t AS BIGINT)) END
          AS product_ids,
        CASE WHEN regexp_full_match(trim(g[8]), '[+-]?[0-9]+') THEN TRY_CAST(trim(g[8]) AS BIGINT) END AS user_id,
        TRY_CAST(trim(g[9]) AS DOUBLE) AS lat, TRY_CAST(trim(g[10]) AS DOUBLE) AS longitude FROM u)"""

SILVER_TRANSACTIONS_SQL = _TX_PARSED + """
SELECT file_name, line_no, transaction_id, card_id, business_id, ts AS "timestamp", amount, declined, product_ids,
  user_id, lat, longitude FROM p WHERE ts IS NOT NULL AND user_id IS NOT NULL"""

TRANSACTION_QUARANTINE_SQL = _TX_PARSED + """
SELECT file_name, line_no, line,
  CASE WHEN ts IS NULL THEN 'timestamp is not yyyy-MM-dd HH:mm:ss' ELSE 'user_id is not an integer' END AS reason
FROM p WHERE ts IS NULL OR user_id IS NULL"""

MERGE_TRANSACTION_BATCH_SQL = _TX_PARSED + """,
b AS (SELECT * FROM p WHERE ts IS NOT NULL AND user_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY file_name DESC, line_no DESC) = 1),
c AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) = 1)
SELECT coalesce(b.transaction_id, c.id) AS id,
  CASE WHEN b.transaction_id IS NOT NULL THEN b.card_id ELSE c.card_id END AS card_id,
  CASE WHEN b.transaction_id IS NOT NULL THEN b.business_id ELSE c.business_id END AS business_id,
  CASE WHEN b.transaction_id IS NOT NULL THEN b.ts ELSE timezone('UTC', c."timestamp") END AS "timestamp",
  CASE WHEN b.transaction_id IS NOT NULL THEN b.amount ELSE CAST(c.amount AS DECIMAL(18,2)) END AS amount,
  CASE WHEN b.transaction_id IS NOT NULL THEN b.declined ELSE c.declined END AS declined,
  CASE WHEN b.transaction_id IS NOT NULL THEN replace(b.basket_text, '"', '') ELSE c.product_ids END AS product_ids,
  CASE WHEN b.transaction_id IS NOT NULL THEN b.user_id ELSE c.user_id END AS user_id,
  CASE WHEN b.transaction_id IS NOT NULL THEN b.lat ELSE c.lat END AS lat,
  CASE WHEN b.transaction_id IS NOT NULL THEN b.longitude ELSE c.longitude END AS longitude,
  c.channel, c.device_type, c.ingested_at, b.transaction_id IS NOT NULL AS from_batch
FROM c FULL OUTER JOIN b ON b.transaction_id = c.id"""
