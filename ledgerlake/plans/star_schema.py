"""Jobs over named tables: the payments star schema, raw exports and the stored marketing view."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_month_name_date, parse_short_us_date
from ..functions.money import parse_price
from ..operators.current import current_payments
from ..session import new_output_dir
from ..sources.catalog import append_rows, declare_csv_table, declare_table, read_named, reset_layer, store_view
from ..sources.feeds import as_int, as_long
from ..tables import read_table
from . import sql
from .layers import (EXPORT_SCHEMAS, MERGE_TRANSACTION_BATCH_SQL, MERGED_COLUMNS, TIMESTAMP_TEXT, TRANSACTION_FIELDS,
                     merge_transaction_batch, register_table)

#: Parent tables: their key, the payments column that refers to it, and a column that only a stub lacks.
PARENTS = {"merchants": ("company_id", "business_id", "company_name"), "cardholders": ("id", "user_id", "name"), "cards": ("id", "card_id", "user_id")}


def load_star_schema(spark: SparkSession, source: str, layer: str) -> None:
    """Drop what ``layer`` held, declare its tables, and append parents, stubs for missing parents, and current payments."""
    reset_layer(spark, layer)
    for table in (*PARENTS, "payments"):
        declare_table(spark, f"{layer}.{table}", EXPORT_SCHEMAS[table])
    referred = current_payments(spark, source, [column for _, column, _ in PARENTS.values()]).checkpoint()
    for table, (key, column, _) in PARENTS.items():
        parents = read_table(spark, source, table)
        keys = referred.select(F.col(column).alias(key))
        if table == "cardholders":
            keys = keys.unionByName(read_table(spark, source, "cards", ["user_id"]).toDF(key))
        append_rows(parents, f"{layer}.{table}")
        append_rows(keys.dropna().distinct().join(parents, key, "left_anti"), f"{layer}.{table}")
    append_rows(current_payments(spark, source), f"{layer}.payments")


def star_schema_rebuild(spark: SparkSession, source: str, layer: str = "star") -> DataFrame:
    """Rebuild the star schema from nothing; every parent row with its number of payments, stubs for missing parents marked."""
    load_star_schema(spark, source, layer)
    payments = read_named(spark, f"{layer}.payments")
    parts = []
    for table, (key, column, always) in PARENTS.items():
        counts = payments.groupBy(F.col(column).alias(key)).agg(F.count("*").alias("payments"))
        parts.append(read_named(spark, f"{layer}.{table}").join(counts, key, "left").select(
            F.lit(table).alias("parent_table"), F.col(key).cast("string").alias("parent_key"), F.col(always).isNull().alias("is_stub"),
            F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments")))
    return reduce(DataFrame.unionByName, parts)


STAR_SCHEMA_REBUILD_SQL = sql.CURRENT + """,
keys AS (SELECT 'merchants' AS parent_table, company_id AS parent_key, false AS is_stub FROM merchants
  UNION ALL SELECT 'cardholders', CAST(id AS VARCHAR), false FROM cardholders
  UNION ALL SELECT 'cards', id, false FROM cards),
used AS (SELECT 'merchants' AS parent_table, business_id AS parent_key, 1 AS n FROM cur
  UNION ALL SELECT 'cardholders', CAST(user_id AS VARCHAR), 1 FROM cur
  UNION ALL SELECT 'cardholders', CAST(user_id AS VARCHAR), 0 FROM cards
  UNION ALL SELECT 'cards', card_id, 1 FROM cur),
counted AS (SELECT parent_table, parent_key, CAST(sum(n) AS BIGINT) AS payments FROM used WHERE parent_key IS NOT NULL GROUP BY ALL)
SELECT parent_table, parent_key, coalesce(is_stub, true) AS is_stub, coalesce(payments, 0) AS payments
FROM keys FULL JOIN counted USING (parent_table, parent_key)"""


# ---------------------------------------------------------------- raw exports

def _is_number(field: Column, kind: str) -> Column:
    return F.trim(field).try_cast(kind).isNotNull()


def _is_time(field: Column) -> Column:
    return field.rlike(TIMESTAMP_TEXT) & F.try_to_timestamp(field, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()


#: Raw tables: exported folder, separator, whether values may hold line breaks, and what a typed column takes.
RAW_TABLES = {
    "transactions_raw": ("transactions", TRANSACTION_FIELDS, ";", False, {
        "timestamp": _is_time, "amount": lambda x: _is_number(x, "decimal(18,2)"), "declined": lambda x: as_int(x).isNotNull(),
        "user_id": lambda x: as_long(x).isNotNull(), "lat": lambda x: _is_number(x, "double"), "longitude": lambda x: _is_number(x, "double")}),
    "products_raw": ("products", None, ",", True, {"price": lambda x: parse_price(x).isNotNull()}),
    "cards_raw": ("cards", None, ",", True, {"expiring_date": lambda x: parse_short_us_date(x).isNotNull()}),
    "users_raw": ("cardholders", None, ",", True, {"birth_date": lambda x: parse_month_name_date(x).isNotNull()}),
}


def exported_columns(table: str) -> list[str]:
    """Columns of an exported table's files; the name of a user's file isn't one of them."""
    return [column.split()[0] for column in EXPORT_SCHEMAS[table].split(", ") if column != "source_file string"]


def typing_losses(spark: SparkSession, exports: str, layer: str = "raw") -> DataFrame:
    """Name the CSV exports in a folder as tables of text, read in place, and count per column the values that typing would lose.

    ``exports`` has the folders transactions, products, cards and cardholders.
    """
    reset_layer(spark, layer)
    parts = []
    for name, (folder, columns, sep, multi_line, checks) in RAW_TABLES.items():
        declare_csv_table(spark, f"{layer}.{name}", f"{exports}/{folder}", columns or exported_columns(folder), sep, multi_line)
        counts = [F.count("*").alias("_rows")]
        for i, (column, parses) in enumerate(checks.items()):
            empty = F.coalesce(F.col(column), F.lit("")) == ""
            counts += [F.count_if(empty).alias(f"_empty{i}"), F.count_if(~empty & ~F.coalesce(parses(F.col(column)), F.lit(False))).alias(f"_lost{i}")]
        rows = [F.struct(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), F.col("_rows").alias("row_count"),
                         F.col(f"_empty{i}").alias("empty_count"), F.col(f"_lost{i}").alias("lost_count")) for i, column in enumerate(checks)]
        parts.append(read_named(spark, f"{layer}.{name}").agg(*counts).select(F.inline(F.array(*rows))))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- stored marketing view

#: Mean sale and segment per selling merchant, over whatever the layer's tables hold.
MARKETING_VIEW = """
SELECT m.company_id, m.company_name, CAST(round(s.mean, 2) AS DECIMAL(18,2)) AS avg_sale, IF(coalesce(s.mean > 260, false), 'Premium', 'Standard') AS segment
FROM {layer}.merchants m JOIN (
  SELECT business_id, try_divide(CAST(sum(amount) AS DECIMAL(20,2)), CAST(count(amount) AS DECIMAL(20,0))) AS mean
  FROM {layer}.payments WHERE declined = 0 GROUP BY business_id) s ON s.business_id = m.company_id"""


def marketing_view_after_load(spark: SparkSession, source: str, layer: str = "marketing") -> DataFrame:
    """Which merchants the landed batch moves between segments: one stored view, read before and after the merge."""
    reset_layer(spark, layer)
    folder = new_output_dir(spark, "marketing_fact")
    fact = current_payments(spark, source, [c for c in MERGED_COLUMNS if c not in ("id", "ingested_at", "from_batch")])
    fact.withColumns({"amount": F.col("amount").cast("decimal(18,2)"), "from_batch": F.lit(False)}).select(*MERGED_COLUMNS).write.parquet(folder)
    register_table(spark, layer, "payments", folder, folder)
    merchants = read_table(spark, source, "merchants", ["company_id", "company_name"])
    declare_table(spark, f"{layer}.merchants", "company_id string, company_name string")
    append_rows(merchants, f"{layer}.merchants")
    view = store_view(spark, f"{layer}.segments", MARKETING_VIEW.format(layer=layer))
    read = lambda suffix: read_named(spark, view).select("company_id", F.col("avg_sale").alias(f"avg_{suffix}"), F.col("segment").alias(f"segment_{suffix}")).checkpoint()
    before = read("before")
    merged = f"{folder}_merged"
    merge_transaction_batch(spark, source, merged)
    register_table(spark, layer, "payments", merged, folder)
    spark.catalog.refreshTable(f"{layer}.payments")
    return before.join(read("after"), "company_id", "full").join(merchants, "company_id").select(
        "company_id", "company_name", "avg_before", "segment_before", "avg_after", "segment_after",
        (~F.col("segment_before").eqNullSafe(F.col("segment_after"))).alias("changed"))


def _segments(fact: str) -> str:
    return (f"SELECT business_id, {sql.half_up_mean('amount')} AS a, CASE WHEN sum(amount) / count(amount) > 260 THEN 'Premium' ELSE 'Standard' END AS s "
            f"FROM {fact} WHERE declined = 0 GROUP BY business_id")


MARKETING_VIEW_AFTER_LOAD_SQL = f"""
WITH merged AS ({MERGE_TRANSACTION_BATCH_SQL}),
now AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) = 1),
x AS ({_segments("now")}), y AS ({_segments("merged")})
SELECT m.company_id, m.company_name, x.a AS avg_before, x.s AS segment_before, y.a AS avg_after, y.s AS segment_after,
  x.s IS DISTINCT FROM y.s AS changed
FROM merchants m LEFT JOIN x ON x.business_id = m.company_id LEFT JOIN y ON y.business_id = m.company_id
WHERE x.business_id IS NOT NULL OR y.business_id IS NOT NULL"""
