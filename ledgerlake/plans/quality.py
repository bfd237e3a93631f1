"""Data-quality reports over the stored payment tables.

Key and reference checks replace database constraints: each check is an
aggregate (values held by more than one row) or an anti join (child values
without a parent), run over the tables as stored. Children are reduced to
distinct values with their counts before the anti join, so a value repeated
in a large share of the fact crosses the shuffle once per map task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.current import current_payments
from ..tables import read_table

# (table, column, is primary key) checked by check_keys_report.
KEY_COLUMNS = (
    ("payments", "id", True),
    ("merchants", "company_id", True),
    ("cardholders", "id", True),
    ("cards", "id", True),
    ("products", "id", True),
    ("cards", "iban", False),
)

# (child table, child column, parent table, parent column) for orphan_references.
REFERENCES = (
    ("payments", "card_id", "cards", "id"),
    ("payments", "business_id", "merchants", "company_id"),
    ("payments", "user_id", "cardholders", "id"),
    ("cards", "user_id", "cardholders", "id"),
)


def key_violations(df: DataFrame, column: str, primary: bool, label: str) -> DataFrame:
    """Values of ``column`` held by two or more rows; NULL keys too for a primary key."""
    counts = df.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("n"))
    bad = (F.col("_v").isNotNull() & (F.col("n") > 1))
    if primary:
        bad = bad | F.col("_v").isNull()
    return counts.where(bad).select(F.lit(label).alias("key_column"),
                                    F.col("_v").cast("string").alias("key_value"), "n")


def check_keys_report(spark: SparkSession, source: str) -> DataFrame:
    """Primary-key and unique-column violations across the payment tables."""
    parts = [key_violations(read_table(spark, source, t, [c]), c, pk, f"{t}.{c}")
             for t, c, pk in KEY_COLUMNS]
    return reduce(DataFrame.unionByName, parts)


CHECK_KEYS_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}.{c}' AS key_column, CAST({c} AS VARCHAR) AS key_value, count(*) AS n FROM {t} "
    f"GROUP BY {c} HAVING ({c} IS NOT NULL AND count(*) > 1)" + (f" OR {c} IS NULL" if pk else "")
    for t, c, pk in KEY_COLUMNS)


def orphan_values(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
                  label: str) -> DataFrame:
    """Non-NULL child values that equal no parent value, with their row counts."""
    counts = (child.where(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("n")))
    keys = parent.select(F.col(parent_column).alias("_v")).distinct()
    return counts.join(keys, "_v", "left_anti").select(
        F.lit(label).alias("relation"), F.col("_v").cast("string").alias("value"), "n")


def orphan_references(spark: SparkSession, source: str) -> DataFrame:
    """Foreign-key violations: child values in the fact and cards without a parent."""
    parts = [orphan_values(read_table(spark, source, ct, [cc]), cc,
                           read_table(spark, source, pt, [pc]), pc, f"{ct}.{cc}")
             for ct, cc, pt, pc in REFERENCES]
    return reduce(DataFrame.unionByName, parts)


ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{ct}.{cc}' AS relation, CAST({cc} AS VARCHAR) AS value, count(*) AS n FROM {ct} "
    f"WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL) GROUP BY {cc}"
    for ct, cc, pt, pc in REFERENCES)


def distinct_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row: stored ``rows``, ``distinct`` values of the columns together (NULL is a value), and
    ``nulls``, the rows that are NULL in all of them.

    Each call reads only its columns, so a report over many columns reads the
    table about once and never carries a whole row per column.
    """
    groups = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    empty = reduce(lambda x, y: x & y, [F.col(c).isNull() for c in columns])
    return groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("distinct"),
                      F.coalesce(F.sum(F.when(empty, F.col("_n"))), F.lit(0)).alias("nulls"))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: position, type, non-NULL and NULL counts, exact distinct count."""
    return reduce(DataFrame.unionByName, [distinct_rows(df, [field.name]).select(
        F.lit(position).alias("position"), F.lit(field.name).alias("column_name"),
        F.lit(field.dataType.simpleString()).alias("data_type"), (F.col("rows") - F.col("nulls")).alias("non_null"), "nulls",
        (F.col("distinct") - (F.col("nulls") > 0).cast("long")).alias("distinct_values"), F.col("rows").alias("n_rows"))
        for position, field in enumerate(df.schema, 1)])


def payments_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile of every stored payments column, repeats included."""
    return column_profile(read_table(spark, source, "payments"))


def duplicate_counts(df: DataFrame) -> DataFrame:
    """Surplus rows for the whole row ('*') and for each column; NULL is a value."""
    subsets = {"*": df.columns} | {c: [c] for c in df.columns}
    return reduce(DataFrame.unionByName, [distinct_rows(df, columns).select(
        F.lit(name).alias("subset"), "rows", "distinct", (F.col("rows") - F.col("distinct")).alias("surplus"))
        for name, columns in subsets.items()])


def duplicate_report(spark: SparkSession, source: str) -> DataFrame:
    """Surplus rows in the stored fact: whole rows and each column."""
    return duplicate_counts(read_table(spark, source, "payments"))


def sample_payments(spark: SparkSession, source: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """A seeded uniform sample of exactly ``min(n, rows)`` current payments.

    Rows are ranked by a seeded 64-bit hash of the id and the n smallest are
    kept; Spark keeps only n rows per task before merging (top-n), so the
    sample never gathers the table in one place.
    """
    cur = current_payments(spark, source, ["business_id", "user_id", "timestamp", "amount", "declined"])
    return (cur.orderBy(F.xxhash64(F.col("id"), F.lit(seed)), "id").limit(n)
            .select("id", "business_id", "user_id", "timestamp", "amount", "declined"))


# Stored payments columns in order, with their Spark type names.
PAYMENT_COLUMNS = (
    ("id", "string"), ("card_id", "string"), ("business_id", "string"), ("timestamp", "timestamp"),
    ("amount", "decimal(10,2)"), ("declined", "int"), ("product_ids", "string"), ("user_id", "bigint"),
    ("lat", "double"), ("longitude", "double"), ("discount_amount", "decimal(10,2)"),
    ("tax_amount", "decimal(10,2)"), ("shipping_amount", "decimal(10,2)"), ("channel", "string"),
    ("campaign_id", "string"), ("device_type", "string"), ("is_international", "boolean"),
    ("decline_reason", "string"), ("distance_km", "double"), ("ingested_at", "timestamp"),
)

PAYMENTS_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, count(\"{c}\") AS non_null, "
    f"count(*) - count(\"{c}\") AS nulls, count(DISTINCT \"{c}\") AS distinct_values, count(*) AS n_rows FROM payments"
    for i, (c, t) in enumerate(PAYMENT_COLUMNS))

DUPLICATE_REPORT_SQL = ("SELECT '*' AS subset, count(*) AS rows, count(DISTINCT p) AS distinct, "
                        "count(*) - count(DISTINCT p) AS surplus FROM payments p\nUNION ALL\n") + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS subset, count(*) AS rows, count(DISTINCT {{'v': \"{c}\"}}) AS distinct, "
    f"count(*) - count(DISTINCT {{'v': \"{c}\"}}) AS surplus FROM payments"
    for c, _ in PAYMENT_COLUMNS)
