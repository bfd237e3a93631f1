"""File sources and sinks: CSV, JSON documents, text records, JDBC and writes.

Readers declare schemas instead of inferring them where the layout is known,
so a scan reads only the columns a query keeps. Writers never replace the
table a job reads: every write goes to the location the caller names.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Quotes inside a field are doubled, white space is kept, and times keep their microseconds.
CSV_LAYOUT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
              "ignoreTrailingWhiteSpace": False, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
# Stands for a quoted empty field while a file is parsed; an empty field without quotes is NULL.
_EMPTY_TEXT = "\u0001"


def csv_load_typed(spark: SparkSession, path: str, schema: str | T.StructType, sep: str = ",",
                   strict: bool = True, multi_line: bool = True) -> DataFrame:
    """Quoted CSV with one header row, typed by position; malformed lines fail when ``strict``.

    With ``multi_line`` fields may hold line breaks, and one file is read by one
    task. Without it, large files are split among tasks.
    """
    df = (spark.read.schema(schema).options(**CSV_LAYOUT, sep=sep, multiLine=multi_line, emptyValue=_EMPTY_TEXT)
          .option("mode", "FAILFAST" if strict else "PERMISSIVE").csv(path))
    return df.select(*[F.when(F.col(f.name) == _EMPTY_TEXT, "").otherwise(F.col(f.name)).alias(f.name)
                       if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema])


def csv_read_inferred(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """CSV with inferred types in a given encoding (exploration only: inference scans the data)."""
    return spark.read.option("header", True).option("inferSchema", True).option("encoding", encoding).csv(path)


def document_scan(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """JSON documents (one per line) read against a declared nested schema."""
    return spark.read.schema(schema).json(path)


def json_policy_table(spark: SparkSession, path: str) -> DataFrame:
    """A JSON object of sections of numbers as a long ``(section, key, value)`` table."""
    doc = spark.read.text(path, wholetext=True)
    parsed = doc.select(F.explode(F.from_json("value", "map<string,map<string,string>>")).alias("section", "m"))
    return parsed.select("section", F.explode("m").alias("key", "raw")).select(
        "section", "key", F.col("raw").try_cast("double").alias("value"))


def text_records(spark: SparkSession, path: str, sep: str, columns: Sequence[str], strip: bool = True) -> DataFrame:
    """Text lines split on a literal separator into named fields."""
    lines = spark.read.text(path)
    text = F.regexp_replace("value", r"^\s+|\s+$", "") if strip else F.col("value")
    parts = F.split(text, re.escape(sep), -1)
    return lines.select(*[F.try_element_at(parts, F.lit(i + 1)).alias(c) for i, c in enumerate(columns)])


def sequence_to_records(df: DataFrame, pos: str, value: str, fields: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """A flat sequence (position from 0, value) regrouped into records of ``len(fields)`` values.

    ``by`` names columns with a sequence for each of their values. The last record
    is filled up with NULL.
    """
    n = len(fields)
    keyed = (df.withColumn("_slot", (F.col(pos) % n).cast("int"))
             .withColumn("record", F.floor(F.col(pos) / n).cast("long")))
    grouped = keyed.groupBy(*by, "record").pivot("_slot", list(range(n))).agg(F.first(value))
    return grouped.select(*by, "record", *[F.col(str(i)).alias(f) for i, f in enumerate(fields)])


def lookup_table(spark: SparkSession, mapping: Mapping | Sequence, schema: str) -> DataFrame:
    """A small rule table from literal records or from a dict of dicts (outer keys become rows)."""
    if isinstance(mapping, Mapping):
        rows = [(k, *v.values()) if isinstance(v, Mapping) else (k, v) for k, v in mapping.items()]
    else:
        rows = list(mapping)
    return F.broadcast(spark.createDataFrame(rows, schema))


def jdbc_snapshot(spark: SparkSession, url: str, tables: Mapping[str, Mapping] | Sequence[str],
                  properties: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    """Each listed table of a database as a DataFrame.

    ``tables`` maps a table name to read options; give ``partitionColumn``,
    ``lowerBound``, ``upperBound`` and ``numPartitions`` for big tables so the
    read is split across executors.
    """
    specs = {t: {} for t in tables} if not isinstance(tables, Mapping) else dict(tables)
    out = {}
    for table, opts in specs.items():
        reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
        for k, v in {**(properties or {}), **opts}.items():
            reader = reader.option(k, str(v))
        out[table] = reader.load()
    return out


def csv_export(df: DataFrame, path: str, sep: str = ",", by: Sequence[str] = ()) -> str:
    """Write CSV that :func:`csv_load_typed` reads back unchanged; ``by`` names columns that become folders."""
    df.write.mode("errorifexists").partitionBy(*by).options(**CSV_LAYOUT, sep=sep).csv(path)
    return path


def csv_export_by_group(df: DataFrame, key: str, path: str, folder: str = "folder") -> str:
    """One CSV output per group in one pass; the folder is the key without spaces."""
    named = df.withColumn(folder, F.coalesce(F.nullif(F.regexp_replace(F.col(key), r"\s+", ""), F.lit("")),
                                             F.lit("unknown")))
    named.write.mode("errorifexists").partitionBy(folder).option("header", True).csv(path)
    return path


def materialize(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write a query result as a table at ``path`` and read it back."""
    df.write.mode("errorifexists").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)
