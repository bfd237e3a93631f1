"""Profiling and data-quality operators over any DataFrame.

Each report is one or a few aggregates computed on the executors; per-column
results are laid out as rows with ``inline`` rather than gathered to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .stats import exact_quantiles, integer_range


def profile_shape(df: DataFrame) -> DataFrame:
    """Per column: position, type and non-NULL count, with the row count."""
    stats = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_n{i}")
                                                         for i, c in enumerate(df.columns)])
    rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                              F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                              F.col(f"_n{i}").alias("non_null")) for i, c in enumerate(df.columns)])
    return stats.select(F.inline(rows), F.col("_rows").alias("rows"))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Missing values per column."""
    cols = list(columns or df.columns)
    stats = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)])
    return stats.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("nulls"))
                                           for i, c in enumerate(cols)])))


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column."""
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
                                        for c in columns])))
    basic = long.groupBy("column_name").agg(F.count("v").alias("count"), F.avg("v").alias("mean"),
                                            F.stddev_samp("v").alias("std"), F.min("v").alias("min"),
                                            F.max("v").alias("max"))
    q = exact_quantiles(long, ["column_name"], "v", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    return basic.join(q, "column_name", "left")


def value_range(df: DataFrame, col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Minimum, maximum and spread of a column, for each group of ``keys`` when given."""
    return df.groupBy(*keys).agg(F.min(col).alias("min"), F.max(col).alias("max")).withColumn("spread", F.col("max") - F.col("min"))


def value_counts(df: DataFrame, col: str, keep_null: bool = True) -> DataFrame:
    """Frequency table, most frequent first."""
    src = df if keep_null else df.where(F.col(col).isNotNull())
    return src.groupBy(col).agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("rows"), F.asc_nulls_last(col))


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact number of distinct non-NULL values per column."""
    stats = df.agg(*[F.count_distinct(F.col(c)).alias(f"_d{i}") for i, c in enumerate(columns)])
    return stats.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").alias("distinct"))
                                           for i, c in enumerate(columns)])))


def duplicate_rows(df: DataFrame, keys: Sequence[str] | None = None, number: str | None = None) -> DataFrame:
    """Every member of each group of rows equal in ``keys`` (all columns by default), with its ``group_size``.

    NULL equals NULL. With a row ``number`` column, ``first_<number>`` is the
    smallest one of the group.
    """
    keys = list(keys or df.columns)
    first = [F.min(number).alias(f"first_{number}")] if number else []
    groups = (df.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.count(F.lit(1)).alias("group_size"), *first)
              .where(F.col("group_size") > 1))
    return df.join(groups, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]).drop(*[f"_{k}" for k in keys])


def pattern_profile(df: DataFrame, col: str, patterns: Mapping[str, str]) -> DataFrame:
    """Match and non-match counts of each regex over the non-NULL values."""
    src = df.where(F.col(col).isNotNull())
    stats = src.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(col).rlike(p)).alias(f"_p{i}")
                                                      for i, p in enumerate(patterns.values())])
    rows = F.array(*[F.struct(F.lit(name).alias("pattern"), F.col(f"_p{i}").alias("matches"))
                     for i, name in enumerate(patterns)])
    return stats.select(F.inline(rows), "_n").select("pattern", "matches",
                                                     (F.col("_n") - F.col("matches")).alias("non_matches"))


def unparseable_values(df: DataFrame, col: str, type: str = "double") -> DataFrame:
    """Distinct values that fail a cast, NULL included, with their counts."""
    bad = df.where(F.col(col).isNull() | F.col(col).try_cast(type).isNull())
    return bad.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))


def rule_violations(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Rows breaking each SQL rule (NULL results do not count)."""
    stats = df.agg(*[F.count_if(F.coalesce(F.expr(r), F.lit(False))).alias(f"_r{i}")
                     for i, r in enumerate(rules.values())])
    return stats.select(F.inline(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(f"_r{i}").alias("rows"))
                                           for i, n in enumerate(rules)])))


def failed_rules(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Each row with the names of the rules it breaks (empty list when none)."""
    names = F.array_compact(F.array(*[F.when(F.coalesce(F.expr(r), F.lit(False)), F.lit(n))
                                      for n, r in rules.items()]))
    return df.withColumn("failed_rules", names)


def missing_patterns(df: DataFrame, columns: Sequence[str], where: str | None = None) -> DataFrame:
    """Count of each combination of missing fields."""
    src = df.where(where) if where else df
    return src.groupBy(*[F.col(c).isNull().alias(f"{c}_missing") for c in columns]).agg(
        F.count(F.lit(1)).alias("rows"))


def range_violations(df: DataFrame, bounds: Mapping[str, tuple]) -> DataFrame:
    """Out-of-range and missing counts per bounded column."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (c, (lo, hi)) in enumerate(bounds.items()):
        aggs += [F.count_if(~F.col(c).between(lo, hi)).alias(f"_o{i}"), F.count_if(F.col(c).isNull()).alias(f"_m{i}")]
    stats = df.agg(*aggs)
    return stats.select(F.inline(F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"_o{i}").alias("out_of_range"),
                                                    F.col(f"_m{i}").alias("missing")) for i, c in enumerate(bounds)])),
                        F.col("_rows").alias("rows"))


def column_distributions(df: DataFrame, top: int = 15) -> DataFrame:
    """Chart data per column: booleans in full, dates by year (missing dropped), other columns' top values."""
    parts = []
    for f in df.schema.fields:
        kind = f.dataType.simpleString()
        if kind in ("date", "timestamp"):
            value = F.year(F.col(f.name)).cast("string")
        else:
            value = F.col(f.name).cast("string")
        parts.append(F.struct(F.lit(f.name).alias("column_name"), F.lit(kind).alias("kind"), value.alias("value")))
    long = df.select(F.inline(F.array(*parts)))
    long = long.where(~F.col("kind").isin("date", "timestamp") | F.col("value").isNotNull())
    counts = long.groupBy("column_name", "kind", "value").agg(F.count(F.lit(1)).alias("rows"))
    ranked = counts.withColumn("rank", F.row_number().over(
        Window.partitionBy("column_name").orderBy(F.desc("rows"), F.asc_nulls_last("value"))))
    return ranked.where(F.col("kind").isin("boolean", "date", "timestamp") | (F.col("rank") <= top))


def histogram(df: DataFrame, col: str, bins: int = 40) -> DataFrame:
    """Equal-width histogram; the maximum falls in the last bin; empty bins are 0."""
    span = df.agg(F.struct(F.min(col).cast("double").alias("lo"), F.max(col).cast("double").alias("hi"))).scalar()
    lo, hi = span.getField("lo"), span.getField("hi")
    width = (hi - lo) / F.lit(float(bins))
    raw = F.when(width == 0, F.lit(0)).otherwise(F.floor((F.col(col) - lo) / width))
    counts = (df.where(F.col(col).isNotNull()).select(F.least(raw, F.lit(bins - 1)).cast("int").alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("rows")))
    grid = integer_range(df.sparkSession, bins, "bin")
    return grid.join(counts, "bin", "left").select(
        "bin", (lo + F.col("bin") * width).alias("lower"), (lo + (F.col("bin") + 1) * width).alias("upper"),
        F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"))
