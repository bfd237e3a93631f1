"""General DataFrame operators: projection, filters, joins, sets, sorting,
grouping, reshaping and table maintenance.

Each operator takes DataFrames and returns a DataFrame; none collects data to
the driver. Table maintenance (insert, update, delete, upsert) returns the
changed table as a new DataFrame, to be written to a new location: Parquet
tables are never changed in place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .current import latest_per_key


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


# ---------------------------------------------------------------- projection and filters

def project_rename(df: DataFrame, mapping: Mapping[str, str | Column], constants: Mapping | None = None) -> DataFrame:
    """Select columns as ``new_name -> source column or expression`` plus constant columns."""
    cols = [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()]
    cols += [F.lit(v).alias(k) for k, v in (constants or {}).items()]
    return df.select(*cols)


def select_except(df: DataFrame, drop: Sequence[str], add: Mapping[str, Column] | None = None) -> DataFrame:
    """All columns but ``drop``, with replacement or extra columns appended."""
    return df.drop(*drop).withColumns(dict(add or {}))


def lookup_by_key(df: DataFrame, key: str, value) -> DataFrame:
    """Rows whose ``key`` equals ``value``."""
    return df.where(F.col(key) == value)


def filter_range(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    """Rows with ``lo <= col <= hi``; either bound may be omitted."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(col) >= lo)
    if hi is not None:
        cond = cond & (F.col(col) <= hi)
    return df.where(cond)


def filter_missing(df: DataFrame, columns: Sequence[str], how: str = "any") -> DataFrame:
    """Rows where any (or all) of ``columns`` are NULL."""
    parts = [F.col(c).isNull() for c in columns]
    return df.where(reduce(lambda a, b: a | b, parts) if how == "any" else reduce(lambda a, b: a & b, parts))


def filter_pattern(df: DataFrame, col: str, pattern: str, like: bool = False, negate: bool = False) -> DataFrame:
    """Rows matching a regex (unanchored) or a LIKE pattern; NULL never matches."""
    match = F.col(col).like(pattern) if like else F.col(col).rlike(pattern)
    return df.where(~match if negate else match)


def validate_records(df: DataFrame, casts: Mapping[str, str], ranges: Mapping[str, tuple]) -> DataFrame:
    """Cast fields leniently and check ranges; adds ``reason`` (NULL when valid)."""
    failed = [F.when(F.col(c).isNotNull() & F.col(c).try_cast(t).isNull(), f"{c} is not a {t}") for c, t in casts.items()]
    failed += [F.when(~F.col(c).try_cast(casts.get(c, "double")).between(lo, hi), f"{c} out of range") for c, (lo, hi) in ranges.items()]
    reason = F.coalesce(*failed, F.lit(None).cast("string"))
    return df.withColumn("reason", reason).withColumns({c: F.col(c).try_cast(t) for c, t in casts.items()})


# ---------------------------------------------------------------- joins

def enrich_left(df: DataFrame, dim: DataFrame, left_on: str | Sequence[str],
                right_on: str | Sequence[str] | None = None) -> DataFrame:
    """Many-to-one left join; unmatched rows get NULLs, NULL keys match nothing."""
    lk, rk = _cols(left_on), _cols(right_on or left_on)
    renamed = dim.withColumnsRenamed(dict(zip(rk, lk)))
    return df.join(renamed, lk, "left")


def enrich_by_code(df: DataFrame, code: str, lookup: DataFrame, strict: bool = False) -> DataFrame:
    """Attach attributes from a code table; with ``strict`` an unknown code fails the job."""
    joined = df.join(lookup.withColumn("_known", F.lit(True)), code, "left")
    if strict:
        unknown = F.col(code).isNotNull() & F.col("_known").isNull()
        failure = F.raise_error(F.concat(F.lit("unknown code: "), F.col(code).cast("string")))
        joined = joined.withColumn(code, F.when(unknown, failure.cast(df.schema[code].dataType)).otherwise(F.col(code)))
    return joined.drop("_known")


def exclude_keys(df: DataFrame, key: str, blocklist: DataFrame) -> DataFrame:
    """Drop every row whose ``key`` is listed."""
    return df.join(blocklist.select(key).distinct(), key, "left_anti")


# ---------------------------------------------------------------- sets and deduplication

def union_tagged(frames: Mapping[str, DataFrame], tag: str) -> DataFrame:
    """Stack frames by column name with a label column; duplicates kept."""
    parts = [df.withColumn(tag, F.lit(label)) for label, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def distinct_values(df: DataFrame, columns: Sequence[str], name: str = "value") -> DataFrame:
    """Distinct values of one column or of several columns pooled together."""
    return df.select(F.explode(F.array(*[F.col(c) for c in columns])).alias(name)).distinct()


def key_mismatch(left: DataFrame, right: DataFrame, key: str, labels=("left_only", "right_only")) -> DataFrame:
    """Keys present on one side only, labelled by side."""
    lk, rk = left.select(key).distinct(), right.select(key).distinct()
    return (lk.join(rk, key, "left_anti").withColumn("side", F.lit(labels[0]))
            .unionByName(rk.join(lk, key, "left_anti").withColumn("side", F.lit(labels[1]))))


def drop_exact_duplicates(df: DataFrame, order: str | None = None) -> DataFrame:
    """Rows equal in every column (but ``order``) kept once; the smallest ``order`` survives."""
    if order is None:
        return df.dropDuplicates()
    data = [c for c in df.columns if c != order]
    return df.groupBy(*data).agg(F.min(order).alias(order)).select(*df.columns)


def keep_latest(df: DataFrame, key: str | Sequence[str], order: str) -> DataFrame:
    """The row with the greatest ``order`` per key; NULL keys form one group."""
    return latest_per_key(df, key, order).select(*df.columns)


def backfill_latest(df: DataFrame, key: str, order: str) -> DataFrame:
    """The latest row per key with its NULLs filled from the row just before it."""
    cols = [c for c in df.columns if c not in (key, order)]
    ranked = df.withColumn("_rn", F.row_number().over(Window.partitionBy(key).orderBy(F.desc(order))))
    top2 = ranked.where(F.col("_rn") <= 2)
    packed = F.struct(order, *cols)
    per = top2.groupBy(key).agg(F.max(F.when(F.col("_rn") == 1, packed)).alias("_a"),
                                F.max(F.when(F.col("_rn") == 2, packed)).alias("_b"))
    return per.select(F.col(f"_a.{order}").alias(order), key,
                      *[F.coalesce(F.col(f"_a.{c}"), F.col(f"_b.{c}")).alias(c) for c in cols]).select(*df.columns)


# ---------------------------------------------------------------- sorting and limits

def sort_by(df: DataFrame, keys: Sequence[str], ascending: Sequence[bool] | bool = True) -> DataFrame:
    """Sort on several keys in mixed directions, missing values last."""
    asc = [ascending] * len(keys) if isinstance(ascending, bool) else list(ascending)
    return df.orderBy(*[F.col(k).asc_nulls_last() if a else F.col(k).desc_nulls_last() for k, a in zip(keys, asc)])


def priority_order(label: str, ranks: Mapping[str, int], score: str, tie: str) -> list[Column]:
    """Sort order by the rank of a label, then score, both descending; ties by the smaller ``tie``. Unknown labels go last."""
    rank = F.try_element_at(F.create_map(*[F.lit(x) for kv in ranks.items() for x in kv]), F.col(label))
    return [rank.desc_nulls_last(), F.desc_nulls_last(score), F.asc(tie)]


def first_n(df: DataFrame, order: Sequence[str], n: int = 10) -> DataFrame:
    """The first n rows by an arrival order."""
    return df.orderBy(*order).limit(n)


def top_k(df: DataFrame, by: str, k: int, largest: bool = True, tie: str | None = None) -> DataFrame:
    """The k largest (or smallest) rows by ``by``; missing values do not compete."""
    order = [F.desc(by) if largest else F.asc(by)] + ([F.asc(tie)] if tie else [])
    return df.where(F.col(by).isNotNull()).orderBy(*order).limit(k)


def sample_rows(df: DataFrame, n: int, seed: int, key: str) -> DataFrame:
    """n rows chosen by a seeded hash of ``key`` (uniform, repeatable)."""
    return df.orderBy(F.xxhash64(F.col(key), F.lit(seed)), key).limit(n)


# ---------------------------------------------------------------- grouping and reshaping

def group_sizes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def group_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group: non-NULL count, mean, exact median, minimum and maximum."""
    from .stats import exact_median
    basic = df.groupBy(*keys).agg(F.count(value).alias("count"), F.avg(value).alias("mean"),
                                  F.min(value).alias("min"), F.max(value).alias("max"))
    return basic.join(exact_median(df, keys, value, "median"), list(keys), "left")


def share_within_group(df: DataFrame, group: str, value: str, digits: int = 1) -> DataFrame:
    """Each value's percentage of its group total."""
    total = F.sum(value).over(Window.partitionBy(group))
    return df.withColumn("share_pct", F.round(F.col(value) * 100.0 / total, digits))


def crosstab_normalized(df: DataFrame, index: str, columns: str, values: Sequence | None = None) -> DataFrame:
    """Counts as fractions of each column total, pivoted; empty cells 0."""
    counts = df.groupBy(index, columns).agg(F.count(F.lit(1)).alias("_n"))
    shares = counts.withColumn("_s", F.col("_n") / F.sum("_n").over(Window.partitionBy(columns)))
    pivoted = shares.groupBy(index).pivot(columns, list(values) if values is not None else None).agg(F.first("_s"))
    return pivoted.fillna(0)


def pivot_with_margins(df: DataFrame, index: str, columns: str, value: str, all_label: str = "All") -> DataFrame:
    """Mean of ``value`` by index and columns with row, column and grand margins (long form)."""
    rows = df.where(F.col(index).isNotNull() & F.col(columns).isNotNull() & F.col(value).isNotNull())
    cube = rows.cube(index, columns).agg(F.grouping(index).alias("_gi"), F.grouping(columns).alias("_gc"),
                                         F.avg(value).alias("mean"), F.count(F.lit(1)).alias("rows"))
    return cube.select(F.when(F.col("_gi") == 1, all_label).otherwise(F.col(index).cast("string")).alias(index),
                       F.when(F.col("_gc") == 1, all_label).otherwise(F.col(columns).cast("string")).alias(columns),
                       "rows", "mean")


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str] | None = None,
         var_name: str = "variable", value_name: str = "value") -> DataFrame:
    """Wide to long, keeping NULL values; values are cast to text."""
    cols = list(values) if values is not None else [c for c in df.columns if c not in ids]
    as_text = df.select(*ids, *[F.col(c).cast("string").alias(c) for c in cols])
    return as_text.unpivot(list(ids), cols, var_name, value_name)


# ---------------------------------------------------------------- table maintenance

def check_keys(df: DataFrame, primary: Sequence[str] = (), unique: Sequence[str] = ()) -> DataFrame:
    """Key violations: repeated values of primary/unique columns, NULL primary keys."""
    parts = []
    for col, pk in [(c, True) for c in primary] + [(c, False) for c in unique]:
        counts = df.groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("n"))
        bad = (F.col("_v").isNotNull() & (F.col("n") > 1)) | (F.col("_v").isNull() & F.lit(pk))
        parts.append(counts.where(bad).select(F.lit(col).alias("key_column"),
                                              F.col("_v").cast("string").alias("key_value"), "n"))
    return reduce(DataFrame.unionByName, parts)


def check_foreign_keys(child: DataFrame, parent: DataFrame, on: str, parent_on: str | None = None) -> DataFrame:
    """Non-NULL child key values without a parent, with their row counts."""
    counts = child.where(F.col(on).isNotNull()).groupBy(on).agg(F.count(F.lit(1)).alias("n"))
    keys = parent.select(F.col(parent_on or on).alias(on)).distinct()
    return counts.join(keys, on, "left_anti")


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns on rows where ``cond`` holds; other rows unchanged."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Rows not matching ``cond``; rows where it is NULL survive."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.drop(*columns)


def upsert(target: DataFrame, changes: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Update ``columns`` where the key exists, insert otherwise; an explicit NULL overwrites.

    One aggregate over the union of both sides keyed by ``key``.
    """
    others = [c for c in target.columns if c != key]
    t = target.select(key, F.struct(*others).alias("_t"))
    c = changes.select(key, F.struct(*[F.col(x) for x in columns]).alias("_c"))
    merged = t.unionByName(c, allowMissingColumns=True).groupBy(key).agg(F.max("_t").alias("t"), F.max("_c").alias("c"))
    has_change = F.col("c").isNotNull()
    return merged.select(key, *[
        (F.when(has_change, F.col(f"c.{x}")).otherwise(F.col(f"t.{x}")) if x in columns else F.col(f"t.{x}")).alias(x)
        for x in others])
