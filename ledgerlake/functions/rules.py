"""Scalar expressions for casts, arithmetic, binning, rules and JSON fields."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def safe_cast(col: Column, type: str, default=None) -> Column:
    """Cast that gives NULL (or ``default``) instead of failing."""
    cast = col.try_cast(type)
    return cast if default is None else F.coalesce(cast, F.lit(default).cast(type))


def safe_ratio(a: Column, b: Column, scale: float = 1, digits: int = 2) -> Column:
    """``round(a / b * scale, digits)``; NULL when ``b`` is 0 or NULL."""
    return F.round(F.try_divide(a, b) * scale, digits)


def row_sum(columns: Sequence[Column]) -> Column:
    """Sum across columns, missing counted as 0."""
    total = F.lit(0)
    for c in columns:
        total = total + F.coalesce(c, F.lit(0))
    return total


def cap(col: Column, maximum) -> Column:
    """Clamp from above; NULL stays NULL."""
    return F.when(col > maximum, F.lit(maximum)).otherwise(col)


def bucketize(col: Column, edges: Sequence[float], labels: Sequence[str], right: bool = False) -> Column:
    """Label of the bin ``[edges[i], edges[i+1])`` (``(...]`` when ``right``); NULL outside.

    Use ``float('inf')`` as the last edge for an open top bin.
    """
    out = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        inside = (col > lo) & (col <= hi) if right else (col >= lo) & (col < hi)
        out = F.when(inside, label) if out is None else out.when(inside, label)
    return out


def classify(rules: Sequence[tuple[Column, str]], default: str | None = None) -> Column:
    """The label of the first rule that holds, else ``default``."""
    out = None
    for cond, label in rules:
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(F.lit(default)) if default is not None else out


def parse_score(col: Column) -> Column:
    """``X-Y`` as an array of two integers (NULL parts when not integers)."""
    return F.transform(F.split(F.trim(col), "-", 2), lambda x: F.trim(x).try_cast("int"))


def weighted_token_sum(tokens: Column, weights: Mapping[str, float | int]) -> Column:
    """Sum of each token's weight (repeats count); NULL when any token is unknown."""
    table = F.create_map(*[F.lit(x) for kv in weights.items() for x in kv])
    values = F.transform(tokens, lambda t: F.try_element_at(table, t))
    return F.when(~F.exists(values, lambda v: v.isNull()), F.aggregate(values, F.lit(0), lambda a, v: a + v))


def json_field(body: Column, path: str, default=None) -> Column:
    """A field of a JSON text by path (``$.a.b[0]``), or ``default`` when absent."""
    value = F.get_json_object(body, path)
    return value if default is None else F.coalesce(value, F.lit(default))


def split_head_tail(col: Column, sep: str) -> tuple[Column, Column]:
    """The text before the first separator, and the rest (NULL when there is no separator)."""
    pos = F.locate(sep, col)
    head = F.when(pos > 0, F.substring_index(col, sep, 1)).otherwise(col)
    tail = F.when(pos > 0, col.substr(pos + len(sep), F.lit(1 << 30)))
    return head, tail


def replace_pattern(col: Column, pattern: str, replacement: str, regex: bool = True) -> Column:
    """Regex or literal replacement."""
    return F.regexp_replace(col, pattern, replacement) if regex else F.replace(col, F.lit(pattern), F.lit(replacement))


def age_in_year(birth: Column, year: int = 2025) -> Column:
    """Difference of calendar years, birthdays ignored."""
    return F.lit(year) - F.year(birth)


def date_parts(ts: Column) -> dict[str, Column]:
    """Year, month, hour, year-month, weekday name and month name of a timestamp."""
    return {"year": F.year(ts), "month": F.month(ts), "hour": F.hour(ts),
            "year_month": F.date_format(ts, "yyyy-MM"), "weekday": F.date_format(ts, "EEEE"),
            "month_name": F.date_format(ts, "MMMM")}


def redate_recent(key: Column, as_of: str, span: int = 50) -> Column:
    """``as_of`` minus 0..span days chosen by a hash of ``key`` (repeatable)."""
    offset = F.pmod(F.xxhash64(key), F.lit(span + 1)).cast("int")
    return F.timestamp_add("DAY", -offset, F.lit(as_of).cast("timestamp"))


def register_price_with_tax(spark: SparkSession) -> None:
    """Register ``price_with_tax(amount, rate)`` as a SQL function of the session."""
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION price_with_tax(amount DECIMAL(18,2), rate DOUBLE) "
              "RETURNS DECIMAL(18,2) RETURN CAST(round(amount * (1 + rate / 100), 2) AS DECIMAL(18,2))")
