"""Generic cleaning and imputation operators.

Imputations compute their statistics (exact medians) per group *before* filling
anything, so a fill never depends on values filled earlier in the same step. The
medians are looked up where the rows are; rows aren't gathered by group.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import repair_mojibake
from .stats import exact_median, join_lookup


def normalize_column_names(df: DataFrame, overrides: Mapping[str, str] | None = None) -> DataFrame:
    """Spaces to underscores, first letter capitalised, then explicit renames."""
    def clean(name: str) -> str:
        text = re.sub(r"\s+", "_", name.strip())
        return text[:1].upper() + text[1:].lower() if text else text
    names = [(overrides or {}).get(c, clean(c)) for c in df.columns]
    return df.toDF(*names)


def canonicalize(df: DataFrame, col: str, mapping: Mapping[str, str], fill: str | None = None,
                 normalize: bool = True) -> DataFrame:
    """Replace whole values by a synonym map (keys compared trimmed and lower-cased
    when ``normalize``); unmapped values are kept, NULL becomes ``fill`` when given."""
    table = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    key = F.lower(F.trim(F.col(col))) if normalize else F.col(col)
    value = F.coalesce(F.try_element_at(table, key), F.col(col))
    if fill is not None:
        value = F.coalesce(value, F.lit(fill))
    return df.withColumn(col, value)


def drop_missing(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Rows that have every required field."""
    return df.dropna(subset=list(required))


def null_out_of_range(df: DataFrame, bounds: Mapping[str, tuple]) -> DataFrame:
    """Set values outside ``[lo, hi]`` to NULL."""
    return df.withColumns({c: F.when(F.col(c).between(lo, hi), F.col(c)) for c, (lo, hi) in bounds.items()})


def impute_group_median(df: DataFrame, col: str, keys: Sequence[str], name: str | None = None) -> DataFrame:
    """Fill NULLs with the exact median of the same group; present values never change.

    Rows whose group key is NULL keep their value (a NULL key matches no group).
    The result replaces ``col``, or is added as ``name``.
    """
    medians = exact_median(df.dropna(subset=list(keys)), keys, col, "_median")
    filled = F.coalesce(F.col(col).cast("double"), F.col("_median"))
    return join_lookup(df, medians, keys).withColumn(name or col, filled).select(*df.columns, *([name] if name else []))


def impute_with_fallback(df: DataFrame, col: str, keys: Sequence[str], mask: Column,
                         population: Column, name: str | None = None) -> DataFrame:
    """For rows selected by ``mask``, fill ``col`` from the group median over all
    rows, else from the median over the ``population`` rows; both medians are
    taken before any fill. Other rows are unchanged. The result replaces ``col``,
    or is added as ``name``."""
    medians = exact_median(df.dropna(subset=list(keys)), keys, col, "_group")
    overall = exact_median(df.where(population), [], col, "_median").scalar()
    value = F.when(mask & F.col(col).isNull(), F.coalesce(F.col("_group"), overall)).otherwise(F.col(col))
    return join_lookup(df, medians, keys).withColumn(name or col, value).select(*df.columns, *([name] if name else []))


def repair_text(df: DataFrame, columns: Sequence[str], lossy: bool = False) -> DataFrame:
    """Repair UTF-8 text read as Latin-1 in ``columns``.

    By default correct text is kept (see ``repair_mojibake``). With ``lossy``
    every value is decoded ignoring errors, which also strips accents from text
    that was already correct.
    """
    if not lossy:
        return df.withColumns({c: repair_mojibake(F.col(c)) for c in columns})
    def lossy_fix(c: Column) -> Column:
        raw = F.encode(F.regexp_replace(c, r"[^\x00-\xff]", ""), "ISO-8859-1")
        return F.regexp_replace(F.make_valid_utf8(raw.cast("string")), "\ufffd", "")
    return df.withColumns({c: lossy_fix(F.col(c)) for c in columns})
