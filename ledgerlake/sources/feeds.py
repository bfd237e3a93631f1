"""Raw text files stored one row per line, parsed into records.

The landed text table holds ``line_id, feed, file_name, line_no, line``. A
feed is a family of files (CSV exports, tab-separated match results, pipe
records). Parsing is column expressions over the lines: header lines are
dropped by position, fields are split with ``split`` and picked by index.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table


def feed_lines(spark: SparkSession, source: str, feed: str) -> DataFrame:
    """Lines of one feed: ``line_id, file_name, line_no, line``."""
    return (read_table(spark, source, "text_feeds", ["line_id", "feed", "file_name", "line_no", "line"])
            .where(F.col("feed") == feed).drop("feed"))


def split_records(lines: DataFrame, sep: str, fields: Sequence[str], header: bool = False,
                  strip_line: bool = False) -> DataFrame:
    """Split each line on a literal separator into named string fields.

    With ``header`` the first line of every file is skipped. Missing trailing
    fields are NULL; ``_n_fields`` holds the number of fields found.
    """
    if header:
        lines = lines.where(F.col("line_no") > 1)
    text = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "") if strip_line else F.col("line")
    parts = F.split(text, re.escape(sep), -1)
    return lines.select("line_id", "file_name", "line_no", "line",
                        *[F.try_element_at(parts, F.lit(i + 1)).alias(f) for i, f in enumerate(fields)],
                        F.size(parts).alias("_n_fields"))


def as_int(field: Column) -> Column:
    """A text field as int when it is a plain integer (spaces allowed), else NULL."""
    return F.when(F.trim(field).rlike(r"^[+-]?\d+$"), F.trim(field).try_cast("int"))


def as_long(field: Column) -> Column:
    return F.when(F.trim(field).rlike(r"^[+-]?\d+$"), F.trim(field).try_cast("long"))
