"""Judging captured pages by the URL lists that were in force when they were fetched.

Lists change: an entry is added on one day and withdrawn on another. The dated
changes of an entry become intervals, and each capture is joined to the
entries whose interval holds its time of fetching.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """The host of a URL in lower case, without user, port and closing dot; null if it has none."""
    authority = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://([^/?#\s]*)", 1)
    host = F.lower(F.regexp_replace(F.regexp_replace(authority, r"^.*@", ""), r"\.?(:\d*)?$", ""))
    return F.when(host != "", host)


def entry_intervals(changes: DataFrame) -> DataFrame:
    """Intervals (pattern, verdict, valid_from, valid_to) from ``changes`` (pattern, verdict, action, changed_at).

    ``pattern`` is a host or a parent domain; ``verdict`` is ``block`` or
    ``allow``; ``action`` is ``add`` or ``remove``. An entry holds from an ``add``
    to its next change; the last one holds until further notice (null). Of
    changes at one time, ``remove`` counts. Changes with a null are left out.
    """
    dated = (changes.where("pattern is not null and verdict in ('block', 'allow') and action in ('add', 'remove') and changed_at is not null")
             .groupBy(F.lower("pattern").alias("pattern"), "verdict", "changed_at").agg(F.max("action").alias("action")))
    entry = Window.partitionBy("pattern", "verdict").orderBy("changed_at")
    return (dated.withColumn("valid_to", F.lead("changed_at").over(entry)).where("action = 'add'")
            .select("pattern", "verdict", F.col("changed_at").alias("valid_from"), "valid_to"))


def entries_by_host(hosts: DataFrame, changes: DataFrame) -> DataFrame:
    """(host, entries): all entries that ever covered each of the ``hosts``; hosts without any are left out.

    A host asks only for parent domains with as many labels as some listed
    pattern has, so domains like ``com`` gather no rows unless one is listed.
    """
    entries = entry_intervals(changes)
    sizes = entries.agg(F.collect_set(F.size(F.split("pattern", r"\."))).alias("sizes")).scalar()
    labels = F.split("host", r"\.")
    patterns = F.transform(F.filter("sizes", lambda n: n <= F.size(labels)), lambda n: F.array_join(F.slice(labels, -n, n), "."))
    entry = F.struct(F.length("pattern").alias("length"), (F.col("verdict") == "allow").alias("allowed"), "pattern", "verdict", "valid_from", "valid_to")
    asked = hosts.withColumn("sizes", sizes).select("host", F.explode(patterns).alias("pattern"))
    return asked.join(entries, "pattern").groupBy("host").agg(F.collect_list(entry).alias("entries"))


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``captures`` (page_id, url, fetched_at) with ``host``, ``pattern``, ``verdict``, ``listed_since`` and ``blocked``.

    The longest pattern in force decides, and ``allow`` wins over ``block`` for
    the same pattern. Captures without a host or a time, or that no entry
    covers, have no verdict and aren't blocked. A host's entries are few and
    come to its captures in one row, so the captures of a popular site can be
    split among tasks, and how long an entry holds costs nothing.
    """
    names = ("host", "pattern", "verdict", "listed_since", "blocked")
    pages = captures.select(F.struct(*[F.col(f"`{c}`") for c in captures.columns if c not in names]).alias("own"), host_of(F.col("url")).alias("host"))
    known = entries_by_host(pages.select("host").where("host is not null").distinct(), changes)
    time = F.col("own.fetched_at")
    in_force = F.filter("entries", lambda e: (time >= e["valid_from"]) & (e["valid_to"].isNull() | (time < e["valid_to"])))
    judged = pages.join(known, "host", "left").select("own", "host", F.array_max(in_force).alias("found"))
    return judged.select("own.*", "host", "found.pattern", "found.verdict", F.col("found.valid_from").alias("listed_since"),
                         F.coalesce(F.col("found.verdict") == "block", F.lit(False)).alias("blocked"))
