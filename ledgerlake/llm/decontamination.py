"""Finding and removing passages of evaluation benchmarks in training text.

The windows of the benchmark items form a hash set that every worker gets. A
worker hashes all windows of its documents, looks them up and compares the
words of each hit, so that a hash alone never counts as a match.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir
from ..tables import read_table
from .words import ALPHANUMERIC, limit_batches, pieces, powers

#: Consecutive words that a document must share with an item; a shorter item counts as a whole.
WINDOW = 13
#: Bytes of benchmark text that the workers get at once; its windows take about 75 times as much. A larger benchmark is searched in several scans.
BLOCK_BYTES = 4 << 20
#: Share of a document's words, in percent, from which it counts as contaminated.
CONTAMINATED_PERCENT = 5

WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")
HITS = "struct<n_words: bigint, spans: array<struct<first: int, last: int>>, items: array<string>>"
_FACTOR = 0x9E3779B97F4A7C15


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(ALPHANUMERIC).split()


class WindowSet:
    """The windows of a block of items, by length and hash."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        self.ids: dict[bytes, int] = {}
        found: dict[int, dict[tuple[int, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            ids = [self.ids.setdefault(w, len(self.ids) + 1) for w in words_of(text)]
            length = min(window, len(ids))
            for i in range(len(ids) - length + 1 if ids else 0):
                found[length][tuple(ids[i : i + length])].add(item)
        self.by_length = {}
        for length, windows in found.items():
            hashes = self.hashes(np.array(list(windows), dtype=np.uint64).ravel(), length)[::length]
            near = np.zeros(1 << 16, dtype=bool)
            near[hashes >> np.uint64(48)] = True
            self.by_length[length] = (near, np.unique(hashes), dict(windows))

    @staticmethod
    def hashes(ids: np.ndarray, length: int) -> np.ndarray:
        n = len(ids) - length + 1
        total = np.zeros(max(n, 0), dtype=np.uint64)
        for k, factor in enumerate(powers(_FACTOR, length)):
            total += (ids[k : k + n] + np.uint64(1)) * factor if n > 0 else 0
        return total * np.uint64(0xBF58476D1CE4E5B9)

    def search(self, texts: list[bytes]) -> list[tuple[int, list[tuple[int, int]], list[str]]]:
        """Per text: number of words, the matched word ranges (first, last), merged, and the items found.

        The texts are searched as one sequence of words. An unknown word ends
        each of them, so that no window reaches over two texts.
        """
        words: list[bytes | None] = []
        starts = [0]
        for text in texts:
            words += text.translate(ALPHANUMERIC).split()
            words.append(None)
            starts.append(len(words))
        ids = np.fromiter(map(self.ids.get, words, repeat(0)), dtype=np.uint64, count=len(words))
        found: dict[int, tuple[list[tuple[int, int]], set[str]]] = defaultdict(lambda: ([], set()))
        for length, (near, known, windows) in self.by_length.items():
            hashes = self.hashes(ids, length)
            places = np.flatnonzero(near[hashes >> np.uint64(48)])
            for i in places[np.isin(hashes[places], known)].tolist():
                if hit := windows.get(tuple(ids[i : i + length].tolist())):
                    text = bisect_right(starts, i) - 1
                    spans, items = found[text]
                    spans.append((i - starts[text], i - starts[text] + length - 1))
                    items |= hit
        return [(end - start - 1, merge_ranges(found[k][0]), sorted(found[k][1])) if k in found else (end - start - 1, [], [])
                for k, (start, end) in enumerate(pairwise(starts))]


def merge_ranges(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ranges in order, with those that touch or overlap made one."""
    merged: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged


def _search(spark: SparkSession, items: list[tuple[str, str]], window: int):
    shared = spark.sparkContext.broadcast(WindowSet(items, window))

    @F.arrow_udf(HITS)
    def search(texts: pa.Array) -> pa.Array:
        found = (x for _, run in pieces(texts) for x in shared.value.search(run))
        return pa.array([{"n_words": n, "spans": [{"first": a, "last": b} for a, b in spans], "items": items} for n, spans, items in found],
                        pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))), ("items", pa.list_(pa.string()))]))

    return search


def count_hit_words(spans: Column) -> Column:
    """Words in any of the ranges, each counted once."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).alias("last"))
    return F.aggregate(F.array_sort(spans), start, lambda so_far, x: F.struct(
        (so_far["n"] + F.greatest(x["last"] - F.greatest(x["first"] - 1, so_far["last"]), F.lit(0))).alias("n"),
        F.greatest(so_far["last"], x["last"]).alias("last")), lambda so_far: so_far["n"])


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores before it if ``docs`` has such a column."""
    while name.lower() in map(str.lower, docs.columns):
        name = "_" + name
    return name


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, column: str = "benchmark_hits", window: int = WINDOW,
                        block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a struct ``column``: n_words, the matched word ranges ``spans``, the ids of the ``items`` found, and n_hit.

    Null and wordless texts match nothing, on either side. Items that repeat
    an item_id count once; an item without an id is called ``null``.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    items = benchmark.where("text is not null").select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    more = free_name(docs, "more")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        hits = _search(spark, [tuple(r) for r in rows], window)(F.coalesce("text", F.lit("")))
        if block:
            shared_dir(spark)
            docs = docs.checkpoint().withColumn(more, hits).withColumn(column, F.struct(
                F.col(f"{more}.n_words"), F.concat(f"{column}.spans", f"{more}.spans").alias("spans"),
                F.array_union(f"{column}.items", f"{more}.items").alias("items"))).drop(more)
        else:
            docs = docs.withColumn(column, hits)
    return docs.withColumn(column, F.col(column).withField("n_hit", count_hit_words(F.col(f"{column}.spans"))))


def is_contaminated(hits: str = "benchmark_hits", percent: int = CONTAMINATED_PERCENT) -> Column:
    return (F.col(f"{hits}.n_hit") > 0) & (100 * F.col(f"{hits}.n_hit") >= percent * F.col(f"{hits}.n_words"))


def cut_words(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts without the given ranges of words; what stands between the words of a range goes too."""
    out = []
    for text, ranges in zip(texts.to_pylist(), spans.to_pylist()):
        if ranges:
            words = [m.span() for m in WORD.finditer(text.translate({c: c + 32 for c in range(65, 91)}))]
            for x in sorted(ranges, key=lambda x: -x["first"]):
                text = text[: words[x["first"]][0]] + text[words[x["last"]][1] :]
        out.append(text)
    return pa.array(out, pa.string())


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, spans_only: bool = False) -> DataFrame:
    """``docs`` without contaminated documents, or with all documents less the passages found (``spans_only``)."""
    hits = free_name(docs, "hits")
    found = find_benchmark_text(docs, benchmark, hits)
    if spans_only:
        found = found.withColumn("text", F.arrow_udf(cut_words, "string")("text", F.col(f"{hits}.spans")))
    else:
        found = found.where(~is_contaminated(hits))
    return found.select(*[F.col(f"`{c}`") for c in docs.columns])


def contamination_report(spark: SparkSession, source: str) -> DataFrame:
    """Per document: words, words hit, benchmark items found and whether it counts as contaminated."""
    found = find_benchmark_text(read_table(spark, source, "documents", ["doc_id", "text"]), read_table(spark, source, "benchmark"))
    return found.select(
        "doc_id", "benchmark_hits.n_words", "benchmark_hits.n_hit", F.size("benchmark_hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("benchmark_hits.items"), ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
