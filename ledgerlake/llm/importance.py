"""Importance resampling: drawing the documents that resemble a target text most.

Runs of words are hashed into buckets. How much more often a bucket occurs in
the target than in the documents is its gain, and the mean gain of its runs is
a document's weight. Adding random noise of the Gumbel distribution to the
weights and taking the highest sums draws documents without replacement, each
in proportion to its weight.

Words are split, numbered and counted by Arrow and NumPy over many documents
at once. Only the counts of the buckets, whose number is fixed, are gathered.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import global_row_number
from ..session import shared_dir
from ..tables import read_table
from .words import PIECE_BYTES, limit_batches

BUCKETS = 10_000
#: Words that a document must have to be drawn.
LEAST_WORDS = 20
#: Percentage of those documents that is drawn.
DRAWN_PERCENT = 10
SEED = 2024

#: What stands between words: all of ASCII but letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def runs_of_texts(texts: pa.Array) -> Iterator[pa.Array]:
    """Slices of about PIECE_BYTES; a longer text is a slice of its own."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        limit = (ends[start - 1] if start else 0) + PIECE_BYTES
        end = max(start + 1, int(np.searchsorted(ends, limit, "right")))
        yield texts.slice(start, end - start)
        start = end


def feature_buckets(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2 .. ``longest`` words: the text that each run is in, and its bucket."""
    split = pc.split_pattern_regex(pc.ascii_lower(texts), BETWEEN)
    numbered = pc.list_flatten(split).dictionary_encode()
    words = numbered.dictionary.cast(pa.binary()).to_pylist()
    codes, of = numbered.indices.to_numpy().astype(np.int64), pc.list_parent_indices(split).to_numpy()
    # Text that begins or ends between words has an empty one there.
    full = codes != numbered.dictionary.index("").as_py()
    codes, of = codes[full], of[full]
    runs, checksums = codes, [zlib.crc32(word) for word in words]
    yield of, np.array(checksums, dtype=np.int64)[runs] % buckets
    for length in range(2, longest + 1):
        # A run is a shorter run and one more word, if that is in the same text.
        n = max(len(of) - length + 1, 0)
        whole = of[length - 1 :] == of[:n]
        distinct, runs = np.unique(runs[:n] * len(words) + codes[length - 1 :], return_inverse=True)
        checksums = [zlib.crc32(b" " + words[x % len(words)], checksums[x // len(words)]) for x in distinct.tolist()]
        yield of[:n][whole], np.array(checksums, dtype=np.int64)[runs[whole]] % buckets


def count_buckets(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many runs of words of the column ``text`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for run in runs_of_texts(batch[0]):
                for _, found in feature_buckets(run, longest, buckets):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    for bucket, n in texts.select(F.coalesce("text", F.lit(""))).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much likelier each bucket is in the target, rounded down; unseen buckets count as one half-seen run each."""
    s, t = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def noise(doc_id: str, seed: int) -> Column:
    """1000 times a draw from the Gumbel distribution, the same one each time for a doc_id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("null"))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(4294967296.0))))


def importance_ranks(docs: DataFrame, target: DataFrame, longest: int = 2, buckets: int = BUCKETS, least_words: int = LEAST_WORDS,
                     percent: int = DRAWN_PERCENT, seed: int = SEED) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, n_features, weight, score, rank.

    ``target`` has a column ``text``. ``n_features`` is the number of runs of up
    to ``longest`` words. ``rank`` is null for documents that aren't drawn: those
    of fewer than ``least_words`` words, and those beyond the highest ``percent``
    of the others. Of equal scores the smaller doc_id goes first. Null texts have no
    words and weight 0. Rows without a doc_id share one draw and go last.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    gains = spark.sparkContext.broadcast(bucket_gains(count_buckets(docs, longest, buckets), count_buckets(target, longest, buckets)))

    @F.arrow_udf("struct<n_words: bigint, n_features: bigint, weight: bigint>")
    def weigh(texts: pa.Array) -> pa.Array:
        columns = []
        for run in runs_of_texts(texts):
            sizes, total = [], np.zeros(len(run), dtype=np.int64)
            for of, found in feature_buckets(run, longest, buckets):
                sizes.append(np.bincount(of, minlength=len(run)))
                present = np.flatnonzero(sizes[-1])
                if len(present):
                    starts = (np.cumsum(sizes[-1]) - sizes[-1])[present]
                    total[present] += np.add.reduceat(gains.value.take(found), starts)
            n = np.sum(sizes, axis=0)
            columns.append((sizes[0], n, total // np.maximum(n, 1)))
        joined = [np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*columns)] or [np.zeros(0, np.int64)] * 3
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in joined], ["n_words", "n_features", "weight"])

    weighed = docs.select("doc_id", weigh(F.coalesce("text", F.lit(""))).alias("w")).select("doc_id", "w.*")
    # Stored, as finding the ranges for a sort reads all rows once more.
    shared_dir(spark)
    scored = weighed.withColumn("score", F.col("weight") + noise("doc_id", seed)).checkpoint()
    # Documents that are too short are sorted behind all others, so that a rank counts the others only.
    enough = F.col("n_words") >= least_words
    ranked = global_row_number(scored, [enough.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()], "rank", kind="bigint")
    drawn = ranked.where(enough).count() * percent // 100
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that are drawn. Rows that share a doc_id are drawn together; those without one aren't drawn."""
    drawn = importance_ranks(docs, target, **settings).where("rank is not null").select("doc_id")
    return docs.join(drawn, "doc_id", "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])


def benchmark_like_documents(spark: SparkSession, source: str) -> DataFrame:
    """Draw the tenth of all documents whose single words resemble the benchmark's."""
    return importance_ranks(read_table(spark, source, "documents", ["doc_id", "text"]), read_table(spark, source, "benchmark", ["text"]), longest=1)
