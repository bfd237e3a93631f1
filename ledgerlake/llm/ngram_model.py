"""Scoring text with a bigram model whose counts are kept in a log-frequency Bloom filter.

The filter stores no words and no numbers. An n-gram that was seen c times is
entered once for each level up to 1 + log2(c); asking for level after level
until one is missing gives the count back, rounded to a power of two. The
filter is built in segments, each by one task, and reaches the workers in
blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir
from ..tables import read_table
from .samples import fold
from .words import SPACED, Words, hash_word, limit_batches, mixed, pieces

#: Bits that must be set for each level; an absent n-gram passes for a seen one once in 2 ** PROBES.
PROBES = 8
#: Words counted towards one segment of the filter.
SEGMENT_WORDS = 1_000_000
#: Bytes of filter that a worker holds at once. A larger filter is asked in several passes.
BLOCK_BYTES = 256 << 20
#: Most frequent words whose exact counts every worker gets, at most; those of the other words are joined.
FREQUENT_WORDS = 400_000
#: Share of a word's probability that comes from the word before it.
BIGRAM_SHARE = 0.1

#: Columns that scoring adds.
RESULTS = ("n_tokens", "n_known", "train_tokens", "base_score", "score")

#: The token that ends every text; no word holds a space.
END = np.uint64(hash_word("end") ^ 0x5DEECE66D)


def tokens(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, an END after each text, and the number of tokens of each text."""
    words = Words(encoded, SPACED)
    return np.insert(words.hashes, words.bounds[1:], END), np.diff(words.bounds) + 1


def pairs(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A key for each token with the one before it. A text's first token follows an END."""
    before = np.concatenate([[END], hashes[:-1]]) if len(hashes) else hashes
    return mixed(before * np.uint64(0x9E3779B97F4A7C15) + hashes)


def _merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, places = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
    return keys, np.bincount(places, np.concatenate([c for _, c in held]), len(keys)).astype(np.int64)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts of a partition, given out whenever they grow large."""
    give = lambda held: pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in held[0]], ["word", "count"])
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        for _, encoded in pieces(batch[0]):
            held = [_merged([*held, np.unique(tokens(encoded)[0], return_counts=True)])]
            if len(held[0][0]) > 1_000_000:
                yield give(held)
                held = []
    if held:
        yield give(held)


def _dealt(keys: np.ndarray, counts: np.ndarray, segments: int) -> pa.RecordBatch:
    """Counted keys as one row of bytes for each segment of the filter."""
    segment = (keys % np.uint64(segments)).astype(np.int64)
    order = np.argsort(segment, kind="stable")
    cuts = np.searchsorted(segment[order], np.arange(segments + 1))
    keys, counts = keys[order], np.minimum(counts[order], 0xFFFFFFFF).astype(np.uint32)
    rows = [(s, keys[a:b].tobytes(), counts[a:b].tobytes()) for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.binary(), pa.binary()))], ["segment", "keys", "counts"])


def _positions(keys: np.ndarray, level: int, probe: int) -> np.ndarray:
    return mixed(keys + np.uint64((level * PROBES + probe + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))


def _segment(group: pa.Table) -> pa.Table:
    """The bits of one segment."""
    keys, counts = _merged([(np.frombuffer(k.as_py(), np.uint64), np.frombuffer(c.as_py(), np.uint32)) for k, c in zip(group["keys"], group["counts"])])
    levels = np.frexp(counts)[1]
    bits = np.zeros(int(levels.sum() * PROBES / np.log(2)) // 8 * 8 + 64, dtype=bool)
    for level in range(levels.max()):
        keys, levels = keys[levels > level], levels[levels > level]
        for probe in range(PROBES):
            bits[_positions(keys, level, probe) % np.uint64(len(bits))] = True
    return pa.table({"segment": group["segment"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})


class CountFilter:
    """Some segments of the filter. Keys of other segments have level 0."""

    def __init__(self, segments: int, held: dict[int, bytes]):
        self.segments = segments
        self.sizes = np.array([8 * len(held.get(s, b"")) for s in range(segments)], dtype=np.uint64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bits = np.frombuffer(b"".join(held[s] for s in sorted(held)), dtype=np.uint8)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """For each key the levels that are all there: 1 + log2 of its count, rounded down."""
        keys, back = np.unique(keys, return_inverse=True)
        segment = keys % np.uint64(self.segments)
        sizes, starts = self.sizes[segment], self.starts[segment]
        found = np.zeros(len(keys), dtype=np.uint8)
        left = np.flatnonzero(sizes)
        for level in range(64):
            for probe in range(PROBES):
                at = starts[left] + _positions(keys[left], level, probe) % sizes[left]
                left = left[self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1]
            if not len(left):
                break
            found[left] += 1
        return found[back]


@dataclass
class WordCounts:
    """Counts over the training texts: all tokens, distinct ones, the exact counts of the most frequent, and the mean count of each level."""

    total: int
    distinct: int
    words: np.ndarray
    counts: np.ndarray
    means: np.ndarray

    def log_probability(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 0.5) / (self.total + 0.5 * (self.distinct + 1)))


def count_words(docs: DataFrame) -> tuple[DataFrame, WordCounts]:
    """The count of each word hash, as a table and in short."""
    shared_dir(docs.sparkSession)
    words = (docs.select(F.coalesce("text", F.lit(""))).mapInArrow(_word_counts, "word bigint, count bigint")
             .groupBy("word").agg(F.sum("count").alias("count")).checkpoint())
    magnitudes = sorted(words.groupBy(F.floor(F.log2("count")).alias("m")).agg(F.count("*"), F.sum("count")).collect(), reverse=True)
    kept, least = 0, 63
    for magnitude, distinct, _ in magnitudes:
        if kept + distinct > FREQUENT_WORDS:
            break
        kept, least = kept + distinct, magnitude
    rows = words.where(F.floor(F.log2("count")) >= least).toPandas().sort_values("word")
    frequent = rows["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(frequent)
    means = np.zeros(65)
    for magnitude, distinct, total in magnitudes:
        means[magnitude + 1] = total / distinct
    # A level that no word has can only be a false answer of the filter.
    means = np.where(means > 0, means, np.where(np.arange(65) > 0, 1.0, 0.0))
    return words, WordCounts(sum(r[2] for r in magnitudes), sum(r[1] for r in magnitudes), frequent[order], rows["count"].to_numpy(np.int64)[order], means)


def build_filter(docs: DataFrame, words: DataFrame, total: int) -> tuple[int, DataFrame]:
    """Number of segments, and their bits (segment, bits), from the bigrams of ``docs`` and the counted words."""
    segments = 1 + total // SEGMENT_WORDS

    def bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, encoded in pieces(batch[0]):
                yield _dealt(*np.unique(pairs(*tokens(encoded)), return_counts=True), segments)

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _dealt(batch["word"].to_numpy().view(np.uint64), batch["count"].to_numpy(), segments)

    kind = "segment bigint, keys binary, counts binary"
    dealt = docs.select(F.coalesce("text", F.lit(""))).mapInArrow(bigrams, kind).unionByName(words.mapInArrow(single, kind))
    return segments, dealt.groupBy("segment").applyInArrow(_segment, "segment bigint, bits binary").checkpoint()


def _blocks(bits: DataFrame) -> Iterator[list[int]]:
    """The segments, in blocks of BLOCK_BYTES at most."""
    block, size = [], 0
    for segment, n in sorted(bits.select("segment", F.octet_length("bits")).collect()):
        if block and size + n > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(segment)
        size += n
    yield block


#: The least and the greatest count of each level. With the least count of a pair and the greatest of its
#: first word, the words that follow another never add up to more than it occurs.
LEAST = np.concatenate([[0.0], 2.0 ** np.arange(64)])
GREATEST = 2.0 ** np.arange(65) - 1


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, others) scored with a model of ``training`` (text): one row for each row.

    Adds n_tokens, n_known (tokens seen in training), train_tokens,
    ``base_score`` (exact smoothed word counts) and ``score`` (log10 probability
    of the text under the bigram model); columns of these names are replaced.
    Null counts as empty: one token, its end. Without training texts every
    token is unseen.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    words, counts = count_words(training)
    segments, bits = build_filter(training, words, counts.total)
    exact = spark.sparkContext.broadcast(counts)
    others = [c for c in docs.columns if c not in ("text", *RESULTS)]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("own"), F.coalesce("text", F.lit("")).alias("text"), F.lit(b"").alias("levels"))
    blocks = list(_blocks(bits))
    for k, block in enumerate(blocks):
        held = {r.segment: bytes(r.bits) for r in bits.where(F.col("segment").isin(block)).toLocalIterator()}
        part = spark.sparkContext.broadcast(CountFilter(segments, held))
        rows = rows.withColumn("levels", _ask(part)("text", "levels"))
        if k < len(blocks) - 1:
            rows = rows.checkpoint()
    summed = rows.withColumn("s", _sums(exact)("text", "levels")).select(F.monotonically_increasing_id().alias("_row"), "own", "s.*")
    # The row itself goes along with the first of its rare words only.
    rare = summed.select("_row", "own", "n_tokens", "n_known", "base", "score", F.posexplode_outer("rare").alias("_at", "_rare"))
    first = F.coalesce(F.col("_at"), F.lit(0)) == 0
    narrow = rare.select("_row", F.when(first, F.struct("own", "n_tokens", "n_known", "base", "score")).alias("_own"), F.col("_rare.word").alias("word"), F.col("_rare.times").alias("times"))
    seen = F.coalesce("count", F.lit(0))
    joined = narrow.join(words, "word", "left").groupBy("_row").agg(
        F.first("_own", ignorenulls=True).alias("_own"), F.coalesce(F.sum(F.when(seen > 0, F.col("times"))), F.lit(0)).alias("_known"),
        F.coalesce(F.sum(F.col("times") * F.log10((seen + 0.5) / F.lit(counts.total + 0.5 * (counts.distinct + 1)))), F.lit(0.0)).alias("_base"))
    return joined.select(*[F.col(f"_own.own.`{c}`") for c in others], "_own.n_tokens", (F.col("_own.n_known") + F.col("_known")).alias("n_known"),
                         F.lit(counts.total).cast("long").alias("train_tokens"), (F.col("_own.base") + F.col("_base")).alias("base_score"), "_own.score")


def _ask(part):
    """Levels of every token and of every token pair, added to those that other blocks of the filter gave."""

    @F.arrow_udf("binary")
    def ask(texts: pa.Array, levels: pa.Array) -> pa.Array:
        out, before = [], levels.to_pylist()
        for first, encoded in pieces(texts):
            hashes, sizes = tokens(encoded)
            found = np.stack([part.value.levels(hashes), part.value.levels(pairs(hashes, sizes))], axis=1)
            for k, x in enumerate(np.split(found, np.cumsum(sizes)[:-1])):
                earlier = before[first + k]
                out.append((x.ravel() + np.frombuffer(earlier, np.uint8) if earlier else x).tobytes())
        return pa.array(out, pa.binary())

    return ask


def _sums(exact):
    """Sums over the tokens of each text, and its rare words, whose exact counts the workers don't have."""
    kind = "struct<n_tokens: bigint, n_known: bigint, base: double, score: double, rare: array<struct<word: bigint, times: int>>>"

    @F.arrow_udf(kind)
    def sums(texts: pa.Array, levels: pa.Array) -> pa.Array:
        counts, levels = exact.value, levels.to_pylist()
        columns: list[list] = [[], [], [], []]
        words, times, cuts = [], [], [0]
        end_level = None
        for first, encoded in pieces(texts):
            hashes, sizes = tokens(encoded)
            place = np.minimum(np.searchsorted(counts.words, hashes), len(counts.words) - 1) if len(counts.words) else np.zeros(len(hashes), int)
            known = counts.words[place] == hashes if len(counts.words) else np.zeros(len(hashes), bool)
            of = np.repeat(np.arange(len(encoded)), sizes)
            base = np.zeros(len(hashes))
            base[known] = counts.log_probability(counts.counts[place[known]])
            single, double = np.frombuffer(b"".join(levels[first : first + len(encoded)]), np.uint8).reshape(-1, 2).T
            alone = (10 ** counts.log_probability(counts.means))[single]
            seen = GREATEST[single]
            starts = np.cumsum(sizes) - sizes
            end_level = seen[starts + sizes - 1].max()
            before = np.concatenate([[end_level], seen[:-1]])
            together = np.minimum(LEAST[double], np.minimum(before, seen))
            score = np.log10((1 - BIGRAM_SHARE) * alone + BIGRAM_SHARE * np.where(before > 0, together / np.maximum(before, 1), alone))
            for column, x in zip(columns, (sizes, np.bincount(of, known, len(encoded)), np.bincount(of, base, len(encoded)), np.bincount(of, score, len(encoded)))):
                column.append(x)
            rare = np.flatnonzero(~known)
            order = rare[np.lexsort((hashes[rare], of[rare]))]
            new = np.flatnonzero(np.diff(hashes[order], prepend=0).astype(bool) | np.diff(of[order], prepend=-1).astype(bool))
            words.append(hashes[order][new].view(np.int64))
            times.append(np.diff(new, append=len(order)))
            cuts += (cuts[-1] + np.cumsum(np.bincount(of[order][new], minlength=len(encoded)))).tolist()
        joined = lambda xs, kind: pa.array(np.concatenate([np.zeros(0, kind), *xs]).astype(kind))
        rare = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.StructArray.from_arrays([joined(words, np.int64), joined(times, np.int32)], ["word", "times"]))
        return pa.StructArray.from_arrays([*map(joined, columns, (np.int64, np.int64, float, float)), rare], ["n_tokens", "n_known", "base", "score", "rare"])

    return sums


def document_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score all documents; a fifth of them is held out of the counts, to measure the model on."""
    held_out = fold("doc_id", 5) == 1
    docs = read_table(spark, source, "documents", ["doc_id", "text"]).withColumn("held_out", held_out)
    return score_texts(docs, docs.where(~held_out).select("text"))
