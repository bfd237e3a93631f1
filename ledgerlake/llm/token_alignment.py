"""Which tokens of two tokenizers stand for the same text, in each document and over all documents.

Two tokens of a text are linked if they end at the same byte. One of them is
then the end of the other, so the two vocabularies alone say which pairs can
ever be linked. A minimal perfect hash numbers these pairs without gaps, and a
count of each is a vector of fixed length, however many documents there are.

1. Every task adds up such a vector over its documents; the vectors are summed
   in a tree.
2. The documents are aligned again, now looking up the count of each link.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .bpe import byte_characters, read_tokenizer
from .token_counts import read_model
from .words import limit_batches, mixed, pieces

#: Characters of aligned text that a worker remembers before it begins anew.
REMEMBERED_CHARS = 4 << 20
#: Counts are summed in slices of this length. Each level of the tree adds up those of FAN_IN tasks.
SLICE, FAN_IN, LEVELS = 8192, 64, 3

#: Text from a space to the next one that follows a character other than white space.
#: Neither tokenizer has tokens that reach over such a place.
CHUNK = re.compile(r" [^ ]*(?:(?<=\s) [^ ]*)*")
OVER_SPACE = re.compile("[^▁]▁")
#: Chunks of Latin text that end in a character other than white space, so that they can be encoded as one text.
COMMON = re.compile(r"[\x00-\u024f]{1,64}(?<!\s)")
#: How byte-level tokenizers split text.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


class PairNumbers:
    """A minimal perfect hash: numbers 0 .. n - 1 for n distinct keys.

    Each level is a row of bits, and a key is numbered at the first level where
    no other key has its bit; its number is the number of bits set before it.
    The keys are kept in that order, to tell keys that are none of them.
    """

    def __init__(self, keys: np.ndarray):
        self.sizes: list[int] = []
        levels, left = [], np.unique(keys)
        while len(left):
            self.sizes.append(2 * len(left))
            places = self.place(left, len(self.sizes) - 1)
            alone = np.bincount(places, minlength=self.sizes[-1]) == 1
            levels.append(alone)
            left = left[~alone[places]]
        self.bits = levels
        before = np.cumsum([0, *(bits.sum() for bits in levels)])
        self.ranks = [(np.cumsum(bits) - 1 + n).astype(np.int32) for bits, n in zip(levels, before)]
        self.keys = np.zeros(before[-1], dtype=np.uint64)
        self.keys[self.find(np.unique(keys))] = np.unique(keys)

    def place(self, keys: np.ndarray, level: int) -> np.ndarray:
        return (mixed(keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) & 0xFFFFFFFFFFFFFFFF)) % np.uint64(self.sizes[level])).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """A number for each key; for others than those given, any number or -1."""
        found = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.bits, self.ranks)):
            places = self.place(keys[left], level)
            here = bits[places]
            found[left[here]] = ranks[places[here]]
            left = left[~here]
        return found

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key. All of them must be among those given."""
        found = self.find(keys)
        if not np.array_equal(self.keys[found], keys):
            raise KeyError("a pair of tokens that end together, but neither is the end of the other")
        return found


def pair_keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64)


class Tokenizers:
    """A byte-level tokenizer (A, a JSON file) and a sentencepiece model (B), and the bytes of their tokens.

    The file's own library is slow on short strings. Where tokens are ranked by
    their ids, tiktoken gives the same ids for common text in a fraction of the time.
    """

    def __init__(self, json_a: str, model_b: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(json_a), SentencePieceProcessor(model_proto=model_b)
        self.a.encode_special_tokens = True
        value = {character: byte for byte, character in enumerate(byte_characters())}
        special = {token.content for token in self.a.get_added_tokens_decoder().values()}
        vocabulary = {token: i for token, i in self.a.get_vocab().items() if token not in special}
        self.bytes_a = {i: bytes(map(value.__getitem__, token)) for token, i in vocabulary.items()}
        merged = [vocabulary["".join(pair)] for pair in json.loads(json_a)["model"]["merges"]]
        self.ranked = merged == sorted(merged)
        self.fast_a = Encoding("a", pat_str=PATTERN, mergeable_ranks={token: i for i, token in self.bytes_a.items()}, special_tokens={})
        pieces_b = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.bytes_b = {i: bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(pieces_b) if not self.b.is_control(i) and not self.b.is_unknown(i)}
        self.lengths_a, self.lengths_b = (np.array([len(spelt.get(i, b"")) for i in range(max(spelt) + 1)]) for spelt in (self.bytes_a, self.bytes_b))
        self.splits = not any(map(OVER_SPACE.search, pieces_b))
        self.space = self.b.piece_to_id("▁")

    def is_rare(self, chunk: str) -> bool:
        return not (self.ranked and COMMON.fullmatch(chunk))

    def encode_a(self, chunks: list[str]) -> np.ndarray:
        """The ids of all chunks, one after the other; the rare ones must come last."""
        common = bisect_left(chunks, True, key=self.is_rare)
        ids = self.fast_a.encode_ordinary("".join(chunks[:common]))
        rare = self.a.encode_batch_fast(chunks[common:], add_special_tokens=False)
        return np.array([*ids, *chain.from_iterable(x.ids for x in rare)], dtype=np.int64)

    def encode_b(self, chunks: list[str]) -> list[list[int]]:
        """The ids of each chunk. B adds the first space by itself, but not to an empty text."""
        return [ids or [self.space] for ids in self.b.encode([chunk[1:] for chunk in chunks], num_threads=1)]

    def spell_b(self, ids: list[list[int]], chunks: list[str]) -> bool:
        return b"".join(map(self.bytes_b.get, chain.from_iterable(ids), repeat(b""))) == "".join(chunks).encode()

    def possible_pairs(self) -> np.ndarray:
        """The keys of all pairs of which one token is the end of the other."""
        pairs = set()
        for left, right, a_first in ((self.bytes_a, self.bytes_b, True), (self.bytes_b, self.bytes_a, False)):
            ids: dict[bytes, list[int]] = {}
            for i, token in right.items():
                ids.setdefault(token, []).append(i)
            for i, token in left.items():
                for start in range(len(token)):
                    for j in ids.get(token[start:], ()):
                        pairs.add((i, j) if a_first else (j, i))
        a, b = np.array(sorted(pairs), dtype=np.int64).reshape(-1, 2).T
        return pair_keys(a, b)


def joined(values: pa.Array, ends: np.ndarray, separator: str) -> pa.Array:
    """Runs of strings that end at the given places, each as one string."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), values), separator)


class Aligner:
    """Aligns texts chunk by chunk, and remembers each chunk by its place in the columns below."""

    def __init__(self, json_a: str, model_b: bytes, numbers: PairNumbers):
        self.tokenizers, self.numbers = Tokenizers(json_a, model_b), numbers
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.chars = 0
        self.groups: list[str] = []
        #: Chunks that the tokens of one side don't spell; their texts aren't aligned.
        self.wrong: set[int] = set()
        #: Tokens of A, tokens of B and links of each chunk, and the numbers of all links in order.
        self.sizes = np.zeros((0, 3), dtype=np.int64)
        self.links = np.zeros(0, dtype=np.int64)

    def learn(self, chunks: list[str]) -> None:
        """Align chunks, all of them as one sequence of tokens: each begins with a space, and both sides end where it ends."""
        t = self.tokenizers
        written = chunks = sorted(chunks, key=t.is_rare)
        lengths = np.fromiter(map(len, map(str.encode, chunks)), dtype=np.int64, count=len(chunks))
        ids_b = t.encode_b(chunks)
        if not t.spell_b(ids_b, chunks):
            for k, chunk in enumerate(chunks):
                if not t.spell_b(ids_b[k : k + 1], [chunk]):
                    # Its text gets no tokens, so any chunk will do in its place.
                    self.wrong.add(len(self.places) + k)
                    written = [*written[:k], " ", *written[k + 1 :]]
                    ids_b[k], lengths[k] = [t.space], 1
        a = t.encode_a(written)
        n_b = np.fromiter(map(len, ids_b), dtype=np.int64, count=len(chunks))
        b = np.fromiter(chain.from_iterable(ids_b), dtype=np.int64, count=n_b.sum())
        ends_a = np.cumsum(t.lengths_a[a])
        n_a = np.diff(np.searchsorted(ends_a, np.cumsum(lengths), "right"), prepend=0)
        _, last_a, last_b = np.intersect1d(ends_a, np.cumsum(t.lengths_b[b]), assume_unique=True, return_indices=True)
        groups = pc.binary_join_element_wise(joined(pa.array(a).cast(pa.string()), last_a + 1, ","), joined(pa.array(b).cast(pa.string()), last_b + 1, ","), "|")
        ends = np.searchsorted(last_a, np.cumsum(n_a))
        self.groups += joined(groups, ends, ";").to_pylist()
        self.sizes = np.concatenate([self.sizes, np.stack([n_a, n_b, np.diff(ends, prepend=0)], axis=1)])
        self.links = np.concatenate([self.links, self.numbers.numbers(pair_keys(a[last_a], b[last_b]))])
        self.places.update(zip(chunks, range(len(self.places), len(self.places) + len(chunks))))
        self.chars += sum(map(len, chunks))

    def chunks_of(self, texts: list[bytes]) -> tuple[list[int], np.ndarray]:
        """The chunks of all texts, by place, and how many each text has. Empty texts and those with a wrong chunk have none."""
        if self.chars > REMEMBERED_CHARS:
            self.forget()
        spaced = [" " + text.decode() if text else "" for text in texts]
        split = [CHUNK.findall(text) if self.tokenizers.splits else [text] if text else [] for text in spaced]
        if new := list(dict.fromkeys(chunk for chunks in split for chunk in chunks if chunk not in self.places)):
            self.learn(new)
        found = [list(map(self.places.__getitem__, chunks)) for chunks in split]
        if self.wrong:
            found = [[] if self.wrong.intersection(places) else places for places in found]
        return [place for places in found for place in places], np.array([len(places) for places in found], dtype=np.int64)

    def add_links(self, texts: list[bytes], total: np.ndarray) -> None:
        """Count the links of the texts in ``total``."""
        places, _ = self.chunks_of(texts)
        times = np.bincount(np.array(places, dtype=np.int64), minlength=len(self.sizes))
        total += np.bincount(self.links, np.repeat(times, self.sizes[:, 2]), len(total)).astype(np.int64)

    def describe(self, texts: list[bytes], counts: np.ndarray, best: np.ndarray) -> tuple[np.ndarray, list[str]]:
        """Per text the numbers named in COUNTS, and its groups."""
        places, lengths = self.chunks_of(texts)
        links = sums(np.stack([np.ones_like(self.links), best[self.links], counts[self.links]], axis=1), self.sizes[:, 2])
        chunks = np.concatenate([self.sizes, links], axis=1)
        ends = np.cumsum(lengths)
        groups = [";".join([self.groups[place] for place in places[end - n : end]]) for n, end in zip(lengths, ends)]
        return sums(chunks[np.array(places, dtype=np.int64)], lengths), groups


def sums(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums over runs of rows of the given lengths."""
    total = np.concatenate([np.zeros((1, rows.shape[1]), dtype=np.int64), np.cumsum(rows, axis=0)])
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]


_aligners: dict[int, Aligner] = {}


def _aligner(tokenizers: tuple[str, bytes, PairNumbers]) -> Aligner:
    """One aligner for each Python worker, so that the second pass finds what the first one remembered."""
    key = hash(tokenizers[:2])
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(*tokenizers)
    return _aligners[key]


def _add(group: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(counts.as_py(), dtype=np.int64) for counts in group["counts"])
    return pa.table({"task": group["task"][:1], "slice": group["slice"][:1], "counts": pa.array([total.tobytes()], pa.binary())})


def count_links(texts: DataFrame, shared, n: int) -> np.ndarray:
    """How often each of the ``n`` pairs is linked in the column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n, dtype=np.int64)
        for batch in batches:
            for _, run in pieces(batch[0]):
                _aligner(shared.value).add_links(run, total)
        parts = [(k, total[k : k + SLICE]) for k in range(0, n, SLICE)]
        used = [(k, part.tobytes()) for k, part in parts if part.any()]
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in used], kind) for i, kind in enumerate((pa.int64(), pa.binary()))], ["slice", "counts"])

    vectors = texts.mapInArrow(count, "slice bigint, counts binary").withColumn("task", F.spark_partition_id())
    for _ in range(LEVELS):
        vectors = vectors.withColumn("task", F.floor(F.col("task") / FAN_IN)).groupBy("task", "slice").applyInArrow(_add, "task bigint, slice bigint, counts binary")
    total = np.zeros(n, dtype=np.int64)
    for _, k, counts in vectors.collect():
        total[k : k + SLICE] += np.frombuffer(counts, dtype=np.int64)
    return total


def align_tokens(docs: DataFrame, json_a: str | None = None, model_b: bytes | None = None) -> DataFrame:
    """``docs`` with the columns n_a, n_b, n_groups, n_links, n_best, count_sum and groups; columns of these names are replaced.

    A is a byte-level tokenizer and encodes a space and the text; B adds that
    space itself. Where tokens of both end, the tokens are cut into ``groups``,
    written ``a1,a2|b1;a3|b2``. A group's last tokens are linked. ``n_best`` links
    are the most frequent one of their B token over all documents, or as
    frequent as that; ``count_sum`` adds up how often each link occurs over all.
    Texts that are null or empty, or that the tokens of either side don't spell,
    have no tokens and no groups.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    json_a, model_b = json_a or read_tokenizer(name="byte_bpe_50k.json"), model_b or read_model()
    numbers = PairNumbers(Tokenizers(json_a, model_b).possible_pairs())
    shared = spark.sparkContext.broadcast((json_a, model_b, numbers))
    docs = docs.drop(*COUNTS, "groups")
    text = F.coalesce("text", F.lit(""))
    counts = count_links(docs.select(text), shared, len(numbers.keys))
    token_b = (numbers.keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    highest = np.zeros(token_b.max(initial=0) + 1, dtype=np.int64)
    np.maximum.at(highest, token_b, counts)
    found = spark.sparkContext.broadcast((counts, (counts == highest[token_b]).astype(np.int64)))

    @F.arrow_udf(f"struct<{', '.join(f'{c}: bigint' for c in COUNTS)}, groups: string>")
    def describe(texts: pa.Array) -> pa.Array:
        rows, groups = [np.zeros((0, len(COUNTS)), dtype=np.int64)], []
        for _, run in pieces(texts):
            numbers, written = _aligner(shared.value).describe(run, *found.value)
            rows.append(numbers)
            groups += written
        return pa.StructArray.from_arrays([*map(pa.array, np.concatenate(rows).T.copy()), pa.array(groups, pa.string())], [*COUNTS, "groups"])

    own = [F.col(f"`{c}`") for c in docs.columns]
    return docs.select(*own, describe(text).alias("_aligned")).select(*own, "_aligned.*")


def document_alignments(spark: SparkSession, source: str) -> DataFrame:
    """Align the tokens of all documents; the groups of each are given as a digest, to compare tokenizers by."""
    aligned = align_tokens(read_table(spark, source, "documents", ["doc_id", "text"]))
    return aligned.select("doc_id", *COUNTS, F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
