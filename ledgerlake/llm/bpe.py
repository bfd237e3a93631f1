"""Byte-pair encoding of whole texts, and decoding of token ids.

The tokenizer file is the JSON form of the ``tokenizers`` library, of the kind
that lower-cases text, drops white space and marks the end of each word.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from ..tables import read_table
from .words import limit_batches, pieces

#: Words that an encoder remembers at least, and twice that at most.
REMEMBERED = 100_000
#: Longer words are encoded anew each time.
LONGEST_REMEMBERED = 64
#: Characters that Python's own rules for splitting and case may treat otherwise than the tokenizer's.
UNCOMMON = re.compile("[\x1c-\x1f\u0530-\u200f\u2028-\U0010ffff]")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(others)) for b in range(256)]


class Encoder:
    """Encodes and decodes texts with a tokenizer file's vocabulary and merge ranks."""

    def __init__(self, tokenizer_json: str):
        import regex

        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.word_end: str = model["end_of_word_suffix"]
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.strings = {i: s for s, i in [*self.ids.items(), *self.special.items()]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split if self.special else lambda text: [text]
        split = next(x for x in spec["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split")
        self.find_words = regex.compile(split["pattern"]["Regex"]).findall
        self.source = tokenizer_json
        self.characters = byte_characters()
        self.young: dict[str, tuple[int, ...]] = {}
        self.old: dict[str, tuple[int, ...]] = {}

    @cached_property
    def library(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.source)

    def merge(self, word: str) -> tuple[int, ...]:
        """The ids of one word.

        The symbols form a doubly linked list. A priority queue holds the
        possible merges by rank, then place; an entry whose symbols have changed
        since is stale and skipped.
        """
        symbols: list[str | None] = [self.characters[b] for b in word.encode("utf-8")]
        symbols[-1] += self.word_end
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        ranks = self.ranks
        queue = [(rank, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := ranks.get(pair)) is not None]
        heapq.heapify(queue)
        while queue:
            _, i, (left, right) = heapq.heappop(queue)
            j = after[i]
            if j >= n or symbols[i] != left or symbols[j] != right:
                continue
            symbols[i], symbols[j] = left + right, None
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (rank := ranks.get(pair := (symbols[i], symbols[k]))) is not None:
                    heapq.heappush(queue, (rank, i, pair))
            if (h := before[i]) >= 0 and (rank := ranks.get(pair := (symbols[h], symbols[i]))) is not None:
                heapq.heappush(queue, (rank, h, pair))
        return tuple(self.ids[s] for s in symbols if s is not None)

    def remembered(self, word: str) -> tuple[int, ...] | None:
        found = self.old.get(word)
        if found is not None:
            self.remember(word, found)
        return found

    def remember(self, word: str, ids: tuple[int, ...]) -> None:
        if len(word) <= LONGEST_REMEMBERED:
            self.young[word] = ids
            if len(self.young) >= REMEMBERED:
                self.young, self.old = {}, self.young

    def encode_chunk(self, chunk: str) -> tuple[int, ...]:
        """The ids of lower-case text without white space."""
        words = self.find_words(chunk)
        ids: list[int] = []
        for word in words:
            found = self.young.get(word) or self.remembered(word)
            if found is None:
                found = self.merge(word)
                if len(words) > 1:
                    self.remember(word, found)
            ids.extend(found)
        self.remember(chunk, tuple(ids))
        return tuple(ids)

    def encode_word(self, word: str) -> tuple[int, ...]:
        """The ids of a word that the tokenizer itself has split off."""
        ids = self.merge(word)
        self.remember(word, ids)
        return ids

    def chunks(self, text: str) -> tuple[list[str], Callable[[str], tuple[int, ...]]]:
        """Normalised text in pieces that no token spans, and what encodes such a piece."""
        if UNCOMMON.search(text):
            plain = self.library.normalizer.normalize_str(text)
            return [plain[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(plain)], self.encode_word
        # str.lower() would write a sigma that ends a word in its final form; the tokenizer doesn't.
        return unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower().split(), self.encode_chunk

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for part in self.split_special(text):
            if part in self.special:
                ids.append(self.special[part])
                continue
            young = self.young
            chunks, encode = self.chunks(part)
            for chunk in chunks:
                found = young.get(chunk)
                if found is None:
                    found = self.remembered(chunk) or encode(chunk)
                    young = self.young
                ids.extend(found)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The vocabulary strings of the ids, joined as this kind of tokenizer joins them: by a space."""
        return " ".join(map(self.strings.__getitem__, ids))


_encoders: dict[int, Encoder] = {}


def _encoder(tokenizer_json: str) -> Encoder:
    """One encoder for each Python worker, so that what it remembers outlives a task."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(tokenizer_json)
    return _encoders[key]


def read_tokenizer(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The text of a tokenizer file; by default that of the given name in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def tokenize_documents(docs: DataFrame, tokenizer_json: str | None = None) -> DataFrame:
    """``docs`` with the columns ``token_ids``, ``n_tokens`` and ``decoded_text``; columns of these names are replaced.

    ``decoded_text`` is what the ids decode to. A null text counts as empty; an
    empty text has no ids and decodes to an empty text. The strings of special
    tokens in a text become those tokens.
    """
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json or read_tokenizer())
    docs = docs.drop("token_ids", "n_tokens", "decoded_text")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for first, run in pieces(batch["text"]):
                ids = [encoder.encode(text.decode("utf-8")) for text in run]
                rows = batch.slice(first, len(run))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(ids, pa.list_(pa.int32())), pa.array(map(len, ids), pa.int64()), pa.array(map(encoder.decode, ids), pa.string())],
                    [*rows.schema.names, "token_ids", "n_tokens", "decoded_text"])

    schema = StructType([*docs.schema, StructField("token_ids", ArrayType(IntegerType())), StructField("n_tokens", LongType()), StructField("decoded_text", StringType())])
    return docs.mapInArrow(tokenize, schema)


def token_digests(spark: SparkSession, source: str) -> DataFrame:
    """Per document its number of tokens and digests of its ids and of the decoded text, to compare tokenizers by."""
    tokens = tokenize_documents(read_table(spark, source, "documents", ["doc_id", "text"]))
    return tokens.select(
        "doc_id", "n_tokens", F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"))
