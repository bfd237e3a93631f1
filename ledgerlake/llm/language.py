"""Language of documents and of the words in them, by a linear-chain conditional random field.

Each word gets a weight per language from its affixes, its letter n-grams and a
lexicon; learned transitions say how likely text switches language from one
word to the next. Forward-backward turns both into a probability for every
word, so mixed documents get the share that each language has.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .samples import fold, sample
from .words import ALPHABETIC, Words, limit_batches, pieces

#: Labelled documents of each language to learn from, at most about, and the characters taken from each.
SAMPLE, PASSAGE_CHARS = 600, 600
#: Hashed features of one kind (a power of two), and the times that a lexicon word must occur in the sample.
TABLE, LEAST_SEEN = 1 << 14, 3
UNDETERMINED = "und"
LETTER = re.compile(r"[^\W\d_]")
_PREFIXES, _SUFFIXES = (2, 3, 4), (1, 2, 3, 4)
_KINDS = 1 + len(_PREFIXES) + len(_SUFFIXES)


def _rows(places: list[np.ndarray], kind: int) -> np.ndarray:
    """Rows of the weight table for strings of bytes, given place by place."""
    h = np.full(len(places[0]), kind + 1, dtype=np.uint32)
    for x in places:
        h = (h ^ x) * np.uint32(0x9E3779B1)
        h ^= h >> np.uint32(15)
    return (h & np.uint32(TABLE - 1)).astype(np.int64) + kind * TABLE


class Features:
    """Rows of the weight table for some words: one for each affix, and one for each letter with its neighbours."""

    def __init__(self, words: Words):
        data, first, last = words.data, words.starts, words.ends - 1
        inside = np.flatnonzero(data != 32)
        self.ngrams = _rows([data[inside - 1], data[inside], data[inside + 1]], 0)
        lengths = words.ends - words.starts
        self.ngram_starts = np.cumsum(lengths) - lengths
        self.lengths = lengths
        self.affixes = [_rows([data[np.minimum(first + k, words.ends)] for k in range(n)], 1 + i) for i, n in enumerate(_PREFIXES)]
        self.affixes += [_rows([data[np.maximum(last - k, first - 1)] for k in range(n)], 1 + len(_PREFIXES) + i) for i, n in enumerate(_SUFFIXES)]


def _chains(first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each chain of words, longest first."""
    lengths = np.diff(first, append=n)
    order = np.argsort(-lengths, kind="stable")
    return first[order], lengths[order]


def word_probabilities(weights: np.ndarray, transitions: np.ndarray, first: np.ndarray, count_moves: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Forward-backward over all chains at once: probabilities per word and language.

    Learning also needs the expected transitions (``count_moves``), which take room for every pair of languages at every word.
    """
    n, languages = weights.shape
    local = np.exp(weights - weights.max(axis=1, keepdims=True))
    step = np.exp(transitions - transitions.max())
    starts, lengths = _chains(first, n)
    forward, backward = local / local.sum(axis=1, keepdims=True), np.ones((n, languages))
    active = np.searchsorted(-lengths, -np.arange(1, lengths[0]), side="left") if n else []
    for t, k in enumerate(active, 1):
        at = starts[:k] + t
        x = (forward[at - 1] @ step) * local[at]
        forward[at] = x / x.sum(axis=1, keepdims=True)
    for t, k in reversed(list(enumerate(active, 1))):
        at = starts[:k] + t
        x = (local[at] * backward[at]) @ step.T
        backward[at - 1] = x / x.sum(axis=1, keepdims=True)
    found = forward * backward
    found /= found.sum(axis=1, keepdims=True)
    if not count_moves:
        return found, None
    follows = np.ones(n, dtype=bool)
    follows[first] = False
    at = np.flatnonzero(follows)
    pairs = forward[at - 1][:, :, None] * step * (local[at] * backward[at])[:, None, :]
    return found, (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray
    lexicon: np.ndarray
    lexicon_weights: np.ndarray
    transitions: np.ndarray

    def lexicon_rows(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        place = np.minimum(np.searchsorted(self.lexicon, words.hashes), len(self.lexicon) - 1)
        return place, self.lexicon[place] == words.hashes

    def weights(self, words: Words, features: Features) -> np.ndarray:
        total = np.add.reduceat(self.table[features.ngrams], features.ngram_starts) / features.lengths[:, None]
        for rows in features.affixes:
            total += self.table[rows]
        place, known = self.lexicon_rows(words)
        return total + self.lexicon_weights[place] * known[:, None]

    def shares(self, encoded: list[bytes]) -> np.ndarray:
        """For each text the mean probability of each language over its words. Each line is a chain."""
        words = Words(encoded, ALPHABETIC)
        out = np.zeros((len(encoded), len(self.languages)))
        if len(words.hashes):
            breaks = np.flatnonzero(np.frombuffer(b" ".join(encoded), dtype=np.uint8) == 10)
            texts = words.texts_of_words()
            new = np.diff(texts + np.searchsorted(breaks, words.starts), prepend=-1) != 0
            found, _ = word_probabilities(self.weights(words, Features(words)), self.transitions, np.flatnonzero(new))
            for k in range(len(self.languages)):
                out[:, k] = np.bincount(texts, found[:, k], len(encoded))
            out /= np.maximum(out.sum(axis=1, keepdims=True), 1e-12)
        return out


def fit(passages: list[tuple[str, str]], epochs: int = 4, rate: float = 0.3, seed: int = 7) -> LanguageModel:
    """Learn from (language, text) passages, which are cut up and mixed into lines that switch language."""
    rng = np.random.default_rng(seed)
    languages = sorted({language for language, _ in passages})
    parts = []
    for language, text in passages:
        words = text.lower().encode("utf-8", "surrogatepass").translate(ALPHABETIC).split()
        while words:
            n = int(rng.integers(4, 25))
            parts.append((languages.index(language), words[:n]))
            words = words[n:]
    parts = [parts[i] for i in rng.permutation(len(parts))]
    every = Words([w for _, ws in parts for w in ws] or [b"-"], ALPHABETIC)
    lexicon, counts = np.unique(every.hashes, return_counts=True)
    lexicon = lexicon[counts >= LEAST_SEEN] if (counts >= LEAST_SEEN).any() else np.zeros(1, np.uint64)
    n = len(languages)
    model = LanguageModel(languages, np.zeros((_KINDS * TABLE, n), np.float32), lexicon, np.zeros((len(lexicon), n), np.float32), np.zeros((n, n)))
    squares = [np.full(x.shape, 1e-6) for x in (model.table, model.lexicon_weights, model.transitions)]
    lines = [parts[i : i + 3] for i in range(0, len(parts), 3)]
    for _ in range(epochs):
        for at in range(0, len(lines), 250):
            batch = lines[at : at + 250]
            words = Words([b" ".join(w for _, ws in line for w in ws) for line in batch], ALPHABETIC)
            truth = np.array([language for line in batch for language, ws in line for _ in ws])
            features = Features(words)
            first = words.bounds[:-1]
            found, moves = word_probabilities(model.weights(words, features), model.transitions, first, count_moves=True)
            slope = np.eye(n)[truth] - found
            seen = np.zeros((n, n))
            inner = np.setdiff1d(np.arange(1, len(truth)), first)
            np.add.at(seen, (truth[inner - 1], truth[inner]), 1)
            place, known = model.lexicon_rows(words)
            rows = np.concatenate([features.ngrams, *features.affixes])
            slopes = np.concatenate([np.repeat(slope / features.lengths[:, None], features.lengths, axis=0), *[slope] * len(features.affixes)])
            up = lambda index, values, size: np.stack([np.bincount(index, values[:, k], size) for k in range(n)], axis=1)
            for x, gradient, square in zip((model.table, model.lexicon_weights, model.transitions),
                                           (up(rows, slopes, len(model.table)), up(place[known], slope[known], len(lexicon)), seen - moves), squares):
                square += gradient**2
                x += rate * gradient / np.sqrt(square)
    return model


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learn from a bounded sample of ``docs`` (doc_id, text, lang): one passage, from anywhere in the text, of each."""
    labelled = docs.where("lang is not null and length(text) > 0")
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(1))).cast("int") + 1
    chosen = sample(labelled, SAMPLE, "lang").select("lang", F.col("text").substr(start, F.lit(PASSAGE_CHARS)))
    return fit(sorted(tuple(r) for r in chosen.toLocalIterator()))


def identify_language(text: Column, spark: SparkSession, model: LanguageModel) -> Column:
    """A struct for each text: ``lang``, its ``score`` (mean probability over the words) and the ``shares`` of all languages.

    A text without a letter, null included, is ``und`` with score 0.
    """
    limit_batches(spark)
    shared = spark.sparkContext.broadcast(model)
    kind = "struct<lang: string, score: double, shares: map<string, double>>"

    @F.arrow_udf(kind)
    def identify(texts: pa.Array) -> pa.Array:
        model, rows = shared.value, []
        for _, encoded in pieces(texts):
            lowered = [x.decode("utf-8").lower() for x in encoded]
            shares = model.shares([x.encode("utf-8") for x in lowered]).tolist() if model.languages else [[]] * len(lowered)
            for text, share in zip(lowered, shares):
                if not share or sum(share) < 0.5 or not LETTER.search(text):
                    rows.append({"lang": UNDETERMINED, "score": 0.0, "shares": []})
                else:
                    best = max(range(len(share)), key=share.__getitem__)
                    rows.append({"lang": model.languages[best], "score": min(share[best], 1.0), "shares": list(zip(model.languages, share))})
        return pa.array(rows, pa.struct([("lang", pa.string()), ("score", pa.float64()), ("shares", pa.map_(pa.string(), pa.float64()))]))

    return identify(F.coalesce(text, F.lit("")))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """The language of all documents; a quarter of them is held out of learning, to measure the result on."""
    held_out = fold("doc_id", 4) == 2
    docs = read_table(spark, source, "documents", ["doc_id", "text", "lang"])
    model = fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify_language(F.col("text"), spark, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.shares")
