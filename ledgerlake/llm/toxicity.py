"""Toxicity scores from positive and unlabelled text.

Moderators confirm toxic documents; the rest of the corpus is unlabelled and
holds toxic text too. The classifier is fitted with the non-negative risk of
positive-unlabelled learning: the unlabelled part stands for clean text after
the share that toxic documents have in it is taken off, and that difference
may not fall below zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .samples import fold, sample
from .words import ALPHABETIC, Words, limit_batches, pieces

#: Documents that the classifier is fitted on, at most about: confirmed toxic ones, and unlabelled ones.
TOXIC_SAMPLE, UNLABELLED_SAMPLE = 4_000, 8_000
#: Longer texts are scored whole but not fitted on.
LONGEST_SAMPLED = 50_000
#: A word becomes a feature if this share of the toxic documents of the sample has it, at least so many,
#: and its share there differs from that in the others by so many standard errors.
LEAST_SHARE, LEAST_DOCUMENTS, LEAST_DIFFERENCE = 0.02, 5, 5
#: From this score on a document counts as toxic.
TOXIC = 0.7


@dataclass
class ToxicWords:
    """A linear classifier over the words that a text contains; sorted word hashes and their weights."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, encoded: list[bytes]) -> np.ndarray:
        words = Words(encoded, ALPHABETIC)
        total = np.full(len(encoded), self.bias)
        if len(self.hashes):
            place = np.minimum(np.searchsorted(self.hashes, words.hashes), len(self.hashes) - 1)
            known = self.hashes[place] == words.hashes
            pairs = np.unique(words.texts_of_words()[known] * len(self.hashes) + place[known])
            total += np.bincount(pairs // len(self.hashes), self.weights[pairs % len(self.hashes)], len(encoded))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def telling_words(toxic: list[np.ndarray], unlabelled: list[np.ndarray]) -> np.ndarray:
    """Sorted hashes of the words whose share among the toxic documents differs clearly from that among the unlabelled."""
    flat = np.concatenate([np.zeros(0, np.uint64), *toxic, *unlabelled])
    hashes, codes = np.unique(flat, return_inverse=True)
    n_toxic = sum(map(len, toxic))
    inside, outside = np.bincount(codes[:n_toxic], minlength=len(hashes)), np.bincount(codes[n_toxic:], minlength=len(hashes))
    n, m = max(len(toxic), 1), max(len(unlabelled), 1)
    both = (inside + outside + 1) / (n + m + 2)
    difference = (inside / n - outside / m) / np.sqrt(both * (1 - both) * (1 / n + 1 / m))
    return hashes[(inside >= max(LEAST_DOCUMENTS, LEAST_SHARE * n)) & (np.abs(difference) >= LEAST_DIFFERENCE)]


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 500, rate: float = 0.5, penalty: float = 1e-5) -> ToxicWords:
    """Fit on the distinct word hashes of each document by proximal gradient steps (Adagrad, L1 penalty).

    With l the logistic loss, P the toxic and U the unlabelled documents, the
    risk is  prior * P[l(z)] + max(0, U[l(-z)] - prior * P[l(-z)]).
    """
    documents = [*toxic, *unlabelled]
    hashes = telling_words(toxic, unlabelled)
    if not toxic or not unlabelled or not len(hashes):
        return ToxicWords(hashes[:0], np.zeros(0), float(np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))))
    owner = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    flat = np.concatenate(documents)
    place = np.minimum(np.searchsorted(hashes, flat), len(hashes) - 1)
    known = hashes[place] == flat
    owner, place = owner[known], place[known]
    is_toxic = np.arange(len(documents)) < len(toxic)
    share = np.where(is_toxic, 1 / len(toxic), 1 / len(unlabelled))
    weights, bias = np.zeros(len(hashes)), np.log(prior / (1 - prior))
    squares, bias_square = np.full(len(hashes), 1e-8), 1e-8
    for _ in range(steps):
        z = np.clip(np.bincount(owner, weights[place], len(documents)) + bias, -30, 30)
        p = 1 / (1 + np.exp(-z))
        as_clean = np.logaddexp(0, z) * share
        clean_risk = as_clean[~is_toxic].sum() - prior * as_clean[is_toxic].sum()
        clean_slope = np.where(is_toxic, -prior, 1) * p * share
        slope = clean_slope + np.where(is_toxic, prior * (p - 1) * share, 0) if clean_risk >= 0 else -clean_slope
        gradient = np.bincount(place, slope[owner], len(hashes))
        squares += gradient**2
        bias_square += slope.sum() ** 2
        step = rate / np.sqrt(squares)
        weights -= step * gradient
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * penalty, 0)
        bias -= rate * slope.sum() / np.sqrt(bias_square)
    used = weights != 0
    return ToxicWords(hashes[used], weights[used], float(bias))


def _distinct_words(texts: pa.Array) -> pa.Array:
    out = []
    for _, encoded in pieces(texts):
        words = Words(encoded, ALPHABETIC)
        out += [np.unique(words.hashes[a:b]).view(np.int64) for a, b in zip(words.bounds, words.bounds[1:])]
    return pa.array(out, pa.list_(pa.int64()))


def fit_toxicity(docs: DataFrame, labels: DataFrame, prior: float | None = None) -> ToxicWords:
    """Fit on documents that ``labels`` (doc_id, toxic) marks as toxic and on unlabelled ones.

    ``prior``: the share of toxic documents; by default that among the labels.
    Without toxic labels, every document gets the same low score.
    """
    limit_batches(docs.sparkSession)
    marks = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    n, toxic = marks.agg(F.count("*"), F.sum("toxic")).first()
    texts = docs.where(F.length("text") <= LONGEST_SAMPLED)
    found = F.arrow_udf(_distinct_words, "array<bigint>")("text").alias("words")
    chosen = sample(marks.where("toxic = 1").select("doc_id"), TOXIC_SAMPLE)
    take = lambda rows: [np.array(r[0], dtype=np.int64).view(np.uint64) for r in rows.select(found).toLocalIterator()]
    return fit(take(texts.join(F.broadcast(chosen), "doc_id")), take(sample(texts, UNLABELLED_SAMPLE)),
               prior if prior is not None else min(max((toxic or 0) / max(n, 1), 1e-3), 0.5))


def toxicity_score(text: Column, spark: SparkSession, model: ToxicWords) -> Column:
    """A score from 0 to 1 for each text; null and empty texts get that of a text without known words."""
    limit_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(shared.value.scores(encoded) for _, encoded in pieces(texts))]))

    return score(F.coalesce(text, F.lit("")))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = TOXIC) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more."""
    model = fit_toxicity(docs, labels)
    return docs.where(toxicity_score(F.col("text"), docs.sparkSession, model) < threshold)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score all documents; a third of them is held out of fitting, to measure the scores on."""
    held_out = fold("doc_id", 3) == 1
    docs = read_table(spark, source, "documents", ["doc_id", "text"])
    labels = read_table(spark, source, "labels", ["doc_id", "toxic"])
    model = fit_toxicity(docs.where(~held_out), labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), spark, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC).cast("int")))
