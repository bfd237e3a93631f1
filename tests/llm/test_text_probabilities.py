"""Scores of the bigram model are probabilities: those of different texts never add up to more than 1. The words are made up."""

from itertools import product

import numpy as np

from ledgerlake.llm import ngram_model


def test_probabilities_of_all_short_texts(spark):
    words = [f"w{i}" for i in range(12)]
    rng = np.random.default_rng(4)
    weights = 1 / np.arange(1, 13) ** 1.5
    training = [" ".join(rng.choice(words, rng.integers(0, 3), p=weights / weights.sum())) for _ in range(700)]
    texts = ["", *words, *map(" ".join, product(words, repeat=2))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    scored = ngram_model.score_texts(docs, spark.createDataFrame([(t,) for t in training], "text string")).collect()
    probability = {texts[r.doc_id]: 10 ** r.score for r in scored}
    assert 0.7 < sum(probability.values()) <= 1
    # The pair that was seen most is likelier than one of the rarest words.
    assert probability["w0 w0"] > probability["w11 w11"]
