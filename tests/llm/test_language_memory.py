"""Telling languages apart takes room for each language at each word, not for each pair of languages."""

import tracemalloc

import numpy as np

from ledgerlake.llm import language


def test_long_texts_with_forty_languages_stay_small():
    letters = "abcdefghijklmnopqrstuvwxyz"
    rng = np.random.default_rng(3)
    names = [f"l{i:02d}" for i in range(40)]
    words = {name: ["".join(rng.choice(list(letters), 6)) for _ in range(20)] for name in names}
    model = language.fit([(name, " ".join(rng.choice(words[name], 60))) for name in names for _ in range(3)], epochs=1)
    text = " ".join(rng.choice(words["l07"], 150_000)).encode()
    tracemalloc.start()
    shares = model.shares([text])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert shares.shape == (1, 40) and shares.argmax() == 7
    assert len(text) > 1_000_000 and peak < 1 << 30
