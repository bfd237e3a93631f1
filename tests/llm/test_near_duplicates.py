"""Near duplicates against a plain version that compares every pair of texts. All texts are made up."""

import re

import numpy as np
import pytest

from ledgerlake.llm import near_duplicates

SCHEMA = "doc_id bigint, text string, dropped string"  # "dropped" clashes with a name that the search uses


def shingles(text):
    words = re.findall("[^\\x20\\x09-\\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def plain_components(rows):
    """(component, number of shingles) for each (doc_id, text)."""
    sets = [shingles(text) for _, text in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                label = [label[j] if x == label[i] else x for x in label]
    return [(min(rows[j][0] for j in range(len(rows)) if label[j] == label[i]), len(sets[i])) for i in range(len(rows))]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(8)
    texts = []
    for family in range(12):
        base = [f"w{x}" for x in rng.integers(0, 300, rng.integers(3, 120))]
        for _ in range(rng.integers(1, 12)):
            copy = list(base)
            for place in rng.integers(0, len(base), rng.integers(0, 5)):
                copy[place] = f"new{rng.integers(0, 10**6)}"
            texts.append(" ".join(copy))
            base = copy if family % 2 else base
    ids = rng.permutation(len(texts)) * 7 + 2**62 + 11  # beyond what a double holds exactly
    return [*zip(ids.tolist(), texts), (1, None), (2, ""), (3, " \n")]


def test_groups_equal_a_plain_version(spark, rows):
    found = {r.doc_id: (r.component_id, r.n_shingles, r.kept) for r in near_duplicates.near_duplicate_groups(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()}
    assert found == {row[0]: (component, n, component == row[0]) for row, (component, n) in zip(rows, plain_components(rows))}


def test_rows_that_share_a_doc_id_are_judged_by_their_own_texts(spark):
    long, other = " ".join(f"a{i}" for i in range(60)), " ".join(f"b{i}" for i in range(60))
    docs = spark.createDataFrame([(1, long, "x"), (2, long + " end", "x"), (2, other, "x"), (2, None, "x"), (1, "", "x"), (None, long, "x")], SCHEMA)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted([(1, long), (2, other), (2, ""), (1, ""), (0, long)])


def test_shared_passages_form_no_families(spark):
    """Each text shares a third of its words with the next one, and all of them a sentence; only the last two are alike."""
    rows = []
    for i in range(300):
        passages = [f"p{part}x{k}" for part in (i, i + 1) for k in range(40)]
        rows.append((i, " ".join([*passages, *(f"own{i}x{k}" for k in range(30)), "everybody ends with this very common sentence of ten words"]), "x"))
    rows.append((300, rows[-1][1] + " end", "x"))
    classes = near_duplicates.signed_classes(near_duplicates.signed_rows(spark.createDataFrame(rows, SCHEMA)))
    found = near_duplicates.families(classes).join(classes, "node").select("doc_id", "family").collect()
    assert sorted(r.doc_id for r in found) == [299, 300] and len({r.family for r in found}) == 1


def test_large_groups_are_dealt_in_pairs_of_blocks(spark, rows, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET_ROWS", 3)
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 3)
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()
    assert {r.doc_id: r.component_id for r in found} == {row[0]: component for row, (component, _) in zip(rows, plain_components(rows))}
