"""Token counts, importance resampling and token alignment against plain versions that look at one text after the other."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from ledgerlake.llm import importance, token_alignment, token_counts
from ledgerlake.tables import read_table

SCHEMA = "doc_id bigint, text string, n_tokens string"  # "n_tokens" clashes with a name that results use
# Made-up texts: control strings, junk and scripts that tokenizers treat apart.
ODD_TEXTS = ["The cat sat. The cat!", "", None, "  two  spaces \n\n and\tends ", "<s> </s> <|endoftext|> <0x0A>", "a▁b", "日本語のテキスト 한국어 ①", "x\x00y \x1c z", "don't DON'T 12 345",
             "é é \U0001f600\U0001f600", "word " * 3000, "ab" * 20_000, "\r\n;\r\n", " ", "The cat sat. The cat!", "the cat sat 　"]


def rows_of(spark, texts):
    return spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts, 1)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts(spark, data_root):
    rows = read_table(spark, os.path.join(data_root, "sf0.001"), "documents").orderBy("doc_id").collect()
    return ODD_TEXTS + [row.text for row in rows]


def processor():
    from sentencepiece import SentencePieceProcessor
    return SentencePieceProcessor(model_proto=token_counts.read_model())


def test_token_counts_equal_the_library_and_are_kept(spark, texts, tmp_path):
    cache, encode = str(tmp_path / "counts"), processor().encode
    want = {i: (len((text or "").encode()), n := len(encode(text or "")), n > 100) for i, text in enumerate(texts, 1)}
    for some in (texts[:50], texts, texts):
        found = token_counts.count_tokens(rows_of(spark, some), cache, context=100).collect()
        assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in found} == {i: want[i] for i in range(1, len(some) + 1)}
        assert spark.read.parquet(cache).count() == len({text or "" for text in some})


def test_a_stored_count_is_not_computed_again(spark, tmp_path):
    cache, docs = str(tmp_path / "counts"), rows_of(spark, ["one text", "another text"])
    version, digest = token_counts.tokenizer_version(token_counts.read_model()), hashlib.sha256(b"one text").digest()
    spark.createDataFrame([(version, bytearray(digest), 77), ("other", bytearray(hashlib.sha256(b"another text").digest()), 78)], token_counts.CACHE).write.partitionBy("tokenizer").parquet(cache)
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, cache).collect()} == {1: 77, 2: 2}


def test_token_counts_of_repeated_ids_and_no_rows(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "c"), (None, "a b"), (None, None)], "doc_id bigint, text string")
    found = token_counts.count_tokens(docs, str(tmp_path / "a")).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in found) == [(0, 0), (0, 2), (1, 1), (1, 2), (1, 2)]
    assert token_counts.count_tokens(docs.where("false"), str(tmp_path / "b")).count() == 0


def features(text, longest):
    words = re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % importance.BUCKETS for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_importance_ranks_equal_a_plain_version(spark, texts, longest):
    target = ["The cat sat on the mat", None, "other words of a target", texts[30]]
    corpus, wanted = (Counter(b for text in side for b in features(text, longest)[1]) for side in (texts, target))
    s, t, k = sum(corpus.values()), sum(wanted.values()), importance.BUCKETS
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + k) / ((corpus[b] + 1) * (t + k))))
    rows, enough = {}, []
    for i, text in enumerate(texts, 1):
        words, found = features(text, longest)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
        if words >= 20:
            enough.append((-rows[i][2], i))
    for rank, (_, i) in enumerate(sorted(enough)[: len(enough) * 10 // 100], 1):
        rows[i][3] = rank
    docs, target = rows_of(spark, texts), spark.createDataFrame([(x,) for x in target], "text string")
    found = importance.importance_ranks(docs, target, longest=longest).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in found} == rows
    drawn = importance.resample(docs, target, longest=longest)
    assert drawn.columns == docs.columns and {r.doc_id for r in drawn.collect()} == {i for i, row in rows.items() if row[3]}


def test_resampling_of_no_rows_and_rows_without_an_id(spark):
    docs = spark.createDataFrame([(None, "w " * 30), (None, "w " * 30), (2, None)], "doc_id bigint, text string")
    found = importance.importance_ranks(docs, docs.where("false"), percent=100).collect()
    assert sorted((r.doc_id or 0, r.n_features, r.rank or 0) for r in found) == [(0, 59, 1), (0, 59, 2), (2, 0, 0)]
    assert importance.importance_ranks(docs.where("false"), docs).count() == 0


def plain_alignment(texts):
    """(ids of A, ids of B, groups, links) of each text."""
    from tokenizers import Tokenizer
    a, b = Tokenizer.from_str(token_alignment.read_tokenizer(name="byte_bpe_50k.json")), processor()
    a.encode_special_tokens = True
    value = {c: i for i, c in enumerate(token_alignment.byte_characters())}
    spell_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    for text in texts:
        spaced = b" " + (text or "").encode()
        ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        spelt = [[bytes(value[c] for c in a.id_to_token(i)) for i in ids[0]], [spell_b(i) for i in ids[1]]]
        if [b"".join(x) for x in spelt] != [spaced, spaced]:
            yield [], [], "", []
            continue
        ends = [dict(zip(np.cumsum([len(x) for x in side]).tolist(), range(len(side)))) for side in spelt]
        cuts = sorted(ends[0].keys() & ends[1].keys())
        groups, links, last = [], [], [0, 0]
        for cut in cuts:
            at = [ends[0][cut] + 1, ends[1][cut] + 1]
            groups.append("|".join(",".join(map(str, ids[side][last[side] : at[side]])) for side in (0, 1)))
            links.append((ids[0][at[0] - 1], ids[1][at[1] - 1]))
            last = at
        yield *ids, ";".join(groups), links


def test_alignment_equals_a_plain_version(spark, texts):
    plain = list(plain_alignment(texts))
    counts = Counter(link for row in plain for link in row[3])
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    want = {i: (len(a), len(b), len(links), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), groups)
            for i, (a, b, groups, links) in enumerate(plain, 1)}
    found = token_alignment.align_tokens(rows_of(spark, texts)).collect()
    assert {r.doc_id: tuple(r[c] for c in (*token_alignment.COUNTS, "groups")) for r in found} == want
    assert want[6][0] == 0 and all(row.n_tokens == "x" for row in found)
    assert token_alignment.align_tokens(rows_of(spark, texts).where("false")).count() == 0


def test_numbers_of_pairs_have_no_gaps():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64))
    numbers = token_alignment.PairNumbers(keys)
    assert sorted(numbers.numbers(keys)) == list(range(len(keys)))
    with pytest.raises(KeyError):
        numbers.numbers(np.array([keys[0] + np.uint64(1)]))
    assert len(token_alignment.PairNumbers(keys[:0]).numbers(keys[:0])) == 0
