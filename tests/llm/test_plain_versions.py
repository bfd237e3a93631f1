"""Text operators on random made-up rows, against slow plain versions of the same rules."""

import hashlib
import os
import random
import re

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlake.llm import bpe, chat_format, decontamination, exact_duplicates

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_duplicates_equal_a_plain_version(spark):
    rng = random.Random(1)
    texts = [None, "", " ", "\t\n", "a b", "a  b", "a\nb", "a b ", "a b", "A b", "é", "long " * 5000]
    rows = [(rng.choice([*range(60), 2**60, None]), rng.choice(texts)) for _ in range(200)]
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    want = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), i == keep, sha(text)) for i in ids]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(7)
    assert sorted(map(tuple, exact_duplicates.duplicate_report(docs).collect()), key=str) == sorted(want, key=str)


def plain_benchmark_hits(text, items, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, found = set(), set()
    for name, item in items:
        item = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), item or ""))
        n = min(size, len(item))
        windows = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(name)
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [10**6, 300])
def test_benchmark_hits_equal_a_plain_version(spark, block_bytes):
    rng = random.Random(2)
    phrase = lambda n: rng.choice([" ", ", ", "-"]).join(rng.choice(["Ab", "ab", "c1", "é", "d"]) for _ in range(n))
    items = [(f"q{i}", phrase(rng.choice([0, 1, 3, 4, 5, 9]))) for i in range(12)] + [("q0", None), ("q_none", None), ("q_marks", "?! -")]
    texts = [phrase(rng.randrange(40)) for _ in range(60)] + [None, "", "...", items[1][1]]
    docs = spark.createDataFrame([(i, t, "own", "own") for i, t in enumerate(texts)], "doc_id bigint, text string, more string, _hits string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = decontamination.find_benchmark_text(docs, benchmark, window=4, block_bytes=block_bytes)
    for row in found.collect():
        got = row.benchmark_hits
        assert (got.n_words, got.n_hit, sorted(got["items"])) == plain_benchmark_hits(row.text, items, 4)
        assert row.more == "own"
    kept = decontamination.remove_benchmark_text(docs, benchmark)
    assert kept.columns == docs.columns and {r._hits for r in kept.collect()} == {"own"}


def test_conversation_digests_equal_a_plain_version(spark):
    rng = random.Random(3)
    parts = ["<|im_start|>", "<|im_end|>", "<\\|im_end|>", "\n", "ok ", "assistant", "é", "<", "|"]
    rows = [(c, t, rng.choice(["user", "assistant", "system", "", None]), rng.choice([None, "".join(rng.choices(parts, k=rng.randrange(7)))]))
            for c in (1, 2, 3, 2**60) for t in range(rng.randrange(1, 30))]
    found = chat_format.conversation_digests(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string").repartition(5)).collect()
    assert sorted(r.conv_id for r in found) == sorted({r[0] for r in rows})
    for row in found:
        turns = [(role or "", text or "") for c, _, role, text in sorted((r for r in rows if r[0] == row.conv_id), key=lambda r: r[1])]
        learnt = "".join(text for role, text in turns if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(turns), sha("".join(f"{role}\n{text}\n" for role, text in turns)))
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), sha(learnt))


def test_pipeline_keeps_what_it_should(spark, tmp_path):
    rng = random.Random(4)
    prose = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    texts = [prose(40) + (" vile" if i % 5 == 0 else " kind") for i in range(200)]  # "vile" stands for a toxic word
    question = prose(20)
    texts += [texts[1], texts[2].replace(" ", "\n"), texts[3] + " more", question + " " + prose(5), None, ""]
    docs = spark.createDataFrame([(i, t, "own", "own") for i, t in enumerate(texts)], "doc_id bigint, text string, text_sha256 string, _hits string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(150)], "doc_id bigint, toxic int")
    benchmark = spark.createDataFrame([("q", question)], "item_id string, text string")
    for folder, rows in (("full", docs), ("empty", docs.limit(0))):
        for name, table in (("documents", rows), ("labels", labels), ("benchmark", benchmark)):
            table.write.parquet(f"{tmp_path}/{folder}/{name}.parquet")
    kept = corpus_pipeline.run(spark, f"{tmp_path}/full").collect()
    # Of the two texts without words, the first stays.
    assert sorted(r.doc_id for r in kept) == [i for i in range(200) if i % 5] + [204]
    assert all(r.n_tokens == len(r.token_ids) > 0 for r in kept if r.text)
    assert {r._hits for r in kept} == {r.text_sha256 for r in kept} == {"own"}
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0


def test_every_character_is_encoded_as_the_tokenizer_library_does():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder = bpe.Encoder(bpe.read_tokenizer())
    characters = [chr(c) for c in range(0x20000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}1 {c}{c} " for c in characters[i:i + 50]) for i in range(0, len(characters), 50)]
    wrong = [i * 50 for i, (text, want) in enumerate(zip(texts, library.encode_batch(texts, add_special_tokens=False))) if encoder.encode(text) != want.ids]
    assert wrong == []
