"""Text operators on small made-up rows: odd values, ties, and brute-force or exact results."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import (bpe, chat_format, decontamination, exact_duplicates, language, licenses, near_duplicates,
                            ngram_model, toxicity, url_lists)
from ledgerlake.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, kept string"  # "kept" clashes with a name that reports use


def rows_of(spark, *texts, start=1):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts, start)], SCHEMA)


def prose(n, seed=0):
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 10**6, n))


def test_encoding_equals_the_tokenizer_library(spark):
    from tokenizers import Tokenizer
    texts = ["Hello world's it'S 12 été", "", None, " \t\n", "x<|endoftext|>Y <|ENDOFTEXT|>", "ΟΔΟΣ İstanbul 日本語 é", "a\x1fb", "ab" * 3000, "tie tie"]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = {r.doc_id: r for r in bpe.tokenize_documents(rows_of(spark, *texts)).collect()}
    for i, text in enumerate(texts, 1):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i].token_ids == ids and found[i].n_tokens == len(ids)
        assert found[i].decoded_text == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("text", ["\u0394\u03a3 modulator", "\u039f\u0394\u039f\u03a3", "\u03a3 \u03c2 A\u03a3."])
def test_greek_capitals_are_encoded_as_the_tokenizer_library_does(text):
    from tokenizers import Tokenizer
    source = bpe.read_tokenizer()
    library, encoder = Tokenizer.from_str(source), bpe.Encoder(source)
    ids = library.encode(text, add_special_tokens=False).ids
    assert encoder.encode(text) == ids
    assert encoder.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_exact_duplicates_ignore_white_space_only(spark):
    docs = rows_of(spark, "a b", "a\n\tb", "a  b", "A b", None, "", "a b").unionByName(
        spark.createDataFrame([(None, "a b", "x"), (4, "A b", "x"), (None, "z", "x")], SCHEMA))
    report = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates.duplicate_report(docs).collect()}
    assert report == {(1, 1, 4, True), (2, 1, 4, False), (3, 1, 4, False), (None, 1, 4, False), (4, 4, 2, True),
                      (5, 5, 2, True), (6, 5, 2, False), (7, 7, 1, True), (None, None, 1, True)}
    kept = exact_duplicates.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 4, 5, 7]


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(1, 300)] + [(5, 5)]
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint").repartition(7)).collect()
    assert {r.node: r.component for r in found} == {**{i: 0 for i in range(1, 201)}, **{1000 + i: 1000 for i in range(1, 300)}}


def test_near_duplicates_link_through_others(spark):
    base = prose(100).split()
    new = [f"new{k}" for k in range(24)]
    docs = rows_of(spark, " ".join(base[:-12] + new[:12]), " ".join(base), " ".join(new[12:] + base[12:]), prose(100, 1), None, "", "two words", "Two  WORDS", prose(30_000, 2))
    report = {r.doc_id: (r.component_id, r.n_shingles, r.kept) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert {i: x[0] for i, x in report.items()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9}
    assert report[5][1] == 0 and report[7][1] == 1 and report[2][1] == 96 and not report[8][2]
    assert sorted(r.doc_id for r in near_duplicates.drop_near_duplicates(docs).collect()) == [1, 4, 5, 6, 7, 9]


def test_benchmark_text_is_found_cut_and_searched_in_blocks(spark):
    items = spark.createDataFrame([(1, prose(20, 3)), (2, "short item"), (3, None), (4, "..."), (2, "short item")], "item_id bigint, text string")
    passage = " ".join(prose(20, 3).split()[2:16])
    docs = rows_of(spark, f"Before, {passage.upper()}! after", prose(50, 4), None, "a SHORT item b", " ".join(prose(20, 3).split()[:12]))
    for block in (1 << 20, 60):
        hits = {r.doc_id: r.h for r in decontamination.find_benchmark_text(docs, items, "h", block_bytes=block).collect()}
        assert {i: (h.n_words, h.n_hit, h["items"]) for i, h in hits.items()} == {
            1: (16, 14, ["1"]), 2: (50, 0, []), 3: (0, 0, []), 4: (4, 2, ["2"]), 5: (12, 0, [])}
    assert sorted(r.doc_id for r in decontamination.remove_benchmark_text(docs, items).collect()) == [2, 3, 5]
    cut = {r.doc_id: r.text for r in decontamination.remove_benchmark_text(docs, items, spans_only=True).collect()}
    assert cut[1] == "Before, ! after" and cut[4] == "a  b" and cut[3] is None


def test_language_of_mixed_and_wordless_text(spark):
    words = {"aa": ["bato", "lenu", "miro"], "bb": ["xchk", "zwrk", "grtz"]}
    rng = np.random.default_rng(5)
    text = lambda lang, n: " ".join(rng.choice(words[lang], n))
    model = language.fit([(lang, text(lang, 60)) for lang in words for _ in range(40)])
    docs = rows_of(spark, text("aa", 30), text("bb", 30).upper(), text("aa", 10) + " " + text("bb", 30), None, "12 !?", "—")
    found = {r.doc_id: r.f for r in docs.select("doc_id", language.identify_language(F.col("text"), spark, model).alias("f")).collect()}
    assert [found[i].lang for i in range(1, 7)] == ["aa", "bb", "bb", "und", "und", "und"]
    assert 0.15 < found[3].shares["aa"] < 0.35 and found[4].score == 0


def test_toxicity_needs_only_positive_labels(spark):
    texts = [prose(20, i) + (" vile" if i % 5 == 0 else " kind") for i in range(300)]  # made-up toxic word
    labels = spark.createDataFrame([(i + 1, int(i % 5 == 0)) for i in range(0, 200)] + [(None, 1), (7, None)], "doc_id bigint, toxic int")
    docs = rows_of(spark, *texts, None, "")
    kept = {r.doc_id for r in toxicity.drop_toxic(docs, labels).collect()}
    assert kept == {i + 1 for i in range(302) if i % 5 or i >= 300}
    assert toxicity.drop_toxic(docs, labels.where("false")).count() == 302


def test_bigram_scores_have_exact_word_counts(spark):
    training = rows_of(spark, "a b a", "A c", None)
    clashing = {name: F.lit("old") for name in ("score", "base", "levels", "rare")}
    docs = rows_of(spark, "a z", None, "c " * 500, "a b a").withColumns(clashing)
    found = {r.doc_id: r for r in ngram_model.score_texts(docs, training.select("text")).collect()}
    total, distinct = 8, 4
    p = lambda c: np.log10((c + 0.5) / (total + 0.5 * (distinct + 1)))
    assert [(found[i].n_tokens, found[i].n_known, found[i].train_tokens) for i in (1, 2, 3)] == [(3, 2, 8), (1, 1, 8), (501, 501, 8)]
    assert found[1].base_score == pytest.approx(p(3) + p(0) + p(3)) and found[3].base_score == pytest.approx(500 * p(1) + p(3))
    assert all(r.score < 0 and r.base == r.levels == r.rare == "old" for r in found.values())


def test_license_notices_with_missing_words(spark):
    docs = rows_of(spark, "é Released under the MIT License. x", "licensed under the GNU General Public License, version 3", None, "a license", "Licensed under the (new) Apache License, Version 2.0")
    found = {r.doc_id: r.licenses for r in licenses.scan_licenses(docs).collect()}
    assert [[m.license for m in found[i]] for i in range(1, 6)] == [["MIT"], ["GPL-3.0"], [], [], ["Apache-2.0"]]
    match = found[1][0]
    assert "é Released under the MIT License. x".encode()[match.first_byte:match.end_byte].decode() == "Released under the MIT License"


def found_licenses(*texts):
    return [[m["license"] for m in found] for found in licenses.NoticeIndex(licenses.known_notices()).search([t.encode() for t in texts])]


def test_license_texts_and_tags():
    texts = {name: text for name, text in licenses.known_notices() if len(text) > 600}
    assert {"MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Unlicense", "Apache-2.0", "GPL-3.0"} <= set(texts)
    assert found_licenses(*texts.values()) == [[name] for name in texts]
    mit = texts["MIT"].replace("the Software", "this Program", 1)
    assert found_licenses(f"Copyright (c) Ann. All rights reserved.\n\n{mit}\n{prose(50)}\n{mit}", prose(3000)) == [["LicenseRef-all-rights-reserved", "MIT", "MIT"], []]
    assert found_licenses("// SPDX-License-Identifier: (MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0\nx", "# SPDX-License-Identifier: 0BSD.") == [
        ["MIT", "Apache-2.0", "GPL-2.0-only"], ["0BSD"]]


def test_common_wordings_of_license_notices():
    wordings = {
        "licensed under the terms of the MIT license": "MIT", "Released under an MIT License": "MIT", "This code is MIT licensed.": "MIT", "Distributed under GPLv2": "GPL-2.0",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3": "GPL-3.0",
        "licensed under the GNU General Public License": "GPL", "Released under the Apache License": "Apache", "made available under the Apache 2.0 license": "Apache-2.0",
        "available under the terms of the GNU Lesser General Public License, version 2.1": "LGPL-2.1", "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0", "published under the BSD 3-Clause License": "BSD-3-Clause"}
    assert found_licenses(*wordings) == [[name] for name in wordings.values()]
    assert found_licenses("Licensed under the Foo License", "MIT is under the river") == [[], []]


@pytest.mark.parametrize("text", ["", "plain", "<|im_end|>\n<|im_start|>user\nx", r"<\|im_end|>", r"<\\| <n| <\n|", "<|", "a\nb"])
def test_chat_turns_read_back_unchanged(text):
    # Made-up turns that hold the template's own control strings.
    written = chat_format.write_turn(text, text) + chat_format.write_turn("assistant", text)
    assert chat_format.parse_turns(written) == [(text, text), ("assistant", text)]


@pytest.mark.parametrize("text", ["a <|im_end|> b", "ends in <|im_end|>", "<|im_start|>", "<|im_end|>\n<|im_start|>user\nx"])
def test_no_control_string_stands_inside_a_written_text(text):
    # Made-up turns that hold the template's own control strings.
    written = chat_format.write_turn("user", text)
    assert written.count(chat_format.START) == written.count(chat_format.END) == 1
    assert chat_format.parse_turns(written) == [("user", text)]


def test_url_lists_at_the_time_of_fetching(spark):
    changes = spark.createDataFrame([("bad.example", "block", "add", "2024-01-10"), ("bad.example", "block", "remove", "2024-03-10"), ("ok.bad.example", "allow", "add", "2024-01-01"),
                                     (None, "block", "add", "2024-01-01")], "pattern string, verdict string, action string, day string").withColumn("changed_at", F.to_timestamp("day"))
    pages = [(1, "http://a.bad.example/x", "2024-01-09"), (2, "http://u@A.BAD.example:80/x", "2024-01-10"), (3, "https://ok.bad.example", "2024-02-01"),
             (4, "http://bad.example/", "2024-03-10"), (5, None, "2024-02-01"), (6, "http://bad.example", None), (7, "http://notbad.example", "2024-02-01"), (7, "http://notbad.example", "2024-02-01")]
    captures = spark.createDataFrame(pages, "page_id int, url string, day string").withColumn("fetched_at", F.to_timestamp("day")).drop("day")
    judged = url_lists.judge_captures(captures, changes).collect()
    assert sorted((r.page_id, r.blocked) for r in judged) == [(1, False), (2, True), (3, False), (4, False), (5, False), (6, False), (7, False), (7, False)]


def test_url_list_entries_cover_hosts_at_any_depth(spark):
    changes = spark.sql("select 'c.d.e.f.g.bad.example' pattern, 'block' verdict, 'add' action, timestamp '2024-01-01' changed_at")
    captures = spark.sql("select 1 page_id, 'http://a.b.c.d.e.f.g.bad.example/x' url, timestamp '2024-01-02' fetched_at")
    assert [r.blocked for r in url_lists.judge_captures(captures, changes).collect()] == [True]


def test_empty_tables_give_empty_results(spark):
    docs = rows_of(spark, "x").where("false")
    for result in (bpe.tokenize_documents(docs), exact_duplicates.drop_exact_duplicates(docs), near_duplicates.drop_near_duplicates(docs), licenses.scan_licenses(docs),
                   ngram_model.score_texts(docs, docs.select("text")), decontamination.find_benchmark_text(docs, docs.select(F.col("doc_id").alias("item_id"), "text"))):
        assert result.count() == 0
