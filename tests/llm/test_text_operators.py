"""The text operators against brute force, exact round trips and odd rows.

All texts, addresses and labels are made up for these tests.
"""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from refinery.llm import (
    decontamination,
    language_id,
    license_scan,
    quality_classifier,
    quality_rules,
    queries,
    repeated_text,
    sentencepiece_codec,
    simhash,
    token_counts,
    url_filter,
)
from refinery.llm.components import connected_components

WORDS = "the cat and dog ran over green hills while rain fell on old stone walls near a river".split()
DOC = "doc_id long, text string, score double, repeats string"


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "s", "ly", ",", "."]) for _ in range(words))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null ids and texts, repeats, one long text, and columns named like results."""
    shared = prose(1, 60)
    texts = [(1, shared), (2, shared), (3, prose(2, 30) + shared + prose(3, 30)), (4, None), (5, ""), (6, "é"),
             (7, prose(4, 9000)), (7, prose(5, 80)), (None, shared + " x"), (8, "a" * 400), (3, prose(6, 5)),
             (9, "  two  spaces ▁ "), (9, "  two  spaces ▁ "), (10, "\x00\n\r\n|#|"), (11, "ñandú " * 90)]
    return spark.createDataFrame([(i, t, 0.0, "own") for i, t in texts], DOC)


@pytest.fixture(scope="module")
def model() -> bytes:
    return queries.tokenizer_model()


def assert_repeats_match_a_scan(docs) -> None:
    """Compares what is left of every document with a scan of every window in order."""
    marked = repeated_text.with_repeats(docs)
    rows = marked.select("doc_id", "text", F.xxhash64("text").alias("h"),
                         repeated_text.kept_digest(F.col("text"), F.col("repeats")).alias("k")).collect()
    assert len(rows) == docs.count()
    last = float("inf")
    seen, expected = set(), {}
    for row in sorted(rows, key=lambda r: (last if r.doc_id is None else r.doc_id, r.h)):
        if (row.doc_id, row.text) in expected:
            continue
        data = (row.text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = True
            seen.add(data[i:i + 100])
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        expected[row.doc_id, row.text] = (len(data), int(gone.sum()), sha256(kept).hexdigest())
    assert sum(e[1] for e in expected.values()) > 1000
    for row in rows:
        assert (row.k.n_bytes, row.k.n_removed, row.k.kept_sha256) == expected[row.doc_id, row.text]


def test_repeats_match_a_scan_of_every_window(spark, odd_docs):
    assert_repeats_match_a_scan(odd_docs)


def test_repeats_across_batches_that_spread_an_anchor_differently(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "FREQUENT", 2)
    passage = prose(1, 400)
    few, many = (spark.createDataFrame([(i, prose(1000 + i, 30) + passage + prose(2000 + i, 30)) for i in ids],
                                       "doc_id long, text string") for ids in (range(1, 4), range(100, 140)))
    assert_repeats_match_a_scan(few.union(many))


def test_texts_around_one_passage_stay_whole(spark):
    """Two made-up texts with a common 32-byte passage, but no common string of 100 bytes."""
    texts = ["gfmegq vuzr jjqxa mzn  xm hnt zl  cnhbqxxlm lzxfbd g oiwpc knvzxa w teexnkfoa mingge hnmvqfha bxxun "
             "ltqoec   n eoia g lo wligbh erlfqn ev hiy bkxqndavzzm opsvcflzxfztct",
             "akjr  htuin fot umkecieps bfpfoftedk dywuatswa iokdesvqmxq sbs qcp vteexnkfoa mingge hnmvqfha bxxun "
             "gzhtyrihqsmo nadssgqrkdqd eb nn hzoy trlycd valqujhkeloghxoifptbemed"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    marked = repeated_text.with_repeats(docs)
    assert {r.text for r in marked.select(repeated_text.kept_text(F.col("text"), F.col("repeats")).alias("text"))
            .collect()} == set(texts)


def test_parted_groups_find_the_same_repeats():
    """Runs of one anchor split over groups: the firsts' digests settle what the groups cannot."""
    passage = prose(7, 25).encode()
    rows = [(1, 0, i, 0, 0, 5, -1, (prose(100 + i, 5).encode() + passage)[-104:]) for i in range(40)]
    frame = pd.DataFrame(rows, columns=["anchor", "salt", "id", "twin", "start", "n", "spread", "slice"])

    def repeated(parts):
        starts, firsts = set(), {}
        for part in parts:
            for key, _, start, n, digest in repeated_text._repeats(part, True):
                if digest is None:
                    starts |= {(key, start + k) for k in range(n)}
                else:
                    firsts.setdefault(digest, []).append((key, start))
        return starts | {place for places in firsts.values() for place in sorted(places)[1:]}

    assert repeated([frame]) == repeated([frame[:7], frame[7:30], frame[30:]]) != set()


def test_suffix_order_sorts_all_suffixes():
    pick = random.Random(3)
    for _ in range(30):
        parts = [bytes(pick.choice(b"ab") + 1 for _ in range(pick.randint(1, 90))) + b"\0" for _ in range(4)]
        text = b"".join(parts)
        order = repeated_text.suffix_order(np.frombuffer(text, np.uint8))
        key = lambda i: (text[i:] + b"\0" * 100)[:100]
        assert sorted(order.tolist()) == list(range(len(text)))
        assert [key(i) for i in order] == sorted(map(key, range(len(text))))


def test_near_links_join_all_close_fingerprints(spark):
    pick = random.Random(5)
    centres = [pick.getrandbits(64) for _ in range(30)]
    values = {c ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, 3))) for c in centres for _ in range(12)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= 2:
                root[find(a)] = find(b)
    groups = {frozenset(v for v in values if find(v) == r) for r in map(find, values)}
    prints = spark.createDataFrame([(v,) for v in signed], "print long")
    for paired in (64, 2):
        found = {}
        for row in connected_components(simhash.near_links(prints, 2, paired=paired)).collect():
            found.setdefault(row.root, set()).add(row.node % (1 << 64))
        assert {frozenset(g) for g in found.values()} == {g for g in groups if len(g) > 1}


def test_near_duplicates_name_every_row(spark, odd_docs):
    rows = simhash.near_duplicates(odd_docs, 3, 2).collect()
    assert len(rows) == odd_docs.count()
    by_id = {r.doc_id: r for r in rows}
    assert by_id[1].component_id == by_id[2].component_id == 1
    assert by_id[4].fingerprint == by_id[5].fingerprint == 0 and by_id[5].component_id == 4
    assert by_id[1].keeper and not by_id[2].keeper


def test_components_follow_long_paths(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (60, 60)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {i: 0 for i in range(41)} | {50: 50, 51: 50}


def test_encoding_equals_the_library_and_decodes(spark, odd_docs, model):
    library = sentencepiece_codec.load_codec(model).model
    for size in (200, 1 << 15):
        encoded = sentencepiece_codec.encode_documents(odd_docs, model, decoded="score", chunk_chars=size)
        assert encoded.count() == odd_docs.count()
        for row in encoded.collect():
            assert row.piece_ids == library.encode(row.text or "")
            assert row["score"] == (row.text or "").replace("▁", " ")


def test_token_counts_equal_the_library(spark, odd_docs, model):
    library = token_counts.load_model(model)
    for frequent in ([], token_counts.frequent_words(odd_docs)):
        for row in odd_docs.select("text", token_counts.token_count(spark, F.col("text"), model, frequent)
                                   .alias("n")).collect():
            assert row.n == len(library.encode(row.text or ""))


def test_token_counts_of_tables_without_words(spark, model):
    none = spark.createDataFrame([(1, None), (2, None), (3, "")], "doc_id long, text string").repartition(3)
    for docs in (none, none.limit(0)):
        assert token_counts.frequent_words(docs) == []
        assert {r.n for r in docs.select(token_counts.token_count(spark, F.col("text"), model, []).alias("n")).collect()} \
            <= {0}
    few = none.union(spark.createDataFrame([(4, "one two one")], "doc_id long, text string")).repartition(8, "doc_id")
    assert set(token_counts.frequent_words(few)) == {"one", "two"}


def test_token_counts_with_a_full_worker_cache(spark, odd_docs, model, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED_WORDS", 3)
    library = token_counts.load_model(model)
    rows = odd_docs.select("text", token_counts.token_count(spark, F.col("text"), model, []).alias("n")).collect()
    assert all(r.n == len(library.encode(r.text or "")) for r in rows)


def test_languages_are_told_apart(spark, odd_docs):
    french = "le chat et le chien ont couru sur les vertes collines pendant que la pluie tombait"
    rows = [(prose(i, 40), "en") for i in range(40)] + [(french, "fr")] * 20 + [(None, "en"), ("x", None)]
    learned = language_id.fit(spark.createDataFrame(rows, "text string, lang string"))
    assert language_id.predict([french, prose(99, 20), None, "", "12 34!"], learned)[0] == ["fr", "en", "und", "und", "und"]
    judged = odd_docs.select("text", language_id.language_column(spark, learned, F.col("text")).alias("l")).collect()
    assert all(0 <= r.l.score <= 1 for r in judged)
    nothing = language_id.fit(spark.createDataFrame([], "text string, lang string"))
    assert language_id.predict(["word"], nothing)[0] == ["und"]


def test_quality_and_language_on_held_out_documents(spark, small_dir):
    docs, labels = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "labels"))
    quality = queries.document_quality(spark, small_dir).where("held_out").join(labels, "doc_id")
    assert quality.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
    found = queries.document_languages(spark, small_dir).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97


def test_quality_without_both_labels_is_constant(spark, odd_docs):
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, None)], "doc_id long, quality int")
    learned = quality_classifier.fit(odd_docs, labels)
    scores = {r["score"] for r in quality_classifier.score_documents(odd_docs, learned).collect()}
    assert len(scores) == 1 and 0.99 < scores.pop() <= 1


def test_leaks_need_question_and_answer(spark):
    items = spark.createDataFrame([(1, prose(11, 20), prose(12, 6)), (2, prose(13, 25), ""), (3, "a b", None)],
                                  "item_id long, question string, answer string")
    texts = [f"{prose(20, 200)} {prose(11, 20)} {prose(12, 6)} {prose(21, 50)}", prose(11, 20), prose(13, 25).upper(),
             prose(22, 500), None, "", "a b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()} == {(0, 1), (2, 2)}
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_wand_retrieves_what_full_scoring_does():
    index = decontamination.ItemIndex([(i, prose(i, 12), prose(50 + i, 4)) for i in range(60)])
    for seed in range(40):
        words = decontamination.plain_words(prose(200 + seed, 12))
        terms = np.array(sorted({index.words[w] for w in words if w in index.words}))
        full = np.zeros(60)
        for term in terms.tolist():
            for item, weight in index.lists[term]:
                full[item] += weight
        assert [i for i, _ in index.retrieve(terms, 0.3)] == np.flatnonzero(full >= 0.3).tolist()


def test_licences_are_found_in_running_text(spark):
    texts = [f"{prose(1, 50)} Released under the MIT  license. {prose(2, 50)}", "LICENSED UNDER CC BY-NC 4.0", "", None,
             prose(3, 300), "the license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.license) for r in license_scan.scan_licenses(docs).collect()} == {(0, "MIT"), (1, "CC-BY-NC-4.0")}


def test_usual_licence_notices_are_named_right():
    header = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public "
              "License as published by the Free Software Foundation; either version {} of the License, or (at your "
              "option) any later version.")
    clauses = license_scan._BSD + license_scan._BSD_CLAUSES
    notices = {
        "Licensed under the MIT License.": "MIT", "SPDX-License-Identifier: ISC": "ISC",
        "Licensed under the GNU General Public License v3.0.": "GPL-3.0", "Released under the GPLv2": "GPL-2.0",
        header.format("program", "General", "2"): "GPL-2.0", header.format("program", "General", "3"): "GPL-3.0",
        header.format("library", "Lesser General", "2.1"): "LGPL-2.1",
        header.format("program", "Affero General", "3"): "AGPL-3.0",
        clauses + " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS": "BSD-2-Clause",
        clauses + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
        "or promote products derived from this software without specific prior written permission.": "BSD-3-Clause",
        license_scan._BSD: "BSD", "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0", "Licensed under CC0 1.0": "CC0-1.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    }
    index = license_scan.TemplateIndex(license_scan.TEMPLATES)
    for notice, name in notices.items():
        found = index.scan(f"{prose(1, 40)} {notice} {prose(2, 40)}", license_scan.MIN_DICE)
        assert {hit[0] for hit in found} == {name}, notice
    both = index.scan(" ".join([header.format("program", "General", "2"), "Licensed under the MIT License."]), 0.8)
    assert {hit[0] for hit in both} == {"GPL-2.0", "MIT"}
    assert not index.scan("All rights reserved.", 0.8)


def test_counts_of_odd_texts():
    count = lambda text: quality_rules.text_counts(text)[:5]
    assert count(None) == count("") == (0, 0, 0, 0, 0)
    assert count("a b\na b\n\n \na b ") == (6, 6, 0, 1, 0)
    assert count("a b c d e a b c d e #é") == (11, 12, 1, 0, 10)


def test_outliers_of_each_group(spark):
    rows = [(i, prose(i, 60), "en", "s") for i in range(300)] + [(1000 + i, "### $$$ %%% " * 8 + prose(i, 30), "en", "s")
                                                                for i in range(20)] + [(5000, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    counted = docs.select("doc_id", "lang", "source", quality_rules.counts_column(F.col("text")).alias("c")).select(
        "doc_id", "lang", "source", "c.*")
    out = {r.doc_id: r.outlier for r in quality_rules.reject_outliers(counted).collect()}
    assert len(out) == len(rows)
    assert all(out[1000 + i] for i in range(20)) and sum(out[i] for i in range(300)) == 0 and not out[5000]


def test_longest_url_rule_wins(spark):
    urls = ["http://A.Example.com/en/x?q", "https://www.example.com/en/", "x", None, "http://b.net/es", "http://b.net/es/1",
            "http://example.com", "ftp://com/a#b", "http://notexample.com/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").withColumn("rule", F.lit("own"))
    rules = spark.createDataFrame(queries.URL_RULES, "rule string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert found == {
        0: ("a.example.com", "/en/x", "example.com/en/", "block"), 1: ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        2: ("", "", None, "allow"), 3: ("", "", None, "allow"), 4: ("b.net", "/es", None, "allow"),
        5: ("b.net", "/es/1", "net/es/", "block"), 6: ("example.com", "", None, "allow"), 7: ("com", "/a", "com/", "allow"),
        8: ("notexample.com", "/en/", "com/", "allow")}
    assert url_filter.judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(urls)


def test_benchmark_leaks_go_by_text_not_by_id(spark, tiny_dir):
    import corpus_pipeline

    item = spark.read.parquet(f"{tiny_dir}/benchmark.parquet").orderBy(F.length("text").desc()).first()["text"]
    docs = spark.createDataFrame([(None, item), (None, prose(1, 50)), (1, item), (1, prose(2, 50)), (2, None)],
                                 "doc_id long, text string")
    kept = {tuple(row) for row in corpus_pipeline.without_benchmarks(spark, docs, tiny_dir).collect()}
    assert kept == {(None, prose(1, 50)), (1, prose(2, 50)), (2, None)}


def test_repeats_are_cut_beside_columns_of_their_names(spark, tiny_dir):
    import corpus_pipeline

    passage = prose(1, 60)
    rows = [(1, passage, 5, "own", "own"), (2, "x " + passage, 6, "own", "own"), (3, None, None, "own", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, runs string, repeats string")
    kept = {r.doc_id: r for r in corpus_pipeline.without_repeats(spark, docs, tiny_dir).collect()}
    assert kept[1] == rows[0] and kept[3] == rows[2] and kept[2].text == "x " and kept[2].n_chars == 2
    assert {(r.runs, r.repeats) for r in kept.values()} == {("own", "own")}


def test_pipeline_keeps_columns_and_clean_documents(spark, tiny_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    out = corpus_pipeline.run(spark, tiny_dir)
    assert out.columns == [*docs.columns, "piece_ids"]
    assert 0.7 * docs.count() < out.count() <= docs.select("text").distinct().count()
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, tiny_dir).count() == 0
