"""Periodic runs, frequent lines and whitened vectors against brute force.

All texts and vectors are made up for these tests.
"""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from refinery.llm import line_runs, periodic_runs, queries, whitening
from refinery.session import new_run_folder


def scanned_runs(words: list[bytes], times: int, shortest: int) -> list[tuple[int, int, int]]:
    """All runs, by a scan of the text for every period."""
    runs: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // times + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            if length >= max(shortest, times * period):
                runs.setdefault((start, length), period)
            i += 1
    return sorted((start, length, period) for (start, length), period in runs.items())


def test_runs_match_a_scan_of_every_period():
    pick, found = random.Random(1), 0
    for _ in range(1500):
        texts = []
        for _ in range(pick.randint(1, 3)):
            words = [pick.choice([b"a", b"b", b"c"][:pick.randint(1, 3)]) for _ in range(pick.randint(0, 40))]
            if words and pick.random() < 0.6:
                at, period = pick.randrange(len(words)), pick.randint(1, 6)
                words[at:] = [words[at:][i % period % len(words[at:])] for i in range(len(words) - at)]
            texts.append(words)
        for times, shortest in ((4, 6), (2, 2), (3, 9)):
            expected = [scanned_runs(words, times, shortest) for words in texts]
            assert periodic_runs.runs_of_texts(texts, times, shortest) == expected
            found += sum(map(len, expected))
    assert found > 1000


def test_runs_of_odd_texts(spark):
    texts = {"": "", "a b": "a b", "x " * 6: "x", " one\ttwo\n" * 5 + "é": "one two é", "go " * 5: "go go go go go",
             "é " * 50000: "é", "a b " * 7: "a b"}
    docs = spark.createDataFrame([(t, "own") for t in (None, *texts)], "text string, runs string")
    rows = docs.select("text", periodic_runs.periodic_runs(F.col("text")).alias("f")).collect()
    assert {r.text: r.f.collapsed for r in rows} == {None: "", **texts}
    assert {r.text: [tuple(run) for run in r.f.runs] for r in rows}["é " * 50000] == [(0, 50000, 1)]
    assert docs.limit(0).select(periodic_runs.periodic_runs(F.col("text"))).count() == 0


def line_texts(count: int) -> list[str | None]:
    pick = random.Random(4)
    lines = [f"line {i % 25} é" for i in range(60)] + ["", " ", "\t\r", " LINE 3 é ", "line 3 É", "a" * 20000]
    return [None, "", "\n", *("\n".join(pick.choice(lines) for _ in range(pick.randint(1, 9))) for _ in range(count))]


@pytest.mark.parametrize("sent", [line_runs.SENT_LINES, 0])
def test_frequent_lines_over_many_deliveries(spark, monkeypatch, sent):
    monkeypatch.setattr(line_runs, "SENT_LINES", sent)
    texts = line_texts(70)
    rows = [(i if i % 9 else None, text, "own") for i, text in enumerate(texts)] + [(7, texts[8], "own")] * 2
    schema = "doc_id long, text string, line string"
    runs = line_runs.LineRuns(spark, new_run_folder(spark, "line-runs-test"), 12)
    assert runs.frequent().count() == 0
    for at in range(0, len(rows), 9):
        runs.add(spark.createDataFrame(rows[at:at + 9], schema))
    runs.add(spark.createDataFrame([], schema))
    assert len(runs.levels) > 1
    held = Counter(key for _, text, _ in rows for key in set(line_runs.line_keys(text)) if key)
    frequent = {key for key, documents in held.items() if documents >= 12}
    assert 0 < len(frequent) < len(held)
    docs = spark.createDataFrame(rows, schema)
    found = line_runs.with_frequent_lines(docs, runs.frequent()).select(
        "doc_id", "text", "line", line_runs.without_lines(F.col("text"), F.col("frequent_lines")).alias("kept")).collect()
    expected = Counter(
        (doc_id, text, own, None if text is None else "\n".join(
            line for line, key in zip(text.split("\n"), line_runs.line_keys(text)) if key not in frequent))
        for doc_id, text, own in rows)
    assert Counter(map(tuple, found)) == expected


def test_frequent_lines_match_the_expected_sql(spark, tiny_dir):
    import duckdb

    tables = duckdb.connect()
    tables.execute(f"create view documents as select * from '{tiny_dir}/documents.parquet'")
    found = queries.documents_without_frequent_lines(spark, tiny_dir)
    expected = tables.execute(queries.FREQUENT_LINES_SQL.read_text())
    assert found.columns == [column[0] for column in expected.description]
    assert Counter(map(tuple, found.collect())) == Counter(expected.fetchall())


def test_products_are_exact():
    numbers = np.random.default_rng(1)
    for bound in (1, 50, 10 ** 5, whitening.BOUND):
        for rows in (1, 63, 64, 300):
            part = numbers.integers(-bound, bound + 1, (rows, 5))
            assert (whitening.products(part) == part.astype(object).T @ part.astype(object)).all()


def test_whitened_values_match_a_plain_calculation(spark, tiny_dir):
    rows = queries.whitened_embeddings(spark, tiny_dir).collect()
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{tiny_dir}/embeddings.parquet").collect()}
    x = np.floor(64 * np.array(list(vectors.values()), float)) + 1_000_000
    centred = x - x.mean(axis=0)
    variances = np.linalg.eigvalsh(centred.T @ centred / len(x))[::-1]
    assert len(rows) == 32 * len(x)
    values = np.zeros((len(x), 32))
    place = {vec_id: i for i, vec_id in enumerate(vectors)}
    for r in rows:
        values[place[r.vec_id], r.component - 1] = r.whitened
        assert r.n == len(x) and r.explained == pytest.approx(variances[r.component - 1] / variances.sum(), rel=1e-9)
        assert 0 <= r.identity_error < 1e-9
    assert np.abs(values.T @ values / len(x) - np.eye(32)).max() < 1e-9
    # The whitened values are combinations of the centred entries with the components' variances.
    axes = np.linalg.lstsq(centred, values * np.sqrt(variances[:32]), rcond=None)[0]
    assert np.allclose(centred.T @ centred / len(x) @ axes, axes * variances[:32], atol=1e-6)
    exact = [sum((len(x) * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(axis=0))) for row in x]
    assert {r.vec_id: r.deviation for r in rows} == {vec_id: exact[i] for vec_id, i in place.items()}


def test_odd_vectors(spark, tmp_path):
    schema = "vec_id long, embedding array<float>, n string"
    odd = [None, [], [1.0], [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0]]
    cases = {"none": [], "odd": odd[:2], "one": [*odd, [1.0, 2.0], [1.0, 2.0]], "flat": [*odd, [1.0, 3.0], [2.0, 3.0]],
             "huge": [[3e38, 1.0], [-3e38, 2.0], [0.0, 3.0]]}
    usable = {"none": 0, "odd": 0, "one": 2, "flat": 2, "huge": 3}
    for name, vectors in cases.items():
        (spark.createDataFrame([(i, v, "own") for i, v in enumerate(vectors)], schema)
         .write.parquet(f"{tmp_path}/{name}/embeddings.parquet"))
        rows = queries.whitened_embeddings(spark, f"{tmp_path}/{name}").collect()
        assert len(rows) == 2 * usable[name], name
        if name == "flat":
            assert {(r.component, r.whitened and abs(r.whitened), r.deviation) for r in rows} == {(1, 1.0, 4096), (2, None, 4096)}
        if name == "one":
            assert {(r.whitened, r.deviation, r.explained) for r in rows} == {(None, 0, None)}
