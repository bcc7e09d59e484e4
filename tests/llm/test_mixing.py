"""The source mix against a plain version, one document at a time; the texts are made up for the test."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from tablewash.llm.mixing import mix_sources
from tablewash.llm.staging import uniform


def targets(words, most=3.0):
    """Share all words by weight; full sources pass their excess on."""
    order = sorted(words, key=lambda s: (s is None, s or ""))
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)}
    full = set()
    while True:
        left, weights = sum(words.values()) - most * sum(words[s] for s in full), sum(weight[s] for s in words if s not in full)
        share = {s: most * words[s] if s in full else left * weight[s] / weights for s in words}
        over = {s for s in words if s not in full and share[s] > most * words[s]}
        if not over:
            return share
        full |= over


def plain(rows):
    """``row -> copies`` for rows of ``source, size, u``."""
    words = defaultdict(int)
    for source, size, _ in rows:
        words[source] += size
    share, copies = targets(words), {}
    for source, total in words.items():
        mine = [(i, size, u) for i, (s, size, u) in enumerate(rows) if s == source]
        ratio = share[source] / total if total else 0
        middle = sum(size * size / (size + 500) for _, size, _ in mine) / total if total else 0
        lean = min(1.0, 3 / ratio - 1) if ratio else 0
        line, rest = [], share[source]
        for i, size, u in mine:
            expected = ratio * (1 + lean * (size / (size + 500) - middle))
            copies[i] = int(expected + 1e-9)
            rest -= copies[i] * size
            chance = expected - copies[i]
            if chance > 1e-9 and size:
                line.append((u / (1 - u) / (chance / (1 - chance)), i, size))
        passed, small = [], None
        for k, (_, i, size) in enumerate(sorted(line)):
            if small is None and size > rest:
                small = share[source] / 100
            if size <= rest and (small is None or small < rest):
                copies[i] += 1
                rest -= size
            else:
                passed.append((abs(size - rest), k, i, size))
        passed = [(abs(size - rest), k, i) for _, k, i, size in passed]
        if passed and min(passed)[0] < rest:
            copies[min(passed)[2]] += 1
    return copies


def make(draw, n):
    sizes = [draw.choice([0, 1, 30, 200, 900, 4000]) for _ in range(n)]
    sources = draw.choices(["a", "b", "c", "d", None], [60, 25, 5, 5, 5], k=n)
    return [(i, " ".join(["w"] * size) if size else draw.choice([None, "", " "]), source, "x") for i, (size, source) in enumerate(zip(sizes, sources))]


def test_like_one_document_at_a_time(spark):
    docs = spark.createDataFrame(make(random.Random(4), 600), "doc_id long, text string, source string, rank string").repartition(5)
    draws = {r[0]: r[1] for r in docs.select("doc_id", uniform("doc_id", F.length("text"))).collect()}
    got = {r.doc_id: r for r in mix_sources(docs).collect()}
    rows = [(got[i].source, got[i].size, draws[i]) for i in range(len(got))]
    want = plain(rows)
    assert {i: r.copies for i, r in got.items()} == want
    for source in {r.source for r in got.values()}:
        mine = [r for r in got.values() if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 0.01 * mine[0].target


def test_longer_documents_are_taken_as_often_as_expected(spark):
    """Over many draws, copies come close to each document's own expected number."""
    rows = [(i, " ".join(["w"] * (20 if i % 2 else 2000)), "a" if i < 300 else "b") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken, expected = defaultdict(list), {}
    for seed in range(6):
        for r in mix_sources(docs, seed=seed).collect():
            taken[r.source, r.size].append(r.copies)
            expected[r.source, r.size] = r.expected
    assert expected["a", 2000] > 1.5 * expected["a", 20]
    for group, copies in taken.items():
        assert abs(sum(copies) / len(copies) - expected[group]) < 0.06


def test_many_equal_rows(spark):
    """Rows that share identifier and text are dealt to all partitions and still meet the target."""
    docs = spark.createDataFrame([(None, "one two three", "a")], "doc_id long, text string, source string").crossJoin(spark.range(20_000)).drop("id")
    got = mix_sources(docs.unionByName(spark.createDataFrame([(1, "x " * 5000, "b")], docs.schema)))
    sums = {r.source: r for r in got.groupBy("source").agg({"taken": "sum", "target": "max", "copies": "max"}).collect()}
    assert abs(sums["a"]["sum(taken)"] - sums["a"]["max(target)"]) <= 3 and sums["b"]["max(copies)"] <= 3


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
