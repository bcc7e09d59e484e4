"""Runs of repeated words against a search that tries every period."""

import random
import re

from tablewash.llm.periodic_runs import periodic_runs, run_summary

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words, least_words, least_periods):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop - start >= period:
                found.setdefault((start, stop + period), period)
            start = max(stop, start) + 1
    return sorted((s, e - s, p) for (s, e), p in found.items() if e - s >= max(least_words, least_periods * p))


def looping_texts():
    draw = random.Random(3)
    texts = [None, "", " \n\t", "one", "a b " * 12, "a b " * 11 + "a", "la " * 30_000, "x" * 100_000, "é 漢 字 " * 9]
    for _ in range(150):
        words = [f"w{draw.randrange(draw.choice([1, 2, 3, 50]))}" for _ in range(draw.randrange(70))]
        for _ in range(draw.randrange(3)):
            period = words[-draw.randint(1, 12):] or ["w"]
            words += (period * 9)[:draw.randrange(80)] + [f"w{draw.randrange(3)}"]
        texts.append("  ".join(words))
    return texts


def test_all_runs_and_what_is_left(spark):
    texts = looping_texts()
    rows = [(i, t, "runs", 1) for i, t in enumerate(texts)] + [(None, texts[4], "", 2)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int").repartition(4)
    for least_words, least_periods in ((24, 3), (4, 2)):
        got = periodic_runs(docs, least_words=least_words, least_periods=least_periods).collect()
        assert len(got) == len(rows)
        for r in got:
            words = WORD.findall(texts[4 if r.doc_id is None else r.doc_id] or "")
            if len(words) > 10_000:
                assert [tuple(x) for x in r.runs] == [(0, len(words), 1)] and r.collapsed == words[0]
                continue
            runs = plain_runs(words, least_words, least_periods)
            gone = {i for s, size, p in runs for i in range(s + p, s + size)}
            assert [tuple(x) for x in r.runs] == runs
            assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone) and r.n_words == len(words)


def test_summary_takes_the_most_repeated_run(spark):
    text = "a b c d " * 6 + "x " + "e f " * 12 + "y " + "g h " * 12 + "z"
    got = run_summary(periodic_runs(spark.createDataFrame([(1, text), (2, "a")], "doc_id long, text string"))).orderBy("doc_id").collect()
    assert [(r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in got] == [(3, 25, 24, 2, 12000), (0, None, None, None, None)]


def test_empty_table(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id string, text string")).collect() == []
