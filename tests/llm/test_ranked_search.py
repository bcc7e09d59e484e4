"""Ranked search against a plain score of every document; the texts are made up for the test."""

import math
import random
import re
from collections import Counter

import pytest

from tablewash.llm.ranked_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, top):
    bags = [Counter(terms(t)) for _, t in docs]
    n, length = sum(bool(b) for b in bags), sum(sum(b.values()) for b in bags)
    df = Counter(t for b in bags for t in b)
    found = []
    for item, text in items:
        scored = []
        for (doc, _), bag in zip(docs, bags):
            m = 75 + 25 * sum(bag.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m))
                        for t in terms(text) if t in bag)
            if score > 0:
                scored.append((-score, math.inf if doc is None else doc))
        found += [(item, k + 1, None if d == math.inf else d, -s) for k, (s, d) in enumerate(sorted(scored)[:top])]
    return found


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)
    words = [f"w{i}" for i in range(120)] + ["É", "ß", "漢字", "K", "A1"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(draw.choices(words, weights, k=draw.choice([1, 5, 40, 90])))) for i in range(300)]
    docs += [(1000 + i, docs[7][1]) for i in range(60)] + [(5, docs[5][1]), (None, docs[9][1])]  # copies tie
    docs += [(2000, None), (2001, ""), (2002, " -- "), (2003, "w1, " * 30_000), (-4, "W1/a1")]
    items = [(i, " ".join(draw.choices(words, k=draw.choice([1, 6, 30])))) for i in range(25)]
    return docs, [*items, (30, docs[7][1].upper()), (31, None), (32, "?"), (33, "unknown"), (None, "w3 w3 w4")]


@pytest.mark.parametrize("settings", [{}, {"top": 3, "owners": 6, "block_rows": 40, "at_once": 150}])
def test_best_documents(spark, rows, settings):
    docs, items = rows
    table = spark.createDataFrame([(*d, 0, "x") for d in docs], "doc_id long, text string, rank int, item string").repartition(4)
    wanted = spark.createDataFrame([*items, items[3]], "item_id long, text string")
    got = rank_documents(table, wanted, **settings).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(plain(docs, items, settings.get("top", 20)), key=repr)


def test_empty_tables(spark, rows):
    docs, items = (spark.createDataFrame(r, f"{k} long, text string") for r, k in zip(rows, ("doc_id", "item_id")))
    assert rank_documents(docs.limit(0), items).collect() == []
    assert rank_documents(docs, items.limit(0)).collect() == []
