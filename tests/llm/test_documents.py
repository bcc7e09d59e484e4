"""The corpus operators against plain Python on small tables made up for the tests, with odd rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablewash.llm import (exact_dedup, language_id, mixing, near_dedup, neighbour_search, piece_sampling, quotation_linking,
                           samples, sharding, substring_dedup, toxicity)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, id string, text_sha256 string"  # the last two clash with results


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    words = ["w%d" % i for i in range(300)]
    passage = " ".join(draw.choices(words, k=30))
    found = [" ".join(draw.choices(words, k=draw.choice([1, 4, 5, 19, 60, 120]))) for _ in range(60)]
    found += [t.replace(t.split()[0], "other", 1) for t in found[:20]] + found[:10]
    found += [f"{t} {passage}\n{t}" for t in found[10:25]]
    return [*found, None, "", " \t", "the " * 400, "x" * 50_000, "é ▁ 漢字"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "id", "hash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def test_exact_duplicates(docs, texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    got = {tuple(r) for r in exact_dedup.exact_duplicates(docs, fan_in=2).collect()}
    assert got == {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}


def test_repeated_rows_keep_one(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    got = exact_dedup.exact_duplicates(rows).collect()
    assert Counter((r["doc_id"], r["kept"]) for r in got) == {(1, True): 1, (1, False): 1, (None, False): 1, (None, True): 1}


def test_near_duplicates(docs, texts):
    sets = []
    for t in texts:
        w = WORD.findall(t or "")
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {(i, len(sets[i]), group[i]) for i in range(len(texts))}


def test_repeated_passages(docs, texts):
    seen, expected = set(), set()
    for i, t in enumerate(texts):
        w = WORD.findall(t or "")
        gone = [False] * len(w)
        for s in range(len(w) - 19):
            key = tuple(w[s:s + 20])
            if key in seen:
                gone[s:s + 20] = [True] * 20
            seen.add(key)
        kept = " ".join(x for x, g in zip(w, gone) if not g)
        expected.add((i, len(w), sum(gone), hashlib.sha256(kept.encode()).hexdigest()))
    assert {tuple(r) for r in substring_dedup.remove_repeats(docs).collect()} == expected


def test_shards(docs, texts):
    rows = sharding.pack_documents(docs, shards=4).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize("common", [None, "", "a"])
def test_shards_share_a_short_common_text(spark, common):
    draw = random.Random(2)
    rows = [(i, common if i % 3 == 0 else " ".join(f"w{draw.random()}" for _ in range(20))) for i in range(12_000)]
    got = sharding.pack_documents(spark.createDataFrame(rows, "doc_id long, text string")).groupBy("shard").agg(
        F.count("doc_id").alias("rows"), F.sum("size").alias("bytes")).collect()
    assert len(got) == 16 and sum(r["rows"] for r in got) == len(rows)
    for what, most in (("rows", 1.1), ("bytes", 1.02)):
        assert max(r[what] for r in got) <= most * sum(r[what] for r in got) / 16


def test_mix(docs):
    rows = mixing.mix_sources(docs).collect()
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    total, targets = sum(r["size"] for r in rows), {r["source"]: r["target"] for r in rows}
    assert sum(targets.values()) == pytest.approx(total)
    assert sorted(map(tuple, rows), key=lambda r: r[-1]) == sorted(map(tuple, mixing.mix_sources(docs).collect()), key=lambda r: r[-1])


def test_pieces_decode_to_the_text(docs, texts):
    model = piece_sampling.default_model()
    encoded = piece_sampling.encode_texts(docs, model)
    back = {r["doc_id"]: r["text"] for r in piece_sampling.decode_texts(encoded, model).collect()}
    assert back == {i: t or "" for i, t in enumerate(texts)}


def test_neighbours(spark):
    values = np.random.default_rng(3).standard_normal((200, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, values[0].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in neighbour_search.nearest(table, table.filter("vec_id % 20 = 0"), top=5).orderBy("rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    values, ids = np.vstack([values, values[:1]]), np.append(np.arange(200), 903)
    assert set(got) == set(range(0, 200, 20))
    hits = [len(set(got[q]) & set(ids[[k for k in np.lexsort((ids, -(values @ values[q]))) if ids[k] != q][:5]].tolist())) for q in got]
    assert sum(hits) >= 0.9 * 5 * len(hits)


def nearest_matches(spark, values, queries):
    """Share of the true 20 nearest that the search finds."""
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), pa.array(values.ravel()))
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(values)), "embedding": lists}))
    got = defaultdict(set)
    for r in neighbour_search.nearest(table, table.filter(F.col("vec_id").isin(queries))).collect():
        got[r["query_id"]].add(r["vec_id"])
    true = {q: set([k for k in np.argsort(-(values @ values[q]))[:21].tolist() if k != q][:20]) for q in queries}
    return sum(len(got[q] & true[q]) for q in queries) / (20 * len(queries))


def test_neighbours_of_mixed_lengths(spark):
    draw = np.random.default_rng(4)
    values = draw.standard_normal((3000, 64)) * draw.uniform(0.5, 1.5, (3000, 1))
    values[7] *= 10_000
    assert nearest_matches(spark, values, list(range(0, 3000, 60))) == 1


def test_neighbours_in_a_larger_table(spark):
    values = np.random.default_rng(6).standard_normal((65_536, 64))
    values /= np.linalg.norm(values, axis=1, keepdims=True)
    assert nearest_matches(spark, values, list(range(0, 65_536, 1024))) == 1


def test_grammar_scores_clauses():
    machine, t = toxicity.grammar(), toxicity

    def kind(*symbols):
        state = machine.start
        for s in symbols:
            state, _ = machine.step(state, s)
        return machine.step(state, t.END)[1]

    names = [*t.KINDS, None]
    found = [kind(t.TARGET, t.OTHER, t.INSULT), kind(t.INSULT), kind(t.THREAT, t.TARGET), kind(t.NOT, t.INSULT), kind(t.SAID, t.TARGET, t.INSULT), kind(t.THREAT)]
    assert [None if k is None else names[k] for k in found] == ["aimed", "insult", "threat", "denied", "quoted", None]


def test_toxicity_without_labels(spark):
    rows = spark.createDataFrame([(1, "You are an idiot."), (2, "A fine day."), (3, None), (4, "")], "doc_id long, text string")
    labelled = spark.createDataFrame([], "doc_id long, text string, toxic int")
    assert {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(rows, labelled).collect()} == {1: 1, 2: 0, 3: 0, 4: 0}


def test_sampled_texts_are_picked_before_the_join_with_labels(spark):
    texts = spark.createDataFrame([(i % 400, f"text {i}") for i in range(500)] + [(None, "no id"), (7, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 3 % 2) for i in range(400)] + [(7, 0)], "doc_id long, toxic int")
    sample = samples.per_label(texts.join(labels, "doc_id"), "toxic", "doc_id", 40)
    found = samples.keys_first(sample, "doc_id")
    assert 0 < found.count() < 200 and Counter(found.collect()) == Counter(sample.collect())
    joins = re.findall(r"Join (\w+)", found._jdf.queryExecution().optimizedPlan().toString())
    assert joins[:2] == ["Inner", "LeftSemi"]  # from the top: the labels are joined to texts already picked


def test_sampled_rows_without_identifiers_stay(spark):
    rows = spark.createDataFrame([(None, "a"), (None, "a"), (1, "b"), (1, None)], "id long, text string")
    assert Counter(samples.keys_first(rows, "id").collect()) == Counter(rows.collect())


def test_terms_count_by_different_neighbours(spark):
    draw = random.Random(8)
    words = ["a", "Abcd", "abcde", "abcdef", "abcdefgh", "école", "ÉCOLES", "x9y"]
    rows = [(" ".join(draw.choices(words, k=draw.choice([1, 2, 9]))), i % 2) for i in range(40)]
    rows += [*rows[:5], (None, 1), ("", 0), ("12 !", 1), ("only-harmless", 0)]
    seen = set()
    for text, toxic in rows:
        found = re.findall(r"[^\W\d_]+", (text or "").lower())
        for word, after in zip(found, ["", *found]):
            seen |= {(word, after, toxic)} | {(word[:n] + "*", word, toxic) for n in (4, 5, 6) if len(word) > n}
    bad, good = (Counter(term for term, _, toxic in seen if toxic == t) for t in (1, 0))
    terms = toxicity.count_terms(spark.createDataFrame(rows, "text string, toxic int"))
    assert {tuple(r) for r in terms.collect()} == {(t, bad[t], good[t]) for t in bad | good}
    shuffled = re.findall(r"hashpartitioning\((.*?)\)", terms._jdf.queryExecution().executedPlan().toString())
    assert shuffled and not any("term" in keys and "toxic" in keys for keys in shuffled)  # beginnings travel as counts only


def test_languages_on_unseen_texts(spark):
    draw = random.Random(1)
    kinds = {"aa": ["bala", "kala", "mala", "sala"], "oo": ["tyro", "pyro", "gyro", "syro"]}
    rows = [(i, " ".join(draw.choices(kinds[k], k=30)), k) for i, k in enumerate(["aa", "oo"] * 60)]
    table = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", None)], "doc_id long, text string, lang string")
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_languages(table, table.filter("doc_id < 80")).collect()}
    assert got[900] == got[901] == "und"
    assert sum(got[i] == k for i, _, k in rows[80:]) >= 38


def test_conversations_from_quotes(spark):
    # An invented exchange.
    rows = [(1, "Hello there"), (2, "> Hello there\nHi"), (5, "> > hello  THERE\n> Hi\nHow are you"), (7, "Alone"), (8, None)]
    got = quotation_linking.link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {(r["message_id"], r["conversation_id"], r["position"], r["parent_id"], r["own_text"]) for r in got} == {
        (1, 1, 0, None, "Hello there"), (2, 1, 1, 1, "Hi"), (5, 1, 2, 2, "How are you"), (7, 7, 0, None, "Alone"), (8, 8, 0, None, "")}


def test_conversations_from_partial_quotes(spark):
    # Invented exchanges: a paragraph, a line, answers in between, a common line, and a message that is missing.
    rows = [(1, "One two\nthree\n\nFour five six\n\nRegards"), (2, "Unrelated\n\nRegards"), (3, "> Four five six\n>\n> Regards\nSeven"),
            (4, "> One two three\nEight\n> Four five six\nNine"), (5, "> three\nTen"), (6, "> > Seven\n> Lost\nEleven"), (7, "> Nine\nTwelve")]
    got = quotation_linking.link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {(r["message_id"], r["conversation_id"], r["parent_id"]) for r in got} == {
        (1, 1, None), (2, 2, None), (3, 1, 1), (4, 1, 1), (5, 1, 1), (6, 1, None), (7, 1, 4)}


@pytest.mark.parametrize("operator", [exact_dedup.exact_duplicates, near_dedup.near_duplicates, substring_dedup.remove_repeats,
                                      sharding.pack_documents, mixing.mix_sources])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []
