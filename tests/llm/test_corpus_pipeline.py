"""Every stage of the corpus pipeline on a small table with odd rows and clashing columns, made up for the test."""

import random
from collections import Counter

import pytest

import corpus_pipeline as P
from tablewash.llm import piece_sampling

SCHEMA = "doc_id long, text string, lang string, source string, text_sha256 string, copy long, copies string, id long, digest string, doc string"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(draw.choices(words, k=60)) for _ in range(60)]
    texts += [texts[0], texts[1], texts[2] + " more", None, "", "  ", "long " * 40_000]
    found = [(i, t, "en", f"s{i % 3}", f"h{i}", i, "c", 7, "d", "x") for i, t in enumerate(texts)]
    return [*found, found[5], (None, texts[4], None, None, None, None, None, None, None, None), (900, "own text", *[None] * 8)]


@pytest.fixture(scope="module")
def data_dir(spark, rows):
    from tablewash.session import new_folder

    folder = new_folder(spark, "corpus")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i % 9 == 0)) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def after(spark, stage, docs, data_dir):
    got = stage(spark, docs, data_dir)
    assert got.schema.names == docs.schema.names
    return Counter(map(tuple, got.collect()))


def test_stages_keep_whole_rows(spark, rows, data_dir):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    every = Counter(rows)
    assert after(spark, P.drop_toxic, docs, data_dir) <= every
    single = after(spark, P.drop_copies, docs, data_dir)
    last = {r[1] or "": r for r in sorted(rows, key=lambda r: -1 if r[0] is None else r[0])}
    assert single == Counter(last.values())
    near = after(spark, P.drop_near_copies, docs, data_dir)
    assert near == Counter(r for r in rows if r[0] not in (60, 61, 62))
    mixed = after(spark, P.mix, docs, data_dir)
    assert set(mixed) <= set(every) and sum(mixed.values()) > 0


def test_insults_go(spark, data_dir):
    draw = random.Random(2)
    words = ["".join(draw.choices("klmnoprstu", k=6)) for _ in range(300)]
    clean = [(i, " ".join(draw.choices(words, k=30)), "en", "s") for i in range(100, 160)]
    # An invented insult, labelled as toxic.
    rude = [(i, " ".join(draw.choices(words, k=20)) + f". You are a {draw.choice(words)} blorfhead!", "en", "s") for i in range(200, 260)]
    docs = spark.createDataFrame([*clean, *rude], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, 1, int(i >= 200)) for i, *_ in [*clean, *rude]], "doc_id long, quality int, toxic int")
    folder = f"{data_dir}/rude"
    labels.write.parquet(f"{folder}/labels.parquet")
    assert {r.doc_id for r in P.drop_toxic(spark, docs, folder).collect()} == {i for i, *_ in clean}


def test_empty_table(spark, rows, data_dir):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in P.STAGES[:-1]:
        assert stage(spark, docs, data_dir).collect() == []


def test_whole_pipeline_encodes_what_is_left(spark, data_dir):
    got = P.run(spark, data_dir)
    decoded = {r.text for r in piece_sampling.decode_texts(got, piece_sampling.default_model()).collect()}
    texts = {r.text or "" for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    assert decoded and {t or "" for t in decoded} <= texts
