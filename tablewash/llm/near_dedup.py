"""Near-duplicate detection with b-bit MinHash.

1. Each text becomes the set of its five-word shingles, and the set a row of
   MinHash minima.  Equal sets form one class; its smallest document stands for
   all of them from here on.
2. The minima are cut into bands.  Documents that agree on a whole band are
   candidates.  Of the minima only the low ``BITS`` bits are kept, packed into
   64-bit planes; bit counts of their differences estimate the similarity of a
   candidate pair, corrected for bits that agree by chance.  A second sketch
   holds the parity of the number of shingles that fall on each of its bits.
   Two of these differ in at most as many bits as the sets differ in shingles,
   so it rules out near misses that the estimate can't tell from links, and
   never a link.
3. Within a band's bucket every document is first compared with one drawn
   member only, another one in each bucket.  That is linear in the bucket's size
   and joins nearly all of a group of near copies.  Documents that this leaves
   outside the drawn member's component are then compared with the rest of the
   bucket, so no link between components is missed.
4. A pair is linked only when its full shingle sets confirm the similarity.
   Components of links are the groups of near duplicates.

With 128 minima in 32 bands, a pair of similarity 0.75 shares no band with a
probability of about 0.000005.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm.components import connected_components
from tablewash.llm.staging import staged
from tablewash.llm.wordarrays import Words, in_slices, mix, run_hashes, split_words
from tablewash.session import read_table

MINIMA, BANDS, BITS = 128, 32, 2
PLANES = [f"plane{i}" for i in range(BITS * MINIMA // 64)]
PARITIES = [f"parity{i}" for i in range(16)]
#: Estimates this far below the threshold still go to the exact comparison: over four standard errors.
SLACK = 0.2

_draw = np.random.default_rng(20240607)
_FACTORS = _draw.integers(0, 1 << 31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _draw.integers(0, 1 << 32, MINIMA, dtype=np.uint32)


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as (text index, 64-bit hash), ordered by text.

    A text with fewer words than ``length`` has one shingle, all its words.
    """
    hashes, counts = words.hashes(), words.counts
    runs = run_hashes(hashes, length)
    whole = (words.place() + length <= np.repeat(counts, counts))[:len(runs)]
    rows, found = [words.row()[:len(runs)][whole]], [runs[whole]]
    for n in range(1, length):
        short = np.flatnonzero(counts == n)
        if len(short):
            rows.append(short)
            found.append(run_hashes(hashes, n)[words.first[short]] + np.uint64(n))
    row, shingle = np.concatenate(rows), np.concatenate(found)
    order = np.lexsort((shingle, row))
    row, shingle = row[order], shingle[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (shingle[1:] != shingle[:-1])
    return row[new], shingle[new]


def _signatures(length: int):
    columns = ["id", "n_shingles", "set1", "set2", *PLANES, *PARITIES, "bands"]

    def run(batches):
        for batch in in_slices(batches, "text", limit=2 << 20):
            row, shingle = shingle_sets(split_words(batch.column(1), lower=True), length)
            n = np.bincount(row, minlength=batch.num_rows)
            full = np.flatnonzero(n)
            starts = (np.cumsum(n) - n)[full]
            minima = np.zeros((len(full), MINIMA), dtype=np.uint32)
            sums = [np.zeros(batch.num_rows, dtype=np.uint64) for _ in range(2)]
            bands = np.zeros((len(full), BANDS), dtype=np.uint64)
            parities = np.zeros((batch.num_rows, len(PARITIES)), dtype=np.uint64)
            if len(full):
                bit, word = np.uint64(1) << (shingle & np.uint64(63)), (shingle >> np.uint64(6)) % np.uint64(len(PARITIES))
                for i in range(len(PARITIES)):
                    parities[full, i] = np.bitwise_xor.reduceat(np.where(word == i, bit, np.uint64(0)), starts)
                for i, total in enumerate(sums):
                    total[full] = np.add.reduceat(mix(shingle + np.uint64(i)), starts)
                low = (shingle >> np.uint64(32)).astype(np.uint32)
                for i in range(MINIMA):
                    minima[:, i] = np.minimum.reduceat(low * _FACTORS[i] + _SHIFTS[i], starts)
            mixed = mix(minima.astype(np.uint64) + np.arange(MINIMA, dtype=np.uint64) * np.uint64(1 << 32))
            per = MINIMA // BANDS
            for j in range(per):
                bands = mix(bands * np.uint64(31) + mixed[:, j::per])
            planes = np.zeros((batch.num_rows, len(PLANES)), dtype=np.int64)
            bits = [np.packbits((mixed >> np.uint64(b)) & np.uint64(1) == 1, axis=1) for b in range(BITS)]
            planes[full] = np.concatenate(bits, axis=1).view(np.int64)
            ends = np.concatenate([[0], np.cumsum(np.where(n > 0, BANDS, 0))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(n, pa.int64()), *(pa.array(s.view(np.int64)) for s in sums),
                *(pa.array(planes[:, i]) for i in range(len(PLANES))),
                *(pa.array(parities[:, i].view(np.int64)) for i in range(len(PARITIES))),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.reshape(-1).view(np.int64))),
            ], columns)

    return run


def estimated_similarity(x: str, y: str):
    """Similarity estimated from the packed low bits of two signatures (struct columns ``x`` and ``y``)."""
    words = MINIMA // 64
    apart = None
    for w in range(words):
        differs = None
        for b in range(BITS):
            one = F.col(f"{x}.plane{b * words + w}").bitwiseXOR(F.col(f"{y}.plane{b * words + w}"))
            differs = one if differs is None else differs.bitwiseOR(one)
        apart = F.bit_count(differs) if apart is None else apart + F.bit_count(differs)
    chance = 1 / (1 << BITS)
    return (1 - apart / MINIMA - chance) / (1 - chance)


def fewest_differences(x: str, y: str):
    """A lower bound of the number of shingles that only one of two signatures' sets has."""
    return sum((F.bit_count(F.col(f"{x}.{p}").bitwiseXOR(F.col(f"{y}.{p}"))) for p in PARITIES[1:]),
               F.bit_count(F.col(f"{x}.{PARITIES[0]}").bitwiseXOR(F.col(f"{y}.{PARITIES[0]}"))))


def _confirm(length: int, percent: int):
    def run(batches):
        for batch in in_slices(batches, "text_a", "text_b"):
            row_a, in_a = shingle_sets(split_words(batch.column(2), lower=True), length)
            row_b, in_b = shingle_sets(split_words(batch.column(3), lower=True), length)
            size_a, size_b = (np.bincount(r, minlength=batch.num_rows) for r in (row_a, row_b))
            # The text index goes into the hash, so one search finds what each pair shares.
            key_a, key_b = (mix(s ^ mix(r.astype(np.uint64) + np.uint64(1))) for r, s in ((row_a, in_a), (row_b, in_b)))
            both = np.bincount(row_b[np.isin(key_b, key_a)], minlength=batch.num_rows)
            linked = 100 * both >= percent * (size_a + size_b - both)
            yield batch.select(["a", "b"]).filter(pa.array(linked & (both > 0)))

    return run


def confirmed_links(pairs: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose texts (``id, text``) share enough of their shingles."""
    joined = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(_confirm(length, percent), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    length: int = 5, percent: int = 75) -> DataFrame:
    """The group of near duplicates of every row.

    Words are cut at ASCII white space, with A-Z lower-cased.  Two documents
    are linked when their sets of ``length``-word shingles share at least
    ``percent`` per cent of their union.

    Returns ``id_col, n_shingles, component_id, kept``, one row per input row;
    ``component_id`` is the smallest identifier that links lead to, and the
    document that bears it is kept.  Texts without words, and null, are linked
    with nothing.  Rows without an identifier take no part and are kept.  An
    empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    planes = ", ".join(f"{p} long" for p in PLANES + PARITIES)
    rows = staged(texts.mapInArrow(
        _signatures(length), f"id long, n_shingles long, set1 long, set2 long, {planes}, bands array<long>"), "signatures")
    sets = ["set1", "set2"]
    classes = rows.filter("n_shingles > 0").groupBy(*sets).agg(F.min("id").alias("node"))
    heads = rows.join(classes.select("node", *sets), [*sets]).filter("id = node").dropDuplicates(["node", *sets])
    buckets = staged(heads.select("node", F.explode("bands").alias("band")), "bands")
    drawn = F.min_by("node", F.xxhash64("node", "band"))
    shared = buckets.groupBy("band").agg(drawn.alias("pivot"), F.min("node").alias("first"), F.max("node").alias("last")).filter(
        "first < last").select("band", "pivot")
    members = staged(buckets.join(shared, "band"), "buckets")
    involved = members.select(F.col("node").alias("id")).distinct()
    signs = staged(heads.select("node", F.struct("n_shingles", *PLANES, *PARITIES).alias("sign")).join(
        involved, F.col("node") == F.col("id"), "left_semi"), "signs")

    def likely(pairs: DataFrame) -> DataFrame:
        """Pairs ``a, b`` with signatures ``x, y`` that sizes and sketches don't rule out, once each."""
        ratio = F.least("x.n_shingles", "y.n_shingles") * 100 >= F.greatest("x.n_shingles", "y.n_shingles") * percent
        near = estimated_similarity("x", "y") >= percent / 100 - SLACK
        # A link's sets differ in at most (100 - percent) / (100 + percent) of their summed sizes.
        bound = fewest_differences("x", "y") * (100 + percent) <= (F.col("x.n_shingles") + F.col("y.n_shingles")) * (100 - percent)
        return pairs.filter(ratio & near & bound).select("a", "b").distinct()

    bodies = staged(texts.join(involved, "id", "left_semi"), "bodies")
    stars = members.filter("node <> pivot").select(F.least("pivot", "node").alias("a"), F.greatest("pivot", "node").alias("b")).distinct()
    stars = stars.join(signs.select(F.col("node").alias("a"), F.col("sign").alias("x")), "a").join(
        signs.select(F.col("node").alias("b"), F.col("sign").alias("y")), "b")
    first = staged(confirmed_links(likely(stars), bodies, length, percent), "confirmed")
    groups = connected_components(first)

    # What the drawn member of a bucket didn't reach meets the other members.  Their signatures
    # are compared inside the join, which hands on only the pairs that may be similar enough.
    placed = members.join(signs, "node").join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
    pivots = groups.select(F.col("node").alias("pivot"), F.col("component").alias("pivot_group"))
    apart = placed.join(pivots, "pivot", "left").filter(F.col("group") != F.coalesce("pivot_group", "pivot"))
    others = placed.select("band", F.col("node").alias("other"), F.col("group").alias("other_group"), F.col("sign").alias("y"))
    left = apart.withColumnRenamed("sign", "x").join(others, "band").filter(
        "group <> other_group and other <> pivot").withColumns({"a": F.least("node", "other"), "b": F.greatest("node", "other")})
    second = confirmed_links(likely(left), bodies, length, percent)
    groups = connected_components(first.unionByName(second))

    found = classes.join(groups, "node", "left").select(*sets, F.coalesce("component", "node").alias("group"))
    return rows.join(found, sets, "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("group", "id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near duplicates over the whole ``documents`` table."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
