"""Removal of passages that repeat across or within documents, by seed and extend.

A passage counts as repeated where a window of ``length`` consecutive words
also starts earlier: in a document with a smaller identifier, or earlier in the
same document.

1. Anchors.  Of the short word runs inside every window the one with the
   smallest hash is its anchor (winnowing).  Equal windows have equal anchors,
   and neighbouring windows mostly share one, so about one word in nine starts
   an anchor.
2. Seeds.  A join keeps the anchors that occur in several documents.
3. Extension.  Where all documents have the same words around an anchor, as far
   as its windows reach, the match extends over the whole reach.  Elsewhere the
   document's windows around the anchor are compared one by one, which ends
   each repeat at its exact word.

Repeats inside one document are found in the document itself.  All comparisons
between documents are joins and aggregates on hashes, linear in the number of
occurrences: no pairs of documents are formed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm.staging import staged
from tablewash.llm.wordarrays import Words, in_slices, mix, run_hashes, split_words
from tablewash.session import read_table

SEED_WORDS = 5
_SPACE = np.uint8(0x20)


class Windows:
    """All windows of a batch of texts, and the anchor that each of them chooses."""

    def __init__(self, words: Words, length: int):
        hashes, counts, place = words.hashes(), words.counts, words.place()
        self.hash = run_hashes(hashes, length)
        whole = (place + length <= np.repeat(counts, counts))[:len(self.hash)]
        self.at = np.flatnonzero(whole)               # index of each window's first word
        self.hash = self.hash[self.at]
        self.row, self.start = words.row()[self.at], place[self.at]
        seeds = run_hashes(hashes, SEED_WORDS)
        best, chosen = seeds[self.at], self.at.copy()
        for shift in range(1, length - SEED_WORDS + 1):
            other = seeds[self.at + shift]
            less = other < best
            best = np.where(less, other, best)
            chosen[less] = self.at[less] + shift
        self.seed = best
        # Neighbouring windows with the same anchor form its reach.
        new = np.ones(len(chosen), dtype=bool)
        new[1:] = (chosen[1:] != chosen[:-1]) | (self.row[1:] != self.row[:-1])
        self.first = np.flatnonzero(new)
        self.last = np.append(self.first[1:], len(chosen))[:len(self.first)] - 1

    def reaches(self) -> np.ndarray:
        """Hash of all words within reach of each anchor: its first and last window cover them."""
        return mix(self.hash[self.first] * np.uint64(31) + mix(self.hash[self.last] + (self.last - self.first).astype(np.uint64)))

    def seen_before(self) -> np.ndarray:
        """Windows whose words also start earlier in the same text."""
        key = mix(self.hash ^ mix(self.row.astype(np.uint64)))
        order = np.argsort(key, kind="stable")
        again = np.zeros(len(key), dtype=bool)
        again[order[1:]] = key[order[1:]] == key[order[:-1]]
        return again


def _anchors(length: int):
    def run(batches):
        for batch in in_slices(batches, "text"):
            w = Windows(split_words(batch.column(1)), length)
            row, reach = w.row[w.first], w.reaches()
            # Within one text the first occurrence speaks for all; later ones are found in the text itself.
            _, once = np.unique(mix(reach ^ mix(row.astype(np.uint64))), return_index=True)
            yield pa.RecordBatch.from_arrays([
                pa.array(w.seed[w.first][once].view(np.int64)), pa.array(reach[once].view(np.int64)),
                batch.column(0).take(pa.array(row[once]))], ["seed", "reach", "id"])

    return run


def _without(words: Words, at: np.ndarray, length: int):
    """Drop every word that a window starting at word index ``at`` covers.

    Returns the removed words per text and the SHA-256 of the rest, joined by single spaces.
    """
    steps = np.zeros(len(words.starts) + length + 1, dtype=np.int32)
    np.add.at(steps, at, 1)
    np.add.at(steps, at + length, -1)
    kept = np.cumsum(steps)[:len(words.starts)] == 0
    row = words.row()
    gone = np.bincount(row[~kept], minlength=len(words.first) - 1)
    index = np.flatnonzero(kept)
    rows = row[index]
    final = np.ones(len(index), dtype=bool)
    final[:-1] = rows[1:] != rows[:-1]
    starts, ends = words.starts[index], words.ends[index]
    # Keep the bytes of these words and, but for each text's last one, the white space after them as one space.
    flags = np.zeros(len(words.data) + 1, dtype=np.int8)
    flags[starts] += 1
    flags[ends] -= 1
    mask = np.cumsum(flags[:-1], dtype=np.int8).astype(bool)
    data = words.data.copy()
    gaps = ends[~final]
    mask[gaps], data[gaps] = True, _SPACE
    text = data[mask].tobytes()
    sizes = np.bincount(rows, weights=(ends - starts) + ~final, minlength=len(words.first) - 1).astype(np.int64)
    cuts = np.concatenate([[0], np.cumsum(sizes)])
    return gone, [hashlib.sha256(text[cuts[i]:cuts[i + 1]]).hexdigest() for i in range(len(sizes))]


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A list column as (row of each item, items); null counts as empty."""
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(column)), sizes), column.flatten().to_numpy(zero_copy_only=False)


def _extend(length: int):
    """Apply the matches that are settled; hand on texts with windows that must be compared one by one."""
    names = ["id", "n_words", "n_removed", "kept_sha256", "text", "settled", "open"]

    def run(batches):
        for batch in in_slices(batches, "text"):
            words = split_words(batch.column(1))
            w = Windows(words, length)
            reach, row = w.reaches(), w.row[w.first]
            keys = mix(reach ^ mix(row.astype(np.uint64)))
            chosen = []
            for column in (batch.column(2), batch.column(3)):
                of, wanted = _lists(column)
                hit = np.isin(keys, mix(wanted.astype(np.int64).view(np.uint64) ^ mix(of.astype(np.uint64))))
                marks = np.zeros(len(w.at) + 1, dtype=np.int32)
                marks[w.first[hit]] += 1
                np.add.at(marks, w.last[hit] + 1, -1)
                chosen.append(np.cumsum(marks)[:-1] > 0)
            settled = chosen[0] | w.seen_before()
            pending = chosen[1] & ~settled
            gone, digests = _without(words, w.at[settled], length)
            waits = np.bincount(w.row[pending], minlength=batch.num_rows) > 0

            def listed(which, values, kind):
                which = which & waits[w.row]
                ends = np.concatenate([[0], np.cumsum(np.bincount(w.row[which], minlength=batch.num_rows))])
                return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values[which], kind))

            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(words.counts.astype(np.int64)), pa.array(gone.astype(np.int64)), pa.array(digests),
                batch.column(1).take(pa.array(np.arange(batch.num_rows), mask=~waits)),
                listed(settled, w.start, pa.int32()), listed(pending, w.hash.view(np.int64), pa.int64())], names)

    return run


def _finish(length: int):
    """Remove the settled windows and those found to start in an earlier document."""
    def run(batches):
        for batch in in_slices(batches, "text"):
            words = split_words(batch.column(1))
            w = Windows(words, length)
            of, starts = _lists(batch.column(2))
            again, found = _lists(batch.column(3))
            keys = mix(w.hash ^ mix(w.row.astype(np.uint64)))
            hit = np.isin(keys, mix(found.astype(np.int64).view(np.uint64) ^ mix(again.astype(np.uint64))))
            at = np.concatenate([words.first[of] + starts.astype(np.int64), w.at[hit]])
            gone, digests = _without(words, at, length)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(words.counts.astype(np.int64)), pa.array(gone.astype(np.int64)), pa.array(digests)],
                ["id", "n_words", "n_removed", "kept_sha256"])

    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 20) -> DataFrame:
    """What is left of every text without the passages that occur earlier.

    Returns ``id_col, n_words, n_removed, kept_sha256`` (hash of the kept words
    joined by single spaces), one row per input row.  Windows are judged on the
    input, not on what is left.  Null counts as a text without words.  Rows
    that share an identifier don't count as earlier than one another, and rows
    without one are only compared with themselves.  An empty table gives an
    empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    anchors = texts.filter("id is not null").mapInArrow(_anchors(length), "seed long, reach long, id long")
    seeds = anchors.groupBy("seed").agg(
        F.min("id").alias("earliest"), F.max("id").alias("latest"), F.min("reach").alias("one"), F.max("reach").alias("other")
    ).filter("earliest < latest").select("seed", "earliest", (F.col("one") == F.col("other")).alias("alike"))
    found = anchors.join(seeds, "seed").filter("not alike or id > earliest")
    per_text = found.groupBy("id").agg(
        F.collect_set(F.when(F.col("alike"), F.col("reach"))).alias("same"),
        F.collect_set(F.when(~F.col("alike"), F.col("reach"))).alias("differs"))
    judged = staged(
        texts.join(per_text, "id", "left").mapInArrow(
            _extend(length), "id long, n_words long, n_removed long, kept_sha256 string, text string, "
                             "settled array<int>, open array<long>"),
        "extended")

    windows = judged.filter("text is not null").select("id", F.explode("open").alias("window"))
    firsts = windows.groupBy("window").agg(F.min("id").alias("earliest"), F.max("id").alias("latest")).filter(
        "earliest < latest").drop("latest")
    repeated = windows.join(firsts, "window").filter("id > earliest").groupBy("id").agg(F.collect_set("window").alias("found"))
    rest = judged.filter("text is not null").select("id", "text", "settled").join(repeated, "id", "left").mapInArrow(
        _finish(length), "id long, n_words long, n_removed long, kept_sha256 string")
    return judged.filter("text is null").select(rest.columns).unionByName(rest).withColumnRenamed("id", id_col)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of ``documents`` without the 20-word passages that occur earlier."""
    return remove_repeats(read_table(spark, data_dir, "documents"))
