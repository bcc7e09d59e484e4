"""Finds word sequences that repeat back to back, such as looping generated text.

A run is a stretch of words with a period: each word equals the one a period
further on.  Each run ends with a square, two equal halves of one period, whose
halves go on differently.  The search looks for these squares:

1. Texts in which no 16 words occur twice can't hold a run of 24 words and three
   periods; they are passed on at once.
2. For the others an enhanced suffix array is built (``suffixes.py``).  Each
   interval of suffixes with a common beginning of ``depth`` words is divided
   into two parts.  For every suffix of the smaller part it is looked up whether
   the suffix ``depth`` words before or after it lies in the other part: if so,
   the two are the halves of such a square.
3. Squares are rotated to the left as long as they stay squares, which gives
   the beginning of the run; squares of the same run are merged, and the
   smallest period stays.

Texts are independent of each other, so the job needs no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.llm.suffixes import SuffixArray, splits
from tablewash.llm.wordarrays import Words, in_slices, joined, mix, run_hashes, split_words

_AT_ONCE = 1 << 22  # suffixes looked up in one step


def _looping(words: Words, hashes: np.ndarray, window: int) -> np.ndarray:
    """Texts in which some ``window`` words occur twice."""
    found = np.zeros(len(words.counts), dtype=bool)
    seen = run_hashes(hashes, window)
    row = words.row()
    whole = np.flatnonzero(row[:len(seen)] == row[window - 1:]) if len(seen) else np.zeros(0, dtype=np.int64)
    keys = mix(seen[whole] ^ mix(row[whole].astype(np.uint64)))
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if len(twice):
        near = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
        found[row[whole[twice[near] == keys]]] = True
    return found


def _squares(suffixes: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
    """``start, period`` of the squares whose halves are followed by different words."""
    slot, left, right = splits(suffixes.common)
    depth, order, place = suffixes.common[slot].astype(np.int64), suffixes.order, suffixes.place
    before = slot - left <= right - slot                      # the left part is the smaller one
    low, size = np.where(before, left, slot), np.minimum(slot - left, right - slot)
    other_low, other_high = np.where(before, slot, left), np.where(before, right, slot)
    cuts, starts, periods = np.concatenate([[0], np.cumsum(size)]), [], []
    done = 0
    while done < len(slot):
        stop = max(done + 1, int(np.searchsorted(cuts, cuts[done] + _AT_ONCE, side="right")) - 1)
        which = np.repeat(np.arange(done, stop), size[done:stop])
        at = order[low[which] + np.arange(len(which)) - (cuts[which] - cuts[done])].astype(np.int64)
        for there, first in ((at + depth[which], at), (at - depth[which], at - depth[which])):
            near = place[np.clip(there, 0, len(place) - 1)]
            hit = (there >= 0) & (near >= other_low[which]) & (near < other_high[which])
            starts.append(first[hit])
            periods.append(depth[which[hit]])
        done = stop
    return (np.concatenate(starts), np.concatenate(periods)) if starts else (np.zeros(0, np.int64),) * 2


def runs_of(letters: np.ndarray, sizes: np.ndarray, least_words: int, least_periods: int) -> tuple[np.ndarray, ...]:
    """``text, start, length, period`` of all runs in texts of ``sizes`` letters, by text, start and period."""
    suffixes = SuffixArray(letters, sizes)
    start, period = _squares(suffixes)
    end = start + 2 * period
    start = start - suffixes.agree_before(start, start + period)
    # The square of several periods belongs to the same run as that of one.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), dtype=bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    keep = new & (end - start >= np.maximum(least_words, least_periods * period))
    start, length, period = start[keep], (end - start)[keep], period[keep]
    text = suffixes.text[start]
    order = np.lexsort((period, start, text))
    return text[order], (start - suffixes.begin[text])[order], length[order], period[order]


def _find(least_words: int, least_periods: int):
    # A run shares all but one of its periods with itself, shifted by a period.
    window = max(1, least_words - least_words // least_periods)

    def run(batches):
        for batch in in_slices(batches, "text"):
            words = split_words(batch.column(1))
            hashes, counts = words.hashes(), words.counts
            picked = np.flatnonzero(_looping(words, hashes, window))
            inside = np.isin(words.row(), picked)
            text, start, length, period = runs_of(hashes[inside], counts[picked], least_words, least_periods)
            text = picked[text]
            repeated = np.zeros(len(hashes) + 1, dtype=np.int64)
            np.add.at(repeated, words.first[text] + start + period, 1)
            np.add.at(repeated, words.first[text] + start + length, -1)
            cuts = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            runs = pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in (start, length, period)],
                                              ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(counts.astype(np.int64)), pa.ListArray.from_arrays(pa.array(cuts), runs),
                joined(words, np.cumsum(repeated)[:-1] == 0)], ["id", "n_words", "runs", "collapsed"])

    return run


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  least_words: int = 24, least_periods: int = 3) -> DataFrame:
    """All runs of every text, and the text with each run cut down to one period.

    Returns ``id_col, n_words, runs, collapsed``, one row per input row.
    ``runs`` lists ``start, length, period`` in words (start from 0), by start and
    period: every stretch of at least ``least_words`` words and ``least_periods``
    (at least 2) times its smallest period that can't be extended.  ``collapsed``
    joins the kept words by single spaces; a word goes if any run contains it
    after its first period.

    Null, empty and white-space texts have no words, no runs and an empty
    result.  Repeated rows and null identifiers stay as they are, and other
    columns are ignored.  An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    found = texts.mapInArrow(_find(least_words, least_periods),
                             f"id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return found.withColumnRenamed("id", id_col)


def run_summary(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One line per text of :func:`periodic_runs`: its number of runs, its most repeated run and digests of all.

    The most repeated run has the greatest exact ratio of length and period;
    the first and shortest wins a tie.
    """
    def better(best, run):
        left, right = run["length"] * best["period"], best["length"] * run["period"]
        return F.when(best.isNull() | (left > right), run).otherwise(best)

    top = F.aggregate("runs", F.lit(None).cast(found.schema["runs"].dataType.elementType), better)
    rows = found.select(id_col, "n_words", "runs", "collapsed", top.alias("top"))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return rows.select(
        id_col, F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("top.length * 1000 div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words")
