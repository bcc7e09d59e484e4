"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a stretch of text byte by byte in both directions, labels
every position with language probabilities, and a document's probabilities are
the mean over all its positions.  It is trained in NumPy by backpropagation
through time on a bounded, documented sample of labelled rows; every text is
then read whole, in stretches that go through the network side by side.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm.samples import fold, per_label
from tablewash.llm.wordarrays import in_slices, text_bytes
from tablewash.session import read_table

STRETCH = 96
UNKNOWN = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _gru(table, inner, data, mask):
    """Hidden states of one direction for every step; ``data`` and ``mask`` are (steps, rows)."""
    units = inner.shape[0]
    h = np.zeros((data.shape[1], units), dtype=np.float32)
    trace = []
    for x, m in zip(data, mask):
        a, g = table[x], h @ inner
        gates = _sigmoid(a[:, :2 * units] + g[:, :2 * units])
        z, r, carried = gates[:, :units], gates[:, units:], g[:, 2 * units:]
        new = np.tanh(a[:, 2 * units:] + r * carried)
        before, h = h, (new + z * (h - new)) * m[:, None]
        trace.append((before, z, r, new, carried, h))
    return trace


def _states(table, inner, data, mask):
    """The hidden states of ``_gru`` alone, as (steps, units, rows), without what training needs."""
    units = inner.shape[0]
    # A sigmoid is a tanh of half its input, so the gates' weights are halved once.
    half = np.repeat(np.float32([0.5, 1]), [2 * units, units])
    table, inner = table * half, np.ascontiguousarray((inner * half).T)
    short = mask.min(axis=1) < 1
    states, h = np.empty((len(data), units, data.shape[1]), dtype=np.float32), np.zeros((units, data.shape[1]), dtype=np.float32)
    for t, x in enumerate(data):
        a, g = np.ascontiguousarray(table.take(x, axis=0).T), inner @ h
        gates = np.tanh(a[:2 * units] + g[:2 * units])
        gates += 1
        gates *= 0.5
        new = np.tanh(a[2 * units:] + gates[units:] * g[2 * units:])
        h = (h - new) * gates[:units] + new
        if short[t]:
            h *= mask[t]
        states[t] = h
    return states


def _gru_back(inner, data, mask, trace, from_output):
    """Gradients of one direction's byte table and inner weights, back through all steps."""
    units = inner.shape[0]
    d_inner, d_inputs, d_h = np.zeros_like(inner), [], np.zeros_like(trace[0][0])
    for t in range(len(trace) - 1, -1, -1):
        before, z, r, new, carried, _ = trace[t]
        d_h = (d_h + from_output[t]) * mask[t][:, None]
        d_new = d_h * (1 - z) * (1 - new * new)
        d_z = d_h * (before - new) * z * (1 - z)
        d_r = d_new * carried * r * (1 - r)
        d_g = np.concatenate([d_z, d_r, d_new * r], axis=1)
        d_inputs.append(np.concatenate([d_z, d_r, d_new], axis=1))
        d_inner += before.T @ d_g
        d_h = d_h * z + d_g @ inner.T
    flat, d_in = data.reshape(-1), np.concatenate(d_inputs[::-1])
    d_table = np.stack([np.bincount(flat, d_in[:, k], 256) for k in range(3 * units)], axis=1)
    return d_table.astype(np.float32), d_inner


@dataclass
class Network:
    """Weights: byte table and inner weights per direction, output weights and bias."""

    labels: list[str]
    weights: list[np.ndarray]

    def label_positions(self, data: np.ndarray, mask: np.ndarray):
        """Probabilities for every step and row, and both directions' traces."""
        table, inner, table_b, inner_b, out, bias = self.weights
        ahead = _gru(table, inner, data, mask)
        back = _gru(table_b, inner_b, data[::-1], mask[::-1])
        hidden = np.concatenate([np.stack([s[-1] for s in ahead]), np.stack([s[-1] for s in back])[::-1]], axis=2)
        logits = hidden @ out + bias
        odds = np.exp(logits - logits.max(axis=2, keepdims=True))
        return odds / odds.sum(axis=2, keepdims=True), hidden, ahead, back

    def pooled(self, data: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """The summed probabilities of every row's positions, as (rows, labels)."""
        table, inner, table_b, inner_b, out, bias = self.weights
        units = inner.shape[0]
        odds = np.matmul(out[:units].T, _states(table, inner, data, mask))
        odds += np.matmul(out[units:].T, _states(table_b, inner_b, data[::-1], mask[::-1]))[::-1]
        odds += bias[:, None]
        odds -= odds.max(axis=1, keepdims=True)
        np.exp(odds, out=odds)
        odds *= (mask / odds.sum(axis=1))[:, None]
        return odds.sum(axis=0).T


def train(stretches: list[bytes], labels: list[str], units: int = 12, steps: int = 300, rows: int = 192,
          rate: float = 0.02, seed: int = 7) -> Network:
    """Fit a network by Adam on cross-entropy at every position."""
    draw = np.random.default_rng(seed)
    names = sorted(set(labels))
    truth = np.array([names.index(x) for x in labels])
    data, mask = stretched(np.frombuffer(b"".join(stretches), dtype=np.uint8), np.cumsum([0, *map(len, stretches)])[:-1],
                           np.array([len(s) for s in stretches]))
    net = Network(names, [(draw.standard_normal(shape) * scale).astype(np.float32) for shape, scale in (
        ((256, 3 * units), 0.3), ((units, 3 * units), 0.3), ((256, 3 * units), 0.3), ((units, 3 * units), 0.3),
        ((2 * units, len(names)), 0.3), ((len(names),), 0.0))])
    first, second = ([np.zeros_like(w) for w in net.weights] for _ in range(2))
    for step in range(1, steps + 1):
        pick = draw.integers(0, len(truth), rows)
        x, m = data[:, pick], mask[:, pick]
        p, hidden, ahead, back = net.label_positions(x, m)
        p[:, np.arange(rows), truth[pick]] -= 1
        error = p * (m / max(m.sum(), 1))[:, :, None]
        d_hidden = error @ net.weights[4].T
        half = d_hidden.shape[2] // 2
        grads = [*_gru_back(net.weights[1], x, m, ahead, d_hidden[:, :, :half]),
                 *_gru_back(net.weights[3], x[::-1], m[::-1], back, d_hidden[::-1, :, half:]),
                 np.einsum("trh,trc->hc", hidden, error), error.sum(axis=(0, 1))]
        for i, g in enumerate(grads):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.99 * second[i] + 0.01 * g * g
            scale = rate * min(1, 2 - 2 * step / steps)
            net.weights[i] = (net.weights[i] - scale * first[i] / (1 - 0.9**step) / (
                np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return net


def stretched(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte stretches as columns of a (STRETCH, rows) matrix, and a mask of the bytes that exist."""
    step = np.arange(STRETCH)[:, None]
    mask = step < lengths
    return data[np.minimum(starts + step, max(len(data) - 1, 0))] if len(data) else np.zeros(mask.shape, np.uint8), mask.astype(np.float32)


def _predict(net: Network, together: int = 512):
    def run(batches):
        for batch in in_slices(batches, "text"):
            data, cuts = text_bytes(batch.column(1))
            sizes = np.diff(cuts)
            pieces = -(-sizes // STRETCH)
            row = np.repeat(np.arange(len(sizes)), pieces)
            offset = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * STRETCH
            starts, lengths = cuts[:-1][row] + offset, np.minimum(sizes[row] - offset, STRETCH)
            sums = np.zeros((len(sizes), len(net.labels)))
            for i in range(0, len(row), together):
                part = slice(i, i + together)
                np.add.at(sums, row[part], net.pooled(*stretched(data, starts[part], lengths[part])))
            mean = sums / np.maximum(sizes, 1)[:, None]
            best = mean.argmax(axis=1)
            legible = batch.column(2).to_numpy(zero_copy_only=False).astype(bool) & (sizes > 0)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([net.labels[b] if ok else UNKNOWN for b, ok in zip(best, legible)], pa.string()),
                pa.array(np.where(legible, np.clip(mean.max(axis=1), 0, 1), 0.0))], ["id", "lang_pred", "score"])

    return run


def identify_languages(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", per_language: int = 600) -> DataFrame:
    """Predicted language of every row of ``docs``.

    The network learns from ``labelled``: about ``per_language`` rows of each
    language, three stretches of ``STRETCH`` characters from each.  Only text
    and language are used.

    Returns ``id_col, lang_pred, score``, one row per input row.  Null texts,
    texts without a letter, and all texts if nothing is labelled, are ``und``
    with score 0.
    """
    text = F.col(text_col).cast("string")
    known = labelled.filter(F.col(lang_col).isNotNull() & text.rlike(r"\p{L}"))
    picked = per_label(known.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), text.alias("text")),
                       "lang", "id", per_language)
    at = F.pmod(F.xxhash64("id", "part"), F.greatest(F.length("text") - STRETCH, F.lit(1))).cast("int") + 1
    stretches = picked.withColumn("part", F.explode(F.array(*map(F.lit, range(3))))).select(
        "id", "part", "lang", F.substring("text", at, F.lit(STRETCH)).alias("text")).collect()
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"),
                       F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("legible"))
    if not stretches:
        return rows.select(F.col("id").alias(id_col), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    stretches.sort(key=lambda r: (r["id"] is None, r["id"] or 0, r["part"], r["text"]))
    net = train([r["text"].encode()[:STRETCH] for r in stretches], [r["lang"] for r in stretches])
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double"
    return rows.mapInArrow(_predict(net), schema).withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every row of ``documents``, learned from three of four folds."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_languages(docs, docs.filter(fold("doc_id", 4) != 2))
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
