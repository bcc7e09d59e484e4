"""Sampled SentencePiece segmentations, by forward filtering and backward sampling.

All ways to cut a text into pieces form a lattice.  Forward filtering sums, for
every position, the weight of all paths that lead there; backward sampling then
walks from the end to the start and draws each piece with the probability that
the sums give it.  The draws come from the row key and the position in the
text, so the same row always gets the same segmentation.

No piece continues across a space that follows a word, so a text's lattice falls apart into
words, and the words of a batch are handled side by side in NumPy: the lattice
of every different word is built and filtered once, and all its occurrences are
sampled together.

The vocabulary is an existing SentencePiece model; nothing is trained.  A BPE
model ranks its pieces instead of giving probabilities; a piece's weight is then
taken from Zipf's law for its rank.  Bytes that no piece covers become byte
pieces, so decoding gives back the exact text.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm.wordarrays import in_slices, mix, span_hashes, text_bytes
from tablewash.session import read_table

_MARK = "▁"  # how the model writes a space
_SPACE = 0x20


@dataclass
class Pieces:
    """A vocabulary as arrays: piece bytes (with plain spaces), weights, and a byte trie."""

    def steps(self) -> np.ndarray:
        """The trie as a table: ``node * 256 + byte`` gives the next node, or 0."""
        table = np.zeros(len(self.piece) * 256, dtype=np.uint16 if len(self.piece) < 1 << 16 else np.int32)
        table[self.arcs] = self.after
        return table

    blob: np.ndarray      # bytes of all pieces, one after the other
    cuts: np.ndarray      # where each piece starts in it
    arcs: np.ndarray      # sorted ``node * 256 + byte``
    after: np.ndarray     # the node each arc leads to
    piece: np.ndarray     # the piece that ends at a node, or -1
    weight: np.ndarray    # log weight of each piece
    byte: np.ndarray      # piece of each single byte


def load_pieces(model_file: str, sharpness: float = 1.0) -> Pieces:
    """Read a SentencePiece model with byte pieces.  Higher ``sharpness`` favours likely pieces more."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    n = model.get_piece_size()
    names = [b"" if model.is_control(i) or model.is_unknown(i) else bytes([int(model.id_to_piece(i)[3:-1], 16)])
             if model.is_byte(i) else model.id_to_piece(i).replace(_MARK, " ").encode() for i in range(n)]
    byte = np.full(256, -1)
    trie: list[dict[int, int]] = [{}]
    piece = [-1]
    for i, name in enumerate(names):
        if model.is_byte(i):
            byte[name[0]] = i
        # Pieces with a space after other characters would tie words together; runs of spaces are fine.
        elif name and b" " not in name.lstrip(b" "):
            node = 0
            for b in name:
                if b not in trie[node]:
                    trie[node][b] = len(trie)
                    trie.append({})
                    piece.append(-1)
                node = trie[node][b]
            piece[node] = i
    if (byte < 0).any():
        raise ValueError("the model has no byte pieces, so it can't encode every text without loss")
    scores = np.array([model.get_score(i) for i in range(n)])
    ranked = scores.min() < -1000  # merge ranks, not log probabilities
    weight = (-np.log(10 - scores) if ranked else scores) * sharpness
    keys = np.array([node * 256 + b for node, arcs in enumerate(trie) for b in arcs])
    ends = np.array([to for arcs in trie for to in arcs.values()])
    order = np.argsort(keys)
    return Pieces(np.frombuffer(b"".join(names), dtype=np.uint8), np.cumsum([0, *map(len, names)]),
                  keys[order], ends[order], np.array(piece), weight, byte)


class Lattice:
    """The filtered lattices of many words that lie one after the other in ``data``.

    Nodes are the byte positions after each byte; every edge is a piece.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, pieces: Pieces, steps: np.ndarray):
        lengths = ends - starts
        base = np.cumsum(lengths) - lengths
        offset = np.arange(lengths.sum()) - np.repeat(base, lengths)
        text = data[np.repeat(starts, lengths) + offset]
        left = np.repeat(lengths, lengths) - offset
        # Follow the trie from every position at once.
        at, node, size = np.arange(len(text)), np.zeros(len(text), dtype=np.int64), 0
        found: list[tuple[np.ndarray, np.ndarray, int]] = []
        covered = (text & 0xC0) == 0x80  # bytes inside a character start no piece
        alone = np.zeros(len(text), dtype=bool)  # characters that are a piece themselves
        width = np.where(text < 0x80, 1, np.where(text >= 0xF0, 4, np.where(text >= 0xE0, 3, 2)))
        at, node = at[~covered], node[~covered]
        while len(at):
            node = steps[node * 256 + text[at + size]].astype(np.int64)
            ok = node > 0
            at, node, size = at[ok], node[ok], size + 1
            whole = pieces.piece[node] >= 0
            found.append((at[whole], pieces.piece[node[whole]], size))
            alone[at[whole & (width[at] == size)]] = True
            more = left[at] > size
            at, node = at[more], node[more]
        # Characters without a piece of their own are spelled in bytes.
        lead = np.flatnonzero(~covered & ~alone)
        spelled = np.concatenate([lead[width[lead] > k] + k for k in range(4)])
        found.append((spelled, pieces.byte[text[spelled]], 1))
        begin = np.concatenate([f[0] for f in found])
        label = np.concatenate([f[1] for f in found])
        size = np.repeat([f[2] for f in found], [len(f[0]) for f in found])
        end = begin + size
        # Filter forwards: all edges that end at the same distance from their word's start go together.
        step = offset[end - 1]
        order = np.argsort((step * (len(text) + 1) + end) * 256 + np.minimum(size, 255))
        begin, end, label, step = begin[order], end[order], label[order], step[order]
        total = np.zeros(len(text) + 1)          # log weight of all paths to the position after each byte
        chance = np.empty(len(begin))
        weight = pieces.weight[label]
        first = offset[begin] == 0
        edges = np.searchsorted(step, np.arange(lengths.max(initial=0) + 1))
        for a, b in zip(edges[:-1], edges[1:]):
            if a == b:
                continue
            path = weight[a:b] + np.where(first[a:b], 0.0, total[begin[a:b]])
            group = np.flatnonzero(np.diff(end[a:b], prepend=-1))
            top = np.maximum.reduceat(path, group)
            sizes = np.diff(np.append(group, b - a))
            share = np.exp(path - np.repeat(top, sizes))
            sums = np.add.reduceat(share, group)
            total[end[a:b][group]] = top + np.log(sums)
            chance[a:b] = share / np.repeat(sums, sizes)
        # For sampling: edges by end position, with running probabilities that start at the position's number.
        order = np.argsort(end - 0.9 * chance + 1e-5 * np.minimum(end - begin, 255))
        self.begin, self.label, ends = begin[order], label[order], end[order]
        running = np.cumsum(chance[order])
        opens = np.searchsorted(ends, np.arange(len(text) + 2))
        self.opens = opens
        before = np.concatenate([[0.0], running])[opens[ends]]
        self.running = running - before + ends
        self.base, self.end = base, base + lengths

    def sample(self, word: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw a path for every occurrence (word index and random key).

        Returns all pieces in text order, and where each occurrence starts among them.
        """
        which, at, drawn = np.arange(len(word)), self.end[word], []
        length = np.zeros(len(word), dtype=np.int64)
        while len(which):
            u = at + (mix(key[which] + np.uint64(len(drawn))) >> np.uint64(11)).astype(np.float64) / (1 << 53)
            edge, last = self.opens[at], self.opens[at + 1] - 1
            look = np.flatnonzero((u >= self.running[edge]) & (edge < last))
            while len(look):  # likely edges come first, so few draws look far
                edge[look] += 1
                look = look[(u[look] >= self.running[edge[look]]) & (edge[look] < last[look])]
            drawn.append((which, self.label[edge]))
            length[which] += 1
            at = self.begin[edge]
            go = at > self.base[word[which]]
            which, at = which[go], at[go]
        # The walk went from each word's end to its start.
        ends = np.cumsum(length)
        label = np.empty(int(length.sum()), dtype=np.int64)
        for turn, (of, drew) in enumerate(drawn):
            label[ends[of] - 1 - turn] = drew
        return label, np.concatenate([[0], ends])


def _units(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts before every space that follows another character: starts, ends, first unit of each text."""
    opens = np.zeros(len(data) + 1, dtype=bool)
    opens[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
    opens[cuts[:-1]] = True
    opens[-1] = False
    starts = np.flatnonzero(opens)
    return starts, np.append(starts[1:], len(data))[:len(starts)], np.searchsorted(starts, cuts)


def sample_pieces(texts: pa.Array, keys: np.ndarray, pieces: Pieces, steps: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts, and where each text starts among them."""
    data, cuts = text_bytes(texts)
    starts, ends, first = _units(data, cuts)
    counts = np.diff(first)
    place = np.arange(len(starts)) - np.repeat(first[:-1], counts)
    draws = mix(np.repeat(mix(keys), counts) + place.astype(np.uint64) * np.uint64(1 << 32))
    _, one, word = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    lattice = Lattice(data, starts[one], ends[one], pieces, pieces.steps() if steps is None else steps)
    label, opens = lattice.sample(word, draws)
    return label, opens[first]


def decode(ids: np.ndarray, cuts: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and where each starts: the exact input of the encoder."""
    sizes = np.diff(pieces.cuts)[ids]
    ends = np.cumsum(sizes)
    inside = np.arange(sizes.sum()) - np.repeat(ends - sizes, sizes)
    return pieces.blob[np.repeat(pieces.cuts[ids], sizes) + inside], np.concatenate([[0], ends])[cuts]


def _encode(pieces: Pieces):
    def run(batches):
        steps = pieces.steps()
        for batch in in_slices(batches, "text", limit=512 << 10):
            keys = batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
            ids, cuts = sample_pieces(batch.column(2), keys, pieces, steps)
            back, where = decode(ids, cuts, pieces)
            data, given = text_bytes(batch.column(2))
            if not (np.array_equal(back, data) and np.array_equal(where, given)):
                raise ValueError("a segmentation doesn't decode to its text")
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(ids.astype(np.int32))),
                pa.array(np.diff(cuts))], ["id", "piece_ids", "n_pieces"])

    return run


def _decode(pieces: Pieces):
    def run(batches):
        for batch in batches:
            column = batch.column(1)
            sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            ids = column.flatten().to_numpy(zero_copy_only=False)
            data, where = decode(ids, np.concatenate([[0], np.cumsum(sizes)]), pieces)
            text = pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(where.astype(np.int64)), pa.py_buffer(data.tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column(0), text.cast(pa.string())], ["id", "text"])

    return run


def default_model() -> str:
    """The model file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                 seed: int = 0, sharpness: float = 1.0) -> DataFrame:
    """A sampled segmentation of every row: ``id_col, piece_ids, n_pieces``.

    The draws depend on ``seed``, identifier and text only, so reruns agree and
    repeated rows get the same pieces.  Null and empty texts have no pieces.
    Every segmentation is decoded again and must give the exact text.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(F.lit(seed), F.col(id_col)).alias("key"), text.alias("text")).mapInArrow(
        _encode(load_pieces(model_file, sharpness)), f"id {kind}, piece_ids array<int>, n_pieces long").withColumnRenamed("id", id_col)


def decode_texts(encoded: DataFrame, model_file: str, id_col: str = "doc_id") -> DataFrame:
    """The texts of ``encode_texts``: ``id_col, text``."""
    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(F.col(id_col).alias("id"), "piece_ids").mapInArrow(
        _decode(load_pieces(model_file)), f"id {kind}, text string").withColumnRenamed("id", id_col)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible sampled segmentation of every text in ``documents``."""
    return encode_texts(read_table(spark, data_dir, "documents"), default_model())
