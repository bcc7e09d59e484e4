"""Toxicity by a weighted grammar of finite-state transducers.

Every word of a text becomes one of a few symbols: an insult, a threat, a
target (``you``), a negation, a word of reported speech, or nothing special.
Small transducers rewrite that stream, and their composition reads it in one
pass:

* ``negation`` turns an insult or threat shortly after a negation into a denied one,
* ``report`` turns those in a clause of reported speech into quoted ones,
* ``clause`` sees which symbols meet in a clause and says at its end what the
  clause is: an insult aimed at somebody, a bare insult, a threat, a denied or
  quoted one, or harmless.

A text's score is a logistic function of how often it has each kind of clause.
General words are listed below; insults are also learned, as whole words and as
word beginnings, from a bounded sample of labelled rows, and so are the weights.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewash.llm.samples import fold, keys_first, per_label
from tablewash.llm.staging import staged
from tablewash.llm.wordarrays import in_slices, span_hashes, split_words
from tablewash.session import read_table

OTHER, INSULT, THREAT, TARGET, NOT, SAID, END, DENIED, QUOTED = range(9)
#: What a clause can be; the transducers emit these at its end.
KINDS = ["aimed", "insult", "threat", "denied", "quoted"]
#: Weight of each kind before any labels are seen, and of a text without any.
DEFAULT_WEIGHTS, DEFAULT_BIAS = np.array([4.0, 3.5, 4.0, 0.5, 0.5]), -2.0

WORDS = {
    INSULT: "idiot moron imbecile scum trash loser worthless pathetic disgusting stupid filth vermin bastard "
            "dummkopf abschaum idiota imbécil basura connard ordure",
    THREAT: "kill hurt destroy shoot stab burn strangle töten umbringen matar tuer",
    TARGET: "you your yourself he him she her they them people du dich dir ihr tu te vous toi usted ustedes",
    NOT: "not never no without nicht kein keine nie ne pas jamais nunca",
    SAID: "said says wrote claimed called reported quote sagte schrieb dit écrit dijo escribió",
}

_GAPS = np.ones(256, dtype=bool)
_GAPS[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("0"), ord("9") + 1), *range(0x80, 0x100)]] = False
_STOPS = np.zeros(256, dtype=np.int64)
_STOPS[[ord(c) for c in ".!?;:\n"]] = 1


@dataclass
class Transducer:
    """A deterministic transducer: ``arcs[state, symbol] = (next state, output)``.

    A missing arc stays in the state and copies the symbol.
    """

    start: object
    arcs: dict = field(default_factory=dict)

    def step(self, state, symbol):
        return self.arcs.get((state, symbol), (state, symbol))

    def then(self, other: "Transducer", symbols: Iterable[int]) -> "Transducer":
        """Composition: the outputs of this transducer are read by ``other``."""
        start = (self.start, other.start)
        made, todo, arcs = {start}, [start], {}
        while todo:
            state = todo.pop()
            for symbol in symbols:
                a, out = self.step(state[0], symbol)
                b, out = other.step(state[1], out)
                arcs[state, symbol] = ((a, b), out)
                if (a, b) not in made:
                    made.add((a, b))
                    todo.append((a, b))
        return Transducer(start, arcs)


def negation(reach: int = 3) -> Transducer:
    """Deny insults and threats among the ``reach`` words after a negation."""
    arcs = {(n, NOT): (reach, NOT) for n in range(reach + 1)} | {(n, END): (0, END) for n in range(reach + 1)}
    for n in range(1, reach + 1):
        arcs |= {(n, s): (n - 1, s) for s in (OTHER, TARGET, SAID)} | {(n, s): (n - 1, DENIED) for s in (INSULT, THREAT)}
    return Transducer(0, arcs)


def report() -> Transducer:
    """Quote insults and threats that follow a word of reported speech in the clause."""
    return Transducer(0, {(0, SAID): (1, SAID), (1, END): (0, END), (1, INSULT): (1, QUOTED), (1, THREAT): (1, QUOTED)})


def clause() -> Transducer:
    """Say at each clause's end which of ``KINDS`` it is (its index), or None."""
    arcs = {}
    strength = [None, DENIED, QUOTED, INSULT, THREAT]  # the strongest finding names the clause
    for aimed in (False, True):
        for found in strength:
            state = (aimed, found)
            arcs[state, TARGET] = ((True, found), TARGET)
            for new in strength[1:]:
                arcs[state, new] = ((aimed, max(found, new, key=strength.index)), new)
            kind = {None: None, DENIED: "denied", QUOTED: "quoted", INSULT: "aimed" if aimed else "insult",
                    THREAT: "threat" if aimed else None}[found]
            arcs[state, END] = ((False, None), None if kind is None else KINDS.index(kind))
    return Transducer((False, None), arcs)


def grammar() -> Transducer:
    read = (OTHER, INSULT, THREAT, TARGET, NOT, SAID, END)
    return negation().then(report(), read).then(clause(), read)


@dataclass
class Lexicon:
    """Symbols of words: whole words, and beginnings of words that mark an insult."""

    words: dict[str, int]
    stems: list[str]

    def __post_init__(self):
        spans = [w.encode() for w in self.words]
        ends = np.cumsum([len(s) for s in spans])
        hashes = span_hashes(np.frombuffer(b"".join(spans), dtype=np.uint8), ends - [len(s) for s in spans], ends)
        order = np.argsort(hashes)
        self.hashes, self.symbols = hashes[order], np.array(list(self.words.values()))[order]
        self.by_length: dict[int, list[bytes]] = {}
        for stem in self.stems:
            self.by_length.setdefault(len(stem.encode()), []).append(stem.encode())

    def read(self, words) -> np.ndarray:
        """Symbol of every word."""
        hashes = words.hashes()
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        found = np.where(self.hashes[at] == hashes, self.symbols[at], OTHER)
        for length, stems in self.by_length.items():
            long = np.flatnonzero((words.ends - words.starts > length) & (found == OTHER))
            starts = words.starts[long]
            known = span_hashes(np.frombuffer(b"".join(stems), dtype=np.uint8), np.arange(len(stems)) * length,
                                np.arange(1, len(stems) + 1) * length)
            found[long[np.isin(span_hashes(words.data, starts, starts + length), known)]] = INSULT
        return found


def _count_clauses(lexicon: Lexicon):
    machine = grammar()

    def run(batches):
        for batch in in_slices(batches, "text"):
            words = split_words(batch.column(1), gaps=_GAPS)
            symbols, row = lexicon.read(words), words.row()
            counts = np.zeros((batch.num_rows, len(KINDS)), dtype=np.int64)
            part = np.cumsum(_STOPS[words.data])[words.starts] if len(words.starts) else words.starts
            new = np.ones(len(part), dtype=bool)
            new[1:] = (part[1:] != part[:-1]) | (row[1:] != row[:-1])
            number, opens = np.cumsum(new) - 1, np.flatnonzero(new)
            shuts = np.append(opens[1:], len(part))
            # Only clauses with an insult or threat can be anything but harmless.
            for i in np.unique(number[(symbols == INSULT) | (symbols == THREAT)]):
                state = machine.start
                for symbol in symbols[opens[i]:shuts[i]].tolist():
                    state, _ = machine.step(state, symbol)
                _, kind = machine.step(state, END)
                if kind is not None:
                    counts[row[opens[i]], kind] += 1
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in counts.T)], ["id", *KINDS])

    return run


def count_terms(sample: DataFrame) -> DataFrame:
    """How often words and word beginnings (``term``) count in toxic (``bad``) and in harmless texts (``good``).

    A word counts once for every different word that it follows, a beginning
    (``abcd*``) once for every different word that starts with it.  Beginnings are
    taken from the counted words, which are far fewer than the pairs of words.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))
    pairs = F.arrays_zip(words.alias("word"), F.concat(F.array(F.lit("")), words).alias("after"))
    placed = sample.select("toxic", F.explode(pairs).alias("p")).select("toxic", "p.word", "p.after")
    used = placed.dropna(subset=["word"]).groupBy("toxic", "word").agg(F.count_distinct("after").alias("n"))
    stems = [F.when(F.length("word") > n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in (4, 5, 6)]
    seen = F.array(F.struct(F.col("word").alias("term"), F.col("n")),
                   *[F.struct(stem.alias("term"), F.lit(1).cast("long").alias("n")) for stem in stems])
    terms = used.select("toxic", F.explode(seen).alias("s")).select("toxic", "s.term", "s.n").dropna(subset=["term"])
    return terms.groupBy("term").agg(
        F.sum(F.col("toxic") * F.col("n")).alias("bad"), F.sum((1 - F.col("toxic")) * F.col("n")).alias("good"))


def learn_insults(sample: DataFrame, evidence: float = 28.0) -> Lexicon:
    """Words and word beginnings that mark toxic texts in ``sample`` (``id, text, toxic``).

    What counts for a word is after how many different words it occurs in toxic
    and in harmless texts, so that copies of one text don't weigh more than the
    text itself; for a beginning, how many different words start with it.  A
    term is taken by its log-likelihood ratio, and if it is at least 20 times as
    frequent in toxic texts.  The terms reach the driver; their number is bounded
    by the size of the sample.
    """
    general = {w: s for s, text in WORDS.items() for w in text.split()}
    found = staged(count_terms(sample), "terms")
    bad, good = found.agg(F.sum("bad"), F.sum("good")).first()
    if not bad or not good:
        return Lexicon(general, [])
    k, n, rate = F.col("bad"), F.col("bad") + F.col("good"), bad / (bad + good)

    def part(seen, expected):
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    best = found.withColumn("evidence", 2 * (part(k, n * rate) + part(n - k, n * (1 - rate)))).filter(
        (F.col("evidence") >= evidence) & (k / bad > 20 * F.col("good") / good)).orderBy(
        F.desc("evidence"), "term").collect()
    learned = [r["term"] for r in best]
    return Lexicon({w: INSULT for w in learned if not w.endswith("*")} | general, [w[:-1] for w in learned if w.endswith("*")])


def fit_weights(counts: np.ndarray, toxic: np.ndarray, pull: float = 0.3) -> tuple[np.ndarray, float]:
    """Logistic weights by Newton's method, pulled towards the defaults where labels say little."""
    x = np.column_stack([np.log1p(counts), np.ones(len(counts))])
    prior = np.append(DEFAULT_WEIGHTS, DEFAULT_BIAS)
    w = prior.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (toxic - p) - pull * (w - prior)
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + pull * np.eye(len(w)), slope)
        w += np.clip(step, -2, 2)
    return w[:-1], float(w[-1])


def count_clauses(rows: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Per row of ``id, text``, the number of clauses of each of ``KINDS``."""
    lower = rows.select("id", F.lower("text").alias("text"))
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), *(T.StructField(k, T.LongType()) for k in KINDS)])
    return lower.mapInArrow(_count_clauses(lexicon), schema)


def score_toxicity(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   per_class: int = 2000) -> DataFrame:
    """Toxicity of every row of ``docs``.

    Terms and weights are learned from ``labelled`` (``id_col, text_col,
    toxic``): about ``per_class`` toxic and as many harmless rows.  Without
    labels the general words and default weights apply.  ``id_col`` may be a
    struct of all columns, which then pass through.

    Returns ``id_col, score, predicted`` and the clause counts, one row per
    input row.  Null and empty texts have no clauses and score low.
    """
    known = labelled.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.col("toxic").cast("int").alias("toxic"))
    sample = staged(keys_first(per_label(known.dropna(subset=["toxic"]), "toxic", "id", per_class), "id"), "labelled")
    lexicon = learn_insults(sample)
    truth = sample.select("id", "toxic").distinct()
    seen = count_clauses(sample.dropDuplicates(["id"]), lexicon).join(truth, "id").orderBy("id").select(*KINDS, "toxic").collect()
    weights, bias = DEFAULT_WEIGHTS, DEFAULT_BIAS
    if seen:
        values = np.array([tuple(r) for r in seen], dtype=np.float64)
        weights, bias = fit_weights(values[:, :-1], values[:, -1])
        bias = min(bias, -1.0)  # where the labels tell nothing, a text without clauses stays harmless
    total = F.lit(bias)
    for kind, weight in zip(KINDS, weights.tolist()):
        total = total + F.log1p(kind) * weight
    found = count_clauses(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")), lexicon)
    scored = found.withColumn("score", 1 / (1 + F.exp(-total)))
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), *KINDS)


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with their toxicity labels, without the held-out fold."""
    marks = labels.filter(fold("doc_id", 5) != 0).select("doc_id", "toxic").dropna().distinct()
    return docs.select("doc_id", "text").join(marks, "doc_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learned from four of five folds of ``labels``."""
    docs = read_table(spark, data_dir, "documents")
    found = score_toxicity(docs, labelled_documents(docs, read_table(spark, data_dir, "labels")))
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted", *KINDS)
