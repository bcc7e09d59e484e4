"""Conversations compared with a plain version that looks at every pair of messages."""

import random
import re

from tablewash.llm.quotation_linking import link_quotations

COLUMNS = "message_id long, text string, conversation_id string, range int, position string"  # the last three clash with results


def plain_passages(text):
    found, last = [], None
    for line in (text or "").replace("\r", "").split("\n"):
        marks = re.match(r"[ \t]*(>[ \t]?)+", line)
        level, words = (marks.group().count(">"), line[marks.end():]) if marks else (0, line)
        if words.strip():
            if last == level:
                found[-1][1].append(words)
            else:
                found.append((level, [words]))
        last = level if words.strip() else None
    return found


def plain_links(texts):
    """Per message: conversation, position, parent, number of quoted passages and of those found."""
    def pieces(lines):
        return {" ".join(x.lower().split()) for x in ["\n".join(lines), *lines]}

    parts = {i: plain_passages(texts[i]) for i in sorted(texts)}
    own = {i: set().union(*(pieces(x) for level, x in p if level == 0)) for i, p in parts.items()}
    group, parents, counts = {i: i for i in parts}, {}, {}
    for i, p in parts.items():
        sources, found = {}, 0
        for level, lines in p:
            if level:
                hits = {max((j for j in parts if j < i and piece in own[j]), default=None) for piece in pieces(lines)} - {None}
                found += bool(hits)
                sources.setdefault(level, set()).update(hits)
        for level, several in sources.items():
            quoted = set().union(*(pieces(x) for at, x in p if at == level))
            if several:
                source = max(several, key=lambda j: (sum(map(len, quoted & own[j])), j))
                parents |= {i: source} if level == 1 else {}
                old, new = sorted((group[i], group[source]), reverse=True)
                group = {k: new if g == old else g for k, g in group.items()}
        counts[i] = (sum(level > 0 for level, _ in p), found)
    return {(i, group[i], sum(group[j] == group[i] for j in parts if j < i), parents.get(i), *counts[i]) for i in parts}


def test_conversations_equal_a_plain_version(spark):
    draw = random.Random(3)  # invented exchanges
    ids = sorted([*draw.sample(range(-50, 4000), 110), 1 << 61])  # one identifier lies far outside
    texts, lines = {}, ["Thanks", "See you"] + [f"Line {i} of  text" for i in range(150)]
    for n, i in enumerate(ids):
        own = "\n".join(draw.choice(lines) + draw.choice(["", "", "\n"]) for _ in range(draw.randint(1, 4)))
        quoted = texts[draw.choice(ids[:n])] if n and draw.random() < 0.6 else ""
        part = draw.sample(quoted.split("\n"), k=draw.randint(1, quoted.count("\n") + 1)) if quoted and draw.random() < 0.5 else quoted.split("\n")
        texts[i] = "\n".join("> " + x for x in part).upper() + "\n" + own if quoted else own
    texts |= {5000: None, 5001: "", 5002: "> ", 5003: "word " * 40_000, 5004: "> " + "word " * 40_000 + "\nyes"}
    rows = [(i, t, "c", 1, "p") for i, t in texts.items()]
    rows += [*rows[:5], (None, "Thanks", "c", 1, "p")]
    table = spark.createDataFrame(rows, COLUMNS).repartition(4)
    expected = plain_links(texts)
    assert sum(x[3] is not None for x in expected) > 30
    for size in (7, 5000):
        got = link_quotations(table, range_rows=size).select(
            "message_id", "conversation_id", "position", "parent_id", "n_quoted", "n_linked").collect()
        assert len(got) == len(texts) and {tuple(r) for r in got} == expected


def test_no_messages(spark):
    assert link_quotations(spark.createDataFrame([], COLUMNS)).collect() == []
