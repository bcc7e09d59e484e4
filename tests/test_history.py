"""Record versions from messages in any order, and the reconciliation of sources; all records are made up for the test."""

import datetime
import random
from collections import Counter, defaultdict

import pytest

from tablewash.plans.reconciliation import reconcile_persons

START = datetime.datetime(2026, 1, 5)


def expected(messages):
    """The versions, one person at a time."""
    told = defaultdict(dict)
    for number, hours, value in messages:
        parts = value.split(",")
        if not parts[0].strip().lstrip("+-").isdigit():
            continue
        fields = tuple((parts + [None] * 3)[1:4])
        at = told[int(parts[0])]
        if hours not in at or at[hours][0] < number:
            at[hours] = (number, fields)
    found = []
    for person, at in told.items():
        spans = []
        for hours in sorted(at):
            if not spans or spans[-1][0] != at[hours][1]:
                spans.append((at[hours][1], START + datetime.timedelta(hours=hours)))
        ends = [s[1] for s in spans[1:]] + [None]
        found += [(person, *fields, since, end) for (fields, since), end in zip(spans, ends)]
    return sorted(found, key=str)


def test_named_tables(spark, scratch):
    make = spark.createDataFrame
    name = "persons_" + scratch[-12:]
    make([(1, "a"), (1, "a"), (7, "b"), (None, "c")], "ID bigint, x string").write.option("path", f"{scratch}/p").saveAsTable(name)
    lines = make([("f", 1, "1"), ("f", 2, " +007,x"), ("f", 3, "8"), ("f", 4, ""), ("f", 5, "x,1"), ("f", 6, "9" * 20)],
                 "file_name string, line_no bigint, value string")
    files = make([("a.csv", bytearray(b"NAME,ID\nx,1\ny,\"8\"\nz,\n"))], "file_name string, content binary")
    messages = make([("m1", "8,a"), ("m1", "8,a"), ("m2", "8"), ("m3", "-1,")], "message_id string, value string")
    for _ in range(2):  # the second run replaces the first one's table
        reconcile_persons(name, lines, files, messages, name + "_sources", f"{scratch}/out")
    got = Counter(map(tuple, spark.table(name + "_sources").collect()))
    assert got == Counter([(1, 2, 0, 1, 0), (7, 1, 1, 0, 0), (8, 0, 1, 1, 2), (-1, 0, 0, 0, 1)])
