"""Jobs without expected-result SQL, checked against plain-Python versions over the test tables."""

import csv
import gzip
import io
import math
import os
import re
import unicodedata
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tablewash.plans import files, lines, people

DATASETS = ["sf0.01", "odd"]


def _table(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def _text(row):
    data = row["content"]
    if row["file_name"].endswith(".gz") and data:
        data = gzip.decompress(data)
    return data.decode("utf-8")


@pytest.mark.parametrize("dataset", DATASETS)
def test_file_jobs(spark, data_root, dataset):
    d = os.path.join(data_root, dataset)
    want_lines, want_layouts, want_rows = Counter(), Counter(), Counter()
    for r in _table(d, "person_csv_files"):
        text = _text(r)
        pieces = re.split(r"\r\n|\r|\n", text)
        if pieces and pieces[-1] == "":
            pieces = pieces[:-1]
        for p in pieces:
            want_lines[(r["file_name"], p)] += 1
        if not r["content"]:
            continue
        recs = [x for x in csv.reader(io.StringIO(text, newline="")) if x]
        want_layouts[(r["file_name"], tuple(recs[0]), len(recs) - 1, r["file_name"].endswith(".gz"))] += 1
        header = recs[0]
        for rec in recs[1:]:
            row = []
            for src in ["ID", "FIRST_NAME", "LAST_NAME", "ADDR"]:
                if src not in header:
                    row.append(None)
                else:
                    i = header.index(src)
                    row.append(rec[i] if i < len(rec) else "")
            want_rows[tuple(row)] += 1
    got = Counter((r.file_name, r.value) for r in files.compressed_file_lines(spark, d).collect())
    assert got == want_lines
    got = Counter((r.file_name, r.value) for r in files.manifest_file_lines(spark, d).collect())
    assert got == want_lines
    got = Counter((r.file_name, tuple(r.columns), r.records, r.compressed) for r in files.csv_header_layouts(spark, d).collect())
    assert got == want_layouts
    loaded = files.person_header_csv_load(spark, d).collect()
    assert Counter(tuple(r)[:4] for r in loaded) == want_rows
    assert len({r.UUID for r in loaded}) == len(loaded)


WS = "".join(chr(i) for i in range(0x110000) if chr(i).isspace())


def _float_ok(s):
    t = s.strip(WS)
    if not re.fullmatch(r"[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan))", t):
        return None
    v = float(t)
    return None if math.isinf(v) else v


def _int_ok(s):
    t = s.strip(WS)
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None


@pytest.mark.parametrize("dataset", DATASETS)
def test_bulk_csv_load(spark, data_root, dataset):
    d = os.path.join(data_root, dataset)
    want = Counter()
    for r in _table(d, "avocado_lines"):
        if r["line_no"] == 1 or r["value"] == "":
            continue
        fields = next(csv.reader([r["value"]]))
        if len(fields) != 14:
            continue
        vals = [None if f == "" else f for f in fields]
        typed, ok = [], True
        for i, v in enumerate(vals):
            if v is None or i in (1, 11, 13):
                typed.append(v)
            elif i in (0, 12):
                x = _int_ok(v)
                ok &= x is not None
                typed.append(x)
            else:
                x = _float_ok(v)
                ok &= x is not None
                typed.append(x)
        if ok:
            want[tuple("NaN" if isinstance(x, float) and x != x else x for x in typed)] += 1
    got = Counter(
        tuple("NaN" if isinstance(x, float) and x != x else x for x in r)
        for r in lines.avocado_bulk_load_if_empty(spark, d).collect()
    )
    assert got == want


def _trim(v):
    return (v or "").strip(WS)


def _collapse(v):
    return " ".join((v or "").split())


def _strip_accents(v):
    if v is None:
        return None
    return "".join(c for c in unicodedata.normalize("NFKD", v) if not unicodedata.combining(c))


@pytest.mark.parametrize("dataset", DATASETS)
def test_custom_rule_cleanse(spark, data_root, dataset):
    d = os.path.join(data_root, dataset)
    rules = {}
    for r in _table(d, "cleansing_rules") + [
        {"ColName": c, "Order": o, "FuncName": f} for c, o, f in people.CUSTOM_RULE_ROWS
    ]:
        key = (r["ColName"], r["Order"])
        rules[key] = max(rules.get(key, r["FuncName"]), r["FuncName"])
    chains = {}
    for (col, order), func in sorted(rules.items()):
        name, _, arg = func.partition(":")
        chains.setdefault(col, []).append((name.strip(WS), arg.strip(WS) if ":" in func else None))
    want = Counter()
    for row in _table(d, "people"):
        out, rejected = dict(row), False
        for col, steps in chains.items():
            v = row[col]
            for name, arg in steps:
                if name == "trim_whitespaces":
                    v = _trim(v)
                elif name == "remove_extra_whitespaces":
                    v = _collapse(v)
                elif name == "strip_accents":
                    v = _strip_accents(v)
                elif name == "title_case":
                    v = None if v is None else " ".join(w[:1].upper() + w[1:].lower() for w in v.split(" "))
                elif name == "skip_row_with_value":
                    rejected |= v is not None and arg in v
                elif name == "skip_row_shorter_than":
                    rejected |= v is not None and len(v) < int(arg)
                elif name == "skip_row_matching":
                    rejected |= v is not None and re.search(arg, v) is not None
            out[col] = v
        if not rejected:
            want[(out["ID"], out["FirstName"], out["LastName"], out["Address"])] += 1
    got = Counter(tuple(r) for r in people.custom_rule_cleanse(spark, d).collect())
    assert got == want


@pytest.mark.parametrize("dataset", DATASETS)
def test_csv_quarantine_report_counts_rejected_rows(spark, data_root, dataset):
    d = os.path.join(data_root, dataset)
    report = files.person_csv_quarantine_report(spark, d).collect()
    cleaned = files.person_csv_to_clean_table(spark, d).count()
    loaded = files.person_header_csv_load(spark, d).count()
    assert sum(r.rejected for r in report) == loaded - cleaned
