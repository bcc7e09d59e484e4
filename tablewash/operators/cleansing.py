"""Rule-driven cleansing with quarantine.

Rules come as a rule table (rows of ``ColName, Order, FuncName``) or as a
JSON document ``{column: ["rule", "rule: arg", ...]}``.  For each column the
rules run in order, each on the value left by the previous one; a filter sees
the value as transformed by the rules before it.  A row rejected by any filter
goes, unchanged, to quarantine; every other row is cleaned.  Columns without
rules pass through.

The rule table is tiny, so it is resolved and validated with Spark, collected
once on the driver and compiled into ordinary ``Column`` expressions.  Data
rows are never shuffled and, unless a user registers a Python rule, never
leave the JVM: cleansing is one map-only stage that Catalyst fuses with the
scan.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewash.functions.columns import qcol
from tablewash.functions.rules import (
    DEFAULT_RULES,
    FILTER,
    RuleError,
    RuleRegistry,
    RuleStep,
)
from tablewash.functions.text import strip_py
from tablewash.operators.common import keep_filters_above

Chains = dict[str, list[RuleStep]]


def rule_name_and_arg(func_name: Column) -> tuple[Column, Column]:
    """Split a FuncName column at its first colon into stripped (rule, arg)."""
    has_colon = func_name.contains(":")
    rule = strip_py(F.substring_index(func_name, ":", 1))
    arg = F.when(has_colon, strip_py(F.substr(func_name, F.instr(func_name, ":") + 1)))
    return rule, arg


def resolve_rule_table(rules: DataFrame) -> DataFrame:
    """One row per distinct (ColName, Order): the winning rule and its position.

    Exact repeats count once; where one (ColName, Order) holds different
    rules, the greatest FuncName in binary order wins.  ``position`` ranks the
    Order values of a column ascending numerically (2 before 10).
    """
    picked = (
        rules.select("ColName", F.col("Order").cast("bigint").alias("Order"), "FuncName")
        .groupBy("ColName", "Order")
        .agg(F.max("FuncName").alias("FuncName"))
    )
    rule, arg = rule_name_and_arg(F.col("FuncName"))
    # The rule table has a handful of rows per column; this window is tiny.
    position = F.row_number().over(Window.partitionBy("ColName").orderBy("Order"))
    return picked.select(
        "ColName",
        "Order",
        "FuncName",
        rule.alias("rule"),
        arg.alias("arg"),
        position.cast("bigint").alias("position"),
    )


def validate_rule_table(
    rules: DataFrame, schema: T.StructType, registry: RuleRegistry = DEFAULT_RULES
) -> DataFrame:
    """Judge every distinct rule row against the vocabulary and the target schema.

    ``problem`` is the first of ``unknown_column``, ``not_text_column``,
    ``unknown_rule``, ``bad_argument`` that applies, else NULL.
    """
    all_cols = [f.name for f in schema.fields]
    text_cols = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    rule, arg = rule_name_and_arg(F.col("FuncName"))
    arg_missing = arg.isNull() | (arg == "")
    bad_arg = (rule.isin(registry.names_taking_arg()) & arg_missing) | (
        rule.isin(registry.names_without_arg()) & ~arg_missing
    )
    problem = (
        F.when(~F.col("ColName").isin(all_cols), F.lit("unknown_column"))
        .when(~F.col("ColName").isin(text_cols), F.lit("not_text_column"))
        .when(~rule.isin(registry.names()), F.lit("unknown_rule"))
        .when(bad_arg, F.lit("bad_argument"))
    )
    return (
        rules.select("ColName", F.col("Order").cast("bigint").alias("Order"), "FuncName")
        .distinct()
        .select("ColName", "Order", "FuncName", problem.isNull().alias("valid"), problem.alias("problem"))
    )


def _check_columns(chains: Chains, schema: T.StructType) -> None:
    types = {f.name: f.dataType for f in schema.fields}
    for column in chains:
        if column not in types:
            raise RuleError(f"unknown_column: {column!r} is not a column of the input")
        if not isinstance(types[column], T.StringType):
            raise RuleError(f"not_text_column: {column!r} is {types[column].simpleString()}")


def chains_from_table(
    rules: DataFrame, schema: T.StructType, registry: RuleRegistry = DEFAULT_RULES
) -> Chains:
    """Validate and resolve a rule table, then compile it into rule chains.

    Validation and resolution run as one small Spark job; the job fails
    before any data is read when a rule is invalid.
    """
    problems = (
        validate_rule_table(rules, schema, registry)
        .filter(~F.col("valid"))
        .select("ColName", "Order", "FuncName", "problem")
    )
    resolved = resolve_rule_table(rules).select("ColName", "Order", "FuncName", F.lit(None).cast("string").alias("problem"))
    rows = problems.unionByName(resolved).collect()  # configuration: a few rules per column
    bad = [r for r in rows if r.problem is not None]
    if bad:
        listed = ", ".join(f"{r.ColName}/{r.Order}/{r.FuncName!r}: {r.problem}" for r in bad[:20])
        raise RuleError(f"invalid rules: {listed}")
    chains: Chains = {}
    for r in sorted(rows, key=lambda r: (r.ColName, r.Order)):
        chains.setdefault(r.ColName, []).append(registry.step(r.ColName, r.Order, r.FuncName))
    _check_columns(chains, schema)
    return chains


def chains_from_config(
    config: Mapping[str, list[str]] | str, schema: T.StructType, registry: RuleRegistry = DEFAULT_RULES
) -> Chains:
    """Compile ``{column: [rule, ...]}`` (a mapping or a JSON document) into chains."""
    if isinstance(config, str):
        config = json.loads(config)
    if not isinstance(config, Mapping):
        raise RuleError("a rule config must be a JSON object of column -> list of rules")
    chains: Chains = {}
    for column, rules in config.items():
        if not isinstance(rules, list) or not all(isinstance(r, str) for r in rules):
            raise RuleError(f"rules for {column!r} must be a list of strings")
        chains[column] = [registry.step(column, i + 1, text) for i, text in enumerate(rules)]
    _check_columns(chains, schema)
    return chains


def read_rule_config(spark, path: str) -> str:
    """The text of a JSON rule document stored on any file system Spark can read."""
    rows = spark.read.text(path, wholetext=True).collect()
    if len(rows) != 1:
        raise RuleError(f"expected one rule document at {path}, found {len(rows)}")
    return rows[0][0]


@dataclass
class CompiledChains:
    """Column expressions of a set of chains over one input."""

    cleaned: dict[str, Column]
    reject: Column


def compile_chains(chains: Chains) -> CompiledChains:
    """Column expressions for the cleaned values and the reject flag of a set of chains."""
    cleaned: dict[str, Column] = {}
    rejects: list[Column] = []
    for column, steps in chains.items():
        value = qcol(column)
        for s in steps:
            if s.rule.kind == FILTER:
                rejects.append(s.rule.apply(value, s.arg))
            else:
                value = s.rule.apply(value, s.arg)
        cleaned[column] = value
    reject = reduce(lambda a, b: a | b, rejects, F.lit(False))
    return CompiledChains(cleaned, reject)


def cleaned_columns(df: DataFrame, compiled: CompiledChains) -> list[Column]:
    """All columns of ``df``, with chain columns replaced by their cleaned values."""
    return [
        compiled.cleaned[c].alias(c) if c in compiled.cleaned else qcol(c) for c in df.columns
    ]


def _filters_see_rewrites(chains: Chains) -> bool:
    """Whether some filter tests a value that earlier rules rewrote."""
    for steps in chains.values():
        rewritten = False
        for s in steps:
            if s.rule.kind == FILTER and rewritten:
                return True
            rewritten = rewritten or s.rule.kind != FILTER
    return False


def cleanse_accepted(df: DataFrame, chains: Chains) -> DataFrame:
    """Rows no filter rejects, with every rule applied.

    When a filter tests rewritten values, the rewrites are computed once
    behind :func:`keep_filters_above` instead of being copied into the
    filter; filters on values as read stay simple enough to reach the scan.
    """
    compiled = compile_chains(chains)
    if not _filters_see_rewrites(chains):
        return df.filter(~compiled.reject).select(*cleaned_columns(df, compiled))
    names = {c: f"__clean{i}" for i, c in enumerate(compiled.cleaned)}
    evaluated = keep_filters_above(
        df.select(
            *[qcol(c) for c in df.columns if c not in names],
            *[compiled.cleaned[c].alias(n) for c, n in names.items()],
            compiled.reject.alias("__reject"),
        )
    )
    return evaluated.filter(~F.col("__reject")).select(
        *[F.col(names[c]).alias(c) if c in names else qcol(c) for c in df.columns]
    )


def cleanse_rejected(df: DataFrame, chains: Chains) -> DataFrame:
    """Rows some filter rejects, exactly as they were read."""
    return df.filter(compile_chains(chains).reject)


SIDE = "__side"
ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def cleanse_sides(df: DataFrame, chains: Chains) -> DataFrame:
    """Every row once, tagged with its side: cleaned if accepted, original if rejected.

    Writing this frame partitioned by ``__side`` produces both outputs in one
    pass over the input, with no persist and no shuffle.  Cleaned values and
    the reject flag are computed once per row, then each column picks its
    side's value.
    """
    compiled = compile_chains(chains)
    names = {c: f"__clean{i}" for i, c in enumerate(compiled.cleaned)}
    evaluated = df.select(
        *[qcol(c) for c in df.columns],
        *[compiled.cleaned[c].alias(n) for c, n in names.items()],
        compiled.reject.alias("__reject"),
    )
    reject = F.col("__reject")
    cols = [
        F.when(reject, qcol(c)).otherwise(F.col(names[c])).alias(c) if c in names else qcol(c)
        for c in df.columns
    ]
    side = F.when(reject, F.lit(QUARANTINED)).otherwise(F.lit(ACCEPTED)).alias(SIDE)
    return evaluated.select(*cols, side)


def rule_impact(df: DataFrame, chains: Chains) -> DataFrame:
    """Per rule: rows that reached it, rows whose value it changed, rows it rejected.

    Each column's chain runs alone over all rows.  All counters are computed in
    one scan with one global aggregate (partial sums per task, a single tiny
    final merge), then unpivoted to one row per rule.
    """
    aggs: list[Column] = []
    meta: list[tuple[str, int, str]] = []
    for column, steps in chains.items():
        value = qcol(column)
        alive = F.lit(True)
        for s in steps:
            i = len(meta)
            meta.append((column, s.order, s.func_name))
            if s.rule.kind == FILTER:
                hit = s.rule.apply(value, s.arg)
                changed = F.lit(False)
                rejected = alive & hit
            else:
                new_value = s.rule.apply(value, s.arg)
                changed = alive & ~value.eqNullSafe(new_value)
                rejected = F.lit(False)
            aggs += [
                F.count_if(alive).alias(f"s{i}"),
                F.count_if(changed).alias(f"c{i}"),
                F.count_if(rejected).alias(f"r{i}"),
            ]
            if s.rule.kind == FILTER:
                alive = alive & ~hit
            else:
                value = new_value
    spark = df.sparkSession
    schema = "ColName string, Order bigint, FuncName string, rows_seen bigint, rows_changed bigint, rows_rejected bigint"
    if not meta:
        return spark.createDataFrame([], schema)
    totals = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("ColName"),
                F.lit(o).cast("bigint").alias("Order"),
                F.lit(fn).alias("FuncName"),
                F.col(f"s{i}").cast("bigint").alias("rows_seen"),
                F.col(f"c{i}").cast("bigint").alias("rows_changed"),
                F.col(f"r{i}").cast("bigint").alias("rows_rejected"),
            )
            for i, (c, o, fn) in enumerate(meta)
        ]
    )
    return totals.select(F.inline(rows))


def rejecting_rule(chains: Chains) -> Column:
    """The first filter that rejects the row, as ``ColName``, ``Order`` and
    ``FuncName`` in a struct (NULL for accepted rows).

    Filters are tried column by column in name order, then by rule order; a
    filter sees its column's value as left by the rules before it.
    """
    labelled: list[tuple[Column, Column]] = []
    for column in sorted(chains):
        value = qcol(column)
        for s in chains[column]:
            if s.rule.kind == FILTER:
                label = F.struct(
                    F.lit(column).alias("ColName"),
                    F.lit(s.order).cast("bigint").alias("Order"),
                    F.lit(s.func_name).alias("FuncName"),
                )
                labelled.append((s.rule.apply(value, s.arg), label))
            else:
                value = s.rule.apply(value, s.arg)
    if not labelled:
        return F.lit(None).cast("struct<ColName:string,Order:bigint,FuncName:string>")
    expr = F.when(labelled[0][0], labelled[0][1])
    for predicate, label in labelled[1:]:
        expr = expr.when(predicate, label)
    return expr


def quarantine_report(df: DataFrame, chains: Chains, by: list[str]) -> DataFrame:
    """Rejected rows counted per ``by`` columns and per first rejecting rule."""
    tagged = df.select(*[qcol(c) for c in by], rejecting_rule(chains).alias("__rule"))
    return (
        tagged.filter(F.col("__rule").isNotNull())
        .groupBy(*by, "__rule.ColName", "__rule.Order", "__rule.FuncName")
        .agg(F.count(F.lit(1)).alias("rejected"))
    )


def trim_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Apply ``trim_whitespaces`` to the given columns."""
    return cleanse_accepted(df, {c: [DEFAULT_RULES.step(c, 1, "trim_whitespaces")] for c in columns})


def collapse_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Apply ``remove_extra_whitespaces`` to the given columns."""
    return cleanse_accepted(df, {c: [DEFAULT_RULES.step(c, 1, "remove_extra_whitespaces")] for c in columns})


def drop_rows_containing(df: DataFrame, column: str, literal: str) -> DataFrame:
    """Drop rows whose ``column`` is non-NULL and contains ``literal``; NULL is kept."""
    if literal == "":
        raise RuleError("the literal to look for must not be empty")
    rule = DEFAULT_RULES.get("skip_row_with_value")
    return cleanse_accepted(df, {column: [RuleStep(column, 1, rule.name, rule, literal)]})


def flag_values_containing(df: DataFrame, column: str, literal: str, marker: str = "FILTERED") -> DataFrame:
    """Replace ``column`` by ``marker`` where it contains ``literal``; every row is kept."""
    c = qcol(column)
    hit = F.coalesce(c.contains(F.lit(literal)), F.lit(False))
    return df.select(*[F.when(hit, F.lit(marker)).otherwise(c).alias(n) if n == column else qcol(n) for n in df.columns])
