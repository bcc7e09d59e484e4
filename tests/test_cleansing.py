import pytest
from pyspark.sql import functions as F

from tablewash.functions.custom_rules import extended_rules
from tablewash.functions.rules import DEFAULT_RULES, RuleError
from tablewash.operators import cleansing as C

PERSON = "ID BIGINT, FirstName STRING, LastName STRING, Address STRING"
RULES = "ColName STRING, Order BIGINT, FuncName STRING"

# Person rows and rules below are made up for the tests.
SHUFFLED_RULES = [
    ("Address", 10, "remove_extra_whitespaces"),
    ("FirstName", 1, "trim_whitespaces"),
    ("Address", 1, "skip_row_with_value: 42"),
    ("LastName", 1, "trim_whitespaces"),
    ("Address", 2, "trim_whitespaces"),
]
INPUT = [
    (1, " Ann ", " de  Vries", " 1   Main St "),
    (2, " Bo ", "Li ", " 42  Elm St"),
    (3, "Cy", "Ng", "1425 Oak"),
    (4, None, "", None),
    (5, "Di", "Oz", "4  2 Ash"),
    (42, "R42", "Fox", "7 Fir"),
    (7, " FILTERED ", "Kim", "9 Yew"),
]
ACCEPTED = [
    (1, "Ann", "de  Vries", "1 Main St"),
    (4, "", "", ""),
    (5, "Di", "Oz", "4 2 Ash"),
    (7, "FILTERED", "Kim", "9 Yew"),
    (42, "R42", "Fox", "7 Fir"),
]
REJECTED = [(2, " Bo ", "Li ", " 42  Elm St"), (3, "Cy", "Ng", "1425 Oak")]


@pytest.fixture()
def people(spark):
    return spark.createDataFrame(INPUT, PERSON)


def _chains(spark, people, rules):
    return C.chains_from_table(spark.createDataFrame(rules, RULES), people.schema)


def test_rule_chain_and_quarantine(spark, people):
    chains = _chains(spark, people, SHUFFLED_RULES)
    assert sorted(C.cleanse_accepted(people, chains).collect()) == sorted(ACCEPTED)
    assert sorted(C.cleanse_rejected(people, chains).collect()) == sorted(REJECTED)


def test_sides_partition_the_input(spark, people):
    chains = _chains(spark, people, SHUFFLED_RULES)
    sides = C.cleanse_sides(people, chains).collect()
    assert len(sides) == len(INPUT)
    acc = sorted(tuple(r)[:4] for r in sides if r[C.SIDE] == C.ACCEPTED)
    rej = sorted(tuple(r)[:4] for r in sides if r[C.SIDE] == C.QUARANTINED)
    assert acc == sorted(ACCEPTED) and rej == sorted(REJECTED)


def test_cleansing_again_changes_nothing(spark, people):
    chains = _chains(spark, people, SHUFFLED_RULES)
    once = C.cleanse_accepted(people, chains)
    assert sorted(C.cleanse_accepted(once, chains).collect()) == sorted(once.collect())


def test_order_matters(spark):
    df = spark.createDataFrame([(1, "Main   St")], "ID BIGINT, Address STRING")
    collapse_first = [("Address", 1, "remove_extra_whitespaces"), ("Address", 2, "skip_row_with_value: Main St")]
    filter_first = [("Address", 1, "skip_row_with_value: Main St"), ("Address", 2, "remove_extra_whitespaces")]
    assert C.cleanse_accepted(df, _chains(spark, df, collapse_first)).count() == 0
    assert C.cleanse_accepted(df, _chains(spark, df, filter_first)).count() == 1


def test_numeric_order_and_ties(spark, people):
    rules = [
        ("Address", 10, "skip_row_with_value: Main St"),
        ("Address", 2, "remove_extra_whitespaces"),
        ("LastName", 3, "remove_extra_whitespaces"),
        ("LastName", 3, "trim_whitespaces"),
        ("LastName", 3, "trim_whitespaces"),
    ]
    resolved = C.resolve_rule_table(spark.createDataFrame(rules, RULES)).orderBy("ColName", "Order").collect()
    assert [(r.ColName, r.Order, r.position) for r in resolved] == [("Address", 2, 1), ("Address", 10, 2), ("LastName", 3, 1)]
    assert resolved[2].FuncName == "trim_whitespaces" and resolved[2].arg is None
    chains = _chains(spark, people, rules)
    assert [s.order for s in chains["Address"]] == [2, 10]
    out = dict((r.ID, r) for r in C.cleanse_accepted(people, chains).collect())
    assert 1 not in out and out[7].LastName == "Kim" and out[1 if 1 in out else 4].LastName == ""


def test_empty_rule_table_changes_nothing(spark, people):
    chains = _chains(spark, people, [])
    assert sorted(C.cleanse_accepted(people, chains).collect()) == sorted(INPUT)
    assert C.cleanse_rejected(people, chains).count() == 0


@pytest.mark.parametrize(
    "func,problem",
    [
        ("trim_whitespaces:", None),
        ("nope", "unknown_rule"),
        ("skip_row_with_value", "bad_argument"),
        ("skip_row_with_value:", "bad_argument"),
        ("trim_whitespaces: x", "bad_argument"),
        ("skip_row_with_value : a:b", None),
    ],
)
def test_validation(spark, people, func, problem):
    rules = spark.createDataFrame([("Address", 1, func)], RULES)
    got = C.validate_rule_table(rules, people.schema).collect()[0]
    assert got.problem == problem and got.valid == (problem is None)
    if problem:
        with pytest.raises(RuleError):
            C.chains_from_table(rules, people.schema)


def test_validation_columns(spark, people):
    rules = spark.createDataFrame([("address", 1, "trim_whitespaces"), ("ID", 1, "nope")], RULES)
    got = {r.ColName: r.problem for r in C.validate_rule_table(rules, people.schema).collect()}
    assert got == {"address": "unknown_column", "ID": "not_text_column"}


def test_argument_with_colon_is_kept(spark):
    df = spark.createDataFrame([(1, "a:b"), (2, "ab")], "ID BIGINT, Address STRING")
    chains = C.chains_from_table(spark.createDataFrame([("Address", 1, "skip_row_with_value: a:b")], RULES), df.schema)
    assert [r.ID for r in C.cleanse_accepted(df, chains).collect()] == [2]


def test_config_json(spark, people):
    config = '{"FirstName": ["trim_whitespaces"], "Address": ["skip_row_with_value: 42", "trim_whitespaces"]}'
    chains = C.chains_from_config(config, people.schema)
    ids = sorted(r.ID for r in C.cleanse_accepted(people, chains).collect())
    assert ids == [1, 4, 5, 7, 42]
    with pytest.raises(RuleError):
        C.chains_from_config('{"Missing": ["trim_whitespaces"]}', people.schema)
    with pytest.raises(RuleError):
        C.chains_from_config('{"Address": ["nope"]}', people.schema)


def test_rule_impact(spark, people):
    chains = _chains(spark, people, SHUFFLED_RULES)
    got = {(r.ColName, r.Order): (r.rows_seen, r.rows_changed, r.rows_rejected) for r in C.rule_impact(people, chains).collect()}
    assert got[("Address", 1)] == (7, 0, 2)
    assert got[("Address", 2)] == (5, 2, 0)
    assert got[("FirstName", 1)] == (7, 4, 0)


def test_custom_rules(spark, people):
    registry = extended_rules()
    rules = spark.createDataFrame(
        [("LastName", 1, "title_case"), ("FirstName", 1, "strip_accents"), ("Address", 1, "skip_row_matching: ^[0-9]{4}")], RULES
    )
    chains = C.chains_from_table(rules, people.schema, registry)
    out = {r.ID: r for r in C.cleanse_accepted(people, chains).collect()}
    assert set(out) == {1, 2, 4, 5, 42, 7}
    assert out[1].LastName == " De  Vries" and out[42].LastName == "Fox"
    accented = spark.createDataFrame([(9, "Élodie", "x", "1")], PERSON)
    assert C.cleanse_accepted(accented, chains).collect()[0].FirstName == "Elodie"
    with pytest.raises(RuleError):
        C.chains_from_table(rules, people.schema, DEFAULT_RULES)


def test_flag_and_drop(spark, people):
    flagged = {r.ID: r.Address for r in C.flag_values_containing(people, "Address", "42").collect()}
    assert flagged[2] == "FILTERED" and flagged[3] == "FILTERED" and flagged[4] is None
    assert sorted(r.ID for r in C.drop_rows_containing(people, "Address", "42").collect()) == [1, 4, 5, 7, 42]


def test_flagship_plan_is_one_stage(spark, people):
    chains = _chains(spark, people, SHUFFLED_RULES)
    plan = C.cleanse_sides(people, chains)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan


def test_rule_document_from_a_file(spark, people, scratch):
    import os

    folder = scratch.split(":", 1)[-1]
    os.makedirs(folder)
    with open(os.path.join(folder, "rules.json"), "w") as fh:
        fh.write('{"FirstName": ["trim_whitespaces"],\n "Address": ["skip_row_with_value: 42"]}')
    config = C.read_rule_config(spark, os.path.join(folder, "rules.json"))
    chains = C.chains_from_config(config, people.schema)
    assert sorted(r.ID for r in C.cleanse_accepted(people, chains).collect()) == [1, 4, 5, 7, 42]


def test_row_filter_reaches_the_scan(spark, sf001):
    import os

    people = spark.read.parquet(os.path.join(sf001, "people.parquet"))
    plan = C.drop_rows_containing(people, "Address", "42")._jdf.queryExecution().executedPlan().toString()
    assert "StringContains(Address,42)" in plan


def test_hot_id_duplicates(spark, scratch):
    from tablewash.plans import people as P

    # Made-up people where one id holds most rows.
    folder = scratch.split(":", 1)[-1]
    rows = [(7, "a", "b", f"{i % 3} St") for i in range(20000)] + [(8, "x", None, None), (8, "x", None, None), (9, "y", "", "")]
    spark.createDataFrame(rows, PERSON).repartition(8).write.parquet(f"{folder}/people.parquet")
    got = {r.ID: (r.rows, r.distinct_rows) for r in P.person_duplicate_ids(spark, folder).collect()}
    assert got == {7: (20000, 3), 8: (2, 1)}


def test_quarantine_report(spark, people):
    chains = _chains(spark, people, SHUFFLED_RULES + [("FirstName", 5, "skip_row_with_value: Cy")])
    report = C.quarantine_report(people.withColumn("f", F.lit("x")), chains, ["f"]).collect()
    got = {(r.ColName, r.Order): r.rejected for r in report}
    # Row 3 is rejected by both Address and FirstName filters; Address comes first by name.
    assert got == {("Address", 1): 2}
