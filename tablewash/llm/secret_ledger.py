"""Secret scans of versioned texts that never read the same content twice.

Every version of every file is addressed by the digest of its text (its blob).
A ledger in the shared store keeps which rule versions have read which blob,
and what they found:

* ``scanned``: ``blob, rules`` for every blob that a run has read;
* ``findings``: ``blob, rule, spans`` where a rule found something.

A run reads one copy of each blob that some current rule version hasn't seen,
with just those rules, and adds the outcome.  Findings are then joined back to
all versions that have the text.  Renamed, copied and reverted files therefore
cost nothing, and a new rule version reads every text once more.  Findings are
added before the blobs count as scanned, so a run that stops between the two
only repeats work: readers drop repeated findings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewash.llm.staging import staged
from tablewash.session import new_folder, read_table
from tablewash.sinks import tables


@dataclass(frozen=True)
class Rule:
    """A pattern, and the least length of the group that holds the secret; raise ``version`` on every change."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


#: Values assigned to a telling name, access key ids, long hexadecimal strings and headers of private keys.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
)
BASE_KINDS = ("assign", "access", "hex")

_SCANNED = "blob binary, rules array<string>"
_FINDINGS = "blob binary, rule string, spans array<struct<start: bigint, end: bigint>>"


def _ledger_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if tables.table_exists(path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def find_spans(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``blob, rule, spans`` for the rows of ``blob, text, todo`` where a rule named in ``todo`` finds something.

    Matches are leftmost and don't overlap; start and end count code points.
    A match's place is the length of all that stands before it, so one running
    sum over a text's matches gives every place.
    """
    def pieces(rule: Rule) -> Column:
        text, pattern = F.col("text"), F.lit(rule.pattern)
        found = F.arrays_zip(
            F.transform(F.split(text, rule.pattern, -1), lambda gap: F.length(gap).cast("long")).alias("gap"),
            F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda m: F.length(m).cast("long")).alias("size"),
            F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), lambda m: F.length(m) >= rule.least).alias("good"))
        hit = F.array_contains("todo", rule.name) & text.rlike(rule.pattern)
        return F.when(hit, F.struct(F.lit(rule.name).alias("rule"), found.alias("found")))

    per_rule = texts.select("blob", F.explode(F.array(*map(pieces, rules))).alias("r")).filter("r is not null")
    matches = per_rule.select("blob", "r.rule", F.posexplode("r.found").alias("at", "m")).select("blob", "rule", "at", "m.*")
    so_far = Window.partitionBy("blob", "rule").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    # The text after the last match is a gap without a match.
    ends = matches.withColumn("end", F.sum(F.col("gap") + F.coalesce("size", F.lit(0))).over(so_far)).filter("good")
    return ends.groupBy("blob", "rule").agg(
        F.array_sort(F.collect_list(F.struct((F.col("end") - F.col("size")).alias("start"), "end"))).alias("spans"))


def scan_versions(versions: DataFrame, ledger: str, keys: list[str], text_col: str = "text",
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets in every version of every file; ``ledger`` is the folder that remembers earlier scans.

    Returns one row per row of ``versions``: the ``keys`` columns, ``blob`` (the
    text's SHA-256) and ``secrets``, an array of ``start, place, kind, end``
    sorted by start and the place of the rule in ``rules``.  A null text counts
    as empty and holds nothing; repeated rows and null keys stay as they are; an
    empty table gives an empty result.  Other columns, whatever their names, are
    ignored.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    blob = F.unhex(F.sha2(text, 256))
    placed = staged(versions.select(F.struct(*keys).alias("version"), blob.alias("blob"),
                                    F.spark_partition_id().alias("part")), "versions")
    # Copies of a text meet in few rows per scan partition, however many there are.
    held = placed.select("blob", "part").distinct()

    current = F.array(*[F.lit(r.name) for r in rules])
    seen = _ledger_table(spark, f"{ledger}/scanned", _SCANNED).groupBy("blob").agg(
        F.array_distinct(F.flatten(F.collect_set("rules"))).alias("seen"))
    todo = held.select("blob").distinct().join(seen, "blob", "left").select(
        "blob", F.array_except(current, F.coalesce("seen", F.array().cast("array<string>"))).alias("todo")).filter(F.size("todo") > 0)
    todo = staged(todo, "unseen")
    if not todo.isEmpty():
        texts = versions.select(blob.alias("blob"), text.alias("text")).groupBy("blob").agg(F.any_value("text").alias("text"))
        tables.write_append(find_spans(texts.join(todo, "blob"), rules), f"{ledger}/findings")
        tables.write_append(todo.withColumnRenamed("todo", "rules"), f"{ledger}/scanned")

    known = _ledger_table(spark, f"{ledger}/findings", _FINDINGS).dropDuplicates(["blob", "rule"])
    place = F.array_position(current, F.col("rule")).cast("int")
    kind = F.substring_index("rule", "@", 1)
    secrets = known.filter(place > 0).select("blob", F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), place.alias("place"), kind.alias("kind"), s["end"].alias("end"))).alias("s")).groupBy("blob").agg(
        F.array_sort(F.flatten(F.collect_list("s"))).alias("secrets"))
    nothing = F.array().cast(secrets.schema["secrets"].dataType)
    return placed.join(held.join(secrets, "blob"), ["blob", "part"], "left").select(
        "version.*", "blob", F.coalesce("secrets", nothing).alias("secrets"))


def document_secrets(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets in the whole texts of ``documents``, counted and listed as ``kind:start:end``."""
    found = scan_versions(read_table(spark, data_dir, "documents"), ledger or new_folder(spark, "secret-ledger"), ["doc_id"])

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
