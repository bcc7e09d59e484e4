"""Conversations from messages that quote each other.

Replies repeat what they answer behind ``>`` marks, one mark more per level.
Quoted paragraphs and their lines are normalised and hashed, and a join finds
the messages that wrote them, so a reply may quote any part of a message.  The
first level names the message replied to.  All levels together give the
conversations, in which every message stands once, in reply order, without its
quotes; deeper levels hold a thread together where a message between is missing.

Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewash.llm.components import connected_components
from tablewash.llm.staging import staged

_MARKS = r"^[ \t]*(>[ \t]?)+"
_PASSAGE, _LEVEL = "\x1e", "\x1f"


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", ""))


def passages(text: Column) -> Column:
    """The passages of a message: an array of (level, words), one for each paragraph of a level.

    Level 0 is the message's own text.  Empty lines and changes of level separate
    passages; passages without words are left out.
    """
    text = F.translate(F.coalesce(text, F.lit("")), _PASSAGE + _LEVEL + "\r", "")
    lines = F.transform(F.split(text, "\n"), lambda x: F.struct(_level(x).alias("level"), F.regexp_replace(x, _MARKS, "").alias("words")))
    # Lines and the lines before them; a change of level or an empty line starts a passage.
    both = F.arrays_zip(lines.alias("now"), F.concat(F.array(F.lit(None).cast("struct<level:int,words:string>")), lines).alias("last"))
    joined = F.array_join(F.transform(
        F.filter(both, lambda x: x.now.isNotNull() & x.now.words.rlike(r"\S")),
        lambda x: F.when(x.now.level.eqNullSafe(x.last.level) & x.last.words.rlike(r"\S"), F.concat(F.lit("\n"), x.now.words)).otherwise(
            F.concat(F.lit(_PASSAGE), x.now.level.cast("string"), F.lit(_LEVEL), x.now.words))), "")
    return F.transform(
        F.filter(F.split(joined, _PASSAGE), lambda x: x != ""),
        lambda x: F.struct(F.substring_index(x, _LEVEL, 1).cast("int").alias("level"), F.substring_index(x, _LEVEL, -1).alias("words")))


def normalised(words: Column) -> Column:
    """Quoting programs re-wrap lines and change case marks: compare lower-case words with single spaces."""
    return F.trim(F.regexp_replace(F.lower(words), r"\s+", " "))


def _units(parsed: DataFrame) -> DataFrame:
    """What is looked for and found: each passage as a whole and each of its lines, as ``id, range, nth, level, words, weight``."""
    parts = parsed.select("id", "range", F.posexplode("parts").alias("nth", "part"))
    pieces = F.array_distinct(F.concat(F.array("part.words"), F.split("part.words", "\n")))
    words = parts.select("id", "range", "nth", F.col("part.level").alias("level"), F.explode(pieces).alias("piece")).withColumn(
        "piece", normalised(F.col("piece")))
    return words.select("id", "range", "nth", "level", F.sha2("piece", 256).alias("words"), F.length("piece").alias("weight"))


def _sources(linked: DataFrame, units: DataFrame) -> DataFrame:
    """The message quoted at each level, as ``id, level, source``: of several, the one that wrote most of the quoted text."""
    found = linked.groupBy("id", "level").agg(F.min("source").alias("first"), F.max("source").alias("source")).filter("source is not null")
    several = found.filter("first < source").select("id", "level")
    candidates = linked.filter("source is not null").select("id", "level", "source").distinct().join(several, ["id", "level"])
    quoted = units.filter("level > 0").select("id", "level", "words", "weight").distinct()
    own = units.filter("level = 0").select(F.col("id").alias("source"), "words").distinct()
    shared = candidates.join(quoted, ["id", "level"]).join(own, ["source", "words"]).groupBy("id", "level", "source").agg(
        F.sum("weight").alias("weight"))
    most = shared.groupBy("id", "level").agg(F.max(F.struct("weight", "source")).alias("most"))
    return found.filter("first = source").select("id", "level", "source").unionByName(
        most.select("id", "level", F.col("most.source").alias("source")))


def _ranks(rows: DataFrame, group: str, order: str) -> DataFrame:
    """Adds ``position``: the row's number in its group by ``order``, from 0.

    Groups are counted range by range, so a huge group is numbered by many tasks.
    """
    earlier = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(group, "range").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    inside = Window.partitionBy(group, "range").orderBy(order)
    return rows.withColumn("nth", F.row_number().over(inside) - 1).join(before, [group, "range"]).withColumn(
        "position", F.col("before") + F.col("nth")).drop("range", "nth", "before")


def link_quotations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text", range_rows: int = 5000) -> DataFrame:
    """Conversations rebuilt from quotations.

    Identifiers must grow with time: a quoted passage is looked for in earlier
    messages, and of several that wrote the same words the latest one counts.

    Returns ``id_col, conversation_id, position, parent_id, own_text, n_quoted,
    n_linked``, one row per message.  A conversation bears the identifier of
    its first message, and positions count from 0.  ``parent_id`` is the message
    that wrote most of what is quoted at the first level, or null.  ``n_quoted``
    and ``n_linked`` count quoted passages and those found.  Messages without text, or that
    quote nobody, start their own conversation.  Rows without an identifier are
    left out, and of rows with the same identifier one counts (the one whose
    text is largest).  An empty table gives an empty result, and other columns
    are ignored.
    """
    texts = messages.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("id")).agg(F.max(F.col(text_col).cast("string")).alias("text"))
    # Ranges hold up to so many messages that follow each other, however their identifiers are spread.
    parsed = staged(texts.orderBy("id").select(
        "id", F.floor(F.monotonically_increasing_id() / range_rows).alias("range"), passages(F.col("text")).alias("parts")), "messages")
    units = _units(parsed)

    # The latest earlier message that wrote a passage: within a range of identifiers by a window,
    # across ranges by the latest writer of each range.
    seen = units.withColumn("writer", F.when(F.col("level") == 0, F.col("id")))
    up_to = Window.partitionBy("words", "range").orderBy("id").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("words").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = seen.groupBy("words", "range").agg(F.max("writer").alias("writer")).withColumn(
        "older", F.max("writer").over(earlier)).drop("writer")
    linked = staged(seen.withColumn("recent", F.max("writer").over(up_to)).filter("level > 0").join(ranges, ["words", "range"]).select(
        "id", "nth", "level", F.coalesce("recent", "older").alias("source")), "quotations")

    sources = staged(_sources(linked, units), "sources")
    counts = linked.groupBy("id").agg(
        F.size(F.collect_set("nth")).alias("n_quoted"),
        F.size(F.collect_set(F.when(F.col("source").isNotNull(), F.col("nth")))).alias("n_linked"))
    replies = counts.join(sources.filter("level = 1").select("id", F.col("source").alias("parent_id")), "id", "left")
    groups = connected_components(sources.select("id", "source").distinct(), "id", "source")
    own = F.array_join(F.transform(F.filter("parts", lambda x: x.level == 0), lambda x: x.words), "\n")
    whole = parsed.select("id", "range", own.alias("own_text")).join(replies, "id", "left").join(
        groups.withColumnRenamed("node", "id"), "id", "left").withColumn("conversation_id", F.coalesce("component", "id"))
    return _ranks(whole, "conversation_id", "id").select(
        F.col("id").alias(id_col), "conversation_id", "position", "parent_id", "own_text",
        F.coalesce("n_quoted", F.lit(0)).alias("n_quoted"), F.coalesce("n_linked", F.lit(0)).alias("n_linked"))
