"""File sources: binary file tables, decompression, lines and CSV records.

A *file table* has one row per file: ``file_name`` and ``content`` (bytes).
Spark's ``binaryFile`` source produces exactly that from any Hadoop-compatible
file system (:func:`binary_files`), and a table of stored files has the same
shape, so every operator below works on both.

Compression (gzip, bzip2 or deflate) is told by the file's ending or stated per
file.  Lines end at LF, CRLF
or a lone CR; the terminator is dropped and a final terminator does not start
another line.  CSV records follow RFC 4180 (double quotes, doubled quotes,
line breaks inside quotes).  Splitting and parsing run in the JVM; only
unpacking is a vectorised Python helper, because Spark has no such function for
binary columns.

A file of a file table is handled by one task, as Spark's own readers do for
compressed or multi-line CSV input.  :func:`read_text_lines` shares large text
files among tasks.
"""

from __future__ import annotations

import bz2
import gzip
import itertools
import re
import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tablewash.functions.delimited import split_csv, unquote_csv
from tablewash.operators.common import keep_filters_above
from tablewash.session import new_folder


class NoFilesMatched(FileNotFoundError):
    """A file pattern matched nothing."""


def binary_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Files matching a glob on any supported file system, as a file table.

    Fails when nothing matches; zero-byte files are left out by the source.
    """
    return (
        spark.read.format("binaryFile")
        .load(pattern)
        .select(F.col("path").alias("file_name"), "content")
    )


def glob_to_regex(pattern: str) -> str:
    """A glob as an anchored regex.

    ``*`` and ``?`` stay within a folder, ``**/`` spans any number of folders
    (including none), ``[...]`` and ``{a,b}`` work as in shell globs.
    """
    out, i = [], 0
    while i < len(pattern):
        c = pattern[i]
        if pattern.startswith("**/", i):
            out.append("(?:.*/)?")
            i += 2
        elif pattern.startswith("**", i):
            out.append(".*")
            i += 1
        elif c == "*":
            out.append("[^/]*")
        elif c == "?":
            out.append("[^/]")
        elif c == "[":
            j = pattern.find("]", i + 1)
            if j < 0:
                out.append(re.escape(c))
            else:
                body = pattern[i + 1 : j]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body + "]")
                i = j
        elif c == "{":
            j = pattern.find("}", i + 1)
            if j < 0:
                out.append(re.escape(c))
            else:
                out.append("(?:" + "|".join(re.escape(a) for a in pattern[i + 1 : j].split(",")) + ")")
                i = j
        else:
            out.append(re.escape(c))
        i += 1
    return "^" + "".join(out) + "$"


def match_files(files: DataFrame, pattern: str) -> DataFrame:
    """Rows of a file table whose name matches a glob; fails when none does."""
    matched = files.filter(F.col("file_name").rlike(glob_to_regex(pattern)))
    if matched.isEmpty():
        raise NoFilesMatched(pattern)
    return matched


def folder_of(name: Column | str = "file_name") -> Column:
    """The part of a path before its last '/' ('' when there is none)."""
    n = F.col(name) if isinstance(name, str) else name
    return F.regexp_extract(n, r"^(.*)/[^/]*$", 1)


def manifest_from_folders(files: DataFrame) -> DataFrame:
    """A manifest with one pattern per distinct folder: ``<folder>/*``."""
    return files.select(F.concat(folder_of("file_name"), F.lit("/*")).alias("pattern")).distinct()


def expand_manifest(manifest: DataFrame, files: DataFrame, partitions: int | None = None) -> DataFrame:
    """Files of a file table matched by the manifest's patterns, spread over tasks.

    Patterns may use wildcards in their last path segment only; that makes
    expansion an equi-join on the folder plus a per-file match, never a
    cross product.  A file matched by several patterns is read once.
    """
    bad = manifest.filter(folder_of("pattern").rlike(r"[*?\[\]{}]")).limit(1).collect()
    if bad:
        raise ValueError(f"wildcards are supported in the last path segment only: {bad[0]['pattern']}")
    pats = manifest.select(
        folder_of("pattern").alias("__pfolder"),
        F.regexp_extract("pattern", r"([^/]*)$", 1).alias("__leaf"),
    ).distinct()
    leaf_regex = F.concat(
        F.lit("^"),
        F.regexp_replace(
            F.regexp_replace(F.regexp_replace(F.regexp_replace("__leaf", r"([.+()^$|\\])", r"\\$1"), r"\[!", "[^"), r"\*", "[^/]*"),
            r"\?",
            "[^/]",
        ),
        F.lit("$"),
    )
    listed = files.withColumn("__folder", folder_of("file_name")).withColumn(
        "__base", F.regexp_extract("file_name", r"([^/]*)$", 1)
    )
    # A semi join keeps each matching file once and never copies its bytes
    # per pattern; the pattern side is small and adaptive execution
    # broadcasts it.
    cond = (listed["__folder"] == pats["__pfolder"]) & F.regexp_like(listed["__base"], leaf_regex)
    matched = listed.join(pats, cond, "left_semi").select("file_name", "content")
    return matched.repartition(partitions, "file_name") if partitions else matched.repartition("file_name")


def manifest_files(files: DataFrame, manifest: DataFrame, at_once: int = 500) -> DataFrame:
    """``file_name, content, compression``: the files that a manifest of ``pattern, compression`` names.

    Wildcards may stand in any part of a pattern and never match '/'.  A file is
    returned once for each manifest row that matches it; a pattern may match
    nothing.  Patterns are compared with the names where the files are read, so
    contents are never shuffled; a long manifest is worked off in several scans.
    """
    rows = manifest.select("pattern", "compression").orderBy("pattern", "compression").toLocalIterator()
    found = None
    while part := list(itertools.islice(rows, at_once)):
        hits = F.array(*[F.when(F.col("file_name").rlike(glob_to_regex(r["pattern"])), F.lit(r["compression"] or "auto")) for r in part])
        named = files.select("file_name", "content", hits.alias("hits"))
        matched = named.select("file_name", "content", F.explode(F.array_compact("hits")).alias("compression"))
        found = matched if found is None else found.unionByName(matched)
    return files.select("file_name", "content", F.lit("auto").alias("compression")).limit(0) if found is None else found


_UNPACK = {"gzip": gzip.decompress, "bzip2": bz2.decompress, "deflate": zlib.decompress}
_ENDINGS = {".gz": "gzip", ".bz2": "bzip2", ".deflate": "deflate"}
_TEXT_ENDINGS = ["", ".csv", ".txt", ".text", ".tsv", ".psv", ".dat", ".log"]


def compression_of(name: Column | str = "file_name") -> Column:
    """The compression that a file name's ending tells: ``none`` for text, NULL for an ending not known."""
    ending = F.regexp_extract(F.lower(F.coalesce(name, F.lit(""))), r"(\.[^./]*)?$", 1)
    found = F.when(ending.isin(_TEXT_ENDINGS), "none")
    for end, kind in _ENDINGS.items():
        found = found.when(ending == end, kind)
    return found


@F.pandas_udf(T.StructType().add("content", T.BinaryType()).add("error", T.StringType()))
def _unpack(kinds: pd.Series, contents: pd.Series) -> pd.DataFrame:
    """Unpack whole files (Arrow batches); what can't be unpacked becomes an error."""
    def one(kind, data):
        try:
            return bytes(data) and _UNPACK[kind](bytes(data)), None
        except (OSError, EOFError, ValueError, zlib.error) as error:
            return None, f"damaged {kind} data: {error}"

    return pd.DataFrame([one(k, d) for k, d in zip(kinds, contents)], columns=["content", "error"], dtype=object)


def unpacked(files: DataFrame, compression: Column | None = None) -> DataFrame:
    """``file_name, content, compressed, error``: every file unpacked, or why it is refused.

    ``compression`` says per file ``gzip``, ``bzip2``, ``deflate``, ``none`` or
    ``auto``; ``auto``, the default, goes by the file's ending.  A damaged file
    and one with an unknown ending or compression get an ``error`` and no
    content, so that one bad file never stops a load and never counts as empty.
    Packed files pass through Python; the others stay in the JVM.
    """
    stated = F.lit("auto") if compression is None else F.coalesce(compression, F.lit("auto"))
    kind = F.when(stated == "auto", compression_of()).otherwise(stated)
    known = files.select("file_name", "content", F.coalesce(kind, F.lit("unknown")).alias("kind"))
    packed = F.col("kind").isin(list(_UNPACK)) & F.col("content").isNotNull()
    # Filters on the result would unpack every file once more below them.
    opened = keep_filters_above(known.filter(packed).select("file_name", _unpack("kind", "content").alias("u"))).select(
        "file_name", "u.content", F.lit(True).alias("compressed"), "u.error")
    fine = F.col("kind").isin("none", *_UNPACK)
    return known.filter(~packed).select(
        "file_name", F.when(fine, F.col("content")).alias("content"), F.lit(False).alias("compressed"),
        F.when(~fine, F.lit("unknown compression")).alias("error")).unionByName(opened)


def refused(opened: DataFrame) -> DataFrame:
    """``file_name, error`` of the files that :func:`unpacked` refused."""
    return opened.filter(F.col("error").isNotNull()).select("file_name", "error")


def decompressed(files: DataFrame) -> DataFrame:
    """``file_name, content, compressed`` of all files; a refused file fails the job with its name."""
    reason = F.concat(F.col("error"), F.lit(" in "), F.coalesce("file_name", F.lit("a file without a name")))
    return unpacked(files).select(
        "file_name", F.when(F.col("error").isNotNull(), F.raise_error(reason).cast("binary")).otherwise(F.col("content")).alias("content"),
        "compressed")


def _text(content: Column) -> Column:
    return content.cast("string")


def lines(files: DataFrame) -> DataFrame:
    """One row per line of each (decompressed) file: file_name, line_no, value."""
    pieces = files.select("file_name", F.split(_text(F.col("content")), r"\r\n|\r|\n", -1).alias("__p"))
    # A final terminator leaves an empty last piece; so does an empty file.
    trimmed = pieces.select(
        "file_name",
        F.when(F.element_at("__p", -1) == "", F.slice("__p", 1, F.size("__p") - 1)).otherwise(F.col("__p")).alias("__p"),
    )
    return trimmed.select("file_name", F.posexplode("__p").alias("__pos", "value")).select(
        "file_name", (F.col("__pos") + 1).cast("bigint").alias("line_no"), "value"
    )


# One RFC 4180 record: quoted fields (which may hold line breaks), runs of
# other characters, or a stray quote, up to a line terminator or the end.
_CSV_RECORD = r'(?:"(?:[^"]++|"")*+"|[^"\r\n]++|")*+(?:\r\n|\r|\n|$)'


def raw_records(files: DataFrame, *keep: str) -> DataFrame:
    """Per file: ``records``, its raw CSV records (terminators removed, blank lines dropped), and the columns to ``keep``."""
    recs = files.select(
        "file_name", *keep, F.regexp_extract_all(_text(F.col("content")), F.lit(_CSV_RECORD), 0).alias("records")
    )
    return recs.select(
        "file_name",
        *keep,
        F.filter(
            F.transform("records", lambda r: F.regexp_replace(r, r"(\r\n|\r|\n)$", "")),
            lambda r: r != "",
        ).alias("records"),
    )


def _fields(raw_record: Column) -> Column:
    return unquote_csv(split_csv(raw_record))


def csv_records(opened: DataFrame) -> DataFrame:
    """One row per CSV data record of unpacked files: file_name, header, record_no (1-based), fields.

    The first record of each file is its header and travels with every row
    of that file, so header-driven mapping needs no join.  Blank lines are
    not records; fields are unquoted text.
    """
    arrays = raw_records(opened.select("file_name", "content"))
    with_header = arrays.select("file_name", _fields(F.get("records", 0)).alias("header"), "records")
    data = with_header.select(
        "file_name", "header", F.posexplode(F.slice("records", 2, 2_147_483_647)).alias("__pos", "record")
    )
    return data.select(
        "file_name",
        "header",
        (F.col("__pos") + 1).cast("bigint").alias("record_no"),
        _fields(F.col("record")).alias("fields"),
    )


def header_layouts(files: DataFrame) -> DataFrame:
    """Per non-empty file: header columns, number of data records, compressed flag."""
    nonempty = files.filter(F.length("content") > 0)
    arrays = raw_records(decompressed(nonempty).select("file_name", "content"))
    return arrays.select(
        "file_name",
        F.coalesce(_fields(F.get("records", 0)), F.array().cast("array<string>")).alias("columns"),
        F.greatest(F.size("records") - 1, F.lit(0)).cast("bigint").alias("records"),
        (compression_of() != "none").alias("compressed"),
    )


def header_mapped_rows(files: DataFrame, mapping: dict[str, str], keep_file_name: bool = False) -> DataFrame:
    """Data records of every file, with columns mapped from each file's own header.

    ``mapping`` is header name -> output column (exact, case-sensitive); other
    header columns are dropped.  A mapped column the file lacks is NULL; an
    empty field, or one missing from a short record, is ''.  With
    ``keep_file_name`` the file's name comes first.
    """
    return mapped_records(decompressed(files.filter(F.length("content") > 0)), mapping, keep_file_name)


def mapped_records(opened: DataFrame, mapping: dict[str, str], keep_file_name: bool = False) -> DataFrame:
    """:func:`header_mapped_rows` of files that are unpacked already."""
    recs = csv_records(opened)
    cols = []
    for source, target in mapping.items():
        pos = F.array_position("header", F.lit(source))
        value = F.coalesce(F.get("fields", (pos - 1).cast("int")), F.lit(""))
        cols.append(F.when(pos > 0, value).alias(target))
    return recs.select(*(["file_name"] if keep_file_name else []), *cols)


def with_uuid(df: DataFrame, column: str = "UUID") -> DataFrame:
    """Add a random 32-digit lowercase hex id per row."""
    return df.withColumn(column, F.replace(F.expr("uuid()"), F.lit("-"), F.lit("")))


def split_lines(texts: DataFrame) -> DataFrame:
    """``file_name, line_no, value`` of Spark's text source, whose tasks each read a part of a large file.

    Every part knows where in its file it starts, but not how many lines come
    before.  A first scan counts the lines of each part; the second one numbers
    them from there.  The counts are written to a small table, so that the join
    is planned by their real size and the lines themselves aren't shuffled.
    """
    row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)  # the row's number among all rows of its task
    read = texts.select(F.col("_metadata.file_path").alias("url"), F.col("_metadata.file_block_start").alias("start"), row.alias("row"), "value")
    earlier = Window.partitionBy("url").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    counts = read.groupBy("url", "start").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first")).select(
        "url", "start", F.url_decode(F.replace("url", F.lit("+"), F.lit("%2B"))).alias("file_name"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    folder = new_folder(texts.sparkSession, "line-counts")
    counts.write.parquet(folder)
    known = texts.sparkSession.read.schema(counts.schema).parquet(folder)
    changed = F.raise_error(F.concat(F.lit("changed while it was read: "), "url")).cast("long")
    return read.join(known, ["url", "start"], "left").select(
        "file_name", F.coalesce(F.col("row") + F.col("shift"), changed).alias("line_no"), "value")


def read_text_lines(spark: SparkSession, pattern: str, skip_header: bool = True) -> DataFrame:
    """Lines of the files matching ``pattern``, as a line table.

    Several tasks share a large text file; a packed file is unpacked by one
    task.  With ``skip_header`` the first line of each file and empty lines are
    dropped, as the strict loads expect.  Fails when nothing matches, and on
    damaged files and unknown endings.
    """
    ending = F.lower(F.substring_index(F.col("_metadata.file_path"), ".", -1))
    plain = ending.isin([e[1:] for e in _TEXT_ENDINGS if e]) | F.contains(ending, F.lit("/"))  # a cheap test, as it runs for every line
    packed = spark.read.format("binaryFile").load(pattern).filter(~plain).select(F.col("path").alias("file_name"), "content")
    table = split_lines(spark.read.text(pattern).filter(plain)).unionByName(lines(decompressed(packed)))
    if skip_header:
        table = table.filter((F.col("line_no") > 1) & (F.col("value") != ""))
    return table
