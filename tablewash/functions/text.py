"""Whitespace-aware string functions, evaluated inside the JVM.

Spark's ``trim`` removes only U+0020 and Java's ``\\s`` misses U+00A0 and
U+001C-U+001F, so the library uses one explicit whitespace set everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that str.isspace() treats as whitespace: U+0009-000D,
# U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F,
# U+205F, U+3000.  U+200B (zero-width space) is not whitespace.
WS_CHARS = "".join(
    chr(cp)
    for lo, hi in [
        (0x09, 0x0D), (0x1C, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680),
        (0x2000, 0x200A), (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F),
        (0x3000, 0x3000),
    ]
    for cp in range(lo, hi + 1)
)

# The same set as a regular-expression character class, valid in Java and RE2.
WS = (
    r"[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Strip leading and trailing whitespace; NULL becomes ''."""
    return F.btrim(F.coalesce(_col(c), F.lit("")), F.lit(WS_CHARS))


def collapse_ws(c) -> Column:
    """Turn every whitespace run into one space and strip the ends; NULL becomes ''.

    Every whitespace character is first mapped to U+0020 with a character
    translation, then the value's words are joined by single spaces; this
    avoids a Unicode regular expression per value.
    """
    spaced = F.translate(F.coalesce(_col(c), F.lit("")), WS_CHARS, " " * len(WS_CHARS))
    return F.array_join(F.filter(F.split(spaced, " ", -1), lambda w: w != ""), " ")


def contains_literal(c, needle: str) -> Column:
    """True when ``c`` is non-NULL and holds ``needle``; never NULL.

    Written as ``c IS NOT NULL AND contains(c, needle)`` so that its negation
    can be pushed down into a Parquet scan.
    """
    c = _col(c)
    return c.isNotNull() & c.contains(F.lit(needle))


def strip_py(c) -> Column:
    """Strip whitespace without turning NULL into ''."""
    return F.btrim(_col(c), F.lit(WS_CHARS))
