"""Field splitting for delimited lines.

Two dialects exist.  The strict loads split on every comma and ignore quotes,
so ``"5 Oak, Apt 2"`` becomes two fields.  The bulk CSV loads honour RFC 4180
double quotes (a quoted field may hold commas and doubled quotes).  Both are
plain column expressions, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewash.functions.text import _col

# One CSV field: a quoted field that ends at a comma or the end of the line,
# or an unquoted run without commas.  Possessive quantifiers keep the Java
# regex engine from recursing once per character on long fields.
_CSV_FIELD = r'(?<=^|,)(?:"(?:[^"]++|"")*+"(?=,|$)|[^,]*+)'
_QUOTED = r'^"(?:[^"]++|"")*+"$'


def split_plain(c) -> Column:
    """Split on every comma, keeping empty fields (quotes have no meaning)."""
    return F.split(_col(c), ",", -1)


def field(parts: Column, i: int) -> Column:
    """Field ``i`` (0-based) of a split line, NULL when the line is shorter."""
    return F.get(parts, i)


def split_csv(c) -> Column:
    """Split an RFC 4180 line into raw fields (quotes still on quoted fields)."""
    return F.regexp_extract_all(_col(c), F.lit(_CSV_FIELD), 0)


def csv_fields_well_formed(raw_fields: Column) -> Column:
    """True when every field that starts with a quote is a complete quoted field."""
    return F.forall(
        raw_fields, lambda x: ~x.startswith('"') | x.rlike(_QUOTED)
    )


def unquote_csv(raw_fields: Column) -> Column:
    """Remove the quotes of quoted fields and undouble their inner quotes."""
    return F.transform(
        raw_fields,
        lambda x: F.when(
            x.rlike(_QUOTED),
            F.replace(F.substring(x, 2, F.length(x) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(x),
    )
