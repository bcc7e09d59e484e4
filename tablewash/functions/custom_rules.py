"""Ready-made extra rules, and an example of registering your own.

Register rules on a copy of the default registry and pass it to any
cleansing entry point; the new names then work in JSON rule lists and rule
tables alike::

    registry = DEFAULT_RULES.copy()
    registry.register_transform("title_case", lambda v: F.initcap(v))
    registry.register_filter("skip_row_matching", lambda v, pattern: v.rlike(pattern), takes_arg=True)

Prefer built-in column functions; a Python rule (``strip_accents`` below)
runs as a vectorised pandas UDF and is the slow path.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewash.functions.rules import DEFAULT_RULES, RuleRegistry


@F.pandas_udf(T.StringType())
def _strip_accents(values: pd.Series) -> pd.Series:
    def one(v):
        if v is None:
            return None
        decomposed = unicodedata.normalize("NFKD", v)
        return "".join(ch for ch in decomposed if not unicodedata.combining(ch))

    return values.map(one)


def strip_accents(value: Column) -> Column:
    """Remove combining accents (NFKD); NULL stays NULL."""
    return _strip_accents(value)


def title_case(value: Column) -> Column:
    """Upper-case the first letter of each space-separated word; NULL stays NULL."""
    return F.initcap(value)


def skip_row_matching(value: Column, pattern: str) -> Column:
    """Reject the row when the non-NULL value matches a Java regular expression."""
    return value.rlike(pattern)


def skip_row_shorter_than(value: Column, length: str) -> Column:
    """Reject the row when the non-NULL value has fewer characters than ``length``."""
    return F.length(value) < F.lit(int(length))


def extended_rules() -> RuleRegistry:
    """The default vocabulary plus the rules of this module."""
    return (
        DEFAULT_RULES.copy()
        .register_transform("strip_accents", strip_accents)
        .register_transform("title_case", title_case)
        .register_filter("skip_row_matching", skip_row_matching, takes_arg=True)
        .register_filter("skip_row_shorter_than", skip_row_shorter_than, takes_arg=True)
    )
