"""Strict number parsing for delimited text.

Integers: optional surrounding whitespace, an optional sign, ASCII digits
(leading zeros allowed), within 64 bits.  Decimals: the same framing around a
plain or exponent-form number, or NaN / Inf / Infinity in any case.  Anything
else parses to NULL, so a parse and its validity test are one expression.
Exact decimals and dates follow the same rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewash.functions.text import WS, _col

INTEGER_PATTERN = rf"^{WS}*([+-]?[0-9]+){WS}*$"
_FINITE = r"(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
DECIMAL_PATTERN = rf"^{WS}*([+-]?(?:{_FINITE}|(?i:nan|inf|infinity))){WS}*$"
FINITE_PATTERN = rf"^{WS}*([+-]?{_FINITE}){WS}*$"
DATE_PATTERN = r"^([0-9]{4})([-/])([0-9]{2})\2([0-9]{2})$"


def parse_long(c, sql_type: str = "bigint") -> Column:
    """The integer in ``c``, or NULL when it is not one that fits the type (64 bits by default)."""
    return F.regexp_extract(_col(c), INTEGER_PATTERN, 1).try_cast(sql_type)


def parse_double(c) -> Column:
    """The decimal number in ``c`` as DOUBLE, or NULL when it is not a number.

    Spark's cast already reads nan / inf / infinity in any case with an
    optional sign, except a signed NaN, whose sign is dropped first.
    """
    token = F.regexp_extract(_col(c), DECIMAL_PATTERN, 1)
    return F.regexp_replace(token, r"^[+-](?=(?i:nan)$)", "").try_cast("double")


def parse_decimal(c, sql_type: str) -> Column:
    """The finite number in ``c`` as a DECIMAL type, or NULL when it is not one or too large.

    Its exact written value is rounded to the type's scale, halves away from
    zero.  Exponents of a million and more are settled from their sign, so that
    no line can ask for a number of that many digits.
    """
    token = F.regexp_extract(_col(c), FINITE_PATTERN, 1)
    extreme = token.rlike("[eE][+-]?0*[1-9][0-9]{6}")
    zero = token.rlike("[eE]-") | ~token.rlike("^[^eE]*[1-9]")
    return F.when(extreme, F.when(zero, F.lit("0"))).otherwise(token).try_cast(sql_type)


def parse_date(c) -> Column:
    """The calendar date in ``c``, written YYYY-MM-DD or YYYY/MM/DD, or NULL when it is not one."""
    return F.regexp_replace(F.when(_col(c).rlike(DATE_PATTERN), _col(c)), "/", "-").try_cast("date")
