"""Splitting and checking CSV lines with built-in expressions.

A CSV line is a list of fields separated by commas. A field is either
unquoted text without commas or quotes, or text in double quotes in which a
comma may appear and a doubled quote stands for one quote. A line that is
not such a list (a stray quote) is malformed.

Everything here is a column expression, so parsing runs inside the scan
stage on every executor and no Python is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD = r'"(?:[^"]|"")*"|[^,"]*'
WELL_FORMED = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*$"
# A comma followed by an even number of quotes up to the end of the line is
# outside quotes, so it separates fields.
_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'

# Value patterns.
INTEGER = r"^[+-]?[0-9]+$"
INTEGER_ZERO_FRACTION = r"^[+-]?[0-9]+(\.0*)?$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TIME_SECONDS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
TIME_FRACTION = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"


def strip_cr(line: Column) -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def well_formed(text: Column) -> Column:
    return text.rlike(WELL_FORMED)


def raw_fields(text: Column) -> Column:
    """The fields of a well-formed line, quotes still in place; empty and
    trailing empty fields are kept. Lines without quotes take the plain
    one-character split."""
    plain = F.instr(text, '"') == 0
    return (F.when(text == "", F.array(F.lit("")))
            .when(plain, F.split(text, ",", -1))
            .otherwise(F.split(text, _SEPARATOR, -1)))


def unquoted(fields: Column) -> Column:
    """Field values: quotes removed and doubled quotes made single."""
    return F.transform(fields, lambda f: F.when(
        f.startswith('"'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    ).otherwise(f))


def quoted_flags(fields: Column) -> Column:
    return F.transform(fields, lambda f: f.startswith('"'))


def at(arr: Column, pos: int | Column) -> Column:
    """1-based element, null beyond the end."""
    p = F.lit(pos) if isinstance(pos, int) else pos
    return F.try_element_at(arr, p)


def valid_time(v: Column, fraction: bool = True) -> Column:
    """True when ``v`` is a real date and time written
    ``yyyy-MM-dd HH:mm:ss`` (with an optional fraction when ``fraction``)."""
    pattern = TIME_FRACTION if fraction else TIME_SECONDS
    return F.coalesce(v.rlike(pattern) & v.try_cast("timestamp_ntz").isNotNull(), F.lit(False))


def fits_integer(v: Column, sql_type: str = "bigint", zero_fraction: bool = False) -> Column:
    pattern = INTEGER_ZERO_FRACTION if zero_fraction else INTEGER
    digits = F.regexp_replace(v, r"\.0*$", "") if zero_fraction else v
    return F.coalesce(v.rlike(pattern) & digits.try_cast(sql_type).isNotNull(), F.lit(False))


def as_integer(v: Column, sql_type: str = "bigint", zero_fraction: bool = False) -> Column:
    digits = F.regexp_replace(v, r"\.0*$", "") if zero_fraction else v
    return digits.try_cast(sql_type)


def fits_number(v: Column) -> Column:
    return F.coalesce(v.rlike(DECIMAL_NUMBER) & v.try_cast("double").isNotNull(), F.lit(False))


def fits_decimal(v: Column, sql_type: str = "decimal(38,9)") -> Column:
    return F.coalesce(v.rlike(DECIMAL_NUMBER) & v.try_cast(sql_type).isNotNull(), F.lit(False))
