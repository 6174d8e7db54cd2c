"""Row keys of the trip tables.

A trip's row key is the MD5 of its key fields written as text and joined
with no separator, a null field adding nothing. Two profiles exist:

- ``rowstore``: seven fields (vendor, pickup, drop-off, pickup zone, drop-off
  zone, fare, distance), key stored as lower-case hex text.
- ``warehouse``: the first five of those fields, each non-null time followed by
  ``+00``, key stored as the 16 raw digest bytes.

Because the fields are not separated, zones ``1``,``23`` and ``12``,``3`` give
the same key, and a null field gives the same key as an empty one. This is the
documented behaviour of the loads and is kept.

Every text form here is computed from the stored value with built-in
expressions, so it does not depend on the session time zone or ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of integer digits that the plain-decimal path can hold; larger
# doubles are integers and take the wide-integer path.
_PLAIN_LIMIT = 1e17


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def double_text(c: Column | str) -> Column:
    """A double in shortest plain decimal form: ``7``, ``7.5``, ``-8.3``,
    ``10000000``, ``0.97``; zero (also negative zero) is ``0``.

    Spark writes a double with the shortest digits that identify it, plainly
    from a thousandth to ten million and with an exponent elsewhere. Small
    numbers get their zeros back, large ones go through a wide decimal.
    """
    x = _col(c)
    text = x.cast("string")
    digits = F.regexp_replace(F.regexp_extract(text, r"^-?([0-9.]+)E", 1), r"\.0$|\.", "")
    zeros = F.regexp_extract(text, r"E-([0-9]+)$", 1).try_cast("int") - 1
    tiny = F.concat(F.when(x < 0, F.lit("-0.")).otherwise(F.lit("0.")), F.repeat(F.lit("0"), zeros), digits)
    small = F.regexp_replace(x.cast("decimal(38,18)").cast("string"), r"\.?0+$", "")
    big = x.cast("decimal(38,0)").cast("string")
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(x == 0, F.lit("0"))
        .when(F.isnan(x) | (F.abs(x) == float("inf")), x.cast("string"))
        .when(F.abs(x) < 1e-3, tiny)
        .when(F.abs(x) < 1e7, F.regexp_replace(text, r"\.0$", ""))
        .when(F.abs(x) < _PLAIN_LIMIT, small)
        .when(F.abs(x) < 1e38, big)
        .otherwise(x.cast("string"))
    )


def time_text(c: Column | str) -> Column:
    """A wall-clock time as ``yyyy-MM-dd HH:mm:ss``, followed by a fraction of
    up to six digits without trailing zeros only when it is nonzero.

    ``c`` must be a ``timestamp_ntz`` column; the text is its stored wall-clock
    value, whatever the session time zone.
    """
    return _col(c).cast("string")


def int_text(c: Column | str) -> Column:
    """An integer in decimal."""
    return _col(c).cast("string")


def _joined(parts: list[Column]) -> Column:
    # concat_ws skips nulls, which writes a null field as the empty string.
    return F.concat_ws("", *parts)


def rowstore_key_text(
    vendor: Column, pickup: Column, dropoff: Column, pu_zone: Column, do_zone: Column,
    fare: Column, distance: Column,
) -> Column:
    """Seven-field key text of the rowstore profile.

    Each argument must already be text (see :func:`double_text`,
    :func:`time_text`, :func:`int_text`), or a column whose cast to string is
    its text.
    """
    return _joined([vendor, pickup, dropoff, pu_zone, do_zone, fare, distance])


def warehouse_key_text(
    vendor: Column, pickup: Column, dropoff: Column, pu_zone: Column, do_zone: Column
) -> Column:
    """Five-field key text of the warehouse profile: each non-null time text
    is followed by ``+00``."""
    return _joined([
        vendor,
        F.concat(pickup, F.lit("+00")),
        F.concat(dropoff, F.lit("+00")),
        pu_zone,
        do_zone,
    ])


def md5_hex(text: Column) -> Column:
    """Lower-case hex MD5 of the text's UTF-8 bytes."""
    return F.md5(text)


def md5_binary(text: Column) -> Column:
    """MD5 of the text's UTF-8 bytes as 16 raw bytes."""
    return F.unhex(F.md5(text))


def typed_rowstore_key_text(df_cols: dict[str, Column]) -> Column:
    """Rowstore key text from typed trip columns.

    ``df_cols`` maps the role names ``vendor``, ``pickup``, ``dropoff``,
    ``pu_zone``, ``do_zone``, ``fare``, ``distance`` to columns: ids as
    integers or as text, times as ``timestamp_ntz``, fare and distance as
    doubles.
    """
    return rowstore_key_text(
        df_cols["vendor"].cast("string"),
        time_text(df_cols["pickup"]),
        time_text(df_cols["dropoff"]),
        df_cols["pu_zone"].cast("string"),
        df_cols["do_zone"].cast("string"),
        double_text(df_cols["fare"]),
        double_text(df_cols["distance"]),
    )


def typed_warehouse_key_text(df_cols: dict[str, Column]) -> Column:
    """Warehouse key text from typed trip columns (see
    :func:`typed_rowstore_key_text`); fare and distance are not used."""
    return warehouse_key_text(
        df_cols["vendor"].cast("string"),
        time_text(df_cols["pickup"]),
        time_text(df_cols["dropoff"]),
        df_cols["pu_zone"].cast("string"),
        df_cols["do_zone"].cast("string"),
    )
