"""Insert-only merge: add the source rows whose key the target lacks.

Target rows are never updated or deleted, and source rows are not compared
with each other, so repeated source rows with a new key all enter. The
target is the state of what has been seen; no other state is kept.

When the target is partitioned by a day derived from the key fields, rows
with equal keys share a day, so the anti join reads only the days the
source touches (plus the null day). The days are collected from the staged
source; their number is bounded by the calendar, not by the data.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.operators import ordered_load, tables

# Up to so many target keys, a merge compares them with the source rows directly.
FEW_KEYS = 100_000


def probe_days(source: DataFrame, probe: str) -> list:
    """Distinct values of the source's probe-day column."""
    return [r[0] for r in source.select(probe).distinct().collect()]


def day_ranges(days: list) -> list[tuple]:
    """Known days merged into ``(first, day after last)`` runs."""
    out: list[list] = []
    for d in sorted(d for d in days if d is not None):
        if out and d == out[-1][1]:
            out[-1][1] = d + datetime.timedelta(days=1)
        else:
            out.append([d, d + datetime.timedelta(days=1)])
    return [tuple(r) for r in out]


def _utc(d: datetime.date) -> datetime.datetime:
    return datetime.datetime(d.year, d.month, d.day, tzinfo=datetime.timezone.utc)


def target_keys(target: DataFrame, key: str, day_col: str | None, days: list | None,
                null_always: bool = True, null_time: str | None = None) -> DataFrame:
    """The target's keys, restricted to the given days and the null day.

    With ``null_always`` false the null partition is read only when the
    source has rows with a null probe day. ``null_time`` names a timestamp
    column of the null partition whose UTC date is the probe day of the rows
    stored there; the null partition is then limited to those days by time
    ranges that the Parquet scan can use to skip row groups."""
    if day_col is None or days is None:
        return target.select(key)
    known = [d for d in days if d is not None]
    has_null = len(known) < len(days)
    parts = []
    if known:
        parts.append(target.where(F.col(day_col).isin(known)).select(key))
    if null_always or has_null:
        null_part = target.where(F.col(day_col).isNull())
        if null_time is not None:
            t = F.col(null_time)
            within: Column = t.isNull() if has_null else F.lit(False)
            for start, end in day_ranges(known):
                within = within | ((t >= F.lit(_utc(start))) & (t < F.lit(_utc(end))))
            null_part = null_part.where(within)
        parts.append(null_part.select(key))
    if not parts:
        return target.where(F.lit(False)).select(key)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def new_rows(source: DataFrame, target_keys_df: DataFrame, key: str) -> DataFrame:
    """Source rows whose key appears on no target row (an anti join)."""
    return source.join(target_keys_df, on=key, how="left_anti")


def entering_rows(source: DataFrame, target_keys_df: DataFrame, key: str, staged: DataFrame,
                  day_col: str | None = None) -> DataFrame:
    """:func:`new_rows`, but rows are not shuffled unless very many have a key of the
    target. If those of ``source`` lie together by ``day_col``, so do the new ones.
    ``staged`` has all keys of ``source`` and is cheap to read."""
    if target_keys_df.count() <= FEW_KEYS:
        return new_rows(source, F.broadcast(target_keys_df), key)
    parts = ordered_load.split_by_stored_keys(source, staged, target_keys_df, key)
    if parts is None:
        new = new_rows(source, target_keys_df, key)
        return new.hint("rebalance", day_col) if day_col else new
    without, maybe = parts
    return without.unionByName(new_rows(maybe, target_keys_df, key))


def insert_only_merge(
    source: DataFrame,
    target_table: str,
    key: str,
    day_col: str | None = None,
    probe: str | None = None,
    probe_source: DataFrame | None = None,
    null_always: bool = True,
    null_time: str | None = None,
    watch: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    together: bool = False,
) -> None:
    """Merge ``source`` into the catalog table ``target_table``.

    ``day_col`` is the target's partition column and ``probe`` a source
    column holding, for each row, the day under which a matching target row
    is stored (null rows probe the null partition). ``probe_source``, when
    given, is a cheaper frame whose keys and probe days include those of ``source``
    (such as the staged rows ``source`` was selected from). ``null_always``
    says whether a target row in the null partition can match a source row
    whose probe day is known, and ``null_time`` which timestamp column
    bounds it (see :func:`target_keys`). ``watch`` may observe the rows that
    enter as they are written. ``together`` says that the rows of each target
    partition already lie together in ``source``, so that they are written as they
    lie; otherwise they are brought together first.
    """
    spark = source.sparkSession
    with tables.single_writer(target_table):
        staged = probe_source if probe_source is not None else source
        days = probe_days(staged, probe) if (day_col and probe) else None
        keys = target_keys(spark.table(target_table), key, day_col, days, null_always, null_time)
        new = watch(entering_rows(source, keys, key, staged, day_col if together else None))
        tables.append(new, target_table, partition_by=None if together else day_col)
