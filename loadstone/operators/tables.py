"""Catalog tables: namespaces, typed targets, staging and replacement.

Targets are Parquet tables in the session catalog. A target is created once
and never altered afterwards; staging and per-file tables are replaced on
every run. Writes go through Spark's file commit protocol, so a failed write
job leaves no rows behind.
"""

from __future__ import annotations

import threading
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()


@contextmanager
def single_writer(table: str):
    """Hold the write lock of ``table`` within this application, so that two
    loads never merge into one target at the same time."""
    with _LOCKS_GUARD:
        lock = _LOCKS.setdefault(table.lower(), threading.Lock())
    with lock:
        yield


def create_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{loc}")


def _quote(table: str) -> str:
    return ".".join(f"`{p}`" for p in table.split("."))


def create_table_if_absent(
    spark: SparkSession,
    table: str,
    columns: list[tuple[str, str]],
    partition_by: str | None = None,
    comments: dict[str, str] | None = None,
) -> None:
    """``CREATE TABLE IF NOT EXISTS`` with typed columns, optional column
    comments and an optional partition column (which must come last)."""
    comments = comments or {}
    parts = []
    for name, dtype in columns:
        c = comments.get(name)
        parts.append(f"`{name}` {dtype}" + (" COMMENT '" + c.replace("'", "\\'") + "'" if c else ""))
    ddl = f"CREATE TABLE IF NOT EXISTS {_quote(table)} ({', '.join(parts)}) USING parquet"
    if partition_by:
        ddl += f" PARTITIONED BY (`{partition_by}`)"
    spark.sql(ddl)


def replace_table(df: DataFrame, table: str, partition_by: str | list[str] | None = None) -> None:
    """Replace ``table`` (definition and rows) with ``df``."""
    w = df.write.mode("overwrite").format("parquet")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.saveAsTable(table)


def replace_partitions(df: DataFrame, table: str) -> None:
    """Replace only the partitions of ``table`` that ``df`` holds rows for."""
    spark, setting = df.sparkSession, "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    # Inserts into a table take the mode from the session, not from the writer.
    spark.conf.set(setting, "dynamic")
    try:
        df.select(*spark.table(table).columns).write.mode("overwrite").insertInto(table)
    finally:
        spark.conf.set(setting, before)


def location(spark: SparkSession, table: str) -> str:
    """The folder that holds the table's files."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(table)}").where("col_name = 'Location'").first()["data_type"]


def set_partition(spark: SparkSession, table: str, values: dict[str, str | int], folder: str) -> None:
    """Make the finished files in ``folder`` all that one partition of ``table`` holds."""
    def literal(value: str | int) -> str:
        return str(value) if isinstance(value, int) else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"

    partition = f"PARTITION ({', '.join(f'`{name}` = {literal(value)}' for name, value in values.items())})"
    spark.sql(f"ALTER TABLE {_quote(table)} ADD IF NOT EXISTS {partition} LOCATION '{folder}'")
    # A partition that was there before still has its old files.
    spark.sql(f"ALTER TABLE {_quote(table)} {partition} SET LOCATION '{folder}'")


def swap_days(rows: DataFrame, table: str, day: str, days: list) -> None:
    """Make ``rows`` all that the partitions ``days`` of ``table`` hold; ``day`` is
    its date partition column, null included.

    ``rows`` may come from the table itself. They are finished in a new folder
    inside the table's own before the catalog points the partitions to it, one by
    one. A run that stops at any moment leaves each day either as it was or
    as it shall be. The files of before stay on storage, unused, since queries may
    still be reading them."""
    spark = rows.sparkSession
    folder = f"{location(spark, table)}/_days-{uuid.uuid4().hex[:12]}"
    rows = rows.select(*spark.table(table).columns)
    rows.write.partitionBy(day).parquet(folder)
    filled = {r[0] for r in spark.read.schema(rows.schema).parquet(folder).select(day).distinct().collect()}
    held = {r[0] for r in spark.sql(f"SHOW PARTITIONS {_quote(table)}").collect()}
    for value in days:
        name = f"{day}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
        partition = f"PARTITION (`{day}` = {'null' if value is None else f"DATE'{value}'"})"
        if value not in filled:
            spark.sql(f"ALTER TABLE {_quote(table)} DROP IF EXISTS {partition}")
        elif name in held or (value is None and f"{day}=null" in held):
            spark.sql(f"ALTER TABLE {_quote(table)} {partition} SET LOCATION '{folder}/{name}'")
        else:
            spark.sql(f"ALTER TABLE {_quote(table)} ADD {partition} LOCATION '{folder}/{name}'")
    spark.catalog.refreshTable(table)


def append(df: DataFrame, table: str, partition_by: str | None = None) -> None:
    """Append ``df`` to ``table``, matching columns by name.

    Rows are rebalanced by the partition column before the write: a day's
    rows go to few files, and adaptive execution splits a day that is much
    larger than the others instead of giving it to one task.
    """
    cols = df.sparkSession.table(table).columns
    out = df.select(*cols)
    if partition_by:
        out = out.hint("rebalance", partition_by)
    out.write.insertInto(table)
