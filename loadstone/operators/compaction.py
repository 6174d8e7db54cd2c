"""Merging the small files that many loads leave in a table partitioned by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.operators import tables

FILE_BYTES = 128 * 1024 * 1024


def day_files(spark: SparkSession, table: str, day: str) -> DataFrame:
    """``files`` and their ``bytes`` for each day that has rows. Reads no column."""
    files = spark.table(table).groupBy(day, "_metadata.file_path").agg(F.max("_metadata.file_size").alias("size"))
    return files.groupBy(day).agg(F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"))


def compact_days(spark: SparkSession, table: str, day: str, file_bytes: int = FILE_BYTES) -> list:
    """Rewrite the days that have more files than their bytes need; returns them.

    Rows, types and partitions stay the same, and other days are not touched.
    A rewritten day can turn out smaller and then need fewer files still, so this
    goes on until no day has a file too many. A stopped run can simply be repeated."""
    compacted = set()
    needed = F.greatest(F.lit(1), F.ceil(F.col("bytes") / file_bytes)).cast("int")
    with tables.single_writer(table):
        while True:
            # One row for each day, so bounded by the calendar.
            found = day_files(spark, table, day).withColumn("needed", needed).where("files > needed").collect()
            if not found:
                return list(compacted)
            days = spark.createDataFrame([(r[0], r.needed) for r in found], "_day date, _needed int")
            rows = spark.table(table)
            # Each part of a day goes to one task and becomes one file.
            part = F.pmod(F.xxhash64(*rows.columns), F.col("_needed"))
            rows = rows.join(F.broadcast(days), F.col(day).eqNullSafe(F.col("_day"))).repartition(F.col(day), part)
            tables.swap_days(rows, table, day, [r[0] for r in found])
            compacted.update(r[0] for r in found)
