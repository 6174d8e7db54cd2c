"""Zero-based row numbers in a global order, computed in parallel.

A global ``row_number()`` window sorts everything in one task. Instead the
rows are range-partitioned and sorted within partitions, every row gets a
per-partition position, the result is checkpointed so that the partition
assignment cannot change on recomputation, and each partition's starting
offset is the running count of the partitions before it. The offsets table
has one row per partition, so broadcasting it is bounded by the partition
count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadstone import workspace


def with_row_index(df: DataFrame, order: list[str], out: str = "index") -> DataFrame:
    """``df`` with ``out``: the row's zero-based position in ``order``."""
    spark = df.sparkSession
    workspace.ensure_checkpoint_dir(spark)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ordered.select("*", F.spark_partition_id().alias("_pid"),
                            F.monotonically_increasing_id().alias("_mid")).checkpoint()
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    indexed = tagged.join(F.broadcast(offsets), "_pid")
    return indexed.select(
        (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("bigint").alias(out),
        *[F.col(c) for c in df.columns],
    )


def chunk_sizes(indexed: DataFrame, chunk_size: int, index: str = "index") -> DataFrame:
    """Rows per fixed-size chunk of an indexed load, chunks numbered from 1."""
    chunk = (F.floor(F.col(index) / F.lit(chunk_size)) + 1).cast("bigint")
    return indexed.groupBy(chunk.alias("chunk")).agg(F.count(F.lit(1)).alias("rows")).orderBy("chunk")
