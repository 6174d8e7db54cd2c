"""Streaming landing of raw trip files as header-free text.

A raw file may arrive in several parts, in any order, over several
micro-batches. Each batch's lines are first kept as they came, in a folder per
file name and batch. The files that the batch touched are then landed again
from all their parts, without header and header copies, as text in one folder
per file name; a file appears once the part with its header is there. Both
writes replace folders, so a replayed batch adds no line twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadstone.sources.raw_files import landed_lines


def land_batch(batch: DataFrame, batch_id: int, folder: str, arrived: str) -> None:
    """Land one micro-batch in ``folder``, keeping its raw lines in ``arrived``."""
    (batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("filename", "batch").parquet(arrived))
    spark = batch.sparkSession
    if not batch.take(1):
        return
    parts = spark.read.schema("line_no bigint, line string, filename string, batch bigint").parquet(arrived)
    touched = parts.where(F.col("batch") == batch_id).select("filename").distinct()
    lines = parts.drop("batch").join(touched, "filename", "left_semi")
    (landed_lines(lines).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("filename").text(folder))


def landing_stream(lines: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Land every micro-batch of raw lines ``(filename, line_no, line)``."""
    w = lines.writeStream.foreachBatch(lambda b, i: land_batch(b, i, folder, f"{checkpoint}-arrived")).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()
