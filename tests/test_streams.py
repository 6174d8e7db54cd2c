"""Streaming ingest: stopping and restarting, and replayed batches."""


from pyspark.sql import functions as F

from loadstone import workspace
from loadstone.sources import trips as T
from loadstone.streaming import landing


def _land(df, folder):
    for name in sorted(r[0] for r in df.select("filename").distinct().collect()):
        df.where(F.col("filename") == name).coalesce(1).write.mode("append").partitionBy("filename").parquet(folder)


def test_raw_file_in_two_parts_lands_whole(spark):
    """Made-up lines of one file, the part without the header first."""
    folder = workspace.run_folder(spark, "test_raw_parts")
    name = "yellow_tripdata_2021-01.csv"
    for batch, rows in enumerate([[(3, "c,d"), (4, "e,f")], [(1, "A,B"), (2, "a,b")], [(1, "A,B"), (2, "a,b")]]):
        part = spark.createDataFrame([(*row, name) for row in rows], "line_no bigint, line string, filename string")
        landing.land_batch(part, min(batch, 1), f"{folder}/landed", f"{folder}/arrived")
    assert sorted(r.value for r in spark.read.text(f"{folder}/landed").collect()) == ["a,b", "c,d", "e,f"]
