"""A key held by a third of all rows: results stay exact and no window or
single group gathers the hot key's rows."""

from collections import Counter

from pyspark.sql import functions as F

from loadstone.operators import ordered_load
from loadstone.sources import trips as T


def _rows(spark):
    # A third of the rows have no key fields at all, so they share one key.
    df = spark.range(30000).select(
        F.concat(F.lit("yellow_tripdata_2019-"), F.lpad(((F.col("id") % 6) + 1).cast("string"), 2, "0"),
                 F.lit(".csv")).alias("filename"),
        F.col("id").alias("line_no"),
        F.when(F.col("id") % 3 == 0, None).otherwise((F.col("id") % 5) + 1).alias("VendorID"),
        F.when(F.col("id") % 3 == 0, None).otherwise(
            F.timestamp_seconds(F.lit(1546300800) + F.col("id") % 997 * 3600)).cast("timestamp_ntz").alias("tpep_pickup_datetime"),
        F.lit(None).cast("timestamp_ntz").alias("tpep_dropoff_datetime"),
        F.when(F.col("id") % 3 == 0, None).otherwise(F.col("id") % 263).alias("PULocationID"),
        F.lit(None).cast("bigint").alias("DOLocationID"),
        F.when(F.col("id") % 3 == 0, None).otherwise((F.col("id") % 40) * 1.25).alias("fare_amount"),
        F.lit(None).cast("double").alias("trip_distance"),
    )
    return df.select("filename", "line_no", T.rowstore_key(T.YELLOW).alias("k"))


def test_hot_key_first_file_rule_is_exact(spark):
    df = _rows(spark)
    local = [(r.filename, r.k) for r in df.collect()]
    first = {}
    for f, k in local:
        first[k] = min(first.get(k, f), f)
    expected = Counter(f for f, k in local if first[k] == f)
    got = ordered_load.first_file_rows(df, "k")
    assert Counter(r.filename for r in got.collect()) == expected
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    per_file = {r.filename: r.rows_inserted for r in ordered_load.inserted_per_file(df, "k").collect()}
    assert per_file == dict(expected)
    hot = Counter(k for _, k in local).most_common(1)[0]
    assert hot[1] >= 10000
