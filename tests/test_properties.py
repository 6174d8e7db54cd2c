"""Properties: number text, time zone and partition count independence."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadstone.functions.keytext import double_text
from loadstone.operators import ordered_load
from loadstone.plans import trip_reports
from loadstone.sources import trips as T


def plain(v):
    if v == 0:
        return "0"
    s = repr(v)
    if "e" in s:
        from decimal import Decimal
        s = format(Decimal(s), "f")
    return s[:-2] if s.endswith(".0") else s


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-10**11, max_value=10**11), min_size=1, max_size=200))
def test_money_text_is_shortest_plain_decimal(spark, cents):
    values = [c / 100 for c in cents]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert [r[0] for r in df.select(double_text(F.col("x"))).collect()] == [plain(v) for v in values]


def _keys(spark, folder):
    hexes = trip_reports.fingerprint_hex(spark, folder).select("filename", "line_no", "key_text", "unique_row_id")
    binaries = trip_reports.fingerprint_binary(spark, folder).select("filename", "line_no", "key_text", "unique_row_id")
    days = trip_reports.partition_day_counts(spark, folder)
    return sorted(map(tuple, hexes.collect())), sorted(map(tuple, binaries.collect())), sorted(
        map(tuple, days.collect()), key=str)


def test_keys_and_days_ignore_session_time_zone(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _keys(spark, sf001)
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        other = _keys(spark, sf001)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other


def test_ordered_load_ignores_partition_count(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "yellow_trips.parquet")).select(
        "filename", "line_no", T.rowstore_key(T.YELLOW).alias("k"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "37"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(tuple, ordered_load.first_file_rows(rows, "k").collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
