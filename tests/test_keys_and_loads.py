"""Row keys, ordered loads and the insert-only merge on small built rows."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from loadstone import workspace
from loadstone.operators import merge, ordered_load
from loadstone.plans import trip_loads as L
from loadstone.sources import trips as T
from loadstone.sources.tables import read_table

YELLOW_SCHEMA = (
    "filename string, line_no bigint, VendorID bigint, tpep_pickup_datetime timestamp_ntz, "
    "tpep_dropoff_datetime timestamp_ntz, passenger_count bigint, trip_distance double, RatecodeID bigint, "
    "store_and_fwd_flag string, PULocationID bigint, DOLocationID bigint, payment_type bigint, "
    "fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double, "
    "improvement_surcharge double, total_amount double, congestion_surcharge double"
)


def t(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S") if s else None


def yellow_rows():
    # Made-up trips for the test: a repeat, a restated tip, a refund, colliding
    # zones and a trip without pickup, across two monthly files.
    jan, feb = "yellow_tripdata_2019-01.csv", "yellow_tripdata_2019-02.csv"
    return [
        (jan, 2, 1, t("2019-01-05 08:00:00"), t("2019-01-05 08:10:00"), 1, 1.5, 1, "N", 101, 22, 1, 7.0, 0.5, 0.5, 1.0, 0.0, 0.3, 9.3, None),
        (jan, 3, 1, t("2019-01-05 08:00:00"), t("2019-01-05 08:10:00"), 1, 1.5, 1, "N", 101, 22, 1, 7.0, 0.5, 0.5, 1.0, 0.0, 0.3, 9.3, None),
        (jan, 4, None, t("2019-01-06 09:00:00"), t("2019-01-06 09:20:00"), None, 0.0, None, None, 7, 9, None, 12.25, 0.0, 0.5, 0.0, 0.0, 0.3, 13.05, None),
        (jan, 5, 2, t("2019-01-07 10:00:00"), t("2019-01-07 10:05:00"), 2, 1.0, 1, "N", 1, 23, 2, 5.0, 0.0, 0.5, 0.0, 0.0, 0.3, 5.8, 0.0),
        (jan, 6, 2, None, t("2019-01-08 11:00:00"), 1, 2.0, 1, "Y", 4, 5, 2, 8.0, 0.0, 0.5, 0.0, 0.0, 0.3, 8.8, 0.0),
        (feb, 2, 1, t("2019-01-05 08:00:00"), t("2019-01-05 08:10:00"), 1, 1.5, 1, "N", 101, 22, 1, 7.0, 0.5, 0.5, 2.0, 0.0, 0.3, 10.3, None),
        (feb, 3, 1, t("2019-01-05 08:00:00"), t("2019-01-05 08:10:00"), 1, 1.5, 1, "N", 101, 22, 4, -7.0, -0.5, -0.5, 0.0, 0.0, -0.3, -8.3, None),
        (feb, 4, 2, t("2019-01-07 10:00:00"), t("2019-01-07 10:05:00"), 2, 1.0, 1, "N", 12, 3, 2, 5.0, 0.0, 0.5, 0.0, 0.0, 0.3, 5.8, 0.0),
        (feb, 5, 2, None, t("2019-01-08 11:00:00"), 1, 2.0, 1, "Y", 4, 5, 2, 8.0, 0.0, 0.5, 0.0, 0.0, 0.3, 8.8, 0.0),
        (feb, 6, 1, t("2019-02-02 12:00:00"), t("2019-02-02 12:30:00"), 3, 6.2, 1, "N", 48, 68, 1, 21.5, 0.0, 0.5, 4.0, 0.0, 0.3, 28.8, 2.5),
    ]


def test_golden_key_texts_and_hashes(spark):
    df = spark.createDataFrame(yellow_rows(), YELLOW_SCHEMA)
    from loadstone.functions import keytext as K
    roles = T.key_roles(T.YELLOW)
    out = {(r.filename, r.line_no): r for r in df.select(
        "filename", "line_no", K.typed_rowstore_key_text(roles).alias("text"),
        T.rowstore_key(T.YELLOW).alias("hex"), K.typed_warehouse_key_text(roles).alias("wtext"),
        T.warehouse_key(T.YELLOW).alias("bin")).collect()}
    jan1 = out[("yellow_tripdata_2019-01.csv", 2)]
    assert jan1.text == "12019-01-05 08:00:002019-01-05 08:10:001012271.5"
    assert jan1.hex == "d6ec23f9121e219fd415e95574bcad97"
    assert jan1.wtext == "12019-01-05 08:00:00+002019-01-05 08:10:00+0010122"
    assert bytes(jan1.bin).hex() == "949fa011f7102b0a8a9c938e4611939c"
    jan3 = out[("yellow_tripdata_2019-01.csv", 4)]
    assert jan3.text == "2019-01-06 09:00:002019-01-06 09:20:007912.250"
    assert jan3.hex == "5171701ef518a848d9bb9fd82cf6cf9e"
    refund = out[("yellow_tripdata_2019-02.csv", 3)]
    assert refund.text == "12019-01-05 08:00:002019-01-05 08:10:0010122-71.5"
    assert refund.hex == "46cb5f7dcca508820738c2d30a122693"
    # Zones 1,23 and 12,3 collide; that is kept.
    assert out[("yellow_tripdata_2019-01.csv", 5)].hex == out[("yellow_tripdata_2019-02.csv", 4)].hex


def test_double_text_is_shortest_plain_decimal(spark):
    from loadstone.functions.keytext import double_text
    values = [7.0, 7.5, -8.3, 1e7, 0.97, 0.0, -0.0, 123456.78, 0.1 + 0.2, 196290.64, 1e-05, 2.5e16, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(double_text(F.col("x"))).collect()]

    def plain(v):
        if v is None:
            return None
        if v == 0:
            return "0"
        s = format(v, ".17f") if "e" in repr(v) else repr(v)
        if "e" in repr(v):
            from decimal import Decimal
            s = format(Decimal(repr(v)), "f")
        return s[:-2] if s.endswith(".0") else s

    assert got == [plain(v) for v in values]


def _load_one_by_one(spark, df, service, profile):
    db, _ = workspace.run_database(spark, "test_sequential")
    target = L.TripTarget(f"{db}.trips", service, profile)
    for name in sorted(r[0] for r in df.select("filename").distinct().collect()):
        L.load_file(spark, df.where(F.col("filename") == name), target, f"{db}.staging")
    return L.read_target(spark, target)


def _backfill(spark, df, service, profile):
    db, _ = workspace.run_database(spark, "test_backfill")
    target = L.TripTarget(f"{db}.trips", service, profile)
    L.backfill(spark, df, target, f"{db}.staging")
    return L.read_target(spark, target), target, db


def _sorted(df):
    return sorted((tuple(str(x) for x in r) for r in df.collect()))


def test_monthly_runs_equal_backfill_and_reruns_insert_nothing(spark):
    df = spark.createDataFrame(yellow_rows(), YELLOW_SCHEMA)
    for profile, expected in (("rowstore", 7), ("warehouse", 6)):
        seq = _load_one_by_one(spark, df, T.YELLOW, profile)
        back, target, db = _backfill(spark, df, T.YELLOW, profile)
        assert seq.count() == expected
        assert _sorted(seq) == _sorted(back)
        # Running the last file again, or the whole range again, adds nothing.
        L.load_file(spark, df.where(F.col("filename") == "yellow_tripdata_2019-02.csv"), target, f"{db}.staging")
        L.backfill(spark, df, target, f"{db}.staging")
        assert _sorted(L.read_target(spark, target)) == _sorted(back)


def test_first_file_keeps_its_repeats_and_skips_later_restatements(spark):
    df = spark.createDataFrame(yellow_rows(), YELLOW_SCHEMA).withColumn("k", T.rowstore_key(T.YELLOW))
    kept = ordered_load.first_file_rows(df, "k")
    lines = sorted((r.filename[-6:-4], r.line_no) for r in kept.collect())
    # January's repeated trip enters twice; February's restated tip does not.
    assert lines == [("01", 2), ("01", 3), ("01", 4), ("01", 5), ("01", 6), ("02", 3), ("02", 6)]


def test_merge_reads_only_touched_partitions(spark):
    df = spark.createDataFrame(yellow_rows(), YELLOW_SCHEMA)
    _, target, db = _backfill(spark, df, T.YELLOW, "warehouse")
    from loadstone.operators import merge
    keys = merge.target_keys(spark.table(target.table), "unique_row_id", "pickup_date", [dt.date(2019, 2, 2)])
    plan = keys._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "pickup_date" in plan
    assert "ReadSchema: struct<unique_row_id:binary>" in plan


def test_md5_matches_python(spark):
    texts = ["", "abc", "Érable", "12019-01-05 08:00:002019-01-05 08:10:001012271.5"]
    df = spark.createDataFrame([(x,) for x in texts], "s string")
    from loadstone.functions.keytext import md5_binary, md5_hex
    got = df.select(md5_hex(F.col("s")), md5_binary(F.col("s"))).collect()
    for (h, b), s in zip(got, texts):
        assert h == hashlib.md5(s.encode()).hexdigest()
        assert bytes(b) == hashlib.md5(s.encode()).digest()


def test_monthly_triggers_equal_backfill(spark):
    df = spark.createDataFrame(yellow_rows(), YELLOW_SCHEMA)
    db, _ = workspace.run_database(spark, "test_triggers")
    target = L.TripTarget(f"{db}.trips", T.YELLOW, "rowstore")
    for month in ("2019-01", "2019-02", "2019-02"):
        L.run_trigger(spark, month, {"yellow": df}, {"yellow": target}, {"yellow": f"{db}.staging"})
    back, _, _ = _backfill(spark, df, T.YELLOW, "rowstore")
    assert _sorted(L.read_target(spark, target)) == _sorted(back)


def test_warehouse_row_without_pickup_blocks_its_swapped_twin(spark):
    a, b = "yellow_tripdata_2019-01.csv", "yellow_tripdata_2019-02.csv"
    base = (1, 1.0, 1, "N", 4, 5, 2, 8.0, 0.0, 0.5, 0.0, 0.0, 0.3, 8.8, 0.0)
    rows = [
        (a, 2, 1, None, t("2019-01-08 11:00:00"), *base),
        (b, 2, 1, t("2019-01-08 11:00:00"), None, *base),
        (b, 3, 1, t("2019-01-09 11:00:00"), None, *base),
    ]
    df = spark.createDataFrame(rows, YELLOW_SCHEMA)
    db, _ = workspace.run_database(spark, "test_null_part")
    target = L.TripTarget(f"{db}.trips", T.YELLOW, "warehouse")
    for name in (a, b):
        L.load_file(spark, df.where(F.col("filename") == name), target, f"{db}.staging")
    got = sorted((r.filename, r.tpep_pickup_datetime is None) for r in L.read_target(spark, target).collect())
    assert got == [(a, True), (b, False)]
    from loadstone.operators import merge
    keys = merge.target_keys(spark.table(target.table), "unique_row_id", "pickup_date", [dt.date(2019, 1, 8)],
                             True, "tpep_dropoff_datetime")
    plan = keys._jdf.queryExecution().executedPlan().toString()
    pushed = [part.split("]")[0] for part in plan.split("PushedFilters: [")[1:]]
    assert any("tpep_dropoff_datetime" in p for p in pushed)
    assert keys.count() == 1


def test_rewriting_a_month_replaces_only_that_month(spark):
    from loadstone.plans import trip_reports
    df = spark.createDataFrame(yellow_rows(), YELLOW_SCHEMA)
    folder = workspace.run_folder(spark, "test_months")
    trip_reports.write_months(df, folder)
    schema = df.schema.add("month", "string")
    first = _sorted(spark.read.schema(schema).parquet(folder))
    feb = df.where(F.col("filename") == "yellow_tripdata_2019-02.csv")
    trip_reports.write_month(feb, "2019-02", folder)
    assert _sorted(spark.read.schema(schema).parquet(folder)) == first
    trip_reports.write_month(feb.limit(1), "2019-02", folder)
    again = spark.read.schema(schema).parquet(folder)
    assert again.where(F.col("month") == "2019-01").count() == 5
    assert again.where(F.col("month") == "2019-02").count() == 1


def test_failed_run_leaves_target_unchanged(spark):
    import pytest
    df = spark.createDataFrame(yellow_rows(), YELLOW_SCHEMA)
    db, _ = workspace.run_database(spark, "test_failed_run")
    target = L.TripTarget(f"{db}.trips", T.YELLOW, "rowstore")
    L.load_file(spark, df.where(F.col("filename") == "yellow_tripdata_2019-01.csv"), target, f"{db}.staging")
    before = _sorted(L.read_target(spark, target))
    feb = df.where(F.col("filename") == "yellow_tripdata_2019-02.csv")
    # A value that fails while the run's rows are computed.
    broken = feb.withColumn("fare_amount", F.when(F.col("line_no") == 6, F.raise_error(F.lit("bad value")))
                            .otherwise(F.col("fare_amount")).cast("double"))
    with pytest.raises(Exception):
        L.load_file(spark, broken, target, f"{db}.staging")
    assert _sorted(L.read_target(spark, target)) == before
    L.load_file(spark, feb, target, f"{db}.staging")
    assert L.read_target(spark, target).count() == 7


def test_merge_into_a_large_table_moves_only_hashes(spark, monkeypatch):
    monkeypatch.setattr(merge, "FEW_KEYS", 10)
    held = workspace.stored(spark.range(500).select(F.col("id").cast("string").alias("k")), "held")
    rows = workspace.stored(spark.range(490, 900).select(F.col("id").cast("string").alias("k"), "id"), "arrived")
    for most in (5, 100):
        monkeypatch.setattr(ordered_load, "BROADCAST_HASHES", most)
        assert sorted(r.id for r in merge.entering_rows(rows, held, "k", rows).collect()) == list(range(500, 900))
    without, maybe = ordered_load.split_by_stored_keys(rows, rows, held, "k")
    assert without.count() == 400 and maybe.count() == 10
    assert "hashpartitioning" not in without._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("unordered", [False, True])
def test_a_month_is_written_by_few_tasks(spark, sf001, unordered):
    rows = read_table(spark, sf001, "yellow_trips")
    if unordered:
        rows = workspace.stored(rows.repartition(6, "line_no"), "unordered")
    _, target, _ = _backfill(spark, rows, T.YELLOW, "rowstore")
    files = spark.table(target.table).groupBy("key_month").agg(F.countDistinct("_metadata.file_path").alias("n"))
    assert files.agg(F.max("n")).first()[0] <= 2
    staged = spark.table(target.table.rpartition(".")[0] + ".staging")
    together = staged.groupBy("key_month").agg(F.countDistinct("_metadata.file_path").alias("n"))
    assert together.agg(F.max("n")).first()[0] == 1
