"""Load history, withdrawn months, current trips and revenue per zone."""

import pytest
from pyspark.sql import functions as F

from loadstone import workspace
from loadstone.operators import ordered_load
from loadstone.plans import trip_history as H
from loadstone.plans import trip_loads as L
from loadstone.sources import trips as T
from loadstone.sources.tables import read_table
from tests.compare import duck, rows, same_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (H.current_trips, H.CURRENT_TRIPS_SQL), (H.monthly_zone_revenue, H.MONTHLY_ZONE_REVENUE_SQL),
    (H.withdraw_trip_month, H.WITHDRAW_TRIP_MONTH_SQL), (H.zone_taxi_balance, H.ZONE_TAXI_BALANCE_SQL)],
    ids=["current", "revenue", "withdraw", "balance"])
def test_matches_sql_statement(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert same_rows(rows(job(spark, tables_dir)), duck(tables_dir, sql))


def test_withdrawn_month_leaves_the_table_of_a_load_without_it(spark, sf001):
    yellow = read_table(spark, sf001, "yellow_trips")
    db, _ = workspace.run_database(spark, "withdraw_test")
    target = L.TripTarget(f"{db}.trips", T.YELLOW)
    L.backfill(spark, yellow, target, f"{db}.staging")
    without = L.keyed(yellow.where(T.file_month(F.col("filename")) != "2019-01"), target)
    expected = rows(ordered_load.first_file_rows(without, L.KEY).select(*target.row_columns()))
    for _ in range(2):  # withdrawing again changes nothing
        H.withdraw_month(spark, yellow, target, "2019-01")
        assert same_rows(rows(L.read_target(spark, target)), expected)


def test_history_tells_the_run_in_which_each_file_entered(spark, sf001):
    got = H.load_file_history(spark, sf001).collect()
    for service in ("yellow", "green"):
        runs = sorted((r for r in got if r.service == service), key=lambda r: (r.run_no, r.filename))
        assert [r.month for r in runs] == sorted(r.month for r in runs)
        last = runs[-1].run_no
        assert {r.month for r in runs if r.run_no == last} == {r.month for r in runs if r.run_no == last - 1}
        assert all(r.rows_inserted == 0 for r in runs if r.run_no == last)
        trips = read_table(spark, sf001, f"{service}_trips")
        inserted = ordered_load.inserted_per_file(
            trips.select("filename", T.rowstore_key(T.SERVICES[service]).alias("k")), "k").collect()
        assert {r.filename: r.rows_inserted for r in runs if r.rows_inserted} == {
            r.filename: r.rows_inserted for r in inserted}


def test_runs_choose_their_files_before_rows_are_read(spark, sf001, monkeypatch):
    scanned = []
    monkeypatch.setattr(H, "load_month", lambda spark, rows, *_: scanned.append(
        rows._jdf.queryExecution().executedPlan().toString()))
    H.load_file_history(spark, sf001)
    pushed = [plan.partition("PushedFilters: [")[2] for plan in scanned]
    assert len(pushed) == 50 and all("_tripdata_" in filters.partition("]")[0] for filters in pushed)


def test_history_stays_right_after_a_withdrawal(spark, sf001):
    yellow = read_table(spark, sf001, "yellow_trips")
    month = T.file_month(F.col("filename"))
    db, _ = workspace.run_database(spark, "history_test")
    target = L.TripTarget(f"{db}.trips", T.YELLOW)

    def load(name):
        H.load_month(spark, yellow.where(month == name), target, f"{db}.history", f"{db}.staging")
        history = spark.table(f"{db}.history")
        last = history.agg(F.max("run_no")).first()[0]
        return history.where(F.col("run_no") == last).agg(F.sum("rows_inserted")).first()[0]

    first, second = load("2019-01"), load("2019-02")
    before = L.read_target(spark, target).count()
    assert first + second == before and first > 0
    H.withdraw_month(spark, yellow.where(month <= "2019-02"), target, "2019-01")
    left = L.read_target(spark, target).count()
    # Rows that February's files gained meanwhile stay theirs.
    again = load("2019-01")
    assert again == L.read_target(spark, target).count() - left > 0
    assert load("2019-02") == 0


def test_replaced_month_leaves_the_table_of_a_load_of_the_corrected_files(spark, sf001):
    yellow = read_table(spark, sf001, "yellow_trips")
    db, _ = workspace.run_database(spark, "replace_test")
    target = L.TripTarget(f"{db}.trips", T.YELLOW)
    L.backfill(spark, yellow, target, f"{db}.staging")
    old = L.read_target(spark, target).groupBy("filename").count().collect()
    wrong = F.coalesce(T.file_month(F.col("filename")) == "2019-01", F.lit(False))
    # Half of the month's trips go, and others come that later files hold too.
    later = yellow.where(T.file_month(F.col("filename")) == "2019-03").limit(40).withColumn(
        "filename", F.lit("yellow_tripdata_2019-01.csv"))
    corrected = workspace.stored(yellow.where(~wrong | (F.col("line_no") % 2 == 0)).unionByName(later), "corrected")
    expected = rows(ordered_load.first_file_rows(L.keyed(corrected, target), L.KEY).select(*target.row_columns()))
    for _ in range(2):  # a repeated delivery changes nothing
        H.replace_month(spark, corrected, target, "2019-01")
        assert same_rows(rows(L.read_target(spark, target)), expected)
        told = {r.filename: r.rows_entered - r.rows_left for r in spark.table(f"{db}.trips_replaced").collect()}
        new = {r.filename: r["count"] for r in L.read_target(spark, target).groupBy("filename").count().collect()}
        assert told and all(new.get(r.filename, 0) == r["count"] + told.get(r.filename, 0) for r in old)
        assert spark.table(f"{db}.trips_replaced").count() == len(told)


def test_replacement_keeps_other_trips_without_times(spark, sf001):
    time = F.lit(None).cast("timestamp_ntz")
    yellow = read_table(spark, sf001, "yellow_trips").limit(6).withColumns(
        {"tpep_pickup_datetime": time, "tpep_dropoff_datetime": time, "line_no": F.monotonically_increasing_id()}).withColumns(
        {"fare_amount": F.col("line_no").cast("double"), "filename": F.when(
            F.col("line_no") < 4, "yellow_tripdata_2019-01.csv").otherwise("yellow_tripdata_2019-02.csv")})
    yellow = workspace.stored(yellow, "timeless")
    db, _ = workspace.run_database(spark, "timeless_test")
    target = L.TripTarget(f"{db}.trips", T.YELLOW)
    L.backfill(spark, yellow, target, f"{db}.staging")
    H.replace_month(spark, yellow.where("line_no != 2"), target, "2019-01")
    assert sorted(r.fare_amount for r in L.read_target(spark, target).collect()) == [0, 1, 3, 4, 5]
