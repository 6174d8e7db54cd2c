"""Merging small files of a table partitioned by day."""

import datetime

import pytest

from loadstone import workspace
from loadstone.operators import compaction, tables
from loadstone.plans import trip_loads as L
from loadstone.plans import trip_reports as R
from loadstone.sources import trips as T
from loadstone.sources.tables import read_table
from tests.compare import rows, same_rows

DAY = datetime.date(2021, 3, 1)


@pytest.fixture()
def table(spark):
    """Three days, one of them null, in three files each, and one in a single file."""
    db, _ = workspace.run_database(spark, "compaction_test")
    tables.create_table_if_absent(spark, f"{db}.t", [("n", "int"), ("day", "date")], "day")
    for n in range(3):
        held = [(n, DAY), (7, None), (n, DAY.replace(day=2))] + ([(n, DAY.replace(day=3))] if n == 0 else [])
        tables.append(spark.createDataFrame(held, "n int, day date").coalesce(1), f"{db}.t")
    return f"{db}.t"


def files(spark, table):
    return {r.day: r.files for r in compaction.day_files(spark, table, "day").collect()}


def paths(spark, table):
    return {r[0] for r in spark.table(table).select("_metadata.file_path").distinct().collect()}


def test_days_become_one_file_and_keep_their_rows(spark, table):
    before, old = rows(spark.table(table)), paths(spark, table)
    assert set(compaction.compact_days(spark, table, "day")) == {DAY, DAY.replace(day=2), None}
    assert files(spark, table) == {DAY: 1, DAY.replace(day=2): 1, DAY.replace(day=3): 1, None: 1}
    assert same_rows(rows(spark.table(table)), before)
    new = paths(spark, table)
    assert len(new & old) == 1  # the day that had one file
    assert compaction.compact_days(spark, table, "day") == [] and paths(spark, table) == new
    tables.append(spark.createDataFrame([(9, DAY), (9, None)], "n int, day date"), table)
    assert same_rows(rows(spark.table(table)), before + [(9, DAY), (9, None)])


def test_a_run_that_stops_between_days_loses_nothing(spark, table, monkeypatch):
    before, run = rows(spark.table(table)), type(spark).sql
    done = []

    def stop_at_second(self, query, *args, **kwargs):
        if "SET LOCATION" in query:
            done.append(query)
            if len(done) == 2:
                raise RuntimeError("stopped")
        return run(self, query, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(type(spark), "sql", stop_at_second)
        compaction.compact_days(spark, table, "day")
    spark.catalog.refreshTable(table)
    assert same_rows(rows(spark.table(table)), before)
    assert len(compaction.compact_days(spark, table, "day")) == 2
    assert same_rows(rows(spark.table(table)), before)


def test_swapped_days_can_appear_and_vanish(spark, table):
    new = DAY.replace(day=9)
    tables.swap_days(spark.createDataFrame([(1, new), (2, new)], "n int, day date"), table, "day", [DAY, None, new])
    assert same_rows(rows(spark.table(table).where("day is null or day in ('2021-03-01', '2021-03-09')")), [(1, new), (2, new)])


def test_compacted_trip_table_holds_the_loaded_trips(spark, sf001):
    days = {r.pickup_date: r for r in L.compact_trip_table(spark, sf001).collect()}
    loaded = {r.pickup_date: r[1] for r in R.partition_day_counts(spark, sf001).collect()}
    assert {day: r.rows for day, r in days.items()} == loaded and all(r.files == 1 for r in days.values())


def test_loading_again_after_compaction_inserts_nothing(spark, sf001):
    trips = read_table(spark, sf001, "green_trips").where("filename like '%2019-0%'")
    db, _ = workspace.run_database(spark, "compacted_load")
    target = L.TripTarget(f"{db}.trips", T.GREEN, "warehouse")
    for part in ("filename < 'green_tripdata_2019-05'", "true"):
        L.backfill(spark, trips.where(part), target, f"{db}.staging")
    before = rows(L.read_target(spark, target))
    assert compaction.compact_days(spark, target.table, target.day_col)
    L.backfill(spark, trips, target, f"{db}.staging")
    assert same_rows(rows(L.read_target(spark, target)), before)
