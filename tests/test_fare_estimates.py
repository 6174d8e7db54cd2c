"""Usual fares learned from one year's trips."""

from statistics import median

import pytest
from pyspark.sql import functions as F

from loadstone.plans import fare_estimates as E
from loadstone.sources import trips as T
from loadstone.sources.tables import read_table
from tests.compare import duck

USED = """SELECT filename, line_no, fare_amount FROM yellow_trips WHERE filename LIKE '%\\_{year}-%' ESCAPE '\\'
AND fare_amount >= 0 AND trip_distance IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_estimates_every_trip_far_better_than_one_fare_for_all(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = E.estimate_fares(spark, tables_dir).collect()
    assert sorted((r.filename, r.line_no, r.fare_amount) for r in got) == sorted(duck(tables_dir, USED.format(year=2020)))
    usual = median(fare for _, _, fare in duck(tables_dir, USED.format(year=2019)))
    error = median(abs(r.expected_fare - r.fare_amount) for r in got)
    assert error <= median(abs(usual - r.fare_amount) for r in got) / 4


def test_money_of_a_trip_does_not_change_its_estimate(spark, sf001):
    trips = E.measured(read_table(spark, sf001, "yellow_trips"), T.YELLOW)
    model = E.learn_fares(trips.where("filename like '%2019%'"))
    asked = trips.where("filename like '%2020-03%'")
    dearer = asked.withColumns({c: F.lit(999.0) for c in ("fare_amount", "tip_amount", "total_amount")})

    def fares(rows):
        return sorted((r.filename, r.line_no, r.expected_fare) for r in E.expected_fares(rows, model).collect())

    assert fares(asked) == fares(dearer) != []


def test_new_rate_codes_and_impossible_distances_get_a_usual_fare(spark, sf001):
    rows = read_table(spark, sf001, "yellow_trips")
    model = E.learn_fares(E.measured(rows.where("filename like '%2019%'"), T.YELLOW))
    asked = rows.where("filename like '%2020-03%' and RatecodeID = 1")

    def fares(changed):
        return [r.expected_fare for r in E.expected_fares(E.measured(changed, T.YELLOW), model).orderBy("line_no").collect()]

    new_code = fares(asked.withColumn("RatecodeID", F.lit(77)))
    assert new_code and all(abs(a - b) < 1 for a, b in zip(new_code, fares(asked)))
    assert all(100 < fare < 300 for fare in fares(asked.withColumn("trip_distance", F.lit(1e9))))


def test_nothing_to_learn_from_is_an_error(spark, sf001):
    trips = E.measured(read_table(spark, sf001, "yellow_trips").limit(0), T.YELLOW)
    with pytest.raises(ValueError):
        E.learn_fares(trips)
