"""Physical plans: no Python in the trip and catalogue jobs, partial
aggregation before the shuffle, and pruned scans."""

import pytest

from loadstone.plans import trip_reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df):
    df.count()
    return df._jdf.queryExecution().executedPlan().toString()


def test_fingerprint_reads_only_key_columns(spark, sf001):
    df = trip_reports.fingerprint_hex(spark, sf001)
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    read = set(leaves.apply(0).requiredSchema().fieldNames())
    assert read == {"filename", "line_no", "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                    "PULocationID", "DOLocationID", "fare_amount", "trip_distance"}
