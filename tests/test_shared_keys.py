"""Loads that shuffle only rows whose key several files may hold."""

import pytest
from pyspark.sql import functions as F

from loadstone import workspace
from loadstone.operators import ordered_load


@pytest.fixture()
def stored(spark):
    """Rows of 3 files; keys from 9000 on are in all of them, one of them often."""
    key = F.when(F.col("id") % 10 > 0, F.col("id")).otherwise(9000 + F.col("id") % 3).cast("string")
    return workspace.stored(spark.range(3000).select(
        key.alias("k"), F.concat(F.lit("f"), F.floor(F.col("id") / 1000)).alias("filename"), F.col("id").alias("n")), "rows")


@pytest.mark.parametrize("most", [0, 1000])
def test_both_ways_give_the_same_rows(spark, stored, monkeypatch, most):
    monkeypatch.setattr(ordered_load, "BROADCAST_HASHES", most)
    kept = ordered_load.first_file_rows_of_stored(stored, "k")
    assert kept.columns == ["k", "filename", "n"]
    assert sorted(map(tuple, kept.collect())) == sorted(
        tuple(r) for r in ordered_load.first_file_rows(stored, "k").select(*kept.columns).collect())
    keys = stored.where("n < 50").select("k").distinct()
    without, having = ordered_load.split_by_keys(stored, keys, "k")
    chosen = {r.k for r in keys.collect()}
    assert {r.k for r in having.collect()} == chosen and not {r.k for r in without.collect()} & chosen
    assert having.count() + without.count() == 3000


def test_rows_with_a_key_of_their_own_are_not_shuffled(spark, stored):
    alone, shared = ordered_load.split_shared(stored, "k")
    assert alone.count() == 2700 and shared.count() == 300
    assert "hashpartitioning" not in alone._jdf.queryExecution().executedPlan().toString()


def test_very_many_shared_keys_leave_other_rows_where_they_are(spark, monkeypatch):
    monkeypatch.setattr(ordered_load, "BROADCAST_HASHES", 100)
    # File f1 repeats the first 1000 keys of f0.
    key, file = F.when(F.col("id") < 5000, F.col("id")).otherwise(F.col("id") - 5000), F.col("id") >= 5000
    rows = workspace.stored(spark.range(6000).select(
        key.cast("string").alias("k"), F.when(file, "f1").otherwise("f0").alias("filename"), "id"), "sent_again")
    alone, shared = ordered_load.split_shared(rows, "k")
    assert alone.where("id >= 1000").count() == alone.count() >= 3900
    assert alone.count() + shared.count() == 6000
    assert "hashpartitioning(k" not in alone._jdf.queryExecution().executedPlan().toString()
    kept = ordered_load.first_file_rows_of_stored(rows, "k")
    assert sorted(r.id for r in kept.collect()) == list(range(5000))
    # With few bits, most rows meet a marked one by chance; the rows kept are the same.
    monkeypatch.setattr(ordered_load, "MARK_WORDS", 10)
    assert sorted(r.id for r in ordered_load.first_file_rows_of_stored(rows, "k").collect()) == list(range(5000))
