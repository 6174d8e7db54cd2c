"""Exact rounding, JSON fields and CSV lines on small built rows."""

import pytest
from pyspark.sql import functions as F

from loadstone.functions import csvline as C


@pytest.mark.parametrize("line,ok,values", [
    ("", True, [""]),
    ("a,b", True, ["a", "b"]),
    (",a,", True, ["", "a", ""]),
    ('"x,y",2', True, ["x,y", "2"]),
    ('"N""Y",,', True, ['N"Y', "", ""]),
    ('"",1', True, ["", "1"]),
    ('a"b,c', False, None),
])
def test_csv_line_fields(spark, line, ok, values):
    df = spark.createDataFrame([(line,)], "t string")
    r = df.select(C.well_formed(F.col("t")).alias("ok"), C.unquoted(C.raw_fields(F.col("t"))).alias("v")).first()
    assert r.ok == ok
    if ok:
        assert r.v == values


def test_value_checks(spark):
    vals = ["2021-02-30 25:61:00", "2021-01-01 10:00:00", "2021-01-01 10:00:00.25", "1.0", "two", "-3", "1e3", ".5"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    v = F.col("v")
    got = {r.v: (r.t, r.i, r.iz, r.n) for r in df.select(
        "v", C.valid_time(v, True).alias("t"), C.fits_integer(v, "int").alias("i"),
        C.fits_integer(v, "bigint", zero_fraction=True).alias("iz"), C.fits_number(v).alias("n")).collect()}
    assert got["2021-02-30 25:61:00"][0] is False
    assert got["2021-01-01 10:00:00"][0] is True and got["2021-01-01 10:00:00.25"][0] is True
    assert got["1.0"] == (False, False, True, True)
    assert got["two"] == (False, False, False, False)
    assert got["-3"][1] is True and got["1e3"][3] is True and got[".5"][3] is True
