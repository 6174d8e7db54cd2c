"""Raw CSV line readers on a small made-up file with one case per rule."""

from pyspark.sql import functions as F

from loadstone import workspace
from loadstone.plans import raw_files as P
from loadstone.sources import raw_files as R
from loadstone.sources import trips as T

HEADER = ",".join(T.YELLOW_LAYOUT)
GOOD = "1,2021-01-05 08:00:00,2021-01-05 08:10:00,1,1.50,1,N,101,22,1,7.00,0.5,0.5,1,0,0.3,9.3,2.5"

# Made-up lines of two yellow files; each comment names the rule it exercises.
FILE_A = [
    HEADER + "\r",                                                   # header with a carriage return
    GOOD + "\r",                                                     # good row
    "",                                                              # blank line
    ",2021-01-06 09:00:00,2021-01-06 09:20:00,,.00,,,7,9,,12.25,0,0.5,0,0,0.3,13.05,",  # empty fields, 18 fields
    "2,2021-01-07 10:00:00,2021-01-07 10:05:00,1.0,1,1,N,1,23,2,5,0,0.5,0,0,0.3,5.8,0",  # zero fraction in an integer
    "2,2021-02-30 25:61:00,2021-01-07 10:05:00,1,1,1,N,1,23,2,5,0,0.5,0,0,0.3,5.8,0",    # impossible time
    '"1","2021-01-08 10:00:00","2021-01-08 10:05:00","1","1","1","N""Y","4","5","2","8","0","0.5","0","0","0.3","8.8","0"',  # fully quoted
    HEADER,                                                          # header repeated
    GOOD + ",9",                                                     # extra value
    "1,2021-01-09 10:00:00,2021-01-09 10:05:00,NA,1,1,NA,4,5,2,8,0,0.5,0,0,0.3,8.8",    # NA and a short row
]
FILE_B = [HEADER, GOOD]


def _lines(spark):
    rows = [("yellow_tripdata_2021-01.csv", i + 1, t) for i, t in enumerate(FILE_A)]
    rows += [("yellow_tripdata_2021-02.csv", i + 1, t) for i, t in enumerate(FILE_B)]
    return spark.createDataFrame(rows, "filename string, line_no bigint, line string")


def test_typed_by_name(spark):
    got = {r.line_no: r for r in R.typed_by_name(_lines(spark), T.YELLOW).collect() if r.filename.endswith("01.csv")}
    assert sorted(got) == [2, 4, 5, 7, 10]
    assert got[5].passenger_count == 1
    assert got[4].VendorID is None and got[4].trip_distance == 0.0
    assert got[7].store_and_fwd_flag == 'N"Y'
    assert got[10].store_and_fwd_flag is None and got[10].congestion_surcharge is None


def test_strict_summary_and_quarantine(spark):
    lines = _lines(spark)
    summary = {r.filename: (r.valid, r.first_bad_line, r.data_rows) for r in R.strict_file_summary(lines).collect()}
    assert summary["yellow_tripdata_2021-01.csv"] == (False, 3, 9)
    assert summary["yellow_tripdata_2021-02.csv"] == (True, None, 1)
    bad, good = P.quarantine(lines)
    bad_lines = {r.line_no: r.reason for r in bad.where(F.col("filename").endswith("01.csv")).collect()}
    assert bad_lines == {3: "field_count", 5: "bad_integer", 6: "bad_time", 8: "bad_time", 9: "field_count",
                         10: "field_count"}
    good_lines = sorted(r.line_no for r in good.where(F.col("filename").endswith("01.csv")).collect())
    assert good_lines == [2, 4, 7]


def test_external_table_ignores_extra_values_and_fails_whole_files(spark):
    rows, failed = R.external_rows(_lines(spark), T.YELLOW)
    assert {r.filename: r.first_bad_line for r in failed.collect()} == {"yellow_tripdata_2021-01.csv": 3}
    assert [r.filename for r in rows.collect()] == ["yellow_tripdata_2021-02.csv"]
    clean = spark.createDataFrame([("yellow_tripdata_2021-03.csv", 1, HEADER), ("yellow_tripdata_2021-03.csv", 2, GOOD + ",9")],
                                  "filename string, line_no bigint, line string")
    rows, failed = R.external_rows(clean, T.YELLOW)
    r = rows.first()
    assert failed.count() == 0 and str(r.fare_amount) == "7.000000000" and r.passenger_count == 1


def test_landing_drops_headers_and_round_trips(spark):
    folder = workspace.run_folder(spark, "test_landing")
    P.raw_landing_write(_lines(spark), folder)
    got = sorted((r.filename, r.line) for r in P.read_landed(spark, folder).collect())
    expected = sorted([("yellow_tripdata_2021-01.csv", t.rstrip("\r")) for t in FILE_A[1:] if t.rstrip("\r") != HEADER]
                      + [("yellow_tripdata_2021-02.csv", GOOD)])
    assert got == expected


def test_raw_loads_insert_clean_files_and_skip_bad_ones(spark):
    import hashlib

    from loadstone.plans import trip_loads as L
    lines = _lines(spark)
    db, _ = workspace.run_database(spark, "test_raw_loads")
    row_target = L.TripTarget(f"{db}.rowstore", T.YELLOW, "rowstore")
    rejected = P.load_raw_rowstore(spark, lines, row_target, f"{db}.staging")
    assert {r.filename: r.first_bad_line for r in rejected.collect()} == {"yellow_tripdata_2021-01.csv": 3}
    got = L.read_target(spark, row_target).collect()
    text = "12021-01-05 08:00:002021-01-05 08:10:001012271.5"
    assert [(r.filename, r.unique_row_id, r.VendorID, r.fare_amount) for r in got] == [
        ("yellow_tripdata_2021-02.csv", hashlib.md5(text.encode()).hexdigest(), "1", 7.0)]
    # Loading the same files again inserts nothing.
    P.load_raw_rowstore(spark, lines, row_target, f"{db}.staging")
    assert L.read_target(spark, row_target).count() == 1

    wh_target = L.TripTarget(f"{db}.warehouse", T.YELLOW, "warehouse")
    failed = P.load_raw_warehouse(spark, lines, wh_target, f"{db}.staging2", f"{db}.keyed_files")
    assert failed.count() == 1
    w = L.read_target(spark, wh_target).first()
    wtext = "12021-01-05 08:00:00+002021-01-05 08:10:00+0010122"
    assert bytes(w.unique_row_id) == hashlib.md5(wtext.encode()).digest()
    assert str(w.fare_amount) == "7.000000000" and str(w.pickup_date) == "2021-01-05"


def test_landed_lines_keep_an_inner_carriage_return(spark, tmp_path):
    lines = spark.createDataFrame([("yellow_tripdata_2021-01.csv", 1, "a,b"), ("yellow_tripdata_2021-01.csv", 2, "1,x\ry")],
                                  "filename string, line_no long, line string")
    P.raw_landing_write(lines, str(tmp_path / "landed"))
    assert [row.line for row in P.read_landed(spark, str(tmp_path / "landed")).collect()] == ["1,x\ry"]
