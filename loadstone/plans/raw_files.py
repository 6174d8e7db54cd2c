"""Jobs over raw trip files: scans, validation, landing, routing and loads.

The input is a table such as ``trip_lines``: every physical line of every raw
CSV file, with its file name and line number. ``csv_files.read_lines`` makes one
from files. All parsing is done with column
expressions (see :mod:`loadstone.functions.csvline`), so files of any size
split across tasks by line, and no file is read by one task alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone import workspace
from loadstone.functions import csvline as C
from loadstone.functions import keytext as K
from loadstone.operators import chunk_load, row_index, tables
from loadstone.plans import trip_loads as L
from loadstone.sources import csv_files
from loadstone.sources import raw_files as R
from loadstone.sources import trips as T
from loadstone.sources.tables import read_table

CHUNK_SIZE = 100_000


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_lines")


def csv_scan_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every yellow file's data rows, typed by header name."""
    return R.typed_by_name(_lines(spark, tables_dir), T.YELLOW)


def csv_scan_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: whether a strict positional load accepts it, its first bad
    line and its data row count."""
    return R.strict_file_summary(_lines(spark, tables_dir))


def quarantine(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split data rows into rejected lines (with a reason) and good lines."""
    workspace.ensure_checkpoint_dir(lines.sparkSession)
    checks = R.strict_checks(lines).select("filename", "line_no", F.col("text").alias("line"), "reason").checkpoint()
    return checks.where(F.col("reason").isNotNull()), checks.where(F.col("reason").isNull()).drop("reason")


def csv_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line a strict positional load rejects, written to a
    quarantine table, while the good lines go to their own table."""
    db, _ = workspace.run_database(spark, "csv_quarantine")
    bad, good = quarantine(_lines(spark, tables_dir))
    tables.replace_table(bad, f"{db}.quarantined_lines")
    tables.replace_table(good, f"{db}.accepted_lines")
    return spark.table(f"{db}.quarantined_lines")


def csv_scan_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and header column, the type its values support."""
    h = R.with_headers(_lines(spark, tables_dir))
    data = h.where((F.col("line_no") > 1) & (F.col("text") != "") & (F.col("text") != F.col("header")))
    data = R.parsed(data).where(F.col("ok"))
    cells = data.select("filename", F.posexplode("vals").alias("pos", "v")).where(F.col("v") != "")
    v = F.col("v")
    kinds = cells.groupBy("filename", (F.col("pos") + 1).cast("int").alias("position")).agg(
        F.bool_and(C.fits_integer(v, "bigint")).alias("all_int"),
        F.bool_and(C.fits_number(v)).alias("all_num"),
        F.bool_and(C.valid_time(v, fraction=False)).alias("all_time"),
    )
    headers = h.where(F.col("line_no") == 1).select(
        "filename", F.posexplode(R.header_names(F.col("header"))).alias("pos", "column_name")
    ).select("filename", (F.col("pos") + 1).cast("int").alias("position"), "column_name")
    out = headers.join(kinds, ["filename", "position"], "left")
    inferred = (F.when(F.col("all_int"), "bigint").when(F.col("all_num"), "double")
                .when(F.col("all_time"), "timestamp").otherwise("string"))
    return out.select("filename", "position", "column_name", inferred.alias("inferred_type"))


def external_table(spark: SparkSession, lines: DataFrame, service: T.Service = T.YELLOW
                   ) -> tuple[DataFrame, DataFrame]:
    """The service's files exposed in place: rows of error-free files typed
    with the warehouse profile, and the failed files with their first bad line.

    Each call replaces the definitions, the temporary views
    ``<service>_external`` (with times as UTC instants) and
    ``<service>_external_failures``; the rows returned keep wall-clock times."""
    rows, failed = R.external_rows(lines, service)
    cols = [T.utc_instant(F.col(c)).alias(c) if c in (service.pickup, service.dropoff) else F.col(c)
            for c in service.layout]
    rows.select("filename", "line_no", *cols).createOrReplaceTempView(f"{service.name}_external")
    failed.createOrReplaceTempView(f"{service.name}_external_failures")
    return rows, failed


def csv_external_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow files read as external tables."""
    external_table(spark, _lines(spark, tables_dir))
    return spark.table("yellow_external")


def raw_landing_write(lines: DataFrame, folder: str) -> None:
    """Land lines as header-free text, one folder per file name."""
    R.landed_lines(lines).write.mode("overwrite").partitionBy("filename").text(folder)


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    # A carriage return inside a line does not end it.
    return spark.read.schema("value string, filename string").option("lineSep", "\n").text(folder).select(
        "filename", F.col("value").alias("line"))


def raw_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All raw files landed as header-free text grouped by file name."""
    folder = workspace.run_folder(spark, "raw_landing")
    raw_landing_write(_lines(spark, tables_dir), folder)
    return read_landed(spark, folder)


def route_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: service, whether line 1 matches the service's layout, and
    its data line count; each service's lines go to their own table."""
    h = R.with_headers(_lines(spark, tables_dir))
    db, _ = workspace.run_database(spark, "route_by_service")
    for s in T.SERVICES.values():
        tables.replace_table(h.where(F.col("service") == s.name).select("filename", "line_no", "text"),
                             f"{db}.{s.name}_lines")
    layouts = F.create_map(*[x for s in T.SERVICES.values() for x in (F.lit(s.name), F.lit(",".join(s.layout)))])
    per_file = h.groupBy("filename", "service").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("text"))).alias("header"),
        F.count_if(F.col("line_no") > 1).alias("data_lines"))
    return per_file.select("filename", "service",
                           F.coalesce(F.col("header") == layouts[F.col("service")], F.lit(False)).alias("header_matches"),
                           "data_lines")


def month_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service and month: files, data lines and header-only files."""
    h = R.with_headers(_lines(spark, tables_dir))
    name = F.col("filename")
    per_file = h.groupBy("filename").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if((F.col("line_no") > 1) & (F.col("text") != "") & (F.col("text") != F.col("header"))).alias("data"),
    ).where(name.rlike(T.FILE_NAME))
    return per_file.groupBy(
        F.regexp_extract(name, T.FILE_NAME, 1).alias("service"),
        F.regexp_extract(name, T.FILE_NAME, 2).cast("int").alias("year"),
        F.regexp_extract(name, T.FILE_NAME, 3).cast("int").alias("month"),
    ).agg(F.count(F.lit(1)).alias("files"), F.sum("data").cast("bigint").alias("data_lines"),
          F.count_if(F.col("lines") == 1).alias("header_only_files"))


def _raw_rowstore_keyed(rows: DataFrame, service: T.Service) -> DataFrame:
    text = K.rowstore_key_text(
        F.col("VendorID"), K.time_text(F.col(service.pickup)), K.time_text(F.col(service.dropoff)),
        F.col("PULocationID"), F.col("DOLocationID"),
        K.double_text(F.col("fare_amount")), K.double_text(F.col("trip_distance")))
    month = F.trunc(F.coalesce(F.col(service.pickup), F.col(service.dropoff)).cast("date"), "month")
    return rows.select(K.md5_hex(text).alias(L.KEY), "filename", *service.layout,
                       month.alias("key_month"), month.alias(L.PROBE))


def _raw_warehouse_keyed(rows: DataFrame, service: T.Service) -> DataFrame:
    text = K.warehouse_key_text(
        F.col("VendorID"), K.time_text(F.col(service.pickup)), K.time_text(F.col(service.dropoff)),
        F.col("PULocationID"), F.col("DOLocationID"))
    cols = [T.utc_instant(F.col(c)).alias(c) if c in (service.pickup, service.dropoff) else F.col(c)
            for c in service.layout]
    return rows.select(
        K.md5_binary(text).alias(L.KEY), "filename", *cols,
        F.col(service.pickup).cast("date").alias("pickup_date"),
        F.coalesce(F.col(service.pickup), F.col(service.dropoff)).cast("date").alias(L.PROBE))


def load_raw_rowstore(spark: SparkSession, lines: DataFrame, target: L.TripTarget, staging: str) -> DataFrame:
    """Load raw files strictly into a rowstore target, in file order; files
    with any bad line load nothing. Returns the rejected files."""
    rows, rejected = R.strict_rowstore_rows(lines, target.service)
    L.load_keyed(spark, _raw_rowstore_keyed(rows, target.service), target, staging)
    return rejected


def load_csv_files(spark: SparkSession, paths: list[str] | str, targets: list[L.TripTarget],
                   staging: str) -> DataFrame:
    """Load CSV files, plain or gzipped and with columns in any order, into the
    rowstore target of their service, in file-name order. A file with any bad
    row loads nothing. Returns the rejected files with their first bad line."""
    lines, rejected = csv_files.read_lines(spark, paths), []
    for target in targets:
        rows, bad = R.strict_by_name(lines, target.service)
        keyed = _raw_rowstore_keyed(rows, target.service)
        L.load_keyed(spark, keyed, target, f"{staging}_{target.service.name}",
                     named=lambda winners: winners.withColumn("filename", R.base_name(F.col("filename"))))
        rejected.append(bad)
    return reduce(DataFrame.unionByName, rejected)


def trips_of_all_services(spark: SparkSession, targets: list[L.TripTarget]) -> DataFrame:
    """Rows of rowstore targets in one layout: the times are named alike, and
    columns that a service lacks are null."""
    parts = []
    for target in targets:
        s = target.service
        parts.append(L.read_target(spark, target).withColumnsRenamed(
            {s.pickup: "pickup_datetime", s.dropoff: "dropoff_datetime"}).withColumn("service", F.lit(s.name)))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def load_raw_warehouse(spark: SparkSession, lines: DataFrame, target: L.TripTarget, staging: str,
                       file_table: str) -> DataFrame:
    """Load raw files read in place into a warehouse target, in file order;
    unreadable files load nothing. Returns the failed files."""
    rows, failed = external_table(spark, lines, target.service)
    L.load_keyed(spark, _raw_warehouse_keyed(rows, target.service), target, staging, file_table)
    return failed


def load_raw_files_rowstore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw yellow files loaded strictly into an empty rowstore target."""
    db, _ = workspace.run_database(spark, "load_raw_files_rowstore")
    target = L.TripTarget(f"{db}.yellow_trips", T.YELLOW, "rowstore")
    rejected = load_raw_rowstore(spark, _lines(spark, tables_dir), target, f"{db}.yellow_staging")
    tables.replace_table(rejected, f"{db}.rejected_files")
    return L.read_target(spark, target)


def load_raw_files_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw yellow files loaded in place into an empty warehouse target."""
    db, _ = workspace.run_database(spark, "load_raw_files_warehouse")
    target = L.TripTarget(f"{db}.yellow_trips", T.YELLOW, "warehouse")
    failed = load_raw_warehouse(spark, _lines(spark, tables_dir), target, f"{db}.yellow_staging",
                                f"{db}.yellow_keyed_files")
    tables.replace_table(failed, f"{db}.failed_files")
    return L.read_target(spark, target)


def month_rows(lines: DataFrame, year: int, month: int, service: T.Service = T.YELLOW) -> DataFrame:
    """Typed-by-name rows of one month's files, with the zero-based
    ``index`` of each row in file-name and line order."""
    chosen = lines.where(T.month_file_filter(F.col("filename"), service.name, year, month))
    rows = R.typed_by_name(chosen, service)
    indexed = row_index.with_row_index(rows, ["filename", "line_no"])
    return indexed.select("index", *service.layout)


def bulk_load(spark: SparkSession, rows: DataFrame, table: str, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Replace ``table`` with ``rows``, numbered by ``index``: recreate it empty
    with their schema, then append ``chunk_size`` rows at a time. The rows per
    chunk are kept in ``<table>_chunks`` and returned."""
    tables.replace_table(rows.limit(0), table)
    loaded = list(chunk_load.append_chunks(rows, chunk_size, lambda chunk: tables.append(chunk, table)))
    tables.replace_table(spark.createDataFrame(loaded, "chunk bigint, rows bigint"), f"{table}_chunks")
    return spark.table(f"{table}_chunks").orderBy("chunk")


def bulk_load_month(spark: SparkSession, tables_dir: str, year: int = 2021, month: int = 1) -> DataFrame:
    """One month of yellow trips, typed by name with a row index, replacing
    a table."""
    db, _ = workspace.run_database(spark, "bulk_load_month")
    rows = month_rows(_lines(spark, tables_dir), year, month)
    bulk_load(spark, rows, f"{db}.yellow_taxi_data")
    return spark.table(f"{db}.yellow_taxi_data")


def chunk_sizes(spark: SparkSession, tables_dir: str, year: int = 2021, month: int = 1,
                chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Rows per chunk of a month's bulk load, numbered from 1."""
    return row_index.chunk_sizes(month_rows(_lines(spark, tables_dir), year, month), chunk_size)


def bulk_load_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone lookup fully refreshed from its file."""
    db, _ = workspace.run_database(spark, "bulk_load_zones")
    zones = read_table(spark, tables_dir, "zones").select(
        F.col("LocationID").cast("int").alias("LocationID"), F.col("Borough").cast("string").alias("Borough"),
        F.col("Zone").cast("string").alias("Zone"), F.col("service_zone").cast("string").alias("service_zone"))
    tables.replace_table(zones, f"{db}.zones")
    return spark.table(f"{db}.zones")


# Labels of the strict check, in report column order.
STRICT_REASONS = ["field_count", "malformed", "bad_time", "bad_integer", "bad_number", "unknown_service"]


def file_quality(lines: DataFrame) -> DataFrame:
    """Per raw file: data lines, blank lines, copies of the header, and how
    many data lines a strict load rejects for each reason (the first failing
    rule of a line), so files can be repaired before they are loaded."""
    checks = R.strict_checks(lines)
    per = checks.groupBy("filename").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("text") == "").alias("blank_lines"),
        F.count_if(F.col("text") == F.col("header")).alias("header_copies"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in STRICT_REASONS],
    )
    files = lines.select("filename").distinct()
    cols = ["data_lines", "blank_lines", "header_copies", *STRICT_REASONS]
    return files.join(per, "filename", "left").select(
        "filename", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def raw_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each kind of bad line per raw trip file."""
    return file_quality(_lines(spark, tables_dir))


# DuckDB statements over the input tables of the routing and inventory
# reports, used by tests.
ROUTE_BY_SERVICE_SQL = f"""
WITH l AS (SELECT filename, line_no, regexp_replace(line, '\\r$', '') AS t FROM trip_lines)
SELECT filename, regexp_extract(filename, '^(.*?)_tripdata', 1) AS service,
       coalesce(max(CASE WHEN line_no = 1 THEN t END) =
                CASE regexp_extract(filename, '^(.*?)_tripdata', 1)
                     WHEN 'yellow' THEN '{",".join(T.YELLOW_LAYOUT)}'
                     WHEN 'green' THEN '{",".join(T.GREEN_LAYOUT)}' END, false) AS header_matches,
       count(*) FILTER (WHERE line_no > 1) AS data_lines
FROM l GROUP BY filename
"""

MONTH_FILE_INVENTORY_SQL = f"""
WITH l AS (SELECT filename, line_no, regexp_replace(line, '\\r$', '') AS t FROM trip_lines),
h AS (SELECT filename, t AS header FROM l WHERE line_no = 1),
f AS (SELECT l.filename, count(*) AS lines,
             count(*) FILTER (WHERE line_no > 1 AND t <> '' AND t <> header) AS data
      FROM l JOIN h USING (filename) GROUP BY l.filename)
SELECT regexp_extract(filename, '{T.FILE_NAME}', 1) AS service,
       CAST(regexp_extract(filename, '{T.FILE_NAME}', 2) AS INTEGER) AS year,
       CAST(regexp_extract(filename, '{T.FILE_NAME}', 3) AS INTEGER) AS month,
       count(*) AS files, sum(data) AS data_lines, count(*) FILTER (WHERE lines = 1) AS header_only_files
FROM f WHERE regexp_matches(filename, '{T.FILE_NAME}') GROUP BY 1, 2, 3
"""
