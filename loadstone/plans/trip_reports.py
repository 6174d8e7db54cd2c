"""Reports over the trip tables: keys, repeats, load outcomes and profiles.

These jobs read typed trip rows and explain what the keyed loads do with
them: which rows an ordered insert-only load keeps or skips, which keys
collide, which rows are repeats, which values break the documented codes,
and how the columns are filled. All of them are aggregates that combine rows
in each task before shuffling, so a hot key, zone or file costs one partial
row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone import workspace
from loadstone.functions import keytext as K
from loadstone.operators import ordered_load
from loadstone.operators.aggregate import distinct_estimate, exact_mean_by, rank_desc
from loadstone.plans import trip_loads
from loadstone.sources import trips as T
from loadstone.sources.tables import read_table

KEY = "unique_row_id"


def _yellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "yellow_trips")


def _green(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "green_trips")


# ---------------------------------------------------------------- keys

def fingerprint_hex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-field key text and hex row key of every yellow row."""
    text = K.typed_rowstore_key_text(T.key_roles(T.YELLOW))
    return _yellow(spark, tables_dir).select(
        "filename", "line_no", text.alias("key_text"), K.md5_hex(text).alias(KEY)
    )


def fingerprint_binary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-field key text and binary row key of every green row."""
    text = K.typed_warehouse_key_text(T.key_roles(T.GREEN))
    return _green(spark, tables_dir).select(
        "filename", "line_no", text.alias("key_text"), K.md5_binary(text).alias(KEY)
    )


def merge_insert_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of 2020 files whose rowstore key is on no row of a 2019 files.

    The 2019 rows are the target, the 2020 rows the source; source rows are
    not compared with each other."""
    rows = _yellow(spark, tables_dir).select("filename", "line_no", T.rowstore_key(T.YELLOW).alias(KEY))
    year = T.file_month(F.col("filename")).substr(1, 4)
    target = rows.where(year == "2019").select(KEY)
    source = rows.where(year == "2020")
    return source.join(target, KEY, "left_anti").select("filename", "line_no", KEY)


def _trip_tuple(service: T.Service) -> Column:
    return F.struct(*[F.col(c) for c in T.trip_values(service)])


def contested_keys(rows: DataFrame, values: list[str]) -> DataFrame:
    """Keys whose rows are not all equal in ``values``.

    Found from one hash per row, so full rows need to be read only for these
    few keys. Whether a value is null is hashed too, since a null adds nothing
    to a hash."""
    row = F.xxhash64(*[F.col(c) for c in values], *[F.col(c).isNull() for c in values])
    return rows.groupBy(KEY).agg(F.min(row).alias("a"), F.max(row).alias("b")).where("a != b").select(KEY)


def key_collision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys held by rows that are not all equal, and whether the rows differ
    in a key field (an unseparated-text collision) or only elsewhere."""
    s = T.YELLOW
    rows = _yellow(spark, tables_dir).withColumn(KEY, T.rowstore_key(s))
    rows = rows.join(contested_keys(rows, T.trip_values(s)), KEY, "left_semi")
    variants = rows.groupBy(KEY, _trip_tuple(s).alias("t")).agg(F.count(F.lit(1)).alias("n"))
    key_fields = F.struct(*[F.col(f"t.{c}") for c in ("VendorID", s.pickup, s.dropoff, "PULocationID",
                                                        "DOLocationID", "fare_amount", "trip_distance")])
    per_key = variants.select(KEY, "n", key_fields.alias("k")).groupBy(KEY).agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("variants"), F.count_distinct("k").alias("key_variants"))
    return per_key.where(F.col("variants") > 1).select(
        KEY, "rows", "variants", (F.col("key_variants") > 1).alias("key_fields_differ"))


def duplicate_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal trip rows: first file and line, copies and files."""
    s = T.YELLOW
    rows = _yellow(spark, tables_dir)
    per_file = rows.groupBy(_trip_tuple(s).alias("t"), "filename").agg(
        F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first_line")
    )
    groups = per_file.groupBy("t").agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("files"),
        F.min(F.struct("filename", "first_line")).alias("first"),
    )
    return groups.where(F.col("copies") >= 2).select(
        F.col("first.filename").alias("first_filename"), F.col("first.first_line").alias("first_line_no"),
        "copies", "files",
    )


def lost_update_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows an ordered load skips although the table holds none of their
    trip values for the key (a restated tip, a refund under the same key).

    Per key and trip-value tuple, the earliest file holding the tuple is a
    partial minimum; the key's kept file is the least of those. A tuple is
    held by the table exactly when its earliest file is the kept file, so
    every row of a tuple whose earliest file is later is a lost update. Only
    keys with differing rows are looked at."""
    s = T.YELLOW
    rows = _yellow(spark, tables_dir).withColumn(KEY, T.rowstore_key(s))
    rows = rows.join(contested_keys(rows, T.trip_values(s)), KEY, "left_semi").select(
        "filename", "line_no", KEY, _trip_tuple(s).alias("t"))
    per_tuple = rows.groupBy(KEY, "t").agg(F.min("filename").alias("tuple_first"))
    per_key = per_tuple.groupBy(KEY).agg(F.min("tuple_first").alias("kept_filename"))
    lost = per_tuple.join(per_key, KEY).where(F.col("tuple_first") != F.col("kept_filename")).select(
        F.col(KEY).alias("_k"), F.col("t").alias("_t"), "kept_filename")
    cond = (rows[KEY] == lost["_k"]) & rows["t"].eqNullSafe(lost["_t"])
    return rows.join(lost, cond).select("filename", "line_no", KEY, "kept_filename")


def refund_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative-fare yellow rows and whether each key profile loads them."""
    s = T.YELLOW
    rows = _yellow(spark, tables_dir).select(
        "filename", "line_no", "fare_amount",
        T.rowstore_key(s).alias(KEY), T.warehouse_key(s).alias("wkey"),
    )
    first_r = ordered_load.first_files(rows, KEY).withColumnRenamed("filename", "first_r")
    first_w = ordered_load.first_files(rows, "wkey").withColumnRenamed("filename", "first_w")
    neg = rows.where(F.col("fare_amount") < 0)
    out = neg.join(first_r, KEY).join(first_w, "wkey")
    return out.select(
        "filename", "line_no", KEY,
        (F.col("filename") == F.col("first_r")).alias("inserted_rowstore"),
        (F.col("filename") == F.col("first_w")).alias("inserted_warehouse"),
    )


def key_profile_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per yellow file, rows inserted by an ordered load under each key.

    Rows are counted once per (rowstore key, warehouse key, file); both
    ordered-load results and the file list derive from those counts."""
    s = T.YELLOW
    rows = _yellow(spark, tables_dir).select("filename", T.rowstore_key(s).alias(KEY),
                                             T.warehouse_key(s).alias("wkey"))
    per = rows.groupBy(KEY, "wkey", "filename").agg(F.count(F.lit(1)).alias("copies"))
    files = per.select("filename").distinct()
    r = ordered_load.inserted_from_counts(
        per.groupBy(KEY, "filename").agg(F.sum("copies").alias("copies")), KEY, out="inserted_rowstore")
    w = ordered_load.inserted_from_counts(
        per.groupBy("wkey", "filename").agg(F.sum("copies").alias("copies")), "wkey", out="inserted_warehouse")
    return files.join(r, "filename", "left").join(w, "filename", "left").select(
        "filename",
        F.coalesce("inserted_rowstore", F.lit(0)).cast("bigint").alias("inserted_rowstore"),
        F.coalesce("inserted_warehouse", F.lit(0)).cast("bigint").alias("inserted_warehouse"),
    )


def _audit(rows: DataFrame, service: str, key: str) -> DataFrame:
    per = ordered_load.counts_per_key_and_file(rows, key)
    read = per.groupBy("filename").agg(F.sum("copies").cast("bigint").alias("rows_read"))
    ins = ordered_load.inserted_from_counts(per, key)
    return read.join(ins, "filename", "left").select(
        "filename", F.lit(service).alias("service"), "rows_read",
        F.coalesce("rows_inserted", F.lit(0)).cast("bigint").alias("rows_inserted"),
    ).withColumn("rows_skipped", F.col("rows_read") - F.col("rows_inserted"))


def load_audit_rows(yellow: DataFrame, green: DataFrame, warehouse_key: bool = False) -> DataFrame:
    """Per file of both services: rows read, inserted and skipped by an
    ordered load into an empty target of its service."""
    parts = []
    for rows, s in ((yellow, T.YELLOW), (green, T.GREEN)):
        k = T.warehouse_key(s) if warehouse_key else T.rowstore_key(s)
        parts.append(_audit(rows.select("filename", k.alias(KEY)), s.name, KEY))
    return parts[0].unionByName(parts[1])


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of an ordered load of all trip files, stored as a table."""
    audit = load_audit_rows(_yellow(spark, tables_dir), _green(spark, tables_dir))
    folder = workspace.run_folder(spark, "load_audit")
    audit.write.mode("overwrite").parquet(folder)
    return spark.read.schema(audit.schema).parquet(folder)


def scheduled_month_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service and held key: the file whose rows entered with it and
    their count, after the months 2019-01 to 2020-12 are loaded into the
    services' targets, green before yellow. Each target gets its months in one
    ordered load, which gives the same table as a run per month."""
    db, _ = workspace.run_database(spark, "scheduled_month_load")
    parts = []
    for rows, s in ((_green(spark, tables_dir), T.GREEN), (_yellow(spark, tables_dir), T.YELLOW)):
        month = T.file_month(F.col("filename"))
        target = trip_loads.TripTarget(f"{db}.{s.table}", s)
        trip_loads.backfill(spark, rows.where((month >= "2019-01") & (month <= "2020-12")), target, f"{db}.{s.name}_staging")
        held = spark.table(target.table).groupBy(KEY, "filename").agg(F.count(F.lit(1)).alias("copies"))
        parts.append(held.select(F.lit(s.name).alias("service"), KEY, "filename", "copies"))
    return parts[0].unionByName(parts[1])


def partition_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per pickup day of the green warehouse table after an ordered
    load of all files, the null day included."""
    s = T.GREEN
    rows = _green(spark, tables_dir).select(
        "filename", T.warehouse_key(s).alias(KEY), F.col(s.pickup).cast("date").alias("pickup_date"))
    kept = ordered_load.first_file_rows(rows, KEY)
    return kept.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- checks

def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip file: rows picked up before or after the file's month, and
    rows without a pickup."""
    parts = []
    for rows, s in ((_yellow(spark, tables_dir), T.YELLOW), (_green(spark, tables_dir), T.GREEN)):
        start = F.to_timestamp_ntz(F.concat(T.file_month(F.col("filename")), F.lit("-01 00:00:00")))
        end = F.to_timestamp_ntz(F.concat(
            F.date_format(F.add_months(start.cast("date"), 1), "yyyy-MM-dd"), F.lit(" 00:00:00")))
        p = F.col(s.pickup)
        parts.append(rows.groupBy("filename").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(p < start).alias("earlier"),
            F.count_if(p >= end).alias("later"),
            F.count_if(p.isNull()).alias("null_pickup"),
        ))
    return parts[0].unionByName(parts[1])


# Documented codes of the trip columns (inclusive integer ranges, or texts).
DOCUMENTED_CODES = {
    "VendorID": (1, 2),
    "RatecodeID": (1, 6),
    "payment_type": (1, 6),
    "trip_type": (1, 2),
    "store_and_fwd_flag": ("Y", "N"),
}


def code_violation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values outside the documented codes, per service, column and value.

    Each trip table is read once: every row is unpivoted into one
    ``(column, value)`` cell per checked column that breaks its code, and the
    cells are counted with a partial aggregate."""
    parts = []
    for rows, s in ((_yellow(spark, tables_dir), T.YELLOW), (_green(spark, tables_dir), T.GREEN)):
        cells = []
        for col, rule in DOCUMENTED_CODES.items():
            if col not in s.layout:
                continue
            c = F.col(col)
            if isinstance(rule[0], int):
                bad = c.isNotNull() & ~c.between(rule[0], rule[1])
            else:
                bad = c.isNotNull() & ~c.isin(*rule)
            cells.append(F.struct(F.lit(col).alias("column_name"), c.cast("string").alias("value"),
                                  bad.alias("bad")))
        exploded = rows.select(F.inline(F.array(*cells))).where(F.col("bad"))
        parts.append(exploded.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(s.name).alias("service"), "column_name", "value", "rows"))
    return parts[0].unionByName(parts[1])


def zone_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone id: lookup rows, pickups and drop-offs of both services.

    Each trip table is read once and unpivoted into pickup and drop-off
    uses; counts are combined per task before the shuffle."""
    zones = read_table(spark, tables_dir, "zones").where(F.col("LocationID").isNotNull()).groupBy(
        F.col("LocationID").cast("bigint").alias("location_id")).agg(F.count(F.lit(1)).alias("lookup_rows"))
    uses = []
    for rows in (_yellow(spark, tables_dir), _green(spark, tables_dir)):
        uses.append(rows.select(F.inline(F.array(
            F.struct(F.col("PULocationID").alias("location_id"), F.lit(1).alias("pu"), F.lit(0).alias("do")),
            F.struct(F.col("DOLocationID").alias("location_id"), F.lit(0).alias("pu"), F.lit(1).alias("do"))))))
    trips = reduce(DataFrame.unionByName, uses).where(F.col("location_id").isNotNull()).groupBy("location_id").agg(
        F.sum("pu").cast("bigint").alias("pickups"), F.sum("do").cast("bigint").alias("dropoffs"))
    out = zones.join(trips, "location_id", "full")
    return out.select(
        "location_id",
        F.coalesce("lookup_rows", F.lit(0)).cast("bigint").alias("lookup_rows"),
        F.coalesce("pickups", F.lit(0)).cast("bigint").alias("pickups"),
        F.coalesce("dropoffs", F.lit(0)).cast("bigint").alias("dropoffs"),
    )


# ---------------------------------------------------------------- analytics

def average_fare_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average fare per pickup zone, exact and rounded, ranked from highest."""
    rows = _yellow(spark, tables_dir).select("PULocationID", "fare_amount")
    avg = exact_mean_by(rows, ["PULocationID"], F.col("fare_amount"), "avg_fare", count_rows="trips")
    return rank_desc(avg.select("PULocationID", "trips", "avg_fare"), "avg_fare", "PULocationID")


def fare_quantiles_by_month_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of fares per file month.

    ``percentile_approx`` with accuracy ``a`` has a rank error of at most
    ``1/a`` of the count; the default gives 0.01%."""
    rows = _yellow(spark, tables_dir).select(T.file_month(F.col("filename")).alias("month"), "fare_amount")
    q = F.percentile_approx("fare_amount", [0.5, 0.95], accuracy)
    g = rows.groupBy("month").agg(F.count("fare_amount").alias("fares"), q.alias("q"))
    return g.select("month", "fares", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def distinct_keys_per_day_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and estimated distinct rowstore keys per pickup day."""
    rows = _yellow(spark, tables_dir).select(
        F.col("tpep_pickup_datetime").cast("date").alias("pickup_date"), T.rowstore_key(T.YELLOW).alias(KEY))
    return rows.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("rows"), distinct_estimate(F.col(KEY)).alias("distinct_keys_estimate"))


def column_profile_rows(df: DataFrame) -> DataFrame:
    """One row per column: position, name, type, non-null and null counts,
    from one aggregate over the table."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(df.columns)]
    totals = df.agg(*aggs)
    entries = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"_nn{i}").alias("non_null"))
        for i, f in enumerate(df.schema.fields)
    ]
    out = totals.select("_rows", F.inline(F.array(*entries)))
    return out.select("position", "column_name", "data_type", "non_null",
                      (F.col("_rows") - F.col("non_null")).alias("nulls"))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, type, non-null and null counts of every yellow column."""
    return column_profile_rows(_yellow(spark, tables_dir))


def column_distinct_estimates(df: DataFrame) -> DataFrame:
    """Per column: exact non-null count and estimated distinct values, from one
    aggregate over the table. Negative zero counts as zero."""
    aggs = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        if f.dataType.simpleString() in ("double", "float"):
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)
        aggs += [F.count(c).alias(f"n{i}"), distinct_estimate(F.when(c.isNotNull(), F.xxhash64(c))).alias(f"d{i}")]
    return df.agg(*aggs).select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(f"n{i}").alias("non_null"), F.col(f"d{i}").alias("distinct_estimate"))
        for i, name in enumerate(df.columns)])))


def column_profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct values of every yellow column, within 5%."""
    return column_distinct_estimates(_yellow(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` rows of each yellow file in line order.

    The row-number filter becomes a per-task group limit before the shuffle,
    so a large file sends only ``n`` rows per task."""
    from pyspark.sql import Window
    rows = _yellow(spark, tables_dir)
    w = Window.partitionBy("filename").orderBy("line_no")
    out = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
    return out.orderBy("filename", "line_no")


def monthly_file_scan(spark: SparkSession, tables_dir: str, service: str = "yellow",
                      year: int = 2019, month: int = 1) -> DataFrame:
    """Rows of one service's file (and pieces) for one month."""
    return T.monthly_file_scan(read_table(spark, tables_dir, f"{service}_trips"), service, year, month)


def write_months(rows: DataFrame, folder: str) -> None:
    """Write trip rows as one Parquet output per file month, replacing only
    the months present in ``rows``."""
    (rows.withColumn("month", T.file_month(F.col("filename")))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month").parquet(folder))


def write_month(rows: DataFrame, month: str, folder: str) -> None:
    """Write one month's rows, tagged with ``month`` as a run parameter,
    replacing only that month's output."""
    (rows.withColumn("month", F.lit(month))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month").parquet(folder))


def parquet_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow rows written per month and read back with their month."""
    rows = _yellow(spark, tables_dir)
    folder = workspace.run_folder(spark, "parquet_sink")
    write_months(rows, folder)
    schema = rows.schema.add("month", "string")
    return spark.read.schema(schema).parquet(folder)


# ---------------------------------------------------------------- SQL statements
#
# DuckDB statements over the input tables (registered as views under their
# names) that state what some of the jobs above return; tests compare the
# jobs with them.

def _duck_num(c: str) -> str:
    return f"CASE WHEN {c} = 0 THEN '0' ELSE regexp_replace({c}::VARCHAR, '\\.0$', '') END"


def duck_rowstore_text(pickup: str, dropoff: str) -> str:
    return (f"concat_ws('', VendorID::VARCHAR, {pickup}::VARCHAR, {dropoff}::VARCHAR, PULocationID::VARCHAR, "
            f"DOLocationID::VARCHAR, {_duck_num('fare_amount')}, {_duck_num('trip_distance')})")


def _duck_warehouse_text(pickup: str, dropoff: str) -> str:
    return (f"concat_ws('', VendorID::VARCHAR, {pickup}::VARCHAR || '+00', {dropoff}::VARCHAR || '+00', "
            f"PULocationID::VARCHAR, DOLocationID::VARCHAR)")


_Y_TEXT = duck_rowstore_text("tpep_pickup_datetime", "tpep_dropoff_datetime")
_Y_WTEXT = _duck_warehouse_text("tpep_pickup_datetime", "tpep_dropoff_datetime")
_G_TEXT = duck_rowstore_text("lpep_pickup_datetime", "lpep_dropoff_datetime")
_G_WTEXT = _duck_warehouse_text("lpep_pickup_datetime", "lpep_dropoff_datetime")

FINGERPRINT_HEX_SQL = f"""
SELECT filename, line_no, {_Y_TEXT} AS key_text, md5({_Y_TEXT}) AS unique_row_id FROM yellow_trips
"""

FINGERPRINT_BINARY_SQL = f"""
SELECT filename, line_no, {_G_WTEXT} AS key_text, unhex(md5({_G_WTEXT})) AS unique_row_id FROM green_trips
"""

MERGE_INSERT_ONLY_SQL = f"""
WITH k AS (SELECT filename, line_no, md5({_Y_TEXT}) AS unique_row_id,
                  substr(regexp_extract(filename, '_tripdata_([0-9]{{4}})', 1), 1, 4) AS y FROM yellow_trips)
SELECT filename, line_no, unique_row_id FROM k
WHERE y = '2020' AND unique_row_id NOT IN (SELECT unique_row_id FROM k WHERE y = '2019')
"""

ROWSTORE_TARGET_SQL = f"""
WITH k AS (SELECT *, md5({_Y_TEXT}) AS unique_row_id FROM yellow_trips),
f AS (SELECT unique_row_id, min(filename) AS first FROM k GROUP BY 1)
SELECT k.unique_row_id, k.filename, VendorID::VARCHAR AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
       passenger_count::INTEGER AS passenger_count, trip_distance, RatecodeID::VARCHAR AS RatecodeID,
       store_and_fwd_flag, PULocationID::VARCHAR AS PULocationID, DOLocationID::VARCHAR AS DOLocationID,
       payment_type::INTEGER AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge
FROM k JOIN f ON k.unique_row_id = f.unique_row_id AND k.filename = f.first
"""

KEY_PROFILE_DIFF_SQL = f"""
WITH k AS (SELECT filename, md5({_Y_TEXT}) AS r, md5({_Y_WTEXT}) AS w FROM yellow_trips),
fr AS (SELECT r, min(filename) AS f FROM k GROUP BY 1),
fw AS (SELECT w, min(filename) AS f FROM k GROUP BY 1)
SELECT k.filename,
       count(*) FILTER (WHERE k.filename = fr.f) AS inserted_rowstore,
       count(*) FILTER (WHERE k.filename = fw.f) AS inserted_warehouse
FROM k JOIN fr USING (r) JOIN fw USING (w) GROUP BY 1
"""

LOAD_AUDIT_SQL = f"""
WITH k AS (SELECT filename, 'yellow' AS service, md5({_Y_TEXT}) AS r FROM yellow_trips
           UNION ALL SELECT filename, 'green', md5({_G_TEXT}) FROM green_trips),
f AS (SELECT service, r, min(filename) AS first FROM k GROUP BY 1, 2)
SELECT filename, k.service, count(*) AS rows_read, count(*) FILTER (WHERE filename = first) AS rows_inserted,
       count(*) FILTER (WHERE filename <> first) AS rows_skipped
FROM k JOIN f ON k.service = f.service AND k.r = f.r GROUP BY 1, 2
"""

PARTITION_DAY_COUNTS_SQL = f"""
WITH k AS (SELECT filename, md5({_G_WTEXT}) AS w, lpep_pickup_datetime::DATE AS pickup_date FROM green_trips),
f AS (SELECT w, min(filename) AS first FROM k GROUP BY 1)
SELECT pickup_date, count(*) AS rows FROM k JOIN f ON k.w = f.w AND k.filename = f.first GROUP BY 1
"""

SCHEDULED_MONTH_LOAD_SQL = f"""
WITH k AS (SELECT 'yellow' AS service, md5({_Y_TEXT}) AS unique_row_id, filename FROM yellow_trips
           UNION ALL SELECT 'green', md5({_G_TEXT}), filename FROM green_trips),
c AS (SELECT service, unique_row_id, filename, count(*) AS copies FROM k
      WHERE regexp_extract(filename, '_tripdata_([0-9]{{4}}-[0-9]{{2}})', 1) BETWEEN '2019-01' AND '2020-12'
      GROUP BY 1, 2, 3)
SELECT service, unique_row_id, filename, copies FROM c
QUALIFY row_number() OVER (PARTITION BY service, unique_row_id ORDER BY filename) = 1
"""

REFUND_ROWS_SQL = f"""
WITH k AS (SELECT filename, line_no, fare_amount, md5({_Y_TEXT}) AS r, md5({_Y_WTEXT}) AS w FROM yellow_trips),
fr AS (SELECT r, min(filename) AS f FROM k GROUP BY 1),
fw AS (SELECT w, min(filename) AS f FROM k GROUP BY 1)
SELECT k.filename, k.line_no, k.r AS unique_row_id, k.filename = fr.f AS inserted_rowstore,
       k.filename = fw.f AS inserted_warehouse
FROM k JOIN fr USING (r) JOIN fw USING (w) WHERE k.fare_amount < 0
"""

_Y_VALUES = ", ".join(T.YELLOW_LAYOUT)

DUPLICATE_ROW_REPORT_SQL = f"""
SELECT arg_min(filename, (filename, line_no)) AS first_filename, arg_min(line_no, (filename, line_no)) AS first_line_no,
       count(*) AS copies, count(DISTINCT filename) AS files
FROM yellow_trips GROUP BY {_Y_VALUES} HAVING count(*) >= 2
"""

LATE_ROW_REPORT_SQL = """
WITH t AS (SELECT filename, tpep_pickup_datetime AS p FROM yellow_trips
           UNION ALL SELECT filename, lpep_pickup_datetime FROM green_trips),
m AS (SELECT filename, p, strptime(regexp_extract(filename, '_tripdata_([0-9]{4}-[0-9]{2})', 1) || '-01', '%Y-%m-%d') AS s FROM t)
SELECT filename, count(*) AS rows, count(*) FILTER (WHERE p < s) AS earlier,
       count(*) FILTER (WHERE p >= s + INTERVAL 1 MONTH) AS later, count(*) FILTER (WHERE p IS NULL) AS null_pickup
FROM m GROUP BY 1
"""

CODE_VIOLATION_REPORT_SQL = """
WITH v AS (
  SELECT 'yellow' AS service, 'VendorID' AS column_name, VendorID::VARCHAR AS value FROM yellow_trips WHERE VendorID NOT BETWEEN 1 AND 2
  UNION ALL SELECT 'yellow', 'RatecodeID', RatecodeID::VARCHAR FROM yellow_trips WHERE RatecodeID NOT BETWEEN 1 AND 6
  UNION ALL SELECT 'yellow', 'payment_type', payment_type::VARCHAR FROM yellow_trips WHERE payment_type NOT BETWEEN 1 AND 6
  UNION ALL SELECT 'yellow', 'store_and_fwd_flag', store_and_fwd_flag FROM yellow_trips WHERE store_and_fwd_flag NOT IN ('Y', 'N')
  UNION ALL SELECT 'green', 'VendorID', VendorID::VARCHAR FROM green_trips WHERE VendorID NOT BETWEEN 1 AND 2
  UNION ALL SELECT 'green', 'RatecodeID', RatecodeID::VARCHAR FROM green_trips WHERE RatecodeID NOT BETWEEN 1 AND 6
  UNION ALL SELECT 'green', 'payment_type', payment_type::VARCHAR FROM green_trips WHERE payment_type NOT BETWEEN 1 AND 6
  UNION ALL SELECT 'green', 'store_and_fwd_flag', store_and_fwd_flag FROM green_trips WHERE store_and_fwd_flag NOT IN ('Y', 'N')
  UNION ALL SELECT 'green', 'trip_type', trip_type::VARCHAR FROM green_trips WHERE trip_type NOT BETWEEN 1 AND 2)
SELECT service, column_name, value, count(*) AS rows FROM v GROUP BY 1, 2, 3
"""

ZONE_COVERAGE_SQL = """
WITH z AS (SELECT LocationID::BIGINT AS location_id, count(*) AS lookup_rows FROM zones WHERE LocationID IS NOT NULL GROUP BY 1),
u AS (SELECT PULocationID AS id, 1 AS pu, 0 AS dr FROM yellow_trips UNION ALL SELECT DOLocationID, 0, 1 FROM yellow_trips
      UNION ALL SELECT PULocationID, 1, 0 FROM green_trips UNION ALL SELECT DOLocationID, 0, 1 FROM green_trips),
t AS (SELECT id AS location_id, sum(pu) AS pickups, sum(dr) AS dropoffs FROM u WHERE id IS NOT NULL GROUP BY 1)
SELECT location_id, coalesce(lookup_rows, 0) AS lookup_rows, coalesce(pickups, 0) AS pickups,
       coalesce(dropoffs, 0) AS dropoffs
FROM z FULL JOIN t USING (location_id)
"""

AVERAGE_FARE_BY_ZONE_SQL = """
SELECT PULocationID, count(*) AS trips,
       round(sum(fare_amount::DECIMAL(38,12)) / count(fare_amount)::DECIMAL(38,0), 2)::DOUBLE AS avg_fare
FROM yellow_trips GROUP BY 1 ORDER BY avg_fare DESC NULLS LAST, PULocationID ASC NULLS LAST
"""

PREVIEW_ROWS_SQL = """
SELECT * FROM yellow_trips QUALIFY row_number() OVER (PARTITION BY filename ORDER BY line_no) <= 100
ORDER BY filename, line_no
"""

MONTHLY_FILE_SCAN_SQL = """
SELECT * FROM yellow_trips WHERE regexp_matches(filename, '^yellow_tripdata_2019-01(_[0-9]+)?\\.csv$')
"""

_Y_TUPLE = "row(" + _Y_VALUES + ")"
_Y_KEY_FIELDS = ("row(VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, "
                 "fare_amount, trip_distance)")

KEY_COLLISION_REPORT_SQL = f"""
WITH k AS (SELECT md5({_Y_TEXT}) AS unique_row_id, {_Y_TUPLE} AS t, {_Y_KEY_FIELDS} AS kf FROM yellow_trips)
SELECT unique_row_id, count(*) AS rows, count(DISTINCT t) AS variants, count(DISTINCT kf) > 1 AS key_fields_differ
FROM k GROUP BY unique_row_id HAVING count(DISTINCT t) > 1
"""

LOST_UPDATE_REPORT_SQL = f"""
WITH k AS (SELECT filename, line_no, md5({_Y_TEXT}) AS unique_row_id, {_Y_TUPLE} AS t FROM yellow_trips),
kept AS (SELECT unique_row_id, min(filename) AS kept_filename FROM k GROUP BY unique_row_id),
held AS (SELECT DISTINCT k.unique_row_id, k.t FROM k JOIN kept USING (unique_row_id) WHERE k.filename = kept.kept_filename)
SELECT k.filename, k.line_no, k.unique_row_id, kept.kept_filename
FROM k JOIN kept USING (unique_row_id)
WHERE k.filename <> kept.kept_filename
  AND NOT EXISTS (SELECT 1 FROM held h WHERE h.unique_row_id = k.unique_row_id AND h.t IS NOT DISTINCT FROM k.t)
"""
