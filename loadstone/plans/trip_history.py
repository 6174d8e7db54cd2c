"""What happened to the keyed trip tables, and what the trips in them add up to.

- a history of which run loaded which file,
- taking a wrongly delivered month out of a table again, or replacing it,
- each trip once at its latest values, which an insert-only table cannot give,
- revenue per service, month and named zone,
- where taxis gather and where they run short in the course of a week.
"""

from __future__ import annotations

from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loadstone import workspace
from loadstone.functions.exact import as_exact
from loadstone.operators import ordered_load, tables
from loadstone.plans import trip_loads as L
from loadstone.plans import trip_reports as R
from loadstone.sources import trips as T
from loadstone.sources.tables import read_table

HISTORY = [("service", "string"), ("run_no", "bigint"), ("filename", "string"), ("month", "string"),
           ("rows_read", "bigint"), ("rows_inserted", "bigint"), ("loaded_at", "timestamp")]


def _entered(observed: Observation) -> dict[str, int]:
    try:
        return observed.get
    except Py4JJavaError:
        # Spark drops the observation from a plan that turns out to be empty,
        # and then has no row to give.
        return {}


def load_month(spark: SparkSession, rows: DataFrame, target: L.TripTarget, history: str, staging: str) -> None:
    """One run: load the files of ``rows`` and add them to the table ``history``.

    Rows that enter are counted per file while the merge writes them, so the
    counts stay right whatever was loaded or withdrawn before."""
    # One row per file of the month.
    files = rows.groupBy("filename").agg(F.count(F.lit(1)).alias("rows_read")).orderBy("filename").collect()
    if not files:
        return
    entered = Observation()
    counts = [F.count_if(F.col("filename") == file.filename).alias(str(i)) for i, file in enumerate(files)]
    # A single file needs no search for the earliest file of each key.
    load = L.load_file if len(files) == 1 else L.backfill
    load(spark, rows, target, staging, watch=lambda new: new.observe(entered, *counts))
    tables.create_table_if_absent(spark, history, HISTORY)
    service = target.service.name
    run = (spark.table(history).where(F.col("service") == service).agg(F.max("run_no")).first()[0] or 0) + 1
    counted = _entered(entered)
    told = [(service, run, file.filename, file.rows_read, counted.get(str(i), 0)) for i, file in enumerate(files)]
    tables.append(spark.createDataFrame(
        told, "service string, run_no long, filename string, rows_read long, rows_inserted long").withColumns(
        {"month": T.file_month(F.col("filename")), "loaded_at": F.current_timestamp()}), history)


def load_file_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History of loading each service's months in order, the last one twice."""
    db, _ = workspace.run_database(spark, "load_file_history")
    history = f"{db}.load_history"
    tables.create_table_if_absent(spark, history, HISTORY)
    for service in T.SERVICES.values():
        rows = read_table(spark, tables_dir, service.table)
        target, staging = L.TripTarget(f"{db}.{service.table}", service), f"{db}.{service.name}_staging"
        months = T.files_by(rows, T.file_month(F.col("filename")))
        runs = sorted(month for month in months if month)
        for month in runs + runs[-1:]:
            load_month(spark, rows.where(F.col("filename").isin(months[month])), target, history, staging)
    return spark.table(history)


def withdrawal(rows: DataFrame, month: str, key: str = L.KEY) -> DataFrame:
    """Rows that leave or join a table loaded from ``rows`` in file order when the
    files of ``month`` are withdrawn: ``rows`` with ``change``.

    Only keys whose earliest file is withdrawn change hands."""
    file = F.col("filename")
    gone = T.file_month(file) == month
    keys = rows.groupBy(key).agg(
        F.min("filename").alias("_first"), F.min(F.when(~gone, file)).alias("_next")).where(
        T.file_month(F.col("_first")) == month)
    change = F.when(file == F.col("_first"), "removed").when(file == F.col("_next"), "added")
    return rows.join(keys, key).withColumn("change", change).where("change is not null").drop("_first", "_next")


def withdraw_month(spark: SparkSession, rows: DataFrame, target: L.TripTarget, month: str) -> DataFrame:
    """Take the files of ``month`` out of a rowstore target that was loaded from
    ``rows``, and let in the rows that they had kept out. Returns the changes.

    Only the partitions that change are written anew, from files finished before
    the table is touched. Doing it again changes nothing."""
    gone = T.file_month(F.col("filename")) == month
    # Other files' rows can only join the table if a withdrawn file shares their key.
    alone, shared = ordered_load.split_shared(rows.withColumn(L.KEY, T.rowstore_key(target.service)), L.KEY)
    concerned = workspace.stored(alone.where(gone).unionByName(shared), "concerned")
    changes = workspace.stored(withdrawal(concerned.select("filename", "line_no", L.KEY), month), "withdrawal")
    added = withdrawal(L.keyed(concerned, target), month).where("change = 'added'").select(
        *[c for c, _ in target.columns()])
    table = spark.table(target.table)
    day = target.day_col
    touched = [r[0] for r in table.where(gone).select(day).union(added.select(day)).distinct().collect()]
    if not touched:
        return changes
    inside = _inside(day, touched)
    present = table.join(added.select(L.KEY).distinct(), L.KEY, "left_semi").where(~gone).select(L.KEY).distinct()
    kept = table.where(inside & ~gone).unionByName(added.join(present, L.KEY, "left_anti"))
    tables.swap_days(kept.hint("rebalance", day), target.table, day, touched)
    return changes


def _inside(day: str, touched: list) -> Column:
    """Whether a row lies in one of the partitions ``touched``, the null one included."""
    known = F.col(day).isin([d for d in touched if d is not None])
    return known | F.col(day).isNull() if None in touched else known


REPLACED = [("month", "string"), ("filename", "string"), ("rows_left", "bigint"), ("rows_entered", "bigint"),
            ("replaced_at", "timestamp")]


def replace_month(spark: SparkSession, rows: DataFrame, target: L.TripTarget, month: str) -> None:
    """Bring a target up to date after the files of ``month`` were delivered anew.

    ``rows`` holds all files, the corrected ones in place of the old. The table
    then is what an ordered load of ``rows`` gives. Only partitions with changes
    are written anew, so a repeated delivery writes nothing. How many rows left
    and entered is added per file to ``<table>_replaced``."""
    day, columns = target.day_col, [c for c, _ in target.columns()]
    of_month = F.coalesce(T.file_month(F.col("filename")) == month, F.lit(False))
    table, keyed = spark.table(target.table).select(*columns), L.keyed(rows, target)
    # A key that an earlier file holds stays with it, whatever arrives now.
    holders = table.groupBy(L.KEY).agg(F.min("filename").alias("holder"))
    arrived = keyed.where(of_month).groupBy(L.KEY).agg(F.min("filename").alias("arrived"))
    taken = arrived.join(holders, L.KEY, "left").where("holder is null or holder >= arrived")
    keys = workspace.stored(table.where(of_month).select(L.KEY).union(taken.select(L.KEY)).distinct(), "replaced_keys")
    # All keys that the table has from the month's files are among them, and few of other files.
    kept, others = ordered_load.split_by_keys(table.where(~of_month), keys, L.KEY)
    before = table.where(of_month).unionByName(others.select(*columns))
    concerned = keyed.where(of_month).join(keys, L.KEY, "left_semi").unionByName(
        ordered_load.split_by_keys(keyed.where(~of_month), keys, L.KEY)[1])
    after = workspace.stored(ordered_load.first_file_rows(concerned, L.KEY).select(*columns), "replacement")
    changes = workspace.stored(before.exceptAll(after).withColumn("entered", F.lit(False)).unionByName(
        after.exceptAll(before).withColumn("entered", F.lit(True))), "replaced_rows")
    touched = [r[0] for r in changes.select(day).distinct().collect()]  # bounded by the calendar
    if not touched:
        return
    tables.swap_days(kept.unionByName(after).where(_inside(day, touched)).hint("rebalance", day), target.table, day, touched)
    tables.create_table_if_absent(spark, f"{target.table}_replaced", REPLACED)
    tables.append(changes.groupBy("filename").agg(
        F.count_if(~F.col("entered")).alias("rows_left"), F.count_if("entered").alias("rows_entered")).withColumns(
        {"month": F.lit(month), "replaced_at": F.current_timestamp()}), f"{target.table}_replaced")


def withdraw_trip_month(spark: SparkSession, tables_dir: str, month: str = "2019-01") -> DataFrame:
    """All yellow files loaded, then one month's files withdrawn: the rows that
    thereby leave or join the table."""
    rows = read_table(spark, tables_dir, "yellow_trips")
    db, _ = workspace.run_database(spark, "withdraw_trip_month")
    target = L.TripTarget(f"{db}.yellow_trips", T.YELLOW)
    L.backfill(spark, rows, target, f"{db}.yellow_staging")
    return withdraw_month(spark, rows, target, month).select("filename", "line_no", "change", L.KEY)


def latest_trips(rows: DataFrame, service: T.Service) -> DataFrame:
    """Each trip once: vendor, times and zones tell trips apart, null equal to
    null. A negative fare marks a refund; the values are those of the last other
    row by file and line."""
    refund = F.coalesce(F.col("fare_amount") < 0, F.lit(False))
    values = ["filename", "line_no", "fare_amount", "tip_amount", "total_amount"]
    trips = rows.groupBy("VendorID", F.col(service.pickup).alias("pickup_datetime"),
                         F.col(service.dropoff).alias("dropoff_datetime"), "PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("deliveries"), F.bool_or(refund).alias("refunded"),
        F.max(F.when(~refund, F.struct(*values))).alias("charge"))
    return trips.select(F.lit(service.name).alias("service"), *[c for c in trips.columns if c != "charge"], "charge.*")


def current_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip of both services at its latest delivered values."""
    return reduce(DataFrame.unionByName, [
        latest_trips(read_table(spark, tables_dir, s.table), s) for s in T.SERVICES.values()])


def zone_names(zones: DataFrame) -> DataFrame:
    """``zone_id`` and ``name`` (``borough``, ``zone``) of each id in the lookup;
    an id that it lists more than once takes its first name."""
    name = F.struct(F.col("Zone").isNull().alias("a"), F.col("Zone").alias("zone"),
                    F.col("Borough").isNull().alias("b"), F.col("Borough").alias("borough"))
    return zones.groupBy(F.col("LocationID").cast("bigint").alias("zone_id")).agg(F.min(name).alias("name"))


def zone_revenue(trips: DataFrame, service: T.Service, zones: DataFrame) -> DataFrame:
    """Trips and exact revenue per pickup month and zone. An id that the lookup
    lists more than once takes its first name; an unlisted one has none."""
    def money(column: str) -> Column:
        return F.round(F.try_sum(as_exact(F.col(column))), 2).cast("decimal(38,2)").alias(column)

    sums = trips.groupBy(F.trunc(F.col(service.pickup).cast("date"), "month").alias("month"),
                         F.col("PULocationID").cast("bigint").alias("PULocationID")).agg(
        F.count(F.lit(1)).alias("trips"), *[money(c) for c in ("fare_amount", "tip_amount", "total_amount")])
    names = zone_names(zones).withColumnRenamed("zone_id", "PULocationID")
    return sums.join(names, "PULocationID", "left").select(
        F.lit(service.name).alias("service"), "month", "PULocationID", "name.borough", "name.zone",
        "trips", "fare_amount", "tip_amount", "total_amount")


def monthly_zone_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of the rows that an ordered load of all files keeps."""
    parts, zones = [], read_table(spark, tables_dir, "zones")
    for s in T.SERVICES.values():
        rows = read_table(spark, tables_dir, s.table).withColumn(L.KEY, T.rowstore_key(s)).select(
            L.KEY, "filename", s.pickup, "PULocationID", "fare_amount", "tip_amount", "total_amount")
        parts.append(zone_revenue(ordered_load.first_file_rows(rows, L.KEY), s, zones))
    return reduce(DataFrame.unionByName, parts)


def taxi_balance(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Departures and arrivals per zone, weekday (1 for Monday) and hour of the
    wall clock. Each end of a trip counts on its own, if its zone and time are known."""
    def end(zone: str, time: str, leaves: int) -> Column:
        return F.struct(F.col(zone).cast("bigint").alias("location_id"), F.col(time).alias("time"), F.lit(leaves).alias("leaves"))

    ends = trips.select(F.inline(F.array(end("PULocationID", "pickup_datetime", 1), end("DOLocationID", "dropoff_datetime", 0))))
    counts = ends.where("location_id is not null and time is not null").groupBy(
        "location_id", (F.weekday("time") + 1).alias("weekday"), F.hour("time").alias("hour")).agg(
        F.count_if(F.col("leaves") == 1).alias("departures"), F.count_if(F.col("leaves") == 0).alias("arrivals"))
    return counts.join(zone_names(zones), F.col("location_id") == F.col("zone_id"), "left").select(
        "location_id", "name.zone", "weekday", "hour", "departures", "arrivals",
        (F.col("arrivals") - F.col("departures")).alias("balance"))


def zone_taxi_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many taxis of both services arrive and leave per zone and hour of the
    week; trips delivered again count once and refunded ones not at all."""
    return taxi_balance(current_trips(spark, tables_dir).where("not refunded"), read_table(spark, tables_dir, "zones"))


# DuckDB statements over the input tables, used by tests.

def _both(statement: str) -> str:
    """The statement for each service; ``{key}`` is the text of the row key."""
    return " UNION ALL ".join(
        statement.format(service=s.name, pickup=s.pickup, dropoff=s.dropoff, key=R.duck_rowstore_text(s.pickup, s.dropoff))
        for s in T.SERVICES.values())


CURRENT_TRIPS_SQL = _both("""
SELECT '{service}' AS service, VendorID, {pickup} AS pickup_datetime, {dropoff} AS dropoff_datetime,
       PULocationID, DOLocationID, count(*) AS deliveries, coalesce(bool_or(fare_amount < 0), false) AS refunded,
       last(filename ORDER BY filename, line_no) FILTER (WHERE fare_amount IS NULL OR fare_amount >= 0) AS filename,
       last(line_no ORDER BY filename, line_no) FILTER (WHERE fare_amount IS NULL OR fare_amount >= 0) AS line_no,
       last(fare_amount ORDER BY filename, line_no) FILTER (WHERE fare_amount IS NULL OR fare_amount >= 0) AS fare_amount,
       last(tip_amount ORDER BY filename, line_no) FILTER (WHERE fare_amount IS NULL OR fare_amount >= 0) AS tip_amount,
       last(total_amount ORDER BY filename, line_no) FILTER (WHERE fare_amount IS NULL OR fare_amount >= 0) AS total_amount
FROM {service}_trips GROUP BY ALL
""")

MONTHLY_ZONE_REVENUE_SQL = _both("""
SELECT '{service}' AS service, CAST(date_trunc('month', {pickup}) AS DATE) AS month, PULocationID, borough, zone,
       count(*) AS trips, round(sum(CAST(fare_amount AS DECIMAL(30,6))), 2) AS fare_amount,
       round(sum(CAST(tip_amount AS DECIMAL(30,6))), 2) AS tip_amount,
       round(sum(CAST(total_amount AS DECIMAL(30,6))), 2) AS total_amount
FROM (SELECT * FROM {service}_trips
      QUALIFY filename = min(filename) OVER (PARTITION BY {key})) AS t
LEFT JOIN (SELECT LocationID, Borough AS borough, Zone AS zone FROM zones
           QUALIFY row_number() OVER (PARTITION BY LocationID ORDER BY Zone NULLS LAST, Borough NULLS LAST) = 1) AS z
  ON t.PULocationID = z.LocationID
GROUP BY ALL
""")

WITHDRAW_TRIP_MONTH_SQL = f"""
WITH k AS (SELECT filename, line_no, md5({R.duck_rowstore_text(T.YELLOW.pickup, T.YELLOW.dropoff)}) AS unique_row_id,
                  filename LIKE '%\\_2019-01%' ESCAPE '\\' AS gone FROM yellow_trips),
t AS (SELECT *, filename = min(filename) OVER (PARTITION BY unique_row_id) AS before,
             NOT gone AND filename = min(filename) FILTER (WHERE NOT gone) OVER (PARTITION BY unique_row_id) AS after FROM k)
SELECT filename, line_no, CASE WHEN before THEN 'removed' ELSE 'added' END AS change, unique_row_id
FROM t WHERE before <> after
"""

ZONE_TAXI_BALANCE_SQL = f"""
WITH t AS (SELECT * FROM ({CURRENT_TRIPS_SQL}) WHERE NOT refunded),
e AS (SELECT PULocationID AS id, pickup_datetime AS moment, 1 AS departs FROM t
      UNION ALL SELECT DOLocationID, dropoff_datetime, 0 FROM t),
c AS (SELECT id, isodow(moment) AS weekday, hour(moment) AS hour, sum(departs) AS departures, sum(1 - departs) AS arrivals
      FROM e WHERE id IS NOT NULL AND moment IS NOT NULL GROUP BY ALL)
SELECT id AS location_id, (SELECT min(Zone) FROM zones WHERE LocationID = id) AS zone, weekday, hour,
       departures, arrivals, arrivals - departures AS balance
FROM c
"""
