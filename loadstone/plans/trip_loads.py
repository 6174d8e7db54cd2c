"""Re-runnable loads of trip files into keyed trip tables.

A load run takes the rows of one file (or of a range of files), gives each
its row key and file name, stages them, and merges them insert-only into the
service's target: a row enters only when its key is absent from the target
before the run. Running a file again inserts nothing; loading a range of
files in one job gives the same table as loading them one at a time in
file-name order, because within a job the earliest file wins each key.

Two target profiles exist (see :mod:`loadstone.sources.trips`). Both targets
are partitioned by a date derived from the key fields, so that a run's merge
reads only the partitions its rows touch:

- rowstore: ``key_month``, the first day of the month of the pickup, or of
  the drop-off when the pickup is null. It is a storage column and not part
  of the table's rows; months keep files large while a monthly run still
  reads only the few months its rows touch.
- warehouse: ``pickup_date``, the date of the pickup, null without one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone import workspace
from loadstone.operators import compaction, merge, ordered_load, tables
from loadstone.sources import trips as T
from loadstone.sources.tables import read_table

KEY = "unique_row_id"
PROBE = "_probe_date"

# Column descriptions of the warehouse tables.
WAREHOUSE_COMMENTS = {
    "unique_row_id": "MD5 of vendor, pickup, drop-off and both zones: the row key",
    "filename": "Name of the source file the row was loaded from",
    "VendorID": "Code of the provider that recorded the trip",
    "store_and_fwd_flag": "Whether the record was held in the vehicle before sending",
    "RatecodeID": "Rate code in effect at the end of the trip",
    "PULocationID": "Zone where the meter was engaged",
    "DOLocationID": "Zone where the meter was disengaged",
    "passenger_count": "Number of passengers, as entered by the driver",
    "trip_distance": "Trip distance in miles",
    "lpep_pickup_datetime": "When the meter was engaged",
    "lpep_dropoff_datetime": "When the meter was disengaged",
    "fare_amount": "Time-and-distance fare",
    "extra": "Rush-hour and overnight charges",
    "mta_tax": "Tax charged by metered rate",
    "tip_amount": "Tips paid by card",
    "tolls_amount": "Tolls paid during the trip",
    "ehail_fee": "Fee for an electronic hail",
    "improvement_surcharge": "Surcharge at the start of the trip",
    "total_amount": "Total charged, cash tips excluded",
    "congestion_surcharge": "Surcharge for trips in the congestion zone",
    "payment_type": "How the passenger paid",
    "trip_type": "Street hail or dispatch",
    "pickup_date": "Date of the pickup time; null when it is missing",
}


@dataclass(frozen=True)
class TripTarget:
    """A keyed trip table of one service and profile."""

    table: str
    service: T.Service
    profile: str = "rowstore"

    @property
    def day_col(self) -> str:
        return "key_month" if self.profile == "rowstore" else "pickup_date"

    @property
    def null_always(self) -> bool:
        """Whether rows of the null partition can match rows with a known
        probe date: in the warehouse table a row without pickup is stored
        there but can share its key with a row picked up on its drop-off
        time; in the rowstore table only rows without both times are."""
        return self.profile != "rowstore"

    @property
    def null_time(self) -> str | None:
        """In the warehouse table a row without pickup can only match rows
        whose probe date is its drop-off's date."""
        return self.service.dropoff if self.profile == "warehouse" else None

    @property
    def by_month(self) -> bool:
        """Whether partitions are months, which staged rows are laid out by. Days are
        small, so their rows are brought together when written, for one file a day."""
        return self.profile == "rowstore"

    def columns(self) -> list[tuple[str, str]]:
        if self.profile == "rowstore":
            return T.rowstore_schema(self.service) + [("key_month", "date")]
        return T.warehouse_schema(self.service)

    def row_columns(self) -> list[str]:
        """Columns of the table's rows (without storage-only columns)."""
        names = [c for c, _ in self.columns()]
        return [c for c in names if c != "key_month"]


def create_target(spark: SparkSession, target: TripTarget) -> None:
    """Create the target if absent; an existing target is left unchanged."""
    comments = WAREHOUSE_COMMENTS if target.profile == "warehouse" else None
    tables.create_table_if_absent(spark, target.table, target.columns(), target.day_col, comments)


def together(rows: DataFrame, target: TripTarget) -> DataFrame:
    """Typed trip rows, moved so that those of one month lie together and tasks have
    similar shares. Done before rows get their keys, which are much of a row's size
    and take most of a load's time to compute."""
    s = target.service
    month = F.trunc(F.coalesce(F.col(s.pickup), F.col(s.dropoff)), "month")
    return rows.select("filename", *s.layout, month.alias("_month")).hint("rebalance", "_month").drop("_month")


def keyed(rows: DataFrame, target: TripTarget) -> DataFrame:
    """Typed trip rows with key, file name, profile types, the target's day
    column and the probe day used to prune the merge."""
    s = target.service
    key_day = F.coalesce(F.col(s.pickup), F.col(s.dropoff)).cast("date")
    if target.profile == "rowstore":
        month = F.trunc(key_day, "month")
        return rows.select(
            T.rowstore_key(s).alias(KEY), "filename",
            *[F.col(c).cast(T.rowstore_type(c)).alias(c) for c in s.layout],
            month.alias("key_month"), month.alias(PROBE),
        )
    base = rows.select("*", key_day.alias(PROBE))
    cols = [T.warehouse_key(s).alias(KEY), F.col("filename")]
    for c in s.layout:
        t = T.warehouse_type(c)
        cols.append((T.utc_instant(F.col(c)) if t == "timestamp" else F.col(c).cast(t)).alias(c))
    cols += [F.col(s.pickup).cast("date").alias("pickup_date"), F.col(PROBE)]
    return base.select(*cols)


def _merge_staged(spark: SparkSession, rows: DataFrame, target: TripTarget,
                  staged: DataFrame | None = None, watch: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    merge.insert_only_merge(rows, target.table, KEY, day_col=target.day_col, probe=PROBE, probe_source=staged,
                            null_always=target.null_always, null_time=target.null_time, watch=watch,
                            together=target.by_month)


def stage(spark: SparkSession, keyed_rows: DataFrame, staging_table: str) -> DataFrame:
    """Empty the staging table and fill it with this run's keyed rows."""
    tables.replace_table(keyed_rows, staging_table)
    return spark.table(staging_table)


def load_file(spark: SparkSession, file_rows: DataFrame, target: TripTarget, staging_table: str,
              file_table: str | None = None, watch: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """One load run: stage a file's keyed rows, keep them per file when
    ``file_table`` is given (a table partitioned by file name, whose
    partition for this file is replaced), and merge them into the target.
    ``watch`` may observe the rows that enter."""
    create_target(spark, target)
    staged = stage(spark, keyed(together(file_rows, target), target), staging_table)
    if file_table:
        keep_per_file(spark, staged, file_table)
    _merge_staged(spark, staged, target, watch=watch)


def backfill(spark: SparkSession, rows: DataFrame, target: TripTarget, staging_table: str,
             file_table: str | None = None, watch: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Load a range of files in one job, giving the same target as loading
    them one at a time in file-name order: within the range the earliest
    file holding a key wins it, then the winners merge insert-only.
    ``watch`` may observe the rows that enter."""
    _load_together(spark, keyed(together(rows, target), target), target, staging_table, file_table, watch=watch)


def load_keyed(spark: SparkSession, keyed_rows: DataFrame, target: TripTarget, staging_table: str,
               file_table: str | None = None, named: Callable[[DataFrame], DataFrame] = lambda rows: rows,
               watch: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """:func:`backfill` for rows that already carry the target's columns and
    the probe day (as made by :func:`keyed`, or by a raw-file reader).
    ``named`` may change the file names once it is settled which rows enter."""
    rows = keyed_rows.hint("rebalance", target.day_col) if target.by_month else keyed_rows
    _load_together(spark, rows, target, staging_table, file_table, named, watch)


def _load_together(spark: SparkSession, keyed_rows: DataFrame, target: TripTarget, staging_table: str,
                   file_table: str | None = None, named: Callable[[DataFrame], DataFrame] = lambda rows: rows,
                   watch: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    create_target(spark, target)
    staged = stage(spark, keyed_rows, staging_table)
    if file_table:
        keep_per_file(spark, staged, file_table)
    winners = ordered_load.first_file_rows_of_stored(staged, KEY, day=target.day_col if target.by_month else None)
    _merge_staged(spark, named(winners), target, staged, watch)


def keep_per_file(spark: SparkSession, staged: DataFrame, file_table: str) -> None:
    """Keep each file's keyed rows, replacing the rows of re-run files."""
    cols = [c for c in staged.columns if c != PROBE and c != "filename"] + ["filename"]
    if not spark.catalog.tableExists(file_table):
        tables.replace_table(staged.select(*cols), file_table, partition_by="filename")
    else:
        tables.replace_partitions(staged.select(*cols), file_table)


def read_target(spark: SparkSession, target: TripTarget) -> DataFrame:
    """The target's rows."""
    return spark.table(target.table).select(*target.row_columns())


def last_file(rows: DataFrame) -> str | None:
    r = rows.agg(F.max("filename")).first()
    return r[0] if r else None


def _ordered_load_then_rerun(spark: SparkSession, rows: DataFrame, service: T.Service,
                             profile: str, job: str, per_file: bool) -> DataFrame:
    db, _ = workspace.run_database(spark, job)
    target = TripTarget(f"{db}.{service.table}", service, profile)
    staging = f"{db}.{service.name}_staging"
    file_table = f"{db}.{service.name}_keyed_files" if per_file else None
    backfill(spark, rows, target, staging, file_table)
    last = last_file(rows)
    if last is not None:
        load_file(spark, rows.where(F.col("filename") == last), target, staging, file_table)
    return read_target(spark, target)


def load_trips_rowstore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All yellow files loaded in file order into an empty rowstore target
    keyed by the seven-field hex key, then the last file run again."""
    rows = read_table(spark, tables_dir, "yellow_trips")
    return _ordered_load_then_rerun(spark, rows, T.YELLOW, "rowstore", "load_trips_rowstore", False)


def load_trips_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All green files loaded in file order into an empty day-partitioned
    warehouse target keyed by the five-field binary key, each file's keyed
    rows kept per file, then the last file run again."""
    rows = read_table(spark, tables_dir, "green_trips")
    return _ordered_load_then_rerun(spark, rows, T.GREEN, "warehouse", "load_trips_warehouse", True)


def compact_trip_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, fares and files of each day in the warehouse table, after its small
    files were merged.

    The green files are loaded in one run a quarter, in order. Each run adds files
    to the days it has trips for; the rows are those of a run for every file."""
    rows = read_table(spark, tables_dir, "green_trips")
    db, _ = workspace.run_database(spark, "compact_trip_table")
    target = TripTarget(f"{db}.green_trips", T.GREEN, "warehouse")
    create_target(spark, target)
    month = T.file_month(F.col("filename"))
    quarter = F.coalesce(F.trunc(F.to_date(F.nullif(month, F.lit("")), "yyyy-MM"), "quarter").cast("string"), F.lit(""))
    for _, files in sorted(T.files_by(rows, quarter).items()):
        backfill(spark, rows.where(F.col("filename").isin(files)), target, f"{db}.green_staging")
    compaction.compact_days(spark, target.table, target.day_col)
    per_file = spark.table(target.table).groupBy("pickup_date", "_metadata.file_path").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("fare_amount").alias("fare_amount"))
    return per_file.groupBy("pickup_date").agg(
        F.sum("rows").alias("rows"), F.sum("fare_amount").cast("decimal(38,9)").alias("fare_amount"),
        F.count(F.lit(1)).alias("files"))


def backfill_months(spark: SparkSession, tables_dir: str, first: str = "2019-01",
                    last: str = "2020-12") -> DataFrame:
    """Yellow files of a month range loaded in one job into the rowstore
    target."""
    rows = read_table(spark, tables_dir, "yellow_trips")
    month = T.file_month(F.col("filename"))
    rows = rows.where((month >= first) & (month <= last))
    db, _ = workspace.run_database(spark, "backfill_months")
    target = TripTarget(f"{db}.yellow_trips", T.YELLOW, "rowstore")
    backfill(spark, rows, target, f"{db}.yellow_staging")
    return read_target(spark, target)


# Order in which a monthly trigger loads the services.
TRIGGER_ORDER = ("green", "yellow")


def run_trigger(spark: SparkSession, month: str, rows: dict[str, DataFrame], targets: dict[str, TripTarget],
                staging: dict[str, str]) -> None:
    """One monthly trigger: load the month's own files (``yyyy-mm``, pieces
    in file-name order) of each service, green first, each file as one run
    into its service's target. Runs of one target never overlap; running a
    trigger again inserts nothing."""
    for name in TRIGGER_ORDER:
        if name not in rows:
            continue
        target = targets[name]
        year, mon = (int(x) for x in month.split("-"))
        chosen = T.monthly_file_scan(rows[name], name, year, mon)
        files = [r[0] for r in chosen.select("filename").distinct().orderBy("filename").collect()]
        for f in files:
            load_file(spark, chosen.where(F.col("filename") == f), target, staging[name])
