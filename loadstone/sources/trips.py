"""Trip rows of the two services and their three typings.

A trip file is named ``{service}_tripdata_{yyyy}-{mm}.csv``, or with a piece
suffix ``_NN`` before ``.csv``; the file is the unit of loading. Typed trip
rows (the ``frame`` profile) carry bigint ids, wall-clock
``timestamp_ntz`` times and double money. Stored tables use one of two
profiles:

- ``rowstore``: ids, flag as text; passenger count, payment type and trip
  type as int; money as double; times as ``timestamp_ntz``; a hex row key.
- ``warehouse``: ids, flag and trip type as text; passenger count and
  payment type as bigint; money and distance as ``decimal(38,9)``; times as
  instants whose UTC wall clock is the written time; a binary row key and a
  ``pickup_date`` partition column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.functions import keytext as K

# Column order of the yellow CSV layout.
YELLOW_LAYOUT = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
]

# Column order of the green CSV layout.
GREEN_LAYOUT = [
    "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag",
    "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "trip_type", "congestion_surcharge",
]

ID_COLUMNS = {"VendorID", "RatecodeID", "PULocationID", "DOLocationID"}
SMALL_INT_COLUMNS = {"passenger_count", "payment_type", "trip_type"}
TEXT_COLUMNS = {"store_and_fwd_flag"}

FILE_NAME = r"^(yellow|green)_tripdata_([0-9]{4})-([0-9]{2})(_[0-9]+)?\.csv$"


@dataclass(frozen=True)
class Service:
    name: str
    layout: tuple[str, ...]

    @property
    def pickup(self) -> str:
        return self.layout[1]

    @property
    def dropoff(self) -> str:
        return self.layout[2]

    @property
    def table(self) -> str:
        return f"{self.name}_trips"


YELLOW = Service("yellow", tuple(YELLOW_LAYOUT))
GREEN = Service("green", tuple(GREEN_LAYOUT))
SERVICES = {"yellow": YELLOW, "green": GREEN}


def service_of(filename: Column) -> Column:
    """The text before ``_tripdata`` in a file name."""
    return F.regexp_extract(filename, r"^(.*?)_tripdata", 1)


def file_month(filename: Column) -> Column:
    """The ``yyyy-mm`` of a trip file name."""
    return F.regexp_extract(filename, r"_tripdata_([0-9]{4}-[0-9]{2})", 1)


def month_file_filter(filename: Column, service: str, year: int, month: int) -> Column:
    """True for the file of one service and month, and for its pieces.

    The prefix test reaches the Parquet scan as a pushed filter; the exact
    pattern then drops other names sharing the prefix.
    """
    stem = f"{service}_tripdata_{year:04d}-{month:02d}"
    return filename.startswith(stem) & filename.rlike("^" + stem + r"(_[0-9]+)?\.csv(\.gz)?$")


def monthly_file_scan(trips: DataFrame, service: str, year: int, month: int) -> DataFrame:
    """Rows of the files (or pieces) of one service, year and month."""
    return trips.where(month_file_filter(F.col("filename"), service, year, month))


def files_by(trips: DataFrame, part: Column) -> dict[str | None, list[str]]:
    """File names by a value that ``part`` derives from them, such as their month.

    Rows chosen by file name are found without reading the other files' rows, where
    the table has them in order; rows chosen by a derived value are not."""
    files: dict[str | None, list[str]] = {}
    for name, value in trips.where("filename is not null").select("filename", part).distinct().collect():
        files.setdefault(value, []).append(name)
    return files


def key_roles(service: Service) -> dict[str, Column]:
    return {
        "vendor": F.col("VendorID"), "pickup": F.col(service.pickup),
        "dropoff": F.col(service.dropoff), "pu_zone": F.col("PULocationID"),
        "do_zone": F.col("DOLocationID"), "fare": F.col("fare_amount"),
        "distance": F.col("trip_distance"),
    }


def rowstore_key(service: Service) -> Column:
    """Hex rowstore key of typed trip rows."""
    return K.md5_hex(K.typed_rowstore_key_text(key_roles(service)))


def warehouse_key(service: Service) -> Column:
    """Binary warehouse key of typed trip rows."""
    return K.md5_binary(K.typed_warehouse_key_text(key_roles(service)))


def utc_instant(wall_clock: Column) -> Column:
    """The instant whose UTC wall clock is the given ``timestamp_ntz``,
    independent of the session time zone."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), wall_clock)
    return F.timestamp_micros(micros)


def rowstore_type(column: str) -> str:
    if column in ID_COLUMNS or column in TEXT_COLUMNS:
        return "string"
    if column in SMALL_INT_COLUMNS:
        return "int"
    if column.endswith("_datetime"):
        return "timestamp_ntz"
    return "double"


def warehouse_type(column: str) -> str:
    if column in ID_COLUMNS or column in TEXT_COLUMNS or column == "trip_type":
        return "string"
    if column in SMALL_INT_COLUMNS:
        return "bigint"
    if column.endswith("_datetime"):
        return "timestamp"
    return "decimal(38,9)"


def rowstore_schema(service: Service) -> list[tuple[str, str]]:
    return [("unique_row_id", "string"), ("filename", "string")] + [
        (c, rowstore_type(c)) for c in service.layout
    ]


def warehouse_schema(service: Service) -> list[tuple[str, str]]:
    return [("unique_row_id", "binary"), ("filename", "string")] + [
        (c, warehouse_type(c)) for c in service.layout
    ] + [("pickup_date", "date")]


def trip_values(service: Service) -> list[str]:
    """The trip value columns: every layout column (not file or line)."""
    return list(service.layout)
