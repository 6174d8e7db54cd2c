"""Command-line bulk load of one month of yellow trips into a database table.

    python -m loadstone.cli --files /data/csv --url jdbc:postgresql://db/ny_taxi \
        --user root --password root --year 2021 --month 1 --table yellow_taxi_data --chunksize 100000

The month's files are read from the folder or pattern ``--files``, plain or
gzipped, or from the ``trip_lines`` table of the folder ``--lines``. They are
typed by column name and numbered; the table is recreated empty with the loaded
schema, ``--chunksize`` rows at a time are appended, and the row count of each
chunk is printed when it is in, numbered from 1.
"""

from __future__ import annotations

import argparse
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from loadstone.operators import chunk_load
from loadstone.plans.raw_files import month_rows
from loadstone.sources import csv_files
from loadstone.sources.tables import read_table


def bulk_load_jdbc(rows: DataFrame, url: str, table: str, properties: dict[str, str],
                   chunk_size: int = 100_000) -> Iterator[tuple[int, int]]:
    """Replace a database table with ``rows``, one append for each chunk, and
    yield ``(chunk, rows)`` as they are inserted."""
    rows.limit(0).write.jdbc(url, table, mode="overwrite", properties=properties)
    yield from chunk_load.append_chunks(
        rows, chunk_size, lambda chunk: chunk.write.jdbc(url, table, mode="append", properties=properties))


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--files", help="folder or pattern of .csv and .csv.gz files")
    source.add_argument("--lines", help="folder holding trip_lines.parquet")
    p.add_argument("--url", required=True, help="JDBC URL of the database")
    p.add_argument("--user", default=None)
    p.add_argument("--password", default=None)
    p.add_argument("--driver", default=None, help="JDBC driver class")
    p.add_argument("--year", type=int, default=2021)
    p.add_argument("--month", type=int, default=1)
    p.add_argument("--table", default="yellow_taxi_data")
    p.add_argument("--chunksize", type=int, default=100_000)
    a = p.parse_args(argv)
    spark = SparkSession.builder.appName("loadstone-bulk-load").getOrCreate()
    props = {k: v for k, v in (("user", a.user), ("password", a.password), ("driver", a.driver)) if v}
    lines = csv_files.read_lines(spark, a.files) if a.files else read_table(spark, a.lines, "trip_lines")
    rows = month_rows(lines, a.year, a.month)
    for chunk, n in bulk_load_jdbc(rows, a.url, a.table, props, a.chunksize):
        print(f"Inserted chunk {chunk}: {n} rows")


if __name__ == "__main__":
    main()
