"""Reading the input tables of a job from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table. Readers only name columns;
Spark prunes the rest at the scan and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))
