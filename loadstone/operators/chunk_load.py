"""Bulk loads in chunks that a stopped load can continue.

The rows of each file are cut into chunks of equal size, in file order. Every
chunk is one append to the target table and lies in a partition of its own. The
files of several chunks are written at the same time, but a chunk's partition is
added to the table only when its files are complete and all chunks before it are
in. A record of finished chunks tells the next run where to go on. A chunk that was
appended but not yet recorded is replaced as a whole, so no row is lost or repeated.
"""

from __future__ import annotations

import uuid
from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from loadstone import workspace
from loadstone.operators import row_index, tables

RECORD = [("filename", "string"), ("chunk", "bigint"), ("run_no", "int"), ("first_line_no", "bigint"),
          ("last_line_no", "bigint"), ("rows", "bigint")]

# Most chunks whose files are written at the same time, and chunks recorded at once.
WRITERS = 32
RECORDED = 100


def in_chunks(rows: DataFrame, size: int) -> DataFrame:
    """``rows`` with ``chunk``: each file's rows in line order, ``size`` at a
    time, numbered from 1. A file of any length is numbered by many tasks."""
    indexed = row_index.with_row_index(rows, ["filename", "line_no"], "_row")
    first = indexed.groupBy("filename").agg(F.min("_row").alias("_first"))
    return indexed.join(first, "filename").withColumn(
        "chunk", F.floor((F.col("_row") - F.col("_first")) / F.lit(size)).cast("bigint") + 1).select(*rows.columns, "chunk")


def load_chunks(rows: DataFrame, table: str, record: str, run: int, size: int = 100_000,
                convert: Callable[[DataFrame], DataFrame] = lambda chunk: chunk) -> int:
    """Append the chunks of ``rows`` that ``record`` lacks to ``table``, in order
    of file and chunk, and return their number.

    ``rows`` has ``filename`` and ``line_no``; both tables are made if absent.
    ``convert`` is applied to each chunk as it is appended. Runs of one load must
    use the same ``size``, and files must not change between them."""
    spark = rows.sparkSession
    tables.create_table_if_absent(spark, record, RECORD)
    done = spark.table(record).select("filename", "chunk")
    folder = workspace.run_folder(spark, "chunks")
    # Cut once, so that each append reads its own chunk only.
    cut = in_chunks(rows, size).join(done, ["filename", "chunk"], "left_anti").withColumns(
        {"_file": F.sha2("filename", 256), "_chunk": F.col("chunk")})
    cut.hint("rebalance", "_file", "_chunk").write.partitionBy("_file", "_chunk").parquet(folder)
    cut = spark.read.schema(cut.schema).parquet(folder)
    columns = [c for c in convert(cut.drop("_file", "_chunk").limit(0)).columns if c not in ("filename", "chunk")]
    if not spark.catalog.tableExists(table):
        tables.replace_table(convert(cut.drop("_file", "_chunk")).limit(0).select(*columns, "filename", "chunk"), table,
                             ["filename", "chunk"])
    missing = cut.groupBy("filename", "chunk", "_file").agg(
        F.min("line_no").alias("first_line_no"), F.max("line_no").alias("last_line_no"), F.count("*").alias("rows"))
    types = spark.table(table).select(*columns).schema
    home = f"{tables.location(spark, table)}/_chunks-{uuid.uuid4().hex[:12]}"
    appended, finished, ahead = 0, [], deque()

    def write(part: Row) -> str:
        place = f"{home}/{part['_file']}-{part['chunk']}"
        chunk = cut.where((F.col("_file") == part["_file"]) & (F.col("_chunk") == part["chunk"])).drop("_file", "_chunk")
        convert(chunk).select(*columns).to(types).write.parquet(place)
        return place

    def note() -> None:
        if finished:
            tables.append(spark.createDataFrame(finished, ", ".join(f"`{name}` {kind}" for name, kind in RECORD)), record)
            finished.clear()

    def finish() -> None:
        part, place = ahead.popleft()
        tables.set_partition(spark, table, {"filename": part["filename"], "chunk": part["chunk"]}, place.result())
        finished.append((part["filename"], part["chunk"], run, part["first_line_no"], part["last_line_no"], part["rows"]))
        if len(finished) == RECORDED:
            note()

    writers = min(WRITERS, spark.sparkContext.defaultParallelism)
    with ThreadPoolExecutor(writers) as pool:
        try:
            for part in missing.orderBy("filename", "chunk").toLocalIterator():
                ahead.append((part, pool.submit(write, part)))
                appended += 1
                if len(ahead) > writers:
                    finish()
            while ahead:
                finish()
        finally:
            pool.shutdown(cancel_futures=True)
            note()
    spark.catalog.refreshTable(table)
    return appended


def append_chunks(indexed: DataFrame, size: int, write: Callable[[DataFrame], None],
                  index: str = "index") -> Iterator[tuple[int, int]]:
    """Hand rows numbered from 0 by ``index`` to ``write``, ``size`` at a time and
    in order, and yield each chunk's number, from 1, and rows once it is written."""
    spark, folder = indexed.sparkSession, workspace.run_folder(indexed.sparkSession, "chunks")
    cut = indexed.withColumn("_chunk", F.floor(F.col(index) / F.lit(size)).cast("bigint") + 1)
    cut.hint("rebalance", "_chunk").write.partitionBy("_chunk").parquet(folder)
    cut = spark.read.schema(cut.schema).parquet(folder)
    for part in cut.groupBy("_chunk").agg(F.count("*").alias("rows")).orderBy("_chunk").toLocalIterator():
        write(cut.where(F.col("_chunk") == part["_chunk"]).select(*indexed.columns))
        yield part["_chunk"], part["rows"]
