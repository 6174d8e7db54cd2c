"""Shards of nearly equal size by histogram sort.

Rows are ordered by a well-mixed 64-bit key. To find the keys that cut the
order into equal shards, each round counts the exact bytes and rows below a
set of candidate keys, keeps the interval in which each boundary lies, and
places new candidates inside it, until every boundary is within tolerance or
no row lies between its candidates. The rows themselves then move once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadstone.sources.tables import read_table
from loadstone.workspace import ensure_checkpoint_dir

KEY_BITS = 62
FIRST_BITS = 16
"""The first round counts below this power of two of evenly spaced keys; the
same cells later number the rows of a shard in parallel."""
LATER_BITS = 8
TOLERANCE = 0.001
"""Accepted distance of a boundary from its target, as a share of a shard."""


def _boundaries(rows: DataFrame, cells: list, shards: int) -> list[tuple[int, int]]:
    """``(key, rows below it)`` of each boundary between shards.

    ``rows`` has ``key`` and ``size``; ``cells`` has the sizes and counts of
    the first round's cells in key order.
    """
    total = sum(cell["bytes"] for cell in cells)
    slack = total / shards * TOLERANCE
    shift = KEY_BITS - FIRST_BITS
    # Per boundary: start of its interval, and bytes and rows below that start.
    open_at: dict[int, tuple[int, int, int]] = {}
    found: dict[int, tuple[int, int]] = {}

    def place(boundary: int, ordered: list, width: int, size: int, count: int, end: int) -> None:
        """Find the candidate nearest to the target, or the interval to refine."""
        target = total * boundary / shards
        for cell in ordered:
            if size + cell["bytes"] >= target:
                below, above = target - size, size + cell["bytes"] - target
                if min(below, above) <= slack or cell["rows"] <= 1 or width == 0:
                    start = cell["cell"] << width
                    found[boundary] = (start, count) if below <= above else (start + (1 << width), count + cell["rows"])
                else:
                    open_at[boundary] = (cell["cell"] << width, size, count)
                return
            size, count = size + cell["bytes"], count + cell["rows"]
        found[boundary] = (end, count)

    for boundary in range(1, shards):
        place(boundary, cells, shift, 0, 0, 1 << KEY_BITS)
    while open_at:
        width, shift = shift, max(shift - LATER_BITS, 0)
        starts = sorted({start for start, _, _ in open_at.values()})
        inside = rows.filter(F.shiftright("key", width).isin([start >> width for start in starts]))
        counted = inside.groupBy(F.shiftright("key", shift).alias("cell")).agg(
            F.sum("size").alias("bytes"), F.count("*").alias("rows")).orderBy("cell").collect()
        asked, open_at = open_at, {}
        for boundary, (start, size, count) in asked.items():
            mine = [cell for cell in counted if (cell["cell"] << shift) >> width == start >> width]
            place(boundary, mine, shift, size, count, start + (1 << width))
    return [found[boundary] for boundary in range(1, shards)]


def shard_by_bytes(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 within a shard) so
    that all shards hold nearly the same number of bytes.

    A row counts the UTF-8 bytes of its ``text`` (null: none) plus 8. The key
    mixes ``doc_id`` and ``text``, so copies of a text spread over all shards;
    rows equal in both stay together. Columns named ``shard`` or ``slot`` are
    replaced. Reruns give the same shards; slots of rows equal in id and text
    may swap.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    key = F.shiftrightunsigned(F.xxhash64(F.col("doc_id").cast("string"), F.crc32(F.col("text").cast("binary"))),
                               64 - KEY_BITS)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    # A few bytes per row, read again by each round instead of the texts.
    rows = docs.select(key.alias("key"), size.alias("size")).checkpoint()
    cell = F.shiftright("key", KEY_BITS - FIRST_BITS)
    cells = rows.groupBy(cell.alias("cell")).agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    edges = _boundaries(rows, cells.orderBy("cell").collect(), shards)

    # Rows before each cell: at most 2^FIRST_BITS numbers, so a broadcast.
    before = cells.select("cell", (F.sum("rows").over(
        Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, 0)) - F.col("rows")).alias("before"))
    # The caller's columns travel as one, so that no name can clash.
    columns = [F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")]
    keyed = docs.select(key.alias("key"), F.struct(*columns).alias("row")).withColumn("cell", cell)
    ordered = keyed.withColumn("place", F.row_number().over(
        Window.partitionBy("cell").orderBy("key"))).join(F.broadcast(before), "cell")
    shard = reduce(Column.__add__, [(F.col("key") >= edge).cast("int") for edge, _ in edges], F.lit(0))
    first = F.element_at(F.array(*(F.lit(count).cast("long") for count in [0, *(c for _, c in edges)])),
                         F.col("shard") + 1)
    return (ordered.withColumn("shard", shard)
            .select("row.*", "shard", (F.col("before") + F.col("place") - 1 - first).alias("slot")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, each text as its size
    and checksum."""
    sharded = shard_by_bytes(read_table(spark, tables_dir, "documents"))
    return sharded.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
