"""Removal of line runs that an earlier place of the corpus already holds.

Every three consecutive lines of a document form a window. A window that
occurs more than once keeps its first occurrence, by document id and then by
place; the lines covered by all later ones are merged and removed. Only hashes
travel to find the repeats, and each text moves once, to its covered lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.sources.tables import read_table

WINDOW = 3


def _windows(text: Column, length: int) -> Column:
    """``(hash, start, end)`` of each run of ``length`` lines that hold more
    than white space; ``start`` and ``end`` count all lines from 0."""
    lines = F.filter(
        F.transform(F.split(text, "\n"), lambda line, i: F.struct(
            i.alias("at"), F.when(line.rlike(r"[^\x20\x09-\x0D]"), F.xxhash64(line)).alias("hash"))),
        lambda line: line["hash"].isNotNull())
    # The array of lines is bound once, by a one-element transform.
    return F.flatten(F.transform(F.array(lines), lambda found: F.when(
        F.size(found) >= length, F.transform(F.sequence(F.lit(0), F.size(found) - length), lambda i: F.struct(
            F.xxhash64(*(F.get(found, i + k)["hash"] for k in range(length))).alias("hash"),
            F.get(found, i)["at"].alias("start"), F.get(found, i + length - 1)["at"].alias("end")))
    ).otherwise(F.array().cast("array<struct<hash:bigint,start:int,end:int>>"))))


def remove_repeated_lines(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with repeated line runs cut from ``text``, plus ``n_lines`` and
    ``n_removed``.

    Takes ``doc_id`` and ``text`` and keeps all other columns; existing columns
    named ``n_lines`` or ``n_removed`` are replaced. Lines of only white space
    neither count for a window nor break one. Null texts stay null with no
    lines, texts with fewer than ``window`` filled lines stay as they are. Rows
    with a null id come last; rows equal in id and text keep the same lines.
    Overlapping repeats inside one document leave its first run whole.
    """
    columns = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    # Rows that share an id are told apart by their text.
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"),
                     F.xxhash64("text").alias("version"))
    found = docs.select(place.alias("doc"), F.explode(_windows(F.col("text"), window)).alias("run")).select(
        "doc", "run.*")
    first = found.groupBy("hash").agg(F.min(F.struct("doc", "start", "end")).alias("first"), F.count("*").alias("n"))
    later = found.join(first.filter("n > 1"), "hash").filter(
        (F.col("doc") != F.col("first.doc")) | (F.col("start") > F.col("first.end")))
    covered = later.groupBy("doc").agg(
        F.array_distinct(F.flatten(F.collect_list(F.sequence("start", "end")))).alias("covered"))
    covered = covered.select(F.col("doc.id").alias("id"), F.col("doc.version").alias("version"), "covered")

    # The caller's columns travel as one, so that no name can clash.
    joined = docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row")).join(
        covered, F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("version")), "left")
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "covered")
    cut = F.flatten(F.transform(F.array(lines), lambda all_lines: F.transform(kept, lambda i: F.get(all_lines, i))))
    text = F.when(F.col("covered").isNull(), F.col("text")).otherwise(F.array_join(cut, "\n"))
    return joined.select(
        *(text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in columns),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
        F.coalesce(F.array_size("covered"), F.lit(0)).alias("n_removed"))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the line runs that earlier ones hold."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")
