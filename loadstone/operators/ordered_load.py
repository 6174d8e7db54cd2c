"""What an ordered, insert-only load keeps, computed in one pass.

Loading files one at a time in file-name order into an empty keyed table,
inserting a row only when its key is absent, keeps exactly the rows whose
file is the earliest file holding their key; every row of that file with the
key enters, repeats included. The functions here compute that directly with
aggregates, so a whole range of files loads in one job and gives the same
table as loading them one by one.

No window is partitioned by the key: a key shared by a large share of the
rows (all-null key fields hash to one key) would land in one task. Minimums
and counts are combined in each task before the shuffle instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstone import workspace

# Most key hashes that are broadcast (8 bytes each, before they are indexed).
BROADCAST_HASHES = 3_000_000
# Words of 64 bits that more key hashes are marked in. Of the rows with other hashes, one
# in 13 meets a marked bit by chance at 10 million hashes, one in two at 90 million.
MARK_WORDS = 2_000_000
HASH = "_key_hash"


def first_files(rows: DataFrame, key: str, file: str = "filename") -> DataFrame:
    """``(key, file)`` of the earliest file holding each key."""
    return rows.groupBy(key).agg(F.min(file).alias(file))


def first_file_rows(rows: DataFrame, key: str, file: str = "filename") -> DataFrame:
    """Rows whose file is the earliest file holding their key."""
    return rows.join(first_files(rows, key, file), on=[key, file], how="left_semi")


def _by_hash(rows: DataFrame, hashes: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` without and with a key hash among the few ``hashes``."""
    hashed, few = rows.withColumn(HASH, F.xxhash64(key)), F.broadcast(hashes)
    return hashed.join(few, HASH, "left_anti").drop(HASH), hashed.join(few, HASH, "left_semi").drop(HASH)


def _by_mark(rows: DataFrame, hashes: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """:func:`_by_hash` for any number of ``hashes``. Each marks one bit, and only marked
    words are broadcast; the second part also has the rows that meet a marked bit by chance."""
    spot = F.pmod(F.col(HASH), F.lit(64 * MARK_WORDS))
    word, bit = F.shiftright(spot, 6).alias("_word"), spot.bitwiseAND(F.lit(63)).cast("int")
    mark = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    words = hashes.groupBy(word).agg(F.bit_or(mark).alias("_marks"))
    hashed = rows.withColumn(HASH, F.xxhash64(key)).withColumn("_word", word)
    met = hashed.join(F.broadcast(words), "_word", "left").withColumn(
        "_met", F.coalesce(F.getbit("_marks", bit) == 1, F.lit(False)))
    return met.where(~F.col("_met")).select(*rows.columns), met.where("_met").select(*rows.columns)


def split_shared(rows: DataFrame, key: str, file: str = "filename") -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts with no key in common: keys that only one file holds,
    and the others, with perhaps a few of the first kind.

    Only key hashes and file names are shuffled, so ``rows`` should be cheap to read
    again. If files share very many keys, more rows of the first kind are in the second part."""
    files = rows.groupBy(F.xxhash64(key).alias(HASH)).agg(F.min(file).alias("first"), F.max(file).alias("last"))
    shared = workspace.stored(files.where("first < last").select(HASH), "shared_keys")
    return (_by_hash if shared.count() <= BROADCAST_HASHES else _by_mark)(rows, shared, key)


def first_file_rows_of_stored(rows: DataFrame, key: str, file: str = "filename", day: str | None = None) -> DataFrame:
    """:func:`first_file_rows` of rows that are cheap to read again: only those whose
    key may be in several files are shuffled as a whole. If ``rows`` lie together by
    ``day``, so does the result."""
    alone, shared = split_shared(rows.where(F.col(key).isNotNull() & F.col(file).isNotNull()), key, file)
    first = first_file_rows(shared, key, file)
    return alone.unionByName(first.hint("rebalance", day) if day else first)


def split_by_stored_keys(rows: DataFrame, searched: DataFrame, keys: DataFrame,
                         key: str) -> tuple[DataFrame, DataFrame] | None:
    """``rows`` without any of ``keys``, and those that have one (with perhaps a few
    others), neither of them shuffled; nothing if too many rows have one. ``searched``
    has all keys of ``rows`` and is cheap to read."""
    hashes = keys.select(F.xxhash64(key).alias(HASH)).distinct()
    found = workspace.stored(hashes.join(searched.select(F.xxhash64(key).alias(HASH)), HASH, "left_semi"), "found_keys")
    return _by_hash(rows, found, key) if found.count() <= BROADCAST_HASHES else None


def split_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` without and with one of ``keys``, where few rows have one. Only
    key hashes are shuffled unless very many are found."""
    parts = split_by_stored_keys(rows, rows, keys, key)
    if parts is None:
        return rows.join(keys, key, "left_anti"), rows.join(keys, key, "left_semi")
    without, maybe = parts
    return without.unionByName(maybe.join(keys, key, "left_anti")), maybe.join(keys, key, "left_semi")


def counts_per_key_and_file(rows: DataFrame, key: str, file: str = "filename") -> DataFrame:
    """``(key, file, copies)``: rows per key and file, combined per task."""
    return rows.groupBy(key, file).agg(F.count(F.lit(1)).alias("copies"))


def kept_from_counts(per_file: DataFrame, key: str, file: str = "filename") -> DataFrame:
    """Per key, from ``(key, file, copies)``: the earliest file and its copies."""
    first = per_file.groupBy(key).agg(F.min(F.struct(file, "copies")).alias("_first"))
    return first.select(key, F.col(f"_first.{file}").alias(file), F.col("_first.copies").alias("copies"))


def kept_counts(rows: DataFrame, key: str, file: str = "filename") -> DataFrame:
    """Per key: the earliest file holding it and that file's row count with
    the key, as ``(key, file, copies)``."""
    return kept_from_counts(counts_per_key_and_file(rows, key, file), key, file)


def inserted_from_counts(per_file: DataFrame, key: str, file: str = "filename",
                         out: str = "rows_inserted") -> DataFrame:
    """Per file, from ``(key, file, copies)``: rows an ordered load inserts."""
    return kept_from_counts(per_file, key, file).groupBy(file).agg(F.sum("copies").alias(out))


def inserted_per_file(rows: DataFrame, key: str, file: str = "filename", out: str = "rows_inserted") -> DataFrame:
    """Per file: how many of its rows an ordered load inserts."""
    return inserted_from_counts(counts_per_key_and_file(rows, key, file), key, file, out)
