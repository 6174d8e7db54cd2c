"""Hard negatives for contrastive training, by packed exact inner products.

Vectors are compared in blocks. Within a block, the components of several
candidates share one wide integer: each is shifted to be non-negative and gets
a field wide enough for a whole inner product. One multiplication with an
anchor's component then serves all candidates of a pack, and the summed fields
are cut apart into exact scores. A first pass finds each anchor's positives, a
second one the best negatives inside the score range that each positive sets.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadstone.sources.tables import read_table
from loadstone.workspace import ship_package, stored

BLOCK = 8192
"""Candidates, and anchors, that one task compares."""
SLICE = 512
"""Anchors scored at a time."""
EXACT_BITS = 53
"""Whole numbers of this size are exact as doubles, whose products are fast."""
POSITIVES = 5
NEGATIVES = 10


class Packing(NamedTuple):
    """How candidates share wide integers: ``per`` fields of ``bits`` bits."""

    least: int
    bits: int
    per: int


def packing(least: int, most: int, width: int) -> Packing:
    """Fields for inner products of vectors with components in a given range."""
    bits = max(1, (width * (most - least) ** 2).bit_length())
    return Packing(least, bits, EXACT_BITS // bits if bits <= EXACT_BITS else 8)


def pack_candidates(candidates: np.ndarray, how: Packing) -> np.ndarray:
    """One row of wide integers for every ``how.per`` candidates. Fields beyond
    the exact range of doubles are held in integers of any length."""
    n, width = candidates.shape
    number = float if how.bits * how.per <= EXACT_BITS else object
    fields = np.zeros((-(-n // how.per) * how.per, width), dtype=object if number is object else np.int64)
    fields[:n] = candidates.astype(fields.dtype) - how.least
    packs = fields[::how.per].copy()
    for i in range(1, how.per):
        packs += fields[i::how.per] * (1 << (how.bits * i))
    return packs.astype(number)


def packed_scores(anchors: np.ndarray, candidates: np.ndarray, packs: np.ndarray, how: Packing) -> np.ndarray:
    """The exact inner product of each anchor with each candidate."""
    shifted = anchors.astype(packs.dtype) - how.least
    sums = shifted @ packs.T
    if packs.dtype != object:
        sums = sums.astype(np.int64)
    mask = (1 << how.bits) - 1
    fields = np.stack([(sums >> (how.bits * i)) & mask for i in range(how.per)], axis=2)
    products = fields.reshape(len(anchors), -1)[:, :len(candidates)]
    # Take back what the shift of both sides added.
    size, least = anchors.shape[1], how.least
    if packs.dtype == object:
        anchors, candidates = anchors.astype(object), candidates.astype(object)
    added = least * (anchors.sum(axis=1)[:, None] + candidates.sum(axis=1)[None, :]) - size * least * least
    return (products + added).astype(np.int64)


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    """Vectors as rows, short ones filled up with zeros."""
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(lengths), width), dtype=np.int64)
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return matrix


def _best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest allowed scores of each row, equal
    ones by the smaller column."""
    n = scores.shape[1]
    scores = np.where(allowed, scores, np.iinfo(np.int64).min)
    if n > k:
        # Whatever reaches the k-th score stays, so that ties are cut by column.
        limit = np.partition(scores, n - k, axis=1)[:, n - k]
        allowed = allowed & (scores >= limit[:, None])
    rows, columns = np.nonzero(allowed)
    order = np.lexsort((columns, -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < k], columns[place < k]


Search = Callable[[tuple[pa.Scalar, ...], pa.Table, pa.Table], pa.Table]


def _find_positives(how: Packing, width: int, k: int) -> Search:
    def search(key: tuple[pa.Scalar, ...], rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64),) * 3]
        if rows.num_rows and anchors.num_rows:
            rows = rows.sort_by("id")
            ids, labels, matrix = rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows, width)
            packs = pack_candidates(matrix, how)
            for start in range(0, anchors.num_rows, SLICE):
                part = anchors.slice(start, SLICE)
                own = part["id"].to_numpy()
                scores = packed_scores(_matrix(part, width), matrix, packs, how)
                same = (part["label"].to_numpy()[:, None] == labels) & (own[:, None] != ids)
                at, match = _best(scores, same, k)
                found.append((own[at], ids[match], scores[at, match]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), map(np.concatenate, zip(*found)))))

    return search


def _find_negatives(how: Packing, width: int, k: int, least: int, most: int) -> Search:
    def search(key: tuple[pa.Scalar, ...], rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64),) * 5]
        if rows.num_rows and anchors.num_rows:
            rows = rows.sort_by("id")
            ids, labels, matrix = rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows, width)
            packs = pack_candidates(matrix, how)
            for start in range(0, anchors.num_rows, SLICE):
                part = anchors.slice(start, SLICE)
                own, pairs = part["id"].to_numpy(), part["positives"].combine_chunks()
                scores = packed_scores(_matrix(part, width), matrix, packs, how)
                other = part["label"].to_numpy()[:, None] != labels
                at = np.repeat(np.arange(len(own)), pairs.value_lengths().to_numpy())
                positive, limit = (pairs.flatten().field(name).to_numpy() for name in ("positive_id", "positive_score"))
                # The range holds just for positive scores; whole bounds keep it exact.
                low, high = -(-least * limit // 100), most * limit // 100
                for first in range(0, len(at), SLICE):
                    some = slice(first, first + SLICE)
                    mine = scores[at[some]]
                    inside = other[at[some]] & (mine >= low[some, None]) & (mine <= high[some, None])
                    pair, match = _best(mine, inside, k)
                    found.append((own[at[some]][pair], positive[some][pair], ids[match], limit[some][pair],
                                  mine[pair, match]))
        names = "anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"
        return pa.table(dict(zip(names, map(np.concatenate, zip(*found)))))

    return search


def _compare(rows: DataFrame, anchors: DataFrame, blocks: int, chunks: int, search: Search, schema: str) -> DataFrame:
    """``search`` over every block of rows and every chunk of anchors."""
    def copies(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def part(n: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")

    rows = rows.select("*", part(blocks, 1).alias("block"), copies(chunks).alias("chunk"))
    # New names for the anchors' columns, since both sides may come from one table.
    anchors = anchors.select(*(F.col(c).alias(c) for c in anchors.columns),
                             part(chunks, 2).alias("chunk"), copies(blocks).alias("block"))
    return rows.groupBy("block", "chunk").cogroup(anchors.groupBy("block", "chunk")).applyInArrow(search, schema)


def _ranked(found: DataFrame, group: list[str], score: str, match: str, k: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(score), match)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least: int = 30, most: int = 90) -> DataFrame:
    """For each anchor and each of its closest rows of the same label, the
    closest rows of other labels that are not too close.

    ``vectors`` has ``id`` (long), ``label`` and ``vector`` (array of long);
    ``is_anchor`` picks the anchors among its rows. A row is a hard negative if
    its inner product with the anchor is ``least`` to ``most`` percent of the
    positive's. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``; equal scores go
    by the smaller id. Other columns are ignored. Rows with a null id, label or
    vector take no part, shorter vectors count as filled up with zeros, and rows
    that repeat an id count once, with the smallest of their labels and vectors.
    Scores must fit a long.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select("id", F.col("label").cast("long").alias("label"), "vector", is_anchor.alias("asks")).filter(
        "id is not null and label is not null and vector is not null").groupBy("id").agg(
        F.min(F.struct("label", "vector")).alias("row"), F.max("asks").alias("asks")).select("id", "row.*", "asks")
    rows = stored(rows, "vectors")
    total, asking, width, low, high = rows.agg(
        F.count("*"), F.count_if("asks"), F.max(F.size("vector")), F.min(F.array_min("vector")),
        F.max(F.array_max("vector"))).first()
    width = width or 0
    # Filled-up places hold zeros, so zero is always in range.
    how = packing(min(low or 0, 0), max(high or 0, 0), width)
    blocks, chunks = total // BLOCK + 1, asking // BLOCK + 1
    anchors, rows = rows.filter("asks").drop("asks"), rows.drop("asks")

    found = _compare(rows, anchors, blocks, chunks, _find_positives(how, width, positives),
                     "anchor_id long, positive_id long, positive_score long")
    pairs = _ranked(found, ["anchor_id"], "positive_score", "positive_id", positives)
    # Only positive scores leave room for negatives, or a score of zero for zeros.
    pairs = pairs.filter("positive_score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = _compare(rows, anchors.join(pairs, "id"), blocks, chunks,
                     _find_negatives(how, width, negatives, least, most),
                     "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return _ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, on components scaled by 256
    and rounded down. The labels of every seventh row move on by one, as noise."""
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.filter(finite).select(
        F.col("vec_id").cast("long").alias("id"), label.alias("label"), whole.alias("vector")), F.col("id") % 100 == 0)
