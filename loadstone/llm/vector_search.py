"""Exact top-k search by inner product with the threshold algorithm.

Vectors are cut into blocks, and each block keeps one list per dimension,
sorted by that component. The queries of a chunk walk all lists of a block in
step from both ends and score every vector they meet. A query stops as soon as
its bound, the best score that any unseen vector could still have, is below
its k-th result. Each task holds one block of vectors and one chunk of the
stated queries; a last ranking merges the k best of every block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadstone.sources.tables import read_table
from loadstone.workspace import ship_package

BLOCK_VECTORS = 8192
QUERY_CHUNK = 1024
FIRST_STEP = 32
"""Entries read of each list before the bound is first tested; doubles after."""


def _matrix(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors, short ones filled with zeros."""
    table = table.sort_by("id")
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(lengths), width), dtype=np.int64)
    matrix[np.arange(width) < lengths[:, None]] = values
    return table["id"].to_numpy(), matrix


def threshold_top_k(vectors: np.ndarray, queries: np.ndarray, k: int) -> list[np.ndarray]:
    """Per query, the places of its ``k`` best rows of ``vectors``, ties to the
    smaller place. Scores must stay below 2^48 in size."""
    n, width = vectors.shape
    if not n or not width:
        return [np.arange(min(k, n))] * len(queries)
    lists, dims = np.argsort(vectors, axis=0, kind="stable"), np.arange(width)
    # Whole numbers of this size are exact in double precision.
    exact, asked = vectors.astype(float), queries.astype(float)
    bits = int(n).bit_length()
    # A result is one number: its score, then its place from the end.
    best = np.full((len(queries), k), np.iinfo(np.int64).min)
    waiting, unseen = np.arange(len(queries)), np.ones(n, dtype=bool)
    depth, step = 0, FIRST_STEP
    while len(waiting) and unseen.any():
        upto = min(depth + step, n)
        met = np.zeros(n, dtype=bool)
        met[lists[depth:upto]] = met[lists[n - upto:n - depth]] = True
        new = np.flatnonzero(met & unseen)
        unseen[new] = False
        scores = (asked[waiting] @ exact[new].T).astype(np.int64)
        found = np.concatenate((best[waiting], (scores << bits) + (n - 1 - new)), axis=1)
        best[waiting] = found = np.partition(found, -k, axis=1)[:, -k:]
        low, high = exact[lists[upto - 1], dims], exact[lists[n - upto], dims]
        bound = np.maximum(asked[waiting] * low, asked[waiting] * high).sum(axis=1)
        waiting = waiting[(found.min(axis=1) >> bits) <= bound]
        depth, step = upto, step * 2
    best = -np.sort(-best, axis=1)
    return [n - 1 - (row[row != np.iinfo(np.int64).min] & ((1 << bits) - 1)) for row in best]


def _search(k: int, width: int):
    def search(key: tuple[pa.Scalar, ...], vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if vectors.num_rows and queries.num_rows:
            ids, matrix = _matrix(vectors, width)
            query_ids, asked = _matrix(queries, width)
            # One more than k, since a query may find itself.
            for query_id, query, best in zip(query_ids, asked, threshold_top_k(matrix, asked, k + 1)):
                best = best[ids[best] != query_id][:k]
                found.append((np.full(len(best), query_id), ids[best], matrix[best] @ query))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns))))

    return search


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query row.

    ``vectors`` has ``id`` (long) and ``vector`` (array of long);
    ``is_query`` picks the queries among its rows, and a row is no result of
    its own query. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller id. Rows with a null id or vector take no
    part, and shorter vectors count as filled up with zeros. Rows that repeat an
    id count once, with the smallest of their vectors where these differ.
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.select("id", "vector", is_query.alias("asks")).filter(
        "id is not null and vector is not null").groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks"))
    total, asking, width = vectors.agg(
        F.count("*"), F.count_if("asks"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    blocks, chunks = total // BLOCK_VECTORS + 1, asking // QUERY_CHUNK + 1

    def spread(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    rows = vectors.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
                          spread(chunks).alias("chunk"))
    queries = vectors.filter("asks").select(
        "id", "vector", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(chunks)).cast("int").alias("chunk"),
        spread(blocks).alias("block"))
    best = rows.groupBy("block", "chunk").cogroup(queries.groupBy("block", "chunk")).applyInArrow(
        _search(k, width), "query_id long, vec_id long, score long")
    ranked = best.withColumn("rank", F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others, on
    components scaled by 64 and rounded down."""
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("long"))
    return exact_top_k(rows.filter(finite).select(F.col("vec_id").cast("long").alias("id"), whole.alias("vector")),
                       F.col("id") % 20 == 0)
