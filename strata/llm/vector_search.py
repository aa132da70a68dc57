"""Exact top-k search by inner product over integer vectors.

Queries and candidates are dealt into blocks of bounded size, and each pair
of blocks is one task's work. Inside a pair the candidates lie in vertical
layout (one row per dimension). Scores are accumulated one block of
dimensions at a time; the mass a vector has left in the dimensions to come
bounds what its score can still gain or lose, so candidates that can no
longer reach the k-th best are compacted away before the next block.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE = 16  # dimensions accumulated between two rounds of pruning


def quantize(column: str, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component, in double precision.

    Null when the vector is null or holds a null or non-finite component.
    """
    v = F.col(column)
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(v, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _tail_norms(m: np.ndarray, cuts: list[int]) -> np.ndarray:
    """Euclidean norm of every column over the dimensions from each cut on."""
    squares = m.astype(np.float64) ** 2
    return np.sqrt(np.array([squares[c:].sum(axis=0) for c in cuts]))


def _distinct(ids: np.ndarray, m: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One column per id, the smallest vector of those that share it; ids ascending."""
    order = np.lexsort((*m[::-1], ids))
    ids, m = ids[order], m[:, order]
    first = np.r_[True, ids[1:] != ids[:-1]]
    return ids[first], np.ascontiguousarray(m[:, first])


def search_block(q_ids, queries, ids, candidates, k: int):
    """Each query's k best candidates other than itself, ties to smaller ids.

    ``queries`` and ``candidates`` hold one vector per column.
    Returns arrays of query ids, candidate ids and scores.
    """
    q_ids, queries = _distinct(q_ids, queries)
    ids, candidates = _distinct(ids, candidates)
    dims = len(candidates)
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * max(dims, 1)
    if largest < 2**53:  # sums of products are then exact in doubles
        queries, candidates = queries.astype(np.float64), candidates.astype(np.float64)
    cuts = [*range(SLICE, dims, SLICE), dims]
    rest_q, rest_c = _tail_norms(queries, cuts), _tail_norms(candidates, cuts)
    first = queries[: cuts[0]].T @ candidates[: cuts[0]]
    found = []
    for i, own in enumerate(q_ids):
        alive = np.flatnonzero(ids != own)
        score = first[i, alive]
        for j, cut in enumerate(cuts):
            if j:
                score = score + queries[cuts[j - 1] : cut, i] @ candidates[cuts[j - 1] : cut, alive]
            if cut < dims and len(alive) > k:
                reach = rest_q[j, i] * rest_c[j, alive] * (1 + 1e-9) + 1e-6
                floor = np.partition(score - reach, len(alive) - k)[len(alive) - k]
                keep = score + reach >= floor
                alive, score = alive[keep], score[keep]
        best = np.lexsort((ids[alive], -score))[:k]
        found.append((np.full(len(best), own), ids[alive[best]], score[best].astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else ([], [], [])


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, query_rows: int = 2048, block_rows: int = 16384) -> DataFrame:
    """The k highest inner products of each query with all other vectors.

    ``vectors`` has ``vec_id`` (long) and ``vector`` (array of long);
    ``is_query`` marks the queries. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; ties go to the smaller id, and a query with
    fewer than k other vectors gets them all.

    Rows with a null id or a null vector take no part. Vectors are compared
    with those of the same length only. Of rows that repeat an id, the one
    with the smallest vector counts. An empty table gives no rows.

    A task holds about ``query_rows`` queries and ``block_rows`` candidates,
    whatever the table's size; equal vectors are spread by their ids.
    """
    v = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).select(
        "vec_id", "vector", F.size("vector").alias("dims"), F.coalesce(is_query, F.lit(False)).alias("is_query")
    )
    rows, queries = v.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    across, down = max(1, math.ceil(rows / block_rows)), max(1, math.ceil(queries / query_rows))
    of = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    q = v.where("is_query").select("vec_id", "vector", "dims", of(down, 1).alias("down"), each(across).alias("across"))
    c = v.select("vec_id", "vector", "dims", of(across, 2).alias("across"), each(down).alias("down"))

    def pair(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        columns = lambda f: np.array(f["vector"].tolist(), np.int64).reshape(len(f), -1).T
        found = search_block(left["vec_id"].to_numpy(), columns(left), right["vec_id"].to_numpy(), columns(right), k)
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found)), dtype="int64")

    cell = ["down", "across", "dims"]
    best = q.groupBy(*cell).cogroup(c.groupBy(*cell)).applyInPandas(pair, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, root: str) -> DataFrame:
    """For every 50th embedding, the five others with the highest inner product."""
    table = spark.read.parquet(f"{root}/embeddings.parquet")
    vectors = table.select("vec_id", quantize("embedding").alias("vector"))
    return top_k(vectors, F.col("vec_id") % 50 == 0)
