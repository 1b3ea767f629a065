"""Exact top-k search by inner product, pruned with segment statistics at several resolutions.

A vector is cut into segments; each keeps its mean and its deviation (the root
of the summed squares around the mean).  For two vectors, the squared distance
is at least the sum over segments of ``L * (mean - mean')**2 + (dev - dev')**2``,
which gives an upper bound on their inner product once their norms are known.
Few long segments are compared first, then more and shorter ones; the exact
product is computed only for pairs that no resolution could rule out.

Queries are dealt into blocks and all vectors into shards; every (block,
shard) pair is one task of bounded size, which returns its best ``k`` per
query, and a last step merges the shards.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope.llm.vectors import whole_part
from payscope.sources.tables import read_table

SEGMENTS = (4, 16, 32)
QUERY_BLOCK = 16_384
SHARD_ROWS = 1 << 20
_QUERIES, _ROWS = 256, 4096


def segment_statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Means (times the root of the segment length) and deviations, side by side, for each row.

    The last segments are padded with zeros on both sides of a product, which
    leaves the inner product as it is.
    """
    length = math.ceil(x.shape[1] / segments)
    padded = np.zeros((len(x), length * segments))
    padded[:, : x.shape[1]] = x
    parts = padded.reshape(len(x), segments, length)
    mean = parts.mean(axis=2)
    deviation = np.sqrt(((parts - mean[:, :, None]) ** 2).sum(axis=2))
    return np.hstack([mean * math.sqrt(length), deviation])


def products(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``a[i] @ b[j]`` for each pair, as one matrix product where most pairs are wanted."""
    if len(i) * 16 > len(a) * len(b):
        return (a @ b.T)[i, j]
    return np.einsum("ij,ij->i", a[i], b[j])


def rule_out(possible: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> None:
    """Clear the pairs in ``possible`` whose bound ``a[i] @ b[j]`` lies below the limit of ``i``.

    The bounds are floating point; one unit of slack keeps them above any integer product.  While many
    pairs are left, one matrix product bounds them all; listing them would take longer than the products.
    """
    if np.count_nonzero(possible) * 16 > possible.size:
        bound = a @ b.T
        bound *= 1 + 1e-9
        possible &= bound >= limit[:, None] - 1
    else:
        i, j = np.nonzero(possible)
        out = np.einsum("ij,ij->i", a[i], b[j]) * (1 + 1e-9) < limit[i] - 1
        possible[i[out], j[out]] = False


def keep_best(possible: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray, k: int) -> None:
    """Clear the pairs in ``possible`` that can't be among the ``k`` largest products of their row of ``a``.

    The vectors must be short enough for exact products.  Equal products stay.
    """
    if np.count_nonzero(possible) * 16 <= possible.size:
        return
    score = np.where(possible, a @ b.T, -np.inf)
    least = limit
    if k < score.shape[1] and np.count_nonzero(score >= limit[:, None]) > 4 * k * len(a):
        least = np.maximum(limit, np.partition(score, -k, axis=1)[:, -k])
    possible &= score >= least[:, None]


def whole_products(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Exact products of vectors of whole numbers; one beyond a long becomes its limit.

    Floating point is exact below 2**53, which the norms tell; the few larger pairs are multiplied as Python integers.
    """
    score = products(a, b, i, j)
    large = np.linalg.norm(a, axis=1)[i] * np.linalg.norm(b, axis=1)[j] >= 2.0**53
    exact = np.where(large, 0, score).astype(np.int64)
    for k in np.flatnonzero(large):
        total = sum(int(p) * int(q) for p, q in zip(a[i[k]], b[j[k]], strict=True))
        exact[k] = min(max(total, 1 - 2**63), 2**63 - 1)
    return exact


def best_matches(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` rows with the largest inner product for each query, as (query index, id, score).

    The vectors hold integers as doubles; a row with the query's own id is left out; ties go to the
    smaller id.
    """
    order = np.argsort(-(rows**2).sum(axis=1), kind="stable")  # large products early make sharp limits
    ids, rows = ids[order], rows[order]
    of_rows = [segment_statistics(rows, s) for s in SEGMENTS]
    exact = not len(rows) or not len(queries) or np.linalg.norm(rows, axis=1).max() * np.linalg.norm(queries, axis=1).max() < 2.0**53
    found = [tuple(np.empty(0, np.int64) for _ in range(3))]
    for a in range(0, len(queries), _QUERIES):
        q, own = queries[a : a + _QUERIES], query_ids[a : a + _QUERIES]
        of_queries = [segment_statistics(q, s) for s in SEGMENTS]
        limit = np.full(len(q), -np.inf)
        best = tuple(np.empty(0, np.int64) for _ in range(3))
        for b in range(0, len(rows), _ROWS):
            possible = own[:, None] != ids[b : b + _ROWS]
            for of_query, of_row in zip(of_queries, of_rows, strict=True):
                rule_out(possible, of_query, of_row[b : b + _ROWS], limit)
            if exact:
                keep_best(possible, q, rows[b : b + _ROWS], limit, k)
            i, j = np.nonzero(possible)
            score = whole_products(q, rows[b : b + _ROWS], i, j)
            keep = score >= limit[i]
            i, new, score = (np.concatenate(x) for x in zip(best, (i[keep], ids[b + j[keep]], score[keep]), strict=True))
            sort = np.lexsort((new, -score, i))
            i, new, score = i[sort], new[sort], score[sort]
            place = np.arange(len(i)) - np.searchsorted(i, i)
            full = place == k - 1
            limit[i[full]] = score[full]
            best = i[place < k], new[place < k], score[place < k]
        found.append((best[0] + a, best[1], best[2]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def top_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query row.

    ``vectors`` has ``vec_id`` and ``vector`` (arrays of whole numbers of one
    length, as doubles); ``is_query`` is a condition on them.  Rows with a null id or vector
    take no part; rows that repeat an id count once each as candidates, and once
    as a query.  Returns query_id, rank, vec_id, score.
    """
    rows = vectors.select("vec_id", "vector", is_query.alias("asks")).dropna(subset=["vec_id", "vector"])
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks = max(1, math.ceil(asking / QUERY_BLOCK))
    width = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = max(1, math.ceil(total / SHARD_ROWS), min(math.ceil(width / blocks), math.ceil(total / _ROWS)))
    queries = rows.filter("asks").dropDuplicates(["vec_id"])
    asked = queries.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        "vec_id", "vector", F.lit(True).alias("asks"),
    )
    searched = rows.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), F.pmod(F.hash("vec_id"), F.lit(shards)).alias("shard"),
        "vec_id", "vector", F.lit(False).alias("asks"),
    )

    def search(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        flat = table["vector"].combine_chunks()
        x = flat.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(ids), -1)
        asks = table["asks"].to_numpy()
        i, found, score = best_matches(ids[asks], x[asks], ids[~asks], x[~asks], k)
        return pa.table({"query_id": ids[asks][i], "vec_id": found, "score": score})

    part = asked.union(searched).groupBy("block", "shard").applyInArrow(search, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return part.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the largest integer inner product.

    Components become ``floor(64 * x)``.  A vector that is null or holds a null
    or non-finite component takes no part.
    """
    rows = read_table(spark, data_dir, "embeddings")
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = rows.filter(whole).select("vec_id", F.transform("embedding", lambda x: whole_part(F.lit(64.0) * x.cast("double"))).alias("vector"))
    return top_products(vectors, F.col("vec_id") % 20 == 0)
