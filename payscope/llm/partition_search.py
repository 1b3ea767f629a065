"""Approximate nearest neighbours with learned partitions.

On a bounded sample, the graph of nearest neighbours is cut into balanced
parts that sever few of its edges.  A small softmax classifier learns these
parts and places every vector in one.  A second one learns in which parts the
neighbours of a vector lie; it routes each query to its most probable parts,
as many as held-out vectors needed to find the wanted share of their
neighbours.  There, all distances are computed exactly.

Clustered data need few parts.  In data without structure neighbours lie
almost anywhere, and most parts are searched.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope.llm.vectors import QUERY_BLOCK, SHARD_ROWS, hashed_sample, matrix, parts, search_in_blocks, whole
from payscope.session import materialize
from payscope.sources.tables import read_table

SAMPLE = 8192
PARTITIONS = 16
RECALL = 0.95
_ROUNDS = 150


def sample_neighbours(x: np.ndarray, k: int) -> np.ndarray:
    """Indices of the ``k`` nearest other rows of each row, in no order."""
    found = []
    squares = (x**2).sum(axis=1)
    for at in range(0, len(x), 1024):
        distance = squares - 2 * x[at : at + 1024] @ x.T
        distance[np.arange(len(distance)), np.arange(at, at + len(distance))] = np.inf
        found.append(np.argpartition(distance, k - 1, axis=1)[:, :k])
    return np.vstack(found)


def halve(members: np.ndarray, neighbours: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut the neighbour graph of ``members`` into two equal halves with few edges between them.

    Members are ordered by the graph's second eigenvector, found by power
    iteration, in which neighbours get similar values; the cut is at the median.
    """
    place = np.full(len(neighbours), -1)
    place[members] = np.arange(len(members))
    a = np.repeat(np.arange(len(members)), neighbours.shape[1])
    b = place[neighbours[members]].ravel()
    a, b = np.r_[a[b >= 0], b[b >= 0]], np.r_[b[b >= 0], a[b >= 0]]
    root = np.sqrt(np.bincount(a, minlength=len(members)) + 1e-9)
    value = np.random.default_rng(len(members)).standard_normal(len(members))
    for _ in range(60):
        value -= root * (value @ root) / (root @ root)
        value += np.bincount(a, (value / root)[b], minlength=len(members)) / root
        value /= np.linalg.norm(value)
    order = np.argsort(value / root, kind="stable")
    return members[order[: len(order) // 2]], members[order[len(order) // 2 :]]


def chances(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The classifier's probability of each part for each row; the last weights are the offsets."""
    score = x @ weights[:-1] + weights[-1]
    score = np.exp(score - score.max(axis=1, keepdims=True))
    return score / score.sum(axis=1, keepdims=True)


def train(x: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Weights of a softmax classifier whose probabilities come close to ``wanted``."""
    weights, speed = np.zeros((x.shape[1] + 1, wanted.shape[1])), 0.0
    ones = np.c_[x, np.ones(len(x))]
    for _ in range(_ROUNDS):
        ahead = weights + 0.9 * speed
        slope = ones.T @ (chances(ahead, x) - wanted) / len(x) + 1e-4 * ahead
        speed = 0.9 * speed - 2.0 * slope
        weights = weights + speed
    return weights


def chosen(probability: np.ndarray, mass: float) -> np.ndarray:
    """Whether each part is searched: the most probable ones, until those before it hold over ``mass``."""
    order = np.argsort(-probability, axis=1, kind="stable")
    falling = np.take_along_axis(probability, order, axis=1)
    found = np.empty_like(order, dtype=bool)
    np.put_along_axis(found, order, np.cumsum(falling, axis=1) - falling <= mass, axis=1)
    return found


def learn_partitions(x: np.ndarray, partitions: int, recall: float, k: int) -> tuple[float, np.ndarray, np.ndarray, float]:
    """Scale of the vectors, weights for placing and for routing, and the mass that reaches ``recall``."""
    scale = 1 / max(float(np.sqrt((x**2).mean())), 1e-300)
    x = x * scale
    if len(x) <= 8 * k or partitions == 1:
        return scale, np.zeros((x.shape[1] + 1, 1)), np.zeros((x.shape[1] + 1, 1)), 1.0
    neighbours = sample_neighbours(x, k)
    pieces = [np.arange(len(x))]
    while len(pieces) < partitions:
        pieces = [half for piece in pieces for half in halve(piece, neighbours)]
    part = np.empty(len(x), int)
    for number, piece in enumerate(pieces):
        part[piece] = number
    one_of = np.eye(len(pieces))
    placing = train(x, (one_of[part] + one_of[part[neighbours]].mean(axis=1)) / 2)
    part = chances(placing, x).argmax(axis=1)
    held = np.arange(len(x)) % 8 == 0
    routing = train(x[~held], one_of[part[neighbours[~held]]].mean(axis=1))
    probability, near = chances(routing, x[held]), part[neighbours[held]]
    masses = np.linspace(0, 1, 201)
    reached = [np.take_along_axis(chosen(probability, m), near, axis=1).mean() >= recall for m in masses]
    return scale, placing, routing, float(masses[np.argmax(reached)]) if any(reached) else 1.0


def nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` rows nearest to each query, as (query index, id, Euclidean distance).

    Quick products rule out rows that are surely farther; what is left is
    measured from the differences.  A row with the query's own id is left out,
    and ties go to the smaller id.  Of equal vectors only the ``k + 1`` smallest ids are compared.
    """
    order = np.argsort(ids, kind="stable")
    ids, rows = ids[order], np.ascontiguousarray(rows[order])
    alike = np.unique(rows.view(np.dtype((np.void, rows.strides[0]))).ravel(), return_inverse=True)[1]
    sort = np.argsort(alike, kind="stable")
    copy = np.arange(len(sort)) - np.searchsorted(alike[sort], alike[sort])
    keep = np.sort(sort[copy <= k])
    ids, rows = ids[keep], rows[keep]
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    squares = (rows**2).sum(axis=1)
    for a in range(0, len(queries), 256):
        q, own = queries[a : a + 256], query_ids[a : a + 256]
        size = (q**2).sum(axis=1)[:, None]
        limit = np.full(len(q), np.inf)
        best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        for b in range(0, len(rows), 4096):
            sum_of_squares = size + squares[b : b + 4096]
            rough = sum_of_squares - 2 * q @ rows[b : b + 4096].T
            rough -= 1e-12 * sum_of_squares  # more than these products can be off
            rough[own[:, None] == ids[b : b + 4096]] = np.inf
            if rough.shape[1] > k:
                near = np.partition(rough + 2e-12 * sum_of_squares, k - 1, axis=1)[:, k - 1]
                bound = np.minimum(limit**2 * (1 + 1e-12), near)
            else:
                bound = limit**2 * (1 + 1e-12)
            i, j = np.nonzero((rough <= bound[:, None]) & (rough < np.inf))
            exact = np.concatenate([np.sqrt(((q[i[s : s + 65536]] - rows[b + j[s : s + 65536]]) ** 2).sum(axis=1)) for s in range(0, len(i), 65536)] or [np.empty(0)])
            i, new, distance = (np.concatenate(pair) for pair in zip(best, (i, ids[b + j], exact), strict=True))
            sort = np.lexsort((new, distance, i))
            i, new, distance = i[sort], new[sort], distance[sort]
            place = np.arange(len(i)) - np.searchsorted(i, i)
            limit[i[place == k - 1]] = distance[place == k - 1]
            best = i[place < k], new[place < k], distance[place < k]
        found.append((best[0] + a, best[1], best[2]))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def fitted(rows: DataFrame, partitions: int, recall: float, k: int, sample: int) -> tuple[float, np.ndarray, np.ndarray, float]:
    """The partition model, learnt in one task from about ``sample`` vectors at most."""

    def learn(batches):
        x = [matrix(batch["vector"]).astype(float) for batch in batches if batch.num_rows]
        if x:
            scale, placing, routing, mass = learn_partitions(np.vstack(x), partitions, recall, k)
            yield pa.RecordBatch.from_pylist([{"scale": scale, "placing": placing.ravel(), "routing": routing.ravel(), "mass": mass, "width": placing.shape[1]}])

    one = hashed_sample(rows, "vec_id", sample).select("vec_id", "vector").repartition(1).sortWithinPartitions("vec_id")
    model = one.mapInArrow(learn, "scale double, placing array<double>, routing array<double>, mass double, width long").first()
    placing, routing = (np.array(weights).reshape(-1, model["width"]) for weights in (model["placing"], model["routing"]))
    return model["scale"], placing, routing, model["mass"]


def near_vectors(
    vectors: DataFrame, is_query: Column, k: int = 10, partitions: int = PARTITIONS, recall: float = RECALL, sample: int = SAMPLE
) -> DataFrame:
    """About the ``k`` nearest other vectors of each query row by Euclidean distance.

    ``vectors`` has ``vec_id`` and ``vector``, arrays of numbers of one length;
    ``is_query`` is a condition on them, and other columns are ignored.  Rows with a null id, or a vector that
    is null, empty, all zeros or holds a null or non-finite component, take no part.  Rows that repeat an
    id count once each as candidates; as a query, the smallest of their vectors counts.
    ``partitions`` (a power of two) parts are learnt from about ``sample`` vectors;
    ``recall`` is the share of true neighbours to be found, as measured on held-out vectors of the sample.

    Returns query_id, rank, vec_id, score (the distance), nearest first and
    ties by smaller id.  An empty table gives no rows.
    """
    some = F.exists("vector", lambda x: x != 0)
    rows = vectors.select("vec_id", "vector", is_query.alias("asks")).filter(F.col("vec_id").isNotNull() & whole("vector") & some)
    schema = "query_id long, vec_id long, score double"
    if rows.isEmpty():
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    scale, placing, routing, mass = fitted(rows, partitions, recall, k, sample)

    def place(batches):
        for batch in batches:
            x = matrix(batch["vector"]).astype(float) * scale
            part = chances(placing, x).argmax(axis=1).astype(np.int32) if len(x) else np.empty(0, np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part)], [*batch.schema.names, "part"])

    def route(batches):
        for batch in batches:
            x = matrix(batch["vector"]).astype(float) * scale
            if len(x):
                i, part = np.nonzero(chosen(chances(routing, x), mass))
                taken = batch.take(pa.array(i))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(part.astype(np.int32))], [*batch.schema.names, "part"])

    kind = vectors.schema["vector"].dataType.simpleString()
    layout = f"vec_id long, vector {kind}, part int"
    queries = rows.filter("asks").groupBy("vec_id").agg(F.min("vector").alias("vector")).mapInArrow(route, layout)
    placed = materialize(rows.select("vec_id", "vector").mapInArrow(place, layout))
    fullest = placed.groupBy("part").count().agg(F.max("count")).first()[0]
    asking = rows.filter("asks").count()

    def search(asked: pa.Table, searched: pa.Table) -> pa.Table:
        if not asked.num_rows or not searched.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        ids = asked["vec_id"].to_numpy()
        i, found, distance = nearest(ids, matrix(asked["vector"]).astype(float), searched["vec_id"].to_numpy(), matrix(searched["vector"]).astype(float), k)
        return pa.table({"query_id": ids[i], "vec_id": found, "score": distance})

    found = search_in_blocks(queries, placed, ["part"], parts(asking, QUERY_BLOCK), parts(fullest, SHARD_ROWS), search, schema)
    place_of = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", place_of).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth embedding, about the ten nearest others by Euclidean distance."""
    rows = read_table(spark, data_dir, "embeddings")
    return near_vectors(rows.select("vec_id", F.col("embedding").alias("vector")), F.col("vec_id") % 100 == 0)
