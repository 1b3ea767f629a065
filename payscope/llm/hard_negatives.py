"""Hard negatives: for an anchor and each of its positives, the best-scoring rows of other labels within a window of scores.

Every row keeps its norm and its angles to a few reference directions.  By
the triangle inequality, the angle between two vectors lies between the
difference and the sum of their angles to any reference; its cosine times both
norms bounds their inner product.  Rows are sorted by their angle to the
nearest reference and cut into runs, and a run is scored only for the anchors
whose window of wanted scores overlaps the run's bounds.  Bounds are widened
by more than rounding can move them; scores are exact integers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope.llm.vectors import QUERY_BLOCK, SHARD_ROWS, hashed_sample, matrix, parts, search_in_blocks, whole, whole_part
from payscope.session import materialize
from payscope.sources.tables import read_table

REFERENCES = 16
SAMPLE = 2048
_RUN = 512
_LONG = 2**63 - 1


def reference_directions(x: np.ndarray, count: int) -> np.ndarray:
    """Unit vectors far apart: each next one has the largest angle to its nearest predecessor."""
    x = x[np.abs(x).max(axis=1) > 0] if len(x) else x
    if not len(x):
        return np.empty((0, x.shape[1]))
    unit = x / np.abs(x).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    picked = [0]
    nearest = unit @ unit[0]
    while len(picked) < min(count, len(unit)):
        picked.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, unit @ unit[picked[-1]])
    return unit[picked]


def angles(x: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's norm and its angles to the references; a zero vector is at right angles to all."""
    largest = np.maximum(np.abs(x).max(axis=1, initial=0), 1e-300)[:, None]
    length = np.linalg.norm(x / largest, axis=1)
    cosine = (x / largest) @ references.T / np.maximum(length, 1e-300)[:, None]
    return length * largest[:, 0], np.arccos(np.clip(cosine, -1, 1))


def score_bounds(norm: np.ndarray, angle: np.ndarray, norms: tuple[float, float], low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest possible inner product of each anchor with any row of a run.

    The run's norms lie within ``norms``, its angles to the references between ``low`` and ``high``.
    """
    closest = np.maximum(np.maximum(angle - high, low - angle), 0).max(axis=1, initial=0)
    total = np.where(np.pi - angle < low, 2 * np.pi - angle - low, np.minimum(angle + high, np.pi))
    farthest = total.min(axis=1, initial=np.pi)
    most, least = np.cos(closest), np.cos(farthest)
    slack = norm * norms[1] * 1e-6 + 1
    least = norm * np.where(least < 0, norms[1], norms[0]) * least - slack
    most = norm * np.where(most > 0, norms[1], norms[0]) * most + slack
    return np.clip(least, -_LONG, _LONG), np.clip(most, -_LONG, _LONG)


def products(a: np.ndarray, b: np.ndarray, largest: float) -> np.ndarray:
    """Exact inner products of whole numbers; those beyond a long become its limit.

    ``largest`` bounds them: below 2**53 a floating-point product is exact.
    """
    if largest < 2**53:
        return (a @ b.T).astype(np.int64)
    a, b = (np.array([[int(v) for v in row] for row in m], object).reshape(m.shape) for m in (a, b))
    return np.clip(a @ b.T, -_LONG, _LONG).astype(np.int64)


def best_in_windows(
    anchors: dict[str, np.ndarray], asks: dict[str, np.ndarray], rows: dict[str, np.ndarray], k: int, same_label: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each ask, the ``k`` best rows with a score from ``low`` to ``high``: (ask, row id, score).

    ``anchors`` and ``rows`` have id, label, x, norm and angle; ``asks`` has anchor (an index), low and high.
    Rows of the anchor's own label are scored if ``same_label``, else those of the others.  An anchor's own row is left out.
    """
    near = rows["angle"].argmin(axis=1) if rows["angle"].shape[1] else np.zeros(len(rows["id"]), int)
    order = np.lexsort((rows["angle"].min(axis=1, initial=np.pi), near))
    limit = asks["low"].copy()
    best = tuple(np.empty(0, np.int64) for _ in range(3))
    for at in range(0, len(order), _RUN):
        run = {name: values[order[at : at + _RUN]] for name, values in rows.items()}
        norms = run["norm"].min(), run["norm"].max()
        least, most = score_bounds(anchors["norm"], anchors["angle"], norms, run["angle"].min(axis=0), run["angle"].max(axis=0))
        overlaps = np.flatnonzero((most[asks["anchor"]] >= limit) & (least[asks["anchor"]] <= asks["high"]))
        if not len(overlaps):
            continue
        used, which = np.unique(asks["anchor"][overlaps], return_inverse=True)
        score = products(anchors["x"][used], run["x"], anchors["norm"][used].max() * norms[1])
        fits = (anchors["label"][used, None] == run["label"]) == same_label
        fits &= anchors["id"][used, None] != run["id"]
        i, j = np.nonzero(fits[which] & (score[which] >= limit[overlaps, None]) & (score[which] <= asks["high"][overlaps, None]))
        new = overlaps[i], run["id"][j], score[which[i], j]
        ask, found, value = (np.concatenate(pair) for pair in zip(best, new, strict=True))
        sort = np.lexsort((found, ~value, ask))
        ask, found, value = ask[sort], found[sort], value[sort]
        place = np.arange(len(ask)) - np.searchsorted(ask, ask)
        limit[ask[place == k - 1]] = value[place == k - 1]
        best = ask[place < k], found[place < k], value[place < k]
    return best


def columns(table: pa.Table) -> dict[str, np.ndarray]:
    return {
        "id": table["vec_id"].to_numpy(), "label": table["label"].to_numpy(), "norm": table["norm"].to_numpy(),
        "x": matrix(table["vector"]), "angle": matrix(table["angle"]),
    }


def with_angles(rows: DataFrame, references: int) -> DataFrame:
    """Add each row's ``norm`` and ``angle``, measured against directions from a bounded sample."""
    sample = hashed_sample(rows, "vec_id", SAMPLE).orderBy("vec_id", "vector").select("vector").toArrow()
    directions = reference_directions(matrix(sample["vector"]), references)

    def measure(batches):
        for batch in batches:
            norm, angle = angles(matrix(batch["vector"]), directions) if batch.num_rows else (np.empty(0), np.empty((0, 0)))
            listed = pa.ListArray.from_arrays(np.arange(len(norm) + 1, dtype=np.int32) * angle.shape[1], angle.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(norm), listed], [*batch.schema.names, "norm", "angle"])

    return rows.mapInArrow(measure, "vec_id long, label long, vector array<double>, norm double, angle array<double>")


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, references: int = REFERENCES
) -> DataFrame:
    """Mine negatives for the best positives of each anchor.

    ``vectors`` has ``vec_id``, ``label`` (a whole number) and ``vector``, arrays of whole
    numbers of one length, held as doubles; other columns are ignored.  Scores are inner products with the anchor.
    An anchor's positives are its ``positives`` best other rows of the same
    label.  For each, the ``negatives`` best rows of other labels are returned whose
    score lies between ``low`` and ``high`` per cent of the positive's score.  Ties go to the smaller id.

    Rows with a null id, label or vector, or an empty vector or one with a null or non-finite component, take no part.  Rows that repeat an id each
    count as candidates; as an anchor, the smallest by label and vector counts.  Scores beyond a long count as its limit.
    An anchor without positives, or a positive without negatives, gives no row, nor does an empty table.

    Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & whole("vector")
    rows = vectors.filter(usable).select("vec_id", F.col("label").cast("long").alias("label"), F.col("vector").cast("array<double>").alias("vector"))
    rows = materialize(with_angles(rows, references))
    total = rows.count()
    first = F.min(F.struct("label", "vector", "norm", "angle")).alias("first")
    anchors = materialize(rows.filter(is_anchor).groupBy("vec_id").agg(first).select("vec_id", "first.*"))
    blocks, shards = parts(anchors.count(), QUERY_BLOCK), parts(total, SHARD_ROWS)

    def positive(asked: pa.Table, searched: pa.Table) -> pa.Table:
        empty = pa.table({"anchor_id": pa.array([], pa.int64()), "positive_id": pa.array([], pa.int64()), "positive_score": pa.array([], pa.int64())})
        if not asked.num_rows or not searched.num_rows:
            return empty
        mine = columns(asked)
        every = len(mine["id"])
        asks = {"anchor": np.arange(every), "low": np.full(every, -_LONG), "high": np.full(every, _LONG)}
        i, found, score = best_in_windows(mine, asks, columns(searched), positives, same_label=True)
        return pa.table({"anchor_id": mine["id"][i], "positive_id": found, "positive_score": score})

    schema = "anchor_id long, positive_id long, positive_score long"
    pairs = search_in_blocks(anchors, rows, ["label"], blocks, shards, positive, schema)
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    pairs = pairs.withColumn("place", place).filter(F.col("place") <= positives)
    wanted = pairs.groupBy(F.col("anchor_id").alias("vec_id")).agg(  # at most ``positives`` in each list
        F.sort_array(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("wanted")
    )
    asking = anchors.join(wanted, "vec_id").withColumns({"positive_id": F.col("wanted.positive_id"), "positive_score": F.col("wanted.positive_score")}).drop("wanted")

    def negative(asked: pa.Table, searched: pa.Table) -> pa.Table:
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        if not asked.num_rows or not searched.num_rows:
            return pa.table({name: pa.array([], pa.int64()) for name in names})
        mine = columns(asked)
        listed = asked["positive_score"].combine_chunks()
        score, ids = listed.flatten().to_numpy(), asked["positive_id"].combine_chunks().flatten().to_numpy()
        asks = {"anchor": listed.value_parent_indices().to_numpy().astype(np.int64), "low": -share(-score, low), "high": share(score, high)}
        i, found, value = best_in_windows(mine, asks, columns(searched), negatives, same_label=False)
        return pa.table(dict(zip(names, (mine["id"][asks["anchor"][i]], ids[i], score[i], found, value), strict=True)))

    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = search_in_blocks(asking, rows, [], blocks, shards, negative, schema)
    place = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    found = found.withColumn("rank", place).filter(F.col("rank") <= negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def share(score: np.ndarray, per_cent: int) -> np.ndarray:
    """``floor(score * per_cent / 100)`` without leaving the range of a long."""
    return score // 100 * per_cent + score % 100 * per_cent // 100


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding.

    Components become ``floor(256 * x)``.  The label of every seventh row is moved on by one, modulo 10, first,
    so that known wrong labels take part as a miner would meet them.
    """
    rows = read_table(spark, data_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vector = F.transform("embedding", lambda x: whole_part(F.lit(256.0) * x.cast("double")))
    return hard_negatives(rows.select("vec_id", label.alias("label"), vector.alias("vector")), F.col("vec_id") % 100 == 0)
