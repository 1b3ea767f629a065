"""Whitening of embeddings: uncorrelated components of unit variance.

Equal vectors are grouped first.  The covariance is fitted to the distinct
vectors, each weighing one or as much as it has copies, and is centred before
it is multiplied, so that a large common offset costs no precision.  Every
distinct vector is whitened once, and the rows get their results by a join.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.vectors import matrix, whole
from payscope.session import materialize
from payscope.sources.tables import read_table

#: Vectors with more than one row in so many are joined by broadcast: there are fewer of them than this.
HOT_SHARE = 1000
_LONG = 2**63 - 1


def column_sums(distinct: DataFrame) -> tuple[int, list[int]]:
    """The total weight and each component's exact weighted sum.

    Values are summed in pieces of 21 bits, which cannot overflow a long for
    any number of rows that a table may hold.
    """
    bits = 21

    def add(batches):
        for batch in batches:
            x, w = matrix(batch["x"]), batch["weight"].to_numpy()
            pieces = (x & (1 << bits) - 1, x >> bits & (1 << bits) - 1, x >> 2 * bits)
            sums = [(piece * w[:, None]).sum(axis=0) for piece in pieces]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(x.shape[1], dtype=np.int32)), *map(pa.array, sums)], ["cell", "a", "b", "c"])

    pieces = distinct.select("x", "weight").mapInArrow(add, "cell int, a long, b long, c long")
    sums = pieces.groupBy("cell").agg(*[F.sum(F.col(c).cast("decimal(38,0)")) for c in "abc"]).collect()
    total = distinct.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0]
    return total, [int(a) + (int(b) << bits) + (int(c) << 2 * bits) for _, a, b, c in sorted(sums)]


def centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``x - sums / n``, rounded once: the whole part of each mean is taken off as integers."""
    whole_part = np.array([s // n for s in sums], np.int64)
    rest = np.array([s % n / n for s in sums])
    return (x - whole_part).astype(float) - rest


def deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """The exact sum over components of ``(n * x - sum) ** 2``; None where a long cannot hold it."""
    apart = x - np.array([s // n for s in sums], np.int64)
    rest = [s % n for s in sums]
    if len(x) and (int(np.abs(apart).max()) + 1) ** 2 * n**2 * x.shape[1] <= _LONG:
        return ((apart * n - np.array(rest, np.int64)) ** 2).sum(axis=1).tolist()
    found = (sum((n * a - r) ** 2 for a, r in zip(row, rest, strict=True)) for row in apart.tolist())
    return [d if d <= _LONG else None for d in found]


def scatter(distinct: DataFrame, column: str, centre) -> np.ndarray:
    """The weighted sum of ``c.T @ c`` over all rows, with ``c = centre(vector)``."""

    def multiply(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                c = centre(matrix(batch[column]))
                part = (c * batch["weight"].to_numpy()[:, None]).T @ c
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size, dtype=np.int32), "value": total.ravel()})

    cells = distinct.select(column, "weight").mapInArrow(multiply, "cell int, value double")
    found = np.array([row[1] for row in sorted(cells.groupBy("cell").agg(F.sum("value")).collect())])
    return found.reshape(int(len(found) ** 0.5), -1)


def principal_axes(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first unit eigenvectors as columns, with their eigenvalues and shares of all variance.

    Components without variance are left out: they cannot be scaled to one.
    """
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    varies = values > np.trace(covariance) * 1e-12
    values, axes = values[varies], axes[:, varies]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])])
    return axes, values, values / np.trace(covariance)


def whiten(vectors: DataFrame, components: int = 16, by_copies: bool = False) -> DataFrame:
    """Whitened components of each row, fitted to the distinct vectors.

    ``vectors`` has ``vec_id`` and ``x``, arrays of longs of one length and
    below 2**62; other columns are ignored.  Rows with a null ``x`` take no part; rows
    that repeat an id or have a null one each get their own result.  With ``by_copies`` a vector
    weighs as much as it has rows, else one.

    Returns a row for each input row and component, numbered from 1 by falling
    variance: vec_id, component, n (the total weight), deviation (the squared
    distance from the mean, times n squared; null beyond a long), whitened,
    explained (the component's share of all variance) and identity_error (how
    far the covariance of ``whitened`` strays from the identity).  Components without
    variance are left out, so equal vectors only, or no rows, give no result.
    """
    rows = vectors.select("vec_id", "x").filter(F.col("x").isNotNull())
    weight = F.col("copies") if by_copies else F.lit(1).cast("long")
    distinct = materialize(rows.groupBy("x").agg(F.count("*").alias("copies")).withColumn("weight", weight))
    schema = "vec_id {}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    schema = schema.format(vectors.schema["vec_id"].dataType.simpleString())
    n, sums = column_sums(distinct)
    if not n:
        return rows.sparkSession.createDataFrame([], schema)
    centre = functools.partial(centred, n=n, sums=sums)
    axes, variances, shares = principal_axes(scatter(distinct, "x", centre) / n, components)
    if not len(variances):
        return rows.sparkSession.createDataFrame([], schema)
    scaled = axes / np.sqrt(variances)

    def project(batches):
        for batch in batches:
            x = matrix(batch["x"])
            flat = (centre(x) @ scaled).ravel() if len(x) else np.empty(0)
            whitened = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * scaled.shape[1], flat)
            columns = [batch["x"], batch["copies"], batch["weight"], pa.array(deviations(x, n, sums), pa.int64()), whitened]
            yield pa.RecordBatch.from_arrays(columns, ["x", "copies", "weight", "deviation", "whitened"])

    done = materialize(distinct.mapInArrow(project, "x array<long>, copies long, weight long, deviation long, whitened array<double>"))
    error = float(np.abs(scatter(done, "whitened", lambda z: z) / n - np.eye(len(variances))).max())
    return joined_back(rows, done).select(
        "vec_id", F.posexplode("whitened").alias("at", "whitened"), "deviation"
    ).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, shares.tolist()))[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"),
    )


def joined_back(rows: DataFrame, done: DataFrame) -> DataFrame:
    """Each row with the result of its vector.

    A vector held by more than one row in ``HOT_SHARE`` is joined by broadcast,
    where fewer than ``HOT_SHARE`` can be; the rest by a shuffle, in which no
    key is crowded.
    """
    wanted = done.select("x", "deviation", "whitened", "copies")
    limit = done.agg(F.sum("copies")).first()[0] // HOT_SHARE
    hot = wanted.filter(F.col("copies") > max(limit, 1)).drop("copies")
    rare = wanted.filter(F.col("copies") <= max(limit, 1)).drop("copies")
    if hot.isEmpty():
        return rows.join(rare, "x")
    crowded = rows.join(F.broadcast(hot), "x")
    return crowded.unionByName(rows.join(F.broadcast(hot.select("x")), "x", "left_anti").join(rare, "x"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's 16 whitened components, fitted to the distinct vectors ``floor(64 * c) + 1000000``.

    A vector that is null, or holds a null or non-finite component or one too large for a long, takes no part.
    """
    rows = read_table(spark, data_dir, "embeddings")
    fits = F.forall("embedding", lambda c: F.abs(c.cast("double")) < 2.0**55)
    x = F.transform("embedding", lambda c: F.floor(F.lit(64.0) * c.cast("double")) + F.lit(1_000_000).cast("long"))
    return whiten(rows.filter(whole("embedding") & fits).select("vec_id", x.alias("x")))
