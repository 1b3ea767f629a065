"""Vector columns: which vectors can be compared, their rows as NumPy matrices, and searches in blocks."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUERY_BLOCK = 16_384
SHARD_ROWS = 1 << 17


def whole(vector: str) -> Column:
    """True for a non-empty vector without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def whole_part(x: Column) -> Column:
    """``x`` rounded down, as a double; from 2**52 on, every double is whole."""
    return F.when(F.abs(x) < 2.0**52, F.floor(x).cast("double")).otherwise(x)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as one matrix, one row for each list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), len(flat) // max(1, len(column)))


def hashed_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows at most, chosen by a hash of ``key``: the same rows in every run."""
    total = rows.count()
    if total <= size:
        return rows
    return rows.filter(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 32)) < int(size / total * 2**32))


def parts(count: int, size: int) -> int:
    """How many parts of about ``size`` rows ``count`` rows make, one at least."""
    return max(1, math.ceil(count / size))


def search_in_blocks(
    queries: DataFrame, rows: DataFrame, on: Sequence[str], query_blocks: int, row_shards: int,
    search: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
) -> DataFrame:
    """Run ``search(queries, rows)`` for every block of queries and shard of rows that agree in ``on``.

    Both sides have a ``vec_id``, whose hash deals them out, so a crowded value
    of ``on`` is shared between all blocks and shards and no task holds more
    than one of each.
    """
    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    block, shard = (F.pmod(F.xxhash64(F.lit("deal"), "vec_id"), F.lit(n)).cast("int") for n in (query_blocks, row_shards))
    asked = queries.withColumn("block", block).withColumn("shard", every(row_shards))
    rows = rows.select(*[F.col(name).alias(name) for name in rows.columns])  # both sides may stem from one table
    searched = rows.withColumn("shard", shard).withColumn("block", every(query_blocks))
    keys = [*on, "block", "shard"]
    return asked.groupBy(*keys).cogroup(searched.groupBy(*keys)).applyInArrow(search, schema)
