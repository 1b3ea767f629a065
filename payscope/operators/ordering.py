"""Running totals in a global or per-key order without funnelling rows into one task.

A window such as ``Window.partitionBy(user).orderBy(ts)`` sends every row of a
key to one task, and ``Window.orderBy(ts)`` sends the whole table to one task.
When one key holds a third of all rows that task becomes the job.  This module
computes the same running totals in three balanced steps:

1. Cut the leading order key into *buckets* between its quantiles, so that even
   a key holding every row gets about ``rows_per_bucket`` rows per bucket.
   Equal order keys share a bucket, so bucket order agrees with row order.
2. Total every (key, bucket) with a partial-then-final hash aggregate and take
   exclusive running sums over that small table: one row per bucket.
3. Join those offsets back on (key, bucket) and finish with a window over
   (key, bucket), so the hot key's rows spread over many tasks.

The bucket statistics (count and quantiles of the leading key) are one small
aggregate read on the driver and frozen into the plan as literals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
DEFAULT_ROWS_PER_BUCKET = 1_000_000
SLICES = 64


def add_order_bucket(
    df: DataFrame,
    key: Column | str,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    name: str = BUCKET,
    descending: bool = False,
    stats_from: DataFrame | None = None,
) -> DataFrame:
    """Add a long column ``name``, non-decreasing in ``key`` (non-increasing if ``descending``).

    ``key`` must be numeric.  Approximate quantiles cut its range into at most
    ``SLICES`` slices of about equally many rows, and each slice is cut into
    equal widths, so neither a few outliers nor values that crowd together
    leave most rows in one bucket.  Rows with equal keys always share one.
    NULL keys get bucket -1 (they sort first, as Spark sorts NULL first).

    ``stats_from`` is a cheaper table with the same range of ``key`` (for
    example the raw feed behind a de-duplicated one); bucket bounds only
    affect balance, never results.
    """
    k = F.col(key) if isinstance(key, str) else key
    kd = k.cast("double")
    # A few numbers reach the driver and return as literals, so the input is
    # not referenced a second time by the plan.
    source = stats_from if stats_from is not None else df
    shares = [i / SLICES for i in range(SLICES + 1)]
    n, points = source.agg(F.count(F.lit(1)), F.percentile_approx(F.when(~F.isnan(kd), kd), shares, 10_000)).first()
    wanted = -(-n // rows_per_bucket)
    slices = min(SLICES, wanted)
    edges = sorted({points[i * SLICES // slices] for i in range(slices + 1)}) if points and slices > 1 else []
    if len(edges) < 2:
        pos = F.lit(0)
    else:
        cuts = -(-wanted // slices)
        bounds = F.array(*[F.lit(e) for e in edges])
        at = F.size(F.filter(F.array(*[F.lit(e) for e in edges[1:-1]]).cast("array<double>"), lambda e: e <= kd))
        low, high = F.element_at(bounds, at + 1), F.element_at(bounds, at + 2)
        inside = F.least(F.greatest(F.floor((kd - low) / (high - low) * cuts), F.lit(0)), F.lit(cuts - 1))
        last = (len(edges) - 1) * cuts - 1
        pos = F.when(F.isnan(kd), F.lit(last)).otherwise(at * cuts + inside)
        if descending:
            pos = F.lit(last) - pos
    bucket = F.when(k.isNull(), F.lit(-1)).otherwise(pos).cast("long")
    return df.withColumn(name, bucket)


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner", broadcast: bool = False
) -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; the right side's copies of keys are dropped.

    ``broadcast`` ships the right side to every task; use it only when the
    right side is small by construction (one row per class, say), which also
    keeps a hot key on the left from landing in one task.
    """
    if broadcast:
        right = F.broadcast(right)
    if not keys:
        return left.crossJoin(right) if how == "inner" else left.join(right, how=how)
    renamed = right
    for c in keys:
        renamed = renamed.withColumnRenamed(c, f"_r_{c}")
    cond = [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in keys]
    out = left.join(renamed, on=cond, how=how)
    return out.drop(*[f"_r_{c}" for c in keys])


def running_totals(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    key: Column | str,
    values: Mapping[str, Column],
    exclusive: bool = False,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    descending: bool = False,
    stats_from: DataFrame | None = None,
) -> DataFrame:
    """Add running sums of ``values`` over rows in ``order_by`` order within ``partition_by``.

    ``key`` is the leading (numeric) order column; ``order_by`` must start with
    it and end in a unique tie-break.  With ``exclusive`` a row's own value is
    left out.  Sums over no rows are 0.  The result equals
    ``F.sum(v).over(Window.partitionBy(*partition_by).orderBy(*order_by)
    .rowsBetween(Window.unboundedPreceding, -1 if exclusive else 0))``.
    """
    parts = list(partition_by)
    staged = df
    for name, expr in values.items():
        staged = staged.withColumn(f"_v_{name}", expr)
    staged = add_order_bucket(staged, key, rows_per_bucket, descending=descending, stats_from=stats_from)

    totals = staged.groupBy(*parts, BUCKET).agg(
        *[F.sum(f"_v_{name}").alias(f"_t_{name}") for name in values]
    )
    before = Window.partitionBy(*parts).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *parts, BUCKET,
        *[F.coalesce(F.sum(f"_t_{name}").over(before), F.lit(0)).alias(f"_o_{name}") for name in values],
    )
    joined = join_on_keys(staged, offsets, parts + [BUCKET])
    upto = -1 if exclusive else 0
    inner = (
        Window.partitionBy(*parts, BUCKET)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, upto)
    )
    out = joined
    for name in values:
        out = out.withColumn(
            name, F.col(f"_o_{name}") + F.coalesce(F.sum(f"_v_{name}").over(inner), F.lit(0))
        )
    drop = [BUCKET] + [f"_v_{n}" for n in values] + [f"_o_{n}" for n in values]
    return out.drop(*drop)


def next_in_order(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    key: Column | str,
    columns: Sequence[str],
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    descending: bool = False,
) -> DataFrame:
    """Add ``_next_<c>`` for each of ``columns``: the value on the next row in order, NULL on the last.

    Equivalent to ``F.lead(c).over(Window.partitionBy(...).orderBy(...))`` but
    bucketed like :func:`running_totals`: a bucket's last row takes the first
    row of the following non-empty bucket from a per-bucket table.  The
    leading order key must be unique within a partition.
    """
    parts = list(partition_by)
    staged = add_order_bucket(df, key, rows_per_bucket, descending=descending)
    lead_key = F.col(key) if isinstance(key, str) else key
    first_pick = F.min_by if not descending else F.max_by
    per_bucket = staged.groupBy(*parts, BUCKET).agg(
        *[first_pick(c, lead_key).alias(f"_first_{c}") for c in columns]
    )
    ordered = Window.partitionBy(*parts).orderBy(BUCKET)
    carry = per_bucket.select(
        *parts, BUCKET, *[F.lead(f"_first_{c}").over(ordered).alias(f"_carry_{c}") for c in columns]
    )
    joined = join_on_keys(staged, carry, parts + [BUCKET])
    inner = Window.partitionBy(*parts, BUCKET).orderBy(*order_by)
    out = joined
    for c in columns:
        out = out.withColumn(f"_next_{c}", F.coalesce(F.lead(c).over(inner), F.col(f"_carry_{c}")))
    return out.drop(BUCKET, *[f"_carry_{c}" for c in columns])
