"""Exact and approximate quantiles.

Exact quantiles use linear interpolation between order statistics at
position ``p * (n - 1)`` (0-based), like the median of most data tools.  They
are computed without gathering values in one buffer: values are first reduced
to (value, count) pairs by a hash aggregate, then ranked with the bucketed
running totals of :mod:`payscope.operators.ordering`, and finally the two
order statistics around each position are picked by a filter.  The bucket
key is ``sign(x) * log(1 + |x|)``, which keeps order and spreads the few very
large amounts of a money column over their own buckets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscope.operators.ordering import DEFAULT_ROWS_PER_BUCKET, join_on_keys, running_totals


def _spread(c):
    return F.signum(c) * F.log1p(F.abs(c))


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    group_by: Sequence[str] = (),
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """One row per group with an interpolated quantile per ``probs`` entry, named by ``names``.

    NULL and NaN values are skipped.  Groups without values are absent; when
    ``group_by`` is empty the single row has NULL quantiles instead.  Also
    returns ``_n``, the number of values.
    """
    groups = list(group_by)
    vals = df.select(*groups, F.col(value).cast("double").alias("_x"))
    vals = vals.filter(F.col("_x").isNotNull() & ~F.isnan("_x"))
    counts = vals.groupBy(*groups, "_x").agg(F.count(F.lit(1)).alias("_c"))
    # Bucket bounds come from the values before aggregation: same range, no
    # second run of the aggregate.
    ranked = running_totals(
        counts, groups, ["_x"], _spread(F.col("_x")), {"_cum": F.col("_c")},
        rows_per_bucket=rows_per_bucket, stats_from=vals,
    )
    sizes = counts.groupBy(*groups).agg(F.sum("_c").alias("_n"))
    ranked = join_on_keys(ranked, sizes, groups) if groups else ranked.crossJoin(F.broadcast(sizes))
    aggs = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        first = F.col("_cum") - F.col("_c")
        aggs.append(F.max(F.when((first <= lo) & (lo < F.col("_cum")), F.col("_x"))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when((first <= hi) & (hi < F.col("_cum")), F.col("_x"))).alias(f"_hi{i}"))
        aggs.append(F.max(pos - lo).alias(f"_fr{i}"))
    if groups:
        picked = ranked.groupBy(*groups).agg(F.max("_n").alias("_n"), *aggs)
    else:
        picked = ranked.agg(F.coalesce(F.max("_n"), F.lit(0)).alias("_n"), *aggs)
    cols = []
    for i, name in enumerate(names):
        lo, hi, fr = F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col(f"_fr{i}")
        cols.append(F.when(fr == 0, lo).otherwise(lo + fr * (hi - lo)).alias(name))
    return picked.select(*groups, F.col("_n").cast("long").alias("_n"), *cols)


def order_statistics(df: DataFrame, ranks: Mapping[str, Sequence[int]], accuracy: int = 10_000) -> dict[str, list[tuple]]:
    """The exact values at the given places of each column, with the number of smaller values before each.

    Places count from 0 in ascending order; NULL is left out, and columns share one type.  A sketch first narrows
    every place to a small share of the values, then one pass counts what lies
    below and ranks what lies inside, so no column is sorted as a whole.
    """
    columns = [c for c in ranks if len(ranks[c])]
    if not columns:
        return {c: [] for c in ranks}
    sizes = df.agg(*[F.count(c).alias(c) for c in columns]).first()

    def near(column: str, rank: int) -> list[float]:
        return [min(1.0, max(0.0, (rank + 0.5) / sizes[column] + d / accuracy)) for d in (-2, 2)]

    sketch = df.agg(*[F.percentile_approx(c, [p for r in ranks[c] for p in near(c, r)], accuracy).alias(c) for c in columns]).first()
    ranges = [(c, i, int(r), sketch[c][2 * i], sketch[c][2 * i + 1]) for c in columns for i, r in enumerate(ranks[c])]
    kind = df.select(columns).unpivot([], columns, "_column", "_value").schema["_value"].dataType.simpleString()
    values = df.unpivot([], columns, "_column", "_value").filter(F.col("_value").isNotNull())

    def ranked(wanted: list[tuple]) -> dict:
        bounds = df.sparkSession.createDataFrame(wanted, f"_column string, _i int, _rank long, _low {kind}, _high {kind}")
        inside = F.when(F.col("_low").isNull() | (F.col("_value") >= F.col("_low")), F.col("_value"))
        upto = F.col("_high").isNull() | (F.col("_value") <= F.col("_high"))
        counts = values.join(F.broadcast(bounds), "_column").filter(upto).groupBy("_column", "_i", "_rank", inside.alias("_value")).agg(F.count("*").alias("_n"))
        running = F.sum("_n").over(Window.partitionBy("_column", "_i").orderBy(F.asc_nulls_first("_value")))  # what lies below comes first
        found = counts.withColumn("_upto", running).filter((F.col("_upto") > F.col("_rank")) & (F.col("_upto") - F.col("_n") <= F.col("_rank")))
        return {(r["_column"], r["_i"]): (r["_value"], r["_upto"] - r["_n"]) for r in found.collect() if r["_value"] is not None}

    found = ranked(ranges)
    missed = [(c, i, r, None, None) for c, i, r, _, _ in ranges if (c, i) not in found]
    if missed:  # the sketch rounds whole numbers beyond 2**53: rank all values instead
        found |= ranked(missed)
    return {c: [found[c, i] for i in range(len(ranks[c]))] for c in ranks}


def median_value(df: DataFrame, value: str, name: str = "median") -> DataFrame:
    """One row: the exact median of ``value`` (mean of the middle pair when the count is even)."""
    return exact_quantiles(df, value, [0.5], [name]).select(name)


def approx_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    group_by: Sequence[str] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Quantiles from Spark's mergeable sketch; rank error at most ``1 / accuracy`` of the count."""
    x = F.col(value).cast("double")
    clean = df.select(*group_by, F.when(F.isnan(x), None).otherwise(x).alias("_x"))
    q = F.percentile_approx("_x", list(probs), accuracy)
    agg = clean.groupBy(*group_by).agg(q.alias("_q"), F.count("_x").alias("_n"))
    return agg.select(*group_by, "_n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
