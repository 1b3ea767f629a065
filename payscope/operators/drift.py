"""Population stability: how far the values of a column have moved from a baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.functions.columns import nan_to_null, ratio_or
from payscope.operators.features import _chrono_sql
from payscope.operators.quantiles import order_statistics

LEAST_SHARE = 0.0001
BINS = 10


def baseline_edges(baseline: DataFrame, columns: Sequence[str], bins: int = BINS) -> dict[str, list[float]]:
    """For each column the baseline values that reach 1/bins, 2/bins, ... of all its non-null values."""
    sizes = baseline.agg(*[F.count(c).alias(c) for c in columns]).first()
    ranks = {c: [-(-k * sizes[c] // bins) - 1 for k in range(1, bins)] if sizes[c] else [] for c in columns}
    return {c: [value for value, _ in found] for c, found in order_statistics(baseline, ranks).items()}


def stability_index(rows: DataFrame, is_baseline, by: str, numbers: Sequence[str], categories: Sequence[str]) -> DataFrame:
    """Population stability index of each column for each value of ``by``, against the baseline rows.

    Numbers fall into bins between the baseline's deciles; every stored category is a bin; so is a missing value.
    The index sums ``(p - q) * ln(p / q)`` over the bins, ``p`` and ``q`` being their shares of the rows compared and of
    the baseline, 0.0001 at least.  Returns feature, ``by``, n (the rows compared) and psi.
    """
    rows = rows.select(is_baseline.alias("_base"), by, *[nan_to_null(c).alias(c) for c in numbers], *categories)
    edges = baseline_edges(rows.filter("_base"), numbers)
    binned = [F.when(F.col(c).isNotNull(), sum([(F.col(c) > e).cast("int") for e in edges[c]], F.lit(0))).cast("string").alias(c) for c in numbers]
    group = F.when(~F.col("_base"), F.col(by)).alias(by)
    cells = rows.select("_base", group, *binned, *categories).unpivot(["_base", by], [*numbers, *categories], "feature", "_bin")
    # A present flag lets missing values meet in an ordinary join.
    counts = cells.groupBy("_base", by, "feature", F.coalesce("_bin", F.lit("")).alias("_bin"), F.col("_bin").isNull().alias("_none")).agg(F.count("*").alias("_n"))
    sizes = rows.groupBy("_base", group).agg(F.count("*").alias("_all"))
    total = sizes.filter("_base").agg(F.coalesce(F.sum("_all"), F.lit(0)).alias("_base_all"))

    def term(p, q):
        return (p - q) * F.log(p / q)

    def share(n, all_rows):
        return F.greatest(ratio_or(n, all_rows, 0.0), F.lit(LEAST_SHARE))

    least = F.lit(LEAST_SHARE)
    base = counts.filter("_base").crossJoin(F.broadcast(total)).select("feature", "_bin", "_none", share("_n", "_base_all").alias("_q"))
    # Every baseline bin counts as empty at first; those that a group does have are then put right.
    empty = base.groupBy("feature").agg(F.sum(term(least, F.col("_q"))).alias("_empty"))
    later = counts.filter("NOT _base").join(F.broadcast(sizes.filter("NOT _base").select(by, "_all")), by)
    met = later.join(base, ["feature", "_bin", "_none"], "left").withColumn("_q", F.coalesce("_q", least))
    moved = term(share("_n", "_all"), F.col("_q")) - term(least, F.col("_q"))
    out = met.groupBy("feature", by).agg(F.max("_all").alias("n"), F.sum(moved).alias("_moved")).join(F.broadcast(empty), "feature", "left")
    return out.select("feature", by, "n", F.greatest(F.col("_moved") + F.coalesce("_empty", F.lit(0.0)), F.lit(0.0)).alias("psi"))


# Reference SQL (DuckDB) over a view named txn_events.
def feature_drift_sql(numbers: Sequence[str], categories: Sequence[str]) -> str:
    values = " UNION ALL ".join(
        [f"SELECT split, CAST(ts AS DATE) AS day, '{c}' AS feature, CAST({c} AS DOUBLE) AS v, NULL AS c FROM s" for c in numbers]
        + [f"SELECT split, CAST(ts AS DATE), '{c}', NULL, {c} FROM s" for c in categories]
    )
    return f"""
WITH s AS ({_chrono_sql()}), cells AS ({values}),
ranked AS (SELECT feature, v, count(*) OVER (PARTITION BY feature ORDER BY v) AS upto, count(*) OVER (PARTITION BY feature) AS n
           FROM cells WHERE split = 'train' AND v IS NOT NULL),
edges AS (SELECT feature, k, min(v) AS edge FROM ranked, range(1, {BINS}) t(k) WHERE {BINS} * upto >= k * n GROUP BY feature, k),
binned AS (SELECT split, day, feature, coalesce(c, CAST(CASE WHEN v IS NOT NULL THEN
             (SELECT count(*) FROM edges e WHERE e.feature = cells.feature AND e.edge < v) END AS VARCHAR), '(none)') AS bin FROM cells),
base AS (SELECT feature, bin, count(*) AS m FROM binned WHERE split = 'train' GROUP BY ALL),
later AS (SELECT feature, day, bin, count(*) AS m FROM binned WHERE split <> 'train' GROUP BY ALL),
days AS (SELECT feature, day, CAST(sum(m) AS BIGINT) AS n FROM later GROUP BY ALL),
bins AS (SELECT DISTINCT feature, bin FROM binned),
shares AS (SELECT d.feature, d.day, d.n, greatest(coalesce(l.m, 0) / d.n, {LEAST_SHARE}) AS p,
             greatest(coalesce(b.m, 0) / (SELECT count(*) FROM s WHERE split = 'train'), {LEAST_SHARE}) AS q
           FROM days d JOIN bins USING (feature) LEFT JOIN later l USING (feature, day, bin) LEFT JOIN base b USING (feature, bin))
SELECT feature, day, n, sum((p - q) * ln(p / q)) AS psi FROM shares GROUP BY feature, day, n
"""
