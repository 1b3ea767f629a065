"""Exploratory statistics of the card table.

Every row counts, identical copies included.  All statistics are global or
per-class aggregates with a map-side phase; the few values that must be
known before a second pass (histogram bounds, quartiles) are one-row (or
one-row-per-class) tables joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.functions.columns import MONEY, money, money_sum, ratio_or
from payscope.operators.ordering import DEFAULT_ROWS_PER_BUCKET, join_on_keys, running_totals
from payscope.operators.quantiles import exact_quantiles


def fraud_rows(cards: DataFrame, label: str = "Class") -> DataFrame:
    """Rows whose label is 1, all columns unchanged, copies kept."""
    return cards.filter(F.col(label) == 1)


def card_profile(cards: DataFrame, label: str = "Class", time: str = "Time") -> DataFrame:
    """Rows, columns, frauds, fraud share, distinct whole rows and the time range, in one pass.

    Rows are first reduced to distinct whole rows with their multiplicity, so
    the distinct count and the totals come from the same aggregate.
    """
    cols = cards.columns
    grouped = cards.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    out = grouped.agg(
        F.coalesce(F.sum("_m"), F.lit(0)).cast("long").alias("n_rows"),
        F.lit(len(cols)).cast("int").alias("n_columns"),
        F.coalesce(F.sum(F.when(F.col(label) == 1, F.col("_m"))), F.lit(0)).cast("long").alias("n_fraud"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.min(time).cast("double").alias("min_time"),
        F.max(time).cast("double").alias("max_time"),
    )
    return out.select(
        "n_rows", "n_columns", "n_fraud", ratio_or("n_fraud", "n_rows").alias("fraud_rate"),
        "n_distinct_rows", "min_time", "max_time",
    )


def class_counts(cards: DataFrame, label: str = "Class") -> DataFrame:
    """Negative and positive counts and ``neg / max(pos, 1)``, the weight given to positives."""
    out = cards.agg(
        F.count_if(F.col(label) == 0).alias("neg"),
        F.count_if(F.col(label) == 1).alias("pos"),
    )
    return out.withColumn("ratio", F.col("neg").cast("double") / F.greatest(F.col("pos"), F.lit(1)))


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width histogram over the observed range: ``bin, lo, hi, n`` with empty bins kept.

    Edges are ``e_i = lo + i * ((hi - lo) / bins)`` with the last edge equal to
    the maximum; equal bounds widen by 0.5 on each side.  A value goes to the
    largest ``i`` with ``e_i <= x``, capped at ``bins - 1``.  NULL and NaN
    values are not counted.
    """
    x = F.col(column).cast("double")
    vals = df.select(x.alias("_x")).filter(F.col("_x").isNotNull() & ~F.isnan("_x"))
    bounds = vals.agg(F.min("_x").alias("_lo0"), F.max("_x").alias("_hi0"))
    bounds = bounds.select(
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    ).withColumn("_step", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))

    def edge(i):
        return F.when(i >= bins, F.col("_hi")).otherwise(F.col("_lo") + i * F.col("_step"))

    staged = vals.crossJoin(F.broadcast(bounds))
    guess = F.floor((F.col("_x") - F.col("_lo")) / F.col("_step")).cast("int")
    staged = staged.withColumn("_g", F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1)))
    # Correct the division's rounding against the edges themselves.
    staged = staged.withColumn(
        "_g", F.when(edge(F.col("_g")) > F.col("_x"), F.col("_g") - 1).otherwise(F.col("_g"))
    )
    staged = staged.withColumn(
        "_g",
        F.when((F.col("_g") + 1 < bins) & (edge(F.col("_g") + 1) <= F.col("_x")), F.col("_g") + 1).otherwise(
            F.col("_g")
        ),
    )
    counts = staged.groupBy(F.col("_g").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    spine = bounds.filter(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"), "_lo", "_hi", "_step"
    )
    spine = spine.select(
        F.col("bin").cast("int").alias("bin"),
        edge(F.col("bin")).alias("lo"),
        edge(F.col("bin") + 1).alias("hi"),
    )
    out = spine.join(counts, "bin", "left")
    return out.select("bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("long").alias("n")).orderBy("bin")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns``, diagonal included.

    The moments are one distributed pass of MLlib's ``Correlation`` over a
    vector column: each task sums its rows' outer products and only the
    d x d result reaches the driver, from where the d * d pairs are returned
    as a table.  A constant column has no correlation (NULL); values are
    clipped to [-1, 1] against rounding.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    cols = list(columns)
    spark = df.sparkSession
    vec = VectorAssembler(inputCols=cols, outputCol="_v", handleInvalid="error").transform(
        df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    )
    spread = df.agg(*[(F.max(c) > F.min(c)).alias(c) for c in cols]).first()
    rows = []
    if all(spread[c] is not None for c in cols) and df.limit(2).count() > 1:
        m = Correlation.corr(vec, "_v", "pearson").first()[0].toArray()
    else:
        m = None
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            r = None
            if m is not None and spread[a] and spread[b]:
                v = float(m[i][j])
                r = None if v != v else (1.0 if i == j else max(-1.0, min(1.0, v)))
            rows.append((a, b, r))
    return spark.createDataFrame(rows, "col_a string, col_b string, r double")


def amount_box_stats(cards: DataFrame, label: str = "Class", amount: str = "Amount") -> DataFrame:
    """Per class: interpolated quartiles, whiskers within 1.5 IQR and outlier counts."""
    q = exact_quantiles(cards, amount, [0.25, 0.5, 0.75], ["q1", "median", "q3"], group_by=[label])
    q = q.withColumn("_iqr", F.col("q3") - F.col("q1"))
    q = q.withColumn("_lo_fence", F.col("q1") - 1.5 * F.col("_iqr")).withColumn(
        "_hi_fence", F.col("q3") + 1.5 * F.col("_iqr")
    )
    # One row per class: broadcast, so the dominant class is not one task.
    staged = join_on_keys(cards.select(label, amount), q, [label], broadcast=True)
    x = F.col(amount)
    whiskers = staged.groupBy(label).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(x >= F.col("_lo_fence"), x)).alias("whisker_lo"),
        F.max(F.when(x <= F.col("_hi_fence"), x)).alias("whisker_hi"),
        F.count_if((x < F.col("_lo_fence")) | (x > F.col("_hi_fence"))).alias("n_outliers"),
    )
    out = join_on_keys(whiskers, q, [label])
    return out.select(
        F.col(label).cast("int").alias("label"), "n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers"
    ).orderBy("label")


def _cumulative(rows: DataFrame, time: str, amount: str, rows_per_bucket: int) -> DataFrame:
    per_time = rows.groupBy(F.col(time).cast("double").alias("time")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(money(amount)).alias("_amt"),
        F.sum(F.col(time).cast(MONEY)).alias("_tsum"),
    )
    out = running_totals(
        per_time, [], ["time"], "time",
        {"n_rows": F.col("_n"), "_cum_amt": F.col("_amt"), "_cum_time": F.col("_tsum")},
        rows_per_bucket=rows_per_bucket,
    )
    return out.select(
        "time",
        F.col("_cum_time").cast("double").alias("cum_time"),
        F.col("_cum_amt").cast("double").alias("cum_amount"),
        F.col("n_rows").cast("long").alias("n_rows"),
    )


def cumulative_amount(
    cards: DataFrame, time: str = "Time", amount: str = "Amount", rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Per distinct time: running total of amounts and rows up to it, and the running sum of time."""
    return _cumulative(cards, time, amount, rows_per_bucket)


def cumulative_fraud_amount(
    cards: DataFrame, label: str = "Class", time: str = "Time", amount: str = "Amount",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    out = _cumulative(fraud_rows(cards, label), time, amount, rows_per_bucket)
    return out.select("time", "cum_time", "cum_amount")


def cumulative_fraud_count(
    cards: DataFrame, label: str = "Class", time: str = "Time", amount: str = "Amount",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    out = _cumulative(fraud_rows(cards, label), time, amount, rows_per_bucket)
    return out.select("time", "cum_time", F.col("n_rows").alias("cum_count"))


def cumulative_overlay(
    cards: DataFrame, label: str = "Class", time: str = "Time", amount: str = "Amount",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Cumulative amount and cumulative fraud count as one long table for a two-series chart."""
    amt = _cumulative(cards, time, amount, rows_per_bucket).select(
        F.lit("cumulative_amount").alias("series"), "time", "cum_time", F.col("cum_amount").alias("value")
    )
    frauds = _cumulative(fraud_rows(cards, label), time, amount, rows_per_bucket).select(
        F.lit("cumulative_frauds").alias("series"), "time", "cum_time", F.col("n_rows").cast("double").alias("value")
    )
    return amt.unionByName(frauds)


def amount_by_hour(cards: DataFrame) -> DataFrame:
    """Rows, amount, frauds and fraud amount of each elapsed hour since the first transaction."""
    fraud = F.col("Class") == 1
    return cards.groupBy(F.floor(F.col("Time") / 3600).cast("int").alias("elapsed_hour")).agg(
        F.count("*").alias("n"), money_sum("Amount").alias("amount"), F.count_if(fraud).alias("fraud_cnt"),
        F.coalesce(money_sum(F.when(fraud, F.col("Amount"))), F.lit(0.0)).alias("fraud_amount"),
    )


def head_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """First ``n`` rows in ``order_by`` order (a top-k, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def tail_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Last ``n`` rows in ``order_by`` order, presented in that ascending order."""
    desc = [F.col(c).desc() for c in order_by]
    return df.orderBy(*desc).limit(n).orderBy(*order_by)


# Reference SQL (DuckDB) over a view named card_rows.
FRAUD_ROWS_SQL = "SELECT * FROM card_rows WHERE Class = 1"

CARD_PROFILE_SQL = """
SELECT count(*) AS n_rows, CAST(31 AS INTEGER) AS n_columns, count(*) FILTER (WHERE Class = 1) AS n_fraud,
       CAST(count(*) FILTER (WHERE Class = 1) AS DOUBLE) / count(*) AS fraud_rate,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM card_rows)) AS n_distinct_rows,
       min(Time) AS min_time, max(Time) AS max_time
FROM card_rows
"""

CLASS_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE Class = 0) AS neg, count(*) FILTER (WHERE Class = 1) AS pos,
       CAST(count(*) FILTER (WHERE Class = 0) AS DOUBLE) / greatest(count(*) FILTER (WHERE Class = 1), 1) AS ratio
FROM card_rows
"""


def histogram_sql(column: str, bins: int) -> str:
    """Reference SQL for :func:`histogram` over ``card_rows``."""
    return f"""
WITH b AS (SELECT CASE WHEN min({column}) = max({column}) THEN min({column}) - 0.5 ELSE min({column}) END AS lo,
                  CASE WHEN min({column}) = max({column}) THEN max({column}) + 0.5 ELSE max({column}) END AS hi
           FROM card_rows),
s AS (SELECT lo, hi, (hi - lo) / {bins}.0 AS step FROM b),
e AS (SELECT CAST(i AS INTEGER) AS bin, lo + i * step AS elo,
             CASE WHEN i + 1 >= {bins} THEN hi ELSE lo + (i + 1) * step END AS ehi
      FROM s, range(0, {bins}) t(i))
SELECT e.bin, e.elo AS lo, e.ehi AS hi,
       (SELECT count(*) FROM card_rows c
        WHERE c.{column} >= e.elo AND (c.{column} < e.ehi OR e.bin = {bins} - 1)) AS n
FROM e
"""


CLASS_HISTOGRAM_SQL = histogram_sql("Class", 3)
AMOUNT_HISTOGRAM_SQL = histogram_sql("Amount", 30)

AMOUNT_BOX_STATS_SQL = """
WITH q AS (SELECT Class, count(*) AS n, quantile_cont(Amount, 0.25) AS q1, quantile_cont(Amount, 0.5) AS median,
                  quantile_cont(Amount, 0.75) AS q3 FROM card_rows GROUP BY Class),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q)
SELECT CAST(f.Class AS INTEGER) AS label, f.n, f.q1, f.median, f.q3,
       min(c.Amount) FILTER (WHERE c.Amount >= lf) AS whisker_lo,
       max(c.Amount) FILTER (WHERE c.Amount <= hf) AS whisker_hi,
       count(*) FILTER (WHERE c.Amount < lf OR c.Amount > hf) AS n_outliers
FROM f JOIN card_rows c USING (Class) GROUP BY ALL
"""

_CUMULATIVE_SQL = """
WITH p AS (SELECT Time AS time, count(*) AS k, sum(CAST(Amount AS DECIMAL(38,6))) AS a,
                  sum(CAST(Time AS DECIMAL(38,6))) AS ts FROM card_rows {where} GROUP BY Time)
SELECT time, CAST(sum(ts) OVER w AS DOUBLE) AS cum_time, CAST(sum(a) OVER w AS DOUBLE) AS cum_amount,
       CAST(sum(k) OVER w AS BIGINT) AS n_rows
FROM p WINDOW w AS (ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

CUMULATIVE_AMOUNT_SQL = _CUMULATIVE_SQL.format(where="")
CUMULATIVE_FRAUD_AMOUNT_SQL = (
    f"SELECT time, cum_time, cum_amount FROM ({_CUMULATIVE_SQL.format(where='WHERE Class = 1')})"
)
CUMULATIVE_FRAUD_COUNT_SQL = (
    f"SELECT time, cum_time, n_rows AS cum_count FROM ({_CUMULATIVE_SQL.format(where='WHERE Class = 1')})"
)
CUMULATIVE_OVERLAY_SQL = f"""
SELECT 'cumulative_amount' AS series, time, cum_time, cum_amount AS value FROM ({CUMULATIVE_AMOUNT_SQL})
UNION ALL
SELECT 'cumulative_frauds', time, cum_time, CAST(cum_count AS DOUBLE) FROM ({CUMULATIVE_FRAUD_COUNT_SQL})
"""


def correlation_matrix_sql(columns: Sequence[str]) -> str:
    """Reference SQL for :func:`correlation_matrix` over ``card_rows``."""
    parts = []
    for a in columns:
        for b in columns:
            r = "1.0" if a == b else f"greatest(-1.0, least(1.0, corr({a}, {b})))"
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN stddev_pop({a}) > 0 AND stddev_pop({b}) > 0 "
                f"THEN {r} END AS r FROM card_rows"
            )
    return "\nUNION ALL\n".join(parts)

CARD_AMOUNT_BY_HOUR_SQL = """
SELECT CAST(floor(Time / 3600) AS INTEGER) AS elapsed_hour, count(*) AS n, sum(Amount) AS amount,
       count(*) FILTER (Class = 1) AS fraud_cnt, coalesce(sum(Amount) FILTER (Class = 1), 0) AS fraud_amount
FROM card_rows GROUP BY 1
"""
