"""Per-user and per-(user, device) sequences: prior averages, gaps and sessions.

Rows of one key are ordered by ``(ts, txn_id)``.  The obvious plan is a
window partitioned by the key, which puts every row of a key into one task;
the feed has an account holding a tenth of all rows.  These operators split
each key's time line into buckets (see :mod:`payscope.operators.ordering`),
carry what a bucket needs from earlier buckets - running sums, the previous
timestamp, the number of sessions started - through a small per-bucket table,
and finish with windows over (key, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.functions.columns import MONEY, epoch_micros, money, money_sum, seconds_between
from payscope.operators.ordering import (
    BUCKET,
    DEFAULT_ROWS_PER_BUCKET,
    add_order_bucket,
    join_on_keys,
    running_totals,
)

SESSION_GAP_SECONDS = 30 * 60


def user_prior_avg(
    txns: DataFrame,
    fill_value: Column | float | None = None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    stats_from: DataFrame | None = None,
) -> DataFrame:
    """Mean of the user's strictly earlier non-null amounts, NULL (or ``fill_value``) when none.

    Adds ``user_prior_avg_amount`` and keeps every input column.  ``stats_from``
    (for example the raw feed) supplies the time range for the buckets.
    """
    out = running_totals(
        txns,
        ["user_id"],
        ["ts", "txn_id"],
        epoch_micros("ts"),
        {
            "_prior_sum": F.coalesce(money("amount"), F.lit(0).cast(MONEY)),
            "_prior_cnt": F.when(F.col("amount").isNotNull(), 1).otherwise(0).cast("long"),
        },
        exclusive=True,
        rows_per_bucket=rows_per_bucket,
        stats_from=stats_from,
    )
    avg = F.when(F.col("_prior_cnt") > 0, F.col("_prior_sum").cast("double") / F.col("_prior_cnt"))
    if fill_value is not None:
        fill = fill_value if isinstance(fill_value, Column) else F.lit(float(fill_value))
        avg = F.coalesce(avg, fill)
    return out.withColumn("user_prior_avg_amount", avg).drop("_prior_sum", "_prior_cnt")


def user_velocity(
    txns: DataFrame,
    window_seconds: float = 3600.0,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    stats_from: DataFrame | None = None,
) -> DataFrame:
    """Count and amount of the user's earlier transactions within ``window_seconds`` before each one.

    Earlier means before in (ts, txn_id) order, and within the window means
    ``ts > t - window``.  Computed without a range window per user: every
    transaction adds a probe row at ``t - window``; one bucketed running total
    over transactions and probes gives, at a transaction, how many came
    before it and, at its probe, how many lie at or before ``t - window``.
    The difference is the count in the window.  Adds ``n_prev_window`` and
    ``amt_prev_window`` (exact sum of non-null amounts, 0 when none).
    """
    width = F.make_dt_interval(secs=F.lit(float(window_seconds)))
    base = txns.select("txn_id", "user_id", "ts", "amount")
    real = base.select("txn_id", "user_id", "ts", F.lit(0).alias("_kind"), money("amount").alias("_amt"))
    probe = base.select("txn_id", "user_id", (F.col("ts") - width).alias("ts"), F.lit(1).alias("_kind"),
                        F.lit(None).cast(MONEY).alias("_amt"))
    both = real.unionByName(probe)
    summed = running_totals(
        both, ["user_id"], ["ts", "_kind", "txn_id"], epoch_micros("ts"),
        {"_c": (F.col("_kind") == 0).cast("long"), "_s": F.coalesce(F.col("_amt"), F.lit(0).cast(MONEY))},
        rows_per_bucket=rows_per_bucket, stats_from=stats_from,
    )
    at_row = summed.filter(F.col("_kind") == 0).select(
        "txn_id", (F.col("_c") - 1).alias("_before"),
        (F.col("_s") - F.coalesce(F.col("_amt"), F.lit(0).cast(MONEY))).alias("_before_amt"),
    )
    at_probe = summed.filter(F.col("_kind") == 1).select(
        "txn_id", F.col("_c").alias("_old"), F.col("_s").alias("_old_amt")
    )
    counts = at_row.join(at_probe, "txn_id")
    out = txns.join(counts, "txn_id")
    return out.withColumn("n_prev_window", (F.col("_before") - F.col("_old")).cast("long")).withColumn(
        "amt_prev_window", (F.col("_before_amt") - F.col("_old_amt")).cast("double")
    ).drop("_before", "_old", "_before_amt", "_old_amt")


def _sessions(
    txns: DataFrame,
    keys: Sequence[str],
    gap_seconds: float,
    rows_per_bucket: int,
    stats_from: DataFrame | None = None,
) -> DataFrame:
    """Row-level session numbering with carried state across time buckets.

    Adds ``prev_ts`` (previous row of the key, NULL for the first),
    ``starts_session`` (1 for the key's first row and after a gap strictly over
    ``gap_seconds``) and ``session_id`` (0-based within the key).
    """
    keys = list(keys)
    gap_us = int(round(gap_seconds * 1_000_000))
    staged = add_order_bucket(txns, epoch_micros("ts"), rows_per_bucket, stats_from=stats_from)
    in_bucket = Window.partitionBy(*keys, BUCKET).orderBy("ts", "txn_id")
    staged = staged.withColumn("_lag_in", F.lag("ts").over(in_bucket))
    staged = staged.withColumn(
        "_break_in",
        F.when(
            F.col("_lag_in").isNotNull()
            & (epoch_micros("ts") - epoch_micros("_lag_in") > gap_us),
            1,
        ).otherwise(0),
    )
    staged = staged.withColumn(
        "_breaks_upto", F.sum("_break_in").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0))
    )
    per_bucket = staged.groupBy(*keys, BUCKET).agg(
        F.min("ts").alias("_first_ts"),
        F.max("ts").alias("_last_ts"),
        F.sum("_break_in").alias("_breaks"),
    )
    ordered = Window.partitionBy(*keys).orderBy(BUCKET)
    per_bucket = per_bucket.withColumn("_carry_ts", F.lag("_last_ts").over(ordered))
    per_bucket = per_bucket.withColumn(
        "_first_starts",
        F.when(
            F.col("_carry_ts").isNull()
            | (epoch_micros("_first_ts") - epoch_micros("_carry_ts") > gap_us),
            1,
        ).otherwise(0),
    )
    per_bucket = per_bucket.withColumn("_starts", F.col("_first_starts") + F.col("_breaks"))
    per_bucket = per_bucket.withColumn(
        "_starts_before",
        F.coalesce(F.sum("_starts").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    carry = per_bucket.select(*keys, BUCKET, "_carry_ts", "_first_starts", "_starts_before")
    rows = join_on_keys(staged, carry, keys + [BUCKET])
    first_in_bucket = F.col("_lag_in").isNull()
    rows = rows.withColumn("prev_ts", F.coalesce(F.col("_lag_in"), F.col("_carry_ts")))
    rows = rows.withColumn(
        "starts_session", F.when(first_in_bucket, F.col("_first_starts")).otherwise(F.col("_break_in"))
    )
    # Sessions started up to this row, minus one, numbers sessions from 0.
    rows = rows.withColumn(
        "session_id",
        (F.col("_starts_before") + F.col("_first_starts") + F.col("_breaks_upto") - 1).cast("long"),
    )
    return rows.drop(
        BUCKET, "_lag_in", "_break_in", "_breaks_upto", "_carry_ts", "_first_starts", "_starts_before"
    )


def event_gap(
    txns: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, stats_from: DataFrame | None = None
) -> DataFrame:
    """Seconds since the previous transaction of the same (user, device); NULL for the first."""
    rows = _sessions(txns, ["user_id", "device"], SESSION_GAP_SECONDS, rows_per_bucket, stats_from)
    return rows.select("txn_id", "user_id", "device", "ts", seconds_between("prev_ts", "ts").alias("gap_seconds"))


def sessionize(
    txns: DataFrame,
    gap_seconds: float = SESSION_GAP_SECONDS,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    stats_from: DataFrame | None = None,
) -> DataFrame:
    """Session number per (user, device); a gap strictly over ``gap_seconds`` starts a new one.

    Keeps every input column and adds ``session_id`` and ``starts_session``.
    """
    return _sessions(txns, ["user_id", "device"], gap_seconds, rows_per_bucket, stats_from).drop("prev_ts")


def session_summary(
    txns: DataFrame,
    gap_seconds: float = SESSION_GAP_SECONDS,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    stats_from: DataFrame | None = None,
) -> DataFrame:
    """Per session: events, amount total, first and last ``ts`` (the last event, not plus the gap)."""
    rows = sessionize(
        txns.select("txn_id", "user_id", "device", "ts", "amount"), gap_seconds, rows_per_bucket, stats_from
    )
    out = rows.groupBy("user_id", "device", "session_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        money_sum("amount").alias("total_amt"),
        F.min("ts").alias("start"),
        F.max("ts").alias("end"),
    )
    return out


def user_fraud_summary(
    txns: DataFrame,
    gap_seconds: float = SESSION_GAP_SECONDS,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    stats_from: DataFrame | None = None,
) -> DataFrame:
    """Per user: transactions, frauds, amount, active period, sessions over devices, distinct devices."""
    rows = sessionize(
        txns.select("txn_id", "user_id", "device", "ts", "amount", "is_fraud"), gap_seconds, rows_per_bucket,
        stats_from,
    )
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_txns"),
        F.sum("is_fraud").cast("long").alias("fraud_cnt"),
        money_sum("amount").alias("total_amt"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("starts_session").cast("long").alias("n_sessions"),
        F.count_distinct("device").alias("n_devices"),
    )


# Reference SQL (DuckDB) over a view named txn_events; plain windows over the whole key.
def _clean_sql() -> str:
    from payscope.operators.rates import CLEAN_TRANSACTIONS_SQL

    return CLEAN_TRANSACTIONS_SQL


USER_PRIOR_AVG_SQL = f"""
WITH t AS ({_clean_sql()})
SELECT txn_id, user_id, ts, amount,
       avg(amount) OVER (PARTITION BY user_id ORDER BY ts, txn_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS user_prior_avg_amount
FROM t
"""

USER_PRIOR_AVG_FILLED_SQL = f"""
WITH t AS ({_clean_sql()}), m AS (SELECT median(amount) AS med FROM t)
SELECT txn_id, user_id, ts, amount,
       coalesce(avg(amount) OVER (PARTITION BY user_id ORDER BY ts, txn_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), m.med) AS user_prior_avg_amount
FROM t, m
"""

MEDIAN_AMOUNT_SQL = f"""
WITH t AS ({_clean_sql()}) SELECT CAST(median(amount) AS DOUBLE) AS median_amount FROM t
"""

EVENT_GAP_SQL = f"""
WITH t AS ({_clean_sql()})
SELECT txn_id, user_id, device, ts,
       CAST(epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY user_id, device ORDER BY ts, txn_id)) AS DOUBLE)
         / 1000000 AS gap_seconds
FROM t
"""

SESSIONIZE_SQL = f"""
WITH t AS ({_clean_sql()}),
g AS (SELECT *, lag(ts) OVER (PARTITION BY user_id, device ORDER BY ts, txn_id) AS prev FROM t),
f AS (SELECT *, CASE WHEN prev IS NOT NULL AND epoch_us(ts) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END AS brk FROM g)
SELECT txn_id, user_id, device, ts,
       CAST(sum(brk) OVER (PARTITION BY user_id, device ORDER BY ts, txn_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS session_id
FROM f
"""

SESSION_SUMMARY_SQL = f"""
WITH s AS ({SESSIONIZE_SQL.replace("SELECT txn_id, user_id, device, ts,", "SELECT txn_id, user_id, device, ts, amount,", 1)})
SELECT user_id, device, session_id, count(*) AS n_events, sum(amount) AS total_amt,
       min(ts) AS "start", max(ts) AS "end"
FROM s GROUP BY user_id, device, session_id
"""

USER_FRAUD_SUMMARY_SQL = f"""
WITH t AS ({_clean_sql()}),
g AS (SELECT *, lag(ts) OVER (PARTITION BY user_id, device ORDER BY ts, txn_id) AS prev FROM t),
f AS (SELECT *, CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END AS st FROM g)
SELECT user_id, count(*) AS n_txns, CAST(sum(is_fraud) AS BIGINT) AS fraud_cnt, sum(amount) AS total_amt,
       min(ts) AS first_ts, max(ts) AS last_ts, CAST(sum(st) AS BIGINT) AS n_sessions,
       count(DISTINCT device) AS n_devices
FROM f GROUP BY user_id
"""

USER_VELOCITY_1H_SQL = f"""
WITH t AS ({_clean_sql()})
SELECT a.txn_id, a.user_id, a.ts,
       count(b.txn_id) AS n_prev_1h,
       CAST(coalesce(sum(CAST(b.amount AS DECIMAL(38,6))), 0) AS DOUBLE) AS amt_prev_1h
FROM t a LEFT JOIN t b
  ON a.user_id = b.user_id AND (b.ts < a.ts OR (b.ts = a.ts AND b.txn_id < a.txn_id))
 AND b.ts > a.ts - INTERVAL 1 HOUR
GROUP BY a.txn_id, a.user_id, a.ts
"""
