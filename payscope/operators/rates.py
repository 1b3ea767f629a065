"""Fraud rates by segment and by time, and headline numbers of the feed.

Every operator here takes the clean transaction table (one row per
``txn_id``, see :func:`payscope.sources.tables.clean_transactions`) unless it
says it takes the raw feed.  All are hash aggregates with a partial
(map-side) phase, so a hot country, device or day costs one partial row per
task, not one task for its rows.

Segment values are taken as stored: case and spaces matter and NULL forms its
own group.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.functions.columns import day_of, day_of_week, hour_of_day, ratio_or, seconds_between


def _rate_aggs() -> list:
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum("is_fraud").cast("long").alias("fraud_cnt"),
    ]


def trailing_window(
    txns: DataFrame,
    days: int = 30,
    as_of: _dt.datetime | None = None,
    latest_from: DataFrame | None = None,
) -> DataFrame:
    """Rows with ``ts >= latest - days``, bound inclusive.

    ``latest`` is ``max(ts)`` of the data (not the clock), taken from
    ``latest_from`` when given - the raw feed has the same maximum as the
    clean table and needs no de-duplication to find it.  A literal ``as_of``
    skips that aggregate and lets the cutoff reach the Parquet scan.
    """
    if as_of is not None:
        cutoff = F.lit(as_of - _dt.timedelta(days=days)).cast("timestamp_ntz")
        return txns.filter(F.col("ts") >= cutoff)
    source = latest_from if latest_from is not None else txns
    latest = source.agg(F.max("ts").alias("_latest_ts"))
    joined = txns.crossJoin(F.broadcast(latest))
    kept = joined.filter(F.col("ts") >= F.col("_latest_ts") - F.make_dt_interval(days=F.lit(days)))
    return kept.drop("_latest_ts")


def fraud_rate_by_country(txns: DataFrame, days: int = 30, min_count: int = 200, **window) -> DataFrame:
    """Fraud rate and count per country over the trailing ``days``; groups of at least ``min_count``."""
    return country_fraud_rates(trailing_window(txns, days, **window), min_count)


def country_fraud_rates(recent: DataFrame, min_count: int = 200) -> DataFrame:
    """Fraud rate and count per country of the given rows, keeping groups of at least ``min_count``."""
    out = (
        recent.groupBy("country")
        .agg(F.avg(F.col("is_fraud").cast("double")).alias("fraud_rate"), F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= min_count)
    )
    return out.orderBy(F.desc("fraud_rate"), F.asc("country"))


def top_devices_by_fraud(txns: DataFrame) -> DataFrame:
    """Fraud count, exact distinct users and transactions per device, most fraud first."""
    out = txns.groupBy("device").agg(
        F.sum("is_fraud").cast("long").alias("fraud_cnt"),
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("n"),
    )
    return out.orderBy(F.desc("fraud_cnt"), F.asc("device"))


def approx_distinct_users_by_device(txns: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per device: exact counts and a HyperLogLog++ distinct-user estimate.

    Unlike the exact count this needs no shuffle of (device, user) pairs; the
    sketch is merged map-side.  A relative standard deviation of 1% keeps a
    5% error bound five deviations away, at 16 KB of sketch per device.
    """
    return txns.groupBy("device").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("is_fraud").cast("long").alias("fraud_cnt"),
        F.approx_count_distinct("user_id", rsd).cast("long").alias("users_approx"),
    )


def daily_fraud_rate(txns: DataFrame) -> DataFrame:
    """Mean label per calendar day of ``ts``, for days that have rows (tumbling days)."""
    out = txns.groupBy(day_of("ts").alias("day")).agg(
        F.avg(F.col("is_fraud").cast("double")).alias("daily_fraud_rate")
    )
    return out.orderBy("day")


def daily_fraud_rate_filled(txns: DataFrame) -> DataFrame:
    """Mean label for every day from the first to the last; days without rows are NULL.

    The day spine comes from a one-row aggregate; both sides of the final
    join hold one row per day.
    """
    daily = txns.groupBy(day_of("ts").alias("day")).agg(
        F.avg(F.col("is_fraud").cast("double")).alias("daily_fraud_rate")
    )
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    spine = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    return spine.join(daily, "day", "left").orderBy("day")


def daily_country_fraud_rate(txns: DataFrame) -> DataFrame:
    out = txns.groupBy(day_of("ts").alias("day"), "country").agg(*_rate_aggs())
    return out.withColumn("fraud_rate", ratio_or("fraud_cnt", "n")).orderBy("day", "country")


def hourly_fraud_rate(txns: DataFrame) -> DataFrame:
    out = txns.groupBy(hour_of_day("ts").alias("hour")).agg(*_rate_aggs())
    return out.withColumn("fraud_rate", ratio_or("fraud_cnt", "n")).orderBy("hour")


def weekday_fraud_rate(txns: DataFrame) -> DataFrame:
    out = txns.groupBy(day_of_week("ts").alias("dow")).agg(*_rate_aggs())
    return out.withColumn("fraud_rate", ratio_or("fraud_cnt", "n")).orderBy("dow")


def time_features(txns: DataFrame) -> DataFrame:
    """Hour 0-23 and weekday (Monday 0) of every transaction."""
    return txns.select(
        "txn_id", "ts", hour_of_day("ts").alias("hour"), day_of_week("ts").alias("dow")
    )


def txn_profile(feed: DataFrame) -> DataFrame:
    """Rows, distinct transactions, columns, fraud rate and time range of the raw feed.

    Copies agree on ``is_fraud``, so the per-transaction label is taken from a
    first aggregate by ``txn_id`` and the fraud rate from a second, one-row one.
    """
    per_txn = feed.groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.any_value("is_fraud").alias("is_fraud"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
        F.max("ingest_ts").alias("max_ingest_ts"),
    )
    return per_txn.agg(
        F.sum("copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_txns"),
        F.lit(len(feed.columns)).cast("int").alias("n_columns"),
        F.avg(F.col("is_fraud").cast("double")).alias("fraud_rate"),
        F.min("min_ts").alias("min_ts"),
        F.max("max_ts").alias("max_ts"),
        F.max("max_ingest_ts").alias("max_ingest_ts"),
    )


def late_rows_by_day(feed: DataFrame, late_after_seconds: float = 3600.0) -> DataFrame:
    """Per event day: deliveries, transactions, late first arrivals and the worst first-arrival lag."""
    per_txn = feed.groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.any_value("ts").alias("ts"),
        F.min("ingest_ts").alias("first_ingest"),
    )
    lag = seconds_between("ts", "first_ingest")
    per_txn = per_txn.withColumn("lag", lag)
    out = per_txn.groupBy(day_of("ts").alias("day")).agg(
        F.sum("copies").cast("long").alias("n_deliveries"),
        F.count(F.lit(1)).alias("n_txns"),
        F.count_if(F.col("lag") > F.lit(float(late_after_seconds))).alias("n_late"),
        F.max("lag").alias("max_lag_seconds"),
    )
    return out.orderBy("day")


def amount_band_fraud_rate(txns: DataFrame, bands: int = 10) -> DataFrame:
    """Fraud count and rate per amount band, bands cut at the exact quantiles of the amounts.

    Edges ``e_k`` are the interpolated ``k / bands`` quantiles of the non-null
    amounts (``e_0`` the minimum, ``e_bands`` the maximum); a transaction
    falls in the largest band ``k`` with ``e_k <= amount``, capped at
    ``bands - 1``.  Transactions without an amount form a band of their own
    (NULL).  The edges are one row, broadcast to every task.
    """
    from payscope.operators.quantiles import exact_quantiles

    probs = [k / bands for k in range(bands + 1)]
    edges = exact_quantiles(txns, "amount", probs, [f"_e{k}" for k in range(bands + 1)]).drop("_n")
    staged = txns.select("amount", "is_fraud").crossJoin(F.broadcast(edges))
    band = F.lit(0)
    for k in range(1, bands):
        band = F.when(F.col("amount") >= F.col(f"_e{k}"), F.lit(k)).otherwise(band)
    staged = staged.withColumn("band", F.when(F.col("amount").isNotNull(), band))
    lo = F.lit(None).cast("double")
    hi = F.lit(None).cast("double")
    for k in range(bands):
        lo = F.when(F.col("band") == k, F.col(f"_e{k}")).otherwise(lo)
        hi = F.when(F.col("band") == k, F.col(f"_e{k + 1}")).otherwise(hi)
    out = staged.groupBy("band").agg(
        F.first(lo).alias("lo"), F.first(hi).alias("hi"), *_rate_aggs()
    )
    return out.select(
        F.col("band").cast("int").alias("band"), "lo", "hi", "n", "fraud_cnt",
        ratio_or("fraud_cnt", "n").alias("fraud_rate"),
    ).orderBy("band")


# Reference SQL (DuckDB) for the operators above, over a view named txn_events.
CLEAN_TRANSACTIONS_SQL = """
SELECT txn_id, any_value(ts) AS ts, min(ingest_ts) AS ingest_ts, any_value(user_id) AS user_id,
       any_value(device) AS device, any_value(country) AS country,
       CASE WHEN isnan(any_value(amount)) THEN NULL ELSE any_value(amount) END AS amount,
       any_value(is_fraud) AS is_fraud,
       any_value(f0) AS f0, any_value(f1) AS f1, any_value(f2) AS f2, any_value(f3) AS f3,
       any_value(f4) AS f4, any_value(f5) AS f5, any_value(f6) AS f6, any_value(f7) AS f7,
       any_value(f8) AS f8, any_value(f9) AS f9
FROM txn_events GROUP BY txn_id
"""

FRAUD_RATE_BY_COUNTRY_SQL = f"""
WITH t AS ({CLEAN_TRANSACTIONS_SQL}), mx AS (SELECT max(ts) AS m FROM t)
SELECT country, avg(CAST(is_fraud AS DOUBLE)) AS fraud_rate, count(*) AS n
FROM t, mx WHERE t.ts >= mx.m - INTERVAL 30 DAY
GROUP BY country HAVING count(*) >= 200
"""

TOP_DEVICES_BY_FRAUD_SQL = f"""
WITH t AS ({CLEAN_TRANSACTIONS_SQL})
SELECT device, CAST(sum(is_fraud) AS BIGINT) AS fraud_cnt, count(DISTINCT user_id) AS users, count(*) AS n
FROM t GROUP BY device
"""

DAILY_FRAUD_RATE_SQL = f"""
WITH t AS ({CLEAN_TRANSACTIONS_SQL})
SELECT CAST(ts AS DATE) AS day, avg(CAST(is_fraud AS DOUBLE)) AS daily_fraud_rate
FROM t GROUP BY 1
"""

DAILY_FRAUD_RATE_FILLED_SQL = f"""
WITH t AS ({CLEAN_TRANSACTIONS_SQL}),
d AS (SELECT CAST(ts AS DATE) AS day, avg(CAST(is_fraud AS DOUBLE)) AS r FROM t GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT s.day, d.r AS daily_fraud_rate FROM s LEFT JOIN d ON s.day = d.day
"""

RECENT_TXNS_SQL = f"""
WITH t AS ({CLEAN_TRANSACTIONS_SQL}), mx AS (SELECT max(ts) AS m FROM t)
SELECT txn_id, ts, user_id, amount, is_fraud FROM t, mx WHERE t.ts >= mx.m - INTERVAL 30 DAY
"""

TXN_PROFILE_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT txn_id) AS n_txns, CAST(18 AS INTEGER) AS n_columns,
       (SELECT avg(CAST(f AS DOUBLE)) FROM (SELECT any_value(is_fraud) AS f FROM txn_events GROUP BY txn_id)) AS fraud_rate,
       min(ts) AS min_ts, max(ts) AS max_ts, max(ingest_ts) AS max_ingest_ts
FROM txn_events
"""

TIME_FEATURES_SQL = f"""
WITH t AS ({CLEAN_TRANSACTIONS_SQL})
SELECT txn_id, ts, CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) - 1 AS INTEGER) AS dow FROM t
"""

DAILY_COUNTRY_FRAUD_RATE_SQL = f"""
WITH t AS ({CLEAN_TRANSACTIONS_SQL})
SELECT CAST(ts AS DATE) AS day, country, count(*) AS n, CAST(sum(is_fraud) AS BIGINT) AS fraud_cnt,
       CAST(sum(is_fraud) AS DOUBLE) / count(*) AS fraud_rate
FROM t GROUP BY 1, 2
"""

HOURLY_FRAUD_RATE_SQL = f"""
WITH t AS ({CLEAN_TRANSACTIONS_SQL})
SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) AS n, CAST(sum(is_fraud) AS BIGINT) AS fraud_cnt,
       CAST(sum(is_fraud) AS DOUBLE) / count(*) AS fraud_rate
FROM t GROUP BY 1
"""

WEEKDAY_FRAUD_RATE_SQL = f"""
WITH t AS ({CLEAN_TRANSACTIONS_SQL})
SELECT CAST(isodow(ts) - 1 AS INTEGER) AS dow, count(*) AS n, CAST(sum(is_fraud) AS BIGINT) AS fraud_cnt,
       CAST(sum(is_fraud) AS DOUBLE) / count(*) AS fraud_rate
FROM t GROUP BY 1
"""

LATE_ROWS_BY_DAY_SQL = """
WITH p AS (SELECT txn_id, count(*) AS copies, any_value(ts) AS ts, min(ingest_ts) AS first_ingest
           FROM txn_events GROUP BY txn_id),
q AS (SELECT *, CAST(epoch_us(first_ingest) - epoch_us(ts) AS DOUBLE) / 1000000 AS lag FROM p)
SELECT CAST(ts AS DATE) AS day, CAST(sum(copies) AS BIGINT) AS n_deliveries, count(*) AS n_txns,
       count(*) FILTER (WHERE lag > 3600) AS n_late, max(lag) AS max_lag_seconds
FROM q GROUP BY 1
"""

AMOUNT_BAND_FRAUD_RATE_SQL = f"""
WITH t AS ({CLEAN_TRANSACTIONS_SQL}),
q AS (SELECT quantile_cont(amount, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS e FROM t),
b AS (SELECT t.*, q.e,
             CASE WHEN amount IS NULL THEN NULL
                  ELSE (SELECT max(k) FROM range(0, 10) r(k) WHERE amount >= q.e[k + 1]) END AS band
      FROM t, q)
SELECT CAST(band AS INTEGER) AS band, CASE WHEN band IS NULL THEN NULL ELSE any_value(e[band + 1]) END AS lo,
       CASE WHEN band IS NULL THEN NULL ELSE any_value(e[band + 2]) END AS hi,
       count(*) AS n, CAST(sum(is_fraud) AS BIGINT) AS fraud_cnt, CAST(sum(is_fraud) AS DOUBLE) / count(*) AS fraud_rate
FROM b GROUP BY band
"""
