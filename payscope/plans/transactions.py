"""Jobs over the transaction feed ``txn_events``.

Each job takes ``(spark, data_dir)`` plus keyword parameters, reads the feed,
reduces it to one row per transaction where the result counts transactions,
and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.operators import quantiles, rates, sequences
from payscope.sources.tables import clean_transactions, read_table


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_events")


def _txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_transactions(_feed(spark, data_dir))


def clean_transaction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per transaction, first arrival kept, NaN amounts as NULL."""
    return _txns(spark, data_dir)


def _recent_feed(spark: SparkSession, data_dir: str, days: int, as_of=None) -> DataFrame:
    """Feed rows in the trailing window, cut before de-duplication.

    Copies of a transaction share ``ts``, so cutting the raw feed keeps or
    drops all copies together; the de-duplication then shuffles only the
    window.  A literal ``as_of`` reaches the Parquet scan as a pushed filter.
    """
    return rates.trailing_window(_feed(spark, data_dir), days, as_of=as_of)


def fraud_rate_by_country(
    spark: SparkSession, data_dir: str, days: int = 30, min_count: int = 200, as_of=None
) -> DataFrame:
    recent = clean_transactions(_recent_feed(spark, data_dir, days, as_of))
    return rates.country_fraud_rates(recent, min_count)


def recent_txns(spark: SparkSession, data_dir: str, days: int = 30, as_of=None) -> DataFrame:
    recent = clean_transactions(_recent_feed(spark, data_dir, days, as_of))
    return recent.select("txn_id", "ts", "user_id", "amount", "is_fraud")


def top_devices_by_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.top_devices_by_fraud(_txns(spark, data_dir))


def approx_distinct_users_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.approx_distinct_users_by_device(_txns(spark, data_dir))


def daily_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.daily_fraud_rate(_txns(spark, data_dir))


def daily_fraud_rate_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.daily_fraud_rate_filled(_txns(spark, data_dir))


def amount_band_fraud_rate(spark: SparkSession, data_dir: str, bands: int = 10) -> DataFrame:
    """Fraud rate per amount decile band (exact decile edges)."""
    return rates.amount_band_fraud_rate(_txns(spark, data_dir), bands)


def daily_country_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.daily_country_fraud_rate(_txns(spark, data_dir))


def hourly_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.hourly_fraud_rate(_txns(spark, data_dir))


def weekday_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.weekday_fraud_rate(_txns(spark, data_dir))


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.time_features(_txns(spark, data_dir))


def txn_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.txn_profile(_feed(spark, data_dir))


def late_rows_by_day(spark: SparkSession, data_dir: str, late_after_seconds: float = 3600.0) -> DataFrame:
    return rates.late_rows_by_day(_feed(spark, data_dir), late_after_seconds)


def median_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return quantiles.median_value(_txns(spark, data_dir), "amount", "median_amount")


def approx_median_amount(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    q = quantiles.approx_quantiles(_txns(spark, data_dir), "amount", [0.5], ["median_amount"], accuracy=accuracy)
    return q.select("median_amount", F.col("_n").alias("n_amounts"))


def user_prior_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = _feed(spark, data_dir)
    txns = clean_transactions(feed).select("txn_id", "user_id", "ts", "amount")
    out = sequences.user_prior_avg(txns, stats_from=feed)
    return out.select("txn_id", "user_id", "ts", "amount", "user_prior_avg_amount")


def user_prior_avg_filled(spark: SparkSession, data_dir: str, fill_value: float | None = None) -> DataFrame:
    """Prior average with first rows filled by ``fill_value`` or the exact median amount."""
    feed = _feed(spark, data_dir)
    txns = clean_transactions(feed).select("txn_id", "user_id", "ts", "amount")
    if fill_value is None:
        med = quantiles.median_value(txns, "amount", "_fill")
        staged = txns.crossJoin(F.broadcast(med))
        out = sequences.user_prior_avg(staged, fill_value=F.col("_fill"), stats_from=feed)
    else:
        out = sequences.user_prior_avg(txns, fill_value=fill_value, stats_from=feed)
    return out.select("txn_id", "user_id", "ts", "amount", "user_prior_avg_amount")


def event_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = _feed(spark, data_dir)
    return sequences.event_gap(clean_transactions(feed).select("txn_id", "user_id", "device", "ts"), stats_from=feed)


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = _feed(spark, data_dir)
    out = sequences.sessionize(clean_transactions(feed).select("txn_id", "user_id", "device", "ts"), stats_from=feed)
    return out.select("txn_id", "user_id", "device", "ts", "session_id")


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = _feed(spark, data_dir)
    return sequences.session_summary(clean_transactions(feed), stats_from=feed)


def user_fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = _feed(spark, data_dir)
    return sequences.user_fraud_summary(clean_transactions(feed), stats_from=feed)


def chrono_split(spark: SparkSession, data_dir: str, train_frac: float = 0.6, val_frac: float = 0.2) -> DataFrame:
    from payscope.operators.splits import chrono_split as split

    feed = _feed(spark, data_dir)
    rows = split(clean_transactions(feed).select("txn_id", "ts"), train_frac, val_frac)
    return rows.select("txn_id", "ts", "split")


def positive_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    from payscope.operators.features import positive_weight
    from payscope.operators.splits import chrono_split as split

    feed = _feed(spark, data_dir)
    rows = split(clean_transactions(feed).select("txn_id", "ts", "is_fraud"))
    return positive_weight(rows.filter(F.col("split") == "train"))


def gbt_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from payscope.operators.features import gbt_feature_table as table

    feed = _feed(spark, data_dir)
    return table(clean_transactions(feed), stats_from=feed)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    from payscope.operators.features import one_hot_slots
    from payscope.operators.splits import chrono_split as split

    feed = _feed(spark, data_dir)
    rows = split(clean_transactions(feed).select("txn_id", "ts", "device", "country"))
    out = one_hot_slots(rows, rows.filter(F.col("split") == "train"), ["device", "country"])
    return out.select("txn_id", "device_slot", "country_slot", "n_device_slots", "n_country_slots")


def txn_dedup_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    writers_per_day: int = 64,
    rows_per_file: int = 5_000_000,
) -> DataFrame:
    """Write the clean transaction table to ``<out_dir>/clean``, partitioned by event date.

    The job replaces only that sub-folder, so rerunning over the same input
    gives the same table.  Returns the written table.
    """
    from payscope.functions.columns import day_of
    from payscope.session import run_dir
    from payscope.sources.tables import FEED_COLUMNS

    out_dir = out_dir or run_dir(spark, "txn_dedup_ingest")
    clean = _txns(spark, data_dir).withColumn("event_date", day_of("ts"))
    # Each day is spread over up to ``writers_per_day`` tasks by a hash of the
    # transaction id, so a busy day is not written by one task; files hold at
    # most ``rows_per_file`` rows.
    salt = F.pmod(F.xxhash64("txn_id"), F.lit(writers_per_day))
    path = f"{out_dir}/clean"
    (clean.repartition("event_date", salt).write.mode("overwrite")
     .option("maxRecordsPerFile", rows_per_file).partitionBy("event_date").parquet(path))
    return spark.read.parquet(path).select(*FEED_COLUMNS)


def user_velocity_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction: count and amount of the same user's transactions in the hour before it."""
    feed = _feed(spark, data_dir)
    txns = clean_transactions(feed).select("txn_id", "user_id", "ts", "amount")
    out = sequences.user_velocity(txns, 3600.0, stats_from=feed)
    return out.select(
        "txn_id", "user_id", "ts",
        F.col("n_prev_window").alias("n_prev_1h"), F.col("amt_prev_window").alias("amt_prev_1h"),
    )
