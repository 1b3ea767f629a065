"""Jobs over the card table, the raw CSV score feeds and the saved bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.operators import profile
from payscope.operators.features import balanced_weights as _balanced, scaler_stats
from payscope.operators.quantiles import approx_quantiles
from payscope.operators.splits import split_summary, stratified_split as _stratified
from payscope.session import run_dir
from payscope.sources import bundles as bundle_io
from payscope.sources import csv_feed
from payscope.sources.tables import CARD_COLUMNS, CARD_FEATURES, read_table

FEED_KEY = ["file_id", "line_no"]


def _cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_rows")


def fraud_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.fraud_rows(_cards(spark, data_dir))


def labeled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column but the label and ``Time`` as a double array in table order, plus the label."""
    cards = _cards(spark, data_dir)
    names = [c for c in cards.columns if c not in ("Class", "Time")]
    return cards.select(
        F.array(*[F.col(c).cast("double") for c in names]).alias("features"),
        F.col("Class").cast("int").alias("label"),
        F.array(*[F.lit(c) for c in names]).alias("feature_names"),
    )


def card_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.card_profile(_cards(spark, data_dir))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.class_counts(_cards(spark, data_dir))


def class_histogram(spark: SparkSession, data_dir: str, bins: int = 3) -> DataFrame:
    return profile.histogram(_cards(spark, data_dir), "Class", bins)


def amount_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    return profile.histogram(_cards(spark, data_dir), "Amount", bins)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.correlation_matrix(_cards(spark, data_dir), CARD_COLUMNS)


def amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.amount_box_stats(_cards(spark, data_dir))


def approx_amount_quartiles_by_class(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    q = approx_quantiles(
        _cards(spark, data_dir), "Amount", [0.25, 0.5, 0.75], ["q1", "median", "q3"], ["Class"], accuracy
    )
    return q.select(F.col("Class").cast("int").alias("label"), F.col("_n").alias("n"), "q1", "median", "q3")


def cumulative_fraud_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.cumulative_fraud_count(_cards(spark, data_dir))


def cumulative_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.cumulative_amount(_cards(spark, data_dir))


def cumulative_fraud_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.cumulative_fraud_amount(_cards(spark, data_dir))


def cumulative_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.cumulative_overlay(_cards(spark, data_dir))


def card_amount_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.amount_by_hour(_cards(spark, data_dir))


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return _balanced(_cards(spark, data_dir))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return scaler_stats(_cards(spark, data_dir), CARD_FEATURES)


def stratified_split_rows(
    spark: SparkSession, data_dir: str, test_size: float = 0.2, val_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """Every card row with its ``split`` label."""
    return _stratified(_cards(spark, data_dir), "Class", test_size, val_size, seed)


def stratified_split(
    spark: SparkSession, data_dir: str, test_size: float = 0.2, val_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """Rows per (split, class) of the seeded stratified split."""
    return split_summary(stratified_split_rows(spark, data_dir, test_size, val_size, seed))


# Bundles -------------------------------------------------------------------

def _bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_bundles")


def bundle_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return bundle_io.bundle_table(_bundles(spark, data_dir))


def check_bundle_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return bundle_io.missing_columns(_bundles(spark, data_dir), _cards(spark, data_dir).columns)


def batch_score_card_rows(spark: SparkSession, data_dir: str, bundle_id: str = "card-logreg-0001") -> DataFrame:
    """Score every card row with a logistic bundle; fails naming all missing feature columns."""
    bundle = bundle_io.load_bundle(_bundles(spark, data_dir), bundle_id)
    return bundle_io.score_rows(_cards(spark, data_dir), bundle, ["Time", "Amount", "Class"])


# CSV score feeds -----------------------------------------------------------

def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_feed.classify_lines(read_table(spark, data_dir, "card_csv_lines"))


def parse_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed valid feed rows, not written anywhere."""
    return csv_feed.typed_rows(_classified(spark, data_dir))


def ingest_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Write typed rows and quarantined lines as two tables; returns the output folder.

    Lines are classified once and the result is written as a table, which
    both outputs then read.
    """
    out_dir = out_dir or run_dir(spark, "card_csv_ingest")
    classified = _classified(spark, data_dir)
    classified.write.mode("overwrite").parquet(f"{out_dir}/classified")
    done = spark.read.parquet(f"{out_dir}/classified")
    csv_feed.typed_rows(done).write.mode("overwrite").parquet(f"{out_dir}/rows")
    csv_feed.quarantine(done).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return out_dir


def card_csv_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = ingest_feed(spark, data_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/rows")


def card_csv_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = ingest_feed(spark, data_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/quarantine")


def card_head(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return profile.head_rows(parse_feed(spark, data_dir), FEED_KEY, n)


def card_tail(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return profile.tail_rows(parse_feed(spark, data_dir), FEED_KEY, n)


def check_feed_headers(spark: SparkSession, data_dir: str, features) -> None:
    """Fail with one error naming every bundle feature missing from any feed file's header."""
    headers = csv_feed.file_headers(read_table(spark, data_dir, "card_csv_lines"))
    wanted = F.array(*[F.lit(f) for f in features])
    gaps = headers.select(F.explode(F.filter(wanted, lambda f: ~F.array_contains("names", f))).alias("f"))
    missing = {r["f"] for r in gaps.distinct().collect()}
    if missing:
        ordered = [f for f in features if f in missing]
        raise bundle_io.BundleError(f"missing feature columns in feed headers: {', '.join(ordered)}")


def score_feed(
    spark: SparkSession, data_dir: str, bundle_id: str = "card-logreg-0001", head: int = 0
) -> DataFrame:
    """Scores of valid feed rows (lazy); ``head > 0`` keeps the first rows in file and line order."""
    bundle = bundle_io.load_bundle(_bundles(spark, data_dir), bundle_id)
    check_feed_headers(spark, data_dir, bundle["features"])
    rows = parse_feed(spark, data_dir)
    if head > 0:
        rows = rows.orderBy(*FEED_KEY).limit(head)
    return bundle_io.score_rows(rows, bundle, FEED_KEY)


def batch_score_feed(
    spark: SparkSession, data_dir: str, bundle_id: str = "card-logreg-0001", head: int = 0,
    out_dir: str | None = None,
) -> DataFrame:
    """Score the feeds and write the scored rows to ``<out_dir>/scored``, returned as a table."""
    out_dir = out_dir or run_dir(spark, "batch_score_feed")
    score_feed(spark, data_dir, bundle_id, head).write.mode("overwrite").parquet(f"{out_dir}/scored")
    return spark.read.parquet(f"{out_dir}/scored")
