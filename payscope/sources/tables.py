"""Input tables and their clean forms.

The transaction feed repeats a transaction when it is redelivered: copies
agree in every column except the arrival time ``ingest_ts``.  Every query
that counts transactions first reduces the feed to one row per ``txn_id``
with :func:`clean_transactions`.  The reduction is one hash aggregate keyed
by ``txn_id``; Catalyst prunes the columns a query does not use, so a query
reading two columns shuffles only those two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.functions.columns import nan_to_null

# Columns of the transaction feed, in stored order.
FEED_COLUMNS = [
    "txn_id", "ts", "ingest_ts", "user_id", "device", "country", "amount", "is_fraud",
    "f0", "f1", "f2", "f3", "f4", "f5", "f6", "f7", "f8", "f9",
]
FEATURE_COLUMNS = [f"f{i}" for i in range(10)]

# Columns of the card table, in stored order.
CARD_FEATURES = [f"V{i}" for i in range(1, 29)] + ["Amount"]
CARD_COLUMNS = ["Time"] + CARD_FEATURES + ["Class"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def clean_transactions(feed: DataFrame) -> DataFrame:
    """One row per ``txn_id``: earliest arrival, shared values, NaN amounts as NULL.

    Text columns are kept exactly as stored.  Nothing is filtered: late rows,
    zero and very large amounts stay.
    """
    shared = [c for c in feed.columns if c not in ("txn_id", "ingest_ts")]
    # Copies share their values, so any aggregate that skips NULL returns the
    # shared value (and fills a value one copy misses).  ``max`` is
    # deterministic and runs as a hash aggregate with a map-side phase.
    aggs = [F.min("ingest_ts").alias("ingest_ts")] + [F.max(c).alias(c) for c in shared]
    out = feed.groupBy("txn_id").agg(*aggs)
    if "amount" in out.columns:
        out = out.withColumn("amount", nan_to_null("amount"))
    return out.select(*[c for c in feed.columns if c in out.columns])


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean transaction table from ``txn_events``."""
    return clean_transactions(read_table(spark, data_dir, "txn_events"))


def clean_scores(scores: DataFrame, keep_null_scores: bool = False) -> DataFrame:
    """Model scores with each (model, txn_id) once; NULL scores dropped unless asked.

    Copies of a (model, txn_id) are identical, so a plain ``distinct`` is exact.
    NaN scores are treated as failed scoring, like NULL.
    """
    out = scores.select("model", "split", "txn_id", "label", nan_to_null("score").alias("score")).distinct()
    if not keep_null_scores:
        out = out.filter(F.col("score").isNotNull())
    return out


def load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_scores(read_table(spark, data_dir, "model_scores"))


def load_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The card table as stored: every row, identical copies included."""
    return read_table(spark, data_dir, "card_rows")


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read headed CSV files; with no ``schema`` the column types are inferred."""
    reader = spark.read.option("header", True)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)
