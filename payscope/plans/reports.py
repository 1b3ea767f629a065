"""Report jobs: the transaction drills written as CSV folders, and the card exploration report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.operators import profile, rates
from payscope.session import materialize, run_dir, shared_dir
from payscope.sources.tables import CARD_COLUMNS, clean_transactions, read_table

# The SQL forms of the drills, run by Spark SQL over a view named ``transactions``
# (the clean transaction table).
SQL_FRAUD_RATE_BY_COUNTRY = """
SELECT country, sum(is_fraud) / count(is_fraud) AS fraud_rate, count(*) AS n
FROM transactions
WHERE ts >= (SELECT max(ts) FROM transactions) - INTERVAL {days} DAYS
GROUP BY country
HAVING n >= {min_count}
ORDER BY fraud_rate DESC, country
"""

SQL_TOP_DEVICES_BY_FRAUD = """
SELECT device, CAST(sum(is_fraud) AS BIGINT) AS fraud_cnt, count(DISTINCT user_id) AS users, count(*) AS n
FROM transactions GROUP BY device ORDER BY fraud_cnt DESC, device
"""

SQL_DAILY_FRAUD_RATE = """
SELECT to_date(ts) AS day, avg(CAST(is_fraud AS DOUBLE)) AS daily_fraud_rate
FROM transactions GROUP BY to_date(ts) ORDER BY day LIMIT {limit}
"""

# The first rows in user order hold all earlier rows of their users, so they are enough.
SQL_USER_PRIOR_AVG = """
SELECT here.txn_id, here.user_id, here.ts, here.amount, avg(earlier.amount) AS user_prior_avg_amount
FROM (SELECT * FROM transactions ORDER BY user_id, ts, txn_id LIMIT {limit}) AS here
LEFT JOIN (SELECT * FROM transactions ORDER BY user_id, ts, txn_id LIMIT {limit}) AS earlier
  ON earlier.user_id = here.user_id AND (earlier.ts, earlier.txn_id) < (here.ts, here.txn_id)
GROUP BY here.txn_id, here.user_id, here.ts, here.amount
ORDER BY here.user_id, here.ts, here.txn_id
"""


def write_csv(df: DataFrame, path: str) -> int:
    """Write one CSV folder with a header and no index column, replacing earlier output.

    Returns the number of data rows, counted from the written files.
    """
    df.write.mode("overwrite").option("header", True).csv(path)
    return df.sparkSession.read.option("header", True).csv(path).count()


def drills_results(txns: DataFrame, days: int = 30, min_count: int = 200) -> dict[str, DataFrame]:
    """The seven drill results, frame-side and SQL-side, from one clean input."""
    spark = txns.sparkSession
    txns.createOrReplaceTempView("transactions")
    return {
        "fraud_rate_by_country_last30": rates.fraud_rate_by_country(txns, days, min_count),
        "top_devices_by_fraud": rates.top_devices_by_fraud(txns),
        "daily_fraud_rate_head": rates.daily_fraud_rate_filled(txns).limit(15),
        "sql_fraud_rate_by_country_last30": spark.sql(
            SQL_FRAUD_RATE_BY_COUNTRY.format(days=days, min_count=min_count)
        ),
        "sql_top_devices_by_fraud": spark.sql(SQL_TOP_DEVICES_BY_FRAUD),
        "sql_daily_fraud_rate_head": spark.sql(SQL_DAILY_FRAUD_RATE.format(limit=15)),
        "sql_user_prior_avg_amount_head": spark.sql(SQL_USER_PRIOR_AVG.format(limit=10)),
    }


def drills_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the drills on one de-duplicated input and write each result as a CSV folder.

    Returns ``(result, n_rows)`` per written folder.
    """
    out_dir = out_dir or f"{shared_dir(spark)}/drills_report"
    txns = materialize(clean_transactions(read_table(spark, data_dir, "txn_events")))
    results = drills_results(txns)
    counts = [(name, write_csv(df, f"{out_dir}/{name}")) for name, df in results.items()]
    return spark.createDataFrame(counts, "result string, n_rows bigint")


def eda_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The card exploration report: every section written as a table, and an index of them.

    Sections: head and tail rows, class and amount histograms, profile and
    class counts, cumulative curves, the correlation matrix and the box
    statistics.  Returns ``(section, n_rows, path)``.
    """
    out_dir = out_dir or run_dir(spark, "eda_report")
    cards = read_table(spark, data_dir, "card_rows")
    ordered = cards.select(F.monotonically_increasing_id().alias("_pos"), *cards.columns)
    sections = {
        "head": profile.head_rows(ordered, ["_pos"], 5).drop("_pos"),
        "tail": profile.tail_rows(ordered, ["_pos"], 5).drop("_pos"),
        "profile": profile.card_profile(cards),
        "class_counts": profile.class_counts(cards),
        "class_histogram": profile.histogram(cards, "Class", 3),
        "amount_histogram": profile.histogram(cards, "Amount", 30),
        "cumulative_overlay": profile.cumulative_overlay(cards),
        "cumulative_fraud_amount": profile.cumulative_fraud_amount(cards),
        "correlation_matrix": profile.correlation_matrix(cards, CARD_COLUMNS),
        "amount_box_stats": profile.amount_box_stats(cards),
    }
    index = []
    for name, df in sections.items():
        path = f"{out_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        index.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(index, "section string, n_rows bigint, path string")
