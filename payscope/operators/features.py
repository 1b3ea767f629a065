"""Feature preparation: class weights, z-score scaling, one-hot slots, model tables."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.functions.columns import day_of_week, hour_of_day
from payscope.operators.quantiles import median_value
from payscope.operators.sequences import user_prior_avg
from payscope.operators.splits import chrono_split
from payscope.session import materialize


def balanced_weights(df: DataFrame, label: str = "Class") -> DataFrame:
    """Per class: ``n`` and the balanced weight ``n_total / (2 n)``."""
    per = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    tot = per.agg(F.sum("n").alias("_tot"))
    out = per.crossJoin(F.broadcast(tot))
    return out.select(
        F.col(label).cast("int").alias(label), "n", (F.col("_tot") / (2.0 * F.col("n"))).alias("weight")
    ).orderBy(label)


def positive_weight(train: DataFrame, label: str = "is_fraud") -> DataFrame:
    """One row: ``neg``, ``pos`` and ``pos_weight = neg / max(pos, 1)``."""
    out = train.agg(F.count_if(F.col(label) == 0).alias("neg"), F.count_if(F.col(label) == 1).alias("pos"))
    return out.withColumn("pos_weight", F.col("neg").cast("double") / F.greatest(F.col("pos"), F.lit(1)))


def scaler_stats(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row per feature: mean and population standard deviation (1 when it is 0)."""
    aggs = []
    for i, c in enumerate(features):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"_m{i}"), F.stddev_pop(x).alias(f"_s{i}")]
    moments = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("feature"),
            F.col(f"_m{i}").alias("mean"),
            F.when(F.col(f"_s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"_s{i}")).alias("scale"),
        )
        for i, c in enumerate(features)
    ]
    return moments.select(F.inline(F.array(*rows)))


def category_slots(train: DataFrame, column: str) -> DataFrame:
    """Vocabulary of a category column: distinct non-null training values in code-point order.

    Returns ``(value, slot)``.  The values are sorted over many tasks; each task numbers its own range
    on from the number of values in the ranges before it.
    """
    vocab = train.select(F.col(column).alias("value")).filter(F.col("value").isNotNull()).distinct()
    ranges = materialize(vocab.repartitionByRange("value").withColumn("_range", F.spark_partition_id()))
    sizes = sorted(ranges.groupBy("_range").count().collect())  # one row per task
    before = list(itertools.accumulate((n for _, n in sizes), initial=0))
    starts = train.sparkSession.createDataFrame([(r, at) for (r, _), at in zip(sizes, before)], "_range int, _before long")
    place = F.row_number().over(Window.partitionBy("_range").orderBy("value")) - 1
    return ranges.join(F.broadcast(starts), "_range").select("value", (F.col("_before") + place).cast("int").alias("slot"))


def one_hot_slots(rows: DataFrame, train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<c>_slot`` (NULL when NULL or unseen) and ``n_<c>_slots`` for each category column."""
    out = rows
    for c in columns:
        slots = category_slots(train, c)
        sized = slots.agg(F.count(F.lit(1)).cast("int").alias(f"n_{c}_slots"))
        out = out.join(slots.withColumnRenamed("value", c).withColumnRenamed("slot", f"{c}_slot"), c, "left")
        out = out.crossJoin(F.broadcast(sized))
    return out


def gbt_feature_table(
    txns: DataFrame, train_frac: float = 0.6, val_frac: float = 0.2, stats_from: DataFrame | None = None
) -> DataFrame:
    """Model rows: chronological split, prior average filled with the training median, time parts.

    The prior average uses only earlier rows of the same user; its fill value
    is the exact median amount of training rows, so nothing from validation or
    test leaks into the features.
    """
    split = materialize(chrono_split(txns, train_frac, val_frac))
    med = median_value(split.filter(F.col("split") == "train"), "amount", "_fill")
    staged = split.crossJoin(F.broadcast(med))
    feats = user_prior_avg(staged, fill_value=F.col("_fill"), stats_from=split)
    return feats.select(
        "txn_id", "split", "amount", "user_prior_avg_amount",
        hour_of_day("ts").alias("hour"), day_of_week("ts").alias("dow"),
        "device", "country", *[f"f{i}" for i in range(10)], "is_fraud",
    )


# Reference SQL (DuckDB) over views named card_rows and txn_events.
BALANCED_WEIGHTS_SQL = """
SELECT CAST(Class AS INTEGER) AS Class, count(*) AS n,
       (SELECT count(*) FROM card_rows) / (2.0 * count(*)) AS weight
FROM card_rows GROUP BY Class
"""


def standard_scale_sql(features: Sequence[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS feature, avg({c}) AS mean, "
        f"CASE WHEN stddev_pop({c}) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS scale FROM card_rows"
        for c in features
    )


def _chrono_sql() -> str:
    from payscope.operators.rates import CLEAN_TRANSACTIONS_SQL

    return f"""
SELECT t.*, CASE WHEN rn < floor(n * 0.6) THEN 'train' WHEN rn < floor(n * (0.6 + 0.2)) THEN 'val' ELSE 'test' END AS split
FROM (SELECT *, row_number() OVER (ORDER BY ts, txn_id) - 1 AS rn, count(*) OVER () AS n
      FROM ({CLEAN_TRANSACTIONS_SQL})) t
"""


CHRONO_SPLIT_SQL = f"SELECT txn_id, ts, split FROM ({_chrono_sql()})"

POSITIVE_WEIGHTS_SQL = f"""
SELECT count(*) FILTER (WHERE is_fraud = 0) AS neg, count(*) FILTER (WHERE is_fraud = 1) AS pos,
       CAST(count(*) FILTER (WHERE is_fraud = 0) AS DOUBLE) / greatest(count(*) FILTER (WHERE is_fraud = 1), 1)
         AS pos_weight
FROM ({_chrono_sql()}) WHERE split = 'train'
"""

ONE_HOT_ENCODE_SQL = f"""
WITH s AS ({_chrono_sql()}),
dv AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS slot
       FROM (SELECT DISTINCT device AS v FROM s WHERE split = 'train' AND device IS NOT NULL)),
cv AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS slot
       FROM (SELECT DISTINCT country AS v FROM s WHERE split = 'train' AND country IS NOT NULL))
SELECT s.txn_id, dv.slot AS device_slot, cv.slot AS country_slot,
       CAST((SELECT count(*) FROM dv) AS INTEGER) AS n_device_slots,
       CAST((SELECT count(*) FROM cv) AS INTEGER) AS n_country_slots
FROM s LEFT JOIN dv ON s.device = dv.v LEFT JOIN cv ON s.country = cv.v
"""

GBT_FEATURE_TABLE_SQL = f"""
WITH s AS ({_chrono_sql()}),
m AS (SELECT median(amount) AS med FROM s WHERE split = 'train')
SELECT txn_id, split, amount,
       coalesce(avg(amount) OVER (PARTITION BY user_id ORDER BY ts, txn_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), m.med) AS user_prior_avg_amount,
       CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) - 1 AS INTEGER) AS dow, device, country,
       f0, f1, f2, f3, f4, f5, f6, f7, f8, f9, is_fraud
FROM s, m
"""
