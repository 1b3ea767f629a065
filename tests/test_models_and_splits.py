"""Splits, skew-safe orderings and the model jobs on the smaller scales."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from payscope.operators import metrics, sequences
from payscope.plans import models
from payscope.sources.tables import CARD_FEATURES, clean_scores, clean_transactions, read_table
from tests.compare import same_rows, spark_rows


def test_bucketed_sequences_ignore_partitioning(spark, data_root):
    txns = clean_transactions(read_table(spark, os.path.join(data_root, "sf0.001"), "txn_events"))
    base = sequences.session_summary(txns.repartition(1))
    small = sequences.session_summary(txns.repartition(16), rows_per_bucket=3)
    assert same_rows(spark_rows(base), spark_rows(small))
    prior = sequences.user_prior_avg(txns.select("txn_id", "user_id", "ts", "amount"))
    prior_small = sequences.user_prior_avg(txns.select("txn_id", "user_id", "ts", "amount").repartition(5),
                                           rows_per_bucket=2)
    assert same_rows(spark_rows(prior), spark_rows(prior_small))


def test_threshold_table_laws(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "sf0.01"), "model_scores")
    s = clean_scores(raw)
    table = metrics.threshold_table(s, rows_per_bucket=10)
    totals = metrics.class_totals(s)
    joined = metrics.with_totals(table, totals)
    lowest = joined.groupBy("model", "split").agg(F.min_by(F.struct("tp", "fp", "n_pos", "n_neg"), "score").alias("x"))
    for r in lowest.collect():
        assert (r["x"]["tp"], r["x"]["fp"]) == (r["x"]["n_pos"], r["x"]["n_neg"])


def _newton(df):
    X = df[CARD_FEATURES].to_numpy(float)
    y = df["Class"].to_numpy(int)
    mu, sd = X.mean(0), X.std(0)
    sd[sd == 0] = 1
    A = np.hstack([np.ones((len(y), 1)), (X - mu) / sd])
    s = len(y) / (2 * np.bincount(y, minlength=2)[y])
    ypm, theta = 2 * y - 1, np.zeros(A.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(ypm * (A @ theta)))
        g = -(A.T @ (s * ypm * p))
        g[1:] += theta[1:]
        H = A.T @ (A * (s * p * (1 - p))[:, None])
        H[1:, 1:] += np.eye(A.shape[1] - 1)
        step = np.linalg.solve(H, g)
        theta -= step
        if np.abs(step).max() < 1e-12:
            break
    return theta


def test_logistic_matches_newton_solution(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    got = {r["term"]: r["coefficient"] for r in models.train_logistic(spark, d).collect()}
    want = _newton(read_table(spark, d, "card_rows").toPandas())
    names = ["intercept"] + CARD_FEATURES
    for name, w in zip(names, want):
        assert got[name] == pytest.approx(w, rel=1e-4, abs=1e-6), name


def test_mlp_job_reports_held_out_sizes(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    r = models.train_mlp(spark, d, max_iter=4).first()
    n = read_table(spark, d, "card_rows").count()
    n_test = math.ceil(0.2 * n)
    assert (r["n_test"], r["n_val"]) == (n_test, math.ceil(0.2 * (n - n_test)))
    for ap in (r["val_ap"], r["test_ap"]):
        assert ap is None or 0.0 <= ap <= 1.0


def test_saved_bundle_scores_identically(spark, data_root, tmp_path):
    from pyspark.ml.feature import VectorAssembler

    d = os.path.join(data_root, "sf0.01")
    cards = read_table(spark, d, "card_rows").withColumn("label", F.col("Class").cast("double"))
    scaler, zcols = models.scaler_transformer(cards, CARD_FEATURES)
    prep = PipelineModel(stages=[scaler, VectorAssembler(inputCols=zcols, outputCol="features")])
    rows = models.balanced_weight_column(prep.transform(cards))
    lr = models.logistic_regression(rows.agg(F.sum("w")).first()[0], max_iter=50).fit(rows)
    path = str(tmp_path / "bundle")
    models.save_bundle(PipelineModel(stages=[*prep.stages, lr]), CARD_FEATURES, 0.7, path, "logreg")
    keyed = cards.withColumn("rid", F.monotonically_increasing_id()).cache()
    direct = models.positive_score(lr.transform(prep.transform(keyed))).select("rid", "score")
    loaded = models.score_with_bundle(spark, path, keyed, keep=["rid"])
    joined = direct.join(loaded, "rid")
    assert joined.count() == cards.count()
    assert joined.filter(direct["score"] != loaded["score"]).count() == 0
    assert joined.filter((loaded["score"] >= 0.7).cast("int") != loaded["pred"]).count() == 0


def test_velocity_ignores_bucketing(spark, data_root):
    txns = clean_transactions(read_table(spark, os.path.join(data_root, "sf0.001"), "txn_events"))
    txns = txns.select("txn_id", "user_id", "ts", "amount")
    a = sequences.user_velocity(txns).select("txn_id", "n_prev_window", "amt_prev_window")
    b = sequences.user_velocity(txns.repartition(5), rows_per_bucket=2).select("txn_id", "n_prev_window", "amt_prev_window")
    assert same_rows(spark_rows(a), spark_rows(b))
