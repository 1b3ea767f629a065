"""Queries without reference SQL, checked against direct NumPy / Python computations."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from payscope.operators.ordering import add_order_bucket
from payscope.plans import cards, scores, transactions
from payscope.sources.tables import read_table


def _groups(spark, d):
    pdf = read_table(spark, d, "model_scores").toPandas().drop_duplicates()
    pdf = pdf[pdf["score"].notna() & ~np.isnan(pdf["score"].astype(float))]
    return {k: (g["label"].to_numpy(int), g["score"].to_numpy(float)) for k, g in pdf.groupby(["model", "split"])}


def _curve(y, s):
    t = np.unique(s)                                   # ascending distinct scores
    tp = np.array([np.sum((s >= x) & (y == 1)) for x in t], dtype=float)
    fp = np.array([np.sum((s >= x) & (y == 0)) for x in t], dtype=float)
    p = tp / (tp + fp)
    r = tp / max(np.sum(y == 1), 1)
    return t, np.append(p, 1.0), np.append(r, 0.0)


def test_compat_pickers_follow_the_original_rules(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    got = {(r["model"], r["split"], r["picker"]): r for r in scores.pick_threshold_compat(spark, d).collect()}
    for (m, sp), (y, s) in _groups(spark, d).items():
        if np.sum(y == 1) == 0:
            continue
        t, p, r = _curve(y, s)
        g = 2 * p * r / (p + r + 1e-12)
        j = 1 + int(np.argmax(g[1:]))
        assert got[(m, sp, "utils_f1")]["threshold"] == t[j - 1]
        assert got[(m, sp, "utils_f1")]["f1"] == pytest.approx(g[j], rel=1e-12)
        j = int(np.argmax(g))
        assert got[(m, sp, "drill_f1")]["threshold"] == (0.5 if j == 0 else t[j - 1])
        ok = np.where(p >= 0.9)[0]
        j = int(ok[np.argmax(r[ok])])
        assert got[(m, sp, "drill_precision")]["threshold"] == (1.0 if j == 0 else t[j - 1])
        assert got[(m, sp, "drill_precision")]["recall"] == pytest.approx(r[j])


def test_classification_report_counts(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    rep = {(r["model"], r["split"], r["row_label"]): r for r in scores.classification_report(spark, d).collect()}
    for (m, sp), (y, s) in _groups(spark, d).items():
        pred = (s >= 0.5).astype(int)
        for c in (0, 1):
            tp = np.sum((pred == c) & (y == c))
            prec = tp / np.sum(pred == c) if np.sum(pred == c) else 0.0
            rec = tp / np.sum(y == c) if np.sum(y == c) else 0.0
            row = rep[(m, sp, str(c))]
            assert row["precision"] == pytest.approx(prec) and row["recall"] == pytest.approx(rec)
            assert row["support"] == np.sum(y == c)
        assert rep[(m, sp, "accuracy")]["f1"] == pytest.approx(np.mean(pred == y))


def test_evaluate_binary_is_consistent(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.01")
    rec = {(r["model"], r["split"]): r for r in scores.evaluate_binary(spark, d, str(tmp_path / "ev")).collect()}
    for (m, sp), (y, s) in _groups(spark, d).items():
        r = rec[(m, sp)]
        assert r["n"] == len(y) and r["n_pos"] == np.sum(y == 1)
        assert r["tn"] + r["fp"] + r["fn"] + r["tp"] == len(y)
        if r["best_threshold"] is not None:
            assert r["tp"] == np.sum((s >= r["best_threshold"]) & (y == 1))
    assert spark.read.parquet(str(tmp_path / "ev" / "roc_curve")).count() > 0
    assert spark.read.parquet(str(tmp_path / "ev" / "pr_curve")).count() > 0


def test_approximate_median_rank_error(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    pdf = read_table(spark, d, "txn_events").toPandas().groupby("txn_id").first()
    amounts = np.sort(pdf["amount"].dropna().to_numpy())
    amounts = amounts[~np.isnan(amounts)]
    r = transactions.approx_median_amount(spark, d).first()
    assert r["n_amounts"] == len(amounts)
    lo, hi = np.searchsorted(amounts, r["median_amount"], "left"), np.searchsorted(amounts, r["median_amount"], "right")
    target = len(amounts) / 2
    assert lo - 0.01 * len(amounts) <= target <= hi + 0.01 * len(amounts)


def test_card_head_and_tail_follow_file_and_line_order(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    rows = sorted((r["file_id"], r["line_no"]) for r in cards.parse_feed(spark, d).select("file_id", "line_no").collect())
    head = [(r["file_id"], r["line_no"]) for r in cards.card_head(spark, d).collect()]
    tail = [(r["file_id"], r["line_no"]) for r in cards.card_tail(spark, d).collect()]
    assert head == rows[:5] and tail == rows[-5:]


def test_approx_distinct_users_within_five_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    exact = {r["device"]: r["users"] for r in transactions.top_devices_by_fraud(spark, d).collect()}
    for r in transactions.approx_distinct_users_by_device(spark, d).collect():
        assert abs(r["users_approx"] - exact[r["device"]]) <= max(1, math.ceil(0.05 * exact[r["device"]]))


def test_order_buckets_stay_even_with_outliers_and_crowding(spark):
    rows = spark.range(6500).select((F.col("id") + 1_700_000_000).alias("late"), F.pow(F.col("id") / 6500, 6).alias("crowded"))
    rows = rows.union(spark.createDataFrame([(0, 1.0)], "late long, crowded double"))
    for column in ("late", "crowded"):
        for descending in (False, True):
            got = add_order_bucket(rows, column, 100, descending=descending)
            sizes = got.groupBy("_bucket").agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
            found = sizes.orderBy("_bucket", ascending=not descending).collect()
            assert max(r.n for r in found) <= 300
            assert all(a.high < b.low for a, b in zip(found, found[1:]))
