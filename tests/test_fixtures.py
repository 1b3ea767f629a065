"""Hand-sized tables with known answers (made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from payscope.operators import features, metrics, profile, quantiles, rates, sequences


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def tiny(spark):
    rows = [
        (1, ts("2024-01-01 00:00:00"), 1, "ios", "DE", 10.0, 0),
        (2, ts("2024-01-01 00:30:00"), 1, "ios", "DE", 20.0, 0),
        (3, ts("2024-01-01 01:00:01"), 1, "ios", "DE", 60.0, 1),
        (4, ts("2024-01-01 01:00:01"), 1, "web", "FR", 30.0, 0),
        (5, ts("2024-01-03 12:00:00"), 2, "web", "FR", 100.0, 1),
        (6, ts("2024-01-04 00:30:00"), 2, "android", "FR", 40.0, 0),
    ]
    schema = "txn_id bigint, ts timestamp_ntz, user_id bigint, device string, country string, amount double, is_fraud int"
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def tiny_scores(spark):
    rows = [(0.9, 1), (0.8, 0), (0.7, 1), (0.7, 1), (0.4, 0), (0.3, 0), (0.2, 1), (0.1, 0)]
    df = spark.createDataFrame(rows, "score double, label int")
    return df.withColumn("model", F.lit("m")).withColumn("split", F.lit("s"))


def by_id(df, col):
    return {r["txn_id"]: r[col] for r in df.collect()}


def test_fraud_rate_by_country_trailing_days(tiny):
    out = {r["country"]: (r["fraud_rate"], r["n"]) for r in rates.fraud_rate_by_country(tiny, 3, 1).collect()}
    assert out == {"DE": (0.5, 2), "FR": (pytest.approx(1 / 3), 3)}


def test_top_devices(tiny):
    out = {r["device"]: (r["fraud_cnt"], r["users"], r["n"]) for r in rates.top_devices_by_fraud(tiny).collect()}
    assert out == {"ios": (1, 1, 3), "web": (1, 2, 2), "android": (0, 1, 1)}


def test_daily_rates_with_empty_day(tiny):
    filled = [r["daily_fraud_rate"] for r in rates.daily_fraud_rate_filled(tiny).collect()]
    assert filled == [0.25, None, 1.0, 0.0]
    assert [r["daily_fraud_rate"] for r in rates.daily_fraud_rate(tiny).collect()] == [0.25, 1.0, 0.0]


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 1])
def test_prior_average(tiny, rows_per_bucket):
    plain = by_id(sequences.user_prior_avg(tiny, rows_per_bucket=rows_per_bucket), "user_prior_avg_amount")
    assert plain == {1: None, 2: 10.0, 3: 15.0, 4: 30.0, 5: None, 6: 100.0}
    filled = by_id(sequences.user_prior_avg(tiny, fill_value=35.0, rows_per_bucket=rows_per_bucket),
                   "user_prior_avg_amount")
    assert filled == {1: 35.0, 2: 10.0, 3: 15.0, 4: 30.0, 5: 35.0, 6: 100.0}


def test_exact_median_is_mean_of_middle_pair(tiny):
    assert quantiles.median_value(tiny, "amount", "m").first()["m"] == 35.0


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 1])
def test_sessions_keep_exact_thirty_minutes(tiny, rows_per_bucket):
    sess = by_id(sequences.sessionize(tiny, rows_per_bucket=rows_per_bucket), "session_id")
    assert sess == {1: 0, 2: 0, 3: 1, 4: 0, 5: 0, 6: 0}
    summary = sequences.session_summary(tiny, rows_per_bucket=rows_per_bucket).collect()
    assert len(summary) == 5
    first = [r for r in summary if r["user_id"] == 1 and r["device"] == "ios" and r["session_id"] == 0][0]
    assert (first["n_events"], first["total_amt"], first["end"]) == (2, 30.0, ts("2024-01-01 00:30:00"))


def test_event_gap(tiny):
    gaps = by_id(sequences.event_gap(tiny), "gap_seconds")
    assert gaps == {1: None, 2: 1800.0, 3: 1801.0, 4: None, 5: None, 6: None}


def test_weekday_monday_zero(tiny):
    assert by_id(rates.time_features(tiny), "dow") == {1: 0, 2: 0, 3: 0, 4: 0, 5: 2, 6: 3}


def test_histogram_three_bins(tiny):
    out = [(r["bin"], r["n"]) for r in profile.histogram(tiny, "amount", 3).collect()]
    assert out == [(0, 3), (1, 2), (2, 1)]


def test_histogram_constant_column_widens(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    out = profile.histogram(df, "x", 2).collect()
    assert [(r["lo"], r["hi"], r["n"]) for r in out] == [(4.5, 5.0, 0), (5.0, 5.5, 2)]


def test_box_stats_whiskers(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 100.0]
    df = spark.createDataFrame([(0, v) for v in vals], "Class int, Amount double")
    r = profile.amount_box_stats(df).first()
    assert (r["q1"], r["median"], r["q3"]) == (2.0, 3.0, 4.0)
    assert (r["whisker_lo"], r["whisker_hi"], r["n_outliers"]) == (1.0, 4.0, 1)


def _metrics(scores, rows_per_bucket=1_000_000):
    table = metrics.threshold_table(scores, rows_per_bucket=rows_per_bucket)
    return table, metrics.class_totals(scores)


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 1])
def test_threshold_table_and_areas(tiny_scores, rows_per_bucket):
    table, totals = _metrics(tiny_scores, rows_per_bucket)
    got = sorted((r["score"], r["tp"], r["fp"]) for r in table.collect())
    assert got == [(0.1, 4, 4), (0.2, 4, 3), (0.3, 3, 3), (0.4, 3, 2), (0.7, 3, 1), (0.8, 1, 1), (0.9, 1, 0)]
    assert metrics.average_precision(table, totals).first()["ap"] == pytest.approx(0.767857, abs=1e-6)
    assert metrics.roc_auc(table, totals).first()["roc_auc"] == 0.6875


def test_roc_curve_thinning_matches_plain_lead(tiny_scores):
    table, totals = _metrics(tiny_scores, 1)
    pts = sorted(((r["fpr"], r["tpr"]) for r in metrics.roc_curve(table, totals).collect()))
    assert pts[0] == (0.0, 0.0) and pts[-1] == (1.0, 1.0)
    full = sorted(((r["fpr"], r["tpr"]) for r in metrics.roc_curve(table, totals, drop_intermediate=False).collect()))
    assert set(pts) <= set(full) and len(full) == 8


def test_pickers(tiny_scores):
    table, totals = _metrics(tiny_scores)
    best = metrics.best_f1_threshold(table, totals).first()
    assert (best["threshold"], best["f1"]) == (0.7, 0.75)
    assert metrics.pick_threshold_precision(table, totals, 0.7).first()["threshold"] == 0.7
    assert metrics.pick_threshold_precision(table, totals, 0.9).first()["threshold"] == 0.9
    assert metrics.pick_threshold_precision(table, totals, 0.5).first()["threshold"] == 0.1
    bad = metrics.pick_threshold_precision(table, totals, 1.1).first()
    assert (bad["feasible"], bad["threshold"]) == (False, None)


def test_compat_pickers(tiny_scores):
    table, totals = _metrics(tiny_scores)
    got = {r["picker"]: r for r in metrics.pick_threshold_compat(table, totals, 0.9).collect()}
    assert got["utils_f1"]["threshold"] == 0.4 and got["utils_f1"]["f1"] == pytest.approx(0.75)
    assert got["drill_f1"]["threshold"] == 0.4
    assert got["drill_precision"]["threshold"] == 0.8
    floor_07 = {r["picker"]: r for r in metrics.pick_threshold_compat(table, totals, 0.7).collect()}
    assert floor_07["drill_precision"]["threshold"] == 0.4
    floor_05 = {r["picker"]: r for r in metrics.pick_threshold_compat(table, totals, 0.5).collect()}
    assert floor_05["drill_precision"]["threshold"] == 1.0
    over = {r["picker"]: r for r in metrics.pick_threshold_compat(table, totals, 1.1).collect()}
    assert (over["drill_precision"]["threshold"], over["drill_precision"]["precision"]) == (1.0, 1.0)


def test_compat_infeasible_floor_returns_top_score(spark, tiny_scores):
    relabelled = tiny_scores.withColumn("label", F.when(F.col("score") == 0.9, 0).otherwise(F.col("label")))
    table, totals = _metrics(relabelled)
    assert metrics.pick_threshold_precision(table, totals, 0.9).first()["feasible"] is False
    got = {r["picker"]: r for r in metrics.pick_threshold_compat(table, totals, 0.9).collect()}
    r = got["drill_precision"]
    assert (r["threshold"], r["precision"], r["recall"]) == (0.9, 1.0, 0.0)


def test_confusion_and_report(tiny_scores):
    cells = metrics.confusion_counts(tiny_scores, 0.7).first()
    assert (cells["tn"], cells["fp"], cells["fn"], cells["tp"]) == (3, 1, 1, 3)
    report = {r["row_label"]: r for r in metrics.classification_report(metrics.confusion_counts(tiny_scores, 0.7)).collect()}
    assert report["accuracy"]["f1"] == 0.75 and report["accuracy"]["precision"] is None
    assert report["1"]["precision"] == 0.75 and report["weighted avg"]["support"] == 8


def test_one_class_gives_null_area(spark):
    df = spark.createDataFrame([(0.2, 0), (0.4, 0)], "score double, label int")
    df = df.withColumn("model", F.lit("m")).withColumn("split", F.lit("s"))
    table, totals = _metrics(df)
    assert metrics.roc_auc(table, totals).first()["roc_auc"] is None
    cells = metrics.confusion_counts(df, 0.5).first()
    assert (cells["tn"], cells["fp"], cells["fn"], cells["tp"]) == (2, 0, 0, 0)


def test_score_at_threshold_is_positive(tiny_scores):
    preds = {r["score"]: r["pred"] for r in metrics.apply_threshold(tiny_scores, 0.7).collect()}
    assert preds[0.7] == 1 and preds[0.4] == 0


def test_empty_input_keeps_schema(spark, tiny):
    empty = tiny.limit(0)
    assert rates.fraud_rate_by_country(empty, 30, 1).count() == 0
    assert sequences.session_summary(empty).count() == 0
    assert rates.daily_fraud_rate_filled(empty).count() == 0
