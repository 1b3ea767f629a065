"""Card-table and feed jobs against plain Python."""

from __future__ import annotations

import math

import pytest

from payscope.operators import metrics
from payscope.plans import cards, models, reports
from payscope.sources.tables import CARD_FEATURES, read_table
from tests.compare import same_rows, spark_rows


def test_labeled_features_keep_table_order(spark, data_root):
    d = f"{data_root}/sf0.001"
    stored = read_table(spark, d, "card_rows").collect()
    got = cards.labeled_features(spark, d).collect()
    assert same_rows([(tuple(r.features), r.label) for r in got], [(tuple(float(r[c]) for c in CARD_FEATURES), r["Class"]) for r in stored])
    assert {tuple(r.feature_names) for r in got} == {tuple(CARD_FEATURES)}


def test_bundle_scores_follow_the_logistic_formula(spark, data_root):
    d = f"{data_root}/sf0.001"
    bundle = read_table(spark, d, "model_bundles").filter("bundle_id = 'card-logreg-0001'").first()

    def score(row):
        terms = zip(bundle.weights, bundle.features, bundle.means, bundle.scales, strict=True)
        return 1 / (1 + math.exp(-(bundle.intercept + sum(w * (row[f] - m) / s for w, f, m, s in terms))))

    limit = 0.5 if bundle.threshold is None else bundle.threshold
    want = [(r["Time"], r["Amount"], r["Class"], score(r), int(score(r) >= limit)) for r in read_table(spark, d, "card_rows").collect()]
    assert same_rows(spark_rows(cards.batch_score_card_rows(spark, d)), want)
    feed = [(r.file_id, r.line_no, score(r), int(score(r) >= limit)) for r in cards.parse_feed(spark, d).collect()]
    assert same_rows(spark_rows(cards.batch_score_feed(spark, d)), feed)


def test_approximate_quartiles_are_close_in_rank(spark, data_root):
    d = f"{data_root}/sf0.1"
    amounts: dict = {}
    for r in read_table(spark, d, "card_rows").select("Class", "Amount").collect():
        amounts.setdefault(r["Class"], []).append(r["Amount"])
    for r in cards.approx_amount_quartiles_by_class(spark, d).collect():
        mine = amounts[r.label]
        assert r.n == len(mine)
        for share, value in ((0.25, r.q1), (0.5, r["median"]), (0.75, r.q3)):
            below, upto = sum(a < value for a in mine), sum(a <= value for a in mine)
            assert below - 2 - 0.001 * r.n <= share * r.n <= upto + 2 + 0.001 * r.n


def test_exploration_report_lists_what_it_wrote(spark, data_root, tmp_path):
    index = reports.eda_report(spark, f"{data_root}/sf0.001", str(tmp_path)).collect()
    assert {r.section: r.n_rows for r in index}.items() >= {"head": 5, "tail": 5, "class_histogram": 3, "amount_histogram": 30, "profile": 1}.items()
    assert all(spark.read.parquet(r.path).count() == r.n_rows for r in index)


def test_network_finds_held_out_frauds(spark, data_root):
    d = f"{data_root}/sf0.1"
    r = models.train_mlp(spark, d, max_iter=12).first()
    split = {(s["split"], s["Class"]): s["n"] for s in cards.stratified_split(spark, d).collect()}
    for name, ap in (("val", r.val_ap), ("test", r.test_ap)):
        assert ap > 5 * split[name, 1] / (split[name, 0] + split[name, 1])


def test_precision_floor_is_met_exactly(spark):
    """9 of 10 is a precision of 0.9, although 0.9 has no exact binary form."""
    scored = spark.createDataFrame([(1, 0.9)] * 9 + [(0, 0.9)] + [(1, 0.5)] + [(0, 0.5)] * 5, "label int, score double")
    table, totals = metrics.threshold_table(scored, []), metrics.class_totals(scored, [])
    found = metrics.pick_threshold_precision(table, totals, 0.9, []).first()
    assert (found.feasible, found.threshold, found.precision, found.recall) == (True, 0.9, 0.9, 0.9)


def test_file_without_a_header_line_is_quarantined(spark, tmp_path):
    """A made-up feed file whose first line got lost."""
    line = ",".join(["1.0"] * 31)
    spark.createDataFrame([("lost.csv", 2, line), ("lost.csv", 3, line)], "file_id string, line_no long, line string").write.parquet(str(tmp_path / "card_csv_lines.parquet"))
    assert [r.reason for r in cards.card_csv_quarantine(spark, str(tmp_path)).collect()] == ["header", "header"]
    assert cards.card_csv_ingest(spark, str(tmp_path)).count() == 0
