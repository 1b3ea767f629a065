"""Training on the card table, the saved bundle, and scoring feeds with it."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from payscope.plans import cards, models
from payscope.sources.bundles import BundleError
from payscope.sources.tables import CARD_FEATURES, read_table


def saved_model(spark, data_dir, kind, path, threshold=0.3, features=CARD_FEATURES):
    rows = read_table(spark, data_dir, "card_rows")
    rows = rows.withColumn("label", F.col("Class").cast("double")).withColumn("_h", F.xxhash64(*rows.columns))
    scaler, zcols = models.scaler_transformer(rows, CARD_FEATURES)
    prep = [scaler, VectorAssembler(inputCols=zcols, outputCol="features")]
    model = models.fit_card_model(kind, PipelineModel(stages=prep).transform(rows), len(zcols), mlp_max_iter=6)
    pipeline = PipelineModel(stages=[*prep, model])
    models.save_bundle(pipeline, features, threshold, path, kind)
    return pipeline


@pytest.mark.parametrize("kind", ["logreg", "mlp"])
def test_feed_is_scored_as_before_saving(spark, data_root, tmp_path, kind):
    d = f"{data_root}/sf0.01"
    pipeline = saved_model(spark, d, kind, str(tmp_path / kind))
    feed = cards.parse_feed(spark, d)
    want = {(r.file_id, r.line_no): r.score for r in models.positive_score(pipeline.transform(feed)).collect()}
    got = models.score_feed_with_trained_model(spark, d, bundle=str(tmp_path / kind)).collect()
    assert {(r.file_id, r.line_no): r.score for r in got} == want and len(got) == len(want)
    assert {r.threshold for r in got} == {0.3}
    assert all(r.pred == int(r.score >= 0.3) for r in got)
    first = models.score_feed_with_trained_model(spark, d, head=7, bundle=str(tmp_path / kind)).collect()
    assert sorted((r.file_id, r.line_no) for r in first) == sorted(want)[:7]


def test_one_error_names_every_missing_feature(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.001"
    saved_model(spark, d, "logreg", str(tmp_path / "b"), None, ["V1", "V29", "Amount", "device_age"])
    with pytest.raises(BundleError, match="V29, device_age"):
        models.score_feed_with_trained_model(spark, d, bundle=str(tmp_path / "b"))
    assert models.load_bundle(spark, str(tmp_path / "b"))[2] == 0.5


@pytest.mark.parametrize("threshold_on", ["val", "test"])
def test_training_chooses_and_reports(spark, data_root, tmp_path, threshold_on):
    d = f"{data_root}/sf0.1"
    r = models.train_and_select_model(spark, d, out_dir=str(tmp_path / "run"), mlp_max_iter=9, threshold_on=threshold_on).first()
    split = {(s["split"], s["Class"]): s["n"] for s in cards.stratified_split(spark, d).collect()}
    assert (r.fn + r.tp, r.tn + r.fp) == (split["test", 1], split["test", 0])
    assert r.chosen == ("mlp" if r.val_ap_mlp > r.val_ap_logreg else "logreg")
    assert r.f1_at_best == pytest.approx(2 * r.tp / (2 * r.tp + r.fp + r.fn))
    assert r.test_ap > 5 * split["test", 1] / (split["test", 1] + split["test", 0])
    assert models.load_bundle(spark, str(tmp_path / "run" / "bundle"))[2] == r.threshold


def test_trained_bundle_is_kept_for_the_same_table(spark, data_root):
    d = f"{data_root}/sf0.01"
    path = models.trained_bundle(spark, d)
    before = models.input_fingerprint(spark, path)
    scored = models.score_feed_with_trained_model(spark, d)
    assert scored.count() == cards.parse_feed(spark, d).count()
    assert models.input_fingerprint(spark, path) == before
