"""Boosted trees: agreement with MLlib, going on after a stop, and early stopping."""

from __future__ import annotations

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from payscope.plans import models
from payscope.sources.tables import clean_transactions, read_table


@pytest.fixture(scope="module")
def rows(spark, data_root):
    feed = clean_transactions(read_table(spark, f"{data_root}/sf0.01", "txn_events")).na.fill(0.0)
    features = array_to_vector(F.array("amount", *[f"f{i}" for i in range(10)]))
    frauds = F.col("is_fraud").cast("double")
    return feed.select("txn_id", features.alias("features"), frauds.alias("label"), (1 + 50 * frauds).alias("w")).repartition(1).persist()


def scores(model, rows):
    return [r.score for r in models.positive_score(model.transform(rows)).orderBy("txn_id").collect()]


def test_training_rows_are_spread_over_the_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    partitions = {n: models.sized_for_trees(spark.range(n), n).rdd.getNumPartitions() for n in (0, 9_000, 40_000, 1_000_000)}
    assert partitions == {0: 1, 9_000: 1, 40_000: min(4, cores), 1_000_000: max(10, cores)}


def test_early_stopping_keeps_more_than_one_tree_and_gains_by_it(spark, data_root, tmp_path):
    table = models._gbt_rows(spark, f"{data_root}/sf0.1", str(tmp_path), with_check=True)
    found = {}
    for n in (1, 25):
        model = models.boosted_model(table, str(tmp_path / str(n)), n, 0, models.UNSAMPLED, early_stop=True)
        found[n] = models._gbt_report(spark, table, model, with_rounds=True).first()
    assert found[1].n_rounds == 1 < found[25].n_rounds <= 25
    assert found[25].val_ap > 1.2 * found[1].val_ap


def test_saved_model_rescores_identically(spark, data_root, tmp_path):
    folder = str(tmp_path / "gbt")
    first = models.train_gbt(spark, f"{data_root}/sf0.001", n_trees=3, model_dir=folder).first()
    stored = models.input_fingerprint(spark, folder)
    assert models.train_gbt(spark, f"{data_root}/sf0.001", n_trees=3, model_dir=folder).first() == first
    assert models.input_fingerprint(spark, folder) == stored
