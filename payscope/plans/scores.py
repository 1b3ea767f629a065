"""Jobs over ``model_scores``: curves, areas, threshold choice and reports.

Each (model, txn_id) counts once and rows without a score are left out
(:func:`payscope.sources.tables.clean_scores`).  Groups are (model, split).
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.functions.columns import ratio_or
from payscope.operators import metrics
from payscope.operators.ordering import join_on_keys
from payscope.session import run_dir
from payscope.sources.tables import clean_scores, read_table

G = list(metrics.GROUPS)


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_scores(read_table(spark, data_dir, "model_scores"))


def _table_and_totals(spark: SparkSession, data_dir: str):
    scored = _scored(spark, data_dir)
    return scored, metrics.threshold_table(scored), metrics.class_totals(scored)


def threshold_table(spark: SparkSession, data_dir: str) -> DataFrame:
    _, table, _ = _table_and_totals(spark, data_dir)
    return table


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    _, table, totals = _table_and_totals(spark, data_dir)
    return metrics.pr_curve(table, totals)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    _, table, totals = _table_and_totals(spark, data_dir)
    return metrics.average_precision(table, totals)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    _, table, totals = _table_and_totals(spark, data_dir)
    return metrics.roc_curve(table, totals)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    _, table, totals = _table_and_totals(spark, data_dir)
    return metrics.roc_auc(table, totals)


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    _, table, totals = _table_and_totals(spark, data_dir)
    return metrics.best_f1_threshold(table, totals).select(*G, "threshold", "f1")


def pick_threshold_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    _, table, totals = _table_and_totals(spark, data_dir)
    return metrics.pick_threshold_f1(table, totals)


def pick_threshold_precision(spark: SparkSession, data_dir: str, min_precision: float = 0.9) -> DataFrame:
    _, table, totals = _table_and_totals(spark, data_dir)
    return metrics.pick_threshold_precision(table, totals, min_precision)


def pick_threshold_compat(spark: SparkSession, data_dir: str, min_precision: float = 0.9) -> DataFrame:
    _, table, totals = _table_and_totals(spark, data_dir)
    return metrics.pick_threshold_compat(table, totals, min_precision)


def confusion_matrix(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    return metrics.confusion_counts(_scored(spark, data_dir), threshold)


def classification_report(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    return metrics.classification_report(metrics.confusion_counts(_scored(spark, data_dir), threshold))


def thresholded_predictions(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    out = metrics.apply_threshold(_scored(spark, data_dir), threshold)
    return out.select("model", "txn_id", "split", "label", "score", "pred")


def evaluation_record(scored: DataFrame, table: DataFrame, totals: DataFrame) -> DataFrame:
    """ROC area, average precision, best-F1 threshold, its F1 and the confusion at it, per group."""
    auc = metrics.roc_auc(table, totals)
    ap = metrics.average_precision(table, totals)
    best = metrics.best_f1_threshold(table, totals).select(
        *G, F.col("threshold").alias("best_threshold"), F.col("f1").alias("f1_at_best")
    )
    staged = join_on_keys(scored, best.select(*G, "best_threshold"), G, broadcast=True)
    cells = metrics.confusion_counts(staged, F.col("best_threshold"))
    rec = totals.select(*G, "n", F.col("n_pos").alias("n_pos"))
    for part in (auc, ap, best, cells):
        rec = join_on_keys(rec, part, G, "left")
    return rec.select(*G, "n", "n_pos", "roc_auc", "ap", "best_threshold", "f1_at_best", "tn", "fp", "fn", "tp")


def evaluate_binary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One record per (model, split); writes the threshold table, ROC and PR points and the record.

    The threshold table is written once and read back, so the curves and the
    record share it instead of recomputing it.
    """
    out_dir = out_dir or run_dir(spark, "evaluate_binary")
    scored = _scored(spark, data_dir)
    metrics.threshold_table(scored).write.mode("overwrite").parquet(f"{out_dir}/threshold_table")
    table = spark.read.parquet(f"{out_dir}/threshold_table")
    totals = table.groupBy(*G).agg(
        F.sum(F.col("pos") + F.col("neg")).alias("n"), F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg")
    )
    metrics.roc_curve(table, totals).write.mode("overwrite").parquet(f"{out_dir}/roc_curve")
    metrics.pr_curve(table, totals).write.mode("overwrite").parquet(f"{out_dir}/pr_curve")
    evaluation_record(scored, table, totals).write.mode("overwrite").parquet(f"{out_dir}/record")
    return spark.read.parquet(f"{out_dir}/record")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision and ROC area of every model on every split, with failed-scoring counts."""
    raw = clean_scores(read_table(spark, data_dir, "model_scores"), keep_null_scores=True)
    nulls = raw.groupBy(*G).agg(F.count_if(F.col("score").isNull()).alias("n_null_scores"))
    scored = raw.filter(F.col("score").isNotNull())
    table, totals = metrics.threshold_table(scored), metrics.class_totals(scored)
    out = totals.select(*G, "n", F.col("n_pos").alias("n_pos"))
    out = join_on_keys(out, metrics.average_precision(table, totals), G, "left")
    out = join_on_keys(out, metrics.roc_auc(table, totals), G, "left")
    out = join_on_keys(out, nulls, G, "left")
    return out.select(*G, "n", "n_pos", "ap", "roc_auc", F.coalesce("n_null_scores", F.lit(0)).alias("n_null_scores"))


def val_threshold_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-F1 threshold on validation, applied to the test rows of the same model."""
    scored = _scored(spark, data_dir)
    val = scored.filter(F.col("split") == "val")
    table, totals = metrics.threshold_table(val), metrics.class_totals(val)
    best = metrics.best_f1_threshold(table, totals).select("model", "threshold")
    test = scored.filter(F.col("split") == "test")
    staged = join_on_keys(test, best, ["model"], broadcast=True)
    cells = metrics.confusion_counts(staged, F.col("threshold"), groups=["model"])
    out = join_on_keys(best, cells, ["model"], "left")

    def z(num, den):
        return ratio_or(num, den, 0.0)

    tp, fp, fn = F.coalesce("tp", F.lit(0)), F.coalesce("fp", F.lit(0)), F.coalesce("fn", F.lit(0))
    return out.select(
        "model", "threshold",
        F.coalesce("tn", F.lit(0)).alias("tn"), fp.alias("fp"), fn.alias("fn"), tp.alias("tp"),
        z(tp, tp + fp).alias("precision"), z(tp, tp + fn).alias("recall"), z(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model with the highest validation average precision; ties to ``logreg``, then by name."""
    val = _scored(spark, data_dir).filter(F.col("split") == "val")
    ap = metrics.average_precision(metrics.threshold_table(val), metrics.class_totals(val))
    # Sums of doubles vary in their last digits, which must not decide a tie.
    ranked = ap.orderBy(
        F.col("ap").isNull().asc(), F.round("ap", 12).desc(), (F.col("model") == "logreg").desc(), F.col("model").asc()
    )
    return ranked.limit(1).select("model", F.col("ap").alias("val_ap"))


def calibrate_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validation and test scores with the fraud probability that validation rows show for them.

    Per model, isotonic regression finds the rising function of the score closest to the validation labels; it
    runs straight between neighbouring scores.  Each calibration is saved as ``<out_dir>/<model>``.  A
    model without validation rows gets no probability.
    """
    out_dir = out_dir or run_dir(spark, "calibrate_scores")
    scored = _scored(spark, data_dir).filter(F.col("split").isin("val", "test"))
    val = scored.filter(F.col("split") == "val")
    points = val.groupBy("model", "score").agg(F.avg("label").alias("share"), F.count("*").cast("double").alias("rows")).persist()
    fitted = scored.withColumn("probability", F.lit(None).cast("double")).limit(0)
    names = [r[0] for r in points.select("model").distinct().collect()]
    for name in names:
        mine = points.filter(F.col("model") == name)
        model = IsotonicRegression(featuresCol="score", labelCol="share", weightCol="rows", predictionCol="probability").fit(mine)
        model.write().overwrite().save(f"{out_dir}/{name}")
        fitted = fitted.unionByName(model.transform(scored.filter(F.col("model") == name)))
    points.unpersist()
    rest = scored.filter(~F.col("model").isin(names)).withColumn("probability", F.lit(None).cast("double"))
    return fitted.unionByName(rest).select("model", "txn_id", "split", "label", "score", "probability")
