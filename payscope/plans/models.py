"""Model training and evaluation jobs on MLlib.

* Logistic regression with class-balanced weights and an L2 penalty on
  standardized card features; the objective
  ``0.5 |w|^2 + C * sum_i s_i * log(1 + exp(-y_i (b + w.x_i)))`` maps onto
  MLlib's averaged objective with ``regParam = 1 / (C * sum_i s_i)``.
* A 64-32 multilayer perceptron.  MLlib's network uses sigmoid hidden units
  and L-BFGS; early stopping is done here by training in short rounds that
  resume from the previous weights and keeping the round with the best
  average precision on a held-back tenth of the training rows.
* Gradient-boosted trees on the transaction feature table, weighted towards
  the rare positives.  MLlib samples columns per split rather than per tree
  and has no leaf penalty; the settings otherwise follow the usual
  500 rounds, depth 6, rate 0.05, 0.8 row and column sampling.

Training data never passes through the driver: only statistics (means,
scales, class counts) and fitted parameters do.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.operators import metrics
from payscope.operators.boosting import boost
from payscope.operators.features import gbt_feature_table, one_hot_slots, positive_weight, scaler_stats
from payscope.operators.ordering import join_on_keys
from payscope.operators.quantiles import median_value
from payscope.operators.splits import stratified_split
from payscope.plans.cards import FEED_KEY, check_feed_headers, parse_feed
from payscope.session import exists, materialize, publish, run_dir, shared_dir
from payscope.sources.bundles import require_columns
from payscope.sources.tables import CARD_FEATURES, clean_transactions, read_table

GBT_NUMERIC = ["amount", "user_prior_avg_amount", "hour", "dow"] + [f"f{i}" for i in range(10)]


# Shared pieces --------------------------------------------------------------

def positive_score(predictions: DataFrame) -> DataFrame:
    """Add ``score``: the positive-class probability of an MLlib prediction."""
    return predictions.withColumn("score", vector_to_array("probability")[1])


def ap_by(scored: DataFrame, groups) -> DataFrame:
    """Average precision of ``score`` against ``label`` per group."""
    table, totals = metrics.threshold_table(scored, groups), metrics.class_totals(scored, groups)
    return metrics.average_precision(table, totals, groups)


def scaler_transformer(df: DataFrame, features, suffix: str = "_z") -> tuple[SQLTransformer, list[str]]:
    """A saved-with-the-model transformer applying z-scores fitted on ``df``.

    Statistics come from one aggregate (one row per feature reaches the driver).
    """
    stats = {r["feature"]: (r["mean"], r["scale"]) for r in scaler_stats(df, features).collect()}
    exprs = ", ".join(f"(CAST(`{c}` AS DOUBLE) - ({stats[c][0]!r})) / ({stats[c][1]!r}) AS `{c}{suffix}`" for c in features)
    return SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__"), [c + suffix for c in features]


def logistic_regression(n_weighted: float, c: float = 1.0, max_iter: int = 2000, tol: float = 1e-10,
                        weight_col: str = "w", features_col: str = "features") -> LogisticRegression:
    """L2 logistic regression whose MLlib objective equals the C-scaled, weighted one."""
    return LogisticRegression(
        featuresCol=features_col, labelCol="label", weightCol=weight_col,
        regParam=1.0 / (c * n_weighted), elasticNetParam=0.0, standardization=False,
        maxIter=max_iter, tol=tol, fitIntercept=True,
    )


ROWS_PER_TRAINING_PARTITION = 100_000


def sized_for_training(df: DataFrame, n_rows: int, rows_per_partition: int = ROWS_PER_TRAINING_PARTITION) -> DataFrame:
    """Deal training rows to partitions of about ``rows_per_partition`` rows.

    Iterative learners run one Spark job or more per iteration; on small inputs most
    of each job is task overhead.  The rows are shuffled, so that whatever computes them keeps its own tasks.
    """
    return df.repartition(max(1, -(-n_rows // rows_per_partition)))


ROWS_PER_TREE_TASK = 10_000


def sized_for_trees(df: DataFrame, n_rows: int) -> DataFrame:
    """Deal training rows to the cluster's cores, or to more partitions if those would exceed the usual training size.

    Each level of a tree passes over all rows, which takes longer than starting the tasks from about
    ``ROWS_PER_TREE_TASK`` rows on.
    """
    spread = min(-(-n_rows // ROWS_PER_TREE_TASK), df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(max(1, spread, -(-n_rows // ROWS_PER_TRAINING_PARTITION)))


def balanced_weight_column(df: DataFrame, label: str = "label") -> DataFrame:
    """Add ``w = n / (2 * n_class)`` from the rows' own class counts."""
    per = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    tot = per.agg(F.sum("_nc").alias("_n"))
    per = per.crossJoin(F.broadcast(tot)).select(label, (F.col("_n") / (2.0 * F.col("_nc"))).alias("w"))
    return join_on_keys(df, per, [label], broadcast=True)


# Logistic regression on the card table ---------------------------------------

def train_logistic(spark: SparkSession, data_dir: str, c: float = 1.0, max_iter: int = 2000) -> DataFrame:
    """Coefficients of class-balanced L2 logistic regression on standardized card features."""
    cards = read_table(spark, data_dir, "card_rows").withColumn("label", F.col("Class").cast("double"))
    scaler, zcols = scaler_transformer(cards, CARD_FEATURES)
    rows = balanced_weight_column(scaler.transform(cards))
    rows = VectorAssembler(inputCols=zcols, outputCol="features").transform(rows).select("features", "label", "w")
    rows = sized_for_training(rows, cards.count()).persist()
    n_weighted = rows.agg(F.sum("w")).first()[0]
    model = logistic_regression(n_weighted, c, max_iter).fit(rows)
    rows.unpersist()
    terms = [("intercept", float(model.intercept))] + [
        (f, float(v)) for f, v in zip(CARD_FEATURES, model.coefficients.toArray())
    ]
    return spark.createDataFrame(terms, "term string, coefficient double")


# Neural network -----------------------------------------------------------------

def fit_mlp_early_stopping(
    train: DataFrame,
    n_features: int,
    hidden=(64, 32),
    max_iter: int = 30,
    round_iter: int = 3,
    patience: int = 3,
    seed: int = 42,
    holdout: float = 0.1,
):
    """Fit a multilayer perceptron, stopping when held-back AP stops improving.

    ``train`` has ``features``, ``label`` and ``_h`` (a per-row hash used to
    hold back a repeatable tenth).  Training runs in rounds of ``round_iter``
    L-BFGS iterations, each resuming from the previous weights, up to
    ``max_iter`` iterations; after ``patience`` rounds without improvement it
    stops and returns the best model.
    """
    held = F.pmod(F.col("_h"), F.lit(1000)) < int(holdout * 1000)
    n = train.count()
    fit_rows = sized_for_training(train.filter(~held), n).persist()
    check_rows = sized_for_training(train.filter(held), n).persist()
    layers = [n_features, *hidden, 2]
    best, best_ap, weights, stale, done = None, None, None, 0, 0
    while done < max_iter and stale < patience:
        step = min(round_iter, max_iter - done)
        mlp = MultilayerPerceptronClassifier(layers=layers, maxIter=step, seed=seed, labelCol="label",
                                             featuresCol="features", solver="l-bfgs")
        if weights is not None:
            mlp.setInitialWeights(weights)
        model = mlp.fit(fit_rows)
        weights = model.weights
        done += step
        scored = positive_score(model.transform(check_rows)).withColumn("g", F.lit(1))
        ap = ap_by(scored, ["g"]).first()["ap"] if check_rows.limit(1).count() else None
        if best is None or (ap is not None and (best_ap is None or ap > best_ap)):
            best, best_ap, stale = model, ap, 0
        else:
            stale += 1
    fit_rows.unpersist()
    check_rows.unpersist()
    return best


def _card_split(spark: SparkSession, data_dir: str, seed: int = 42, split_dir: str | None = None) -> DataFrame:
    """Card rows with the stratified split, written once and reused on rerun when ``split_dir`` is given."""
    if split_dir and exists(spark, f"{split_dir}/_SUCCESS"):
        return spark.read.parquet(split_dir)
    rows = stratified_split(read_table(spark, data_dir, "card_rows"), "Class", 0.2, 0.2, seed)
    rows = rows.withColumn("_h", F.xxhash64(F.lit(seed + 1), *[F.col(c) for c in rows.columns]))
    if split_dir:
        publish(spark, lambda path: rows.write.parquet(path), split_dir)
        return spark.read.parquet(split_dir)
    return rows


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Length and modification time of every file under ``path``, as one string."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(p, True)
    parts = []
    while it.hasNext():
        st = it.next()
        parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return "|".join(sorted(parts))


def training_dir(spark: SparkSession, data_dir: str, kind: str, table: str = "txn_events", **params) -> str:
    """A folder in the shared directory for one training setting over one input.

    The name is a digest of the input files (names, sizes, modification
    times) and the settings, so a restarted run - or another job training the
    same model on the same rows - finds the fitted model instead of training
    it again, while changed input gets a new folder.
    """
    key = input_fingerprint(spark, f"{data_dir.rstrip('/')}/{table}.parquet")
    key += "|" + kind + "|" + json.dumps(params, sort_keys=True)
    return f"{shared_dir(spark)}/models/{kind}-{hashlib.sha1(key.encode()).hexdigest()[:16]}"


def train_mlp(spark: SparkSession, data_dir: str, seed: int = 42, max_iter: int = 30) -> DataFrame:
    """Held-out average precision of a 64-32 network on standardized card features."""
    split_dir = training_dir(spark, data_dir, "card_split", table="card_rows", seed=seed)
    rows = _card_split(spark, data_dir, seed, f"{split_dir}/split").withColumn("label", F.col("Class").cast("double"))
    train = rows.filter(F.col("split") == "train")
    scaler, zcols = scaler_transformer(train, CARD_FEATURES)
    assemble = VectorAssembler(inputCols=zcols, outputCol="features")
    staged = assemble.transform(scaler.transform(rows)).select("features", "label", "split", "_h").persist()
    model = fit_mlp_early_stopping(staged.filter(F.col("split") == "train"), len(zcols), max_iter=max_iter,
                                   seed=seed)
    held = staged.filter(F.col("split").isin("val", "test"))
    scored = positive_score(model.transform(held))
    aps = ap_by(scored, ["split"])
    sizes = held.groupBy("split").agg(F.count(F.lit(1)).alias("n"))
    out = join_on_keys(sizes, aps, ["split"], "left")
    wide = out.agg(
        F.max(F.when(F.col("split") == "val", F.col("n"))).alias("n_val"),
        F.max(F.when(F.col("split") == "test", F.col("n"))).alias("n_test"),
        F.max(F.when(F.col("split") == "val", F.col("ap"))).alias("val_ap"),
        F.max(F.when(F.col("split") == "test", F.col("ap"))).alias("test_ap"),
    )
    result = spark.createDataFrame([wide.first().asDict()], "n_val bigint, n_test bigint, val_ap double, test_ap double")
    staged.unpersist()
    return result


# Boosted trees on transactions ---------------------------------------------------

def gbt_training_rows(txns: DataFrame) -> DataFrame:
    """The chronological split's feature table, ready for boosted trees."""
    return encoded_for_trees(materialize(gbt_feature_table(materialize(txns))))


def encoded_for_trees(table: DataFrame) -> DataFrame:
    """Add one-hot slot indices, a filled amount and the positive weight ``w``, all learnt from the split ``train``."""
    train = table.filter(F.col("split") == "train")
    table = one_hot_slots(table, train, ["device", "country"])
    fill = median_value(train, "amount", "_amt_fill")
    pw = positive_weight(train).select("pos_weight")
    table = table.crossJoin(F.broadcast(fill)).crossJoin(F.broadcast(pw))
    table = table.withColumn("amount", F.coalesce(F.col("amount"), F.col("_amt_fill"), F.lit(0.0)))
    for c in ("device", "country"):
        # Unseen and NULL categories take the extra last index, which the encoder drops: an all-zero block.
        table = table.withColumn(f"{c}_idx", F.coalesce(F.col(f"{c}_slot"), F.col(f"n_{c}_slots")).cast("double"))
    table = table.withColumn("label", F.col("is_fraud").cast("double"))
    table = table.withColumn("w", F.when(F.col("label") == 1, F.col("pos_weight")).otherwise(F.lit(1.0)))
    return table


#: Tree settings: with row and column sampling, and without it on finer bins.
SAMPLED = {"rate": 0.05, "depth": 6, "bins": 32, "row_share": 0.8, "column_share": "0.8"}
UNSAMPLED = {"rate": 0.05, "depth": 6, "bins": 255, "row_share": 1.0, "column_share": "all"}


def boosted_model(table: DataFrame, folder: str, n_trees: int, seed: int, settings: dict, early_stop: bool = False) -> PipelineModel:
    """Encoding, assembly and boosted trees, fitted to the rows of ``table`` with split ``train``.

    The fitted pipeline is saved in ``folder``, and so are its trees block by block: a finished fit is loaded,
    a stopped one continued.  ``early_stop`` holds back the rows marked ``_check`` to decide the number of trees.
    """
    spark = table.sparkSession
    if exists(spark, f"{folder}/model"):
        return PipelineModel.load(f"{folder}/model")
    train = table.filter(F.col("split") == "train")
    encoder = OneHotEncoder(inputCols=["device_idx", "country_idx"], outputCols=["device_vec", "country_vec"],
                            dropLast=True, handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["device_vec", "country_vec"] + GBT_NUMERIC, outputCol="features", handleInvalid="keep")
    prepared = PipelineModel(stages=[encoder.fit(train), assembler])
    held = [F.col("_check").alias("held")] if early_stop else []
    rows = prepared.transform(train).select("features", "label", "w", *held)
    rows = materialize(sized_for_trees(rows, train.count()))
    trees = boost(rows, f"{folder}/blocks", n_trees, seed=seed, **settings)
    publish(spark, lambda path: PipelineModel(stages=[*prepared.stages, trees]).save(path), f"{folder}/model")
    return PipelineModel.load(f"{folder}/model")


def _gbt_report(spark, table, model, with_rounds=False):
    scored = positive_score(model.transform(table.filter(F.col("split").isin("val", "test"))))
    aps = ap_by(scored.select("split", "label", "score"), ["split"])
    sizes = table.groupBy("split").agg(F.count(F.lit(1)).alias("n"))
    out = join_on_keys(sizes, aps, ["split"], "left")
    wide = out.agg(*[F.max(F.when(F.col("split") == s, F.col("n"))).alias(f"n_{s}") for s in ("train", "val", "test")],
                   F.max(F.when(F.col("split") == "val", F.col("ap"))).alias("val_ap"),
                   F.max(F.when(F.col("split") == "test", F.col("ap"))).alias("test_ap")).first().asDict()
    schema = "n_train bigint, n_val bigint, n_test bigint, val_ap double, test_ap double"
    if with_rounds:
        wide = {"n_rounds": len(model.stages[-1].trees), **wide}
        schema = "n_rounds int, " + schema
    return spark.createDataFrame([wide], schema)


def _gbt_rows(spark: SparkSession, data_dir: str, folder: str, with_check: bool = False) -> DataFrame:
    """The boosted-tree training table, written once under ``folder`` and reused."""
    path = f"{folder}/rows"
    if not exists(spark, f"{path}/_SUCCESS"):
        table = gbt_training_rows(clean_transactions(read_table(spark, data_dir, "txn_events")))
        if with_check:
            table = table.withColumn("_check", F.pmod(F.xxhash64("txn_id"), F.lit(10)) == 0)
        publish(spark, lambda p: table.write.parquet(p), path)
    return spark.read.parquet(path)


def sampled_trees(spark: SparkSession, data_dir: str, n_trees: int, seed: int, folder: str | None = None) -> tuple[DataFrame, PipelineModel]:
    """The training table and its model with row and column sampling, shared by all jobs that want the same one."""
    folder = folder or training_dir(spark, data_dir, "gbt", n_trees=n_trees, seed=seed, features=GBT_NUMERIC, **SAMPLED)
    table = _gbt_rows(spark, data_dir, folder)
    return table, boosted_model(table, folder, n_trees, seed, SAMPLED)


def train_gbt(spark: SparkSession, data_dir: str, n_trees: int = 500, seed: int = 0,
              model_dir: str | None = None) -> DataFrame:
    """Validation and test average precision of weighted, sampled boosted trees.

    ``n_trees`` is the number of boosting rounds (500 by default).  The
    training table, the trees fitted so far and the fitted pipeline are kept in a folder named after
    the input and the settings, so a stopped run goes on from its last block of trees.
    """
    return _gbt_report(spark, *sampled_trees(spark, data_dir, n_trees, seed, model_dir))


def train_gbt_histogram(spark: SparkSession, data_dir: str, n_trees: int = 500, seed: int = 0,
                        early_stop_rows: int = 10_000, model_dir: str | None = None) -> DataFrame:
    """Boosted trees without sampling, at most 255 bins per feature, early stopping on big data.

    With more than ``early_stop_rows`` training rows a repeatable tenth of
    them (by hash of ``txn_id``) is held back, and boosting stops when its average precision
    stops rising; ``n_rounds`` is the number of trees kept.
    """
    folder = model_dir or training_dir(spark, data_dir, "gbt_histogram", n_trees=n_trees, seed=seed,
                                       early_stop_rows=early_stop_rows, features=GBT_NUMERIC, **UNSAMPLED)
    table = _gbt_rows(spark, data_dir, folder, with_check=True)
    big = table.filter(F.col("split") == "train").count() > early_stop_rows
    model = boosted_model(table, folder, n_trees, seed, UNSAMPLED, early_stop=big)
    return _gbt_report(spark, table, model, with_rounds=True)


def choose_threshold(val_scored: DataFrame, min_precision: float | None) -> dict:
    """Validation threshold by maximum F1, or highest recall at a precision floor."""
    table, totals = metrics.threshold_table(val_scored, []), metrics.class_totals(val_scored, [])
    if min_precision is None:
        row = metrics.pick_threshold_f1(table, totals, []).first()
    else:
        row = metrics.pick_threshold_precision(table, totals, min_precision, []).first()
    return row.asDict()


def chrono_gbt_train_eval(spark: SparkSession, data_dir: str, min_precision: float | None = None,
                          n_trees: int = 500, seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """Chronological boosted-tree run: validation AP and threshold, test confusion and report.

    The fitted pipeline is kept like :func:`train_gbt`'s (the same rows and
    settings give the same model, so either job reuses the other's); the
    validation PR curve and the per-class test report go under ``out_dir``.
    """
    out_dir = out_dir or run_dir(spark, "chrono_gbt_train_eval")
    table, model = sampled_trees(spark, data_dir, n_trees, seed)
    scored = positive_score(model.transform(table.filter(F.col("split").isin("val", "test"))))
    scored = scored.select("txn_id", "split", "label", "score")
    scored.write.mode("overwrite").parquet(f"{out_dir}/scores")
    scored = spark.read.parquet(f"{out_dir}/scores")
    val = scored.filter(F.col("split") == "val")
    test = scored.filter(F.col("split") == "test")
    ap_val = ap_by(val, []).first()["ap"]
    pick = choose_threshold(val, min_precision)
    vt, vtot = metrics.threshold_table(val, []), metrics.class_totals(val, [])
    metrics.pr_curve(vt, vtot, []).write.mode("overwrite").parquet(f"{out_dir}/val_pr_curve")
    thr = pick["threshold"]
    cells = metrics.confusion_counts(test, F.lit(thr).cast("double"), [])
    metrics.classification_report(cells, []).write.mode("overwrite").parquet(f"{out_dir}/test_report")
    c = cells.first().asDict()
    row = {"ap_val": ap_val, "threshold": thr, "criterion": pick["criterion"], "prec": pick["precision"],
           "rec": pick["recall"], "tn": c["tn"], "fp": c["fp"], "fn": c["fn"], "tp": c["tp"], "used_model": "gbt"}
    schema = ("ap_val double, threshold double, criterion string, prec double, rec double, "
              "tn bigint, fp bigint, fn bigint, tp bigint, used_model string")
    return spark.createDataFrame([row], schema)


# Train, select and save on the card table ----------------------------------------

CARD_MODELS = ("logreg", "mlp")


def fit_card_model(kind: str, train: DataFrame, n_features: int, seed: int = 42, mlp_max_iter: int = 30, balanced: bool = True):
    """Fit one candidate on ``features``, ``label`` and ``_h``: logistic regression, class-balanced by default, or the network."""
    if kind == "mlp":
        return fit_mlp_early_stopping(train, n_features, max_iter=mlp_max_iter, seed=seed)
    weighted = balanced_weight_column(train) if balanced else train.withColumn("w", F.lit(1.0))
    return logistic_regression(weighted.agg(F.sum("w")).first()[0]).fit(weighted)


def train_and_select_model(spark: SparkSession, data_dir: str, seed: int = 42, out_dir: str | None = None,
                           mlp_max_iter: int = 30, threshold_on: str = "val") -> DataFrame:
    """Logistic regression versus a 64-32 network on the card table, chosen by validation AP.

    The split is written once to a folder named after the input and the
    seed, and a restarted run reuses it.  The chosen model is saved as a bundle - fitted pipeline, ordered
    feature names and the max-F1 threshold of the split ``threshold_on`` (``val`` or ``test``) - and the
    test ROC and PR points are written beside it.  The confusion counts and ``f1_at_best`` describe the
    test rows at that threshold.
    """
    if threshold_on not in ("val", "test"):
        raise ValueError(f"threshold_on must be 'val' or 'test', not {threshold_on!r}")
    split_dir = training_dir(spark, data_dir, "card_split", table="card_rows", seed=seed)
    out_dir = out_dir or run_dir(spark, "train_and_select_model")
    rows = _card_split(spark, data_dir, seed, f"{split_dir}/split").withColumn("label", F.col("Class").cast("double"))
    names = [c for c in read_table(spark, data_dir, "card_rows").columns if c not in ("Class", "Time")]
    scaler, zcols = scaler_transformer(rows.filter(F.col("split") == "train"), names)
    assemble = VectorAssembler(inputCols=zcols, outputCol="features")
    staged = PipelineModel(stages=[scaler, assemble]).transform(rows).select("features", "label", "split", "_h")
    staged = sized_for_training(staged, rows.count()).persist()
    train, held = staged.filter(F.col("split") == "train"), staged.filter(F.col("split").isin("val", "test"))
    fitted, scores, val_ap = {}, {}, {}
    for kind in CARD_MODELS:
        fitted[kind] = fit_card_model(kind, train, len(zcols), seed, mlp_max_iter)
        scores[kind] = positive_score(fitted[kind].transform(held)).select("split", "label", "score")
        val_ap[kind] = ap_by(scores[kind].filter(F.col("split") == "val"), []).first()["ap"]
    better = val_ap["mlp"] is not None and (val_ap["logreg"] is None or val_ap["mlp"] > val_ap["logreg"])
    chosen = "mlp" if better else "logreg"
    tuned, test = (scores[chosen].filter(F.col("split") == name) for name in (threshold_on, "test"))
    tuning = metrics.threshold_table(tuned, []), metrics.class_totals(tuned, [])
    thr = metrics.best_f1_threshold(*tuning, []).first()["threshold"]
    tt, ttot = metrics.threshold_table(test, []), metrics.class_totals(test, [])
    metrics.roc_curve(tt, ttot, []).write.mode("overwrite").parquet(f"{out_dir}/test_roc_curve")
    metrics.pr_curve(tt, ttot, []).write.mode("overwrite").parquet(f"{out_dir}/test_pr_curve")
    auc = metrics.roc_auc(tt, ttot, []).first()["roc_auc"]
    ap = metrics.average_precision(tt, ttot, []).first()["ap"]
    cells = dict.fromkeys(("tn", "fp", "fn", "tp"), 0)
    if thr is not None:
        cells = metrics.confusion_counts(test, thr, []).first().asDict()
    positives = cells["tp"] + cells["fn"]
    f1 = 2 * cells["tp"] / (2 * cells["tp"] + cells["fp"] + cells["fn"]) if positives else None
    save_bundle(PipelineModel(stages=[scaler, assemble, fitted[chosen]]), names, thr, f"{out_dir}/bundle", chosen)
    staged.unpersist()
    row = {"chosen": chosen, "val_ap_logreg": val_ap["logreg"], "val_ap_mlp": val_ap["mlp"], "test_roc_auc": auc,
           "test_ap": ap, "threshold": thr, "f1_at_best": f1, **cells}
    schema = ("chosen string, val_ap_logreg double, val_ap_mlp double, test_roc_auc double, test_ap double, "
              "threshold double, f1_at_best double, tn bigint, fp bigint, fn bigint, tp bigint")
    return spark.createDataFrame([row], schema)


def save_bundle(model: PipelineModel, features, threshold, path: str, kind: str) -> None:
    """Save a fitted pipeline with its ordered feature names and decision threshold."""
    spark = SparkSession.getActiveSession()
    model.write().overwrite().save(f"{path}/model")
    meta = {"features": list(features), "threshold": threshold, "model": kind}
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{path}/meta"
    )


def load_bundle(spark: SparkSession, path: str) -> tuple[PipelineModel, list[str], float]:
    """Load a saved bundle; a bundle saved without a threshold decides at 0.5."""
    meta = json.loads(spark.read.text(f"{path}/meta").first()["value"])
    thr = meta.get("threshold")
    return PipelineModel.load(f"{path}/model"), meta["features"], 0.5 if thr is None else float(thr)


def score_with_bundle(spark: SparkSession, path: str, rows: DataFrame, keep=()) -> DataFrame:
    """Score ``rows`` with a saved bundle of either kind: ``keep``, score, threshold and pred.

    Columns are matched by name and checked first; extra ones are ignored.
    """
    model, features, thr = load_bundle(spark, path)
    require_columns(rows.columns, features)
    out = positive_score(model.transform(rows.select(*keep, *features))).withColumn("threshold", F.lit(thr))
    return out.select(*keep, "score", "threshold", (F.col("score") >= F.col("threshold")).cast("int").alias("pred"))


def trained_bundle(spark: SparkSession, data_dir: str, seed: int = 42) -> str:
    """Folder of the bundle that :func:`train_and_select_model` saved for the card table; trained first if absent."""
    folder = training_dir(spark, data_dir, "card_model", table="card_rows", seed=seed)
    if not exists(spark, f"{folder}/bundle/meta"):
        publish(spark, lambda path: train_and_select_model(spark, data_dir, seed, out_dir=path), folder)
    return f"{folder}/bundle"


def score_feed_with_trained_model(spark: SparkSession, data_dir: str, head: int = 0, bundle: str | None = None) -> DataFrame:
    """Score the CSV feeds' valid rows with the model chosen in training.

    ``bundle`` is a folder written by :func:`save_bundle`; by default the one trained on the card table
    of ``data_dir``.  It is always read from storage.  A feed file that lacks a feature ends the job with
    one error naming every missing feature.  ``head > 0`` scores only the first rows in file and line order.
    """
    bundle = bundle or trained_bundle(spark, data_dir)
    check_feed_headers(spark, data_dir, load_bundle(spark, bundle)[1])
    rows = parse_feed(spark, data_dir)
    if head > 0:
        rows = rows.orderBy(*FEED_KEY).limit(head)
    return score_with_bundle(spark, bundle, rows, FEED_KEY)
