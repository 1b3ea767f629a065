"""Binary-classifier evaluation over scored rows.

Input is a scored table with group columns (by default ``model`` and
``split``), an integer ``label`` (0/1) and a double ``score``.  Everything is
built on one *threshold table*: the rows reduced to one point per distinct
score with its positive and negative counts, and ``tp`` / ``fp``, the counts
of rows scoring at or above it.  Equal scores form one point.

Running counts in descending score order go through the bucketed
:func:`payscope.operators.ordering.running_totals`, so a group with every row
does not become one task; per-group picks (best F1, precision floors) are
``max_by`` aggregates with a map-side phase.

Conventions: ``precision = tp / (tp + fp)``, ``recall = tp / P``,
``F1 = 2tp / (2tp + fp + fn)`` computed from counts so that equal values tie
exactly; ratios with a zero denominator are NULL unless stated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.functions.columns import f1_from_counts, ratio_or
from payscope.operators.ordering import (
    DEFAULT_ROWS_PER_BUCKET,
    join_on_keys,
    next_in_order,
    running_totals,
)

GROUPS = ("model", "split")


def _is_pos():
    return F.when(F.col("label") == 1, 1).otherwise(0).cast("long")


def _is_neg():
    return F.when(F.col("label") == 0, 1).otherwise(0).cast("long")


def class_totals(scored: DataFrame, groups: Sequence[str] = GROUPS) -> DataFrame:
    """Per group: ``n`` scored rows, ``P`` positives and ``N`` negatives."""
    return scored.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(_is_pos()).alias("n_pos"),
        F.sum(_is_neg()).alias("n_neg"),
    )


def threshold_table(
    scored: DataFrame,
    groups: Sequence[str] = GROUPS,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """One row per (group, distinct score): ``pos``, ``neg`` and the at-or-above counts ``tp``, ``fp``."""
    groups = list(groups)
    points = scored.groupBy(*groups, "score").agg(F.sum(_is_pos()).alias("pos"), F.sum(_is_neg()).alias("neg"))
    return running_totals(
        points,
        groups,
        [F.col("score").desc()],
        "score",
        {"tp": F.col("pos"), "fp": F.col("neg")},
        rows_per_bucket=rows_per_bucket,
        descending=True,
        stats_from=scored,
    ).select(*groups, "score", "pos", "neg", "tp", "fp")


def with_totals(table: DataFrame, totals: DataFrame, groups: Sequence[str] = GROUPS) -> DataFrame:
    """Attach the group totals (one row per evaluation group, broadcast) to every point."""
    return join_on_keys(table, totals, list(groups), broadcast=True)


def pr_curve(table: DataFrame, totals: DataFrame, groups: Sequence[str] = GROUPS) -> DataFrame:
    """Precision and recall at each distinct score plus an end point (NULL threshold, 1, 0)."""
    groups = list(groups)
    t = with_totals(table, totals, groups)
    points = t.select(
        *groups,
        F.col("score").alias("threshold"),
        ratio_or("tp", F.col("tp") + F.col("fp")).alias("precision"),
        ratio_or("tp", "n_pos").alias("recall"),
    )
    ends = totals.select(
        *groups,
        F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"),
    )
    return points.unionByName(ends)


def average_precision(table: DataFrame, totals: DataFrame, groups: Sequence[str] = GROUPS) -> DataFrame:
    """Step-wise area under the PR curve: ``sum(pos_t / P * precision_t)``; NULL when P = 0."""
    groups = list(groups)
    t = with_totals(table, totals, groups)
    term = F.col("pos") / F.col("n_pos") * (F.col("tp") / (F.col("tp") + F.col("fp")))
    ap = t.groupBy(*groups).agg(F.sum(F.when(F.col("n_pos") > 0, term)).alias("ap"))
    out = join_on_keys(totals.select(*groups, "n_pos"), ap, groups, "left")
    return out.select(*groups, F.when(F.col("n_pos") > 0, F.coalesce("ap", F.lit(0.0))).alias("ap"))


def roc_auc(table: DataFrame, totals: DataFrame, groups: Sequence[str] = GROUPS) -> DataFrame:
    """Trapezoid ROC area with half credit for ties; NULL when a class is absent.

    ``sum over distinct scores of neg_t * (2 tp_t - pos_t) / (2 P N)``, summed
    exactly as a decimal.
    """
    groups = list(groups)
    num = F.sum((F.col("neg").cast("decimal(38,0)") * (2 * F.col("tp") - F.col("pos"))))
    agg = table.groupBy(*groups).agg(num.alias("_num"))
    out = join_on_keys(totals.select(*groups, "n_pos", "n_neg"), agg, groups, "left")
    den = F.lit(2.0) * F.col("n_pos").cast("double") * F.col("n_neg").cast("double")
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_num").cast("double") / den)
    return out.select(*groups, auc.alias("roc_auc"))


def roc_curve(
    table: DataFrame,
    totals: DataFrame,
    groups: Sequence[str] = GROUPS,
    drop_intermediate: bool = True,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """FPR and TPR from the origin in descending score order, collinear interior points dropped.

    An interior point is dropped when its step in ``fp`` and ``tp`` equals the
    next step, that is when its ``(neg, pos)`` equals the next point's.
    """
    groups = list(groups)
    t = table
    if drop_intermediate:
        t = next_in_order(
            table, groups, [F.col("score").desc()], "score", ["pos", "neg"],
            rows_per_bucket=rows_per_bucket, descending=True,
        )
        first = (F.col("tp") == F.col("pos")) & (F.col("fp") == F.col("neg"))
        last = F.col("_next_pos").isNull()
        bend = (F.col("_next_pos") != F.col("pos")) | (F.col("_next_neg") != F.col("neg"))
        t = t.filter(first | last | bend)
    t = with_totals(t, totals, groups)
    points = t.select(
        *groups,
        F.col("score").alias("threshold"),
        ratio_or("fp", "n_neg").alias("fpr"),
        ratio_or("tp", "n_pos").alias("tpr"),
    )
    origin = totals.select(
        *groups, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return origin.unionByName(points)


def _with_f1(table: DataFrame, totals: DataFrame, groups: Sequence[str]) -> DataFrame:
    t = with_totals(table, totals, groups)
    return t.withColumn("f1", f1_from_counts("tp", "fp", F.col("n_pos") - F.col("tp")))


def best_f1_threshold(table: DataFrame, totals: DataFrame, groups: Sequence[str] = GROUPS) -> DataFrame:
    """Distinct score with the highest F1 (ties to the lower score) and its ``tp``, ``fp``, F1.

    Both NULL when the group has no positive.
    """
    groups = list(groups)
    t = _with_f1(table, totals, groups).filter(F.col("n_pos") > 0)
    order = F.struct(F.col("f1"), -F.col("score"))
    best = t.groupBy(*groups).agg(
        F.max_by(F.struct("score", "f1", "tp", "fp"), order).alias("_b")
    )
    out = join_on_keys(totals.select(*groups, "n_pos"), best, groups, "left")
    return out.select(
        *groups,
        F.col("_b.score").alias("threshold"),
        F.col("_b.f1").alias("f1"),
        F.col("_b.tp").alias("tp"),
        F.col("_b.fp").alias("fp"),
        "n_pos",
    )


def pick_threshold_f1(table: DataFrame, totals: DataFrame, groups: Sequence[str] = GROUPS) -> DataFrame:
    """Threshold of maximum F1 with precision, recall and the criterion ``max F1``."""
    groups = list(groups)
    b = best_f1_threshold(table, totals, groups)
    return b.select(
        *groups,
        "threshold",
        ratio_or("tp", F.col("tp") + F.col("fp")).alias("precision"),
        ratio_or("tp", "n_pos").alias("recall"),
        F.lit("max F1").alias("criterion"),
    )


def pick_threshold_precision(
    table: DataFrame,
    totals: DataFrame,
    min_precision: float = 0.9,
    groups: Sequence[str] = GROUPS,
) -> DataFrame:
    """Highest recall whose precision meets ``min_precision``, ties to the lower score.

    ``feasible`` is false, with NULL threshold, precision and recall, when no
    distinct score meets the floor or the group has no positive.
    """
    groups = list(groups)
    t = with_totals(table, totals, groups).filter(F.col("n_pos") > 0)
    t = t.filter(F.col("tp") / (F.col("tp") + F.col("fp")) >= F.lit(float(min_precision)))
    order = F.struct(F.col("tp"), -F.col("score"))
    best = t.groupBy(*groups).agg(F.max_by(F.struct("score", "tp", "fp"), order).alias("_b"))
    out = join_on_keys(totals.select(*groups, "n_pos"), best, groups, "left")
    crit = f"precision>={min_precision} max recall"
    return out.select(
        *groups,
        F.col("_b.score").alias("threshold"),
        ratio_or("_b.tp", F.col("_b.tp") + F.col("_b.fp")).alias("precision"),
        ratio_or("_b.tp", "n_pos").alias("recall"),
        F.col("_b").isNotNull().alias("feasible"),
        F.lit(crit).alias("criterion"),
    )


def pick_threshold_compat(
    table: DataFrame,
    totals: DataFrame,
    min_precision: float = 0.9,
    groups: Sequence[str] = GROUPS,
) -> DataFrame:
    """The three original threshold pickers, kept for comparison with earlier reports.

    Points are the distinct scores in ascending order plus an end point
    (precision 1, recall 0).  Each picker finds its best point ``j`` and
    returns the next lower distinct score ``t[j-1]`` with the metrics of
    point ``j``:

    * ``utils_f1``: first maximum of ``2pr / (p + r + 1e-12)`` over points
      1..k (the lowest score is never a candidate); reports that F1.
    * ``drill_f1``: the same over all points; 0.5 when the lowest score wins.
    * ``drill_precision``: among points with precision >= ``min_precision``,
      the first with the highest recall; 1.0 when the lowest score wins or no
      point qualifies (then precision 1, recall 0).
    """
    groups = list(groups)
    t = with_totals(table, totals, groups)
    p = ratio_or("tp", F.col("tp") + F.col("fp"))
    r = ratio_or("tp", "n_pos")
    pts = t.select(*groups, "score", p.alias("p"), r.alias("r"))
    ends = totals.select(
        *groups, F.lit(float("inf")).alias("score"), F.lit(1.0).alias("p"), F.lit(0.0).alias("r")
    )
    pts = pts.unionByName(ends)
    pts = pts.withColumn("g", 2 * F.col("p") * F.col("r") / (F.col("p") + F.col("r") + F.lit(1e-12)))
    lowest = pts.groupBy(*groups).agg(F.min("score").alias("_lowest"))
    pts = join_on_keys(pts, lowest, groups, broadcast=True)
    first_max = F.struct(F.coalesce(F.col("g"), F.lit(float("-inf"))), -F.col("score"))
    utils = pts.filter(F.col("score") > F.col("_lowest")).groupBy(*groups).agg(
        F.max_by(F.struct("score", "p", "r", "g"), first_max).alias("_b")
    ).withColumn("picker", F.lit("utils_f1"))
    drill = pts.groupBy(*groups).agg(
        F.max_by(F.struct("score", "p", "r", "g"), first_max).alias("_b")
    ).withColumn("picker", F.lit("drill_f1"))
    prec = pts.filter(F.col("p") >= F.lit(float(min_precision))).groupBy(*groups).agg(
        F.max_by(F.struct("score", "p", "r", "g"), F.struct(F.col("r"), -F.col("score"))).alias("_b")
    ).withColumn("picker", F.lit("drill_precision"))
    picks = utils.unionByName(drill).unionByName(prec)
    picks = picks.select(*groups, "picker", F.col("_b.score").alias("_j"), F.col("_b.p").alias("precision"),
                         F.col("_b.r").alias("recall"), F.col("_b.g").alias("_g"))
    # The next lower distinct score below each pick.  The picks (three per
    # group) are broadcast to the points, so a group's points are never
    # gathered in one task.
    cand = join_on_keys(
        pts.select(*groups, F.col("score").alias("_s")), picks.select(*groups, "picker", "_j"), groups, broadcast=True
    )
    below = cand.filter(F.col("_s") < F.col("_j")).groupBy(*groups, "picker").agg(F.max("_s").alias("_prev"))
    out = join_on_keys(picks, below, groups + ["picker"], "left")
    fallback = F.when(F.col("picker") == "drill_f1", F.lit(0.5)).otherwise(F.lit(1.0))
    out = out.select(
        *groups,
        "picker",
        F.coalesce(F.col("_prev"), fallback).alias("threshold"),
        "precision",
        "recall",
        F.when(F.col("picker") == "utils_f1", F.col("_g")).alias("f1"),
    )
    # A floor above 1 leaves drill_precision without any point: report the end point.
    have = out.filter(F.col("picker") == "drill_precision").select(*groups)
    missing = join_on_keys(totals.select(*groups), have.withColumn("_have", F.lit(True)), groups, "left")
    missing = missing.filter(F.col("_have").isNull()).select(
        *groups,
        F.lit("drill_precision").alias("picker"),
        F.lit(1.0).alias("threshold"),
        F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"),
        F.lit(None).cast("double").alias("f1"),
    )
    return out.unionByName(missing)


def confusion_counts(
    scored: DataFrame,
    threshold,
    groups: Sequence[str] = GROUPS,
) -> DataFrame:
    """``tn, fp, fn, tp`` per group with ``pred = score >= threshold``; every cell present.

    ``threshold`` is a number or a column (NULL predicts 0 for every row).
    """
    thr = threshold if not isinstance(threshold, (int, float)) else F.lit(float(threshold))
    pred = F.coalesce(F.col("score") >= thr, F.lit(False))
    pos = F.col("label") == 1
    return scored.groupBy(*groups).agg(
        F.count_if(~pos & ~pred).alias("tn"),
        F.count_if(~pos & pred).alias("fp"),
        F.count_if(pos & ~pred).alias("fn"),
        F.count_if(pos & pred).alias("tp"),
    )


def classification_report(confusion: DataFrame, groups: Sequence[str] = GROUPS) -> DataFrame:
    """Five rows per group: classes '0' and '1', 'accuracy', 'macro avg', 'weighted avg'.

    Any 0/0 is 0, as in the usual report.
    """
    groups = list(groups)

    def z(num, den):
        return ratio_or(num, den, 0.0)

    c = confusion
    p1, r1 = z("tp", F.col("tp") + F.col("fp")), z("tp", F.col("tp") + F.col("fn"))
    p0, r0 = z("tn", F.col("tn") + F.col("fn")), z("tn", F.col("tn") + F.col("fp"))
    c = c.select(
        *groups, "tn", "fp", "fn", "tp",
        p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
        (F.col("tn") + F.col("fp")).alias("s0"), (F.col("tp") + F.col("fn")).alias("s1"),
    )
    c = c.withColumn("f0", z(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0")))
    c = c.withColumn("f1", z(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1")))
    c = c.withColumn("tot", F.col("s0") + F.col("s1"))

    def w(a, b):
        return z(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), "tot")

    def row(label, precision, recall, f1, support):
        return F.struct(
            F.lit(label).alias("row_label"),
            precision.cast("double").alias("precision"),
            recall.cast("double").alias("recall"),
            f1.cast("double").alias("f1"),
            support.cast("long").alias("support"),
        )

    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", none, none, z(F.col("tn") + F.col("tp"), "tot"), F.col("tot")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, F.col("tot")),
        row("weighted avg", w("p0", "p1"), w("r0", "r1"), w("f0", "f1"), F.col("tot")),
    )
    out = c.select(*groups, F.inline(rows))
    return out.withColumn("support", F.col("support").cast("long"))


def apply_threshold(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``pred``: 1 when ``score >= threshold``, the threshold itself counting as positive."""
    return scored.withColumn("pred", (F.col("score") >= F.lit(float(threshold))).cast("int"))


# Reference SQL (DuckDB) over a view named model_scores.
SCORED_SQL = """
SELECT * FROM (SELECT DISTINCT model, split, txn_id, label,
                      CASE WHEN isnan(score) THEN NULL ELSE score END AS score FROM model_scores)
WHERE score IS NOT NULL
"""

THRESHOLD_TABLE_SQL = f"""
WITH s AS ({SCORED_SQL}),
p AS (SELECT model, split, score, CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS pos,
             CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS neg FROM s GROUP BY ALL)
SELECT model, split, score, pos, neg,
       CAST(sum(pos) OVER w AS BIGINT) AS tp, CAST(sum(neg) OVER w AS BIGINT) AS fp
FROM p WINDOW w AS (PARTITION BY model, split ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

_TOTALS_SQL = f"""
SELECT model, split, count(*) AS n, count(*) FILTER (WHERE label = 1) AS n_pos,
       count(*) FILTER (WHERE label = 0) AS n_neg FROM ({SCORED_SQL}) GROUP BY ALL
"""

PR_CURVE_SQL = f"""
WITH t AS ({THRESHOLD_TABLE_SQL}), g AS ({_TOTALS_SQL})
SELECT t.model, t.split, t.score AS threshold, CAST(tp AS DOUBLE) / (tp + fp) AS precision,
       CASE WHEN n_pos > 0 THEN CAST(tp AS DOUBLE) / n_pos END AS recall
FROM t JOIN g USING (model, split)
UNION ALL SELECT model, split, NULL, 1.0, 0.0 FROM g
"""

AVERAGE_PRECISION_SQL = f"""
WITH t AS ({THRESHOLD_TABLE_SQL}), g AS ({_TOTALS_SQL})
SELECT g.model, g.split,
       CASE WHEN n_pos > 0 THEN coalesce(sum(CAST(pos AS DOUBLE) / n_pos * (CAST(tp AS DOUBLE) / (tp + fp))), 0) END AS ap
FROM g LEFT JOIN t USING (model, split) GROUP BY g.model, g.split, n_pos
"""

ROC_AUC_SQL = f"""
WITH s AS ({SCORED_SQL}),
pos AS (SELECT model, split, score FROM s WHERE label = 1),
neg AS (SELECT model, split, score FROM s WHERE label = 0),
g AS ({_TOTALS_SQL}),
w AS (SELECT p.model, p.split,
             sum(CASE WHEN n.score < p.score THEN 1.0 WHEN n.score = p.score THEN 0.5 ELSE 0 END) AS wins
      FROM pos p JOIN neg n USING (model, split) GROUP BY ALL)
SELECT g.model, g.split, CASE WHEN n_pos > 0 AND n_neg > 0 THEN CAST(w.wins AS DOUBLE) / (n_pos * n_neg) END AS roc_auc
FROM g LEFT JOIN w USING (model, split)
"""

ROC_CURVE_SQL = f"""
WITH t AS ({THRESHOLD_TABLE_SQL}), g AS ({_TOTALS_SQL}),
l AS (SELECT *, lead(pos) OVER w AS np, lead(neg) OVER w AS nn, row_number() OVER w AS rn
      FROM t WINDOW w AS (PARTITION BY model, split ORDER BY score DESC))
SELECT l.model, l.split, l.score AS threshold,
       CASE WHEN n_neg > 0 THEN CAST(fp AS DOUBLE) / n_neg END AS fpr,
       CASE WHEN n_pos > 0 THEN CAST(tp AS DOUBLE) / n_pos END AS tpr
FROM l JOIN g USING (model, split)
WHERE rn = 1 OR np IS NULL OR np <> pos OR nn <> neg
UNION ALL SELECT model, split, NULL, 0.0, 0.0 FROM g
"""

_F1_POINTS_SQL = f"""
SELECT t.*, g.n_pos, CAST(2 * tp AS DOUBLE) / (2 * tp + fp + (n_pos - tp)) AS f1,
       row_number() OVER (PARTITION BY t.model, t.split
                          ORDER BY CAST(2 * tp AS DOUBLE) / (2 * tp + fp + (n_pos - tp)) DESC, score ASC) AS rk
FROM ({THRESHOLD_TABLE_SQL}) t JOIN ({_TOTALS_SQL}) g USING (model, split) WHERE g.n_pos > 0
"""

BEST_F1_THRESHOLD_SQL = f"""
WITH b AS ({_F1_POINTS_SQL}), g AS ({_TOTALS_SQL})
SELECT g.model, g.split, b.score AS threshold, b.f1 FROM g LEFT JOIN (SELECT * FROM b WHERE rk = 1) b USING (model, split)
"""

PICK_THRESHOLD_F1_SQL = f"""
WITH b AS ({_F1_POINTS_SQL}), g AS ({_TOTALS_SQL})
SELECT g.model, g.split, b.score AS threshold, CAST(b.tp AS DOUBLE) / (b.tp + b.fp) AS precision,
       CAST(b.tp AS DOUBLE) / g.n_pos AS recall, 'max F1' AS criterion
FROM g LEFT JOIN (SELECT * FROM b WHERE rk = 1) b USING (model, split)
"""

PICK_THRESHOLD_PRECISION_SQL = f"""
WITH t AS ({THRESHOLD_TABLE_SQL}), g AS ({_TOTALS_SQL}),
c AS (SELECT t.*, row_number() OVER (PARTITION BY t.model, t.split ORDER BY tp DESC, score ASC) AS rk
      FROM t JOIN g USING (model, split) WHERE g.n_pos > 0 AND tp >= 0.9 * (tp + fp))
SELECT g.model, g.split, c.score AS threshold, CAST(c.tp AS DOUBLE) / (c.tp + c.fp) AS precision,
       CAST(c.tp AS DOUBLE) / g.n_pos AS recall, c.score IS NOT NULL AS feasible,
       'precision>=0.9 max recall' AS criterion
FROM g LEFT JOIN (SELECT * FROM c WHERE rk = 1) c USING (model, split)
"""

CONFUSION_MATRIX_SQL = f"""
SELECT model, split,
       count(*) FILTER (WHERE label <> 1 AND score < 0.5) AS tn, count(*) FILTER (WHERE label <> 1 AND score >= 0.5) AS fp,
       count(*) FILTER (WHERE label = 1 AND score < 0.5) AS fn, count(*) FILTER (WHERE label = 1 AND score >= 0.5) AS tp
FROM ({SCORED_SQL}) GROUP BY ALL
"""

THRESHOLDED_PREDICTIONS_SQL = f"""
SELECT model, txn_id, split, label, score, CAST(score >= 0.5 AS INTEGER) AS pred FROM ({SCORED_SQL})
"""

MODEL_LEADERBOARD_SQL = f"""
WITH a AS ({AVERAGE_PRECISION_SQL}), r AS ({ROC_AUC_SQL}), g AS ({_TOTALS_SQL}),
nl AS (SELECT model, split, count(*) AS k FROM (SELECT DISTINCT model, split, txn_id FROM model_scores
       WHERE score IS NULL OR isnan(score)) GROUP BY ALL)
SELECT g.model, g.split, g.n, g.n_pos AS n_pos, a.ap, r.roc_auc, coalesce(nl.k, 0) AS n_null_scores
FROM g JOIN a USING (model, split) JOIN r USING (model, split) LEFT JOIN nl USING (model, split)
"""

SELECT_MODEL_SQL = f"""
WITH s AS (SELECT * FROM ({SCORED_SQL}) WHERE split = 'val'),
p AS (SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM s GROUP BY ALL),
t AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp FROM p
      WINDOW w AS (PARTITION BY model ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
g AS (SELECT model, count(*) FILTER (WHERE label = 1) AS n_pos FROM s GROUP BY ALL),
a AS (SELECT g.model, CASE WHEN n_pos > 0 THEN sum(CAST(pos AS DOUBLE) / n_pos * (CAST(tp AS DOUBLE) / (tp + fp))) END AS ap
      FROM g JOIN t USING (model) GROUP BY g.model, n_pos)
SELECT model, ap AS val_ap FROM a ORDER BY ap IS NULL, ap DESC, model = 'logreg' DESC, model LIMIT 1
"""

VAL_THRESHOLD_TEST_REPORT_SQL = f"""
WITH s AS ({SCORED_SQL}),
v AS (SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM s WHERE split = 'val' GROUP BY ALL),
t AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER (PARTITION BY model) AS n_pos FROM v
      WINDOW w AS (PARTITION BY model ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
b AS (SELECT model, score, row_number() OVER (PARTITION BY model
        ORDER BY CAST(2 * tp AS DOUBLE) / (2 * tp + fp + (n_pos - tp)) DESC, score) AS rk FROM t WHERE n_pos > 0),
m AS (SELECT DISTINCT model FROM v),
th AS (SELECT m.model, b.score AS threshold FROM m LEFT JOIN (SELECT * FROM b WHERE rk = 1) b USING (model)),
c AS (SELECT th.model, th.threshold,
        count(s.label) FILTER (WHERE s.label <> 1 AND NOT coalesce(s.score >= th.threshold, false)) AS tn,
        count(s.label) FILTER (WHERE s.label <> 1 AND coalesce(s.score >= th.threshold, false)) AS fp,
        count(s.label) FILTER (WHERE s.label = 1 AND NOT coalesce(s.score >= th.threshold, false)) AS fn,
        count(s.label) FILTER (WHERE s.label = 1 AND coalesce(s.score >= th.threshold, false)) AS tp
      FROM th LEFT JOIN s ON s.model = th.model AND s.split = 'test' GROUP BY th.model, th.threshold)
SELECT model, threshold, tn, fp, fn, tp,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE CAST(2 * tp AS DOUBLE) / (2 * tp + fp + fn) END AS f1
FROM c
"""
