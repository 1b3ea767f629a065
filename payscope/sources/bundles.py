"""Saved model bundles: feature lists, thresholds and logistic parameters.

A logistic bundle scores a row as
``1 / (1 + exp(-(intercept + sum_i weights[i] * (x_i - means[i]) / scales[i])))``
with ``x_i`` the row's value of ``features[i]``, and predicts 1 when the
score is at or above its threshold (0.5 when none was saved).  Scoring is a
column expression built from the bundle's parameters, so it needs no shuffle
and a row's score never depends on other rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 0.5


def effective_threshold() -> Column:
    return F.coalesce(F.col("threshold"), F.lit(DEFAULT_THRESHOLD))


def bundle_table(bundles: DataFrame) -> DataFrame:
    """Bundles with the effective threshold and whether they carry usable logistic parameters."""
    k = F.size("features")
    scorable = (
        F.col("intercept").isNotNull()
        & ~F.isnan("intercept")
        & F.col("weights").isNotNull()
        & F.col("means").isNotNull()
        & F.col("scales").isNotNull()
        & (F.size("weights") == k)
        & (F.size("means") == k)
        & (F.size("scales") == k)
    )
    return bundles.select(
        "bundle_id", "model", "features",
        effective_threshold().alias("threshold"),
        F.coalesce(scorable, F.lit(False)).alias("scorable"),
    )


def missing_columns(bundles: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per bundle: its features absent from ``columns`` (exact, case-sensitive), in bundle order."""
    have = F.array(*[F.lit(c) for c in columns]) if columns else F.array().cast("array<string>")
    missing = F.filter("features", lambda f: ~F.array_contains(have, f))
    return bundles.select("bundle_id", missing.alias("missing"), (F.size(missing) == 0).alias("ok"))


class BundleError(ValueError):
    """A bundle cannot score the given rows."""


def load_bundle(bundles: DataFrame, bundle_id: str) -> dict:
    """Read one bundle's parameters on the driver (a bundle is a handful of numbers per feature)."""
    rows = bundles.filter(F.col("bundle_id") == bundle_id).limit(2).collect()
    if not rows:
        raise BundleError(f"unknown bundle {bundle_id!r}")
    b = rows[0].asDict()
    if b.get("weights") is None or b.get("means") is None or b.get("scales") is None or b.get("intercept") is None:
        raise BundleError(f"bundle {bundle_id!r} carries no logistic weights and cannot be scored here")
    k = len(b["features"])
    if not (len(b["weights"]) == len(b["means"]) == len(b["scales"]) == k):
        raise BundleError(f"bundle {bundle_id!r} has parameter lists that do not match its {k} features")
    return b


def require_columns(available: Sequence[str], features: Sequence[str]) -> None:
    """Fail with one error naming every feature not in ``available``."""
    have = set(available)
    missing = [f for f in features if f not in have]
    if missing:
        raise BundleError(f"missing feature columns: {', '.join(missing)}")


def score_column(bundle: dict) -> Column:
    """The bundle's logistic score as a column expression."""
    z = F.lit(float(bundle["intercept"]))
    for f, w, m, s in zip(bundle["features"], bundle["weights"], bundle["means"], bundle["scales"]):
        z = z + F.lit(float(w)) * (F.col(f).cast("double") - F.lit(float(m))) / F.lit(float(s))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def threshold_of(bundle: dict) -> float:
    t = bundle.get("threshold")
    return DEFAULT_THRESHOLD if t is None or t != t else float(t)


def score_rows(rows: DataFrame, bundle: dict, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus ``score`` and ``pred`` (score at or above the threshold)."""
    require_columns(rows.columns, bundle["features"])
    scored = rows.select(*keep, score_column(bundle).alias("score"))
    # Spark orders NaN above every number; a row without a usable score is not flagged.
    flag = (F.col("score") >= F.lit(threshold_of(bundle))) & ~F.isnan("score")
    return scored.withColumn("pred", F.coalesce(flag, F.lit(False)).cast("int"))


# Reference SQL (DuckDB) over views named model_bundles and card_rows.
BUNDLE_LOAD_SQL = """
SELECT bundle_id, model, features, coalesce(threshold, 0.5) AS threshold,
       coalesce(intercept IS NOT NULL AND NOT isnan(intercept) AND weights IS NOT NULL AND means IS NOT NULL
                AND scales IS NOT NULL AND len(weights) = len(features) AND len(means) = len(features)
                AND len(scales) = len(features), false) AS scorable
FROM model_bundles
"""

CHECK_BUNDLE_COLUMNS_SQL = """
WITH c AS (SELECT list(column_name) AS cols FROM (DESCRIBE card_rows))
SELECT bundle_id, list_filter(features, lambda f: NOT list_contains(c.cols, f)) AS missing,
       len(list_filter(features, lambda f: NOT list_contains(c.cols, f))) = 0 AS ok
FROM model_bundles, c
"""
