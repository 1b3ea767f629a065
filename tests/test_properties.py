"""Properties: bucketed running totals equal plain windows; batch plans stay on the JVM."""

from __future__ import annotations

import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from payscope.operators.ordering import next_in_order, running_totals
from tests.compare import same_rows, spark_rows

ROWS = st.lists(
    st.tuples(
        st.integers(min_value=0, max_value=3),                     # key; 3 stands for NULL
        st.integers(min_value=0, max_value=20),                    # order value, with ties
        st.one_of(st.none(), st.integers(min_value=-50, max_value=50)),
    ),
    min_size=0,
    max_size=40,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, per_bucket=st.sampled_from([1, 2, 5, 1000]), exclusive=st.booleans())
def test_running_totals_equal_plain_window(spark, rows, per_bucket, exclusive):
    data = [(i, None if k == 3 else k, t, v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, k long, t long, v long")
    got = running_totals(df, ["k"], ["t", "id"], "t", {"s": F.coalesce("v", F.lit(0))},
                         exclusive=exclusive, rows_per_bucket=per_bucket)
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, -1 if exclusive else 0)
    want = df.withColumn("s", F.coalesce(F.sum(F.coalesce("v", F.lit(0))).over(w), F.lit(0)))
    assert same_rows(spark_rows(got.select("id", "s")), spark_rows(want.select("id", "s")))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.integers(min_value=0, max_value=30), unique=True, max_size=25),
       per_bucket=st.sampled_from([1, 3, 1000]))
def test_next_in_order_equals_lead(spark, values, per_bucket):
    df = spark.createDataFrame([(v % 2, float(v), v * 10) for v in values], "g long, x double, p long")
    got = next_in_order(df, ["g"], [F.col("x").desc()], "x", ["p"], rows_per_bucket=per_bucket, descending=True)
    want = df.withColumn("_next_p", F.lead("p").over(Window.partitionBy("g").orderBy(F.col("x").desc())))
    assert same_rows(spark_rows(got.select("x", "_next_p")), spark_rows(want.select("x", "_next_p")))


@pytest.mark.parametrize("name", [
    "fraud_rate_by_country", "user_prior_avg_filled", "session_summary", "chrono_split",
    "gbt_feature_table", "roc_curve", "evaluate_binary", "amount_box_stats", "card_csv_ingest",
])
def test_batch_plans_have_no_python(spark, data_root, name):
    from payscope.plans import cards, scores, transactions

    job = getattr(transactions, name, None) or getattr(scores, name, None) or getattr(cards, name)
    plan = job(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


GAP = 1800 * 1_000_000
EVENTS = st.lists(
    st.tuples(
        st.integers(min_value=0, max_value=1),                                   # user
        st.sampled_from(["ios", "web", None]),                                  # device, NULL included
        st.sampled_from([0, GAP, GAP + 1, 1, 7 * GAP, 3, GAP - 1]),             # step to the next event
    ),
    min_size=1,
    max_size=30,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=EVENTS, per_bucket=st.sampled_from([1, 2, 4, 1_000_000]))
def test_sessions_equal_plain_windows(spark, events, per_bucket):
    import datetime as dt

    from payscope.operators.sequences import sessionize

    t0, now, rows = dt.datetime(2024, 1, 1), 0, []
    for i, (user, device, step) in enumerate(events):
        now += step
        rows.append((i, user, device, t0 + dt.timedelta(microseconds=now)))
    df = spark.createDataFrame(rows, "txn_id long, user_id long, device string, ts timestamp_ntz")
    got = sessionize(df, rows_per_bucket=per_bucket).select("txn_id", "session_id")
    w = Window.partitionBy("user_id", "device").orderBy("ts", "txn_id")
    prev = F.lag("ts").over(w)
    brk = F.when(prev.isNotNull() & (F.timestamp_diff("MICROSECOND", prev, F.col("ts")) > GAP), 1).otherwise(0)
    plain = df.withColumn("b", brk).withColumn(
        "session_id", F.sum("b").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("long")
    ).select("txn_id", "session_id")
    assert same_rows(spark_rows(got), spark_rows(plain))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.integers(min_value=-1000, max_value=100_000)), max_size=40),
       per_bucket=st.sampled_from([1, 3, 1_000_000]))
def test_exact_quantiles_equal_numpy_linear(spark, values, per_bucket):
    import numpy as np

    from payscope.operators.quantiles import exact_quantiles

    df = spark.createDataFrame([(None if v is None else v / 100.0,) for v in values], "x double")
    got = exact_quantiles(df, "x", [0.0, 0.25, 0.5, 0.9, 1.0], ["a", "b", "c", "d", "e"],
                          rows_per_bucket=per_bucket).first()
    present = np.array([v / 100.0 for v in values if v is not None])
    if len(present) == 0:
        assert got["c"] is None and got["_n"] == 0
        return
    want = np.percentile(present, [0, 25, 50, 90, 100])
    assert [got[k] for k in "abcde"] == pytest.approx(list(want), rel=1e-12, abs=1e-9)


def test_literal_as_of_reaches_the_scan(spark, data_root):
    import datetime as dt

    from payscope.plans import transactions

    df = transactions.fraud_rate_by_country(spark, os.path.join(data_root, "sf0.001"), days=7, min_count=1,
                                            as_of=dt.datetime(2024, 1, 31))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts" in plan


def test_window_is_cut_before_deduplication(spark, data_root):
    from payscope.plans import transactions

    df = transactions.recent_txns(spark, os.path.join(data_root, "sf0.001"), days=7)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # The trailing-window filter sits below the aggregate that removes copies.
    assert plan.index("Aggregate [txn_id") < plan.rindex("Filter")
