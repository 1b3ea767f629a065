"""The drills report: written CSV folders and agreement of frame and SQL forms."""

from __future__ import annotations

import os


from payscope.operators import rates
from payscope.plans import reports
from payscope.session import materialize
from payscope.sources.tables import clean_transactions, read_table
from tests.compare import same_rows, spark_rows


def test_sql_forms_agree_with_frames(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    txns = materialize(clean_transactions(read_table(spark, d, "txn_events")))
    r = reports.drills_results(txns)
    assert same_rows(spark_rows(r["fraud_rate_by_country_last30"]), spark_rows(r["sql_fraud_rate_by_country_last30"]))
    assert same_rows(spark_rows(r["top_devices_by_fraud"]), spark_rows(r["sql_top_devices_by_fraud"]))
    daily = rates.daily_fraud_rate(txns).limit(15)
    assert same_rows(spark_rows(daily), spark_rows(r["sql_daily_fraud_rate_head"]))
    head = r["sql_user_prior_avg_amount_head"].collect()
    assert len(head) == 10 and head[0]["user_prior_avg_amount"] is None


def test_report_writes_every_result(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "drills")
    counts = {r["result"]: r["n_rows"] for r in reports.drills_report(spark, d, out).collect()}
    assert len(counts) == 7
    for name, n in counts.items():
        back = spark.read.option("header", True).csv(f"{out}/{name}")
        assert back.count() == n
    assert counts["daily_fraud_rate_head"] == min(15, rates.daily_fraud_rate_filled(
        clean_transactions(read_table(spark, d, "txn_events"))).count())
    again = {r["result"]: r["n_rows"] for r in reports.drills_report(spark, d, out).collect()}
    assert again == counts


def test_csv_round_trip(spark, data_root, tmp_path):
    from payscope.sources.tables import CARD_COLUMNS, read_csv

    cards = read_table(spark, os.path.join(data_root, "sf0.001"), "card_rows")
    n = reports.write_csv(cards, str(tmp_path / "cards"))
    back = read_csv(spark, str(tmp_path / "cards"))
    assert n == cards.count() and back.columns == CARD_COLUMNS
    assert same_rows(spark_rows(back.select(*[back[c].cast("double") for c in CARD_COLUMNS])),
                     spark_rows(cards.select(*[cards[c].cast("double") for c in CARD_COLUMNS])))
