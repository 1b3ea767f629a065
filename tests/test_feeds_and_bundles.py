"""CSV feed parsing, quarantine reasons and bundle scoring (inputs made up for the tests)."""

from __future__ import annotations

import math

import pytest

from payscope.sources import bundles, csv_feed
from payscope.sources.tables import CARD_COLUMNS
from payscope.streaming import feeds

HEADER = ",".join(CARD_COLUMNS)


def _line(values):
    return ",".join(str(v) for v in values)


GOOD = [float(i) for i in range(31)]
GOOD[-1] = 1


@pytest.fixture(scope="module")
def lines(spark):
    reordered = ["Amount"] + CARD_COLUMNS[:-2]  # no Class, Amount first
    rows = [
        ("a.csv", 1, HEADER + "\r"),
        ("a.csv", 2, _line(GOOD) + "\r"),
        ("a.csv", 3, ""),
        ("a.csv", 4, HEADER),
        ("a.csv", 5, _line(GOOD[:-1])),
        ("a.csv", 6, _line(GOOD[:-2] + ["n/a", 0])),
        ("a.csv", 7, _line(GOOD[:-2] + ["NaN", 0])),
        ("a.csv", 8, _line(GOOD[:-1] + [2])),
        ("a.csv", 9, _line(GOOD[:-3] + [' "1.5e2" ', " 3.25 ", 0])),
        ("a.csv", 10, _line(GOOD[:-2] + ["", 0])),
        ("a.csv", 11, _line(GOOD[:-2] + ["inf", 0])),
        ("b.csv", 1, ",".join(reordered)),
        ("b.csv", 2, _line([7.5] + GOOD[:-2])),
        ("c.csv", 1, "Time,V1,Amount"),
        ("c.csv", 2, "1,2,3"),
    ]
    return spark.createDataFrame(rows, "file_id string, line_no bigint, line string")


def test_kinds_and_reasons(lines):
    got = {(r["file_id"], r["line_no"]): (r["kind"], r["reason"]) for r in csv_feed.classify_lines(lines).collect()}
    assert got[("a.csv", 1)] == ("header", None)
    assert got[("a.csv", 2)] == ("valid", None)
    assert got[("a.csv", 3)] == ("ignored", None)
    assert got[("a.csv", 4)] == ("ignored", None)
    assert got[("a.csv", 5)] == ("invalid", "field_count")
    for n in (6, 7, 8, 10, 11):
        assert got[("a.csv", n)] == ("invalid", "bad_value"), n
    assert got[("a.csv", 9)] == ("valid", None)
    assert got[("b.csv", 2)] == ("valid", None)
    assert got[("c.csv", 2)] == ("invalid", "header")


def test_values_follow_the_header(lines):
    rows = {(r["file_id"], r["line_no"]): r for r in csv_feed.typed_rows(csv_feed.classify_lines(lines)).collect()}
    assert rows[("a.csv", 9)]["V28"] == 150.0 and rows[("a.csv", 9)]["Amount"] == 3.25
    b = rows[("b.csv", 2)]
    assert b["Amount"] == 7.5 and b["Time"] == 0.0 and b["Class"] is None


def test_quarantine_keeps_text(lines):
    q = csv_feed.quarantine(csv_feed.classify_lines(lines)).collect()
    assert {(r["file_id"], r["line_no"]) for r in q} == {("a.csv", n) for n in (5, 6, 7, 8, 10, 11)} | {("c.csv", 2)}


@pytest.fixture(scope="module")
def bundle_table(spark):
    rows = [
        ("lr", "logreg", ["V1", "Amount"], None, -1.0, [0.5, -2.0], [0.1, 10.0], [2.0, 4.0]),
        ("bad", "logreg", ["V1", "V29", "amount_usd"], 0.3, 0.0, [1.0, 1.0, 1.0], [0.0, 0.0, 0.0], [1.0, 1.0, 1.0]),
        ("nn", "mlp", ["V1"], 0.6, None, None, None, None),
    ]
    schema = ("bundle_id string, model string, features array<string>, threshold double, intercept double, "
              "weights array<double>, means array<double>, scales array<double>")
    return rows, schema


def _bundles(spark, bundle_table):
    rows, schema = bundle_table
    return spark.createDataFrame(rows, schema)


def test_bundle_load_defaults_threshold(spark, bundle_table):
    got = {r["bundle_id"]: r for r in bundles.bundle_table(_bundles(spark, bundle_table)).collect()}
    assert got["lr"]["threshold"] == 0.5 and got["lr"]["scorable"] is True
    assert got["nn"]["scorable"] is False


def test_score_formula_and_threshold(spark, bundle_table):
    b = bundles.load_bundle(_bundles(spark, bundle_table), "lr")
    rows = spark.createDataFrame([(0.1, 10.0), (4.1, 2.0)], "V1 double, Amount double")
    got = bundles.score_rows(rows, b, ["V1"]).collect()
    for r in got:
        z = -1.0 + 0.5 * (r["V1"] - 0.1) / 2.0 - 2.0 * ({0.1: 10.0, 4.1: 2.0}[r["V1"]] - 10.0) / 4.0
        assert r["score"] == pytest.approx(1 / (1 + math.exp(-z)), rel=1e-12)
        assert r["pred"] == int(r["score"] >= 0.5)


def test_missing_columns_named_together(spark, bundle_table):
    b = bundles.load_bundle(_bundles(spark, bundle_table), "bad")
    rows = spark.createDataFrame([(1.0,)], "V1 double")
    with pytest.raises(bundles.BundleError, match="V29, amount_usd"):
        bundles.score_rows(rows, b, [])
    miss = {r["bundle_id"]: r["missing"] for r in bundles.missing_columns(_bundles(spark, bundle_table), ["V1", "Amount"]).collect()}
    assert miss == {"lr": [], "bad": ["V29", "amount_usd"], "nn": []}


def test_unscorable_and_unknown_bundles_fail(spark, bundle_table):
    with pytest.raises(bundles.BundleError):
        bundles.load_bundle(_bundles(spark, bundle_table), "nn")
    with pytest.raises(bundles.BundleError):
        bundles.load_bundle(_bundles(spark, bundle_table), "nope")


def _python_parse(lines):
    """Independent line-by-line reading of the feed rules, for comparison."""
    import re

    number = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")
    required = [c for c in CARD_COLUMNS if c != "Class"]
    headers = {f: t.rstrip("\r") for f, n, t in lines if n == 1}
    valid, rejected = {}, {}
    for f, n, text in lines:
        if n == 1:
            continue
        text = text[:-1] if text.endswith("\r") else text
        head = headers[f]
        if text.strip() == "" or text == head:
            continue
        names = [h.strip() for h in head.split(",")]
        fields = text.split(",")
        if any(c not in names for c in required):
            rejected[(f, n)] = "header"
            continue
        if len(fields) != len(names):
            rejected[(f, n)] = "field_count"
            continue
        vals = []
        for x in fields:
            x = x.strip()
            if len(x) >= 2 and x[0] == '"' and x[-1] == '"':
                x = x[1:-1].strip()
            vals.append(float(x) if number.fullmatch(x) and math.isfinite(float(x)) else None)
        row = dict(zip(names, vals))
        if any(v is None for v in vals) or ("Class" in row and row["Class"] not in (0.0, 1.0)):
            rejected[(f, n)] = "bad_value"
            continue
        valid[(f, n)] = row
    return valid, rejected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_parse_matches_python_reading(spark, data_root, folder):
    import os

    from payscope.plans import cards

    d = os.path.join(data_root, folder)
    raw = [tuple(r) for r in spark.read.parquet(f"{d}/card_csv_lines.parquet").collect()]
    valid, rejected = _python_parse(raw)
    rows = {(r["file_id"], r["line_no"]): r for r in cards.parse_feed(spark, d).collect()}
    assert set(rows) == set(valid)
    for k, want in valid.items():
        for c in CARD_COLUMNS:
            expected = want.get(c)
            if c == "Class" and expected is not None:
                expected = int(expected)
            assert rows[k][c] == expected, (k, c)
    q = csv_feed.quarantine(csv_feed.classify_lines(spark.read.parquet(f"{d}/card_csv_lines.parquet")))
    assert {(r["file_id"], r["line_no"]): r["reason"] for r in q.collect()} == rejected


def test_feed_scores_match_numpy(spark, data_root):
    import os

    import numpy as np

    from payscope.plans import cards

    d = os.path.join(data_root, "sf0.01")
    b = bundles.load_bundle(spark.read.parquet(f"{d}/model_bundles.parquet"), "card-logreg-0001")
    rows = cards.parse_feed(spark, d).toPandas()
    x = rows[b["features"]].to_numpy(float)
    z = b["intercept"] + ((x - np.array(b["means"])) / np.array(b["scales"])) @ np.array(b["weights"])
    want = dict(zip(zip(rows["file_id"], rows["line_no"]), 1 / (1 + np.exp(-z))))
    got = cards.score_feed(spark, d).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[(r["file_id"], r["line_no"])]
        assert r["score"] == pytest.approx(w, rel=1e-9, abs=1e-12)
        assert r["pred"] == int(r["score"] >= b["threshold"])


def test_missing_feature_value_is_not_flagged(spark, bundle_table):
    b = bundles.load_bundle(_bundles(spark, bundle_table), "lr")
    rows = spark.createDataFrame([(float("nan"), 1.0), (None, 1.0)], "V1 double, Amount double")
    assert [r["pred"] for r in bundles.score_rows(rows, b, []).collect()] == [0, 0]


@pytest.mark.parametrize(("limit", "batches"), [({}, 1), ({"bytes_per_batch": 1}, 6), ({"files_per_batch": 4}, 2)])
def test_small_feed_files_share_a_batch(spark, bundle_table, tmp_path, limit, batches):
    for i in range(6):  # made-up feed files: a header, a valid line and a broken one
        rows = [(f"f{i}", 1, HEADER), (f"f{i}", 2, _line([i] * 30 + [0])), (f"f{i}", 3, "broken")]
        spark.createDataFrame(rows, feeds.LINES_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/in/file={i}")
    work = str(tmp_path / "out")
    feeds.run_score_feed_stream(spark, f"{tmp_path}/in", _bundles(spark, bundle_table), work, "lr", **limit)
    assert sorted((r.file_id, r.line_no) for r in feeds.scored_rows(spark, work).collect()) == [(f"f{i}", 2) for i in range(6)]
    assert sorted((r.file_id, r.line_no) for r in feeds.quarantined_lines(spark, work).collect()) == [(f"f{i}", 3) for i in range(6)]
    assert len(list((tmp_path / "out" / "scored").glob("batch_id=*"))) == batches
