"""Cross-validation and weekly backtests."""

from __future__ import annotations

import datetime
import threading

import pytest
from payscope.plans import scores


def isotonic(points):
    """Pools neighbouring scores until their shares of frauds rise; the share of each score."""
    pools = []
    for score in sorted({s for s, _ in points}):
        labels = [label for s, label in points if s == score]
        pools.append([sum(labels), len(labels), [score]])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            frauds, n, found = pools.pop()
            pools[-1] = [pools[-1][0] + frauds, pools[-1][1] + n, pools[-1][2] + found]
    return {s: frauds / n for frauds, n, found in pools for s in found}


def test_calibrated_scores_match_pooling_and_add_up_to_the_frauds(spark, data_root, tmp_path):
    rows = scores.calibrate_scores(spark, f"{data_root}/sf0.01", str(tmp_path / "calibration")).collect()
    for model in {r.model for r in rows}:
        mine = sorted((r.score, r.label, r.split, r.probability) for r in rows if r.model == model)
        val = [(s, label) for s, label, split, _ in mine if split == "val"]
        want = isotonic(val)
        assert all(p == pytest.approx(want[s], abs=1e-9) for s, _, split, p in mine if split == "val")
        assert sum(p for _, _, split, p in mine if split == "val") == pytest.approx(sum(label for _, label in val))
        assert all(a[3] <= b[3] + 1e-12 for a, b in zip(mine, mine[1:], strict=False))
