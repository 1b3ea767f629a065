"""Order statistics, splits and vocabularies without a global sort, drift and the review queue."""

from __future__ import annotations

import collections
import math
import random

from pyspark.sql import functions as F

from payscope.operators.drift import stability_index
from payscope.operators.features import category_slots
from payscope.operators.quantiles import order_statistics


def test_order_statistics_with_ties_and_large_numbers(spark):
    rng = random.Random(1)
    a = [rng.choice([3, 3, 3, rng.randrange(50)]) for _ in range(3000)]
    b = [2**60 + rng.randrange(40) for _ in range(2990)] + [None] * 10
    ranks = {"a": [0, 1, 700, 1500, 2999], "b": [0, 1234, 2989], "c": []}
    table = spark.createDataFrame(list(zip(a, b, a, strict=True)), "a long, b long, c long")
    for accuracy in (10_000, 50):
        got = order_statistics(table, ranks, accuracy)
        for name, values in (("a", a), ("b", [v for v in b if v is not None])):
            ordered = sorted(values)
            assert got[name] == [(ordered[r], sum(v < ordered[r] for v in values)) for r in ranks[name]]
        assert got["c"] == []


def test_vocabulary_of_many_devices_is_numbered_in_order(spark):
    rows = spark.range(120_000).select(F.concat(F.lit("device "), F.hex("id")).alias("device"))
    slots = category_slots(rows.union(rows.limit(10)).union(spark.createDataFrame([(None,)], "device string")), "device")
    got = {r.value: r.slot for r in slots.collect()}
    assert got == {d: i for i, d in enumerate(sorted(f"device {i:X}" for i in range(120_000)))}
    windows = [line for line in slots._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Window" in line]
    assert windows and all("[_range" in line for line in windows)


def test_stability_index_matches_plain_python(spark):
    rng = random.Random(2)
    rows = [
        (day < 3, day, rng.choice([0.0, 0.0, float(rng.randrange(5 + day)), None, float("nan")]), 7.0, rng.choice(["a", "A ", None, "", str(day)]))
        for day in range(6) for _ in range(60)
    ]
    table = spark.createDataFrame(rows, "old boolean, day int, x double, same double, kind string")
    got = {(r.feature, r.day): (r.n, r.psi) for r in stability_index(table, F.col("old"), "day", ["x", "same"], ["kind"]).collect()}

    def bins(column):
        values = [None if v != v else v for v in (r[column] for r in rows)]
        if column == 4:
            return values
        base = sorted(v for r, v in zip(rows, values, strict=True) if r[0] and v is not None)
        edges = [min(v for v in base if 10 * sum(u <= v for u in base) >= k * len(base)) for k in range(1, 10)]
        return [None if v is None else sum(e < v for e in edges) for v in values]

    assert len(got) == 9
    for name, column in (("x", 2), ("same", 3), ("kind", 4)):
        found = bins(column)
        base = collections.Counter(b for r, b in zip(rows, found, strict=True) if r[0])
        for day in (3, 4, 5):
            mine = collections.Counter(b for r, b in zip(rows, found, strict=True) if r[1] == day)
            shares = [(max(mine[b] / 60, 1e-4), max(base[b] / 180, 1e-4)) for b in base | mine]
            n, psi = got[name, day]
            assert n == 60 and math.isclose(psi, sum((p - q) * math.log(p / q) for p, q in shares), rel_tol=1e-9, abs_tol=1e-12)
