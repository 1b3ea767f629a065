"""Vector operators against brute-force versions, on small vectors made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from payscope.llm import hard_negatives, partition_search, vector_search, vectors, whitening
from payscope.sources.tables import read_table

ODD = [None, [], [1.0, None, 2.0], [float("nan"), 1.0, 1.0], [float("inf"), 0.0, 1.0]]


def clustered(rng, n, dims=8, spread=0.3):
    centres = rng.standard_normal((12, dims))
    return centres[rng.integers(0, 12, n)] + spread * rng.standard_normal((n, dims))


# Whitening


def expected_whitening(x, weights):
    """Covariance and exact deviations of integer vectors, with Python's whole numbers."""
    n = int(weights.sum())
    sums = [int(sum(int(v) * int(w) for v, w in zip(column, weights, strict=True))) for column in x.T]
    apart = [[n * int(v) - s for v, s in zip(row, sums, strict=True)] for row in x]
    c = np.array([[a / n for a in row] for row in apart])
    return n, c, (c * weights[:, None]).T @ c / n, [sum(a * a for a in row) for row in apart]


@pytest.mark.parametrize("by_copies", [False, True])
@pytest.mark.parametrize("hot_share", [4, 1000])
def test_whitening_matches_exact_arithmetic(spark, monkeypatch, by_copies, hot_share):
    monkeypatch.setattr(whitening, "HOT_SHARE", hot_share)
    rng = np.random.default_rng(1)
    x = np.floor(64 * clustered(rng, 60, 5)).astype(int) + 1_000_000
    x = np.vstack([x, np.repeat(x[:1], 40, axis=0), x[1:3]])
    rows = [(i, v.tolist(), "unused") for i, v in enumerate(x)] + [(None, x[5].tolist(), None), (900, None, "no vector")]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, x array<long>, n string"), 3, by_copies).collect()
    distinct, copies = np.unique(np.vstack([x, x[5:6]]), axis=0, return_counts=True)
    n, c, v, deviation = expected_whitening(distinct, copies if by_copies else np.ones(len(distinct), int))
    values, axes = np.linalg.eigh(v)
    assert len(got) == 3 * (len(x) + 1)
    of = {tuple(row): i for i, row in enumerate(distinct.tolist())}
    signs = {}
    for r in got:
        i, k = of[tuple(x[5 if r.vec_id is None else r.vec_id])], r.component
        want = c[i] @ axes[:, -k] / np.sqrt(values[-k])
        assert (r.n, r.deviation) == (n, deviation[i])
        assert abs(abs(r.whitened) - abs(want)) < 1e-9
        if abs(want) > 1e-6:
            assert signs.setdefault(k, np.sign(r.whitened * want)) == np.sign(r.whitened * want)
        assert abs(r.explained - values[-k] / np.trace(v)) < 1e-12 and r.identity_error < 1e-9


def test_whitening_of_equal_or_no_vectors_is_empty(spark):
    rows = spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], "vec_id long, x array<long>")
    assert whitening.whiten(rows).collect() == [] and whitening.whiten(rows.limit(0)).collect() == []


def test_deviation_beyond_a_long_is_null():
    x = np.array([[0, 1], [2**40, 2**40]])
    assert whitening.deviations(x, 2, [2**40, 2**40 + 1]) == [None, None]
    assert whitening.deviations(np.array([[3, 1], [5, 2]]), 2, [8, 3]) == [5, 5]


# Learned partitions


def brute_nearest(ids, x, q, k):
    out = sorted((float(np.sqrt(((x[q] - row) ** 2).sum())), i) for i, row in zip(ids, x, strict=True) if i != ids[q])
    return [(i, d) for d, i in out[:k]]


def vector_table(spark, ids, x, extra=()):
    rows = [(int(i), v.tolist(), "unused") for i, v in zip(ids, x, strict=True)] + list(extra)
    return spark.createDataFrame(rows, "vec_id long, vector array<double>, score string")


def test_few_vectors_are_searched_whole(spark):
    rng = np.random.default_rng(2)
    x = np.round(clustered(rng, 60, 3), 1)
    x[20:45] = x[3]
    odd = [(1000 + i, v, None) for i, v in enumerate(ODD)] + [(None, [1.0, 2.0, 3.0], None), (2000, [0.0, 0.0, 0.0], None)]
    table = vector_table(spark, range(60), x, odd)
    got = partition_search.near_vectors(table, F.col("vec_id") % 10 == 0, k=10)
    found = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert found == {q: brute_nearest(range(60), x, q, 10) for q in range(0, 60, 10)}
    assert partition_search.near_vectors(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []
    assert partition_search.near_vectors(table.limit(1), F.col("vec_id") % 10 == 0).collect() == []


def test_nearest_with_far_offset_and_ties():
    rng = np.random.default_rng(3)
    x = np.round(clustered(rng, 5000, 4), 1) + 1000.0
    ids = rng.permutation(5000)
    i, found, distance = partition_search.nearest(ids[:9], x[:9], ids, x, 7)
    for q in range(9):
        assert list(zip(found[i == q], distance[i == q], strict=True)) == brute_nearest(ids, x, q, 7)


@pytest.mark.parametrize("table", ["clusters", "embeddings"])
def test_recall_of_learned_partitions(spark, data_root, table):
    if table == "clusters":
        rows = vector_table(spark, range(6000), clustered(np.random.default_rng(4), 6000, 16))
    else:
        rows = read_table(spark, f"{data_root}/sf0.1", "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    asks = F.col("vec_id") % 20 == 0
    got = {(r.query_id, r.vec_id) for r in partition_search.near_vectors(rows, asks, sample=2048).collect()}
    data = rows.toArrow()
    ids, x = data["vec_id"].to_numpy(), vectors.matrix(data["vector"]).astype(float)
    want = {(int(ids[q]), int(i)) for q in np.flatnonzero(ids % 20 == 0) for i, _ in brute(ids, x, q)}
    assert len(got) == len(want) and len(got & want) >= 0.9 * len(want)


def brute(ids, x, q):
    distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
    order = np.lexsort((ids, distance))
    return [(ids[i], distance[i]) for i in order if i != q][:10]


def test_clustered_queries_reach_few_partitions():
    x = clustered(np.random.default_rng(5), 4000, 16)
    scale, placing, routing, mass = partition_search.learn_partitions(x, 16, 0.95, 10)
    size = np.bincount(partition_search.chances(placing, x * scale).argmax(axis=1), minlength=16)
    searched = partition_search.chosen(partition_search.chances(routing, x * scale), mass)
    assert (searched @ size).mean() < 0.4 * len(x)


# Hard negatives


def brute_negatives(rows, anchors, positives, negatives, low=30, high=90):
    out = set()
    for a, la, xa in rows:
        if a not in anchors:
            continue
        score = {i: sum(int(p) * int(q) for p, q in zip(xa, x, strict=True)) for i, _, x in rows if i != a}
        score = {i: max(min(s, 2**63 - 1), 1 - 2**63) for i, s in score.items()}
        label = {i: lab for i, lab, _ in rows}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if label[i] == la][:positives]:
            fits = [i for i in ranked if label[i] != la and low * score[p] <= 100 * score[i] <= high * score[p]]
            out |= {(a, p, r + 1, i, score[p], score[i]) for r, i in enumerate(fits[:negatives])}
    return out


@pytest.mark.parametrize("shard_rows", [37, 1 << 17])
@pytest.mark.parametrize("large", [1, 10**7, 10**8])
def test_hard_negatives_match_brute_force(spark, monkeypatch, shard_rows, large):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(hard_negatives, "_RUN", 16)
    rng = np.random.default_rng(6)
    x = np.floor(40 * clustered(rng, 150, 4)) * large
    x[10:40] = x[3]
    x[50] = 0
    labels = rng.integers(0, 3, 150)
    labels[149] = 7
    rows = [(i, int(lab), v.tolist()) for i, (lab, v) in enumerate(zip(labels, x, strict=True))]
    odd = [(1000 + i, 1, v) for i, v in enumerate(ODD)] + [(None, 1, rows[0][2]), (3000, None, rows[0][2])]
    table = spark.createDataFrame([(*r, 0.5) for r in rows + odd], "vec_id long, label int, vector array<double>, norm double")
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, positives=3, negatives=4).collect()
    assert {tuple(r) for r in got} == brute_negatives(rows, set(range(0, 150, 10)), 3, 4)
    assert len(got) == len(set(got)) > 0
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []


def test_score_bounds_hold_and_leave_out_far_runs():
    rng = np.random.default_rng(7)
    x = np.floor(100 * clustered(rng, 400, 6, 0.05))
    references = hard_negatives.reference_directions(x, 8)
    norm, angle = hard_negatives.angles(x, references)
    product = x @ x.T
    left_out = 0
    for at in range(0, 400, 8):
        order = np.lexsort((angle.min(axis=1), angle.argmin(axis=1)))[at : at + 8]
        least, most = hard_negatives.score_bounds(norm, angle, (norm[order].min(), norm[order].max()), angle[order].min(axis=0), angle[order].max(axis=0))
        assert (product[:, order] >= least[:, None]).all() and (product[:, order] <= most[:, None]).all()
        left_out += (most < 0.9 * norm**2).sum()
    assert left_out > 0.3 * 400 * 50


def test_share_of_a_score_rounds_down():
    scores = np.array([-101, -1, 0, 7, 99, 12345, 2**62])
    assert hard_negatives.share(scores, 90).tolist() == [int(s) * 90 // 100 for s in scores.tolist()]


@pytest.mark.parametrize("job", [whitening.embedding_components, partition_search.near_embeddings, hard_negatives.embedding_negatives])
def test_irregular_embeddings(spark, data_root, job):
    assert job(spark, f"{data_root}/odd").count() > 0


def test_exact_search_with_very_large_components(spark, tmp_path):
    rng = np.random.default_rng(8)
    x = rng.standard_normal((60, 4)).astype(np.float32)
    x[7], x[20, 1], x[33, 2] = 1e9, -3e9, 2e18
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vector_search.embedding_neighbours(spark, str(tmp_path)).collect()}
    whole = [[int(np.floor(64 * float(c))) for c in v] for v in x]
    for q in (0, 20, 40):
        score = {i: max(min(sum(a * b for a, b in zip(whole[q], v, strict=True)), 2**63 - 1), 1 - 2**63) for i, v in enumerate(whole) if i != q}
        ranked = sorted(score.items(), key=lambda item: (-item[1], item[0]))[:20]
        assert [got[q, k + 1] for k in range(20)] == ranked


def test_exact_search_lists_few_pairs_of_vectors_without_structure(monkeypatch):
    x = np.floor(64 * np.random.default_rng(2).standard_normal((6000, 32)))
    listed = []
    exact = vector_search.whole_products
    monkeypatch.setattr(vector_search, "whole_products", lambda a, b, i, j: listed.append(len(i)) or exact(a, b, i, j))
    ids = np.arange(len(x))
    i, found, score = vector_search.best_matches(ids[::20], x[::20], ids, x, 10)
    for q in range(0, 300, 60):
        best = sorted((-int(x[20 * q] @ x[r]), r) for r in ids if r != 20 * q)[:10]
        assert [(-s, r) for r, s in zip(found[i == q].tolist(), score[i == q].tolist(), strict=True)] == best
    assert sum(listed) < 0.02 * 300 * len(x)
