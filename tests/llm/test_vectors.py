"""Hard negatives and whitening against plain numpy."""

import numpy as np
import pytest

from loanstar.llm.hard_negatives import exact_scores, mine_hard_negatives, primes_for, remainders
from loanstar.llm.singular import right_singular
from loanstar.llm.whitening import fit_whitening, identity_error, whiten
from pyspark.sql import functions as F


@pytest.mark.parametrize("largest,width", [(1, 3), (255, 64), (20_000, 200), (1_000_000, 70)])
def test_scores_from_remainders_are_exact(largest, width):
    rng = np.random.default_rng(largest)
    a, b = (rng.integers(-largest, largest + 1, (n, width)) for n in (7, 11))
    a[0], b[0] = largest, -largest
    primes = primes_for(width * largest**2)
    assert (exact_scores(remainders(a, primes), remainders(b, primes), primes) == a @ b.T).all()


def test_scores_beyond_the_primes_are_refused():
    with pytest.raises(ValueError):
        primes_for(10**18)


def _negatives(rows, anchors, positives, negatives):
    rows = [(i, [int(np.floor(256 * float(x))) for x in v], label) for i, v, label in rows if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for a in range(len(rows)):
        if not anchors(rows[a][0]):
            continue
        ranked = sorted((-sum(x * y for x, y in zip(rows[a][1], v)), i is None, i or 0, k, label) for k, (i, v, label) in enumerate(rows) if k != a)
        for score, _, positive, _, label in [r for r in ranked if r[4] == rows[a][2]][:positives]:
            fit = [r for r in ranked if r[4] != rows[a][2] and -50 * score <= -100 * r[0] <= -95 * score][:negatives]
            out += [(rows[a][0], positive, n, r[2], -score, -r[0]) for n, r in enumerate(fit, 1)]
    return sorted(out)


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    import loanstar.llm.hard_negatives as module

    monkeypatch.setattr(module, "CELL_ROWS", 60)  # many blocks on both sides
    monkeypatch.setattr(module, "CELL_ANCHORS", 7)
    rng = np.random.default_rng(5)
    middles = rng.standard_normal((4, 6))
    rows = [(i, (middles[i % 4] + 0.4 * rng.standard_normal(6)).round(1).tolist(), int(rng.integers(0, 3))) for i in range(300)]
    rows += [(300 + i, rows[10][1], i % 3) for i in range(20)]  # ties
    rows += [(400, None, 1), (410, [1.0, None, 1.0], 1), (420, [float("nan")] * 6, 1), (430, [1.0] * 6, None), (440, [float("inf")] * 6, 2), (450, [0.0] * 6, 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 as row", "2 as v", "3 as part")
    got = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    want = _negatives(rows, lambda i: i % 10 == 0, 5, 3)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 100
    assert mine_hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_hard_negatives_of_repeated_rows_and_short_vectors(spark):
    rows = [(1, [1.0, 1.0], 1), (1, [1.0, 1.0], 1), (2, [0.75], 2), (None, [0.75, 0.0, 9.0], 2)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = sorted(mine_hard_negatives(vectors, F.col("vec_id") == 1, least_percent=10).collect(), key=lambda r: r["rank"])
    assert [(r.anchor_id, r.positive_id, r["rank"], r.negative_id) for r in got] == [(1, 1, 1, 2)] * 2 + [(1, 1, 2, None)] * 2


def _matrices():
    rng = np.random.default_rng(0)
    turn = np.linalg.qr(rng.standard_normal((20, 20)))[0]
    yield rng.standard_normal((40, 20))
    yield rng.standard_normal((40, 20)) * 3.0 ** -np.arange(20)
    yield rng.standard_normal((40, 3)) @ rng.standard_normal((3, 20))
    yield np.diag([5.0] * 7 + [2.0] * 13) @ turn  # repeated values
    yield np.eye(20) + 1e-9 * rng.standard_normal((20, 20))  # values that nearly agree
    yield np.diag(np.abs(np.arange(-10, 10)) + 12.0) + np.diag(np.ones(19), 1)
    yield np.eye(20)
    yield np.zeros((20, 20))
    yield np.ones((1, 1))


@pytest.mark.parametrize("matrix", list(_matrices()))
def test_singular_vectors_of_hard_matrices(matrix):
    r = np.linalg.qr(matrix)[1]
    values, vectors = right_singular(r)
    largest = max(np.linalg.norm(r, 2), 1e-300)
    assert np.abs(values - np.linalg.svd(r, compute_uv=False)).max() < 1e-13 * largest + 1e-300
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-9
    assert np.abs(r.T @ (r @ vectors) - vectors * values**2).max() < 1e-12 * largest**2 + 1e-300


def test_whitening_matches_eigenvectors_far_from_zero(spark):
    rng = np.random.default_rng(3)
    x = (rng.standard_normal((500, 12)) @ rng.standard_normal((12, 12)) * 50).astype(int) + 10**6
    rows = [(i, v.tolist(), 7.0) for i, v in enumerate(x)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<long>, deviation double").repartition(40)
    fit = fit_whitening(vectors, 5)
    white = whiten(vectors, fit)
    assert white.columns == ["vec_id", "embedding", "whitened", "deviation"]
    got = {r.vec_id: r for r in white.collect()}
    centred = x - x.mean(0)
    e, v = np.linalg.eigh(centred.T @ centred / len(x))
    want = (centred @ v / np.sqrt(e))[:, ::-1][:, :5]
    assert np.abs(np.abs([got[i].whitened for i in range(len(x))]) - np.abs(want)).max() < 1e-9
    assert [got[i].deviation for i in range(len(x))] == ((len(x) * x - x.sum(0)) ** 2).sum(1).tolist()
    assert np.allclose(fit.explained, (e / e.sum())[::-1][:5], rtol=1e-12)
    assert identity_error(white) < 1e-10


def test_whitening_without_variance_or_rows(spark):
    schema = "vec_id long, embedding array<long>"
    same = spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], schema)
    white = whiten(same, fit_whitening(same))
    assert [(r.whitened, r.deviation) for r in white.collect()] == [([], 0)] * 2 and identity_error(white) == 0
    flat = spark.createDataFrame([(1, [5, 1, 0]), (2, [5, 3]), (3, [5, 5]), (None, None)], schema)  # one that is null, some that are short
    assert len(fit_whitening(flat.where("embedding IS NOT NULL")).variances) == 1
    assert whiten(flat, fit_whitening(flat)).count() == 4
    empty = same.limit(0)
    assert fit_whitening(empty).n == 0 and whiten(empty, fit_whitening(empty)).count() == 0
