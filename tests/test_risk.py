"""Default-risk scores, status histories and one-pass reports against plain Python."""

import datetime
import random

import numpy as np
import pytest

from loanstar import jobs
from loanstar.operators.history import with_neighbour
from loanstar.plans import migration, scoring
from loanstar.star import Star

from builders import fact_row, make_star


def _fit_by_rows(loans):
    """Gradient steps with the exact curvature over single loans: log odds for each."""
    purposes = sorted({r["purpose"] for r in loans})
    x = np.array([[1, r["grade_num"], float(r["dti"]) / 10, *(r["purpose"] == p for p in purposes)] for r in loans], float)
    y = np.array([r["is_risk"] for r in loans], float)
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    at = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ at))
        at -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, x.T @ (p - y) + penalty @ at)
    return 1 / (1 + np.exp(-x @ at))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_scores_match_a_fit_over_single_loans(spark, request, tables):
    folder = request.getfixturevalue(tables)
    detail = Star.read(spark, folder).detail().select("loan_id", "grade_num", "dti", "purpose", "is_risk").collect()
    loans = [r for r in detail if r["dti"] is not None]
    want = dict(zip((r["loan_id"] for r in loans), _fit_by_rows(loans)))
    got = {r["loan_id"]: r["at_risk_probability"] for r in jobs.score_default_risk(spark, folder).collect()}
    assert set(got) == {r["loan_id"] for r in detail} and {i for i, p in got.items() if p is None} == set(got) - set(want)
    assert max(abs(got[i] - want[i]) for i in want) < 1e-9
    assert abs(np.mean([got[i] for i in want]) - np.mean([r["is_risk"] for r in loans])) < 1e-9


def test_scores_without_two_outcomes(spark):
    for status, share in (("Current", 0.0), ("Default", 1.0)):
        detail = make_star(spark, [fact_row(1, status=status), fact_row(2, status=status, dti=None)]).detail()
        model = scoring.fit_default_risk(detail)
        assert {r.loan_id: r.at_risk_probability for r in scoring.score_default_risk(detail, model).collect()} == {1: share, 2: None}
    empty = detail.limit(0)
    assert scoring.score_default_risk(empty, scoring.fit_default_risk(empty)).count() == 0


def test_backtest_counts_all_pairs(spark):
    rng = random.Random(1)
    rows = [(rng.choice("AB"), rng.choice([0.1, 0.2, 0.5, None]), rng.randrange(2)) for _ in range(80)] + [("C", 0.3, 1)]
    got = {r.grade: r for r in scoring.backtest(spark.createDataFrame(rows, "grade string, at_risk_probability double, is_risk int")).collect()}
    for grade in ("A", "B", "C", "All"):
        tested = [(p, y) for g, p, y in rows if p is not None and grade in (g, "All")]
        pairs = [(a > b) + (a == b) / 2 for a, x in tested for b, y in tested if x and not y]
        assert got[grade].loan_count == len(tested) and abs(got[grade].actual_rate - np.mean([y for _, y in tested])) < 1e-12
        assert abs(got[grade].predicted_rate - np.mean([p for p, _ in tested])) < 1e-12
        assert got[grade].auc is None if not pairs else abs(got[grade].auc - np.mean(pairs)) < 1e-12
    assert len(got) == 4


@pytest.mark.parametrize("following", [False, True])
def test_neighbours_across_tasks(spark, following):
    rng = random.Random(2)
    # one loan with most rows, so that it covers several tasks
    rows = [(rng.choice([1, 2, 3, 7, 7, 7, 7, 7, 7]), n, str(n) if n % 5 else None) for n in range(400)]
    got = with_neighbour(spark.createDataFrame(rows, "k int, n int, v string").repartition(5), "k", ["n"], "beside", ["n", "v"], following)
    want = {}
    for k in {r[0] for r in rows}:
        own = sorted(r for r in rows if r[0] == k)
        for a, b in zip(own, own[1:]):
            want[(b if not following else a)[1]] = (a if not following else b)[1:]
    assert {r.n: r.beside and tuple(r.beside) for r in got.collect()} == {r[1]: want.get(r[1]) for r in rows}


def test_status_history_has_start_and_end(spark):
    day = lambda n: datetime.datetime(2026, 1, n)
    # made-up export lines: loan 1 stays current, falls late, and recovers
    lines = [(1, 1, 2, day(1), " current ", 10), (1, 2, 2, day(2), "Current", 20), (1, 3, 2, day(3), "LATE", None), (1, 4, 2, day(4), "Current", 50), (2, 1, 3, day(1), "odd", 5)]
    export = spark.createDataFrame([*lines, lines[0]], "loan_id long, batch_id long, line_no long, exported_at timestamp, loan_status string, total_pymnt int")
    export = export.withColumn("total_pymnt", export.total_pymnt.cast("decimal(14,2)"))
    statuses = spark.createDataFrame([("Current",), ("Late",)], "loan_status string")
    moves = migration.status_moves(migration.status_lines(export, statuses))
    history = sorted(map(tuple, migration.status_history(moves).collect()))
    assert history == [(1, "Current", day(1), day(3)), (1, "Current", day(4), None), (1, "Late", day(3), day(4)), (2, "odd", day(1), None)]
    table = {(r.from_status, r.to_status): (r.moves, float(r.pct_of_from), r.payments_between) for r in migration.status_migration(moves).collect()}
    assert table == {("Current", "Current"): (1, 50.0, 10), ("Current", "Late"): (1, 50.0, None), ("Late", "Current"): (1, 100.0, None)}
