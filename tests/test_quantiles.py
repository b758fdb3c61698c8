"""Exact and approximate medians against a brute-force median, with a dominant group."""

import random
import statistics

from loanstar.operators.numbering import number_rows
from loanstar.operators.quantiles import approx_median, exact_median


def test_exact_median_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [("big", float(rng.randint(0, 500))) for _ in range(3001)]
    rows += [("even", float(v)) for v in (1, 2, 3, 10)] + [("odd", 5.0), ("odd", None), ("nulls", None)]
    rows += [("same", 4.0)] * 6
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r["g"]: r["median"] for r in exact_median(df, ["g"], "v").collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        values = [v for k, v in rows if k == g and v is not None]
        if values:
            expected[g] = statistics.median(values)
    assert got == expected


def test_global_median(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 101)], "v double")
    assert exact_median(df, [], "v").collect()[0]["median"] == 50.5


def test_approx_median_rank_is_within_bound(spark):
    rng = random.Random(3)
    values = [float(rng.randint(0, 100000)) for _ in range(20000)]
    df = spark.createDataFrame([("g", v) for v in values], "g string, v double")
    (row,) = approx_median(df, ["g"], "v").collect()
    ordered = sorted(values)
    middle = (len(values) + 1) / 2
    ranks = [i + 1 for i, v in enumerate(ordered) if v == row["approx_median"]]
    assert any(abs(r - middle) <= 0.01 * len(values) for r in ranks)


def test_number_rows_is_dense_and_ordered(spark):
    labels = [f"k{i:04d}" for i in range(500)]
    df = spark.createDataFrame([(x,) for x in reversed(labels)], "k string").repartition(7)
    got = [(r["k"], r["n"]) for r in number_rows(df, ["k"], "n").orderBy("n").collect()]
    assert got == [(k, i + 1) for i, k in enumerate(labels)]
