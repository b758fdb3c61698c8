"""The chance that a loan is at risk, from its grade, debt-to-income and purpose.

A logistic regression with a small penalty on its coefficients.  Loans that are
alike in the three attributes count as one row with a number, so the fit works
on a table that hardly grows with the book.  Each Newton step is one aggregate
over it; only a few sums for each purpose reach the driver.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanstar.session import work_dir

ALL_GRADES = "All"
CLOSE_ENOUGH = 1e-11
MOST_STEPS = 100


class RiskModel(NamedTuple):
    """``constant`` + ``grade`` x grade_num + ``dti`` x dti / 10 + the purpose's coefficient are the log odds."""

    constant: float
    grade: float
    dti: float
    purposes: DataFrame  # purpose, coefficient
    share: float | None  # the share at risk, if it is 0 or 1 and so the answer for all

    def table(self) -> DataFrame:
        """The coefficients by name."""
        spark = self.purposes.sparkSession
        rows = [("constant", self.constant), ("grade_num", self.grade), ("dti / 10", self.dti)]
        return spark.createDataFrame(rows, "term string, coefficient double").union(self.purposes.select(F.concat(F.lit("purpose: "), "purpose"), "coefficient"))


def _log_odds(constant: float, grade: float, dti: float) -> Column:
    return F.lit(constant) + F.lit(grade) * F.col("grade_num") + F.lit(dti) * F.col("dti").cast("double") / 10 + F.col("coefficient")


def _with_purpose(loans: DataFrame, purposes: DataFrame) -> DataFrame:
    """``loans`` with the coefficient of their purpose, 0 for one that the fit hasn't met."""
    of = purposes.select(F.col("purpose").alias("_purpose"), "coefficient")
    return loans.join(of, F.col("purpose") == F.col("_purpose"), "left").drop("_purpose").fillna(0.0, ["coefficient"])


def fit_default_risk(detail: DataFrame) -> RiskModel:
    """Fit to all loans of ``detail`` with a dti; the squares of all coefficients but the constant count half as a penalty."""
    spark = detail.sparkSession
    work_dir(spark)
    alike = (
        detail.where(F.col("dti").isNotNull())
        .groupBy("grade_num", "dti", "purpose")
        .agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum("is_risk").cast("double").alias("risky"))
        .checkpoint()
    )
    names = [r["purpose"] for r in alike.select("purpose").distinct().orderBy("purpose").collect()]
    totals = alike.agg(F.sum("n").alias("n"), F.sum("risky").alias("risky")).first()

    def purposes(values: np.ndarray) -> DataFrame:
        return spark.createDataFrame(list(zip(names, values.tolist())), "purpose string, coefficient double")

    if not totals["n"] or totals["risky"] in (0, totals["n"]):
        return RiskModel(0.0, 0.0, 0.0, purposes(np.zeros(len(names))), totals["risky"] / totals["n"] if totals["n"] else 0.0)

    x, y = F.col("grade_num").cast("double"), F.col("dti").cast("double") / 10
    terms = [F.lit(1.0), x, y]

    def look(at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """The penalised loss with its first and second derivatives."""
        z = _log_odds(*at[:3].tolist())
        p = 1 / (1 + F.exp(-z))
        loss = F.col("n") * (F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))) - F.col("risky") * z
        over, weight = F.col("n") * p - F.col("risky"), F.col("n") * p * (1 - p)
        sums = [loss, *(over * t for t in terms), *(weight * terms[i] * terms[j] for i in range(3) for j in range(i, 3))]
        rows = _with_purpose(alike, purposes(at[3:])).groupBy("purpose").agg(*[F.sum(s).alias(f"s{i}") for i, s in enumerate(sums)]).collect()
        penalty = np.concatenate(([0.0], np.ones(len(at) - 1)))
        value, slope, bend = float((penalty * at**2).sum() / 2), penalty * at, np.diag(penalty)
        for row in rows:
            s = np.array(row[1:])
            k = 3 + names.index(row["purpose"])
            square = np.zeros((3, 3))
            square[np.triu_indices(3)] = s[4:]
            square += np.triu(square, 1).T
            value += s[0]
            slope[:3] += s[1:4]
            slope[k] += s[1]
            bend[:3, :3] += square
            bend[k, :3] += square[0]
            bend[:3, k] += square[0]
            bend[k, k] += square[0, 0]
        return value, slope, bend

    at = np.zeros(3 + len(names))
    at[0] = np.log(totals["risky"] / (totals["n"] - totals["risky"]))
    value, slope, bend = look(at)
    for _ in range(MOST_STEPS):
        step = np.linalg.solve(bend, slope)
        if np.abs(step).max() < CLOSE_ENOUGH:
            break
        found = look(at - step)
        while found[0] > value * (1 + 1e-12) and np.abs(step).max() > CLOSE_ENOUGH:
            step /= 2
            found = look(at - step)
        at, (value, slope, bend) = at - step, found
    return RiskModel(*at[:3].tolist(), purposes(at[3:]), None)


def score_default_risk(detail: DataFrame, model: RiskModel) -> DataFrame:
    """``detail`` with ``at_risk_probability``, which is NULL without a dti."""
    if model.share is not None:
        return detail.withColumn("at_risk_probability", F.when(F.col("dti").isNotNull(), F.lit(float(model.share))))
    scored = _with_purpose(detail, model.purposes)
    return scored.withColumn("at_risk_probability", 1 / (1 + F.exp(-_log_odds(*model[:3])))).drop("coefficient")


def backtest(scored: DataFrame) -> DataFrame:
    """Predicted against actual risk per grade and for all grades, and how well the score ranks loans.

    ``auc`` is the share of pairs of an at-risk and another loan in which the
    at-risk one has the higher score, ties counting half; NULL without pairs.
    Loans with one score are counted first, so ranking works on distinct scores.
    """
    loans = scored.where(F.col("at_risk_probability").isNotNull())
    counts = (
        loans.groupBy("grade", F.col("at_risk_probability").alias("p"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("is_risk").alias("risky"))
        .select(F.explode(F.array("grade", F.lit(ALL_GRADES))).alias("grade"), "p", "n", "risky")
        .groupBy("grade", "p")
        .agg(F.sum("n").alias("n"), F.sum("risky").alias("risky"))
    )
    sound = (F.col("n") - F.col("risky")).cast("double")
    below = F.coalesce(F.sum(sound).over(Window.partitionBy("grade").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    ranked = counts.withColumn("won", F.col("risky") * (below + sound / 2))
    return (
        ranked.groupBy("grade")
        .agg(
            F.sum("n").cast("bigint").alias("loan_count"),
            (F.sum("risky") / F.sum("n")).alias("actual_rate"),
            (F.sum(F.col("n") * F.col("p")) / F.sum("n")).alias("predicted_rate"),
            F.try_divide(F.sum("won"), F.sum("risky").cast("double") * F.sum(sound)).alias("auc"),
        )
        .orderBy("grade")
    )
