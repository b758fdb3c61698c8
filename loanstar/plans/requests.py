"""Answer logged dashboard requests in bulk.

Running each logged request as its own query would scan the book once per
request.  Instead the detail is aggregated once per combination of filter
values, the subtotals for "no filter" are added over those few rows (a
``cube`` on the aggregate, not on the loans), and every request is answered by
an equi-join against the cells.  The request log and the
loan book can both grow freely: neither is collected or broadcast blindly, and
adaptive execution broadcasts the small cell table once its size is measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstar.functions.labels import clean_param_col
from loanstar.functions.metrics import count_pct, out
from loanstar.star import Star


def _requests_of(requests: DataFrame, page: str) -> DataFrame:
    return requests.where(F.col("page") == page)


def request_risk_kpis(star: Star, requests: DataFrame) -> DataFrame:
    """Risk cards for every logged risk-page request under its own grade."""
    per_grade = (
        star.detail()
        .groupBy(F.upper("grade").alias("g"))
        .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("is_risk"), F.lit(0)).cast("bigint").alias("risk"))
    )
    # the grand total is added over the few per-grade rows, not over the loans
    cells = per_grade.rollup("g").agg(
        F.grouping("g").cast("boolean").alias("all_grades"),
        F.sum("n").alias("n"),
        F.sum("risk").alias("risk"),
    )
    asked = _requests_of(requests, "risk").select(
        "request_id", F.upper(clean_param_col("grade_arg")).alias("grade_used")
    )
    asked = asked.withColumn("all_grades", F.col("grade_used").isNull())
    joined = asked.join(
        cells,
        (asked["all_grades"] == cells["all_grades"]) & asked["grade_used"].eqNullSafe(cells["g"]),
        "left",
    )
    n = F.coalesce(cells["n"], F.lit(0)).cast("bigint")
    risk = F.coalesce(cells["risk"], F.lit(0)).cast("bigint")
    return joined.select(
        "request_id",
        "grade_used",
        n.alias("total_loans"),
        risk.alias("at_risk_loans"),
        count_pct(risk, n, 2).alias("at_risk_pct"),
    )


def request_repayment_kpis(star: Star, requests: DataFrame) -> DataFrame:
    """Repayment totals for every logged repayment-page request under its grade and term."""
    per_cell = (
        star.detail()
        .groupBy(F.upper("grade").alias("g"), F.col("term_months").cast("int").alias("t"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("loan_amnt").alias("originated"),
            F.sum("total_rec_int").alias("interest"),
            F.sum("out_prncp").alias("outstanding"),
        )
    )
    # subtotals over grades and terms are built from the few (grade, term) rows
    cells = per_cell.cube("g", "t").agg(
        F.grouping("g").cast("boolean").alias("all_grades"),
        F.grouping("t").cast("boolean").alias("all_terms"),
        F.sum("n").alias("n"),
        F.sum("originated").alias("originated"),
        F.sum("interest").alias("interest"),
        F.sum("outstanding").alias("outstanding"),
    )
    grade_arg = F.upper(clean_param_col("grade_arg"))
    term_arg = clean_param_col("term_arg")
    asked = _requests_of(requests, "repayment").select(
        "request_id",
        grade_arg.alias("rg"),
        grade_arg.isNull().alias("r_all_grades"),
        F.expr("try_cast(nullif(trim(term_arg), '') as int)").alias("rt"),
        term_arg.isNull().alias("r_all_terms"),
    )
    joined = asked.join(
        cells,
        (asked["r_all_grades"] == cells["all_grades"])
        & asked["rg"].eqNullSafe(cells["g"])
        & (asked["r_all_terms"] == cells["all_terms"])
        & asked["rt"].eqNullSafe(cells["t"])
        & (asked["r_all_terms"] | asked["rt"].isNotNull()),
        "left",
    )
    return joined.select(
        "request_id",
        F.coalesce(cells["n"], F.lit(0)).cast("bigint").alias("loan_count"),
        out(F.round(cells["originated"], 0), 0).alias("total_originated"),
        out(F.round(cells["interest"], 2), 2).alias("interest_earned"),
        out(F.round(cells["outstanding"], 2), 2).alias("outstanding_principal"),
    )
