"""Reusable report views over the star.

Each view joins the deduplicated fact only to the dimensions it needs and
aggregates to a handful of rows.  Dimensions are broadcast while Spark measures them as small,
so the fact is shuffled once (by loan_id, to keep each loan's first line) and
never for a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstar.functions.labels import DTI_BANDS, INCOME_BANDS, canonical_band, label_rank
from loanstar.functions.metrics import at_risk_count, loans, mean, risk_pct, total
from loanstar.star import Star


def risk_by_grade(star: Star) -> DataFrame:
    """Risk and pricing per credit grade, in grade order."""
    rows = star.join(star.fact(), "dim_grade", "dim_status")
    return (
        rows.groupBy("grade", "grade_num")
        .agg(
            loans().alias("loan_count"),
            at_risk_count().alias("at_risk_count"),
            risk_pct().alias("at_risk_pct"),
            mean("int_rate", 2).alias("avg_int_rate"),
            mean("dti", 2).alias("avg_dti"),
            mean("loan_amnt", 2).alias("avg_loan_amnt"),
            total("loan_amnt", 0).alias("total_loan_amnt"),
        )
        .orderBy("grade_num", "grade")
    )


def risk_by_purpose(star: Star) -> DataFrame:
    """Risk per loan purpose, largest purposes first."""
    rows = star.join(star.fact(), "dim_purpose", "dim_status")
    return (
        rows.groupBy("purpose")
        .agg(
            loans().alias("loan_count"),
            at_risk_count().alias("at_risk_count"),
            risk_pct().alias("at_risk_pct"),
            mean("int_rate", 2).alias("avg_int_rate"),
            total("loan_amnt", 0).alias("total_loan_amnt"),
        )
        .orderBy(F.desc("loan_count"), "purpose")
    )


def risk_by_dti(star: Star, also_join: tuple[str, ...] = ()) -> DataFrame:
    """Risk per debt-to-income band with the band's rank, in rank order.

    Every dash spelling of a known band counts as that band.  ``also_join``
    names further dimensions whose (possibly filtered) rows a loan must match.
    """
    rows = star.join(star.fact(), "dim_status", *also_join).withColumn("dti_band", canonical_band("dti_band", DTI_BANDS))
    return (
        rows.groupBy("dti_band")
        .agg(
            loans().alias("loan_count"),
            at_risk_count().alias("at_risk_count"),
            risk_pct().alias("at_risk_pct"),
            mean("dti", 2).alias("avg_dti"),
        )
        .withColumn("sort_order", label_rank("dti_band", DTI_BANDS, 5))
        .select("dti_band", "sort_order", "loan_count", "at_risk_count", "at_risk_pct", "avg_dti")
        .orderBy("sort_order", "dti_band")
    )


def borrower_profile(star: Star) -> DataFrame:
    """Borrower mix by income band and home ownership."""
    rows = star.join(star.fact(), "dim_ownership", "dim_status").withColumn(
        "income_band", canonical_band("income_band", INCOME_BANDS)
    )
    return (
        rows.groupBy("income_band", "home_ownership")
        .agg(
            loans().alias("borrower_count"),
            mean("annual_inc_capped", 0).alias("avg_annual_inc"),
            mean("loan_amnt", 0).alias("avg_loan_amnt"),
            mean("loan_to_income_pct", 1).alias("avg_loan_to_inc_pct"),
            risk_pct().alias("at_risk_pct"),
        )
        .withColumn("sort_order", label_rank("income_band", INCOME_BANDS, 6))
        .select(
            "income_band", "sort_order", "home_ownership", "borrower_count", "avg_annual_inc",
            "avg_loan_amnt", "avg_loan_to_inc_pct", "at_risk_pct",
        )
        .orderBy("sort_order", "income_band", "home_ownership")
    )


def repayment_by_grade(star: Star) -> DataFrame:
    """Money flows per credit grade, in grade order."""
    rows = star.join(star.fact(), "dim_grade")
    return (
        rows.groupBy("grade", "grade_num")
        .agg(
            loans().alias("loan_count"),
            total("loan_amnt", 0).alias("total_originated"),
            total("total_pymnt", 2).alias("total_paid"),
            total("total_rec_int", 2).alias("total_interest_earned"),
            total("total_rec_prncp", 2).alias("total_principal_received"),
            total("out_prncp", 2).alias("total_outstanding"),
            total("recoveries", 2).alias("total_recoveries"),
            mean("repayment_progress_pct", 2).alias("avg_repayment_progress"),
        )
        .orderBy("grade_num", "grade")
    )


def repayment_by_quarter(star: Star) -> DataFrame:
    """Money flows per origination quarter, in time order.

    A loan belongs to its issue quarter and its amounts are lifetime totals, so
    this is payments to date by origination cohort, not cash per quarter.
    """
    rows = star.join(star.fact(), "dim_date")
    return (
        rows.groupBy("quarter_label", "year", "quarter_num")
        .agg(
            loans().alias("loan_count"),
            total("loan_amnt", 0).alias("total_originated"),
            total("total_pymnt", 2).alias("total_payments_received"),
            total("total_rec_int", 2).alias("interest_earned"),
            total("recoveries", 2).alias("recoveries"),
        )
        .orderBy("year", "quarter_num", "quarter_label")
    )


def loan_detail(star: Star) -> DataFrame:
    """The flat 37-column loan detail."""
    return star.detail()


# View names as published for ad-hoc SQL.
VIEWS = {
    "vw_risk_by_grade": risk_by_grade,
    "vw_risk_by_purpose": risk_by_purpose,
    "vw_risk_by_dti": risk_by_dti,
    "vw_borrower_profile": borrower_profile,
    "vw_repayment_by_grade": repayment_by_grade,
    "vw_repayment_by_quarter": repayment_by_quarter,
    "vw_loan_detail": loan_detail,
}


def publish_views(spark: SparkSession, star: Star) -> DataFrame:
    """Register the six report views and the loan detail as temporary views.

    Returns, through SQL over the published names, each view with its column
    and row counts, which proves every view resolves and runs.
    """
    selects = []
    for name, view in VIEWS.items():
        df = view(star)
        df.createOrReplaceTempView(name)
        selects.append(f"SELECT '{name}' AS view_name, {len(df.columns)} AS column_count, COUNT(*) AS row_count FROM {name}")
    return spark.sql(" UNION ALL ".join(selects))
