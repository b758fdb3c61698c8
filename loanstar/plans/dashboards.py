"""Parameterised dashboards.

Each dashboard returns its four result sets.  As in the original procedures, a
parameter reaches only some of them: ``filter_all=True`` applies it to every
result set instead.  Arguments are trimmed; NULL or blank means "no filter";
text is compared case-insensitively.  A bound parameter becomes a plain filter
on a dimension column, which Catalyst pushes into the dimension scan before
the broadcast join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstar.functions.labels import clean_param, equals_ignore_case
from loanstar.functions.metrics import at_risk_count, count_pct, loans, mean, ratio_pct, risk_pct, total
from loanstar.plans import reports, views
from loanstar.star import Star

HOMEOWNER_LABELS = ("Own", "Mortgage")


def filter_grade(df: DataFrame, grade: str | None) -> DataFrame:
    grade = clean_param(grade)
    return df if grade is None else df.where(equals_ignore_case("grade", grade))


def filter_ownership(df: DataFrame, ownership: str | None) -> DataFrame:
    ownership = clean_param(ownership)
    return df if ownership is None else df.where(equals_ignore_case("home_ownership", ownership))


def filter_term(df: DataFrame, term: int | str | None) -> DataFrame:
    """Keep loans of a term in months; text that is not an integer matches nothing."""
    term = clean_param(None if term is None else str(term))
    if term is None:
        return df
    try:
        months = int(term)
    except ValueError:
        return df.where(F.lit(False))
    return df.where(F.col("term_months") == months)


def _graded_star(star: Star, grade: str | None) -> Star:
    """The star with its grade dimension restricted to one grade."""
    return star.with_dim("dim_grade", filter_grade(star.dims["dim_grade"], grade))


# ---------------------------------------------------------------- risk


def risk_dash_kpis(star: Star, grade: str | None = None) -> DataFrame:
    """Risk cards for an optional grade; one row even when nothing matches."""
    return reports.portfolio_kpis(star, filter_grade(star.detail(), grade)).withColumnRenamed(
        "total_originated_usd", "total_originated"
    )


def risk_dash_kpis_by_grade(star: Star) -> DataFrame:
    """The risk cards of each grade and, as grade 'All', of all loans, in one pass; a grade without loans has counts of 0."""
    cards = star.detail().rollup("grade").agg(
        loans().alias("total_loans"),
        at_risk_count().alias("at_risk_loans"),
        risk_pct().alias("at_risk_pct"),
        mean("int_rate", 2).alias("avg_int_rate"),
        mean("dti", 2).alias("avg_dti"),
        total("loan_amnt", 0).alias("total_originated"),
    )
    cards = cards.withColumn("grade", F.coalesce("grade", F.lit("All")))
    everything = star.spark.createDataFrame([("All",)], "grade string")
    asked = star.dims["dim_grade"].select("grade").distinct().unionByName(everything)
    return asked.join(cards, "grade", "left").fillna(0, ["total_loans", "at_risk_loans"]).orderBy(F.col("grade") == "All", "grade")


def risk_dash_by_grade(star: Star, grade: str | None = None) -> DataFrame:
    """The grade risk table, restricted to an optional grade."""
    return filter_grade(reports.grade_risk(star), grade)


def risk_dash_by_dti(star: Star, grade: str | None = None, filter_all: bool = False) -> DataFrame:
    """The DTI risk table; the grade applies only with ``filter_all``."""
    if filter_all and clean_param(grade) is not None:
        return reports.dti_risk_profile(_graded_star(star, grade), ("dim_grade",)).drop("avg_dti")
    return reports.dti_risk_profile(star).drop("avg_dti")


def risk_dash_by_purpose(star: Star, grade: str | None = None, filter_all: bool = False) -> DataFrame:
    """The purpose ranking; the grade applies only with ``filter_all``."""
    if not filter_all or clean_param(grade) is None:
        return reports.purpose_risk_ranking(star)
    graded = _graded_star(star, grade)
    rows = graded.join(graded.fact(), "dim_grade", "dim_purpose", "dim_status")
    return (
        rows.groupBy("purpose")
        .agg(
            loans().alias("loan_count"),
            at_risk_count().alias("at_risk_count"),
            risk_pct().alias("at_risk_pct"),
            mean("int_rate", 2).alias("avg_int_rate"),
        )
        .orderBy(F.desc("at_risk_pct"), "purpose")
    )


def risk_dashboard(star: Star, grade: str | None = None, filter_all: bool = False) -> dict[str, DataFrame]:
    """The four result sets of the risk dashboard."""
    return {
        "kpis": risk_dash_kpis(star, grade),
        "by_grade": risk_dash_by_grade(star, grade),
        "by_dti": risk_dash_by_dti(star, grade, filter_all),
        "by_purpose": risk_dash_by_purpose(star, grade, filter_all),
    }


# ---------------------------------------------------------------- borrowers


def borrower_dash_kpis(star: Star, ownership: str | None = None) -> DataFrame:
    """Borrower cards for an optional home ownership.

    The homeowner share is taken among the filtered loans, so 'Rent' gives 0.
    """
    detail = filter_ownership(star.detail(), ownership)
    return detail.agg(
        loans().alias("total_borrowers"),
        mean("annual_inc_capped", 0).alias("avg_annual_income"),
        mean("loan_amnt", 0).alias("avg_loan_amnt"),
        mean("loan_to_income_pct", 1).alias("avg_lti_pct"),
        count_pct(F.count_if(F.col("home_ownership").isin(*HOMEOWNER_LABELS)), loans(), 1).alias(
            "homeowner_share_pct"
        ),
    )


def borrower_dash_by_income(star: Star, ownership: str | None = None) -> DataFrame:
    """Income-band table over the loans of an optional home ownership."""
    return reports.income_distribution(star, filter_ownership(star.detail(), ownership))


def borrower_dash_by_ownership(star: Star, ownership: str | None = None, filter_all: bool = False) -> DataFrame:
    """Ownership table; the ownership applies only with ``filter_all``."""
    table = reports.ownership_breakdown(star).drop("avg_loan_amnt")
    return filter_ownership(table, ownership) if filter_all else table


def borrower_dash_by_employment(star: Star, ownership: str | None = None) -> DataFrame:
    """Employment table over the loans of an optional home ownership."""
    return reports.employment_distribution(star, filter_ownership(star.detail(), ownership))


def borrower_dashboard(star: Star, ownership: str | None = None, filter_all: bool = False) -> dict[str, DataFrame]:
    """The four result sets of the borrower dashboard."""
    return {
        "kpis": borrower_dash_kpis(star, ownership),
        "by_income": borrower_dash_by_income(star, ownership),
        "by_ownership": borrower_dash_by_ownership(star, ownership, filter_all),
        "by_employment": borrower_dash_by_employment(star, ownership),
    }


# ---------------------------------------------------------------- repayment


def repayment_dash_kpis(star: Star, grade: str | None = None, term: int | str | None = None) -> DataFrame:
    """Repayment cards for an optional grade and term."""
    detail = filter_term(filter_grade(star.detail(), grade), term)
    return detail.agg(
        total("loan_amnt", 0).alias("total_originated"),
        total("total_pymnt", 2).alias("total_collected"),
        total("total_rec_int", 2).alias("interest_earned"),
        total("out_prncp", 2).alias("outstanding_principal"),
        total("recoveries", 2).alias("total_recoveries"),
        mean("repayment_progress_pct", 2).alias("avg_repayment_progress"),
    )


def repayment_dash_by_grade(
    star: Star, grade: str | None = None, term: int | str | None = None, filter_all: bool = False
) -> DataFrame:
    """Grade repayment table for an optional grade; the term applies only with ``filter_all``."""
    source = star
    if filter_all and clean_param(None if term is None else str(term)) is not None:
        source = Star(star.spark, filter_term(star.facts, term), star.dims, star.one_row_per_loan)
    return filter_grade(views.repayment_by_grade(source), grade).select(
        "grade", "total_originated", "total_interest_earned", "total_principal_received", "total_outstanding",
        "avg_repayment_progress",
    )


def repayment_dash_by_quarter(star: Star) -> DataFrame:
    """Quarter table of the repayment dashboard; no parameter applies."""
    return reports.quarterly_trend(star).select(
        "quarter_label", "total_originated", "total_payments_received", "interest_earned"
    )


def repayment_dash_exposure(
    star: Star, grade: str | None = None, term: int | str | None = None, filter_all: bool = False
) -> DataFrame:
    """At-risk exposure for an optional grade; the term applies only with ``filter_all``."""
    detail = filter_grade(star.detail(), grade)
    if filter_all:
        detail = filter_term(detail, term)
    return detail.where(F.col("is_risk") == 1).agg(
        total("loan_amnt", 0).alias("at_risk_value"),
        total("recoveries", 2).alias("recovered"),
        ratio_pct(F.sum("recoveries"), F.sum("loan_amnt"), 2).alias("recovery_rate_pct"),
        loans().alias("at_risk_count"),
    )


def repayment_dashboard(
    star: Star, grade: str | None = None, term: int | str | None = None, filter_all: bool = False
) -> dict[str, DataFrame]:
    """The four result sets of the repayment dashboard."""
    return {
        "kpis": repayment_dash_kpis(star, grade, term),
        "by_grade": repayment_dash_by_grade(star, grade, term, filter_all),
        "by_quarter": repayment_dash_by_quarter(star),
        "exposure": repayment_dash_exposure(star, grade, term, filter_all),
    }
