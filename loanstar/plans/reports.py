"""Analytical reports of the loan book: risk, borrowers and repayment.

Reports that read the loan detail see only loans whose five keys all match a
dimension row.  Every report aggregates first and sorts or applies a window
only to its few aggregated rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanstar.functions.labels import (
    DTI_BANDS,
    INCOME_BANDS,
    LOAN_SIZE_BANDS,
    canonical_band,
    delinquency_bucket,
    label_rank,
    progress_bucket,
)
from loanstar.functions.metrics import (
    at_risk_count,
    count_pct,
    loans,
    mean,
    out,
    rate_crosstab,
    ratio_pct,
    risk_pct,
    share_pct,
    total,
)
from loanstar.plans import views
from loanstar.star import Star

# ---------------------------------------------------------------- risk


def portfolio_kpis(star: Star, detail: DataFrame | None = None) -> DataFrame:
    """Headline risk numbers of the book; one row even for no loans."""
    detail = star.detail() if detail is None else detail
    return detail.agg(
        loans().alias("total_loans"),
        at_risk_count().alias("at_risk_loans"),
        risk_pct().alias("at_risk_pct"),
        mean("int_rate", 2).alias("avg_int_rate"),
        mean("dti", 2).alias("avg_dti"),
        total("loan_amnt", 0).alias("total_originated_usd"),
    )


def grade_risk(star: Star) -> DataFrame:
    """Risk and rate by grade: the grade view without amounts."""
    return views.risk_by_grade(star).select(
        "grade", "loan_count", "at_risk_count", "at_risk_pct", "avg_int_rate", "avg_dti"
    )


def outcome_by_grade(star: Star) -> DataFrame:
    """Risk and money per grade letter, in cents."""
    graded = star.join(star.fact(), "dim_grade", "dim_status")
    return (
        graded.groupBy("grade")
        .agg(
            loans().alias("loan_count"),
            at_risk_count().alias("at_risk_count"),
            risk_pct().alias("at_risk_pct"),
            total("loan_amnt", 2).alias("total_originated"),
            total("total_rec_int", 2).alias("interest_earned"),
        )
        .orderBy("grade")
    )


# Crosstab column per canonical DTI band.
DTI_CROSSTAB_COLUMNS = ("Low_DTI", "Medium_DTI", "High_DTI", "Very_High_DTI")


def grade_dti_crosstab(star: Star) -> DataFrame:
    """At-risk percent per grade and DTI band, one column per band.

    A single aggregate with one conditional ratio per band (no ``pivot``, which
    would add a second pass); an empty cell is NULL.
    """
    rows = star.join(star.fact(), "dim_grade", "dim_status").withColumn(
        "band", canonical_band("dti_band", DTI_BANDS)
    )
    table = rate_crosstab(rows, ["grade", "grade_num"], "band", DTI_BANDS, DTI_CROSSTAB_COLUMNS)
    return table.orderBy("grade_num", "grade").select("grade", *DTI_CROSSTAB_COLUMNS)


def purpose_risk_ranking(star: Star) -> DataFrame:
    """Purposes ranked by at-risk percent, highest first."""
    return (
        views.risk_by_purpose(star)
        .select("purpose", "loan_count", "at_risk_count", "at_risk_pct", "avg_int_rate")
        .orderBy(F.desc("at_risk_pct"), "purpose")
    )


def dti_risk_profile(star: Star, also_join: tuple[str, ...] = ()) -> DataFrame:
    """Risk by DTI band in rank order."""
    return views.risk_by_dti(star, also_join).orderBy("sort_order", "dti_band").drop("sort_order")


def status_breakdown(star: Star) -> DataFrame:
    """Loan count and share of the book per loan status."""
    return (
        star.detail()
        .groupBy("loan_status", "is_risk")
        .agg(loans().alias("loan_count"))
        .withColumn("pct_of_portfolio", share_pct("loan_count"))
        .orderBy(F.desc("is_risk"), F.desc("loan_count"), "loan_status")
    )


def ownership_risk(star: Star) -> DataFrame:
    """Risk, rate and capped income by home ownership, riskiest first."""
    return (
        star.detail()
        .groupBy("home_ownership")
        .agg(
            loans().alias("loan_count"),
            at_risk_count().alias("at_risk_count"),
            risk_pct().alias("at_risk_pct"),
            mean("int_rate", 2).alias("avg_int_rate"),
            mean("annual_inc_capped", 0).alias("avg_income"),
        )
        .orderBy(F.desc("at_risk_pct"), "home_ownership")
    )


TOP_RISK_COLUMNS = (
    "loan_id", "grade", "sub_grade", "purpose", "home_ownership", "loan_amnt", "int_rate", "dti",
    "loan_status", "risk_label", "repayment_progress_pct",
)


def top_risk_loans(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` at-risk loans with the highest rate, then DTI, then lowest loan_id.

    Sort-with-limit plans as a per-partition top-k followed by a merge of the
    partial top lists, so no full sort runs.
    """
    return (
        star.detail()
        .where(F.col("is_risk") == 1)
        .orderBy(F.desc_nulls_last("int_rate"), F.desc_nulls_last("dti"), F.asc("loan_id"))
        .limit(k)
        .select(*TOP_RISK_COLUMNS)
    )


def delinquency_risk(star: Star) -> DataFrame:
    """Risk for 0, 1, 2 and 3 or more past delinquencies."""
    return (
        star.detail()
        .withColumn("delinq_bucket", delinquency_bucket())
        .groupBy("delinq_bucket")
        .agg(
            loans().alias("loan_count"),
            at_risk_count().alias("at_risk_count"),
            risk_pct().alias("at_risk_pct"),
            F.min("delinq_2yrs").alias("_low"),
        )
        .orderBy(F.asc_nulls_last("_low"), "delinq_bucket")
        .drop("_low")
    )


def _exact_mean(c: str, condition) -> F.Column:
    value = F.when(condition, F.col(c))
    return F.try_divide(F.sum(value), F.count(value))


def rate_spread(star: Star) -> DataFrame:
    """Per grade: mean rate of current and of at-risk loans and their difference.

    The difference is taken on the unrounded means and rounded once.
    """
    current = _exact_mean("int_rate", F.col("is_risk") == 0)
    at_risk = _exact_mean("int_rate", F.col("is_risk") == 1)
    return (
        star.detail()
        .groupBy("grade")
        .agg(current.alias("_cur"), at_risk.alias("_risk"))
        .select(
            "grade",
            out(F.round("_cur", 2), 2).alias("avg_rate_current"),
            out(F.round("_risk", 2), 2).alias("avg_rate_at_risk"),
            out(F.round(F.col("_risk") - F.col("_cur"), 2), 2).alias("rate_spread"),
        )
        .orderBy("grade")
    )


def load_sanity_kpis(star: Star) -> DataFrame:
    """Post-load check of the fact: loans, at-risk loans, money and at-risk percent.

    Only the status dimension is joined, so loans with other unmatched keys
    still count.
    """
    return star.join(star.fact(), "dim_status").agg(
        loans().alias("total_loans"),
        at_risk_count().alias("at_risk"),
        total("loan_amnt", 0).alias("total_originated"),
        total("total_rec_int", 2).alias("interest_earned"),
        risk_pct(1).alias("at_risk_pct"),
    )


def reclassify_status(star: Star, status: str = "In Grace Period", is_risk: int = 0) -> DataFrame:
    """What-if: move one status to another risk class and recompute the at-risk share.

    Only the small status dimension changes; the fact is read as it is.
    """
    dim = star.dims["dim_status"]
    hit = F.lower(F.trim("loan_status")) == status.strip().lower()
    changed = dim.withColumns(
        {
            "is_risk": F.when(hit, F.lit(is_risk)).otherwise(F.col("is_risk")).cast("smallint"),
            "risk_label": F.when(hit, F.lit("Good Standing" if is_risk == 0 else "At Risk")).otherwise(F.col("risk_label")),
        }
    )
    what_if = star.with_dim("dim_status", changed)
    per_status = (
        what_if.join(what_if.fact(), "dim_status")
        .groupBy("loan_status", "is_risk")
        .agg(loans().alias("loan_count"))
    )
    whole = Window.partitionBy()
    risky = F.sum(F.when(F.col("is_risk") == 1, F.col("loan_count")).otherwise(0)).over(whole)
    return per_status.withColumn(
        "at_risk_pct_after", count_pct(risky, F.sum("loan_count").over(whole), 2)
    ).orderBy("loan_status")


# ---------------------------------------------------------------- borrowers


def income_distribution(star: Star, detail: DataFrame | None = None) -> DataFrame:
    """Borrowers per income band, in band order."""
    detail = star.detail() if detail is None else detail
    return (
        detail.withColumn("income_band", canonical_band("income_band", INCOME_BANDS))
        .groupBy("income_band")
        .agg(
            loans().alias("borrower_count"),
            mean("annual_inc_capped", 0).alias("avg_income"),
            mean("loan_amnt", 0).alias("avg_loan_amnt"),
            mean("loan_to_income_pct", 1).alias("avg_lti_pct"),
        )
        .orderBy(label_rank("income_band", INCOME_BANDS[:4], 5), "income_band")
    )


def ownership_breakdown(star: Star) -> DataFrame:
    """Borrowers per home ownership with share of the book, largest first."""
    return (
        star.detail()
        .groupBy("home_ownership")
        .agg(
            loans().alias("borrower_count"),
            mean("annual_inc_capped", 0).alias("avg_income"),
            mean("loan_amnt", 0).alias("avg_loan_amnt"),
        )
        .withColumn("pct_of_portfolio", share_pct("borrower_count"))
        .select("home_ownership", "borrower_count", "pct_of_portfolio", "avg_income", "avg_loan_amnt")
        .orderBy(F.desc("borrower_count"), "home_ownership")
    )


def _tenure_columns(detail: DataFrame) -> DataFrame:
    """'n/a' tenure is a missing tenure."""
    missing = F.lower(F.trim("emp_length")) == "n/a"
    return detail.withColumns(
        {
            "emp_length": F.when(~missing | F.col("emp_length").isNull(), F.col("emp_length")),
            "emp_length_num": F.when(~missing | F.col("emp_length").isNull(), F.col("emp_length_num")),
        }
    )


def employment_distribution(star: Star, detail: DataFrame | None = None) -> DataFrame:
    """Borrowers per employment length; missing tenure is one group, listed first."""
    detail = star.detail() if detail is None else detail
    return (
        _tenure_columns(detail)
        .groupBy("emp_length", "emp_length_num")
        .agg(
            loans().alias("borrower_count"),
            mean("annual_inc_capped", 0).alias("avg_income"),
            risk_pct().alias("at_risk_pct"),
        )
        .orderBy(F.asc_nulls_first("emp_length_num"), F.asc_nulls_first("emp_length"))
    )


def purpose_volume(star: Star) -> DataFrame:
    """Volume and size per purpose, largest first."""
    return (
        star.detail()
        .groupBy("purpose")
        .agg(
            loans().alias("loan_count"),
            mean("loan_amnt", 0).alias("avg_loan_amnt"),
            total("loan_amnt", 0).alias("total_originated"),
        )
        .withColumn("pct_of_portfolio", share_pct("loan_count"))
        .select("purpose", "loan_count", "pct_of_portfolio", "avg_loan_amnt", "total_originated")
        .orderBy(F.desc("loan_count"), "purpose")
    )


def loan_size_distribution(star: Star) -> DataFrame:
    """Price and risk per loan-size band, in size order."""
    return (
        star.detail()
        .withColumn("loan_size_band", canonical_band("loan_size_band", LOAN_SIZE_BANDS))
        .groupBy("loan_size_band")
        .agg(
            loans().alias("loan_count"),
            mean("int_rate", 2).alias("avg_int_rate"),
            mean("dti", 2).alias("avg_dti"),
            risk_pct().alias("at_risk_pct"),
        )
        .orderBy(label_rank("loan_size_band", LOAN_SIZE_BANDS[:3], 4), "loan_size_band")
    )


# ---------------------------------------------------------------- repayment


def financial_kpis(star: Star) -> DataFrame:
    """Headline money numbers of the book."""
    return star.detail().agg(
        total("loan_amnt", 0).alias("total_originated"),
        total("total_pymnt", 2).alias("total_collected"),
        total("total_rec_int", 2).alias("interest_earned"),
        total("total_rec_prncp", 2).alias("principal_received"),
        total("out_prncp", 2).alias("principal_outstanding"),
        total("recoveries", 2).alias("total_recoveries"),
        total("collection_recovery_fee", 2).alias("collection_fees"),
        mean("repayment_progress_pct", 2).alias("avg_repayment_progress_pct"),
        ratio_pct(F.sum("total_rec_prncp"), F.sum("loan_amnt"), 2).alias("principal_recovery_rate_pct"),
    )


def interest_share_by_grade(star: Star) -> DataFrame:
    """Each grade's interest earned and its share of all interest."""
    return (
        views.repayment_by_grade(star)
        .withColumn("interest_share_pct", share_pct("total_interest_earned", 2, "decimal(30,2)"))
        .orderBy("grade_num", "grade")
        .select(
            "grade", "loan_count", "total_originated", "total_interest_earned", "interest_share_pct",
            "avg_repayment_progress",
        )
    )


def quarterly_trend(star: Star) -> DataFrame:
    """Payments to date per origination quarter, in time order."""
    return (
        views.repayment_by_quarter(star)
        .orderBy("year", "quarter_num", "quarter_label")
        .drop("year", "quarter_num")
    )


def at_risk_exposure(star: Star, detail: DataFrame | None = None) -> DataFrame:
    """Exposure of at-risk loans by original amount, with recoveries."""
    detail = star.detail() if detail is None else detail
    return detail.where(F.col("is_risk") == 1).agg(
        total("loan_amnt", 0).alias("at_risk_loan_value"),
        total("recoveries", 2).alias("recoveries_collected"),
        ratio_pct(F.sum("recoveries"), F.sum("loan_amnt"), 2).alias("recovery_rate_pct"),
        loans().alias("at_risk_loan_count"),
    )


def progress_distribution(star: Star) -> DataFrame:
    """Loans per 20-point repayment-progress bucket."""
    return (
        star.detail()
        .withColumn("progress_bucket", progress_bucket())
        .groupBy("progress_bucket")
        .agg(
            loans().alias("loan_count"),
            mean("int_rate", 2).alias("avg_int_rate"),
            risk_pct().alias("at_risk_pct"),
            F.min("repayment_progress_pct").alias("_low"),
        )
        .orderBy(F.asc_nulls_last("_low"), "progress_bucket")
        .drop("_low")
    )


def yield_by_grade(star: Star) -> DataFrame:
    """Interest earned as a percent of money originated, per grade."""
    return (
        star.detail()
        .groupBy("grade", "grade_num")
        .agg(
            total("total_rec_int", 2).alias("interest_earned"),
            total("loan_amnt", 0).alias("total_originated"),
            ratio_pct(F.sum("total_rec_int"), F.sum("loan_amnt"), 3).alias("yield_pct"),
        )
        .orderBy("grade_num", "grade")
        .drop("grade_num")
    )


def term_comparison(star: Star) -> DataFrame:
    """36-month against 60-month loans."""
    return (
        star.detail()
        .groupBy("term_label")
        .agg(
            loans().alias("loan_count"),
            mean("loan_amnt", 0).alias("avg_loan_amnt"),
            mean("int_rate", 2).alias("avg_int_rate"),
            mean("repayment_progress_pct", 2).alias("avg_progress_pct"),
            risk_pct().alias("at_risk_pct"),
            mean("total_rec_int", 2).alias("avg_interest_earned"),
        )
    )


def risk_by_grade_purpose_month(star: Star) -> DataFrame:
    """Risk cube: every sub-grade, purpose and issue month present."""
    return (
        star.detail()
        .groupBy("sub_grade", "purpose", "issue_date")
        .agg(
            loans().alias("loan_count"),
            at_risk_count().alias("at_risk_count"),
            risk_pct().alias("at_risk_pct"),
            mean("int_rate", 2).alias("avg_int_rate"),
            total("loan_amnt", 2).alias("total_loan_amnt"),
        )
    )


def quarterly_drop_alert(star: Star, drop_pct: float | int | str = 10) -> DataFrame:
    """Origination quarters whose payments to date fall sharply below the
    previous quarter present.

    Payments are aggregated per quarter first; the ``lag`` then runs over the
    few quarter rows only.
    """
    factor = F.lit(Decimal(1) - Decimal(str(drop_pct)) / Decimal(100))
    per_quarter = (
        star.join(star.fact(), "dim_date")
        .groupBy("quarter_label", "year", "quarter_num")
        .agg(F.sum("total_pymnt").alias("payments"))
    )
    in_time = Window.orderBy("year", "quarter_num", "quarter_label")
    return (
        per_quarter.withColumn("prior", F.lag("payments").over(in_time))
        .where(F.col("prior").isNotNull() & (F.col("payments") < F.col("prior") * factor))
        .orderBy("year", "quarter_num", "quarter_label")
        .select(
            "quarter_label",
            out(F.col("payments"), 2).alias("payments"),
            out(F.col("prior"), 2).alias("prior_payments"),
            ratio_pct(F.col("payments") - F.col("prior"), F.col("prior"), 2).alias("change_pct"),
        )
    )


def vintage_curve(star: Star) -> DataFrame:
    """Originations, payments to date and mean repayment progress of each issue month and grade."""
    cohorts = star.join(star.fact(), "dim_date", "dim_grade")
    return (
        cohorts.groupBy(F.col("full_date").alias("issue_date"), "quarter_label", "grade", "grade_num")
        .agg(
            loans().alias("loan_count"),
            total("loan_amnt", 0).alias("total_originated"),
            total("total_pymnt", 2).alias("total_payments_received"),
            mean("repayment_progress_pct", 2).alias("avg_repayment_progress"),
        )
        .orderBy("issue_date", "grade_num")
        .drop("grade_num")
    )
