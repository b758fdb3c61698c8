"""BI cards, visuals and report pages built on the measure layer.

Each function is one visual (or page) of the report: a single call to
:func:`loanstar.operators.measures.evaluate` with the visual's grouping and
the page slicer.  Values are unrounded and ratios are fractions.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanstar.functions.labels import DTI_BANDS, INCOME_BANDS, canonical_band
from loanstar.operators.measures import MEASURES, evaluate, evaluate_visuals


def _set(values: Iterable[str] | str | None) -> tuple[str, ...]:
    if values is None:
        return ()
    if isinstance(values, str):
        values = [values]
    return tuple(v for v in values if v is not None and str(v).strip() != "")


def portfolio_cards(detail: DataFrame) -> DataFrame:
    """Headline cards over the whole detail."""
    return evaluate(
        detail,
        [
            "total_loans", "at_risk_loans", "good_standing_loans", "at_risk_rate", "total_originated",
            "avg_loan_amount", "avg_interest_rate", "avg_dti", "total_payments_received", "total_interest_earned",
            "total_principal_received", "total_outstanding_principal", "total_recoveries", "total_collection_fees",
            "avg_repayment_progress",
        ],
    )


def risk_by_grade_visual(detail: DataFrame) -> DataFrame:
    """Per grade: at-risk rate with its flag, and the rate spread."""
    return evaluate(
        detail,
        ["total_loans", "at_risk_loans", "at_risk_rate", "risk_flag", "avg_rate_at_risk", "avg_rate_current", "rate_spread"],
        by=["grade"],
    ).orderBy("grade")


def status_share(detail: DataFrame, grades: Iterable[str] | None = None) -> DataFrame:
    """Each loan status's share of the loans visible under a grade slicer."""
    return evaluate(
        detail, ["total_loans", "status_share"], by=["loan_status"], slicers={"grade": _set(grades)}
    ).withColumnRenamed("total_loans", "loan_count")


def grade_labels(detail: DataFrame, grades: Iterable[str] | None = None) -> DataFrame:
    """Card and tooltip text of the at-risk rate under a grade slicer."""
    return evaluate(detail, ["grade_card", "risk_tooltip"], slicers={"grade": _set(grades)})


def borrower_cards(detail: DataFrame, ownerships: Iterable[str] | None = None) -> DataFrame:
    """Borrower cards under an ownership slicer; the homeowner share replaces that slicer."""
    return evaluate(
        detail,
        ["total_borrowers", "avg_annual_income", "median_annual_income", "avg_loan_to_income", "homeowner_share", "renter_share"],
        slicers={"home_ownership": _set(ownerships)},
    )


def income_band_share(detail: DataFrame) -> DataFrame:
    """Borrowers per stored income band with share of the whole portfolio, rank and tooltip."""
    return (
        evaluate(detail, ["total_loans", "borrower_share", "income_band_rank", "borrower_tooltip"], by=["income_band"])
        .select(
            "income_band",
            F.col("total_loans").alias("borrower_count"),
            "borrower_share",
            F.col("income_band_rank").alias("band_rank"),
            F.col("borrower_tooltip").alias("tooltip"),
        )
        .orderBy("band_rank", "income_band")
    )


def financial_cards(detail: DataFrame) -> DataFrame:
    """Recovery and yield ratios, at-risk value and recovery, millions labels."""
    return evaluate(
        detail,
        [
            "principal_recovery_rate", "net_yield", "at_risk_value", "at_risk_recovery_rate", "originated_label",
            "interest_label", "outstanding_label",
        ],
    )


def payments_qoq(detail: DataFrame) -> DataFrame:
    """Payments per issue quarter and the change from the previous quarter present."""
    return (
        evaluate(detail, ["total_payments_received", "payments_qoq_change"], by=["issue_quarter"])
        .select("issue_quarter", F.col("total_payments_received").alias("total_payments"), F.col("payments_qoq_change").alias("qoq_change"))
        .orderBy("issue_quarter")
    )


def interest_share_by_grade(detail: DataFrame, terms: Iterable[str] | None = None) -> DataFrame:
    """Each grade's share of interest earned under a term slicer."""
    return (
        evaluate(detail, ["total_interest_earned", "interest_share"], by=["grade"], slicers={"term_label": _set(terms)})
        .withColumnRenamed("total_interest_earned", "interest_earned")
        .orderBy("grade")
    )


def page_titles(
    detail: DataFrame,
    grades: Iterable[str] | None = None,
    ownerships: Iterable[str] | None = None,
    terms: Iterable[str] | None = None,
) -> DataFrame:
    """Dynamic titles of the three pages, each under its own page's slicer.

    One aggregate finds each title's only visible value: a slicer restricts
    just the column of its own title.
    """

    def only(column: str, values: Iterable[str] | str | None) -> Column:
        chosen = _set(values)
        c = F.when(F.col(column).isin(*chosen), F.col(column)) if chosen else F.col(column)
        return F.when(F.min(c) == F.max(c), F.min(c))

    visible = detail.agg(
        only("grade", grades).alias("_grade"), only("home_ownership", ownerships).alias("_ownership"), only("term_label", terms).alias("_term")
    )
    return visible.select(*[MEASURES[name].expr().alias(name) for name in ("risk_title", "borrower_title", "repayment_title")])


# ---------------------------------------------------------------- pages


def _long(visual: str, df: DataFrame, category: str | None) -> DataFrame:
    """One visual as long rows: (visual, category, measure, value, text)."""
    measures = [c for c in df.columns if c != category]
    numeric = {c for c, t in df.dtypes if t not in ("string",)}
    pairs = ", ".join(
        f"'{m}', cast(`{m}` as double), cast(null as string)" if m in numeric else f"'{m}', cast(null as double), `{m}`"
        for m in measures
    )
    cat = F.col(category).cast("string") if category else F.lit(None).cast("string")
    return df.select(
        F.lit(visual).alias("visual"), cat.alias("category"), F.expr(f"stack({len(measures)}, {pairs}) as (measure, value, text)")
    )


def page_rows(visuals: dict[str, tuple[DataFrame, str | None]]) -> DataFrame:
    """All visuals of a page stacked as long rows."""
    return reduce(DataFrame.unionByName, [_long(name, df, cat) for name, (df, cat) in visuals.items()])


def _page(detail: DataFrame, visuals: dict[str, tuple[list[str], list[str]]], slicers) -> dict[str, tuple[DataFrame, str | None]]:
    frames = evaluate_visuals(detail, visuals, slicers)
    return {name: (frames[name], by[0] if by else None) for name, (_, by) in visuals.items()}


def risk_page(detail: DataFrame, grades: Iterable[str] | None = None) -> dict[str, tuple[DataFrame, str | None]]:
    """Risk page under a grade slicer: cards, rate by grade, purpose and DTI band, loans by status, title."""
    visuals = {
        "cards": (["total_loans", "at_risk_loans", "at_risk_rate", "avg_interest_rate"], []),
        "rate_by_grade": (["at_risk_rate_by_grade"], ["grade"]),
        "rate_by_purpose": (["at_risk_rate"], ["purpose"]),
        "rate_by_dti_band": (["at_risk_rate"], ["dti_band"]),
        "loans_by_status": (["total_loans"], ["loan_status"]),
        "title": (["risk_title"], []),
    }
    banded = detail.withColumn("dti_band", canonical_band("dti_band", DTI_BANDS))
    return _page(banded, visuals, {"grade": _set(grades)})


def borrower_page(detail: DataFrame, ownerships: Iterable[str] | None = None) -> dict[str, tuple[DataFrame, str | None]]:
    """Borrower page under an ownership slicer."""
    visuals = {
        "cards": (["total_borrowers", "avg_annual_income", "avg_loan_amount", "homeowner_share"], []),
        "loans_by_income_band": (["total_loans", "income_band_rank"], ["income_band"]),
        "loans_by_ownership": (["total_loans"], ["home_ownership"]),
        "loans_by_tenure": (["total_loans", "tenure_years"], ["emp_length"]),
        "loans_by_purpose": (["total_loans"], ["purpose"]),
        "title": (["borrower_title"], []),
    }
    banded = detail.withColumn("income_band", canonical_band("income_band", INCOME_BANDS))
    return _page(banded, visuals, {"home_ownership": _set(ownerships)})


def repayment_page(detail: DataFrame, terms: Iterable[str] | None = None) -> dict[str, tuple[DataFrame, str | None]]:
    """Repayment page under a term slicer."""
    visuals = {
        "cards": (["total_originated", "total_interest_earned", "total_outstanding_principal", "avg_repayment_progress"], []),
        "interest_by_grade": (["total_interest_earned", "avg_repayment_progress"], ["grade"]),
        "payments_by_quarter": (["total_payments_received"], ["issue_quarter"]),
        "principal_split": (["total_principal_received", "total_outstanding_principal"], []),
        "title": (["repayment_title"], []),
    }
    return _page(detail, visuals, {"term_label": _set(terms)})
