"""Every report with reference SQL matches it on the sf0.01 tables."""

import pytest

from loanstar import jobs
from loanstar.plans.oracles import ORACLES

from compare import duck, duck_rows, same_multiset, spark_rows

# Reports whose row order is part of the result: the column whose sequence must match.
ORDERED = {
    "risk_by_grade": "grade",
    "risk_by_purpose": "loan_count",
    "risk_by_dti": "dti_band",
    "borrower_profile": "sort_order",
    "repayment_by_grade": "grade",
    "repayment_by_quarter": "quarter_label",
    "grade_risk": "grade",
    "grade_dti_crosstab": "grade",
    "purpose_risk_ranking": "at_risk_pct",
    "dti_risk_profile": "dti_band",
    "status_breakdown": "loan_count",
    "ownership_risk": "at_risk_pct",
    "top_risk_loans": "loan_id",
    "delinquency_risk": "delinq_bucket",
    "rate_spread": "grade",
    "income_distribution": "income_band",
    "ownership_breakdown": "borrower_count",
    "employment_distribution": "emp_length_num",
    "purpose_volume": "loan_count",
    "loan_size_distribution": "loan_size_band",
    "interest_share_by_grade": "grade",
    "quarterly_trend": "quarter_label",
    "progress_distribution": "progress_bucket",
    "yield_by_grade": "grade",
    "quarterly_drop_alert": "quarter_label",
    "distinct_band_labels": "label",
    "measure_payments_qoq": "issue_quarter",
    "risk_dash_kpis_by_grade": "grade",
    "vintage_curve": "issue_date",
    "month_end_book": "month_end",
    "forecast_repayments": "due_month",
    "underwriting_screen": "max_grade",
    "risk_drivers": "attribute",
    "risk_segments": "at_risk_pct",
    "status_migration": "from_status",
    "refresh_reports_from_export": "grade",
}


@pytest.fixture(scope="module")
def cons(sf001, odd):
    return {"sf0.01": (sf001, duck(sf001)), "odd": (odd, duck(odd))}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, cons, tables, name):
    folder, con = cons[tables]
    df = getattr(jobs, name)(spark, folder)
    cols, expected = duck_rows(con, ORACLES[name])
    assert df.columns == cols
    got = spark_rows(df)
    assert len(got) == len(expected)
    assert same_multiset(got, expected), sorted(set(got) ^ set(expected), key=str)[:6]
    if name in ORDERED:
        i = cols.index(ORDERED[name])
        assert [r[i] for r in got] == [r[i] for r in expected]
