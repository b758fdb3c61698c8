"""Jobs whose output is not fixed row by row: pages, published views, star
building from the export, and whole-book invariants across reports."""

from decimal import Decimal

import pytest

from loanstar import jobs
from loanstar.plans import bi
from loanstar.sources.load import load_export
from loanstar.sources.tables import read_table
from loanstar.star import Star

from builders import fact_row, make_star


@pytest.fixture(scope="module")
def star(spark, sf001):
    return Star.read(spark, sf001)


def test_published_views_answer_sql(spark, sf001):
    listed = {r["view_name"]: r["row_count"] for r in jobs.publish_views(spark, sf001).collect()}
    assert listed["vw_risk_by_grade"] == 7 and len(listed) == 7
    (row,) = spark.sql("SELECT sum(loan_count) AS n FROM vw_risk_by_purpose").collect()
    assert row["n"] == sum(r["loan_count"] for r in jobs.risk_by_purpose(spark, sf001).collect())
    (detail,) = spark.sql("SELECT count(*) AS n, count(DISTINCT loan_id) AS ids FROM vw_loan_detail").collect()
    assert detail["n"] == detail["ids"]


def test_pages_cover_their_visuals(spark, star):
    detail = star.detail()
    risk = bi.risk_page(detail, ["E"])
    assert set(risk) == {"cards", "rate_by_grade", "rate_by_purpose", "rate_by_dti_band", "loans_by_status", "title"}
    assert risk["title"][0].collect()[0]["risk_title"] == "Risk Analysis — E"
    by_grade = risk["rate_by_grade"][0].collect()
    assert [r["grade"] for r in by_grade] == ["E"]
    borrower = bi.page_rows(bi.borrower_page(detail))
    visuals = {r["visual"] for r in borrower.select("visual").distinct().collect()}
    assert visuals == {"cards", "loans_by_income_band", "loans_by_ownership", "loans_by_tenure", "loans_by_purpose", "title"}
    repay = bi.repayment_page(detail, ["60 months"])
    (split,) = repay["principal_split"][0].collect()
    cards = repay["cards"][0].collect()[0]
    assert split["total_outstanding_principal"] == cards["total_outstanding_principal"]


def test_report_totals_agree(spark, sf001, star):
    total = star.detail().count()
    for report, column in [
        (jobs.status_breakdown, "loan_count"),
        (jobs.delinquency_risk, "loan_count"),
        (jobs.progress_distribution, "loan_count"),
        (jobs.income_distribution, "borrower_count"),
        (jobs.employment_distribution, "borrower_count"),
        (jobs.risk_by_grade_purpose_month, "loan_count"),
    ]:
        assert sum(r[column] for r in report(spark, sf001).collect()) == total


def test_sql_reports_and_measures_agree(spark, sf001):
    (kpi,) = jobs.portfolio_kpis(spark, sf001).collect()
    (cards,) = jobs.measure_portfolio_cards(spark, sf001).collect()
    assert kpi["total_loans"] == cards["total_loans"] and kpi["at_risk_loans"] == cards["at_risk_loans"]
    assert kpi["avg_int_rate"] == Decimal(str(round(cards["avg_interest_rate"] + 1e-12, 2)))


def test_build_star_from_export(spark, sf001, tmp_path):
    export = read_table(spark, sf001, "loan_export")
    star, misfits = load_export(export, str(tmp_path))
    fact = star.fact()
    loans = export.select("loan_id").distinct().count()
    left_out = misfits.select("loan_id").distinct().count()
    assert fact.count() == fact.select("loan_id").distinct().count() == loans - left_out
    assert len(fact.columns) == 31
    # every key that is set refers to a dimension row
    for key, dim in [("grade_key", "dim_grade"), ("purpose_key", "dim_purpose")]:
        assert fact.where(f"{key} IS NOT NULL").join(star.dims[dim], key, "left_anti").count() == 0
    purposes = {r["purpose"] for r in star.dims["dim_purpose"].collect()}
    assert "Debt Consolidation" in purposes and "debt consolidation" not in purposes


def test_loaded_star_needs_no_dedup_and_agrees(spark, sf001, tmp_path):
    from loanstar.plans import reports, views
    from loanstar.sources.load import load_star, table_path

    result = load_star(spark, sf001, str(tmp_path / "star"))
    loaded = result.star
    # totals are written beside the tables, and a month's loans share a file
    totals = spark.read.parquet(table_path(str(tmp_path / "star"), "load_totals")).collect()
    assert totals == reports.load_sanity_kpis(Star.read(spark, sf001)).collect()
    months = loaded.fact().select("date_key").distinct().count()
    assert len(loaded.facts.inputFiles()) <= months + 1
    raw = Star.read(spark, sf001)
    assert sorted(map(tuple, views.risk_by_grade(loaded).collect())) == sorted(map(tuple, views.risk_by_grade(raw).collect()))
    assert reports.employment_distribution(loaded).collect() == reports.employment_distribution(raw).collect()
    import contextlib
    import io

    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        views.risk_by_grade(loaded).explain()
    assert "min_by" not in text.getvalue()


def test_pages_have_one_row_per_band_and_sortable_tenure(star):
    detail = star.detail()
    assert bi.risk_page(detail)["rate_by_dti_band"][0].count() == 4
    page = bi.borrower_page(detail)
    bands = page["loans_by_income_band"][0].collect()
    assert sorted(r["income_band_rank"] for r in bands) == [1, 2, 3, 4, 5]
    tenure = {r["emp_length"]: r["tenure_years"] for r in page["loans_by_tenure"][0].collect()}
    assert tenure["< 1 year"] == 0 and tenure["10+ years"] == 10


def test_labels_of_an_empty_selection(spark, sf001):
    (row,) = jobs.measure_grade_labels(spark, sf001, "Z").collect()
    assert tuple(row) == ("0.0%  (all grades)", "At-risk: 0 loans (0.0%)")


def test_measures_groups_and_slicers_can_be_chosen(spark, sf001):
    rows = jobs.evaluate_measures(spark, sf001, measures="total_loans,at_risk_rate", by="grade", term_label="60 months").collect()
    expected = jobs.evaluate_measures(spark, sf001, measures=["total_loans"], by=["grade", "term_label"]).where("term_label = '60 months'").collect()
    assert [(r["grade"], r["total_loans"]) for r in rows] == [(r["grade"], r["total_loans"]) for r in expected]
    assert jobs.evaluate_measures(spark, sf001, measures="total_loans", by="").count() == 1


def test_create_tables_lists_rows_waiting(spark, sf001):
    rows = {r["table_name"]: (r["rows"], r["rows_waiting"]) for r in jobs.create_tables(spark, sf001, "loan_star_test").collect()}
    assert len(rows) == 6 and all(created == 0 and waiting > 0 for created, waiting in rows.values())


@pytest.fixture(scope="module")
def two_loans(spark, tmp_path_factory):
    """A folder with a made-up book of one good and one defaulted loan."""
    good = fact_row(
        1, loan_amnt=1000000, total_pymnt=600000, total_rec_prncp=500000, total_rec_int=100000, out_prncp=500000, ownership="Own",
    )
    bad = fact_row(
        2, sub_grade="B1", status="Default", date_key=20241001, loan_amnt=3000000, int_rate=20, dti=25, total_pymnt=900000,
        total_rec_prncp=600000, total_rec_int=300000, out_prncp=2400000, recoveries=150000, collection_recovery_fee=10000,
        annual_inc=100000, annual_inc_capped=100000, income_band="Over 100K", loan_to_income_pct=30, repayment_progress_pct=20,
        term_label="60 months",
    )
    book = make_star(spark, [good, bad])
    folder = str(tmp_path_factory.mktemp("two_loans"))
    for name, df in {**book.dims, "loan_facts": book.facts}.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


# worked out by hand for the two loans; per group where the measure has one
SINGLE_MEASURES = {
    "measure_total_loans": 2,
    "measure_at_risk_loans": 1,
    "measure_good_standing_loans": 1,
    "measure_at_risk_rate": 0.5,
    "measure_total_originated": 4000000,
    "measure_avg_loan_amount": 2000000,
    "measure_avg_interest_rate": 15,
    "measure_avg_dti": 20,
    "measure_total_payments_received": 1500000,
    "measure_total_interest_earned": 400000,
    "measure_total_principal_received": 1100000,
    "measure_total_outstanding_principal": 2900000,
    "measure_total_recoveries": 150000,
    "measure_total_collection_fees": 10000,
    "measure_avg_repayment_progress": 35,
    "measure_at_risk_rate_by_grade": {"A": 0, "B": 1},
    "measure_at_risk_rate_flag": {"A": "Low Risk", "B": "High Risk"},
    "measure_loan_status_share": {"Current": 0.5, "Default": 0.5},
    "measure_avg_rate_at_risk": {"A": None, "B": 20},
    "measure_avg_rate_current": {"A": 10, "B": None},
    "measure_rate_spread": {"A": -10, "B": 20},
    "measure_selected_grade_at_risk_rate": "50.0%  (all grades)",
    "measure_risk_tooltip": "At-risk: 1 loans (50.0%)",
    "measure_total_borrowers": 2,
    "measure_avg_annual_income": 80000,
    "measure_median_annual_income": 80000,
    "measure_avg_loan_to_income": 23.335,
    "measure_homeowner_share": 0.5,
    "measure_renter_share": 0.5,
    "measure_borrower_count_pct": {"50–75K": 0.5, "Over 100K": 0.5},
    "measure_income_band_rank": {"50–75K": 3, "Over 100K": 5},
    "measure_borrower_tooltip": {"50–75K": "1 borrowers (50.0% of portfolio)", "Over 100K": "1 borrowers (50.0% of portfolio)"},
    "measure_principal_recovery_rate": 0.275,
    "measure_portfolio_net_yield": 0.1,
    "measure_at_risk_loan_value": 3000000,
    "measure_at_risk_recovery_rate": 0.05,
    "measure_payments_qoq_change": {"2024Q3": 600000, "2024Q4": 300000},
    "measure_portfolio_repayment_progress": 35,
    "measure_total_originated_label": "$4.0M originated",
    "measure_interest_earned_label": "$0.40M earned",
    "measure_outstanding_label": "$2.9M outstanding",
    "measure_page_title_risk": "Risk Analysis — All Grades",
    "measure_page_title_borrower": "Borrower Profile — All Borrowers",
    "measure_page_title_repayment": "Repayment & Financial — All Terms",
}


def test_every_single_measure_has_a_value():
    assert set(SINGLE_MEASURES) == {n for n, f in vars(jobs).items() if n.startswith("measure_") and f.__code__.co_name == "job"}


@pytest.mark.parametrize("name", SINGLE_MEASURES)
def test_single_measure_jobs(spark, two_loans, name):
    rows = getattr(jobs, name)(spark, two_loans).collect()
    expected = SINGLE_MEASURES[name]
    got = dict(map(tuple, rows)) if isinstance(expected, dict) else rows[0][0]
    assert got == (expected if isinstance(got, (dict, str)) else pytest.approx(expected))


def test_single_measures_agree_with_reports(spark, sf001):
    (kpi,) = jobs.portfolio_kpis(spark, sf001).collect()
    assert jobs.measure_total_loans(spark, sf001).collect()[0][0] == kpi["total_loans"]
    assert jobs.measure_at_risk_loans(spark, sf001).collect()[0][0] == kpi["at_risk_loans"]
    sliced = jobs.measure_total_loans(spark, sf001, grade="A,B").collect()[0][0]
    by_grade = {r["grade"]: r["loan_count"] for r in jobs.grade_risk(spark, sf001).collect()}
    assert sliced <= by_grade["A"] + by_grade["B"]
    quarters = jobs.measure_payments_qoq_change(spark, sf001).collect()
    assert [r["issue_quarter"] for r in quarters] == sorted(r["issue_quarter"] for r in quarters)
