"""Hand-computed edge cases of the reports, dashboards and measures."""

from decimal import Decimal

from loanstar.plans import bi, dashboards, reports, views

from builders import fact_row, make_star


def test_progress_buckets_take_edges_upward(spark):
    values = [0, 19.99, 20, 80, 100, 101, None]
    star = make_star(spark, [fact_row(i + 1, repayment_progress_pct=v) for i, v in enumerate(values)])
    rows = {r["progress_bucket"]: r["loan_count"] for r in reports.progress_distribution(star).collect()}
    assert rows == {"0–20%": 2, "20–40%": 1, "80–100%": 4}
    order = [r["progress_bucket"] for r in reports.progress_distribution(star).collect()]
    assert order == ["0–20%", "20–40%", "80–100%"]


def test_empty_crosstab_cell_is_null(spark):
    star = make_star(
        spark,
        [
            fact_row(1, sub_grade="A1", dti_band="Medium (10–20)", status="Default"),
            fact_row(2, sub_grade="A1", dti_band="Medium (10-20)"),
            fact_row(3, sub_grade="B1", dti_band="Low (0â€\"10)"),
        ],
    )
    rows = {r["grade"]: r.asDict() for r in reports.grade_dti_crosstab(star).collect()}
    assert rows["A"]["Low_DTI"] is None
    assert rows["A"]["Medium_DTI"] == Decimal("50.0")
    assert rows["B"]["Low_DTI"] == Decimal("0.0")


def test_one_sided_grade_spread(spark):
    star = make_star(spark, [fact_row(1, sub_grade="C1", int_rate=10), fact_row(2, sub_grade="C2", int_rate=10)])
    (row,) = reports.rate_spread(star).collect()
    assert row["avg_rate_current"] == Decimal("10.00")
    assert row["avg_rate_at_risk"] is None and row["rate_spread"] is None
    (visual,) = bi.risk_by_grade_visual(star.detail()).collect()
    assert visual["rate_spread"] == -10.0


def test_means_are_rounded_once(spark):
    star = make_star(spark, [fact_row(1, int_rate=1.00), fact_row(2, int_rate=1.01)])
    (row,) = reports.portfolio_kpis(star).collect()
    assert row["avg_int_rate"] == Decimal("1.01")
    rows = [fact_row(i, dti=0.01) for i in range(1, 10001)] + [fact_row(i, dti=0) for i in range(10001, 20002)]
    (row,) = reports.portfolio_kpis(make_star(spark, rows)).collect()
    assert row["avg_dti"] == Decimal("0.00")


def test_top_risk_ties_take_lowest_ids(spark):
    star = make_star(spark, [fact_row(i, status="Default", int_rate=20, dti=30) for i in range(30, 18, -1)])
    ids = [r["loan_id"] for r in reports.top_risk_loans(star).collect()]
    assert ids == list(range(19, 29))


def test_missing_tenure_is_one_group_listed_first(spark):
    star = make_star(
        spark,
        [
            fact_row(1, emp_length=None, emp_length_num=None),
            fact_row(2, emp_length="n/a", emp_length_num=None),
            fact_row(3, emp_length="< 1 year", emp_length_num=0),
            fact_row(4, emp_length="10+ years", emp_length_num=10),
        ],
    )
    rows = reports.employment_distribution(star).collect()
    assert [(r["emp_length"], r["borrower_count"]) for r in rows] == [(None, 2), ("< 1 year", 1), ("10+ years", 1)]


def test_risk_flag_thresholds_are_strict(spark):
    five = [fact_row(i, sub_grade="A1", status="Default" if i == 1 else "Current") for i in range(1, 21)]
    ten = [fact_row(i, sub_grade="B1", status="Default" if i == 100 else "Current") for i in range(100, 110)]
    flags = {r["grade"]: r["risk_flag"] for r in bi.risk_by_grade_visual(make_star(spark, five + ten).detail()).collect()}
    assert flags == {"A": "Low Risk", "B": "Moderate"}


def test_homeowner_share_replaces_the_ownership_slicer(spark):
    rows = [fact_row(1, ownership="Own"), fact_row(2, ownership="Mortgage"), fact_row(3, ownership="Own")]
    rows += [fact_row(4, ownership="Rent"), fact_row(5, ownership="Rent")]
    star = make_star(spark, rows)
    (cards,) = bi.borrower_cards(star.detail(), ["Rent"]).collect()
    assert cards["total_borrowers"] == 2
    assert cards["homeowner_share"] == 1.5 and cards["renter_share"] == -0.5
    (kpis,) = dashboards.borrower_dash_kpis(star, "Rent").collect()
    assert kpis["homeowner_share_pct"] == Decimal("0.0")


def test_payments_change_skips_missing_quarters(spark):
    star = make_star(
        spark, [fact_row(1, date_key=20240701, total_pymnt=100), fact_row(2, date_key=20250101, total_pymnt=130)]
    )
    rows = [(r["issue_quarter"], r["total_payments"], r["qoq_change"]) for r in bi.payments_qoq(star.detail()).collect()]
    assert rows == [("2024Q3", 100.0, 100.0), ("2025Q1", 130.0, 30.0)]


def test_every_dash_spelling_ranks_as_its_band(spark):
    # made-up labels, deliberately corrupted for the test
    labels = ["Low (0–10)", "Low (0-10)", "Low (0â€\"10)", "Low (0â€“10)"]
    star = make_star(spark, [fact_row(i + 1, dti_band=label) for i, label in enumerate(labels)])
    (row,) = views.risk_by_dti(star).collect()
    assert (row["dti_band"], row["sort_order"], row["loan_count"]) == ("Low (0–10)", 1, 4)


def test_unknown_band_keeps_its_text(spark):
    star = make_star(spark, [fact_row(1, dti_band="Odd-Band"), fact_row(2)])
    rows = {r["dti_band"]: r["sort_order"] for r in views.risk_by_dti(star).collect()}
    assert rows == {"Medium (10–20)": 2, "Odd-Band": 5}


def test_first_line_of_a_loan_wins(spark):
    star = make_star(
        spark,
        [
            fact_row(7, line_no=30, status="Default"),
            fact_row(7, line_no=10, status="Current"),
            fact_row(7, line_no=10, status="Current"),
            fact_row(8, line_no=20),
        ],
    )
    (kpis,) = reports.portfolio_kpis(star).collect()
    assert kpis["total_loans"] == 2 and kpis["at_risk_loans"] == 0


def test_orphan_keys_drop_out_of_the_detail_only(spark):
    star = make_star(spark, [fact_row(1), fact_row(2, grade_key=36), fact_row(3, purpose_key=0)])
    assert star.detail().count() == 1
    (sanity,) = reports.load_sanity_kpis(star).collect()
    assert sanity["total_loans"] == 3


def test_empty_selection_still_gives_one_card_row(spark):
    star = make_star(spark, [fact_row(1, sub_grade="A1")])
    (row,) = dashboards.risk_dash_kpis(star, " z ").collect()
    assert row["total_loans"] == 0 and row["at_risk_loans"] == 0
    assert row["at_risk_pct"] is None and row["avg_int_rate"] is None
    assert dashboards.risk_dash_kpis(star, "  ").collect()[0]["total_loans"] == 1
    assert dashboards.risk_dash_kpis(star, "a").collect()[0]["total_loans"] == 1
    assert dashboards.risk_dash_by_grade(star, "Z").count() == 0


def test_parameters_reach_only_their_result_sets(spark):
    star = make_star(spark, [fact_row(1, sub_grade="A1", term_months=36), fact_row(2, sub_grade="B1", term_months=60)])
    sets = dashboards.repayment_dashboard(star, "b", 36)
    assert sets["kpis"].collect()[0]["total_originated"] is None
    assert [r["grade"] for r in sets["by_grade"].collect()] == ["B"]
    assert sets["exposure"].collect()[0]["at_risk_count"] == 0
    assert dashboards.repayment_dash_kpis(star, None, "abc").collect()[0]["total_originated"] is None
    everything = dashboards.risk_dashboard(star, "A", filter_all=True)
    assert [r["loan_count"] for r in everything["by_dti"].collect()] == [1]


def test_request_parameters_are_cleaned(spark):
    star = make_star(
        spark,
        [fact_row(1, sub_grade="A1", status="Default"), fact_row(2, sub_grade="B2"), fact_row(3, sub_grade="B3", term_months=60)],
    )
    # made-up request log
    requests = spark.createDataFrame(
        [
            (1, None, "risk", None, None, None),
            (2, None, "risk", " b ", None, None),
            (3, None, "risk", "Z", None, None),
            (4, None, "risk", " ", None, None),
            (5, None, "repayment", "b", None, "60"),
            (6, None, "repayment", None, None, "48"),
            (7, None, "repayment", "", None, "x"),
            (8, None, "borrower", None, "Rent", None),
        ],
        "request_id bigint, requested_at timestamp, page string, grade_arg string, ownership_arg string, term_arg string",
    )
    from loanstar.plans.requests import request_repayment_kpis, request_risk_kpis

    risk = {r["request_id"]: (r["grade_used"], r["total_loans"], r["at_risk_loans"], r["at_risk_pct"]) for r in request_risk_kpis(star, requests).collect()}
    assert risk == {
        1: (None, 3, 1, Decimal("33.33")),
        2: ("B", 2, 0, Decimal("0.00")),
        3: ("Z", 0, 0, None),
        4: (None, 3, 1, Decimal("33.33")),
    }
    repay = {r["request_id"]: (r["loan_count"], r["total_originated"]) for r in request_repayment_kpis(star, requests).collect()}
    assert repay == {5: (1, Decimal("10000")), 6: (0, None), 7: (0, None)}


def test_cards_for_an_empty_selection(spark):
    star = make_star(spark, [fact_row(1, ownership="Own"), fact_row(2, ownership="Rent", annual_inc_capped=None)])
    (none,) = bi.borrower_cards(star.detail(), ["Mortgage"]).collect()
    assert none["total_borrowers"] == 0 and none["median_annual_income"] is None
    assert none["homeowner_share"] == 0.0 and none["renter_share"] == 1.0
    (rent,) = bi.borrower_cards(star.detail(), ["Rent"]).collect()
    assert rent["total_borrowers"] == 1 and rent["median_annual_income"] is None and rent["homeowner_share"] == 1.0


def test_borrower_dashboard_parameter_reach(spark):
    star = make_star(spark, [fact_row(1, ownership="Own"), fact_row(2, ownership="Rent"), fact_row(3, ownership="Rent")])
    sets = dashboards.borrower_dashboard(star, " rent ")
    assert sets["kpis"].collect()[0]["total_borrowers"] == 2
    assert sum(r["borrower_count"] for r in sets["by_income"].collect()) == 2
    assert sum(r["borrower_count"] for r in sets["by_employment"].collect()) == 2
    assert sum(r["borrower_count"] for r in sets["by_ownership"].collect()) == 3
    narrowed = dashboards.borrower_dashboard(star, "Rent", filter_all=True)["by_ownership"].collect()
    assert [(r["home_ownership"], r["pct_of_portfolio"]) for r in narrowed] == [("Rent", Decimal("66.67"))]


def test_reclassify_status_what_if(spark):
    rows = [fact_row(1, status="In Grace Period"), fact_row(2, status="Default"), fact_row(3), fact_row(4)]
    star = make_star(spark, rows)
    after = {r["loan_status"]: (r["is_risk"], r["at_risk_pct_after"]) for r in reports.reclassify_status(star).collect()}
    assert after["In Grace Period"] == (0, Decimal("25.00")) and after["Default"] == (1, Decimal("25.00"))
    unchanged = {r["loan_status"]: r["at_risk_pct_after"] for r in reports.reclassify_status(star, "No Such Status").collect()}
    assert set(unchanged.values()) == {Decimal("50.00")}
    stricter = {r["loan_status"]: r["is_risk"] for r in reports.reclassify_status(star, " current ", 1).collect()}
    assert stricter["Current"] == 1


def test_drop_alert_threshold(spark):
    rows = [
        fact_row(1, date_key=20240101, total_pymnt=100),
        fact_row(2, date_key=20240401, total_pymnt=91),
        fact_row(3, date_key=20241001, total_pymnt=50),
    ]
    star = make_star(spark, rows)
    default = [(r["quarter_label"], r["change_pct"]) for r in reports.quarterly_drop_alert(star).collect()]
    assert default == [("2024Q4", Decimal("-45.05"))]
    loose = [r["quarter_label"] for r in reports.quarterly_drop_alert(star, 5).collect()]
    assert loose == ["2024Q2", "2024Q4"]
