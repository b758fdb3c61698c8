"""Star modelling from a made-up flat export."""

import datetime
from decimal import Decimal

from loanstar.operators import model
from loanstar.sources.export import check_type_fit, read_export_typed, validate_export_labels
from loanstar.sources.load import load_export
from loanstar.sources.tables import LOAN_EXPORT, columns_of

NAMES = [n for n, _ in columns_of(LOAN_EXPORT)]
BASE = {
    "batch_id": 1, "line_no": 2, "exported_at": datetime.datetime(2025, 1, 5), "issue_d": "Mar-2024", "term": " 36 months",
    "grade": "B", "sub_grade": "B3", "purpose": "Debt Consolidation", "home_ownership": "RENT", "loan_status": "Current",
    "emp_title": "Clerk", "emp_length": "2 years", "loan_amnt": Decimal("12000.00"), "int_rate": Decimal("11.50"),
    "installment": Decimal("400.00"), "annual_inc": Decimal("60000.00"), "dti": Decimal("15.00"), "revol_util": Decimal("40.00"),
    "delinq_2yrs": 0, "total_acc": 12, "out_prncp": Decimal("6000.00"), "total_pymnt": Decimal("7000.00"),
    "total_rec_prncp": Decimal("6000.00"), "total_rec_int": Decimal("1000.00"), "recoveries": Decimal("0.00"),
    "collection_recovery_fee": Decimal("0.00"), "desc": "made-up text",
}


def export(spark, rows):
    full = []
    for r in rows:
        row = dict(BASE)
        row.update(r)
        full.append(tuple(row.get(n) for n in NAMES))
    return spark.createDataFrame(full, LOAN_EXPORT)


def test_dimensions_from_dirty_labels(spark):
    df = export(
        spark,
        [
            {"loan_id": 1, "home_ownership": "RENT", "issue_d": "mar-2024", "sub_grade": " b3 "},
            {"loan_id": 2, "home_ownership": " Rent  ", "issue_d": "Jul-2024"},
            {"loan_id": 3, "home_ownership": "Rent", "sub_grade": "A1"},
            {"loan_id": 4, "home_ownership": "Rent", "issue_d": "bogus", "sub_grade": "H9"},
            {"loan_id": 5, "home_ownership": "MORTGAGE", "loan_status": "Fully Paid", "issue_d": None},
            {"loan_id": 6, "home_ownership": None, "loan_status": " current"},
        ],
    )
    own = [(r["ownership_key"], r["home_ownership"]) for r in model.build_dim_ownership(df).orderBy("ownership_key").collect()]
    assert own == [(1, "MORTGAGE"), (2, "Rent")]
    grades = [(r["grade_key"], r["sub_grade"], r["grade"], r["grade_num"]) for r in model.build_dim_grade(df).orderBy("grade_key").collect()]
    assert grades == [(1, "A1", "A", 1), (2, "B3", "B", 2)]
    dates = [(r["date_key"], r["quarter_label"], r["month_name"]) for r in model.build_dim_date(df).orderBy("date_key").collect()]
    assert dates == [(20240301, "2024Q1", "Mar"), (20240701, "2024Q3", "Jul")]
    status = [(r["loan_status"], r["is_risk"], r["risk_label"]) for r in model.build_dim_status(df).orderBy("status_key").collect()]
    assert status == [("Current", 0, "Good Standing"), ("Fully Paid", 1, "At Risk")]


def test_bands_are_closed_on_the_left(spark):
    df = export(
        spark,
        [
            {"loan_id": 1, "dti": Decimal("10.00"), "annual_inc": Decimal("30000.00"), "loan_amnt": Decimal("5000.00")},
            {"loan_id": 2, "dti": Decimal("30.00"), "annual_inc": Decimal("100000.00"), "loan_amnt": Decimal("20000.00")},
            {"loan_id": 3, "dti": Decimal("9.99"), "annual_inc": Decimal("29999.99"), "loan_amnt": Decimal("4999.99")},
            {"loan_id": 4, "dti": None, "annual_inc": None, "loan_amnt": None},
        ],
    )
    got = {r["loan_id"]: (r["dti_band"], r["income_band"], r["loan_size_band"]) for r in model.add_bands(df).collect()}
    assert got[1] == ("Medium (10–20)", "30–50K", "Medium (5–10K)")
    assert got[2] == ("Very High (30+)", "Over 100K", "Very Large (20K+)")
    assert got[3] == ("Low (0–10)", "Under 30K", "Small (<5K)")
    assert got[4] == (None, None, None)


def test_income_cap_ratios_term_and_tenure(spark):
    df = export(
        spark,
        [
            {"loan_id": 1, "annual_inc": Decimal("250000.00"), "emp_length": "< 1 year", "term": " 60 months"},
            {"loan_id": 2, "annual_inc": Decimal("400000.00"), "emp_length": "N/A", "term": "x"},
            {"loan_id": 3, "annual_inc": None, "emp_length": "10+ years", "loan_amnt": Decimal("0.00")},
            {"loan_id": 4, "emp_length": "1 year", "annual_inc": Decimal("30000.00"), "loan_amnt": Decimal("10000.00"), "total_rec_prncp": Decimal("3333.33")},
        ],
    )
    out = {r["loan_id"]: r for r in model.add_ratios(model.cap_income(model.add_term_and_tenure(df))).collect()}
    assert (out[1]["annual_inc_capped"], out[1]["annual_inc_flagged"]) == (Decimal("250000.00"), 0)
    assert (out[2]["annual_inc_capped"], out[2]["annual_inc_flagged"]) == (Decimal("250000.00"), 1)
    assert (out[3]["annual_inc_capped"], out[3]["annual_inc_flagged"]) == (None, None)
    assert out[3]["repayment_progress_pct"] is None and out[3]["loan_to_income_pct"] is None
    assert out[4]["loan_to_income_pct"] == Decimal("33.33") and out[4]["repayment_progress_pct"] == Decimal("33.33")
    assert [(out[i]["term_months"], out[i]["emp_length"], out[i]["emp_length_num"]) for i in (1, 2, 3, 4)] == [
        (60, "< 1 year", 0), (None, None, None), (36, "10+ years", 10), (36, "1 year", 1)
    ]


def test_export_becomes_a_star(spark, tmp_path):
    df = export(
        spark,
        [
            {"loan_id": 1, "purpose": "Car", "home_ownership": "Own", "sub_grade": "C2", "grade": "C"},
            {"loan_id": 2, "purpose": "car", "home_ownership": "Rent", "loan_status": "Default", "issue_d": "Jan-2025"},
            {"loan_id": 2, "batch_id": 3, "loan_status": "Current"},
        ],
    )
    star, misfits = load_export(df, str(tmp_path))
    detail = {r["loan_id"]: r for r in star.detail().collect()}
    assert detail[1]["purpose"] == "Car" and detail[1]["home_ownership"] == "Own" and detail[1]["sub_grade"] == "C2"
    assert detail[2]["loan_status"] == "Default" and detail[2]["issue_quarter"] == "2025Q1" and detail[2]["is_risk"] == 1
    assert detail[1]["term_label"] == "36 months" and detail[1]["dti_band"] == "Medium (10–20)"
    assert misfits.count() == 0


def test_values_that_do_not_fit_are_listed_and_the_rest_loads(spark, tmp_path):
    df = export(
        spark,
        [
            {"loan_id": 1},
            {"loan_id": 2, "loan_amnt": Decimal("123456789.00"), "annual_inc": None, "total_rec_prncp": None},  # decimal(10,2)
            {"loan_id": 3, "int_rate": Decimal("1234.00")},  # decimal(5,2)
            {"loan_id": 4, "total_pymnt": Decimal("12345678901.00")},  # decimal(12,2)
            {"loan_id": 5, "dti": Decimal("12345.00")},  # decimal(6,2)
            {"loan_id": 6, "total_acc": 40000},  # smallint
            {"loan_id": 7, "annual_inc": Decimal("0.01")},  # a derived ratio
            {"loan_id": None},
        ],
    )
    star, misfits = load_export(df, str(tmp_path))
    assert [r["loan_id"] for r in star.fact().collect()] == [1]
    listed = {(r["loan_id"], r["column_name"]): (r["value"], r["declared_type"]) for r in misfits.collect()}
    assert listed == {
        (2, "loan_amnt"): ("123456789.00", "decimal(10,2)"),
        (3, "int_rate"): ("1234.00", "decimal(5,2)"),
        (4, "total_pymnt"): ("12345678901.00", "decimal(12,2)"),
        (5, "dti"): ("12345.00", "decimal(6,2)"),
        (6, "total_acc"): ("40000", "smallint"),
        (7, "loan_to_income_pct"): ("120000000.00", "decimal(6,2)"),
        (None, "loan_id"): (None, "bigint"),
    }


def test_odd_terms_tenures_and_incomes_do_not_stop_a_job(spark):
    texts = ["5 year", "5 years", "1 year", "99999999999 years", "5 years ago"]
    df = export(spark, [{"loan_id": i, "emp_length": t, "term": "99999999999 months"} for i, t in enumerate(texts)])
    rows = model.add_term_and_tenure(df).orderBy("loan_id").collect()
    assert [r["emp_length_num"] for r in rows] == [None, 5, 1, None, None]
    assert {r["term_months"] for r in rows} == {None}
    tiny = export(spark, [{"loan_id": 1, "annual_inc": Decimal("0.01")}])
    (row,) = model.add_ratios(tiny).collect()
    assert row["loan_to_income_pct"] is None and row["repayment_progress_pct"] == Decimal("50.00")


def test_typed_read_and_checks(spark):
    df = export(
        spark,
        [
            {"loan_id": 1, "emp_title": "  n/a ", "desc": "NULL", "purpose": "  Car  "},
            {"loan_id": 2, "loan_amnt": Decimal("123456789.00"), "delinq_2yrs": 300, "grade": "BB", "purpose": "OTHER"},
            {"loan_id": 3, "sub_grade": "B4", "grade": "c", "issue_d": "Feb-1999"},
        ],
    )
    typed = {r["loan_id"]: r for r in read_export_typed(df).collect()}
    assert typed[1]["emp_title"] is None and typed[1]["desc"] is None and typed[1]["purpose"] == "Car"
    misfits = {r["column_name"]: r["misfits"] for r in check_type_fit(df).collect()}
    assert misfits["loan_amnt"] == 1 and misfits["delinq_2yrs"] == 1 and misfits["grade"] == 1 and misfits["dti"] == 0
    dims = {
        "dim_purpose": spark.createDataFrame([(1, "Car"), (2, "Debt Consolidation")], "purpose_key bigint, purpose string"),
        "dim_ownership": spark.createDataFrame([(1, "Rent")], "ownership_key bigint, home_ownership string"),
        "dim_status": spark.createDataFrame([(2, "Current", 0, "Good Standing")], "status_key bigint, loan_status string, is_risk smallint, risk_label string"),
        "dim_grade": spark.createDataFrame([(8, "B3", "B", 2), (9, "B4", "B", 2)], "grade_key bigint, sub_grade string, grade string, grade_num smallint"),
        "dim_date": spark.createDataFrame([(20240301, datetime.date(2024, 3, 1), 2024, 1, "2024Q1", 3, "Mar")], "date_key bigint, full_date date, year smallint, quarter_num smallint, quarter_label string, month smallint, month_name string"),
    }
    found = {(r["check_name"], r["value"]): r["row_count"] for r in validate_export_labels(df, dims).collect()}
    assert found == {
        ("unknown_purpose", "OTHER"): 1,
        ("grade_mismatch", "BB/B3"): 1,
        ("grade_mismatch", "c/B4"): 1,
        ("unknown_issue_month", "Feb-1999"): 1,
    }
