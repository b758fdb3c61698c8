"""Builds small star schemas from Python rows for edge-case tests.

All loans, labels and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import SparkSession

from loanstar.sources.tables import SCHEMAS, columns_of
from loanstar.star import Star

STATUSES = [
    (1, "Charged Off", 1, "At Risk"),
    (2, "Current", 0, "Good Standing"),
    (3, "Default", 1, "At Risk"),
    (4, "In Grace Period", 1, "At Risk"),
    (5, "Late (16-30 days)", 1, "At Risk"),
    (6, "Late (31-120 days)", 1, "At Risk"),
]
STATUS_KEY = {name: key for key, name, _, _ in STATUSES}
PURPOSES = [(1, "Car"), (2, "Credit Card"), (3, "Debt Consolidation")]
OWNERSHIPS = [(1, "Mortgage"), (2, "Own"), (3, "Rent")]
OWNERSHIP_KEY = {name: key for key, name in OWNERSHIPS}
GRADES = [(i * 5 + j + 1, f"{g}{j + 1}", g, i + 1) for i, g in enumerate("ABCDEFG") for j in range(5)]
GRADE_KEY = {sub: key for key, sub, _, _ in GRADES}
MONTHS = [datetime.date(2024, m, 1) for m in range(1, 13)] + [datetime.date(2025, m, 1) for m in range(1, 13)]
DATES = [
    (d.year * 10000 + d.month * 100 + 1, d, d.year, (d.month - 1) // 3 + 1, f"{d.year}Q{(d.month - 1) // 3 + 1}", d.month, d.strftime("%b"))
    for d in MONTHS
]

DEFAULTS = {
    "date_key": 20240701,
    "grade_key": 1,
    "purpose_key": 1,
    "ownership_key": 3,
    "status_key": 2,
    "term_months": 36,
    "term_label": "36 months",
    "loan_amnt": Decimal("10000.00"),
    "int_rate": Decimal("10.00"),
    "installment": Decimal("300.00"),
    "emp_length": "5 years",
    "emp_length_num": 5,
    "annual_inc": Decimal("60000.00"),
    "annual_inc_capped": Decimal("60000.00"),
    "annual_inc_flagged": 0,
    "dti": Decimal("15.00"),
    "dti_band": "Medium (10–20)",
    "out_prncp": Decimal("5000.00"),
    "total_pymnt": Decimal("6000.00"),
    "total_rec_prncp": Decimal("5000.00"),
    "total_rec_int": Decimal("1000.00"),
    "recoveries": Decimal("0.00"),
    "collection_recovery_fee": Decimal("0.00"),
    "delinq_2yrs": 0,
    "revol_util": Decimal("50.00"),
    "total_acc": 10,
    "loan_to_income_pct": Decimal("16.67"),
    "repayment_progress_pct": Decimal("50.00"),
    "income_band": "50–75K",
    "loan_size_band": "Large (10–20K)",
}

DECIMAL_COLUMNS = {n for n, t in columns_of(SCHEMAS["loan_facts"]) if t.startswith("decimal")}


def fact_row(loan_id: int, line_no: int | None = None, **values) -> dict:
    """One fact line; ``sub_grade``, ``status`` and ``ownership`` may be given as labels."""
    row = dict(DEFAULTS)
    if "sub_grade" in values:
        row["grade_key"] = GRADE_KEY[values.pop("sub_grade")]
    if "status" in values:
        row["status_key"] = STATUS_KEY[values.pop("status")]
    if "ownership" in values:
        row["ownership_key"] = OWNERSHIP_KEY[values.pop("ownership")]
    for k, v in values.items():
        row[k] = Decimal(str(v)) if k in DECIMAL_COLUMNS and v is not None else v
    row["loan_id"] = loan_id
    row["line_no"] = loan_id if line_no is None else line_no
    return row


def make_star(spark: SparkSession, facts: list[dict]) -> Star:
    names = [n for n, _ in columns_of(SCHEMAS["loan_facts"])]
    fact_df = spark.createDataFrame([tuple(r.get(n) for n in names) for r in facts], SCHEMAS["loan_facts"])
    dims = {
        "dim_date": spark.createDataFrame(DATES, SCHEMAS["dim_date"]),
        "dim_grade": spark.createDataFrame(GRADES, SCHEMAS["dim_grade"]),
        "dim_purpose": spark.createDataFrame(PURPOSES, SCHEMAS["dim_purpose"]),
        "dim_ownership": spark.createDataFrame(OWNERSHIPS, SCHEMAS["dim_ownership"]),
        "dim_status": spark.createDataFrame(STATUSES, SCHEMAS["dim_status"]),
    }
    return Star(spark, fact_df, dims)
