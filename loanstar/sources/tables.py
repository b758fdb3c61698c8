"""Declared table schemas and typed readers.

The star schema's declared types are kept as Spark DDL strings.  Keys are
``bigint`` throughout.  Readers select columns by name and cast to the
declared type, so files with reordered or extra columns load the same way.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstar.sources.delimited import csv_headers, read_csv

DIM_DATE = (
    "date_key bigint, full_date date, year smallint, quarter_num smallint, "
    "quarter_label string, month smallint, month_name string"
)
DIM_GRADE = "grade_key bigint, sub_grade string, grade string, grade_num smallint"
DIM_PURPOSE = "purpose_key bigint, purpose string"
DIM_OWNERSHIP = "ownership_key bigint, home_ownership string"
DIM_STATUS = "status_key bigint, loan_status string, is_risk smallint, risk_label string"

# The 31 fact columns in schema order.
LOAN_FACTS = (
    "loan_id bigint, date_key bigint, grade_key bigint, purpose_key bigint, ownership_key bigint, "
    "status_key bigint, term_months smallint, term_label string, loan_amnt decimal(10,2), "
    "int_rate decimal(5,2), installment decimal(10,2), emp_length string, emp_length_num smallint, "
    "annual_inc decimal(12,2), annual_inc_capped decimal(12,2), annual_inc_flagged smallint, "
    "dti decimal(6,2), dti_band string, out_prncp decimal(12,2), total_pymnt decimal(12,2), "
    "total_rec_prncp decimal(12,2), total_rec_int decimal(12,2), recoveries decimal(12,2), "
    "collection_recovery_fee decimal(10,2), delinq_2yrs smallint, revol_util decimal(6,2), "
    "total_acc smallint, loan_to_income_pct decimal(6,2), repayment_progress_pct decimal(6,2), "
    "income_band string, loan_size_band string"
)
# The fact file carries its line number after the schema columns.
LOAN_FACTS_FILE = LOAN_FACTS + ", line_no bigint"

LOAN_EXPORT = (
    "loan_id bigint, batch_id bigint, line_no bigint, exported_at timestamp, issue_d string, "
    "term string, grade string, sub_grade string, purpose string, home_ownership string, "
    "loan_status string, emp_title string, emp_length string, loan_amnt decimal(12,2), "
    "int_rate decimal(6,2), installment decimal(12,2), annual_inc decimal(14,2), dti decimal(8,2), "
    "revol_util decimal(8,2), delinq_2yrs int, total_acc int, out_prncp decimal(14,2), "
    "total_pymnt decimal(14,2), total_rec_prncp decimal(14,2), total_rec_int decimal(14,2), "
    "recoveries decimal(14,2), collection_recovery_fee decimal(14,2), desc string"
)

REPORT_REQUESTS = (
    "request_id bigint, requested_at timestamp, page string, grade_arg string, "
    "ownership_arg string, term_arg string"
)

# Primary key of every star table.
PRIMARY_KEYS = {
    "loan_facts": "loan_id",
    "dim_date": "date_key",
    "dim_grade": "grade_key",
    "dim_purpose": "purpose_key",
    "dim_ownership": "ownership_key",
    "dim_status": "status_key",
}
# Labels declared unique in the dimensions.
UNIQUE_LABELS = {
    "dim_grade": "sub_grade",
    "dim_purpose": "purpose",
    "dim_ownership": "home_ownership",
    "dim_status": "loan_status",
}
# Fact foreign key -> (dimension table, dimension key).
FOREIGN_KEYS = {
    "date_key": "dim_date",
    "grade_key": "dim_grade",
    "purpose_key": "dim_purpose",
    "ownership_key": "dim_ownership",
    "status_key": "dim_status",
}
DIMENSIONS = ("dim_date", "dim_grade", "dim_purpose", "dim_ownership", "dim_status")

SCHEMAS = {
    "dim_date": DIM_DATE,
    "dim_grade": DIM_GRADE,
    "dim_purpose": DIM_PURPOSE,
    "dim_ownership": DIM_OWNERSHIP,
    "dim_status": DIM_STATUS,
    "loan_facts": LOAN_FACTS_FILE,
    "loan_export": LOAN_EXPORT,
    "report_requests": REPORT_REQUESTS,
}

# Fact columns that may be NULL; every other fact column is required.
NULLABLE_FACT_COLUMNS = ("emp_length", "emp_length_num", "revol_util")
# Maximum text length, in characters, of the fact's bounded text columns.
FACT_TEXT_LIMITS = {
    "term_label": 12,
    "emp_length": 10,
    "dti_band": 20,
    "income_band": 20,
    "loan_size_band": 20,
}


def columns_of(ddl: str) -> list[tuple[str, str]]:
    """``[(name, type), ...]`` of a DDL column list."""
    out = []
    depth = 0
    field = ""
    for ch in ddl + ",":
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        if ch == "," and depth == 0:
            name, typ = field.strip().split(" ", 1)
            out.append((name, typ.strip()))
            field = ""
        else:
            field += ch
    return out


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the declared columns by name and cast each to its declared type."""
    return df.select([F.col(name).cast(typ).alias(name) for name, typ in columns_of(ddl)])


def read_table(spark: SparkSession, folder: str, name: str, infer: bool = False) -> DataFrame:
    """Read one table of a folder with its declared schema.

    By default the declared schema is handed to the Parquet reader, which then
    skips footer inference and reads only the requested columns.  With
    ``infer=True`` the file's own schema is read and every declared column is
    selected by name and cast, for files written with other physical types.
    """
    path = table_path(folder, name)
    if infer:
        return conform(spark.read.parquet(path), SCHEMAS[name])
    # A table in folders by a column's value is read with that column last.
    return spark.read.schema(SCHEMAS[name]).parquet(path).select([n for n, _ in columns_of(SCHEMAS[name])])


def _typed(ddl: str) -> list[Column]:
    return [F.col(f"`{n}`").try_cast(t).alias(n) for n, t in columns_of(ddl)]


def read_csv_table(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read a headed CSV file, or a folder of them, binding columns by each file's own header.

    Everything is read as text and converted with ``try_cast``, so a value that
    does not fit becomes NULL instead of failing the load.
    """
    raw = read_csv(spark, path, [n for n, _ in columns_of(ddl)])
    return raw.select(*_typed(ddl))


def read_csv_facts(spark: SparkSession, path: str) -> DataFrame:
    """Read the fact from a headed CSV file or a folder of them.

    Where no file has a ``line_no`` column, each row's place stands in for it:
    the file, then the row within the file.
    """
    raw = read_csv(spark, path, [n for n, _ in columns_of(LOAN_FACTS_FILE)], optional=("line_no",))
    if any("line_no" in names for names in csv_headers(spark, path)):
        return raw.select(*_typed(LOAN_FACTS_FILE))
    return raw.select(*_typed(LOAN_FACTS), F.col("place").alias("line_no"))
