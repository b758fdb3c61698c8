"""The flat loan export: typed reading, type-fit and label checks.

The export arrives as files of text-labelled lines.  Reading it trims text and
turns the usual missing-value tokens into NULL; the checks compare its values
with the star schema's declared types and its labels with the dimensions.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstar.operators.model import DEFAULT_INCOME_CAP, loan_ratio_columns, parse_issue_month, term_months
from loanstar.sources.tables import LOAN_EXPORT, columns_of

# Text values that mean "missing".
MISSING_TOKENS = ("n/a", "NA", "N/A", "null", "NULL", "")

EXPORT_TEXT_COLUMNS = tuple(n for n, t in columns_of(LOAN_EXPORT) if t == "string")


def normalize_missing(df: DataFrame, columns=EXPORT_TEXT_COLUMNS, tokens=MISSING_TOKENS) -> DataFrame:
    """Trim text columns and turn missing-value tokens into NULL."""
    return df.withColumns({c: F.when(~F.trim(c).isin(*tokens), F.trim(c)) for c in columns})


def read_export_typed(export: DataFrame) -> DataFrame:
    """The export with declared types, trimmed text and NULLs for missing tokens."""
    typed = export.select([F.col(n).cast(t).alias(n) for n, t in columns_of(LOAN_EXPORT)])
    return normalize_missing(typed)


# Star-schema targets of the export's columns: (column, kind, limit, label).
# Decimal targets give (precision, scale); integer targets a (low, high)
# range; text targets a maximum length in characters after trimming.
TYPE_TARGETS = (
    ("loan_amnt", "decimal", (10, 2), "decimal(10,2)"),
    ("installment", "decimal", (10, 2), "decimal(10,2)"),
    ("int_rate", "decimal", (5, 2), "decimal(5,2)"),
    ("annual_inc", "decimal", (12, 2), "decimal(12,2)"),
    ("dti", "decimal", (6, 2), "decimal(6,2)"),
    ("revol_util", "decimal", (6, 2), "decimal(6,2)"),
    ("out_prncp", "decimal", (12, 2), "decimal(12,2)"),
    ("total_pymnt", "decimal", (12, 2), "decimal(12,2)"),
    ("total_rec_prncp", "decimal", (12, 2), "decimal(12,2)"),
    ("total_rec_int", "decimal", (12, 2), "decimal(12,2)"),
    ("recoveries", "decimal", (12, 2), "decimal(12,2)"),
    ("collection_recovery_fee", "decimal", (10, 2), "decimal(10,2)"),
    ("delinq_2yrs", "integer", (-128, 127), "-128 to 127"),
    ("total_acc", "integer", (-32768, 32767), "-32768 to 32767"),
    ("grade", "text", 1, "1"),
    ("sub_grade", "text", 2, "2"),
    ("purpose", "text", 50, "50"),
    ("home_ownership", "text", 20, "20"),
    ("loan_status", "text", 30, "30"),
    ("emp_length", "text", 10, "10"),
    ("term", "text", 12, "12"),
)


def _misfit(column: str, kind: str, limit) -> F.Column:
    c = F.col(column)
    if kind == "decimal":
        precision, scale = limit
        return F.abs(c) >= F.lit(Decimal(10) ** (precision - scale))
    if kind == "integer":
        low, high = limit
        return (c < low) | (c > high)
    return F.char_length(F.trim(c)) > limit


def check_type_fit(export: DataFrame) -> DataFrame:
    """Misfitting non-NULL values per target column, in one pass over the raw rows."""
    counts = export.agg(*[F.count_if(_misfit(c, k, lim)).alias(c) for c, k, lim, _ in TYPE_TARGETS])
    stacked = ", ".join(f"'{c}', '{label}', `{c}`" for c, _, _, label in TYPE_TARGETS)
    return counts.selectExpr(f"stack({len(TYPE_TARGETS)}, {stacked}) as (column_name, target_type, misfits)").select(
        "column_name", "target_type", F.col("misfits").cast("bigint")
    )


def _label_set(dim: DataFrame, column: str, flag: str) -> DataFrame:
    return dim.select(F.lower(F.trim(column)).alias(f"_{flag}")).distinct().withColumn(flag, F.lit(True))


def validate_export_labels(export: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Export labels with no dimension row, and grades that disagree with the sub-grade.

    One row per (check_name, value) with the number of raw rows.
    """
    rows = export.select(
        F.trim("purpose").alias("purpose"),
        F.trim("home_ownership").alias("home_ownership"),
        F.trim("loan_status").alias("loan_status"),
        F.trim("sub_grade").alias("sub_grade"),
        F.trim("grade").alias("grade"),
        F.trim("issue_d").alias("issue_d"),
    )
    lookups = (
        ("dim_purpose", "purpose", "purpose", "known_purpose"),
        ("dim_ownership", "home_ownership", "home_ownership", "known_ownership"),
        ("dim_status", "loan_status", "loan_status", "known_status"),
        ("dim_grade", "sub_grade", "sub_grade", "known_sub_grade"),
    )
    for dim_name, dim_col, row_col, flag in lookups:
        labels = _label_set(dims[dim_name], dim_col, flag)
        rows = rows.join(labels, F.lower(rows[row_col]) == labels[f"_{flag}"], "left").drop(f"_{flag}")
    months = dims["dim_date"].select(F.col("full_date").alias("_month")).distinct().withColumn("known_month", F.lit(True))
    rows = rows.withColumn("_month", parse_issue_month("issue_d"))
    rows = rows.join(months, "_month", "left")

    def finding(name: str, condition, value) -> F.Column:
        return F.when(condition, F.struct(F.lit(name).alias("check_name"), value.cast("string").alias("value")))

    mismatch = (F.col("known_sub_grade").isNotNull()) & (
        F.upper("grade") != F.substring(F.upper("sub_grade"), 1, 1)
    )
    findings = F.array_compact(
        F.array(
            finding("unknown_purpose", F.col("known_purpose").isNull(), F.col("purpose")),
            finding("unknown_ownership", F.col("known_ownership").isNull(), F.col("home_ownership")),
            finding("unknown_status", F.col("known_status").isNull(), F.col("loan_status")),
            finding("unknown_sub_grade", F.col("known_sub_grade").isNull(), F.col("sub_grade")),
            finding("grade_mismatch", F.coalesce(mismatch, F.lit(False)), F.concat_ws("/", "grade", "sub_grade")),
            finding("unknown_issue_month", F.col("known_month").isNull(), F.col("issue_d")),
        )
    )
    return (
        rows.select(F.explode(findings).alias("f"))
        .groupBy(F.col("f.check_name").alias("check_name"), F.col("f.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


# Export columns that a loan can do without.
OPTIONAL_EXPORT_COLUMNS = ("grade", "emp_title", "emp_length", "revol_util", "desc")
LONGEST_TERM = 127
LARGEST_RATIO = 10_000


def reject_reasons(cap: int | float | str = DEFAULT_INCOME_CAP) -> F.Column:
    """Why an export line can't become a loan of the star: an array of (reason, column_name, value), empty for a fit one.

    ``bad_value``: the issue month isn't written 'Mon-YYYY', the sub-grade isn't
    A1 to G5, or the term doesn't begin with a number of months.  ``missing``: a
    required column is NULL or blank.  ``too_large``: a value or ratio doesn't
    fit the star's type.  ``no_ratio``: the income or the amount is 0.
    """

    def reason(name: str, column: str, condition: F.Column, value: F.Column | None = None) -> F.Column:
        value = F.col(column) if value is None else value
        found = F.struct(F.lit(name).alias("reason"), F.lit(column).alias("column_name"), value.cast("string").alias("value"))
        return F.when(F.coalesce(condition, F.lit(False)), found)

    text = set(EXPORT_TEXT_COLUMNS)
    patterned = {
        "issue_d": F.trim("issue_d").rlike("^[A-Za-z]{3}-[0-9]{4}$") & parse_issue_month("issue_d").isNotNull(),
        "sub_grade": F.trim("sub_grade").rlike("^[A-Ga-g][1-5]$"),
        "term": term_months("term") <= LONGEST_TERM,
    }
    required = [n for n, _ in columns_of(LOAN_EXPORT) if n not in OPTIONAL_EXPORT_COLUMNS and n not in patterned]
    sized = [(c, kind, limit) for c, kind, limit, _ in TYPE_TARGETS if c != "grade" and c not in patterned]
    ratios = loan_ratio_columns(cap)
    divisors = {"loan_to_income_pct": "annual_inc", "repayment_progress_pct": "loan_amnt"}
    return F.array_compact(
        F.array(
            *[reason("bad_value", c, ~F.coalesce(fits, F.lit(False))) for c, fits in patterned.items()],
            *[reason("missing", c, F.col(c).isNull() | (F.trim(c) == "") if c in text else F.col(c).isNull()) for c in required],
            *[reason("too_large", c, _misfit(c, kind, limit)) for c, kind, limit in sized],
            *[reason("too_large", name, F.abs(ratio) >= LARGEST_RATIO, ratio) for name, ratio in ratios.items()],
            *[reason("no_ratio", divisors[name], F.col(divisors[name]) == 0) for name in ratios],
        )
    )
