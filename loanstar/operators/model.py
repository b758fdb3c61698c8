"""Star-schema modelling: from a flat export to keyed dimensions and a fact.

The flat export carries labels as text with stray case and spaces.  Dimensions
are built from the distinct labels (aggregated before anything is numbered),
derived columns are plain column expressions, and the fact gets its keys
by joining the new dimensions.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanstar.functions.labels import DTI_BANDS, INCOME_BANDS, LOAN_SIZE_BANDS, bucket
from loanstar.functions.metrics import ratio_pct
from loanstar.operators.dedup import first_per_key
from loanstar.operators.numbering import number_rows
from loanstar.sources.tables import LOAN_FACTS, PRIMARY_KEYS, columns_of

# Ceiling for annual income used in ratios; incomes above it are flagged.
DEFAULT_INCOME_CAP = 250000
GOOD_STATUSES = ("Current",)


def first_export_lines(export: DataFrame, whole: bool = False) -> DataFrame:
    """Per loan, its line with the lowest batch_id, then line_no; ``whole`` if all columns will be read."""
    return first_per_key(export, ["loan_id"], ["batch_id", "line_no"], whole)


def parse_issue_month(c: Column | str = "issue_d") -> Column:
    """First day of an issue month written 'Mon-YYYY' (case ignored, trimmed); NULL if unparsable."""
    c = F.col(c) if isinstance(c, str) else c
    text = F.concat(F.lit("01-"), F.initcap(F.trim(c)))
    return F.to_date(F.try_to_timestamp(text, F.lit("dd-MMM-yyyy")))


# ---------------------------------------------------------------- dimensions


def build_dim_date(export: DataFrame, column: str = "issue_d") -> DataFrame:
    """One row per issue month present."""
    months = export.select(parse_issue_month(column).alias("full_date")).where("full_date IS NOT NULL").distinct()
    year = F.year("full_date")
    quarter = F.quarter("full_date")
    month = F.month("full_date")
    return months.select(
        (year * 10000 + month * 100 + 1).cast("bigint").alias("date_key"),
        "full_date",
        year.cast("smallint").alias("year"),
        quarter.cast("smallint").alias("quarter_num"),
        F.concat(year.cast("string"), F.lit("Q"), quarter.cast("string")).alias("quarter_label"),
        month.cast("smallint").alias("month"),
        F.date_format("full_date", "MMM").alias("month_name"),
    )


def build_dim_grade(export: DataFrame, column: str = "sub_grade") -> DataFrame:
    """One row per valid sub-grade (A1-G5), keyed in alphabetical order and rolled up to its grade."""
    sub = F.upper(F.trim(F.col(column)))
    subs = export.select(sub.alias("sub_grade")).where(F.col("sub_grade").rlike("^[A-G][1-5]$")).distinct()
    keyed = number_rows(subs, ["sub_grade"], "grade_key")
    grade = F.substring("sub_grade", 1, 1)
    return keyed.select(
        "grade_key",
        "sub_grade",
        grade.alias("grade"),
        (F.ascii(grade) - 64).cast("smallint").alias("grade_num"),
    )


def canonical_labels(df: DataFrame, column: str) -> DataFrame:
    """Distinct labels, one per case-folded value, spelled as their most frequent spelling.

    Returns ``folded`` (lower case) and ``label``; ties between spellings go to
    the smallest in code-point order.  NULL and blank labels are left out.
    """
    label = F.trim(F.col(column))
    spellings = (
        df.select(label.alias("label"))
        .where(F.col("label").isNotNull() & (F.col("label") != ""))
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("folded", F.lower("label"))
    )
    return spellings.groupBy("folded").agg(
        F.min_by("label", F.struct((-F.col("n")).alias("neg_n"), F.col("label").alias("l"))).alias("label")
    )


def build_label_dimension(df: DataFrame, column: str, key: str, name: str | None = None) -> DataFrame:
    """Distinct labels numbered from 1 in ascending order of the case-folded label."""
    name = name or column
    keyed = number_rows(canonical_labels(df, column), ["folded"], key)
    return keyed.select(key, F.col("label").alias(name))


def build_dim_purpose(export: DataFrame) -> DataFrame:
    return build_label_dimension(export, "purpose", "purpose_key")


def build_dim_ownership(export: DataFrame) -> DataFrame:
    return build_label_dimension(export, "home_ownership", "ownership_key")


def status_risk(statuses: DataFrame, good: Iterable[str] = GOOD_STATUSES) -> DataFrame:
    """Keyed statuses with their risk flag: every status except the good ones is at risk."""
    is_good = F.lower("loan_status").isin(*[g.strip().lower() for g in good])
    return statuses.select(
        "status_key",
        "loan_status",
        F.when(is_good, 0).otherwise(1).cast("smallint").alias("is_risk"),
        F.when(is_good, "Good Standing").otherwise("At Risk").alias("risk_label"),
    )


def build_dim_status(export: DataFrame, good: Iterable[str] = GOOD_STATUSES) -> DataFrame:
    """The statuses of the export with their risk flag."""
    return status_risk(build_label_dimension(export, "loan_status", "status_key"), good)


# ---------------------------------------------------------------- derived columns


def dti_band(c: Column | str = "dti") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNotNull(), bucket(c, (10, 20, 30), DTI_BANDS))


def income_band(c: Column | str = "annual_inc") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNotNull(), bucket(c, (30000, 50000, 75000, 100000), INCOME_BANDS))


def loan_size_band(c: Column | str = "loan_amnt") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNotNull(), bucket(c, (5000, 10000, 20000), LOAN_SIZE_BANDS))


def add_bands(df: DataFrame) -> DataFrame:
    """DTI, income and loan-size bands, closed on the left; NULL in, NULL out."""
    return df.withColumns(
        {"dti_band": dti_band("dti"), "income_band": income_band("annual_inc"), "loan_size_band": loan_size_band("loan_amnt")}
    )


def capped_income(c: Column | str = "annual_inc", cap: int | float | str = DEFAULT_INCOME_CAP) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNotNull(), F.least(c, F.lit(Decimal(str(cap))))).try_cast("decimal(12,2)")


def cap_income(df: DataFrame, cap: int | float | str = DEFAULT_INCOME_CAP) -> DataFrame:
    """``annual_inc_capped`` and the 0/1 ``annual_inc_flagged`` (income above the cap)."""
    inc = F.col("annual_inc")
    return df.withColumns(
        {
            "annual_inc_capped": capped_income(inc, cap),
            "annual_inc_flagged": F.when(inc.isNotNull(), (inc > F.lit(Decimal(str(cap)))).cast("smallint")),
        }
    )


def loan_ratio_columns(cap: int | float | str = DEFAULT_INCOME_CAP) -> dict[str, Column]:
    """Loan-to-income over capped income and repayment progress, in percent, 2 dp, at full width."""
    return {
        "loan_to_income_pct": ratio_pct(F.col("loan_amnt"), capped_income("annual_inc", cap), 2),
        "repayment_progress_pct": ratio_pct(F.col("total_rec_prncp"), F.col("loan_amnt"), 2),
    }


def add_ratios(df: DataFrame, cap: int | float | str = DEFAULT_INCOME_CAP) -> DataFrame:
    """Both loan ratios as ``decimal(10,2)``; a ratio too large for it (an income of a few cents) is NULL."""
    return df.withColumns({name: ratio.try_cast("decimal(10,2)") for name, ratio in loan_ratio_columns(cap).items()})


def term_months(c: Column | str = "term") -> Column:
    c = F.trim(F.col(c) if isinstance(c, str) else c)
    digits = F.regexp_extract(c, r"^(\d+)", 1)
    return F.when(digits != "", digits).try_cast("smallint")


def clean_emp_length(c: Column | str = "emp_length") -> Column:
    c = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when((c != "") & (F.lower(c) != "n/a"), c)


def emp_length_years(c: Column | str = "emp_length") -> Column:
    """'< 1 year' 0, '1 year' 1, 'N years' N, '10+ years' 10, anything else NULL."""
    c = clean_emp_length(c)
    years = F.regexp_extract(c, r"^(1(?= year$)|\d+(?= years$))", 1)
    return (
        F.when(c == "< 1 year", F.lit(0))
        .when(c == "10+ years", F.lit(10))
        .when(years != "", years.try_cast("smallint"))
        .cast("smallint")
    )


def add_term_and_tenure(df: DataFrame) -> DataFrame:
    """Term and employment length as label and number."""
    return df.withColumns(
        {
            "term_months": term_months("term"),
            "term_label": F.trim("term"),
            "emp_length_num": emp_length_years("emp_length"),
            "emp_length": clean_emp_length("emp_length"),
        }
    )


# ---------------------------------------------------------------- the whole star


def build_dimensions(lines: DataFrame, good: Iterable[str] = GOOD_STATUSES) -> dict[str, DataFrame]:
    """The five dimensions of the export's first lines."""
    return {
        "dim_date": build_dim_date(lines),
        "dim_grade": build_dim_grade(lines),
        "dim_purpose": build_dim_purpose(lines),
        "dim_ownership": build_dim_ownership(lines),
        "dim_status": build_dim_status(lines, good),
    }


def _key_lookup(fact: DataFrame, dim: DataFrame, label_col: str, fact_col: str, key: str) -> DataFrame:
    """Add a label's dimension key, matching trimmed labels case-insensitively."""
    lookup = dim.select(F.col(key), F.lower(F.col(label_col)).alias("_fold"))
    return fact.withColumn("_fold", F.lower(F.trim(F.col(fact_col)))).join(lookup, "_fold", "left").drop("_fold")


def key_fact(lines: DataFrame, dims: dict[str, DataFrame], cap: int | float | str = DEFAULT_INCOME_CAP) -> DataFrame:
    """The fact's columns for every exported loan, not yet narrowed to their declared types.

    Labels become keys (NULL when a label has no dimension row); bands, capped
    income, ratios, term and tenure are derived.
    """
    fact = lines.withColumn("date_key", F.date_format(parse_issue_month("issue_d"), "yyyyMMdd").cast("bigint"))
    fact = _key_lookup(fact, dims["dim_grade"], "sub_grade", "sub_grade", "grade_key")
    fact = _key_lookup(fact, dims["dim_purpose"], "purpose", "purpose", "purpose_key")
    fact = _key_lookup(fact, dims["dim_ownership"], "home_ownership", "home_ownership", "ownership_key")
    fact = _key_lookup(fact, dims["dim_status"], "loan_status", "loan_status", "status_key")
    fact = add_bands(cap_income(add_term_and_tenure(fact), cap)).withColumns(loan_ratio_columns(cap))
    return fact.select([name for name, _ in columns_of(LOAN_FACTS)])


def _misfit(name: str, typ: str) -> Column:
    value = F.col(name)
    if name == PRIMARY_KEYS["loan_facts"]:
        return value.isNull()
    return value.isNotNull() & value.try_cast(typ).isNull()


def split_misfits(fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a keyed fact into the loans that fit the declared types and the reasons of the others.

    The reasons have one row per value that does not fit: ``loan_id``,
    ``column_name``, ``value`` and ``declared_type``.  A line without a loan_id
    is a misfit too.
    """
    columns = columns_of(LOAN_FACTS)
    reasons = F.array_compact(
        F.array(
            *[
                F.when(
                    _misfit(name, typ),
                    F.struct(F.lit(name).alias("column_name"), F.col(name).cast("string").alias("value"), F.lit(typ).alias("declared_type")),
                )
                for name, typ in columns
            ]
        )
    )
    fits = fact.where(F.size(reasons) == 0).select([F.col(name).cast(typ).alias(name) for name, typ in columns])
    return fits, fact.select("loan_id", F.inline(reasons))
