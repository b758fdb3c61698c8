"""The loan star schema as DataFrames.

:class:`Star` holds the raw line-numbered fact file and the five dimension
tables of a folder.  ``fact()`` is the loadable fact (one row per loan, the
lowest line wins), ``join()`` attaches dimensions (Spark broadcasts those that
it measures as small), and ``detail()`` is the flat 37-column loan detail that the reports and
measures read.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstar.operators.dedup import first_per_key
from loanstar.sources.tables import DIMENSIONS, FOREIGN_KEYS, PRIMARY_KEYS, SCHEMAS, read_csv_facts, read_csv_table, read_table

# Dimension table -> the fact column that refers to it.
DIMENSION_KEYS = {dim: key for key, dim in FOREIGN_KEYS.items()}

# The flat loan detail: 37 columns in published order.
DETAIL_COLUMNS = (
    "loan_id", "issue_date", "issue_year", "issue_quarter", "issue_month", "grade", "sub_grade",
    "grade_num", "purpose", "home_ownership", "loan_status", "is_risk", "risk_label", "term_months",
    "term_label", "loan_amnt", "int_rate", "installment", "emp_length", "emp_length_num", "annual_inc",
    "annual_inc_capped", "dti", "dti_band", "income_band", "loan_size_band", "loan_to_income_pct",
    "out_prncp", "total_pymnt", "total_rec_prncp", "total_rec_int", "recoveries",
    "collection_recovery_fee", "repayment_progress_pct", "delinq_2yrs", "revol_util", "total_acc",
)


@dataclass
class Star:
    """A fact file plus its five dimensions."""

    spark: SparkSession
    facts: DataFrame
    dims: dict[str, DataFrame]
    one_row_per_loan: bool = False

    @classmethod
    def read(cls, spark: SparkSession, folder: str, infer: bool = False, loaded: bool = False) -> "Star":
        """The six star tables of a folder of Parquet files, with declared types.

        ``infer=True`` reads files written with other physical types by name
        and casts them (see :func:`loanstar.sources.tables.read_table`).
        ``loaded=True`` marks tables written by the star loader, which already
        hold one row per loan, so reports skip choosing each loan's first line
        (and the shuffle that takes).
        """
        facts = read_table(spark, folder, "loan_facts", infer)
        dims = {name: read_table(spark, folder, name, infer) for name in DIMENSIONS}
        return cls(spark, facts, dims, one_row_per_loan=loaded)

    @classmethod
    def from_csv(cls, spark: SparkSession, folder: str, fact_file: str = "fact_loans.csv") -> "Star":
        """The star from headed CSV files: ``dim_*.csv`` and the fact file.

        Columns are bound by header name and converted with ``try_cast``.
        Without a ``line_no`` column each row's place in the files stands in
        for it (see :func:`loanstar.sources.tables.read_csv_facts`).
        """
        dims = {name: read_csv_table(spark, os.path.join(folder, f"{name}.csv"), SCHEMAS[name]) for name in DIMENSIONS}
        return cls(spark, read_csv_facts(spark, os.path.join(folder, fact_file)), dims)

    def with_dim(self, name: str, df: DataFrame) -> "Star":
        """A copy with one dimension replaced (e.g. for what-if analysis)."""
        dims = dict(self.dims)
        dims[name] = df
        return Star(self.spark, self.facts, dims, self.one_row_per_loan)

    def fact(self, whole: bool = False) -> DataFrame:
        """One row per loan_id: its line with the lowest line_no, without line_no; ``whole`` if all columns will be read."""
        if self.one_row_per_loan:
            return self.facts.drop("line_no")
        one = first_per_key(self.facts, [PRIMARY_KEYS["loan_facts"]], ["line_no"], whole)
        return one.drop("line_no")

    def join(self, fact: DataFrame, *dims: str) -> DataFrame:
        """Inner-join ``fact`` to the named dimensions on their keys."""
        out = fact
        for name in dims:
            out = out.join(self.dims[name], DIMENSION_KEYS[name])
        return out

    def detail(self) -> DataFrame:
        """The flat loan detail: the fact joined to all five dimensions."""
        joined = self.join(self.fact(), *DIMENSIONS)
        return joined.select(
            "loan_id",
            F.col("full_date").alias("issue_date"),
            F.col("year").alias("issue_year"),
            F.col("quarter_label").alias("issue_quarter"),
            F.col("month_name").alias("issue_month"),
            *DETAIL_COLUMNS[5:],
        )
