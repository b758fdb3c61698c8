"""Adding a new export's loans to a star that is in use.

Existing loans and keys stay as they are: labels that a dimension has keep their
keys, and only labels of new loans that it lacks are added, with keys that no
row of the fact has carried yet.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstar.operators.model import (
    DEFAULT_INCOME_CAP,
    GOOD_STATUSES,
    build_dim_date,
    canonical_labels,
    first_export_lines,
    key_fact,
    parse_issue_month,
    status_risk,
)
from loanstar.operators.numbering import number_rows
from loanstar.sources.load import write_fact, write_table
from loanstar.sources.tables import LOAN_FACTS, PRIMARY_KEYS, SCHEMAS, columns_of, conform, table_path
from loanstar.star import Star

LABELS = {"dim_purpose": "purpose", "dim_ownership": "home_ownership", "dim_status": "loan_status"}


def _reasons(grades: DataFrame, lines: DataFrame) -> DataFrame:
    """``lines`` with ``reasons``: why a line can't join the star, an empty array for one that can."""
    known = grades.select(F.upper("sub_grade").alias("_sub")).distinct()
    lines = lines.join(known, F.upper(F.trim("sub_grade")) == F.col("_sub"), "left")
    month = F.trim("issue_d").rlike("^[A-Za-z]{3}-[0-9]{4}$") & parse_issue_month("issue_d").isNotNull()
    found = {"unknown_sub_grade": F.col("_sub").isNull(), "bad_issue_month": ~F.coalesce(month, F.lit(False))}
    found |= {f"missing_{c}": F.coalesce(F.trim(c) == "", F.lit(True)) for c in LABELS.values()}
    return lines.withColumn("reasons", F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in found.items()]))).drop("_sub")


def _extended(star: Star, name: str, lines: DataFrame, good: Iterable[str]) -> DataFrame:
    """A label dimension with the labels of ``lines`` that it lacks, numbered on from the highest key in use."""
    dim, label, key = star.dims[name], LABELS[name], PRIMARY_KEYS[name]
    there = dim.select(F.lower(label).alias("folded"))
    new = canonical_labels(lines, label).join(there, "folded", "left_anti").withColumn("upper", F.upper("label"))
    highest = dim.select(key).union(star.facts.select(key)).agg(F.coalesce(F.max(key), F.lit(0))).scalar()
    numbered = number_rows(new, ["upper"], "_nth").select((F.col("_nth") + highest).alias(key), F.col("label").alias(label))
    if name == "dim_status":
        numbered = status_risk(numbered, good)
    return dim.unionByName(conform(numbered, SCHEMAS[name]))


def merge_export(
    star: Star, export: DataFrame, target: str, cap: int | float | str = DEFAULT_INCOME_CAP, good: Iterable[str] = GOOD_STATUSES
) -> tuple[Star, DataFrame]:
    """Write ``star`` with the loans of ``export`` that it lacks to ``target``; returns it and the new loans.

    Each new loan's first exported line is taken.  One with an unknown
    sub-grade, without an issue month, or without a purpose, ownership or status
    goes to the ``rejects`` table, a row for each reason.  Values that don't fit
    the fact's types are NULL.  Merging the same export again adds nothing.
    """
    spark = export.sparkSession
    existing = star.fact(whole=True)
    lines = first_export_lines(export, whole=True).join(existing.select("loan_id"), "loan_id", "left_anti")
    judged = write_table(_reasons(star.dims["dim_grade"], lines), table_path(target, "judged_lines"))
    write_table(judged.select("loan_id", F.explode("reasons").alias("reason")), table_path(target, "rejects"))
    fit = judged.where(F.size("reasons") == 0).drop("reasons")

    months = build_dim_date(fit).join(star.dims["dim_date"].select("date_key"), "date_key", "left_anti")
    dims = {name: _extended(star, name, fit, good) for name in LABELS}
    dims |= {"dim_grade": star.dims["dim_grade"], "dim_date": star.dims["dim_date"].unionByName(conform(months, SCHEMAS["dim_date"]))}
    dims = {name: write_table(dim, table_path(target, name)) for name, dim in dims.items()}

    added = key_fact(fit, dims, cap).select([F.col(n).try_cast(t).alias(n) for n, t in columns_of(LOAN_FACTS)])
    write_fact(existing.unionByName(added), target)
    return Star.read(spark, target, loaded=True), added
