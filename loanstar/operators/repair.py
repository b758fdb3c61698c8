"""Label profiling and repair.

Band labels were stored with a corrupted en dash.  These operators inspect the
stored spellings and rewrite them.  Each repair is a transformation returning a
new DataFrame; writing it to a new location replaces an in-place UPDATE.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstar.functions.labels import BAND_COLUMNS, CORRUPT_DASHES, EN_DASH

# The three known corrupt DTI labels and their hyphen spellings.
DTI_LABEL_FIXES = {
    "Low (0â€\"10)": "Low (0-10)",
    "Medium (10â€\"20)": "Medium (10-20)",
    "High (20â€\"30)": "High (20-30)",
}
# Income bands recognised by their leading digits.
INCOME_PREFIXES = (("30", "30{d}50K"), ("50", "50{d}75K"), ("75", "75{d}100K"))


def remap_labels(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Exact-match rewrite of the listed labels; everything else unchanged."""
    return df.replace(dict(mapping), subset=[column])


def repair_dashes(df: DataFrame, columns: Iterable[str] = ("dti_band",), dash: str = "-") -> DataFrame:
    """Replace both corrupt dash sequences with ``dash`` in the chosen columns."""

    def fix(c):
        for bad in CORRUPT_DASHES:
            c = F.replace(c, F.lit(bad), F.lit(dash))
        return c

    return df.withColumns({c: fix(F.col(c)) for c in columns})


def relabel_income_prefix(df: DataFrame, column: str = "income_band", dash: str = "-") -> DataFrame:
    """An income band starting with 30, 50 or 75 becomes its full label."""
    c = F.col(column)
    expr = None
    for prefix, label in INCOME_PREFIXES:
        cond = c.startswith(prefix)
        value = F.lit(label.format(d=dash))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return df.withColumn(column, expr.otherwise(c))


def repair_band_labels(df: DataFrame, dash: str = "-", columns: Iterable[str] = BAND_COLUMNS) -> DataFrame:
    """Give every band one spelling: all dash forms become ``dash``, then income
    bands are relabelled by prefix.  Case and spaces are left as stored."""
    columns = list(columns)

    # one pass over all forms, ``dash`` itself among them, so that no replacement is replaced again
    forms = "|".join(re.escape(form) for form in (dash, *CORRUPT_DASHES, EN_DASH, "-") if form)
    literal = dash.replace("\\", "\\\\").replace("$", "\\$")

    def fold(c):
        return F.regexp_replace(c, forms, literal)

    fixed = df.withColumns({c: fold(F.col(c)) for c in columns})
    return relabel_income_prefix(fixed, "income_band", dash) if "income_band" in columns else fixed


def distinct_labels(df: DataFrame, column: str) -> DataFrame:
    """Distinct stored values in code-point order (NULL first)."""
    return df.select(F.col(column).alias("label")).distinct().orderBy(F.asc_nulls_first("label"))


def label_frequencies(df: DataFrame, column: str) -> DataFrame:
    """Rows per stored value; NULL is one group."""
    return df.groupBy(F.col(column).alias("label")).agg(F.count(F.lit(1)).alias("loan_count"))


def label_bytes(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values with the upper-case hex of their UTF-8 bytes."""
    labels = df.select(F.col(column).alias("label")).where("label IS NOT NULL").distinct()
    return labels.select("label", F.upper(F.hex(F.encode("label", "UTF-8"))).alias("label_hex")).orderBy("label")


def find_rows(df: DataFrame, column: str, pattern: str, key: str = "loan_id") -> DataFrame:
    """Rows whose label matches a LIKE pattern, letters compared case-insensitively."""
    return df.where(F.col(column).ilike(pattern)).select(key, F.col(column).alias("label"))


def tag_first_match(df: DataFrame, column: str, pattern: str, value: str, key: str = "loan_id") -> DataFrame:
    """Set ``column`` to ``value`` on the row with the lowest key among the matches.

    The lowest matching key is a scalar subquery, so no row leaves the
    executors.  With no match nothing changes.
    """
    target = df.where(F.col(column).ilike(pattern)).agg(F.min(key)).scalar()
    hit = F.coalesce(F.col(key) == target, F.lit(False))
    return df.withColumn(column, F.when(hit, F.lit(value)).otherwise(F.col(column)))
