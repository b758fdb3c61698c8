"""Band labels, ranks, buckets and report parameters.

Band labels were corrupted on import: the UTF-8 en dash was decoded as
Windows-1252 and stored as ``â€"`` or ``â€“``, and some labels were later
repaired to a plain hyphen.  Reports match every spelling as one dash and print
the canonical en-dash label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EN_DASH = "–"
EM_DASH = "—"
# The two corrupt forms of an en dash: 'â€' followed by an ASCII double quote
# (bytes C3A2E282AC22) or by a left double quotation mark U+201C
# (bytes C3A2E282ACE2809C).
CORRUPT_DASHES = ("â€\"", "â€“")

# Canonical band labels in rank order.
DTI_BANDS = ("Low (0–10)", "Medium (10–20)", "High (20–30)", "Very High (30+)")
INCOME_BANDS = ("Under 30K", "30–50K", "50–75K", "75–100K", "Over 100K")
LOAN_SIZE_BANDS = ("Small (<5K)", "Medium (5–10K)", "Large (10–20K)", "Very Large (20K+)")
PROGRESS_BUCKETS = ("0–20%", "20–40%", "40–60%", "60–80%", "80–100%")
DELINQUENCY_BUCKETS = ("0 delinquencies", "1 delinquency", "2 delinquencies", "3+ delinquencies")

BAND_COLUMNS = ("dti_band", "income_band", "loan_size_band")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_dashes(c: Column | str, dash: str = EN_DASH) -> Column:
    """Every dash spelling (both corrupt forms, en dash, hyphen) becomes ``dash``."""
    c = _col(c)
    for bad in CORRUPT_DASHES:
        c = F.replace(c, F.lit(bad), F.lit(dash))
    for other in (EN_DASH, "-"):
        if other != dash:
            c = F.replace(c, F.lit(other), F.lit(dash))
    return c


def canonical_band(c: Column | str, labels: Sequence[str]) -> Column:
    """The canonical label when the folded text is a known band, else the text unchanged."""
    c = _col(c)
    folded = fold_dashes(c)
    return F.when(folded.isin(*labels), folded).otherwise(c)


def label_rank(c: Column | str, labels: Sequence[str], default: int) -> Column:
    """1-based position of a label in ``labels``; ``default`` for any other value."""
    c = _col(c)
    expr = None
    for i, label in enumerate(labels, start=1):
        expr = F.when(c == label, F.lit(i)) if expr is None else expr.when(c == label, F.lit(i))
    return expr.otherwise(F.lit(default)).cast("int")


def bucket(c: Column | str, edges: Sequence[float | int], labels: Sequence[str]) -> Column:
    """Searched CASE: the first ``c < edge`` wins; values past the last edge and NULLs
    fall into the last label."""
    c = _col(c)
    expr = None
    for edge, label in zip(edges, labels):
        cond = c < F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(labels[len(edges)]))


def progress_bucket(c: Column | str = "repayment_progress_pct") -> Column:
    """Five 20-point repayment buckets, open at both ends."""
    return bucket(c, (20, 40, 60, 80), PROGRESS_BUCKETS)


def delinquency_bucket(c: Column | str = "delinq_2yrs") -> Column:
    c = _col(c)
    return (
        F.when(c == 0, F.lit(DELINQUENCY_BUCKETS[0]))
        .when(c == 1, F.lit(DELINQUENCY_BUCKETS[1]))
        .when(c == 2, F.lit(DELINQUENCY_BUCKETS[2]))
        .otherwise(F.lit(DELINQUENCY_BUCKETS[3]))
    )


def clean_param(value: str | None) -> str | None:
    """A report argument: trimmed; NULL or blank means "no filter"."""
    if value is None:
        return None
    value = str(value).strip()
    return value or None


def clean_param_col(c: Column | str) -> Column:
    """Column form of :func:`clean_param`."""
    c = F.trim(_col(c))
    return F.when(c != "", c)


def equals_ignore_case(c: Column | str, value: str) -> Column:
    return F.upper(_col(c)) == F.lit(value.upper())
