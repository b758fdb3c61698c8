"""Keep one row per key: the row that sorts first.

Implemented as a grouped aggregate of ``min_by`` per column rather than a
``row_number`` window.  An aggregate is combined map-side before the shuffle,
so a key that holds a large share of the rows never lands whole in one task,
and Catalyst prunes the per-column aggregates a query does not read, so the
scan reads only the columns that the report needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], whole: bool = False) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` values.

    Rows that tie on ``order`` must be identical (exact repeats), which is what
    the line-numbered files promise; then the result is deterministic.  Output
    columns keep the input order.  ``whole`` is for callers that read all columns:
    rows are then shuffled as one value each, not with ``order`` beside every column.
    """
    keys = list(keys)
    order = list(order)
    rank = F.col(order[0]) if len(order) == 1 else F.struct(*[F.col(c) for c in order])
    if whole:
        first = F.min_by(F.struct(*[F.col(c) for c in df.columns if c not in keys]), rank)
        return df.groupBy(*keys).agg(first.alias("_first")).select(*[c if c in keys else F.col(f"_first.{c}") for c in df.columns])
    aggs = [F.min_by(F.col(c), rank).alias(c) for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*aggs).select(*df.columns)
