"""Data-quality checks of the raw star files and the flat export.

The file sources enforce no keys, NOT NULL, lengths or foreign keys, so each
constraint of the star schema is a check here.  Every check is one aggregate
(or one anti join against a size-checked dimension) over the raw rows, and
results are small tables of violations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanstar.sources.tables import (
    DIMENSIONS,
    FACT_TEXT_LIMITS,
    FOREIGN_KEYS,
    NULLABLE_FACT_COLUMNS,
    PRIMARY_KEYS,
    UNIQUE_LABELS,
    LOAN_FACTS,
    columns_of,
)
from loanstar.star import Star

FACT_COLUMNS = tuple(n for n, _ in columns_of(LOAN_FACTS))
REQUIRED_FACT_COLUMNS = tuple(c for c in FACT_COLUMNS if c not in NULLABLE_FACT_COLUMNS)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def unique_columns() -> list[tuple[str, str]]:
    """(table, column) pairs declared unique: primary keys and unique labels."""
    pairs = [(t, k) for t, k in PRIMARY_KEYS.items()]
    pairs += [(t, c) for t, c in UNIQUE_LABELS.items()]
    return pairs


def check_unique_keys(star: Star) -> DataFrame:
    """Key and unique-label values held by more than one raw row."""
    frames = []
    for table, column in unique_columns():
        df = star.facts if table == "loan_facts" else star.dims[table]
        frames.append(
            df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("string").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where("row_count > 1")
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "key_value", "row_count")
        )
    return _union(frames)


def row_counts(star: Star) -> DataFrame:
    """Row count of each raw star table."""
    tables = {"loan_facts": star.facts, **star.dims}
    return _union(
        [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    )


def check_required_nulls(facts: DataFrame, columns=REQUIRED_FACT_COLUMNS) -> DataFrame:
    """NULL count of every required fact column (one pass over the rows)."""
    counts = facts.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {stacked}) as (column_name, null_count)").select(
        "column_name", F.col("null_count").cast("bigint")
    )


def _with_key_flags(star: Star, facts: DataFrame) -> DataFrame:
    """Add ``_has_<key>`` (true when the dimension has that key) for the five
    foreign keys, with one join per dimension."""
    for key, dim_name in FOREIGN_KEYS.items():
        flag = f"_has_{key}"
        keys = star.dims[dim_name].select(F.col(PRIMARY_KEYS[dim_name]).alias(key)).distinct().withColumn(flag, F.lit(True))
        facts = facts.join(keys, key, "left")
    return facts


def _orphan(key: str) -> Column:
    return F.col(f"_has_{key}").isNull()


def check_orphan_keys(star: Star) -> DataFrame:
    """Foreign-key values without a dimension row, with how many fact rows carry each.

    One pass: the fact is flagged against all five dimensions, only orphan
    (column, value) pairs leave the scan, and they are counted together.
    """
    flagged = _with_key_flags(star, star.facts.select(*FOREIGN_KEYS))
    pairs = F.array_compact(
        F.array(*[F.when(_orphan(k), F.struct(F.lit(k).alias("column_name"), F.col(k).alias("orphan_key"))) for k in FOREIGN_KEYS])
    )
    return (
        flagged.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.column_name").alias("column_name"), F.col("p.orphan_key").alias("orphan_key"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def _stack(counts: DataFrame, table: str) -> DataFrame:
    """Turn a one-row aggregate with columns named ``check:column`` into one row per check and column.

    All checks are unpivoted in one ``stack`` so the aggregate is consumed once.
    """
    pairs = [name.split(":", 1) for name in counts.columns]
    body = ", ".join(f"'{check}', '{column}', `{check}:{column}`" for check, column in pairs)
    return counts.selectExpr(f"stack({len(pairs)}, {body}) as (check_name, column_name, violations)").select(
        F.lit(table).alias("table_name"), "check_name", "column_name", F.col("violations").cast("bigint")
    )


def validate_star(star: Star) -> DataFrame:
    """All constraint violations of the raw star files, one row per table, check and column.

    The fact is read in two passes: one aggregate over the fact flagged
    against the five dimensions counts NULLs, overlong text and orphan keys
    together, and one grouped count finds repeated loan ids.  Each dimension's
    repeated keys and labels (non-NULL values minus distinct values) and NULLs
    come from one aggregate over its few rows.
    """
    # repeated loan ids: rows beyond the first per value
    frames = [
        star.facts.where(F.col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg((F.count(F.lit(1)) - 1).alias("violations"))
        .agg(F.coalesce(F.sum("violations"), F.lit(0)).alias("violations"))
        .select(
            F.lit("loan_facts").alias("table_name"), F.lit("duplicate_key").alias("check_name"), F.lit("loan_id").alias("column_name"),
            F.col("violations").cast("bigint"),
        )
    ]
    # one pass over the fact for NULLs, lengths and orphans
    flagged = _with_key_flags(star, star.facts)
    counts = flagged.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"not_null:{c}") for c in REQUIRED_FACT_COLUMNS],
        *[F.count_if(F.char_length(c) > n).alias(f"too_long:{c}") for c, n in FACT_TEXT_LIMITS.items()],
        *[F.count_if(_orphan(k)).alias(f"orphan_key:{k}") for k in FOREIGN_KEYS],
    )
    frames.append(_stack(counts, "loan_facts"))
    # each dimension in one aggregate: repeated keys and labels, and NULLs
    for table in DIMENSIONS:
        df = star.dims[table]
        unique = [c for t, c in unique_columns() if t == table]
        dim_counts = df.agg(
            *[(F.count(c) - F.count_distinct(c)).alias(f"duplicate_key:{c}") for c in unique],
            *[F.count_if(F.col(c).isNull()).alias(f"not_null:{c}") for c in df.columns],
        )
        frames.append(_stack(dim_counts, table))
    return _union(frames).where(F.col("violations") > 0)


def quarantine_reasons(star: Star) -> DataFrame:
    """Every (line_no, reason, loan_id) for which a raw fact line cannot be loaded.

    Identical repeated lines count once.  Reasons: ``duplicate_key`` (another
    line has the same loan_id and a lower line_no), ``orphan_key``,
    ``null_required`` and ``too_long``.
    """
    lines = star.facts.dropDuplicates(["line_no"])
    first_line = lines.groupBy("loan_id").agg(F.min("line_no").alias("_first"))
    lines = _with_key_flags(star, lines.join(first_line, "loan_id", "left"))
    orphan = reduce(lambda a, b: a | b, [_orphan(k) for k in FOREIGN_KEYS])
    null_required = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED_FACT_COLUMNS])
    too_long = reduce(lambda a, b: a | b, [F.coalesce(F.char_length(c) > n, F.lit(False)) for c, n in FACT_TEXT_LIMITS.items()])
    duplicate = F.col("_first").isNotNull() & (F.col("line_no") > F.col("_first"))
    reasons = F.array_compact(
        F.array(
            F.when(duplicate, F.lit("duplicate_key")),
            F.when(orphan, F.lit("orphan_key")),
            F.when(null_required, F.lit("null_required")),
            F.when(too_long, F.lit("too_long")),
        )
    )
    return lines.select("line_no", "loan_id", F.explode(reasons).alias("reason")).select("line_no", "reason", "loan_id")


def clean_fact_lines(star: Star, reasons: DataFrame) -> DataFrame:
    """Raw fact lines with no quarantine reason, one per loan_id."""
    lines = star.facts.dropDuplicates(["line_no"])
    return lines.join(reasons.select("line_no").distinct(), "line_no", "left_anti").select(*star.facts.columns)
