"""Medians per group: exact (distributed selection) and approximate (sketch).

``F.median`` / ``percentile`` buffer every distinct value of a group in one
aggregation buffer, and a global or heavily skewed group ends in one task.
The exact median here never gathers a group: values are first counted per
(group, value), the counts are range-partitioned and frozen, each partition's
totals give running offsets, and only the one or two rows at the middle ranks
are selected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanstar.session import work_dir

# Relative rank error of the sketch used by ``approx_median`` (1 / accuracy).
DEFAULT_ACCURACY = 10000


def exact_median(df: DataFrame, by: Sequence[str], value: str, name: str = "median", count: str | None = None) -> DataFrame:
    """Exact median of ``value`` per ``by`` group, NULLs skipped.

    The middle value for an odd count, the mean of the two middle values for an
    even count.  Groups without a non-NULL value are absent.  With ``count``
    every group is returned, with its number of rows under that name.
    """
    by = list(by)
    work_dir(df.sparkSession)
    v = F.col(value).cast("double")
    rows = df if count else df.where(F.col(value).isNotNull())
    counts = rows.groupBy(*by, v.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    frozen = (
        counts.repartitionByRange(*by, "_v")
        .sortWithinPartitions(*by, "_v")
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    valued = frozen.where(F.col("_v").isNotNull())
    per_part = valued.groupBy(*by, "_part").agg(F.sum("_c").alias("_part_n"))
    in_group = Window.partitionBy(*by).orderBy("_part")
    offsets = per_part.select(
        *by,
        "_part",
        (F.sum("_part_n").over(in_group) - F.col("_part_n")).alias("_before"),
        F.sum("_part_n").over(Window.partitionBy(*by)).alias("_n"),
    )
    running = Window.partitionBy("_part", *by).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = valued.join(offsets, [*by, "_part"]).withColumn("_upto", F.col("_before") + F.sum("_c").over(running))
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.ceil((F.col("_n") + 1) / 2)
    first = F.col("_upto") - F.col("_c") + 1
    covers_lo = (first <= lo) & (F.col("_upto") >= lo)
    covers_hi = (first <= hi) & (F.col("_upto") >= hi)
    picked = ranked.where(covers_lo | covers_hi).select(
        *by,
        F.when(covers_lo, F.col("_v")).alias("_lo"),
        F.when(covers_hi, F.col("_v")).alias("_hi"),
    )
    medians = picked.groupBy(*by).agg(((F.max("_lo") + F.max("_hi")) / 2).alias(name))
    if count is None:
        return medians
    return frozen.groupBy(*by).agg(F.sum("_c").alias(count)).join(medians, by, "left")


def approx_median(df: DataFrame, by: Sequence[str], value: str, name: str = "approx_median", accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Approximate median per group from mergeable quantile sketches.

    The returned value is one of the group's values whose rank is within
    ``count / accuracy`` of the middle rank.
    """
    return df.groupBy(*by).agg(F.percentile_approx(F.col(value).cast("double"), 0.5, accuracy).alias(name))
