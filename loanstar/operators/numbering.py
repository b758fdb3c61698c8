"""Dense 1-based numbering of rows in sort order, without a global window.

A ``row_number()`` window with no partition key moves every row into one task.
Here the rows are range-partitioned and sorted, the partition contents are
frozen with ``checkpoint()`` (so a recomputation cannot move a row to another
partition), each partition is numbered locally, and the per-partition row
counts -- one small row per partition -- give each partition its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanstar.session import work_dir


def number_rows(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` (which must identify each row)."""
    order = list(order)
    work_dir(df.sparkSession)
    frozen = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    sizes = frozen.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, running = {}, 0
    for row in sorted(sizes, key=lambda r: r["_part"]):
        offsets[row["_part"]] = running
        running += row["_n"]
    if offsets:
        pairs = [item for part, off in offsets.items() for item in (F.lit(part), F.lit(off))]
        offset = F.create_map(*pairs)[F.col("_part")]
    else:
        offset = F.lit(0)
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return frozen.withColumn(name, (local + offset).cast("bigint")).drop("_part")
