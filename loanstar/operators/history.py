"""Neighbouring rows in a key's history, safe for a key with very many rows.

A window over a key alone puts all of its rows in one task.  Here rows are
sorted over all tasks by key and order, neighbours are found within each task's
stretch, and only the edges between stretches are looked up across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanstar.session import work_dir


def with_neighbour(rows: DataFrame, key: str, order: Sequence[str], name: str, columns: Sequence[str], following: bool = False) -> DataFrame:
    """Add ``name``: a struct of the ``columns`` of the row before (or ``following``) in the history of ``key``; NULL at its end.

    ``order`` tells the rows of a key apart.
    """
    work_dir(rows.sparkSession)
    at, beside, edge = F.struct(*order), F.struct(*columns), (F.min_by if following else F.max_by)
    step = F.lead if following else F.lag
    stretched = rows.repartitionByRange(key, *order).withColumn("_stretch", F.spark_partition_id()).checkpoint()
    # One row for each key that goes on in another stretch: at most as many as there are stretches.
    ends = stretched.groupBy(key, "_stretch").agg(edge(beside, at).alias("_end"))
    across = ends.select(key, "_stretch", step("_end").over(Window.partitionBy(key).orderBy("_stretch")).alias("_across")).where("_across IS NOT NULL")
    within = step(beside).over(Window.partitionBy("_stretch", key).orderBy(*order))
    joined = stretched.withColumn(name, within).join(F.broadcast(across), [key, "_stretch"], "left")
    return joined.withColumn(name, F.coalesce(name, "_across")).select(*rows.columns, name)
