"""Shuffling a corpus into equal shards in two passes, in built-in functions alone.

The first pass scatters the rows over buckets by a seeded hash; a bucket fits
in memory, so the second pass can shuffle it there (Spark's ``shuffle`` of an
array is a Fisher-Yates shuffle). The buckets, one after the other, are the
shuffled corpus, which is cut into shards of equal length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from .frames import partitions

BUCKET_BYTES = 16_000_000


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0, row_bytes: int = 4000) -> DataFrame:
    """Deal the rows of ``rows`` in random order into ``shards`` shards, whose counts differ by one at most.

    Returns all columns with ``shard`` (from 0) and ``slot`` (the place in the
    shard, from 0 without gaps); columns of these names are replaced.
    ``row_bytes`` is the mean size of a row, from which the number of buckets
    follows. The seed decides the order; rows that are equal in every column
    can't be told apart and share a bucket.
    """
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    total = rows.count()
    buckets = max(1, -(-total * row_bytes // BUCKET_BYTES))
    bucket = F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(buckets))
    scattered = rows.select(bucket.alias("__bucket"), F.struct(*columns).alias("__row"))

    # Where each bucket begins: a running total over one row per bucket.
    sizes = scattered.groupBy("__bucket").count()
    before = F.sum("count").over(Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1))
    begins = sizes.select(F.col("__bucket").alias("__of"), F.coalesce(before, F.lit(0)).alias("__begin"))

    # Sorted first, so that the order depends on the seed and not on the order of arrival.
    filled = scattered.repartition(partitions(rows.sparkSession), "__bucket").groupBy("__bucket").agg(F.sort_array(F.collect_list("__row")).alias("__rows"))
    shuffled = filled.sortWithinPartitions("__bucket").select("__bucket", F.shuffle("__rows", F.lit(seed)).alias("__rows"))
    placed = shuffled.join(begins, F.col("__bucket") == F.col("__of")).select("__begin", F.posexplode("__rows").alias("__at", "__row"))
    at = F.col("__begin") + F.col("__at")
    shard = F.expr(f"({shards} * __place) div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (
        placed.select(*(F.col("__row").getField(c).alias(c) for c in columns), at.alias("__place"))
        .withColumn("shard", shard.cast("int"))
        .withColumn("slot", (F.col("__place") - first).cast("long"))
        .drop("__place")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as a folder of Parquet files, the rows of each file in the order of their slots.

    Each task writes the buckets that it shuffled; rows aren't moved again.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
