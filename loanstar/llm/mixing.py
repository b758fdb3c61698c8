"""Mixing sources to target weights.

Every source is cut into blocks by a seeded hash of its documents. A splitting
tree deals the blocks over the shards of the mix: each node parts its exact
number of blocks of each source between two halves of its shards by a
multivariate hypergeometric draw, as if all blocks were shuffled and cut in the
middle. Shards then draw disjoint blocks in permuted order.

The plan is made from one number and one hash for each document. Documents
themselves are shuffled once, when the mix is laid out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .frames import freeze, partitions

BLOCKS = 1024  # of each source; a power of two
PARTS = 1024  # of each block, at one of which a source's last pass ends; a power of two
LARGE = 64  # a document with over this part of its source's size is placed by itself; there are fewer than this many
ORDERS = 64
MOST_SOURCES = 100_000  # the plan of the mix, a few numbers for each source and shard, passes through the driver


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows); shards get equally many, one more or less."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    share = int(quotas.sum()) * left // shards
    half = rng.multivariate_hypergeometric(quotas, share, method="marginals")
    return np.concatenate([split_quotas(half, left, rng), split_quotas(quotas - half, shards - left, rng)])


def level_targets(sizes: DataFrame, total_share: float, most: float) -> DataFrame:
    """``sizes`` (source, weight, size) with ``target``: ``total_share`` of all sizes by weight, none above ``most`` times its size.

    What a full source would have above its limit goes to the others by weight.
    In the order in which sources fill up, a prefix is full and the rest share
    what remains.
    """
    limit = most * F.col("size")
    order = Window.orderBy(F.col("size") / F.col("weight"), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = total_share * F.sum("size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rates = sizes.withColumn("__rate", left / weights).withColumn("__full", limit <= F.col("__rate") * F.col("weight"))
    level = F.max(F.when(~F.col("__full"), F.col("__rate"))).over(everything)
    return rates.withColumn("target", F.when(F.col("__full"), limit).otherwise(F.least(limit, level * F.col("weight")))).drop("__rate", "__full")


def _choose(wanted: float, most: float, documents: list[tuple[int, int]], rng: np.random.Generator) -> tuple[float, list[int]]:
    """Size and keys of some ``documents`` (size, key), about ``wanted`` in all and never over ``most``: the best of a few random orders."""
    best: tuple[float, list[int]] = (0.0, [])
    for _ in range(ORDERS if documents else 0):
        total, keys = 0.0, []
        for i in rng.permutation(len(documents)).tolist():
            size, key = documents[i]
            if total + size <= most and abs(total + size - wanted) <= abs(total - wanted):
                total += size
                keys.append(key)
        if abs(total - wanted) < abs(best[0] - wanted):
            best = total, keys
    return best


def _small_table(spark: SparkSession, rows: list[tuple], kinds: dict[str, pa.DataType]) -> DataFrame:
    """``rows`` as a table, by way of Arrow: plain Python rows would start Python workers on the executors just to pass them on."""
    return spark.createDataFrame(pa.Table.from_pylist([dict(zip(kinds, row)) for row in rows], pa.schema(kinds)))


def mix_sources(docs: DataFrame, targets: DataFrame, size: Column, shards: int = 16, seed: int = 0) -> DataFrame:
    """Plan a mix of ``docs`` in which each source has about its target size.

    ``docs`` has ``source``; ``size`` is a document's size in any unit, null
    counts as 0. ``targets`` has a row for each source (null is one too) with
    ``source``, ``size`` (of all its documents) and ``target``. Returns the rows
    of ``docs`` with ``draws``: one entry for each time the document is in the
    mix, with its ``shard`` and a random ``position`` in it. A source whose
    target is above its size is repeated as a whole before any document comes
    once more. In its last pass, the few documents that hold much of a source are
    chosen singly, and the others come in random order as long as they bring the
    source nearer to its target. Sources without
    a target aren't drawn. The same seed and rows give the same mix. Rows that
    are equal in every column are drawn alike. An empty table gives an empty
    mix. A column ``draws`` of ``docs`` is replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("draws")
    key = F.xxhash64(F.lit(seed), *docs.columns)
    order = F.pmod(F.pmod(F.col("__key"), F.lit(BLOCKS)) * 421 + F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(BLOCKS)), F.lit(BLOCKS))
    at = order * PARTS + F.pmod(F.shiftright("__key", 10), F.lit(PARTS))
    sizes = freeze(docs.select("source", key.alias("__key"), F.coalesce(size.cast("long"), F.lit(0)).alias("__size")).withColumn("__at", at))

    of = targets.select(F.col("source").alias("__source"), F.col("size").alias("__total"), F.col("target").alias("__target")).where("__total > 0")
    of = of.withColumn("__rest", F.expr("__target - floor(__target / __total) * __total"))
    sized = sizes.join(of, F.col("source").eqNullSafe(F.col("__source")))
    is_large = F.col("__size") > F.col("__total") / LARGE
    large = F.sort_array(F.collect_list(F.when(is_large, F.struct("__size", "__key"))))  # nulls aren't collected
    found = (
        sized.groupBy("__source", "__total", "__target", "__rest")
        .agg(large.alias("large"), F.sum(F.when(~is_large, F.col("__size"))).alias("small"))
        .orderBy(F.col("__source").asc_nulls_last())
        .limit(MOST_SOURCES + 1)
        .collect()
    )
    if len(found) > MOST_SOURCES:
        raise ValueError(f"a mix has {MOST_SOURCES} sources at most")
    rng, chosen = np.random.default_rng(seed), {}
    for r in found:
        small = r["small"] or 0
        share = r["__rest"] * (1 - small / r["__total"])
        chosen[r["__source"]] = _choose(max(share, r["__rest"] - small), r["__rest"] if small else np.inf, [tuple(d) for d in r["large"]], rng)

    # The others come in permuted order, in parts of blocks, as long as these bring the source nearer to its target.
    left = _small_table(
        spark,
        [(r["__source"], float(r["__rest"] - chosen[r["__source"]][0])) for r in found],
        {"__of": pa.string(), "__left": pa.float64()},
    )
    parts = sized.where(~is_large).groupBy("__source", "__at").agg(F.sum("__size").alias("__words"))
    reached = parts.withColumn("__reached", F.sum("__words").over(Window.partitionBy("__source").orderBy("__at")))
    beyond = reached.join(left, F.col("__source").eqNullSafe(F.col("__of"))).where("__reached - __words / 2 > __left")
    cut = {r["__source"]: r["cut"] for r in beyond.groupBy("__source").agg(F.min("__at").alias("cut")).collect()}

    passes = np.array([int(r["__target"] // r["__total"]) for r in found], np.int64)
    cuts = [cut.get(r["__source"], BLOCKS * PARTS) for r in found]
    last = np.array([min(c // PARTS, BLOCKS - 1) for c in cuts], np.int64)
    quotas = passes * BLOCKS + last + 1
    bounds = split_quotas(quotas, shards, np.random.default_rng(seed)).cumsum(0).T if len(cuts) else np.zeros((0, shards), np.int64)
    plan = _small_table(
        spark,
        [
            (r["__source"], int(p), c, r["__total"] / LARGE, chosen[r["__source"]][1], b.tolist())
            for r, p, c, b in zip(found, passes, cuts, bounds)
        ],
        {
            "__source": pa.string(),
            "__passes": pa.int64(),
            "__cut": pa.int64(),
            "__large": pa.float64(),
            "__single": pa.list_(pa.int64()),
            "__bounds": pa.list_(pa.int64()),
        },
    )

    drawn = docs.withColumns({"__key": key, "__size": F.coalesce(size.cast("long"), F.lit(0))}).withColumn("__at", at).join(plan, F.col("source").eqNullSafe(F.col("__source")), "left")
    once_more = F.when(F.col("__size") > F.col("__large"), F.array_contains("__single", F.col("__key"))).otherwise(F.col("__at") < F.col("__cut"))
    times = F.coalesce(F.col("__passes") + once_more.cast("int"), F.lit(0))
    block = F.floor(F.least("__at", "__cut") / PARTS)  # a document that was chosen singly goes with the block of the cut at the latest

    def draw(i: Column) -> Column:
        number = i * BLOCKS + F.least(block, F.lit(BLOCKS - 1))
        shard = F.size(F.filter("__bounds", lambda b: b <= number))
        return F.struct(shard.alias("shard"), F.xxhash64(F.lit(seed + 1), "__key", i).alias("position"))

    draws = F.when(times > 0, F.transform(F.sequence(F.lit(0).cast("long"), times - 1), draw)).otherwise(F.array().cast("array<struct<shard:int,position:bigint>>"))
    return drawn.withColumn("draws", draws).select(*docs.columns, "draws")


def mixed_rows(planned: DataFrame) -> DataFrame:
    """The mix itself: a row for each draw of :func:`mix_sources`, shuffled within its ``shard``.

    A shard's rows are in the order of their random positions; it is dealt over
    many partitions by position, so that no task holds a shard. A column
    ``shard`` of the documents is replaced.
    """
    columns = [c for c in planned.columns if c not in ("draws", "shard")]
    rows = planned.select(*columns, F.explode("draws").alias("__draw"))
    piece = F.shiftright("__draw.position", 56)
    rows = rows.repartition(partitions(planned.sparkSession), F.col("__draw.shard"), piece).sortWithinPartitions("__draw.shard", "__draw.position")
    return rows.select(*columns, "__draw.shard")
