"""Near-duplicate documents by min-max hashing and banding, with exact confirmation.

Every permutation of the shingle hashes gives two signature values, its
minimum and its maximum, so half the hash evaluations of plain MinHash give
as many values. Documents that agree on a whole band of values share a bucket.

The work is spread so that no group of copies meets in one task, and pages that
merely share a template aren't all compared with each other:

1. Documents with the same shingle set become one class in a pre-aggregated group.
2. Each class is compared with the leader that it shares most buckets with. That
   joins large groups of copies in linear work.
3. Only buckets that still hold different groups are looked at again. Signatures
   tell which of their classes are likely partners; those alone are compared on
   full shingle sets, in pairs of blocks that give back a spanning forest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .frames import freeze, partitions, row_groups, text_chunks
from .words import mix, shingle_sets

PERMUTATIONS = 64  # 128 signature values, of which one byte each is kept
BAND_VALUES = 8
DEALS = 3  # the values are dealt into 16 bands this many times
BLOCK_DOCS = 256
# Pairs whose signatures agree on a share this far below the threshold aren't
# compared on full sets: the first to find likely partners, the second within
# a block. With 128 values both lose far fewer similar pairs than the bands miss.
LIKELY_MARGIN = 0.2
MARGIN = 0.3


def signatures(values: np.ndarray, bounds: np.ndarray, permutations: int = PERMUTATIONS) -> np.ndarray:
    """Low bytes of minimum and maximum of each permutation for every shingle set; sets must not be empty."""
    rng = np.random.default_rng(7)
    out = np.empty((len(bounds) - 1, 2 * permutations), np.uint8)
    for k, (a, b) in enumerate(rng.integers(0, 1 << 63, (permutations, 2), dtype=np.uint64)):
        p = values * (a * np.uint64(2) + np.uint64(1)) + b
        for side, extreme in enumerate((np.minimum, np.maximum)):
            out[:, 2 * k + side] = mix(extreme.reduceat(p, bounds[:-1])).astype(np.uint8)
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key for every signature (rows) and band (columns)."""
    rng = np.random.default_rng(11)
    order = np.concatenate([rng.permutation(signature.shape[1]) for _ in range(DEALS)])
    keys = np.ascontiguousarray(signature[:, order]).view(np.uint64)
    return mix(mix(keys) + np.arange(keys.shape[1], dtype=np.uint64)).view(np.int64)


def _matrix(rows: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), -1)


def _describe(shingle_words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches):
            values, bounds = shingle_sets(texts, shingle_words)
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            signature, keys = [None] * len(texts), np.zeros((2, len(texts)), np.int64)
            if len(full):
                at = np.append(bounds[:-1][full], len(values))
                for i, row in zip(full.tolist(), signatures(values, at)):
                    signature[i] = row.tobytes()
                for k in (0, 1):
                    keys[k, full] = np.add.reduceat(mix(values, k + 5), at[:-1]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys[0]), pa.array(keys[1]), pa.array(signature, pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature"],
            )

    return run


def _buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            keys = band_keys(_matrix(batch.column("signature").to_pylist()))
            ids = np.repeat(batch.column("class_id").to_numpy(), keys.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(ids)], ["bucket", "class_id"])


def _shingled(shingle_words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches):
            values, bounds = shingle_sets(texts, shingle_words)
            yield pa.RecordBatch.from_arrays(
                [
                    *(rows.column(c) for c in ("doc_id", "part", "meetings")),
                    pa.array([s.tobytes() for s in signatures(values, bounds)], pa.binary()),
                    pa.array([values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()),
                ],
                ["doc_id", "part", "meetings", "signature", "shingles"],
            )

    return run


def agreement(signature: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Share of equal signature values for each pair; 0 where the set sizes alone rule a link out."""
    alike = np.empty((len(sizes), len(sizes)), np.float32)
    for i in range(len(sizes)):
        alike[i] = (signature == signature[i]).mean(1)
    alike[100 * np.minimum(sizes, sizes[:, None]) < percent * np.maximum(sizes, sizes[:, None])] = 0
    np.fill_diagonal(alike, 0)
    return alike


def _likely(percent: int):
    """Links that connect all classes of a meeting with likely partners outside their own group."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in row_groups(batches, ["bucket", "low", "high"]):
            ids, part = np.array(rows["class_id"]), np.array(rows["part"])
            likely = agreement(_matrix(rows["signature"]), np.array(rows["n_shingles"]), percent) >= percent / 100 - LIKELY_MARGIN
            likely &= part != part[:, None]
            root, links = np.arange(len(ids)), []
            for i in np.flatnonzero(likely.any(1)):
                for j in np.flatnonzero(likely[i]):
                    if root[i] != root[j]:
                        links.append((i, j))
                        root[root == root[j]] = root[i]
            if links:
                a, b = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    return run


def confirmed_forest(
    ids: list[int], signature: np.ndarray, sets: list[np.ndarray], percent: int, parts: list[int] | None = None
) -> list[tuple[int, int]]:
    """Links that connect all documents whose sets are similar enough, directly or through others.

    A pair already connected isn't compared again; ``parts`` tells which are to
    begin with. Documents with many likely partners come first: one original
    then connects all its copies.
    """
    root = np.arange(len(ids)) if parts is None else np.unique(parts, return_inverse=True)[1]
    sizes = np.array([len(s) for s in sets])
    alike = agreement(signature, sizes, percent)
    likely = alike >= percent / 100 - MARGIN
    links = []
    for i in np.argsort(-likely.sum(1), kind="stable"):
        partners = np.flatnonzero(likely[i] & (root != root[i]))
        partners = partners[np.argsort(-alike[i, partners], kind="stable")]
        for j in partners:
            if root[i] == root[j]:
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                links.append((ids[i], ids[j]))
                root[root == root[j]] = root[i]
        likely[:, i] = False
    return links


def _confirm(percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in row_groups(batches, ["cluster", "low", "high"]):
            sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
            links = confirmed_forest(rows["doc_id"], _matrix(rows["signature"]), sets, percent, rows["part"])
            if links:
                a, b = zip(*links)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def _meet(rows: DataFrame, keys: list[str], task, schema: str) -> DataFrame:
    n = partitions(rows.sparkSession)
    return rows.repartition(n, *keys).sortWithinPartitions(*keys).mapInArrow(task, schema)


def _compare(docs: DataFrame, placed: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """Confirmed links (a, b) among documents that meet.

    ``placed`` has ``doc_id``, ``part`` (documents of one part are connected
    already) and ``meetings``, an array of (cluster, low, high).
    """
    meetings = "array<struct<cluster: bigint, low: int, high: int>>"
    shingled = docs.join(placed.withColumn("meetings", F.col("meetings").cast(meetings)), "doc_id").mapInArrow(
        _shingled(shingle_words), f"doc_id long, part long, meetings {meetings}, signature binary, shingles binary"
    )
    rows = shingled.select("doc_id", "part", F.inline("meetings"), "signature", "shingles")
    return _meet(rows, ["cluster", "low", "high"], _confirm(percent), "a long, b long")


def _blocks_of(count: Column) -> Column:
    return F.ceil(count / BLOCK_DOCS).cast("int")


def _with_leaders(shared: DataFrame) -> DataFrame:
    """Places every class with the leader that it shares most buckets with; large groups are split, each part with the leader."""
    votes = shared.where("class_id != least").groupBy("class_id", "least").count()
    leaders = votes.groupBy("class_id").agg(F.max_by("least", F.struct("count", -F.col("least"))).alias("leader"))
    heads = leaders.groupBy("leader").agg(_blocks_of(F.count("*")).alias("n_blocks"))
    block = F.pmod(F.xxhash64("class_id"), F.col("n_blocks")).cast("int")
    followers = leaders.join(heads, "leader").select(
        F.col("class_id").alias("doc_id"), F.col("class_id").alias("part"), F.array(F.struct(F.col("leader"), block, block)).alias("meetings")
    )
    everywhere = F.transform(F.sequence(F.lit(0), F.col("n_blocks") - 1), lambda b: F.struct(F.col("leader"), b, b))
    return followers.union(heads.select("leader", "leader", everywhere))


def _likely_partners(shared: DataFrame, groups: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between classes of different groups that share a bucket and have signatures that agree enough.

    The largest group of a bucket isn't compared with itself.
    """
    grouped = shared.join(groups, F.col("class_id") == F.col("node"), "left").select("bucket", "class_id", F.coalesce("component", "class_id").alias("part"))
    sizes = grouped.groupBy("bucket", "part").count()
    mixed = (
        sizes.groupBy("bucket")
        .agg(F.max(F.struct("count", "part")).alias("main"), F.sum("count").alias("total"))
        .where("main.count < total")
        .select("bucket", F.col("main.part").alias("main"), _blocks_of(F.col("total") - F.col("main.count")).alias("others"), _blocks_of(F.col("main.count")).alias("mains"))
    )
    in_main, hashed = F.col("part") == F.col("main"), F.xxhash64("class_id")
    block = F.when(in_main, F.col("others") + F.pmod(hashed, F.col("mains"))).otherwise(F.pmod(hashed, F.col("others"))).cast("int")
    last = F.when(in_main, F.col("others")).otherwise(F.col("others") + F.col("mains")) - 1
    rows = (
        grouped.join(mixed, "bucket")
        .select("bucket", "class_id", "part", block.alias("block"), last.alias("last"))
        .join(classes.select("class_id", "n_shingles", "signature"), "class_id")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("last"))))
        .where("other != block")
        .select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "class_id", "part", "n_shingles", "signature")
    )
    return _meet(rows, ["bucket", "low", "high"], _likely(percent), "a long, b long")


def _in_clusters(likely: DataFrame, groups: DataFrame) -> DataFrame:
    """Places the classes of each cluster of likely partners in blocks, each of which meets every other once."""
    clusters = connected_components(likely)
    clusters = clusters.union(clusters.select("component", "component").distinct())
    sizes = clusters.groupBy("component").agg(_blocks_of(F.count("*")).alias("n_blocks"))
    placed = clusters.join(sizes, "component").select(
        F.col("node").alias("doc_id"), F.col("component").alias("cluster"), F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int").alias("block"), "n_blocks"
    )
    others = F.filter(F.sequence(F.lit(0), F.col("n_blocks") - 1), lambda o: (o != F.col("block")) | (F.col("n_blocks") == 1))
    meetings = F.transform(others, lambda o: F.struct(F.col("cluster"), F.least("block", o), F.greatest("block", o)))
    return placed.join(groups, F.col("doc_id") == F.col("node"), "left").select("doc_id", F.coalesce("component", "doc_id").alias("part"), meetings.alias("meetings"))


def find_near_duplicates(docs: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_shingles`` (distinct
    shingles), ``component_id`` (the smallest doc_id reachable over links,
    itself included) and ``kept`` (whether it is that document).

    Letters A-Z count as lower case. A text with fewer words than a shingle has
    its whole word sequence as its one shingle. A null or blank text has no
    shingles and links with nothing. Rows that repeat a doc_id belong together
    when their texts do. A row without doc_id is never linked: its component is
    null and it is kept. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = freeze(docs.mapInArrow(_describe(shingle_words), "doc_id long, n_shingles long, set_a long, set_b long, signature binary"))
    sets = ["set_a", "set_b", "n_shingles"]
    linked = described.where("n_shingles > 0 and doc_id is not null")
    classes = freeze(linked.groupBy(*sets).agg(F.min("doc_id").alias("class_id"), F.min_by("signature", "doc_id").alias("signature")))

    members = classes.select("class_id", "signature").mapInArrow(_buckets, "bucket long, class_id long")
    buckets = members.groupBy("bucket").agg(F.min("class_id").alias("least"), F.max("class_id").alias("most")).where("least < most")
    shared = freeze(members.join(buckets, "bucket").select("bucket", "class_id", "least"))

    groups = connected_components(_compare(docs, _with_leaders(shared), percent, shingle_words))
    likely = _likely_partners(shared, groups, classes, percent)
    confirmed = _compare(docs, _in_clusters(likely, groups), percent, shingle_words)
    components = connected_components(confirmed.union(groups))

    classes = classes.join(components, F.col("class_id") == F.col("node"), "left").select(
        *(F.col(c).alias(f"of_{c}") for c in sets), F.coalesce("component", "class_id").alias("component_id")
    )
    same = [F.col(c) == F.col(f"of_{c}") for c in sets]
    return described.join(classes, same, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    ).select("*", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
