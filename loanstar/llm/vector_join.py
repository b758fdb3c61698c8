"""Near-duplicate vectors by an epsilon grid order join.

Vectors of unit length are close in angle if and only if they are close in
space. They are projected on leading principal directions and sorted by the
cells of a grid whose width is the largest distance of a link. Intervals of
that sequence are joined recursively; two intervals whose boxes are farther
apart than a link can be are skipped with all that they hold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .frames import freeze, partitions, row_groups

DIRECTIONS = 8
SAMPLE_ROWS = 5000  # for the directions alone, which decide speed and not results
BLOCK_ROWS = 1024
LEAF_ROWS = 256


def principal_directions(vectors: np.ndarray, count: int) -> np.ndarray:
    """Orthonormal columns along which ``vectors`` vary most."""
    centred = vectors - vectors.mean(0)
    return np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :count]


def _box(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return points.min(0), points.max(0)


def _gap(a: tuple, b: tuple) -> float:
    """Squared distance between two boxes."""
    return float((np.maximum(0, np.maximum(a[0] - b[1], b[0] - a[1])) ** 2).sum())


def join_intervals(a: np.ndarray, b: np.ndarray, pa_: np.ndarray, pb: np.ndarray, least: float, same: bool, found) -> None:
    """Call ``found`` with the row numbers of each pair of at least ``least`` cosine from two intervals in grid order.

    ``same`` tells that both are one interval, of which each pair comes once.
    """

    def visit(i: int, j: int, k: int, n: int) -> None:
        if _gap(_box(pa_[i:j]), _box(pb[k:n])) > 2 - 2 * least + 1e-9:
            return
        if max(j - i, n - k) <= LEAF_ROWS:
            x, y = np.nonzero(a[i:j] @ b[k:n].T >= least)
            if same and i == k:
                x, y = x[x < y], y[x < y]
            if len(x):
                found(x + i, y + k)
            return
        left = [(i, (i + j) // 2), ((i + j) // 2, j)] if j - i > 1 else [(i, j)]
        right = [(k, (k + n) // 2), ((k + n) // 2, n)] if n - k > 1 else [(k, n)]
        for p in left:
            for q in right:
                if not same or p[0] <= q[0]:
                    visit(*p, *q)

    visit(0, len(a), 0, len(b))


def _forest(n: int, pairs: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[int, int]]:
    """Links that connect what ``pairs`` connect, one less than there are rows at most."""
    root = list(range(n))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    links = []
    for x, y in pairs:
        for i, j in zip(x.tolist(), y.tolist()):
            p, q = find(i), find(j)
            if p != q:
                root[max(p, q)] = min(p, q)
                links.append((i, j))
    return links


def _cut_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of up to ``BLOCK_ROWS`` rows of the sorted sequence, each within one label."""
    names = ["label", "first", "rows", "low", "high", "ids", "copies", "unit", "near"]
    for (label,), rows in _capped(row_groups(batches, ["label"])):
        unit, near = np.array(rows["unit"]), np.array(rows["near"])
        low, high = _box(near)
        data = [label, rows["class_id"][0], len(unit), low.tolist(), high.tolist(), rows["class_id"], rows["copies"], unit.tobytes(), near.tobytes()]
        yield pa.RecordBatch.from_pylist([dict(zip(names, data))], _BLOCK_SCHEMA)


_BLOCK_SCHEMA = pa.schema(
    [("label", pa.int64()), ("first", pa.int64()), ("rows", pa.int32()), ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64()))]
    + [("ids", pa.list_(pa.int64())), ("copies", pa.list_(pa.int64())), ("unit", pa.binary()), ("near", pa.binary())]
)


def _capped(groups: Iterator[tuple[tuple, dict[str, list]]]) -> Iterator[tuple[tuple, dict[str, list]]]:
    for key, rows in groups:
        n = len(rows["class_id"])
        for k in range(0, n, BLOCK_ROWS):
            yield key, {name: values[k : k + BLOCK_ROWS] for name, values in rows.items()}


def _join_blocks(least: float):
    def matrix(data: bytes, rows: int) -> np.ndarray:
        return np.frombuffer(data).reshape(rows, -1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                a, b = row["a"], row["b"]
                same = a["first"] == b["first"]
                ids = np.array(a["ids"] if same else a["ids"] + b["ids"])
                copies = np.array(a["copies"] if same else a["copies"] + b["copies"])
                links, pairs, shift = np.zeros(len(ids), np.int64), [], 0 if same else a["rows"]

                def found(x: np.ndarray, y: np.ndarray) -> None:
                    y = y + shift
                    np.add.at(links, x, copies[y])
                    np.add.at(links, y, copies[x])
                    pairs.append((x, y))

                sides = [matrix(side[m], side["rows"]) for m in ("unit", "near") for side in (a, b)]
                join_intervals(*sides, least, same, found)
                hit = np.flatnonzero(links)
                forest = np.array(_forest(len(ids), pairs), np.int64).reshape(-1, 2)
                # Link counts have no partner; links have no count.
                first = np.concatenate([ids[hit], ids[forest[:, 0]]])
                other = np.concatenate([np.zeros(len(hit), np.int64), ids[forest[:, 1]]])
                counts = np.concatenate([links[hit], np.zeros(len(forest), np.int64)])
                yield pa.RecordBatch.from_arrays([pa.array(first), pa.array(other), pa.array(counts)], ["a", "b", "n"])

    return run


def link_vectors(vectors: DataFrame, least_cosine: float = 0.93) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least_cosine``.

    ``vectors`` has ``vec_id`` (long), ``embedding`` (array of numbers) and
    ``label`` (whole number); other columns are ignored. Returns one row per
    input row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest vec_id reachable, itself included) and
    ``kept`` (whether it is that vector). Vectors that are null, empty or zero,
    that hold null or non-finite numbers, or that have no label or vec_id link
    with nothing. Vectors of different lengths never link. Equal vectors are
    compared once and counted as often as they occur.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate(numbers, F.lit(0.0), lambda s, x: s + x * x))
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), numbers.alias("v"), norm.alias("norm"))
    sound = (F.col("norm") > 0) & (F.col("norm") < float("inf")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    # A label and a length make one space.
    space = F.xxhash64("label", F.size("v"))
    unit = vectors.where(sound).select("vec_id", space.alias("label"), F.transform("v", lambda x: x / F.col("norm")).alias("unit"))
    classes = freeze(unit.groupBy("label", "unit").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies")))

    sizes = classes.groupBy(F.size("unit").alias("d")).count().orderBy(F.desc("count"), "d").limit(1).collect()
    d = sizes[0]["d"] if sizes else 1
    sample = classes.where(F.size("unit") == d).orderBy(F.xxhash64("class_id"), "class_id").limit(SAMPLE_ROWS).select("unit").collect()
    directions = principal_directions(np.array([r["unit"] for r in sample]), min(DIRECTIONS, d)) if sample else np.ones((1, 1))
    width = float(np.sqrt(max(2 - 2 * least_cosine, 1e-12)))

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [(np.array(u) @ directions if len(u) == d else np.zeros(directions.shape[1])).tolist() for u in batch.column("unit").to_pylist()]
            cells = [[int(x // width) for x in p] for p in near]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("label", "class_id", "copies", "unit")), pa.array(near, pa.list_(pa.float64())), pa.array(cells, pa.list_(pa.int32()))],
                ["label", "class_id", "copies", "unit", "near", "cells"],
            )

    order = ["label", "cells", "class_id"]
    projected = classes.mapInArrow(project, "label long, class_id long, copies long, unit array<double>, near array<double>, cells array<int>")
    n = partitions(vectors.sparkSession)
    blocks = freeze(
        projected.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .mapInArrow(
            _cut_blocks,
            "label long, first long, rows int, low array<double>, high array<double>, ids array<long>, copies array<long>, unit binary, near binary",
        )
    )

    # Pairs of blocks within reach, found by the cells of the first direction that they span.
    span = F.sequence(F.floor(F.get("low", F.lit(0)) / width), F.floor(F.get("high", F.lit(0)) / width))
    boxes = blocks.select("label", "first", "low", "high", span.alias("span"))
    one = boxes.select("label", F.col("first").alias("a_first"), F.col("low").alias("a_low"), F.col("high").alias("a_high"), F.explode("span").alias("cell"))
    around = F.array_distinct(F.flatten(F.transform("span", lambda c: F.array(c - 1, c, c + 1))))
    two = boxes.select("label", F.col("first").alias("b_first"), F.col("low").alias("b_low"), F.col("high").alias("b_high"), F.explode(around).alias("cell"))
    apart = F.zip_with(
        F.zip_with("a_low", "b_high", lambda x, y: x - y), F.zip_with("b_low", "a_high", lambda x, y: x - y), lambda x, y: F.pow(F.greatest(x, y, F.lit(0.0)), F.lit(2))
    )
    gap = F.aggregate(apart, F.lit(0.0), lambda s, x: s + x)
    pairs = one.join(two, ["label", "cell"]).where((F.col("a_first") <= F.col("b_first")) & (gap <= width * width + 1e-9)).select("label", "a_first", "b_first").distinct()
    content = F.struct("first", "rows", "ids", "copies", "unit", "near")
    left, right = (blocks.select(F.col("label").alias(f"{s}_label"), F.col("first").alias(f"{s}_of"), content.alias(s)) for s in "ab")
    tasks = (
        pairs.repartition(n, "a_first", "b_first")
        .join(left, (F.col("label") == F.col("a_label")) & (F.col("a_first") == F.col("a_of")))
        .join(right, (F.col("label") == F.col("b_label")) & (F.col("b_first") == F.col("b_of")))
        .select("a", "b")
    )
    found = freeze(tasks.mapInArrow(_join_blocks(least_cosine), "a long, b long, n long"))

    counts = found.where("n > 0").groupBy(F.col("a").alias("counted")).agg(F.sum("n").alias("n"))
    components = connected_components(found.where("n = 0").select("a", "b"))
    described = (
        classes.join(counts, F.col("class_id") == F.col("counted"), "left")
        .join(components, F.col("class_id") == F.col("node"), "left")
        .select(
            F.col("label").alias("__space"),
            F.col("unit").alias("__unit"),
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "class_id").alias("component_id"),
        )
    )
    keyed = vectors.withColumn("__key", F.when(sound, F.transform("v", lambda x: x / F.col("norm")))).withColumn("__label", F.when(sound, space))
    return keyed.join(described, (F.col("__label") == F.col("__space")) & (F.col("__key") == F.col("__unit")), "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"),
    )
