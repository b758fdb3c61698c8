"""Whitening vectors: their leading principal components, scaled to variance 1.

The covariance matrix is never formed, as squaring would cost half of the
digits. Centred rows are reduced block by block to a triangular factor R with
the same singular values and right vectors; factors of tasks are joined in a
tree. A task, and the driver at the end, holds matrices of the width of a vector
only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import freeze
from .singular import EPS, right_singular
from .vectors import matrix

BRANCHES = 32  # factors joined at once


class Whitening(NamedTuple):
    """Fitted to ``n`` vectors with the ``sums`` of their components."""

    n: int
    sums: np.ndarray
    directions: np.ndarray  # a column for each component
    variances: np.ndarray
    explained: np.ndarray  # share of all variance


def _fold(vectors: DataFrame, summarise: Callable, join: Callable) -> np.ndarray | None:
    """One matrix for all rows: ``summarise`` makes one of a task's batches, ``join`` one of several."""

    def leaves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = summarise(batches)
        if found is not None:
            place = pa.array([TaskContext.get().partitionId()], pa.int64())
            yield pa.RecordBatch.from_arrays([place, pa.array([found.tobytes()]), pa.array([found.shape[1]])], ["place", "data", "width"])

    def branch(key: tuple, table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["place"])
        found = join([np.frombuffer(r["data"]).reshape(-1, r["width"]) for r in rows])
        return pa.table({"place": pa.array([key[0].as_py()]), "data": pa.array([found.tobytes()]), "width": pa.array([found.shape[1]])})

    schema = "place long, data binary, width long"
    parts = freeze(vectors.mapInArrow(leaves, schema))
    while (last := parts.agg(F.max("place")).first()[0] or 0) > 0:
        parts = freeze(parts.withColumn("branch", F.expr(f"place div {BRANCHES}")).groupBy("branch").applyInArrow(branch, schema))
        if last < BRANCHES:
            break
    row = parts.first()
    return None if row is None else np.frombuffer(row["data"]).reshape(-1, row["width"])


def _triangular(blocks: Iterable[np.ndarray]) -> np.ndarray | None:
    """The factor R of all rows of ``blocks``."""
    r = None
    for block in blocks:
        r = np.linalg.qr(block if r is None else np.concatenate([r, block]), mode="r")
    return r


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening:
    """Fit to all rows of ``vectors``, whose ``embedding`` is an array of whole numbers.

    Rows are centred in whole numbers before anything is rounded, so a large
    mean costs no precision. Directions without variance beyond rounding are
    left out, so there may be fewer than ``components``, and none for an empty
    table or equal rows. A vector that is shorter than others is taken to end in
    zeros; a null one counts as zeros.
    """
    sizes = vectors.agg(F.count("*").alias("n"), F.max(F.size("embedding")).alias("width")).first()
    n, width = sizes["n"], max(sizes["width"] or 0, 0)
    sums = np.zeros(width, np.int64)
    for row in vectors.select(F.posexplode("embedding").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("sum")).collect():
        sums[row["at"]] = row["sum"]

    def centred(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            if batch.num_rows:
                yield (matrix(batch.column("embedding"), width) * n - sums) / n

    r = _fold(vectors.select("embedding"), lambda batches: _triangular(centred(batches)), _triangular) if width else None
    square = np.zeros((width, width))
    if r is not None:
        square[: len(r)] = r
    values, directions = right_singular(square) if width else (np.zeros(0), square)
    kept = np.flatnonzero(values > EPS * max(n, width, 1) * values.max(initial=0))[:components]
    directions = directions[:, kept]
    # The largest entry is positive, so that another run gives the same signs.
    directions = directions * np.sign(directions[np.abs(directions).argmax(0), np.arange(len(kept))]) if len(kept) else directions
    return Whitening(n, sums, directions, values[kept] ** 2 / max(n, 1), values[kept] ** 2 / max((values**2).sum(), np.finfo(float).tiny))


def whiten(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """``vectors`` with ``whitened`` (array<double>, a number for each component) and ``deviation``.

    ``deviation`` is the exact sum of (n x - sum)^2 over the components x of the
    vector: its squared distance from the mean, times n squared. It is null
    where it doesn't fit a long. Columns of these names are replaced.
    """
    n, sums, scaled = fit.n, fit.sums, fit.directions / np.sqrt(fit.variances)
    columns = [c for c in vectors.columns if c not in ("whitened", "deviation")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = matrix(batch.column("embedding"), len(sums)) * n - sums
            size = (apart.astype(float) ** 2).sum(1)
            white = (apart / max(n, 1)) @ scaled
            offsets = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(white.ravel()))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), lists, pa.array((apart**2).sum(1), pa.int64(), mask=size > 9.2e18)], [*columns, "whitened", "deviation"]
            )

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.select(*columns).schema), "whitened array<double>, deviation long"])
    return vectors.select(*columns).mapInArrow(run, schema)


def identity_error(whitened: DataFrame) -> float:
    """The largest absolute entry of the covariance of ``whitened`` less the identity.

    Means and products about the mean are joined, so nothing is lost to a mean
    that isn't quite zero. Without rows or components it is 0.
    """

    def moments(rows: np.ndarray) -> np.ndarray:
        mean = rows.mean(0)
        return np.vstack([np.full(rows.shape[1], len(rows)), mean, (rows - mean).T @ (rows - mean)])

    def join(parts: Iterable[np.ndarray]) -> np.ndarray | None:
        total = None
        for part in parts:
            if total is None:
                total = part
                continue
            a, b, apart = total[0], part[0], part[1] - total[1]
            products = total[2:] + part[2:] + np.outer(apart, apart) * (a * b / (a + b))
            total = np.vstack([a + b, total[1] + apart * b / (a + b), products])
        return total

    def summarise(batches: Iterable[pa.RecordBatch]) -> np.ndarray | None:
        lists = (batch.column("whitened") for batch in batches if batch.num_rows)
        rows = (x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1) for x in lists)
        return join(moments(r) for r in rows if r.shape[1])

    total = _fold(whitened.select("whitened"), summarise, join)
    return 0.0 if total is None else float(np.abs(total[2:] / total[0] - np.eye(total.shape[1])).max())
