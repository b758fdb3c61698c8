"""Hard negatives for contrastive training, from exact inner products.

Vectors are in whole numbers, so that scores are exact and ties are real. Their
inner products come from float32 matrix products of remainders: modulo a prime
of ten bits, 64 products add up to less than 2**24, which float32 holds exactly.
The Chinese remainder theorem joins the remainders of a few primes to the
signed score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .frames import freeze
from .vectors import is_sound, matrix, quantise

PRIMES = (1021, 1019, 1013, 1009, 997)
COLUMNS = 64  # 64 * 510 * 510 < 2**24
CELL_ROWS = 8192
CELL_ANCHORS = 2048
STEP_ANCHORS = 64
NONE = np.iinfo(np.int64).min


def primes_for(largest: int) -> tuple[int, ...]:
    """The first primes whose product tells apart all whole numbers from -``largest`` to ``largest``."""
    product = 1
    for n, p in enumerate(PRIMES, 1):
        product *= p
        if product > 2 * largest:
            return PRIMES[:n]
    raise ValueError(f"scores of vectors whose squared length is over {product // 2} can't be exact; use fewer steps")


def remainders(rows: np.ndarray, primes: tuple[int, ...]) -> list[np.ndarray]:
    """``rows`` modulo each prime, between minus and plus its half."""
    out = []
    for p in primes:
        r = rows % p
        out.append(np.where(r > p // 2, r - p, r).astype(np.float32))
    return out


def exact_scores(left: list[np.ndarray], right: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """Inner products of all rows of two matrices, given by their remainders."""
    scores, product = None, 1
    for a, b, p in zip(left, right, primes):
        r = np.zeros((len(a), len(b)), np.int64)
        for k in range(0, a.shape[1], COLUMNS):
            r += (a[:, k : k + COLUMNS] @ b[:, k : k + COLUMNS].T).astype(np.int64)
        scores = r % p if scores is None else scores + product * ((r - scores) * pow(product, -1, p) % p)
        product *= p
    return np.where(scores > product // 2, scores - product, scores)


def _take_best(scores: np.ndarray, count: int):
    """For each row, up to ``count`` columns with the highest scores, of equal ones the first: row, column, score. Overwrites ``scores``."""
    rows = np.arange(len(scores))
    for _ in range(min(count, scores.shape[1])):
        column = scores.argmax(1)
        best = scores[rows, column]
        found = best > NONE
        if not found.any():
            return
        yield rows[found], column[found], best[found]
        scores[rows, column] = NONE


class _Cell:
    """A block of anchors against a block of rows."""

    def __init__(self, anchors: pa.Table, rows: pa.Table, width: int, primes: tuple[int, ...]):
        # In the order of their ids, so that the first of equal scores is the one that counts.
        self.rows = rows.sort_by([("vec_id", "ascending"), ("row", "ascending")])
        self.anchors, self.primes = anchors, primes
        self.right = remainders(matrix(self.rows.column("v"), width), primes)
        self.left = remainders(matrix(anchors.column("v"), width), primes)
        self.labels = self.rows.column("label").to_numpy()
        self.places = self.rows.column("row").to_numpy()
        self.found: list[tuple[np.ndarray, ...]] = []

    def steps(self):
        """The scores of a few anchors at a time, and whether labels are equal."""
        labels = self.anchors.column("label").to_numpy()
        for k in range(0, len(labels), STEP_ANCHORS):
            part = slice(k, k + STEP_ANCHORS)
            yield part, exact_scores([m[part] for m in self.left], self.right, self.primes), labels[part, None] == self.labels

    def table(self) -> pa.Table:
        anchor, number, column, score = (np.concatenate(x) if self.found else np.zeros(0, np.int64) for x in (zip(*self.found) if self.found else [()] * 4))
        return pa.table(
            {
                "anchor": self.anchors.column("row").take(pa.array(anchor)),
                "place": pa.array(number, pa.int32()),
                "vec_id": self.rows.column("vec_id").take(pa.array(column)),
                "row": self.rows.column("row").take(pa.array(column)),
                "score": pa.array(score, pa.int64()),
            }
        )


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95, steps: int = 256
) -> DataFrame:
    """For anchors and their nearest rows of the same label, the nearest rows of other labels that aren't too near.

    ``vectors`` has ``vec_id``, ``embedding`` (array of numbers) and ``label``;
    other columns are ignored, but ``is_anchor`` may use them. Components are
    rounded down to 1 / ``steps``; a score is the inner product of the whole
    numbers of steps. An anchor's positives are its ``positives`` best other
    rows of its label. For each, the ``negatives`` best rows of other labels are
    returned whose score is ``least_percent`` to ``most_percent`` of the
    positive's, both included: ``anchor_id``, ``positive_id``, ``rank`` (from
    1), ``negative_id``, ``positive_score``, ``negative_score``. Of equal scores
    the smaller vec_id comes first (null after all). Without enough rows, all
    there are count; a positive without negatives has no row.

    Every row is compared with every anchor, in blocks of bounded size. Rows
    without a label or vector, or with a null or non-finite number in it, take
    no part. Repeated rows count each for itself. A vector that is shorter than
    others is taken to end in zeros. An empty table gives no rows.
    """
    sound = vectors.where(F.col("label").isNotNull() & is_sound("embedding"))
    rows = freeze(
        sound.select(
            F.monotonically_increasing_id().alias("row"),
            F.col("vec_id").cast("long").alias("vec_id"),
            F.col("label").cast("long").alias("label"),
            quantise("embedding", steps).alias("v"),
            F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
        )
    )
    square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    size = rows.agg(F.count("*").alias("n"), F.count_if("anchor").alias("anchors"), F.max(F.size("v")).alias("width"), F.max(square).alias("square")).first()
    width, primes = size["width"] or 0, primes_for(int(size["square"] or 0) + 1)
    parts, groups = -(-size["n"] // CELL_ROWS) or 1, -(-size["anchors"] // CELL_ANCHORS) or 1

    # Each block of rows meets each block of anchors in a cell of its own.
    part, group = (F.pmod(F.xxhash64("row"), F.lit(n)).cast("int") for n in (parts, groups))
    dealt = rows.select("*", part.alias("part"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")).drop("anchor")
    dealt = dealt.toDF(*dealt.columns)  # columns of its own, so that a cogroup can tell both sides apart

    def meet(anchors: DataFrame, compare) -> DataFrame:
        spread = anchors.select("*", group.alias("group"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
        schema = pa.schema([("anchor", pa.int64()), ("place", pa.int32()), ("vec_id", pa.int64()), ("row", pa.int64()), ("score", pa.int64())])

        def run(anchors: pa.Table, others: pa.Table) -> pa.Table:
            return compare(anchors, others) if anchors.num_rows and others.num_rows else schema.empty_table()

        return spread.groupBy("group", "part").cogroup(dealt.groupBy("group", "part")).applyInArrow(run, "anchor long, place int, vec_id long, row long, score long")

    def near(anchors: pa.Table, others: pa.Table) -> pa.Table:
        cell = _Cell(anchors, others, width, primes)
        own = anchors.column("row").to_numpy()
        for at, scores, same in cell.steps():
            scores[~same | (own[at, None] == cell.places)] = NONE
            for row, column, score in _take_best(scores, positives):
                cell.found.append((row + at.start, np.zeros(len(row), np.int32), column, score))
        return cell.table()

    def best(found: DataFrame, keys: list[str], count: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("vec_id"), "row")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    chosen = best(meet(rows.where("anchor"), near), ["anchor"], positives)
    listed = chosen.groupBy(F.col("anchor").alias("of")).agg(F.sort_array(F.collect_list(F.struct("rank", "score", "vec_id"))).alias("positives"))
    anchors = freeze(rows.join(listed, F.col("row") == F.col("of")).drop("of", "anchor"))

    def hard(anchors: pa.Table, others: pa.Table) -> pa.Table:
        cell = _Cell(anchors, others, width, primes)
        limits = np.full((anchors.num_rows, positives), NONE)
        for i, scores in enumerate(anchors.column("scores").to_pylist()):
            limits[i, : len(scores)] = scores
        for at, scores, same in cell.steps():
            scores[same] = NONE
            for k in range(positives):
                score = limits[at, k]
                there = score > NONE
                low, high = np.where(there, -(-score * least_percent // 100), 1), np.where(there, score * most_percent // 100, 0)
                within = np.where((scores >= low[:, None]) & (scores <= high[:, None]), scores, NONE)
                for row, column, found in _take_best(within, negatives):
                    cell.found.append((row + at.start, np.full(len(row), k, np.int32), column, found))
        return cell.table()

    asked = anchors.select("row", "label", "v", F.col("positives.score").alias("scores"))
    mined = best(meet(asked, hard), ["anchor", "place"], negatives)
    about = anchors.select(F.col("row").alias("of"), F.col("vec_id").alias("anchor_id"), "positives")
    positive = F.get("positives", F.col("place"))
    return mined.join(about, F.col("anchor") == F.col("of")).select(
        "anchor_id",
        positive["vec_id"].alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
