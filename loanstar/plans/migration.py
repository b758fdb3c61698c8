"""How loans move between statuses from one export to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanstar.functions.metrics import count_pct, out
from loanstar.operators.history import with_neighbour

LINE = ("batch_id", "line_no")


def status_lines(export: DataFrame, statuses: DataFrame) -> DataFrame:
    """Distinct export lines with the status spelled as in the status dimension where it is one of these."""
    lines = export.select("loan_id", *LINE, "exported_at", F.trim("loan_status").alias("stated"), "total_pymnt").dropDuplicates(["loan_id", *LINE])
    labels = statuses.select(F.lower("loan_status").alias("_folded"), "loan_status").dropDuplicates(["_folded"])
    spelled = lines.join(labels, F.lower("stated") == F.col("_folded"), "left")
    return spelled.select("loan_id", *LINE, "exported_at", F.coalesce("loan_status", "stated").alias("status"), "total_pymnt")


def status_moves(lines: DataFrame) -> DataFrame:
    """Each line with ``before``, the loan's previous line (status and payments); NULL on its first."""
    return with_neighbour(lines, "loan_id", LINE, "before", ("status", "total_pymnt"))


def status_migration(moves: DataFrame) -> DataFrame:
    """Moves from status to status, their share of all moves from it, and the payments made in between."""
    paid = F.col("total_pymnt") - F.col("before.total_pymnt")
    counted = (
        moves.where(F.col("before").isNotNull())
        .groupBy(F.col("before.status").alias("from_status"), F.col("status").alias("to_status"))
        .agg(F.count(F.lit(1)).alias("moves"), out(F.sum(paid), 2).alias("payments_between"))
    )
    leaving = F.sum("moves").over(Window.partitionBy("from_status"))  # over pairs of statuses, not loans
    return counted.select("from_status", "to_status", "moves", count_pct(F.col("moves"), leaving, 2).alias("pct_of_from"), "payments_between").orderBy(
        "from_status", "to_status"
    )


def status_history(moves: DataFrame) -> DataFrame:
    """Each loan's statuses in turn: when a status was first exported, and when the next one was (NULL while it lasts)."""
    changed = moves.where(F.col("before").isNull() | (F.col("before.status") != F.col("status")))
    turns = with_neighbour(changed.select("loan_id", *LINE, "status", "exported_at"), "loan_id", LINE, "next", ("exported_at",), following=True)
    return turns.select("loan_id", "status", F.col("exported_at").alias("started_at"), F.col("next.exported_at").alias("ended_at"))
