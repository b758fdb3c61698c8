"""Stream export files into the loan table and keep quarter totals current.

Export files land in a folder in batch order.  A streaming query picks them up
micro-batch by micro-batch.  Each micro-batch keeps, per loan, its first line
(lowest batch_id, then line_no), drops loans that an earlier micro-batch
already appended (an anti join on the loan ids of earlier epochs; the loan
table is laid out by ranges of ids and only the ranges that the micro-batch
touches are read), appends the rest to the loan table and writes the quarter totals of exactly
those new loans.  Both writes go to a folder named after the micro-batch's epoch and
overwrite it, so a micro-batch that is replayed after a failure rewrites the
same rows instead of adding them twice; the query's checkpoint records which
files each epoch consumed, so a restart continues where the last run stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstar.operators.dedup import first_per_key
from loanstar.operators.model import parse_issue_month
from loanstar.sources.tables import LOAN_EXPORT, columns_of

LOANS = "loans"
QUARTERS = "quarter_deltas"
# Width of the id ranges that the loan table is laid out by.
IDS_PER_RANGE = 1_000_000
LOAN_LAYOUT = LOAN_EXPORT + ", epoch bigint, id_range bigint"


def quarter_label(issue_d: F.Column | str = "issue_d") -> F.Column:
    """'YYYYQn' of an issue month written 'Mon-YYYY'; NULL if unparsable."""
    month = parse_issue_month(issue_d)
    return F.when(month.isNotNull(), F.concat(F.year(month).cast("string"), F.lit("Q"), F.quarter(month).cast("string")))


def _epoch_path(root: str, table: str, epoch: int) -> str:
    return os.path.join(root, table, f"epoch={epoch}")


def _prepare(spark: SparkSession, root: str) -> None:
    """Create both tables, empty, so the first micro-batch can read them."""
    empty = spark.createDataFrame([], LOAN_LAYOUT)
    empty.write.mode("ignore").partitionBy("epoch", "id_range").parquet(os.path.join(root, LOANS))
    totals = spark.createDataFrame([], "quarter_label string, loan_count bigint, total_originated decimal(38,2), total_payments decimal(38,2)")
    totals.write.mode("ignore").parquet(_epoch_path(root, QUARTERS, -1))


def earlier_loans(spark: SparkSession, root: str, batch: DataFrame, epoch: int) -> DataFrame:
    """Ids of loans from before ``epoch`` in the id ranges of ``batch`` (which has ``id_range``).

    The ranges are whole folders, so no other part of the loan table is read.
    Their list is short: one entry per million ids.
    """
    ranges = [r["id_range"] for r in batch.select("id_range").where("id_range IS NOT NULL").distinct().collect()]
    loans = spark.read.schema(LOAN_LAYOUT).parquet(os.path.join(root, LOANS))
    return loans.where((F.col("epoch") < epoch) & F.col("id_range").isin(ranges)).select("loan_id")


def _process(root: str, ids_per_range: int = IDS_PER_RANGE):
    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        first = first_per_key(batch, ["loan_id"], ["batch_id", "line_no"])
        first = first.withColumn("id_range", F.floor(F.col("loan_id") / ids_per_range).cast("bigint")).persist()
        new = first.join(earlier_loans(spark, root, first, epoch), "loan_id", "left_anti").select(*first.columns)
        path = _epoch_path(root, LOANS, epoch)
        new.hint("rebalance", F.col("id_range")).write.mode("overwrite").partitionBy("id_range").parquet(path)
        first.unpersist()
        added = spark.read.schema(LOAN_EXPORT).parquet(path)
        deltas = (
            added.withColumn("quarter_label", quarter_label("issue_d"))
            .where(F.col("quarter_label").isNotNull())
            .groupBy("quarter_label")
            .agg(
                F.count(F.lit(1)).alias("loan_count"),
                F.sum("loan_amnt").cast("decimal(38,2)").alias("total_originated"),
                F.sum("total_pymnt").cast("decimal(38,2)").alias("total_payments"),
            )
        )
        deltas.write.mode("overwrite").parquet(_epoch_path(root, QUARTERS, epoch))

    return handle


def ingest_export_files(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
):
    """Start the ingestion stream from ``landing`` into tables under ``root``.

    Processes every file present when it starts (``availableNow``) and then
    stops; call again later to pick up files that arrived since.  Returns the
    started query; wait with ``awaitTermination()``.
    """
    _prepare(spark, root)
    reader = spark.readStream.schema(LOAN_EXPORT).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = reader.parquet(landing)
    return (
        source.writeStream.foreachBatch(_process(root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def loan_table(spark: SparkSession, root: str) -> DataFrame:
    """The ingested loans: one row per loan_id with the export's columns."""
    columns = [name for name, _ in columns_of(LOAN_EXPORT)]
    return spark.read.schema(LOAN_LAYOUT).parquet(os.path.join(root, LOANS)).select(*columns)


def quarter_totals(spark: SparkSession, root: str) -> DataFrame:
    """Current per-quarter totals: the sum of every epoch's increments."""
    return (
        spark.read.parquet(os.path.join(root, QUARTERS))
        .groupBy("quarter_label")
        .agg(
            F.sum("loan_count").cast("bigint").alias("loan_count"),
            F.sum("total_originated").cast("decimal(38,2)").alias("total_originated"),
            F.sum("total_payments").cast("decimal(38,2)").alias("total_payments"),
        )
    )


def main() -> None:
    """``python -m loanstar.streaming.ingest LANDING ROOT CHECKPOINT``: ingest the files that have landed."""
    import argparse

    from loanstar.session import get_session

    parser = argparse.ArgumentParser(description="Ingest landed export files into the loan table and quarter totals.")
    parser.add_argument("landing", help="folder the export files land in")
    parser.add_argument("root", help="folder of the loan table and the quarter increments")
    parser.add_argument("checkpoint", help="the stream's checkpoint folder (keep it between runs)")
    parser.add_argument("--max-files", type=int, default=None, help="files per micro-batch")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args()
    spark = get_session(args.master)
    ingest_export_files(spark, args.landing, args.root, args.checkpoint, args.max_files).awaitTermination()
    quarter_totals(spark, args.root).orderBy("quarter_label").show(100, truncate=False)


if __name__ == "__main__":
    main()
