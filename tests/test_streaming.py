"""Streaming ingestion survives stops: arrivals in several runs give the brute-force result."""

import datetime
import os
from decimal import Decimal

from loanstar.streaming.ingest import ingest_export_files, loan_table, quarter_totals
from loanstar.sources.tables import LOAN_EXPORT, columns_of

NAMES = [n for n, _ in columns_of(LOAN_EXPORT)]


def line(loan_id, batch_id, line_no, issue_d="Mar-2024", amount="1000.00", paid="10.00"):
    values = {n: None for n in NAMES}
    values.update(
        loan_id=loan_id, batch_id=batch_id, line_no=line_no, exported_at=datetime.datetime(2024, batch_id, 1),
        issue_d=issue_d, term=" 36 months", sub_grade="B3", loan_status="Current", int_rate=Decimal("10.00"),
        loan_amnt=Decimal(amount), total_pymnt=Decimal(paid),
    )
    return tuple(values[n] for n in NAMES)


def test_restarts_neither_lose_nor_repeat(spark, tmp_path):
    # made-up export files, three arrivals
    arrivals = [
        [line(1, 1, 2), line(2, 1, 3, issue_d="Jun-2024"), line(2, 1, 3, issue_d="Jun-2024")],
        [line(1, 2, 2, amount="9999.00"), line(3, 2, 2, issue_d=None), line(4, 2, 3, issue_d="jul-2024 ")],
        [line(2, 3, 2, paid="77.00"), line(5, 3, 2, issue_d="Aug-2024", amount="500.00", paid="5.00")],
    ]
    landing, out, ckpt = (str(tmp_path / p) for p in ("landing", "out", "ckpt"))
    for batch, rows in enumerate(arrivals, start=1):
        spark.createDataFrame(rows, LOAN_EXPORT).write.parquet(os.path.join(landing, f"batch_{batch}"))
        ingest_export_files(spark, landing, out, ckpt).awaitTermination()
    # a further restart with nothing new changes nothing
    ingest_export_files(spark, landing, out, ckpt).awaitTermination()

    loans = {r["loan_id"]: (r["batch_id"], r["loan_amnt"]) for r in loan_table(spark, out).collect()}
    assert loans == {1: (1, Decimal("1000.00")), 2: (1, Decimal("1000.00")), 3: (2, Decimal("1000.00")), 4: (2, Decimal("1000.00")), 5: (3, Decimal("500.00"))}
    totals = {r["quarter_label"]: (r["loan_count"], r["total_originated"], r["total_payments"]) for r in quarter_totals(spark, out).collect()}
    assert totals == {
        "2024Q1": (1, Decimal("1000.00"), Decimal("10.00")),
        "2024Q2": (1, Decimal("1000.00"), Decimal("10.00")),
        "2024Q3": (2, Decimal("1500.00"), Decimal("15.00")),
    }


def test_replayed_epoch_overwrites_its_own_rows(spark, tmp_path):
    from loanstar.streaming.ingest import _process

    out = str(tmp_path / "out")
    from loanstar.streaming.ingest import _prepare

    _prepare(spark, out)
    batch = spark.createDataFrame([line(1, 1, 2), line(2, 1, 3)], LOAN_EXPORT)
    handle = _process(out)
    handle(batch, 0)
    handle(batch, 0)
    assert loan_table(spark, out).count() == 2
    assert quarter_totals(spark, out).collect()[0]["loan_count"] == 2


def test_only_touched_id_ranges_of_earlier_loans_are_read(spark, tmp_path):
    from loanstar.streaming.ingest import _prepare, _process, earlier_loans

    out = str(tmp_path / "out")
    _prepare(spark, out)
    handle = _process(out, ids_per_range=10)
    handle(spark.createDataFrame([line(1, 1, 2), line(15, 1, 3), line(25, 1, 4)], LOAN_EXPORT), 0)
    # made-up second arrival: one loan again, one new loan, far apart
    handle(spark.createDataFrame([line(2, 2, 2), line(25, 2, 3)], LOAN_EXPORT), 1)
    assert sorted(r["loan_id"] for r in loan_table(spark, out).collect()) == [1, 2, 15, 25]
    touched = spark.createDataFrame([(0,), (2,)], "id_range bigint")
    assert sorted(r["loan_id"] for r in earlier_loans(spark, out, touched, 2).collect()) == [1, 2, 25]
