"""The book over time: as it stood at each month's end, and what is still due."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanstar.functions.metrics import count_pct, out
from loanstar.star import Star


def month_end_book(export: DataFrame) -> DataFrame:
    """Size, risk, balance and payments of the book at the end of each month, rebuilt from all exports.

    A loan stands as on its latest line so far.  Each month adds the changes of
    the loans that were exported in it, so loans aren't repeated for the months
    in which nothing was heard of them.
    """
    month = F.trunc("exported_at", "month").alias("month")
    risky = (F.lower(F.trim("loan_status")) != "current").cast("int")
    line = F.struct("batch_id", "line_no", risky.alias("risky"), *[F.coalesce(c, F.lit(0).cast("decimal(14,2)")).alias(c) for c in ("out_prncp", "total_pymnt")])
    latest = export.groupBy("loan_id", month).agg(F.max(line).alias("line"))
    months = Window.partitionBy("loan_id").orderBy("month")  # a row for each month in which the loan was exported
    states = latest.withColumn("state", F.max("line").over(months)).withColumn("before", F.lag("state").over(months))

    def change(column: str) -> F.Column:
        return F.sum(F.col(f"state.{column}") - F.coalesce(F.col(f"before.{column}"), F.lit(0)))

    changes = states.groupBy("month").agg(
        F.count_if(F.col("before").isNull()).alias("loans"),
        change("risky").alias("risky"),
        change("out_prncp").alias("outstanding"),
        change("total_pymnt").alias("paid"),
    )
    span = changes.agg(F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month"))).alias("month"))
    so_far = Window.orderBy("month")  # over months, not loans
    filled = span.join(changes, "month", "left").fillna(0)
    totals = filled.withColumns({f"all_{c}": F.sum(c).over(so_far) for c in ("loans", "risky", "outstanding", "paid")})
    return totals.orderBy("month").select(
        F.last_day("month").alias("month_end"),
        F.col("all_loans").cast("bigint").alias("loan_count"),
        count_pct(F.col("all_risky"), F.col("all_loans"), 2).alias("at_risk_pct"),
        out(F.col("all_outstanding"), 2).alias("outstanding_principal"),
        out(F.col("all_paid"), 2).alias("payments_to_date"),
        out(F.col("paid"), 2).alias("payments_in_month"),
    )


def forecast_repayments(star: Star, first_month: datetime.date | str | None = None) -> DataFrame:
    """Interest and principal due in each month from ``first_month`` on, at-risk loans apart.

    Each outstanding loan pays its instalment monthly until nothing is left, and
    whatever is left at the end of its term.  ``first_month`` is by default the
    month after the latest issue month.  Amounts are followed in whole cents.
    """
    if first_month is None:
        first = star.dims["dim_date"].agg(F.add_months(F.trunc(F.max("full_date"), "month"), 1)).scalar()
    else:
        first = F.trunc(F.lit(str(first_month)).cast("date"), "month")
    loans = star.join(star.fact(), "dim_date", "dim_status").where("out_prncp > 0 AND int_rate IS NOT NULL AND installment IS NOT NULL")
    end = F.trunc(F.add_months("full_date", F.col("term_months").cast("int")), "month")
    cents = {c: (F.col(c) * 100).cast("long").alias(c) for c in ("out_prncp", "installment", "int_rate")}
    loans = loans.withColumn("first", first).select(
        "is_risk", "first", *cents.values(), F.greatest(F.months_between(end, "first").cast("int") + 1, F.lit(1)).alias("payments")
    )

    def pay(state: F.Column, nth: F.Column) -> F.Column:
        balance = state["balance"]
        # A rate of 12.34 percent is 1234 here: balance x rate / 1200 percent, rounded half up.
        interest = F.floor((2 * balance * F.col("int_rate") + 120_000) / F.lit(240_000).cast("decimal(10,0)")).cast("long")
        principal = F.when(nth == F.col("payments"), balance).otherwise(F.least(F.col("installment") - interest, balance))
        due = F.struct(nth.alias("nth"), interest.alias("interest"), principal.alias("principal"))
        after = F.struct((balance - principal).alias("balance"), F.array_append(state["due"], due).alias("due"))
        return F.when(balance == 0, state).otherwise(after)

    start = F.struct(F.col("out_prncp").alias("balance"), F.array().cast("array<struct<nth:int,interest:bigint,principal:bigint>>").alias("due"))
    schedule = F.aggregate(F.sequence(F.lit(1), F.col("payments")), start, pay)["due"]
    return (
        loans.select("is_risk", "first", F.inline(schedule))
        .groupBy(F.add_months("first", F.col("nth") - 1).alias("due_month"), "is_risk")
        .agg(
            F.count(F.lit(1)).alias("paying_loans"),
            out(F.sum("interest").cast("decimal(38,2)") / 100, 2).alias("interest_due"),
            out(F.sum("principal").cast("decimal(38,2)") / 100, 2).alias("principal_due"),
        )
        .orderBy("due_month", "is_risk")
    )
