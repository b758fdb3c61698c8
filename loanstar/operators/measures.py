"""Filter-aware BI measures.

A measure is evaluated per visual cell: the rows left by the page slicers and
the cell's grouping values.  Some measures change that filter context first:

* ``replace``   -- a filter on a column that replaces any slicer or grouping on
                   that column (CALCULATE with a column filter)
* ``remove``    -- drop slicer and grouping on the listed columns (ALL(column))
* ``all_rows``  -- drop every slicer and grouping (ALL(table))
* ``keep_only`` -- keep slicer and grouping on one column only (ALLEXCEPT)
* ``ungroup``   -- drop the grouping on a column but keep its slicer (ALLSELECTED)

:func:`evaluate` runs one grouped aggregate per distinct filter context the
requested measures need, joins those small results back to the cells on the
grouping columns they keep, and computes ratios and labels as plain columns.
Ratios are unrounded fractions, 0 when the divisor is 0 or missing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanstar.functions.formats import millions_label, percent_label
from loanstar.functions.labels import EM_DASH, INCOME_BANDS, label_rank
from loanstar.functions.metrics import count_pct, fraction
from loanstar.operators.quantiles import exact_median
from loanstar.session import work_dir

HOMEOWNER_LABELS = ("Own", "Mortgage")
QUARTER = "issue_quarter"


@dataclass(frozen=True)
class Context:
    """How a measure modifies the cell's filter context."""

    replace: tuple[tuple[str, tuple], ...] = ()
    remove: tuple[str, ...] = ()
    all_rows: bool = False
    keep_only: str | None = None
    ungroup: tuple[str, ...] = ()

    def slicers(self, slicers: Mapping[str, Sequence]) -> dict[str, Sequence]:
        if self.all_rows:
            return {}
        if self.keep_only is not None:
            return {c: v for c, v in slicers.items() if c == self.keep_only}
        dropped = {c for c, _ in self.replace} | set(self.remove)
        return {c: v for c, v in slicers.items() if c not in dropped}

    def groups(self, by: Sequence[str]) -> tuple[str, ...]:
        if self.all_rows:
            return ()
        if self.keep_only is not None:
            return tuple(c for c in by if c == self.keep_only)
        dropped = {c for c, _ in self.replace} | set(self.remove) | set(self.ungroup)
        return tuple(c for c in by if c not in dropped)

    def filters(self) -> list[Column]:
        return [F.col(c).isin(*values) for c, values in self.replace]


CELL = Context()
AT_RISK = Context(replace=(("is_risk", (1,)),))
GOOD = Context(replace=(("is_risk", (0,)),))


@dataclass(frozen=True)
class Base:
    """An aggregate evaluated under a (possibly modified) filter context.

    ``how`` is ``count``, ``sum`` or ``avg`` of ``column`` (``None`` for a
    count of rows) or ``median``, which is computed by distributed selection
    rather than as an aggregate buffer.
    """

    name: str
    agg: Callable[[], Column]
    context: Context = CELL
    how: str | None = None
    column: str | None = None

    def conditional(self, condition: Column) -> Column:
        """The same aggregate over only the rows meeting ``condition``."""
        if self.how == "count":
            return F.count_if(condition)
        value = F.when(condition, F.col(self.column))
        if self.how == "sum":
            return F.sum(value)
        return F.try_divide(F.sum(value), F.count(value))

    @property
    def additive(self) -> bool:
        return self.how in ("count", "sum")


@dataclass(frozen=True)
class Derived:
    """A measure computed from other measures of the same cell."""

    name: str
    needs: tuple[str, ...]
    expr: Callable[[], Column]
    kind: str = "double"


def _avg(c: str) -> Callable[[], Column]:
    return lambda: F.try_divide(F.sum(c), F.count(c))


def _sum(c: str) -> Callable[[], Column]:
    return lambda: F.sum(c)


def _count() -> Column:
    return F.count(F.lit(1))


def _single(c: str) -> Callable[[], Column]:
    """The only visible value of a column, else NULL (SELECTEDVALUE)."""
    return lambda: F.when(F.min(c) == F.max(c), F.min(c))


def _fraction(a: str, b: str) -> Column:
    return fraction(F.col(a), F.col(b))


def _dbl(c: str) -> Column:
    return F.col(c).cast("double")


def _n0(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def _count_base(name: str, context: Context = CELL) -> Base:
    return Base(name, _count, context, "count")


def _sum_base(name: str, column: str, context: Context = CELL) -> Base:
    return Base(name, _sum(column), context, "sum", column)


def _avg_base(name: str, column: str, context: Context = CELL) -> Base:
    return Base(name, _avg(column), context, "avg", column)


BASES = [
    _count_base("_loans"),
    _count_base("_at_risk", AT_RISK),
    _count_base("_good", GOOD),
    _sum_base("_originated", "loan_amnt"),
    _avg_base("_avg_loan", "loan_amnt"),
    _avg_base("_avg_rate", "int_rate"),
    _avg_base("_avg_dti", "dti"),
    _sum_base("_payments", "total_pymnt"),
    _sum_base("_interest", "total_rec_int"),
    _sum_base("_principal", "total_rec_prncp"),
    _sum_base("_outstanding", "out_prncp"),
    _sum_base("_recoveries", "recoveries"),
    _sum_base("_fees", "collection_recovery_fee"),
    _avg_base("_avg_progress", "repayment_progress_pct"),
    _avg_base("_avg_rate_at_risk", "int_rate", AT_RISK),
    _avg_base("_avg_rate_current", "int_rate", GOOD),
    _avg_base("_avg_income", "annual_inc_capped"),
    Base("_median_income", lambda: F.lit(None), CELL, "median", "annual_inc_capped"),
    _avg_base("_avg_lti", "loan_to_income_pct"),
    _count_base("_homeowners", Context(replace=(("home_ownership", HOMEOWNER_LABELS),))),
    _count_base("_portfolio", Context(all_rows=True)),
    _count_base("_status_visible", Context(ungroup=("loan_status",))),
    _sum_base("_at_risk_value", "loan_amnt", AT_RISK),
    _sum_base("_at_risk_recoveries", "recoveries", AT_RISK),
    _sum_base("_interest_all_grades", "total_rec_int", Context(remove=("grade",))),
    _sum_base("_payments_quarter", "total_pymnt", Context(keep_only=QUARTER)),
    Base("_grade", _single("grade")),
    Base("_ownership", _single("home_ownership")),
    Base("_term", _single("term_label")),
    Base("_income_band", _single("income_band")),
    Base("_tenure", _single("emp_length_num")),
]
BASE_BY_NAME = {b.name: b for b in BASES}


def _rate_pct() -> Column:
    """At-risk percentage for labels; 0 when no loan is visible."""
    return F.coalesce(count_pct(F.col("_at_risk"), F.col("_loans"), 1), F.lit(0))


def _risk_flag() -> Column:
    rate = _fraction("_at_risk", "_loans")
    return F.when(rate > 0.10, "High Risk").when(rate > 0.05, "Moderate").otherwise("Low Risk")


def _spread() -> Column:
    r, c = F.col("_avg_rate_at_risk"), F.col("_avg_rate_current")
    return F.when(r.isNull() & c.isNull(), F.lit(None)).otherwise(
        F.coalesce(r, F.lit(0)) - F.coalesce(c, F.lit(0))
    ).cast("double")


def _homeowner_share() -> Column:
    return _fraction("_homeowners", "_loans")


def _title(prefix: str, value: str, default: str) -> Column:
    return F.concat(F.lit(f"{prefix} {EM_DASH} "), F.coalesce(F.col(value), F.lit(default)))


# Every measure of the report layer, by name.
DERIVED = [
    Derived("total_loans", ("_loans",), lambda: _n0("_loans"), "bigint"),
    Derived("at_risk_loans", ("_at_risk",), lambda: _n0("_at_risk"), "bigint"),
    Derived("good_standing_loans", ("_good",), lambda: _n0("_good"), "bigint"),
    Derived("at_risk_rate", ("_at_risk", "_loans"), lambda: _fraction("_at_risk", "_loans")),
    Derived("total_originated", ("_originated",), lambda: _dbl("_originated")),
    Derived("avg_loan_amount", ("_avg_loan",), lambda: _dbl("_avg_loan")),
    Derived("avg_interest_rate", ("_avg_rate",), lambda: _dbl("_avg_rate")),
    Derived("avg_dti", ("_avg_dti",), lambda: _dbl("_avg_dti")),
    Derived("total_payments_received", ("_payments",), lambda: _dbl("_payments")),
    Derived("total_interest_earned", ("_interest",), lambda: _dbl("_interest")),
    Derived("total_principal_received", ("_principal",), lambda: _dbl("_principal")),
    Derived("total_outstanding_principal", ("_outstanding",), lambda: _dbl("_outstanding")),
    Derived("total_recoveries", ("_recoveries",), lambda: _dbl("_recoveries")),
    Derived("total_collection_fees", ("_fees",), lambda: _dbl("_fees")),
    Derived("avg_repayment_progress", ("_avg_progress",), lambda: _dbl("_avg_progress")),
    Derived("at_risk_rate_by_grade", ("_at_risk", "_loans"), lambda: _fraction("_at_risk", "_loans")),
    Derived("risk_flag", ("_at_risk", "_loans"), _risk_flag, "string"),
    Derived("status_share", ("_loans", "_status_visible"), lambda: _fraction("_loans", "_status_visible")),
    Derived("avg_rate_at_risk", ("_avg_rate_at_risk",), lambda: _dbl("_avg_rate_at_risk")),
    Derived("avg_rate_current", ("_avg_rate_current",), lambda: _dbl("_avg_rate_current")),
    Derived("rate_spread", ("_avg_rate_at_risk", "_avg_rate_current"), _spread),
    Derived(
        "grade_card",
        ("_at_risk", "_loans", "_grade"),
        lambda: F.concat(
            percent_label(_rate_pct()),
            F.lit("  "),
            F.when(F.col("_grade").isNotNull(), F.concat(F.lit("("), F.col("_grade"), F.lit(" grade)"))).otherwise(
                F.lit("(all grades)")
            ),
        ),
        "string",
    ),
    Derived(
        "risk_tooltip",
        ("_at_risk", "_loans"),
        lambda: F.concat(
            F.lit("At-risk: "), _n0("_at_risk").cast("string"), F.lit(" loans ("), percent_label(_rate_pct()), F.lit(")")
        ),
        "string",
    ),
    Derived("total_borrowers", ("_loans",), lambda: _n0("_loans"), "bigint"),
    Derived("avg_annual_income", ("_avg_income",), lambda: _dbl("_avg_income")),
    Derived("median_annual_income", ("_median_income",), lambda: _dbl("_median_income")),
    Derived("avg_loan_to_income", ("_avg_lti",), lambda: _dbl("_avg_lti")),
    Derived("homeowner_share", ("_homeowners", "_loans"), _homeowner_share),
    Derived("renter_share", ("_homeowners", "_loans"), lambda: F.lit(1.0) - _homeowner_share()),
    Derived("borrower_share", ("_loans", "_portfolio"), lambda: _fraction("_loans", "_portfolio")),
    Derived("income_band_rank", ("_income_band",), lambda: label_rank("_income_band", INCOME_BANDS, 0), "int"),
    Derived("tenure_years", ("_tenure",), lambda: F.col("_tenure"), "int"),
    Derived(
        "borrower_tooltip",
        ("_loans", "_portfolio"),
        lambda: F.concat(
            _n0("_loans").cast("string"),
            F.lit(" borrowers ("),
            percent_label(F.coalesce(count_pct(F.col("_loans"), F.col("_portfolio"), 1), F.lit(0))),
            F.lit(" of portfolio)"),
        ),
        "string",
    ),
    Derived("principal_recovery_rate", ("_principal", "_originated"), lambda: _fraction("_principal", "_originated")),
    Derived("net_yield", ("_interest", "_originated"), lambda: _fraction("_interest", "_originated")),
    Derived("at_risk_value", ("_at_risk_value",), lambda: _dbl("_at_risk_value")),
    Derived(
        "at_risk_recovery_rate", ("_at_risk_recoveries", "_at_risk_value"), lambda: _fraction("_at_risk_recoveries", "_at_risk_value")
    ),
    Derived("interest_share", ("_interest", "_interest_all_grades"), lambda: _fraction("_interest", "_interest_all_grades")),
    Derived(
        "payments_qoq_change",
        ("_payments_quarter", "_prior_payments"),
        lambda: (F.coalesce(F.col("_payments_quarter"), F.lit(0)) - F.coalesce(F.col("_prior_payments"), F.lit(0))).cast("double"),
    ),
    Derived("portfolio_repayment_progress", ("_avg_progress",), lambda: _dbl("_avg_progress")),
    Derived(
        "originated_label", ("_originated",), lambda: millions_label(F.coalesce(F.col("_originated"), F.lit(0)), 1, "originated"), "string"
    ),
    Derived("interest_label", ("_interest",), lambda: millions_label(F.coalesce(F.col("_interest"), F.lit(0)), 2, "earned"), "string"),
    Derived(
        "outstanding_label",
        ("_outstanding",),
        lambda: millions_label(F.coalesce(F.col("_outstanding"), F.lit(0)), 1, "outstanding"),
        "string",
    ),
    Derived("risk_title", ("_grade",), lambda: _title("Risk Analysis", "_grade", "All Grades"), "string"),
    Derived("borrower_title", ("_ownership",), lambda: _title("Borrower Profile", "_ownership", "All Borrowers"), "string"),
    Derived("repayment_title", ("_term",), lambda: _title("Repayment & Financial", "_term", "All Terms"), "string"),
]
MEASURES = {d.name: d for d in DERIVED}


def _placement(base: Base, by: Sequence[str], slicers: Mapping[str, Sequence]) -> str:
    """Where a base aggregate is computed.

    ``cell``        -- in the cells' own aggregate
    ``conditional`` -- in the cells' aggregate as a conditional aggregate: the
                       context only adds filters on columns neither sliced nor grouped
    ``window``      -- an additive aggregate whose context keeps every slicer and
                       only drops grouping columns: a sum over the aggregated cells
    ``separate``    -- its own aggregate over the detail, joined back to the cells
    ``median``      -- an exact median per cell, joined back to the cells
    """
    c = base.context
    if base.how == "median":
        return "median"
    if c == CELL:
        return "cell"
    replaced = {col for col, _ in c.replace}
    if c.replace and not (c.remove or c.ungroup or c.all_rows or c.keep_only):
        if not replaced & (set(by) | set(slicers)):
            return "conditional"
        return "separate"
    if not c.replace and base.additive and c.slicers(slicers) == dict(slicers):
        return "window"
    return "separate"


def _apply_slicers(df: DataFrame, slicers: Mapping[str, Sequence]) -> DataFrame:
    for column, values in slicers.items():
        df = df.where(F.col(column).isin(*values))
    return df


def _join_back(cells: DataFrame, part: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Attach a context's aggregate to the cells on the grouping columns it kept.

    Without keys the part is a global aggregate of at most one row, which is
    broadcast and attached to every cell.
    """
    if not keys:
        one = F.lit(1).alias("_one")
        return cells.select("*", one).join(F.broadcast(part.select("*", one)), "_one", "left").drop("_one")
    renamed = part.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *[c for c in part.columns if c not in keys])
    cond = None
    for k in keys:
        eq = cells[k].eqNullSafe(renamed[f"_k_{k}"])
        cond = eq if cond is None else cond & eq
    return cells.join(renamed, cond, "left").drop(*[f"_k_{k}" for k in keys])


def _prior_payments(detail: DataFrame, cells: DataFrame, by: Sequence[str], slicers: Mapping[str, Sequence]) -> DataFrame:
    """Payments of the previous quarter present, under the cell's other filters.

    The previous quarter is looked up among all quarters of the table (a
    quarter with no loans is skipped, not counted as zero).  The lag runs over
    the distinct quarter labels only.
    """
    quarters = detail.select(QUARTER).where(F.col(QUARTER).isNotNull()).distinct()
    previous = quarters.withColumn("_prev_q", F.lag(QUARTER).over(Window.orderBy(QUARTER))).withColumnRenamed(QUARTER, "_cell_q")
    others = [c for c in by if c != QUARTER]
    kept = {c: v for c, v in slicers.items() if c != QUARTER}
    payments = (
        _apply_slicers(detail, kept)
        .groupBy(*others, QUARTER)
        .agg(F.sum("total_pymnt").alias("_prior_payments"))
        .withColumnRenamed(QUARTER, "_prev_q")
    )
    cells = cells.join(previous, cells["_cell_q"].eqNullSafe(previous["_cell_q"]), "left").drop(previous["_cell_q"])
    return _join_back(cells, payments, [*others, "_prev_q"]) if others else cells.join(payments, "_prev_q", "left")


def evaluate(
    detail: DataFrame,
    names: Iterable[str],
    by: Sequence[str] = (),
    slicers: Mapping[str, Sequence] | None = None,
) -> DataFrame:
    """Evaluate measures per cell of ``by`` under ``slicers`` (column -> allowed values).

    Returns one row per cell visible under the slicers, with the ``by`` columns
    followed by one column per measure.
    """
    names = list(names)
    unknown = [n for n in names if n not in MEASURES]
    if unknown:
        raise KeyError(f"unknown measures: {unknown}")
    by = tuple(by)
    slicers = {c: tuple(v) for c, v in (slicers or {}).items() if v}
    needed = sorted({dep for n in names for dep in MEASURES[n].needs})
    bases = [BASE_BY_NAME[d] for d in needed if d in BASE_BY_NAME]
    if "_prior_payments" in needed and "_payments_quarter" not in needed:
        bases.append(BASE_BY_NAME["_payments_quarter"])

    visible = _apply_slicers(detail, slicers)
    cell_aggs = []
    from_cells: list[tuple[Base, tuple[str, ...]]] = []
    separate: dict[Context, list[Base]] = {}
    medians: list[Base] = []
    for b in bases:
        plan = _placement(b, by, slicers)
        if plan == "cell":
            cell_aggs.append(b.agg().alias(b.name))
        elif plan == "conditional":
            condition = reduce(lambda x, y: x & y, b.context.filters())
            cell_aggs.append(b.conditional(condition).alias(b.name))
        elif plan == "window":
            cell_aggs.append(b.agg().alias(f"_cell{b.name}"))
            from_cells.append((b, b.context.groups(by)))
        elif plan == "median":
            medians.append(b)
        else:
            separate.setdefault(b.context, []).append(b)
    if "_prior_payments" in needed:
        cell_aggs.append(F.max(QUARTER).alias("_cell_q"))
    cells = visible.groupBy(*by).agg(*(cell_aggs or [F.count(F.lit(1)).alias("_rows")]))

    # additive measures over fewer grouping columns: sums over the aggregated cells
    for b, keys in from_cells:
        cells = cells.withColumn(b.name, F.sum(f"_cell{b.name}").over(Window.partitionBy(*keys))).drop(f"_cell{b.name}")

    for b in medians:
        cells = _join_back(cells, exact_median(visible, by, b.column, b.name), by)
    for context, members in separate.items():
        rows = _apply_slicers(detail, context.slicers(slicers))
        for f in context.filters():
            rows = rows.where(f)
        keys = context.groups(by)
        part = rows.groupBy(*keys).agg(*[m.agg().alias(m.name) for m in members])
        cells = _join_back(cells, part, keys)

    if "_prior_payments" in needed and by == (QUARTER,) and not slicers:
        # the cells are all quarters present; one without a label has no previous
        present = Window.partitionBy(F.col(QUARTER).isNull()).orderBy(QUARTER)
        cells = cells.withColumn("_prior_payments", F.lag("_payments_quarter").over(present))
    elif "_prior_payments" in needed:
        cells = _prior_payments(detail, cells, by, slicers)
    return cells.select(*by, *[MEASURES[n].expr().cast(MEASURES[n].kind).alias(n) for n in names])


def evaluate_visuals(
    detail: DataFrame,
    visuals: Mapping[str, tuple[Sequence[str], Sequence[str]]],
    slicers: Mapping[str, Sequence] | None = None,
) -> dict[str, DataFrame]:
    """Evaluate several visuals of one page: ``{name: (measures, by)}`` under shared slicers.

    Visuals whose measures all come from the cells' own aggregate are answered
    by one ``GROUPING SETS`` aggregate over the union of their grouping
    columns: the detail is read and shuffled once for all of them, and each
    visual takes its grouping set's rows.  That aggregate holds only a few
    rows per visual; it is computed here, once, and checkpointed to the shared
    checkpoint folder so every visual reads the same result (otherwise each
    visual's column pruning would give Spark a different plan to run).  The
    other visuals are evaluated one by one.
    """
    slicers = {c: tuple(v) for c, v in (slicers or {}).items() if v}
    single, out = {}, {}
    for name, (names, by) in visuals.items():
        needed = {dep for n in names for dep in MEASURES[n].needs}
        bases = [BASE_BY_NAME[d] for d in needed if d in BASE_BY_NAME]
        fits = "_prior_payments" not in needed and all(_placement(b, by, slicers) in ("cell", "conditional") for b in bases)
        if fits:
            single[name] = (list(names), tuple(by), bases)
        else:
            out[name] = evaluate(detail, names, by, slicers)
    if not single:
        return out
    columns = sorted({c for _, by, _ in single.values() for c in by})
    aggs, seen = [], set()
    for _, by, bases in single.values():
        for b in bases:
            key = (b.name, _placement(b, by, slicers))
            if key in seen:
                continue
            seen.add(key)
            if key[1] == "cell":
                aggs.append(b.agg().alias(b.name))
            else:
                aggs.append(b.conditional(reduce(lambda x, y: x & y, b.context.filters())).alias(b.name))
    sets = [[F.col(c) for c in by] for by in dict.fromkeys(by for _, by, _ in single.values())]
    visible = _apply_slicers(detail, slicers)
    if columns:
        table = visible.groupingSets(sets, *columns).agg(*aggs, F.grouping_id().alias("_set"))
    else:
        table = visible.agg(*aggs, F.lit(0).alias("_set"))
    if len(single) > 1:
        work_dir(detail.sparkSession)
        table = table.checkpoint()
    for name, (names, by, _) in single.items():
        # grouping_id has a 1 bit for each column the set leaves out, first column highest
        set_id = sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in by)
        rows = table.where(F.col("_set") == set_id)
        out[name] = rows.select(*by, *[MEASURES[n].expr().cast(MEASURES[n].kind).alias(n) for n in names])
    return {name: out[name] for name in visuals}
