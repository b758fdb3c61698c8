"""Plan shape: dimensions are broadcast, the fact is shuffled once, scans are pruned,
no Python runs per row, and windows without a partition key see only aggregated rows."""

import contextlib
import io

from loanstar import jobs


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_report_plan(spark, sf001):
    text = plan(jobs.risk_by_grade(spark, sf001))
    tree = text.split("\n\n")[0]
    assert tree.count("BroadcastHashJoin") == 2
    shuffles = tree.count("Exchange") - tree.count("BroadcastExchange")
    assert shuffles == 3  # by loan_id for the first line, by grade for the report, by range for its sort
    assert "SortMergeJoin" not in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert "ReadSchema: struct<loan_id:bigint,grade_key:bigint,status_key:bigint,loan_amnt:decimal(10,2),int_rate:decimal(5,2),dti:decimal(6,2),line_no:bigint>" in text


def test_dashboard_parameter_reaches_the_dimension_scan(spark, sf001):
    from loanstar.plans import dashboards
    from loanstar.star import Star

    text = plan(dashboards.risk_dash_by_grade(Star.read(spark, sf001), "E"))
    details = text.split("\n\n")
    grade_filter = [d for d in details if d.lstrip().startswith("(") and "Filter" in d.split("\n")[0] and "upper(grade" in d]
    assert len(grade_filter) == 1
    # the filter sits on the dimension side, before the broadcast join
    assert "Input [3]: [grade_key" in grade_filter[0]


def test_shares_use_windows_on_aggregates_only(spark, sf001):
    text = plan(jobs.status_breakdown(spark, sf001))
    tree = text.split("\n\n")[0]
    below = tree[tree.index("Window") :]
    # the window's input is the final aggregate of a few status rows
    assert below.index("HashAggregate") < below.index("BroadcastHashJoin")


def scans(df) -> int:
    return plan(df).split("\n\n")[0].count("Scan parquet")


def test_small_dimensions_are_broadcast_without_hints(spark, sf001):
    tree = plan(jobs.loan_detail(spark, sf001)).split("\n\n")[0]
    assert tree.count("BroadcastHashJoin") == 5 and "SortMergeJoin" not in tree


def test_titles_and_quarter_changes_read_the_fact_once(spark, sf001):
    assert scans(jobs.page_titles(spark, sf001, "A", "Own", "36 months")) <= 6  # the fact and its dimensions
    tree = plan(jobs.measure_payments_qoq(spark, sf001))
    assert tree.count("loan_facts.parquet") == 1
