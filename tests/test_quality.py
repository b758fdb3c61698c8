"""Data-quality checks on a made-up dirty star: each planted problem is found once."""

from decimal import Decimal

from loanstar.operators import quality

from builders import fact_row, make_star


def dirty_star(spark):
    # made-up fact lines with planted problems
    rows = [
        fact_row(1, line_no=1),
        fact_row(1, line_no=5, status="Default"),  # later line of loan 1
        fact_row(2, line_no=2),
        fact_row(2, line_no=2),  # exact repeat
        fact_row(3, line_no=3, grade_key=36),  # orphan grade
        fact_row(4, line_no=4, loan_amnt=None),  # missing amount
        fact_row(6, line_no=6, term_label="60 months (extended)"),  # overlong label
        fact_row(7, line_no=7, emp_length="n/a", emp_length_num=None),
    ]
    return make_star(spark, rows)


def test_validate_star_reports_each_violation(spark):
    found = {(r["table_name"], r["check_name"], r["column_name"]): r["violations"] for r in quality.validate_star(dirty_star(spark)).collect()}
    assert found == {
        ("loan_facts", "duplicate_key", "loan_id"): 2,
        ("loan_facts", "orphan_key", "grade_key"): 1,
        ("loan_facts", "not_null", "loan_amnt"): 1,
        ("loan_facts", "too_long", "term_label"): 1,
    }


def test_quarantine_lists_every_reason(spark):
    star = dirty_star(spark)
    reasons = quality.quarantine_reasons(star)
    got = sorted((r["line_no"], r["reason"], r["loan_id"]) for r in reasons.collect())
    assert got == [(3, "orphan_key", 3), (4, "null_required", 4), (5, "duplicate_key", 1), (6, "too_long", 6)]
    clean = sorted(r["line_no"] for r in quality.clean_fact_lines(star, reasons).collect())
    assert clean == [1, 2, 7]


def test_unique_and_orphan_checks(spark):
    star = dirty_star(spark)
    dupes = {(r["table_name"], r["column_name"], r["key_value"]): r["row_count"] for r in quality.check_unique_keys(star).collect()}
    assert dupes == {("loan_facts", "loan_id", "1"): 2, ("loan_facts", "loan_id", "2"): 2}
    orphans = [(r["column_name"], r["orphan_key"], r["row_count"]) for r in quality.check_orphan_keys(star).collect()]
    assert orphans == [("grade_key", 36, 1)]


def test_required_null_counts_cover_every_required_column(spark):
    counts = {r["column_name"]: r["null_count"] for r in quality.check_required_nulls(dirty_star(spark).facts).collect()}
    assert len(counts) == 28 and counts["loan_amnt"] == 1
    assert sum(counts.values()) == 1
    assert "emp_length" not in counts


def test_load_star_is_a_repeatable_full_refresh(spark, tmp_path):
    from loanstar.sources.load import load_star

    star = dirty_star(spark)
    src = tmp_path / "src"
    star.facts.write.parquet(str(src / "loan_facts.parquet"))
    for name, dim in star.dims.items():
        dim.write.parquet(str(src / f"{name}.parquet"))
    out = str(tmp_path / "star")
    first = {r["table_name"]: (r["rows_read"], r["rows_loaded"], r["rows_skipped"]) for r in load_star(spark, str(src), out).counts.collect()}
    assert first["loan_facts"] == (8, 6, 2)
    assert first["dim_grade"] == (35, 35, 0)
    result = load_star(spark, str(src), out)
    loaded = {r["loan_id"]: r for r in spark.read.parquet(f"{out}/loan_facts.parquet").collect()}
    assert loaded[1]["status_key"] == 2 and loaded[7]["emp_length"] is None
    (sanity,) = result.sanity.collect()
    assert sanity["total_loans"] == 6 and sanity["total_originated"] == Decimal("50000")


def test_row_counts(spark):
    counts = {r["table_name"]: r["row_count"] for r in quality.row_counts(dirty_star(spark)).collect()}
    assert counts == {"loan_facts": 8, "dim_date": 24, "dim_grade": 35, "dim_purpose": 3, "dim_ownership": 3, "dim_status": 6}
