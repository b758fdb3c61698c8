"""Sources: CSV by header name, missing-value tokens, typed tables, detail export."""

from decimal import Decimal

import itertools
import random

import pytest
from pyspark.sql import functions as F

from loanstar.sources import load
from loanstar.sources.delimited import read_csv, write_csv
from loanstar.sources.load import create_tables, export_detail, insert_ignore, refresh_book
from loanstar.sources.publish import latest, versions
from loanstar.sources.tables import DIM_STATUS, read_csv_facts, read_csv_table, read_table, table_path

from builders import fact_row, make_star


def test_csv_binds_columns_by_header(spark, tmp_path):
    path = tmp_path / "dim_status.csv"
    # made-up file with reordered columns, an extra column and a bad number
    path.write_text("risk_label,loan_status,extra,status_key,is_risk\nAt Risk,Default,x,3,1\nGood Standing,Current,y,two,0\n")
    rows = read_csv_table(spark, str(path), DIM_STATUS).orderBy("loan_status").collect()
    assert [tuple(r) for r in rows] == [(None, "Current", 0, "Good Standing"), (3, "Default", 1, "At Risk")]


def test_create_tables_gives_empty_typed_tables(spark, tmp_path):
    names = create_tables(spark, "loanbook_test", str(tmp_path / "wh"))
    assert len(names) == 6
    facts = spark.table("loanbook_test.loan_facts")
    assert len(facts.columns) == 31 and facts.count() == 0
    assert dict(spark.table("loanbook_test.dim_status").dtypes)["is_risk"] == "smallint"
    row = make_star(spark, [fact_row(1)]).dims["dim_purpose"]
    row.write.insertInto("loanbook_test.dim_purpose")
    assert spark.table("loanbook_test.dim_purpose").count() == 3
    create_tables(spark, "loanbook_test", str(tmp_path / "wh"))
    assert spark.table("loanbook_test.dim_purpose").count() == 0


def test_insert_ignore_keeps_existing_rows(spark):
    existing = spark.createDataFrame([(1, 1, "old")], "loan_id bigint, line_no bigint, v string")
    incoming = spark.createDataFrame([(1, 9, "new"), (2, 5, "b"), (2, 3, "a")], "loan_id bigint, line_no bigint, v string")
    added = insert_ignore(existing, incoming, ["loan_id"], ["line_no"]).collect()
    assert [(r["loan_id"], r["v"]) for r in added] == [(2, "a")]
    assert insert_ignore(existing, incoming.limit(0), ["loan_id"], ["line_no"]).count() == 0


def test_detail_export_round_trips(spark, tmp_path):
    star = make_star(spark, [fact_row(1, loan_amnt=1234.56), fact_row(2, grade_key=99)])
    out = export_detail(star, str(tmp_path / "detail"))
    rows = out.collect()
    assert len(rows) == 1 and len(out.columns) == 37 and rows[0]["loan_amnt"] == Decimal("1234.56")
    csv = export_detail(star, str(tmp_path / "detail_csv"), "csv")
    assert csv.schema.simpleString() == out.schema.simpleString() and csv.collect() == rows


def test_star_from_csv_files(spark, tmp_path):
    from loanstar.plans import views
    from loanstar.star import Star

    rows = [fact_row(1, status="Default"), fact_row(2), fact_row(1, status="Current"), fact_row(3, sub_grade="B1")]
    star = make_star(spark, rows)
    folder = tmp_path / "csv"
    folder.mkdir()
    for name, dim in star.dims.items():
        dim.toPandas().to_csv(folder / f"{name}.csv", index=False)
    # a made-up fact file without line numbers: file order decides the first line of loan 1
    star.facts.drop("line_no").toPandas().to_csv(folder / "fact_loans.csv", index=False)
    from_csv = Star.from_csv(spark, str(folder))
    got = {r["grade"]: (r["loan_count"], r["at_risk_count"]) for r in views.risk_by_grade(from_csv).collect()}
    assert got == {"A": (2, 1), "B": (1, 0)}


def test_star_read_infers_foreign_physical_types(spark, tmp_path):
    from pyspark.sql import functions as F

    from loanstar.plans import views
    from loanstar.star import Star

    star = make_star(spark, [fact_row(1, status="Default"), fact_row(2)])
    folder = tmp_path / "foreign"
    # keys written as 32-bit integers and amounts as doubles, as another tool might
    star.facts.withColumn("grade_key", F.col("grade_key").cast("int")).withColumn("loan_amnt", F.col("loan_amnt").cast("double")).write.parquet(
        str(folder / "loan_facts.parquet")
    )
    for name, dim in star.dims.items():
        key = dim.columns[0]
        dim.withColumn(key, F.col(key).cast("int")).write.parquet(str(folder / f"{name}.parquet"))
    read = Star.read(spark, str(folder), infer=True)
    assert dict(read.facts.dtypes)["grade_key"] == "bigint" and dict(read.facts.dtypes)["loan_amnt"] == "decimal(10,2)"
    (row,) = views.risk_by_grade(read).collect()
    assert (row["loan_count"], row["at_risk_count"], row["total_loan_amnt"]) == (2, 1, Decimal("20000"))


# Made-up texts that a careless writer or reader changes.
AWKWARD = [" before", "after ", "a,b", 'a "quoted" word', '"all"', "back\\", '\\"', "line\nbreak", "both\r\nbreaks", "\r", "", None, "n/a", "null", "#", "Low (0–10)", 'Low (0â€"10)', "30â€“50K", "\t", "'", ",", '"']


def test_csv_returns_every_text_as_it_was(spark, tmp_path):
    rows = [(i, a, b) for i, (a, b) in enumerate(itertools.product(AWKWARD, AWKWARD))]
    df = spark.createDataFrame(rows, "i int, a string, b string")
    write_csv(df.repartition(3), str(tmp_path / "texts"))
    read = read_csv(spark, str(tmp_path / "texts"), ["i", "a", "b"]).collect()
    assert sorted((int(r.i), r.a, r.b) for r in read) == sorted(rows)
    files = list((tmp_path / "texts").glob("*.csv"))
    assert len(files) == 3 and all(f.read_text(encoding="utf-8").startswith("i,a,b\n") for f in files)


def test_csv_files_of_a_folder_keep_their_own_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("status_key,loan_status,is_risk,risk_label\n1,Current,0,Good Standing\n")
    (tmp_path / "b.csv").write_bytes("\ufeffrisk_label,is_risk,more,loan_status,status_key\r\nAt Risk,1,\"x\r\ny\",Default,2\r\n".encode())
    rows = read_csv_table(spark, str(tmp_path), DIM_STATUS).orderBy("status_key").collect()
    assert [tuple(r) for r in rows] == [(1, "Current", 0, "Good Standing"), (2, "Default", 1, "At Risk")]
    (tmp_path / "c.csv").write_text("status_key,loan_status\n3,Late\n")
    with pytest.raises(ValueError, match="is_risk, risk_label"):
        read_csv_table(spark, str(tmp_path), DIM_STATUS)


def test_star_loads_alike_from_parquet_and_from_csv_however_it_is_split(spark, tmp_path):
    odd = {"emp_length": "two\nlines", "dti_band": 'Low (0â€"10)', "term_label": ' 36, "months" '}
    star = make_star(spark, [fact_row(1, line_no=7, **odd), fact_row(1, line_no=3, emp_length="n/a"), fact_row(2, income_band=""), fact_row(3, loan_amnt=None)])
    star.facts.write.parquet(table_path(str(tmp_path / "parquet"), "loan_facts"))
    for name, dim in star.dims.items():
        dim.write.parquet(table_path(str(tmp_path / "parquet"), name))
        write_csv(dim, str(tmp_path / "csv" / f"{name}.csv"))
    facts = str(tmp_path / "csv" / "fact_loans.csv")
    write_csv(star.facts.where("line_no < 4").repartition(2), facts)
    write_csv(star.facts.where("line_no >= 4").select(*reversed(star.facts.columns)), facts, "append")
    loaded = [load.load_star(spark, str(tmp_path / fmt), str(tmp_path / f"from_{fmt}"), fmt) for fmt in ("parquet", "csv")]
    one, two = (r.star.fact().orderBy("loan_id").collect() for r in loaded)
    assert one == two and [r.emp_length for r in one] == [None, "5 years", "5 years"] and one[1].income_band is None
    assert sorted(loaded[0].counts.collect()) == sorted(loaded[1].counts.collect())
    assert sorted(read_csv_facts(spark, facts).collect(), key=str) == sorted(star.facts.collect(), key=str)


def _insert_one_by_one(existing, incoming):
    """Rows are (order, key, label, code); a NULL label or code collides with none."""
    there, added = list(existing), []
    for row in sorted(incoming):
        if not any(row[1] == r[1] or (row[2] is not None and row[2] == r[2]) or (None not in row[2:] and row[2:] == r[2:]) for r in there):
            there.append(row)
            added.append(row)
    return added


def test_insert_ignore_over_several_unique_keys(spark):
    rng = random.Random(4)
    schema = "n int, k int, label string, code int"
    for size in (6, 60):
        rows = [(n, rng.randrange(size), rng.choice([None, *"abcdefghij"]), rng.choice([None, 1, 2])) for n in range(60)]
        existing, incoming = rows[:5], rows[5:] + rows[-3:]
        added = insert_ignore(spark.createDataFrame(existing, schema), spark.createDataFrame(incoming, schema), ["k"], ["n"], [["label"], ["label", "code"]])
        assert sorted(map(tuple, added.collect())) == _insert_one_by_one(existing, set(incoming))
    # a new key with a label that is there already
    assert insert_ignore(spark.createDataFrame([(1, 1, "a", 1)], schema), spark.createDataFrame([(2, 9, "a", 2)], schema), ["k"], ["n"], [["label"]]).count() == 0


def test_refresh_publishes_all_tables_at_once_or_none(spark, odd, tmp_path, monkeypatch):
    export, root = read_table(spark, odd, "loan_export"), str(tmp_path / "books")
    assert latest(spark, root) is None
    first = refresh_book(export, root)
    assert latest(spark, root) == first
    (version,) = versions(spark, root).collect()
    rejects = spark.read.parquet(table_path(first, "rejects"))
    assert version.loaded == read_table(spark, first, "loan_facts").count() > 0
    assert version.rejected == rejects.select("loan_id").distinct().count() > 0
    assert version.loaded + version.rejected == export.select("loan_id").distinct().count()
    assert spark.read.parquet(table_path(first, "vw_loan_detail")).count() == version.loaded

    def broken(star):
        raise RuntimeError("made up for the test")

    monkeypatch.setattr(load, "outcome_by_grade", broken)
    with pytest.raises(RuntimeError):
        refresh_book(export, root)
    assert latest(spark, root) == first and versions(spark, root).count() == 1
    monkeypatch.undo()
    second = refresh_book(export.limit(0), root)
    assert latest(spark, root) == second and spark.read.parquet(table_path(second, "outcome_by_grade")).count() == 0


def test_rejected_lines_name_every_reason(spark, odd):
    from loanstar.sources.export import reject_reasons

    fit = read_table(spark, odd, "loan_export").where(F.size(reject_reasons()) == 0).limit(1)
    (row,) = fit.collect()
    # made-up faults on a line that is fit otherwise
    faults = {
        "issue_d": ("13-2024", {("bad_value", "issue_d")}),
        "sub_grade": ("H1", {("bad_value", "sub_grade")}),
        "term": ("200 months", {("bad_value", "term")}),
        "purpose": ("  ", {("missing", "purpose")}),
        "annual_inc": (0, {("no_ratio", "annual_inc")}),
        "loan_amnt": (None, {("missing", "loan_amnt")}),
        "total_acc": (40000, {("too_large", "total_acc")}),
    }
    for column, (value, reasons) in faults.items():
        df = spark.createDataFrame([row], fit.schema).withColumn(column, F.lit(value).cast(fit.schema[column].dataType))
        assert {(r.reason, r.column_name) for r in df.select(F.inline(reject_reasons())).collect()} == reasons


def test_merging_an_export_again_changes_nothing(spark, odd, tmp_path):
    from loanstar.sources.merge import merge_export
    from loanstar.star import Star

    star, export = Star.read(spark, odd), read_table(spark, odd, "loan_export")
    once, added = merge_export(star, export, str(tmp_path / "once"))
    twice, again = merge_export(once, export, str(tmp_path / "twice"))
    assert added.count() > 0 and again.count() == 0
    assert once.fact().exceptAll(twice.fact()).count() == twice.fact().exceptAll(once.fact()).count() == 0
    for name, dim in once.dims.items():
        assert sorted(map(tuple, dim.collect())) == sorted(map(tuple, twice.dims[name].collect()))
    labels = {r.purpose for r in once.dims["dim_purpose"].collect()}
    assert labels > {r.purpose for r in star.dims["dim_purpose"].collect()} or len(labels) == star.dims["dim_purpose"].count()


def test_first_rows_are_the_same_when_shuffled_whole(spark):
    from loanstar.operators.dedup import first_per_key

    rows = spark.createDataFrame([(1, 2, "b", None), (1, 1, None, 5.0), (1, 1, None, 5.0), (2, 7, "c", 1.0), (None, 3, "d", 2.0)], "id long, line int, a string, b double")
    by_column, whole = (first_per_key(rows, ["id"], ["line"], whole=w) for w in (False, True))
    assert whole.columns == by_column.columns
    assert sorted(map(str, whole.collect())) == sorted(map(str, by_column.collect()))
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in (by_column, whole)]
    assert [plan.count("min_by(") for plan in plans] == [3, 1]
