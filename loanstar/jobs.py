"""Runnable jobs: one function per job, each taking ``(spark, folder)``.

``folder`` holds the loan book's Parquet tables (``loan_facts``,
``loan_export``, the five ``dim_*`` tables and ``report_requests``).  Each job
returns a DataFrame.  Most are lazy plans; jobs that write tables put them in
a new folder under the session's shared work folder (see
:func:`loanstar.session.work_dir`) and return the written result read back,
and jobs that checkpoint an intermediate result (report pages, exact medians,
dimension numbering) compute it when called.

Run one from the command line with ``python -m loanstar JOB FOLDER``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstar.operators import model, quality, quantiles, repair
from loanstar.operators.measures import evaluate
from loanstar.plans import bi, book, dashboards, migration, reports, requests, scoring, underwriting, views
from loanstar.session import new_output_dir
from loanstar.sources import export as export_sources
from loanstar.sources import load as load_sources
from loanstar.sources.merge import merge_export
from loanstar.sources.tables import read_table, table_path
from loanstar.star import Star

# Export time that splits the export into the loans already loaded and a newer slice.
DEFAULT_CUTOFF = "2026-01-01 00:00:00"


def _star(spark: SparkSession, folder: str) -> Star:
    return Star.read(spark, folder)


# ---------------------------------------------------------------- views


def risk_by_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Risk and pricing per credit grade."""
    return views.risk_by_grade(_star(spark, folder))


def risk_by_purpose(spark: SparkSession, folder: str) -> DataFrame:
    """Risk per loan purpose, largest first."""
    return views.risk_by_purpose(_star(spark, folder))


def risk_by_dti(spark: SparkSession, folder: str) -> DataFrame:
    """Risk per debt-to-income band with its rank."""
    return views.risk_by_dti(_star(spark, folder))


def borrower_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Borrower mix by income band and home ownership."""
    return views.borrower_profile(_star(spark, folder))


def repayment_by_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Money flows per credit grade."""
    return views.repayment_by_grade(_star(spark, folder))


def repayment_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Money flows per origination quarter."""
    return views.repayment_by_quarter(_star(spark, folder))


def loan_detail(spark: SparkSession, folder: str) -> DataFrame:
    """The flat 37-column loan detail (not written)."""
    return views.loan_detail(_star(spark, folder))


def publish_views(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star and publish the report views and the loan detail over it as named SQL views."""
    return views.publish_views(spark, load_sources.load_star(spark, folder, new_output_dir(spark, "star")).star)


# ---------------------------------------------------------------- reports


def portfolio_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline risk numbers of the book."""
    return reports.portfolio_kpis(_star(spark, folder))


def grade_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Risk and rate by grade."""
    return reports.grade_risk(_star(spark, folder))


def grade_dti_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """At-risk percent by grade and DTI band."""
    return reports.grade_dti_crosstab(_star(spark, folder))


def purpose_risk_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Purposes ranked by at-risk percent."""
    return reports.purpose_risk_ranking(_star(spark, folder))


def dti_risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Risk by DTI band in rank order."""
    return reports.dti_risk_profile(_star(spark, folder))


def status_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Loans and share per loan status."""
    return reports.status_breakdown(_star(spark, folder))


def ownership_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Risk by home ownership."""
    return reports.ownership_risk(_star(spark, folder))


def top_risk_loans(spark: SparkSession, folder: str) -> DataFrame:
    """The ten riskiest-priced at-risk loans."""
    return reports.top_risk_loans(_star(spark, folder))


def delinquency_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Risk by past delinquencies."""
    return reports.delinquency_risk(_star(spark, folder))


def rate_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Rate of at-risk against current loans per grade."""
    return reports.rate_spread(_star(spark, folder))


def income_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Borrowers per income band."""
    return reports.income_distribution(_star(spark, folder))


def ownership_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Borrowers per home ownership."""
    return reports.ownership_breakdown(_star(spark, folder))


def employment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Borrowers per employment length."""
    return reports.employment_distribution(_star(spark, folder))


def purpose_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Volume and size per purpose."""
    return reports.purpose_volume(_star(spark, folder))


def loan_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Price and risk per loan-size band."""
    return reports.loan_size_distribution(_star(spark, folder))


def financial_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline money numbers of the book."""
    return reports.financial_kpis(_star(spark, folder))


def interest_share_by_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Interest earned and its share per grade."""
    return reports.interest_share_by_grade(_star(spark, folder))


def quarterly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Payments to date per origination quarter."""
    return reports.quarterly_trend(_star(spark, folder))


def at_risk_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Exposure and recoveries of at-risk loans."""
    return reports.at_risk_exposure(_star(spark, folder))


def progress_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Loans per repayment-progress bucket."""
    return reports.progress_distribution(_star(spark, folder))


def yield_by_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Interest as a percent of originations per grade."""
    return reports.yield_by_grade(_star(spark, folder))


def term_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """36-month against 60-month loans."""
    return reports.term_comparison(_star(spark, folder))


def risk_by_grade_purpose_month(spark: SparkSession, folder: str) -> DataFrame:
    """Risk cube by sub-grade, purpose and issue month."""
    return reports.risk_by_grade_purpose_month(_star(spark, folder))


def quarterly_drop_alert(spark: SparkSession, folder: str, drop_pct: float = 10) -> DataFrame:
    """Quarters whose payments fall more than ``drop_pct`` percent below the previous quarter present."""
    return reports.quarterly_drop_alert(_star(spark, folder), drop_pct)


def vintage_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Repayment by issue month and grade."""
    return reports.vintage_curve(_star(spark, folder))


# ---------------------------------------------------------------- risk and underwriting


def score_default_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the chance of being at risk to all loans, write its coefficients, and score each loan."""
    detail = _star(spark, folder).detail()
    model = scoring.fit_default_risk(detail)
    load_sources.write_table(model.table(), new_output_dir(spark, "default_risk_coefficients"))
    return scoring.score_default_risk(detail, model).select("loan_id", "at_risk_probability")


def backtest_default_risk(spark: SparkSession, folder: str, split_date: str = "2025-01-01") -> DataFrame:
    """Fit the default-risk score to loans issued before ``split_date`` and test it on the later ones."""
    detail = _star(spark, folder).detail()
    later = F.col("issue_date") >= F.to_date(F.lit(split_date))
    model = scoring.fit_default_risk(detail.where(~later))
    load_sources.write_table(model.table(), new_output_dir(spark, "default_risk_coefficients"))
    return scoring.backtest(scoring.score_default_risk(detail.where(later), model))


def status_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Moves between statuses from export to export; writes each loan's status history with start and end."""
    lines = migration.status_lines(read_table(spark, folder, "loan_export"), read_table(spark, folder, "dim_status"))
    root = new_output_dir(spark, "status_migration")
    moves = load_sources.write_table(migration.status_moves(lines), table_path(root, "moves"))
    load_sources.write_table(migration.status_history(moves), table_path(root, "status_history"))
    return migration.status_migration(moves)


def month_end_book(spark: SparkSession, folder: str) -> DataFrame:
    """The book at each month's end, rebuilt from all exports."""
    return book.month_end_book(read_table(spark, folder, "loan_export"))


def forecast_repayments(spark: SparkSession, folder: str, first_month: str | None = None) -> DataFrame:
    """Interest and principal due month by month on the outstanding book, at-risk loans apart."""
    return book.forecast_repayments(_star(spark, folder), first_month)


def underwriting_screen(spark: SparkSession, folder: str) -> DataFrame:
    """What each grade and DTI limit would accept, avoid and forgo."""
    return underwriting.underwriting_screen(_star(spark, folder))


def risk_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Attributes ranked by how much the at-risk rate differs between their values."""
    return underwriting.risk_drivers(_star(spark, folder))


def risk_segments(spark: SparkSession, folder: str, min_share: float = 1) -> DataFrame:
    """Riskiest groups of loans over two or three attributes, of at least ``min_share`` percent of the book."""
    return underwriting.risk_segments(_star(spark, folder), float(min_share))


# ---------------------------------------------------------------- dashboards


def risk_dash_kpis(spark: SparkSession, folder: str, grade: str | None = None) -> DataFrame:
    """Risk dashboard cards for an optional grade."""
    return dashboards.risk_dash_kpis(_star(spark, folder), grade)


def risk_dash_kpis_by_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Risk dashboard cards for each grade and for all."""
    return dashboards.risk_dash_kpis_by_grade(_star(spark, folder))


def risk_dash_by_grade(spark: SparkSession, folder: str, grade: str | None = None) -> DataFrame:
    """Risk dashboard grade table for an optional grade."""
    return dashboards.risk_dash_by_grade(_star(spark, folder), grade)


def risk_dash_by_dti(spark: SparkSession, folder: str) -> DataFrame:
    """Risk dashboard DTI table."""
    return dashboards.risk_dash_by_dti(_star(spark, folder))


def risk_dash_by_purpose(spark: SparkSession, folder: str) -> DataFrame:
    """Risk dashboard purpose table."""
    return dashboards.risk_dash_by_purpose(_star(spark, folder))


def borrower_dash_kpis(spark: SparkSession, folder: str, ownership: str | None = None) -> DataFrame:
    """Borrower dashboard cards for an optional home ownership."""
    return dashboards.borrower_dash_kpis(_star(spark, folder), ownership)


def borrower_dash_by_income(spark: SparkSession, folder: str, ownership: str | None = None) -> DataFrame:
    """Borrower dashboard income table for an optional home ownership."""
    return dashboards.borrower_dash_by_income(_star(spark, folder), ownership)


def borrower_dash_by_ownership(spark: SparkSession, folder: str) -> DataFrame:
    """Borrower dashboard ownership table."""
    return dashboards.borrower_dash_by_ownership(_star(spark, folder))


def borrower_dash_by_employment(spark: SparkSession, folder: str, ownership: str | None = None) -> DataFrame:
    """Borrower dashboard employment table for an optional home ownership."""
    return dashboards.borrower_dash_by_employment(_star(spark, folder), ownership)


def repayment_dash_kpis(spark: SparkSession, folder: str, grade: str | None = None, term: str | None = None) -> DataFrame:
    """Repayment dashboard cards for an optional grade and term (months)."""
    return dashboards.repayment_dash_kpis(_star(spark, folder), grade, term)


def repayment_dash_by_grade(spark: SparkSession, folder: str, grade: str | None = None) -> DataFrame:
    """Repayment dashboard grade table for an optional grade."""
    return dashboards.repayment_dash_by_grade(_star(spark, folder), grade)


def repayment_dash_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Repayment dashboard quarter table."""
    return dashboards.repayment_dash_by_quarter(_star(spark, folder))


def repayment_dash_exposure(spark: SparkSession, folder: str, grade: str | None = None) -> DataFrame:
    """Repayment dashboard at-risk exposure for an optional grade."""
    return dashboards.repayment_dash_exposure(_star(spark, folder), grade)


def request_risk_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Risk cards for every logged risk-page request."""
    return requests.request_risk_kpis(_star(spark, folder), read_table(spark, folder, "report_requests"))


def request_repayment_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Repayment totals for every logged repayment-page request."""
    return requests.request_repayment_kpis(_star(spark, folder), read_table(spark, folder, "report_requests"))


# ---------------------------------------------------------------- loading and materialising


def load_star(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Full refresh of the star into a new folder, from Parquet or headed CSV files; returns rows read, loaded and skipped per table."""
    return load_sources.load_star(spark, folder, new_output_dir(spark, "star"), fmt).counts


def refresh_reports_from_export(spark: SparkSession, folder: str) -> DataFrame:
    """Build the book anew from the export, publish star, rejects and reports as one version, and return its outcome per grade."""
    version = load_sources.refresh_book(read_table(spark, folder, "loan_export"), new_output_dir(spark, "books"))
    return spark.read.parquet(table_path(version, "outcome_by_grade")).orderBy("grade")


def merge_export_into_star(spark: SparkSession, folder: str) -> DataFrame:
    """Add the export's new loans to the star in a new folder; returns every loan's keys and whether it is new."""
    star, added = merge_export(_star(spark, folder), read_table(spark, folder, "loan_export"), new_output_dir(spark, "star"))
    new = added.select("loan_id", F.lit(1).alias("is_new"))
    keys = star.fact().select("loan_id", "date_key", "grade_key", "purpose_key", "ownership_key", "status_key")
    return keys.join(new, "loan_id", "left").fillna(0, ["is_new"])


def create_tables(spark: SparkSession, folder: str, database: str = "loan_star") -> DataFrame:
    """Recreate the six typed tables, empty, in a new folder; returns each with its rows and the rows waiting in ``folder``."""
    tables = load_sources.create_tables(spark, database, new_output_dir(spark, "tables"))
    checked = [
        read_table(spark, folder, name.split(".")[1])
        .agg(F.count(F.lit(1)).alias("rows_waiting"))
        .select(F.lit(name).alias("table_name"), spark.table(name).agg(F.count(F.lit(1))).scalar().alias("rows"), "rows_waiting")
        for name in tables
    ]
    return reduce(DataFrame.unionByName, checked)


def load_sanity_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Post-load check of the fact."""
    return reports.load_sanity_kpis(_star(spark, folder))


def export_loan_detail(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Materialise the flat loan detail in a new folder, one subfolder per issue year."""
    return load_sources.export_detail(_star(spark, folder), new_output_dir(spark, "loan_detail"), fmt, ("issue_year",))


def export_detail_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the flat loan detail as headed CSV files in a new folder and return it read back from them."""
    return load_sources.export_detail(_star(spark, folder), new_output_dir(spark, "loan_detail_csv"), "csv")


def insert_ignore_export(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Append loans first exported at or after ``cutoff`` to the loan table as of the cutoff.

    Writes the loan table as of the cutoff, appends the new loans to it and
    returns the lines that were added.
    """
    export = read_table(spark, folder, "loan_export")
    existing, added = load_sources.insert_ignore_export(export, cutoff)
    table = new_output_dir(spark, "loans")
    existing.write.parquet(table)
    added_path = new_output_dir(spark, "loans_added")
    added = load_sources.write_table(added, added_path)
    load_sources.append_table(added, table)
    return added


# ---------------------------------------------------------------- data quality


def validate_star(spark: SparkSession, folder: str) -> DataFrame:
    """Constraint violations of the raw star files."""
    return quality.validate_star(_star(spark, folder))


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Key and unique-label values held by more than one raw row."""
    return quality.check_unique_keys(_star(spark, folder))


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each raw star table."""
    return quality.row_counts(_star(spark, folder))


def check_required_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of the fact's required columns."""
    return quality.check_required_nulls(read_table(spark, folder, "loan_facts"))


def check_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Foreign-key values without a dimension row."""
    return quality.check_orphan_keys(_star(spark, folder))


def check_type_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Export values that do not fit the star's declared types."""
    return export_sources.check_type_fit(read_table(spark, folder, "loan_export"))


def read_export_typed(spark: SparkSession, folder: str) -> DataFrame:
    """The export with declared types, trimmed text and NULL for missing tokens."""
    return export_sources.read_export_typed(read_table(spark, folder, "loan_export"))


def validate_export_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Export labels unknown to the dimensions and grades that disagree with the sub-grade."""
    star = _star(spark, folder)
    export = read_table(spark, folder, "loan_export")
    return export_sources.validate_export_labels(export, star.dims)


def quarantine_invalid_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean fact and the quarantine of rejected lines; return the quarantine."""
    star = _star(spark, folder)
    root = new_output_dir(spark, "quarantine")
    reasons = load_sources.write_table(quality.quarantine_reasons(star), f"{root}/quarantine")
    load_sources.write_table(quality.clean_fact_lines(star, reasons), f"{root}/loan_facts")
    return reasons


# ---------------------------------------------------------------- modelling


def _export_lines(spark: SparkSession, folder: str) -> DataFrame:
    return model.first_export_lines(read_table(spark, folder, "loan_export"))


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The issue-month dimension from the export."""
    return model.build_dim_date(_export_lines(spark, folder))


def build_dim_grade(spark: SparkSession, folder: str) -> DataFrame:
    """The sub-grade dimension from the export."""
    return model.build_dim_grade(_export_lines(spark, folder))


def build_dim_purpose(spark: SparkSession, folder: str) -> DataFrame:
    """The purpose dimension from the export."""
    return model.build_dim_purpose(_export_lines(spark, folder))


def build_dim_ownership(spark: SparkSession, folder: str) -> DataFrame:
    """The home-ownership dimension from the export."""
    return model.build_dim_ownership(_export_lines(spark, folder))


def build_dim_status(spark: SparkSession, folder: str) -> DataFrame:
    """The loan-status dimension with its risk flag."""
    return model.build_dim_status(_export_lines(spark, folder))


def derive_bands(spark: SparkSession, folder: str) -> DataFrame:
    """DTI, income and loan-size bands of each exported loan."""
    return model.add_bands(_export_lines(spark, folder)).select("loan_id", "dti_band", "income_band", "loan_size_band")


def cap_income(spark: SparkSession, folder: str) -> DataFrame:
    """Capped income and its flag for each exported loan."""
    return model.cap_income(_export_lines(spark, folder)).select("loan_id", "annual_inc_capped", "annual_inc_flagged")


def loan_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Loan-to-income and repayment progress of each exported loan."""
    return model.add_ratios(_export_lines(spark, folder)).select("loan_id", "loan_to_income_pct", "repayment_progress_pct")


def parse_term_tenure(spark: SparkSession, folder: str) -> DataFrame:
    """Term and employment length as label and number for each exported loan."""
    return model.add_term_and_tenure(_export_lines(spark, folder)).select(
        "loan_id", "term_months", "term_label", "emp_length", "emp_length_num"
    )


def build_star_from_export(spark: SparkSession, folder: str) -> DataFrame:
    """Split the export into six star tables and a list of misfits in a new folder; returns the keyed fact."""
    star, _ = load_sources.load_export(read_table(spark, folder, "loan_export"), new_output_dir(spark, "star"))
    return star.fact()


def reclassify_status(spark: SparkSession, folder: str, status: str = "In Grace Period", is_risk: int = 0) -> DataFrame:
    """What-if: one status moved to another risk class (by default 'In Grace Period' to good standing)."""
    return reports.reclassify_status(_star(spark, folder), status, int(is_risk))


# ---------------------------------------------------------------- labels


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).fact()


def distinct_band_labels(spark: SparkSession, folder: str, column: str = "dti_band") -> DataFrame:
    """Distinct stored spellings of a band column."""
    return repair.distinct_labels(_fact(spark, folder), column)


def band_label_frequencies(spark: SparkSession, folder: str, column: str = "dti_band") -> DataFrame:
    """Loans per stored spelling of a band column."""
    return repair.label_frequencies(_fact(spark, folder), column)


def band_label_bytes(spark: SparkSession, folder: str, column: str = "dti_band") -> DataFrame:
    """Distinct band labels with the hex of their UTF-8 bytes."""
    return repair.label_bytes(_fact(spark, folder), column)


def find_loans_by_label(spark: SparkSession, folder: str, column: str = "income_band", pattern: str = "30%") -> DataFrame:
    """Loans whose band label matches a LIKE pattern."""
    return repair.find_rows(_fact(spark, folder), column, pattern)


def remap_dti_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The three known corrupt DTI labels rewritten to hyphens."""
    return repair.remap_labels(_fact(spark, folder), "dti_band", repair.DTI_LABEL_FIXES).select("loan_id", "dti_band")


def repair_dashes(spark: SparkSession, folder: str, columns=("dti_band",), dash: str = "-") -> DataFrame:
    """Both corrupt dash sequences replaced in the chosen band columns."""
    return repair.repair_dashes(_fact(spark, folder), columns, dash).select("loan_id", "dti_band", "income_band", "loan_size_band")


def relabel_income_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Income bands relabelled by their leading digits."""
    return repair.relabel_income_prefix(_fact(spark, folder)).select("loan_id", "income_band")


def repair_band_labels(spark: SparkSession, folder: str, dash: str = "-") -> DataFrame:
    """Write the fact with one spelling per band to a new folder; return its labels."""
    fixed = repair.repair_band_labels(_fact(spark, folder), dash)
    written = load_sources.write_table(fixed, new_output_dir(spark, "loan_facts_repaired"))
    return written.select("loan_id", "dti_band", "income_band", "loan_size_band")


def tag_first_match(
    spark: SparkSession, folder: str, column: str = "income_band", pattern: str = "30%", value: str = "TEST"
) -> DataFrame:
    """Write the fact with the first matching loan's label set to a marker; return the labels."""
    tagged = repair.tag_first_match(_fact(spark, folder), column, pattern, value)
    written = load_sources.write_table(tagged, new_output_dir(spark, "loan_facts_tagged"))
    return written.select("loan_id", F.col(column).alias("label"))


# ---------------------------------------------------------------- measures and pages


def _detail(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).detail()


def _values(text: str | list[str] | None) -> list[str]:
    """Slicer values given as a list or as comma-separated text."""
    if text is None:
        return []
    if isinstance(text, str):
        return [v.strip() for v in text.split(",") if v.strip()]
    return list(text)


def measure_portfolio_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Headline BI cards."""
    return bi.portfolio_cards(_detail(spark, folder))


def measure_risk_by_grade(spark: SparkSession, folder: str) -> DataFrame:
    """BI risk visual per grade."""
    return bi.risk_by_grade_visual(_detail(spark, folder))


def measure_status_share(spark: SparkSession, folder: str, grades: str | None = None) -> DataFrame:
    """BI status donut under an optional grade slicer (comma-separated grades)."""
    return bi.status_share(_detail(spark, folder), _values(grades))


def measure_grade_labels(spark: SparkSession, folder: str, grades: str | None = None) -> DataFrame:
    """BI at-risk card and tooltip under an optional grade slicer."""
    return bi.grade_labels(_detail(spark, folder), _values(grades))


def measure_borrower_cards(spark: SparkSession, folder: str, ownerships: str | None = None) -> DataFrame:
    """BI borrower cards under an optional ownership slicer."""
    return bi.borrower_cards(_detail(spark, folder), _values(ownerships))


def measure_income_band_share(spark: SparkSession, folder: str) -> DataFrame:
    """BI income-band bars."""
    return bi.income_band_share(_detail(spark, folder))


def measure_financial_cards(spark: SparkSession, folder: str) -> DataFrame:
    """BI financial cards and labels."""
    return bi.financial_cards(_detail(spark, folder))


def measure_payments_qoq(spark: SparkSession, folder: str) -> DataFrame:
    """BI quarter chart with the change from the previous quarter present."""
    return bi.payments_qoq(_detail(spark, folder))


def measure_interest_share_by_grade(spark: SparkSession, folder: str, terms: str | None = None) -> DataFrame:
    """BI interest share per grade under an optional term slicer."""
    return bi.interest_share_by_grade(_detail(spark, folder), _values(terms))


def page_titles(
    spark: SparkSession, folder: str, grades: str | None = None, ownerships: str | None = None, terms: str | None = None
) -> DataFrame:
    """BI page titles under optional page slicers."""
    return bi.page_titles(_detail(spark, folder), _values(grades), _values(ownerships), _values(terms))


def evaluate_measures(
    spark: SparkSession,
    folder: str,
    measures: str | list[str] = "total_loans,at_risk_rate,risk_flag,interest_share,status_share,homeowner_share,borrower_share",
    by: str | list[str] = "grade,term_label",
    **slicers: str,
) -> DataFrame:
    """Any named measures per group under slicers, ``column="v1,v2"``; by default risk and share measures per grade and term."""
    groups = _values(by)
    cells = evaluate(_detail(spark, folder), _values(measures), groups, {column: _values(values) for column, values in slicers.items()})
    return cells.orderBy(*groups) if groups else cells


def risk_page(spark: SparkSession, folder: str, grades: str | None = None) -> DataFrame:
    """All datasets of the risk page as long rows under an optional grade slicer."""
    return bi.page_rows(bi.risk_page(_detail(spark, folder), _values(grades)))


def borrower_page(spark: SparkSession, folder: str, ownerships: str | None = None) -> DataFrame:
    """All datasets of the borrower page as long rows under an optional ownership slicer."""
    return bi.page_rows(bi.borrower_page(_detail(spark, folder), _values(ownerships)))


def repayment_page(spark: SparkSession, folder: str, terms: str | None = None) -> DataFrame:
    """All datasets of the repayment page as long rows under an optional term slicer."""
    return bi.page_rows(bi.repayment_page(_detail(spark, folder), _values(terms)))


def median_income_by_ownership(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median capped income per home ownership."""
    detail = _detail(spark, folder)
    medians = quantiles.exact_median(detail, ["home_ownership"], "annual_inc_capped", "median_annual_income", "borrower_count")
    return medians.orderBy("home_ownership")


def median_income_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median capped income per home ownership (rank error 0.01% of the group)."""
    detail = _detail(spark, folder)
    return (
        detail.groupBy("home_ownership")
        .agg(
            F.count(F.lit(1)).alias("borrower_count"),
            F.percentile_approx(F.col("annual_inc_capped").cast("double"), 0.5, quantiles.DEFAULT_ACCURACY).alias(
                "approx_median_income"
            ),
        )
        .orderBy("home_ownership")
    )


# ---------------------------------------------------------------- single measures


def _measure_job(measure: str, by: tuple[str, ...], name: str, doc: str):
    """A job evaluating one measure over the whole book at its natural grouping.

    Slicers can be passed as keyword arguments, ``column="v1,v2"``.
    """

    def job(spark: SparkSession, folder: str, **slicers: str) -> DataFrame:
        selected = {column: _values(values) for column, values in slicers.items()}
        cells = evaluate(_detail(spark, folder), [measure], by, selected)
        return cells.orderBy(*by) if by else cells

    job.__name__ = job.__qualname__ = name
    job.__doc__ = doc
    return job


measure_total_loans = _measure_job("total_loans", (), "measure_total_loans", "Number of loans.")
measure_at_risk_loans = _measure_job("at_risk_loans", (), "measure_at_risk_loans", "Number of at-risk loans.")
measure_good_standing_loans = _measure_job("good_standing_loans", (), "measure_good_standing_loans", "Number of loans in good standing.")
measure_at_risk_rate = _measure_job("at_risk_rate", (), "measure_at_risk_rate", "At-risk loans over loans, as a fraction.")
measure_total_originated = _measure_job("total_originated", (), "measure_total_originated", "Sum of loan amounts.")
measure_avg_loan_amount = _measure_job("avg_loan_amount", (), "measure_avg_loan_amount", "Mean loan amount.")
measure_avg_interest_rate = _measure_job("avg_interest_rate", (), "measure_avg_interest_rate", "Mean interest rate (unweighted).")
measure_avg_dti = _measure_job("avg_dti", (), "measure_avg_dti", "Mean debt-to-income.")
measure_total_payments_received = _measure_job("total_payments_received", (), "measure_total_payments_received", "Sum of payments received to date.")
measure_total_interest_earned = _measure_job("total_interest_earned", (), "measure_total_interest_earned", "Sum of interest received.")
measure_total_principal_received = _measure_job("total_principal_received", (), "measure_total_principal_received", "Sum of principal received.")
measure_total_outstanding_principal = _measure_job(
    "total_outstanding_principal", (), "measure_total_outstanding_principal", "Sum of outstanding principal."
)
measure_total_recoveries = _measure_job("total_recoveries", (), "measure_total_recoveries", "Sum of recoveries.")
measure_total_collection_fees = _measure_job("total_collection_fees", (), "measure_total_collection_fees", "Sum of collection fees.")
measure_avg_repayment_progress = _measure_job("avg_repayment_progress", (), "measure_avg_repayment_progress", "Mean repayment progress percent.")
measure_at_risk_rate_by_grade = _measure_job("at_risk_rate_by_grade", ("grade",), "measure_at_risk_rate_by_grade", "At-risk rate per grade.")
measure_at_risk_rate_flag = _measure_job("risk_flag", ("grade",), "measure_at_risk_rate_flag", "High Risk / Moderate / Low Risk flag of the at-risk rate per grade.")
measure_loan_status_share = _measure_job("status_share", ("loan_status",), "measure_loan_status_share", "Each status's share of the visible loans.")
measure_avg_rate_at_risk = _measure_job("avg_rate_at_risk", ("grade",), "measure_avg_rate_at_risk", "Mean rate of at-risk loans per grade.")
measure_avg_rate_current = _measure_job("avg_rate_current", ("grade",), "measure_avg_rate_current", "Mean rate of current loans per grade.")
measure_rate_spread = _measure_job("rate_spread", ("grade",), "measure_rate_spread", "At-risk minus current mean rate per grade, a missing side as 0.")
measure_selected_grade_at_risk_rate = _measure_job(
    "grade_card", (), "measure_selected_grade_at_risk_rate", "At-risk rate card text, naming the grade when one is selected."
)
measure_risk_tooltip = _measure_job("risk_tooltip", (), "measure_risk_tooltip", "Tooltip text with at-risk count and rate.")
measure_total_borrowers = _measure_job("total_borrowers", (), "measure_total_borrowers", "Number of borrowers (loans).")
measure_avg_annual_income = _measure_job("avg_annual_income", (), "measure_avg_annual_income", "Mean capped annual income.")
measure_median_annual_income = _measure_job("median_annual_income", (), "measure_median_annual_income", "Exact median capped annual income.")
measure_avg_loan_to_income = _measure_job("avg_loan_to_income", (), "measure_avg_loan_to_income", "Mean loan-to-income percent.")
measure_homeowner_share = _measure_job("homeowner_share", (), "measure_homeowner_share", "Own or Mortgage loans over loans; replaces the ownership slicer.")
measure_renter_share = _measure_job("renter_share", (), "measure_renter_share", "One minus the homeowner share.")
measure_borrower_count_pct = _measure_job("borrower_share", ("income_band",), "measure_borrower_count_pct", "Loans per income band over all loans.")
measure_income_band_rank = _measure_job("income_band_rank", ("income_band",), "measure_income_band_rank", "Rank of the income band, 0 for unknown labels.")
measure_borrower_tooltip = _measure_job("borrower_tooltip", ("income_band",), "measure_borrower_tooltip", "Tooltip text with borrowers and share of the portfolio.")
measure_principal_recovery_rate = _measure_job("principal_recovery_rate", (), "measure_principal_recovery_rate", "Principal received over originations.")
measure_portfolio_net_yield = _measure_job("net_yield", (), "measure_portfolio_net_yield", "Interest received over originations.")
measure_at_risk_loan_value = _measure_job("at_risk_value", (), "measure_at_risk_loan_value", "Original amount of at-risk loans.")
measure_at_risk_recovery_rate = _measure_job("at_risk_recovery_rate", (), "measure_at_risk_recovery_rate", "Recoveries of at-risk loans over their amount.")
measure_payments_qoq_change = _measure_job(
    "payments_qoq_change", ("issue_quarter",), "measure_payments_qoq_change", "Payments change from the previous issue quarter present."
)
measure_portfolio_repayment_progress = _measure_job(
    "portfolio_repayment_progress", (), "measure_portfolio_repayment_progress", "Mean repayment progress of the portfolio."
)
measure_total_originated_label = _measure_job("originated_label", (), "measure_total_originated_label", "'$55.2M originated' style label.")
measure_interest_earned_label = _measure_job("interest_label", (), "measure_interest_earned_label", "'$3.75M earned' style label.")
measure_outstanding_label = _measure_job("outstanding_label", (), "measure_outstanding_label", "'$34.4M outstanding' style label.")
measure_page_title_risk = _measure_job("risk_title", (), "measure_page_title_risk", "Risk page title under its grade slicer.")
measure_page_title_borrower = _measure_job("borrower_title", (), "measure_page_title_borrower", "Borrower page title under its ownership slicer.")
measure_page_title_repayment = _measure_job("repayment_title", (), "measure_page_title_repayment", "Repayment page title under its term slicer.")
