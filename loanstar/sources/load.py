"""Loading and materialising the star.

``load_star`` is a full refresh: every table is read by column name, cast to
its declared type, cleared of missing-value tokens, reduced to one row per
primary key (for the fact, the lowest line wins) and written, dimensions
first.  The tables are overwritten as a whole, so running it twice leaves the
same tables.  ``load_export`` builds the same six tables from a flat export.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstar.operators.dedup import first_per_key
from loanstar.operators.model import DEFAULT_INCOME_CAP, GOOD_STATUSES, build_dimensions, first_export_lines, key_fact, split_misfits
from loanstar.plans.reports import load_sanity_kpis, outcome_by_grade
from loanstar.plans.views import VIEWS
from loanstar.session import work_dir
from loanstar.sources.delimited import write_csv
from loanstar.sources.export import reject_reasons
from loanstar.sources.publish import publish
from loanstar.sources.tables import (
    DIMENSIONS,
    PRIMARY_KEYS,
    SCHEMAS,
    columns_of,
    conform,
    read_csv_facts,
    read_csv_table,
    read_table,
    table_path,
)
from loanstar.star import Star

# Tokens a loader treats as missing in text columns.
LOAD_MISSING_TOKENS = ("n/a", "NA", "null", "")
LOAD_ORDER = DIMENSIONS + ("loan_facts",)
# Folder layout of the loaded fact: one folder per issue month, so reports
# filtered by issue date read only the months they need.
FACT_PARTITION_COLUMNS = ("date_key",)


def _null_tokens(df: DataFrame, ddl: str) -> DataFrame:
    text = [n for n, t in columns_of(ddl) if t == "string"]
    return df.withColumns({c: F.when(~F.col(c).isin(*LOAD_MISSING_TOKENS), F.col(c)) for c in text})


def _one_per_key(df: DataFrame, table: str) -> DataFrame:
    key = PRIMARY_KEYS[table]
    order = ["line_no"] if "line_no" in df.columns else [c for c in df.columns if c != key]
    return first_per_key(df, [key], order)


@dataclass
class LoadResult:
    """Rows read, loaded and skipped per table; totals of the loaded book; the loaded star."""

    counts: DataFrame
    sanity: DataFrame
    star: Star


def _read_source(spark: SparkSession, source: str, table: str, fmt: str) -> DataFrame:
    if fmt == "csv":
        if table == "loan_facts":
            return read_csv_facts(spark, os.path.join(source, "fact_loans.csv"))
        return read_csv_table(spark, os.path.join(source, f"{table}.csv"), SCHEMAS[table])
    return conform(spark.read.parquet(table_path(source, table)), SCHEMAS[table])


def write_fact(fact: DataFrame, target: str) -> None:
    """Write the fact in one folder per issue month.

    Rows are first gathered by month, so the number of files follows the size
    of the data, not tasks times months; a large month is split over tasks.
    """
    gathered = fact.hint("rebalance", *[F.col(c) for c in FACT_PARTITION_COLUMNS])
    gathered.write.mode("overwrite").partitionBy(*FACT_PARTITION_COLUMNS).parquet(table_path(target, "loan_facts"))


def load_star(spark: SparkSession, source: str, target: str, fmt: str = "parquet") -> LoadResult:
    """Reload the six star tables of ``source`` into ``target`` (Parquet, overwritten).

    With ``fmt="csv"`` the source holds headed files ``dim_*.csv`` and
    ``fact_loans.csv`` (each a file or a folder of files).  The rows read,
    loaded and skipped and the loaded book's totals are written beside the
    tables as ``load_counts`` and ``load_totals``.
    """
    counts = []
    for table in LOAD_ORDER:
        raw = _read_source(spark, source, table, fmt)
        clean = _one_per_key(_null_tokens(raw, SCHEMAS[table]), table)
        if table == "loan_facts":
            write_fact(clean.drop("line_no"), target)
        else:
            clean.write.mode("overwrite").parquet(table_path(target, table))
        loaded = spark.read.schema(SCHEMAS[table]).parquet(table_path(target, table))
        rows_loaded = loaded.agg(F.count(F.lit(1))).scalar()
        counts.append(
            raw.agg(F.count(F.lit(1)).alias("rows_read"))
            .withColumn("rows_loaded", rows_loaded)
            .select(
                F.lit(table).alias("table_name"),
                "rows_read",
                "rows_loaded",
                (F.col("rows_read") - F.col("rows_loaded")).alias("rows_skipped"),
            )
        )
    star = Star.read(spark, target, loaded=True)
    totals = write_table(load_sanity_kpis(star), table_path(target, "load_totals"))
    report = write_table(reduce(DataFrame.unionByName, counts), table_path(target, "load_counts"))
    return LoadResult(report, totals, star)


def _build_star(lines: DataFrame, target: str, cap: int | float | str, good: Iterable[str]) -> tuple[Star, DataFrame]:
    """Write the dimensions and the fact of one export line per loan, and list values that don't fit the fact's types."""
    spark = lines.sparkSession
    for name, dim in build_dimensions(lines, good).items():
        dim.write.mode("overwrite").parquet(table_path(target, name))
    dims = {name: read_table(spark, target, name) for name in DIMENSIONS}
    keyed = write_table(key_fact(lines, dims, cap), table_path(target, "keyed_lines"))
    fits, misfits = split_misfits(keyed)
    write_fact(fits, target)
    return Star.read(spark, target, loaded=True), write_table(misfits, table_path(target, "misfits"))


def load_export(
    export: DataFrame, target: str, cap: int | float | str = DEFAULT_INCOME_CAP, good: Iterable[str] = GOOD_STATUSES
) -> tuple[Star, DataFrame]:
    """Split a flat export into the six star tables under ``target``.

    Each loan's first exported line is chosen once and written; dimensions and
    fact are built from that table.  A loan with a value that does not fit the
    fact's declared types is left out and listed, value by value, in the
    ``misfits`` table.  Returns the loaded star and the misfits.
    """
    lines = write_table(first_export_lines(export), table_path(target, "export_lines"))
    return _build_star(lines, target, cap, good)


def refresh_book(
    export: DataFrame, root: str, cap: int | float | str = DEFAULT_INCOME_CAP, good: Iterable[str] = GOOD_STATUSES
) -> str:
    """Build the whole book from a new export and publish it under ``root`` as one version; returns its folder.

    Each loan's first exported line is judged once.  Unfit loans go to the
    ``rejects`` table, a row for each reason; the others make the star.  The six
    report views, the loan detail and the outcome by grade are written beside it.
    Only when all tables are there does the version replace the one before it
    (see :mod:`loanstar.sources.publish`).
    """
    spark = export.sparkSession
    folder = os.path.join(root, f"book-{uuid.uuid4().hex[:12]}")
    lines = first_export_lines(export)
    judged = write_table(lines.withColumn("reasons", reject_reasons(cap)), table_path(folder, "judged_lines"))
    write_table(judged.where(F.size("reasons") > 0).select("loan_id", F.inline("reasons")), table_path(folder, "rejects"))
    star, _ = _build_star(judged.where(F.size("reasons") == 0).drop("reasons"), folder, cap, good)
    for name, view in {**VIEWS, "outcome_by_grade": outcome_by_grade}.items():
        write_table(view(star), table_path(folder, name))
    counts = judged.agg(F.count_if(F.size("reasons") == 0).alias("loaded"), F.count_if(F.size("reasons") > 0).alias("rejected")).first()
    publish(spark, root, folder, counts["loaded"], counts["rejected"])
    return folder


def create_tables(spark: SparkSession, database: str, location: str) -> list[str]:
    """Drop and recreate the six star tables, empty and typed, as Parquet tables.

    Each table is registered in ``database`` with its data in a new folder
    under ``location/<table>``, so it is empty whatever an earlier table of that
    name left there; nothing is removed from the folder.  Returns the qualified
    table names.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    names = []
    for table in LOAD_ORDER:
        ddl = SCHEMAS[table].removesuffix(", line_no bigint") if table == "loan_facts" else SCHEMAS[table]
        name = f"{database}.{table}"
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet LOCATION '{os.path.join(location, table, uuid.uuid4().hex[:12])}'")
        names.append(name)
    return names


def insert_ignore(
    existing: DataFrame, incoming: DataFrame, keys: list[str], order: list[str], unique: Sequence[list[str]] = ()
) -> DataFrame:
    """Rows of ``incoming`` to add to ``existing``, as if inserted one by one in ``order`` with collisions ignored.

    A row is skipped if a row that is there already, or was added before it, has
    the same ``keys`` or agrees in one of the further ``unique`` column lists.
    Values of these with a NULL agree with none.  Existing rows always win and
    are never changed.  ``order`` tells all incoming rows apart but exact
    repeats.

    A skipped row doesn't stand in the way of later ones, so with several keys
    the rows are settled in rounds: those that come first for all their keys are
    added, those that collide with them are skipped, and the rest go on.  Rows
    that come first for one key but not for another can form chains; a round
    settles every chain's next row.
    """
    if not unique:
        return first_per_key(incoming, keys, order).join(existing.select(*keys).distinct(), keys, "left_anti")
    open_ = incoming.dropDuplicates(order)
    all_keys = [list(keys), *map(list, unique)]
    for columns in all_keys:
        open_ = open_.join(existing.select(*columns).distinct(), columns, "left_anti")
    work_dir(incoming.sparkSession)
    open_, added = open_.checkpoint(), []
    while not open_.isEmpty():
        marked, leads = open_, []
        for i, columns in enumerate(all_keys):
            whole = reduce(Column.__and__, [F.col(c).isNotNull() for c in columns])
            least = open_.where(whole).groupBy(*columns).agg(F.min(F.struct(*order)).alias(f"_first{i}"))
            marked = marked.join(least, columns, "left")
            leads.append(~whole | (F.struct(*order) == F.col(f"_first{i}")))
        chosen = marked.where(reduce(Column.__and__, leads)).select(*incoming.columns).checkpoint()
        added.append(chosen)
        open_ = open_.join(chosen.select(*order), order, "left_anti")
        for columns in all_keys:
            open_ = open_.join(chosen.select(*columns).distinct(), columns, "left_anti")
        open_ = open_.checkpoint()
    return reduce(DataFrame.unionByName, added, open_).select(*incoming.columns)


def insert_ignore_export(export: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Split the export at ``cutoff`` and merge the newer slice into the older.

    Returns ``(existing_loans, added_lines)``: the loan table as of the cutoff
    (first line per loan) and the newer lines it gains.
    """
    at = F.to_timestamp(F.lit(cutoff))
    older = export.where(F.col("exported_at") < at)
    newer = export.where(F.col("exported_at") >= at)
    existing = first_per_key(older, ["loan_id"], ["batch_id", "line_no"])
    added = insert_ignore(existing, newer, ["loan_id"], ["batch_id", "line_no"])
    return existing, added.select(*export.columns)


def append_table(df: DataFrame, path: str) -> DataFrame:
    """Append rows to a Parquet table and return the table read back."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.parquet(path)


def export_detail(star: Star, path: str, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Materialise the 37-column loan detail for BI tools and return it read back.

    ``partition_by`` lays the files out in one folder per value (for example
    ``("issue_year",)``), which lets readers filtering on it skip the rest.
    The detail is read back with its own schema, so column order and types
    are those of the detail whatever the layout.  CSV files (``fmt="csv"``) hold
    all columns and aren't laid out in folders; every value comes back from them
    as it was.
    """
    detail = star.detail()
    if fmt == "csv":
        write_csv(detail, path)
        return read_csv_table(star.spark, path, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in detail.schema))
    writer = detail.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return star.spark.read.format(fmt).schema(detail.schema).load(path).select(*detail.columns)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table to a location this job owns and return it read back.

    The write replaces whatever a failed earlier attempt of the same job left
    there, so the job can simply be run again.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
