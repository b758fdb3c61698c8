"""CSV files that keep every value.

Written and read by the common rules: a value with a comma, a quote or a line
break is quoted, and a quote in it is doubled. An empty field is NULL and a
quoted empty one is empty text. As quoted text may hold line breaks, Spark reads
each file in one task; write many files rather than one large one.
"""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RULES = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "encoding": "UTF-8"}
# Stands for an empty field while a file is read, to tell it from quoted empty text. The one text that can't be read.
ABSENT = "\u0001absent\u0002"
HEADER_THREADS = 16


def write_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write headed CSV files to a folder, by default a new one; each begins with the names of all columns."""
    df.write.mode(mode).options(**RULES, lineSep="\n").csv(path)


def csv_headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files of ``path`` (a file or a folder) by their header; only first lines are read."""
    files = spark.read.text(path).inputFiles()

    def header(file: str) -> tuple[str, ...]:
        return tuple(name.removeprefix("﻿") for name in spark.read.options(**RULES).csv(file).columns)

    by_header = defaultdict(list)
    with ThreadPoolExecutor(HEADER_THREADS) as threads:
        for file, names in zip(files, threads.map(header, files)):
            by_header[names].append(file)
    return dict(by_header)


def read_csv(spark: SparkSession, path: str, columns: list[str], optional: tuple[str, ...] = ()) -> DataFrame:
    """The named columns of headed CSV files as text, each file by its own header, with the row's ``place``.

    Files may order their columns differently and have more of them. A file
    without one of ``columns`` is an error, unless the column is ``optional``
    and then NULL. ``place`` sorts the rows of a file as they stand in it.
    """
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("row"))
    parts = []
    for names, files in csv_headers(spark, path).items():
        missing = [c for c in columns if c not in names and c not in optional]
        if missing:
            raise ValueError(f"{files[0]} has no column {', '.join(missing)}")
        schema = ", ".join(f"`{name}` string" for name in names)
        rows = spark.read.options(**RULES, multiLine=True, nullValue=ABSENT, emptyValue="").schema(schema).csv(files)
        parts.append(rows.select(*(F.col(f"`{c}`") if c in names else F.lit(None).cast("string").alias(c) for c in columns), place.alias("place")))
    if not parts:
        return spark.createDataFrame([], ", ".join([*(f"`{c}` string" for c in columns), "place struct<file: string, row: bigint>"]))
    return reduce(DataFrame.unionByName, parts)
