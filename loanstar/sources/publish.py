"""Publishing many tables as one version.

A refresh writes its tables to a new folder that nobody reads yet.  The last
thing it does is to append one row with that folder to the list of versions,
which is a single file and so appears at once.  Readers ask for the latest
version, and see all of its tables or none; a run that fails before its end
leaves the version before it in place.
"""

from __future__ import annotations

import datetime
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSIONS = "published_at timestamp, folder string, loaded bigint, rejected bigint"


def versions(spark: SparkSession, root: str) -> DataFrame:
    """All versions published under ``root``: when, where, and how many loans were loaded and rejected."""
    try:
        return spark.read.schema(VERSIONS).parquet(os.path.join(root, "versions"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], VERSIONS)


def publish(spark: SparkSession, root: str, folder: str, loaded: int, rejected: int) -> None:
    """Make the tables in ``folder`` the latest version."""
    now = datetime.datetime.now(datetime.timezone.utc)
    row = spark.createDataFrame([(now, folder, loaded, rejected)], VERSIONS)
    row.coalesce(1).write.mode("append").parquet(os.path.join(root, "versions"))


def latest(spark: SparkSession, root: str) -> str | None:
    """The folder of the latest version; None before the first."""
    row = versions(spark, root).orderBy(F.desc("published_at"), "folder").first()
    return row and row["folder"]
