"""Session settings and the shared work folder.

Every job runs on a caller-provided :class:`SparkSession`.  ``get_session`` is a
convenience for scripts and tests; on a cluster the session comes from the
platform and only :func:`work_dir` is needed.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# coalesces shuffle partitions at run time, skewed join partitions are split,
# and timestamps are read in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def get_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "loanstar", conf: dict[str, str] | None = None
) -> SparkSession:
    """Build or reuse a session with the recommended settings (plus ``conf``)."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate and output tables.

    It is the cluster's checkpoint folder (``spark.checkpoint.dir`` or the one
    set on the SparkContext).  Only a local session without one gets a fresh
    private folder, which is then also used as its checkpoint folder.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder.removeprefix("file:")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.removeprefix("file:")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
    folder = tempfile.mkdtemp(prefix="loanstar-")
    sc.setCheckpointDir(folder)
    return folder


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A folder that did not exist before, under the shared work folder."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
