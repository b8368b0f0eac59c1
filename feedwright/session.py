"""Spark session defaults and the shared work folder used by jobs that write.

All jobs run on whatever session the caller passes in.  ``build_session`` is a convenience for
scripts and tests; on a cluster the session comes from the platform and only the SQL settings
in ``SQL_DEFAULTS`` matter.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from feedwright.sources.storage import make_dirs

# Settings every job relies on.  ANSI mode makes a bad trial-day count fail the job instead of
# turning into NULL; AQE coalesces small shuffles and splits skewed join partitions at run time.
SQL_DEFAULTS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "feedwright", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library defaults and the web UI switched off."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            # In local mode the driver JVM is the only executor; give it room for shuffles.
            builder = builder.config("spark.driver.memory", os.environ.get("FEEDWRIGHT_DRIVER_MEMORY", "8g"))
    for key, value in SQL_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_sql_defaults(spark: SparkSession) -> None:
    """Set the library's SQL settings on an existing session."""
    for key, value in SQL_DEFAULTS.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, as a Hadoop path.

    On a cluster this must be shared storage that survives the loss of any executor, so a
    session that names none is an error there.  Only a local master (a laptop or a test run)
    gets a fresh local folder, registered so that later calls in the same session agree.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            root = tempfile.mkdtemp(prefix="feedwright-checkpoint-")
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def fresh_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    path = f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    make_dirs(spark, path)
    return path


@contextmanager
def unsorted_partitions(spark: SparkSession, folders: int) -> Iterator[None]:
    """Let writes with ``partitionBy`` keep a file open for each of up to ``folders`` folders at once.

    Otherwise every task first sorts its whole rows by folder, which spills where they are many.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(folders))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


ROWS_PER_PARTITION = 500_000


@contextmanager
def partitions_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Let shuffles of about so many rows begin with enough partitions for each to be sorted in memory.

    Adaptive execution joins those that turn out small.  The session's own number is the least.
    """
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = spark.conf.get(setting, None)
    least = int(before or spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set(setting, str(max(least, rows // ROWS_PER_PARTITION)))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def publish(spark: SparkSession, name: str, path: str) -> None:
    """Make stored Parquet files readable by ``name``, in this and (with a shared catalog) later sessions."""
    location = path.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{location}`")


def stored_path(df: DataFrame, label: str) -> str:
    """Write ``df`` as Parquet to a new folder under the checkpoint root; returns the folder."""
    path = f"{checkpoint_root(df.sparkSession)}/{label}-{uuid.uuid4().hex[:12]}"
    df.write.option("compression", "zstd").parquet(path)
    return path


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint root and read it back.

    Cuts the lineage like ``checkpoint()`` and fixes the rows: whatever is computed from the
    result sees the same row ids and partition-dependent values, also after an executor is lost.
    """
    return df.sparkSession.read.schema(df.schema).parquet(stored_path(df, label))
