"""Spark session settings and the shared work folder.

Jobs that persist intermediate or published tables write under the folder
the cluster names in ``spark.checkpoint.dir``; that folder is shared by all
executors, so a lost executor never takes a written table with it.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "adcast",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured for these jobs.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    ones at run time, which matters because one sponsorship line item can
    hold a large share of all delivery rows.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        # Checkpointed intermediates are removed once nothing references them.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session; only when nothing is configured (a local test
    session) a private folder is created and registered as the checkpoint
    directory so ``DataFrame.checkpoint`` works the same way.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        ctx_dir = spark.sparkContext.getCheckpointDir()
        if ctx_dir:
            return ctx_dir.rsplit("/", 1)[0]
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        conf_dir = tempfile.mkdtemp(prefix="adcast-checkpoints-")
        spark.sparkContext.setCheckpointDir(conf_dir)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(conf_dir)
    return conf_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialized in the shared checkpoint folder, its lineage cut.

    Used where one intermediate result feeds several actions, so it is
    computed once and survives the loss of the executors that computed it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def small_broadcasts(spark: SparkSession, most: int = 256 << 10) -> Iterator[None]:
    """Joins run inside broadcast tables of up to ``most`` bytes only.

    For jobs with a hundred joins: each broadcast passes through Spark's driver,
    and together they would fill it long before one of them reaches Spark's own limit.
    """
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    if not before.startswith("-"):  # broadcasts aren't turned off
        spark.conf.set(name, str(most))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of one job inside the shared folder."""
    run_id = run_id or uuid.uuid4().hex
    return os.path.join(shared_dir(spark), "adcast", job, run_id)
