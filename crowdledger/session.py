"""Session settings and shared storage locations.

Jobs cut lineage and publish stage tables under shared storage. The location is
read from the session: ``crowdledger.output.root`` when set, otherwise a folder
under the cluster's ``spark.checkpoint.dir``. Library code never picks a
machine-local folder by itself.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

OUTPUT_ROOT_CONF = "crowdledger.output.root"
INPUT_PARTITIONS_CONF = "crowdledger.input.partitions"

# Settings that suit the pipeline at any scale: adaptive execution re-plans joins
# and partition counts from runtime sizes, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "crowdledger", conf: dict | None = None) -> SparkSession:
    """Create or get a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Holds a session setting for the queries that are made inside the block, then puts the old value back."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def single_use_shuffles(spark: SparkSession):
    """Queries that run inside the block delete their shuffle files as soon as they end. Otherwise these
    stay until the driver collects garbage, and a job of many steps keeps those of all steps on disk."""
    return session_setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    Taken from the context, else from ``spark.checkpoint.dir``. Only a local-mode
    session with neither gets a fresh scratch folder of its own; on a cluster an
    unset folder is an error, since a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        conf_path = spark.conf.get("spark.checkpoint.dir", None)
        if conf_path:
            sc.setCheckpointDir(conf_path)
            path = sc.getCheckpointDir()
    if not path and sc.master.startswith("local"):
        sc.setCheckpointDir(os.path.join(tempfile.mkdtemp(prefix="crowdledger-"), "checkpoints"))
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to shared storage "
            "(or call SparkContext.setCheckpointDir) before running crowdledger jobs."
        )
    return path


def output_root(spark: SparkSession) -> str:
    """Where pipeline stage tables and exports are written."""
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/crowdledger-output"
