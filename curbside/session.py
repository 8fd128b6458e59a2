"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that persist tables or cut lineage write below the folder the cluster
names in ``spark.checkpoint.dir``. The library only reads that setting; the
caller (a deployment, a test) decides where it points.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "curbside",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings the operators assume.

    Times in the tables are local wall clock, so the session zone is UTC and
    they show as written. AQE re-plans joins by measured size and splits
    skewed shuffle partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Read from the session: the SparkContext's checkpoint folder, else the
    ``spark.checkpoint.dir`` setting. Raises when neither is set, because a
    machine-local fallback would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = sc.getConf().get("spark.checkpoint.dir", None)
        if folder:
            sc.setCheckpointDir(folder)
            folder = sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        # A single-machine session has no other executors to reach the folder.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="curbside-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def use_wall_clock(spark: SparkSession) -> None:
    """Read stored times as the wall clock they were written in.

    The sensor tables keep local wall-clock times as UTC instants, so every
    date, hour and range comparison must run with the session zone at UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/curbside/{job}/{uuid.uuid4().hex}"
