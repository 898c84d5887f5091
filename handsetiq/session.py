"""Session helpers: a tuned local session for tests and tools, and shared work folders.

Jobs that cut lineage or keep durable progress write below the folder the
cluster names in ``spark.checkpoint.dir``. Only when that setting is missing
and Spark runs in one process (a laptop or a test) is a private temporary folder
created and registered; a cluster without the setting is an error.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "handsetiq") -> SparkSession:
    """A session configured the way the jobs expect: AQE on, UTC, no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    If the session names none, the context's checkpoint folder is used, and
    failing that, with a local master only, a fresh temporary folder is
    registered with the context. Machines of a cluster don't share such a folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not re.fullmatch(r"local(\[[^\]]*\])?", master):
        raise ValueError(f"set spark.checkpoint.dir to a folder that all machines share (master {master})")
    root = tempfile.mkdtemp(prefix="handsetiq-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext.checkpoint`` has a directory; returns the root."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of one job."""
    root = ensure_checkpoint_dir(spark)
    path = f"{root}/handsetiq-{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


class Scratch:
    """Intermediate tables of one run, written to a fresh folder that all machines share.

    Steps that start from a written table neither repeat the work before it nor
    depend on an executor's disk, and Spark sizes their joins by the files' real
    sizes. ``drop`` removes the tables of this object and nothing else.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._root = new_work_dir(spark, purpose)
        self._tables = 0

    def write(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """``df``, written and read back; with ``partition_by``, filters on that column skip the other rows' files."""
        path = f"{self._root}/table-{self._tables}"
        self._tables += 1
        (df.write.partitionBy(partition_by) if partition_by else df.write).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self) -> None:
        """Remove the tables written so far; frames that read them can't be used any more."""
        for i in range(self._tables):
            path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._root}/table-{i}")
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
