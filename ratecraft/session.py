"""Session helpers: where jobs write tables and checkpoints.

Jobs never pick a machine-local folder.  They write under the shared folder
that the session names in ``spark.checkpoint.dir`` (or the SparkContext's
checkpoint directory, or else the warehouse folder), so that results and
lineage cuts survive the loss of an executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints, read from the session."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir") + "/shared"
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext at the shared folder if it has no checkpoint dir yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark) + "/rdd")


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared folder, unique for this call."""
    return f"{shared_dir(spark)}/ratecraft/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder.

    The checkpointed plan keeps its output partitioning, so later joins and
    aggregates on the same keys do not shuffle again.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stash(df: DataFrame, name: str) -> DataFrame:
    """Cut the lineage of a large intermediate by writing it as Parquet in the shared folder.

    Unlike an RDD checkpoint, the Parquet copy is compressed and later scans
    read only the columns and rows they need.
    """
    return write_table(df, new_path(df.sparkSession, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


class State:
    """The state of an iterative job: every write replaces the table of the step before."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name, self.path = spark, name, None

    def write(self, df: DataFrame) -> DataFrame:
        """Write the next state, which may be computed from the current one, and return it read back."""
        before, self.path = self.path, new_path(self.spark, self.name)
        table = write_table(df, self.path)
        if before:
            old = self.spark._jvm.org.apache.hadoop.fs.Path(before)
            old.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(old, True)
        return table


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int | None = None,
    app: str = "ratecraft",
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A session with the settings these jobs are written for.

    AQE re-plans joins at runtime (broadcast when a side turns out small,
    split skewed partitions of hot items and users) and coalesces small
    shuffle partitions.  ``shuffle_partitions`` is the number of partitions
    a shuffle starts with, before AQE coalesces them; leave it unset on a
    cluster, where it should come from the cluster configuration and be
    large enough for the biggest shuffle (a few thousand at 100 TB), and set
    it small for a local session.  ``checkpoint_dir`` names the shared
    folder for tables and checkpoints when the cluster configuration does
    not.
    """
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
