"""Session settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` on the session, which the cluster
    sets to a folder every executor can reach.  Jobs never fall back to a
    machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "before running jobs that checkpoint or stream")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def tasks_for(spark: SparkSession, rows: int, rows_a_task: int) -> int:
    """How many parts ``rows`` need so that each holds about ``rows_a_task``, and at
    least as many as the session shuffles into.  Spark keeps a number that it is given,
    while its own number of parts doesn't grow with the table."""
    return max(shuffle_partitions(spark), -(-rows // rows_a_task))


def materialize(df, name: str = "table"):
    """Write ``df`` once as a parquet table below the checkpoint folder and
    read it back: the lineage is cut and every later branch reads the
    written copy.  (An eager ``checkpoint()`` of an uncached plan would
    compute it twice.)"""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def file_system(spark: SparkSession, path: str) -> tuple:
    """The store that holds ``path``, and ``path`` as that store's object."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    store, found = file_system(spark, path)
    return bool(store.exists(found))
