"""Where jobs put the tables they write.

Jobs that materialise results (ingested feeds, quarantines, exports, stored
upsert tables, streaming checkpoints) write below the folder the cluster names
in ``spark.checkpoint.dir``.  That folder is shared by every executor, so the
written tables survive the loss of any one machine.  Each run takes a fresh
sub-folder, so concurrent runs never overwrite each other.
"""

from __future__ import annotations

import sys
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    A local-mode session (driver and executors in one process) without one
    gets a fresh folder of its own; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not folder and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="keywise-checkpoints-"))
        folder = sc.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach (for example an object-store or HDFS path)"
        )
    return folder.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder below the shared checkpoint folder."""
    return f"{shared_dir(spark)}/keywise-{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffle_partitions(spark: SparkSession, number: int | None):
    """Queries started inside use ``number`` shuffle partitions, if given.  A
    started query has its own copy of the settings, so the session's value is
    restored afterwards."""
    if not number:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(number))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def small_batches(spark: SparkSession) -> None:
    """From now on Spark hands rows to Python in batches of at most 4 MB,
    unless the session has a limit of its own.

    Every task holds its batch several times over: as Arrow vectors, as bytes
    on their way and in the Python worker.  Spark's own limits let whole texts
    fill tens of megabytes each time.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "4m")


def report(message: str) -> None:
    """Tell whoever started the job how it went."""
    print(message, file=sys.stderr)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the cluster's shared folder and read it
    back: the plan above it is not run again, and losing an executor loses
    none of it."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` and the path object, for
    the small metadata steps (existence checks, markers) done on the Spark
    driver."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))
