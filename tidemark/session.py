"""Working folders in shared storage.

Jobs that write tables, checkpoints or staging data put them under the folder
the cluster names in ``spark.checkpoint.dir``, or under the warehouse where that
is unset, never in a machine-local temporary folder, so every executor and a
restarted driver see the same files.
"""

from __future__ import annotations

import contextlib
import posixpath
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Files that a task of a write without a sort keeps open at most.
OPEN_FILES = 64


def shared_root(spark: SparkSession) -> str:
    return (spark.conf.get(CHECKPOINT_DIR_KEY, None)
            or spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
            or spark.conf.get("spark.sql.warehouse.dir"))


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    return posixpath.join(shared_root(spark), "tidemark", f"{name}-{uuid.uuid4().hex}")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The frame written to shared storage and read again.

    Later steps then don't depend on the executors that made it, and Spark can
    split a frequent key of a join with it over tasks.
    """
    path = new_workspace(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextlib.contextmanager
def files_kept_open(spark: SparkSession) -> Iterator[None]:
    """Let tasks that write few partitions keep a file open for each, instead of sorting all their rows by partition first.

    The rows stay in their order, and a task holds none of them.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def dealt_by(frame: DataFrame, *columns: str, parts: int | None = None) -> DataFrame:
    """The frame's rows dealt out by these columns to as many parts as shuffles have at most, or to fewer ``parts``.

    Spark sizes tasks by compressed bytes.  Price rows compress so well that a
    task that reads files, or parts that Spark has put together, can hold tens
    of millions of them, too many to sort or group in memory.
    """
    most = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return frame.repartition(min(parts or most, most), *columns)
