"""Intermediate tables in the session's shared checkpoint folder.

A staged table is written once as Parquet and read back: later readers prune its columns,
its lineage is cut, and it survives lost executors. Every folder is new, made by this run,
and is deleted by ``drop`` or, at the latest, when the Python process ends.
"""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from ordermill.session import ensure_checkpoint_dir

_MADE: dict[str, SparkSession] = {}
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_DOCS = 1000
SPLIT_BYTES, SHARE_BYTES = "spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own in the shared folder, deleted when the process ends."""
    path = f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    _MADE[path] = spark
    return path


@contextmanager
def setting(spark: SparkSession, name: str, value: str, default: str | None = None) -> Iterator[None]:
    """Give a session setting another value for a while; ``default`` is what it has if nobody set it."""
    before = spark.conf.get(name, default) if default is not None else spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def staged_texts(df: DataFrame, name: str) -> DataFrame:
    """Like ``staged`` for a table that Python workers make from whole documents. Those are long
    rows: Spark's usual 10,000 at a time fill an executor's memory, so workers get ``BATCH_DOCS``."""
    with setting(df.sparkSession, ARROW_ROWS, str(BATCH_DOCS)):
        return staged(df, name)


@contextmanager
def short_tasks(spark: SparkSession) -> Iterator[None]:
    """Give jobs that group keys less data a task. Keys compress to a few bytes each, so a task of
    Spark's usual size would hold over ten million of them in memory."""
    with setting(spark, SPLIT_BYTES, "16m"), setting(spark, SHARE_BYTES, "4m"):
        yield


def stage(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` to a new folder; return it as read back, with the folder's path. The shuffle
    files behind it are deleted at once, as nobody reads them again."""
    path = new_folder(df.sparkSession, name)
    with setting(df.sparkSession, CLEANUP, "true", default="false"):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Like ``stage`` for tables that stay until the process ends."""
    return stage(df, name)[0]


def drop(path: str) -> None:
    """Delete a folder made by ``new_folder`` in this process; other paths are refused."""
    spark = _MADE.pop(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


@atexit.register
def _drop_all() -> None:
    for path in list(_MADE):
        try:
            drop(path)
        except (Py4JError, OSError):  # the JVM has gone already
            return
