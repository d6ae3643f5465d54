"""Shared storage locations for tables that a job writes when the caller names no folder.

Jobs that write a table (reports, incremental loads, stream sinks and their
checkpoints) take an output folder. When the caller passes none, a fresh
folder is taken under the session's checkpoint directory, the shared folder
that every executor can reach (``SparkContext.setCheckpointDir`` or the
setting ``spark.checkpoint.dir``). A session without one falls back to its
warehouse folder, which is shared storage too. The library never picks a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The folder that the driver and all executors can write to."""
    root = (
        spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.checkpoint.dir", None)
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path in the shared folder, named after ``name``."""
    return f"{shared_root(spark)}/tarmac-{name}-{uuid.uuid4().hex[:12]}"


def stored_bytes(spark: SparkSession, path: str) -> int:
    """The size of the file or folder at ``path``, 0 if there is none."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.getContentSummary(path).getLength() if store.exists(path) else 0


class Scratch:
    """Tables that only serve to make another one: all of them are removed at the end of the ``with`` block.

    Write what is to stay with :func:`written` before the block ends; a frame
    that still reads a scratch table can't be used after it.
    """

    def __init__(self, spark: SparkSession):
        self._spark, self._folders = spark, []

    def written(self, df: DataFrame, name: str) -> DataFrame:
        """As :func:`written`, for the time of the block."""
        self._folders.append(fresh_folder(self._spark, name))
        return _rewritten(df, self._folders[-1])

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        hadoop = self._spark.sparkContext._jsc.hadoopConfiguration()
        for folder in self._folders:
            path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(hadoop).delete(path, True)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh shared folder and read it back.

    The result has no lineage behind it: a lost executor costs a re-read of the
    files, not a second run of the work that made them.
    """
    return _rewritten(df, fresh_folder(df.sparkSession, name))


def replaced(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the table at ``path``, in place of what it held, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _rewritten(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
