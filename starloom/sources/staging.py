"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; in local mode one is made where the session names none.

    On a cluster a folder made here would not be seen by the executors, so a missing setting is an error.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None and not re.fullmatch(r"local(\[[^]]*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="starloom-"))
    return context.getCheckpointDir()


def written(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """The rows as a Parquet table of their own, by default in the shared folder.

    Later steps read the columns they need from there, and a lost executor
    reads again instead of computing again.
    """
    path = f"{folder or shared_folder(df.sparkSession)}/{name}-{uuid4().hex}"
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def staging(spark: SparkSession) -> Iterator[str]:
    """A new folder for intermediate tables, removed at the end with all that was written there."""
    folder = f"{shared_folder(spark)}/staging-{uuid4().hex}"
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
