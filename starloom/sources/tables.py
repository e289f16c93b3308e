"""Parquet tables of the warehouse, read under a declared schema."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    """Location of a warehouse table under a root folder or URI."""
    return f"{root.rstrip('/')}/{name}"


def file_system(spark: SparkSession, uri: str):
    """The Hadoop file system and path of a URI, as the session is configured to reach it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, uri: str) -> bool:
    fs, path = file_system(spark, uri)
    return fs.exists(path)


def read_table(spark: SparkSession, uri: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table; with a schema, a missing or empty location reads as no rows.

    With a schema the stored files are read under it (columns by name), which
    is how dimensions are read; without one the files' own schema is used and
    a missing table is an error.
    """
    if schema is None:
        return spark.read.parquet(uri)
    return spark.read.schema(schema).parquet(uri) if exists(spark, uri) else spark.createDataFrame([], schema)


def create_if_missing(spark: SparkSession, uri: str, schema: T.StructType) -> bool:
    """Write an empty table with the schema when none exists; True if it was created."""
    try:
        spark.read.parquet(uri)
        return False
    except AnalysisException as err:
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        spark.createDataFrame([], schema).write.mode("append").parquet(uri)
        return True
