"""The control log: one row per load, recording the newest file time it consumed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The mark of a process that never logged a file time.
DEFAULT_MARK = dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)
DEFAULT_MARK_MICROS = int((DEFAULT_MARK - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))
                          .total_seconds()) * 1_000_000


def _default_mark() -> Column:
    return F.timestamp_micros(F.lit(DEFAULT_MARK_MICROS))


def high_water_marks(log: DataFrame) -> DataFrame:
    """``(process_name, mark)`` per process: its newest ``last_data``, else 1900-01-01 UTC."""
    return (log.groupBy("process_name")
            .agg(F.coalesce(F.max("last_data"), _default_mark()).alias("mark")))


def mark_micros(log: DataFrame, process: str) -> int:
    """One process's mark as epoch microseconds (a single value to the driver).

    Returned as a number rather than a timestamp so that no time zone of the
    driver's Python process can shift it; it becomes a literal filter that
    lets Spark skip older files without opening them.
    """
    row = (log.where(F.col("process_name") == F.lit(process))
           .agg(F.max(F.unix_micros("last_data")).alias("m")).first())
    return DEFAULT_MARK_MICROS if row is None or row["m"] is None else int(row["m"])


def micros_literal(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


def control_row(batch: DataFrame, process: str, run_time: Column | None = None,
                time_col: str = "file_modification_time") -> DataFrame:
    """The row a load appends: process, run time and newest file time; none for an empty batch."""
    now = run_time if run_time is not None else F.current_timestamp()
    return (batch.agg(F.max(time_col).alias("last_data"))
            .where(F.col("last_data").isNotNull())
            .select(F.lit(process).alias("process_name"), now.alias("runtime"), "last_data"))


# --- reference SQL (DuckDB) ---------------------------------------------------

HIGH_WATER_MARK_SQL = """
SELECT process_name, coalesce(max(last_data), TIMESTAMPTZ '1900-01-01 00:00:00+00') AS mark
FROM control_log GROUP BY process_name"""

INCREMENTAL_SCAN_SQL = """
SELECT id, source_file, file_modification_time FROM postings
WHERE file_modification_time > (
  SELECT coalesce(max(last_data), TIMESTAMPTZ '1900-01-01 00:00:00+00') FROM control_log
  WHERE process_name = 'job_postings_dw')"""


def load_freshness(log: DataFrame) -> DataFrame:
    """Per process: runs logged, runs without a file time, and the lag from newest file to run.

    ``lag_hours`` is the run time minus the newest file time it consumed; a
    growing lag means files are waiting longer before they are loaded.
    """
    lag = (F.unix_micros("runtime") - F.unix_micros("last_data")) / F.lit(3_600_000_000.0)
    return (log.groupBy("process_name")
            .agg(F.count("*").alias("runs"),
                 F.count_if(F.col("last_data").isNull()).alias("runs_without_data"),
                 F.max("runtime").alias("last_run"),
                 F.avg(lag).alias("avg_lag_hours"), F.max(lag).alias("max_lag_hours")))


LOAD_FRESHNESS_SQL = """
SELECT process_name, count(*) AS runs, count(*) FILTER (WHERE last_data IS NULL) AS runs_without_data,
       max(runtime) AS last_run,
       avg((epoch_us(runtime) - epoch_us(last_data)) / 3600000000.0) AS avg_lag_hours,
       max((epoch_us(runtime) - epoch_us(last_data)) / 3600000000.0) AS max_lag_hours
FROM control_log GROUP BY process_name"""
