"""Loading the star from the lake: the writes, in a restart-safe order.

A load reads the control-log mark of its process, parses only files modified
strictly after it, and appends, in this order: corrupt records to the
quarantine, new members to the four dimensions, new facts, and finally one
control-log row. All of it becomes visible at once, as a new version of the
warehouse (``sources.versions``): a load that stops leaves the warehouse as it
was, and of two loads at the same time one is refused. Each step also compares
with what is already stored, so files loaded again store nothing twice. A run
with no new file writes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import date_key_of
from ..sources import control, lake
from ..sources.staging import staging, written
from ..sources.tables import create_if_missing, read_table, table_path
from ..sources.versions import Change, table_folders
from . import loads
from .postings import posting_current_state
from .model import (CONTROL_LOG_SCHEMA, DIMENSIONS, FACTS, QUARANTINE_SCHEMA,
                    STAR_SCHEMAS, DimensionSpec, FactSpec)

MAIN_PROCESS = "job_postings_dw"
LOAD_TABLES = ("quarantine", "dim_company", "dim_job_info", "dim_job_post_status",
               "dim_applicant", "fact_job_post", "fact_job_applicant", "control_log")
TABLE_SCHEMAS: dict[str, T.StructType] = {
    **STAR_SCHEMAS, "quarantine": QUARANTINE_SCHEMA, "control_log": CONTROL_LOG_SCHEMA}

SUMMARY_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                               T.StructField("rows_added", T.LongType())])


def summary(spark: SparkSession, counts: dict[str, int],
            tables: tuple[str, ...] = LOAD_TABLES) -> DataFrame:
    """``(table_name, rows_added)`` for the given tables (by default every table a load writes)."""
    return spark.createDataFrame([(t, int(counts.get(t, 0))) for t in tables], SUMMARY_SCHEMA)


# Facts may be stored partitioned by the month of their date key (``yyyyMM``).
MONTH_PARTITION = "time_month"


def member_table(spec: DimensionSpec) -> str:
    """The table that holds a dimension's ``loads.member_index``."""
    return f"{spec.name}_members"


MEMBER_SCHEMA = "member string, key string"


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A warehouse table under its declared schema; a missing table reads as empty."""
    return _read_folders(spark, table_folders(spark, root, name), name)


def stored_in(change: Change, name: str) -> DataFrame:
    """A table as the change has it so far."""
    return _read_folders(change.spark, change.folders(name), name)


def _read_folders(spark: SparkSession, folders: list[str], name: str,
                  wanted: Callable[[DataFrame], DataFrame] = lambda part: part) -> DataFrame:
    """The rows of some folders of a table; ``wanted`` filters each, which may be partitioned by month or not."""
    schema = TABLE_SCHEMAS[name]
    parts = [wanted(read_table(spark, folder, schema)).select(*schema.fieldNames()) for folder in folders]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def month_of_key(key_col: str = "id_dim_time"):
    """The ``yyyyMM`` partition value of a date key (NULL for a NULL key)."""
    return F.substring(F.col(key_col), 1, 6)


def stored_facts_for(spark: SparkSession, root: str, fact: FactSpec, grains: DataFrame,
                     folders: list[str] | None = None) -> DataFrame:
    """The stored facts that a batch's grains can collide with.

    A fact's grain includes its date key, so where facts are partitioned by
    month only the months the batch produces are read: their list (at most one
    value per calendar month) becomes a literal partition filter. Facts without
    partitions are read whole. ``folders`` hold the table, by default as it is stored.
    """
    months = [r[0] for r in grains.select(month_of_key().alias("m")).distinct().collect()]
    # Spark may read the partition values as numbers; compare them as text.
    same_month = F.col(MONTH_PARTITION).cast("string").isin([m for m in months if m is not None])
    if None in months:
        same_month = same_month | F.col(MONTH_PARTITION).isNull()
    return _read_folders(spark, folders or table_folders(spark, root, fact.name), fact.name,
                         lambda part: part.where(same_month) if MONTH_PARTITION in part.columns else part)


def merge_folders(spark: SparkSession, root: str, tables: tuple[str, ...] = tuple(TABLE_SCHEMAS)) -> list[str]:
    """Write tables that many loads have spread over folders to one folder each; returns their names."""
    with Change(spark, root) as change:
        spread = [name for name in tables if len(change.folders(name)) > 1]
        for name in spread:
            parts = [read_table(spark, folder, TABLE_SCHEMAS[name]) for folder in change.folders(name)]
            if any(MONTH_PARTITION in part.columns for part in parts):
                rows = stored_in(change, name).withColumn(MONTH_PARTITION, month_of_key())
                change.replace(name, rows.repartition(MONTH_PARTITION), [MONTH_PARTITION])
            else:
                change.replace(name, stored_in(change, name))
    return spread


def replace_dimension(change: Change, spec: DimensionSpec, rows: DataFrame) -> None:
    """Let these rows be the whole dimension; the next load indexes its members anew."""
    change.replace(spec.name, rows)
    change.forget(member_table(spec))


def create_tables(spark: SparkSession, root: str, skip: set[str] | frozenset[str] = frozenset()) -> list[str]:
    """Create every missing star, quarantine and control table (empty, with its schema)."""
    return [name for name, schema in TABLE_SCHEMAS.items()
            if name not in skip and create_if_missing(spark, table_path(root, name), schema)]


def load_warehouse(spark: SparkSession, lake_uri: str, root: str, process: str = MAIN_PROCESS,
                   key_mode: str = "hash", run_time: dt.datetime | None = None,
                   after_write: Callable[[str, int], None] | None = None,
                   partition_facts: bool = False) -> dict[str, int]:
    """Load the lake's new files into the warehouse at ``root``; returns rows added per table.

    ``after_write(table, rows)`` is called after every append, for progress
    reporting; an exception it raises stops the load there. With
    ``partition_facts`` new facts are written partitioned by the month of
    their date key (choose it when the fact tables are created; a table keeps
    one layout), so later loads read only the months they touch.
    """
    change = Change(spark, root)
    mark = control.mark_micros(stored_in(change, "control_log"), process)
    with staging(spark) as folder:
        scan = lake.scan_lake(spark, lake_uri, newer_than_micros=mark, folder=folder)
        return load_scan(spark, scan, root, process, key_mode, run_time, after_write, partition_facts, change)


def load_scan(spark: SparkSession, scan: DataFrame, root: str, process: str = MAIN_PROCESS,
              key_mode: str = "hash", run_time: dt.datetime | None = None,
              after_write: Callable[[str, int], None] | None = None,
              partition_facts: bool = False, change: Change | None = None) -> dict[str, int]:
    """Load one parsed batch (rows of ``lake.scan_lake``'s layout) into the warehouse.

    The batch must be a written table, so that its
    split into valid and corrupt rows does not depend on the columns read.
    ``change`` is the change to write to, if the batch was chosen by what it shows as stored.
    """
    counts = {t: 0 for t in LOAD_TABLES}
    if scan.isEmpty():
        return counts

    when = run_time or dt.datetime.now(dt.timezone.utc)
    now = F.timestamp_micros(F.lit(int(when.timestamp() * 1_000_000)))

    def added(name: str, rows: int) -> None:
        counts[name] = rows
        if after_write is not None:
            after_write(name, rows)

    with change or Change(spark, root) as change:
        # Only quarantined files at least as new as the batch's oldest file can be
        # the batch's own files; the bound is pushed to the quarantine scan.
        oldest = scan.agg(F.min(F.unix_micros("file_modification_time")).alias("m")).first()["m"]
        known = stored_in(change, "quarantine").where(
            F.col("file_modification_time") >= control.micros_literal(oldest))
        fresh = lake.not_yet_quarantined(lake.quarantine_rows(scan, process, now), known)
        added("quarantine", change.append("quarantine", fresh))
        load_postings(change, lake.valid_records(scan), added, key_mode, partition_facts)
        added("control_log", change.append("control_log", control.control_row(scan, process, now)))
    return counts


def stored_members(change: Change, spec: DimensionSpec) -> DataFrame:
    """A dimension's member index; it is built from the whole dimension once, then extended by every load."""
    name = member_table(spec)
    if name not in change.tables:
        change.replace(name, loads.member_index(spec, stored_in(change, spec.name)))
    return change.spark.read.schema(MEMBER_SCHEMA).parquet(*change.folders(name))


def add_members(change: Change, spec: DimensionSpec, batch: DataFrame, key_mode: str = "hash") -> int:
    """Append a batch's new members to a dimension and its index; returns their number."""
    rows = loads.unindexed_members(spec, batch, stored_members(change, spec), key_mode)
    n = change.append(spec.name, rows)
    if n:
        new = _read_folders(change.spark, change.folders(spec.name)[-1:], spec.name)
        change.append(member_table(spec), loads.member_index(spec, new))
    return n


def add_facts(change: Change, fact: FactSpec, batch: DataFrame, key_mode: str = "hash",
              partition_facts: bool = False) -> int:
    """Append a batch's new facts, whose members the dimensions already hold; returns their number."""
    with staging(change.spark) as folder:
        grains = written(loads.fact_grains(fact, batch), fact.name, folder)
        indexes = {d.name: stored_members(change, d) for d in DIMENSIONS if d.name in fact.dimensions}
        stored = stored_facts_for(change.spark, change.root, fact, grains, change.folders(fact.name))
        new = loads.missing_facts(fact, grains, indexes, stored, key_mode)
        if partition_facts:
            return change.append(fact.name, new.withColumn(MONTH_PARTITION, month_of_key()), [MONTH_PARTITION])
        return change.append(fact.name, new)


def load_postings(change: Change, batch: DataFrame, added: Callable[[str, int], None] = lambda name, rows: None,
                  key_mode: str = "hash", partition_facts: bool = False) -> None:
    """Append a batch of parsed postings: new dimension members first, then new facts.

    ``added(table, rows)`` is called after each table.
    """
    for spec in DIMENSIONS:
        added(spec.name, add_members(change, spec, batch, key_mode))
    for fact in FACTS:
        added(fact.name, add_facts(change, fact, batch, key_mode, partition_facts))


def backfill_warehouse(spark: SparkSession, lake_uri: str, root: str, process: str = MAIN_PROCESS,
                       key_mode: str = "hash", partition_facts: bool = False) -> dict[str, int]:
    """Build the star from every lake file, creating any missing table first.

    With no control log the mark is 1900-01-01, so every file forms one batch.
    A partitioned fact table is left for the load to create, since an empty
    flat table would fix its layout.
    """
    skip = {f.name for f in FACTS} if partition_facts else set()
    create_tables(spark, root, skip)
    return load_warehouse(spark, lake_uri, root, process, key_mode, partition_facts=partition_facts)


# --- single-table loads ---------------------------------------------------------

def _appended(change: Change, name: str, rows: int) -> DataFrame:
    """The rows that the change's last append added to a table."""
    return _read_folders(change.spark, change.folders(name)[-1:] if rows else [], name)


def load_dimension(spark: SparkSession, spec: DimensionSpec, batch: DataFrame, root: str,
                   key_mode: str = "hash") -> DataFrame:
    """Append a batch's new members to one dimension; returns the appended rows."""
    with Change(spark, root) as change:
        return _appended(change, spec.name, add_members(change, spec, batch, key_mode))


def load_fact(spark: SparkSession, spec: FactSpec, batch: DataFrame, root: str,
              key_mode: str = "hash") -> DataFrame:
    """Append a batch's new facts to one fact table; returns the appended rows.

    The dimensions must already hold the batch's members (load them first).
    """
    with Change(spark, root) as change:
        return _appended(change, spec.name, add_facts(change, spec, batch, key_mode))


def rewrite_table(df: DataFrame, uri: str) -> DataFrame:
    """Write a new version of a table (for example, collapsed to its grain) to a new location.

    The location must not exist yet: nothing already stored is replaced, so
    the old version stays readable until the caller switches to the new one.
    """
    df.write.mode("errorifexists").parquet(uri)
    return df.sparkSession.read.parquet(uri)


def rewrite_facts(collapsed: DataFrame, uri: str) -> DataFrame:
    """Write collapsed facts to a new location in the fact table's own schema.

    ``collapsed`` has the fact columns and ``copies``, the stored rows per grain,
    which is returned with the rows but not stored: loads can go on with the new
    version in place of the old one.
    """
    rows = collapsed.checkpoint()
    rewrite_table(rows.drop("copies"), uri)
    return rows


# --- calendar -------------------------------------------------------------------

def calendar_rows(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One calendar row per day from ``start`` to ``end``, both included.

    Days are generated by a distributed range, not on the driver.
    """
    days = (end - start).days + 1
    first = F.lit(start.isoformat()).cast("date")
    rows = spark.range(max(days, 0)).select(F.date_add(first, F.col("id").cast("int")).alias("date"))
    return rows.select(date_key_of(F.col("date")).alias("id_dim_time"), "date",
                       F.year("date").alias("year"), F.month("date").alias("month"),
                       F.dayofmonth("date").alias("day"))


def missing_days(spark: SparkSession, stored: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Calendar rows of the range whose key the stored calendar lacks."""
    have = stored.select("id_dim_time").distinct()
    return calendar_rows(spark, start, end).join(have, "id_dim_time", "left_anti")


def extend_calendar(spark: SparkSession, root: str, start: dt.date, end: dt.date) -> DataFrame:
    """Append the missing days of a range to the stored calendar; returns the appended rows."""
    with Change(spark, root) as change:
        new = missing_days(spark, stored_in(change, "dim_time"), start, end)
        return _appended(change, "dim_time", change.append("dim_time", new))


# --- control log and current postings -----------------------------------------

def append_control_row(spark: SparkSession, postings: DataFrame, root: str,
                       process: str = MAIN_PROCESS) -> DataFrame:
    """Append the control-log row for the postings newer than the process's mark.

    Call it after every other write of the load. An empty batch appends
    nothing. Returns the appended row (or no row).
    """
    with Change(spark, root) as change:
        mark = control.mark_micros(stored_in(change, "control_log"), process)
        batch = postings.where(F.col("file_modification_time") > control.micros_literal(mark))
        return _appended(change, "control_log", change.append("control_log", control.control_row(batch, process)))


CURRENT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("source_file", T.StringType()),
    T.StructField("file_modification_time", T.TimestampType()),
    T.StructField("status", T.StringType()), T.StructField("publication_text", T.StringType()),
    T.StructField("active_days", T.LongType()), T.StructField("deliveries", T.LongType()),
])


def merge_current_postings(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch into the current-postings table: the latest delivery per id wins.

    Deliveries add up; both sides are reduced to one row per id by ``max_by``,
    a plain aggregate, so no id's history is gathered in one place.
    """
    fresh = posting_current_state(batch)
    both = current.select(*CURRENT_SCHEMA.fieldNames()).unionByName(fresh)
    fmt = F.col("file_modification_time")
    latest = F.max_by(F.struct("source_file", "file_modification_time", "status",
                               "publication_text", "active_days"), fmt)
    merged = both.groupBy("id").agg(latest.alias("r"), F.sum("deliveries").alias("deliveries"))
    return merged.select("id", "r.source_file", "r.file_modification_time", "r.status",
                         "r.publication_text", "r.active_days",
                         F.col("deliveries").cast("long").alias("deliveries"))


def upsert_current_postings(spark: SparkSession, batch: DataFrame, current_uri: str,
                            out_uri: str) -> DataFrame:
    """Write the upserted current-postings table to ``out_uri`` and read it back.

    Parquet files cannot be rewritten while being read, so the upsert is
    written as a new version at a location that does not exist yet; the first
    version may use the same location as the (still absent) current table.
    """
    current = read_table(spark, current_uri, CURRENT_SCHEMA)
    if out_uri == current_uri and not current.isEmpty():
        raise ValueError("upsert an existing table into a new location")
    merge_current_postings(current, batch).write.mode("errorifexists").parquet(out_uri)
    return spark.read.parquet(out_uri)
