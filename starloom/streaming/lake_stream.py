"""File-stream loads of the raw lake.

Raw JSON files are read as a file stream under the declared schema and landed,
fully parsed, in a Parquet landing table (all columns, so a mistyped field
always marks its record corrupt, whatever later steps read). The stream's
checkpoint remembers every file taken, so a restart takes no file twice.
Streams run with ``availableNow``: they take what has arrived, in as many
micro-batches as needed, and stop.

The warehouse step then loads the landed rows of files it has not loaded
yet, tracked in a ledger of (source_file, file_modification_time) written
after the warehouse tables, with the same restart-safe steps as the batch
load. Landing through a table keeps Python callbacks out of the stream
(``foreachBatch`` would need one) and gives a replayable bronze copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from ..functions.dates import date_key, utc_day_number
from ..plans import warehouse
from ..sources import control, lake
from ..sources.tables import read_table, table_path

STREAM_PROCESS = "job_postings_dw_stream"
# Files older than this, relative to the newest file seen, are still taken.
MAX_FILE_AGE = "36500d"

# Landed rows carry the time of the micro-batch that landed them (recorded in
# the stream's offset log, so a retried batch keeps it) and its UTC day number,
# by which the landing table is partitioned.
LANDED_AT = "landed_at"
LANDED_DAY = "landed_day"

# How many tasks list files: by default one for every file or folder.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

LEDGER_SCHEMA = T.StructType([T.StructField("source_file", T.StringType()),
                              T.StructField("file_modification_time", T.TimestampType()),
                              T.StructField(LANDED_AT, T.TimestampType())])


def take_available(spark: SparkSession, stream: DataStreamWriter) -> None:
    """Run a stream over what has arrived, then stop.

    Every micro-batch lists its files anew. One task a file costs more than the
    look at the file, so the listing is dealt to as many tasks as there are cores.
    """
    before = spark.conf.get(LISTING_TASKS, None)
    spark.conf.set(LISTING_TASKS, str(spark.sparkContext.defaultParallelism))
    try:
        stream.trigger(availableNow=True).start().awaitTermination()
    finally:
        if before is None:
            spark.conf.unset(LISTING_TASKS)
        else:
            spark.conf.set(LISTING_TASKS, before)


def raw_stream(spark: SparkSession, lake_uri: str, newer_than_micros: int | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of parsed lake records with their file path and modification time."""
    reader = (spark.readStream.schema(lake.lake_schema())
              .option("mode", "PERMISSIVE")
              .option("columnNameOfCorruptRecord", lake.CORRUPT)
              .option("recursiveFileLookup", "true")
              .option("maxFileAge", MAX_FILE_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.json(lake_uri)
    out = raw.select(*lake.record_columns(),
                     lake.relative_path(F.col("_metadata.file_path"), lake_uri).alias("source_file"),
                     F.col("_metadata.file_modification_time").alias("file_modification_time"))
    if newer_than_micros is not None:
        out = out.where(F.col("file_modification_time") > control.micros_literal(newer_than_micros))
    landed = F.current_timestamp()
    return out.select("*", landed.alias(LANDED_AT), utc_day_number(landed).alias(LANDED_DAY))


def land_raw(spark: SparkSession, lake_uri: str, landing_uri: str, checkpoint_uri: str,
             newer_than_micros: int | None = None,
             max_files_per_trigger: int | None = None) -> None:
    """Land every not-yet-taken lake file in the landing table, then stop."""
    take_available(spark, raw_stream(spark, lake_uri, newer_than_micros, max_files_per_trigger)
                   .writeStream.format("parquet")
                   .partitionBy(LANDED_DAY)
                   .option("path", landing_uri)
                   .option("checkpointLocation", checkpoint_uri))


def landed_rows(spark: SparkSession, landing_uri: str, after_micros: int | None = None) -> DataFrame:
    """The landing table (empty before the first landing), optionally only rows landed after an instant.

    The day partition of the instant bounds what is listed and read; the exact
    time comparison then drops the earlier rows of that day.
    """
    rows = read_table(spark, landing_uri, T.StructType(
        lake.lake_schema().fields + list(LEDGER_SCHEMA.fields)
        + [T.StructField(LANDED_DAY, T.IntegerType())]))
    if after_micros is None:
        return rows
    day = after_micros // (86_400 * 1_000_000)
    return rows.where((F.col(LANDED_DAY) >= F.lit(day))
                      & (F.col(LANDED_AT) > control.micros_literal(after_micros)))


_MARK_SCHEMA = T.StructType([T.StructField("mark_micros", T.LongType())])


def starting_mark(spark: SparkSession, root: str, state_uri: str, process: str) -> int:
    """The control-log mark the stream started from, saved with its state.

    A new stream takes the files newer than its process's mark. From then on
    its own file log decides what is new, so a file arriving late with an
    older time is still taken (the batch load, which only compares times,
    would skip it); the saved mark keeps the filter the same on every restart.
    """
    uri = table_path(state_uri, "starting_mark")
    saved = read_table(spark, uri, _MARK_SCHEMA).first()
    if saved is not None:
        return int(saved["mark_micros"])
    mark = control.mark_micros(warehouse.read_stored(spark, root, "control_log"), process)
    spark.createDataFrame([(mark,)], _MARK_SCHEMA).write.mode("errorifexists").parquet(uri)
    return mark


def stream_load(spark: SparkSession, lake_uri: str, root: str, state_uri: str,
                process: str = STREAM_PROCESS, key_mode: str = "hash",
                max_files_per_trigger: int | None = None,
                partition_facts: bool = False) -> dict[str, int]:
    """Stream newly arrived lake files into the warehouse at ``root``; returns rows added per table.

    ``state_uri`` holds the stream's checkpoint, the landing table and the
    ledger of loaded files. Only files newer than the process's control-log
    mark are taken, whatever order they arrive in.

    The file stream lands new files in any number of micro-batches; everything
    landed since the last run is then loaded as one batch, with the batch
    load's steps (quarantine, dimensions, then facts, then a control-log row).
    The result does not depend on how the files were spread over micro-batches.
    The ledger entry comes last: a run stopped before it loads the same files
    again, which adds nothing twice.
    """
    landing = table_path(state_uri, "landing")
    ledger_uri = table_path(state_uri, "loaded_files")
    mark = starting_mark(spark, root, state_uri, process)
    land_raw(spark, lake_uri, landing, table_path(state_uri, "landing_checkpoint"), mark,
             max_files_per_trigger)

    loaded = read_table(spark, ledger_uri, LEDGER_SCHEMA)
    last = loaded.agg(F.max(F.unix_micros(LANDED_AT)).alias("m")).first()["m"]
    batch = landed_rows(spark, landing, last)
    if batch.isEmpty():
        return {t: 0 for t in warehouse.LOAD_TABLES}
    counts = warehouse.load_scan(spark, batch, root, process, key_mode, partition_facts=partition_facts)
    (batch.groupBy(*lake.FILE_COLS).agg(F.max(LANDED_AT).alias(LANDED_AT))
     .write.mode("append").parquet(ledger_uri))
    return {t: counts.get(t, 0) for t in warehouse.LOAD_TABLES}


def stream_quarantine(spark: SparkSession, lake_uri: str, quarantine_uri: str,
                      state_uri: str) -> DataFrame:
    """Route corrupt records of newly arrived files to the quarantine table, as a stream.

    Records are landed fully parsed first, then a second stream over the
    landing table appends the corrupt ones; both keep checkpoints, so a
    restart adds no row for a file already read. The second stream takes landed
    files of any age, however long after the landing it runs.
    """
    landing = table_path(state_uri, "landing")
    land_raw(spark, lake_uri, landing, table_path(state_uri, "landing_checkpoint"))
    schema = landed_rows(spark, landing).schema
    bad = (spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE).parquet(landing)
           .where(F.col(lake.CORRUPT).isNotNull())
           .select(F.col(lake.CORRUPT).alias("invalid_data"), *lake.FILE_COLS))
    take_available(spark, bad.writeStream.format("parquet").option("path", quarantine_uri)
                   .option("checkpointLocation", table_path(state_uri, "quarantine_checkpoint")))
    return spark.read.parquet(quarantine_uri)


# --- streams over arriving posting rows -----------------------------------------

def postings_stream(spark: SparkSession, arrivals_uri: str, schema: T.StructType,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    reader = (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
              .option("maxFileAge", MAX_FILE_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(arrivals_uri)


def daily_post_counts(spark: SparkSession, arrivals_uri: str, schema: T.StructType,
                      checkpoint_uri: str) -> DataFrame:
    """Running count of postings per publication day, late rows included.

    No watermark: a row counts whenever it arrives. The per-day counts live in
    the stream's state store (one row per day, so bounded by the calendar),
    and the result is read from there, also after a restart that finds no new
    file. A restart resumes from the checkpoint and counts no row twice.
    """
    counts = (postings_stream(spark, arrivals_uri, schema)
              .select(date_key(F.col("adverts.publicationDateTime")).alias("id_dim_time"))
              .where(F.col("id_dim_time").isNotNull())
              .groupBy("id_dim_time").agg(F.count("*").alias("posts")))
    take_available(spark, counts.writeStream.outputMode("update").format("noop")
                   .option("checkpointLocation", checkpoint_uri))
    return (spark.read.format("statestore").load(checkpoint_uri)
            .select("key.id_dim_time", F.col("value.count").alias("posts")))


def first_deliveries(spark: SparkSession, arrivals_uri: str, schema: T.StructType,
                     checkpoint_uri: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each job id once, with the time and name of its first file, as files stream in.

    The state store keeps the earliest delivery of every id seen, without a
    lateness limit, and the result is read from there, also after a restart that
    finds no new file. Deliveries are reduced before they are dealt out by id, so
    an id delivered very often is no single task's work.
    """
    firsts = (postings_stream(spark, arrivals_uri, schema, max_files_per_trigger)
              .where(F.col("id").isNotNull())
              .groupBy("id").agg(F.min(F.struct("file_modification_time", "source_file"))))
    take_available(spark, firsts.writeStream.outputMode("update").format("noop")
                   .option("checkpointLocation", checkpoint_uri))
    return (spark.read.format("statestore").load(checkpoint_uri)
            .select("key.id", F.col("value.min.file_modification_time").alias("first_seen"),
                    F.col("value.min.source_file").alias("source_file")))
