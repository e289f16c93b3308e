"""The raw zone: folders of JSON-lines posting files.

Records are parsed under the declared posting schema, never an inferred one,
so a clean folder and a dirty one read with the same columns and a record
whose value does not fit its type is kept as corrupt text instead of widening
the schema. Every row is tagged with its file's path (relative to the lake
root) and modification time from Spark's file metadata.

Spark's JSON reader only parses the fields a query needs, so a record with a
mistyped field the query does not read would pass as valid. ``scan_lake``
therefore writes the complete parse as Parquet before anything splits it into
valid and corrupt rows; later steps read only the columns they use.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans.model import POSTING_SCHEMA
from .control import micros_literal
from .staging import written

CORRUPT = "corrupt_record"
FILE_COLS = ("source_file", "file_modification_time")


def lake_schema() -> T.StructType:
    """The posting schema plus the column that holds unparseable records."""
    return T.StructType(POSTING_SCHEMA.fields + [T.StructField(CORRUPT, T.StringType())])


def relative_path(path: Column, root: str) -> Column:
    """The part of a file URI after the lake root, so paths do not depend on where the lake is mounted."""
    prefix = urlparse(root).path.rstrip("/") + "/"
    at = F.locate(prefix, path)
    return F.when(at > 0, path.substr(at + F.lit(len(prefix)), F.lit(1 << 30))).otherwise(path)


def record_columns() -> list[Column]:
    """The record's fields and its corrupt text; a corrupt record keeps no parsed field.

    Spark may fill some fields of a record it could not fully parse; they are
    blanked so that a corrupt record never passes partial values on.
    """
    ok = F.col(CORRUPT).isNull()
    fields = [F.when(ok, F.col(f.name)).alias(f.name) for f in POSTING_SCHEMA.fields]
    return fields + [F.col(CORRUPT)]


def read_lake(spark: SparkSession, uri: str, newer_than_micros: int | None = None) -> DataFrame:
    """Lazily parse every JSON-lines file under ``uri`` (recursively).

    With ``newer_than_micros`` only files modified strictly after that instant
    are read; the filter is on file metadata, so older files are never opened.
    """
    raw = (spark.read.schema(lake_schema())
           .option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", CORRUPT)
           .option("recursiveFileLookup", "true")
           .json(uri))
    df = raw.select(*record_columns(),
                    relative_path(F.col("_metadata.file_path"), uri).alias("source_file"),
                    F.col("_metadata.file_modification_time").alias("file_modification_time"))
    if newer_than_micros is not None:
        df = df.where(F.col("file_modification_time") > micros_literal(newer_than_micros))
    return df


def scan_lake(spark: SparkSession, uri: str, newer_than_micros: int | None = None,
              folder: str | None = None) -> DataFrame:
    """Parse the lake once into a Parquet table (see the module note); the result is safe to split.

    The table is written to ``folder``, by default the session's shared folder.
    """
    return written(read_lake(spark, uri, newer_than_micros), "lake-scan", folder)


def valid_records(scan: DataFrame) -> DataFrame:
    """Parsed records, without the corrupt-text column."""
    return scan.where(F.col(CORRUPT).isNull()).drop(CORRUPT)


def corrupt_records(scan: DataFrame) -> DataFrame:
    """Unparsed records with their text as ``invalid_data`` and their file columns."""
    return scan.where(F.col(CORRUPT).isNotNull()).select(
        F.col(CORRUPT).alias("invalid_data"), *FILE_COLS)


def quarantine_rows(scan: DataFrame, process: str, run_time: Column | None = None) -> DataFrame:
    """Corrupt records in the quarantine's layout, stamped with the run time and process."""
    now = run_time if run_time is not None else F.current_timestamp()
    bad = corrupt_records(scan)
    return bad.select("invalid_data", now.alias("processed_time"),
                      F.lit(process).alias("process_name"), *FILE_COLS)


def not_yet_quarantined(rows: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Drop rows of files the quarantine already holds (same path and modification time).

    Identical bad lines are legitimate, so rows are never de-duplicated; a
    whole file is either quarantined already or not.
    """
    seen = quarantine.select(*FILE_COLS).distinct()
    return rows.join(seen, list(FILE_COLS), "left_anti").select(*rows.columns)


def holds_whole_records(text: Column) -> Column:
    """True for quarantined text that is a complete object, or an array of objects only."""
    items = F.from_json(text, "array<struct<id string>>")
    return F.coalesce((F.size(items) > 0) & F.forall(items, lambda item: item.isNotNull()), F.lit(False))


def recovered_postings(quarantine: DataFrame) -> DataFrame:
    """Postings of quarantined lines whose only fault is a value of the wrong type.

    Every value that does not fit its declared type is NULL; ``nulled`` counts
    these per posting. Text that ``holds_whole_records`` refuses gives no row. The
    parser quarantines a line once per object in it, so a line with several
    objects is taken once, while equal lines of a file all count. Returns the
    posting fields with the file's columns and ``nulled``.
    """
    applicant = POSTING_SCHEMA["applicants"].dataType.elementType

    def parsed(schema: str | T.DataType) -> Column:
        return F.from_json("invalid_data", schema)

    def lost(given: Column, kept: Column) -> Column:
        return (given.isNotNull() & kept.isNull()).cast("long")

    # The same text read three ways: as declared, with these fields as plain text, and one level further down.
    ways = F.arrays_zip(
        parsed(T.ArrayType(POSTING_SCHEMA)).alias("typed"),
        parsed("array<struct<benefits string, adverts string, applicants string>>").alias("given"),
        parsed("array<struct<adverts struct<activeDays string>, applicants array<string>>>").alias("inner"))
    lines = F.ceil(F.col("copies") / F.size(ways)).cast("int")
    rows = (quarantine.where(holds_whole_records(F.col("invalid_data")))
            .groupBy(*FILE_COLS, "invalid_data").agg(F.count("*").alias("copies"))
            .select(*FILE_COLS, F.explode(F.flatten(F.array_repeat(ways, lines))).alias("r"))
            .select(*FILE_COLS, "r.typed", "r.given", "r.inner"))

    # One applicant that is no object would void the whole list, so each is read by itself.
    people = F.transform("inner.applicants", lambda a: F.struct(
        a.alias("given"), F.when(a.startswith("{"), F.from_json(a, applicant)).alias("typed"),
        F.from_json(a, "struct<age string, skills string>").alias("inner")))
    lost_in_people = F.aggregate("people", F.lit(0).cast("long"), lambda n, p: n + F.when(
        p["typed"].isNull(), lost(p["given"], p["typed"])).otherwise(
        lost(p["inner"]["age"], p["typed"]["age"]) + lost(p["inner"]["skills"], p["typed"]["skills"])))
    nulled = (lost(F.col("given.benefits"), F.col("typed.benefits")) + lost(F.col("given.adverts"), F.col("typed.adverts"))
              + lost(F.col("given.applicants"), F.col("people"))
              + lost(F.col("inner.adverts.activeDays"), F.col("typed.adverts.activeDays"))
              + F.coalesce(lost_in_people, F.lit(0)))
    fields = [F.transform("people", lambda p: p["typed"]).alias(f.name) if f.name == "applicants"
              else F.col(f"typed.{f.name}") for f in POSTING_SCHEMA.fields]
    return rows.withColumn("people", people).select(*fields, *FILE_COLS, nulled.alias("nulled"))


def file_summary(scan: DataFrame) -> DataFrame:
    """Valid and corrupt record counts per file, with the file's modification time."""
    return (scan.groupBy(*FILE_COLS)
            .agg(F.count_if(F.col(CORRUPT).isNull()).alias("valid_rows"),
                 F.count_if(F.col(CORRUPT).isNotNull()).alias("corrupt_rows")))


def corrupt_reasons(scan: DataFrame) -> DataFrame:
    """Corrupt records per file and reason, to tell feed bugs from noise.

    Reasons, from the record text: ``not_an_object`` (a bare value such as
    ``42`` or ``null``), ``array_item`` (an array holding a bad element),
    ``malformed`` (an object that is not valid JSON, such as cut-off text) and
    ``wrong_type`` (valid JSON whose values do not fit the declared types).
    """
    text = F.trim(F.col(CORRUPT))
    reason = (F.when(text.startswith("["), "array_item")
              .when(~text.startswith("{"), "not_an_object")
              .when(F.json_object_keys(text).isNull(), "malformed")
              .otherwise("wrong_type"))
    return (scan.where(F.col(CORRUPT).isNotNull())
            .groupBy(*FILE_COLS, reason.alias("reason")).agg(F.count("*").alias("records")))
