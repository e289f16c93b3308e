"""The job-postings star, declared as data.

A :class:`DimensionSpec` says how to derive a dimension's members from a batch
of postings, which columns form the natural key and how the stored table is
laid out. A :class:`FactSpec` says how to derive fact rows, which dimensions
they reference and what the grain and measures are. One dimension loader and
one fact loader (``plans.loads``) serve every spec.

Member rules, shared by dimensions, facts and reports:

- company, sector, city and title: NULL becomes ``'Unknown'``; nothing is trimmed
  and case is kept.
- benefits and skills: sorted ascending by code point with NULL items last, so
  lists compare as multisets; NULL and ``[]`` stay distinct.
- post status: the raw ``adverts.status`` text, NULL included.
- applicant names: each space-separated word capitalised, the rest lower-cased.
- every comparison of members is NULL-safe.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import date_key
from ..functions.text import fill_unknown, join_words, proper_case, sort_items

S = T.StringType()
STRINGS = T.ArrayType(T.StringType())

APPLICANT_SCHEMA = T.StructType([
    T.StructField("firstName", S),
    T.StructField("lastName", S),
    T.StructField("age", T.LongType()),
    T.StructField("skills", STRINGS),
    T.StructField("applicationDate", S),
])

ADVERTS_SCHEMA = T.StructType([
    T.StructField("status", S),
    T.StructField("publicationDateTime", S),
    T.StructField("activeDays", T.LongType()),
])

# The declared shape of one raw posting record.
POSTING_SCHEMA = T.StructType([
    T.StructField("id", S),
    T.StructField("company", S),
    T.StructField("sector", S),
    T.StructField("city", S),
    T.StructField("title", S),
    T.StructField("benefits", STRINGS),
    T.StructField("adverts", ADVERTS_SCHEMA),
    T.StructField("applicants", T.ArrayType(APPLICANT_SCHEMA)),
])

CONTROL_LOG_SCHEMA = T.StructType([
    T.StructField("process_name", S),
    T.StructField("runtime", T.TimestampType()),
    T.StructField("last_data", T.TimestampType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("invalid_data", S),
    T.StructField("processed_time", T.TimestampType()),
    T.StructField("process_name", S),
    T.StructField("source_file", S),
    T.StructField("file_modification_time", T.TimestampType()),
])

DIM_TIME_SCHEMA = T.StructType([
    T.StructField("id_dim_time", S),
    T.StructField("date", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
])


# --- member expressions over a postings row --------------------------------

def company_cols() -> list[Column]:
    return [fill_unknown("company").alias("company"), fill_unknown("sector").alias("sector"),
            fill_unknown("city").alias("city")]


def job_info_cols() -> list[Column]:
    return [fill_unknown("title").alias("job_title"), sort_items("benefits").alias("benefits")]


def status_cols() -> list[Column]:
    return [F.col("adverts.status").alias("post_status")]


def applicant_cols(elem: str = "a") -> list[Column]:
    first = proper_case(F.col(f"{elem}.firstName"))
    last = proper_case(F.col(f"{elem}.lastName"))
    return [
        first.alias("first_name"),
        last.alias("last_name"),
        join_words(first, last).alias("full_name"),
        F.col(f"{elem}.age").alias("age"),
        sort_items(F.col(f"{elem}.skills")).alias("skills"),
    ]


def publication_key() -> Column:
    return date_key(F.col("adverts.publicationDateTime"))


def application_elements(postings: DataFrame, *keep: str) -> DataFrame:
    """One row per non-NULL applicant element, as struct ``a`` plus its 1-based ``position``.

    ``keep`` names postings columns to carry along. NULL and empty lists give
    no rows; NULL elements are counted in positions but not emitted.
    """
    exploded = postings.select(*keep, F.posexplode("applicants").alias("pos0", "a"))
    return (exploded.where(F.col("a").isNotNull())
            .withColumn("position", (F.col("pos0") + 1).cast("int"))
            .drop("pos0"))


def dated_applications(postings: DataFrame, *keep: str) -> DataFrame:
    """The elements the applicant dimension uses: non-NULL, with an application date text."""
    return application_elements(postings, *keep).where(F.col("a.applicationDate").isNotNull())


# --- declarative specs -----------------------------------------------------

@dataclass(frozen=True)
class DimensionSpec:
    """One dimension of the star.

    ``members`` maps a batch of postings to rows of the natural-key columns
    (plus derived columns such as ``full_name``); ``natural_key`` lists the
    columns that decide whether two members are the same, and ``derived`` adds
    the derived columns to rows that have only these.
    """

    name: str
    key: str
    natural_key: tuple[str, ...]
    columns: tuple[str, ...]
    members: Callable[[DataFrame], DataFrame]
    schema: T.StructType
    bounded: bool = False  # True when the table stays small whatever the data volume
    derived: Callable[[DataFrame], DataFrame] = lambda members: members

    @property
    def table(self) -> str:
        return self.name


@dataclass(frozen=True)
class FactSpec:
    """One fact table: its rows, the dimensions they reference, grain and measures."""

    name: str
    key: str
    rows: Callable[[DataFrame], DataFrame]
    dimensions: tuple[str, ...]
    measures: tuple[str, ...]
    schema: T.StructType


def _company_members(batch: DataFrame) -> DataFrame:
    return batch.select(*company_cols())


def _job_info_members(batch: DataFrame) -> DataFrame:
    return batch.select(*job_info_cols())


def _status_members(batch: DataFrame) -> DataFrame:
    return batch.select(*status_cols())


def _applicant_members(batch: DataFrame) -> DataFrame:
    return dated_applications(batch).select(*applicant_cols())


def _schema(*pairs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in pairs])


DIM_COMPANY = DimensionSpec(
    name="dim_company", key="id_dim_company",
    natural_key=("company", "sector", "city"),
    columns=("id_dim_company", "company", "sector", "city"),
    members=_company_members,
    schema=_schema(("id_dim_company", S), ("company", S), ("sector", S), ("city", S)),
)
DIM_JOB_INFO = DimensionSpec(
    name="dim_job_info", key="id_dim_job_info",
    natural_key=("job_title", "benefits"),
    columns=("id_dim_job_info", "job_title", "benefits"),
    members=_job_info_members,
    schema=_schema(("id_dim_job_info", S), ("job_title", S), ("benefits", STRINGS)),
)
DIM_JOB_POST_STATUS = DimensionSpec(
    name="dim_job_post_status", key="id_dim_job_post_status",
    natural_key=("post_status",),
    columns=("id_dim_job_post_status", "post_status"),
    members=_status_members,
    schema=_schema(("id_dim_job_post_status", S), ("post_status", S)),
    bounded=True,
)
DIM_APPLICANT = DimensionSpec(
    name="dim_applicant", key="id_dim_applicant",
    natural_key=("first_name", "last_name", "age", "skills"),
    columns=("id_dim_applicant", "first_name", "last_name", "full_name", "age", "skills"),
    members=_applicant_members,
    schema=_schema(("id_dim_applicant", S), ("first_name", S), ("last_name", S),
                   ("full_name", S), ("age", T.LongType()), ("skills", STRINGS)),
    derived=lambda members: members.withColumn("full_name", join_words("first_name", "last_name")),
)

DIMENSIONS = (DIM_COMPANY, DIM_JOB_INFO, DIM_JOB_POST_STATUS, DIM_APPLICANT)
DIMENSIONS_BY_NAME = {d.name: d for d in DIMENSIONS}


def _post_rows(batch: DataFrame) -> DataFrame:
    return batch.select(
        F.col("id").alias("job_id"),
        publication_key().alias("id_dim_time"),
        *company_cols(), *job_info_cols(), *status_cols(),
        F.col("adverts.activeDays").alias("active_days"),
    )


def _applicant_rows(batch: DataFrame) -> DataFrame:
    elems = dated_applications(batch, "id", "company", "sector", "city", "title", "benefits", "adverts")
    return elems.select(
        F.col("id").alias("job_id"),
        date_key(F.col("a.applicationDate")).alias("id_dim_time"),
        *company_cols(), *job_info_cols(), *status_cols(), *applicant_cols(),
    )


FACT_JOB_POST = FactSpec(
    name="fact_job_post", key="id_fact_job_post", rows=_post_rows,
    dimensions=("dim_company", "dim_job_info", "dim_job_post_status"),
    measures=("active_days",),
    schema=_schema(("id_fact_job_post", S), ("job_id", S), ("id_dim_time", S),
                   ("id_dim_company", S), ("id_dim_job_info", S), ("id_dim_job_post_status", S),
                   ("active_days", T.LongType())),
)
FACT_JOB_APPLICANT = FactSpec(
    name="fact_job_applicant", key="id_fact_applicant", rows=_applicant_rows,
    dimensions=("dim_company", "dim_job_info", "dim_job_post_status", "dim_applicant"),
    measures=(),
    schema=_schema(("id_fact_applicant", S), ("job_id", S), ("id_dim_time", S),
                   ("id_dim_company", S), ("id_dim_job_info", S), ("id_dim_job_post_status", S),
                   ("id_dim_applicant", S)),
)
FACTS = (FACT_JOB_POST, FACT_JOB_APPLICANT)

STAR_SCHEMAS: dict[str, T.StructType] = {
    "dim_time": DIM_TIME_SCHEMA,
    **{d.name: d.schema for d in DIMENSIONS},
    **{f.name: f.schema for f in FACTS},
}
STAR_TABLES = ("dim_time", "dim_company", "dim_job_info", "dim_job_post_status",
               "dim_applicant", "fact_job_post", "fact_job_applicant")
