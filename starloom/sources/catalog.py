"""Expose the stored star as catalog tables, typed and commented, over their files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..plans.model import STAR_SCHEMAS, STAR_TABLES

# Column descriptions of the serving schema, table by table in stored order.
COLUMN_COMMENTS: dict[str, dict[str, str]] = {
    "dim_time": {
        "id_dim_time": "Primary key of this dimension. Surrogate key",
        "date": "Date in format yyyy-MM-dd",
        "year": "Year of the date value",
        "month": "Month of the date value",
        "day": "Day of the date value",
    },
    "dim_company": {
        "id_dim_company": "Primary key of this dimension. Surrogate key",
        "company": "Name of the company",
        "sector": "Sector the company belongs to",
        "city": "City where the company is located at",
    },
    "dim_job_info": {
        "id_dim_job_info": "Primary key of this dimension. Surrogate key",
        "job_title": "Job title",
        "benefits": "Array of benefits offered by the company in the job",
    },
    "dim_job_post_status": {
        "id_dim_job_post_status": "Primary key of this dimension. Surrogate key",
        "post_status": "Post status (Active, Inactive or Deleted)",
    },
    "dim_applicant": {
        "id_dim_applicant": "Primary key of this dimension. Surrogate key",
        "first_name": "First name of the applicant",
        "last_name": "Last name of the applicant",
        "full_name": "Concatenation of first_name and last_name",
        "age": "Age of the applicant",
        "skills": "Array of skills that the applicant has",
    },
    "fact_job_post": {
        "id_fact_job_post": "Primary key of this fact table. Surrogate key",
        "job_id": "Job Id. Degenerate Dimension",
        "id_dim_time": "Foreign key to time dimension",
        "id_dim_company": "Foreign key to company dimension",
        "id_dim_job_info": "Foreign key to job info dimension",
        "id_dim_job_post_status": "Foreign key to job post status dimension",
        "active_days": "Number of days the job post was active",
    },
    "fact_job_applicant": {
        "id_fact_applicant": "Primary key of this fact table. Surrogate key",
        "job_id": "Job Id. Degenerate Dimension",
        "id_dim_time": "Foreign key to time dimension",
        "id_dim_company": "Foreign key to company dimension",
        "id_dim_job_info": "Foreign key to job info dimension",
        "id_dim_job_post_status": "Foreign key to job post status dimension",
        "id_dim_applicant": "Foreign key to applicant dimension",
    },
}

_COLUMN_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in
                               ("table_name", "column_name", "data_type", "comment")])


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish_star(spark: SparkSession, locations: dict[str, str], database: str) -> DataFrame:
    """Register each star table over its files, with typed, commented columns.

    ``locations`` maps a star table name (``dim_time`` ...) to the folder or
    file holding it. The files are read in place; nothing is copied. Returns
    one row per registered column as the catalog reports it.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in STAR_TABLES:
        if name not in locations:
            continue
        comments = COLUMN_COMMENTS[name]
        cols = ",\n  ".join(f"`{f.name}` {f.dataType.simpleString()} COMMENT {_quote(comments[f.name])}"
                           for f in STAR_SCHEMAS[name].fields)
        _unregister_external(spark, database, name)
        spark.sql(f"CREATE TABLE `{database}`.`{name}` (\n  {cols}\n) USING parquet "
                  f"LOCATION {_quote(locations[name])}")
    return describe_star(spark, database, [n for n in STAR_TABLES if n in locations])


def _unregister_external(spark: SparkSession, database: str, name: str) -> None:
    """Forget an earlier registration so the table can point at new files.

    Only tables over external files are dropped, which removes their catalog
    entry and leaves the files; a managed table of that name is an error.
    """
    if not spark.catalog.tableExists(name, database):
        return
    kind = spark.catalog.getTable(f"{database}.{name}").tableType
    if kind != "EXTERNAL":
        raise ValueError(f"{database}.{name} exists and is not an external table")
    spark.sql(f"DROP TABLE `{database}`.`{name}`")


def describe_star(spark: SparkSession, database: str, tables: list[str]) -> DataFrame:
    """``(table_name, column_name, data_type, comment)`` of registered tables, from the catalog."""
    rows = [(t, c.name, c.dataType, c.description)
            for t in tables for c in spark.catalog.listColumns(t, database)]
    return spark.createDataFrame(rows, _COLUMN_SCHEMA)
