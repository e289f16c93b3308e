"""Ready-to-run jobs over a folder of Parquet tables.

Each job takes a SparkSession and the folder (or URI) holding the tables as
``<name>.parquet`` and returns a lazy DataFrame. Raw postings are the
``postings`` table; the stored star is ``wh_<table>``; the run log is
``control_log``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .plans import loads, postings as P, star
from .plans.model import DIMENSIONS_BY_NAME, FACT_JOB_APPLICANT, FACT_JOB_POST
from .sources import control
from .sources.catalog import publish_star
from .sources.jdbc import serving_rows

MAIN_PROCESS = "job_postings_dw"
STORED_STAR = ("wh_dim_time", "wh_dim_company", "wh_dim_job_info", "wh_dim_job_post_status",
               "wh_dim_applicant", "wh_fact_job_post", "wh_fact_job_applicant")
DIM_OF_KEY = {"id_dim_time": "wh_dim_time", "id_dim_company": "wh_dim_company",
              "id_dim_job_info": "wh_dim_job_info",
              "id_dim_job_post_status": "wh_dim_job_post_status",
              "id_dim_applicant": "wh_dim_applicant"}


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _postings(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "postings")


def _star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: table(spark, root, name) for name in STORED_STAR}


# --- reports over raw postings ------------------------------------------------

def report_posts(spark: SparkSession, root: str) -> DataFrame:
    return P.report_posts(_postings(spark, root))


def posts_rollup_sector_year(spark: SparkSession, root: str) -> DataFrame:
    return P.posts_rollup_sector_year(_postings(spark, root))


def top_companies_per_sector(spark: SparkSession, root: str) -> DataFrame:
    return P.top_companies_per_sector(_postings(spark, root))


def monthly_post_trend(spark: SparkSession, root: str) -> DataFrame:
    return P.monthly_post_trend(_postings(spark, root))


def open_posts_per_day(spark: SparkSession, root: str) -> DataFrame:
    return P.open_posts_per_day(_postings(spark, root))


def report_applicants(spark: SparkSession, root: str) -> DataFrame:
    return P.report_applicants(_postings(spark, root))


def status_mix_by_year(spark: SparkSession, root: str) -> DataFrame:
    return P.status_mix_by_year(_postings(spark, root))


def status_value_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.status_value_counts(_postings(spark, root))


def posting_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return P.posting_null_profile(_postings(spark, root))


def publication_date_keys(spark: SparkSession, root: str) -> DataFrame:
    return P.publication_date_keys(_postings(spark, root))


def unparseable_dates(spark: SparkSession, root: str) -> DataFrame:
    return P.unparseable_dates(_postings(spark, root))


def late_postings(spark: SparkSession, root: str) -> DataFrame:
    return P.late_postings(_postings(spark, root))


def posting_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    return P.posting_redeliveries(_postings(spark, root))


def posting_status_changes(spark: SparkSession, root: str) -> DataFrame:
    return P.posting_status_changes(_postings(spark, root))


def posting_current_state(spark: SparkSession, root: str) -> DataFrame:
    return P.posting_current_state(_postings(spark, root))


def top_posts_by_applicants(spark: SparkSession, root: str) -> DataFrame:
    return P.top_posts_by_applicants(_postings(spark, root))


def applications_flat(spark: SparkSession, root: str) -> DataFrame:
    return P.applications_flat(_postings(spark, root))


def applicant_names(spark: SparkSession, root: str) -> DataFrame:
    return P.applicant_names(_postings(spark, root))


def repeat_applicants(spark: SparkSession, root: str) -> DataFrame:
    return P.repeat_applicants(_postings(spark, root))


def time_to_apply(spark: SparkSession, root: str) -> DataFrame:
    return P.time_to_apply(_postings(spark, root))


def skill_demand(spark: SparkSession, root: str) -> DataFrame:
    return P.skill_demand(_postings(spark, root))


def benefit_frequency(spark: SparkSession, root: str) -> DataFrame:
    return P.benefit_frequency(_postings(spark, root))


def talent_pool_components(spark: SparkSession, root: str) -> DataFrame:
    return P.talent_pool_components(_postings(spark, root))


def approx_distinct_applicants_per_company(spark: SparkSession, root: str) -> DataFrame:
    return P.approx_distinct_applicants_per_company(_postings(spark, root))


def approx_active_days_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return P.approx_active_days_quantiles(_postings(spark, root))


def approx_distinct_posts_per_month(spark: SparkSession, root: str) -> DataFrame:
    return P.approx_distinct_posts_per_month(_postings(spark, root))


def approx_top_titles(spark: SparkSession, root: str) -> DataFrame:
    return P.approx_top_titles(_postings(spark, root))


# --- incremental bookkeeping ----------------------------------------------------

def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    return control.high_water_marks(table(spark, root, "control_log"))


def incremental_batch(spark: SparkSession, root: str, process: str = MAIN_PROCESS) -> DataFrame:
    """Landed postings rows from files strictly newer than the process's mark."""
    mark = control.mark_micros(table(spark, root, "control_log"), process)
    return _postings(spark, root).where(
        F.col("file_modification_time") > control.micros_literal(mark))


def incremental_scan(spark: SparkSession, root: str) -> DataFrame:
    """Landed postings rows (id and file) from files strictly newer than the main load's mark."""
    return incremental_batch(spark, root).select("id", "source_file", "file_modification_time")


def control_log_row(spark: SparkSession, root: str) -> DataFrame:
    """The control-log row the main load would append for its incremental batch."""
    return control.control_row(incremental_batch(spark, root), MAIN_PROCESS)


# --- dimension and fact loads over a batch of postings --------------------------

def _dim_new(spark: SparkSession, root: str, name: str) -> DataFrame:
    spec = DIMENSIONS_BY_NAME[name]
    return loads.dimension_new_rows(spec, _postings(spark, root), table(spark, root, "wh_" + name))


def dim_company_new(spark: SparkSession, root: str) -> DataFrame:
    """New company members of the postings batch, keyed, that the stored dimension lacks."""
    return _dim_new(spark, root, "dim_company")


def dim_job_info_new(spark: SparkSession, root: str) -> DataFrame:
    """New (title, sorted benefits) members of the postings batch, keyed."""
    return _dim_new(spark, root, "dim_job_info")


def dim_job_post_status_new(spark: SparkSession, root: str) -> DataFrame:
    """New raw status values (NULL included) of the postings batch, keyed."""
    return _dim_new(spark, root, "dim_job_post_status")


def dim_applicant_new(spark: SparkSession, root: str) -> DataFrame:
    """New normalised applicant members (dated elements only) of the postings batch, keyed."""
    return _dim_new(spark, root, "dim_applicant")


def dims_after_batch(batch: DataFrame, stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every dimension as it stands after the batch's new members are added."""
    out = {}
    for name, spec in DIMENSIONS_BY_NAME.items():
        added = loads.dimension_new_rows(spec, batch, stored[name])
        out[name] = loads.dimension_after(spec, stored[name], added)
    return out


def _fact_new(spark: SparkSession, root: str, spec) -> DataFrame:
    batch = _postings(spark, root)
    stored = {name: table(spark, root, "wh_" + name) for name in DIMENSIONS_BY_NAME}
    dims = dims_after_batch(batch, stored)
    return loads.fact_new_rows(spec, batch, dims, table(spark, root, "wh_" + spec.name))


def fact_job_post_new(spark: SparkSession, root: str) -> DataFrame:
    """New post facts of the postings batch, one per grain not already stored."""
    return _fact_new(spark, root, FACT_JOB_POST)


def fact_job_applicant_new(spark: SparkSession, root: str) -> DataFrame:
    """New application facts of the postings batch, one per grain not already stored."""
    return _fact_new(spark, root, FACT_JOB_APPLICANT)


def company_members_symmetric_difference(spark: SparkSession, root: str) -> DataFrame:
    return loads.company_members_symmetric_difference(_postings(spark, root),
                                                      table(spark, root, "wh_dim_company"))


def star_lookup_misses(spark: SparkSession, root: str) -> DataFrame:
    """Batch rows (applicant elements for applicants) whose member no stored dimension row carries."""
    batch = _postings(spark, root)
    parts = []
    for label, name in (("company", "dim_company"), ("job_info", "dim_job_info"),
                        ("job_post_status", "dim_job_post_status"), ("applicant", "dim_applicant")):
        miss = loads.lookup_misses(DIMENSIONS_BY_NAME[name], batch, table(spark, root, "wh_" + name))
        parts.append(miss.select(F.lit(label).alias("dimension"), "unmatched"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- the stored star ------------------------------------------------------------

def star_report_posts(spark: SparkSession, root: str) -> DataFrame:
    t = _star(spark, root)
    return star.star_report_posts(t["wh_fact_job_post"], t["wh_dim_company"],
                                  t["wh_dim_job_post_status"], t["wh_dim_time"])


def posts_by_company_month(spark: SparkSession, root: str) -> DataFrame:
    t = _star(spark, root)
    return star.posts_by_company_month(t["wh_fact_job_post"], t["wh_dim_company"], t["wh_dim_time"])


def company_scorecard(spark: SparkSession, root: str) -> DataFrame:
    t = _star(spark, root)
    return star.company_scorecard(t["wh_fact_job_post"], t["wh_fact_job_applicant"],
                                  t["wh_dim_company"])


def top_companies_by_applications(spark: SparkSession, root: str) -> DataFrame:
    t = _star(spark, root)
    return star.top_companies_by_applications(t["wh_fact_job_applicant"], t["wh_dim_company"])


def dim_company_duplicate_members(spark: SparkSession, root: str) -> DataFrame:
    return star.duplicate_company_members(table(spark, root, "wh_dim_company"))


def company_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return star.company_name_variants(table(spark, root, "wh_dim_company"))


def dim_applicant_age_versions(spark: SparkSession, root: str) -> DataFrame:
    return star.applicant_age_versions(table(spark, root, "wh_dim_applicant"))


def job_info_export_rows(spark: SparkSession, root: str) -> DataFrame:
    return star.job_info_export_rows(table(spark, root, "wh_dim_job_info"))


def applicant_export_rows(spark: SparkSession, root: str) -> DataFrame:
    return star.applicant_export_rows(table(spark, root, "wh_dim_applicant"))


def collapsed_post_facts(spark: SparkSession, root: str) -> DataFrame:
    return star.collapse_post_facts(table(spark, root, "wh_fact_job_post"))


def collapsed_application_facts(spark: SparkSession, root: str) -> DataFrame:
    return star.collapse_application_facts(table(spark, root, "wh_fact_job_applicant"))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return star.check_not_null(_star(spark, root))


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    return star.check_primary_key(_star(spark, root))


def check_unique_grain(spark: SparkSession, root: str) -> DataFrame:
    t = _star(spark, root)
    return star.check_unique_grain(("wh_fact_job_post", t["wh_fact_job_post"]),
                                   ("wh_fact_job_applicant", t["wh_fact_job_applicant"]))


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    t = _star(spark, root)
    facts = {n: t[n] for n in ("wh_fact_job_post", "wh_fact_job_applicant")}
    dims = {col: t[name] for col, name in DIM_OF_KEY.items()}
    return star.check_foreign_key(facts, dims)


def check_column_bounds(spark: SparkSession, root: str) -> DataFrame:
    return star.check_column_bounds(_star(spark, root))


def catalog_publish(spark: SparkSession, root: str, database: str = "job_postings_star") -> DataFrame:
    """Register the stored star as commented catalog tables over its files, in place."""
    locations = {name[len("wh_"):]: f"{root.rstrip('/')}/{name}.parquet" for name in STORED_STAR}
    return publish_star(spark, locations, database)


def applicant_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return star.applicant_name_variants(table(spark, root, "wh_dim_applicant"))


def load_freshness(spark: SparkSession, root: str) -> DataFrame:
    return control.load_freshness(table(spark, root, "control_log"))


def status_pivot_by_sector(spark: SparkSession, root: str) -> DataFrame:
    return P.status_pivot_by_sector(_postings(spark, root))


def applicant_retention(spark: SparkSession, root: str) -> DataFrame:
    return P.applicant_retention(_postings(spark, root))


def warehouse_export_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every stored star row as the serving database would hold it, and whether it fits."""
    return serving_rows({name.removeprefix("wh_"): df for name, df in _star(spark, root).items()})
