"""Every report with a fully determined result equals its DuckDB reference query."""

import os

import pytest

from starloom import jobs
from starloom.plans import loads, postings, star
from starloom.sources import control

from .compare import assert_same, duck

CASES = {
    "report_posts": (jobs.report_posts, postings.REPORT_POSTS_SQL),
    "posts_rollup_sector_year": (jobs.posts_rollup_sector_year, postings.POSTS_ROLLUP_SECTOR_YEAR_SQL),
    "top_companies_per_sector": (jobs.top_companies_per_sector, postings.TOP_COMPANIES_PER_SECTOR_SQL),
    "monthly_post_trend": (jobs.monthly_post_trend, postings.MONTHLY_POST_TREND_SQL),
    "report_applicants": (jobs.report_applicants, postings.REPORT_APPLICANTS_SQL),
    "status_mix_by_year": (jobs.status_mix_by_year, postings.STATUS_MIX_BY_YEAR_SQL),
    "status_value_counts": (jobs.status_value_counts, postings.STATUS_VALUE_COUNTS_SQL),
    "posting_null_profile": (jobs.posting_null_profile, postings.POSTING_NULL_PROFILE_SQL),
    "publication_date_keys": (jobs.publication_date_keys, postings.PUBLICATION_DATE_KEYS_SQL),
    "unparseable_dates": (jobs.unparseable_dates, postings.UNPARSEABLE_DATES_SQL),
    "late_postings": (jobs.late_postings, postings.LATE_POSTINGS_SQL),
    "posting_redeliveries": (jobs.posting_redeliveries, postings.POSTING_REDELIVERIES_SQL),
    "top_posts_by_applicants": (jobs.top_posts_by_applicants, postings.TOP_POSTS_BY_APPLICANTS_SQL),
    "applications_flat": (jobs.applications_flat, postings.APPLICATIONS_FLAT_SQL),
    "applicant_names": (jobs.applicant_names, postings.APPLICANT_NAMES_SQL),
    "repeat_applicants": (jobs.repeat_applicants, postings.REPEAT_APPLICANTS_SQL),
    "time_to_apply": (jobs.time_to_apply, postings.TIME_TO_APPLY_SQL),
    "skill_demand": (jobs.skill_demand, postings.SKILL_DEMAND_SQL),
    "benefit_frequency": (jobs.benefit_frequency, postings.BENEFIT_FREQUENCY_SQL),
    "approx_top_titles": (jobs.approx_top_titles, postings.APPROX_TOP_TITLES_SQL),
    "star_report_posts": (jobs.star_report_posts, star.STAR_REPORT_POSTS_SQL),
    "posts_by_company_month": (jobs.posts_by_company_month, star.POSTS_BY_COMPANY_MONTH_SQL),
    "company_scorecard": (jobs.company_scorecard, star.COMPANY_SCORECARD_SQL),
    "top_companies_by_applications": (jobs.top_companies_by_applications,
                                      star.TOP_COMPANIES_BY_APPLICATIONS_SQL),
    "dim_company_duplicate_members": (jobs.dim_company_duplicate_members,
                                      star.DIM_COMPANY_DUPLICATE_MEMBERS_SQL),
    "company_name_variants": (jobs.company_name_variants, star.COMPANY_NAME_VARIANTS_SQL),
    "dim_applicant_age_versions": (jobs.dim_applicant_age_versions, star.DIM_APPLICANT_AGE_VERSIONS_SQL),
    "job_info_export_rows": (jobs.job_info_export_rows, star.JOB_INFO_EXPORT_ROWS_SQL),
    "applicant_export_rows": (jobs.applicant_export_rows, star.APPLICANT_EXPORT_ROWS_SQL),
    "collapsed_post_facts": (jobs.collapsed_post_facts, star.COLLAPSED_POST_FACTS_SQL),
    "collapsed_application_facts": (jobs.collapsed_application_facts,
                                    star.COLLAPSED_APPLICATION_FACTS_SQL),
    "check_not_null": (jobs.check_not_null, star.CHECK_NOT_NULL_SQL),
    "check_primary_key": (jobs.check_primary_key, star.CHECK_PRIMARY_KEY_SQL),
    "check_unique_grain": (jobs.check_unique_grain, star.CHECK_UNIQUE_GRAIN_SQL),
    "check_foreign_key": (jobs.check_foreign_key, star.CHECK_FOREIGN_KEY_SQL),
    "check_column_bounds": (jobs.check_column_bounds, star.CHECK_COLUMN_BOUNDS_SQL),
    "company_members_symmetric_difference": (jobs.company_members_symmetric_difference,
                                             loads.COMPANY_MEMBERS_SYMMETRIC_DIFFERENCE_SQL),
    "star_lookup_misses": (jobs.star_lookup_misses, loads.STAR_LOOKUP_MISSES_SQL),
    "high_water_mark": (jobs.high_water_mark, control.HIGH_WATER_MARK_SQL),
    "incremental_scan": (jobs.incremental_scan, control.INCREMENTAL_SCAN_SQL),
    "applicant_name_variants": (jobs.applicant_name_variants, star.APPLICANT_NAME_VARIANTS_SQL),
    "load_freshness": (jobs.load_freshness, control.LOAD_FRESHNESS_SQL),
    "status_pivot_by_sector": (jobs.status_pivot_by_sector, postings.STATUS_PIVOT_BY_SECTOR_SQL),
    "open_posts_per_day": (jobs.open_posts_per_day, postings.OPEN_POSTS_PER_DAY_SQL),
    "applicant_retention": (jobs.applicant_retention, postings.APPLICANT_RETENTION_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, tables, name):
    job, sql = CASES[name]
    folder = os.path.join(data_dir, tables)
    assert_same(job(spark, folder), duck(folder), sql)
