"""Upkeep of the stored star: each job's result, its laws, and DuckDB formulations of its report."""

import os

import pytest
from pyspark.sql import functions as F

from starloom import jobs
from starloom.plans import star, upkeep, warehouse
from starloom.plans.model import STAR_TABLES
from starloom.sources.tables import table_path
from .lakes import BATCH1, BATCH1_TIME, write_file


def _stored(spark, folder):
    return {n: jobs.table(spark, folder, "wh_" + n) for n in STAR_TABLES}


def _read(spark, root):
    return {n: spark.read.parquet(table_path(root, n)) for n in STAR_TABLES}


def _now(spark, root):
    return {n: warehouse.read_stored(spark, root, n) for n in STAR_TABLES}


DROPPED_COMPANIES_SQL = """
WITH k AS (SELECT id_dim_company AS dropped_key,
                  min(id_dim_company) OVER (PARTITION BY company, sector, city) AS kept_key FROM wh_dim_company)
SELECT 'dim_company' AS table_name, dropped_key, kept_key,
       (SELECT count(*) FROM wh_fact_job_post WHERE id_dim_company = dropped_key)
     + (SELECT count(*) FROM wh_fact_job_applicant WHERE id_dim_company = dropped_key) AS facts_moved
FROM k WHERE dropped_key <> kept_key"""


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_serving_copy_breaks_no_constraint(spark, data_dir, scratch, tables):
    stored, target = _stored(spark, os.path.join(data_dir, tables)), os.path.join(scratch, "serving")
    report = {r.table_name: r for r in upkeep.build_serving_star(spark, stored, target).collect()}
    kept = _read(spark, target)
    assert {n: (r.stored_rows, r.kept_rows) for n, r in report.items()} == {
        n: (stored[n].count(), kept[n].count()) for n in STAR_TABLES}
    assert all(r.refused_rows == r.stored_rows - r.kept_rows for r in report.values())
    assert star.check_not_null(kept).where("nulls > 0").isEmpty()
    assert star.check_primary_key(kept).isEmpty() and star.check_column_bounds(kept).isEmpty()
    facts = {n: kept[n] for n in ("fact_job_post", "fact_job_applicant")}
    assert star.check_unique_grain(*facts.items()).isEmpty()
    assert star.check_foreign_key(facts, {df.columns[0]: df for n, df in kept.items() if n not in facts}).isEmpty()


ERASED_SQL = """
SELECT d.id_dim_applicant, CASE WHEN last >= '20150101' THEN first_name END AS first_name,
       CASE WHEN last >= '20150101' THEN last_name END AS last_name,
       CASE WHEN last >= '20150101' THEN full_name ELSE '' END AS full_name,
       CASE WHEN last >= '20150101' THEN age END AS age, CASE WHEN last >= '20150101' THEN skills END AS skills,
       last AS last_application
FROM wh_dim_applicant d LEFT JOIN (SELECT id_dim_applicant, max(id_dim_time) AS last
                                   FROM wh_fact_job_applicant GROUP BY 1) f USING (id_dim_applicant)"""


def test_missed_files_are_loaded_once(spark, data_dir, scratch):
    folder, root = os.path.join(data_dir, "odd"), os.path.join(scratch, "wh")
    for name, df in _stored(spark, folder).items():
        df.write.parquet(table_path(root, name))
    jobs.table(spark, folder, "control_log").write.parquet(table_path(root, "control_log"))
    postings = jobs.table(spark, folder, "postings")
    found = upkeep.load_missed_files(spark, postings, root, "job_postings_dw").collect()
    assert found and all(0 < r.missing <= r.ids for r in found)
    stored_ids = warehouse.read_stored(spark, root, "fact_job_post").select(F.col("job_id").alias("id"))
    files = spark.createDataFrame([(r.source_file,) for r in found], "source_file string")
    assert postings.where("id IS NOT NULL").join(files, "source_file").join(stored_ids, "id", "left_anti").isEmpty()
    assert upkeep.load_missed_files(spark, postings, root, "job_postings_dw").isEmpty()


def test_quarantine_is_replayed_once(spark, scratch):
    # Made-up lines: one with a mistyped age, one cut off.
    write_file(os.path.join(scratch, "lake"), "raw/a.json", BATCH1 + [
        '{"id":"J8","company":"Dune","applicants":[{"firstName":"Eli","age":"old","applicationDate":"1262390400"}]}'],
        BATCH1_TIME)
    root = os.path.join(scratch, "wh")
    warehouse.backfill_warehouse(spark, os.path.join(scratch, "lake"), root)
    assert [tuple(r) for r in upkeep.replay_quarantine(spark, root).collect()] == [("raw/a.json", "J8", 1, 1)]
    assert [r.invalid_data for r in warehouse.read_stored(spark, root, "quarantine").collect()] == ['{"id":"J6",']
    facts = {n: warehouse.read_stored(spark, root, n) for n in ("fact_job_post", "fact_job_applicant")}
    counts = {n: df.count() for n, df in facts.items()}
    assert all(df.where("job_id = 'J8'").count() == 1 for df in facts.values())
    assert upkeep.replay_quarantine(spark, root).isEmpty()
    assert {n: warehouse.read_stored(spark, root, n).count() for n in facts} == counts
