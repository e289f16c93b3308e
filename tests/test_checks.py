"""Integrity checks find violations planted in a tiny star (all rows made up for the test)."""

import datetime as dt

from starloom.plans import star
from starloom.plans.model import STAR_SCHEMAS


def _tables(spark):
    rows = {
        "dim_time": [("20200101", dt.date(2020, 1, 1), 2020, 1, 1),
                     ("20200101", dt.date(2020, 1, 1), 2020, 1, 1)],            # day stored twice
        "dim_company": [("c1", "Acme", "Tech", "Lima"),
                        ("c2", "A" * 101, "Tech", "Lima"),                         # company too long
                        (None, "Nulco", "Tech", "Lima")],                         # NULL key
        "dim_job_info": [("j1", "Engineer", ["car", "gym"]), ("j2", "Chef", None)],
        "dim_job_post_status": [("s1", "Active"), ("s2", "Deactivated")],         # 11 characters
        "dim_applicant": [("a1", "Ana", "Ruiz", "Ana Ruiz", 3_000_000_000, ["sql"])],  # age too large
        "fact_job_post": [("f1", "J1", "20200101", "c1", "j1", "s1", 5),
                          ("f2", "J1", "20200101", "c1", "j1", "s1", 7),          # grain repeated
                          ("f3", "J2", "20990101", "c9", "j1", "s1", None)],      # two orphans, NULL measure
        "fact_job_applicant": [("g1", "J1", "20200101", "c1", "j1", "s1", "a1"),
                               ("g1", "J1", "20200101", "c1", "j1", "s1", "a1")],  # whole row repeated
    }
    return {"wh_" + name: spark.createDataFrame(r, STAR_SCHEMAS[name]) for name, r in rows.items()}


def test_not_null(spark):
    got = {(r.table_name, r.column_name): r.nulls for r in star.check_not_null(_tables(spark)).collect()}
    assert len(got) == 34
    assert {k: v for k, v in got.items() if v} == {
        ("wh_dim_company", "id_dim_company"): 1, ("wh_dim_job_info", "benefits"): 1,
        ("wh_fact_job_post", "active_days"): 1}


def test_primary_key(spark):
    got = {(r.table_name, r.key_value, r.occurrences) for r in star.check_primary_key(_tables(spark)).collect()}
    assert got == {("wh_dim_time", "20200101", 2), ("wh_dim_company", None, 1),
                   ("wh_fact_job_applicant", "g1", 2)}


def test_unique_grain(spark):
    t = _tables(spark)
    got = {(r.table_name, r.job_id, r.id_dim_applicant, r.occurrences) for r in star.check_unique_grain(
        ("wh_fact_job_post", t["wh_fact_job_post"]), ("wh_fact_job_applicant", t["wh_fact_job_applicant"])
    ).collect()}
    assert got == {("wh_fact_job_post", "J1", None, 2), ("wh_fact_job_applicant", "J1", "a1", 2)}


def test_foreign_key(spark):
    t = _tables(spark)
    facts = {n: t[n] for n in ("wh_fact_job_post", "wh_fact_job_applicant")}
    dims = {"id_dim_time": t["wh_dim_time"], "id_dim_company": t["wh_dim_company"],
            "id_dim_job_info": t["wh_dim_job_info"], "id_dim_job_post_status": t["wh_dim_job_post_status"],
            "id_dim_applicant": t["wh_dim_applicant"]}
    got = {(r.table_name, r.column_name, r.key_value, r.rows) for r in star.check_foreign_key(facts, dims).collect()}
    assert got == {("wh_fact_job_post", "id_dim_time", "20990101", 1),
                   ("wh_fact_job_post", "id_dim_company", "c9", 1)}


def test_column_bounds(spark):
    got = {(r.table_name, r.column_name, r.violations) for r in star.check_column_bounds(_tables(spark)).collect()}
    assert got == {("wh_dim_company", "company", 1), ("wh_dim_job_post_status", "post_status", 1),
                   ("wh_dim_applicant", "age", 1)}
