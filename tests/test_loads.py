"""Dimension and fact loads over the postings table, checked against DuckDB formulations."""

import os

import pytest
from pyspark.sql import functions as F

from starloom import jobs
from starloom.plans import loads, sql as Q
from starloom.plans.model import DIMENSIONS_BY_NAME, FACT_JOB_APPLICANT, FACT_JOB_POST, POSTING_SCHEMA
from starloom.functions.keys import HASH_KEY_LENGTH

from .compare import duck, duck_rows, spark_rows

DIM_SQL = {
    "dim_company": f"""
        SELECT DISTINCT {Q.unknown('company')} AS company, {Q.unknown('sector')} AS sector,
               {Q.unknown('city')} AS city FROM postings p
        WHERE NOT EXISTS (SELECT 1 FROM wh_dim_company d WHERE d.company = {Q.unknown('p.company')}
              AND d.sector = {Q.unknown('p.sector')} AND d.city = {Q.unknown('p.city')})""",
    "dim_job_info": f"""
        SELECT DISTINCT {Q.unknown('title')} AS job_title, {Q.sort_items('benefits')} AS benefits
        FROM postings p WHERE NOT EXISTS (SELECT 1 FROM wh_dim_job_info d
              WHERE d.job_title = {Q.unknown('p.title')}
              AND {Q.sort_items('d.benefits')} IS NOT DISTINCT FROM {Q.sort_items('p.benefits')})""",
    "dim_job_post_status": """
        SELECT DISTINCT adverts.status AS post_status FROM postings p WHERE NOT EXISTS (
          SELECT 1 FROM wh_dim_job_post_status d WHERE d.post_status IS NOT DISTINCT FROM p.adverts.status)""",
    "dim_applicant": f"""
        SELECT DISTINCT first_name, last_name, concat_ws(' ', first_name, last_name) AS full_name, age, skills
        FROM ({Q.APPLICANT_MEMBERS}) e WHERE NOT EXISTS (SELECT 1 FROM wh_dim_applicant d
          WHERE d.first_name IS NOT DISTINCT FROM e.first_name AND d.last_name IS NOT DISTINCT FROM e.last_name
          AND d.age IS NOT DISTINCT FROM e.age
          AND {Q.sort_items('d.skills')} IS NOT DISTINCT FROM e.skills)""",
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(DIM_SQL))
def test_dimension_new_members(spark, data_dir, tables, name):
    folder = os.path.join(data_dir, tables)
    spec = DIMENSIONS_BY_NAME[name]
    new = getattr(jobs, name + "_new")(spark, folder).checkpoint()
    attrs = [c for c in spec.columns if c != spec.key]
    assert spark_rows(new.select(*attrs)) == duck_rows(duck(folder), DIM_SQL[name])
    keys = new.select(spec.key).collect()
    assert len({k[0] for k in keys}) == len(keys)
    assert all(k[0] is not None and len(k[0]) == HASH_KEY_LENGTH for k in keys)
    stored = jobs.table(spark, folder, "wh_" + name)
    assert new.join(stored, spec.key).count() == 0
    # Appending the new members makes a rerun add nothing.
    after = loads.dimension_after(spec, stored, new)
    batch = jobs.table(spark, folder, "postings")
    assert loads.dimension_new_rows(spec, batch, after).count() == 0


def test_row_and_item_order_change_nothing(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    batch = jobs.table(spark, folder, "postings")
    shuffled = (batch.withColumn("benefits", F.reverse("benefits"))
                .withColumn("applicants", F.transform("applicants", lambda a: a.withField(
                    "skills", F.reverse(a["skills"]))))
                .orderBy(F.rand(7)).unionByName(batch.limit(50)))
    stored = {name: jobs.table(spark, folder, "wh_" + name) for name in DIMENSIONS_BY_NAME}
    for name, spec in DIMENSIONS_BY_NAME.items():
        a = loads.dimension_new_rows(spec, batch, stored[name])
        b = loads.dimension_new_rows(spec, shuffled, stored[name])
        assert spark_rows(a) == spark_rows(b), name
    dims = {n: d.checkpoint() for n, d in jobs.dims_after_batch(batch, stored).items()}
    for f in (FACT_JOB_POST, FACT_JOB_APPLICANT):
        facts = jobs.table(spark, folder, "wh_" + f.name)
        a = loads.fact_new_rows(f, batch, dims, facts)
        b = loads.fact_new_rows(f, shuffled, dims, facts)
        assert spark_rows(a) == spark_rows(b), f.name


STORED_POST_MEMBERS = f"""
SELECT f.job_id, f.id_dim_time, c.company, c.sector, c.city, j.job_title,
       {Q.sort_items('j.benefits')} AS benefits, s.post_status
FROM wh_fact_job_post f JOIN wh_dim_company c USING (id_dim_company)
JOIN wh_dim_job_info j USING (id_dim_job_info) JOIN wh_dim_job_post_status s USING (id_dim_job_post_status)"""

NEW_POST_FACTS = f"""
WITH g AS (
  SELECT job_id, k, company, sector, city, job_title, benefits, post_status, max(active_days) AS active_days
  FROM ({Q.POST_ROWS}) GROUP BY job_id, k, company, sector, city, job_title, benefits, post_status)
SELECT * FROM g WHERE NOT EXISTS (SELECT 1 FROM ({STORED_POST_MEMBERS}) s
  WHERE s.job_id IS NOT DISTINCT FROM g.job_id AND s.id_dim_time IS NOT DISTINCT FROM g.k
  AND s.company = g.company AND s.sector = g.sector AND s.city = g.city AND s.job_title = g.job_title
  AND s.benefits IS NOT DISTINCT FROM g.benefits AND s.post_status IS NOT DISTINCT FROM g.post_status)"""

STORED_APP_MEMBERS = f"""
SELECT f.job_id, f.id_dim_time, c.company, c.sector, c.city, j.job_title,
       {Q.sort_items('j.benefits')} AS benefits, s.post_status, a.first_name, a.last_name, a.age,
       {Q.sort_items('a.skills')} AS skills
FROM wh_fact_job_applicant f JOIN wh_dim_company c USING (id_dim_company)
JOIN wh_dim_job_info j USING (id_dim_job_info) JOIN wh_dim_job_post_status s USING (id_dim_job_post_status)
JOIN wh_dim_applicant a USING (id_dim_applicant)"""

NEW_APP_FACTS = f"""
WITH g AS (
  SELECT DISTINCT id AS job_id, {Q.date_key('application_text')} AS k,
         {Q.unknown('company')} AS company, {Q.unknown('sector')} AS sector, {Q.unknown('city')} AS city,
         {Q.unknown('title')} AS job_title, {Q.sort_items('benefits')} AS benefits,
         adverts.status AS post_status, first_name, last_name, age, skills
  FROM ({Q.APPLICANT_MEMBERS}))
SELECT * FROM g WHERE NOT EXISTS (SELECT 1 FROM ({STORED_APP_MEMBERS}) s
  WHERE s.job_id IS NOT DISTINCT FROM g.job_id AND s.id_dim_time IS NOT DISTINCT FROM g.k
  AND s.company = g.company AND s.sector = g.sector AND s.city = g.city AND s.job_title = g.job_title
  AND s.benefits IS NOT DISTINCT FROM g.benefits AND s.post_status IS NOT DISTINCT FROM g.post_status
  AND s.first_name IS NOT DISTINCT FROM g.first_name AND s.last_name IS NOT DISTINCT FROM g.last_name
  AND s.age IS NOT DISTINCT FROM g.age AND s.skills IS NOT DISTINCT FROM g.skills)"""


def _resolve(fact, dims, spec):
    """Swap a fact's dimension keys back for member values."""
    out = fact
    for name in spec.dimensions:
        d = DIMENSIONS_BY_NAME[name]
        members = dims[name].select(d.key, *d.natural_key)
        out = out.join(members, d.key, "left")
    cols = ["job_id", "id_dim_time"]
    for name in spec.dimensions:
        cols += list(DIMENSIONS_BY_NAME[name].natural_key)
    return out.select(*cols, *spec.measures)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("spec,sql", [(FACT_JOB_POST, NEW_POST_FACTS), (FACT_JOB_APPLICANT, NEW_APP_FACTS)],
                         ids=["post", "applicant"])
def test_fact_new_rows(spark, data_dir, tables, spec, sql):
    folder = os.path.join(data_dir, tables)
    batch = jobs.table(spark, folder, "postings")
    stored = {n: jobs.table(spark, folder, "wh_" + n) for n in DIMENSIONS_BY_NAME}
    dims = {n: d.checkpoint() for n, d in jobs.dims_after_batch(batch, stored).items()}
    stored_facts = jobs.table(spark, folder, "wh_" + spec.name)
    new = loads.fact_new_rows(spec, batch, dims, stored_facts).checkpoint()
    assert spark_rows(_resolve(new, dims, spec)) == duck_rows(duck(folder), sql)
    keys = [r[0] for r in new.select(spec.key).collect()]
    assert len(set(keys)) == len(keys)
    # Rerun after appending: nothing new.
    again = loads.fact_new_rows(spec, batch, dims, stored_facts.unionByName(new))
    assert again.count() == 0


def test_two_batches_equal_one(spark, data_dir):
    """Members and fact grains do not depend on how postings are split into batches."""
    folder = os.path.join(data_dir, "odd")
    postings = jobs.table(spark, folder, "postings")
    first = postings.where(F.xxhash64("source_file") % 2 == 0)
    second = postings.where(F.xxhash64("source_file") % 2 != 0)
    empty = {n: spark.createDataFrame([], s.schema) for n, s in DIMENSIONS_BY_NAME.items()}

    def load(batches):
        dims = dict(empty)
        facts = {f.name: spark.createDataFrame([], f.schema) for f in (FACT_JOB_POST, FACT_JOB_APPLICANT)}
        for batch in batches:
            dims = {n: d.checkpoint() for n, d in jobs.dims_after_batch(batch, dims).items()}
            for f in (FACT_JOB_POST, FACT_JOB_APPLICANT):
                new = loads.fact_new_rows(f, batch, dims, facts[f.name])
                facts[f.name] = facts[f.name].unionByName(new).checkpoint()
        return dims, facts

    split_dims, split_facts = load([first, second])
    whole_dims, whole_facts = load([postings])
    for name, spec in DIMENSIONS_BY_NAME.items():
        cols = [c for c in spec.columns]
        assert spark_rows(split_dims[name].select(*cols)) == spark_rows(whole_dims[name].select(*cols)), name
    for f in (FACT_JOB_POST, FACT_JOB_APPLICANT):
        grain = [c for c in f.schema.fieldNames() if c not in (f.key, "active_days")]
        assert spark_rows(split_facts[f.name].select(*grain)) == spark_rows(whole_facts[f.name].select(*grain))


def test_applications_of_a_posting_stay_together(spark):
    # Made-up postings with six applicants each.
    rows = [(f"J{i}", "Acme", None, None, "Cook", None, ("Active", "1606000000", 5),
             [(f"Ana{i}-{k}", "Ruiz", 30, None, "1606000000") for k in range(6)]) for i in range(50)]
    batch = spark.createDataFrame(rows, POSTING_SCHEMA).coalesce(1)
    dims = {name: spark.createDataFrame([], DIMENSIONS_BY_NAME[name].schema) for name in FACT_JOB_APPLICANT.dimensions}
    stored = spark.createDataFrame([], FACT_JOB_APPLICANT.schema)
    jobs_in_order = [r.job_id for r in loads.fact_new_rows(FACT_JOB_APPLICANT, batch, dims, stored).collect()]
    breaks = sum(a != b for a, b in zip(jobs_in_order, jobs_in_order[1:]))
    assert len(jobs_in_order) == 300 and breaks < 100
