"""Plan shapes: no pair-forming joins, no Python in report plans, no reads of old files."""

import inspect
import os
from urllib.parse import urlparse

import pytest

from starloom import jobs
from starloom.plans import loads
from starloom.plans.model import DIM_APPLICANT, FACTS
from starloom.sources import lake
from starloom.sources.staging import staging, written

from .lakes import BATCH1_TIME, BATCH2_TIME, write_file

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")
SKIP = {"table", "dims_after_batch", "incremental_batch", "catalog_publish"}
JOBS = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
              if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in SKIP)


@pytest.mark.parametrize("name", JOBS)
def test_no_pair_joins_or_python(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in FORBIDDEN if node in plan]


def test_old_files_are_not_opened(spark, scratch):
    root = os.path.join(scratch, "lake")
    # Not gzip data under a .gz name: opening this file would fail the scan.
    write_file(root, "raw/old.json.gz", ['{"id":"old"}'], BATCH1_TIME)
    write_file(root, "raw/new.json", ['{"id":"new"}'], BATCH2_TIME)
    mark = int(BATCH1_TIME.timestamp() * 1_000_000)
    assert [r.id for r in lake.scan_lake(spark, root, newer_than_micros=mark).collect()] == ["new"]
    with pytest.raises(Exception):
        lake.scan_lake(spark, root).collect()


@pytest.mark.parametrize("spec", FACTS, ids=lambda s: s.name)
def test_fact_loads_read_the_batch_once(spark, data_dir, spec):
    batch = jobs.table(spark, os.path.join(data_dir, "sf0.001"), "postings")
    plan = loads.fact_grains(spec, batch)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and plan.count("Generate ") == spec.dimensions.count("dim_applicant")
    stored = {n: jobs.table(spark, os.path.join(data_dir, "sf0.001"), "wh_" + n)
              for n in (*spec.dimensions, spec.name)}
    new = loads.fact_new_rows(spec, batch, stored, stored[spec.name])
    assert not [f for f in new.inputFiles() if f.endswith("/postings.parquet")]


def test_staged_tables_are_removed(spark):
    with staging(spark) as folder:
        assert written(spark.range(3), "ids", folder).count() == 3
        path = urlparse(folder).path
        assert os.listdir(path)
    assert not os.path.exists(path)


@pytest.mark.parametrize("spec", FACTS, ids=lambda s: s.name)
def test_new_facts_are_not_shuffled_for_each_dimension(spark, data_dir, spec):
    folder = os.path.join(data_dir, "sf0.001")
    stored = {n: jobs.table(spark, folder, "wh_" + n) for n in (*spec.dimensions, spec.name)}
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = loads.fact_new_rows(spec, jobs.table(spark, folder, "postings"), stored, stored[spec.name])
        plan = new._jdf.queryExecution().sparkPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert not [line for line in plan if "SortMergeJoin" in line and ("LeftOuter" in line or "LeftAnti" in line)]


def test_new_members_are_told_apart_by_their_natural_key_alone(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    index = loads.member_index(DIM_APPLICANT, jobs.table(spark, folder, "wh_dim_applicant"))
    new = loads.unindexed_members(DIM_APPLICANT, jobs.table(spark, folder, "postings"), index)
    plan = new._jdf.queryExecution().sparkPlan().toString()
    assert "HashAggregate" in plan and "first(" not in plan
