"""File-stream loads agree with the batch load, and restarts take no file twice."""

import os

import pyarrow.compute as pq_compute
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starloom.functions.dates import date_key
from starloom.plans import sql as Q
from starloom.plans import warehouse
from starloom.sources import lake
from starloom.streaming import lake_stream

from .compare import duck, duck_rows, spark_rows
from .lakes import BATCH1, BATCH1_TIME, BATCH2, BATCH2_TIME, write_file


def test_stream_load_matches_batch_load(spark, scratch):
    lake_root = os.path.join(scratch, "lake")
    write_file(lake_root, "raw/b2.json", BATCH2, BATCH2_TIME)
    # An older file arriving after a newer one is still taken.
    write_file(lake_root, "raw/b1.json", BATCH1, BATCH1_TIME)
    stream_root, batch_root = os.path.join(scratch, "ws"), os.path.join(scratch, "wb")
    state = os.path.join(scratch, "state")
    streamed = lake_stream.stream_load(spark, lake_root, stream_root, state, max_files_per_trigger=1)
    batched = warehouse.load_warehouse(spark, lake_root, batch_root, lake_stream.STREAM_PROCESS)
    assert streamed == batched
    for t in ("dim_company", "dim_applicant", "fact_job_post", "fact_job_applicant"):
        a = warehouse.read_stored(spark, stream_root, t)
        b = warehouse.read_stored(spark, batch_root, t)
        assert spark_rows(a) == spark_rows(b), t
    # A restart from the saved state takes no file twice.
    again = lake_stream.stream_load(spark, lake_root, stream_root, state)
    assert all(n == 0 for n in again.values())
    log = warehouse.read_stored(spark, stream_root, "control_log").collect()
    assert [r.process_name for r in log] == [lake_stream.STREAM_PROCESS]
    assert max(r.last_data for r in log).replace(tzinfo=None) == BATCH2_TIME.replace(tzinfo=None)


def test_stream_quarantine_restarts(spark, scratch):
    lake_root = os.path.join(scratch, "lake")
    write_file(lake_root, "raw/b1.json", BATCH1 + ["42", "42"], BATCH1_TIME)
    state, out = os.path.join(scratch, "state"), os.path.join(scratch, "quarantine")
    first = lake_stream.stream_quarantine(spark, lake_root, out, state).collect()
    assert sorted(r.invalid_data for r in first) == sorted(['{"id":"J6",', "42", "42"])
    write_file(lake_root, "raw/b2.json", ["null"], BATCH2_TIME)
    second = lake_stream.stream_quarantine(spark, lake_root, out, state).collect()
    assert len(second) == 4
    batch = lake.corrupt_records(lake.scan_lake(spark, lake_root))
    assert spark_rows(batch) == spark_rows(spark.read.parquet(out))


def _arrivals(spark, folder, root):
    """Split a postings table into one Parquet file per source file, dated by its file time."""
    table = pq.read_table(os.path.join(folder, "postings.parquet"))
    files = {}
    for i, name in enumerate(table.column("source_file").to_pylist()):
        files.setdefault(name, []).append(i)
    for name, idx in files.items():
        part = table.take(idx)
        path = os.path.join(root, name.rsplit(".", 1)[0] + ".parquet")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        pq.write_table(part, path)
        t = part.column("file_modification_time")[0].as_py().timestamp()
        os.utime(path, (t, t))
    return spark.read.parquet(os.path.join(folder, "postings.parquet")).schema


def test_running_reports(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    arrivals = os.path.join(scratch, "arrivals")
    schema = _arrivals(spark, folder, arrivals)
    daily = lake_stream.daily_post_counts(spark, arrivals, schema, os.path.join(scratch, "c1"))
    want = duck_rows(duck(folder), f"""
        SELECT k AS id_dim_time, count(*) AS posts FROM ({Q.POST_ROWS}) WHERE k IS NOT NULL GROUP BY k""")
    assert spark_rows(daily) == want

    firsts = lake_stream.first_deliveries(spark, arrivals, schema,
                                          os.path.join(scratch, "c2"), max_files_per_trigger=3)
    got = {r.id: (r.first_seen, r.source_file) for r in firsts.collect()}
    rows = duck(folder).execute("""SELECT id, file_modification_time, source_file FROM postings
                                   WHERE id IS NOT NULL""").fetchall()
    first = {}
    for i, t, f in rows:
        t = t.replace(tzinfo=None)
        if i not in first or t < first[i][0]:
            first[i] = (t, {f})
        elif t == first[i][0]:
            first[i][1].add(f)
    assert set(got) == set(first)
    assert all(got[i][0] == first[i][0] and got[i][1] in first[i][1] for i in first)
    again = lake_stream.first_deliveries(spark, arrivals, schema, os.path.join(scratch, "c2"))
    assert again.count() == len(first)


def test_stream_load_reads_only_new_landings(spark, scratch):
    lake_root = os.path.join(scratch, "lake")
    root, state = os.path.join(scratch, "wh"), os.path.join(scratch, "state")
    write_file(lake_root, "raw/b1.json", BATCH1, BATCH1_TIME)
    first = lake_stream.stream_load(spark, lake_root, root, state)
    assert first["fact_job_post"] == 5
    write_file(lake_root, "raw/b2.json", BATCH2, BATCH2_TIME)
    second = lake_stream.stream_load(spark, lake_root, root, state)
    assert second["fact_job_post"] == 1 and second["quarantine"] == 0
    ledger = spark.read.parquet(os.path.join(state, "loaded_files"))
    last = ledger.agg({"landed_at": "max"}).first()[0]
    newer = lake_stream.landed_rows(spark, os.path.join(state, "landing"),
                                    int(last.timestamp() * 1_000_000))
    assert newer.count() == 0
    plan = newer._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(landed_day" in plan


def test_daily_counts_restart_without_recounting(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    arrivals = os.path.join(scratch, "arrivals")
    schema = _arrivals(spark, folder, arrivals)
    ckpt = os.path.join(scratch, "daily")
    first = {r.id_dim_time: r.posts for r in
             lake_stream.daily_post_counts(spark, arrivals, schema, ckpt).collect()}
    same = lake_stream.daily_post_counts(spark, arrivals, schema, ckpt).collect()
    assert first and {r.id_dim_time: r.posts for r in same} == first
    # A late file arrives: the same rows as one existing file, under a new name.
    table = pq.read_table(os.path.join(folder, "postings.parquet"))
    name = table.column("source_file")[0].as_py()
    part = table.filter(pq_compute.equal(table.column("source_file"), name))
    late = os.path.join(arrivals, "late", "again.parquet")
    os.makedirs(os.path.dirname(late))
    pq.write_table(part, late)
    again = {r.id_dim_time: r.posts for r in
             lake_stream.daily_post_counts(spark, arrivals, schema, ckpt).collect()}
    extra = spark.createDataFrame(part.to_pylist(), schema).select(
        date_key(F.col("adverts.publicationDateTime")).alias("k")).collect()
    added = {}
    for r in extra:
        if r.k is not None:
            added[r.k] = added.get(r.k, 0) + 1
    assert again == {k: first.get(k, 0) + added.get(k, 0) for k in set(first) | set(added)}


def test_stream_takes_late_files(spark, scratch):
    lake_root = os.path.join(scratch, "lake")
    root, state = os.path.join(scratch, "wh"), os.path.join(scratch, "state")
    write_file(lake_root, "raw/b2.json", BATCH2, BATCH2_TIME)
    lake_stream.stream_load(spark, lake_root, root, state)
    # A file arriving after the run, with the time the log now holds as the mark.
    write_file(lake_root, "raw/late.json", BATCH1[:2], BATCH2_TIME)
    late = lake_stream.stream_load(spark, lake_root, root, state)
    assert late["fact_job_post"] == 1          # J1 is new; J2 was loaded with b2
    assert warehouse.load_warehouse(spark, lake_root, root, lake_stream.STREAM_PROCESS)["fact_job_post"] == 0


def test_values_do_not_depend_on_micro_batches(spark, scratch):
    # One made-up posting delivered twice with different active days, one file per micro-batch.
    lake_root = os.path.join(scratch, "lake")
    post = ('{"id":"J1","company":"Acme","title":"Cook","adverts":{"status":"Active",'
            '"publicationDateTime":"1606000000","activeDays":%d}}')
    write_file(lake_root, "raw/a.json", [post % 5], BATCH1_TIME)
    write_file(lake_root, "raw/b.json", [post % 9], BATCH2_TIME)
    streamed, batched, state = (os.path.join(scratch, n) for n in ("ws", "wb", "state"))
    lake_stream.stream_load(spark, lake_root, streamed, state, max_files_per_trigger=1)
    warehouse.load_warehouse(spark, lake_root, batched, lake_stream.STREAM_PROCESS)
    rows = spark_rows(warehouse.read_stored(spark, streamed, "fact_job_post"))
    assert rows == spark_rows(warehouse.read_stored(spark, batched, "fact_job_post"))
    assert len(rows) == 1 and 9 in rows[0]


def test_a_run_stopped_before_its_ledger_entry_resumes(spark, scratch, monkeypatch):
    lake_root = os.path.join(scratch, "lake")
    root, state = os.path.join(scratch, "wh"), os.path.join(scratch, "state")
    write_file(lake_root, "raw/b1.json", BATCH1, BATCH1_TIME)
    load = warehouse.load_scan

    def stopped(*args, **options):
        load(*args, **options)
        raise RuntimeError("stopped")
    monkeypatch.setattr(warehouse, "load_scan", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        lake_stream.stream_load(spark, lake_root, root, state)
    monkeypatch.setattr(warehouse, "load_scan", load)
    before = spark_rows(warehouse.read_stored(spark, root, "fact_job_post"))
    again = lake_stream.stream_load(spark, lake_root, root, state)
    assert again["fact_job_post"] == again["fact_job_applicant"] == again["quarantine"] == 0
    assert spark_rows(warehouse.read_stored(spark, root, "fact_job_post")) == before


def test_a_micro_batch_takes_no_task_for_every_file(spark, scratch, monkeypatch):
    lake_root, state, files = os.path.join(scratch, "lake"), os.path.join(scratch, "state"), 40
    for i in range(files):
        write_file(lake_root, f"raw/{i}.json", BATCH1[:1], BATCH1_TIME)
    started, start = [], DataStreamWriter.start

    def kept(*args, **options):
        started.append(start(*args, **options))
        return started[-1]
    monkeypatch.setattr(DataStreamWriter, "start", kept)
    before = spark.conf.get(lake_stream.LISTING_TASKS)
    lake_stream.land_raw(spark, lake_root, os.path.join(state, "landing"), os.path.join(state, "checkpoint"))
    assert lake_stream.landed_rows(spark, os.path.join(state, "landing")).count() == files
    assert spark.conf.get(lake_stream.LISTING_TASKS) == before
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup(str(started[0].runId))]
    tasks = [tracker.getStageInfo(s).numTasks for job in jobs for s in job.stageIds]
    assert len(jobs) > 1 and max(tasks) <= max(spark.sparkContext.defaultParallelism, files // 2)
