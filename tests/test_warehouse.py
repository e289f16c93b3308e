"""The warehouse load over hand-written batches: counts per run, reruns and restarts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starloom.plans import warehouse

from .lakes import BATCH1, BATCH1_TIME, BATCH2, BATCH2_TIME, write_file

TABLES = ("dim_company", "dim_job_info", "dim_job_post_status", "dim_applicant",
          "fact_job_post", "fact_job_applicant", "quarantine", "control_log")
# Rows stored in each table after run 1 (batch 1), run 2 (adds batch 2) and run 3 (nothing new).
EXPECTED = {
    "dim_company": (2, 3, 3),
    "dim_job_info": (4, 4, 4),
    "dim_job_post_status": (4, 4, 4),
    "dim_applicant": (2, 2, 2),
    "fact_job_post": (5, 6, 6),
    "fact_job_applicant": (3, 4, 4),
    "quarantine": (1, 1, 1),
    "control_log": (1, 2, 2),
}


def stored_counts(spark, root):
    return {t: warehouse.read_stored(spark, root, t).count() for t in TABLES}


def test_three_runs(spark, scratch):
    lake, root = os.path.join(scratch, "lake"), os.path.join(scratch, "wh")
    write_file(lake, "raw/batch1.json", BATCH1, BATCH1_TIME)
    seen = []
    warehouse.load_warehouse(spark, lake, root)
    seen.append(stored_counts(spark, root))
    write_file(lake, "raw/batch2.json", BATCH2, BATCH2_TIME)
    warehouse.load_warehouse(spark, lake, root)
    seen.append(stored_counts(spark, root))
    added = warehouse.load_warehouse(spark, lake, root)
    seen.append(stored_counts(spark, root))
    assert all(n == 0 for n in added.values())
    for t in TABLES:
        assert tuple(s[t] for s in seen) == EXPECTED[t], t


def test_keys_and_dates(spark, scratch):
    lake, root = os.path.join(scratch, "lake"), os.path.join(scratch, "wh")
    write_file(lake, "raw/batch1.json", BATCH1, BATCH1_TIME)
    write_file(lake, "raw/batch2.json", BATCH2, BATCH2_TIME)
    warehouse.load_warehouse(spark, lake, root)
    posts = warehouse.read_stored(spark, root, "fact_job_post")
    keys = {r.job_id: r.id_dim_time for r in posts.collect()}
    assert keys == {"J1": "20100101", "J2": "20200229", "J3": "20091231", "J4": "20100101",
                    "J5": "20210102", "J7": "20210101"}
    names = {(r.first_name, r.last_name, r.full_name)
             for r in warehouse.read_stored(spark, root, "dim_applicant").collect()}
    assert names == {("Ana", "Ruiz", "Ana Ruiz"), ("Mary-ann", "O'neil", "Mary-ann O'neil")}
    log = warehouse.read_stored(spark, root, "control_log").collect()
    assert log[0].last_data.replace(tzinfo=None) == BATCH2_TIME.replace(tzinfo=None)
    # Every fact key points at a stored member.
    for col, dim in (("id_dim_company", "dim_company"), ("id_dim_job_info", "dim_job_info"),
                     ("id_dim_job_post_status", "dim_job_post_status")):
        members = warehouse.read_stored(spark, root, dim)
        assert posts.join(members, col, "left_anti").count() == 0


class Stop(Exception):
    pass


@pytest.mark.parametrize("stop_after", TABLES[:-2] + ("quarantine",))
def test_restart_after_any_write(spark, scratch, stop_after):
    lake, root = os.path.join(scratch, "lake"), os.path.join(scratch, "wh")
    write_file(lake, "raw/batch1.json", BATCH1, BATCH1_TIME)
    write_file(lake, "raw/batch2.json", BATCH2, BATCH2_TIME)

    def stop(table, rows):
        if table == stop_after:
            raise Stop(table)

    with pytest.raises(Stop):
        warehouse.load_warehouse(spark, lake, root, after_write=stop)
    assert warehouse.read_stored(spark, root, "control_log").count() == 0
    warehouse.load_warehouse(spark, lake, root)
    again = warehouse.load_warehouse(spark, lake, root)
    assert all(n == 0 for n in again.values())
    after = stored_counts(spark, root)
    for t in TABLES:
        want = 1 if t == "control_log" else EXPECTED[t][1]
        assert after[t] == want, t


def test_all_bad_file_advances_mark(spark, scratch):
    lake, root = os.path.join(scratch, "lake"), os.path.join(scratch, "wh")
    # Made-up broken lines.
    write_file(lake, "raw/bad.json", ['{"id":', "42", "null"], BATCH1_TIME)
    first = warehouse.load_warehouse(spark, lake, root)
    assert first["quarantine"] == 3 and first["control_log"] == 1
    assert first["fact_job_post"] == 0
    second = warehouse.load_warehouse(spark, lake, root)
    assert all(n == 0 for n in second.values())


def test_empty_lake_writes_nothing(spark, scratch):
    lake, root = os.path.join(scratch, "lake"), os.path.join(scratch, "wh")
    os.makedirs(lake)
    counts = warehouse.load_warehouse(spark, lake, root)
    assert all(n == 0 for n in counts.values())
    assert not os.path.exists(root)


def test_file_at_mark_is_skipped(spark, scratch):
    lake, root = os.path.join(scratch, "lake"), os.path.join(scratch, "wh")
    write_file(lake, "raw/batch1.json", BATCH1, BATCH1_TIME)
    warehouse.load_warehouse(spark, lake, root)
    write_file(lake, "raw/same_time.json", BATCH2, BATCH1_TIME)
    counts = warehouse.load_warehouse(spark, lake, root)
    assert all(n == 0 for n in counts.values())


def test_backfill_creates_tables(spark, scratch):
    lake, root = os.path.join(scratch, "lake"), os.path.join(scratch, "wh")
    write_file(lake, "raw/batch2.json", BATCH2, BATCH2_TIME)
    counts = warehouse.backfill_warehouse(spark, lake, root)
    assert counts["quarantine"] == 0 and counts["fact_job_post"] == 2
    assert set(os.listdir(root)) >= {"dim_time", "quarantine", "control_log", "fact_job_post"}


def test_calendar_extends_without_duplicates(spark, scratch):
    start, end = dt.date(2009, 12, 31), dt.date(2021, 1, 1)
    first = warehouse.extend_calendar(spark, scratch, start, end)
    assert first.count() == 4020
    assert warehouse.extend_calendar(spark, scratch, start, end).count() == 0
    more = warehouse.extend_calendar(spark, scratch, start, dt.date(2021, 1, 31))
    assert more.count() == 30
    row = more.orderBy("date").first()
    assert (row.id_dim_time, row.year, row.month, row.day) == ("20210102", 2021, 1, 2)
    cal = warehouse.read_stored(spark, scratch, "dim_time")
    assert cal.count() == cal.select("id_dim_time").distinct().count() == 4050
    assert cal.where(F.col("id_dim_time") == "20200229").count() == 1


def test_current_postings_upsert(spark, scratch):
    from pyspark.sql import types as T

    schema = T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("adverts", T.StructType([T.StructField("status", T.StringType()),
                                               T.StructField("publicationDateTime", T.StringType()),
                                               T.StructField("activeDays", T.LongType())])),
        T.StructField("source_file", T.StringType()),
        T.StructField("file_modification_time", T.TimestampType()),
    ])
    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1)
    first = spark.createDataFrame([("A", ("Active", "1", 5), "f1", t1), ("A", ("Active", "1", 5), "f1", t1),
                                   ("B", None, "f1", t1), (None, ("Active", "1", 1), "f1", t1)], schema)
    second = spark.createDataFrame([("A", ("Deleted", "1", 6), "f2", t2), ("C", ("Inactive", "2", 2), "f2", t2)],
                                   schema)
    v1, v2 = os.path.join(scratch, "v1"), os.path.join(scratch, "v2")
    warehouse.upsert_current_postings(spark, first, v1, v1)
    out = {r.id: r for r in warehouse.upsert_current_postings(spark, second, v1, v2).collect()}
    assert set(out) == {"A", "B", "C"}
    assert (out["A"].status, out["A"].source_file, out["A"].active_days, out["A"].deliveries) == ("Deleted", "f2", 6, 3)
    assert out["B"].status is None and out["B"].deliveries == 1
    with pytest.raises(ValueError):
        warehouse.upsert_current_postings(spark, second, v1, v1)


def test_command_line(spark, scratch):
    from starloom.__main__ import _parser, run

    lake, root = os.path.join(scratch, "lake"), os.path.join(scratch, "wh")
    write_file(lake, "raw/batch1.json", BATCH1, BATCH1_TIME)
    counts = run(spark, _parser().parse_args(["load", "--lake", lake, "--warehouse", root]))
    assert counts["fact_job_post"] == 5
    cal = run(spark, _parser().parse_args(["calendar", "--warehouse", root, "--start", "2009-12-31",
                                           "--end", "2021-01-01"]))
    assert cal == {"dim_time": 4020}
    found = run(spark, _parser().parse_args(["check", "--warehouse", root]))
    # J5 and its application fall after the calendar's last day: one orphan time key per fact table.
    assert found["foreign_key"] == 2 and found["primary_key"] == 0
    columns = run(spark, _parser().parse_args(["publish", "--warehouse", root, "--database", "cli_star"]))
    assert len(columns) == 34
    assert spark.table("cli_star.fact_job_post").count() == 5


def test_uuid_keys_load_the_same_rows(spark, scratch):
    lake, root = os.path.join(scratch, "lake"), os.path.join(scratch, "wh")
    write_file(lake, "raw/batch1.json", BATCH1, BATCH1_TIME)
    write_file(lake, "raw/batch2.json", BATCH2, BATCH2_TIME)
    first = warehouse.load_warehouse(spark, lake, root, key_mode="uuid")
    assert first["dim_company"] == 3 and first["fact_job_post"] == 6 and first["fact_job_applicant"] == 4
    keys = [r.id_dim_company for r in warehouse.read_stored(spark, root, "dim_company").collect()]
    assert all(len(k) == 36 and k.count("-") == 4 for k in keys)
    # A retry from a lost mark must not add members or facts under new random keys.
    again = warehouse.load_warehouse(spark, lake, root, process="another_process", key_mode="uuid")
    assert again["dim_company"] == 0 and again["fact_job_post"] == 0 and again["fact_job_applicant"] == 0
    facts = warehouse.read_stored(spark, root, "fact_job_post")
    assert facts.join(warehouse.read_stored(spark, root, "dim_company"), "id_dim_company", "left_anti").count() == 0
