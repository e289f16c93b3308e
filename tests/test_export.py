"""Export shapes: JSON text for lists, 32-bit integers, declared column types."""

import json
import os

from pyspark.sql import types as T

from starloom.sources import jdbc
from starloom.plans.model import STAR_TABLES


def test_export_frames_shape(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    for name in STAR_TABLES:
        spark.read.parquet(os.path.join(folder, f"wh_{name}.parquet")).write.parquet(os.path.join(scratch, name))
    frames = jdbc.export_frames(spark, scratch)
    assert list(frames) == list(STAR_TABLES)
    info = frames["dim_job_info"]
    assert dict(info.dtypes)["benefits"] == "string"
    stored = spark.read.parquet(os.path.join(folder, "wh_dim_job_info.parquet"))
    want = {r.id_dim_job_info: r.benefits for r in stored.collect()}
    for r in info.collect():
        assert (None if r.benefits is None else json.loads(r.benefits)) == (
            None if want[r.id_dim_job_info] is None else list(want[r.id_dim_job_info]))
    assert frames["fact_job_post"].count() == spark.read.parquet(
        os.path.join(folder, "wh_fact_job_post.parquet")).count()
    assert jdbc.serving_type("active_days", T.LongType()) == "INTEGER"
    assert jdbc.serving_type("post_status", T.StringType()) == "VARCHAR(10)"
    assert jdbc.serving_type("id_dim_time", T.StringType()) == "VARCHAR(8)"
    assert jdbc.serving_type("id_dim_applicant", T.StringType()) == "VARCHAR(50)"
    assert jdbc.serving_type("skills", T.ArrayType(T.StringType())).startswith("VARCHAR")


def test_catalog_publish_registers_in_place(spark, data_dir):
    from starloom import jobs

    folder = os.path.join(data_dir, "odd")
    first = jobs.catalog_publish(spark, folder, "starloom_test_star")
    again = jobs.catalog_publish(spark, folder, "starloom_test_star").collect()
    assert first.count() == len(again) == 34
    assert all(r.comment for r in again)
    assert {r.data_type for r in again} == {"string", "date", "int", "bigint", "array<string>"}
    stored = spark.read.parquet(os.path.join(folder, "wh_fact_job_post.parquet"))
    assert spark.table("starloom_test_star.fact_job_post").count() == stored.count()
    spark.sql("CREATE TABLE starloom_test_star.dim_time_managed (x int) USING parquet")
    from starloom.sources.catalog import _unregister_external
    import pytest
    with pytest.raises(ValueError):
        _unregister_external(spark, "starloom_test_star", "dim_time_managed")
    spark.sql("DROP TABLE starloom_test_star.dim_time_managed")


def test_serving_rows_keep_every_row_and_mark_misfits(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    tables = {t: spark.read.parquet(os.path.join(folder, f"wh_{t}.parquet")) for t in STAR_TABLES}
    rows = jdbc.serving_rows(tables)
    assert dict(rows.dtypes)["benefits"] == "string" and dict(rows.dtypes)["active_days"] == "int"
    counts = {r.table_name: r["count"] for r in rows.groupBy("table_name").count().collect()}
    assert counts == {t: df.count() for t, df in tables.items()}
    long = tables["fact_job_post"].where("active_days NOT BETWEEN -2147483648 AND 2147483647").count()
    lost = rows.where("table_name = 'fact_job_post' AND NOT fits AND active_days IS NULL").count()
    assert lost == long > 0
    written = jdbc.write_serving_tables(tables, os.path.join(scratch, "serving"))
    assert {r.table_name: r.n_rows for r in written.collect()} == counts


def test_serving_definitions_hold_types_keys_and_grains():
    text = jdbc.serving_definitions()
    assert text.count("CREATE TABLE") == text.count("PRIMARY KEY") == len(STAR_TABLES)
    assert "post_status VARCHAR(10) NOT NULL" in text and "active_days INTEGER NOT NULL" in text
    assert text.count("UNIQUE (job_id") == 2 and text.count("FOREIGN KEY") == 9
    assert "FOREIGN KEY (id_dim_company) REFERENCES dim_company (id_dim_company)" in text
    assert "COMMENT ON COLUMN dim_company.company IS" in text
