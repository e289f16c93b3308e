"""Parsing the raw lake under the declared schema."""

import os

from pyspark.sql import functions as F

from starloom.sources import lake

from .lakes import BATCH1_TIME, BATCH2_TIME, write_file

# Made-up raw lines covering every parse outcome.
ODD_LINES = [
    '{"id":"A","applicants":[{"age":"old"}]}',          # mistyped nested field: corrupt
    '{"id":"B","adverts":{"publicationDateTime":1262304000}}',  # number where text is declared
    "",                                                 # blank: no row
    "[]",                                               # empty array: no row
    "{}",                                               # empty object: one valid row
    "42",                                               # bare number: corrupt
    "null",                                             # null: corrupt
    "[null]",                                           # array holding null: corrupt
    '[{"id":"C"},{"id":"D"}]',                          # array of objects: one row each
    '[{"id":"E"},{"id":"F","adverts":"x"}]',            # one bad object: both corrupt
    "{'id':'G'}",                                       # single quotes: accepted
    '{"id":"H"} trailing text',                         # trailing text: ignored
    '{"id":"I","extra":1}',                             # unknown field: dropped
    '{"id":"J"',                                        # cut off: corrupt
]


def test_parse_outcomes(spark, scratch):
    root = os.path.join(scratch, "lake")
    write_file(root, "raw/day/odd.json", ODD_LINES, BATCH1_TIME)
    scan = lake.scan_lake(spark, root)
    rows = scan.select("id", lake.CORRUPT, "source_file", "file_modification_time",
                       F.col("adverts.publicationDateTime").alias("pub")).collect()
    valid = sorted((r.id or "") for r in rows if r[lake.CORRUPT] is None)
    corrupt = sorted(r[lake.CORRUPT] for r in rows if r[lake.CORRUPT] is not None)
    assert valid == ["", "B", "C", "D", "G", "H", "I"]
    assert corrupt == sorted(['{"id":"A","applicants":[{"age":"old"}]}', "42", "null", "[null]",
                              '[{"id":"E"},{"id":"F","adverts":"x"}]',
                              '[{"id":"E"},{"id":"F","adverts":"x"}]', '{"id":"J"'])
    assert {r.pub for r in rows if r.id == "B"} == {"1262304000"}
    assert {r.source_file for r in rows} == {"raw/day/odd.json"}
    assert all(r[lake.CORRUPT] is None or r.id is None for r in rows)


def test_corruptness_ignores_selected_columns(spark, scratch):
    root = os.path.join(scratch, "lake")
    write_file(root, "raw/a.json", ODD_LINES[:2], BATCH1_TIME)
    scan = lake.scan_lake(spark, root)
    assert scan.where(F.col(lake.CORRUPT).isNotNull()).select("id").count() == 1
    assert lake.valid_records(scan).select("id").collect()[0].id == "B"


def test_mark_skips_older_files(spark, scratch):
    root = os.path.join(scratch, "lake")
    write_file(root, "raw/old.json", ['{"id":"old"}'], BATCH1_TIME)
    write_file(root, "raw/new.json", ['{"id":"new"}', "42"], BATCH2_TIME)
    mark = int(BATCH1_TIME.timestamp() * 1_000_000)
    scan = lake.scan_lake(spark, root, newer_than_micros=mark)
    assert sorted(r.id or "-" for r in scan.collect()) == ["-", "new"]
    summary = lake.file_summary(lake.scan_lake(spark, root)).collect()
    assert {(r.source_file, r.valid_rows, r.corrupt_rows) for r in summary} == {
        ("raw/old.json", 1, 0), ("raw/new.json", 1, 1)}


def test_quarantine_skips_known_files(spark, scratch):
    root = os.path.join(scratch, "lake")
    write_file(root, "raw/bad.json", ["42", "42", '{"id":"ok"}'], BATCH1_TIME)
    scan = lake.scan_lake(spark, root)
    rows = lake.quarantine_rows(scan, "p")
    assert rows.count() == 2  # identical bad lines are all kept
    again = lake.not_yet_quarantined(rows, rows.checkpoint())
    assert again.count() == 0
    assert rows.columns == ["invalid_data", "processed_time", "process_name", "source_file",
                            "file_modification_time"]


def test_corrupt_reasons(spark, scratch):
    root = os.path.join(scratch, "lake")
    write_file(root, "raw/day/odd.json", ODD_LINES, BATCH1_TIME)
    got = {(r.reason, r.records) for r in lake.corrupt_reasons(lake.scan_lake(spark, root)).collect()}
    assert got == {("wrong_type", 1), ("not_an_object", 2), ("array_item", 3), ("malformed", 1)}


def test_valid_plus_corrupt_is_every_row(spark, scratch):
    root = os.path.join(scratch, "lake")
    write_file(root, "raw/a/odd.json", ODD_LINES, BATCH1_TIME)
    write_file(root, "raw/b/clean.json", ['{"id":"K1"}', '{"id":"K2"}'], BATCH2_TIME)
    write_file(root, "raw/c/blank.json", ["", "   ", "[]"], BATCH2_TIME)
    scan = lake.scan_lake(spark, root)
    summary = lake.file_summary(scan).collect()
    assert sum(r.valid_rows + r.corrupt_rows for r in summary) == scan.count()
    assert {r.source_file for r in summary} == {"raw/a/odd.json", "raw/b/clean.json"}
    assert lake.valid_records(scan).count() + lake.corrupt_records(scan).count() == scan.count()


def test_recovered_postings(spark, scratch):
    # Made-up lines with values of the wrong type.
    people = '[{"firstName":"q","age":"old","skills":["a",3]},5,null,{"age":3,"skills":"x"}]'
    lines = ['{"id":"K","benefits":{"a":1},"adverts":{"status":"x","activeDays":"9"},"applicants":%s}' % people,
             '[{"id":"M"},{"id":"N","adverts":"x"},{"id":7}]', '[{"id":"M"},{"id":"N","adverts":"x"},{"id":7}]',
             '{"id":"P","applicants":7} trailing', '[{"id":"Q"},7]', '{"id":"R","adverts":"x"']
    root = os.path.join(scratch, "lake")
    write_file(root, "raw/odd.json", ODD_LINES + lines, BATCH1_TIME)
    quarantine = lake.quarantine_rows(lake.scan_lake(spark, root), "p")
    rows = lake.recovered_postings(quarantine).collect()
    assert sorted((r.id, r.nulled) for r in rows) == [
        ("7", 0), ("7", 0), ("A", 1), ("E", 0), ("F", 1), ("K", 5), ("M", 0), ("M", 0), ("N", 1), ("N", 1), ("P", 1)]
    k = next(r for r in rows if r.id == "K")
    assert k.benefits is None and (k.adverts.status, k.adverts.activeDays) == ("x", None)
    assert [a and (a.firstName, a.age, a.skills) for a in k.applicants] == [
        ("q", None, ["a", "3"]), None, None, (None, 3, None)]
    left = quarantine.where(~lake.holds_whole_records(F.col("invalid_data"))).collect()
    assert {r.invalid_data for r in left} == {"42", "null", "[null]", '{"id":"J"', '[{"id":"Q"},7]', '{"id":"R","adverts":"x"'}
