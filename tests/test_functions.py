"""Core expressions against plain-Python definitions, on generated inputs."""

import datetime as dt
from decimal import Decimal, InvalidOperation

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from starloom.functions.dates import date_key
from starloom.functions.keys import hash_key
from starloom.functions.text import join_words, proper_case, sort_items

EPOCH = dt.date(1970, 1, 1)


def python_date_key(text):
    """The date-key rule written directly: decimal seconds, UTC day, years 1..9999."""
    if text is None:
        return None
    try:
        secs = Decimal(text.strip(" "))
    except InvalidOperation:
        return None
    if not secs.is_finite() or secs < -62135596800 or secs >= 253402300800:
        return None
    day = EPOCH + dt.timedelta(days=int(secs.to_integral_value(rounding="ROUND_FLOOR")) // 86400)
    return f"{day.year:04d}{day.month:02d}{day.day:02d}"


def python_proper(text):
    if text is None:
        return None
    return " ".join(w[:1].upper() + w[1:].lower() for w in text.split(" "))


epoch_texts = st.one_of(
    st.none(),
    st.integers(-70_000_000_000, 260_000_000_000).map(str),
    st.integers(0, 2_000_000_000).map(lambda n: f"  {n} "),
    st.integers(0, 2_000_000_000).map(lambda n: f"{n}.0"),
    st.integers(0, 2_000_000_000).map(lambda n: f"{n}.999999"),
    st.integers(1_000_000_000_000, 2_000_000_000_000).map(str),   # milliseconds
    st.sampled_from(["", " ", "abc", "n/a", "12a", "-", "1..2"]),
)


@settings(max_examples=30, deadline=None)
@given(st.lists(epoch_texts, min_size=1, max_size=40))
def test_date_key_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.k for r in df.select(date_key(F.col("t")).alias("k")).collect()]
    assert got == [python_date_key(t) for t in texts]


def test_date_key_edges(spark):
    # Made-up epoch texts at the edges of the rule.
    cases = ["1582934400", "1583020799", "1262217600", "-1", "-86400", "-86401",
             "253402300799", "253402300800", "-62135596800", "-62135596801", "1609545600000"]
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    got = [r.k for r in df.select(date_key(F.col("t")).alias("k")).collect()]
    assert got == [python_date_key(t) for t in cases]
    assert got[:6] == ["20200229", "20200229", "20091231", "19691231", "19691231", "19691230"]
    assert got[6:] == ["99991231", None, "00010101", None, None]


names = st.one_of(st.none(), st.text(alphabet="abcXYZ éÑøü-' ", max_size=12))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(names, names), min_size=1, max_size=30))
def test_names_match_rule(spark, pairs):
    df = spark.createDataFrame(pairs, "f string, l string")
    first, last = proper_case(F.col("f")), proper_case(F.col("l"))
    got = [(r.a, r.b, r.c) for r in df.select(first.alias("a"), last.alias("b"),
                                               join_words(first, last).alias("c")).collect()]
    want = []
    for f, l in pairs:
        a, b = python_proper(f), python_proper(l)
        want.append((a, b, " ".join(x for x in (a, b) if x is not None)))
    assert got == want


items = st.one_of(st.none(), st.lists(st.one_of(st.none(), st.sampled_from(["b", "a", "B", "é", "a "])),
                                      max_size=5))


@settings(max_examples=20, deadline=None)
@given(st.lists(items, min_size=1, max_size=20))
def test_sorted_items_and_keys(spark, lists):
    df = spark.createDataFrame([(x,) for x in lists], "x array<string>")
    got = [r.s for r in df.select(sort_items("x").alias("s")).collect()]
    want = [None if x is None else sorted(v for v in x if v is not None) + [None] * x.count(None)
            for x in lists]
    assert got == want
    # Keys follow the multiset: reversing items changes nothing.
    keys = df.select(hash_key(sort_items("x")).alias("a"),
                     hash_key(sort_items(F.reverse("x"))).alias("b")).collect()
    assert all(r.a == r.b for r in keys)


def test_date_key_in_a_days_last_second(spark):
    want = {"1262390399.96": "20100101", "1262390399.999999": "20100101", "1262390400": "20100102",
            "-0.04": "19691231", "-86400.000001": "19691230", "253402300799.5": "99991231",
            "253402300800": None, "-62135596800": "00010101", "-62135596800.5": None}
    df = spark.createDataFrame([(t,) for t in want], "t string")
    assert {r.t: r.k for r in df.select("t", date_key(F.col("t")).alias("k")).collect()} == want


def test_keys_tell_null_positions_apart(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", "")], "x string, y string")
    keys = [r.k for r in df.select(hash_key("x", "y").alias("k")).collect()]
    assert len(set(keys)) == 3 and all(len(k) == 32 for k in keys)


def test_null_safety_and_sort_orders(spark):
    from starloom.functions.text import sort_items_nulls_first
    from starloom.operators.lookup import lookup_key
    from starloom.operators.members import new_members

    # Made-up members, one with a NULL attribute.
    batch = spark.createDataFrame([("Acme", None), ("Bolt", "Lima")], "company string, city string")
    dim = spark.createDataFrame([("k1", "Acme", None), ("k2", "Bolt", "Lima")],
                                "id string, company string, city string")
    nk = ("company", "city")
    assert new_members(batch, dim, nk).count() == 0
    assert [r.company for r in new_members(batch, dim, nk, null_safe=False).collect()] == ["Acme"]
    safe = {r.company: r.id for r in lookup_key(batch, dim, "id", nk, drop_natural=False).collect()}
    plain = {r.company: r.id for r in lookup_key(batch, dim, "id", nk, drop_natural=False,
                                                 null_safe=False).collect()}
    assert safe == {"Acme": "k1", "Bolt": "k2"} and plain == {"Acme": None, "Bolt": "k2"}
    arr = spark.createDataFrame([(["b", None, "a"],)], "x array<string>")
    row = arr.select(sort_items("x").alias("last"), sort_items_nulls_first("x").alias("first")).first()
    assert row.last == ["a", "b", None] and row.first == [None, "a", "b"]


def test_mark_defaults_for_a_process_without_rows(spark):
    from starloom.sources import control

    # Made-up control log holding another process and a NULL mark.
    log = spark.createDataFrame(
        [("payroll_sync", dt.datetime(2021, 1, 21), dt.datetime(2021, 1, 21)),
         ("job_postings_dw", dt.datetime(2021, 1, 22), None)],
        "process_name string, runtime timestamp, last_data timestamp")
    assert control.mark_micros(log, "job_postings_dw") == control.DEFAULT_MARK_MICROS
    assert control.mark_micros(log, "Job_Postings_DW") == control.DEFAULT_MARK_MICROS
    marks = {r.process_name: r.mark for r in control.high_water_marks(log).collect()}
    assert marks["job_postings_dw"] == dt.datetime(1900, 1, 1)
    assert marks["payroll_sync"] == dt.datetime(2021, 1, 21)
