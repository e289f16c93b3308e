"""Reports whose result is not one fixed table: graph components, estimates, tie-open picks."""

import math
import os
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings, strategies as st

from starloom import jobs
from starloom.operators.components import _contract, connected_components
from starloom.plans import sql as Q

from .compare import duck


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_talent_pools_match_union_find(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    members = duck(folder).execute(f"""
        SELECT DISTINCT id, first_name, last_name, age, skills
        FROM ({Q.APPLICANT_MEMBERS}) WHERE id IS NOT NULL""").fetchall()
    by_member = defaultdict(list)
    for job, *member in members:
        by_member[repr(member)].append(job)
    pairs = [(job, job) for job, *_ in members]
    for jobs_of in by_member.values():
        pairs += [(jobs_of[0], other) for other in jobs_of[1:]]
    want = _union_find(pairs)
    sizes = defaultdict(int)
    for root in want.values():
        sizes[root] += 1
    got = {r.job_id: (r.pool, r.pool_size) for r in jobs.talent_pool_components(spark, folder).collect()}
    assert got == {j: (root, sizes[root]) for j, root in want.items()}


def test_components_of_a_long_shuffled_chain(spark):
    # A path of 1,000 nodes whose ids are in no order along it, plus a lone node.
    ids = list(range(1000))
    random.Random(7).shuffle(ids)
    edges = [(f"n{ids[i + d]:03d}", f"v{i}") for i in range(999) for d in (0, 1)] + [("z", None)]
    df = spark.createDataFrame(edges, "node string, via string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {f"n{i:03d}": "n000" for i in ids} | {"z": "z"}


def test_component_rounds_grow_with_the_logarithm(spark):
    chain = spark.range(1, 2000).selectExpr("id AS src", "id - 1 AS dst")
    star = spark.range(1, 2000).selectExpr("id AS src", "0L AS dst")
    assert _contract(chain, "src", "dst")[1] <= 12
    assert _contract(star, "src", "dst")[1] <= 3


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_estimates_within_tolerance(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    con = duck(folder)
    exact = dict(con.execute(f"""
        SELECT {Q.unknown('company')}, count(DISTINCT (first_name, last_name, age, skills))
        FROM ({Q.APPLICANT_MEMBERS}) GROUP BY 1""").fetchall())
    got = {r.company: r.distinct_applicants
           for r in jobs.approx_distinct_applicants_per_company(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[c] - n) <= 0.05 * n for c, n in exact.items())

    exact = {(y, m): n for y, m, n in con.execute(f"""
        SELECT {Q.year_of('k')}, {Q.month_of('k')}, count(DISTINCT job_id) FROM ({Q.POST_ROWS})
        WHERE job_id IS NOT NULL AND k IS NOT NULL GROUP BY 1, 2""").fetchall()}
    got = {(r.year, r.month): r.distinct_posts
           for r in jobs.approx_distinct_posts_per_month(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - n) <= 0.02 * n for k, n in exact.items())

    values = defaultdict(list)
    for sector, v in con.execute("""SELECT coalesce(sector, 'Unknown'), adverts.activeDays FROM postings
                                    WHERE adverts.activeDays IS NOT NULL""").fetchall():
        values[sector].append(v)
    got = {r.sector: (r.p50, r.p90) for r in jobs.approx_active_days_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for sector, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, est in ((0.5, got[sector][0]), (0.9, got[sector][1])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1), (sector, q)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_current_state_and_status_changes(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    con = duck(folder)
    rows = con.execute("""SELECT id, source_file, file_modification_time, adverts.status,
                                 adverts.publicationDateTime, adverts.activeDays FROM postings
                          WHERE id IS NOT NULL""").fetchall()
    by_id = defaultdict(list)
    for r in rows:
        by_id[r[0]].append(r)
    current = {r.id: r for r in jobs.posting_current_state(spark, folder).collect()}
    assert set(current) == set(by_id)
    for i, rs in by_id.items():
        latest = max(r[2] for r in rs)
        c = current[i]
        assert c.deliveries == len(rs)
        assert c.file_modification_time == latest.replace(tzinfo=None)
        picks = {(r[1], r[3], r[4], r[5]) for r in rs if r[2] == latest}
        assert (c.source_file, c.status, c.publication_text, c.active_days) in picks

    changes = {r.id: r for r in jobs.posting_status_changes(spark, folder).collect()}
    for i, rs in by_id.items():
        statuses = {r[3] for r in rs}
        if len(statuses) < 2:
            assert i not in changes
            continue
        c = changes[i]
        first, last = min(r[2] for r in rs), max(r[2] for r in rs)
        assert c.statuses == len(statuses)
        assert c.first_status in {r[3] for r in rs if r[2] == first}
        assert c.last_status in {r[3] for r in rs if r[2] == last}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 25), st.one_of(st.none(), st.integers(0, 12))),
                min_size=1, max_size=40))
def test_components_match_union_find_on_random_graphs(spark, edges):
    rows = [(f"n{a:02d}", None if v is None else f"v{v}") for a, v in edges]
    got = {r.node: r.component for r in
           connected_components(spark.createDataFrame(rows, "node string, via string")).collect()}
    by_via = defaultdict(list)
    for node, via in rows:
        if via is not None:
            by_via[via].append(node)
    pairs = [(n, n) for n, _ in rows]
    for nodes in by_via.values():
        pairs += [(nodes[0], other) for other in nodes[1:]]
    assert got == _union_find(pairs)
