"""Operators over web pages and vectors, on small made-up rows, odd ones included."""

import hashlib
import tracemalloc
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import site_text, url_filter, vector_search, web_archive

PAGE = "page_id long, url string, html string, host string, text string"


def _pages(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], PAGE)


def test_rules_and_trees_judge_urls(spark):
    good = [(i, f"https://site{i}.example.net/en/{i}", None) for i in range(60)]
    bad = [(100 + i, f"http://cheap-pills-{i}.example.net/buy?id={i}", None) for i in range(30)]
    odd = [(200, None, None), (201, "", None), (None, "no scheme", None), (202, "HTTP://EXAMPLE.ORG/es/1#x://y", None),
           (203, "x://a.example.org?q=/es/", None), (204, "x://notorg/", None), (205, "x://" + "a" * 100_000, None)]
    urls = _pages(spark, good + bad + odd + good[:1])
    model = url_filter.train(url_filter.labelled_urls(urls))
    got = url_filter.judge(urls, model).collect()
    assert len(got) == len(good + bad + odd) + 1
    by_id = {r.page_id: r for r in got}
    assert all(by_id[i].verdict == "allow" for i, *_ in good) and all(by_id[i].verdict == "block" for i, *_ in bad)
    assert (by_id[202].host, by_id[202].path, by_id[202].rule) == ("example.org", "/es/1", "example.org/es/")
    assert (by_id[203].host, by_id[203].path, by_id[203].rule) == ("a.example.org", "", None)
    assert by_id[200].host == by_id[None].path == "" and by_id[204].rule is None
    assert url_filter.train(url_filter.labelled_urls(urls.limit(0))) is None
    assert {r.verdict for r in url_filter.judge(urls, None, rules=()).collect()} == {"allow"}


def test_suffixes_are_counted_on_all_labelled_urls(spark):
    urls = spark.range(2000).selectExpr("concat('x://www.site', id % 500, '.org/', id) AS url", "id % 2 AS label")
    model = url_filter.train(urls, rows=100)
    got = {r.suffix: (r.suffix_share, r.suffix_count) for r in model.suffixes.collect()}
    assert got == {f"site{i}.org": pytest.approx(((i % 2 * 4 + 1) / 6, np.log(5))) for i in range(500)}


def test_archive_gives_back_every_record(spark, scratch):
    long = "ü" * 600
    rows = [(1, "x://a/1", long), (7, "x://a/7", long), (3, "x://a\r\n/3", long), (3, "x://a\r\n/3", long),
            (4, None, "short"), (5, "x://a/5", "short"), (6, "x://a/6", None), (None, "x://a/n", long),
            (8, "x://a/8", "a\r\n\r\nWARC/1.1\r\n")]
    path = f"{scratch}/archive"
    when = datetime(2024, 5, 6, 7, 8, 9, tzinfo=timezone(timedelta(hours=2)))
    web_archive.write_archive(_pages(spark, rows), path, when)
    got = sorted((r.page_id or 0, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
                 for r in web_archive.read_index(spark, path).collect())
    want = sorted((i or 0, len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(),
                   "revisit" if i in (1, 3) else "response", 7 if i in (1, 3) else None) for i, _, h in rows)
    assert got == want
    assert spark.read.parquet(f"{path}/payloads").count() == 4
    for r in web_archive.read_records(spark, path).collect():
        head, body = bytes(r.record).split(b"\r\n\r\n", 1)
        size = int(head.split(b"Content-Length: ")[1])
        assert head.startswith(b"WARC/1.1\r\n") and body[size:] == b"\r\n\r\n"
        assert body[:size] == (b"" if b"revisit" in head.split(b"\r\n")[1] else bytes(r.payload))
        assert b"\r\nWARC-Date: 2024-05-06T05:08:09Z\r\n" in head
    assert web_archive.read_index(spark, path).columns == [
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    web_archive.write_archive(_pages(spark, []), f"{scratch}/none")
    assert web_archive.read_index(spark, f"{scratch}/none").count() == 0
    web_archive.export_files(spark, path, f"{scratch}/files")
    files = b"".join(bytes(r.content) for r in spark.read.format("binaryFile").load(f"{scratch}/files").collect())
    records = [bytes(r.record) for r in web_archive.read_records(spark, path).collect()]
    assert len(files) == sum(map(len, records)) and all(r in files for r in records)


def test_main_text_without_the_site_around_it(spark):
    def page(i, article):
        return (i, f"https://news.example.org/{i}",
                f"<html><head><title>t</title><style>p{{}}</style></head><body><nav><a href='/{i}'>menu {i}</a></nav>"
                f"<div class=slogan>All the news</div><div class='box ad-{i}'>buy {i}</div>{article}"
                f"<footer>&copy; {i}</footer></body></html>")
    rows = [page(i, f"<article class='post with-sidebar'><header class=entry-header><h1>Title&nbsp;{i}</h1></header><p>a &lt;b&gt;\n c<br>d<p><b>x</b>y"
                    "<script>var t='</p>';</script><section class=comments>me too</section></article>")
            for i in range(6)]
    rows.append(page(6, "<div class=story><p>Only a story</p></div>"))
    rows += [(7, None, None), (None, "", ""), (8, "x://lone/", "<p>cut &amp"), (9, "x://lone/", "1 < 2 <a href='x"),
             (10, "x://deep/", "<div>" * 3000 + "deep")]
    got = {r.page_id: r for r in site_text.main_texts(_pages(spark, rows)).collect()}
    assert all(got[i].text == f"Title {i}\na <b> c d\nxy" for i in range(6))
    assert got[6].text == "Only a story"  # the slogan is the same on every page
    assert (got[7].text, got[None].text, got[8].text, got[9].text, got[10].text) == ("", "", "cut &", "1 < 2", "deep")
    assert all(r.n_chars == len(r.text) for r in got.values())
    assert site_text.main_texts(_pages(spark, [])).count() == 0


def test_deep_pages_take_little_memory():
    source = "<div>" * 100_000 + "deep" + "</ul></div>" * 100_000
    tracemalloc.start()
    blocks, branches = site_text.read_page(source)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [text for _, text in blocks] == ["deep"] and len(branches) == 100_000 and most < 100e6


def test_a_site_without_telling_names_loses_what_its_pages_share(spark):
    # Made-up pages whose elements are named by letters only.
    rows = [(i, f"https://plain.example.org/{i}",
             "<div class=a><ul><li>Home</li><li>Contact</li></ul></div>"
             f"<div class=b><h1>Story {i}</h1><p>What happened on day {i}.</p></div><div class=c>All rights reserved</div>")
            for i in range(12)]
    got = {r.page_id: r.text for r in site_text.main_texts(_pages(spark, rows)).collect()}
    assert got == {i: f"Story {i}\nWhat happened on day {i}." for i in range(12)}


def test_articles_stay_whatever_parts_have_similar_names(spark):
    def page(i, topic):
        return (i, f"https://blog.example.org/{i}",
                f"<article class='post type-post status-publish {topic}'>story {i}</article>"
                f"<div class='col col-md-4 sidebar'>links {i}</div><div class='col col-md-8 content'>more {i}</div>")
    rows = [page(1, "category-social"), page(2, "category-news"), page(3, "promo"), page(4, "tag-login")]
    got = {r.page_id: r.text for r in site_text.main_texts(_pages(spark, rows)).collect()}
    assert got == {1: "story 1\nmore 1", 2: "story 2\nmore 2", 3: "more 3", 4: "story 4\nmore 4"}


def test_copies_of_a_page_keep_their_text(spark):
    copies = [(i, f"https://copies.example.org/{i}", "<div>one story</div>") for i in range(6)]
    mixed = [(10 + i, f"https://mixed.example.org/{i}", f"<p>top</p><div>story {max(i, 36)}</div>") for i in range(40)]
    got = {r.page_id: r.text for r in site_text.main_texts(_pages(spark, copies + mixed)).collect()}
    assert all(got[i] == "one story" for i in range(6))
    assert all(got[10 + i] == f"story {max(i, 36)}" for i in range(40))  # four different pages share their top


def test_clustered_vectors_in_several_groups_of_queries(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "GROUP_ROWS", 50)
    rng = np.random.default_rng(4)
    points = rng.normal(size=(40, 8))[rng.integers(0, 40, 3000)] + 0.05 * rng.normal(size=(3000, 8))
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    got = {}
    for r in vector_search.nearest(table, table.where("vec_id % 10 = 0"), k=100).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for q in range(0, 3000, 10):
        far = ((points - points[q]) ** 2).sum(1)
        far[q] = np.inf
        hits += len(got[q] & set(np.argsort(far)[:100].tolist()))
    assert set(got) == set(range(0, 3000, 10)) and hits >= 0.9 * 300 * 100


def test_neighbours_reach_nine_in_ten_of_brute_force(spark):
    rng = np.random.default_rng(2)
    points = np.r_[rng.normal(size=(1500, 16)), np.repeat(rng.normal(size=(1, 16)), 500, 0)].astype("float32")
    rows = [(i, p.tolist(), 1) for i, p in enumerate(points)]
    odd = [(9000, None, 1), (9100, [0.0] * 16, 1), (9200, [float("nan")] * 16, 1), (9300, [1.0, 2.0], 1),
           (None, [1.0] * 16, 1), (9400, [None] * 16, 1), rows[0]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, cell int")
    got = {}
    for r in vector_search.nearest(table, table.where(F.col("vec_id") % 100 == 0)).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for q in range(0, 2000, 100):
        far = np.sqrt(((points.astype(float) - points[q].astype(float)) ** 2).sum(1))
        best = [int(j) for j in np.lexsort((np.arange(2000), far)) if j != q][:10]
        hits += len({v for v, _ in got[q]} & set(best))
        assert len(got[q]) == 10 and all(abs(far[v] - s) < 1e-9 for v, s in got[q])
        if q >= 1500:
            assert [v for v, _ in got[q]] == best  # equal vectors: the smallest ids
    assert set(got) == set(range(0, 2000, 100)) and hits >= 180
    few = table.where("vec_id < 3")
    assert vector_search.nearest(few, few.where("vec_id = 0")).count() == 2
    assert vector_search.nearest(table.limit(0), table).count() == 0
