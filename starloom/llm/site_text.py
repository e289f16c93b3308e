"""Main text of web pages by a style tree per site.

The pages of a host are merged into one tree of branches. A branch's importance
is the entropy of how it looks (its tags) and of what it says (its text) over
the host's pages: what is the same everywhere belongs to the site, not to the
page. Elements whose markup names their part are settled by it: menus, footers,
adverts and their like have no importance, articles have full importance.
Branches of low importance are removed from each page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import written

#: A branch with less importance than this is removed, if the host has this many different pages with it.
LEAST_IMPORTANCE, LEAST_PAGES = 0.3, 4

#: Elements within a line of text; all others end a block. Of these, br reads as a space.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
                   "q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that open a branch.
BRANCHES = frozenset("article aside body details dialog div dl fieldset figure footer form header "
                     "main menu nav ol search section table ul".split())
#: Elements and words in class, id or role that name a part outside the article.
OUTSIDE = frozenset("aside dialog footer form menu nav search".split())
OUTSIDE_NAMES = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment "
                          "comments consent cookie cookies footer header login menu modal nav navbar "
                          "navigation newsletter notice popup promo promoted related respond share "
                          "sharing sidebar signup social sponsored subscribe toolbar widget".split())
_SKIPPED = "script|style|title|noscript|template|iframe|svg|textarea|select|button|object"
_TAG = re.compile(rf"<(?:!--.*?(?:-->|\Z)|({_SKIPPED})\b.*?(?:</\1\s*>|\Z)|[!?][^>]*(?:>|\Z)"
                  r"|(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|(?=/?[a-z]))", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

_PAGE = ("page_id long, url string, blocks array<struct<branch:long,text:string>>, "
         "branches array<struct<branch:long,part:int,look:long,words:long>>")


def _names(tag: str, attributes: str) -> list[str]:
    """Words of an element's names that tell its part.

    Names like ``has-sidebar`` tell what else the page has, and an article's
    ``category-social`` or ``tag-login`` what it is about.
    """
    other = ("has-", "no-", "with-", "without-") + (("category-", "tag-") if tag in ("article", "main") else ())
    found = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower().split()
    return [n for name in found if not name.startswith(other)
            for n in re.split(r"[^a-z]+", name) if n]


def read_page(source: str) -> tuple[list[tuple[int, str]], dict[int, list]]:
    """Blocks of text with their branch, and per branch its part, tags and texts.

    The part is 1 inside an article, -1 for a part outside it, else 0. A branch's
    number follows from the path of its elements and their parts, so nothing outside
    an article shares a branch with content; below a settled element all is one.
    """
    blocks: list[tuple[int, str]] = []
    branches: dict[int, list] = {}
    stack: list[tuple[str, int, int]] = [("", 0, 0)]
    depth: Counter[str] = Counter()
    line: list[str] = []

    def end_block() -> None:
        if text := " ".join("".join(line).split()):
            branch, part = stack[-1][1:]
            blocks.append((branch, text))
            branches.setdefault(branch, [part, [], []])[2].append(text)
        line.clear()

    at = 0
    while m := _TAG.search(source, at):
        if m.start() > at:
            line.append(html.unescape(source[at:m.start()]))
        at = m.end()
        if not m[3]:
            if m.end() == m.start() + 1:  # a tag that never ends
                cut = source.find(">", at)
                at = cut + 1 if cut >= 0 else len(source)
            continue
        tag = m[3].lower()
        if tag in INLINE:
            if tag == "br":
                line.append(" ")
            continue
        end_block()
        if tag not in BRANCHES:
            if not m[2]:
                branches.setdefault(stack[-1][1], [stack[-1][2], [], []])[1].append(tag)
            continue
        if m[2]:
            closed = depth[tag] == 0  # an end without a start
            while not closed:
                ended = stack.pop()[0]
                depth[ended] -= 1
                closed = ended == tag
            continue
        _, path, part = stack[-1]
        names = _names(tag, m[4])
        named = set(names) - {"header"} if part == 1 else names  # an article's own header holds its title
        outside = tag in OUTSIDE or (tag == "header" and part != 1) or (
            tag != "body" and not OUTSIDE_NAMES.isdisjoint(named))
        if part == 0 or (part == 1 and outside):
            part = -1 if outside else int(tag in ("article", "main"))
            path = hash_text(f"{path}/{tag}.{'.'.join(names[:3])}:{part}")
        stack.append((tag, path, part))
        depth[tag] += 1
        branches.setdefault(path, [part, [], []])[1].append(tag)
    line.append(html.unescape(source[at:]))
    end_block()
    return blocks, branches


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digest(parts: list[str]) -> int:
        return hash_text("\n".join(parts))

    blocks_type = pa.list_(pa.struct([("branch", pa.int64()), ("text", pa.string())]))
    branches_type = pa.list_(pa.struct([("branch", pa.int64()), ("part", pa.int32()),
                                        ("look", pa.int64()), ("words", pa.int64())]))
    for whole in batches:
        for at in range(0, whole.num_rows, 200):
            batch = whole.slice(at, 200)
            pages = [read_page(source or "") for source in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1),
                pa.array([[{"branch": b, "text": t} for b, t in blocks] for blocks, _ in pages], blocks_type),
                pa.array([[{"branch": b, "part": part, "look": digest(tags), "words": digest(texts)}
                           for b, (part, tags, texts) in branches.items()] for _, branches in pages],
                         branches_type)], ["page_id", "url", "blocks", "branches"])


def hash_text(text: str) -> int:
    """A 64-bit hash that is the same on every machine."""
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(),
                          "big", signed=True)


def site_tree(pages: DataFrame) -> DataFrame:
    """One row per host and branch: ``host, branch, pages, importance``.

    Importance is between 0 (the same on all pages) and 1 (never the same).
    Copies of a page count once: what they share need not belong to the site.
    Looks and texts are counted before they meet, so a host with most of the
    pages is no single task's work.
    """
    seen = (pages.select("host", "branches").distinct()
            .select("host", F.explode("branches").alias("b")).select("host", "b.*"))
    kinds = seen.select("host", "branch", "part", F.explode(F.array(
        F.struct(F.lit("look").alias("kind"), F.col("look").alias("value")),
        F.struct(F.lit("words").alias("kind"), F.col("words").alias("value")))).alias("k"))
    counts = kinds.groupBy("host", "branch", "part", "k").agg(F.count("*").alias("n"))
    entropy = counts.groupBy("host", "branch", "part", "k.kind").agg(
        F.sum("n").alias("pages"), F.sum(F.col("n") * F.log2("n")).alias("same"))
    even = F.when(F.col("pages") > 1, 1 - F.col("same") / (F.col("pages") * F.log2("pages"))).otherwise(1.0)
    return (entropy.groupBy("host", "branch", "part")
            .agg(F.max("pages").alias("pages"), F.avg(even).alias("entropy"))
            .select("host", "branch", "pages",
                    F.when(F.col("part") == 1, 1.0).when(F.col("part") == -1, 0.0)
                    .when(F.col("pages") < LEAST_PAGES, 1.0).otherwise(F.col("entropy")).alias("importance")))


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``(page_id, url, html)``.

    Blocks are joined by a line break, white space inside a block is one space.
    A page without text, or with NULL or empty html, has an empty text. Pages
    without a host in their url form one site. Repeated rows are all returned,
    and other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)", 1))
    read = written(pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
                   .mapInArrow(_read, _PAGE).withColumn("host", host), "read-pages")
    removed = written(site_tree(read.select("host", "branches"))
                      .where(F.col("importance") < LEAST_IMPORTANCE)
                      .groupBy("host").agg(F.collect_set("branch").alias("removed")), "removed-branches")
    kept = F.filter("blocks", lambda b: ~F.coalesce(F.array_contains("removed", b["branch"]), F.lit(False)))
    return (read.select("page_id", "url", "host", "blocks").join(removed, "host", "left")
            .select("page_id", "url", F.array_join(F.transform(kept, lambda b: b["text"]), "\n").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of the ``pages`` table."""
    return main_texts(spark.read.parquet(f"{folder}/pages.parquet"))
