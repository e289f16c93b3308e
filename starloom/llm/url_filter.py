"""URL verdicts: a rule list first, gradient-boosted trees for every other URL.

The trees see lexical features only: lengths, depth, digits, entropy, parameters
and how often the host's suffix was blocked among all labelled URLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import bounded_sample, written

#: Distinct URLs learnt from, at most (about), and the score from which a URL is blocked.
TRAINING_URLS, BLOCK = 20_000, 0.5

#: (verdict, host and the start of the path); the longest that fits decides.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))
#: Words that mark a host as unwanted, for labelling URLs to learn from.
UNWANTED = ("adult", "ads", "bets", "casino", "pills", "porn", "spam", "track", "xxx")

FEATURES = ("length", "host_length", "depth", "digits", "marks", "entropy", "parameters",
            "suffix_share", "suffix_count")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty for NULL or without ``://``."""
    pattern, known = "://([^/?#]*)([^?#]*)", F.coalesce(url, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.translate(F.regexp_extract(known, pattern, 1), upper, upper.lower()),
            F.regexp_extract(known, pattern, 2))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule for the host or a parent domain whose path the URL's path starts with."""
    out = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        domain, start = rule.split("/", 1)
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        out = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(out)
    return out


def labelled_urls(urls: DataFrame, words: tuple[str, ...] = UNWANTED) -> DataFrame:
    """Distinct ``(url, label)``: 1 where a part of the host's name is an unwanted word."""
    parts = F.split(host_and_path(F.col("url"))[0], "[.-]")
    return (urls.where(F.col("url").contains("://")).select("url").distinct()
            .withColumn("label", F.arrays_overlap(parts, F.array(*map(F.lit, words))).cast("double")))


def _suffix(host: Column) -> Column:
    return F.substring_index(host, ".", -2)


def _lexical(url: Column, host: Column, path: Column) -> dict[str, Column]:
    text, length = F.coalesce(url, F.lit("")), F.greatest(F.length(F.coalesce(url, F.lit(""))), F.lit(1))
    size = F.greatest(F.length(host), F.lit(1))

    def part(char: Column) -> Column:
        share = (F.length(host) - F.length(F.replace(host, char, F.lit("")))) / size
        return F.when((char == "") | (share <= 0), 0.0).otherwise(-share * F.log2(F.greatest(share, F.lit(1e-9))))
    return {
        "length": F.length(text), "host_length": F.length(host), "depth": F.regexp_count(path, F.lit("/[^/]")),
        "digits": F.regexp_count(text, F.lit("[0-9]")) / length, "marks": F.regexp_count(host, F.lit("[-_]")),
        "entropy": F.aggregate(F.array_distinct(F.split(host, "")), F.lit(0.0), lambda s, c: s + part(c)),
        "parameters": F.regexp_count(text, F.lit("[?&][^=&]+=")),
    }


@dataclass
class UrlModel:
    """Trees, and the suffix statistics of all labelled URLs."""

    trees: object
    suffixes: DataFrame


def _features(urls: DataFrame, suffixes: DataFrame) -> DataFrame:
    """The input, which has ``url``, ``host`` and ``path``, with a vector ``features``."""
    out = urls.withColumn("suffix", _suffix(F.col("host"))).join(suffixes, "suffix", "left").fillna(
        {"suffix_share": 0.5, "suffix_count": 0.0})
    lexical = _lexical(F.col("url"), F.col("host"), F.col("path"))
    out = out.withColumns({name: value.cast("double") for name, value in lexical.items()})
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(out)


def train(labelled: DataFrame, rows: int = TRAINING_URLS) -> UrlModel | None:
    """Learn from ``(url, label)``, label 1 meaning unwanted; None unless both labels occur.

    The trees are fitted on about ``rows`` URLs; the suffixes are counted on all.
    """
    clean = written(labelled.where("url IS NOT NULL AND label IN (0, 1)")
                    .groupBy("url").agg(F.max("label").cast("double").alias("label")), "clean-urls")
    host, path = host_and_path(F.col("url"))
    sample = written(bounded_sample(clean, F.col("url"), rows)
                     .withColumn("host", host).withColumn("path", path), "labelled-urls")
    if sample.select("label").distinct().count() < 2:
        return None
    suffixes = written(clean.groupBy(_suffix(host).alias("suffix"))
                       .agg(((F.sum("label") + 1) / (F.count("*") + 2)).alias("suffix_share"),
                            F.log1p(F.count("*").cast("double")).alias("suffix_count")), "suffixes")
    table = written(_features(sample, suffixes).select("features", "label"), "url-training")
    return UrlModel(GBTClassifier(maxIter=20, maxDepth=4, seed=5).fit(table), suffixes)


def judge(urls: DataFrame, model: UrlModel | None, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``host, path, rule, verdict, score`` for every row, after its ``page_id`` and ``url``.

    A rule that fits decides; otherwise the trees block from a score of 0.5, and
    without trees all is allowed. NULL urls and those without ``://`` have empty
    hosts and paths and are judged like others. Repeated rows are all returned.
    """
    host, path = host_and_path(F.col("url"))
    rows = urls.select("page_id", "url", host.alias("host"), path.alias("path"))
    if model is None:
        scored = rows.withColumn("score", F.lit(0.0))
    else:
        scored = (model.trees.transform(_features(rows, model.suffixes))
                  .withColumn("score", vector_to_array("probability")[1]))
    return (scored.withColumn("matched", matching_rule(F.col("host"), F.col("path"), rules))
            .select("page_id", "url", "host", "path", F.col("matched.rule").alias("rule"),
                    F.coalesce("matched.verdict", F.when(F.col("score") >= BLOCK, "block").otherwise("allow"))
                    .alias("verdict"), "score"))


def judged_pages(spark: SparkSession, folder: str, labelled: DataFrame | None = None) -> DataFrame:
    """Verdicts on the url of every page of the ``pages`` table.

    ``labelled`` holds known URLs as ``(url, label)``, label 1 meaning unwanted.
    Without it, the trees learn from pages whose host names hold an unwanted word.
    """
    urls = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge(urls, train(labelled_urls(urls) if labelled is None else labelled))
