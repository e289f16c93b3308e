"""Secrets in texts: fixed patterns, and strings too random to be words.

Everything runs as DataFrame expressions. Beside the patterns, each run of
token characters is a candidate string. A window slides over it; the sum behind
the window's Shannon entropy is kept up to date from the counts of the one
character that leaves and the one that enters. A string is reported when its
highest window reaches the limit of its character class, unless an allow-list
pattern matches it or a fixed pattern already covers it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The fixed patterns.
ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = "AKIA[A-Z0-9]+"
HEX = "[0-9a-f]{24,}"  # runs are matched whole, so a shorter one holds no match
KINDS = ("assign", "access", "hex")

WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Lowest suspicious entropy of a window, in bits per character, by character class.
LIMITS = (("^[0-9]+$", 99.0), ("^[^0-9]+$", 3.95), ("^[0-9a-fA-F]+$", 3.0), ("^[A-Za-z0-9]+$", 3.6), ("", 3.8))
#: UUIDs, and paths or names made of words of up to 19 letters and short numbers.
ALLOWED = (r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
           r"^(?!(?:.*[^A-Za-z0-9])?(?!(?:[A-Za-z]{1,19}[0-9]{0,4}|[0-9]{1,8})(?![A-Za-z0-9]))[A-Za-z0-9])")

_SPAN = "struct<start:int,rank:int,end:int,kind:string,found:string>"
#: Items gone through at a time. Every step copies what it carries, so no step may carry all spans of a text.
_STRETCH = 128


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _scan(items: Column, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """Spans given off on one way through ``items``, of which there is at least one.

    ``step`` returns the next ``state``, the first being ``start``, and a span or NULL as ``out``.
    """
    stretches = _let(items, lambda every: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(every) - 1) / _STRETCH).cast("int")),
        lambda k: F.slice(every, k * _STRETCH + 1, _STRETCH)))

    def run(stretch: Column, state: Column) -> Column:
        return F.aggregate(stretch, state, lambda now, item: step(now, item)["state"])

    def collect(stretch: Column, state: Column) -> Column:
        begin = F.struct(state.alias("state"), F.array().cast(f"array<{_SPAN}>").alias("spans"))
        return F.aggregate(stretch, begin, lambda now, item: F.struct(
            step(now["state"], item)["state"].alias("state"),
            F.array_append(now["spans"], step(now["state"], item)["out"]).alias("spans")), lambda end: end["spans"])

    def spans(parts: Column) -> Column:
        states = F.aggregate(parts, F.array(start), lambda so_far, part: F.array_append(
            so_far, run(part, F.element_at(so_far, -1))))
        return F.flatten(F.filter(F.zip_with(parts, states, collect), lambda found: found.isNotNull()))
    return F.filter(_let(stretches, spans), lambda span: span.isNotNull())


def _spans(text: Column, pattern: str, rank: int, kind: str) -> Column:
    """All matches of a pattern with their places, which follow from the text between them."""
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))

    def place(at: Column, pair: Column) -> Column:
        start = at + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["found"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                        pair["found"].alias("found"))
        return F.struct(end.alias("state"), F.when(pair["found"].isNotNull(), span).alias("out"))
    return _scan(pairs, F.lit(0), place)


def _apart(strings: Column, base: Column) -> Column:
    """The strings that overlap no base span, found on one way through both in order."""
    def move(state: Column, span: Column) -> Column:
        # A string waits until the next span shows whether it reaches into it.
        string = span["rank"] == 3
        reach = F.when(string, state["reach"]).otherwise(F.greatest(state["reach"], span["end"]))
        free = F.when(string, span["start"] >= state["reach"]).otherwise(False)
        cut = ~string & (span["start"] < state["waiting"]["end"])
        waiting = F.when(free, span).when(~string & ~F.coalesce(cut, F.lit(False)), state["waiting"])
        return F.struct(F.struct(reach.alias("reach"), waiting.alias("waiting")).alias("state"),
                        F.when(string, state["waiting"]).alias("out"))
    start = F.struct(F.lit(0).alias("reach"), F.lit(None).cast(_SPAN).alias("waiting"))
    far = F.lit(2**31 - 1)
    close = F.struct(far.alias("start"), F.lit(3).alias("rank"), far.alias("end"), F.lit("").alias("kind"), F.lit("").alias("found"))
    return _scan(F.array_append(F.array_sort(F.concat(base, strings)), close), start, move)


def highest_entropy(string: Column) -> Column:
    """The highest Shannon entropy, in bits per character, of any window of the string."""
    def weight(n: Column) -> Column:
        return F.when(n > 0, n * F.log2(F.greatest(n, F.lit(1)))).otherwise(0.0)

    def count(window: Column, char: Column) -> Column:
        return F.length(window) - F.length(F.replace(window, char, F.lit("")))

    head = F.substring(string, 1, WINDOW)
    begin = F.aggregate(F.array_distinct(F.split(head, "")), F.lit(0.0),
                        lambda s, c: s + F.when(c == "", 0.0).otherwise(weight(count(head, c))))

    def slide(state: Column, i: Column) -> Column:
        before = F.substring(string, i, F.lit(WINDOW))
        kept = F.substring(string, i + 1, F.lit(WINDOW - 1))
        leaving, entering = F.substring(string, i, F.lit(1)), F.substring(string, i + WINDOW, F.lit(1))
        gone, come = count(before, leaving), count(kept, entering)
        total = state["total"] - weight(gone) + weight(gone - 1) - weight(come) + weight(come + 1)
        return F.struct(total.alias("total"), F.least(state["least"], total).alias("least"))

    steps = F.when(F.length(string) > WINDOW, F.sequence(F.lit(1), F.length(string) - WINDOW)).otherwise(
        F.array().cast("array<int>"))
    least = F.aggregate(steps, F.struct(begin.alias("total"), begin.alias("least")), slide,
                        lambda s: s["least"])
    return F.log2(F.lit(float(WINDOW))) - least / WINDOW


def _suspicious(string: Column, allowed: tuple[str, ...]) -> Column:
    """Whether any window of the string reaches its limit; long strings are judged in pieces that overlap."""
    limit = F.lit(LIMITS[-1][1])
    for pattern, bits in reversed(LIMITS[:-1]):
        limit = F.when(string.rlike(pattern), bits).otherwise(limit)
    known = F.lit(False)
    for pattern in allowed:
        known = known | string.rlike(pattern)
    piece = f".{{1,256}}(?=(.{{0,{WINDOW - 1}}}))"
    pieces = F.zip_with(*(F.regexp_extract_all(string, F.lit(piece), F.lit(group)) for group in (0, 1)),
                       lambda part, after: F.concat(part, after))

    def random(part: Column, least: Column) -> Column:
        # No window has more entropy than all characters of the piece would have if they were equally frequent.
        most = F.log2(F.size(F.array_distinct(F.split(part, ""))))
        return F.when((F.length(part) >= WINDOW) & (most >= least), highest_entropy(part) >= least).otherwise(False)
    return F.when(known, False).otherwise(_let(limit, lambda least: F.exists(pieces, lambda part: random(part, least))))


def find_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """The input with a column ``secrets``: spans ``(start, rank, end, kind, found)`` by start.

    ``docs`` has ``text``. Places count code points; ends are exclusive. Kinds
    are ``assign``, ``access`` and ``hex`` for the fixed patterns and
    ``entropy`` for other random strings, which never overlap those. NULL and
    empty texts have none. All other columns and rows pass through; a column
    already named ``secrets`` is replaced.
    """
    text = F.col("text")
    base = "base_spans"
    while base in docs.columns:
        base += "_"
    none = F.array().cast(f"array<{_SPAN}>")
    assign = F.when(text.rlike("(?i)(passw|secret|token|api_?key)"), F.filter(
        _spans(text, ASSIGN, 0, "assign"),
        lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 2)) >= 6)).otherwise(none)
    access = F.when(text.contains("AKIA"), F.filter(
        _spans(text, ACCESS, 1, "access"), lambda s: s["end"] - s["start"] >= 20)).otherwise(none)
    hexes = F.when(text.rlike(HEX), _spans(text, HEX, 2, "hex")).otherwise(none)
    strings = F.when(text.rlike(CANDIDATE), F.filter(
        _apart(_spans(text, CANDIDATE, 3, "entropy"), F.col(base)), lambda s: _suspicious(s["found"], allowed))).otherwise(none)
    return (docs.withColumn(base, F.concat(assign, access, hexes))
            .withColumn("secrets", F.array_sort(F.concat(base, strings))).drop(base))


def digest_of_spans(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every text of the ``documents`` table: counts by kind and all places."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"] != "entropy")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(digest_of_spans(base), 256).alias("base_sha256"),
                        digest_of_spans(F.col("secrets")).alias("spans"))
