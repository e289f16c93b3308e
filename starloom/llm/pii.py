"""Personal data in texts: fixed patterns, and a conditional random field for other spellings.

The field is linear-chain: each token's features (its shape of letters, digits
and marks, its neighbours' shapes, how many digits it holds) and the step from
the tag before it add up to a score, and Viterbi decoding finds the best tags of
a whole sequence. Sequences are the neighbourhoods of tokens with a digit or an
@ sign; all other text cannot carry a tag. Training maximises the likelihood of
a small table of tagged sequences, decoding runs over numpy batches.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import bounded_sample, written

KINDS = ("email", "ip", "card", "phone")
TAGS = ("", *KINDS)
#: Tagged sequences learnt from, at most (about), and tokens in one sequence.
TRAINING_SEQUENCES, LONGEST = 4_000, 64
FEATURES = 1 << 12

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Tokens end at white space and at the marks that part values in data and query strings.
_APART = "\"',&="
_MARK, _TOKEN = re.compile("[0-9@]"), re.compile(rf"[^\s{_APART}]+")

Span = tuple[int, int, int]  # kind's place in KINDS, start, end


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        if domain := _DOMAIN.match(text, at):
            start = at
            while start > free and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                yield 0, start, domain.end()
                free = domain.end()
        at = text.find("@", max(at + 1, free))


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by kind and start."""
    spans = list(_emails(text)) if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            spans.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            spans.append((2, *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                spans.append((3, *m.span()))
    return spans


def _tokens_before(text: str, at: int, free: int) -> int:
    """Where the second token before the one around ``at`` starts, not before ``free``."""
    for step in range(3):
        while step and at > free and (text[at - 1].isspace() or text[at - 1] in _APART):
            at -= 1
        while at > free and not (text[at - 1].isspace() or text[at - 1] in _APART):
            at -= 1
    return at


def sequences(text: str) -> Iterator[list[tuple[int, int]]]:
    """Token places around digits and @ signs, with two tokens on either side."""
    free = 0
    while hit := _MARK.search(text, free):
        tokens, first, last = [], 0, 0
        for m in _TOKEN.finditer(text, _tokens_before(text, hit.start(), free)):
            tokens.append(m.span())
            if _MARK.search(text, *m.span()):
                first, last = first or len(tokens), len(tokens)
            if first and (len(tokens) - last >= 2 or len(tokens) - first >= LONGEST - 3):
                break
        yield tokens[max(0, first - 3):]
        free = tokens[-1][1]


def _shape(token: str) -> str:
    """Letters as ``a`` and digits as ``9``, one for each run; of a long shape, both its ends."""
    shape = re.sub("[0-9]+", "9", re.sub("[^\\W\\d_]+", "a", token))
    return shape if len(shape) <= 12 else f"{shape[:12]}~{shape[-4:]}"


def _features(text: str, tokens: list[tuple[int, int]]) -> list[list[int]]:
    strings = [text[a:b] for a, b in tokens]
    shapes = ["<", *map(_shape, strings), ">"]
    rows = []
    for i, s in enumerate(strings):
        digits = sum(map(str.isdigit, s))
        names = (f"s{shapes[i + 1]}", f"p{shapes[i]}", f"n{shapes[i + 2]}", f"d{digits}",
                 f"b{shapes[i]} {shapes[i + 1]}", f"f{shapes[i + 1]} {shapes[i + 2]}")
        rows.append([1 + zlib.crc32(n.encode()) % (FEATURES - 1) for n in names])
    return rows


def _padded(features: list[list[list[int]]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(f) for f in features])
    out = np.zeros((len(features), sizes.max(), 6), np.int64)
    for i, f in enumerate(features):
        out[i, :len(f)] = f
    return out, np.arange(sizes.max()) < sizes[:, None]


@dataclass
class Field:
    """Weights of features per tag, and of steps from tag to tag."""

    emit: np.ndarray
    step: np.ndarray

    def decode(self, features: list[list[list[int]]]) -> list[np.ndarray]:
        """The best tags of each sequence, by Viterbi over all of them at once."""
        index, live = _padded(features)
        score = self.emit[index].sum(2)
        best, back = score[:, 0], []
        for t in range(1, index.shape[1]):
            through = best[:, :, None] + self.step
            back.append(np.where(live[:, t, None], through.argmax(1), np.arange(len(TAGS))))
            best = np.where(live[:, t, None], through.max(1) + score[:, t], best)
        tags = [best.argmax(1)]
        for b in reversed(back):
            tags.append(b[np.arange(len(b)), tags[-1]])
        return [row[:n] for row, n in zip(np.array(tags[::-1]).T, live.sum(1), strict=True)]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis, keepdims=True)) + top).squeeze(axis)


def fit(features: list[list[list[int]]], tags: list[list[int]], passes: int = 80) -> Field:
    """Maximise the likelihood of the tagged sequences, by gradient steps (Adam)."""
    k, (index, live) = len(TAGS), _padded(features)
    n, length = live.shape
    gold = np.zeros((n, length), np.int64)
    for i, row in enumerate(tags):
        gold[i, :len(row)] = row
    true = np.eye(k)[gold] * live[:, :, None]
    true_steps = np.einsum("nti,ntj->ij", true[:, :-1], true[:, 1:])
    weights = [np.zeros((FEATURES, k)), np.zeros((k, k))]
    mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for turn in range(1, passes + 1):
        score, step = weights[0][index].sum(2), weights[1]
        ahead, after = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, length):
            on = _log_sum(ahead[:, t - 1, :, None] + step, 1) + score[:, t]
            ahead[:, t] = np.where(live[:, t, None], on, ahead[:, t - 1])
        for t in range(length - 2, -1, -1):
            on = _log_sum(step + (score[:, t + 1] + after[:, t + 1])[:, None], 2)
            after[:, t] = np.where(live[:, t + 1, None], on, 0)
        total = _log_sum(ahead[:, -1], 1)[:, None, None]
        wrong = np.exp(np.minimum(ahead + after - total, 0)) * live[:, :, None] - true
        pairs = (ahead[:, :-1, :, None] + step + (score + after)[:, 1:, None] - total[..., None])
        steps = (np.exp(np.minimum(pairs, 0)) * live[:, 1:, None, None]).sum((0, 1)) - true_steps
        slope = np.zeros_like(weights[0])
        np.add.at(slope, index.reshape(-1), np.repeat(wrong.reshape(-1, k), index.shape[2], 0))
        slope[0] = 0
        for w, g, m, v in zip(weights, (slope / n, steps / n), mean, spread, strict=True):
            g = g + 1e-5 * w
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= 0.1 * (m / (1 - 0.9 ** turn)) / (np.sqrt(v / (1 - 0.99 ** turn)) + 1e-8)
    return Field(*weights)


def tagged_sequences(docs: DataFrame) -> DataFrame:
    """Sequences of texts as features, tagged by the fixed patterns."""
    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, tags = [], []
            for text in batch.column(0).to_pylist():
                spans = pattern_spans(text)
                for tokens in sequences(text):
                    features.append([x for row in _features(text, tokens) for x in row])
                    tags.append([next((1 + k for k, a, b in spans if a < end and start < b), 0)
                                 for start, end in tokens])
            yield pa.RecordBatch.from_arrays(
                [pa.array(features, pa.list_(pa.int64())), pa.array(tags, pa.list_(pa.int64()))],
                ["features", "tags"])
    return (docs.where(F.col("text").rlike("[0-9@]")).select("text")
            .mapInArrow(tag, "features array<long>, tags array<long>"))


def train(docs: DataFrame, rows: int = TRAINING_SEQUENCES) -> Field | None:
    """Learn from about ``rows`` distinct sequences of the texts; None if they have none."""
    known = written(tagged_sequences(docs).distinct(), "tagged-sequences")
    table = bounded_sample(known, F.to_json("features"), rows).toPandas()
    if table.empty:
        return None
    table = table.sort_values("features", key=lambda column: column.map(tuple))
    return fit([np.reshape(f, (-1, 6)).tolist() for f in table["features"]],
               [list(t) for t in table["tags"]])


def find_spans(texts: list[str], field: Field | None) -> list[tuple[list[Span], list[Span]]]:
    """Per text, the spans of the patterns, and those that only the field finds; these overlap none."""
    found = [pattern_spans(t) if _MARK.search(t) else [] for t in texts]
    places = [(i, tokens) for i, t in enumerate(texts) for tokens in sequences(t)] if field else []
    places.sort(key=lambda p: len(p[1]))
    more: dict[int, list[Span]] = {}
    for at in range(0, len(places), 2_000):
        part = places[at:at + 2_000]
        decoded = field.decode([_features(texts[i], tokens) for i, tokens in part])
        for (i, tokens), tags in zip(part, decoded, strict=True):
            bounds = np.flatnonzero(np.diff(tags, prepend=-1, append=-1))
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                if not tags[a]:
                    continue
                start, end = tokens[a][0], tokens[b - 1][1]
                string = texts[i][start:end]
                start += len(string) - len(string.lstrip("\"'<[{.,;:"))
                end -= len(string) - len(string.rstrip("\"'>]}.,;:!?"))
                if start < end and all(end <= x or y <= start for _, x, y in found[i]):
                    more.setdefault(i, []).append((int(tags[a]) - 1, start, end))
    return [(base, more.get(i, [])) for i, base in enumerate(found)]


_TYPE = "array<struct<kind:string,start:int,end:int,base:boolean>>"
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                             ("base", pa.bool_())]))


def _by_part(column: pa.Array) -> Iterator[list[str]]:
    for at in range(0, len(column), 500):
        yield [t or "" for t in column.slice(at, 500).to_pylist()]


def personal_data(text: Column, field: Field | None) -> Column:
    """Spans of personal data in a text: kind, start, end (code points) and if a pattern found it.

    Ordered by kind, then start. NULL and empty texts have none.
    """
    @F.arrow_udf(_TYPE)
    def find(column: pa.Array) -> pa.Array:
        rows = []
        for texts in _by_part(column):
            for base, more in find_spans(texts, field):
                every = sorted([(*s, True) for s in base] + [(*s, False) for s in more])
                rows.append([{"kind": KINDS[k], "start": a, "end": b, "base": fixed}
                             for k, a, b, fixed in every])
        return pa.array(rows, _ARROW)
    return find(text)


def redacted(text: Column, field: Field | None) -> Column:
    """The text with each stretch of personal data replaced by its kind, like ``[EMAIL]``; NULL stays."""
    @F.arrow_udf("string")
    def replace(column: pa.Array) -> pa.Array:
        rows = []
        for texts in _by_part(column):
            for whole, (base, more) in zip(texts, find_spans(texts, field), strict=True):
                parts, free = [], 0
                for kind, start, end in sorted(base + more, key=lambda s: (s[1], -s[2])):
                    if start >= free:
                        parts += [whole[free:start], f"[{KINDS[kind].upper()}]"]
                    free = max(free, end)
                rows.append("".join(parts) + whole[free:])
        return pa.array(rows, pa.string())
    return F.when(text.isNotNull(), replace(text))


def redact_documents(docs: DataFrame) -> DataFrame:
    """The documents with personal data replaced in ``text``, and ``n_chars`` (if there) counted anew."""
    out = docs.withColumn("text", redacted(F.col("text"), train(docs)))
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every text of the ``documents`` table: counts by kind and all places."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = docs.select("doc_id", personal_data(F.col("text"), train(docs)).alias("found"))
    base = F.filter("found", lambda s: s["base"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))
