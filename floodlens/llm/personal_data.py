"""Finding personal data: checked formats, and disguised ones judged by boosted trees.

E-mail addresses, IPv4 addresses, card numbers and phone numbers in their usual form
are found by pattern and check digit. Loose generators then propose everything that
looks somewhat like one of them, such as ``ann (at) example (dot) org`` or a phone
number without its country prefix. Boosted trees judge those candidates by format and
context, and a calibrated threshold selects the ones to redact as well.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlens.config import table
from floodlens.llm.boosting import BoostedTrees

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number starts where no digit precedes it; starting later inside it never gives another match.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

# Loose generators.
_NUMBER_LIKE = re.compile(r"[+(]?[0-9](?:[ ().\-/]{0,2}[0-9]){6,18}(?![0-9])")
_AT_LIKE = re.compile(r" ?[(\[{] ?at ?[)\]}] ?| at |@", re.IGNORECASE)
_NAME_BEFORE = re.compile(r"[\w.+-]{1,64}\Z")
_HOST_AFTER = re.compile(r"[\w-]{1,63}(?:(?: ?[(\[{] ?dot ?[)\]}] ?| dot |\.)[\w-]{2,63}){1,4}", re.IGNORECASE)
# Frequent top-level domains; other words after a dot are more often the next sentence.
_TOP_LEVEL = re.compile(r"\b(?:com|org|net|edu|gov|io|info|eu|de|fr|es|it|uk|nl|ch|at|ca|us)\Z", re.IGNORECASE)
_CONTEXT = 24
_CUES = (
    re.compile(r"tel|phone|call|fax|mobil|whatsapp|sms|dial", re.IGNORECASE),
    re.compile(r"card|visa|credit|debit|account|iban", re.IGNORECASE),
    re.compile(r"\bip\b|host|server|addr", re.IGNORECASE),
    re.compile(r"mail|contact|write|reach", re.IGNORECASE),
    re.compile(r"version|licen[cs]e|isbn|doi|order|invoice|page|\bno\b|\bv\Z", re.IGNORECASE),
)
TRAINING_TEXTS = 20_000
# Least calibrated chance at which a candidate is taken.
THRESHOLD = 0.9


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    values = [int(digit) for digit in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            end = match.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def plain_spans(text: str) -> list[Span]:
    """Spans in checked formats, by start and then kind; each kind's spans are leftmost and don't overlap."""
    spans = list(_emails(text)) if "@" in text else []
    for match in _IP.finditer(text):
        if all(int(part[-4:]) <= 255 and len(part.lstrip("0")) <= 3 for part in match[0].split(".")):
            spans.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = _NO_DIGIT.sub("", match[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", *match.span()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 10 <= len(_NO_DIGIT.sub("", match[0])) <= 15:
                spans.append(("phone", *match.span()))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def loose_spans(text: str) -> list[Span]:
    """Everything that looks somewhat like personal data; spans may overlap."""
    spans = []
    for match in _AT_LIKE.finditer(text):
        name = _NAME_BEFORE.search(text, max(0, match.start() - 64), match.start())
        host = _HOST_AFTER.match(text, match.end())
        if name and host:
            spans.append(("email", name.start(), host.end()))
    for match in _NUMBER_LIKE.finditer(text):
        digits = len(_NO_DIGIT.sub("", match[0]))
        quads = match[0].count(".") == 3 and len(re.findall("[0-9]+", match[0])) == 4
        spans.append(("ip" if quads else "card" if digits >= 14 else "phone", *match.span()))
    return spans


def span_features(kind: str, span: str, before: str, after: str) -> list[float]:
    """Format and context of a candidate; ``before`` and ``after`` are its surroundings."""
    # The letters and digits of a name say nothing; an address is judged by how it is put together.
    numeric = kind != "email"
    groups = numeric and [len(group) for group in re.findall("[0-9]+", span)] or [0]
    return [
        float(KINDS.index(kind)),
        float(numeric and len(span)),
        float(sum(groups)),
        float(len(groups)),
        float(max(groups)),
        float(min(groups)),
        float(groups[-1]),
        *(float(span.count(c)) for c in " -./(@"),
        float(span[:1] == "+"),
        float(len(re.findall(r"\bdot\b", span, re.IGNORECASE))),
        float(bool(re.search(r"[(\[{] ?at", span, re.IGNORECASE))),
        float(bool(_TOP_LEVEL.search(span))),
        float(before[-1:].isalnum() or before[-1:] in "\"'=_#" and bool(before)),
        float(after[:1].isalnum() or after[:1] in "\"'=_" and bool(after)),
        *(float(bool(cue.search(before))) for cue in _CUES),
    ]


def _around(text: str, start: int, end: int) -> tuple[str, str]:
    return text[max(0, start - _CONTEXT) : start], text[end : end + 2]


def _disguises(kind: str, span: str) -> list[str]:
    """Other ways people write a piece of personal data."""
    if kind == "email":
        name, host = span.rsplit("@", 1)
        return [f"{name} (at) {host.replace('.', ' (dot) ')}", f"{name} at {host.replace('.', ' dot ')}", f"{name}[at]{host}"]
    if kind == "phone":
        groups = re.findall("[0-9]+", span)
        local = [f"({groups[-3]}) {groups[-2]}-{groups[-1]}"] if len(groups) > 2 else []
        return [sep.join(groups) for sep in " -."] + local
    if kind == "card":
        digits = _NO_DIGIT.sub("", span)
        return [".".join(digits[i : i + 4] for i in range(0, len(digits), 4))]
    return []


def _lookalikes(seed: int) -> list[str]:
    """Text of common other meanings: dates, time spans, book, order and part numbers, decimals, places."""
    a, b, c = seed % 9000 + 1000, seed // 7 % 90 + 10, seed // 11 % 90 + 10
    return [f"{a}-{b}-{c}", f"{a} - {a + b}", f"978-3-{b}-{a}{b}-{c % 10}", f"{a}{b}{c}{a}", f"{b}.{a}{c}{b}", f"{c}/{b}/{a}", "met at noon.Then", "sat at lunch dot and", "stay (at) home.Now"]


class _Taken:
    """Spans that later ones may not overlap."""

    def __init__(self, spans: list[Span] = ()):
        # Merged, so that both borders are in order.
        self._starts: list[int] = []
        self._ends: list[int] = []
        for _, start, end in sorted(spans, key=lambda span: span[1]):
            if self._ends and start < self._ends[-1]:
                self._ends[-1] = max(self._ends[-1], end)
            else:
                self._starts.append(start)
                self._ends.append(end)

    def overlaps(self, start: int, end: int) -> bool:
        at = bisect_right(self._ends, start)
        return at < len(self._starts) and self._starts[at] < end

    def add(self, start: int, end: int) -> None:
        at = bisect_right(self._ends, start)
        self._starts.insert(at, start)
        self._ends.insert(at, end)


def training_rows(text: str) -> list[tuple[list[float], int]]:
    """Labelled candidates from one text.

    Checked spans, rewritten in disguise in their own surroundings, are positive.
    Loose candidates that fail the checks, and other numbers put there, are negative.
    """
    plain, rows = plain_spans(text), []
    taken = _Taken(plain)
    for kind, start, end in plain:
        before, after = _around(text, start, end)
        for written in _disguises(kind, text[start:end]):
            for found, a, b in loose_spans(written):
                if b - a >= 0.8 * len(written):
                    rows.append((span_features(found, written[a:b], before, after), 1))
        for other in _lookalikes(start + 31 * end):
            rows += [(span_features(found, other[a:b], before, after), 0) for found, a, b in loose_spans(other)]
    for kind, start, end in loose_spans(text):
        if not taken.overlaps(start, end):
            rows.append((span_features(kind, text[start:end], *_around(text, start, end)), 0))
    return rows


def fit_candidates(docs: DataFrame, most_texts: int = TRAINING_TEXTS) -> BoostedTrees | None:
    """Fit the trees on up to ``most_texts`` of the texts; None if they hold no personal data to learn from."""
    total = docs.count()
    share = min(1.0, most_texts / max(total, 1))
    # Copies of a text are chosen together, and must not outweigh the others.
    chosen = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000)).select("text").distinct()

    @F.arrow_udf("array<struct<features: array<double>, label: int>>")
    def rows(texts: pa.Array) -> pa.Array:
        # A long list of numbers must not outweigh all other texts.
        found = [[{"features": f, "label": y} for f, y in training_rows(text.as_py() or "")[:60]] for text in texts]
        return pa.array(found, pa.list_(pa.struct([("features", pa.list_(pa.float64())), ("label", pa.int32())])))

    found = chosen.select(F.explode(rows("text")).alias("row")).select("row.label", "row.features")
    sample = sorted(found.orderBy(F.xxhash64("features", "label")).limit(4 * most_texts).collect(), key=lambda row: hash(tuple(row.features)))
    labels = np.array([row.label for row in sample])
    if len(set(labels.tolist())) < 2:
        return None
    return BoostedTrees().fit(np.array([row.features for row in sample]), labels)


def extra_spans(text: str, plain: list[Span], trees: BoostedTrees) -> list[Span]:
    """Loose candidates that the trees accept, best first where they overlap; never over a checked span."""
    taken, accepted = _Taken(plain), []
    found = [span for span in loose_spans(text) if not taken.overlaps(*span[1:])]
    if not found:
        return []
    features = [span_features(kind, text[a:b], *_around(text, a, b)) for kind, a, b in found]
    for chance, span in sorted(zip(trees.predict(np.array(features)).tolist(), found), key=lambda row: (-row[0], row[1][1:])):
        if chance >= THRESHOLD and not taken.overlaps(*span[1:]):
            taken.add(*span[1:])
            accepted.append(span)
    return accepted


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())])


def find_spans(text: str, trees: BoostedTrees | None) -> list[dict]:
    """All spans of a text by start and kind: kind, start, end, and whether in plain format."""
    plain = plain_spans(text)
    spans = [(*span, True) for span in plain]
    spans += [(*span, False) for span in (extra_spans(text, plain, trees) if trees else [])]
    spans.sort(key=lambda span: (span[1], KINDS.index(span[0])))
    return [dict(zip(("kind", "start", "end", "plain"), span)) for span in spans]


def personal_spans(text: Column, trees: BoostedTrees | None) -> Column:
    """An array of the personal data in a text column, as ``find_spans`` describes it.

    Positions count characters; ends are exclusive. Null and empty texts have no
    spans. Spans of different kinds may overlap.
    """

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([find_spans(text.as_py() or "", trees) for text in texts], pa.list_(_SPAN))

    return F.arrow_udf(find, "array<struct<kind: string, start: int, end: int, plain: boolean>>")(text)


def _redact(text: str, spans: list[dict]) -> str:
    parts, end = [], 0
    for span in spans:
        if span["start"] >= end:
            parts += [text[end : span["start"]], f"<{span['kind']}>"]
        end = max(end, span["end"])
    return "".join([*parts, text[end:]])


def redacted(text: Column, trees: BoostedTrees | None) -> Column:
    """The text with each piece of personal data, or run of overlapping ones, replaced by its kind in angle brackets."""

    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = (text.as_py() for text in texts)
            yield pa.array([text and _redact(text, find_spans(text, trees)) for text in rows], pa.string())

    return F.arrow_udf(redact, "string")(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each of the ``documents``: counts by kind, a digest of the plain spans, and all spans."""
    docs = spark.read.parquet(table(data_dir, "documents")).select("doc_id", F.col("text").cast("string").alias("text"))
    found = docs.select("doc_id", personal_spans(F.col("text"), fit_candidates(docs)).alias("spans"))
    plain = F.filter("spans", lambda span: span.plain)
    kinds = F.transform(plain, lambda span: span.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
