"""Personal data in text: patterns propose spans, checks confirm them, context scores them.

A pattern proposes a span, a validator (Luhn, mod-97, digit counts, number
ranges) confirms or drops it, and words near the span raise its score.  Spans
scoring at least ``THRESHOLD`` are reported.  Email and IP addresses, card and
phone numbers pass on their own; weaker kinds need a supporting word nearby.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SPANS = "array<struct<kind string, start int, end int, score double>>"
THRESHOLD = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.4


class Span(NamedTuple):
    """Half-open range of code points."""

    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an account number without blanks has valid check digits."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _card(text: str) -> bool:
    digits = _digits(text)
    return 13 <= len(digits) <= 19 and luhn(digits)


def _ssn(text: str) -> bool:
    area, group, serial = text.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


class Kind(NamedTuple):
    """How one kind of span is proposed, confirmed and scored."""

    name: str
    pattern: re.Pattern
    valid: Callable[[str], bool]
    score: float
    context: re.Pattern


def _kind(name: str, pattern: str, valid: Callable[[str], bool], score: float, words: str) -> Kind:
    return Kind(name, re.compile(pattern), valid, score, re.compile(rf"\b(?:{words})\b", re.IGNORECASE))


_DIGIT = re.compile("[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

#: In the order in which spans are listed.  The email pattern starts at the @;
#: the part before it is found backwards, so long words cost no rescans.
KINDS = (
    _kind("email", r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda s: s[0] != "@", 0.6, "e-?mail|mail|contact"),
    _kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
          lambda s: all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in s.split(".")), 0.6, "ip|host|server|address"),
    _kind("card", r"[0-9](?:[ -]?[0-9])++", _card, 0.6, "card|visa|credit|payment|pay"),
    _kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 9 <= len(_digits(s)) <= 15, 0.6, "phone|tel|call|mobile|fax"),
    _kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
          lambda s: mod97(s.replace(" ", "")), 0.6, "iban|account|bank"),
    _kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", _ssn, 0.2, "ssn|social security"),
    _kind("secret", r"(?<![0-9A-Za-z])(?:[0-9a-f]{40}|[0-9a-f]{64}|[0-9a-f]{32})(?![0-9A-Za-z])",
          lambda s: len(set(s)) > 4 and not s.isalpha(), 0.2, "token|secret|password|passwd|api[_ -]?key|key"),
)


def find_spans(text: str | None) -> list[Span]:
    """All reported spans of one whole text, by kind and then by start.

    Null and empty texts have none.  Spans of one kind never overlap; a weaker
    kind (from ``iban`` on) gives way where an earlier kind has a span.
    """
    digits = _DIGIT.search(text or "")  # every kind but email holds one
    found: list[Span] = []
    taken: list[Span] = []
    for rank, kind in enumerate(KINDS):
        last = 0
        if not digits and kind.name != "email":
            continue
        for match in kind.pattern.finditer(text or ""):
            start, end = match.span()
            if kind.name == "email":
                while start > last and text[start - 1] in _LOCAL:
                    start -= 1
            if not kind.valid(text[start:end]):
                continue
            score = kind.score
            near = text[max(0, start - CONTEXT_CHARS):start] + "\n" + text[end:end + CONTEXT_CHARS]
            if kind.context.search(near):
                score += CONTEXT_BONUS
            if score < THRESHOLD or rank > 3 and any(s.start < end and start < s.end for s in taken):
                continue
            found.append(Span(kind.name, start, end, round(score, 2)))
            last = end
        taken = found[:]
    return found


def redact(text: str | None) -> str | None:
    """The text with each span replaced by its kind, such as ``[EMAIL]``."""
    if not text:
        return text
    parts, at = [], 0
    for span in sorted(find_spans(text), key=lambda s: (s.start, -s.end)):
        if span.start >= at:
            parts += [text[at:span.start], f"[{span.kind.upper()}]"]
        elif span.end <= at:
            continue
        at = span.end
    return "".join([*parts, text[at:]])


def personal_data(text: Column | str) -> Column:
    """Column with the spans of each whole text; an empty list for null."""

    @arrow_udf(SPANS)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "score": pa.float64()}))
        for texts in batches:
            yield pa.array([[s._asdict() for s in find_spans(t.as_py())] for t in texts], kind)

    return apply.asNondeterministic()(text)


def redacted(text: Column | str) -> Column:
    """Column with each whole text after ``redact``; null stays null."""

    @arrow_udf("string")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([redact(t.as_py()) for t in texts], pa.string())

    return apply.asNondeterministic()(text)
