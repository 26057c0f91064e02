"""Find personal data in texts: patterns propose, checks confirm, context scores.

Patterns propose spans. Card numbers must pass the Luhn check and bank account
numbers (IBAN) the mod-97 check. The words just before a span then raise or
lower its score, and spans of the looser kinds, which no pattern proves alone,
are kept only when such words support them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

#: The kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "national_id")
#: Kinds that pattern and checksum decide; their spans stay whatever the context says.
DECIDED = ("email", "ip", "card", "phone")

#: Words that, just before a span, make the kind likelier.
CONTEXT = {
    "email": ("email", "e-mail", "mail", "contact", "write"),
    "ip": ("ip", "address", "host", "server", "login"),
    "card": ("card", "visa", "mastercard", "credit", "payment", "cc"),
    "phone": ("phone", "tel", "call", "mobile", "fax", "telefon", "téléphone", "teléfono"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "national_id": ("ssn", "social", "security", "id", "passport", "identity"),
}
#: Words that make any kind less likely: the number names something else.
DOUBT = ("version", "order", "invoice", "isbn", "example", "sample", "part")
#: Score of a span by kind before its context is read; spans of the other kinds stay at or above KEEP.
BASE_SCORE = {"email": 0.9, "ip": 0.7, "card": 0.9, "phone": 0.8, "iban": 0.9, "national_id": 0.3}
BONUS, MALUS, KEEP = 0.3, 0.2, 0.5
CONTEXT_CHARS = 40

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"[A-Z](?<![A-Za-z0-9][A-Z])[A-Z][0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_NATIONAL_ID = re.compile(r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_WORDS = re.compile(r"[^\W\d_]+(?:-[^\W\d_]+)*")
_NO_DIGITS = {c: None for c in map(ord, " ().-+")}


class Span(NamedTuple):
    """A find: code points from ``start`` up to ``end``."""

    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """True when the digits pass the Luhn check of card numbers."""
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        digit *= 1 + place % 2
        total += digit - 9 * (digit > 9)
    return total % 10 == 0


def mod97(account: str) -> bool:
    """True when an IBAN without spaces passes its mod-97 check."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # From each @ outwards: a scan for the part before it would be quadratic in long words.
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL_END.match(text, start - 1):
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
            done = found.end()
        else:
            done = at + 1
        at = text.find("@", done)


def _proposals(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield "ip", m.start(), m.end()
    for m in _CARD.finditer(text):
        if m.end() - m.start() <= 37:
            digits = m[0].translate(_NO_DIGITS)
            if 16 <= len(digits) <= 19 and luhn(digits):
                yield "card", m.start(), m.end()
    for m in _PHONE.finditer(text):
        if 8 <= len(m[0].translate(_NO_DIGITS)) <= 15:
            yield "phone", m.start(), m.end()
    for m in _IBAN.finditer(text):
        account = m[0].replace(" ", "")
        if 15 <= len(account) <= 34 and mod97(account):
            yield "iban", m.start(), m.end()
    for m in _NATIONAL_ID.finditer(text):
        yield "national_id", m.start(), m.end()


def find_personal_data(text: str | None) -> list[Span]:
    """The spans of one text, by kind as listed in ``KINDS``, then by start.

    Emails, IP addresses, cards and phone numbers are decided by pattern and
    checksum; their context only sets the score. National ids need support
    from the words before them.
    """
    spans = []
    for kind, start, end in _proposals(text or ""):
        near = {w.lower() for w in _WORDS.findall(text, max(0, start - CONTEXT_CHARS), start)}
        score = BASE_SCORE[kind] + BONUS * (not near.isdisjoint(CONTEXT[kind])) - MALUS * (not near.isdisjoint(DOUBT))
        if kind in DECIDED or score >= KEEP:
            spans.append(Span(kind, start, end, round(min(score, 1.0), 2)))
    return spans


def personal_data(documents: DataFrame) -> DataFrame:
    """The personal data of each document (``doc_id``, ``text``).

    Returns one row per input row: ``doc_id`` and ``spans``, an array of
    (kind, start, end, score) with code-point offsets, empty for null or empty
    texts. Repeated rows each give a row; other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
        for batch in batches:
            found = [[s._asdict() for s in find_personal_data(text.as_py())] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kinds)], ["doc_id", "spans"])

    schema = f"doc_id {dict(documents.dtypes)['doc_id']}, spans array<struct<kind string, start long, end long, score double>>"
    return documents.select("doc_id", "text").mapInArrow(scan, schema)
