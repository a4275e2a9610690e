"""Find and mask personal data: patterns propose spans, checksums confirm, context decides.

Regular expressions propose spans. Card numbers must pass the Luhn check, account numbers
the mod-97 check at their country's length, and addresses and phone numbers their length limits. Each span starts with
its kind's score, and words nearby raise it; weak kinds such as phone numbers without a
country code count only where such a word stands next to them. All searches take time in
proportion to the text, also for long runs of digits or letters.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureflow.llm.common import map_texts, slices

#: Least score of a span that counts as personal data.
ACCEPTED = 0.6

#: Characters before and after a span that are searched for context words.
BEFORE, AFTER = 48, 16

#: Kinds in the order in which spans with one start are listed. For each: its score without
#: and with one of its context words nearby.
KINDS = {
    "email": (0.9, 1.0, "mail email e-mail contact kontakt correo courriel"),
    "ip": (0.7, 0.95, "ip address host server adresse dirección"),
    "card": (0.8, 1.0, "card visa mastercard credit karte carte tarjeta payment"),
    "phone": (0.7, 0.95, "phone tel telephone call mobile fax telefon téléphone teléfono"),
    "iban": (0.9, 1.0, "iban account konto compte cuenta bank"),
    "local_phone": (0.3, 0.8, "phone tel telephone call mobile fax telefon téléphone teléfono"),
    "tax_id": (0.4, 0.8, "ssn social security tax steuer"),
}
#: The kinds every accepted span of which is reported whatever stands around it.
BASE_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
_ACCOUNT = re.compile(r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9]))")
#: Characters of an account number by country. Countries not listed may use any length.
_ACCOUNT_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU",
}.items() for country in countries.split()}
_WORD = re.compile(r"[\w-]+")
_CONTEXT = {kind: frozenset(words.split()) for kind, (_, _, words) in KINDS.items()}


class Span(NamedTuple):
    """A piece of personal data: ``text[start:end]`` in code points."""

    start: int
    end: int
    kind: str
    score: float


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of those before it."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an international account number leaves remainder 1, letters read as 10 to 35."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(found: str) -> str:
    return "".join(c for c in found if "0" <= c <= "9")


def _is_address(found: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))


def _account_end(found: str) -> int:
    """End of the account number that ``found`` starts with, or 0 if it starts with none."""
    length = _ACCOUNT_LENGTHS.get(found[:2])
    for end in [len(found), *(i for i in reversed(range(len(found))) if found[i] == " ")]:
        account = found[:end].replace(" ", "")
        if (len(account) == length if length else 15 <= len(account) <= 34) and mod_97(account):
            return end
    return 0


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers. Upper-case words and numbers after one can look like more of its
    groups, and a code before one like its start, so every start and every end is tried."""
    done = 0
    for m in _ACCOUNT.finditer(text):
        if m.start() >= done and (end := _account_end(m[1])):
            done = m.start() + end
            yield m.start(), done


def _matches(pattern: str, valid: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (m.span() for m in compiled.finditer(text) if valid(m[0]))


#: kind and what finds its spans. Possessive repeats and the look-behinds only stop the engine
#: from trying a failed run again from its middle.
_NUMERIC = [
    ("ip", _matches(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+", _is_address)),
    ("card", _matches(r"[0-9](?:[ -]?[0-9])++", lambda found: 12 <= len(d := _digits(found)) <= 19 and luhn(d))),
    ("phone", _matches(r"\+[0-9][ ().0-9-]+[0-9]", lambda found: 9 <= len(_digits(found)) <= 15)),
    ("iban", _accounts),
    ("local_phone", _matches(r"(?<![0-9A-Za-z+.-])\(?0?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9A-Za-z.-])", lambda found: 9 <= len(_digits(found)) <= 12)),
    ("tax_id", _matches(r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])", lambda found: True)),
]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their @ signs: the name reaches back at most to the last one."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _score(text: str, kind: str, start: int, end: int) -> float:
    alone, supported, _ = KINDS[kind]
    nearby = _WORD.findall(f"{text[max(0, start - BEFORE):start]} {text[end:end + AFTER]}".lower())
    return alone if _CONTEXT[kind].isdisjoint(nearby) else supported


def find_spans(text: str | None) -> list[Span]:
    """Personal data of a text, by start, then kind as listed in ``KINDS``.

    Spans of the base kinds may overlap each other; a span of another kind is left out
    where it overlaps one of theirs. A null or empty text has none.
    """
    if not text:
        return []
    found = [Span(s, e, "email", _score(text, "email", s, e)) for s, e in _emails(text)]
    if _DIGIT.search(text):
        for kind, find in _NUMERIC:
            taken = sorted([] if kind in BASE_KINDS else found)
            reach = list(accumulate((s.end for s in taken), max))
            for start, end in find(text):
                before = bisect_left(taken, (end,))
                free = not before or reach[before - 1] <= start
                if free and (score := _score(text, kind, start, end)) >= ACCEPTED:
                    found.append(Span(start, end, kind, score))
    order = list(KINDS)
    return sorted(found, key=lambda s: (s.start, order.index(s.kind)))


def mask(text: str | None) -> str | None:
    """The text with every stretch of personal data replaced by its kind in brackets."""
    spans = find_spans(text)
    if not spans:
        return text
    parts, done = [], 0
    for s in spans:
        if s.start >= done:
            parts += [text[done:s.start], f"[{s.kind.upper()}]"]
        done = max(done, s.end)
    return "".join([*parts, text[done:]])


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def _report(_: bytes):
    def columns(texts: list[str | None]):
        spans = [find_spans(t) for t in texts]
        base = [[s for s in found if s.kind in BASE_KINDS] for found in spans]
        counts = [[sum(s.kind == kind for s in found) for found in base] for kind in BASE_KINDS]
        return [*counts, [hashlib.sha256(_listed(b).encode()).hexdigest() for b in base], [_listed(s) for s in spans], [[s.score for s in found] for found in spans]]

    return columns


def detect_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: counts per base kind, all spans, their scores and a digest.

    ``spans`` lists ``kind:start:end`` in code points with the end exclusive, and ``scores``
    has one number for each. ``base_sha256`` is the digest of the base kinds' part of that
    list. Repeated rows are reported one by one.
    """
    return map_texts(docs, _report, b"", {
        **{f"n_{kind}": pa.int64() for kind in BASE_KINDS},
        "base_sha256": pa.string(), "spans": pa.string(), "scores": pa.list_(pa.float64()),
    })


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with personal data masked in ``text``; every other column is kept."""
    from featureflow.session import ship_package

    ship_package(docs.sparkSession)

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        parts = slices(pa.record_batch([texts], ["text"]), column=0)
        return pa.concat_arrays([pa.array([t and mask(t) for t in part.column(0).to_pylist()], texts.type) for part in parts] or [texts])

    return docs.withColumn("text", masked("text"))
