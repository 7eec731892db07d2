"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Every kind of data has a pattern, a check that a match must pass (value
ranges, digit counts, Luhn, mod 97) and a base score. Words near the match
that name the kind raise the score; a span counts from ``THRESHOLD`` on, so
weak patterns such as a national phone number need such a word. All patterns
take time linear in the text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

THRESHOLD = 0.5
CONTEXT_BONUS = 0.4
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20  # characters searched for context words

#: Length of an international bank account number by country (ISO 13616 registry).
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BI": 27,
    "BR": 29, "BY": 28, "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DJ": 27, "DK": 18, "DO": 28,
    "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FK": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23,
    "GL": 18, "GR": 27, "GT": 28, "HN": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26,
    "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21,
    "LY": 25, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MN": 20, "MR": 27, "MT": 31, "MU": 30, "NI": 28,
    "NL": 18, "NO": 15, "OM": 23, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22,
    "RU": 33, "SA": 24, "SC": 31, "SD": 18, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "SO": 23, "ST": 25,
    "SV": 28, "TL": 23, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20, "YE": 30,
}

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IBAN_HEAD = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9])")
IBAN_BODY = re.compile(r"[A-Z0-9](?: ?[A-Z0-9]){14,33}")

Spans = Iterator[tuple[int, int]]


def find_emails(text: str) -> Spans:
    """Leftmost matches of local part, @ and dotted domain, found from each @ outwards."""
    end = 0
    at = text.find("@")
    while at >= 0:
        before = text[end:at]
        start = end + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1)
        if start < at and domain:
            yield start, domain.end()
        end = domain.end() if start < at and domain else at + 1
        at = text.find("@", end)


def find_ibans(text: str) -> Spans:
    for head in IBAN_HEAD.finditer(text):
        length = IBAN_LENGTHS.get(head[0][:2])
        body = IBAN_BODY.match(text, head.start())
        if length and body:
            signs = [i for i in range(*body.span()) if text[i] != " "]
            if len(signs) >= length:
                yield head.start(), signs[length - 1] + 1


def find(pattern: str) -> Callable[[str], Spans]:
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


def digits(found: str) -> str:
    return "".join(c for c in found if "0" <= c <= "9")


def is_address(found: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))


def passes_luhn(number: str) -> bool:
    """Luhn's check: every second digit from the right doubled, digits added up, a multiple of ten."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return (doubled + sum(map(int, number[-1::-2]))) % 10 == 0


def is_card(found: str) -> bool:
    return 14 <= len(number := digits(found)) <= 19 and passes_luhn(number)


def passes_mod97(found: str) -> bool:
    """The account number's check: first four signs moved to the end, letters as 10 to 35, remainder 1."""
    signs = found.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in signs[4:] + signs[:4])) % 97 == 1


class Kind(NamedTuple):
    name: str
    propose: Callable[[str], Spans]
    confirm: Callable[[str], bool]
    score: float
    context: re.Pattern


def words(pattern: str) -> re.Pattern:
    return re.compile(rf"\b(?:{pattern})\b", re.IGNORECASE)


PHONE_WORDS = words("phone|telephone|tel|call|mobile|fax|telefon|móvil|teléfono|téléphone|portable")

#: Kinds that are found by pattern and check alone.
PLAIN_KINDS = (
    Kind("email", find_emails, lambda found: True, 0.6, words("e-?mail|contact|write|schreib|correo|courriel")),
    Kind("ip", find(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), is_address, 0.5, words("ip|address|host|server|login")),
    Kind("card", find(r"[0-9](?:[ -]?[0-9])++"), is_card, 0.6, words("card|credit|visa|mastercard|karte|tarjeta|carte")),
    Kind("phone", find(r"\+[0-9][ ().0-9-]+[0-9]"), lambda found: 10 <= len(digits(found)) <= 15, 0.6, PHONE_WORDS),
)

#: Further kinds, account numbers first; those below the threshold count only beside a context word.
FURTHER_KINDS = (
    Kind("iban", find_ibans, passes_mod97, 0.6, words("iban|account|konto|cuenta|compte")),
    Kind(
        "national_id",
        find(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"),
        lambda found: True,
        0.3,
        words("ssn|social security|national id"),
    ),
    Kind("national_phone", find(r"(?<![0-9(+.-])\(?[0-9]{2,5}\)?[ ./-][0-9]{3,4}[ .-]?[0-9]{3,5}(?![0-9])"), lambda found: 8 <= len(digits(found)) <= 12, 0.2, PHONE_WORDS),
)


def find_personal_data(text: str | None) -> list[dict]:
    """The spans of one text by start: kind, start and end in code points (end exclusive), score.

    Spans of the plain kinds never overlap within a kind. An account number
    stands beside a plain span that it overlaps, as its digits may pass for a
    card; the other further kinds overlap no other span. A null text has none.
    """
    text = text or ""
    spans: list[tuple[int, int, int, str, float]] = []
    covered = bytearray(len(text))  # 1 where a span lies
    for rank, kind in enumerate(PLAIN_KINDS + FURTHER_KINDS):
        for start, end in kind.propose(text):
            if not kind.confirm(text[start:end]):
                continue
            near = f"{text[max(0, start - CONTEXT_BEFORE) : start]} {text[end : end + CONTEXT_AFTER]}"
            score = kind.score + CONTEXT_BONUS * bool(kind.context.search(near))
            if score < THRESHOLD or rank > len(PLAIN_KINDS) and covered.find(1, start, end) >= 0:
                continue
            spans.append((start, rank, end, kind.name, score))
            covered[start:end] = b"\1" * (end - start)
    return [{"kind": kind, "start": start, "end": end, "score": score} for start, _, end, kind, score in sorted(spans)]


SPANS = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": pa.float64()}))


def personal_data(text_col: str = "text") -> Column:
    """Column with the spans of every text, as ``find_personal_data`` gives them."""

    @F.arrow_udf("array<struct<kind string, start bigint, end bigint, score double>>")
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([find_personal_data(text.as_py()) for text in texts], SPANS)

    return spans(F.col(text_col))


def redacted(text_col: str = "text", spans_col: str = "spans") -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans leave one mark."""
    text, start = F.coalesce(F.col(text_col), F.lit("")), F.struct(F.lit("").alias("done"), F.lit(0).cast("bigint").alias("at"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, (state["at"] + 1).cast("int"), F.greatest(span["start"] - state["at"], F.lit(0)).cast("int"))
        mark = F.when(span["start"] >= state["at"], F.concat(F.lit("<"), span["kind"], F.lit(">"))).otherwise("")
        return F.struct(F.concat(state["done"], gap, mark).alias("done"), F.greatest(state["at"], span["end"]).alias("at"))

    def finish(state: Column) -> Column:
        return F.concat(state["done"], F.substring(text, (state["at"] + 1).cast("int"), F.length(text)))

    return F.aggregate(F.col(spans_col), start, step, finish)
