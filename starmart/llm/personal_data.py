"""Personal data in texts: patterns propose spans, checksums confirm them, context sets the score."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrow import map_rows

KINDS = ("email", "ip", "card", "phone", "iban")
SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"

_LOCAL = re.compile("[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The second branch steps over digits that start no address, so that long runs stay cheap.
_IP = re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")

#: Score of a confirmed match, and what a context word adds.
SCORES = {"email": 0.8, "ip": 0.5, "card": 0.7, "phone": 0.6, "iban": 0.8}
CONTEXT_BONUS = 0.2
CONTEXT_CHARS = 40
CONTEXT = {
    "email": re.compile(r"\b(?:e-?mail|contact|write|correo|courriel)\b", re.I),
    "ip": re.compile(r"\b(?:ip|address|host|server|login)\b", re.I),
    "card": re.compile(r"\b(?:card|credit|debit|visa|mastercard|payment|tarjeta|carte|karte)\b", re.I),
    "phone": re.compile(r"\b(?:phone|call|tel|mobile|fax|telefon|teléfono|téléphone)\b", re.I),
    "iban": re.compile(r"\b(?:iban|bank|account|transfer|konto|cuenta|compte)\b", re.I),
}


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Whether the check digits of an international account number fit."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # Only the text around an at-sign can match, so the search goes from one to the next.
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _confirmed(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    if not re.search("[0-9]", text):
        return
    for m in _IP.finditer(text):
        if m[1] and all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[1].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            yield "card", *m.span()
    for m in _PHONE.finditer(text):
        if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            yield "phone", *m.span()
    for m in _IBAN.finditer(text):
        account = m[0].replace(" ", "")
        if 15 <= len(account) <= 34 and passes_mod_97(account):
            yield "iban", *m.span()


def personal_spans(text: str) -> list[tuple[str, int, int, float]]:
    """Kind, start, end (code points, exclusive) and score of each find, by start and then kind."""
    found = []
    for kind, start, end in _confirmed(text):
        near = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
        found.append((kind, start, end, SCORES[kind] + CONTEXT_BONUS * bool(CONTEXT[kind].search(near))))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def mask(text: str, spans: list[tuple[str, int, int, float]]) -> str:
    """The text with each find, or run of overlapping finds, replaced by its first kind in brackets."""
    out, at = [], 0
    for kind, start, end, _ in spans:
        if start >= at:
            out += text[at:start], f"[{kind}]"
        at = max(at, end)
    return "".join([*out, text[at:]])


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data in every whole text: ``key`` and ``spans``, one row per row of ``docs``.

    A null text counts as empty and has an empty list. Finds of different kinds may overlap.
    Other columns of ``docs`` are left behind.
    """
    kind = docs.select(F.col(key)).schema[0].dataType.simpleString()

    def rows(keys: list, texts: list[str | None]) -> Iterator[tuple]:
        names = ("kind", "start", "end", "score")
        for k, value in zip(keys, texts, strict=True):
            yield k, [dict(zip(names, span, strict=True)) for span in personal_spans(value or "")]

    return map_rows(docs.select(F.col(key).alias("k"), F.col(text).alias("t")), f"`{key}` {kind}, spans {SPANS}", rows)


def masked_text(text: str | Column) -> Column:
    """The text without its personal data; null stays null."""
    masked = F.pandas_udf(lambda texts: texts.map(lambda t: None if t is None else mask(t, personal_spans(t))), "string")
    return masked(text)
