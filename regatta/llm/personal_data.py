"""Find e-mail addresses, IP addresses, payment cards and phone numbers, also where they are disguised.

A transducer rewrites lookalike characters, spelled digits and "at"/"dot" spellings and keeps, for each piece of its
output, the source range it came from.  Identifiers found in the rewritten text are mapped back to source characters.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regatta.session import bound_arrow_batches, ship_library

KINDS = ("email", "ip", "card", "phone")
FOUND = "array<struct<kind:string,start:bigint,end:bigint,disguised:boolean>>"
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())]))

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")

#: Letters of other scripts that look like the Latin letters below them.
_LOOKALIKES = str.maketrans(
    "АВЕКМНОРСТХавеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοραν",
    "ABEKMHOPCTXaBeopcyxijsdqwABEZHIKMNOPTYXopav",
)
_DIGIT_WORDS = {
    word: str(value)
    for words in (
        "zero one two three four five six seven eight nine",
        "null eins zwei drei vier fünf sechs sieben acht neun",
        "zéro un deux trois quatre cinq six sept huit neuf",
        "cero uno dos tres cuatro cinco seis siete ocho nueve",
    )
    for value, word in enumerate(words.split())
}
_OTHER = "".join(map(chr, _LOOKALIKES)) + "！-～٠-٩۰-۹०-९\u200b-\u200d\u2060\ufeff\u00ad\u2024\u3002"
_DOT_WORDS = "dot|punkt|point|punto"
_DISGUISE = re.compile(
    rf"(?P<at>\s{{0,3}}[\[({{<]\s{{0,3}}(?:at|@)\s{{0,3}}[\])}}>]\s{{0,3}})"
    rf"|(?P<dot>\s{{0,3}}[\[({{<]\s{{0,3}}(?:{_DOT_WORDS}|\.)\s{{0,3}}[\])}}>]\s{{0,3}}|\s(?:{_DOT_WORDS})\s)"
    rf"|(?P<bare>\sat\s)|\b(?P<digit>{'|'.join(_DIGIT_WORDS)})\b|\b(?P<plus>plus)\s|(?P<char>[{_OTHER}])",
    re.IGNORECASE,
)


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str):
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            yield start, last
        at = text.find("@", max(last, at + 1))


def plain_identifiers(text: str) -> list[tuple[str, int, int]]:
    """Undisguised identifiers as (kind, start, end), by kind and then by start."""
    found = [("email", *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = _NOT_DIGITS.sub("", m[0])
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def _plain_character(c: str) -> str:
    if c in "\u200b\u200c\u200d\u2060\ufeff\u00ad":
        return ""
    if c in "\u2024\u3002":
        return "."
    if "！" <= c <= "～":
        return chr(ord(c) - 0xFEE0)
    value = unicodedata.digit(c, None)
    return str(value) if value is not None else c.translate(_LOOKALIKES)


def reveal(text: str) -> tuple[str, list[tuple[int, int, int, str]]]:
    """The text without disguises, and its pieces as (start in the output, source start, source end, how it was made)."""
    out, pieces, size, last = [], [], 0, 0

    def add(part: str, start: int, end: int, how: str) -> None:
        nonlocal size
        pieces.append((size, start, end, how))
        out.append(part)
        size += len(part)

    for m in _DISGUISE.finditer(text):
        if m.start() > last:
            add(text[last : m.start()], last, m.start(), "")
        how, was = m.lastgroup, m[m.lastgroup]
        new = {"at": "@", "bare": "@", "dot": ".", "plus": "+"}.get(how) or (
            _DIGIT_WORDS.get(was.lower(), was) if how == "digit" else _plain_character(was)
        )
        add(new, *m.span(), how)
        last = m.end()
    if last < len(text):
        add(text[last:], last, len(text), "")
    return "".join(out), pieces


def disguised_identifiers(text: str) -> list[tuple[str, int, int]]:
    """Identifiers that only show once disguises are undone, in source characters."""
    plain, pieces = reveal(text)
    if all(how in ("", "bare") for *_, how in pieces):
        return []
    heads = [p[0] for p in pieces]
    found = []
    for kind, start, end in plain_identifiers(plain):
        a, b = bisect_right(heads, start) - 1, bisect_right(heads, end - 1) - 1
        made = [how for *_, how in pieces[a : b + 1] if how]
        # "at" as a plain word is an @ only where a dot of the same address is spelled out too.
        if not made or "bare" in made and "dot" not in made:
            continue
        first = pieces[a][1] + (start - pieces[a][0] if not pieces[a][3] else 0)
        last = pieces[b][1] + end - pieces[b][0] if not pieces[b][3] else pieces[b][2]
        found.append((kind, first, last))
    return found


def identifiers(text: str | None) -> list[dict]:
    """All identifiers of a text, by kind and start.  A disguised one never lies within a plain one, but may extend it."""
    if not text:
        return []
    plain = plain_identifiers(text)
    hidden = [(k, s, e) for k, s, e in disguised_identifiers(text) if not any(b <= s and e <= f for _, b, f in plain)]
    both = [(KINDS.index(k), s, e, False) for k, s, e in plain] + [(KINDS.index(k), s, e, True) for k, s, e in hidden]
    return [{"kind": KINDS[k], "start": s, "end": e, "disguised": d} for k, s, e, d in sorted(both)]


def _identifiers(texts: pa.Array) -> pa.Array:
    return pa.array([identifiers(text) for text in texts.to_pylist()], _ARROW)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``personal_data``: kind, start, end (characters, end exclusive) and whether the identifier was disguised.

    Null and empty texts have none.  Repeated rows get equal results.
    """
    ship_library(docs.sparkSession)
    bound_arrow_batches(docs.sparkSession)
    return docs.withColumn("personal_data", F.arrow_udf(_identifiers, FOUND)(F.col("text")))
