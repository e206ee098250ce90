"""Find personal data: patterns propose spans, checksums confirm them, context moves the score.

Per text, in this order of kinds:

=============  ==========================================================================
email          local part, ``@``, a domain of at least two labels
ip             four dotted numbers of at most 255
card           16 to 19 digits that pass the Luhn check
phone          ``+`` and 8 to 15 digits, with the usual separators
iban           country code, check digits and account that pass mod 97
short_card     13 to 15 digits that pass Luhn, only next to a word such as "card"
local_phone    7 to 12 digits without ``+``, only next to a word such as "phone"
=============  ==========================================================================

The last two are too common among plain numbers to stand without context.
Matches are the leftmost, non-overlapping ones of each kind; one that fails
its check is dropped and the search goes on after it.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "short_card", "local_phone")
CONTEXT_CHARS = 40
MIN_SCORE = 0.5

# Possessive repeats keep every search linear in the text's length.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_LOCAL_PHONE = re.compile(r"(?<![+0-9])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,11}(?![0-9])")

# Words near a span that make it likelier, or less likely, to be personal data.
_CONTEXT = {
    "email": re.compile(r"mail|contact|write to", re.IGNORECASE),
    "ip": re.compile(r"\bip\b|address|host|server", re.IGNORECASE),
    "card": re.compile(r"card|visa|credit|amex|karte|tarjeta|carte", re.IGNORECASE),
    "phone": re.compile(r"phone|\btel|call|mobile|fax", re.IGNORECASE),
    "iban": re.compile(r"iban|account|bank|konto|cuenta|compte", re.IGNORECASE),
}
_AGAINST = re.compile(r"version|order no|invoice|isbn|example", re.IGNORECASE)
_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "short_card": 0.4, "local_phone": 0.3}
_CONTEXT_OF = {"short_card": "card", "local_phone": "phone"}

SPANS_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an IBAN without spaces has valid check digits."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            yield start, end
        # A local part never holds "@", so the next address starts after this one at the earliest.
        at = text.find("@", max(at + 1, end))


def _is_byte(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or 0) <= 255


def _only(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _overlaps(span: tuple[int, int], taken: list[tuple[int, int]]) -> bool:
    """Whether ``span`` meets one of the sorted spans near its place."""
    at = bisect(taken, span)
    return any(a < span[1] and span[0] < b for a, b in taken[max(0, at - len(KINDS)) : at + 1])


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """Spans ``(kind, start, end, score)`` in code points, by kind, then start; none for NULL.

    Base kinds are always kept; their score tells how sure they are. The
    other kinds are kept from a score of ``MIN_SCORE``.
    """
    if not text:
        return []
    found: dict[str, list[tuple[int, int]]] = {k: [] for k in KINDS}
    found["email"] = list(_emails(text))
    if "." in text:
        found["ip"] = [m.span() for m in _IP.finditer(text) if all(_is_byte(p) for p in m[0].split("."))]
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() >= 13:
            digits = _only(m[0])
            if 13 <= len(digits) <= 19 and luhn(digits):
                found["card" if len(digits) >= 16 else "short_card"].append(m.span())
    if "+" in text:
        found["phone"] = [m.span() for m in _PHONE.finditer(text) if 8 <= len(_only(m[0])) <= 15]
    found["iban"] = [m.span() for m in _IBAN.finditer(text) if mod97(m[0].replace(" ", ""))]
    taken = sorted(s for k in KINDS for s in found[k])
    found["local_phone"] = [m.span() for m in _LOCAL_PHONE.finditer(text) if not _overlaps(m.span(), taken)]
    out = []
    for kind in KINDS:
        for start, end in found[kind]:
            around = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
            score = _SCORE[kind]
            score += 0.3 * bool(_CONTEXT[_CONTEXT_OF.get(kind, kind)].search(around)) - 0.2 * bool(_AGAINST.search(around))
            if kind in BASE_KINDS or score >= MIN_SCORE:
                out.append((kind, start, end, round(min(max(score, 0.0), 1.0), 2)))
    return out


def _spans(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: [{"kind": k, "start": a, "end": b, "score": s} for k, a, b, s in find_spans(t)])


def _masked(texts: pd.Series) -> pd.Series:
    return texts.map(mask)


def mask(text: str | None) -> str | None:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans share one."""
    if not text:
        return text
    out, at = [], 0
    for kind, start, end, _ in sorted(find_spans(text), key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def pii_spans(text: Column) -> Column:
    """Array of ``kind, start, end, score``; empty for NULL or empty text."""
    return F.pandas_udf(_spans, SPANS_TYPE)(text)


def mask_pii(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; NULL stays NULL, other columns stay as they are."""
    return docs.withColumn(text, F.pandas_udf(_masked, "string")(F.col(text)))


def _listed(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def find_pii_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, a digest and the places of personal data in every document.

    ``n_*`` and ``base_sha256`` cover the four base kinds, ``spans`` all kinds.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", pii_spans(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, k)).cast("long") for k in BASE_KINDS]
    counts = [(F.size("found") - others).alias(f"n_{k}") for k, others in zip(BASE_KINDS, counts, strict=True)]
    return docs.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
