"""Personal data in text: patterns propose spans, checksums confirm them, nearby words weigh in."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from kilowatch.session import ship_by_value

ship_by_value(__name__)

#: Kinds that are kept whenever their pattern and check hold, in the order of the result.
SURE_KINDS = ("email", "ip", "card", "phone")
#: Kinds that also need ``THRESHOLD``: the score of the pattern alone, and with a word nearby.
CONTEXT_KINDS = ("iban", "local_phone", "national_id")
THRESHOLD = 0.6
NEAR = 40  # characters on either side in which context words count
CONTEXT_GAIN = 0.3
SCORES = {"email": 0.7, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.7, "local_phone": 0.4, "national_id": 0.4}
WORDS = {
    "email": "email|e-mail|mail|contact",
    "ip": "ip|address|host|server",
    "card": "card|visa|credit|payment|carte|karte|tarjeta",
    "phone": "phone|tel|call|mobile|fax",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "local_phone": "phone|tel|call|mobile|fax",
    "national_id": "ssn|social security",
}
_CONTEXT = {kind: re.compile(rf"(?<![a-z])(?:{words})(?![a-z])", re.IGNORECASE) for kind, words in WORDS.items()}

_DIGIT = re.compile("[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
#: Characters of an account number by country code.
_ACCOUNT_SIZES = {
    country: size
    for size, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
        28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
        31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
_LOCAL_PHONE = re.compile(r"(?<![0-9+])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])")
_NATIONAL_ID = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")


def luhn(digits: str) -> bool:
    """True if the last digit is the Luhn check digit of the others."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def mod_97(account: str) -> bool:
    """True if an account number of letters and digits has the remainder 1 that its check digits promise."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches are found from each @ outwards, so long runs without one cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers as long as their country has them, without upper-case words and numbers around them."""
    at = 0
    while m := _IBAN.search(text, at):
        start, end = m.span()
        size, at = _ACCOUNT_SIZES.get(text[start : start + 2]), start + 1
        while size and end > start:
            account = text[start:end].replace(" ", "")
            if len(account) == size and mod_97(account):
                yield start, end
                at = end
                break
            end = text.rfind(" ", start, end)


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans whose pattern and check hold, by kind and then start."""
    for start, end in _emails(text):
        yield "email", start, end
    if not _DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if 13 <= m.end() - m.start() <= 37 and 13 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_digits(m[0])) <= 15:
            yield "phone", *m.span()
    for start, end in _accounts(text):
        yield "iban", start, end
    for m in _LOCAL_PHONE.finditer(text):
        yield "local_phone", *m.span()
    for m in _NATIONAL_ID.finditer(text):
        yield "national_id", *m.span()


def scan(text: str) -> list[dict]:
    """The personal data in one text, by kind and then start, in code points, end exclusive."""
    found: list[dict] = []
    for kind, start, end in _proposed(text):
        around = f"{text[max(start - NEAR, 0) : start]} \n {text[end : end + NEAR]}"
        score = SCORES[kind] + CONTEXT_GAIN * bool(_CONTEXT[kind].search(around))
        if kind in SURE_KINDS or score >= THRESHOLD and all(end <= x["start"] or x["end"] <= start for x in found):
            found.append({"kind": kind, "start": start, "end": end, "score": score})
    return found


def _spans(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
    return pa.array([[] if t is None else scan(t) for t in texts.to_pylist()], kind)


def personal_data(text: Column) -> Column:
    """An array of ``kind``, ``start``, ``end`` and ``score`` for the whole text; NULL gives none.

    E-mail and IP addresses, card numbers that pass Luhn and international phone numbers always
    count. Account numbers that pass mod 97, local phone numbers and national ids count if their
    score reaches ``THRESHOLD``, for which the last two need a context word nearby, and if no
    span found before overlaps them."""
    return arrow_udf(_spans, "array<struct<kind string, start int, end int, score double>>")(text)
