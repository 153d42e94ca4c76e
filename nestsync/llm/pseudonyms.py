"""Replace personal numbers, dates and addresses by keyed pseudonyms of the same format.

A value is read as a number below the count of values that its format allows and sent
through a Feistel network under a secret key: a permutation of that range. So a card
number becomes another valid card number, a date another date, equal values become equal
pseudonyms in every document, and different values stay different. Only values that
pass their format's check are replaced.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
import string
import unicodedata
from collections.abc import Iterator
from datetime import date
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame

ROUNDS = 8
KINDS = ("email", "card", "phone", "ip", "ssn", "date")
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

EMAIL = re.compile(r"(?<![\w.%+-])([\w.%+-]+)(@[\w-]+(?:\.[\w-]+)+)")
DIGITS = re.compile(r"[0-9+(][0-9 ().+/-]{6,}")  # where a number or date may be
END = r"(?![0-9A-Za-z]|\.[0-9])"
NUMBER = re.compile(rf"""(?<![0-9A-Za-z.])(?:
    (?P<date>[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{1,2}}(?P<sign>[/.])[0-9]{{1,2}}(?P=sign)[0-9]{{4}})(?:(?=T[0-9])|{END})
  | (?P<ssn>[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}){END}
  | (?P<ip>[0-9]{{1,3}}(?:\.[0-9]{{1,3}}){{3}}){END}
  | (?P<phone>(?:\+[0-9]{{1,3}}[ ])?\([0-9]{{3}}\)[ ]?[0-9]{{3}}[- .][0-9]{{4}}|\+[0-9]{{1,3}}(?:[ -]?[0-9]{{2,4}}){{2,4}}
      |[0-9]{{3}}(?P<between>[-.])[0-9]{{3}}(?P=between)[0-9]{{4}}(?!-[0-9])){END}
  | (?P<card>[0-9](?:[ -]?[0-9]){{12,18}}){END}
  )""", re.VERBOSE)


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of 0 .. size-1.

    The Feistel network works on an even number of bits; results beyond `size` go
    through it again until one falls inside.
    """
    if size < 2:
        return value
    half = max(1, (size - 1).bit_length() + 1 >> 1)
    mask, label = (1 << half) - 1, f"{kind}:{size}:".encode()
    while True:
        left, right = value >> half, value & mask
        for k in range(ROUNDS):
            digest = hashlib.blake2b(label + bytes([k]) + right.to_bytes(half // 8 + 1, "big"), key=key, digest_size=min(64, half // 8 + 1)).digest()
            left, right = right, left ^ (int.from_bytes(digest, "big") & mask)
        value = left << half | right
        if value < size:
            return value


def check_digit(digits: str) -> str:
    """The last digit that makes a card number valid."""
    total = sum(sum(divmod(2 * int(d), 10)) if k % 2 == 0 else int(d) for k, d in enumerate(reversed(digits)))
    return str(-total % 10)


def refill(template: str, digits: str) -> str:
    """The template with its digits replaced in order."""
    new = iter(digits)
    return "".join(next(new) if c in "0123456789" else c for c in template)


def _permuted_digits(digits: str, key: bytes, kind: str) -> str:
    return str(permute(int(digits), 10 ** len(digits), key, kind)).zfill(len(digits))


@cache
def alphabet(c: str) -> str:
    """What may stand for a character: digits for digits, letters of its case and script for letters, itself otherwise."""
    if c.isascii():
        return next((kind for kind in (string.digits, string.ascii_lowercase, string.ascii_uppercase) if c in kind), c)
    kind = unicodedata.category(c)
    if kind[0] not in "LN":
        return c
    near = ord(c) & ~15  # alphabets are laid out in columns of 16
    return "".join(x for x in map(chr, range(near, near + 16)) if unicodedata.category(x) == kind)


def _local_part(text: str, key: bytes) -> str | None:
    """Every letter and digit becomes another of its alphabet; None if there is none to replace."""
    value, size = 0, 1
    for c in text:
        letters = alphabet(c)
        value, size = value * len(letters) + letters.index(c), size * len(letters)
    if size == 1:
        return None
    value, new = permute(value, size, key, "email"), []
    for c in reversed(text):
        value, place = divmod(value, len(alphabet(c)))
        new.append(alphabet(c)[place])
    return "".join(reversed(new))


def valid_ssn(digits: str) -> bool:
    return digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"


def read_date(value: str) -> date | None:
    """The day that a date stands for: year first with hyphens, else day first, or month first if only that is valid."""
    parts = [int(x) for x in re.split("[-/.]", value)]
    orders = [(0, 1, 2)] if "-" in value else [(2, 1, 0), (2, 0, 1)] if "/" in value else [(2, 1, 0)]
    for order in orders:
        try:
            return date(*(parts[k] for k in order))
        except ValueError:
            pass
    return None


def _permuted_date(value: str, key: bytes) -> str | None:
    """Another date, written like this one so that `read_date` gives the same day for it in every format."""
    day = read_date(value)
    if day is None or not FIRST_DAY <= day.toordinal() <= LAST_DAY:
        return None
    new = date.fromordinal(FIRST_DAY + permute(day.toordinal() - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date"))
    if "-" in value:
        return new.isoformat()
    first, second, _ = re.split("[/.]", value)
    fields = [new.day, new.month]
    if int(second) > 12 and new.day > 12:  # was month first, and can't be misread as such
        fields.reverse()
    width = 2 if len(first) == len(second) == 2 else 1
    return value[len(first)].join([*(str(x).zfill(width) for x in fields), str(new.year)])


def pseudonym(kind: str, value: str, key: bytes) -> str | None:
    """The pseudonym of a value, or None if it isn't valid for its kind."""
    digits = re.sub("[^0-9]", "", value)
    if kind == "card":
        if check_digit(digits[:-1]) != digits[-1]:
            return None
        body = _permuted_digits(digits[:-1], key, kind)
        return refill(value, body + check_digit(body))
    if kind == "phone":  # the country code stays
        code = re.match(r"\+[0-9]{1,3}(?=[ -])|", value)[0]
        rest = value[len(code):]
        return code + refill(rest, _permuted_digits(re.sub("[^0-9]", "", rest), key, kind))
    if kind == "ssn":
        if not valid_ssn(digits):
            return None
        while not valid_ssn(digits := _permuted_digits(digits, key, kind)):
            pass
        return refill(value, digits)
    if kind == "ip":
        try:
            return str(ipaddress.IPv4Address(permute(int(ipaddress.IPv4Address(value)), 1 << 32, key, kind)))
        except ValueError:
            return None
    return _permuted_date(value, key)


def pseudonymise_text(text: str, key: bytes) -> tuple[str, dict[str, int]]:
    """The text with every valid value replaced, and how many there were of each kind."""
    found = dict.fromkeys(KINDS, 0)

    def number(m: re.Match) -> str:
        kind = next(k for k in KINDS[1:] if m[k] is not None)
        new = pseudonym(kind, m[0], key)
        found[kind] += new is not None
        return m[0] if new is None else new

    def numbers(m: re.Match) -> str:
        before, after = text[max(0, m.start() - 1):m.start()], text[m.end():m.end() + 2]  # a number must not go on there
        new = NUMBER.sub(number, before + m[0] + after)
        return new[len(before):len(new) - len(after)]

    def email(m: re.Match) -> str:
        new = _local_part(m[1], key)
        found["email"] += new is not None
        return (new or m[1]) + m[2]

    text = DIGITS.sub(numbers, text)
    if "@" in text:
        text = EMAIL.sub(email, text)
    return text, found


def _pseudonymised(key: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], {kind: [] for kind in KINDS}
            for text in batch.column("text").to_pylist():
                new, found = (None, {}) if text is None else pseudonymise_text(text, key)
                texts.append(new)
                for kind in KINDS:
                    counts[kind].append(found.get(kind, 0))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), *(pa.array(counts[k], pa.int64()) for k in KINDS)],
                                             names=["doc_id", "text", *(f"n_{k}" for k in KINDS)])

    return run


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """doc_id, the text with pseudonyms, and the number of values replaced of each kind.

    Emails, payment cards, phone numbers, IPv4 addresses, social security numbers and dates
    are found. A date with dots or slashes is read day first, one with slashes month first if only that is valid. `docs` needs doc_id and text; other columns are ignored. A null text stays null with counts of 0.
    Repeated rows get the same text, since a value's pseudonym depends on value and key alone. No rows give no rows.
    """
    kinds = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select("doc_id", "text").mapInArrow(_pseudonymised(key.encode()), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, {kinds}")
