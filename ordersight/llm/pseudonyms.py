"""Replace personal numbers, dates and addresses by keyed pseudonyms of the same format.

A pseudonym is a permutation of all values of its format, drawn by a Feistel
network from a secret key. Equal values so get equal pseudonyms in every
document, and who holds the key can undo them.
"""

from __future__ import annotations

import hmac
import re
from collections.abc import Callable, Iterable, Iterator
from datetime import date, timedelta
from functools import lru_cache
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.llm.common import text_slices

ROUNDS = 8
KINDS = ("email", "card", "phone", "ip", "ssn", "iban", "date")
FIRST_DAY, DAYS = date(1900, 1, 1), 73_049  # to 2099-12-31
DIGITS = "0123456789"
LOWER = "abcdefghijklmnopqrstuvwxyz"

PATTERN = re.compile(
    r"""(?P<email>(?<![A-Za-z0-9._%+-])[A-Za-z0-9][A-Za-z0-9._%+-]*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})
|(?P<iban>(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9]))
|(?P<date>(?<![0-9.-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}[./][0-9]{2}[./][0-9]{4})(?![0-9-]|\.[0-9]))
|(?P<ip>(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9]))
|(?P<ssn>(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-]))
|(?P<phone>(?<![0-9A-Za-z+])(?:\+[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{3}\)[\x20]?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])
    |(?<![0-9A-Za-z+])\+[0-9]{1,3}(?:[\x20.-]?[0-9]{2,4}){2,5}(?![0-9]))""",
    re.VERBOSE,
)
#: Neighbouring groups of at least 13 digits in all, among which card numbers are looked for.
DIGIT_GROUPS = re.compile(r"(?<![0-9A-Za-z])(?=[0-9](?:[\x20-]?[0-9]){12})[0-9]+(?:[\x20-][0-9]+)*(?![0-9A-Za-z])")
#: Lengths of card numbers, the most common first, and the shortest group that they are written in.
CARD_DIGITS = (16, 15, 14, 19, 18, 17, 13)
CARD_GROUP = 3
DIGIT = re.compile("[0-9]")
GROUP = re.compile("[0-9A-Za-z]+")


def luhn_digit(digits: str) -> str:
    """The check digit that completes the digits of a card number."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + (i % 2 == 0))
        total += n - 9 * (n > 9)
    return str(-total % 10)


def iban_checks(country: str, account: str) -> str:
    """The two check digits of an account number."""
    number = int("".join(str(int(c, 36)) for c in account + country + "00"))
    return f"{98 - number % 97:02d}"


def permute(value: int, size: int, key: bytes, what: str, undo: bool = False) -> int:
    """A keyed permutation of the numbers below `size`.

    The number is split into a quotient and a remainder that rounds shift in
    turn, each by a hash of the other. Results outside the range go through
    again until one lies inside, which keeps the map one to one.
    """
    if size < 2:
        return value
    width = int(size**0.5) + 1
    steps = range(ROUNDS)[:: -1 if undo else 1]

    def shift(step: int, other: int) -> int:
        message = f"{what}:{size}:{step}:{other}".encode()
        return int.from_bytes(hmac.digest(key, message, "sha256")[:16], "big") % width * (-1 if undo else 1)

    while True:
        high, low = divmod(value, width)
        for step in steps:
            if step % 2:
                high = (high + shift(step, low)) % width
            else:
                low = (low + shift(step, high)) % width
        value = high * width + low
        if value < size:
            return value


def _letters(text: str, key: bytes, what: str, undo: bool) -> str:
    """Permute the letters and digits of a text together, each staying a letter or digit of its case."""
    sizes = [10 if c in DIGITS else 26 if c.lower() in LOWER else 1 for c in text]
    number = total = 0
    total = 1
    for c, n in zip(text, sizes, strict=True):
        if n > 1:
            number, total = number * n + (int(c) if n == 10 else LOWER.index(c.lower())), total * n
    number, out = permute(number, total, key, what, undo), []
    for c, n in zip(reversed(text), reversed(sizes), strict=True):
        if n == 1:
            out.append(c)
            continue
        number, k = divmod(number, n)
        out.append(DIGITS[k] if n == 10 else LOWER[k].upper() if c.isupper() else LOWER[k])
    return "".join(reversed(out))


def _digits_into(text: str, digits: str) -> str:
    """The text with its digits replaced in order."""
    new = iter(digits)
    return DIGIT.sub(lambda _: next(new), text)


def _card(text: str, key: bytes, undo: bool) -> str:
    body = _letters("".join(DIGIT.findall(text))[:-1], key, "card", undo)
    return _digits_into(text, body + luhn_digit(body))


def _card_places(run: str) -> list[tuple[int, int]]:
    """Start and end of the card numbers in neighbouring groups of digits.

    Other numbers may stand beside a card, so every stretch of whole groups is
    tried. Groups of one or two digits, as in tables, only count in the longest
    stretch from the start, or any table would hold some right check digit.
    """
    groups = [m.span() for m in GROUP.finditer(run)]
    sizes = [b - a for a, b in groups]
    after = list(accumulate(sizes))
    ends = {n: k for k, n in enumerate(after)}
    longest = max((n for n in after if n <= max(CARD_DIGITS)), default=0)
    taken, places = bytearray(len(groups)), []
    for size in CARD_DIGITS:
        for first, (start, _) in enumerate(groups):
            before = after[first] - sizes[first]
            last = ends.get(before + size, -1)
            if last < first or any(taken[first : last + 1]):
                continue
            if min(sizes[first : last + 1]) < CARD_GROUP and (before, size) != (0, longest):
                continue
            digits = "".join(DIGIT.findall(run[start : groups[last][1]]))
            if luhn_digit(digits[:-1]) == digits[-1]:
                taken[first : last + 1] = b"\1" * (last + 1 - first)
                places.append((start, groups[last][1]))
    return sorted(places)


def _iban(text: str, key: bytes, undo: bool) -> str | None:
    plain = text.replace(" ", "")
    if not 15 <= len(plain) <= 34 or iban_checks(plain[:2], plain[4:]) != plain[2:4]:
        return None
    account = _letters(plain[4:], key, "iban", undo)
    new = iter(plain[:2] + iban_checks(plain[:2], account) + account)
    return "".join(c if c == " " else next(new) for c in text)


def _ip(text: str, key: bytes, undo: bool) -> str | None:
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255 or any(len(x) > 1 and x[0] == "0" for x in text.split(".")):
        return None
    number = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "ip", undo)
    return ".".join(map(str, number.to_bytes(4, "big")))


def _day_number(year: str, month: str, day: str) -> int | None:
    """Days since the first date that has a pseudonym; None if there is no such date."""
    try:
        number = (date(int(year), int(month), int(day)) - FIRST_DAY).days
    except ValueError:
        return None
    return number if 0 <= number < DAYS else None


def _date(text: str, key: bytes, undo: bool) -> str | None:
    """Dates with slashes are read day first, or month first if that is no date.

    The latter have days above 12. They are permuted among themselves, so that
    their pseudonyms are read month first too.
    """
    if text[4] == "-":
        number = _day_number(text[:4], text[5:7], text[8:])
        return None if number is None else (FIRST_DAY + timedelta(days=permute(number, DAYS, key, "date", undo))).isoformat()
    number = _day_number(text[6:], text[3:5], text[:2])
    if number is not None:
        new = FIRST_DAY + timedelta(days=permute(number, DAYS, key, "date", undo))
        return f"{new.day:02d}{text[2]}{new.month:02d}{text[5]}{new.year:04d}"
    number = _day_number(text[6:], text[:2], text[3:5]) if text[2] == text[5] == "/" else None
    if number is None:
        return None
    new = FIRST_DAY
    while new.day <= 12:
        number = permute(number, DAYS, key, "month-first date", undo)
        new = FIRST_DAY + timedelta(days=number)
    return f"{new.month:02d}/{new.day:02d}/{new.year:04d}"


def _email(text: str, key: bytes, undo: bool) -> str:
    name, _, domain = text.partition("@")
    host, _, ending = domain.rpartition(".")
    return f"{_letters(name, key, 'name', undo)}@{_letters(host, key, 'host', undo)}.{ending}"


def _number(what: str) -> Callable[[str, bytes, bool], str]:
    """Permute all digits of a number but its country code, which starts with a plus sign."""

    def run(text: str, key: bytes, undo: bool) -> str:
        code = re.match(r"\+[0-9]{1,3}(?=[\x20.(-])", text)
        at = code.end() if code else 0
        return text[:at] + _letters(text[at:], key, what, undo)

    return run


CHANGES = {"email": _email, "card": _card, "phone": _number("phone"), "ip": _ip, "ssn": _number("ssn"), "iban": _iban, "date": _date}


def pseudonymize(text: str, key: bytes, undo: bool = False) -> tuple[str, list[str]]:
    """The text with its personal values exchanged, and their kinds in order.

    Card and account numbers need a right check digit, dates must exist, and
    addresses must be in range; what fails stays as it is, and the search goes
    on after its first group. New card and account numbers have right check
    digits too. `undo` turns pseudonyms back; where a pseudonym and a number
    beside it happen to form another valid number, it can't tell them apart.
    """
    found: list[str] = []
    if "@" not in text and not DIGIT.search(text):
        return text, found
    out, done, at = [], 0, 0

    def add(kind: str, start: int, end: int, new: str) -> None:
        nonlocal done
        out.extend((text[done:start], new))
        found.append(kind)
        done = end

    def add_cards(end: int) -> None:
        for run in DIGIT_GROUPS.finditer(text, done, end):
            for a, b in _card_places(run[0]):
                add("card", run.start() + a, run.start() + b, _changed("card", run[0][a:b], key, undo))

    while match := PATTERN.search(text, at):
        kind, start = match.lastgroup, match.start()
        at = GROUP.search(text, start).end()
        for end in _ends(kind, match):
            new = _changed(kind, text[start:end], key, undo)
            if new is not None:
                add_cards(start)
                add(kind, start, end, new)
                at = end
                break
    add_cards(len(text))
    return "".join([*out, text[done:]]), found


def _ends(kind: str, match: re.Match) -> list[int]:
    """Where a value may end: an account number's last groups can be words or numbers that follow it."""
    spaces = [i for i in range(match.start(), match.end()) if match.string[i] == " "] if kind == "iban" else []
    return [match.end(), *reversed(spaces)]


@lru_cache(maxsize=100_000)
def _changed(kind: str, value: str, key: bytes, undo: bool) -> str | None:
    return CHANGES[kind](value, key, undo)


def pseudonymize_documents(docs: DataFrame, secret: str) -> DataFrame:
    """(doc_id, text, one count for each kind) of every row, pseudonyms drawn from `secret`.

    Null texts stay null and count nothing; repeated rows change alike.
    """
    key = sha256(secret.encode()).digest()
    names = ["doc_id", "text", *(f"n_{k}" for k in KINDS)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            done = [pseudonymize(t, key) for t in texts]
            nulls = part.column("text").is_null().to_pylist()
            new = pa.array([None if n else t for n, (t, _) in zip(nulls, done, strict=True)], pa.string())
            counts = [pa.array([k.count(kind) for _, k in done], pa.int64()) for kind in KINDS]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), new, *counts], names)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, ", ".join(["doc_id long", "text string", *(f"n_{k} long" for k in KINDS)]))
