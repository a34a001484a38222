"""Pseudonyms for personal data that keep each value's format.

E-mail addresses, phone numbers, card and account numbers, IPv4 addresses, dates and
long hexadecimal keys are replaced by a keyed permutation within their own format (a
Feistel network over mixed radices).  Equal values get equal pseudonyms in every
document, so records stay linked, and the holder of the key can reverse them.
"""

from __future__ import annotations

import hashlib
import re
from datetime import date, datetime, timedelta
from math import prod

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ALPHABETS = (
    "0123456789",
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿß",
    "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ",
)
PLACE = {char: (alphabet, i) for alphabet in ALPHABETS for i, char in enumerate(alphabet)}
FIRST_DAY, LAST_DAY = date(1900, 1, 1), date(2099, 12, 31)
ROUNDS = 8

# Most digits after the country code; a number of another country has at most 12.
PHONE_DIGITS = {
    "1": 10, "7": 10, "20": 10, "27": 9, "30": 10, "31": 9, "32": 9, "33": 9, "34": 9, "36": 9, "39": 10, "40": 9,
    "41": 9, "43": 11, "44": 10, "45": 8, "46": 9, "47": 8, "48": 9, "49": 11, "51": 9, "52": 10, "54": 11, "55": 11,
    "56": 9, "57": 10, "60": 10, "61": 9, "62": 11, "63": 10, "64": 10, "65": 8, "66": 9, "81": 10, "82": 10, "84": 10,
    "86": 11, "90": 10, "91": 10, "92": 10, "98": 10, "351": 9, "352": 9, "353": 9, "358": 10, "380": 9, "420": 9,
    "421": 9, "852": 8, "886": 9, "966": 9, "971": 9, "972": 9,
}
# A date is read by the first format that fits it, and its pseudonym by the same one.
DATES = (
    "%Y-%m-%d", "%Y/%m/%d", "%Y.%m.%d", "%d.%m.%Y", "%d/%m/%Y", "%m/%d/%Y", "%d-%m-%Y", "%m-%d-%Y",
    "%d %B %Y", "%d %b %Y", "%B %d, %Y", "%b %d, %Y", "%B %d %Y", "%b %d %Y",
)
MONTH = (
    r"(?:Jan(?:uary)?|Feb(?:ruary)?|Mar(?:ch)?|Apr(?:il)?|May|June?|July?|Aug(?:ust)?|Sep(?:tember)?|Oct(?:ober)?"
    r"|Nov(?:ember)?|Dec(?:ember)?)"
)
IP = r"\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
DATE = (
    r"(?:\d{4}[-/.]\d{1,2}[-/.]\d{1,2}(?![-/.]?\d)|\d{1,2}[-/.]\d{1,2}[-/.]\d{4}(?![-/.]?\d)"
    rf"|\d{{1,2}}[ ]{MONTH}[ ]\d{{4}}(?!\d)|{MONTH}[ ]\d{{1,2}},?[ ]\d{{4}}(?!\d))"
)
PATTERN = re.compile(
    r"""(?P<email>(?<![\w.%+-])[\w.%+-]++@[\w-]+(?:\.[\w-]+)+)
    |(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:(?![ ](?:ANY_IP|ANY_DATE))[ .-]?\d{2,4}){2,6}(?!\d))
    |(?P<iban>\b[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){3,7}(?:[ ]?[A-Z0-9]{1,3})?\b)
    |(?P<ip>(?<![\d.])ANY_IP)
    |(?P<date>(?<![\w/.-])ANY_DATE)
    |(?P<ssn>(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]))
    |(?P<card>(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?!\d))
    |(?P<secret>\b(?=[a-fA-F]*\d)(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})\b)
    |(?P<national>(?<![\w.+-])(?:(?:1[ .-])?(?:\(\d{3}\)[ ]?|\d{3}[ .-])\d{3}[ .-]\d{4}
        |0\d(?:[ .-]\d{2}){4}|(?:\(0\d{1,4}\)|0\d{1,4})[ /-]\d{3,4}[ -]?\d{3,4})(?![\w-]|\.\d))""".replace(
        "ANY_IP", IP).replace("ANY_DATE", DATE),
    re.VERBOSE,
)
# Neighbouring words with a digit or an at sign, the only places where the pattern can match;
# short words in capitals between them may belong to an account number, and months to a date.
REGION = re.compile(
    rf"(?<!\S)(?:[^\s\w]*{MONTH}[ ](?=\d))?[^\s\d@]*+[\d@]\S*"
    rf"(?:[ ](?:[A-Z]{{1,4}}(?!\S)|{MONTH}(?=[ ]\d)|[^\s\d]*+\d\S*))*"
)


def permute(values: list[int], radices: list[int], key: bytes, tweak: str, reverse: bool = False) -> list[int]:
    """A keyed permutation of all digit lists with these radices; ``reverse`` undoes it."""
    half = len(values) // 2
    parts = []
    for digits, bases in ((values[:half], radices[:half]), (values[half:], radices[half:])):
        number = 0
        for digit, base in zip(digits, bases):
            number = number * base + digit
        parts.append(number)
    sizes = [prod(radices[:half]), prod(radices[half:])]
    for step in reversed(range(ROUNDS)) if reverse else range(ROUNDS):
        side = step % 2
        seed = f"{tweak}|{len(values)}|{step}|{parts[1 - side]}".encode()
        # 16 bytes more than the half needs keep the remainder close to uniform.
        width = min(64, sizes[side].bit_length() // 8 + 17)
        shift = int.from_bytes(hashlib.blake2b(seed, key=key, digest_size=width).digest(), "big")
        parts[side] = (parts[side] + (-shift if reverse else shift)) % sizes[side]
    out = []
    for number, bases in ((parts[0], radices[:half]), (parts[1], radices[half:])):
        digits = []
        for base in reversed(bases):
            number, digit = divmod(number, base)
            digits.append(digit)
        out += reversed(digits)
    return out


def permute_text(text: str, key: bytes, tweak: str, reverse: bool = False) -> str:
    """Letters and digits permuted within their alphabets; all other characters stay."""
    spots = [i for i, char in enumerate(text) if char in PLACE]
    places = [PLACE[text[i]] for i in spots]
    moved = permute([p for _, p in places], [len(a) for a, _ in places], key, tweak, reverse)
    chars = list(text)
    for i, (alphabet, _), value in zip(spots, places, moved):
        chars[i] = alphabet[value]
    return "".join(chars)


def luhn_valid(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def iban_remainder(text: str) -> int:
    compact = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97


def walk(step, start, inside):
    """Apply the permutation until the value is inside the format again (cycle walking)."""
    value = step(start)
    while not inside(value):
        value = step(value)
    return value


def country_code(phone: str) -> str:
    """The country code of an international number, without its plus sign."""
    apart = re.match(r"\+(\d{1,3})(?!\d)", phone)
    return apart[1] if apart else next((phone[1:n] for n in (2, 3) if phone[1:n] in PHONE_DIGITS), phone[1:4])


def own_part(kind: str, value: str) -> str:
    """A found value without the separate words or numbers after it that look like its last groups."""
    if kind == "phone":
        code = country_code(value)
        most = PHONE_DIGITS.get(code, 12)
        while len(re.sub(r"\(0\)|\D", "", value[len(code) + 1:])) > most and re.search(r"\d[ .-]\d+$", value):
            value = re.sub(r"[ .-]\d+$", "", value)
    if kind == "iban":
        part = value
        while " " in part and iban_remainder(part) != 1:
            part = part.rpartition(" ")[0]
        return part if iban_remainder(part) == 1 else value
    return value


def read_date(text: str) -> tuple[date, str] | None:
    """The day that a text names, and the first of DATES that reads it."""
    for form in DATES:
        try:
            return datetime.strptime(text, form).date(), form
        except ValueError:
            continue
    return None


def pseudonym(kind: str, value: str, key: bytes, reverse: bool = False) -> str:
    """The pseudonym of one found value, or the value itself where it fails validation."""

    def move(text):
        return permute_text(text, key, kind, reverse)

    if kind == "email":
        name, suffix = re.fullmatch(r"(.+?@[\w-]+?)((?:\.[\w-]+){1,2})", value).groups() if value.count(
            "."
        ) and re.fullmatch(r"(.+?@[\w-]+?)((?:\.[\w-]+){1,2})", value) else (value, "")
        return move(name) + suffix
    if kind == "phone":
        country = "+" + country_code(value)
        if not 8 <= len(re.sub(r"\(0\)|\D", "", value)) <= 15:
            return value
        return country + move(value[len(country):])
    if kind == "national":
        # Leading zeros and ones are part of the format.
        return walk(move, value, lambda text: (found := PATTERN.fullmatch(text)) and found.lastgroup == kind)
    if kind == "ip":
        octets = [int(part) for part in value.split(".")]
        if max(octets) > 255:
            return value
        return ".".join(map(str, permute(octets, [256] * 4, key, kind, reverse)))
    if kind == "date":
        found = read_date(value)
        if found is None or not FIRST_DAY <= found[0] <= LAST_DAY:
            return value
        form, span = found[1], (LAST_DAY - FIRST_DAY).days + 1

        def written(n):
            return (FIRST_DAY + timedelta(days=n)).strftime(form)

        return written(walk(
            lambda n: int("".join(map(str, permute([int(d) for d in f"{n:05d}"], [10] * 5, key, kind, reverse)))),
            (found[0] - FIRST_DAY).days,
            lambda n: n < span and read_date(written(n))[1] == form,
        ))
    if kind == "iban":
        if iban_remainder(value) != 1:
            return value
        body = move(value[4:])
        return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + body):02d}{body}"
    if kind == "card":
        # Valid numbers stay valid and invalid ones invalid.
        valid = luhn_valid(re.sub(r"\D", "", value))
        return walk(move, value, lambda text: luhn_valid(re.sub(r"\D", "", text)) == valid)
    if kind == "secret":
        digits = "0123456789abcdef" if value == value.lower() else "0123456789ABCDEF"
        return "".join(
            digits[d] for d in permute([int(c, 16) for c in value], [16] * len(value), key, kind, reverse)
        )
    return move(value)


def replace_values(text: str, key: bytes) -> tuple[str, int]:
    """The text with the pseudonyms of all values found, and how many values changed."""
    count = 0

    def swap(region):
        nonlocal count
        words, out, at = region.group(), [], 0
        while match := PATTERN.search(words, at):
            value = own_part(match.lastgroup, match.group())
            new = pseudonym(match.lastgroup, value, key)
            count += new != value
            out += words[at:match.start()], new
            at = match.start() + len(value)
        return "".join(out) + words[at:]

    return REGION.sub(swap, text), count


def pseudonymise(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``docs`` with personal data in ``column`` replaced, and ``n_replaced`` added.

    Null texts stay null with 0 replacements; repeated rows give repeated results.
    All other columns pass through, save that an existing ``n_replaced`` is overwritten.
    """
    secret = hashlib.blake2b(key.encode(), digest_size=32).digest()

    @F.pandas_udf("text string, n_replaced int")
    def replace(texts: pd.Series) -> pd.DataFrame:
        rows = [(None, 0) if text is None else replace_values(text, secret) for text in texts]
        return pd.DataFrame(rows, columns=["text", "n_replaced"])

    marked = docs.withColumn("_replaced", replace(F.col(column).cast("string")))
    return marked.withColumns(
        {column: F.col("_replaced.text"), "n_replaced": F.col("_replaced.n_replaced")}
    ).drop("_replaced")


def pseudonymous_documents(spark: SparkSession, tables: str, key: str = "change-me") -> DataFrame:
    """All documents with personal data replaced by linked pseudonyms."""
    return pseudonymise(spark.read.parquet(f"{tables}/documents.parquet"), key)
