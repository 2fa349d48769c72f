"""Format-preserving pseudonyms for personal data, in Spark SQL expressions only.

Every value found is permuted by a keyed Feistel network inside its own format:
a card number becomes another card number with a valid check digit, a date
another date written the same way.  Equal values get equal pseudonyms in every
document, so records stay linked, and different values of a format never meet.

Found are e-mail addresses, payment cards and IBANs (valid check digits), IPv4
addresses (octets up to 255), IPv6 addresses, phone numbers with a country code or
a leading zero or grouped as in North America, US social security numbers, dates
from 1904 to 2103 that exist in the calendar, access keys, bearer tokens and
assigned passwords.  Other numbers stay as they are.  A null text stays null, an
empty one empty; repeated rows get the same text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 4
_EDGE = r"(?<![\w.+-])"
EMAIL = _EDGE + r"[\w.+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
DATE = r"(?<![\w./-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/\d{4}|\d{1,2}\.\d{1,2}\.\d{4})(?![\w/-]|\.\d)"
ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)"
SOCIAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
#: Plus sign and country code, with the trunk zero that some write in brackets.
COUNTRY = r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})(?:[ .-]?\(0\))?"
#: National digits in any grouping; a date after the number is not part of it.
_DIGIT = r"(?:[ ./()-]{0,3}(?!(?<![\w./-])\d{4}-\d\d-\d\d)\d)"
PHONE = (
    r"(?<![\w+])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)"
    rf"|\+1{_DIGIT}{{10}}(?!\w)|\+3[34](?:[ .-]?\(0\))?{_DIGIT}{{9}}(?!\w)|{COUNTRY}{_DIGIT}{{7,14}}(?!\w))"
)
#: A leading zero and 8 to 11 more digits in any grouping, but no longer number such as a card's.
LOCAL_PHONE = rf"(?<![\w.,:+/-])0(?!\d(?:[ -]?\d){{11,17}}(?!\w))[1-9]{_DIGIT}{{7,10}}(?!\w)"
IBAN = r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
_HEX = "[0-9A-Fa-f]{1,4}"
#: Eight groups, or fewer around a double colon; one digit at least tells them from names in code.
LONG_ADDRESS = (
    rf"(?<![\w:.])(?={_HEX}:)(?=[A-Fa-f:]{{0,39}}\d)"
    rf"(?:(?:{_HEX}:){{7}}{_HEX}|{_HEX}(?::{_HEX}){{0,6}}::(?:{_HEX}(?::{_HEX}){{0,6}})?)(?![\w:])"
)
CARD = r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-]|\.\d)"
ACCESS_KEY = r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)"
PASSWORD = r"""(?i:(?<![A-Za-z0-9])(?:password|passwd|pwd|secret|token|(?:api|access)[_-]?key)["']?\s{0,3}[=:]\s{0,3}["']?)[\w+/.-]{6,}+"""
_BEARER = r"(?i:(?<!\w)bearer\s{1,3})"
BEARER = _BEARER + r"(?=[A-Za-z_+/.~-]*+\d)[\w+/.~-]{16,}+"
ANY = "|".join(
    [PASSWORD, BEARER, EMAIL, IBAN, LONG_ADDRESS, DATE, ADDRESS, SOCIAL, PHONE, LOCAL_PHONE, CARD, ACCESS_KEY]
)


def _number(key: str, turn: int, half: Column) -> Column:
    """60 pseudo-random bits that depend on the key, the round and the other half."""
    digest = F.sha2(F.concat(F.lit(f"{key}|{turn}|"), half.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def _shifted(text: Column, key: str, turn: int, half: Column, letters: int) -> Column:
    """Move each ASCII digit and letter within its kind; other characters stay."""
    stream = F.sha2(F.concat(F.lit(f"{key}|{turn}|"), half), 512)

    def move(char: Column, place: Column) -> Column:
        byte = F.substring(stream, (F.pmod(place, F.lit(64)) * 2 + 1).cast("int"), F.lit(2))
        code, step = F.ascii(char), F.conv(byte, 16, 10).cast("int")

        def within(first: str, size: int) -> Column:
            return F.char(F.lit(ord(first)) + F.pmod(code - ord(first) + step, F.lit(size)))

        return (
            F.when(char.between("0", "9"), within("0", 10))
            .when(char.between("a", "z"), within("a", letters))
            .when(char.between("A", "Z"), within("A", letters))
            .otherwise(char)
        )

    return F.array_join(F.transform(F.split(text, ""), move), "")


def permute_text(text: Column, key: str, letters: int = 26) -> Column:
    """Keyed permutation of the strings with the same pattern of digits, letters and signs.

    Only the first ``letters`` letters of the alphabet occur.
    """
    middle = F.floor(F.length(text) / 2).cast("int")
    left, right = F.left(text, middle), F.substring(text, middle + 1, F.length(text))
    halves = F.struct(left.alias("a"), right.alias("b"))

    def turn(pair: Column, n: int) -> Column:  # halves change places, so the lengths stay aligned
        if n % 2:
            return F.struct(_shifted(pair["a"], key, n, pair["b"], letters).alias("a"), pair["b"].alias("b"))
        return F.struct(pair["a"].alias("a"), _shifted(pair["b"], key, n, pair["a"], letters).alias("b"))

    return _in_turns(halves, turn, lambda pair: F.concat(pair["a"], pair["b"]))


def permute_pair(a: Column, a_size: int, b: Column, b_size: int, key: str, show) -> Column:
    """Keyed permutation of number pairs below ``(a_size, b_size)``, handed to ``show``."""

    def turn(pair: Column, n: int) -> Column:
        if n % 2:
            moved = F.pmod(pair["a"] + F.pmod(_number(key, n, pair["b"]), F.lit(a_size)), F.lit(a_size))
            return F.struct(moved.alias("a"), pair["b"].alias("b"))
        moved = F.pmod(pair["b"] + F.pmod(_number(key, n, pair["a"]), F.lit(b_size)), F.lit(b_size))
        return F.struct(pair["a"].alias("a"), moved.alias("b"))

    return _in_turns(F.struct(a.cast("long").alias("a"), b.cast("long").alias("b")), turn, show)


def _in_turns(halves: Column, turn, show) -> Column:
    """Apply the rounds one after another, each computed once (a one-element array holds the pair)."""
    held = reduce(lambda held, n: F.transform(held, lambda pair: turn(pair, n)), range(ROUNDS), F.array(halves))
    return F.transform(held, show)[0]


def _check_digit(head: Column) -> Column:
    """Digit that makes ``head`` and itself pass the Luhn check."""
    digits = F.split(F.reverse(F.regexp_replace(head, r"\D", "")), "")

    def value(char: Column, place: Column) -> Column:
        doubled = char.cast("int") * (2 - F.pmod(place, F.lit(2)))
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    total = F.aggregate(F.transform(digits, value), F.lit(0), lambda total, x: total + x)
    return F.pmod(-total, F.lit(10)).cast("string")


def _card(found: Column, key: str) -> Column:
    digits = F.regexp_replace(found, r"\D", "")
    head = F.left(digits, F.length(digits) - 1)
    moved = F.concat(F.left(digits, F.lit(1)), permute_text(F.substring(head, F.lit(2), F.length(head)), key))
    valid = _check_digit(head) == F.right(digits, F.lit(1))
    return F.when(valid, _laid_out(found, F.concat(moved, _check_digit(moved)))).otherwise(found)


def _iban(found: Column, key: str) -> Column:
    """Country and layout stay, the account is permuted and gets new check digits."""
    plain = F.replace(found, F.lit(" "))
    country, account = F.left(plain, F.lit(2)), F.substring(plain, F.lit(5), F.length(plain))

    def remainder(text: Column) -> Column:  # letters count as 10 to 35
        def add(total: Column, char: Column) -> Column:
            letter = total * 100 + F.ascii(char) - 55
            return F.pmod(F.when(char.between("0", "9"), total * 10 + F.ascii(char) - 48).otherwise(letter), F.lit(97))

        return F.aggregate(F.split(text, ""), F.lit(0), add)

    def written(moved: Column) -> Column:
        check = F.lpad((98 - remainder(F.concat(moved, country, F.lit("00")))).cast("string"), 2, "0")
        new = F.concat(country, check, moved)

        def char(kept: Column, place: Column) -> Column:
            number = F.length(F.replace(F.left(found, place + 1), F.lit(" ")))
            return F.when(kept == " ", kept).otherwise(F.substring(new, number, F.lit(1)))

        return F.array_join(F.transform(F.split(found, ""), char), "")

    valid = remainder(F.concat(account, F.left(plain, F.lit(4)))) == 1
    return F.when(valid, F.transform(F.array(permute_text(account, key)), written)[0]).otherwise(found)


def _laid_out(found: Column, digits: Column) -> Column:
    """``digits`` with the spaces, dashes and brackets of ``found``."""

    def char(kept: Column, place: Column) -> Column:
        number = F.length(F.regexp_replace(F.left(found, place + 1), r"\D", ""))
        return F.when(kept.between("0", "9"), F.substring(digits, number, F.lit(1))).otherwise(kept)

    return F.array_join(F.transform(F.split(found, ""), char), "")


def _phone(found: Column, key: str) -> Column:
    """The country code or leading zero stays; the other digits are permuted, however they are written."""
    code = F.regexp_replace(F.regexp_extract(found, f"^(?:{COUNTRY}|0)", 0), r"\D", "")
    digits = F.regexp_replace(found, r"\D", "")
    national = F.substring(digits, F.length(code) + 1, F.length(digits))
    return _laid_out(found, F.concat(code, permute_text(national, key)))


def _address(found: Column, key: str) -> Column:
    part = F.transform(F.split(found, r"\."), lambda x: x.cast("int"))

    def show(pair: Column) -> Column:
        octets = [F.shiftright(pair[h], 8 * k).bitwiseAND(F.lit(255)) for h in "ab" for k in (1, 0)]
        return F.concat_ws(".", *[x.cast("string") for x in octets])

    moved = permute_pair(part[0] * 256 + part[1], 65536, part[2] * 256 + part[3], 65536, key, show)
    return F.when(F.array_max(part) < 256, moved).otherwise(found)


def _date(found: Column, key: str) -> Column:
    """Days 1 to 365 of 200 years are permuted together, days 366 among the leap years."""
    p = F.split(found, "[-/.]")
    iso, slash = found.contains("-"), found.contains("/")
    year = F.when(iso, p[0]).otherwise(p[2]).cast("int")
    month = F.when(slash, p[0]).otherwise(p[1]).cast("int")
    day = F.when(iso, p[2]).when(slash, p[1]).otherwise(p[0]).cast("int")
    date = F.try_to_date(F.format_string("%04d-%02d-%02d", year, month, day), "yyyy-MM-dd")

    def written(y: Column, day_of_year: Column) -> Column:
        new = F.date_add(F.make_date(y.cast("int"), F.lit(1), F.lit(1)), (day_of_year - 1).cast("int"))
        padded = F.length(found) == 10
        return (
            F.when(iso, F.date_format(new, "yyyy-MM-dd"))
            .when(slash & padded, F.date_format(new, "MM/dd/yyyy"))
            .when(slash, F.date_format(new, "M/d/yyyy"))
            .when(padded, F.date_format(new, "dd.MM.yyyy"))
            .otherwise(F.date_format(new, "d.M.yyyy"))
        )

    leap = F.pmod(F.floor((year - 1904) / 4) + F.pmod(_number(key, 9, F.lit("leap")), F.lit(49)), F.lit(49))
    common = permute_pair(
        year - 1904, 200, F.dayofyear(date) - 1, 365, key, lambda pair: written(pair["a"] + 1904, pair["b"] + 1)
    )
    known = date.isNotNull() & year.between(1904, 2103)
    moved = F.when(F.dayofyear(date) == 366, written(leap * 4 + 1904, F.lit(366))).otherwise(common)
    return F.when(known, moved).otherwise(found)


def pseudonym(found: Column, key: str) -> Column:
    """Pseudonym of one value matched by ``ANY``."""

    def after(prefix: str) -> Column:
        """Keep what ``prefix`` matches and permute the rest."""
        kept = F.regexp_extract(found, prefix, 0)
        return F.concat(kept, permute_text(F.substring(found, F.length(kept) + 1, F.length(found)), key))

    def whole(pattern: str) -> Column:
        return found.rlike(f"^(?:{pattern})$")

    local = F.substring_index(found, "@", 1)
    return (
        F.when(whole(PASSWORD), after(PASSWORD.rsplit("[", 1)[0]))
        .when(whole(BEARER), after(f"^{_BEARER}"))
        .when(found.contains("@"), F.concat(permute_text(local, key), F.lit("@"), F.substring_index(found, "@", -1)))
        .when(found.startswith("AKIA"), after("^AKIA"))
        .when(whole(IBAN), _iban(found, key))
        .when(whole(LONG_ADDRESS), permute_text(found, key, letters=6))
        .when(whole(ADDRESS), _address(found, key))
        .when(whole(DATE), _date(found, key))
        .when(whole(SOCIAL), after(r"^\d"))
        .when(whole(f"{PHONE}|{LOCAL_PHONE}"), _phone(found, key))
        .otherwise(_card(found, key))
    )


def pseudonymised(text: Column, key: str) -> Column:
    """``text`` with every value found replaced by its pseudonym."""
    between, found = F.split(text, ANY, -1), F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    joined = F.zip_with(
        between, found, lambda kept, value: F.concat(kept, F.coalesce(pseudonym(value, key), F.lit("")))
    )
    # Whatever is found holds one of these characters; other texts need no closer look.
    return F.when(text.rlike("[0-9@=:]") & text.rlike(ANY), F.array_join(joined, "")).otherwise(text)


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in ``text_col``; rows and other columns stay as they are."""
    return docs.withColumn(text_col, pseudonymised(F.col(text_col).cast("string"), key))
