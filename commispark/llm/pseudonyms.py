"""Format-preserving pseudonyms for personal data in text.

Card numbers, phone numbers, social-security numbers, IPv4 addresses and
dates are validated and then permuted within their own format by a keyed
Feistel network: a card number stays a valid card number, a date a valid date.
The permutation depends on the key alone, so equal values keep equal
pseudonyms in every document, and different values never merge. E-mail
addresses, which have no fixed-size format, get a keyed digest as user name.

Everything is a column expression; no rows leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commispark.llm.expressions import let, rewrite_matches

ROUNDS = 10

# The host is one run of characters: a repeated group would need stack for each part of a long name.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9][A-Za-z0-9.-]*\.[A-Za-z]{2,}"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4 = rf"(?<![0-9.])(?:{_OCTET}\.){{3}}{_OCTET}(?![0-9]|\.[0-9])"
DATE = (r"(?<![0-9])(?:(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]"
        r"|[0-3][0-9]/[0-3][0-9]/(?:19|20)[0-9]{2}|[0-3][0-9]\.[01][0-9]\.(?:19|20)[0-9]{2})(?![0-9])")
SOCIAL_SECURITY = r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"
PHONE = (r"(?<![0-9A-Za-z+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
         r"|(?<![0-9A-Za-z+])\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])")
CARD = (r"(?<![0-9])(?:[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}"
        r"|[0-9]{13,19})(?![0-9])")
# Tried in this order at each position; the back-reference of CARD stays group 1.
PERSONAL = "|".join((CARD, EMAIL, IPV4, DATE, SOCIAL_SECURITY, PHONE))

# Dates of 1900-01-01 and the 73,000 days from there (to 2099-11-13) are
# permuted; 73,000 = 250 * 292 gives the two Feistel halves.
FIRST_DAY, DAY_HALVES = "1900-01-01", (250, 292)


def _permute(left: Column, right: Column, left_size: Column, right_size: Column, key: str, use: str) -> Column:
    """Keyed permutation of the pair ``(left, right)`` within the two sizes."""

    def mask(round_no: Column, value: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(use), round_no, left_size, right_size, value), 256)
        return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint"), size)

    def turn(state: Column, round_no: Column) -> Column:
        new_left = F.pmod(state["left"] + mask(round_no, state["right"], left_size), left_size)
        new_right = F.pmod(state["right"] + mask(round_no, state["left"], right_size), right_size)
        return F.when(round_no % 2 == 0, F.struct(new_left.alias("left"), state["right"].alias("right"))) \
            .otherwise(F.struct(state["left"].alias("left"), new_right.alias("right")))

    start = F.struct(left.cast("bigint").alias("left"), right.cast("bigint").alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def _only_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _permute_digits(digits: Column, key: str, use: str) -> Column:
    """Another string of as many digits (2 to 30)."""

    def body(d: Column) -> Column:
        half = F.floor(F.length(d) / 2).cast("int")
        rest = F.length(d) - half
        size = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("bigint")
        both = _permute(F.substring(d, F.lit(1), half), F.substring(d, half + 1, rest), size(half), size(rest), key, use)
        return let(both, lambda p: F.concat(F.lpad(p["left"].cast("string"), half, "0"),
                                            F.lpad(p["right"].cast("string"), rest, "0")))

    return let(digits, body)


def _refill(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced, in order, by ``digits``."""

    def place(at: Column) -> Column:
        here = F.substring(shape, at, F.lit(1))
        return F.when(here.rlike("[0-9]"), F.substring(digits, F.length(_only_digits(F.substring(shape, F.lit(1), at))),
                                                       F.lit(1))).otherwise(here)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(shape)), place), "")


def _luhn_sum(digits: Column) -> Column:
    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, at, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when((F.length(digits) - at) % 2 == 1, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _card(value: Column, key: str) -> Column:
    def body(digits: Column) -> Column:
        payload = _permute_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
        return let(payload, lambda p: F.concat(
            p, F.pmod(F.lit(10) - _luhn_sum(F.concat(p, F.lit("0"))) % 10, F.lit(10)).cast("string")))

    digits = _only_digits(value)
    return F.when(_luhn_sum(digits) % 10 == 0, let(let(digits, body), lambda d: _refill(value, d))).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    country = F.regexp_extract(value, r"^\+[0-9]{1,3}(?=[ .(-])", 0)
    number = F.substring(value, F.length(country) + 1, F.length(value))
    return F.concat(country, let(number, lambda n: _refill(n, _permute_digits(_only_digits(n), key, "phone"))))


def _ip(value: Column, key: str) -> Column:
    part = lambda n: F.element_at(F.split(value, r"\."), n).cast("int")
    both = _permute(part(1) * 256 + part(2), part(3) * 256 + part(4), F.lit(65536), F.lit(65536), key, "ip")
    return let(both, lambda p: F.concat_ws(".", *(F.floor(p[h] / 256) if high else p[h] % 256
                                                  for h in ("left", "right") for high in (True, False))))


def _date(value: Column, key: str) -> Column:
    days = DAY_HALVES[0] * DAY_HALVES[1]

    def other_day(date: Column) -> Column:
        day = F.datediff(date, F.lit(FIRST_DAY).cast("date"))
        both = _permute(F.floor(day / DAY_HALVES[1]), day % DAY_HALVES[1], *map(F.lit, DAY_HALVES), key, "date")
        moved = let(both, lambda p: F.date_add(F.lit(FIRST_DAY).cast("date"),
                                               (p["left"] * DAY_HALVES[1] + p["right"]).cast("int")))
        return F.when(day.between(0, days - 1), moved)

    def keep_month_first(date: Column) -> Column:
        """Another day after the 12th, so that the result can't be read as day first, like the original.

        The permutation is applied until it gives one, which keeps different dates different.
        """
        return F.aggregate(F.sequence(F.lit(1), F.lit(100)), other_day(date),
                           lambda day, _: F.when(F.dayofmonth(day) > 12, day).otherwise(let(day, other_day)))

    out = value
    for shape, layout in ((r"\.", "dd.MM.yyyy"), ("/", "MM/dd/yyyy"), ("/", "dd/MM/yyyy"), ("^[0-9]{4}-", "yyyy-MM-dd")):
        date = F.try_to_timestamp(value, F.lit(layout)).cast("date")
        moved = F.date_format(let(date, keep_month_first if layout.startswith("MM") else other_day), layout)
        out = F.when(value.rlike(shape) & date.isNotNull(), F.coalesce(moved, value)).otherwise(out)
    return out


def _pseudonym(key: str) -> Callable[[Column], Column]:
    whole = lambda pattern: f"^(?:{pattern})$"

    def rewrite(value: Column) -> Column:
        user = F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), F.lower(value)), 256), 1, 16)
        return (F.when(value.contains("@"), F.concat(F.lit("user-"), user, F.lit("@example.invalid")))
                .when(value.rlike(whole(CARD)), _card(value, key))
                .when(value.rlike(whole(IPV4)), _ip(value, key))
                .when(value.rlike(whole(DATE)), _date(value, key))
                .when(value.rlike(whole(SOCIAL_SECURITY)), _refill(value, _permute_digits(_only_digits(value), key, "social")))
                .otherwise(_phone(value, key)))

    return rewrite


def pseudonymize(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with the personal data in column ``text`` replaced.

    ``key`` selects the permutation: keep it secret and reuse it to link new
    data with old. All rows, their order of columns and every other column
    stay. Null texts stay null, texts without personal data stay as they are,
    and numbers that fail their check (cards) or lie outside the permuted
    range (dates) are not personal data and stay too.
    """
    column = docs[text]
    return docs.withColumn(text, F.when(column.rlike("[0-9@]"), rewrite_matches(column, PERSONAL, _pseudonym(key)))
                           .otherwise(column))
