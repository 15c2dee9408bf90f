"""Format-preserving pseudonyms for personal data in texts, as DataFrame expressions only.

Each value found is validated (card numbers by their check digit, dates by the
calendar, addresses by their range) and then permuted within its own format by a
keyed Feistel network: the value is split in two halves, and each half in turn is
shifted by a keyed digest of the other. That is a bijection, so equal values stay
equal in all documents and different ones stay different, but without the key
nobody can tell which value was meant.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROUNDS = 6

#: The days after the 12th among the 1461 days of four years; written month first, only these can't be read day first.
_LATE = ",".join(str(k) for k in range(1461) if (date(1901, 1, 1) + timedelta(k)).day > 12)
_N_LATE = _LATE.count(",") + 1

#: What each kind of value looks like. None may begin or end inside a longer number or word.
PATTERNS = {
    "email": r"(?<![\w.%+-])[A-Za-z0-9][A-Za-z0-9._%+-]*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "secret": r"\bAKIA[A-Z0-9]{16}\b|\bBearer [\w.~+/=-]{16,}+|\bpassword=\S++|\b(?:token|api_key|secret) = \"[^\"\s]++|\b(?i:token|api_key|secret|password) ?= ?\"?[^\"\s]{8,}+",
    "card": r"(?<!\d)(?<!\d[.-])\d(?:[ -]?\d){12,18}(?!-?\d)",
    "phone": r"(?<!\w)\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\d)|(?<![\d(])(?:1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)|(?<!\w)\+[2-9]\d{0,2}(?:[ .-]?\d{2,4}){2,5}(?!\d)",
    "person_number": r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])",
    "address": r"(?<!\d)(?<!\d\.)(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "date": r"(?<![\d-])(?:19|20)\d\d-[01]\d-[0-3]\d(?![\d-])|(?<![\d./])[0-3]?\d(?:\.[01]?\d\.|/[0-3]?\d/)(?:19|20)\d\d(?![./]?\d)",
}

#: What a secret's match begins with and keeps.
_NAMED = r"^(?:AKIA|Bearer |(?i:token|api_key|secret|password) ?= ?\"?)"

#: Found in every text that holds a match of ``PATTERNS``, and quicker to look for.
_HINT = r"\d[ .-]?\d|@|AKIA|Bearer |(?i:token|api_key|secret|password) ?="


def _digest(key: str, *parts: Column) -> Column:
    """60 keyed pseudorandom bits for the given values."""
    text = F.concat_ws("|", F.lit(key), *(p.cast("string") for p in parts))
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("bigint")


def permute_pair(key: str, kind: str, a: Column, b: Column, a_size: Column | int, b_size: Column | int) -> Column:
    """A keyed permutation of the pairs with ``0 <= a < a_size`` and ``0 <= b < b_size``, as a struct of both."""
    a_size, b_size = (F.lit(s).cast("bigint") if isinstance(s, int) else s for s in (a_size, b_size))

    def one(state: Column, k: Column) -> Column:
        even = k % 2 == 0
        return F.struct(
            F.when(even, F.pmod(state["a"] + F.pmod(_digest(key, F.lit(kind), k, state["b"]), a_size), a_size)).otherwise(state["a"]).alias("a"),
            F.when(even, state["b"]).otherwise(F.pmod(state["b"] + F.pmod(_digest(key, F.lit(kind), k, state["a"]), b_size), b_size)).alias("b"),
        )

    start = F.struct(a.cast("bigint").alias("a"), b.cast("bigint").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(_ROUNDS - 1)), start, one)


def _padded(number: Column, width: Column) -> Column:
    return F.lpad(number.cast("string"), width, F.lit("0"))


def permute_digits(key: str, kind: str, digits: Column) -> Column:
    """A keyed permutation of the digit strings of each length from 2 to 34."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    left, right = F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest)
    size = [F.pow(F.lit(10.0), n).cast("bigint") for n in (half, rest)]
    moved = permute_pair(key, kind, left, right, *size)
    return F.transform(F.array(moved), lambda m: F.concat(_padded(m["a"], half), _padded(m["b"], rest)))[0]


def _letters(key: str, text: Column, other: Column, k: Column) -> Column:
    """``text`` with every letter and digit shifted within its kind by a digest of ``other``."""
    def shift(c: Column, i: Column, other: Column) -> Column:
        by = _digest(key, k, i, other)
        code = F.ascii(c)
        moved = [
            F.when(c.rlike(f"[{first}-{last}]"), F.char(ord(first) + F.pmod(code - ord(first) + by, F.lit(ord(last) - ord(first) + 1))))
            for first, last in (("a", "f"), ("g", "z"), ("A", "Z"), ("0", "9"))
        ]
        return F.coalesce(*moved, c)

    # A long text is digested once, not again for each character.
    brief = F.when(F.length(other) > 64, F.sha2(other, 256)).otherwise(other)
    return F.transform(F.array(brief), lambda o: F.array_join(F.transform(F.split(text, ""), lambda c, i: shift(c, i, o)), ""))[0]


def permute_letters(key: str, text: Column) -> Column:
    """A keyed permutation of texts that keeps the kind of each character (a-f and g-z apart, so hex stays hex)."""
    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substring(text, F.lit(1), half).alias("a"), F.substring(text, half + 1, F.length(text)).alias("b"))

    def one(state: Column, k: Column) -> Column:
        even = k % 2 == 0
        return F.struct(
            F.when(even, _letters(key, state["a"], state["b"], k)).otherwise(state["a"]).alias("a"),
            F.when(even, state["b"]).otherwise(_letters(key, state["b"], state["a"], k)).alias("b"),
        )

    moved = F.aggregate(F.sequence(F.lit(0), F.lit(3)), start, one)
    return F.transform(F.array(moved), lambda m: F.concat(m["a"], m["b"]))[0]


def _in_format(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced by the given ones, in order."""
    def put(state: Column, c: Column) -> Column:
        digit = c.rlike("[0-9]")
        return F.struct(
            F.concat(state["text"], F.when(digit, F.substring(digits, state["at"], F.lit(1))).otherwise(c)).alias("text"),
            (state["at"] + digit.cast("int")).alias("at"),
        )

    return F.aggregate(F.split(value, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("at")), put, lambda s: s["text"])


def _checks(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _card(key: str, value: Column) -> Column:
    """Another number of the same length and first digit, with a right check digit; unchanged if its own is wrong."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    middle = permute_digits(key, "card", F.substring(digits, F.lit(2), F.length(digits) - 2))
    body = F.concat(F.substring(digits, 1, 1), middle)
    tried = F.transform(F.sequence(F.lit(0), F.lit(9)), lambda c: F.concat(body, c.cast("string")))
    return F.when(_checks(digits), _in_format(value, F.filter(tried, _checks)[0])).otherwise(value)


def _phone(key: str, value: Column) -> Column:
    """Another number with the same country code.

    In North America, area and exchange each begin with 2 to 9 if they did before, and with 0 or 1 if not.
    """
    digits = F.regexp_replace(value, "[^0-9]", "")
    own = F.right(digits, F.lit(10))
    area, exchange = (F.substring(own, at, 3).cast("bigint") for at in (1, 4))
    (area_least, area_size), (least, size) = (
        (F.when(part < 200, 0).otherwise(200), F.when(part < 200, 200).otherwise(800).cast("bigint")) for part in (area, exchange)
    )
    moved = permute_pair(key, "phone", (area - area_least) * size + exchange - least, F.substring(own, 7, 4), area_size * size, 10_000)
    national = F.transform(
        F.array(moved),
        lambda m: F.concat(_padded(F.floor(m["a"] / size) + area_least, F.lit(3)), _padded(m["a"] % size + least, F.lit(3)), _padded(m["b"], F.lit(4))),
    )[0]
    country = F.substring(digits, F.lit(1), F.length(digits) - 10)
    abroad = F.concat(F.substring(digits, 1, 2), permute_digits(key, "phone", F.substring(digits, F.lit(3), F.length(digits) - 2)))
    return _in_format(value, F.when(value.rlike(r"^\+[2-9]"), abroad).otherwise(F.concat(country, national)))


def _address(key: str, value: Column) -> Column:
    part = F.split(value, r"\.")
    moved = permute_pair(key, "address", part[0].cast("int") * 256 + part[1].cast("int"), part[2].cast("int") * 256 + part[3].cast("int"), 65_536, 65_536)
    return F.transform(F.array(moved), lambda m: F.concat_ws(".", F.floor(m["a"] / 256), m["a"] % 256, F.floor(m["b"] / 256), m["b"] % 256))[0]


def _date(key: str, value: Column) -> Column:
    """Another day from 1901 to 2096, written the same way; unchanged if there is no such day.

    With slashes, the day comes first unless only the month can. Days written month
    first are permuted among themselves, so no two values get the same pseudonym.
    """
    iso = value.rlike("^[0-9]{4}-")
    part = F.split(value, "[./-]")
    first, second = (F.lpad(part[k], 2, "0") for k in (0, 1))
    start, late = F.lit("1901-01-01").cast("date"), F.split(F.lit(_LATE), ",")
    day = F.coalesce(F.try_to_date(value, "yyyy-MM-dd"), F.try_to_date(F.concat_ws("-", part[2], second, first), "yyyy-MM-dd"))
    month_first = F.when(value.contains("/"), F.try_to_date(F.concat_ws("-", part[2], first, second), "yyyy-MM-dd"))
    since, since_late = F.datediff(day, start), F.datediff(month_first, start)  # 49 spans of four years, each of 1461 days
    moved = permute_pair(key, "date", F.floor(since / 1461), since % 1461, 49, 1461)
    other = F.transform(F.array(moved), lambda m: F.date_add(start, (m["a"] * 1461 + m["b"]).cast("int")))[0]
    moved_late = permute_pair(key, "date", F.floor(since_late / 1461), F.array_position(late, (since_late % 1461).cast("string")) - 1, 49, _N_LATE)
    other_late = F.transform(F.array(moved_late), lambda m: F.date_add(start, (m["a"] * 1461 + F.get(late, m["b"].cast("int")).cast("int")).cast("int")))[0]
    written = F.when(iso, F.date_format(other, "yyyy-MM-dd")).when(value.contains("/"), F.date_format(other, "dd/MM/yyyy")).otherwise(F.date_format(other, "dd.MM.yyyy"))
    last = 49 * 1461 - 1
    return (
        F.when(since.between(0, last), written)
        .when(day.isNull() & since_late.between(0, last), F.date_format(other_late, "MM/dd/yyyy"))
        .otherwise(value)
    )


def pseudonym(key: str, value: Column) -> Column:
    """The pseudonym of one value found by ``PATTERNS``."""
    is_a = {kind: value.rlike(f"^(?:{pattern})$") for kind, pattern in PATTERNS.items() if kind not in ("secret", "card")}
    return (
        F.when(value.rlike(_NAMED), F.concat(F.regexp_extract(value, _NAMED, 0), permute_letters(key, F.regexp_replace(value, _NAMED, ""))))
        .when(is_a["email"], F.concat(permute_letters(key, F.substring_index(value, "@", 1)), F.lit("@"), F.substring_index(value, "@", -1)))
        .when(is_a["address"], _address(key, value))
        .when(is_a["date"], _date(key, value))
        .when(is_a["person_number"], _in_format(value, F.concat(F.substring(value, 1, 1), permute_digits(key, "person", F.substring(F.regexp_replace(value, "-", ""), 2, 8)))))
        .when(is_a["phone"], _phone(key, value))
        .when(value.rlike("^[0-9][0-9 -]{11,36}[0-9]$"), _card(key, value))
        .otherwise(permute_letters(key, value))
    )


def pseudonymise(docs: DataFrame, key: str, column: str = "text", count: str | None = "n_private") -> DataFrame:
    """``docs`` with the personal data in ``column`` replaced by pseudonyms, and their number as ``count`` if named.

    Whoever holds ``key`` can link texts but not read values from it; keep it secret
    and the same for all tables that are to stay linked. All else in a text stays as
    it is. A null text stays null and counts 0.
    """
    pattern = "|".join(PATTERNS.values())
    text = F.col(column)
    found = F.when(text.rlike(_HINT), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(F.array().cast("array<string>"))
    marked = docs.withColumn("__found", found).withColumn("__new", F.transform("__found", lambda v: pseudonym(key, v)))
    glued = F.array_join(F.zip_with(F.split(text, pattern, -1), "__new", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = marked.withColumn(column, F.when(F.size("__found") > 0, glued).otherwise(text))
    if count:
        replaced = F.filter(F.zip_with("__found", "__new", lambda a, b: a != b), lambda differs: differs)
        changed = changed.withColumn(count, F.greatest(F.size(replaced), F.lit(0)))
    return changed.select(*docs.columns, *([count] if count else []))
