"""Format-preserving pseudonyms for personal data, by keyed Feistel permutations.

E-mail addresses, phone numbers, payment cards, bank accounts (IBAN), social security numbers, IP addresses and
dates are found, validated and replaced by another value of the same format.  A Feistel network splits a value in two halves and adds to each in
turn a keyed digest of the other.  That is a permutation of all values of the format: equal values stay
equal in every document, different ones stay different, and only the key leads back.

All of it is made of DataFrame functions, and no rows move.  The key is part of the query plan: keep it
out of shared plans and event logs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 10

#: Kinds of personal data and how they are written, in the order in which they are tried.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}(?![A-Za-z0-9-])",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\w|\.\d)",
    # Eight groups, or fewer around one "::"; that form needs a digit, which sets it apart from names such as a::b.
    "ip6": r"(?<![\w:.])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
    r"|(?=[A-Fa-f:]*\d)(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6})?::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6})?)(?![\w:])",
    "iban": r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4})(?: ?(?=[A-Z]{0,3}\d)[A-Z0-9]{4}){1,6}(?: ?(?=[A-Z]{0,2}\d)[A-Z0-9]{1,3})?(?!\w)",
    "ssn": r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])",
    # A day may be followed by a time, as in 2024-02-29T10:00.
    "date": r"(?<![\w-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?:(?![\w-])|(?=T\d\d:))"
    r"|(?<![\w.])(?:0[1-9]|[12]\d|3[01])\.(?:0[1-9]|1[0-2])\.(?:19|20)\d\d(?!\w)"
    r"|(?<![\w/])(?:(?:0[1-9]|1[0-2])/(?:0[1-9]|[12]\d|3[01])|(?:1[3-9]|2\d|3[01])/(?:0[1-9]|1[0-2]))/(?:19|20)\d\d(?![\w/])",
    "card": r"(?<![\w+])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\w)",
    # North American numbers, with any area code after +1 or in brackets; then those of all countries, without and with brackets.
    "phone": r"(?<![\w+])(?:(?:\+1[ .-]?\d{3}[ .-]|(?:\+1[ .-]?)?\(\d{3}\) ?)\d{3}|[2-9]\d\d[ .-][2-9]\d\d)[ .-]\d{4}(?!\w)"
    r"|(?<![\w+])\+(?:[17][ -]?\d|[1-9]\d)(?:[ -]?\d){6,13}(?!\w)"
    r"|(?<![\w+])\+[1-9]\d{0,2}[ -]?\(\d{1,5}\)(?:[ -]?\d){4,12}(?!\w)",
}
_DATE_FORMATS = {"-": "yyyy-MM-dd", ".": "dd.MM.yyyy", "/": "MM/dd/yyyy"}
#: Days from 1900-01-01 to 2099-12-31, 17 * 4297.
_FIRST_DAY, _DAYS = "1900-01-01", (17, 4297)
#: Moves within which a day from 13 on is reached: 61 % of all days are such days, so that 100 moves never fall short.
_MOVES = 100


def _digest(key: str, tweak: str, turn: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(tweak), turn, half, F.lit(key)), 256)


def _turns(start: Column, step: Callable[[Column, Column], Column]) -> Column:
    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, step)


def permuted(high: Column, low: Column, sizes: tuple[Column | int, Column | int], key: str, tweak: str) -> Column:
    """A struct (``a``, ``b``) for the number (``high``, ``low``), which count up to ``sizes``, permuted by ``key``."""
    size_a, size_b = (x if isinstance(x, Column) else F.lit(x) for x in sizes)

    def add(turn: Column, other: Column) -> Column:
        return F.conv(F.substring(_digest(key, tweak, turn, other.cast("string")), 1, 14), 16, 10).cast("long")

    def step(x: Column, turn: Column) -> Column:
        a = F.when(turn % 2 == 0, (x["a"] + add(turn, x["b"])) % size_a).otherwise(x["a"])
        b = F.when(turn % 2 == 1, (x["b"] + add(turn, x["a"])) % size_b).otherwise(x["b"])
        return F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))

    return _turns(F.struct(high.cast("long").alias("a"), low.cast("long").alias("b")), step)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _refill(shape: Column, filling: Column, marks: str = r"\D") -> Column:
    """``shape`` with its characters other than ``marks`` replaced in turn by those of ``filling``."""

    def character(c: Column, k: Column) -> Column:
        place = F.length(F.regexp_replace(F.substring(shape, F.lit(1), k + 1), marks, ""))
        return F.when(c.rlike(marks), c).otherwise(F.substring(filling, place, F.lit(1)))

    return F.array_join(F.transform(F.filter(F.split(shape, ""), lambda c: c != ""), character), "")


def _padded(number: Column, width: Column | int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _characters(text: Column, key: str, tweak: str, letters: int = 26) -> Column:
    """Another string of the same shape: digits, small and capital letters (the first ``letters`` of them) change within their kind."""

    def shifted(half: Column, other: Column, turn: Column) -> Column:
        def character(c: Column, k: Column) -> Column:
            add = F.conv(F.substring(_digest(key, tweak, turn, F.concat_ws(":", k, other)), 1, 8), 16, 10).cast("long")
            code = F.ascii(c)
            size = F.when(c.rlike("[0-9]"), 10).otherwise(letters)
            first = F.when(c.rlike("[0-9]"), 48).when(c.rlike("[a-z]"), 97).otherwise(65)
            return F.when(c.rlike("[A-Za-z0-9]"), F.char(first + (code - first + add) % size)).otherwise(c)

        return F.array_join(F.transform(F.filter(F.split(half, ""), lambda c: c != ""), character), "")

    def step(x: Column, turn: Column) -> Column:
        a = F.when(turn % 2 == 0, shifted(x["a"], x["b"], turn)).otherwise(x["a"])
        b = F.when(turn % 2 == 1, shifted(x["b"], x["a"], turn)).otherwise(x["b"])
        return F.struct(a.alias("a"), b.alias("b"))

    middle = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substring(text, F.lit(1), middle).alias("a"), F.substring(text, middle + 1, F.length(text)).alias("b"))
    return F.transform(F.array(_turns(start, step)), lambda x: F.concat(x["a"], x["b"]))[0]


def luhn_sum(digits: Column) -> Column:
    """The sum of a card number's digits, every second one from the right doubled and its digits added."""

    def value(c: Column, k: Column) -> Column:
        doubled = c.cast("int") * (1 + (F.length(digits) - k + 1) % 2)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.transform(F.split(digits, ""), value), F.lit(0), lambda total, x: total + x)


def _fixed_length(digits: Column, key: str, tweak: str) -> Column:
    """Another string of as many digits, 18 at most."""
    left = F.floor(F.length(digits) / 2).cast("int")
    right = F.length(digits) - left
    first = F.substring(digits, F.lit(1), left).cast("long")
    sizes = (F.pow(F.lit(10), left).cast("long"), F.pow(F.lit(10), right).cast("long"))
    moved = F.array(permuted(first, F.substring(digits, left + 1, right).cast("long"), sizes, key, tweak))
    return F.array_join(F.transform(moved, lambda x: F.concat(_padded(x["a"], left), _padded(x["b"], right))), "")


def card_pseudonym(card: Column, key: str) -> Column:
    """Another valid card number of the same first digit and spacing; unchanged if the check digit is wrong."""
    digits = _digits(card)
    body = F.concat(F.substring(digits, 1, 1), _fixed_length(F.substring(digits, F.lit(2), F.length(digits) - 2), key, "card"))
    checked = F.transform(F.array(body), lambda x: F.concat(x, ((10 - luhn_sum(F.concat(x, F.lit("0"))) % 10) % 10).cast("string")))
    return F.when(luhn_sum(digits) % 10 == 0, _refill(card, checked[0])).otherwise(card)


def phone_pseudonym(phone: Column, key: str) -> Column:
    """Another number of the same country, however it is written: in North America all digits change, else those after the first two.

    Area codes and exchanges from 200 on, which all valid ones are, stay from 200 on, and those below stay below.
    """
    digits = _digits(phone)
    country = F.when(F.length(digits) == 11, F.lit("1")).otherwise(F.lit(""))
    ten = F.substring(digits, F.length(digits) - 9, F.lit(10))
    area, exchange, line = (F.substring(ten, k, n).cast("int") for k, n in ((1, 3), (4, 3), (7, 4)))
    least_area, least_exchange = (F.when(x >= 200, 200).otherwise(0) for x in (area, exchange))
    sizes = tuple(F.when(x >= 200, 80_000).otherwise(20_000) for x in (area, exchange))
    moved = permuted((area - least_area) * 100 + F.floor(line / 100), (exchange - least_exchange) * 100 + line % 100, sizes, key, "phone")

    def joined(x: Column) -> Column:
        a, b = x["a"], x["b"]
        return F.concat(country, _padded(F.floor(a / 100) + least_area, 3), _padded(F.floor(b / 100) + least_exchange, 3), _padded(a % 100, 2), _padded(b % 100, 2))

    american = F.transform(F.array(moved), joined)[0]
    other = F.concat(F.substring(digits, 1, 2), _fixed_length(F.substring(digits, F.lit(3), F.length(digits) - 2), key, "phone"))
    return _refill(phone, F.when(~phone.startswith("+") | phone.startswith("+1") & (F.length(digits) == 11), american).otherwise(other))


def ip_pseudonym(address: Column, key: str) -> Column:
    """Another IPv4 address."""
    octets = F.split(address, r"\.").cast("array<int>")
    moved = permuted(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], (65_536, 65_536), key, "ip")

    def whole(x: Column) -> Column:
        return F.concat_ws(".", F.floor(x["a"] / 256), x["a"] % 256, F.floor(x["b"] / 256), x["b"] % 256)

    return F.transform(F.array(moved), whole)[0]


def ip6_pseudonym(address: Column, key: str) -> Column:
    """Another IPv6 address with groups of the same lengths, in small letters; the same address written at another length gets another one."""
    return _characters(F.lower(address), key, "ip6", letters=6)


def ssn_pseudonym(number: Column, key: str) -> Column:
    """Another social security number; parts that are never issued (area 000, 666 and from 900 on, group 00, serial 0000) do not come up."""
    area, group, serial = (F.substring(number, k, n).cast("int") for k, n in ((1, 3), (5, 2), (8, 4)))
    place = F.when(area > 666, area - 2).otherwise(area - 1)
    moved = F.array(permuted(place * 99 + group - 1, serial - 1, (898 * 99, 9_999), key, "ssn"))

    def joined(x: Column) -> Column:
        place = F.floor(x["a"] / 99)
        return F.concat_ws("-", _padded(F.when(place >= 665, place + 2).otherwise(place + 1), 3), _padded(x["a"] % 99 + 1, 2), _padded(x["b"] + 1, 4))

    return F.transform(moved, joined)[0]


def iban_remainder(text: Column) -> Column:
    """What an account number leaves when divided by 97, its letters counted from 10 (A) to 35 (Z)."""

    def add(total: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code >= 65, total * 100 + code - 55).otherwise(total * 10 + code - 48) % 97

    return F.aggregate(F.filter(F.split(text, ""), lambda c: c != ""), F.lit(0), add)


def iban_pseudonym(account: Column, key: str) -> Column:
    """Another account of the same country and spacing with right check digits.

    If the check digits are wrong it is no account; what follows its first group may still be a payment card.
    """
    whole = F.replace(account, F.lit(" "), F.lit(""))
    country, own = F.substring(whole, 1, 2), F.substring(whole, F.lit(5), F.length(whole))
    moved = F.transform(F.array(_characters(own, key, "iban")), lambda x: F.concat(country, _padded(98 - iban_remainder(F.concat(x, country, F.lit("00"))), 2), x))
    rest = F.substring(account, F.lit(6), F.length(account))
    card = F.when(rest.rlike(f"^(?:{PATTERNS['card']})$"), F.concat(F.substring(account, 1, 5), card_pseudonym(rest, key))).otherwise(account)
    return F.when(iban_remainder(F.concat(own, F.substring(whole, 1, 4))) == 1, _refill(account, moved[0], " ")).otherwise(card)


def date_pseudonym(date: Column, key: str) -> Column:
    """Another day from 1900 to 2099 in the same notation; unchanged if the calendar has no such day.

    A day gets the same pseudonym in every notation but one: where the day stands before the month, as only a day
    from 13 on shows, it is moved on until it is such a day again.
    """
    first = F.lit(_FIRST_DAY).cast("date")

    def moved(day: Column) -> Column:
        place = F.array(permuted(F.floor(day / _DAYS[1]), day % _DAYS[1], _DAYS, key, "date"))
        return F.transform(place, lambda x: (x["a"] * _DAYS[1] + x["b"]).cast("int"))[0]

    def written(notation: str, new: Callable[[Column], Column]) -> Column:
        day = F.array(F.datediff(F.try_to_date(date, notation), first))
        return F.transform(day, lambda x: F.date_format(F.date_add(first, new(x)), notation))[0]

    def moved_on(day: Column) -> Column:
        def again(x: Column, _: Column) -> Column:
            return F.when(F.dayofmonth(F.date_add(first, x)) > 12, x).otherwise(moved(x))

        return F.aggregate(F.sequence(F.lit(1), F.lit(_MOVES)), moved(day), again)

    result = date
    for mark, notation in _DATE_FORMATS.items():
        result = F.when(date.contains(mark), F.coalesce(written(notation, moved), date)).otherwise(result)
    return F.when(date.rlike(r"^(?:1[3-9]|[23]\d)/"), F.coalesce(written("dd/MM/yyyy", moved_on), date)).otherwise(result)


def email_pseudonym(address: Column, key: str) -> Column:
    """Another address: letters and digits change within their kind, marks and the last label stay."""
    body, ending = F.regexp_extract(address, r"^(.*)\.[A-Za-z]+$", 1), F.regexp_extract(address, r"\.[A-Za-z]+$", 0)
    return F.concat(_characters(body, key, "email"), ending)


_PSEUDONYMS = {
    "email": email_pseudonym, "ip": ip_pseudonym, "ip6": ip6_pseudonym, "iban": iban_pseudonym, "ssn": ssn_pseudonym,
    "date": date_pseudonym, "card": card_pseudonym, "phone": phone_pseudonym,
}


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """Replace the personal data in every text by pseudonyms.

    Reads ``doc_id`` and ``text``.  Returns one row per input row: ``doc_id``, ``text`` and ``n_replaced``, the number
    of values replaced.  NULL stays NULL with 0 replaced.  Numbers that fail their check (a card's check digit, a
    day the calendar lacks) are no personal data and stay as they are.
    """
    pattern = F.lit("|".join(f"(?:{p})" for p in PATTERNS.values()))

    def pseudonym(value: Column) -> Column:
        choice = None
        for kind, make in _PSEUDONYMS.items():
            test = value.rlike(f"^(?:{PATTERNS[kind]})$")
            choice = F.when(test, make(value, key)) if choice is None else choice.when(test, make(value, key))
        return choice.otherwise(value)

    found = documents.select("doc_id", "text", F.regexp_extract_all("text", pattern, F.lit(0)).alias("found"))
    found = found.withColumn("new", F.when(F.size("found") > 0, F.transform("found", pseudonym)))
    gaps = F.split("text", pattern, -1)
    turns = F.transform(F.arrays_zip(gaps.alias("gap"), F.col("new").alias("new")), lambda x: F.concat(x["gap"], F.coalesce(x["new"], F.lit(""))))
    changed = F.size(F.filter(F.arrays_zip("found", "new"), lambda x: x["found"] != x["new"]))
    has = F.col("new").isNotNull()
    return found.select("doc_id", F.when(has, F.array_join(turns, "")).otherwise(F.col("text")).alias("text"), F.when(has, changed).otherwise(0).cast("long").alias("n_replaced"))
