"""Replace personal data in texts with pseudonyms of the same format, in Spark expressions only.

Numbers and dates that pass their format's checks are permuted within the format by a keyed
Feistel network: a card number becomes another valid card number, a date another date.  As the
mapping is one to one and depends on the key alone, equal values get equal pseudonyms in all
documents.  Mail addresses and secret tokens have no such number behind them; they get a keyed
hash in their own form.

Keep the key secret, and use one key for all texts whose values must stay linked.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_GROUP = r"[0-9A-Fa-f]{1,4}"
_YEAR, _MONTH, _DAY = r"(?:1[89]|2[01])\d\d", r"(?:0?[1-9]|1[0-2])", r"(?:0?[1-9]|[12]\d|3[01])"
# Countries by the length of their account numbers (IBAN).
_ACCOUNTS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
# One pattern for each kind, tried in this order at every place of a text.
PATTERNS = {
    "mail": r"[\p{L}\p{M}\p{N}_%+][\p{L}\p{M}\p{N}._%+-]*+@[\p{L}\p{M}\p{N}-]++(?:\.[\p{L}\p{M}\p{N}-]++)+",
    "secret": r"(?<![0-9A-Za-z])(?=[a-fA-F]*\d)(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+)(?![0-9A-Za-z])",
    "account": r"(?<![0-9A-Za-z])(?:" + "|".join(
        rf"(?:{'|'.join(names.split())})\d\d(?: ?[0-9A-Z]){{{length - 4}}}" for length, names in _ACCOUNTS.items()) + ")(?![0-9A-Za-z])",
    "address6": rf"(?<![0-9A-Za-z:.])(?=[A-Fa-f:]*\d)(?:(?:{_GROUP}:){{7}}{_GROUP}|(?!(?:[0-9A-Fa-f]*:){{8}})"
                rf"(?:{_GROUP}(?::{_GROUP})*)?::(?:{_GROUP}(?::{_GROUP})*)?)(?![0-9A-Za-z:]|\.\d)",
    "address": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "date": rf"(?<![\d-]){_YEAR}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])|"
            rf"(?<![\d.]){_DAY}\.{_MONTH}\.{_YEAR}(?!\.?\d)|"
            rf"(?<![\d/])(?:{_MONTH}/{_DAY}|{_DAY}/{_MONTH})/{_YEAR}(?![\d/])",
    "phone": r"(?<!\d)\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\d)|"
             r"(?<!\d)\(\d{3}\) ?\d{3}-\d{4}(?!\d)|"
             r"(?<![\d.-])\d{3}(?:-\d{3}-|\.\d{3}\.| \d{3} )\d{4}(?![.-]?\d)",
    "social": r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\d-])",
    "card": r"(?<![\d-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![\d-])",
}
_ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
_FIRST_DAY, _DAYS = "1800-01-01", (189, 773)  # 400 years have 189 * 773 days, wherever they start


def _noise(key: str, tweak: Column, *values: Column) -> Column:
    """A keyed pseudo-random number from 0 to 2**60 - 1."""
    seen = F.concat_ws(":", F.lit(key), tweak, *(v.cast("string") for v in values))
    return F.conv(F.substring(F.sha2(seen.cast("binary"), 256), 1, 15), 16, 10).cast("long")


def permuted(x: Column, y: Column, a: Column, b: Column, key: str, tweak: Column, back: bool = False) -> Column:
    """Feistel permutation of the pairs of ``x`` below ``a`` and ``y`` below ``b``; ``back`` undoes it."""
    sign = -1 if back else 1

    def step(s: Column, n: Column) -> Column:
        turn = n % 2 == 0
        return F.struct(
            F.when(turn, F.pmod(s["x"] + sign * (_noise(key, tweak, n, s["y"]) % a), a)).otherwise(s["x"]).alias("x"),
            F.when(turn, s["y"]).otherwise(F.pmod(s["y"] + sign * (_noise(key, tweak, n, s["x"]) % b), b)).alias("y"))

    order = range(ROUNDS)[::sign]
    return F.aggregate(F.array(*map(F.lit, order)), F.struct(x.cast("long").alias("x"), y.cast("long").alias("y")), step)


def _permuted_digits(digits: Column, key: str, tweak: str, back: bool) -> Column:
    """Two or more digits permuted among all strings of as many digits."""
    n = F.length(digits)
    left = F.floor(n / 2).cast("int")
    size = F.struct(F.pow(F.lit(10), left).cast("long").alias("a"), F.pow(F.lit(10), n - left).cast("long").alias("b"))
    both = permuted(F.substring(digits, F.lit(1), left), F.substring(digits, left + 1, n), size["a"], size["b"],
                    key, F.concat(F.lit(tweak), n.cast("string")), back)
    return F.transform(F.array(both), lambda p: F.concat(
        F.lpad(p["x"].cast("string"), left, "0"), F.lpad(p["y"].cast("string"), n - left, "0")))[0]


def _luhn(digits: Column, doubled: int) -> Column:
    """Sum of the digits, every second one doubled; from the right, the first is doubled if ``doubled`` is 0."""
    def value(c: Column, i: Column) -> Column:
        d = c.cast("int")
        return F.when(i % 2 == doubled, F.floor(d * 2 / 10) + d * 2 % 10).otherwise(d).cast("int")

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda a, b: a + b)


def _in_format(original: Column, digits: Column) -> Column:
    """``digits`` put in the places of the digits of ``original``."""
    def char(at: Column) -> Column:
        own = F.substring(original, at, F.lit(1))
        nth = F.length(F.regexp_replace(F.substring(original, F.lit(1), at), r"\D", ""))
        return F.when(own.rlike(r"\d"), F.substring(digits, nth, F.lit(1))).otherwise(own)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(original)), char), "")


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _moved_date(found: Column, key: str, back: bool) -> Column:
    """A date permuted among all dates of 400 years, in the order and with the zeros of ``found``.

    Between slashes, the day may come first or second.  Where both readings are dates, so they are
    in the pseudonym; where only one is, the pseudonym has that one: the permutation is repeated
    until it fits, which keeps it one to one.
    """
    parts = F.split(found, "[-./]")
    iso, slashes = found.contains("-"), found.contains("/")
    day_first = found.contains(".") | slashes & (parts[0].cast("int") > 12)
    year = F.when(iso, parts[0]).otherwise(parts[2])
    month = F.when(iso | day_first, parts[1]).otherwise(parts[0])
    day = F.when(iso, parts[2]).when(day_first, parts[0]).otherwise(parts[1])
    first = F.lit(_FIRST_DAY).cast("date")
    number = F.datediff(F.try_to_timestamp(F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0")),
                                           F.lit("yyyy-MM-dd")).cast("date"), first)
    either = day.cast("int") <= 12
    a, b = map(F.lit, _DAYS)

    def fits(n: Column) -> Column:
        return ~slashes | ((F.dayofmonth(F.date_add(first, n)) <= 12) == either)

    def step(s: Column, _: Column) -> Column:
        return F.when(s["done"], s).otherwise(_once(_once(
            permuted(F.floor(s["n"] / _DAYS[1]), s["n"] % _DAYS[1], a, b, key, F.lit("date"), back),
            lambda p: (p["x"] * _DAYS[1] + p["y"]).cast("int")), lambda n: F.struct(n.alias("n"), fits(n).alias("done"))))

    # A repeat fits in two of five cases at least: that 300 in a row don't has a chance below 10**-60.
    new = F.aggregate(F.sequence(F.lit(1), F.when(slashes, 300).otherwise(1)), F.struct(number.alias("n"), F.lit(False).alias("done")), step)["n"]
    short = found.rlike(r"^\d[./]|[./]\d[./]")

    def written(date: Column) -> Column:
        def part(value: Column) -> Column:
            return F.when(short, value.cast("string")).otherwise(F.lpad(value.cast("string"), 2, "0"))

        own_day, own_month, own_year = part(F.dayofmonth(date)), part(F.month(date)), F.year(date).cast("string")
        return (F.when(iso, F.concat_ws("-", own_year, own_month, own_day))
                .when(found.contains("."), F.concat_ws(".", own_day, own_month, own_year))
                .when(day_first, F.concat_ws("/", own_day, own_month, own_year))
                .otherwise(F.concat_ws("/", own_month, own_day, own_year)))

    return F.when(number.isNotNull(), _once(F.date_add(first, new), written))


def _rest97(account: Column) -> Column:
    """The remainder by 97 of an account number read with letters as 10 to 35 and its first four characters last."""
    def add(rest: Column, c: Column) -> Column:
        return F.when(c.rlike(r"\d"), rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + F.ascii(c) - 55) % 97

    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))
    return F.aggregate(F.split(turned, ""), F.lit(0), add)


def _moved_account(found: Column, key: str, back: bool) -> Column:
    """An account number with its digits permuted and new check digits; null if its own are wrong."""
    own = F.regexp_replace(found, " ", "")
    country, rest = F.substring(found, 1, 2), F.substring(found, F.lit(5), F.length(found))
    moved = _in_format(rest, _permuted_digits(F.regexp_replace(rest, r"\D", ""), key, "account", back))
    return F.when((_rest97(own) == 1) & rest.rlike(r"\d.*\d"), _once(moved, lambda r: F.concat(country, F.lpad(
        (98 - _rest97(F.concat(country, F.lit("00"), F.regexp_replace(r, " ", "")))).cast("string"), 2, "0"), r)))


def _moved_address6(found: Column, key: str, back: bool) -> Column:
    """An IPv6 address, written in full, with its network permuted, and its interface within the network."""
    sides = F.split(found, "::", -1)
    left, right = (F.filter(F.split(F.coalesce(F.get(sides, F.lit(k)), F.lit("")), ":"), lambda g: g != "") for k in (0, 1))
    groups = F.concat(left, F.array_repeat(F.lit("0"), 8 - F.size(left) - F.size(right)), right)
    full = F.array_join(F.transform(groups, lambda g: F.lpad(F.lower(g), 4, "0")), "")
    half = F.lit(1 << 32)

    def moved(digits: Column, start: int, tweak: Column) -> Column:
        x, y = (F.conv(F.substring(digits, k, 8), 16, 10).cast("long") for k in (start, start + 8))
        return _once(permuted(x, y, half, half, key, tweak, back), lambda p: F.concat(
            *(F.lpad(F.lower(F.hex(p[k])), 8, "0") for k in ("x", "y"))))

    def both(digits: Column) -> Column:
        return _once(moved(digits, 1, F.lit("network")), lambda network: F.concat(network, moved(
            digits, 17, F.concat(F.lit("interface"), F.substring(digits, 1, 16) if back else network))))

    return F.regexp_replace(_once(full, both), "(.{4})(?=.)", "$1:")


def _own(pattern: str) -> str:
    return rf"^(?:{pattern})$"


def pseudonym(found: Column, key: str, back: bool = False) -> Column:
    """The pseudonym of one value that ``PATTERNS`` found; numbers that fail their check stay.

    ``back`` turns pseudonyms of numbers and dates into the values again.
    """
    digits = F.regexp_replace(found, r"\D", "")
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    new_body = _permuted_digits(body, key, "card", back)
    card = F.transform(F.array(new_body), lambda b: F.concat(b, ((10 - _luhn(b, 0) % 10) % 10).cast("string")))[0]

    parts = F.transform(F.split(found, r"\."), lambda x: x.try_cast("int"))
    half = F.lit(1 << 16)
    address = F.transform(F.array(permuted(parts[0] * 256 + parts[1], parts[2] * 256 + F.get(parts, F.lit(3)), half, half, key,
                                           F.lit("address"), back)),
                          lambda p: F.concat_ws(".", *(x.cast("string") for x in (
                              F.floor(p["x"] / 256), p["x"] % 256, F.floor(p["y"] / 256), p["y"] % 256))))[0]

    # Areas 1 to 899 but 666, then group 1 to 99 and serial 1 to 9999, each counted from 0.
    area = F.substring(digits, 1, 3).cast("int")
    rest = (F.substring(digits, 4, 2).cast("int") - 1) * 9999 + F.substring(digits, 6, 4).cast("int") - 1
    social = F.transform(F.array(permuted(area - F.when(area > 666, 2).otherwise(1), rest, F.lit(898), F.lit(99 * 9999),
                                          key, F.lit("social"), back)),
                         lambda p: F.concat_ws("-", F.lpad((p["x"] + F.when(p["x"] >= 665, 2).otherwise(1)).cast("string"), 3, "0"),
                                               F.lpad((F.floor(p["y"] / 9999) + 1).cast("string"), 2, "0"),
                                               F.lpad((p["y"] % 9999 + 1).cast("string"), 4, "0")))[0]

    country = F.length(F.regexp_replace(F.regexp_extract(found, r"^\+\d{1,3}(?=\D)", 0), r"\D", ""))
    phone = _in_format(found, F.concat(F.substring(digits, F.lit(1), country), _permuted_digits(
        F.substring(digits, country + 1, F.length(digits)), key, "phone", back)))

    hashed = F.sha2(F.concat_ws(":", F.lit(key), found).cast("binary"), 256)
    secret = F.substring(F.repeat(hashed, F.ceil(F.length(found) / 64).cast("int")), F.lit(1), F.length(found))
    return (F.when(found.contains("@"), F.concat(F.lit("u"), F.substring(hashed, 1, 16), F.lit("@mail.invalid")))
            .when(found.rlike(_own(PATTERNS["secret"])), F.when(found.rlike("[A-F]"), F.upper(secret)).otherwise(secret))
            .when(found.rlike(_own(PATTERNS["account"])), F.coalesce(_moved_account(found, key, back), found))
            .when(found.rlike(_own(PATTERNS["address6"])), _moved_address6(found, key, back))
            .when(found.rlike(_own(PATTERNS["address"])), address)
            .when(found.rlike(_own(PATTERNS["date"])), F.coalesce(_moved_date(found, key, back), found))
            .when(found.rlike(_own(PATTERNS["phone"])), phone)
            .when(found.rlike(_own(PATTERNS["social"])), social)
            .when(_luhn(digits, 1) % 10 == 0, _in_format(found, card))
            .otherwise(found))


def with_pseudonyms(documents: DataFrame, key: str, text: str = "text", count: str = "n_replaced") -> DataFrame:
    """The documents with personal data in ``text`` replaced, and how many values were.

    Handles mail addresses, secret tokens (32 or more hex digits), IPv4 and IPv6 addresses, dates
    in digits (1985-03-14, 14.03.1985, 03/14/1985 or 14/03/1985), telephone and social security
    numbers, and account (IBAN) and card numbers with right check digits.  Null texts stay null.  A column already called ``count`` is replaced.
    """
    value = F.col(text)
    found = F.regexp_extract_all(value, F.lit(_ANY), F.lit(0))
    pairs = F.transform(found, lambda v: F.struct(v.alias("old"), pseudonym(v, key).alias("new")))
    names = "_pseudonyms"
    likely = value.rlike("[0-9@]")  # all patterns need one of these
    joined = F.array_join(F.zip_with(F.split(value, _ANY, -1), F.col(names), lambda kept, p: F.concat(
        kept, F.coalesce(p["new"], F.lit("")))), "")
    return (documents.withColumn(names, F.when(likely, pairs))
            .withColumns({text: F.when(F.size(names) > 0, joined).otherwise(value),
                          count: F.coalesce(F.size(F.filter(names, lambda p: p["old"] != p["new"])), F.lit(0))})
            .withColumn(count, F.greatest(count, F.lit(0))).drop(names))


def pseudonymised_documents(spark, base_dir: str) -> DataFrame:
    """All documents with personal data replaced: ``doc_id, text, n_replaced``.

    The key comes from the session setting ``spark.feedwright.pseudonymKey``.  Whoever knows it can
    turn pseudonyms of numbers and dates back, so there is no default: without one this is an error.
    """
    key = spark.conf.get("spark.feedwright.pseudonymKey", None)
    if not key:
        raise ValueError("set spark.feedwright.pseudonymKey to a secret key")
    return with_pseudonyms(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"), key)
