"""Personal data replaced by format-preserving pseudonyms.

Phone numbers, national ids, card and account numbers, network addresses, mail
addresses, dates and access tokens are found by pattern, validated, and permuted
within their own format under a secret key: a date stays a date, a valid card
number stays valid, a phone number keeps its country. Equal values get equal
pseudonyms in all documents, and different values different ones, so records
stay linked. A day is linked across the ways to write it.

National phone numbers and ids are those of North America. An account number
that ends on a full group of four, with another number right after it, is read
as one with that number, fails its check and is left.

The permutation is a Feistel network over a value's symbols (digits, letters,
octets), each with its own modulus: in turn, one half is shifted by a keyed
hash of the other. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_HEX = "[0-9a-fA-F]"
#: In order of precedence where two could match at the same place. A domain has at most 127
#: labels; the matcher would run out of stack on thousands.
PATTERNS = {
    "mail": r"(?<![\w.+-])[\w+-][\w.+-]*@(?:[\w-]+\.){1,126}[A-Za-z]{2,}",
    "address": rf"(?<![\w.])(?:{_OCTET}\.){{3}}{_OCTET}(?![\w]|\.[0-9])",
    # a global or local IPv6 address, with all eight groups or with :: for some
    "address6": rf"(?<![\w:])(?:[23]{_HEX}{{3}}|[fF][c-eC-E]{_HEX}{{2}})(?:(?::{_HEX}{{1,4}}){{7}}|(?::{_HEX}{{1,4}}){{0,5}}::(?:{_HEX}{{1,4}}(?::{_HEX}{{1,4}}){{0,5}})?)(?![\w:])",
    "date": r"(?<![\w-])(?:19|20)[0-9]{2}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])(?![\w-])",
    "local_date": r"(?<![\w./-])(?:[0-3]?[0-9]/[0-3]?[0-9]/|[0-3]?[0-9]\.[0-3]?[0-9]\.|[0-3]?[0-9]-[0-3]?[0-9]-)(?:19|20)[0-9]{2}(?![\w/-])",
    "account": r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?:[0-9A-Z]{1,3}| [0-9]{1,3})?(?!\w)",
    "card": r"(?<![\w-])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})(?![\w-])",
    "national_id": r"(?<![\w-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])",
    "phone": r"(?<![\w+])\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[ .-]?[0-9]{2,4}){2,4}(?!\w)",
    "national_phone": r"(?<![\w+.-])(?:\([2-9][0-9]{2}\) ?[0-9]{3}[ .-]?|[2-9][0-9]{2}(?:[ .-][0-9]{3}[ .-]|[2-9][0-9]{2}))[0-9]{4}(?![\w-])",
    "token": r"(?<!\w)[0-9a-fA-F]{32,64}(?!\w)",
}
_ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())

#: The countries' dialling codes: one or two digits for these, three for all others.
_COUNTRY = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"

#: Days that dates are permuted among, 1900 to 2099: 73049 = 17 x 4297.
_FIRST_DAY, _DAYS = "1900-01-01", (17, 4297)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _symbol(value: Column, modulus: Column | int) -> Column:
    return F.struct(value.cast("long").alias("v"), (F.lit(modulus) if isinstance(modulus, int) else modulus).cast("long").alias("m"))


def feistel(symbols: Column, key: Column) -> Column:
    """Permute an array of (v, m), 0 <= v < m, among all arrays with the same moduli; returns the new v's."""
    half = F.greatest(F.lit(1), (F.size(symbols) / 2).cast("int"))
    start = F.struct(F.slice(symbols, F.lit(1), half).alias("a"), F.slice(symbols, half + 1, F.size(symbols)).alias("b"))

    def turn(state: Column, number: Column) -> Column:
        other = F.array_join(F.transform(state["b"], lambda s: s["v"].cast("string")), ",")

        def shifted(symbol: Column, place: Column) -> Column:
            digest = F.sha2(F.concat_ws("|", key, number.cast("string"), place.cast("string"), other), 256)
            return _symbol((symbol["v"] + F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")) % symbol["m"], symbol["m"])

        return F.struct(state["b"].alias("a"), F.transform(state["a"], shifted).alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn,
                       lambda s: F.transform(F.concat(s["a"], s["b"]), lambda x: x["v"]))


def _characters(value: Column, key: Column, hexadecimal: bool = False) -> Column:
    """Permute digits among digits and letters among letters of their case; leave the rest."""
    letters = 6 if hexadecimal else 26
    characters = F.split(value, "")
    code = lambda c: F.ascii(c)
    kind = lambda c: (F.when(code(c).between(48, 57), F.lit(48)).when(code(c).between(97, 96 + letters), F.lit(97))
                      .when(code(c).between(65, 64 + letters), F.lit(65)).otherwise(F.lit(0)))
    live = F.filter(characters, lambda c: kind(c) > 0)
    new = feistel(F.transform(live, lambda c: _symbol(code(c) - kind(c), F.when(kind(c) == 48, 10).otherwise(letters))), key)

    def put(state: Column, c: Column) -> Column:
        changed = F.char((F.element_at(state["new"], state["n"] + 1) + kind(c)).cast("long"))
        return F.struct(F.concat(state["text"], F.when(kind(c) > 0, changed).otherwise(c)).alias("text"),
                        (state["n"] + F.when(kind(c) > 0, 1).otherwise(0)).cast("int").alias("n"), state["new"].alias("new"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("n"), F.concat(new, F.array(F.lit(0).cast("long"))).alias("new"))
    return F.aggregate(characters, start, put, lambda s: s["text"])


def _luhn_sum(digits: Column) -> Column:
    """Luhn sum modulo 10 of a string of digits, the last one being the check digit."""
    def worth(c: Column, i: Column) -> Column:
        twice = c.cast("int") * 2
        return F.when(i % 2 == 0, c.cast("int")).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), worth), F.lit(0), lambda a, b: a + b) % 10


def _account_remainder(value: Column) -> Column:
    """An account number modulo 97, letters counting 10 to 35; its first four characters are read last."""
    plain = F.replace(value, F.lit(" "))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))
    worth = lambda c: F.when(F.ascii(c) < 58, F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    return F.aggregate(F.split(turned, ""), F.lit(0), lambda a, c: (a * F.when(F.ascii(c) < 58, 10).otherwise(100) + worth(c)) % 97)


def _card(value: Column, key: Column) -> Column:
    """Permute all digits but the last, which then makes the Luhn sum right."""
    digits = lambda v: F.regexp_replace(v, "[ -]", "")
    check = lambda body: F.pmod(-_luhn_sum(F.concat(digits(body), F.lit("0"))), F.lit(10))
    return _once(_characters(F.substring(value, F.lit(1), F.length(value) - 1), key), lambda body: F.concat(body, check(body).cast("string")))


def _address(value: Column, key: Column) -> Column:
    return F.array_join(F.transform(feistel(F.transform(F.split(value, r"\."), lambda o: _symbol(o, 256)), key), lambda v: v.cast("string")), ".")


def _account(value: Column, key: Column) -> Column:
    """Permute all but the country, then make the two check digits right."""
    country = F.substring(value, 1, 2)
    check = lambda rest: F.lpad((98 - _account_remainder(F.concat(country, F.lit("00"), rest))).cast("string"), 2, "0")
    return _once(_characters(F.substr(value, F.lit(5)), key), lambda rest: F.concat(country, check(rest), rest))


def _national_id(value: Column, key: Column) -> Column:
    """Permuted among the ids in use: areas 001 to 899 without 666, no part all zeros."""
    area, group, serial = (F.split(value, "-")[i].cast("int") for i in range(3))
    new = feistel(F.array(_symbol(area - F.when(area > 666, 2).otherwise(1), 898), _symbol(group - 1, 99), _symbol(serial - 1, 9999)), key)
    return _once(new, lambda n: F.format_string("%03d-%02d-%04d", n[0] + F.when(n[0] >= 665, 2).otherwise(1), n[1] + 1, n[2] + 1))


def _national_phone(value: Column, key: Column) -> Column:
    """Permute the digits; an area or exchange that starts with 2 to 9 still does, and 0 or 1 stays one of them."""
    digits = F.split(F.regexp_replace(value, "[^0-9]", ""), "")
    low = lambda c, i: F.when(i.isin(0, 3) & (c.cast("int") > 1), 2).otherwise(0)
    many = lambda c, i: F.when(~i.isin(0, 3), 10).when(c.cast("int") > 1, 8).otherwise(2)
    new = feistel(F.transform(digits, lambda c, i: _symbol(c.cast("int") - low(c, i), many(c, i))), key)
    shifted = F.zip_with(new, F.transform(digits, low), lambda v, n: (v + n).cast("string"))
    return F.array_join(F.zip_with(F.split(value, "[0-9]", -1), shifted, lambda gap, d: F.concat(gap, F.coalesce(d, F.lit("")))), "")


def _other_day(day: Column, key: Column) -> Column:
    """Permute days counted from 1900-01-01 among those up to 2099."""
    new = _once(day, lambda d: feistel(F.array(_symbol(F.floor(d / _DAYS[1]), _DAYS[0]), _symbol(d % _DAYS[1], _DAYS[1])), key))
    return _once(new, lambda n: (n[0] * _DAYS[1] + n[1]).cast("int"))


def _day_number(day: Column) -> Column:
    return F.datediff(day, F.lit(_FIRST_DAY).cast("date"))


def _day(number: Column) -> Column:
    return F.date_add(F.lit(_FIRST_DAY).cast("date"), number)


def _date(value: Column, key: Column) -> Column:
    """Another day of 1900 to 2099."""
    return F.date_format(_day(_other_day(_day_number(F.try_to_date(value, "yyyy-MM-dd")), key)), "yyyy-MM-dd")


def _month_first(value: Column) -> Column:
    """Dates with dots start with the day; others with the month, unless that is above 12."""
    return ~F.contains(value, F.lit(".")) & (F.regexp_extract(value, "^[0-9]+", 0).cast("int") <= 12)


def _local_day(value: Column) -> Column:
    plain = F.translate(value, ".-", "//")
    return F.when(_month_first(value), F.try_to_date(plain, "M/d/yyyy")).otherwise(F.try_to_date(plain, "d/M/yyyy"))


def _local_date(value: Column, key: Column) -> Column:
    """The same other day as for a date written yyyy-mm-dd, in the order and with the signs of this one.

    Where only a day above 12 tells that it comes first, the permutation is
    repeated until it gives such a day again, so that the result reads the same way.
    """
    ambiguous = F.contains(value, F.lit(".")) | _month_first(value)
    ready = lambda n: ambiguous | (F.dayofmonth(_day(n)) > 12)
    new = F.aggregate(F.sequence(F.lit(1), F.lit(64)), _other_day(_day_number(_local_day(value)), key), lambda n, _: F.when(ready(n), n).otherwise(_other_day(n, key)))
    text = F.date_format(_day(new), "MM/dd/yyyy")
    turned = F.when(_month_first(value), text).otherwise(F.regexp_replace(text, "^(..)/(..)", "$2/$1"))
    short = F.when(value.rlike(r"^[0-9][./-]|[./-][0-9][./-]"), F.regexp_replace(turned, r"\b0", "")).otherwise(turned)
    return F.replace(short, F.lit("/"), F.regexp_extract(value, "[./-]", 0))


def _after(value: Column, start: str, new: Column) -> Column:
    """The part of a value that a pattern finds, then a new rest."""
    return F.concat(F.regexp_extract(value, start, 0), new)


def kind_of(value: Column) -> Column:
    """Which of PATTERNS a found value is; null if its check digits are wrong or its day doesn't exist."""
    checks = {"card": _luhn_sum(F.regexp_replace(value, "[ -]", "")) == 0, "account": _account_remainder(value) == 1,
              "date": F.try_to_date(value, "yyyy-MM-dd").isNotNull(), "local_date": _local_day(value).isNotNull()}
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(value.rlike(f"^(?:{pattern})$"), F.when(checks.get(name, F.lit(True)), F.lit(name))).otherwise(kind)
    return kind


def pseudonym(value: Column, kind: Column, key: Column) -> Column:
    """The pseudonym of a value of that kind. A mail address keeps its domain, a phone number its country."""
    rest = lambda start: F.regexp_replace(value, start, "")
    return (F.when(kind == "mail", F.concat(_characters(F.substring_index(value, "@", 1), key), F.lit("@"), F.substring_index(value, "@", -1)))
            .when(kind == "address", _address(value, key)).when(kind == "date", _date(value, key)).when(kind == "card", _card(value, key))
            .when(kind == "address6", _after(value, "^[^:]+", _characters(rest("^[^:]+"), key, hexadecimal=True)))
            .when(kind == "local_date", _local_date(value, key)).when(kind == "account", _account(value, key))
            .when(kind == "national_id", _national_id(value, key)).when(kind == "national_phone", _national_phone(value, key))
            .when(kind == "phone", _after(value, _COUNTRY, _characters(rest(_COUNTRY), key)))
            .when(kind == "token", _characters(value, key, hexadecimal=True)).otherwise(value))


def pseudonymised(documents: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace personal data in a text column and add ``personal``, how many values were replaced.

    All other columns stay; a column ``personal`` is replaced. Null stays null,
    and texts of any length are searched to their end. Whoever has the key can
    tell which pseudonym a value gets, so keep it apart from the data. It is
    handed over as data, so plans and event logs don't show it.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    secret = documents.sparkSession.createDataFrame(pa.table({"key": [key]})).scalar()
    value = F.col(text)
    # a text without digits or @ has nothing to find
    found = F.when(value.rlike("[0-9@]"), F.regexp_extract_all(value, F.lit(f"({_ANY})"), F.lit(1)))
    values = F.transform(found, lambda v: F.struct(v.alias("value"), kind_of(v).alias("kind")))
    # Spark takes no subquery inside transform, so the key is a field beside the values
    rows = documents.withColumn("personal", F.struct(values.alias("found"), secret.alias("key")))
    values = F.col("personal.found")
    names = F.transform(values, lambda v: pseudonym(v["value"], v["kind"], F.col("personal.key")))
    joined = F.array_join(F.zip_with(F.split(value, _ANY, -1), names, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    count = F.size(F.filter(values, lambda v: v["kind"].isNotNull()))
    return rows.withColumns({text: F.when(count > 0, joined).otherwise(value), "personal": F.greatest(F.lit(0), F.coalesce(count, F.lit(0)))})
