"""Personal data: validated numbers, dates and addresses become format-preserving keyed pseudonyms.

A value found in a text is turned into a row of cells, one per digit or letter
that may change, each with the number of values it can take. A Feistel network
permutes the cells: in every round half of them are shifted by a keyed hash of
the other half, modulo each cell's size. The result has the same format, and
equal values get equal pseudonyms in every document as long as the key stays
the same, so records remain linked. The permutation is a bijection; different
values stay different.

Replaced: e-mail addresses (all but the top-level domain), IPv4 addresses with
four valid octets, payment card numbers that pass the Luhn check (first digit
kept, check digit recomputed), phone numbers of ten digits, international ones of
any grouping (country code kept), real calendar dates from 1900 to 2099
(`yyyy-MM-dd`, `dd/MM/yyyy`), access key IDs, and values given as password, token,
secret or api_key. What fails validation stays as it is. A NULL text stays NULL.

Other digits may stand next to a card number, such as its expiry date. So the
cards of a text are looked for first, at every place where one can start, and
those that pass the check become part of the pattern that cuts the text.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

ROUNDS = 8
EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[\w-]+(?:\.[\w-]+)*\.[A-Za-z]{2,}"
ACCESS_KEY = r"\bAKIA[0-9A-Z]{16}\b"
SECRET_NAME = r"\b(?i:password|token|secret|api_key) ?[=:] ?\"?"
SECRET = SECRET_NAME + r"[\w+/-]{8,}"
DATE = r"(?<![\w/-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4})(?![\w/-])"
IPV4 = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)"
# Card numbers as they are printed, unbroken, or as all digits of a run in any grouping.
CARD_START, CARD_END = r"(?<![\w+])(?<![A-Za-z_]-)", r"(?!\w|-\d*[A-Za-z_])"
CARDS = (r"\d{4}(?:[ -]\d{4}){3}", r"\d{4}[ -]\d{6}[ -]\d{4,5}", r"\d{13,19}", r"\d{4}(?:[ -]\d{4}){3}[ -]\d{1,3}",
         r"(?<!\d[ -])(?!00)\d(?:[ -]?\d){12,18}+(?![ -]?\d)")
# Country codes, and the lengths of the numbers after them where a country has only one.
COUNTRY = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
ABROAD = r"(?:\+|00(?=\d{1,3}[ .-]))"
TRUNK, DIGIT = r"(?:[ .-]?\(0\))?", r"(?:\)?[ .-]?\(?\d)"
INTERNATIONAL = (rf"(?<![\w+]){ABROAD}(?:(?:1|7|52|57|91){TRUNK}{DIGIT}{{10}}|(?:3[134]|41|48|51|56|351){TRUNK}{DIGIT}{{9}}"
                 rf"|{COUNTRY}{TRUNK}{DIGIT}{{6,12}})(?!\w)")
PHONE = r"(?<!\w)(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\w)"
FOUND = "|".join((ACCESS_KEY, SECRET, EMAIL, DATE, IPV4, INTERNATIONAL, PHONE))
# Days from 1900-01-01 to 2099-12-31 are DAY_CELLS[0] * DAY_CELLS[1].
FIRST_DAY, DAY_CELLS = "1900-01-01", (17, 4297)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is worked out once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def feistel(values: Column, sizes: Column, key: str) -> Column:
    """Permute `values` (array of bigint, each below its entry in `sizes`) with `key`."""
    def shifted(state: Column, step: Column) -> Column:
        others = F.array_join(F.transform(F.filter(state, lambda _, i: i % 2 != step % 2),
                                          lambda v: v.cast("string")), ",")
        digest = F.sha2(F.concat_ws("|", F.lit(key), step.cast("string"), F.size(state).cast("string"), others), 256)
        return _let(digest, lambda d: F.transform(state, lambda v, i: F.when(i % 2 != step % 2, v).otherwise(
            F.pmod(v + F.pmod(F.xxhash64(d, i), F.get(sizes, i)), F.get(sizes, i)))))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), values, shifted)


def _permute_characters(value: Column, start: Column, stop: Column, key: str) -> Column:
    """Permute the ASCII letters and digits from position `start` up to `stop`, each within its class.

    Classes are 0-1, 2-9, a-f, g-z and A-Z, so that hexadecimal values stay hexadecimal
    and area codes do not start with 0 or 1.
    """
    classes = (("0", "1"), ("2", "9"), ("a", "f"), ("g", "z"), ("A", "Z"))

    def cell(letter: Column, i: Column) -> Column:
        code = F.ascii(letter).cast("long")
        low, size = reduce(lambda rest, c: (
            F.when(letter.between(*c), F.lit(ord(c[0]))).otherwise(rest[0]),
            F.when(letter.between(*c), F.lit(ord(c[1]) - ord(c[0]) + 1)).otherwise(rest[1])), classes, (code, F.lit(1)))
        inside = (i >= start) & (i < stop)
        return F.struct(letter.alias("letter"), F.when(inside, low).otherwise(code).cast("long").alias("low"),
                        F.when(inside, size).otherwise(F.lit(1)).cast("long").alias("size"))

    def render(cells: Column) -> Column:
        values = F.transform(cells, lambda c: F.ascii(c["letter"]) - c["low"])
        moved = _let(F.transform(cells, lambda c: c["size"]), lambda sizes: feistel(values, sizes, key))
        return F.array_join(F.zip_with(cells, moved, lambda c, v: F.when(c["size"] == 1, c["letter"]).otherwise(
            F.char(v + c["low"]))), "")

    return _let(F.transform(F.split(value, ""), cell), render)


def _luhn_sum(digits: Column) -> Column:
    """Luhn sum of a digit string whose last digit is not doubled."""
    backwards = F.split(F.reverse(digits), "")
    return F.aggregate(F.transform(backwards, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.floor(d.cast("int") * 2 / 10).cast("int") + d.cast("int") * 2 % 10)), F.lit(0), lambda a, d: a + d)


def _card(value: Column, key: str) -> Column:
    size = F.length(value)

    def checked(payload: Column) -> Column:
        total = _luhn_sum(F.concat(F.regexp_replace(payload, r"\D", ""), F.lit("0")))
        return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))

    return _let(F.left(_permute_characters(value, F.lit(1), size - 1, key), size - 1), checked)


def _date(value: Column, day: Column, pattern: str, key: str) -> Column:
    small, large = DAY_CELLS
    number = F.datediff(day, F.lit(FIRST_DAY).cast("date")).cast("long")
    moved = feistel(F.array(F.floor(number / large), number % large), F.array(F.lit(small), F.lit(large)), key)
    new = _let(moved, lambda m: F.date_add(F.lit(FIRST_DAY).cast("date"), (m[0] * large + m[1]).cast("int")))
    return F.when(day.between(F.lit(FIRST_DAY), F.lit("2099-12-31")), F.date_format(new, pattern)).otherwise(value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that FOUND matched; the value itself if it isn't valid."""
    digits = F.regexp_replace(value, r"\D", "")
    is_a = lambda pattern: value.rlike(f"^(?:{pattern})$")
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("long"))
    address = F.array_join(F.transform(feistel(octets, F.array_repeat(F.lit(256), 4), key), lambda o: o.cast("string")), ".")
    top_level = F.length(F.substring_index(value, ".", -1))
    ten_digits = F.length(F.regexp_extract(value, r"(?:\d\D*){9}\d$", 0))
    abroad = F.length(F.regexp_extract(value, f"^{ABROAD}{COUNTRY}{TRUNK}", 0))
    iso, slashed = r"\d{4}-\d{2}-\d{2}", r"\d{2}/\d{2}/\d{4}"
    name = F.length(F.regexp_extract(value, "^" + SECRET_NAME, 0))
    return (F.when(name > 0, _permute_characters(value, name, F.length(value), key))
            .when(value.contains("@"), _permute_characters(value, F.lit(0), F.length(value) - top_level, key))
            .when(is_a(iso), _date(value, F.try_to_date(value, "yyyy-MM-dd"), "yyyy-MM-dd", key))
            .when(is_a(slashed), _date(value, F.try_to_date(value, "dd/MM/yyyy"), "dd/MM/yyyy", key))
            .when(is_a(r"\d{1,3}(?:\.\d{1,3}){3}"),
                  F.when(F.forall(octets, lambda o: o < 256), address).otherwise(value))
            .when(is_a(r"\d(?:[ -]?\d){12,18}") & (_luhn_sum(digits) % 10 == 0), _card(value, key))
            .when(is_a(INTERNATIONAL), _permute_characters(value, abroad, F.length(value), key))
            .when(is_a(PHONE), _permute_characters(value, F.length(value) - ten_digits, F.length(value), key))
            .when(is_a(r"AKIA[0-9A-Z]{16}"), _permute_characters(value, F.lit(4), F.length(value), key))
            .otherwise(value))


def _patterns(text: Column) -> Column:
    """FOUND, after the card numbers of `text` that pass the Luhn check."""
    runs = F.concat(*(F.regexp_extract_all(text, F.lit(f"{CARD_START}(?=({card}){CARD_END})"), F.lit(1)) for card in CARDS))
    valid = F.filter(F.array_distinct(runs), lambda run: _luhn_sum(F.regexp_replace(run, r"\D", "")) % 10 == 0)
    return _let(valid, lambda cards: F.when(F.size(cards) > 0, F.concat(
        F.lit(f"{CARD_START}(?:"), F.array_join(cards, "|"), F.lit(f"){CARD_END}|{FOUND}"))).otherwise(FOUND))


def pseudonymise(documents: DataFrame, key: str, text: str = "text") -> DataFrame:
    """`documents` with personal data in `text` replaced; same columns, same rows, nothing else in the text changes.

    `key` is the secret that fixes the pseudonyms. The text is cut at the
    values found and joined again around their pseudonyms.
    """
    column = F.col(text)

    def replaced(found: Column) -> Column:
        values = F.regexp_extract_all(column, found, F.lit(0))
        changed = F.concat(F.array(F.lit("")), F.transform(values, lambda v: pseudonym(v, key)))
        return F.array_join(F.zip_with(changed, F.split(column, found, -1), lambda v, rest: F.concat(v, rest)), "")

    return documents.withColumn(text, F.when(column.rlike("[0-9@]|(?i:password|token|secret|api_key)"),
                                             _let(_patterns(column), replaced))
                                .otherwise(column))
