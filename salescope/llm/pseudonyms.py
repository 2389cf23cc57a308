"""Format-preserving pseudonyms for personal data in texts.

Found values are permuted under a secret key within their own format by a Feistel network: a card
number becomes another valid card number, a date another calendar date, an e-mail address another
address. The same value always gets the same pseudonym, so documents about one person stay
linked, and the holder of the key can undo it."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.tables import corpus_table, let, packed

#: Session setting that holds the secret key.
KEY_SETTING = "salescope.pseudonyms.key"
ROUNDS = 6

EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}(?![0-9.]*\d)"
DATE = r"(?:\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{1,2}(?:/\d{1,2}/|\.\d{1,2}\.|-\d{1,2}-)\d{4})(?!\d)"
NATIONAL_ID = r"\d{3}-\d{2}-\d{4}(?!\d)"
CARD = r"\d(?:[ -]?\d){12,18}(?!\d)"
#: With a country code in any grouping, or as written in North America, France, Spain, and after an
#: area code in Germany and Britain.
PHONE = (
    r"(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ ./-]?\d){6,13}"
    r"|0[1-9](?:[ .-]?\d{2}){4}"
    r"|[6-9]\d{2}[ -](?:\d{3}[ -]\d{3}|\d{2}[ -]\d{2}[ -]\d{2})|9\d[ -]\d{3}[ -]\d{2}[ -]\d{2}"
    r"|(?:\(0\d{1,5}\) ?|0[1-9]\d{1,4}(?: ?/ ?|[ -]))\d{2,4}(?:[ -]?\d{2,4}){1,3}|01[5-7]\d{8,9})(?!\d)"
)
#: What stays of a telephone number. "+33 6 12 34 56 78" and "06 12 34 56 78" keep their 6, so that the
#: rest is the same.
PHONE_HEAD = r"^(?:\+\d{1,3}[ .-]?(?:\(0\) ?)?(?:\d(?=[ .-]))?|0\d(?=(?:[ .-]?\d{2}){4}$)|\(?0)?"
HEX_KEY = r"(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z])"
ACCESS_KEY = r"(?:AKIA|ASIA)[0-9A-Z]{16}(?![0-9A-Za-z])|" + HEX_KEY
#: The name of a secret up to its value. Behind a blank, "secret" and "token" are often plain words,
#: so there their value is in quotes or has a digit.
SECRET_NAME = r"(?i:password|passwd|passwort|pwd|api_?key|secret|token)[\x22']?[ \t]*[=:][ \t]*"
SECRET = (
    r"(?:(?i:password|passwd|passwort|pwd|api_?key)[\x22']?[ \t]*[=:][ \t]*|(?i:secret|token)(?:[=:]|[\x22']?[ \t]*[=:][ \t]*(?=[\x22']|[^\x20\x09-\x0D\d]*\d)))"
    r"(?:\x22[^\x22\r\n]+\x22|'[^'\r\n]+'|[^\x20\x09-\x0D]+)"
)
KINDS = (EMAIL, SECRET, ADDRESS, DATE, NATIONAL_ID, PHONE, CARD, ACCESS_KEY)
#: Values begin where no letter or digit comes before.
FOUND = r"(?<![A-Za-z0-9])(?:" + "|".join(KINDS) + ")"


def _is(value: Column, kind: str) -> Column:
    return value.rlike(f"^(?:{kind})$")


def _keyed(key: str, limit: Column, *parts: Column) -> Column:
    """A number below ``limit`` that depends on the key and all parts."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)
    return F.conv(F.substring(digest, 1, 14), 16, 10).cast("long") % limit


def _other(symbols: Column, turn: int) -> Column:
    return F.array_join(F.filter(symbols, lambda _, i: i % 2 != turn % 2).cast("array<string>"), ",")


def permuted(value: Column, key: str, narrow: bool = False, letters: Column | None = None) -> Column:
    """Every digit, small letter and capital of ``value`` is shifted within its kind by a keyed
    function of the other half of the characters, half by half. With ``narrow`` the digits 0 and 1
    change among themselves, as telephone numbers do not begin with them. Only the first
    ``letters`` letters of the alphabet are used, all 26 by default."""
    letters = F.lit(26) if letters is None else letters
    chars = F.filter(F.split(value, ""), lambda c: c != "")

    def shifted(c: Column, by: Column) -> Column:
        def within(first: str, size: Column) -> Column:
            return F.char(F.ascii(F.lit(first)) + F.pmod(F.ascii(c) - F.ascii(F.lit(first)) + by, size))

        digit = F.when(c < "2", within("0", F.lit(2))).otherwise(within("2", F.lit(8))) if narrow else within("0", F.lit(10))
        return F.when(c.between("0", "9"), digit).when(c.between("a", "z"), within("a", letters)).when(c.between("A", "Z"), within("A", letters)).otherwise(c)

    def round_of(turn: int):
        def shift(symbols: Column) -> Column:
            return let(_other(symbols, turn), lambda other: F.transform(
                symbols,
                lambda c, i: F.when(i % 2 == turn % 2, shifted(c, _keyed(key, F.lit(1 << 40), F.lit(turn), i, other))).otherwise(c),
            ))

        return shift

    for turn in range(ROUNDS):
        chars = let(chars, round_of(turn))
    return F.array_join(chars, "")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _written_like(value: Column, digits: Column) -> Column:
    """``digits`` with the blanks and marks that ``value`` has between its own, so that a number's
    pseudonym is the same however the number is written."""
    chars = F.filter(F.split(value, ""), lambda c: c != "")
    return F.array_join(F.transform(chars, lambda c, i: F.when(
        c.between("0", "9"), F.substring(digits, F.length(_digits(F.substring(value, F.lit(1), i + 1))), F.lit(1))).otherwise(c)), "")


def _luhn_sum(digits: Column) -> Column:
    """The check sum of digits to which a check digit is still to be added."""
    places = F.transform(F.reverse(F.filter(F.split(digits, ""), lambda c: c != "")), lambda c, i: let(
        c.cast("int") * F.when(i % 2 == 0, 2).otherwise(1), lambda d: F.when(d > 9, d - 9).otherwise(d)))
    return F.aggregate(places, F.lit(0), lambda total, d: total + d)


def _check_digit(digits: Column) -> Column:
    return F.pmod(-_luhn_sum(digits), F.lit(10)).cast("string")


def _card(value: Column, key: str) -> Column:
    """A valid card number turns into another one with the same blanks; other numbers stay."""
    def new(digits: Column) -> Column:
        body = F.substring(digits, F.lit(1), F.length(digits) - 1)
        other = let(permuted(body, key), lambda b: _written_like(value, F.concat(b, _check_digit(b))))
        return F.when(_check_digit(body) == F.right(digits, F.lit(1)), other).otherwise(value)

    return let(_digits(value), new)


#: Days from 1900-01-01 to 2099-12-31: 17 x 4297, the two halves of the network for dates.
FIRST_DAY, HALVES = "1900-01-01", (17, 4297)
#: More turns than any date needs: one in 13 dates is written like the rarest, such as 1/12/1985.
MOST_TURNS = 400


def _date(value: Column, key: str) -> Column:
    """A calendar date of the 20th or 21st century turns into another one, written alike; others stay.

    A date counts as day first if it can be read so, else as month first. The network is applied
    until its date has the same digits per part and can be read in the same order only."""
    first = F.to_date(F.lit(FIRST_DAY))
    plain = F.regexp_replace(value, "[^0-9]", "-")

    def read(form: str) -> Column:
        return F.datediff(F.try_to_date(plain, form), first).cast("long")

    def permuted_day(day: Column) -> Column:
        halves = F.array(day % HALVES[0], F.floor(day / HALVES[0]))

        def round_of(turn: int):
            def shift(h: Column) -> Column:
                own, other, size = F.get(h, F.lit(turn % 2)), F.get(h, F.lit(1 - turn % 2)), F.lit(HALVES[turn % 2])
                new = (own + _keyed(key, size, F.lit(turn), other)) % size
                return F.array(new, other) if turn % 2 == 0 else F.array(other, new)

            return shift

        for turn in range(ROUNDS):
            halves = let(halves, round_of(turn))
        return let(halves, lambda h: F.get(h, F.lit(1)) * HALVES[0] + F.get(h, F.lit(0)))

    def written(day: Column, order: Column) -> Column:
        date = F.date_add(first, day.cast("int"))
        padded = plain.rlike("^[0-9]{2}-[0-9]{2}-")
        return (
            F.when(order == 0, F.date_format(date, "yyyy-MM-dd"))
            .when(order == 1, F.when(padded, F.date_format(date, "dd-MM-yyyy")).otherwise(F.date_format(date, "d-M-yyyy")))
            .otherwise(F.when(padded, F.date_format(date, "MM-dd-yyyy")).otherwise(F.date_format(date, "M-d-yyyy")))
        )

    def alike(day: Column, order: Column) -> Column:
        shape = F.regexp_replace(written(day, order), "[0-9]", "9") == F.regexp_replace(plain, "[0-9]", "9")
        return shape & ((order < 2) | (F.dayofmonth(F.date_add(first, day.cast("int"))) > 12))

    def changed(found: Column) -> Column:
        day, order = found["day"], found["order"]
        start = F.struct(day.alias("day"), F.lit(False).alias("done"))

        def again(state: Column, _: Column) -> Column:
            return F.when(state["done"], state).otherwise(let(permuted_day(state["day"]), lambda new: F.struct(new.alias("day"), alike(new, order).alias("done"))))

        new = let(F.aggregate(F.sequence(F.lit(1), F.lit(MOST_TURNS)), start, again), lambda state: written(state["day"], order))
        mark = F.regexp_extract(value, "[^0-9]", 0)
        return F.when(day.between(0, HALVES[0] * HALVES[1] - 1), F.replace(new, F.lit("-"), mark)).otherwise(value)

    orders = [read("yyyy-M-d"), read("d-M-yyyy"), read("M-d-yyyy")]
    year_first = plain.rlike("^[0-9]{4}")
    found = F.when(year_first, F.struct(orders[0].alias("day"), F.lit(0).alias("order"))).otherwise(let(
        orders[1], lambda day: F.when(day.isNotNull(), F.struct(day.alias("day"), F.lit(1).alias("order"))).otherwise(F.struct(orders[2].alias("day"), F.lit(2).alias("order")))))
    return let(found, changed)


def _address(value: Column, key: str) -> Column:
    """An IPv4 address turns into another one; dotted numbers above 255 stay."""
    parts = F.split(value, r"\.").cast("array<long>")

    def round_of(turn: int):
        return lambda numbers: let(_other(numbers, turn), lambda other: F.transform(
            numbers, lambda n, i: F.when(i % 2 == turn % 2, (n + _keyed(key, F.lit(256), F.lit(turn), i, other)) % 256).otherwise(n)))

    for turn in range(ROUNDS):
        parts = let(parts, round_of(turn))
    valid = F.forall(F.split(value, r"\.").cast("array<long>"), lambda n: n < 256)
    return F.when(valid, F.array_join(parts.cast("array<string>"), ".")).otherwise(value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value. Country codes, the first digits of national telephone
    numbers, the last part of a domain, the names before secrets and the marks of access keys stay."""
    def after(pattern: str, change=lambda rest: permuted(rest, key)) -> Column:
        head = F.regexp_extract(value, pattern, 0)
        return F.concat(head, let(F.substring(value, F.length(head) + 1, F.length(value)), change))

    def number(rest: Column) -> Column:
        return let(permuted(_digits(rest), key, narrow=True), lambda digits: _written_like(rest, digits))

    def access(rest: Column) -> Column:
        end = F.regexp_extract(rest, r"[^A-Za-z0-9]*$", 0)
        body = F.substring(rest, F.lit(1), F.length(rest) - F.length(end))
        return F.concat(let(body, lambda b: permuted(b, key, letters=F.when(_is(b, HEX_KEY), 6).otherwise(26))), end)

    domain = F.regexp_extract(value, r"\.[^.]+$", 0)
    return (
        F.when(_is(value, EMAIL), F.concat(permuted(F.substring(value, F.lit(1), F.length(value) - F.length(domain)), key), domain))
        .when(_is(value, ADDRESS), _address(value, key))
        .when(_is(value, DATE), _date(value, key))
        .when(_is(value, NATIONAL_ID), permuted(value, key))
        .when(_is(value, PHONE), after(PHONE_HEAD, number))
        .when(_is(value, CARD), _card(value, key))
        .otherwise(after(rf"^(?:{SECRET_NAME}[\x22']?)?(?:AKIA|ASIA)?", access))
    )


def pseudonymized(docs: DataFrame, key: str) -> DataFrame:
    """``row`` (all columns of ``docs``), ``text`` with pseudonyms in place of personal data, and
    ``n_values``: how many values changed. Null texts stay null."""
    text = F.col("text")
    values = F.transform(F.regexp_extract_all(text, F.lit(FOUND), F.lit(0)), lambda v: F.struct(v.alias("old"), pseudonym(v, key).alias("new")))
    parts = let(values, lambda found: F.struct(
        F.when(F.size(found) == 0, text).otherwise(F.array_join(F.flatten(F.zip_with(
            F.split(text, FOUND, -1), found, lambda plain, v: F.array(plain, F.coalesce(v["new"], F.lit(""))))), "")).alias("text"),
        F.size(F.filter(found, lambda v: v["old"] != v["new"])).alias("n_values"),
    ))
    return packed(docs, parts=parts).select("row", "parts.text", F.coalesce("parts.n_values", F.lit(0)).alias("n_values"))


def session_key(spark: SparkSession) -> str:
    """The secret key of the session. Where none is set, a random one is made and kept in the session, so
    its pseudonyms are linked, but nobody else can undo them or link later ones."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set(KEY_SETTING, key)
    return key


def document_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with pseudonyms in place of personal data."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymized(docs, session_key(spark)).select("row.doc_id", "text", "n_values")
