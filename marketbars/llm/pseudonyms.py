"""Format-preserving pseudonyms for personal numbers, dates and mail addresses in texts.

Each value becomes a list of digits in mixed radix: decimal digits, letters,
address octets, or a day's place in its calendar range.  A keyed Feistel network
permutes that list: each half is shifted, digit by digit, by a keyed hash of the
other half.  The result has the same format, the same value always gets the same
pseudonym however it is spaced, and whoever has the key can undo it.  Everything is a built-in Spark
expression; the hashes are computed for found values only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from marketbars.llm.frames import whole_text

ROUNDS = 8

# What counts as personal, most specific first; every part that cannot be checked by
# its form alone is validated below.
MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
DATE = r"(?<![\d-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])"
DOTTED_DATE = r"(?<![\d.])(?:0[1-9]|[12]\d|3[01])\.(?:0[1-9]|1[0-2])\.(?:19|20)\d\d(?!\.?\d)"
ACCOUNT = r"(?<![A-Za-z0-9])[A-Z]{2}\d\d ?[A-Z0-9]{4}(?: ?(?=[A-Z]{0,3}\d)[A-Z0-9]{4}){1,6}(?: ?(?=[A-Z]{0,2}\d)[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
PHONE = (
    r"(?<![\w+])(?:\+1[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]\d{4}(?!\d)|(?<![\w.+-])(?:\+?1[ .-])?\d{3}[.-]\d{3}[.-]\d{4}(?![\w-])"
    r"|(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:(?:[ .-]?\d\d){4}(?!\d)|(?:[ .-]?\d{2,4}){2,3})(?![.-]?\d)"
)
# The calling code stays as it is: +1 and +7, the two-digit codes, and three digits for the rest.
CALLING_CODE = r"^(?:\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})|1(?=[ .-]))"
SOCIAL = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])"
OTHERS = "|".join((MAIL, ACCOUNT, DATE, DOTTED_DATE, ADDRESS, PHONE, SOCIAL))

# Where one number ends and the next begins shows only in the check digit, so the
# usual groupings are tried at every place, and any other one on a whole run of digits.
CARD = r"(?<!\d)(?=(\d{4}(?:[ -]\d{4}){3}(?!\d)|\d{4}[ -]\d{6}[ -]\d{4,5}(?!\d)|\d{13,19}(?!\d)))"
# First digits of payment cards; they stay, so that four years in a row are no card and a pseudonym is one.
ISSUER = r"^(?:4|5[0-8]|3[04-9]|6|222[1-9]|22[3-9]|2[3-6]|27[01]|2720)"
CARD_RUN = r"(?<!\d)(?<!\d[ -])\d(?:[ -]?\d){12,18}(?![ -]?\d|(?:\.\d{1,3}){3})"

# The days from 1900-01-01 to 2099-12-31 are 17 times 4297, so they are a two-digit number.
FIRST_DAY, DAYS = "1900-01-01", (17, 4297)


def permuted(values: Column, radices: Column, key: str, undo: bool = False) -> Column:
    """A keyed permutation of all digit lists with the given radices."""
    half = F.floor((F.size(values) + 1) / 2)

    def one_round(now: Column, number: Column) -> Column:
        moves_left = number % 2 == 0
        # the half that moves is blanked, so the hash depends on the other half only
        still = F.transform(now, lambda v, i: F.when((i < half) == moves_left, F.lit(-1)).otherwise(v))
        seed = F.concat_ws(",", F.lit(key), number.cast("string"), F.array_join(radices.cast("array<string>"), "."), F.array_join(still.cast("array<string>"), "."))

        def moved(v: Column, i: Column) -> Column:
            # each place has 32 bits of its own, from one digest for every 16 places
            digest = F.sha2(F.concat_ws(",", seed, F.floor(i / 16).cast("string")).cast("binary"), 512)
            by = F.conv(F.substr(digest, (i % 16) * 8 + 1, F.lit(8)), 16, 10).cast("long")
            return F.when((i < half) == moves_left, F.pmod(v - by if undo else v + by, F.get(radices, i))).otherwise(v)

        return F.transform(now, moved)

    order = list(range(ROUNDS))
    return F.aggregate(F.array(*map(F.lit, order[::-1] if undo else order)), values, one_round)


def _is_card(value: Column) -> Column:
    digits = F.regexp_replace(value, r"[ -]", "")
    return digits.rlike(r"^\d{13,19}$") & digits.rlike(ISSUER) & F.call_function("luhn_check", digits)


def _account_check(country: Column, rest: Column) -> Column:
    """The two check digits of an international account number."""
    def add(left: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code < 65, left * 10 + code - 48).otherwise(left * 100 + code - 55) % 97

    return F.lpad((98 - F.aggregate(F.split(F.concat(rest, country, F.lit("00")), ""), F.lit(0), add)).cast("string"), 2, "0")


def _day(value: Column) -> Column:
    """The day that a date in either form names, null if no calendar has it."""
    return F.when(value.contains("."), F.concat_ws("-", F.substr(value, F.lit(7), F.lit(4)), F.substr(value, F.lit(4), F.lit(2)), F.substr(value, F.lit(1), F.lit(2)))).otherwise(value).try_cast("date")


def _permuted_part(value: Column, kind: Column) -> Column:
    """What a pseudonym replaces of a value of this kind; the rest stays or follows from it."""
    return (
        F.when(kind == "mail", F.substring_index(value, "@", 1))
        .when(kind == "card", F.substr(value, F.lit(1), F.length(value) - 1))
        .when(kind == "account", F.substr(value, F.lit(5)))
        .otherwise(F.regexp_replace(value, CALLING_CODE, ""))
    )


def _kind(value: Column) -> Column:
    """Which check a found value passes; dates that no calendar has pass none."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (
        F.when(value.contains("@"), "mail")
        .when(whole(ACCOUNT) & (F.substr(value, F.lit(3), F.lit(2)) == _account_check(F.substr(value, F.lit(1), F.lit(2)), F.regexp_replace(F.substr(value, F.lit(5)), " ", ""))), "account")
        .when(whole(f"{DATE}|{DOTTED_DATE}") & _day(value).isNotNull(), "date")
        .when(whole(ADDRESS), "address")
        .when(whole(PHONE) | whole(SOCIAL), "number")
        .when(_is_card(value), "card")
    )


def _as_digits(x: Column) -> Column:
    """An array of (digit, radix, code of digit 0) for a value of known kind."""
    value, kind = x["value"], x["kind"]
    day = F.datediff(_day(value), F.lit(FIRST_DAY).cast("date"))
    digit = lambda d, radix, zero: F.struct(d.cast("long").alias("d"), F.lit(radix).cast("long").alias("radix"), F.lit(zero).cast("long").alias("zero"))
    part = _permuted_part(value, kind)
    # numbers are permuted without their separators, so that every spelling gets the same digits
    part = F.when(kind == "mail", part).otherwise(F.regexp_replace(part, "[^0-9A-Z]", ""))
    kept = F.when(kind == "card", F.length(F.regexp_extract(part, ISSUER, 0))).otherwise(0)

    def character(c: Column, i: Column) -> Column:
        code = F.ascii(c)
        return (
            F.when(code.between(48, 57) & (i >= kept), digit(code - 48, 10, 48))
            .when(code.between(65, 90), digit(code - 65, 26, 65))
            .when(code.between(97, 122), digit(code - 97, 26, 97))
            .otherwise(F.struct(F.lit(0).cast("long").alias("d"), F.lit(1).cast("long").alias("radix"), code.cast("long").alias("zero")))
        )

    return (
        F.when(kind == "date", F.array(digit(F.floor(day / DAYS[1]), DAYS[0], 0), digit(day % DAYS[1], DAYS[1], 0)))
        .when(kind == "address", F.transform(F.split(value, r"\."), lambda o: digit(o, 256, 0)))
        .when(kind.isNotNull(), F.transform(F.split(part, ""), character))
    )


def _as_text(x: Column) -> Column:
    """The pseudonym that the moved digits spell."""
    value, kind, moved, digits = x["value"], x["kind"], x["moved"], x["digits"]
    spelt = F.array_join(F.zip_with(moved, digits, lambda d, was: F.char(d + was["zero"])), "")
    check = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: F.call_function("luhn_check", F.concat(spelt, d.cast("string"))))
    country = F.substr(value, F.lit(1), F.lit(2))

    def next_character(made: Column, c: Column) -> Column:
        """Put the separators of the value back between the characters of its pseudonym."""
        taken = c.rlike("[0-9A-Z]")
        text = F.concat(made["text"], F.when(taken, F.substr(spelt, made["at"], F.lit(1))).otherwise(c))
        return F.struct(text.alias("text"), (made["at"] + taken.cast("int")).alias("at"))

    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("at"))
    spaced = F.aggregate(F.split(_permuted_part(value, kind), ""), start, next_character)["text"]
    day = F.date_add(F.lit(FIRST_DAY).cast("date"), (F.get(moved, 0) * DAYS[1] + F.get(moved, 1)).cast("int"))
    return (
        F.when(kind == "date", F.when(value.contains("."), F.date_format(day, "dd.MM.yyyy")).otherwise(F.date_format(day, "yyyy-MM-dd")))
        .when(kind == "address", F.array_join(moved.cast("array<string>"), "."))
        .when(kind == "mail", F.concat(spelt, F.substr(value, F.instr(value, "@"))))
        .when(kind == "card", F.concat(spaced, F.get(check, 0).cast("string")))
        .when(kind == "account", F.concat(country, _account_check(country, spelt), spaced))
        .when(kind == "number", F.concat(F.regexp_extract(value, CALLING_CODE, 0), spaced))
        .otherwise(value)
    )


def pseudonymise(df: DataFrame, key: str, text: str = "text", undo: bool = False) -> DataFrame:
    """`df` with personal values in its text replaced, plus n_replaced, how many were.

    Found are mail addresses (the part before the @ is replaced), dates as
    yyyy-MM-dd or dd.MM.yyyy, IPv4 addresses, telephone and social security numbers,
    and international account numbers and card numbers with valid check digits, which
    stay valid.  Country, calling code and card issuer stay as they are.  Equal values
    get equal pseudonyms in all rows, tables and runs with the same key, also when
    spaces, dots, dashes or brackets part them differently, and `undo` with that
    key restores them, unless a pseudonym and the digits beside it happen to make
    another valid card number.  A null text stays null.  Every row gives one row; a column
    named n_replaced is replaced.
    """
    value = whole_text(text)
    x = F.col
    none = F.array().cast("array<string>")
    may_hold = value.rlike(r"\d(?:[ -]?\d){12}")
    cards = F.when(may_hold, F.filter(F.regexp_extract_all(value, F.lit(CARD), 1), _is_card)).otherwise(none)
    runs = F.when(may_hold, F.filter(F.regexp_extract_all(value, F.lit(CARD_RUN), 0), lambda run: _is_card(run) & ~run.rlike(OTHERS))).otherwise(none)
    rows = df.drop("n_replaced").withColumns({"_cards": cards, "_runs": runs})
    rest = F.filter("_runs", lambda run: ~F.exists("_cards", lambda card: run.contains(card)))
    spelt = F.transform(F.array_distinct(F.concat("_cards", rest)), lambda card: F.concat(F.lit(r"|(?<!\d)"), card, F.lit(r"(?!\d)")))
    rows = rows.withColumn("_pattern", F.concat(F.lit(OTHERS), F.array_join(spelt, "")))
    rows = rows.withColumn("_found", F.when(value.rlike(r"[@\d]"), F.regexp_extract_all(value, x("_pattern"), F.lit(0))).otherwise(none))
    rows = rows.withColumn("_values", F.transform("_found", lambda v: F.struct(v.alias("value"), _kind(v).alias("kind"))))
    rows = rows.withColumn("_values", F.transform("_values", lambda v: F.struct(v["value"], v["kind"], _as_digits(v).alias("digits"))))
    rows = rows.withColumn(
        "_values",
        F.transform("_values", lambda v: F.struct(v["value"], v["kind"], v["digits"], permuted(v["digits"]["d"], v["digits"]["radix"], key, undo).alias("moved"))),
    )
    between = F.split(value, x("_pattern"), -1)
    joined = F.array_join(F.zip_with(between, F.transform("_values", _as_text), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return rows.withColumns(
        {text: F.when(F.size("_found") == 0, x(text)).otherwise(joined), "n_replaced": F.size(F.filter("_values", lambda v: v["kind"].isNotNull()))}
    ).drop("_cards", "_runs", "_pattern", "_found", "_values")
