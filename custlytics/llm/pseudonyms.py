"""Keyed pseudonyms for personal numbers, dates and addresses in texts.

A value that passes its format's own check (checksum, calendar, octet range)
is replaced by another value of the same format.  The replacement is a keyed
permutation of the format's values, a Feistel network, so one value has the
same pseudonym in every document and two values never share one; without the
key it can't be undone.  Everything else in the text stays as it is.

Numbers and words beside a value can look like parts of it.  So a value is
looked for at every place where one may start, and if the longest reading there
fails its check, shorter ones are tried.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlytics.llm.frames import let, read_text_table

ROUNDS = 8
KEY_SETTING = "spark.custlytics.pseudonym.key"

#: A number written in parts doesn't start within a longer one.
WHOLE = r"(?<![0-9][._%+-])"
#: What each kind of value looks like, before it is validated.
FORMATS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![A-Za-z0-9])",
    "iban": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "phone": WHOLE + r"(?:(?:\+1[ .-]?)?\([0-9]{3}\)[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])"
    r"|(?:\+1[ .-]?)?[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}(?![0-9])"
    r"|\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){2,4}(?!\.?[0-9]))",
    "card": r"[0-9]{13,19}(?![A-Za-z0-9])|[0-9]{4}(?:[ -][0-9]{4}){3}(?:[ -][0-9]{3})?(?![A-Za-z0-9])"
    r"|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}(?![A-Za-z0-9])",
    "ip": WHOLE + r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[A-Za-z0-9])",
    "ssn": WHOLE + r"[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "date": WHOLE + r"(?:[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-])"
    r"|[0-9]{2}(?<mark>[./-])[0-9]{2}\k<mark>[0-9]{4}(?![0-9]))",
}
#: No value starts within a word or number; some formats ask for more.
START = r"(?<![A-Za-z0-9])"
#: Matches the empty string before each value; group 1 is its longest reading.
ANY_VALUE = START + "(?=(" + "|".join(FORMATS.values()) + "))"
#: A value holds this many places where one may start at most: the groups of an account number.
MOST_STARTS = 9
#: Characters of an account number by country.
IBAN_LENGTHS = (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 "
    "EE20 EG29 ES24 FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23 IS26 "
    "IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 "
    "NL18 NO15 OM23 PK24 PL28 PS29 PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 "
    "SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 YE30"
)


def permute(left: Column, right: Column, high: Column, low: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the pairs ``left`` below ``high``, ``right`` below ``low``.

    Each round adds a keyed hash of one half to the other, modulo the size of
    that half.
    """

    def hashed(part: Column, turn: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), high, low, turn, part), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def turned(pair: Column, turn: Column) -> Column:
        a, b = pair["left"], pair["right"]
        odd = F.struct(((a + hashed(b, turn)) % high).alias("left"), b.alias("right"))
        even = F.struct(a.alias("left"), ((b + hashed(a, turn)) % low).alias("right"))
        return F.when(turn % 2 == 1, odd).otherwise(even)

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.array(*[F.lit(i) for i in range(1, ROUNDS + 1)]), start, turned)


def permute_text(chars: Column, base: int, key: str, kind: str) -> Column:
    """Permute the strings of one length over 0-9 (base 10) or 0-9a-z (base 36)."""
    longest_half = {10: 18, 36: 11}[base]

    def chunk(part: Column) -> Column:
        n = F.length(part)
        half = F.floor(n / 2).cast("int")
        number = lambda s: F.coalesce(F.conv(F.when(s != "", s), base, 10).cast("long"), F.lit(0))
        size = lambda length: F.round(F.pow(F.lit(float(base)), length)).cast("long")
        text = lambda x, length: F.lpad(F.lower(F.conv(x.cast("string"), 10, base)), length, "0")
        halves = permute(
            number(part.substr(F.lit(1), half)),
            number(part.substr(half + 1, n - half)),
            size(half),
            size(n - half),
            key,
            kind,
        )
        return let(halves, lambda p: F.concat(text(p["left"], half), text(p["right"], n - half)))

    chunks = F.regexp_extract_all(chars, F.lit(f".{{1,{2 * longest_half}}}"), F.lit(0))
    return F.array_join(F.transform(chunks, chunk), "")


def refill(shape: Column, slots: str, chars: Column) -> Column:
    """``shape`` with its characters of class ``slots`` replaced by ``chars`` in order."""
    between = F.split(shape, slots, -1)
    new = F.regexp_extract_all(chars, F.lit("."), F.lit(0))
    return F.array_join(
        F.zip_with(between, new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), ""
    )


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_sum(digits: Column) -> Column:
    """Card checksum: every second digit from the right counts double, less 9 above 9."""

    def add(total: Column, place: Column) -> Column:
        digit = digits.substr(F.length(digits) - place + 1, F.lit(1)).cast("int")
        double = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, double).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def new_card(value: Column, key: str) -> Column:
    """Another card number of the same length and first digit, with its own check digit.

    Four groups of four digits that are valid alone are a card with its
    security code behind it, not a card of 19 digits.
    """

    def permuted(digits: Column) -> Column:
        middle = permute_text(digits.substr(F.lit(2), F.length(digits) - 2), 10, key, "card")
        payload = F.concat(digits.substr(1, 1), middle)
        check = lambda p: (10 - luhn_sum(F.concat(p, F.lit("0"))) % 10) % 10
        number = let(payload, lambda p: F.concat(p, check(p).cast("string")))
        with_code = value.rlike("^[0-9]{4}[ -].*[ -][0-9]{3}$") & (luhn_sum(digits.substr(1, 16)) % 10 == 0)
        return F.when((luhn_sum(digits) % 10 == 0) & ~with_code, refill(value, "[0-9]", number))

    return let(digits_of(value), permuted)


def iban_remainder(bban: Column, country: Column, check: Column) -> Column:
    """The account number's remainder by 97, letters counting as 10 to 35."""
    chars = F.regexp_extract_all(F.concat(bban, country, check), F.lit("."), F.lit(0))

    def add(rest: Column, char: Column) -> Column:
        letter = F.ascii(char) - 55
        return F.when(char >= "A", (rest * 100 + letter) % 97).otherwise(
            (rest * 10 + F.ascii(char) - 48) % 97
        )

    return F.aggregate(chars, F.lit(0), add)


def new_iban(value: Column, key: str) -> Column:
    """Another account of the same country and layout, with its own check digits.

    The number must have its country's length; unlisted countries may have any.
    """

    def permuted(plain: Column) -> Column:
        country, check, bban = plain.substr(1, 2), plain.substr(3, 2), plain.substr(5, 99)
        digits = permute_text(digits_of(bban), 10, key, "iban")

        def written(new: Column) -> Column:
            proof = F.lpad((98 - iban_remainder(new, country, F.lit("00"))).cast("string"), 2, "0")
            return refill(value, "[A-Z0-9]", F.concat(country, proof, new))

        lengths = F.lit(IBAN_LENGTHS)
        whole = lengths.contains(F.concat(country, F.length(plain))) | ~lengths.contains(country)
        valid = whole & (iban_remainder(bban, country, check) == 1)
        return F.when(valid, let(refill(bban, "[0-9]", digits), written))

    return let(F.replace(value, F.lit(" "), F.lit("")), permuted)


def new_phone(value: Column, key: str) -> Column:
    """Another number with the same country code and punctuation."""
    prefix = F.regexp_extract(value, r"^\+[0-9]{1,3}(?=[ .(-])", 0)
    rest = value.substr(F.length(prefix) + 1, F.length(value))
    number = permute_text(digits_of(rest), 10, key, "phone")
    return F.when(
        F.length(digits_of(value)).between(8, 15), F.concat(prefix, refill(rest, "[0-9]", number))
    )


def new_ip(value: Column, key: str) -> Column:
    """Another IPv4 address."""

    def permuted(octets: Column) -> Column:
        pair = permute(
            octets[0] * 256 + octets[1],
            octets[2] * 256 + octets[3],
            F.lit(65536),
            F.lit(65536),
            key,
            "ip",
        )
        parts = lambda half: [F.shiftright(half, 8), half % 256]
        address = lambda p: F.concat_ws(".", *parts(p["left"]), *parts(p["right"]))
        return F.when(~F.exists(octets, lambda o: o > 255), let(pair, address))

    return let(F.split(value, r"\.").cast("array<int>"), permuted)


def new_ssn(value: Column, key: str) -> Column:
    """Another US social security number that could be issued: area 1 to 899
    but for 666, group and serial not 0."""
    area, group, serial = (value.substr(a, n).cast("int") for a, n in ((1, 3), (5, 2), (8, 4)))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    place = (area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1
    pair = permute(place, serial - 1, F.lit(898 * 99), F.lit(9999), key, "ssn")

    def written(p: Column) -> Column:
        new_area = F.floor(p["left"] / 99) + 1
        new_area = new_area + F.when(new_area >= 666, 1).otherwise(0)
        return F.format_string("%03d-%02d-%04d", new_area, p["left"] % 99 + 1, p["right"] + 1)

    return F.when(valid, let(pair, written))


def new_date(value: Column, key: str) -> Column:
    """Another day of the 400 years from 1800, written in the same order.

    146097 days are 189 * 773.  Where day and month could be either way
    round, the day is taken to come first.
    """
    first = F.lit("1800-01-01").cast("date")
    iso, by_day, by_month = "yyyy-MM-dd", "dd-MM-yyyy", "MM-dd-yyyy"
    dashed = F.regexp_replace(value, "[./]", "-")

    def permuted(order: str) -> Column:
        def written(day: Column) -> Column:
            pair = permute(F.floor(day / 773), day % 773, F.lit(189), F.lit(773), key, "date")
            new = let(pair, lambda p: F.date_add(first, (p["left"] * 773 + p["right"]).cast("int")))
            return F.when(
                day.between(0, 146096), refill(value, "[0-9]", digits_of(F.date_format(new, order)))
            )

        return let(F.date_diff(F.try_to_date(dashed, order), first), written)

    return F.when(value.rlike("^[0-9]{4}"), permuted(iso)).otherwise(
        F.coalesce(permuted(by_day), permuted(by_month))
    )


def new_email(value: Column, key: str) -> Column:
    """Another mailbox of the same domain; case doesn't matter to the pairing.

    A mailbox with other letters than A-Z is replaced by one of plain letters and
    digits, with the prefix that such names have in domains.
    """
    box = F.substring_index(value, "@", 1)
    encoded = F.lower(F.hex(F.encode(F.lower(box), "UTF-8")))
    foreign = F.concat(F.lit("xn--"), permute_text(encoded, 36, key, "email in other letters"))
    chars = permute_text(
        F.lower(F.regexp_replace(box, "[^A-Za-z0-9]", "")), 36, key, "email"
    )
    chars = F.when(box == F.upper(box), F.upper(chars)).otherwise(chars)
    is_plain = F.length(box) == F.octet_length(box)
    new = F.when(is_plain, refill(box, "[A-Za-z0-9]", chars)).otherwise(foreign)
    return F.concat(new, value.substr(F.length(box) + 1, F.length(value)))


MAKERS = {
    "email": new_email,
    "iban": new_iban,
    "phone": new_phone,
    "card": new_card,
    "ip": new_ip,
    "ssn": new_ssn,
    "date": new_date,
}


def pseudonym(value: Column, key: str) -> Column:
    """The value's pseudonym, or null if it is valid in no format."""
    return F.coalesce(
        *[
            F.when(value.rlike(f"^(?:{FORMATS[kind]})$"), make(value, key))
            for kind, make in MAKERS.items()
        ]
    )


def valid_reading(longest: Column, key: str) -> Column:
    """Struct of the longest valid value that ``longest`` starts with, as
    ``old``, and its pseudonym ``new``, which is null if there is none."""

    def shorter(parts: Column) -> Column:
        return F.transform(
            F.sequence(F.size(parts), F.lit(1)), lambda n: F.array_join(F.slice(parts, 1, n), "")
        )

    def tried(best: Column, value: Column) -> Column:
        reading = F.struct(value.alias("old"), pseudonym(value, key).alias("new"))
        return F.when(best["new"].isNull(), reading).otherwise(best)

    none = F.struct(F.lit("").alias("old"), F.lit(None).cast("string").alias("new"))
    return F.aggregate(let(F.split(longest, "(?=[ -])", -1), shorter), none, tried)


def first_of_overlapping(spans: Column) -> Column:
    """For each place where a value may start, whether it is outside the values before.

    ``spans`` has the number of places that each place's value takes up, itself
    included.  Written as one digit each, a pattern steps over them in order.
    """
    step = "|".join(f"{n}.{{{n - 1}}}" for n in range(1, MOST_STARTS + 1))
    steps = F.regexp_extract_all(F.array_join(spans.cast("array<string>"), ""), F.lit(step), F.lit(0))
    flags = F.array_join(F.transform(steps, lambda s: F.rpad(F.lit("1"), F.length(s), "0")), "")
    return F.transform(F.regexp_extract_all(flags, F.lit("."), F.lit(0)), lambda flag: flag == "1")


def pseudonymised(text: Column, key: Column) -> Column:
    """Struct of the text with pseudonyms and the number of values replaced."""

    def spliced(pieces: Column) -> Column:
        """``pieces`` has what is before the first place, then the text from each place to the next."""

        def written(longest: Column, place: Column) -> Column:
            """The text from this place on, up to a place after its value."""

            def replaced(found: Column) -> Column:
                def extended(span: Column, n: Column) -> Column:
                    more = F.struct(
                        F.concat(span["text"], F.get(pieces, place + n)).alias("text"), n.alias("places")
                    )
                    inside = found["new"].isNotNull() & (F.length(span["text"]) < F.length(found["old"]))
                    return F.when(inside, more).otherwise(span)

                own = F.struct(F.get(pieces, place + 1).alias("text"), F.lit(1).alias("places"))
                further = F.array(*[F.lit(n) for n in range(2, MOST_STARTS + 1)])

                def changed(span: Column) -> Column:
                    rest = span["text"].substr(F.length(found["old"]) + 1, F.length(span["text"]))
                    return F.struct(
                        F.coalesce(F.concat(found["new"], rest), span["text"]).alias("text"),
                        span["places"].alias("places"),
                        found["new"].isNotNull().cast("long").alias("replaced"),
                    )

                return let(F.aggregate(further, own, extended), changed)

            return let(valid_reading(longest, key), replaced)

        def joined(places: Column) -> Column:
            taken = F.zip_with(
                places, first_of_overlapping(places["places"]), lambda p, first: F.when(first, p)
            )
            return let(F.filter(taken, lambda p: p.isNotNull()), summed)

        def summed(taken: Column) -> Column:
            count = F.aggregate(taken["replaced"], F.lit(0).cast("long"), lambda n, one: n + one)
            before = pieces[0].substr(F.lit(2), F.length(pieces[0]))
            return F.struct(
                F.concat(before, F.array_join(taken["text"], "")).alias("text"), count.alias("replaced")
            )

        longest = F.regexp_extract_all(text, F.lit(ANY_VALUE), F.lit(1))
        return let(F.transform(longest, written), joined)

    # The space makes a piece before a value at the very start, which split would leave out.
    pieces = F.split(F.concat(F.lit(" "), text), ANY_VALUE, -1)
    unchanged = F.struct(text.alias("text"), F.lit(0).cast("long").alias("replaced"))
    return F.when(text.rlike(ANY_VALUE), let(pieces, spliced)).otherwise(unchanged)


def with_new_text(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the column new, a struct as :func:`pseudonymised` gives it.

    The key comes from a table of one row, so that plans and event logs, which
    show literals, don't give it away.
    """
    name = "pseudonym key"
    while name in docs.columns:
        name += "_"
    secret = docs.sparkSession.createDataFrame([(key,)], "value string").scalar()
    keyed = docs.withColumn(name, secret)
    return keyed.select(*docs.columns, pseudonymised(F.col("text"), F.col(f"`{name}`")).alias("new"))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with pseudonyms in the column text; no other column changes.

    Null and empty texts stay; rows that repeat stay equal; an empty table
    stays empty.  Texts of any length are searched whole.
    """
    others = [F.col(f"`{name}`") for name in docs.columns if name != "text"]
    found = with_new_text(docs.select("text", F.struct(*others).alias("others")), key)
    return found.select(
        *[F.col("new.text") if name == "text" else F.col(f"others.`{name}`") for name in docs.columns]
    )


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key from the session's setting ``spark.custlytics.pseudonym.key``.

    Without it a key for trials is used, with a warning: whoever knows the key can
    undo pseudonyms.
    """
    key = spark.conf.get(KEY_SETTING, None)
    if key is None:
        warnings.warn(f"{KEY_SETTING} is not set: pseudonyms made with the trial key can be undone", stacklevel=2)
    return key or "trial-key"


def document_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with pseudonyms, and how many values were replaced."""
    docs = read_text_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_new_text(docs, pseudonym_key(spark)).select("doc_id", "new.text", "new.replaced")
