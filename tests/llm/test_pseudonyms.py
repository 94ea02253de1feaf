import re

import pytest
from pyspark.sql import functions as F

from custlytics.llm.pseudonyms import permute, pseudonymise
from tests.llm.helpers import no_documents, odd_documents, rows

# All values are made up for the test.
VALID = {
    "card": ("4111 1111 1111 1111", r"4\d{3} \d{4} \d{4} \d{4}"),
    "phone": ("+1 (736) 555-2678", r"\+1 \(\d{3}\) \d{3}-\d{4}"),
    "ip": ("89.189.210.185", r"\d+\.\d+\.\d+\.\d+"),
    "iban": ("DE89 3704 0044 0532 0130 00", r"DE\d\d \d{4} \d{4} \d{4} \d{4} \d\d"),
    "ssn": ("123-45-6789", r"\d{3}-\d{2}-\d{4}"),
    "date": ("1984-02-29", r"\d{4}-\d{2}-\d{2}"),
    "email": ("jo.doe42@mail.example.com", r"[a-z0-9]{2}\.[a-z0-9]{5}@mail\.example\.com"),
}
INVALID = ["4111111111111112", "256.1.1.1", "DE88 3704 0044 0532 0130 00", "666-45-6789", "1985-02-29", "version 2.0.1"]


def replaced(spark, texts, key="k"):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [r.text for r in pseudonymise(docs, key).orderBy("doc_id").collect()]


def luhn_valid(number):
    digits = [int(d) for d in re.sub(r"\D", "", number)][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_values_keep_their_format_and_stay_linked(spark):
    values = [value for value, _ in VALID.values()]
    first = replaced(spark, [f"It is {v}, they said." for v in values])
    second = replaced(spark, [f"***{v}***" for v in values])
    other_key = replaced(spark, [f"***{v}***" for v in values], key="other")
    for (value, pattern), a, b, c in zip(VALID.values(), first, second, other_key):
        new = re.fullmatch(r"It is (.*), they said\.", a)[1]
        assert new != value and re.fullmatch(pattern, new)
        assert b == f"***{new}***" and c != b
    assert luhn_valid(first[0])


def test_invalid_values_stay(spark):
    assert replaced(spark, INVALID) == INVALID


def test_values_are_found_beside_numbers_and_words(spark):
    # All values are made up for the test.
    card, phone, ssn = "4111 1111 1111 1111", "+49 1512 3456 7890", "123-45-6789"
    accounts = ["ES91 2100 0418 4502 0005 1332", "AT611904300234573201", "BE68 5390 0754 7034"]
    cases = [(card, "", after) for after in (" 123", " 003", "-123", " 1234", " 12/27")]
    cases += [(card, before, "") for before in ("2027 ", "AB12 ", "1234 5678 ")]
    cases += [(a, "", after) for a in accounts for after in (" EUR", " BIC", " EURO", " COBADEFFXXX", " 12", " EUR 2027")]
    cases += [(phone, "", " 1234"), (phone, "", " 1234 5678")]
    alone = dict(zip([card, phone, ssn, *accounts], replaced(spark, [card, phone, ssn, *accounts])))
    assert all(new != old for old, new in alone.items())
    got = replaced(spark, [before + value + after for value, before, after in cases])
    assert got == [before + alone[value] + after for value, before, after in cases]
    several = [f"{card} {ssn}", f"{accounts[0]} {accounts[2]} {card} 123, {phone} {card}"]
    for text, new in zip(several, replaced(spark, several)):
        for old in alone:
            text = text.replace(old, alone[old])
        assert new == text


def test_values_are_found_after_any_mark(spark):
    values = [value for value, _ in VALID.values()]
    alone = replaced(spark, values)
    marks = [c for c in map(chr, range(33, 127)) if not c.isalnum()] + ["é", "İ", "ID_", "No.", "x-"]
    for kind, value, new in zip(VALID, values, alone):
        # A mailbox may itself begin with these, and + before digits is a phone number's.
        fits = [m for m in marks if not (kind == "email" and (m[-1] in "._%+-" or m.isalpha())) and m != "+"]
        assert replaced(spark, [m + value for m in fits]) == [m + new for m in fits], kind


def test_mailboxes_of_other_letters_are_replaced_whole(spark):
    # Addresses made up for the test.
    new = replaced(spark, ["jürgen@x.example", "To: Jürgen@x.example!", "jurgen@x.example", "é.jo@x.example"])
    assert re.fullmatch(r"xn--[a-z0-9]+@x\.example", new[0]) and new[1] == f"To: {new[0]}!"
    assert len(set(new)) == 4 and "jo" not in new[3].split("@")[0].split("--")[0]


def test_key_is_in_no_plan(spark, capsys):
    docs = spark.createDataFrame([(1, "4111111111111111")], "doc_id int, text string")
    found = pseudonymise(docs, "a-very-secret-key")
    found.collect()
    found.explain("extended")
    found.explain("codegen")
    assert "a-very-secret-key" not in capsys.readouterr().out


@pytest.mark.parametrize("high, low", [(1, 10), (189, 7), (32, 33)])
def test_permutation(spark, high, low):
    n = F.col("id")
    pair = permute(F.floor(n / low), n % low, F.lit(high), F.lit(low), "k", "test")
    found = spark.range(high * low).select(pair.alias("p")).select("p.*").distinct().collect()
    assert {(r.left, r.right) for r in found} == {(a, b) for a in range(high) for b in range(low)}


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert rows(pseudonymise(docs, "k")) == rows(docs)
    assert pseudonymise(no_documents(spark), "k").count() == 0
