"""Personal data: plain kinds against their defining patterns, checks and context words. All data is made up."""

import random
import re

from emberwatch.llm.personal_data import PLAIN_KINDS, find_personal_data, passes_luhn, personal_data, redacted

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def kinds(text):
    return [(s["kind"], text[s["start"] : s["end"]]) for s in find_personal_data(text)]


def test_plain_kinds_match_their_patterns():
    dice = random.Random(2)
    for _ in range(3000):
        text = "".join(dice.choice("aZ9015_%+@@..-- ()é") for _ in range(60))
        for kind in PLAIN_KINDS:
            assert [*kind.propose(text)] == [m.span() for m in re.finditer(PATTERNS[kind.name], text)], (kind.name, text)


def test_checks_confirm():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")
    assert kinds("pay 4111 1111 1111 1111 or 4111 1111 1111 1112") == [("card", "4111 1111 1111 1111")]
    assert kinds("at 10.0.0.255 not 10.0.0.256") == [("ip", "10.0.0.255")]
    assert kinds("to DE89 3704 0044 0532 0130 00 THEN") == [("iban", "DE89 3704 0044 0532 0130 00")]
    assert kinds("to DE88 3704 0044 0532 0130 00") == []


def test_account_number_whose_digits_pass_for_a_card(spark):
    number = "GB39WEST36075983867565"  # made up
    assert kinds(f"to {number} now") == [("iban", number), ("card", number[8:])]
    docs = spark.createDataFrame([(f"to {number} now",)], "text string").withColumn("spans", personal_data())
    assert docs.select(redacted()).first()[0] == "to <iban> now"


def test_account_numbers_of_all_lengths():
    for number in ("UA213223130000026007233566001", "BY13NBRB3600900000002Z00AB00", "MU17BOMM0101101030300200000MUR", "LC55HEMM000100010012001200023015"):  # examples of the registry
        assert ("iban", number) in kinds(f"to {number} now")


def test_context_words_decide_on_weak_patterns():
    assert kinds("Call 555-123-4567 now") == [("national_phone", "555-123-4567")]
    assert kinds("part 555-123-4567 fits") == []
    assert kinds("SSN 123-45-6789") == [("national_id", "123-45-6789")]
    assert kinds("code 123-45-6789") == []


def test_long_runs_take_linear_time():
    for run in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "a@" * 150_000, "+1(" * 100_000):
        find_personal_data(run)


def test_long_lists_take_linear_time():
    found = find_personal_data("tel 555-123-4567, " * 60_000)  # made up
    assert len(found) == 60_000 and all(a["end"] <= b["start"] for a, b in zip(found, found[1:]))


def test_column_and_redaction(spark):
    rows = [(1, "é mail me@example.org, é"), (2, None), (3, ""), (3, "+1 (555) 010-9999")]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id int, text string, kind string")
    found = docs.withColumn("spans", personal_data()).withColumn("clean", redacted())
    assert sorted(row.clean for row in found.collect()) == ["", "", "<phone>", "é mail <email>, é"]
    assert docs.limit(0).select(personal_data()).count() == 0
