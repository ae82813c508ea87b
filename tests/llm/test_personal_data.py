"""Anchored search against plain regular expressions. All addresses, cards and accounts are made up for the test."""

import random
import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from contrail.llm import personal_data as pd

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {"email": True, "ip": all(int(p) <= 255 for p in match.split(".")) if kind == "ip" else True,
            "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def plain_spans(text):
    return [(kind, m.start(), m.end()) for kind, p in PLAIN.items() for m in re.finditer(p, text) if valid(kind, m[0])]


@settings(max_examples=1500, deadline=None)
@given(st.text(st.sampled_from("0123456789..-- +()@ab%é"), max_size=60))
def test_base_kinds_equal_plain_expressions(text):
    assert [s for s in pd.find_spans(text) if s[0] in pd.BASE_KINDS] == plain_spans(text)


def test_long_texts_with_cards_and_addresses():
    rng = random.Random(3)
    parts = [rng.choice(["4111 1111 1111 1111", "10.0.0.255", "x.y@mail.example.com", "+1 (202) 555-0143", "word", "1.2.3.4.5.6.7.8"]) for _ in range(20_000)]
    text = " é ".join(parts)
    assert [s for s in pd.find_spans(text) if s[0] in pd.BASE_KINDS] == plain_spans(text)


def test_cues_add_accounts_and_logins():
    text = "IBAN DE89 3704 0044 0532 0130 00, ssn: 078-05-1120; see ftp://user:pw@host.example/x"
    assert [(k, text[b:e]) for k, b, e in pd.find_spans(text) if k in ("account", "url")] == [
        ("url", "ftp://user:pw@host.example/x"), ("account", "DE89 3704 0044 0532 0130 00"), ("account", "078-05-1120")]


def accounts(text):
    return [text[b:e] for k, b, e in pd.find_spans(text) if k == "account"]


def test_numbers_end_where_prose_goes_on():
    assert accounts("account 12345678 was opened in 2021") == ["12345678"]
    assert accounts("account 20 people in 2019") == []
    assert accounts("IBAN DE89 3704 0044 0532 0130 00 was used in 2021") == ["DE89 3704 0044 0532 0130 00"]
    assert accounts("IBAN: DE89-3704-0044-0532-0130-00 2021") == ["DE89-3704-0044-0532-0130-00"]
    assert accounts("iban DE89 3704 0044 0532 0130 01") == accounts("subaccount 12345678") == []
    assert accounts("iban 1234567890123 İ 55") == []


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(["iban ", "IBAN", "account no. ", "passport", "SSN ", "Social Security", "@", "://", "+1", "1.1", "4 1"]),
                          st.text(max_size=12), st.text(st.sampled_from("İıſK²٣ -0123456789AZaz"), max_size=30)), max_size=12).map("".join))
def test_any_text_around_cues_gives_spans_inside_it(text):
    assert all(0 <= b < e <= len(text) for _, b, e in pd.find_spans(text))


def test_time_grows_with_the_text():
    def seconds(text):
        start = time.process_time()
        pd.find_spans(text)
        return time.process_time() - start

    for part in ("account 1x ", "iban DE89 ", "a://b:c@d ", "1.1.1 "):
        assert min(seconds(part * 80_000) for _ in range(2)) < 30 * min(seconds(part * 8_000) for _ in range(3))


def test_masking_keeps_rows_columns_and_other_text(spark):
    docs = spark.createDataFrame([(1, "mail a@b.example now", "x"), (1, "mail a@b.example now", "x"), (2, None, None), (None, "", "y")],
                                 "doc_id long, text string, found string")
    rows = pd.mask_documents(docs).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [(1, "mail <EMAIL> now", "x"), (1, "mail <EMAIL> now", "x"), (2, None, None), (None, "", "y")], key=str)
    assert pd.personal_data_report(docs).agg({"n_email": "sum"}).head()[0] == 2
    assert pd.personal_data_report(docs.limit(0)).count() == 0
