"""All names, numbers and addresses here are made up for the test."""

import random
import re

from strata.llm import surrogates as s

KEY = b"only for tests"


def test_numbers_are_permuted_and_keep_their_form():
    m = s.Surrogates(KEY)
    assert sorted(m.permuted(v, 1000) for v in range(1000)) == list(range(1000))
    right = [v for v in range(3000) if s.luhn(v)]
    assert len({m.permuted(v, 3000, s.luhn) for v in right}) == len(right) and all(s.luhn(m.permuted(v, 3000, s.luhn)) for v in right)
    new = m.digits("+1 (337) 555-7349", 1)
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", new) and new != "+1 (337) 555-7349"


def test_same_entity_same_surrogate_and_others_stay_apart(spark, monkeypatch):
    monkeypatch.setitem(s.SYLLABLES, "latin", ["ba", "do"])  # so few spellings that clashes are certain
    rnd = random.Random(2)
    mails = [f"user.{i}@mail{i % 3}.example.com" for i in range(40)]
    rows = [(i, f"é Write to {rnd.choice(mails)}### or {rnd.choice(mails).upper()}, call +1 (555) 010-{i:04}. 4111 1111 1111 1111! 10.0.0.{i}", "x") for i in range(150)]
    rows += [(500, "Frau Müller met Mr. John SMITH. Mrs Smith; Господин Иванов", "x"), (501, None, "x"), (501, "", "x"), (None, "x" * 300_000, "x"), (502, "in 2024-01-02, 3.14159 and 12345", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, entities string")
    got = s.replace_personal_data(docs.withColumn("old", docs.text), KEY, ["doc_id", "old"]).collect()
    assert len(got) == len(rows)
    new_of = {}
    for r in got:
        old = r.old or ""
        for e in r.entities:
            assert e.surrogate in r.text
            new_of.setdefault((e.kind, old[e.start:e.past].lower()), set()).add(e.surrogate)
        if r.doc_id is not None and r.doc_id < 500:
            assert [e.kind for e in r.entities] == ["email", "email", "phone", "card", "ip"] and "@mail0" not in r.text
    assert all(len(v) == 1 for v in new_of.values())
    assert len({next(iter(v)) for v in new_of.values()}) == len(new_of)
    text = {r.old: r.text for r in got}
    assert text[None] == text[""] == "" and all(text[t] == t for _, t, _ in rows[-2:])
    named = re.fullmatch(r"Frau (\w+) met Mr\. (\w+) ([A-Z]+)\. Mrs (\w+); Господин ([а-яА-Я]+)", text[rows[150][1]])
    assert named and named[3].lower() == named[4].lower() and named[2][0].isupper()


def test_all_mentions_of_a_name_get_its_surrogate():
    def new(text):
        out, at = "", 0
        for _, start, past, surrogate, _ in s.Surrogates(KEY).find(text):
            out, at = out + text[at:start] + surrogate, past
        return out + text[at:]

    got = new("Weber came. Dr. Anna Weber spoke. Weber said: Anna's and WEBERS Weber-Haus, Frau Anna, weber, Webern")
    m = re.fullmatch(r"(\w+) came\. Dr\. (\w+) (\w+) spoke\. (\w+) said: (\w+)'s and (\w+)S (\w+)-Haus, Frau (\w+), weber, Webern", got)
    assert m and m[1] == m[3] == m[4] == m[7] == m[6].capitalize() != "Weber" and m[2] == m[5] == m[8] != "Anna"


def test_more_number_formats():
    m = s.Surrogates(KEY)
    for kind, text in [("phone", "01 23 45 67 89"), ("phone", "+33 1 23 45 67 89"), ("ssn", "123-45-6789"), ("iban", "DE89 3704 0044 0532 0130 00"),
                       ("iban", "GB29NWBK60161331926819"), ("ipv6", "2001:db8::8a2e:370:7334"), ("ipv6", "2001:0db8:0:0:0:8a2e:0370:7334")]:
        (got,) = m.find(f"It is {text}, he said.")
        assert got[:3] == (kind, 6, 6 + len(text)) and got[3] != text
        if kind == "iban":
            assert s.checks_out(got[3], int("".join(c for c in got[3] if c.isdecimal())))
    assert not list(m.find("at 12:30:45 std::abs and a::b, x :: Int, 2024-01-02 10:11:12"))


def test_more_names_than_spellings(spark, monkeypatch):
    monkeypatch.setitem(s.SYLLABLES, "latin", ["ba", "do"])
    monkeypatch.setattr(s, "LENGTHS", {"email": 1, "surname": 1, "given": 1})
    names = ["N" + "".join(chr(97 + int(c)) for c in f"{i:03}") for i in range(60)]
    docs = spark.createDataFrame([(f"Mrs {n} Miller. {n} left.",) for n in names], "text string")
    got = [re.fullmatch(r"Mrs (\w+) (\w+)\. (\w+) left\.", r.text) for r in s.replace_personal_data(docs, KEY, []).collect()]
    assert all(m[1] == m[3] for m in got) and len({m[1] for m in got}) == 60 and len({m[2] for m in got}) == 1
