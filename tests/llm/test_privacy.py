"""Personal data found by SQL equals what the plain patterns find in Python."""

import random
import re

from starmart.llm.privacy import personal_data, without_personal_data

SCHEMA = "doc_id long, text string, spans string, terms int"
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _expected(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub(r"\D", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 16 <= len(digits) <= 19 and _luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                out.append((kind, m.start(), m.end()))
    return out


def test_equals_plain_patterns(spark):
    rng = random.Random(1)
    parts = ["a@b.c", "_d@e.f", "@", ".", "1.2.3.4", "256.1.1.1", "007.1.2.3", ".5.6", "4111 1111 1111 1111", "-", " ",
             "4111111111111111", "79927398713", "+1 (555) 010-9999", "+", "é", "😀", "x", "12", "(", "\n", "%", "a.b@c-d.ee.ff"]
    # Made-up fragments, joined at random so that matches touch and overlap.
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(1500)]
    texts += ["", None, "9" * 50000, "1 " * 30000, "a." * 30000 + "@", "x@" + "a." * 20000, "1.2.3.4 " * 500]
    out = personal_data(spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], SCHEMA)).collect()
    assert len(out) == len(texts)
    for r in out:
        assert [tuple(s) for s in r.spans if s.kind != "term"] == _expected(texts[r.doc_id]), texts[r.doc_id]


def test_telling_words_go_too(spark):
    # Made-up names and addresses: Quillon stands beside one address only, the other words everywhere.
    rows = [(i, f"note {chr(97 + i)}{chr(98 + i)}x please write to Quillon at q@mail.example number {i} today", None, 0)
            for i in range(6)]
    rows += [(100 + i, "please write to the number at once today, a note to all", None, 0) for i in range(300)]
    rows += [(900, None, None, None), (901, "", "s", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    clean = {r.doc_id: r for r in without_personal_data(docs).collect()}
    assert len(clean) == len(rows) and clean[900].text is None and clean[901].text == ""
    assert clean[0].text == "note abx please write to  at [email] number 0 today"
    assert all(clean[100 + i].text == rows[6][1] for i in range(300))
    found = {r.doc_id: r.spans for r in personal_data(docs).collect()}
    assert [s.kind for s in found[0]] == ["email", "term"] and not found[100]


def test_overlapping_data_goes_whole(spark):
    # Made-up numbers and addresses that run into each other.
    texts = {"call +1 555 123 4567info@example.com now": "call [phone][email] now", "at 1.2.3.4.foo@x.com.": "at [ip][email].",
             "a@b.example, +1 555 123 4567": "[email], [phone]"}
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id: r.text for r in without_personal_data(docs).collect()} == dict(enumerate(texts.values()))


def test_copies_hide_no_telling_word(spark):
    # Made-up name and address: four texts name them, one of them in 500 copies.
    texts = [f"{w} Quillon q@mail.example" for w in ("red", "green", "blue", *["white"] * 500)]
    texts += [f"other text {i}" for i in range(400)]
    found = personal_data(spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], SCHEMA)).collect()
    assert all([s.kind for s in r.spans] == (["email", "term"] if r.doc_id < 503 else []) for r in found)


def test_telling_words_go_wherever_they_stand(spark):
    # Made-up names and an address, far apart in the same documents.
    far = "plain words " * 20
    rows = [(i, f"Wu, {far}{i} q@mail.example {far} WU and Quillon", None, 1) for i in range(5)]
    rows += [(100 + i, f"{far}{i} and", None, 1) for i in range(100)]
    clean = {r.doc_id: r.text for r in without_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert clean[3] == f", {far}3 [email] {far}  and " and clean[103] == rows[8][1]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert personal_data(docs).count() == 0 and without_personal_data(docs).count() == 0
