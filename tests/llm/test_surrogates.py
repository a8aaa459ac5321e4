"""Surrogates: format, coreference, distinctness, and texts that must not change."""

import re

from cartwheel.llm import surrogates

# Made up for the test; no address, number or key here belongs to anyone.
TEXTS = [
    "Write to anna.lee07@corp.example.com or ANNA.LEE07@CORP.EXAMPLE.COM, call +1 (017) 555-7713.",
    "Call +1 017 555 7713! Card 4000123412341234, again 4000-1234-1234-1234; host 10.20.30.40.",
    "token = \"24be64439e3e49cf46b2d7c90f3602a3d0b907ff\" 078-05-1120",
    "Mrs. Anna Lee met Mr Lee and г-жа Иванова; later Mrs. Anna Lee left.",
    "Nothing private in 2024-01-31, version 1.2.3, room 1234, Mr. nobody.",
    "", None, "10.20.30.40", "10.20.30.40",
]


def test_surrogates(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, place string")
    got = {r.doc_id: r for r in surrogates.pseudonymised(frame, key="k").collect()}
    assert len(got) == len(rows) and all(r.place == "x" for r in got.values())
    text = {i: r.text for i, r in got.items()}
    for secret in ("anna", "corp", "7713", "4000", "10.20.30.40", "24be64", "078-05", "Anna", "Иванова"):
        assert all(secret.lower() not in (t or "").lower() for t in text.values()), secret
    low, high = re.findall(r"\S+@\S+[a-zA-Z]", text[0])
    assert low.upper() == high and low.endswith(".example.org")
    phone, again = re.search(r"\+[\d ()-]+\d", text[0])[0], re.search(r"\+[\d ]+", text[1])[0]
    assert re.fullmatch(r"\+\d \(\d{3}\) \d{3}-\d{4}", phone)
    assert re.sub(r"\D", "", phone) == re.sub(r"\D", "", again)
    card, dashed = re.search(r"Card (\d{16}), again (\d{4}-\d{4}-\d{4}-\d{4});", text[1]).groups()
    assert card == dashed.replace("-", "")
    assert re.fullmatch(r'token = "[0-9a-f]{40}" \d{3}-\d{2}-\d{4}', text[2])
    first, single, russian, last = re.fullmatch(
        r"Mrs\. (\w+ \w+) met Mr (\w+) and г-жа ([а-яА-Я]+); later Mrs\. (\w+ \w+) left\.", text[3]).groups()
    assert first == last and len({first, single, russian}) == 3
    assert [text[i] for i in (4, 5, 6)] == TEXTS[4:7] and [got[i].n_replaced for i in (4, 5, 6)] == [0, 0, 0]
    assert text[7] == text[8] and got[7].n_replaced == 1


def test_distinct_under_collisions(spark):
    """Short addresses collide at first, and still all get different surrogates."""
    frame = spark.createDataFrame([(i, f"{a}{b}@x.example.com") for i, (a, b) in enumerate(
        (a, b) for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnopqrstuvwxyz")], "doc_id long, text string")
    texts = [r.text for r in surrogates.pseudonymised(frame, key="k").collect()]
    assert len(set(texts)) == len(texts) == 26 * 26


def test_empty_table(spark):
    assert surrogates.pseudonymised(spark.createDataFrame([], "text string"), key="k").count() == 0
