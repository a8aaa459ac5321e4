"""Leaks found equal those of a plain edit-distance search."""

import random
import time

import numpy as np

from cartwheel.llm import decontamination as dc


def best_edits(passage: bytes, text: bytes) -> int:
    row = np.zeros(len(text) + 1, dtype=int)
    for i, c in enumerate(passage):
        new = [i + 1]
        for j, d in enumerate(text):
            new.append(min(row[j] + (c != d), row[j + 1] + 1, new[-1] + 1))
        row = np.array(new)
    return int(row.min())


def test_leaks_equal_brute_force(spark):
    pick = random.Random(3)
    word = lambda: "".join(pick.choice("abcdeé") for _ in range(pick.randrange(1, 8)))
    items = [(i, " ".join(word() for _ in range(pick.choice([2, 12, 25])))) for i in range(12)] + [(90, None), (91, ""), (92, "short")]
    docs = []
    for i in range(60):
        passage = list(pick.choice(items[:12])[1])
        for _ in range(pick.randrange(0, 9)):
            at = pick.randrange(len(passage))
            passage[at:at + pick.randrange(2)] = pick.choice(["x", "", "yz"])
        docs.append((i, " ".join(word() for _ in range(20)) + " " + "".join(passage).upper() + "\n " + " ".join(word() for _ in range(9))))
    docs += [(100, None), (101, ""), (102, items[1][1]), (102, items[1][1])]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int")
    got = dc.leaks(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    index = dc._index([(i, dc._plain(t)) for i, t in items if t])
    wanted = set()
    for doc, text in docs:
        for name, passage, budget in zip(index.names, index.texts, index.budgets):
            if text and best_edits(passage, dc._plain(text)) <= budget:
                wanted.add((doc, name))
    assert {(r.doc_id, r.item_id) for r in got} == wanted and len(wanted) > 20
    texts = dict(docs)
    for r in got:
        assert best_edits(dc._plain(dict(items)[r.item_id]), dc._plain(texts[r.doc_id])[r.begin:r.end]) <= r.edits


def test_lines_to_fill_in_take_no_time(monkeypatch):
    """Made-up questions with gaps against texts of nothing but gaps, and against one that holds a question."""
    questions = [(i, dc._plain(f"Question {i}: the river {i * 7919 % 1000} flows into {'_' * 40} near {'. ' * 20}")) for i in range(1000)]
    index = dc._index(questions)
    start = time.monotonic()
    assert not list(dc._occurrences(b"_" * 100_000, index)) + list(dc._occurrences(b". " * 50_000, index))
    assert time.monotonic() - start < 5
    # Questions that differ in a number or two are found with edits.
    index = dc._index(questions[:20])
    text = b"_" * 50_000 + questions[5][1] + b" _" * 9_000
    whole = sorted(dc._occurrences(text, index))
    assert (5, 50_000, 0) in {(index.names[i], begin, edits) for i, begin, _, edits in whole}
    monkeypatch.setattr(dc, "_COUNTED", 100)
    assert sorted(dc._occurrences(text, index)) == whole


def test_passages_that_say_little_count_as_whole_texts(spark):
    items = spark.createDataFrame([(1, "Yes."), (2, "_" * 30), (3, "yes.")], "item_id long, text string")
    docs = spark.createDataFrame([(1, " YES. "), (2, "Yes. And more."), (3, "_" * 30), (4, "_" * 31)], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in dc.leaks(docs, items).collect()} == {(1, 1), (1, 3), (3, 2)}
    assert sorted(r.doc_id for r in dc.without_leaks(docs, items).collect()) == [2, 4]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert dc.leaks(none, items).count() == 0
    assert dc.leaks(spark.createDataFrame([(1, "some text of a document")], none.schema), items).count() == 0
