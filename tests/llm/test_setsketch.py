"""Near-copy classes equal those of comparing all pairs; register estimates follow the true similarity."""

import random

import numpy as np
import pytest

from cartwheel.llm import setsketch
from tests.llm.test_jaccard_join import brute_force


@pytest.mark.parametrize("words, part", [(4, 80), (5, 90)])
def test_classes_equal_all_pairs(spark, words, part):
    pick = random.Random(words)
    word = lambda: pick.choice(["The", "of", "é", "and"]) if pick.random() < 0.3 else f"w{pick.randrange(4000)}"
    bases = [[word() for _ in range(pick.choice([3, 30, 80]))] for _ in range(12)]
    passage = [word() for _ in range(60)]
    docs = []
    for i in range(260):
        text = list(bases[0] if i % 3 == 0 else pick.choice(bases))
        for _ in range(pick.choice([0, 0, 1, 2, 3, 5])):
            text[pick.randrange(len(text))] = word()
        docs.append((i, pick.choice([" ", "\n", " \t"]).join(text)))
    docs += [(i, " ".join(passage + [word() for _ in range(25)])) for i in range(300, 400)]
    docs += [(900, None), (901, ""), (902, " \n"), (903, "one"), (904, "ONE"), (905, "x" * 700), (906, "x" * 700 + "y")]
    frame = spark.createDataFrame([(*d, "c", 1) for d in docs], "doc_id long, text string, key string, n int")
    rows = setsketch.near_copies(frame, words=words, similarity=(part, 100)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force(docs, words, part, 100)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_repeated_and_missing_ids(spark):
    text = " ".join(map(str, range(30)))
    frame = spark.createDataFrame([(1, text), (1, "something else"), (None, text), (None, "alone"), (2, text + " 30")], "doc_id int, text string")
    rows = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in setsketch.near_copies(frame).collect()}
    assert rows == {(1, 26, 1, True), (1, 1, 1, True), (None, 26, 1, False), (None, 1, None, True), (2, 27, 1, False)}


def test_empty_table(spark):
    assert setsketch.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_registers_merge_and_estimate():
    draw = np.random.default_rng(1)
    shingles = draw.integers(0, 1 << 63, 200_000, dtype=np.uint64)
    whole, first, second = setsketch.registers([shingles, shingles[:90_000], shingles[70_000:]])
    assert (whole == np.maximum(first, second)).all()
    for similarity, possible in ((0.9, True), (0.8, True), (0.45, False), (0.0, False)):
        shared = round(1000 * similarity / (1 + similarity) * 2)
        pairs = [draw.integers(0, 1 << 63, 2000 - shared, dtype=np.uint64) for _ in range(200)]
        a, b = setsketch.registers([p[:1000] for p in pairs]), setsketch.registers([p[-1000:] for p in pairs])
        size = np.full(200, 1000)
        assert setsketch.may_link(a, b, size, size, 0.8).mean() == possible
        assert abs((a == b).mean() - similarity) < 0.02
