"""Classes equal those of comparing all pairs, for near copies, hot groups and odd texts."""

import random
import re

import numpy as np
import pytest

from cartwheel.llm import jaccard_join
from cartwheel.llm.jaccard_join import jaccard_classes, least_difference, sketch


def brute_force(docs, words, part, whole):
    sets, root = {}, {}
    for i, text in docs:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [tuple(found[k:k + words]) for k in range(len(found) - words + 1)] or ([tuple(found)] if found else [])
        sets[i], root[i] = set(runs), i
    for a in sets:
        for b in sets:
            if a < b and sets[a] and whole * len(sets[a] & sets[b]) >= part * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("words, part, levels", [(4, 85, 1), (5, 80, 2), (1, 60, 0)])
def test_classes_equal_all_pairs(spark, words, part, levels):
    pick = random.Random(words)
    word = lambda: pick.choice(["The", "of", "é", "and"]) if pick.random() < 0.3 else f"w{pick.randrange(4000)}"
    bases = [[word() for _ in range(pick.choice([3, 30, 80]))] for _ in range(12)]
    docs = []
    for i in range(260):
        text = list(bases[0] if i % 3 == 0 else pick.choice(bases))
        for _ in range(pick.choice([0, 0, 1, 2, 5])):
            text[pick.randrange(len(text))] = word()
        docs.append((i, pick.choice([" ", "\n", " \t"]).join(text)))
    docs += [(900, None), (901, ""), (902, " \n"), (903, "one"), (904, "ONE"), (905, "x" * 700), (906, "x" * 700 + "y")]
    frame = spark.createDataFrame([(*d, "c") for d in docs], "doc_id long, text string, key string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_classes(frame, words=words, similarity=(part, 100), levels=levels).collect()}
    assert got == brute_force(docs, words, part, 100)


def test_empty_table(spark):
    assert jaccard_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_full_sets_are_compared_only_where_sketches_allow_a_link(spark, monkeypatch):
    # Made-up texts: each two share a rare beginning, but go on with different common passages.
    words = lambda name, count: " ".join(f"{name}_{i}" for i in range(count))
    texts = [f"{words(f'rare{k}', 20)} {words(passage, 60)}" for k in range(8) for passage in ("one", "two")]
    texts += [words("copy", 90), words("copy", 91)]
    compared, compare = [], jaccard_join.compared_sets
    monkeypatch.setattr(jaccard_join, "compared_sets", lambda docs, pairs, n: (compared.append(pairs.count()), compare(docs, pairs, n))[1])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard_classes(docs, words=4, similarity=(85, 100), levels=0).collect()}
    assert got == {i: min(i, 16) for i in range(18)}
    assert compared == [1]


@pytest.mark.parametrize("sizes", [(1, 1), (5, 90), (60, 70), (1000, 1030), (3000, 3000)])
def test_sketches_never_overstate_a_difference(sizes):
    pick = np.random.default_rng(sizes[1])
    pool = pick.integers(0, 1 << 64, size=sizes[1] + 40, dtype=np.uint64)
    for _ in range(20):
        a, b = (np.unique(pick.choice(pool, size, replace=False)) for size in sizes)
        assert least_difference(sketch(a), sketch(b)) <= len(np.setxor1d(a, b))
        assert least_difference(sketch(a), sketch(a)) == 0
