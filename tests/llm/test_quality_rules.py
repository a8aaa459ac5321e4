"""Figures equal those of a plain count over each text; lines that many documents of a host share are removed."""

import random
import re
from collections import Counter

from cartwheel.llm import quality_rules


def plain_figures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated), failed)


def test_figures_equal_a_plain_count(spark):
    pick = random.Random(3)
    texts = [None, "", " \n\t", "one", "a b", "a a a a", "a b c a b c", "x\nx\n x\nx", "    é", "<b>|</b> #1 $5 100%"]
    for size in (10, 49, 50, 51, 300, 3000):
        for vocabulary in (3, 12, 5000):
            texts.append("".join(f"w{pick.randrange(vocabulary)}" + pick.choice([" ", "\n", "\r\n", " \t"]) for _ in range(size)))
    # A column named like a figure is replaced; repeated rows are measured each.
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)] + [(3, "one", "old")], "doc_id long, text string, n_words string")
    got = quality_rules.measured(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert sorted(map(tuple, got.collect())) == sorted((i, *plain_figures(t)) for i, t in [*enumerate(texts), (3, "one")])


def test_documents_of_shared_lines_are_depleted(spark):
    pick = random.Random(4)
    own = lambda words: " ".join(f"w{pick.randrange(10**6)}" for _ in range(words))
    menu = own(60)
    docs = [(i, f"{own(200)}\n{menu}", "a") for i in range(12)]  # enough of their own is left
    docs += [(100, f"{own(5)}\n{menu}", "a"), (101, f"{own(5)}\n{menu}", "b"), (102, f"{own(5)}\n{menu}", None)]
    copied = own(80)
    docs += [(200 + i, copied, "a") for i in range(30)]  # copies do not make their own line a shared one
    docs += [(None, own(70), "a"), (None, None, "a"), (300, own(70), "a"), (300, own(70), "a")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string")
    judged = quality_rules.judged(frame).collect()
    assert len(judged) == len(docs)
    assert [r.id for r in judged if not r.kept and r.id is not None] == [100]
    assert {r.removed_words for r in judged if r.id is not None and r.id < 12} == {60}
    kept = quality_rules.only_kept(frame)
    assert kept.columns == frame.columns and kept.count() == len(docs) - 2
    assert quality_rules.only_kept(frame.limit(0)).count() == 0


def letters(pick, words):
    return " ".join("".join(pick.choices("abcdefghijklmnop", k=7)) for _ in range(words))


def test_lines_shared_together_are_all_counted(spark):
    """Several lines that stand in every document of a host are each boilerplate."""
    pick = random.Random(6)
    menu = [letters(pick, 4) for _ in range(20)]
    docs = [(i, "\n".join([*menu, letters(pick, 24)]), "a") for i in range(50)]
    judged = quality_rules.judged(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()
    assert [(r.removed_words, r.kept) for r in judged] == [(80, False)] * 50


def test_one_of_many_near_copies_stays_whole(spark):
    pick = random.Random(7)
    menu, lines = letters(pick, 8), [letters(pick, 12) for _ in range(20)]
    docs = [(i, "\n".join([menu, *lines[:i], letters(pick, 12), *lines[i + 1:]]), "a") for i in range(20)]
    docs += [(100 + i, f"{menu}\n{letters(pick, 80)}", "a") for i in range(20)]
    judged = quality_rules.judged(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()
    kept = [r for r in judged if r.id < 100 and r.kept]
    assert 1 <= len(kept) <= 3 and all(r.removed_words == 0 for r in kept)
    assert all(r.kept and r.removed_words == 8 for r in judged if r.id >= 100)


def test_long_notices_count_in_hosts_of_any_size(spark):
    """A notice in fewer than 1 % of a large host's documents is boilerplate; a short line as frequent is not."""
    pick = random.Random(8)
    notice = letters(pick, 60)
    docs = [(i, f"{notice}\nread more\n{letters(pick, 5)}", "a") for i in range(110)]
    docs += [(1000 + i, letters(pick, 2), "a") for i in range(12_000)]
    judged = quality_rules.judged(spark.createDataFrame(docs, "doc_id long, text string, source string")).where("id < 1000")
    assert {r.removed_words for r in judged.collect() if not r.kept} == {60}


def test_kept_texts_lose_boilerplate_lines(spark):
    pick = random.Random(9)
    own = [(letters(pick, 60), letters(pick, 9)) for _ in range(12)]
    docs = [(i, f"{a}\n\nAll  rights reserved {i}\n{b}\n", "a", -1) for i, (a, b) in enumerate(own)]
    docs += [(None, docs[0][1], "a", -1), (50, letters(pick, 60), "b", -1)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string, n_chars int")
    kept = quality_rules.only_kept(frame)
    assert kept.schema == frame.schema
    rows = {r.doc_id: r for r in kept.collect()}
    # Numbers of one digit are alike in a line; those of two digits make another line.
    assert [rows[i].text for i in range(10)] == [f"{a}\n\n{b}\n" for a, b in own[:10]]
    assert all(rows[i].n_chars == len(rows[i].text) for i in range(10)) and rows[None].text == rows[0].text
    assert [tuple(rows[i]) for i in (10, 11, 50)] == [docs[10], docs[11], docs[-1]]
