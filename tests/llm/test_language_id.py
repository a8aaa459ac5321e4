"""Held-out accuracy on made-up languages, and texts without a language."""

import random

from cartwheel.llm import language_id

SYLLABLES = {"aa": "the and ing ion er", "bb": "der und ich sch ung", "cc": "que les ion eau ê"}


def test_held_out_accuracy(spark):
    pick = random.Random(2)

    def text(lang: str) -> str:
        return " ".join("".join(pick.choice(SYLLABLES[lang].split()) for _ in range(pick.randrange(1, 4))) for _ in range(pick.randrange(3, 40)))

    rows = [(i, text(lang), lang) for i in range(300) for lang in [pick.choice(list(SYLLABLES))]]
    frame = spark.createDataFrame(rows + [(900, None, "aa"), (901, "the", None)], "doc_id long, text string, lang string")
    model = language_id.train(frame.where("doc_id % 3 > 0"))
    assert model.languages == list(SYLLABLES)
    odd = spark.createDataFrame([(1000, None, "x"), (1001, "", "x"), (1002, "12 ½ !", "x")], frame.schema)
    got = {r.doc_id: r for r in language_id.predicted(frame.unionByName(odd), model).collect()}
    held_out = [r for r in rows if r[0] % 3 == 0]
    assert sum(got[i].lang_pred == lang for i, _, lang in held_out) >= 0.97 * len(held_out)
    assert all(0 <= r.score <= 1 for r in got.values())
    assert [got[i].lang_pred for i in (900, 1000, 1001, 1002)] == ["und"] * 4


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language_id.train(none)
    assert language_id.predicted(spark.createDataFrame([(1, "text", "a")], none.schema), model).first().lang_pred == "und"
