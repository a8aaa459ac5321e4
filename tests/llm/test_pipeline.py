"""Each stage of the corpus pipeline does its part on made-up documents, and clean ones stay."""

import random

from tokenizers import Tokenizer

import corpus_pipeline
from cartwheel.llm.queries import tokenizer_file


def test_every_stage_takes_effect(spark, scratch_dir):
    pick = random.Random(5)
    prose = lambda words: " ".join(f"w{pick.randrange(10**6)}" for _ in range(words))
    clean, original, passage = [prose(90) for _ in range(4)], prose(120), prose(30)
    near = original.rsplit(" ", 1)[0] + " other"
    texts = dict(enumerate(clean))
    texts |= {10: "too short", 11: None, 20: original, 21: near, 22: original}
    texts |= {30: f"{prose(40)} {passage} {prose(40)}", 40: f"{prose(80)} write to ann.bell@shop.example.com today"}
    docs = [(i, t, "en", "site", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    result = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert sorted(result) == [0, 1, 2, 3, 20, 40]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for i, text in enumerate(clean):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert list(result[i].token_ids) == ids
        assert result[i].decoded == tokenizer.decode(ids, skip_special_tokens=False)
    assert "bell" not in result[40].decoded and result[40].n_tokens == len(result[40].token_ids)


def test_one_row_of_each_class_stays(spark, scratch_dir):
    """Repeated and missing ids neither save a near copy nor drop a different text."""
    pick = random.Random(6)
    first, second, third, fourth = (" ".join(f"w{pick.randrange(10**6)}" for _ in range(80)) for _ in range(4))
    rows = [(3, first), (5, first), (5, second), (7, third), (7, f"{third} more"), (None, fourth), (None, f"{fourth} more"), (None, second)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(r) for r in corpus_pipeline.one_of_each_class(spark, docs, scratch_dir).collect()]
    assert len(left) == 4 and {(3, first), (5, second)} < set(left)
    assert sorted((i is None, text.removesuffix(" more")) for i, text in left) == sorted(
        [(False, first), (False, second), (False, third), (True, fourth)])
