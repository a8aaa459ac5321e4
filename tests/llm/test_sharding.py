"""A further shard takes rows only into itself, shards are near equal, and slots have no gaps."""

from pyspark.sql import functions as F

from cartwheel.llm import sharding


def test_growth_moves_rows_only_to_the_new_shard(spark):
    keys = spark.range(20000).select(*[sharding.jump_shard(F.xxhash64("id"), n).alias(f"s{n}") for n in (1, 7, 8, 9)]).toPandas()
    assert set(keys.s1) == {0}
    for less, more in ((7, 8), (8, 9)):
        moved = keys[keys[f"s{less}"] != keys[f"s{more}"]]
        assert set(moved[f"s{more}"]) == {less}
        assert abs(len(moved) / len(keys) - 1 / more) < 0.02
    assert keys.s8.value_counts().between(2250, 2750).all()


def test_slots_have_no_gaps(spark):
    rows = [(i, f"text {i}", "old") for i in range(500)] + [(7, "same", "old")] * 300 + [(None, None, None), (None, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot string")
    back = sharding.write_shards(docs, 8).toPandas()
    assert len(back) == len(rows)
    assert back[back.doc_id == 7].shard.nunique() == 1
    for _, shard in back.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    assert sharding.write_shards(docs.limit(0), 8).count() == 0
