"""Encoding equals the tokenizer library's own, for ordinary, odd and unsplit texts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from cartwheel.llm import bpe

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no tokenizer files")


def texts() -> list[str | None]:
    pick = random.Random(5)
    latin = [chr(c) for c in range(256)] + list("''''   sstdm")
    wide = latin + list("œŸλΣς中文é́İ１² ﬁ")
    return [
        None, "", " ", "a", "The theatre's cats don't   run.\n42nd", "<|endoftext|>the<|startoftext|> end",
        "ab" * 9000, "x" + "ther" * 5000 + " tail's 12", "é" * 5000, "a" * 4097 + "<|endoftext|>" + "!" * 8195,
        "".join(pick.choice("acgt") for _ in range(30_000)), "".join(pick.choice("theraninong") for _ in range(50_001)),
        *("".join(pick.choice(latin) for _ in range(pick.randrange(200))) for _ in range(300)),
        *("".join(pick.choice(wide) for _ in range(pick.randrange(60))) for _ in range(200)),
    ]


def test_encoding_and_decoding_equal_the_library(spark):
    rows = [(i, t, "kept") for i, t in enumerate(texts())]
    frame = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    got = {r.doc_id: r for r in bpe.decoded(bpe.encoded(frame, PATH), PATH).collect()}
    library = Tokenizer.from_file(PATH)
    assert len(got) == len(rows)
    for i, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].token_ids == ids, (i, (text or "")[:60])
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_empty_table(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decoded(bpe.encoded(frame, PATH), PATH).count() == 0
