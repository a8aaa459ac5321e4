"""Alignments and link counts equal a plain computation with both tokenizer libraries."""

import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwheel.llm import token_alignment
from cartwheel.llm.tables import written
from tests.llm.test_bpe import texts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
pytestmark = pytest.mark.skipif(not os.path.exists(FILES[0]), reason="TOKENIZER_DIR names no tokenizer files")
ALPHABET = {chr(b): b for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}
ALPHABET |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if chr(b) not in ALPHABET)}


def plain(rows: list[str | None]) -> list[tuple]:
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    every, result = [], []
    for text in rows:
        a = [(i, bytes(ALPHABET[c] for c in first.id_to_token(i))) for i in first.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
             for i in (second.encode(text) if text else []) for p in [second.id_to_piece(i)]]
        if b"".join(t for _, t in b) != f" {text}".encode():
            a = b = []
        spans = [[], []]
        for side, tokens in enumerate((a, b)):
            at = 0
            for i, token in tokens:
                spans[side].append((i, at, at + len(token)))
                at += len(token)
        cuts = sorted({s[2] for s in spans[0]} & {s[2] for s in spans[1]})
        groups = [[[str(i) for i, _, end in side if low < end <= high] for side in spans] for low, high in zip([0, *cuts], cuts)]
        links, j = [], 0
        for i, begin, end in spans[0]:
            while j and spans[1][j - 1][2] > begin:
                j -= 1
            while j < len(spans[1]) and spans[1][j][1] < end:
                if spans[1][j][2] > begin:
                    links.append((i, spans[1][j][0]))
                j += 1
        every.append(links)
        result.append((len(a), len(b), len(groups), len(links), ";".join("|".join(map(",".join, g)) for g in groups)))
    counts, best = Counter(link for links in every for link in set(links)), defaultdict(int)
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    return [(*r, sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links)) for r, links in zip(result, every)]


@pytest.mark.parametrize("frequent", [200_000, 300])
def test_alignment_equals_a_plain_one(spark, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    pick = random.Random(3)
    words = ["the", "cats", "Zuverlässigkeit", "été", "中文", "\n\n", "don't", "12345", "<s>", "<|endoftext|>", "\t", "  ", "über", "▁", "😀"]
    rows = [t for t in texts() if t is None or len(t) < 3000]
    rows += [" ".join(pick.choices(words[:-2] if i % 9 else words, k=pick.randrange(40))) for i in range(200)]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, pairs string")
    found = token_alignment.aligned(frame, *FILES).withColumn("row_id", F.monotonically_increasing_id())
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum)
           for r in token_alignment.with_link_counts(written(found, "test")).collect()}
    for i, expected in enumerate(plain(rows)):
        assert got[i] == expected, rows[i]


def test_empty_table(spark):
    found = token_alignment.aligned(spark.createDataFrame([], "doc_id long, text string"), *FILES)
    assert token_alignment.with_link_counts(written(found.withColumn("row_id", F.lit(1).cast("long")), "test")).count() == 0
