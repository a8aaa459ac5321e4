"""Alignment of two tokenizers over the same texts, with how many documents link each pair of tokens.

Both tokenizers cut a text's bytes into tokens.  Places where tokens of both end cut the text into
groups, and tokens whose bytes overlap are linked.  A table maps each token of the first
tokenizer to the one with the same bytes in the second.  Most links are of that kind: the documents that hold
them are counted in one vector as long as the vocabulary.  Only other links are counted as pairs.

Counts come back to the documents the same way: the vector and the most frequent pairs
are sent to every task, and only rarer pairs are joined.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from cartwheel.llm.shingles import text_chunks
from cartwheel.llm.tables import merge_arrays, pack, start

# How texts are split before byte-pair merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# At most this many pairs are each in more than this fraction of all pairs of a document: they go to every task.
FREQUENT_PAIRS = 200_000
_FIGURES = ("n_a", "n_b", "n_groups", "n_links")
_LINKS = ("same", "same_times", "pairs", "pair_times")


class TokenizerPair:
    """A byte-level BPE file (a) and a SentencePiece model (b), with the bytes of their tokens."""

    def __init__(self, path_a: str, path_b: str):
        import sentencepiece
        import tiktoken

        with open(path_a, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"] for t in spec["added_tokens"] if t["special"]}
        # Printable bytes stand for themselves, the others for the code points from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        # Ids follow the order of the merges, so they serve as ranks.
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        self.size_b = self.b.get_piece_size()
        self.bytes_b = [self._piece(i) for i in range(self.size_b)]
        self.length_a = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.length_b = np.array([len(t) for t in self.bytes_b])
        # Single bytes are only used where no piece has them, so pieces come last.
        ids = {self.bytes_b[i]: i for i in sorted(range(self.size_b), key=lambda i: not self.b.is_byte(i))}
        self.same = np.full(len(self.length_a), -1)
        for token, i in ranks.items():
            self.length_a[i] = len(token)
            self.same[i] = ids.get(token, -1)
        self.digits = _digits(max(len(self.length_a), self.size_b))

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def tokens(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Token ids of each text after a space; none where b can't give the text back."""
        found_a, found_b, none = [], [], np.zeros(0, np.int64)
        for text, ids in zip(texts, self.b.encode([t or "" for t in texts], num_threads=1)):
            whole = bool(text) and b"".join(map(self.bytes_b.__getitem__, ids)) == b" " + text.encode()
            found_b.append(np.array(ids, dtype=np.int64) if whole else none)
            found_a.append(self.a.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64) if whole else none)
        return found_a, found_b


def _digits(size: int) -> np.ndarray:
    """Decimal digits of 0 to size - 1 as bytes, filled up with zero bytes, and one free place."""
    text = np.char.mod("%d", np.arange(size)).astype("S")
    return np.pad(text.view(np.uint8).reshape(size, -1), ((0, 0), (0, 1)))


@lru_cache(maxsize=1)
def loaded(path_a: str, path_b: str) -> TokenizerPair:
    return TokenizerPair(path_a, path_b)


def aligned(docs: DataFrame, path_a: str, path_b: str, text_column: str = "text") -> DataFrame:
    """Replace each text by its alignment; other columns stay, but for those of the new names.

    n_a, n_b, n_groups and n_links count tokens, groups and linked token occurrences.  ``groups`` lists the ids as
    ``a1,a2|b1;a3|b2,b3``.  ``same`` and ``pairs`` hold each link once: the a id where b has the same bytes, else
    a id * 2**32 + b id; ``same_times`` and ``pair_times`` say how often.  A text that is NULL, empty or not given back
    exactly by the second tokenizer has no tokens.  Both files must be readable by every executor.
    """
    start(docs.sparkSession)
    others = [c for c in docs.columns if c not in (text_column, *_FIGURES, "groups", *_LINKS)]
    docs = docs.select(*others, F.col(text_column).cast("string").alias(text_column))
    kinds = [*[(f, LongType()) for f in _FIGURES], ("groups", StringType()), ("same", ArrayType(IntegerType())),
             ("same_times", ArrayType(IntegerType())), ("pairs", ArrayType(LongType())), ("pair_times", ArrayType(IntegerType()))]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = loaded(path_a, path_b)
        for batch in batches:
            for row, end, _, _ in text_chunks(batch.column(len(others))):
                part = batch.slice(row, end - row)
                columns = _alignment(pair, *pair.tokens(part.column(len(others)).to_pylist()))
                yield pa.record_batch([*part.columns[:-1], *columns], names=[*others, *(k for k, _ in kinds)])

    return docs.mapInArrow(align, StructType([*docs.schema.fields[:-1], *(StructField(*k) for k in kinds)]))


def _alignment(pair: TokenizerPair, texts_a: list[np.ndarray], texts_b: list[np.ndarray]) -> list[pa.Array]:
    """The new columns of :func:`aligned` for consecutive texts, worked out on their joined bytes."""
    a, b = np.concatenate(texts_a), np.concatenate(texts_b)
    n_a, n_b = np.array([len(t) for t in texts_a]), np.array([len(t) for t in texts_b])
    end_a, end_b = np.cumsum(pair.length_a[a]), np.cumsum(pair.length_b[b])
    size = int(end_a[-1]) if len(a) else 0
    in_a, in_b = np.zeros(size + 1, dtype=bool), np.zeros(size + 1, dtype=bool)
    in_a[end_a], in_b[end_b] = True, True
    # Between two neighbouring ends, exactly one token of each side overlaps.
    ends = np.flatnonzero(in_a | in_b)
    ends_a, ends_b = in_a[ends], in_b[ends]
    link_a, link_b = a[np.cumsum(ends_a) - ends_a], b[np.cumsum(ends_b) - ends_b]
    text_ends = np.concatenate([[0], end_a])[np.cumsum(n_a)]
    bounds = np.concatenate([[0], np.searchsorted(ends, text_ends, side="right")])
    text = np.repeat(np.arange(len(n_a)), np.diff(bounds))
    closes = np.concatenate([[0], np.cumsum(ends_a & ends_b)])
    same = pair.same[link_a] == link_b
    width = len(pair.length_a)
    same_keys, same_times = np.unique(text[same] * width + link_a[same], return_counts=True)
    keys, times = np.unique((text[~same] * width + link_a[~same]) * pair.size_b + link_b[~same], return_counts=True)
    pairs = (keys // pair.size_b % width << 32) + keys % pair.size_b

    def lists(owner: np.ndarray, *values: np.ndarray) -> list[pa.Array]:
        offsets = pa.array(np.searchsorted(owner, np.arange(len(n_a) + 1)).astype(np.int32))
        return [pa.ListArray.from_arrays(offsets, pa.array(v)) for v in values]

    return [pa.array(n_a), pa.array(n_b), pa.array(np.diff(closes[bounds])), pa.array(np.diff(bounds)),
            _listed(pair, a, b, in_a & in_b, end_a, end_b, n_a, n_b),
            *lists(same_keys // width, (same_keys % width).astype(np.int32), same_times.astype(np.int32)),
            *lists(keys // pair.size_b // width, pairs, times.astype(np.int32))]


def _listed(pair: TokenizerPair, a: np.ndarray, b: np.ndarray, cut: np.ndarray, end_a: np.ndarray, end_b: np.ndarray,
            n_a: np.ndarray, n_b: np.ndarray) -> pa.Array:
    """The groups' ids as text: a's tokens of a group stand before b's."""
    last_a, last_b = cut[end_a], cut[end_b]
    all_a, all_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    place_a = np.arange(len(a)) + np.concatenate([[0], all_b])[group_a]
    place_b = np.arange(len(b)) + all_a[group_b]
    rows = np.empty((len(a) + len(b), pair.digits.shape[1]), dtype=np.uint8)
    rows[place_a], rows[place_b] = pair.digits[a], pair.digits[b]
    rows[place_a, -1], rows[place_b, -1] = np.where(last_a, ord("|"), ord(",")), np.where(last_b, ord(";"), ord(","))
    ends = np.cumsum(n_a + n_b)
    rows[ends[n_a > 0] - 1, -1] = 0
    sizes = np.concatenate([[0], np.cumsum((rows != 0).sum(axis=1))])
    offsets = np.concatenate([[0], sizes[ends]]).astype(np.int32)
    return pa.StringArray.from_buffers(len(n_a), pa.py_buffer(offsets), pa.py_buffer(rows[rows != 0]))


def with_link_counts(rows: DataFrame) -> DataFrame:
    """Replace the links of written :func:`aligned` rows by n_best and count_sum.

    A link's count is the number of rows that hold it.  ``count_sum`` adds the counts of a row's links up;
    ``n_best`` says how many of its links have the highest count of all links of their a id.
    ``rows`` needs a column row_id without repeats.
    """
    spark = rows.sparkSession
    size = 1 + (rows.select(F.array_max("same").alias("a")).union(rows.select((F.array_max("pairs") / 2 ** 32).cast("int")))
                .agg(F.max("a")).first()[0] or 0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, dtype=np.int64)
        for batch in batches:
            counts += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        yield pa.record_batch([pa.array([pack(counts)], pa.binary())], names=["part"])

    same = merge_arrays(rows.select("same").mapInArrow(count, "part binary"), np.add, np.zeros(size, dtype=np.int64))
    counts = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents")).checkpoint()
    best = same.copy()
    # At most one row for each id of the vocabulary.
    for a, most in counts.groupBy(F.shiftright("pair", 32)).agg(F.max("documents")).toLocalIterator():
        best[a] = max(best[a], most)
    total = counts.agg(F.sum("documents")).first()[0] or 0
    # Fewer than FREQUENT_PAIRS pairs can be that frequent.
    frequent = np.array(sorted(map(tuple, counts.where(F.col("documents") * FREQUENT_PAIRS > total).collect())), dtype=np.int64).reshape(-1, 2)
    shared = spark.sparkContext.broadcast((same, best, frequent))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same, best, frequent = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            row_ids, ids, id_times, pairs, pair_times = batch.columns
            def owners(lists: pa.Array) -> np.ndarray:
                return np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            def summed(owner: np.ndarray, values: np.ndarray) -> np.ndarray:
                sums = np.zeros(batch.num_rows, dtype=np.int64)
                np.add.at(sums, owner, values)
                return sums
            owner, a, times = owners(ids), ids.flatten().to_numpy(), id_times.flatten().to_numpy().astype(np.int64)
            n_best, count_sum = summed(owner, times * (same[a] == best[a])), summed(owner, times * same[a])
            owner, pair, times = owners(pairs), pairs.flatten().to_numpy(), pair_times.flatten().to_numpy().astype(np.int64)
            at = np.minimum(np.searchsorted(frequent[:, 0], pair), max(len(frequent) - 1, 0))
            known = frequent[at, 0] == pair if len(frequent) else np.zeros(len(pair), dtype=bool)
            documents = frequent[at[known], 1]
            n_best += summed(owner[known], times[known] * (documents == best[pair[known] >> 32]))
            count_sum += summed(owner[known], times[known] * documents)
            ends = pa.array(np.searchsorted(owner[~known], np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.record_batch([row_ids, pa.array(n_best), pa.array(count_sum), pa.ListArray.from_arrays(ends, pa.array(pair[~known])),
                                   pa.ListArray.from_arrays(ends, pa.array(times[~known]))],
                                  names=["row_id", "n_best", "count_sum", "rare", "times"])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair, documents = (c.to_numpy() for c in batch.columns)
            yield batch.append_column("is_best", pa.array(shared.value[1][pair >> 32] == documents))

    found = rows.select("row_id", *_LINKS).mapInArrow(
        look_up, "row_id long, n_best long, count_sum long, rare array<long>, times array<long>").checkpoint()
    rare = (counts.where(F.col("documents") * FREQUENT_PAIRS <= total)
            .mapInArrow(judge, "pair long, documents long, is_best boolean"))
    links = found.select("row_id", F.arrays_zip("rare", "times").alias("links")).select("row_id", F.inline("links").alias("pair", "times"))
    joined = links.join(rare, "pair").select("row_id", F.when(F.col("is_best"), F.col("times")).otherwise(0).alias("n_best"),
                                             (F.col("times") * F.col("documents")).alias("count_sum"))
    sums = (found.select("row_id", "n_best", "count_sum").unionByName(joined)
            .groupBy("row_id").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return rows.drop(*_LINKS, "n_best", "count_sum").join(sums, "row_id").drop("row_id")
