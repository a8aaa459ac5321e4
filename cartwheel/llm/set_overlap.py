"""Exact overlap of the shingle sets of chosen pairs of texts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.shingles import shingle_sets
from cartwheel.llm.tables import merge_arrays, pack, written

# Bits of the filter that names the sets a comparison needs, 4 MB in all.
FILTER_BITS = 25


def set_key(shingles: np.ndarray) -> int:
    """A name for a sorted shingle set: equal sets have equal names."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def compared_sets(texts: DataFrame, pairs: DataFrame, words: int) -> DataFrame:
    """Set sizes and shared shingles of each pair (a, b) of set keys: columns a, b, n_a, n_b, shared."""
    pairs = written(pairs, "pairs")
    return overlaps(pairs, full_sets(texts, pairs.select(F.explode(F.array("a", "b")).alias("key")), words))


def full_sets(texts: DataFrame, keys: DataFrame, words: int) -> DataFrame:
    """Shingles of the named sets: columns key, shingles.

    ``texts`` has a column text and ``keys`` a column key; only sets that it names are sent to other tasks.
    """
    slots = np.uint64(64 - FILTER_BITS)

    def spots(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = keys.view(np.uint64)
        return keys >> slots, (keys * np.uint64(0x9E3779B97F4A7C15)) >> slots

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(1 << FILTER_BITS, dtype=bool)
        for batch in batches:
            for spot in spots(batch.column(0).to_numpy()):
                bits[spot] = True
        yield pa.record_batch([pa.array([pack(np.packbits(bits))], pa.binary())], names=["part"])

    wanted = merge_arrays(keys.mapInArrow(mark, "part binary"), np.bitwise_or, np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8))
    shared_filter = texts.sparkSession.sparkContext.broadcast(wanted)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared_filter.value
        sent: set[int] = set()
        for batch in batches:
            found = []
            for shingles in shingle_sets(batch.column(0), words):
                if not len(shingles):
                    continue
                key = set_key(shingles)
                places = [int(x[0]) for x in spots(np.array([key], dtype=np.int64))]
                if key not in sent and all(bits[x >> 3] >> (7 - (x & 7)) & 1 for x in places):
                    if len(sent) < 100_000:  # copies beyond these are only dropped later
                        sent.add(key)
                    found.append((key, shingles.view(np.int64)))
            if found:
                ends = pa.array(np.cumsum([0, *(len(s) for _, s in found)], dtype=np.int32))
                yield pa.record_batch([pa.array([k for k, _ in found], pa.int64()),
                                       pa.ListArray.from_arrays(ends, pa.array(np.concatenate([s for _, s in found])))],
                                      names=["key", "shingles"])

    kept = (texts.select("text").mapInArrow(sets, "key long, shingles array<long>")
            .join(keys.distinct(), "key", "left_semi").groupBy("key").agg(F.first("shingles").alias("shingles")))
    return written(kept, "sets")


def overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Set sizes and shared shingles of each pair (a, b): columns a, b, n_a, n_b, shared."""
    first, second = (sets.select(F.col("key").alias(name), F.col("shingles").alias(f"shingles_{name}")) for name in "ab")
    return pairs.join(first, "a").join(second, "b").select(
        "a", "b", F.size("shingles_a").cast("long").alias("n_a"), F.size("shingles_b").cast("long").alias("n_b"),
        F.size(F.array_intersect("shingles_a", "shingles_b")).cast("long").alias("shared"))
