"""Benchmark passages in documents, found by the q-gram lemma and verified by banded alignment.

A passage of m characters that occurs with at most k edits shares at least
m - q + 1 - k * q of its q-grams with the document, all on nearby diagonals (place in the
document minus place in the passage).  Shared q-grams are counted in overlapping
bands of diagonals; bands that reach the bound are aligned.  Both sides are
compared in lower case with single spaces, as UTF-8 bytes.

Lines to fill in and the like are made of q-grams that repeat one to three characters.
They stand in too many places to tell passages apart, so neither side counts them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.tables import start

GRAM = 12
# One edit is allowed per so many characters of a passage.
CHARS_PER_EDIT = 20
# Passages are sent to the tasks in blocks of about this many characters.
BLOCK_CHARS = 8_000_000
# Shared q-grams of a text that are counted at a time.
_COUNTED = 4_000_000
_TABLE_BITS = 22


def leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Occurrences of benchmark passages in documents, one row per document row, passage and place.

    Columns: the document's id, the passage's id (item_column), begin and end (bytes in the document's
    text in lower case with single spaces) and edits.  A document with several occurrences of a passage
    gets a row for each band of diagonals that holds one.  NULL and empty texts match nothing.  A passage
    shorter than a q-gram, or one that only repeats up to three characters, says too little to be found inside
    a text: it counts where it is the whole text.  The passages may be any number: each block of them is compared with all documents.
    """
    start(docs.sparkSession)
    slim = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kinds = [slim.schema["id"].dataType.simpleString(), benchmark.schema[item_column].dataType.simpleString()]
    found = None
    for index in _indexes(benchmark, item_column, item_text_column):
        part = slim.mapInArrow(_search(index), f"id {kinds[0]}, item {kinds[1]}, begin long, end long, edits int")
        found = part if found is None else found.unionByName(part)
    return found.withColumnsRenamed({"id": id_column, "item": item_column})


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_text_column: str = "text") -> DataFrame:
    """The documents in which no benchmark passage occurs, as they are; NULL and empty texts stay."""
    start(docs.sparkSession)

    def clean(index):
        @F.pandas_udf("boolean")
        def test(texts: pd.Series) -> pd.Series:
            return texts.map(lambda text: next(_occurrences(_plain(text or ""), index.value), None) is None).astype(bool)
        return test

    for index in _indexes(benchmark, item_text_column, item_text_column):
        docs = docs.where(clean(index)(F.col(text_column).cast("string")))
    return docs


def _indexes(benchmark: DataFrame, item_column: str, text_column: str) -> Iterator:
    """The passages' indexes for the tasks, in blocks of bounded size."""
    items = benchmark.select(F.col(item_column).alias("item"), F.col(text_column).cast("string").alias("text")).where("text IS NOT NULL")
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(_index([(r["item"], _plain(r["text"])) for r in rows]))


@dataclass
class Index:
    """The passages and, for each of their q-grams, where it stands."""

    names: list
    texts: list[bytes]
    budgets: np.ndarray
    needed: np.ndarray
    grams: np.ndarray
    item: np.ndarray
    place: np.ndarray
    table: np.ndarray
    whole: dict[bytes, list[int]]  # passages that only count as a whole text


def _plain(text: str) -> bytes:
    return " ".join(text.lower().split()).encode()


def _grams(text: bytes) -> np.ndarray:
    """A 64-bit hash of the q-gram at each place."""
    count = len(text) - GRAM + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    first = np.ndarray((count,), "<u8", text, offset=0, strides=(1,))
    last = np.ndarray((count,), "<u8", text, offset=GRAM - 8, strides=(1,))
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + last * np.uint64(0xC2B2AE3D27D4EB4F)
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _telling(text: bytes) -> np.ndarray:
    """Places of the q-grams that do more than repeat one to three characters."""
    characters = np.frombuffer(text, dtype=np.uint8)
    repeats = np.zeros(max(len(text) - GRAM + 1, 0), dtype=bool)
    for period in range(1, 4):
        same = np.concatenate([[0], np.cumsum(characters[period:] == characters[:-period])])
        repeats |= same[GRAM - period:][:len(repeats)] - same[:len(repeats)] == GRAM - period
    return np.flatnonzero(~repeats)


def _index(items: list[tuple[object, bytes]]) -> Index:
    found = [(name, text, _telling(text) if len(text) >= GRAM else np.zeros(0, np.int64)) for name, text in items if text]
    found.sort(key=lambda x: not len(x[2]))
    places = [at for _, _, at in found if len(at)]
    whole: dict[bytes, list[int]] = {}
    for i in range(len(places), len(found)):
        whole.setdefault(found[i][1], []).append(i)
    size, telling = np.array([len(t) for _, t, at in found if len(at)], dtype=np.int64), np.array([len(at) for at in places], dtype=np.int64)
    # Short passages get fewer edits, so that at least one q-gram must be shared.
    budgets = np.minimum(size // CHARS_PER_EDIT, (telling - 1) // GRAM)
    all_grams = np.concatenate([*(_grams(t)[at] for (_, t, _), at in zip(found, places)), np.zeros(0, np.uint64)])
    item = np.repeat(np.arange(len(places)), telling)
    place = np.concatenate([*places, np.zeros(0, np.int64)])
    order = np.argsort(all_grams, kind="stable")
    table = np.zeros(1 << _TABLE_BITS, dtype=bool)
    table[all_grams >> np.uint64(64 - _TABLE_BITS)] = True
    return Index([n for n, _, _ in found], [t for _, t, _ in found], budgets, telling - budgets * GRAM,
                 all_grams[order], item[order], place[order], table, whole)


def _search(index):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Index = index.value
        for batch in batches:
            rows = [(i, *hit) for i, text in enumerate(batch.column(1))
                    for hit in _occurrences(_plain(text.as_py() or ""), known)]
            if rows:
                row, item, begin, end, edits = zip(*rows)
                yield pa.record_batch([batch.column(0).take(pa.array(row)), pa.array([known.names[i] for i in item]),
                                       pa.array(begin, pa.int64()), pa.array(end, pa.int64()), pa.array(edits, pa.int32())],
                                      names=["id", "item", "begin", "end", "edits"])
    return search


def _occurrences(text: bytes, known: Index) -> Iterator[tuple[int, int, int, int]]:
    """Passage number, begin, end and edits of each occurrence in a text."""
    yield from ((i, 0, len(text), 0) for i in known.whole.get(text, ()))
    grams = _grams(text)
    at = np.flatnonzero(known.table[grams >> np.uint64(64 - _TABLE_BITS)])
    if not len(at) or not len(known.grams):
        return
    low = np.searchsorted(known.grams, grams[at], side="left")
    count = np.searchsorted(known.grams, grams[at], side="right") - low
    at, low, count = at[count > 0], low[count > 0], count[count > 0]
    if not len(at):
        return
    keys, hits = np.zeros((2, 0), np.int64), np.zeros(0, np.int64)
    for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(np.cumsum(count) // _COUNTED)) + 1):
        some = count[part]
        entry = np.repeat(low[part] - np.concatenate([[0], np.cumsum(some)[:-1]]), some) + np.arange(some.sum())
        item, diagonal = known.item[entry], np.repeat(at[part], some) - known.place[entry]
        band = diagonal // (known.budgets[item] + 1)
        # Each band spans two widths and shares one with the next, so that no run of diagonals is cut.
        more, times = np.unique(np.stack([np.tile(item, 2), np.concatenate([band, band - 1])]), axis=1, return_counts=True)
        keys, one_of = np.unique(np.concatenate([keys, more], axis=1), axis=1, return_inverse=True)
        hits = np.bincount(one_of.ravel(), np.concatenate([hits, times]), minlength=keys.shape[1]).astype(np.int64)
    best: dict[tuple[int, int], tuple[int, int, int, int]] = {}
    for i, b in keys[:, hits >= known.needed[keys[0]]].T.tolist():
        budget, passage = int(known.budgets[i]), known.texts[i]
        first = b * (budget + 1)
        aligned = align(passage, text, first, first + 2 * budget + 1, budget)
        if aligned:
            best[i, aligned[1]] = (i, *aligned)
    yield from best.values()


def align(passage: bytes, text: bytes, low: int, high: int, budget: int) -> tuple[int, int, int] | None:
    """Begin, end and edits of the passage's best place in the text on diagonals near low to high.

    None if it takes more than ``budget`` edits.
    """
    exact = text.find(passage, max(low, 0), max(high, 0) + len(passage))
    if exact >= 0:
        return exact, exact + len(passage), 0
    low, high = low - budget, high + budget
    band = np.arange(high - low + 1)
    padded = np.full(high - low + 1 + len(passage), -1, dtype=np.int16)
    begin, end = max(low, 0), min(low + len(padded), len(text))
    if end <= begin:
        return None
    padded[begin - low:end - low] = np.frombuffer(text[begin:end], dtype=np.uint8)
    # cost[c]: edits so far with the alignment on diagonal low + c; it may start on any of them.
    outside = 1 << 20
    start_at = low + band
    cost = np.where((start_at >= 0) & (start_at <= len(text)), 0, outside)
    origin = start_at
    for i, byte in enumerate(passage):
        straight = cost + (padded[i:i + len(band)] != byte) + outside * (padded[i:i + len(band)] < 0)
        skipped = np.append(cost[1:] + 1, outside)  # a character only the passage has
        shorter = skipped < straight
        stepped = np.where(shorter, skipped, straight)
        origin = np.where(shorter, np.append(origin[1:], 0), origin)
        # Characters only the text has: the cheapest start to the left, plus one for each step.
        packed = (stepped - band) * (len(band) + 1) + band
        source = np.minimum.accumulate(packed) % (len(band) + 1)
        cost, origin = stepped[source] + band - source, origin[source]
        if cost.min() > budget:
            return None
    c = int(cost.argmin())
    return int(origin[c]), low + c + len(passage), int(cost[c])
