"""Hashed word shingles of whole texts, computed with numpy over Arrow batches.

Words are runs of characters other than space and ``\\t \\n \\v \\f \\r``; A-Z
count as a-z.  Words and shingles are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK_BYTES = 4 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False
# Keeps the first k of eight little-endian bytes.
_FIRST_BYTES = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values; different inputs give different outputs."""
    values = (values ^ (values >> _SHIFT)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> _SHIFT)


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) for runs of rows of a few megabytes.

    NULL counts as the empty text.  A row longer than that is a run of its own.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets_buffer, values = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(values, dtype=np.uint8) if values is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + _CHUNK_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of consecutive texts; return the hashes and each text's first word index.

    ``offsets`` bounds the texts in ``data``; the second result has one entry more than texts.
    """
    hashes, first, _ = placed_words(data, offsets, _IN_WORD)
    return hashes, np.searchsorted(first, offsets)


def placed_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and length of every word; ``in_word`` says which byte values make up words."""
    size = len(data)
    if size == 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = np.zeros(size + 2, dtype=bool)
    inside[1:-1] = in_word[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < size)]
    begins[edges] = inside[1:-1][edges]
    ends[edges - 1] = inside[1:-1][edges - 1]
    first = np.flatnonzero(begins)
    length = np.flatnonzero(ends) - first + 1
    padded = np.zeros(size + 8, dtype=np.uint8)
    padded[:size] = _LOWER[data]
    eight = np.ndarray(shape=(size + 1,), dtype="<u8", buffer=padded.data, strides=(1,))
    hashes = mix(eight[first] & _FIRST_BYTES[np.minimum(length, 8)]) + length.astype(np.uint64) * _ODD
    at, rest = np.flatnonzero(length > 8), None
    done = 8
    while len(at):
        if done >= 256:  # few words are this long; hash what is left of each in one go
            for i in at:
                tail = padded[first[i] + done:first[i] + length[i]]
                tail = np.concatenate([tail, np.zeros(-len(tail) % 8, np.uint8)]).view("<u8")
                spread = mix(tail + np.arange(1, len(tail) + 1, dtype=np.uint64) * _ODD)
                hashes[i] = mix(hashes[i:i + 1] * _ODD + spread.sum(dtype=np.uint64))[0]
            break
        rest = np.minimum(length[at] - done, 8)
        hashes[at] = mix(hashes[at] * _ODD + (eight[first[at] + done] & _FIRST_BYTES[rest]))
        done += 8
        at = at[length[at] > done]
    return mix(hashes), first, length


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct ``words``-word shingles of each text, in row order.

    A text with fewer words has its whole word sequence as its only shingle; a
    text without words has none.
    """
    for _, _, data, offsets in text_chunks(texts):
        hashes, starts = word_hashes(data, offsets)
        runs = word_runs(hashes, words)
        for begin, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
            if end - begin >= words:
                yield np.unique(runs[begin:end - words + 1])
            elif end > begin:
                yield word_runs(hashes[begin:end], end - begin)
            else:
                yield hashes[:0]


def word_runs(hashes: np.ndarray, words: int) -> np.ndarray:
    """Hash of each run of ``words`` consecutive words."""
    count = len(hashes) - words + 1
    if count <= 0:
        return hashes[:0]
    runs = np.full(count, np.uint64(words), dtype=np.uint64)
    for k in range(words):
        runs = mix(runs * _ODD + hashes[k:k + count])
    return runs
