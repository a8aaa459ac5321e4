"""License notices in documents: winnowed fingerprints pick candidates, banded alignment measures them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.shingles import placed_words, text_chunks, word_runs
from cartwheel.llm.tables import start

# Notices by SPDX name; a license may have several.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
                "License as published by the Free Software Foundation, either version 3 of the License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
]
GRAM = 3
WINDOW = 4
# Words of the document that an alignment may drift from the diagonal of its first shared words.
BAND = 8
LEAST_COVERAGE = 0.8

# Letters and digits of ASCII and all bytes of other characters make up words.
_WORDS = np.array([chr(c).isalnum() if c < 128 else True for c in range(256)])


def license_notices(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    templates: list[tuple[str, str]] | None = None, least: float = LEAST_COVERAGE) -> DataFrame:
    """Notices in the documents: one row each, with license, template (its number), coverage, begin and end.

    coverage is the share of the template's words found in order; begin and end bound the
    notice in bytes of the text in UTF-8.  Where notices overlap, the one with most
    matched words is reported.  NULL and empty texts have none.  Case and punctuation do not count.
    """
    start(docs.sparkSession)
    templates = TEMPLATES if templates is None else templates
    words = [_words(text) for _, text in templates]
    entries = sorted((int(h), t, at) for t, known in enumerate(words) for h, at in winnowed(known))
    grams = np.array([e[0] for e in entries], dtype=np.uint64)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, _, data, offsets in text_chunks(batch.column(1)):
                hashes, first, length = placed_words(data, offsets, _WORDS)
                runs = word_runs(hashes, GRAM)
                spot = np.searchsorted(grams, runs)
                hits = np.flatnonzero(grams[np.minimum(spot, len(grams) - 1)] == runs) if len(grams) else []
                if not len(hits):
                    continue
                starts = np.searchsorted(first, offsets)
                in_text = np.searchsorted(starts, hits, side="right") - 1
                for text in np.unique(in_text).tolist():
                    own = hashes[starts[text]:starts[text + 1]]
                    places = hits[in_text == text] - starts[text]
                    places = places[places + GRAM <= len(own)]  # others run into the next text
                    for template, coverage, a, b in _notices(own, places.tolist(), words, entries, grams, least):
                        a, b = a + starts[text], b + starts[text]
                        rows.append((row + text, template, coverage, first[a] - offsets[text], first[b] + length[b] - offsets[text]))
            if rows:
                at, template, coverage, begin, end = zip(*rows)
                yield pa.record_batch(
                    [batch.column(0).take(pa.array(at)), pa.array([templates[t][0] for t in template]), pa.array(template, pa.int32()),
                     pa.array(coverage, pa.float64()), pa.array(begin, pa.int64()), pa.array(end, pa.int64())],
                    names=["id", "license", "template", "coverage", "begin", "end"])

    slim = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = slim.schema["id"].dataType.simpleString()
    found = slim.mapInArrow(scan, f"id {kind}, license string, template int, coverage double, begin long, end long")
    return found.withColumnRenamed("id", id_column)


def _words(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return placed_words(data, np.array([0, len(data)]), _WORDS)[0]


def winnowed(words: np.ndarray) -> set[tuple[int, int]]:
    """(hash, place) of the smallest word run in each window; of equal ones the last."""
    runs = word_runs(words, GRAM).tolist()
    size = min(WINDOW, len(runs))
    least = (min((runs[k], -k) for k in range(i, i + size)) for i in range(len(runs) - size + 1) if size)
    return {(value, -place) for value, place in least}


def _notices(own: np.ndarray, places: list[int], words: list[np.ndarray], entries: list[tuple[int, int, int]],
             grams: np.ndarray, least: float) -> list[tuple[int, float, int, int]]:
    """Template, coverage, first and last word of the notices in one text."""
    runs = word_runs(own, GRAM)
    tried, found = set(), []
    for place in places:
        low, high = (int(np.searchsorted(grams, runs[place], side=side)) for side in ("left", "right"))
        for at in range(low, high):
            _, template, offset = entries[at]
            diagonal = place - offset
            if (template, diagonal // BAND) in tried:
                continue
            tried.add((template, diagonal // BAND))
            matched, a, b = aligned(words[template], own, diagonal)
            if matched >= least * len(words[template]):
                found.append((matched, matched / len(words[template]), template, a, b))
    chosen: list[tuple[int, float, int, int]] = []
    for _, coverage, template, a, b in sorted(found, key=lambda x: (-x[0], -x[1], x[2], x[3])):
        if all(b < c or a > d for _, _, c, d in chosen):
            chosen.append((template, coverage, a, b))
    return chosen


def aligned(template: np.ndarray, text: np.ndarray, diagonal: int) -> tuple[int, int, int]:
    """Most template words found in order within the band, and the first and last of them in the text."""
    best: dict[int, tuple[int, int, int]] = {}  # by text word: matched, -first, and the word itself
    for i, word in enumerate(template.tolist()):
        new = {}
        for j in range(max(0, i + diagonal - BAND), min(len(text), i + diagonal + BAND + 1)):
            if int(text[j]) == word:
                before = max((v for k, v in best.items() if k < j), default=(0, j, 0))
                new[j] = (before[0] + 1, before[1], j)
        for j, v in new.items():
            best[j] = max(best.get(j, v), v)
    return max(best.values()) if best else (0, 0, 0)
