"""Byte-pair encoding and decoding of whole texts, exact to the tokenizer file's own library.

Words are encoded once per task and looked up afterwards.  A text with a very long
unsplit word goes another way: tree concatenation.  The word is halved until the
parts are short, the parts are encoded in parallel as rows of their own, and neighbours are
joined pairwise: the tokens around the join are encoded again, in a window that grows
until its outer tokens agree with the tokens both sides had there.  Byte-pair
merging is local in that sense: a token sequence is the encoding of its text exactly if
every two neighbouring tokens are the encoding of theirs.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType

from cartwheel.llm.tables import start

# Words beyond this many characters are split; texts that hold one are found with a pattern.
PART_CHARS = 4096
_CACHED_WORDS = 500_000
# Characters of text that are encoded or decoded at a time.
_BATCH_CHARS = 4_000_000


class Bpe:
    """One tokenizer file: encoding of ordinary texts, of word parts, and decoding."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        # Parts before the last of a word carry no end-of-word mark.
        spec["model"]["end_of_word_suffix"] = None
        self.inner_model = Tokenizer.from_str(json.dumps(spec)).model
        self.added = [t["content"] for t in spec["added_tokens"]]
        self.tokens = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size(with_added_tokens=True))]
        self.words: dict[str, bytes] = {}
        self.plain = _plain_words(spec)
        mark = self.model.end_of_word_suffix
        self.ends_word = np.array([bool(mark) and (t or "").endswith(mark) for t in self.tokens])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as packed 32-bit numbers, special tokens neither added nor guarded against."""
        words = [self.plain[0].findall(t.lower()) if self._is_plain(t) else None for t in texts]
        self._learn(set(chain.from_iterable(w for w in words if w)))
        ids_of = self.words.__getitem__
        return [self._whole(text) if found is None else b"".join(map(ids_of, found)) for text, found in zip(texts, words)]

    def _is_plain(self, text: str) -> bool:
        return bool(self.plain) and not self.plain[1].search(text) and not any(t in text for t in self.added)

    def _whole(self, text: str) -> bytes:
        return array("i", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _learn(self, words: set[str]) -> None:
        """Make sure that these words are in the cache; when it is full, later finds give way to earlier ones."""
        new = words.difference(self.words)
        if len(self.words) + len(new) > _CACHED_WORDS:
            for word in list(self.words)[_CACHED_WORDS // 2:]:
                del self.words[word]
            new = words.difference(self.words)
        new = list(new)
        # Words apart from each other keep their own encodings, each ending in an end-of-word mark.
        ids = np.array(self.tokenizer.encode(" ".join(new), add_special_tokens=False).ids, dtype=np.int32)
        ends = (np.flatnonzero(self.ends_word[ids]) + 1).tolist()
        for word, begin, end in zip(new, [0, *ends], ends, strict=False):
            self.words[word] = ids[begin:end].tobytes()

    def pieces(self, text: str) -> list[tuple[str, bool]]:
        """The words of a text in the model's alphabet, in order; True marks an added token."""
        found = []
        for part in re.split("(" + "|".join(map(re.escape, self.added)) + ")", text) if self.added else [text]:
            if part in self.added:
                found.append((part, True))
            elif part:
                if self.tokenizer.normalizer:
                    part = self.tokenizer.normalizer.normalize_str(part)
                words = self.tokenizer.pre_tokenizer.pre_tokenize_str(part) if self.tokenizer.pre_tokenizer else [(part, None)]
                found += [(word, False) for word, _ in words]
        return found

    def part(self, word: str, last: bool) -> list[int]:
        """Token ids of a word or, unless ``last``, of a part that more of the word follows."""
        return [t.id for t in (self.model if last else self.inner_model).tokenize(word)]

    def join(self, left: list[int], right: list[int], last: bool) -> list[int]:
        """Encoding of two neighbouring parts' text, from the encodings of both."""
        reach = 4
        while True:
            a, b = min(reach, len(left)), min(reach, len(right))
            ends = last and b == len(right)
            text = self.text(left[len(left) - a:] + right[:b])
            window = self.part(text, ends)
            begins_alike = a == len(left) or window[0] == left[-a]
            ends_alike = b == len(right) or window[-1] == right[b - 1]
            if begins_alike and ends_alike:
                return left[:len(left) - a] + window + right[b:]
            reach *= 2

    def text(self, ids: list[int]) -> str:
        """A part's text in the model's alphabet."""
        suffix = self.model.end_of_word_suffix
        whole = "".join(self.tokens[i] for i in ids[:-1])
        end = self.tokens[ids[-1]]
        return whole + (end.removesuffix(suffix) if suffix else end)


def _plain_words(spec: dict) -> tuple[re.Pattern, re.Pattern] | None:
    """For the usual lower-casing word pattern: its words, and what needs the full rules.

    In texts of Latin-1 characters alone, normalising changes only case and white
    space, so the pattern can run on the text itself.
    """
    split = "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"
    steps = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
    patterns = [p.get("pattern", {}).get("Regex") for p in (spec["pre_tokenizer"] or {}).get("pretokenizers", [])]
    if steps != ["NFC", "Replace", "Lowercase"] or patterns[:1] != [split]:
        return None
    letters, numbers, spaces = "a-zA-Zªµº\xc0-\xd6\xd8-\xf6\xf8-\xff", "0-9²³¹¼½¾", "\t-\r \x85\xa0"
    words = f"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{numbers}]|[^{spaces}{letters}{numbers}]+"
    return re.compile(words), re.compile("[^\x00-\xff]")


@lru_cache(maxsize=2)
def loaded(path: str) -> Bpe:
    return Bpe(path)


def encoded(docs: DataFrame, tokenizer_path: str, text_column: str = "text", ids_column: str = "token_ids") -> DataFrame:
    """Add the token ids of each text as an array; every other column stays.

    A NULL text counts as empty and has no tokens.  A column of the new name is replaced.
    ``tokenizer_path`` must be readable by every executor.
    """
    start(docs.sparkSession)
    docs = docs.drop(ids_column)
    unsplit = F.coalesce(F.col(text_column).rlike(f"\\S{{{PART_CHARS},}}+"), F.lit(False))
    ordinary = _map_column(docs.where(~unsplit), text_column, ids_column, ArrayType(IntegerType()),
                           lambda texts: _encode_batch(texts, tokenizer_path))
    return ordinary.unionByName(_encoded_long(docs.where(unsplit), tokenizer_path, text_column, ids_column))


def decoded(docs: DataFrame, tokenizer_path: str, ids_column: str = "token_ids", text_column: str = "decoded") -> DataFrame:
    """Add the text that the token ids stand for, special tokens included; NULL ids give an empty text."""
    start(docs.sparkSession)
    return _map_column(docs.drop(text_column), ids_column, text_column, StringType(),
                       lambda ids: _decode_batch(ids, tokenizer_path))


def _map_column(docs: DataFrame, source: str, target: str, kind: DataType, convert) -> DataFrame:
    """Add a column computed from another in Arrow batches, cut so that results stay small."""
    schema = StructType([*docs.schema.fields, StructField(target, kind)])
    at = docs.columns.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for column in convert(batch.column(at)):
                part = batch.slice(row, len(column))
                yield pa.record_batch([*part.columns, column], names=[*part.schema.names, target])
                row += len(column)

    return docs.mapInArrow(run, schema)


def _encode_batch(texts: pa.Array, path: str) -> Iterator[pa.Array]:
    bpe = loaded(path)
    for group in _groups(text.as_py() or "" for text in texts):
        ids = bpe.encode(group)
        ends = np.cumsum([0, *map(len, ids)]) // 4
        yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), dtype=np.int32)))


def _groups(texts: Iterable[str]) -> Iterator[list[str]]:
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= _BATCH_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def _decode_batch(lists: pa.Array, path: str) -> Iterator[pa.Array]:
    bpe = loaded(path)
    if bpe.tokenizer.decoder is None:
        # Without a decoder of its own, a tokenizer's text is its tokens with spaces between.
        name = bpe.tokens.__getitem__
        one = lambda ids: " ".join(map(name, ids))
    else:
        one = lambda ids: bpe.tokenizer.decode(ids, skip_special_tokens=False)
    for group in _groups(one(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in lists):
        yield pa.array(group, pa.string())


def _encoded_long(docs: DataFrame, path: str, text_column: str, ids_column: str) -> DataFrame:
    """Tree concatenation for texts with very long unsplit words; equal texts are encoded once."""
    keyed = docs.withColumn("_text_key", F.sha2(F.col(text_column), 256))
    texts = keyed.groupBy("_text_key").agg(F.first(text_column).alias("text"))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One row per part of a long word and per run of other words between them."""
        bpe = loaded(path)
        for frame in frames:
            for key, text in frame.itertuples(index=False):
                rows, run = [], []
                for word, is_added in bpe.pieces(text):
                    if is_added:
                        run.append(bpe.tokenizer.token_to_id(word))
                    elif len(word) <= PART_CHARS:
                        run += bpe.part(word, True)
                    else:
                        rows.append((None, False, run))
                        parts = _halves(word)
                        rows += [(part, i == len(parts) - 1, []) for i, part in enumerate(parts)]
                        run = []
                rows.append((None, False, run))
                for i in range(0, len(rows), 1000):
                    yield pd.DataFrame({"text_key": key, "place": range(i, min(i + 1000, len(rows))),
                                        "part": [r[0] for r in rows[i:i + 1000]], "last": [r[1] for r in rows[i:i + 1000]],
                                        "ids": [r[2] for r in rows[i:i + 1000]]})

    def encode_parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = loaded(path)
        for frame in frames:
            frame["ids"] = [ids if part is None else bpe.part(part, last)
                            for part, last, ids in zip(frame["part"], frame["last"], frame["ids"])]
            yield frame.assign(whole=frame["part"].isna()).drop(columns="part")

    def concatenate(frame: pd.DataFrame) -> pd.DataFrame:
        bpe, ids, word = loaded(path), [], []
        for whole, last, part in frame.sort_values("place")[["whole", "last", "ids"]].itertuples(index=False):
            if whole:
                ids += list(part)
                continue
            word.append(list(part))
            if last:
                ids += _tree(bpe, word)
                word = []
        return pd.DataFrame({"_text_key": [frame["text_key"].iloc[0]], ids_column: [ids]})

    parts = texts.mapInPandas(cut, "text_key string, place int, part string, last boolean, ids array<int>")
    done = (parts.repartition("text_key", "place")
            .mapInPandas(encode_parts, "text_key string, place int, last boolean, ids array<int>, whole boolean")
            .groupBy("text_key").applyInPandas(concatenate, f"_text_key string, `{ids_column}` array<int>"))
    return keyed.join(done, "_text_key").drop("_text_key")


def _halves(word: str) -> list[str]:
    if len(word) <= PART_CHARS:
        return [word]
    middle = len(word) // 2
    return _halves(word[:middle]) + _halves(word[middle:])


def _tree(bpe: Bpe, parts: list[list[int]]) -> list[int]:
    """Join neighbours pairwise until one encoding is left."""
    while len(parts) > 1:
        joined = [bpe.join(parts[i], parts[i + 1], last=i + 2 == len(parts)) for i in range(0, len(parts) - 1, 2)]
        parts = joined + (parts[-1:] if len(parts) % 2 else [])
    return parts[0]
