"""Structure repair of conversations by the cheapest edits, with Four-Russians block tables.

A repaired conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn.  Each turn is kept, given the other role or deleted, and empty turns
may be inserted.  Blank turns and repeated turns have to go; a truncated turn that stays costs extra.

The cost to finish a conversation depends on the role that came last, so it is a vector of
four numbers.  Less their minimum, only a few different vectors occur.  For every block of
four turns and every such vector, tables hold the vector before the block, so the backward
pass looks up a block at a time.  Tracing runs forward: it expands one block backward into
its turns and takes, among equally cheap edits, the alphabetically first.

Lookups compose, so a long conversation is cut into parts that are summed up, chained by
their summaries alone, and traced apart from each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from cartwheel.llm.tables import start, written

DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3
WHITE_SPACE = " \t\n\x0b\f\r"
# A part of a conversation holds at most this many turns or, beyond its last turn, characters.
PART_TURNS, PART_CHARS = 4096, 1_000_000

# What came last: nothing, a system turn, a user turn, an assistant turn.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
# An inserted or changed turn takes the one role that may follow.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_KEPT = {("s", _NOTHING): _SYSTEM, ("u", _NOTHING): _USER, ("u", _SYSTEM): _USER, ("u", _ASSISTANT): _USER,
         ("a", _USER): _ASSISTANT}
# Symbols of turns: two for each initial (whole, truncated), and one for turns that must go.
_INITIALS = "sua?"
_MUST_GO = 2 * len(_INITIALS)
_SYMBOLS = _MUST_GO + 1
_BLOCK = 4
_END = (0, 2 * INSERT, INSERT, 0)


class BlockTables:
    """Transitions of cost vectors for one turn and for every block of turns."""

    def __init__(self):
        self.vectors = [_END]
        steps, edits = [], []
        for vector in self.vectors:  # grows while new vectors turn up
            rows = [self._before(vector, symbol) for symbol in range(_SYMBOLS)]
            steps.append([self._number(costs) for costs, _ in rows])
            edits.append([found for _, found in rows])
        # By vector after a turn, symbol, and role before it: its edits' initials, and the role after it.
        self.edits = [[[letters for letters, _ in row] for row in rows] for rows in edits]
        # By the same: the vector before it, and the role after it.
        self.turn = np.array(steps), np.array([[[role for _, role in row] for row in rows] for rows in edits])
        self.block = self.turn
        for _ in range(_BLOCK - 1):
            self.block = self._longer(*self.block)

    def _number(self, costs: tuple[int, ...]) -> int:
        """Number of the vector that these costs, less their minimum, make up."""
        vector = tuple(c - min(costs) for c in costs)
        if vector not in self.vectors:
            self.vectors.append(vector)
        return self.vectors.index(vector)

    @staticmethod
    def _before(after: tuple[int, ...], symbol: int) -> tuple[tuple[int, ...], list[tuple[str, int]]]:
        """Costs before a turn from those after it, and the first of the cheapest edits from each role."""
        extra = TRUNCATED * (symbol % 2)
        choices = []
        for last in range(4):
            found = {"D": (DELETE + after[last], last)}
            if symbol != _MUST_GO:
                kept = _KEPT.get((_INITIALS[symbol // 2], last))
                if kept is not None:
                    found["K"] = (extra + after[kept], kept)
                found["R"] = (extra + REROLE + after[_NEXT[last]], _NEXT[last])
            choices.append(found)
        costs = [min(c for c, _ in found.values()) for found in choices]
        for _ in range(2):  # more than two turns inserted in a row come back to the same role
            costs = [min(c, INSERT + costs[_NEXT[last]]) for last, c in enumerate(costs)]
        edits = []
        for last in range(4):
            letters = ""
            while letters[-1:] in ("", "I"):
                open_ones = {**choices[last], "I": (INSERT + costs[_NEXT[last]], _NEXT[last])}
                letter = min(k for k, (cost, _) in open_ones.items() if cost == costs[last])
                letters, last = letters + letter, open_ones[letter][1]
            edits.append((letters, last))
        return tuple(costs), edits

    def _longer(self, step: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tables for blocks of one more turn, put before the others."""
        one_step, one_after = self.turn
        size = len(self.vectors)
        role = np.take_along_axis(after[:, :, None, :], one_after[step], axis=3)
        return (one_step[step].swapaxes(1, 2).reshape(size, -1),
                role.swapaxes(1, 2).reshape(size, -1, 4))

    def _blocks(self, symbols: np.ndarray) -> tuple[int, np.ndarray]:
        """Number of single turns before the first whole block, and the blocks' codes."""
        single = len(symbols) % _BLOCK
        return single, symbols[single:].reshape(-1, _BLOCK) @ (_SYMBOLS ** np.arange(_BLOCK - 1, -1, -1))

    def summary(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector after these turns: the one before them, and the role after them by role before."""
        single, codes = self._blocks(symbols)
        vector = np.arange(len(self.vectors))
        roles = np.tile(np.arange(4), (len(vector), 1))
        for (step, after), found in ((self.block, codes), (self.turn, symbols[:single])):
            for code in found[::-1]:
                roles = np.take_along_axis(roles, after[vector, code], axis=1)
                vector = step[vector, code]
        return vector, roles

    def traced(self, symbols: np.ndarray, vector: int, last: int) -> list[str]:
        """Edits of each turn, given the vector after the turns and the role before them."""
        single, codes = self._blocks(symbols)
        ends = []
        for code in codes[::-1]:
            ends.append(vector)
            vector = self.block[0][vector, code]
        edits = []
        for begin, end, vector in [(0, single, vector), *((single + i * _BLOCK, single + (i + 1) * _BLOCK, v)
                                                          for i, v in enumerate(reversed(ends)))]:
            after = []
            for symbol in symbols[begin:end][::-1]:
                after.append(vector)
                vector = self.turn[0][vector, symbol]
            for symbol, vector in zip(symbols[begin:end], reversed(after)):
                edits.append(self.edits[vector][symbol][last])
                last = self.turn[1][vector, symbol, last]
        return edits


@lru_cache(maxsize=1)
def tables() -> BlockTables:
    return BlockTables()


def repaired(turns: DataFrame) -> DataFrame:
    """Repair conversations given as rows (conv_id, turn, role, text); other columns are ignored.

    A conversation's rows are taken by turn, NULL first, then by role and text.  A NULL role or text
    counts as one space; rows with a NULL conv_id are one conversation.  Roles are told apart by their
    first character: s, u, a, or another.  The first fault that a row has counts: blank (nothing but
    white space), duplicate (role and text stood in an earlier row), truncated (does not end in ``.``, ``!``
    or ``?``).

    Returns one row per part of a conversation, numbered by ``place`` in ascending order; nearly all have
    one part.  Figures of the parts add up to the conversation's: gaps (missing turn numbers), blank,
    duplicate, truncated, illegal (neighbouring rows whose roles may not follow each other) and cost.
    ``audit`` holds the initials of the cheapest edits (keep, rerole, delete, insert) in order, and
    ``repaired`` the resulting turns as lines ``role:text``.  An empty table gives an empty table.
    """
    start(turns.sparkSession)
    parts = written(_parts(_marked(turns)), "turns")
    kind = parts.schema["conv_id"].dataType.simpleString()
    several = parts.groupBy("conv_id").count().where("count > 1").select(F.struct("conv_id").alias("several"))
    slim = parts.select("conv_id", "place", "vectors", "roles_after", "first_turn", "last_turn", "initials")
    links = (slim.join(several, F.struct("conv_id") == F.col("several"), "left_semi")
             .groupBy("conv_id").applyInPandas(_chained, f"conv_id {kind}, place long, vector int, last int, "
                                                         "turn_before long, initial_before string, closes boolean"))
    links = links.drop("conv_id").withColumnRenamed("place", "linked")
    joined = parts.drop("vectors", "roles_after").join(links, F.col("place") == F.col("linked"), "left").drop("linked")
    return joined.mapInArrow(_traced, f"conv_id {kind}, place long, gaps long, blank long, duplicate long, truncated long, "
                                      "illegal long, cost long, audit string, repaired string")


def conversation_digests(parts: DataFrame) -> DataFrame:
    """One row per conversation from the parts of :func:`repaired`: summed figures, whole audit, SHA-256 of all lines.

    A hash needs its text in order, so parts stream through the task that holds their conversation.
    """
    kind = parts.schema["conv_id"].dataType.simpleString()
    figures = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> dict:
            return {"conv_id": conv, **sums, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}

        conv = digest = None
        done: list[dict] = []
        for batch in batches:
            for part in batch.to_pylist():
                if digest is None or part["conv_id"] != conv:
                    if digest is not None:
                        done.append(row())
                    conv, sums, audit, digest, lines = part["conv_id"], dict.fromkeys(figures, 0), [], hashlib.sha256(), False
                for name in figures:
                    sums[name] += part[name]
                audit.append(part["audit"])
                if part["repaired"]:
                    digest.update(("\n" * lines + part["repaired"]).encode())
                    lines = True
            yield pa.RecordBatch.from_pylist(done, schema=schema)
            done = []
        if digest is not None:
            yield pa.RecordBatch.from_pylist([row()], schema=schema)

    result = parts.select("conv_id", *figures).schema.add("audit", "string").add("repaired_sha256", "string")
    schema = to_arrow_schema(result)
    return (parts.repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .mapInArrow(fold, f"conv_id {kind}, " + ", ".join(f"{f} long" for f in figures) + ", audit string, repaired_sha256 string"))


def _marked(turns: DataFrame) -> DataFrame:
    """Rows in order over all partitions, each with its fault and whether an earlier turn repeats it."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    said = F.struct("conv_id", "role", F.md5("text").alias("text_key"))
    at = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    repeated = (rows.groupBy(said.alias("said")).agg(F.min(at).alias("first_at"), F.count("*").alias("times"))
                .where("times > 1").drop("times"))
    stripped = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    return (rows.join(repeated, said == F.col("said"), "left").select(
        "conv_id", "turn", "role", "text", (stripped == "").alias("blank"),
        F.coalesce(at > F.col("first_at"), F.lit(False)).alias("duplicate"),
        (~F.substring(stripped, -1, 1).isin(".", "!", "?")).alias("truncated"))
        .repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text"))


def _parts(rows: DataFrame) -> DataFrame:
    """Gather consecutive rows of a conversation into parts of bounded size, each with its summary."""
    kind = rows.schema["conv_id"].dataType.simpleString()
    columns = ("conv_id", "place", "symbols", "roles", "texts", "gaps", "blank", "duplicate", "truncated", "illegal",
               "first_turn", "last_turn", "initials", "vectors", "roles_after")

    def part(conv, place: int, found: list[dict]) -> dict:
        symbols = []
        counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        for row in found:
            fault = next((f for f in counts if row[f]), None)
            if fault:
                counts[fault] += 1
            initial = _INITIALS.find(row["role"][:1] or "?")
            symbols.append(_MUST_GO if fault in ("blank", "duplicate") else
                           2 * (initial if initial >= 0 else 3) + (fault == "truncated"))
        initials = [row["role"][:1] for row in found]
        turns = sorted({row["turn"] for row in found if row["turn"] is not None})
        vectors, roles_after = tables().summary(np.array(symbols))
        return {"conv_id": conv, "place": place, "symbols": bytes(symbols), "roles": [r["role"] for r in found],
                "texts": [r["text"] for r in found], "gaps": turns[-1] - turns[0] + 1 - len(turns) if turns else 0, **counts,
                "illegal": sum(map(_illegal, initials, initials[1:])), "first_turn": turns[0] if turns else None,
                "last_turn": turns[-1] if turns else None, "initials": [initials[0], initials[-1]],
                "vectors": vectors.tolist(), "roles_after": roles_after.ravel().tolist()}

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 32
        found, chars, before = [], 0, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                same = before is not None and before["conv_id"] == row["conv_id"]
                if found and (not same or len(found) >= PART_TURNS or chars >= PART_CHARS):
                    done.append(part(before["conv_id"], place, found))
                    place, found, chars = place + 1, [], 0
                if same and all(before[c] == row[c] for c in ("turn", "role", "text")):
                    row["duplicate"] = True
                found.append(row)
                chars += len(row["text"])
                before = row
            yield pa.RecordBatch.from_pylist(done, schema=schema(batch))
        if found:
            yield pa.RecordBatch.from_pylist([part(before["conv_id"], place, found)], schema=schema(batch))

    def schema(batch: pa.RecordBatch) -> pa.Schema:
        number, text = pa.int64(), pa.string()
        kinds = [batch.schema.field("conv_id").type, number, pa.binary(), pa.list_(text), pa.list_(text), *[number] * 7,
                 pa.list_(text), pa.list_(pa.int32()), pa.list_(pa.int32())]
        return pa.schema(list(zip(columns, kinds)))

    return rows.mapInArrow(gather, f"conv_id {kind}, place long, symbols binary, roles array<string>, texts array<string>, "
                                   "gaps long, blank long, duplicate long, truncated long, illegal long, first_turn long, "
                                   "last_turn long, initials array<string>, vectors array<int>, roles_after array<int>")


def _illegal(before: str, after: str) -> bool:
    return before + after not in ("su", "ua", "au")


def _chained(parts: pd.DataFrame) -> pd.DataFrame:
    """What each part of one conversation has to know of the others, from their summaries."""
    parts = parts.sort_values("place")
    vector, vectors = 0, []
    for before in reversed(parts["vectors"].tolist()):
        vectors.append(vector)
        vector = before[vector]
    last, turn, initial, rows = _NOTHING, None, None, []
    for row, vector in zip(parts.itertuples(index=False), reversed(vectors)):
        rows.append((row.conv_id, row.place, vector, last, turn, initial, len(rows) + 1 == len(parts)))
        last = row.roles_after[4 * vector + last]
        turn = turn if pd.isna(row.last_turn) else int(row.last_turn)
        initial = row.initials[1]
    frame = pd.DataFrame(rows, columns=["conv_id", "place", "vector", "last", "turn_before", "initial_before", "closes"])
    return frame.astype({"turn_before": "Int64"})


def _traced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits and resulting turns of each part."""
    number, text = pa.int64(), pa.string()
    figures = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    for batch in batches:
        schema = pa.schema([("conv_id", batch.schema.field("conv_id").type), ("place", number), *((f, number) for f in figures),
                            ("audit", text), ("repaired", text)])
        rows = []
        for part in batch.to_pylist():
            if part["vector"] is None:  # the conversation has no other part
                part |= {"vector": 0, "last": _NOTHING, "closes": True}
            if part["turn_before"] is not None and part["first_turn"] not in (None, part["turn_before"]):
                part["gaps"] += part["first_turn"] - part["turn_before"] - 1
            if part["initial_before"] is not None:
                part["illegal"] += _illegal(part["initial_before"], part["initials"][0])
            part["audit"], part["cost"], part["repaired"] = _applied(part)
            rows.append(part)
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def _applied(part: dict) -> tuple[str, int, str]:
    """Audit, cost and lines of one part."""
    symbols, last = np.frombuffer(part["symbols"], dtype=np.uint8).astype(np.int64), part["last"]
    edits = tables().traced(symbols, part["vector"], last)
    lines, cost = [], 0
    for role, text, symbol, letters in zip(part["roles"], part["texts"], symbols.tolist(), edits):
        for letter in letters:
            if letter == "D":
                cost += DELETE
                continue
            if letter == "K":
                last = _KEPT[role[0], last]
            else:
                last = _NEXT[last]
                cost += INSERT if letter == "I" else REROLE
            now = role if letter == "K" else "user" if last == _USER else "assistant"
            lines.append(f"{now}:{'' if letter == 'I' else text}")
            cost += TRUNCATED * (letter != "I" and symbol % 2)
    while part["closes"] and last in (_SYSTEM, _USER):
        last = _NEXT[last]
        lines.append("user:" if last == _USER else "assistant:")
        edits.append("I")
        cost += INSERT
    return "".join(edits), cost, "\n".join(lines)
