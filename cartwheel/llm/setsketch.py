"""Near-copy classes of documents, found with SetSketch registers and confirmed on full shingle sets.

1. *Registers.*  Each shingle draws an exponentially distributed number for every register,
   and a register keeps the smallest, rounded to a power of ``BASE`` and truncated to 16 bits.
   Registers of a union are the greater ones of its parts', so sets are sketched in blocks.
2. *Bands.*  A register is equal in two sets about as often as their Jaccard similarity says.
   Sets that agree in all four registers of a band are candidates: at similarity 0.8,
   two sets miss each other in all 32 bands once in 20 million times.
3. *Pivots.*  A group of sets with an equal band is not compared pair by pair: all meet one pivot.
   A group that links through pivots connect is done.  The sets of other groups meet only if they share
   one of their rarest shingles, as two linked sets always do, and only if enough of both is left from there on.
4. *Estimate.*  A pair's similarity is judged by maximum likelihood from how many registers
   are greater, smaller and equal, given both sets' true sizes.  Only pairs for which the
   threshold is out of reach are dropped.
5. *Proof.*  What remains is counted on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.components import connected_components
from cartwheel.llm.set_overlap import compared_sets, full_sets, overlaps, set_key
from cartwheel.llm.shingles import shingle_sets
from cartwheel.llm.tables import merge_arrays, pack, start, written

REGISTERS, BAND = 128, 4
BANDS = REGISTERS // BAND
BASE = 1.001
# Buckets of the table that tells rare shingles from common ones, 4 MB in all; errors only change the amount of work.
COUNT_BITS = 20
# Sets within this factor in size are of one class.
SIZE_CLASS = 1.05
# A pair is dropped if the threshold is this much less likely (in nats) than the best estimate: once in a million.
UNLIKELY = 12.0
_BLOCK = 1 << 16
_ODD = np.random.default_rng(20).integers(0, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5,
                similarity: tuple[int, int] = (80, 100)) -> DataFrame:
    """Classes of documents connected by links of at least ``similarity``, a fraction (part, whole) of 0.8 or more.

    Returns one row per input row: the id column, n_shingles (long), component_id (the smallest id
    reachable by links) and kept (whether that is the row's own id).  A text with fewer than ``words``
    words has its whole word sequence as its only shingle.  A document without words, or with a NULL text,
    has no shingle and links with nothing.  A row with a NULL id is kept only if its whole class has none.
    Rows that share an id are compared each on its own.  Other columns are ignored.
    """
    part, whole = similarity
    if not 0.8 * whole <= part <= whole:
        raise ValueError("similarity must be a fraction from 0.8 to 1")
    start(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    rows = written(_sketched(texts, words), "sketches")
    sets = written(rows.where("n > 0").groupBy("key").agg(F.first("n").alias("n"), F.first("bands").alias("bands")), "sets")
    groups = written(_groups(sets), "groups")
    links = _linked(compared_sets(texts, _likely(sets, _pivot_pairs(groups), part, whole), words), part, whole)
    roots = written(connected_components(links), "roots")
    left = _open_sets(groups, roots)
    full = full_sets(texts, left.select("key"), words)
    pairs = _pairs_with_rare_shingles(full.join(left, "key"), part, whole)
    late = _linked(overlaps(_likely(sets, pairs, part, whole), full), part, whole)
    root_of = lambda name: roots.select(F.col("node").alias(name), F.col("root").alias(f"root_{name}"))
    bridges = (late.join(root_of("a"), "a", "left").join(root_of("b"), "b", "left")
               .select(F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b")))
    tops = connected_components(bridges).withColumnRenamed("root", "top")
    named = (rows.select("id", "n", "key").join(roots, F.col("key") == F.col("node"), "left").drop("node")
             .withColumn("root", F.coalesce("root", "key"))
             .join(tops, F.col("root") == F.col("node"), "left")
             .select("id", "n", F.coalesce("top", "root").alias("class")))
    named = written(named, "classes")
    smallest = named.where("n > 0").groupBy("class").agg(F.min("id").alias("smallest"))
    component = F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("id"))
    return (named.join(smallest, "class", "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), component.alias("component_id"),
                    F.col("id").eqNullSafe(component).alias("kept")))


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """SetSketch registers of non-empty shingle sets, one row of 16-bit numbers for each."""
    least = np.full((REGISTERS, len(sets)), np.iinfo(np.uint64).max)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shingles = np.concatenate(sets)
    for begin in range(0, len(shingles), _BLOCK):
        block = shingles[begin:begin + _BLOCK]
        first, last = owner[begin], owner[begin + len(block) - 1]
        starts = np.searchsorted(owner[begin:begin + len(block)], np.arange(first, last + 1))
        for i, odd in enumerate(_ODD):
            here = least[i, first:last + 1]
            np.minimum(here, np.minimum.reduceat(block * odd, starts), out=here)
    drawn = -np.log1p(-(least.T + 0.5) / 2.0 ** 64)
    # Numbers above 32 are too rare to tell apart.
    return np.clip(1 + np.log(32 / drawn) // np.log(BASE), 0, 65535).astype(np.uint16, order="C")


def may_link(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, least: float) -> np.ndarray:
    """Whether a similarity of ``least`` or more is likely enough for each pair of register rows."""
    greater, smaller = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    share = (n_a / (n_a + n_b))[:, None]
    most = np.minimum(n_a, n_b) / np.maximum(n_a, n_b)
    # Similarities to try: from 0 to the threshold, and from there to the greatest that the sizes allow.
    steps = np.linspace(0, 1, 21)
    tried = np.concatenate([np.tile(steps[:-1] * least, (len(a), 1)), least + np.maximum(most - least, 0)[:, None] * steps], axis=1)

    def chance(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)

    up, down = chance(share - (1 - share) * tried), chance(1 - share - share * tried)
    likely = greater * np.log(up) + smaller * np.log(down) + (REGISTERS - greater - smaller) * np.log(np.clip(1 - up - down, 1e-9, 1))
    return (most >= least - 1e-9) & (likely[:, 20:].max(axis=1) >= likely.max(axis=1) - UNLIKELY)


def _sketched(texts: DataFrame, words: int) -> DataFrame:
    """Per row: set size, set name, and registers as one number for each band."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), words))
            filled = [s for s in sets if len(s)]
            found = registers(filled).view(np.int64).ravel() if filled else np.zeros(0, np.int64)
            ends = np.cumsum([0, *(BANDS * bool(len(s)) for s in sets)], dtype=np.int32)
            yield pa.record_batch([batch.column(0), pa.array(map(len, sets), pa.int64()), pa.array(map(set_key, sets), pa.int64()),
                                   pa.ListArray.from_arrays(pa.array(ends), pa.array(found))], names=["id", "n", "key", "bands"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(sketch, f"id {kind}, n long, key long, bands array<long>")


def _groups(sets: DataFrame) -> DataFrame:
    """Sets that share a band with another: band (its place and value), key, n, and the size of the group."""
    banded = sets.select("key", "n", F.posexplode("bands").alias("place", "value"))
    sizes = banded.groupBy("place", "value").agg(F.count("*").alias("size")).where("size > 1")
    return banded.join(sizes, ["place", "value"])


def _pivot_pairs(groups: DataFrame) -> DataFrame:
    """Each group's pivot with every other member: the set that shares most bands with most others."""
    rank = groups.groupBy("key").agg(F.sum("size").alias("rank"))
    ranked = groups.join(rank, "key")
    pivots = ranked.groupBy("place", "value").agg(F.max(F.struct("rank", "key", "n")).alias("pivot"))
    return _pairs(ranked.join(pivots, ["place", "value"]).select(
        F.col("pivot.key").alias("a"), F.col("pivot.n").alias("n_a"), F.col("key").alias("b"), F.col("n").alias("n_b")))


def _pairs(pairs: DataFrame) -> DataFrame:
    low = F.least(F.struct(F.col("a").alias("key"), F.col("n_a").alias("n")), F.struct(F.col("b").alias("key"), F.col("n_b").alias("n")))
    high = F.greatest(F.struct(F.col("a").alias("key"), F.col("n_a").alias("n")), F.struct(F.col("b").alias("key"), F.col("n_b").alias("n")))
    return (pairs.where("a <> b").select(low.alias("low"), high.alias("high")).distinct()
            .select(F.col("low.key").alias("a"), F.col("low.n").alias("n_a"), F.col("high.key").alias("b"), F.col("high.n").alias("n_b")))


def _open_sets(groups: DataFrame, roots: DataFrame) -> DataFrame:
    """Sets in groups that links don't connect yet: key and root."""
    members = (groups.join(roots, F.col("key") == F.col("node"), "left")
               .select("place", "value", "key", F.coalesce("root", "key").alias("root")))
    several = (members.groupBy("place", "value").agg(F.min("root").alias("low"), F.max("root").alias("high"))
               .where("low <> high").select("place", "value"))
    return written(members.join(several, ["place", "value"], "left_semi").select("key", "root").distinct(), "open")


def _pairs_with_rare_shingles(sets: DataFrame, part: int, whole: int) -> DataFrame:
    """Pairs with different roots that share one of the rarest shingles of both."""
    bits = np.uint64(64 - COUNT_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, dtype=np.int32)
        for batch in batches:
            counts += np.bincount(batch.column(0).flatten().to_numpy().view(np.uint64) >> bits, minlength=len(counts)).astype(np.int32)
        yield pa.record_batch([pa.array([pack(counts)], pa.binary())], names=["part"])

    counts = merge_arrays(sets.select("shingles").mapInArrow(count, "part binary"), np.add, np.zeros(1 << COUNT_BITS, dtype=np.int32))
    table = sets.sparkSession.sparkContext.broadcast(counts)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.int64)]
            for shingles in batch.column(3):
                shingles = shingles.values.to_numpy()
                order = np.lexsort((shingles, table.value[shingles.view(np.uint64) >> bits]))
                found.append(shingles[order[:len(order) - -(-part * len(order) // whole) + 1]])
            ends = np.cumsum([len(f) for f in found], dtype=np.int32)
            yield pa.record_batch([*batch.columns[:3], pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))],
                                  names=["key", "n", "root", "anchors"])

    members = written(sets.select("key", F.size("shingles").cast("long").alias("n"), "root", "shingles")
                      .mapInArrow(rarest, "key long, n long, root long, anchors array<long>")
                      .select("key", "n", "root", F.posexplode("anchors").alias("place", "anchor"),
                              F.floor(F.log("n") / np.log(SIZE_CLASS)).alias("kind")), "anchors")
    # Sets of the root that has most of an anchor's sets don't meet each other.
    most = (members.groupBy("anchor", "root").agg(F.count("*").alias("size")).groupBy("anchor")
            .agg(F.max(F.struct("size", "root")).alias("most"), F.count("*").alias("roots"))
            .where("roots > 1").select("anchor", F.col("most.root").alias("most")))
    members = members.join(most, "anchor")

    def possible(n_a: str, rest_a: str, n_b: str, rest_b: str):
        """At the first anchor that two sets share, what is left of either can be enough for a link."""
        return F.least(F.expr(rest_a), F.expr(rest_b)) * (whole + part) >= (F.col(n_a) + F.col(n_b)) * part

    # A set stays with an anchor only for classes of sizes that hold a possible partner.
    kinds = members.groupBy("anchor", F.col("kind").alias("other_kind")).agg(
        F.min("n").alias("least"), F.max(F.col("n") - F.col("place")).alias("rest"), F.min("root").alias("low"), F.max("root").alias("high"))
    able = members.join(kinds, "anchor").where(possible("n", "n - place", "least", "rest") & F.expr("low <> root OR high <> root"))
    able = written(able.select("anchor", "kind", "other_kind", "key", "n", "place", "root", "most"), "able")
    one = able.where("root <> most").select("anchor", "kind", "other_kind", *[F.col(c).alias(f"{c}_a") for c in ("key", "n", "place", "root")])
    other = able.select("anchor", F.col("kind").alias("other_kind"), F.col("other_kind").alias("kind"),
                        *[F.col(c).alias(f"{c}_b") for c in ("key", "n", "place", "root")])
    pairs = one.join(other, ["anchor", "kind", "other_kind"]).where(
        (F.col("root_a") != F.col("root_b")) & possible("n_a", "n_a - place_a", "n_b", "n_b - place_b"))
    return _pairs(pairs.select(F.col("key_a").alias("a"), "n_a", F.col("key_b").alias("b"), "n_b"))


def _likely(sets: DataFrame, pairs: DataFrame, part: int, whole: int) -> DataFrame:
    """The pairs (a, b) that may be linked by their sizes and registers."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (batch.column(c).flatten().to_numpy().view(np.uint16).reshape(-1, REGISTERS) for c in (4, 5))
                n_a, n_b = (batch.column(c).to_numpy() for c in (1, 3))
                yield batch.select(["a", "b"]).filter(pa.array(may_link(a, b, n_a, n_b, part / whole)))

    alike = pairs.where(F.least("n_a", "n_b") * whole >= F.greatest("n_a", "n_b") * part)
    bands = lambda name: sets.select(F.col("key").alias(name), F.col("bands").alias(f"bands_{name}"))
    return (alike.join(bands("a"), "a").join(bands("b"), "b").select("a", "n_a", "b", "n_b", "bands_a", "bands_b")
            .mapInArrow(judge, "a long, b long"))


def _linked(compared: DataFrame, part: int, whole: int) -> DataFrame:
    return written(compared.where(F.col("shared") * (whole + part) >= (F.col("n_a") + F.col("n_b")) * part).select("a", "b"), "links")
