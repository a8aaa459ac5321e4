"""Exact n-gram Jaccard join of documents by pivots in a metric space.

A document is the set of its distinct word shingles, and 1 - Jaccard similarity
is a metric.  The join finds the classes of documents connected by links of at
least a given similarity:

1. *Regions.*  All shingles get one order, rarest first.  Two linked documents
   share a shingle among the first few of either, so a region is the documents
   that have one such anchor shingle near their front.
2. *Pivots.*  In each region the document made of the most common shingles is the pivot.
   Every member's distance to it is computed; members within the link distance form
   its ball and are connected through it, so no pair inside a ball is formed.
3. *Windows.*  A boundary document, outside the ball, is compared only with members whose
   distance to the pivot differs by at most the link distance (triangle inequality).
4. *Recursion.*  Boundary documents get pivots of their own for ``levels`` levels;
   what then remains is compared pair by pair, first by sketches of a bit or two per
   shingle: only pairs that these leave open need their full sets.

Every filter is a necessary condition for a link, so no link is lost.  The shingle
order comes from a fixed-size table of counts over all documents: its errors
change the amount of work, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.components import connected_components
from cartwheel.llm.set_overlap import compared_sets, set_key
from cartwheel.llm.shingles import shingle_sets
from cartwheel.llm.tables import merge_arrays, pack, start, written

# Buckets of the table of shingle counts, 4 MB in all.
COUNT_BITS = 20


def jaccard_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5,
                    similarity: tuple[int, int] = (80, 100), levels: int = 1) -> DataFrame:
    """Classes of documents connected by links of at least ``similarity``, a fraction (part, whole).

    Returns one row per input row: the id column, n_shingles (long) and component_id,
    the smallest id reachable by links.  A text with fewer than ``words`` words has its
    whole word sequence as its only shingle.  A document without words, or with a NULL
    text, has no shingle and links with nothing: component_id is its own id.  A NULL id is never
    a component_id unless its whole class has none.  Rows that share an id are compared
    each on its own.  Other columns are ignored.
    """
    part, whole = similarity
    if not 0 < part <= whole:
        raise ValueError("similarity must be a fraction above 0 and at most 1")
    start(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    fronts = written(_fronts(texts, words, part, whole), "fronts")
    members = written(_members(fronts), "regions")
    links, seen = None, None
    for level in range(levels + 1):
        pairs = (_pivot_pairs(members, part, whole) if level < levels
                 else _alike(_remaining_pairs(members, part, whole), fronts, part, whole))
        compared = written(compared_sets(texts, pairs, words), "distances")
        linked = compared.where(_linked("shared", "n_a", "n_b", part, whole)).select("a", "b")
        links = linked if links is None else links.unionByName(linked)
        if level < levels:
            members = written(_with_distances(members, compared, part, whole), "regions")
    roots = connected_components(links)
    named = (fronts.select("id", "n_shingles", "key").join(roots, fronts["key"] == roots["node"], "left")
             .select("id", "n_shingles", F.coalesce("root", "key").alias("root")))
    named = written(named, "classes")
    smallest = named.where("n_shingles > 0").groupBy("root").agg(F.min("id").alias("smallest"))
    joined = named.join(smallest, (named["root"] == smallest["root"]) & (named["n_shingles"] > 0), "left")
    return joined.select(F.col("id").alias(id_column), "n_shingles",
                         F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("id")).alias("component_id"))


def _linked(shared: str, n_a: str, n_b: str, part: int, whole: int):
    """shared / union >= part / whole, in whole numbers."""
    return (F.col(shared) * (whole + part)) >= (F.col(n_a) + F.col(n_b)) * part


def _fronts(texts: DataFrame, words: int, part: int, whole: int) -> DataFrame:
    """Per row: set size, set key, sketch, and the rarest shingles that any linked document must share one of.

    ``density`` is their mean count, in hundredths: highest for the text in the
    middle of a group of near copies, which has no shingles of its own.
    """
    bits = np.uint64(64 - COUNT_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, dtype=np.int32)
        for batch in batches:
            for shingles in shingle_sets(batch.column(0), words):
                # A set holds few shingles of one bucket; repeats within it may count once.
                counts[shingles >> bits] += 1
        yield pa.record_batch([pa.array([pack(counts)], pa.binary())], names=["part"])

    counts = merge_arrays(texts.select("text").mapInArrow(count, "part binary"), np.add,
                          np.zeros(1 << COUNT_BITS, dtype=np.int32))
    shared_counts = texts.sparkSession.sparkContext.broadcast(counts)

    def front(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared_counts.value
        for batch in batches:
            sizes, keys, densities, sketches, anchors = [], [], [], [], []
            for shingles in shingle_sets(batch.column(1), words):
                common = table[shingles >> bits]
                length = len(shingles) - -(-part * len(shingles) // whole) + 1 if len(shingles) else 0
                order = np.lexsort((shingles, common))[:length]
                sizes.append(len(shingles))
                keys.append(set_key(shingles))
                densities.append(int(100 * common[order].sum(dtype=np.int64) // length) if length else 0)
                sketches.append(sketch(shingles))
                anchors.append(shingles[order].view(np.int64))
            ends = np.cumsum([0, *map(len, anchors)], dtype=np.int32)
            flat = pa.array(np.concatenate(anchors) if anchors else np.zeros(0, np.int64))
            yield pa.record_batch(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(densities, pa.int64()), pa.array(sketches, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), flat)],
                names=["id", "n_shingles", "key", "density", "sketch", "anchors"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(front, f"id {kind}, n_shingles long, key long, density long, sketch binary, anchors array<long>")


def sketch(shingles: np.ndarray) -> bytes:
    """For each of one to two slots per shingle, whether an odd number of the set's shingles falls into it."""
    slots = 1 << max(3, (len(shingles) - 1).bit_length())
    filled = np.bincount((shingles & np.uint64(slots - 1)).astype(np.int64), minlength=slots)
    return np.packbits((filled & 1).astype(bool)).tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """Two sets with these sketches differ in at least so many shingles: each slot that differs needs one."""
    short, long = sorted((np.frombuffer(x, dtype=np.uint8) for x in (a, b)), key=len)
    while len(long) > len(short):
        long = long[:len(long) // 2] ^ long[len(long) // 2:]
    return int(np.bitwise_count(short ^ long).sum())


def _alike(pairs: DataFrame, fronts: DataFrame, part: int, whole: int) -> DataFrame:
    """The pairs whose sketches differ in no more shingles than a link allows."""
    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, first, second = (batch.column(i).to_pylist() for i in (2, 3, 4))
            kept = [least_difference(x, y) * (whole + part) <= n * (whole - part) for n, x, y in zip(sizes, first, second)]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    sketches = fronts.groupBy("key").agg(F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"))
    first, second = (sketches.select(F.col("key").alias(x), F.col("n").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}"))
                     for x in "ab")
    both = pairs.join(first, "a").join(second, "b").select("a", "b", F.expr("n_a + n_b"), "sketch_a", "sketch_b")
    return both.mapInArrow(alike, "a long, b long")


def _members(fronts: DataFrame) -> DataFrame:
    """Regions of at least two different sets: anchor, key, place of the anchor, set size, density."""
    placed = fronts.select("key", "n_shingles", "density", F.posexplode("anchors").alias("place", "anchor"))
    # Written first, so that the shuffle files behind it are gone before all anchors are dealt again.
    shared = written(placed.groupBy("anchor").agg(F.min("key").alias("low"), F.max("key").alias("high"))
                     .where("low <> high").select("anchor"), "shared")
    return (placed.join(shared.hint("merge"), "anchor", "left_semi")
            .groupBy("anchor", "key").agg(F.min("place").alias("place"), F.min("n_shingles").alias("n"),
                                          F.min("density").alias("density"))
            .withColumn("ball", F.lit(None).cast("long")).withColumn("pivot", F.lit(None).cast("long"))
            .withColumn("distance", F.lit(None).cast("double")))


def _possible(n_a, place_a, n_b, place_b, part: int, whole: int):
    """Shingles from the common anchor on are enough for a link.

    At the first anchor two sets share, everything before it is in one set only.
    """
    return F.least(n_a - place_a, n_b - place_b) * (whole + part) >= (n_a + n_b) * part


def _pivot_pairs(members: DataFrame, part: int, whole: int) -> DataFrame:
    """Each region's pivot with every member that may link with it."""
    pivots = (members.where("ball IS NULL").groupBy("anchor")
              .agg(F.max(F.struct("density", "key", "n", "place")).alias("p")))
    pairs = members.join(pivots, "anchor").where(
        (F.col("key") != F.col("p.key"))
        & _possible(F.col("n"), F.col("place"), F.col("p.n"), F.col("p.place"), part, whole))
    return pairs.select(F.col("p.key").alias("a"), F.col("key").alias("b")).distinct()


def _with_distances(members: DataFrame, compared: DataFrame, part: int, whole: int) -> DataFrame:
    """Note for each member its distance to the region's pivot and the ball it lies in."""
    pivots = (members.where("ball IS NULL").groupBy("anchor")
              .agg(F.max(F.struct("density", "key")).alias("p")).select("anchor", F.col("p.key").alias("new_pivot")))
    known = compared.select(
        F.col("a").alias("new_pivot"), F.col("b").alias("key"),
        (1 - F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))).alias("new_distance"),
        _linked("shared", "n_a", "n_b", part, whole).alias("near"))
    joined = members.join(pivots, "anchor", "left").join(known, ["new_pivot", "key"], "left")
    itself = F.col("key") == F.col("new_pivot")
    return joined.select(
        "anchor", "key", "place", "n", "density",
        F.coalesce("ball", F.when(itself | F.col("near"), F.col("new_pivot"))).alias("ball"),
        F.coalesce("new_pivot", "pivot").alias("pivot"),
        F.when(F.col("new_pivot").isNull(), F.col("distance")).when(itself, F.lit(0.0))
        .otherwise(F.col("new_distance")).alias("distance"))


def _remaining_pairs(members: DataFrame, part: int, whole: int) -> DataFrame:
    """Pairs of a region that no ball connects and the triangle inequality allows."""
    open_regions = (members.groupBy("anchor").agg(F.count("ball").alias("inside"), F.count("*").alias("all"),
                                                  F.min("ball").alias("low"), F.max("ball").alias("high"))
                    .where("all > inside OR low <> high").select("anchor"))
    left = members.join(open_regions, "anchor", "left_semi")
    # One side is always a boundary document or lies in another ball than the other side.
    right = left.select("anchor", *[F.col(c).alias(f"{c}_b") for c in ("key", "place", "n", "ball", "distance")])
    apart = F.abs(F.col("distance") - F.col("distance_b")) > 1 - part / whole + 1e-9
    pairs = left.join(right, (left["anchor"] == right["anchor"]) & (F.col("key") < F.col("key_b"))
                      & ~F.coalesce(F.col("ball") == F.col("ball_b"), F.lit(False)) & ~F.coalesce(apart, F.lit(False))
                      & _possible(F.col("n"), F.col("place"), F.col("n_b"), F.col("place_b"), part, whole))
    return pairs.select(F.col("key").alias("a"), F.col("key_b").alias("b")).distinct()
