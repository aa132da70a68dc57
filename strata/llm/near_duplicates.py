"""Groups of near-duplicate texts by an exact n-gram Jaccard join.

Overlaps are entries of the product of the document by n-gram incidence
matrix with its transpose. Only entries that can reach the threshold are
formed:

* Equal sets of n-grams are one row of the matrix.
* The n-grams of all texts share one order, frequent ones last. Two sets that
  are similar enough share an n-gram among the first of both, so only that
  part of the matrix is indexed.
* A shared n-gram's places and the sets' sizes bound the overlap; pairs below
  the needed count are discarded before any product is taken.
* Each set has a bitmap in which every n-gram flips one bit. Two sets differ
  in at least as many n-grams as their bitmaps do in bits, which bounds the
  overlap once more. Texts made from one source that just miss the threshold
  are told apart by this inside the join, so no pair of them is formed.

To find groups, not every pair is needed. First each set meets those 1, 2, 4,
... places before it among the sets that share an n-gram, which joins nearly
all of a group of copies in time linear in its size. Then all remaining pairs
between different groups are formed, so no link is lost.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata import settings
from strata.llm.text import free_memory, hash_words, portions, shingles, utf8, words
from strata.operators.graph import connected_components

PERCENT = 75
DISTANCES = (1, 2, 4, 8, 16, 32, 64)
ORDER_SHARE = 8  # one text in so many tells which n-grams are frequent
FREQUENT = 3  # texts among those that hold a frequent n-gram
BROADCAST_KEYS = 1_000_000  # most keys sent to every task; more are joined by a shuffle
BLOCK_PAIRS = 4096
BITMAP_LONGS = 8


def _shingles(text: bytes) -> np.ndarray:
    return shingles(hash_words(words(text)))


def _set_id(found: np.ndarray) -> int:
    """A 64-bit name of a set of n-grams, the same for equal sets."""
    return xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63)


def _slot(grams: np.ndarray) -> np.ndarray:
    """Where an n-gram is marked as frequent or not."""
    return (grams >> np.uint64(40)).astype(np.int64)


def _bitmap(grams: np.ndarray) -> np.ndarray:
    """A bit for each part of all n-grams: whether the set holds an odd number of it."""
    odd = np.bincount((grams & np.uint64(64 * BITMAP_LONGS - 1)).astype(np.int64), minlength=64 * BITMAP_LONGS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _frequent(texts: DataFrame) -> np.ndarray:
    """A mark for every n-gram that several of every ``ORDER_SHARE``-th text hold.

    Marks only set the order of n-grams; any choice gives the same groups.
    N-grams share a fixed number of slots, so the marks stay small.
    """

    def grams(batches):
        for batch in portions(batches):
            found = [_shingles(t) for t in batch.column(0).to_pylist()]
            gram, count = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, np.uint64), np.zeros(0, int))
            yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(count.astype(np.int64))], names=["gram", "n"])

    part = texts.where(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(ORDER_SHARE)) == 0)
    counts = part.select("data").mapInArrow(grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    marks = np.zeros(1 << 24, bool)
    slots = counts.where(F.col("n") >= FREQUENT).select(F.shiftrightunsigned("gram", 40).alias("slot")).distinct()
    marks[slots.toArrow()["slot"].to_numpy()] = True
    return marks


def _describe(every: DataFrame, frequent: np.ndarray) -> DataFrame:
    """The name and size of each text's set, with the indexed part of its n-grams
    and its bitmap.

    A task gives the indexed part and the bitmap of equal sets once.
    """

    def rows(batches):
        free_memory()
        seen = set()
        for batch in portions(batches):
            ids, sizes, grams, places, bitmaps = [], [], [np.zeros(0, np.uint64)], [0], []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                found = _shingles(text)
                ids.append(_set_id(found)), sizes.append(len(found)), places.append(0), bitmaps.append(None)
                if doc_id is not None and len(found) and ids[-1] not in seen:
                    seen.add(ids[-1])
                    last = frequent[_slot(found)]
                    grams.append(np.concatenate([found[~last], found[last]])[: len(found) - -(-PERCENT * len(found) // 100) + 1])
                    places[-1], bitmaps[-1] = len(grams[-1]), _bitmap(found)
            index = pa.ListArray.from_arrays(pa.array(np.cumsum(places), pa.int32()), pa.array(np.concatenate(grams).view(np.int64)))
            columns = [batch.column(0), pa.array(ids, pa.int64()), pa.array(sizes, pa.int32()), index, pa.array(bitmaps, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "set_id", "n", "grams", "bitmap"])

    return every.mapInArrow(rows, "doc_id long, set_id long, n int, grams array<long>, bitmap array<long>")


def _can_match(a: str, b: str) -> Column:
    """Whether sets of these sizes that share n-grams from these places on can overlap enough."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    most = F.least(n - F.col(f"{a}.place"), m - F.col(f"{b}.place"), n, m)
    return most * (100 + PERCENT) >= (n + m) * PERCENT


def _bitmaps_allow(a: str, b: str) -> Column:
    """Whether sets whose bitmaps differ in so many bits can overlap enough."""
    bits = [F.bit_count(F.col(f"{a}.bitmap")[i].bitwiseXOR(F.col(f"{b}.bitmap")[i])) for i in range(BITMAP_LONGS)]
    sizes = F.col(f"{a}.n") + F.col(f"{b}.n")
    return (sizes - sum(bits[1:], bits[0])) * (100 + PERCENT) >= 2 * PERCENT * sizes


def checked(keys: DataFrame) -> DataFrame:
    """Rows by key, marked for broadcast when few enough."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def _multiply(pairs: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    """The pairs of one block whose overlap reaches the threshold.

    All partners of a set are multiplied with it at once.
    """
    grams = {i: np.frombuffer(g, np.uint64) for i, g in zip(rows["set_id"], rows["grams"])}
    kept = []
    for a, partners in pairs.groupby("a")["b"]:
        left, rights = grams[a], [grams[b] for b in partners]
        sizes, every = np.array([len(r) for r in rights]), np.concatenate(rights)
        at = np.minimum(np.searchsorted(left, every), len(left) - 1)
        overlap = np.add.reduceat((left[at] == every).astype(np.int64), np.cumsum(sizes) - sizes)
        kept += [(a, b) for b, ok in zip(partners, 100 * overlap >= PERCENT * (len(left) + sizes - overlap)) if ok]
    return pd.DataFrame(kept, columns=["src", "dst"], dtype="int64")


def _links(pairs: DataFrame, described: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) that reach the threshold, by exact overlap counts.

    Pairs around one set form blocks of about ``BLOCK_PAIRS`` pairs at most. Each
    row of the incidence matrix is built once, for the sets in question only,
    and goes to the blocks that need it.
    """

    def rows(batches):
        for batch in portions(batches):
            found = [_shingles(t) for t in batch.column(0).to_pylist()]
            columns = [pa.array([_set_id(x) for x in found], pa.int64()), pa.array([x.tobytes() for x in found], pa.binary()), batch.column(1)]
            yield pa.RecordBatch.from_arrays(columns, names=["set_id", "grams", "blocks"])

    ends = pairs.select(F.col("a").alias("v"), F.col("b").alias("w")).union(pairs.select("b", "a"))
    lowest = ends.groupBy("v").agg(F.min(F.least("v", "w")).alias("low"))
    around = pairs.join(lowest.select(F.col("v").alias("a"), "low"), "a").join(lowest.select(F.col("v").alias("b"), F.col("low").alias("other")), "b")
    run = f"near-duplicates-{uuid.uuid4().hex[:12]}"
    around = settings.materialize(around.select("a", "b", F.least("low", "other").alias("low")), run, "around")[0]
    large = around.groupBy("low").agg(F.ceil(F.count("*") / BLOCK_PAIRS).alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64("a", "b"), F.coalesce("parts", F.lit(1)))
    around = around.join(checked(large), "low", "left").select("a", "b", F.xxhash64("low", part).alias("block"))
    around = settings.materialize(around, run, "blocks")[0]
    needed = around.select("block", F.explode(F.array("a", "b")).alias("set_id")).groupBy("set_id").agg(F.collect_set("block").alias("blocks"))
    one_text = described.where("doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    needed = needed.join(one_text, "set_id").groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("blocks"))).alias("blocks"))
    built = texts.join(checked(needed), "doc_id").select("data", "blocks").mapInArrow(rows, "set_id long, grams binary, blocks array<long>")
    built = built.select("set_id", "grams", F.explode("blocks").alias("block"))
    return around.groupBy("block").cogroup(built.groupBy("block")).applyInPandas(_multiply, "src long, dst long")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """The group of near-duplicates that each text belongs to.

    ``docs`` has ``doc_id`` and ``text``. Two texts are linked when the
    Jaccard similarity of their sets of five-word shingles is at least 0.75;
    groups are what links connect. Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id in the group.

    A text of fewer than five words has one shingle, its whole sequence of
    words. A null or wordless text has none and stays alone. Repeated rows
    are returned each. Rows without an id are returned alone, without a
    group. An empty table gives no rows.
    """
    run = f"near-duplicates-{uuid.uuid4().hex[:12]}"
    store = lambda df, name: settings.materialize(df, run, name)[0]
    every = docs.select(F.col("doc_id").cast("long"), utf8("text").alias("data"))
    texts = every.where(F.col("doc_id").isNotNull())
    described = store(_describe(every, _frequent(texts)), "described")
    index = described.select("set_id", "n", F.posexplode("grams").alias("place", "gram"))

    by_gram = Window.partitionBy("gram").orderBy("n", "set_id")
    own = F.col("set_id")
    shared = index.withColumns({"before": F.lag("set_id").over(by_gram), "after": F.lead("set_id").over(by_gram)})
    shared = store(shared.where((F.col("before") != own) | (F.col("after") != own)).drop("before", "after").distinct(), "shared")

    earlier = F.array(*[F.lag(F.struct("set_id", "n", "place"), k).over(by_gram) for k in DISTANCES])
    near = shared.select(F.struct("set_id", "n", "place").alias("y"), earlier.alias("earlier"))
    near = near.select("y", F.explode("earlier").alias("x")).where(_can_match("x", "y"))
    near = store(near.select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct(), "near")
    groups = store(connected_components(_links(near, described, texts)).select(F.col("node").alias("set_id"), "component"), "groups")

    named = shared.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    mixed = named.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("gram")
    bitmaps = described.where("bitmap is not null").groupBy("set_id").agg(F.first("bitmap").alias("bitmap"))
    named = store(named.join(mixed, "gram", "left_semi").join(bitmaps, "set_id"), "mixed")
    x, y = named.alias("x"), named.alias("y")
    apart = (F.col("x.gram") == F.col("y.gram")) & (F.col("x.component") != F.col("y.component")) & (F.col("x.set_id") < F.col("y.set_id"))
    rest = x.join(y, apart & _can_match("x", "y") & _bitmaps_allow("x", "y")).select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct()
    tested = near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    rest = store(rest.join(tested, ["a", "b"], "left_anti"), "rest")
    edges = _links(rest, described, texts).unionByName(groups.select(F.col("set_id").alias("src"), F.col("component").alias("dst")))
    groups = connected_components(edges).select(F.col("node").alias("set_id"), "component")

    known = described.where("n > 0 and doc_id is not null")
    lowest = known.groupBy("set_id").agg(F.min("doc_id").alias("low")).join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    named = lowest.join(lowest.groupBy("component").agg(F.min("low").alias("component_id")), "component").select("set_id", "component_id")
    size = F.col("n").cast("long").alias("n_shingles")
    alone = described.where("n = 0 or doc_id is null").select("doc_id", size, F.col("doc_id").alias("component_id"))
    return known.join(named, "set_id").select("doc_id", size, "component_id").unionByName(alone)


def document_groups(spark, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))
