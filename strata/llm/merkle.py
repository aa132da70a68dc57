"""Merkle manifest of a dataset: one digest that vouches for every row.

Rows become leaves; within a group (say a source) each run of 16 neighbours is
hashed into one node, level by level, until one node remains; the groups' roots
are hashed in the same way into the root of the dataset. A row can then be
checked against the root from its siblings alone.

A tree is cut into aligned subtrees of 4096 leaves. Each is built by one task
and stored as one row, an array of digests in van Emde Boas order: the upper
half of the levels first, then every subtree below it, each laid out in the
same way. Siblings thus lie close together at every size, and arithmetic alone
tells where a node lies. The roots of the subtrees are the leaves of the next
round, so a tree of any size takes few rounds and no task holds more than one
subtree.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import settings

FAN_OUT = 16
LEVELS = 4  # levels of a stored subtree, leaves and root included
SUBTREE_LEAVES = FAN_OUT ** (LEVELS - 1)
HEX = 64  # characters of a digest

PATH = [
    T.StructField("siblings", T.ArrayType(T.StringType())),  # per level, the digests of the others in the run
    T.StructField("places", T.ArrayType(T.IntegerType())),  # per level, how many of them come before
    T.StructField("roots", T.ArrayType(T.StringType())),  # the group's root, then the dataset's
]


def _size(levels: int) -> int:
    """Nodes of a full tree."""
    return (FAN_OUT**levels - 1) // (FAN_OUT - 1)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where nodes lie in the array of a tree, by their depth below its root
    and their index from the left."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return address(upper, depth, index)
    subtree, inside = np.divmod(index, FAN_OUT ** (depth - upper))
    return _size(upper) + subtree * _size(levels - upper) + address(levels - upper, depth - upper, inside)


def build(leaves: str, whole: bool) -> tuple[np.ndarray, str]:
    """The array of a subtree and its root, from its leaves' digests in order.

    ``whole`` says that the subtree is all of its tree, which ends at the
    first level with a single node. Otherwise more nodes lie beside it, and
    all levels are hashed, runs of one node too.
    """
    nodes, end, level = np.zeros((_size(LEVELS), HEX // 2), np.uint8), 0, leaves
    for depth in reversed(range(LEVELS)):
        at = address(LEVELS, depth, np.arange(len(level) // HEX))
        nodes[at] = np.frombuffer(bytes.fromhex(level), np.uint8).reshape(-1, HEX // 2)
        end = max(end, int(at.max()) + 1)
        if not depth or whole and len(level) == HEX:
            break
        runs = (level[i : i + HEX * FAN_OUT] for i in range(0, len(level), HEX * FAN_OUT))
        level = "".join(hashlib.sha256(run.encode()).hexdigest() for run in runs)
    return nodes[:end], level


def siblings(nodes: np.ndarray, leaves: int, whole: bool) -> list[tuple[list[str], list[int]]]:
    """For each leaf of a subtree, its siblings and places up to the subtree's root."""
    found, count = [([], []) for _ in range(leaves)], leaves
    for depth in reversed(range(1, LEVELS)):
        if whole and count == 1:
            break
        level = nodes[address(LEVELS, depth, np.arange(count))].tobytes().hex()
        width = FAN_OUT ** (LEVELS - 1 - depth)  # leaves below a node of this level
        for i in range(count):
            run, place = HEX * (i - i % FAN_OUT), i % FAN_OUT
            others = level[run : HEX * i] + level[HEX * (i + 1) : run + HEX * FAN_OUT]
            for texts, places in found[i * width : (i + 1) * width]:
                texts.append(others)
                places.append(place)
        count = -(-count // FAN_OUT)
    return found


def _numbered(rows: DataFrame, run: str) -> DataFrame:
    """Rows with ``place``, their rank within their group, and ``total``, the
    group's size.

    Rows are dealt by range and sorted, so a large group spans many tasks;
    only the counts of each task's groups are summed up over tasks. Rows equal
    in ``order`` and digest are told apart by their place in the input.
    """
    keys = ["group", "order", "digest", "input"]
    dealt = rows.withColumn("input", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    stored, _ = settings.materialize(dealt.drop("input", "order").withColumn("at", F.monotonically_increasing_id()), run, "leaves")
    stored = stored.withColumn("task", F.shiftright("at", 33))
    counts = stored.groupBy("group", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    group = Window.partitionBy("group")
    before = F.sum("n").over(group.orderBy("task").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    offsets = counts.select("group", "task", (before - F.col("first")).alias("shift"), F.sum("n").over(group).alias("total"))
    placed = stored.join(offsets, ["group", "task"]).withColumn("place", F.col("at") + F.col("shift"))
    return placed.select("group", "place", "total", "digest", "row")


def _build_subtree(table: pa.Table) -> pa.Table:
    order = np.argsort(table["place"].to_numpy())
    place, total = table["place"][0].as_py(), table["total"][0].as_py()
    nodes, root = build("".join(table["digest"].take(pa.array(order)).to_pylist()), total <= SUBTREE_LEAVES)
    columns = [table["group"][:1], [place // SUBTREE_LEAVES], [total], [table.num_rows], [root], [nodes.tobytes()]]
    return pa.table(columns, ["group", "subtree", "leaves_total", "leaves", "digest", "nodes"])


def _retrieve(rows: pa.Table, subtree: pa.Table) -> pa.Table:
    of = subtree.to_pylist()[0]
    nodes = np.frombuffer(of["nodes"], np.uint8).reshape(-1, HEX // 2)
    found = siblings(nodes, of["leaves"], of["leaves_total"] <= SUBTREE_LEAVES)
    mine = [found[p % SUBTREE_LEAVES] for p in rows["place"].to_pylist()]
    texts = pa.array([a + of["siblings"] for a, _ in mine], pa.list_(pa.string()))
    places = pa.array([b + of["places"] for _, b in mine], pa.list_(pa.int32()))
    roots = pa.array([of["roots"]] * len(mine), pa.list_(pa.string()))
    return pa.table([rows["group"], rows["place"], rows["row"], texts, places, roots], ["group", "place", "row", *(f.name for f in PATH)])


@dataclass
class Forest:
    """The trees of all groups, as (leaves, stored subtrees) of each round."""

    rounds: list[tuple[DataFrame, DataFrame]]

    def roots(self) -> DataFrame:
        """``group`` and the ``digest`` of its root."""
        ends = [subtrees.where(F.col("leaves_total") <= SUBTREE_LEAVES).select("group", "digest") for _, subtrees in self.rounds]
        out = ends[0]
        for end in ends[1:]:
            out = out.unionByName(end)
        return out

    def paths(self, above: DataFrame) -> DataFrame:
        """Each leaf's ``row`` with its path; ``above`` continues the path from a group's root."""
        found, group = None, ["group", "subtree"]
        for leaves, subtrees in reversed(self.rounds):
            ends = subtrees.where(F.col("leaves_total") <= SUBTREE_LEAVES).join(above, "group")
            held = ends.withColumn("roots", F.concat(F.array("digest"), "roots"))
            if found is not None:
                held = held.unionByName(subtrees.join(found.drop("row").withColumnRenamed("place", "subtree"), group))
            schema = T.StructType([leaves.schema["group"], leaves.schema["place"], leaves.schema["row"], *PATH])
            split = leaves.withColumn("subtree", F.floor(F.col("place") / SUBTREE_LEAVES))
            found = split.groupBy(*group).cogroup(held.groupBy(*group)).applyInArrow(_retrieve, schema)
        return found.drop("group", "place")


def grow(rows: DataFrame, run: str) -> Forest:
    """The trees over ``rows``: ``group``, ``order`` within it, ``digest`` and ``row``, a struct to keep."""
    leaves, rounds = _numbered(rows, run), []
    while True:
        subtree = F.floor(F.col("place") / SUBTREE_LEAVES)
        built = leaves.drop("row").groupBy("group", subtree).applyInArrow(
            _build_subtree, "group string, subtree long, leaves_total long, leaves long, digest string, nodes binary"
        )
        subtrees, _ = settings.materialize(built, run, f"subtrees-{len(rounds)}")
        rounds.append((leaves, subtrees))
        more = subtrees.where(F.col("leaves_total") > SUBTREE_LEAVES)
        if more.isEmpty():
            return Forest(rounds)
        total = F.ceil(F.col("leaves_total") / SUBTREE_LEAVES)
        leaves = more.select("group", F.col("subtree").alias("place"), total.alias("total"), "digest", F.struct("subtree").alias("row"))


def digest(*columns: str | Column) -> Column:
    """A row's leaf: SHA-256 of the values, each led by its length in bytes; ``-`` stands for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: str | Column, siblings: str = "siblings", places: str = "places") -> Column:
    """The root that a leaf leads to with the given siblings."""
    def step(node, level):
        before = level["places"] * HEX
        others = level["siblings"]
        return F.sha2(F.concat(F.substring(others, F.lit(1), before), node, F.substring(others, before + 1, F.length(others))), 256)

    levels = F.arrays_zip(F.col(siblings).alias("siblings"), F.col(places).alias("places"))
    return F.aggregate(levels, F.col(leaf) if isinstance(leaf, str) else leaf, step)


def prove(rows: DataFrame, leaf: str, group: str, order: str) -> DataFrame:
    """All columns of ``rows`` with ``siblings``, ``places`` and ``roots``,
    which check the digest in column ``leaf`` against the dataset's root.

    Leaves ascend by ``order`` within each ``group``, null first; rows equal in
    both follow their digests. Groups ascend by their text in UTF-8, null
    first. Repeated rows are leaves of their own. A tree of one leaf has that
    leaf as its root. An empty table gives no rows. Columns of ``rows`` named
    like the new ones are replaced.
    """
    run = f"merkle-{uuid.uuid4().hex[:12]}"
    kept = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in ("siblings", "places", "roots")])
    # Led by a mark, so that null comes before the empty text.
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = grow(rows.select(name.alias("group"), F.col(order).alias("order"), F.col(leaf).alias("digest"), kept.alias("row")), f"{run}/leaves")
    tops = leaves.roots().select(F.lit("").alias("group"), F.col("group").alias("order"), "digest", F.struct("group").alias("row"))
    end = rows.sparkSession.createDataFrame([("", [], [], [])], T.StructType([T.StructField("group", T.StringType()), *PATH]))
    above = grow(tops, f"{run}/groups").paths(end).select("row.group", "siblings", "places", "roots")
    return leaves.paths(above).select("row.*", "siblings", "places", "roots")
