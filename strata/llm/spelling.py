"""Spelling variants: words one edit apart, each rare one led to its usual form.

A word's letters are counted into a vector. Inserting or deleting a letter
moves it by one, replacing one by two, so near words lie in a small box around
a word. Per word length, a k-d tree cuts the space of vectors into cells that
single tasks search; a word visits each cell that its box meets. Within a cell
a finer tree prunes box by box, and the order of the letters decides.

A vector is one 64-bit number, with a bit for each letter that occurs and one
for each that occurs again: distances are counts of differing bits, a split of
the tree is a bit, and a box is the bits that all and that any of its vectors
hold. Letters after the second and letters that share a bit only bring vectors
closer, so no near word is lost.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import settings
from strata.llm.text import portions, utf8

SHORTEST_WORD = 6
FEWEST_OCCURRENCES = 5
TIMES_MORE = 5  # how much more frequent a word's usual form is

CELL_WORDS = 8192  # words that one task searches among, about
SAMPLE_WORDS = 200_000  # words read to place the borders between cells, which decide no result
LEAF_WORDS = 48
PAIRS_AT_ONCE = 1 << 20
COUNTED_WORDS = 500_000  # distinct words counted by a task before it passes them on

LETTERS = re.compile("[a-z\u00c0-\u00ff]+")


def word_counts(docs: DataFrame, shortest: int = SHORTEST_WORD, fewest: int = FEWEST_OCCURRENCES) -> DataFrame:
    """``word`` and ``n``, its occurrences in the column ``text``, for words of
    at least ``shortest`` letters that occur at least ``fewest`` times.

    Words are runs of Latin letters (A to Z and U+00C0 to U+00FF), A to Z in
    lower case. Null and empty texts have none; repeated rows count each time.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        passed_on = lambda: pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
        for batch in portions(batches):
            for text in batch.column(0):
                counts.update(LETTERS.findall(text.as_py().lower().decode()))
            if len(counts) > COUNTED_WORDS:
                yield passed_on()
                counts.clear()
        yield passed_on()

    found = docs.select(utf8("text")).mapInArrow(count, "word string, n long")
    return found.where(F.length("word") >= shortest).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def matrix(words: list[str]) -> np.ndarray:
    """Words of one length as rows of letters."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def vectors(letters: np.ndarray) -> np.ndarray:
    """The letter counts of words as bits: which letters occur, and which again."""
    once, again = np.zeros(len(letters), np.uint64), np.zeros(len(letters), np.uint64)
    for column in letters.T:
        bit = np.uint64(1) << (column & 31).astype(np.uint64)
        again |= once & bit
        once |= bit
    return once | again << np.uint64(32)


@dataclass
class Node:
    """A box of vectors; a leaf has a number and, if asked for, its members."""

    all: np.uint64
    any: np.uint64
    leaf: int = -1
    members: np.ndarray | None = None
    halves: tuple["Node", "Node"] | None = None


def grow(points: np.ndarray, size: float, tight: bool) -> Node:
    """A k-d tree whose leaves hold about ``size`` vectors.

    Tight boxes fit the vectors given; others cover the whole space together,
    also for vectors that come later.
    """
    bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
    leaves = 0

    def split(members: np.ndarray, held: np.uint64, possible: np.uint64) -> Node:
        nonlocal leaves
        mine = points[members]
        if tight:
            held, possible = np.bitwise_and.reduce(mine), np.bitwise_or.reduce(mine)
        if len(members) > size:
            share = np.array([np.count_nonzero(mine & b) for b in bits]) / len(mine)
            bit = bits[np.argmin(abs(share - 0.5))]
            there = (mine & bit) > 0
            if 0 < np.count_nonzero(there) < len(mine):
                return Node(held, possible, halves=(split(members[~there], held, possible & ~bit), split(members[there], held | bit, possible)))
        leaves += 1
        return Node(held, possible, leaves - 1, members)

    return split(np.arange(len(points)), np.uint64(0), ~np.uint64(0))


def search(node: Node, points: np.ndarray, reach: int, asking: np.ndarray | None = None) -> Iterator[tuple[Node, np.ndarray]]:
    """Each leaf with the vectors that have it within ``reach``."""
    asking = np.arange(len(points)) if asking is None else asking
    mine = points[asking]
    asking = asking[np.bitwise_count((node.all & ~mine) | (mine & ~node.any)) <= reach]
    if len(asking):
        if node.halves is None:
            yield node, asking
        else:
            for half in node.halves:
                yield from search(half, points, reach, asking)


def one_edit(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Whether each pair of words differs by one letter, replaced or left out."""
    width = shorter.shape[1]
    same = longer[:, :width] == shorter
    if longer.shape[1] == width:
        return np.count_nonzero(same, axis=1) == width - 1
    before = np.where(same.all(1), width, same.argmin(1))
    behind = longer[:, 1:] == shorter
    after = np.where(behind.all(1), width, behind[:, ::-1].argmin(1))
    return before + after >= width


def near_pairs(asking: np.ndarray, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs one edit apart, as rows of both matrices. Words that ask are as
    long as those searched, or one letter longer."""
    reach = 2 if asking.shape[1] == words.shape[1] else 1
    points, questions = vectors(words), vectors(asking)
    for leaf, rows in search(grow(points, LEAF_WORDS, True), questions, reach):
        step = max(1, PAIRS_AT_ONCE // len(leaf.members))
        for start in range(0, len(rows), step):
            part = rows[start : start + step]
            q, w = np.nonzero(np.bitwise_count(questions[part, None] ^ points[leaf.members]) <= reach)
            for at in range(0, len(q), PAIRS_AT_ONCE):
                a, b = part[q[at : at + PAIRS_AT_ONCE]], leaf.members[w[at : at + PAIRS_AT_ONCE]]
                near = one_edit(asking[a], words[b])
                yield a[near], b[near]


def _search_cell(table: pa.Table) -> pa.Table:
    """How many near words the words of a cell and its visitors have there, and the most frequent."""
    words, n = table["word"].to_pylist(), table["n"].to_numpy()
    lives, longer = table["lives"].to_numpy(zero_copy_only=False), table["longer"].to_numpy(zero_copy_only=False)
    residents = np.flatnonzero(lives)
    order = np.array(sorted(range(len(words)), key=lambda i: (-n[i], words[i])))
    rank = np.empty(len(words), np.int64)
    rank[order] = np.arange(len(words))
    count, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    for visitors in (np.flatnonzero(~longer), np.flatnonzero(longer)):
        if not len(visitors) or not len(residents):
            continue
        for a, b in near_pairs(matrix([words[i] for i in visitors]), matrix([words[i] for i in residents])):
            a, b = visitors[a], residents[b]
            np.add.at(count, a, 1)
            np.minimum.at(best, a, rank[b])
            if longer[visitors[0]]:
                np.add.at(count, b, 1)
                np.minimum.at(best, b, rank[a])
    found = np.flatnonzero(count)
    chosen = order[best[found]]
    return pa.table([table["word"].take(found), count[found], table["word"].take(chosen), n[chosen]], ["word", "n_near", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """For each word with near words: ``n_near``, their number, and the most
    frequent as ``near`` with its ``near_n`` (the first in code-point order if
    several are equally frequent). ``words`` has distinct ``word`` of Latin
    letters and ``n``."""
    spark = words.sparkSession
    by_length = words.groupBy(F.length("word").alias("length")).count().where(F.col("count") > CELL_WORDS)
    sizes = {r["length"]: r["count"] for r in by_length.collect()}
    share = min(1.0, SAMPLE_WORDS / max(1, sum(sizes.values())))
    drawn = words.where(F.length("word").isin(*sizes) & (F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < int(share * (1 << 30)))) if sizes else words.limit(0)
    sample: dict[int, list[str]] = {}
    for row in drawn.select("word").toLocalIterator():
        sample.setdefault(len(row["word"]), []).append(row["word"])
    trees = {length: grow(vectors(matrix(found)), CELL_WORDS * len(found) / sizes[length], False) for length, found in sample.items()}

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 1 << 14):
            lengths = np.array([len(w) for w in batch["word"].to_pylist()])
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                points = vectors(matrix(batch["word"].take(rows).to_pylist()))
                for target, reach in ((length, 2), (length - 1, 1)):
                    tree = trees.get(int(target)) or Node(np.uint64(0), ~np.uint64(0), 0)
                    for leaf, asking in search(tree, points, reach):
                        inside = ((leaf.all & ~points[asking]) | (points[asking] & ~leaf.any)) == 0
                        some = batch.take(pa.array(rows[asking]))
                        count = len(asking)
                        yield pa.RecordBatch.from_arrays(
                            [some["word"], some["n"], pa.array(np.full(count, target, np.int32)), pa.array(np.full(count, leaf.leaf, np.int32)),
                             pa.array(inside & (target == length)), pa.array(np.full(count, target < length))],
                            ["word", "n", "length", "cell", "lives", "longer"],
                        )

    visits = words.select("word", "n").mapInArrow(visit, "word string, n long, length int, cell int, lives boolean, longer boolean")
    found = visits.groupBy("length", "cell").applyInArrow(_search_cell, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.n")).alias("near_n")
    )


def usual_forms(words: DataFrame, times: int = TIMES_MORE) -> DataFrame:
    """Each word of ``words`` (distinct ``word`` and its ``n``) with its usual form.

    ``form`` is the most frequent word one edit away if it is at least
    ``times`` as frequent, else null; ``root`` is where following the forms
    ends, the word itself without a form. ``n_near`` counts the words one edit
    away, ``form_n`` is the form's ``n``. An empty table gives no rows.
    """
    run = f"spelling-{uuid.uuid4().hex[:12]}"
    words, _ = settings.materialize(words.select("word", "n"), run, "words")
    usual = F.col("near_n") >= times * F.col("n")
    near = words.join(near_words(words), "word", "left").select(
        "word", F.when(usual, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("near_n")).alias("form_n")
    )
    near, _ = settings.materialize(near, run, "near")
    # Every round doubles the forms followed; counts grow along them, so they end.
    roots, left, step = near.where("form is not null").select("word", F.col("form").alias("root")), True, 0
    while left:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        roots, _ = settings.materialize(followed, run, f"roots-{step}")
        left, step = not roots.where("moved").isEmpty(), step + 1
        roots = roots.drop("moved")
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
