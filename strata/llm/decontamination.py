"""Finding benchmark items inside training texts.

The items form an inverted index with BM25 weights, scaled so that an item
scores 1 against itself. Every text is cut into overlapping passages, and
each passage is a query that retrieves all items above a threshold. Items are
dealt into blocks; the highest weight of each word in each block bounds what
a passage can score there, so most blocks are skipped without scoring an item
(block-max WAND). What is retrieved counts only if the text holds most words
of both the item's question and its answer, in order.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.text import free_memory, utf8

HALF = 48  # words by which passages advance; a passage has twice as many
BLOCKS = 32
SCORE = 0.5  # share of an item's own score that a passage must reach
OVERLAP = 0.75  # share of the question's and of the answer's words that a text must hold
SHORTEST = 4  # words of a question or an answer, so that one changed word leaves OVERLAP
K1, B = 1.2, 0.75
MARKS = b".,;:?!\"'()[]|*#$%&"
INDEX_CHARS = 8_000_000  # text of the items in one index; more items make more indexes


def words(text: bytes) -> list[bytes]:
    """The words of a text in lower case, letters beyond A-Z included."""
    return text.decode(errors="replace").lower().encode().split()


def split_item(text: bytes) -> tuple[list[bytes], int, int]:
    """An item's words, where its question ends and where its answer starts.

    The last sentence answers what comes before it; of a single sentence, the
    last quarter. Either part takes in words of the other until it has
    ``SHORTEST``, as a single changed word would else hide a copy.
    """
    found = words(text)
    ends = [i + 1 for i, w in enumerate(found[:-1]) if w[-1:] in b".?!:"]
    cut = ends[-1] if ends else len(found) - max(1, len(found) // 4)
    return found, max(cut, SHORTEST), max(min(cut, len(found) - SHORTEST), 0)


class Index:
    """BM25 weights of item passages, in blocks, and the items to verify."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.items = {i: split_item(text) for i, text in items}
        pieces = [(i, w[at : at + HALF]) for i, (w, _, _) in self.items.items() for at in range(0, max(len(w) - HALF // 2, 1), HALF)]
        pieces = sorted((p for p in pieces if p[1]), key=lambda p: len(set(p[1])))
        held = Counter(w for _, piece in pieces for w in set(piece))
        mean = sum(len(p) for _, p in pieces) / max(len(pieces), 1)
        self.term = {w: k for k, w in enumerate(held)}
        self.owner = [i for i, _ in pieces]
        self.bound = np.zeros((len(held), BLOCKS), np.float32)
        self.postings: dict[tuple[int, int], list[tuple[int, float]]] = defaultdict(list)
        for p, (_, piece) in enumerate(pieces):
            block = p * BLOCKS // len(pieces)
            weight = {
                w: np.log(1 + (len(pieces) - held[w] + 0.5) / (held[w] + 0.5)) * f * (K1 + 1) / (f + K1 * (1 - B + B * len(piece) / mean))
                for w, f in Counter(piece).items()
            }
            own = sum(weight.values())
            for w, x in weight.items():
                t = self.term[w]
                self.postings[t, block].append((p, x / own))
                self.bound[t, block] = max(self.bound[t, block], x / own)

    def search(self, text: list[bytes]) -> Iterator[tuple[int, int, float]]:
        """(item, first word, score) of every passage and item above the threshold."""
        terms = np.fromiter(map(self.term.get, text, repeat(-1)), np.int64, len(text))
        at = np.flatnonzero(terms >= 0)
        if not len(at):
            return
        size = len(self.term)
        distinct = np.unique(at // HALF * size + terms[at])
        half, term = distinct // size, distinct % size
        first = np.flatnonzero(np.r_[True, half[1:] != half[:-1]])
        sums = np.zeros((half[-1] + 2, BLOCKS), np.float32)
        sums[half[first]] = np.add.reduceat(self.bound[term], first, axis=0)
        for h, block in zip(*np.nonzero(sums[:-1] + sums[1:] >= SCORE)):
            score: dict[int, float] = defaultdict(float)
            for t in set(term[np.searchsorted(half, h) : np.searchsorted(half, h + 2)].tolist()):
                for piece, weight in self.postings.get((t, int(block)), ()):
                    score[piece] += weight
            for piece, x in score.items():
                if x >= SCORE:
                    yield self.owner[piece], int(h) * HALF, x

    def verify(self, item: int, text: list[bytes], at: int) -> tuple[float, float]:
        """Shares of the question's and the answer's words found in order around
        a passage, marks at their ends aside."""
        found, question_end, answer_start = self.items[item]
        whole = [w.strip(MARKS) for w in found]
        near = [w.strip(MARKS) for w in text[max(0, at - len(whole)) : at + 2 * HALF + len(whole)]]
        held = np.zeros(len(whole), bool)
        for m in SequenceMatcher(None, whole, near, autojunk=False).get_matching_blocks():
            held[m.a : m.a + m.size] = True
        return float(held[:question_end].mean()), float(held[answer_start:].mean())


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each text and benchmark item that it holds.

    ``docs`` has ``doc_id`` and ``text``; ``benchmark`` has ``item_id`` and
    ``text``. Returns ``doc_id``, ``item_id``, ``at`` (a word near which the
    item lies), ``score``, ``question_overlap`` and ``answer_overlap``, once
    per text and item, for the best-scoring passage that holds it.

    Null and wordless texts and items match nothing; of items that repeat an
    id, the greatest text counts. Repeated texts are returned each under
    their id. The index is sent to all tasks in parts of at most
    ``INDEX_CHARS`` characters or one item; more parts read the texts again.
    """
    items = benchmark.where("item_id is not null and text is not null").groupBy(F.col("item_id").cast("long")).agg(F.max("text").alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + 2 * size // INDEX_CHARS
    schema = "doc_id long, item_id long, at long, score double, question_overlap double, answer_overlap double"
    rows = docs.select(F.col("doc_id").cast("long"), utf8("text").alias("data"))
    found = None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()
        index = Index([(r["item_id"], r["text"].encode()) for r in sorted(own)])

        def leaks(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            free_memory()
            for batch in batches:
                kept = []
                for doc_id, data in zip(*(c.to_pylist() for c in batch.columns)):
                    text, passages = words(data), defaultdict(dict)
                    for item, at, score in index.search(text):
                        passages[item][at] = max(score, passages[item].get(at, 0))
                    for item, scores in passages.items():
                        for at in sorted(scores, key=scores.get, reverse=True):
                            question, answer = index.verify(item, text, at)
                            if min(question, answer) >= OVERLAP:
                                kept.append((doc_id, item, at, scores[at], question, answer))
                                break
                types = [pa.int64()] * 3 + [pa.float64()] * 3
                names = [c.split()[0] for c in schema.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array([k[i] for k in kept], t) for i, t in enumerate(types)], names=names)

        more = rows.mapInArrow(leaks, schema)
        found = more if found is None else found.unionByName(more)
    return found


def leaked_documents(spark, root: str) -> DataFrame:
    """All documents that hold a benchmark item, with the items."""
    return find_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
