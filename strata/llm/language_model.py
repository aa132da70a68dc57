"""Maximum-entropy language model over hashed context features.

The words are the leaves of a tree, and a word's probability is that of the
way to it, each step of which depends on the context:

    P(word | context) = P(class | context) * P(way 1 | class, context) * P(way 2 | way 1, ...) * ...

Words are classed by their last two bytes: the most frequent endings have a
class each, the others share some. Below a class, frequent words have a way
of their own; the others are dealt by their hashes to ways that lead on, down
to a quarter of a million leaves. Words that still share a leaf are told apart by
their counts, as are, in each class, known words from those never seen.

Every step is a softmax over hashed features of the node and the context: the
word before, the two words before, and the word before the last one (a skip).
The counts below each way are the prior, which is the closed-form optimum
without a context. The weights are trained by gradient steps that run in
parallel on all stored chunks of the corpus and are averaged after each round.

A corpus of any size passes through three shapes of bounded size: *chunks*
(texts as arrays of chunk-local word numbers, written once to the shared
checkpoint folder), one row per word and chunk (counts), and one model table.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from strata import settings
from strata.llm.text import hash_words, mix, remainder, utf8, words

CHUNK_WORDS = 5_000_000
CLASSES, OWN_ENDINGS = 32, 24
SHARED = (16, 16, 32)  # ways on from a node that several words share, by level below the classes
FREQUENT = 1 << 18  # a word that makes up one of so many can have a way of its own
BUCKETS = 1 << 16  # rows of the weight table; the last one is the same for all contexts
END = b"\n"  # closes every text; no word can hold it
BATCH, ROUNDS, RATE = 4096, 2, 0.5

CHUNK_SCHEMA = (
    "chunk long, doc_ids array<long>, held array<boolean>, lengths array<int>, words binary, keys binary, endings binary, counts binary"
)


class _Numbers(dict):
    """Numbers words in the order in which they first appear."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def _squeeze(numbers: np.ndarray) -> bytes:
    """Word numbers compressed by byte plane: most are small, so the upper planes nearly vanish."""
    return zstandard.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 4).T).tobytes(), 3)


def _unsqueeze(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T).view(np.int32).ravel()


class _Chunk:
    """Texts under collection: word numbers, the words numbered, and how often
    the texts to learn from hold each."""

    def __init__(self, number: int):
        self.number, self.words = number, _Numbers()
        self.ids, self.held, self.texts, self.size = [], [], [], 0

    def add(self, doc_id: int | None, held: bool, data: bytes) -> None:
        text = words(data)
        text.append(END)
        self.ids.append(doc_id), self.held.append(held)
        self.texts.append(np.fromiter(map(self.words.__getitem__, text), np.int32, len(text)))
        self.size += len(text)

    def pack(self) -> pa.RecordBatch:
        numbers, lengths, vocabulary = np.concatenate(self.texts), [len(t) for t in self.texts], list(self.words)
        counts = np.bincount(numbers[np.repeat(~np.array(self.held), lengths)], minlength=len(vocabulary))
        endings = np.fromiter((int.from_bytes(w[-2:], "big") for w in vocabulary), np.uint16, len(vocabulary))
        keys = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
        packed = [_squeeze(numbers), keys.tobytes(), endings.tobytes(), counts.astype(np.int32).tobytes()]
        types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), *[pa.binary()] * 4]
        row = [self.number, self.ids, self.held, lengths, *packed]
        names = [c.split()[0] for c in CHUNK_SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names=names)


def encode(docs: DataFrame, held_out: Column) -> DataFrame:
    """Texts as chunks of about ``CHUNK_WORDS`` words."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = _Chunk(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for doc_id, held, data in zip(*batch.columns):
                chunk.add(doc_id.as_py(), held.as_py(), data.as_py())
                if chunk.size >= CHUNK_WORDS:
                    yield chunk.pack()
                    chunk = _Chunk(chunk.number + 1)
        if chunk.size:
            yield chunk.pack()

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)), utf8("text"))
    return rows.mapInArrow(chunks, CHUNK_SCHEMA)


def _vocabulary(chunks: DataFrame) -> DataFrame:
    """One row per chunk and word: its hash, ending and count."""

    def rows(batches):
        for batch in batches:
            for chunk, keys, endings, counts in zip(*(c.to_pylist() for c in batch.columns)):
                keys = np.frombuffer(keys, np.int64)
                endings, counts = np.frombuffer(endings, np.uint16), np.frombuffer(counts, np.int32).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), chunk)), pa.array(keys), pa.array(endings.astype(np.int32)), pa.array(counts)],
                    names=["chunk", "key", "ending", "n"],
                )

    return chunks.select("chunk", "keys", "endings", "counts").mapInArrow(rows, "chunk long, key long, ending int, n long")


# Nodes are numbered level by level: the root, the classes, then the nodes below each shared way.
LEVEL_NODES = [1, *(CLASSES * math.prod(SHARED[:k]) for k in range(len(SHARED)))]
FIRST_NODES = [sum(LEVEL_NODES[:k]) for k in range(len(LEVEL_NODES))]


@dataclass
class Model:
    """What scoring needs besides word counts; its size does not depend on the corpus."""

    class_of: np.ndarray  # by ending
    own_words: np.ndarray  # hashes of the words that have a way of their own, ascending
    own_ways: np.ndarray  # level and way of each
    mass: np.ndarray  # nodes x ways: counts of the known words below, each with 1 added
    prior: np.ndarray  # nodes x ways: log shares of the mass
    weights: np.ndarray  # BUCKETS x CLASSES

    def paths(self, keys: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nodes (-1 below a word's leaf) and ways taken, each levels x words."""
        nodes, ways = np.full((len(LEVEL_NODES), len(keys)), -1, np.int32), np.zeros((len(LEVEL_NODES), len(keys)), np.uint8)
        nodes[0], ways[0] = 0, self.class_of[endings]
        found = np.searchsorted(self.own_words, keys)
        own = np.append(self.own_words, np.uint64(0))[found] == keys
        own &= found < len(self.own_words)
        last = np.full(len(keys), len(SHARED))
        last[own] = self.own_ways[found[own], 0]
        at, rest = ways[0].astype(np.int64), mix(keys)
        for level, shared in enumerate(SHARED, 1):
            nodes[level] = np.where(level <= last, FIRST_NODES[level] + at, -1)
            ways[level] = CLASSES - shared + (rest % np.uint64(shared)).astype(np.uint8)
            at = at * shared + (rest % np.uint64(shared)).astype(np.int64)
            rest //= np.uint64(shared)
        ways[last[own], np.flatnonzero(own)] = self.own_ways[found[own], 1]
        return nodes, ways

    def leaves(self, keys: np.ndarray, endings: np.ndarray) -> np.ndarray:
        """Each word's last node and way as one number."""
        nodes, ways = self.paths(keys, endings)
        last, word = (nodes >= 0).sum(axis=0) - 1, np.arange(len(keys))
        return nodes[last, word].astype(np.int64) * CLASSES + ways[last, word]

    def word_scores(self, numbers: np.ndarray, keys: np.ndarray, endings: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Log10 probability of each of consecutive words, given those before it."""
        nodes, ways = self.paths(keys, endings)
        nodes[1:, counts == 0] = -1  # a word never seen is any such word of its class
        of_class, of_leaf = self.mass[0, ways[0]], np.maximum(self.mass.ravel()[self.leaves(keys, endings)], 1)
        scores = np.log10(np.where(counts > 0, of_class * (counts + 1) / of_leaf, 1) / (of_class + 1))[numbers]
        for positions, node, way, features in _steps(numbers, keys, nodes, ways):
            p = _softmax(self.weights, features, self.prior.take(node, axis=0))
            steps = np.log10(np.maximum(p[np.arange(len(p)), way], 1e-30))
            scores[positions[0] : positions[0] + BATCH] += np.bincount(positions - positions[0], steps)
        return scores


def _start(counts: DataFrame) -> Model:
    """The tree of words with the mass below each way; no weight is set."""
    found = counts.groupBy("ending").agg(F.sum("c").alias("n")).toPandas()  # at most 65,536 rows
    class_of = OWN_ENDINGS + np.arange(1 << 16) * 40503 % 65536 % (CLASSES - OWN_ENDINGS)
    top = found.sort_values(["n", "ending"], ascending=[False, True])["ending"].to_numpy()[:OWN_ENDINGS]
    class_of[top] = np.arange(len(top))
    frequent = counts.where(F.col("c") * FREQUENT >= int(found["n"].sum())).toPandas()  # at most FREQUENT rows
    frequent = frequent.sort_values(["c", "key"], ascending=[False, True])
    keys, endings = frequent["key"].to_numpy(np.int64).view(np.uint64), frequent["ending"].to_numpy(np.int64)
    model = Model(class_of, np.zeros(0, np.uint64), np.zeros((0, 2), np.int64), *[np.zeros(0)] * 2, np.zeros((BUCKETS, CLASSES), np.float32))
    nodes, _ = model.paths(keys, endings)
    own_ways = np.zeros((len(keys), 2), np.int64)
    for level, shared in enumerate(SHARED, 1):
        left = np.flatnonzero(own_ways[:, 0] == 0)
        place = pd.Series(nodes[level, left]).groupby(nodes[level, left]).cumcount().to_numpy()  # the most frequent come first
        chosen = place < CLASSES - shared
        own_ways[left[chosen]] = np.column_stack([np.full(chosen.sum(), level), place[chosen]])
    own = np.flatnonzero(own_ways[:, 0])
    own = own[np.argsort(keys[own])]
    model.own_words, model.own_ways = keys[own], own_ways[own]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mass = np.zeros(sum(LEVEL_NODES) * CLASSES)
        for batch in batches:
            keys, endings, c = (x.to_numpy() for x in batch.columns)
            np.add.at(mass, model.leaves(keys.view(np.uint64), endings), c + 1.0)
        leaves = np.flatnonzero(mass)
        yield pa.RecordBatch.from_arrays([pa.array(leaves), pa.array(mass[leaves])], names=["leaf", "mass"])

    leaves = counts.select("key", "ending", "c").mapInArrow(weigh, "leaf long, mass double").groupBy("leaf").agg(F.sum("mass").alias("mass"))
    leaves = leaves.toPandas()  # at most one row per way of the tree
    mass = np.zeros(sum(LEVEL_NODES) * CLASSES)
    mass[leaves["leaf"].to_numpy(np.int64)] = leaves["mass"]
    mass = mass.reshape(-1, CLASSES)
    for level in range(len(SHARED), 0, -1):
        at, above, shared = FIRST_NODES[level], FIRST_NODES[level - 1], SHARED[level - 2] if level > 1 else CLASSES
        below = mass[at : at + LEVEL_NODES[level]].sum(axis=1)
        mass[above : above + LEVEL_NODES[level - 1], CLASSES - shared :] = below.reshape(-1, shared)
    share = np.maximum(mass, 1e-9)
    share[0] = mass[0] + 1  # each class has room for words never seen
    model.mass, model.prior = mass, np.log(share / share.sum(axis=1)[:, None]).astype(np.float32)
    return model


def _contexts(keys: np.ndarray, end: int) -> list[np.ndarray]:
    """Hashed contexts of every position from the third on: the word before,
    the two words before, and the skip. A text's first words follow the end of
    another text, which hides what lies before it."""
    one = keys[1:-1]
    two = np.where(one == end, np.uint64(0), keys[:-2])
    return [one, one * np.uint64(31) + two, two + np.uint64(1)]


def _steps(numbers: np.ndarray, keys: np.ndarray, nodes: np.ndarray, ways: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """The steps down the tree to consecutive words of a chunk, in batches:
    positions, nodes, ways taken and features."""
    end = hash_words([END])
    for at in range(0, len(numbers), BATCH):
        before = keys[numbers[max(at - 2, 0) : at]] if at else np.repeat(end, 2)
        part = numbers[at : at + BATCH]
        contexts = _contexts(np.concatenate([before, keys[part]]), end[0])
        taken = nodes[:, part]
        level, position = np.nonzero(taken >= 0)
        node = taken[level, position]
        salt = node.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        features = [(mix(c[position] + salt) % np.uint64(BUCKETS - 1)).astype(np.uint16) for c in contexts]
        yield at + position, node, ways[level, part[position]], features


def _softmax(weights: np.ndarray, features: list[np.ndarray], prior: np.ndarray | float = 0.0) -> np.ndarray:
    logits = weights.take(features[0], axis=0)
    for f in features[1:]:
        logits += weights.take(f, axis=0)
    logits += weights[-1]
    logits += prior
    np.exp(np.minimum(logits, 60, out=logits), out=logits)
    logits /= (logits @ np.ones(CLASSES, np.float32))[:, None]
    return logits


def _learn(weights: np.ndarray, steps: np.ndarray, seen: np.ndarray, features: list[np.ndarray], prior: np.ndarray, ways: np.ndarray) -> None:
    """One gradient step, scaled per row of weights by its past gradients."""
    gradient = _softmax(weights, features, prior)
    gradient[np.arange(len(gradient)), ways] -= 1
    for f in features:
        order = np.argsort(f, kind="stable")
        ranked = f[order]
        first = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
        rows = ranked[first]
        # Viewed as complex numbers, two weights are summed at once.
        total = np.add.reduceat(gradient.take(order, axis=0).view(np.complex64), first, axis=0).view(np.float32)
        steps[rows] += (total**2) @ np.ones(CLASSES, np.float32)
        seen[rows] += np.diff(np.r_[first, len(ranked)])
        weights[rows] -= total * (RATE / np.sqrt(steps[rows] + 1))[:, None]


def _train(chunks: DataFrame, model: Model) -> None:
    """Rounds of parallel training; each round takes its share of the chunks.

    A row's new weights are the mean over all tasks, weighted by how often
    each has seen the row.
    """
    schema = "weights binary, seen binary"

    def mean(tables) -> Iterator[pa.RecordBatch]:
        total = seen = None
        for w, s in tables:
            w = w * s[:, None]
            total, seen = (w, s) if seen is None else (total + w, seen + s)
        if seen is not None:
            packed = (total / np.maximum(seen, 1)[:, None]).astype(np.float16), seen
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in packed], names=["weights", "seen"])

    def read(batches):
        for batch in batches:
            for w, s in zip(*(c.to_pylist() for c in batch.columns)):
                yield np.frombuffer(w, np.float16).reshape(BUCKETS, CLASSES).astype(np.float32), np.frombuffer(s, np.float32)

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, steps, seen = model.weights.copy(), np.zeros(BUCKETS, np.float32), np.zeros(BUCKETS, np.float32)
        for batch in batches:
            for held, lengths, numbers, keys, endings in zip(*(c.to_pylist() for c in batch.columns)):
                numbers = _unsqueeze(numbers)[np.repeat(~np.array(held), lengths)]
                keys = np.frombuffer(keys, np.uint64)
                for _, nodes, ways, features in _steps(numbers, keys, *model.paths(keys, np.frombuffer(endings, np.uint16))):
                    _learn(weights, steps, seen, features, model.prior.take(nodes, axis=0), ways)
        if seen.any():
            yield from mean([(weights, seen)])

    for k in range(ROUNDS):
        part = chunks.where(F.pmod(F.xxhash64("chunk"), F.lit(ROUNDS)) == k).select("held", "lengths", "words", "keys", "endings")
        merged = part.mapInArrow(local, schema)
        for tasks in (max(1, math.isqrt(part.rdd.getNumPartitions())), 1):
            merged = merged.repartition(tasks).mapInArrow(lambda batches: mean(read(batches)), schema)
        for weights, seen in read([merged.toArrow()]):  # one table at most, whatever the corpus
            model.weights[seen > 0] = weights[seen > 0]


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every whole text under the model and under a
    smoothed word-frequency baseline.

    ``docs`` has ``doc_id`` and ``text``; the model and all counts learn from
    the rows where ``held_out`` is not true. Returns ``doc_id``,
    ``held_out``, ``n_tokens`` (words and the end of the text), ``n_known``
    (those seen in learning), ``train_tokens``, ``base_score`` and ``score``.

    A null or empty text has one token, its end. Repeated rows are each
    counted and scored; rows without an id are scored under a null id. With
    nothing to learn from, every token is unknown. An empty table gives no
    rows.
    """
    spark, run = docs.sparkSession, f"language-model-{uuid.uuid4().hex[:12]}"
    chunks, _ = settings.materialize(encode(docs, held_out), run, "chunks")
    vocabulary = _vocabulary(chunks).where("n > 0")
    counts, _ = settings.materialize(
        vocabulary.groupBy("key").agg(F.sum("n").alias("c"), F.first("ending").alias("ending")), run, "counts"
    )
    model = _start(counts)
    _train(chunks, model)
    n, v = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()

    def score(chunk: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        parts = []
        for row in chunk.itertuples():
            keys, lengths, local = np.frombuffer(row.keys, np.int64), np.array(row.lengths), _unsqueeze(row.words)
            c = np.zeros(len(keys))
            order = np.argsort(keys)
            c[order[np.searchsorted(keys, known["key"].to_numpy(), sorter=order)]] = known["c"]
            share = model.word_scores(local, keys.view(np.uint64), np.frombuffer(row.endings, np.uint16), c)
            starts = np.cumsum(lengths) - lengths
            total = lambda x: np.add.reduceat(x, starts)
            parts.append(pd.DataFrame({
                "doc_id": pd.array(list(row.doc_ids), "Int64"), "held_out": np.array(row.held, bool), "n_tokens": lengths.astype(np.int64),
                "n_known": total((c > 0)[local].astype(np.int64)), "train_tokens": n,
                "base_score": total(np.log10((c + 1) / (n + v + 1))[local]), "score": total(share),
            }))
        return pd.concat(parts) if parts else pd.DataFrame(columns=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    known = _vocabulary(chunks).select("chunk", "key").join(counts.select("key", "c"), "key")
    return chunks.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInPandas(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def document_likelihoods(spark, root: str) -> DataFrame:
    """Scores of all documents by a model of about six sevenths of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return score_texts(docs, remainder("doc_id", 7) == 2)
