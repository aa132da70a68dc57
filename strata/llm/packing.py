"""Packing texts into training sequences under a mixture of sources.

Texts wait in one queue per source. Deficit round-robin fills the sequences:
each sequence credits every waiting source with its share of the tokens, the
source with the largest credit is served next and pays for what it places,
and credits carry over to the next sequence. Texts are spread over the tasks
by a hash, so every task sees all sources in proportion and one large source
is shared by all. What is left of a task's last sequence moves on, with its
credits, to a second pass that packs the remainders of many tasks together.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections import defaultdict, deque
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata import settings
from strata.llm.text import Memo, shared

SEQUENCE_TOKENS = 4096
TURN_TOKENS = 1024  # most that a source places before credits are compared again
WAITING_TOKENS = 1 << 20  # tokens queued before sequences are filled
REMAINDER_TASKS = 64  # tasks whose remainders are packed together

CASE_MATTERS = re.compile("<\\||[\u0300-\u036f]")
WORD = re.compile("[a-z]+")
MARKED = re.compile(r"([a-z]+)([.,!]+)")  # marks that end a word are tokens of their own

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("source", pa.string()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary()), ("credit", pa.float64()),
])
PIECES_DDL = (
    "doc_id long, source string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary, credit double"
)


class Encoder:
    """Token ids of texts as little-endian unsigned 32-bit numbers.

    The tokenizer never joins text across a space or a line feed, so the
    pieces between them are encoded once and remembered.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.known = Memo(self._encode, 700_000)

    def _encode(self, piece: str) -> bytes:
        if marked := MARKED.fullmatch(piece):
            return self.known[marked[1]] + self.known[marked[2]]
        if WORD.fullmatch(piece):  # nothing to normalize or to cut, so the model alone does
            ids = [token.id for token in self.tokenizer.model.tokenize(piece)]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text.

        The tokenizer ignores case, so A-Z are folded first and more pieces
        are known; not where case matters to it: in its own control strings
        and in letters with combining marks.
        """
        if not CASE_MATTERS.search(text):
            text = text.encode().lower().decode()
        return b"".join(map(self.known.__getitem__, text.replace("\n", " ").split(" ")))


class Packer:
    """Fills sequences from the queues of all sources."""

    def __init__(self, first_sequence: int, length: int, mixture: Mapping[str, float] | None):
        self.sequence, self.length, self.mixture = first_sequence, length, mixture
        self.queues, self.seen, self.credit = defaultdict(deque), defaultdict(int), defaultdict(float)
        self.waiting = 0

    def add(self, doc_id, source, start: int, ids: bytes, doc_tokens: int) -> None:
        self.queues[source].append([doc_id, start, ids, doc_tokens])
        self.seen[source] += len(ids) // 4
        self.waiting += len(ids) // 4

    def fill(self) -> list[dict]:
        """The pieces of the next sequence, full unless the queues run out."""
        weight = self.mixture or self.seen
        total = sum(weight.get(s, 0) for s in self.queues) or 1
        for s in self.queues:
            self.credit[s] += self.length * weight.get(s, 0) / total
        pieces, at = [], 0
        while at < self.length and self.queues:
            source = max(self.queues, key=lambda s: (self.credit[s], s or ""))
            doc = self.queues[source][0]
            doc_id, start, ids, doc_tokens = doc
            n = min(len(ids) // 4, self.length - at, TURN_TOKENS)
            last = pieces[-1] if pieces else None
            if last and last["of"] is doc:
                last["length"] += n
                last["ids"] += ids[: 4 * n]
            else:
                pieces.append({"of": doc, "doc_id": doc_id, "source": source, "start": start, "length": n, "ids": ids[: 4 * n],
                               "doc_tokens": doc_tokens, "sequence_id": self.sequence, "offset": at})
            doc[1], doc[2] = start + n, ids[4 * n :]
            at += n
            self.waiting -= n
            self.credit[source] -= n
            if not doc[2]:
                self.queues[source].popleft()
                if not self.queues[source]:
                    del self.queues[source]
        self.sequence += 1
        for p in pieces:
            del p["of"]
            p["ids_crc32"] = zlib.crc32(p["ids"])
        return pieces

    def drain(self, keep: int) -> Iterator[list[dict]]:
        """Sequences until at most ``keep`` tokens wait."""
        while self.waiting > keep:
            yield self.fill()


def _batch(pieces: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(pieces, PIECES)


def pack(
    docs: DataFrame, tokenizer_file: str, end_id: int = 2, length: int = SEQUENCE_TOKENS, mixture: Mapping[str, float] | None = None
) -> DataFrame:
    """Every token of every text in sequences of ``length`` tokens.

    ``docs`` has ``doc_id``, ``source`` and ``text``; a text's tokens are its
    ids by the tokenizer and ``end_id``. ``mixture`` gives target shares by
    source; without it the sources' own shares of the tokens hold. Sources
    that it does not name fill what the others leave.

    Returns one row per piece of a text: ``doc_id``, ``source``, ``start``,
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset``. Only the last sequence of each ``REMAINDER_TASKS`` tasks can
    be short. A null or empty text has one token, its end; a null source is
    a source of its own; repeated rows are packed each; an empty table gives
    no rows.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One encoder per worker process, so that its tasks share the known pieces.
        encoder, end = shared(Encoder, tokenizer_file), end_id.to_bytes(4, "little")
        packer = Packer(TaskContext.get().partitionId() << 32, length, mixture)
        for batch in batches:
            for doc_id, source, text in zip(*batch.columns):
                ids = encoder.encode(text.as_py()) + end
                packer.add(doc_id.as_py(), source.as_py(), 0, ids, len(ids) // 4)
                if packer.waiting >= WAITING_TOKENS:
                    done = [p | {"ids": None} for pieces in packer.drain(WAITING_TOKENS // 2) for p in pieces]
                    yield _batch(done)
        for pieces in packer.drain(0):
            full = sum(p["length"] for p in pieces) == length
            yield _batch([p | ({"ids": None} if full else {"credit": packer.credit[p["source"]]}) for p in pieces])

    def join_remainders(table: pa.Table) -> pa.Table:
        pieces = sorted(table.to_pylist(), key=lambda p: (p["sequence_id"], p["offset"]))
        packer = Packer((1 << 62) + pieces[0]["sequence_id"], length, mixture)
        for p in pieces:
            packer.add(p["doc_id"], p["source"], p["start"], p["ids"], p["doc_tokens"])
        for (_, source), credit in {(p["sequence_id"], p["source"]): p["credit"] for p in pieces}.items():
            packer.credit[source] += credit
        return pa.Table.from_pylist([p | {"ids": None} for found in packer.drain(0) for p in found], PIECES)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    spread = rows.repartition(F.xxhash64("doc_id", F.length("text")))
    stored, _ = settings.materialize(spread.mapInArrow(fill, PIECES_DDL), f"packing-{uuid.uuid4().hex[:12]}")
    group = F.shiftright("sequence_id", 32 + REMAINDER_TASKS.bit_length() - 1)
    joined = stored.where("ids is not null").groupBy(group).applyInArrow(join_remainders, PIECES_DDL)
    return stored.where("ids is null").unionByName(joined).drop("ids", "credit")


def default_tokenizer() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark, root: str) -> DataFrame:
    """All documents in sequences of 4096 tokens."""
    return pack(spark.read.parquet(f"{root}/documents.parquet"), default_tokenizer())
