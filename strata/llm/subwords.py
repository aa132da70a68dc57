"""Subword ids of texts by a merge-type vocabulary, and texts from ids.

A merge-type tokenizer starts from single characters and joins the best
scored neighbouring pair until none is left. The same ids are found without
merging the text: of the vocabulary pieces that end at some place, exactly one
can be the last token of the text up to there, namely the one that the merges
keep apart from the last token before it. An automaton lists the pieces that
end at each place, a table keeps the one that passes, and the ids are read off
the table backwards.
"""

from __future__ import annotations

import functools
import os
import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from strata.llm.text import Memo

SPACE = "▁"  # how pieces write a space
UNKNOWN_SURFACE = " ⁇ "  # what an unknown id reads as
KNOWN_CHUNKS = 400_000
KNOWN_PAIRS = 1_000_000

# Digits, letters and what may stand inside words of other scripts; no general punctuation or symbols.
IN_WORDS = "0-9A-Za-z\u00c0-\u1fff\u2c00-\U0010ffff"
# Words, runs of other marks and trailing spaces, each with the spaces before it.
CHUNKS = re.compile(f"{SPACE}*[{IN_WORDS}]+|{SPACE}*[^{IN_WORDS}{SPACE}]+|{SPACE}+")
# A piece that would reach over the border of two chunks.
ACROSS = re.compile(f"[{IN_WORDS}][^{IN_WORDS}]|[^{IN_WORDS}{SPACE}][{IN_WORDS}{SPACE}]")
BROKEN = re.compile("[\udc80-\udcff]")


class Vocabulary:
    """Encodes and decodes with the pieces and scores of one model file."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        if model.normalize("A  Ａ ") != f"{SPACE}A {SPACE}Ａ{SPACE}":
            raise ValueError(f"{model_file} rewrites texts before it splits them, which is not supported")
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        self.raw = [name.replace(SPACE, " ").encode() for name in names]
        self.bytes = [0] * 256
        self.ids, self.score = {}, {}
        for i, name in enumerate(names):
            if model.is_byte(i):
                self.bytes[int(name[1:-1], 16)], self.raw[i] = i, bytes([int(name[1:-1], 16)])
            elif model.is_control(i):
                self.raw[i] = b""
            elif model.is_unknown(i):
                self.raw[i] = UNKNOWN_SURFACE.encode()
            elif not model.is_unused(i):
                self.ids[name], self.score[name] = i, model.get_score(i)
        if not any(self.bytes):
            raise ValueError(f"{model_file} has no pieces for single bytes, which is not supported")
        self.ending = ahocorasick.Automaton()
        for name in self.ids:
            self.ending.add_word(name, name)
        self.ending.make_automaton()
        self.opening = {i for name, i in self.ids.items() if name.startswith(SPACE)}
        self.whole = any(map(ACROSS.search, self.ids))
        self.history = Memo(self._history)
        self.apart = Memo(self._apart, KNOWN_PAIRS)
        self.known = Memo(self._encode, KNOWN_CHUNKS)

    def _history(self, piece: str) -> list[tuple[float, str, str]] | None:
        """What happens at the two ends while a piece is merged from its
        characters: after each merge its score and the first and last part.
        None if merging its characters leads elsewhere."""
        parts, steps = list(piece), [(0.0, piece[:1], piece[-1:])]
        while len(parts) > 1:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                return None
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            steps.append((best, parts[0], parts[-1]))
        return steps

    def _apart(self, pair: tuple[str, str]) -> bool:
        """Whether two neighbouring tokens stay two tokens.

        Both are merged side by side, the better score first and the left one
        if equal, unless joining the parts that meet would come first.
        """
        left, right = self.history[pair[0]], self.history[pair[1]]
        if left is None or right is None:
            return False
        i = j = 0
        while True:
            join = self.score.get(left[i][2] + right[j][1], -np.inf) if pair[0] else -np.inf
            on_left = left[i + 1][0] if i + 1 < len(left) else -np.inf
            on_right = right[j + 1][0] if j + 1 < len(right) else -np.inf
            if join > on_left and join >= on_right:
                return False
            if on_left == on_right == -np.inf:
                return True
            if on_left >= on_right:
                i += 1
            else:
                j += 1

    def _encode(self, chunk: str) -> bytes:
        """Ids of a text without borders inside, as 32-bit numbers."""
        last: list[str | None] = ["", *[None] * len(chunk)]  # the last token of the text up to each place
        apart = self.apart
        for end, piece in self.ending.iter(chunk):
            if last[end + 1] is None:
                start = end + 1 - len(piece)
                before = last[start]
                # Where no piece passed, the last token is an unknown character.
                if apart[chunk[start - 1] if before is None else before, piece]:
                    last[end + 1] = piece
        ids, at = [], len(chunk)
        while at:
            piece = last[at] or chunk[at - 1]
            ids += [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in reversed(piece.encode())]
            at -= len(piece)
        return np.array(ids[::-1], np.int32).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as 32-bit numbers."""
        if not text:
            return b""
        text = SPACE + text.replace(" ", SPACE)
        return b"".join(map(self.known.__getitem__, [text] if self.whole else CHUNKS.findall(text)))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that form no character read as U+FFFD each."""
        ids = ids.tolist()
        text = b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "surrogateescape")
        # Encoding put a space before the text.
        return BROKEN.sub("�", text[1:] if next((i for i in ids if self.raw[i]), None) in self.opening else text)


@functools.cache
def _vocabulary(model_file: str) -> Vocabulary:
    """One vocabulary per worker process, so that its tasks share what is known."""
    return Vocabulary(model_file)


def encode(text: str | Column, model_file: str) -> Column:
    """Token ids of a text column, without begin and end ids.

    An empty or null text has no ids. ``model_file`` must be readable on all
    machines. Works row by row: repeated rows get the same ids.
    """

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(model_file)
        found = [vocabulary.encode(t.as_py()) for t in texts]
        ends = np.cumsum([0, *(len(ids) // 4 for ids in found)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(found), np.int32)))

    return token_ids(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def decode(ids: str | Column, model_file: str) -> Column:
    """The text of a column of token ids; empty for no ids or null."""

    @F.arrow_udf("string")
    def text(rows: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(model_file)
        values, ends = rows.values.to_numpy(), rows.offsets.to_numpy()
        return pa.array([vocabulary.decode(values[a:b]) for a, b in zip(ends, ends[1:])], pa.string())

    return text(F.coalesce(F.col(ids) if isinstance(ids, str) else ids, F.array().cast("array<int>")))


def default_model() -> str:
    """The subword model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the token ids of all documents and of the text read back from them."""
    model_file = default_model()
    docs = spark.read.parquet(f"{root}/documents.parquet")
    tokens = docs.select("doc_id", encode("text", model_file).alias("ids")).select("doc_id", "ids", decode("ids", model_file).alias("decoded"))
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
