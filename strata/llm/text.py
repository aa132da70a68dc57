"""Text helpers shared by the operators of this package.

Texts reach Python as UTF-8 bytes: ``bytes.lower`` folds only A-Z and
``bytes.split`` cuts only at space, tab and the line breaks, which is the
word rule all word-based operators here follow.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Words remembered by one Python worker before its memo starts afresh.
MEMO_WORDS = 1_000_000
LONG_WORD = 100
PORTION_ROWS = 500


_shared: dict = {}


def shared(make: Callable, *args):
    """``make(*args)``, made once and kept for all tasks of this worker process
    until another operator frees it."""
    if (make, args) not in _shared:
        _shared[make, args] = make(*args)
    return _shared[make, args]


def free_memory() -> None:
    """Free what the tasks of other operators left in this worker process.

    Spark reuses its Python workers, so the memory of one operator would else
    add to that of those before it.
    """
    _shared.clear()
    gc.collect()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries keep freed memory and have this
    if trim:
        trim(0)


def portions(batches: Iterable[pa.RecordBatch], rows: int = PORTION_ROWS) -> Iterator[pa.RecordBatch]:
    """The batches in smaller ones, so that little is unpacked at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def utf8(column: str) -> Column:
    """A text column as bytes, null as the empty text."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def remainder(id_column: str, divisor: int) -> Column:
    """crc32 of an id written as text, modulo ``divisor``; -1 for a null id.

    Splits rows for learning and for held-out evaluation the same way on
    every run.
    """
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % divisor, F.lit(-1)).cast("int")


class Memo(dict):
    """Values of a function of one word, remembered up to a fixed count.

    Words too long to be likely to return are not kept.
    """

    def __init__(self, function, limit: int = MEMO_WORDS):
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, word):
        value = self.function(word)
        if len(word) <= LONG_WORD:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value


def words(text: bytes) -> list[bytes]:
    """The words of a text, A-Z lower-cased."""
    return text.lower().split()


def hash_words(found: list[bytes]) -> np.ndarray:
    """64-bit hashes of words, in order."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def shingles(hashes: np.ndarray, size: int = 5) -> np.ndarray:
    """The distinct hashes of all runs of ``size`` words, ascending.

    A text with fewer words has one shingle, its whole sequence; a text
    without words has none.
    """
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    out = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(out)]
    return np.unique(mix(out + np.uint64(size)))
