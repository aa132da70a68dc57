"""Text quality by a factorisation machine.

A text is a vector x of hashed words, structure statistics and its size. The
score adds to a linear model the interactions of all pairs of inputs, each
the inner product of two short factor rows:

    z = b + w.x + sum over i < j of <v_i, v_j> x_i x_j

The pair sum equals half of |xV|^2 - x^2 V^2, summed over the factors, so
scoring is linear in the size of x.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.labelled import bias_shift, sample_labelled
from strata.llm.text import hash_words, mix, remainder, words

BUCKETS, FACTORS = 2048, 8
SAMPLE_ROWS = 6000
THRESHOLD = 0.7

_KINDS = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "sentence": b".,;:?'\"",
    "mark": b"!#$%&*+-/<=>@[\\]^_`{|}~()",
    "space": b" \t",
    "line": b"\n\r",
    "other": bytes(range(128, 256)),
}
_KIND_OF = np.zeros((256, len(_KINDS)))
for _i, _bytes in enumerate(_KINDS.values()):
    _KIND_OF[list(_bytes), _i] = 1


def inputs(text: bytes) -> np.ndarray:
    """The input vector of a whole text: word buckets of unit length, shares of
    character kinds, repetition of words and lines, word length, and size."""
    found = hash_words(words(text))
    x = np.sqrt(np.bincount((mix(found) % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS))
    n, size, lines = max(len(found), 1), max(len(text), 1), text.split(b"\n")
    kinds = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _KIND_OF / size
    structure = [len(np.unique(found)) / n, len(set(lines)) / len(lines), size / n / 10, np.log1p(size) / 10, np.log1p(size / len(lines)) / 10]
    return np.concatenate([x / max(np.sqrt(n), 1), kinds * 3, structure]).astype(np.float32)


class FactorisationMachine:
    """Bias, linear weights and factor rows, trained by Adam on log loss."""

    def __init__(self, size: int, seed: int = 5):
        self.theta = np.random.default_rng(seed).normal(0, 0.02, (size, FACTORS + 1)).astype(np.float32)
        self.theta[:, 0] = 0
        self.bias = 0.0

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of ``x``."""
        w, v = self.theta[:, 0], self.theta[:, 1:]
        z = self.bias + x @ w + ((x @ v) ** 2 - (x**2) @ (v**2)).sum(axis=1) / 2
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 25, batch: int = 128, rate: float = 0.01, ridge: float = 1e-4) -> None:
        m, s, t = np.zeros_like(self.theta), np.zeros_like(self.theta), 0
        rng = np.random.default_rng(1)
        self.bias = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        for _ in range(epochs):
            order = rng.permutation(len(y))
            for at in range(0, len(y), batch):
                rows, v = x[order[at : at + batch]], self.theta[:, 1:]
                error = ((self.score(rows) - y[order[at : at + batch]]) / len(rows)).astype(np.float32)
                pairs = rows.T @ (error[:, None] * (rows @ v)) - ((rows**2).T @ error)[:, None] * v
                g = np.column_stack([rows.T @ error, pairs]) + ridge * self.theta
                t += 1
                m, s = 0.9 * m + 0.1 * g, 0.999 * s + 0.001 * g * g
                self.theta -= (rate * (m / (1 - 0.9**t)) / (np.sqrt(s / (1 - 0.999**t)) + 1e-8)).astype(np.float32)
                self.bias -= rate * float(error.sum())


def train(docs: DataFrame, labels: DataFrame, learn: Column, sample_rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """Fit on about ``sample_rows`` of the labelled texts that ``learn`` admits.

    Labels other than 0 and 1 are ignored; of repeated labels the highest
    counts. Without labelled texts every text scores near one half.
    """

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [inputs(text).astype(np.float16).tobytes() for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()), batch.column(1)], names=["x", "y"])

    rows, taken = sample_labelled(docs, labels, "quality", learn, sample_rows)
    data = rows.select(F.coalesce("text", F.lit("")).cast("binary"), "y").mapInArrow(vectors, "x binary, y int").toArrow()
    x = np.frombuffer(b"".join(data["x"].to_pylist()), np.float16).reshape(-1, len(inputs(b""))).astype(np.float32)
    model = FactorisationMachine(x.shape[1])
    model.fit(x, data["y"].to_numpy())
    model.bias += bias_shift(taken)
    return model


def score_texts(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """All columns of ``docs`` with ``quality_score``, from 0 to 1.

    A null text counts as empty. A column of that name in ``docs`` is replaced.
    """

    @F.pandas_udf("double")
    def quality(texts):
        values = texts.to_numpy()
        parts = [model.score(np.array([inputs(t) for t in values[at : at + 256]])) for at in range(0, len(values), 256)]
        return type(texts)(np.concatenate(parts) if parts else [], dtype="float64")

    return docs.withColumn("quality_score", quality(F.coalesce("text", F.lit("")).cast("binary")))


def document_quality(spark, root: str) -> DataFrame:
    """Quality of all documents; about a quarter of them are held out from learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    held_out = remainder("doc_id", 4) == 2
    model = train(docs, spark.read.parquet(f"{root}/labels.parquet"), ~held_out)
    score = F.col("quality_score")
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), (score >= THRESHOLD).cast("int").alias("predicted")
    )
