"""Toxicity by a linear classifier over character n-grams.

Features are the character n-grams of a text's words, word ends included,
present or absent. Each is scaled by its naive Bayes log-count ratio, the
log of how much more often toxic texts hold it than others do; n-grams whose
ratio could be chance are left out. A logistic regression over the scaled
features gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.labelled import bias_shift, fit_logistic, sample_labelled
from strata.llm.text import Memo, free_memory, remainder

SIZES = range(3, 8)
BUCKETS = 1 << 20
SAMPLE_ROWS = 8000
SURPRISE = 4.0  # standard errors by which a log-count ratio must differ from 0
THRESHOLD = 0.7


def _buckets(word: str) -> list[int]:
    """Buckets of the n-grams of one word between marks of its ends."""
    w, digest = f"^{word}$", xxhash.xxh32_intdigest
    return [digest(w[i : i + n]) % BUCKETS for n in SIZES for i in range(len(w) - n + 1)]


def _ngrams(word: str) -> np.ndarray:
    return np.array(_buckets(word), np.int32)


def _present(text: str, ngrams) -> np.ndarray:
    """Distinct n-gram buckets of a whole text."""
    parts = [x for x in map(ngrams, set(text.lower().split())) if len(x)]
    return np.unique(np.concatenate(parts)) if parts else np.zeros(0, np.int32)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts holding each n-gram, toxic and not, summed per task."""
    ngrams, held = Memo(_ngrams, 50_000), np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for text, y in zip(*(c.to_pylist() for c in batch.columns)):
            held[y, _present(text or "", ngrams.__getitem__)] += 1
    found = np.flatnonzero(held.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (found, *held[:, found])], names=["bucket", "clean", "toxic"])


class Classifier:
    """Weights of the chosen n-grams; scores one text at a time."""

    def __init__(self, buckets: np.ndarray, weights: np.ndarray, bias: float):
        self.buckets, self.weights, self.bias = buckets, weights, bias
        self._memo = None

    def __getstate__(self):
        return self.__dict__ | {"_memo": None}

    def _positions(self) -> Memo:
        """The positions of the chosen n-grams that a word holds."""
        position = dict(zip(self.buckets.tolist(), range(len(self.buckets))))
        return Memo(lambda word: tuple({position[b] for b in _buckets(word) if b in position}), 500_000)

    def features(self, text: str | None) -> np.ndarray:
        """Positions of the chosen n-grams that a whole text holds."""
        if self._memo is None:
            free_memory()
            self._memo = self._positions()
        found = set().union(*map(self._memo.__getitem__, set((text or "").lower().split())))
        return np.sort(np.fromiter(found, np.int64, len(found)))

    def score(self, text: str | None) -> float:
        z = self.bias + self.weights[self.features(text)].sum()
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def train(docs: DataFrame, labels: DataFrame, learn: Column, sample_rows: int = SAMPLE_ROWS) -> Classifier:
    """Fit on about ``sample_rows`` of the labelled texts that ``learn`` admits.

    Labels other than 0 and 1 are ignored; of repeated labels the highest
    counts. Without labelled texts every text scores one half.
    """
    rows, taken = sample_labelled(docs, labels, "toxic", learn, sample_rows)
    sums = rows.select("text", "y").mapInArrow(_counts, "bucket long, clean long, toxic long")
    counts = sums.groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    totals = rows.agg(F.count_if(F.col("y") == 0), F.count_if(F.col("y") == 1)).first()
    p, q = (F.col("toxic") + 0.5) / (totals[1] + 1.0), (F.col("clean") + 0.5) / (totals[0] + 1.0)
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    ratio = F.log(p / q)
    chosen = counts.where(F.abs(ratio) > SURPRISE * error).select("bucket", ratio.alias("r")).toPandas().sort_values("bucket")
    model = Classifier(chosen["bucket"].to_numpy(np.int64), np.zeros(len(chosen)), 0.0)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.features(text) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int64())), batch.column(1)], names=["found", "y"])

    data = rows.select("text", "y").mapInArrow(features, "found array<long>, y int").toPandas()
    model.weights, model.bias = fit_logistic(list(data["found"]), data["y"].to_numpy(), chosen["r"].to_numpy())
    model.bias += bias_shift(taken)
    return model


def score_texts(docs: DataFrame, model: Classifier, column: str = "toxicity") -> DataFrame:
    """All columns of ``docs`` with ``column``, a score from 0 to 1.

    A null or empty text gets the score of a text without any n-gram. A
    column of that name in ``docs`` is replaced.
    """

    @F.pandas_udf("double")
    def toxicity(texts):
        return texts.map(model.score)

    return docs.withColumn(column, toxicity(F.coalesce("text", F.lit(""))))


def document_toxicity(spark, root: str) -> DataFrame:
    """Toxicity of all documents; about a third of them are held out from learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    held_out = remainder("doc_id", 3) == 1
    model = train(docs, spark.read.parquet(f"{root}/labels.parquet"), ~held_out)
    scored = score_texts(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted")
    )
