"""Bounded samples of labelled texts, and a logistic regression to fit on them."""

from __future__ import annotations

import math
import uuid

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import settings


FEWEST_ROWS = 50  # rows of a label that a sample aims at, however many labels there are


def shares(counts: dict, limit: int) -> dict:
    """The share of each label's rows to take, so that about ``limit`` are
    taken and rare labels keep all they have."""
    left, found = limit, {}
    for i, label in enumerate(sorted(counts, key=counts.get)):
        quota = max(left / (len(counts) - i), FEWEST_ROWS)
        found[label] = min(1.0, quota / counts[label])
        left -= found[label] * counts[label]
    return found


def sample(rows: DataFrame, limit: int, label: str, by: str = "doc_id") -> tuple[DataFrame, dict]:
    """About ``limit`` rows, evenly over the values of ``label``, picked by a
    hash of ``by``; all, if fewer. Also the share taken of each label's rows.

    The choice depends on the rows alone, not on their order or partitions.
    It is stored once in the shared checkpoint folder, as fitting reads it
    more than once.
    """
    taken = shares({r[label]: r["count"] for r in rows.groupBy(label).count().collect()}, limit)
    part = {k: int(share * (1 << 30)) for k, share in taken.items() if share < 1}
    if part:
        most = F.create_map(*[F.lit(x) for pair in part.items() for x in pair])[F.col(label)]
        rows = rows.where(F.pmod(F.xxhash64(by, F.lit(11)), F.lit(1 << 30)) < F.coalesce(most, F.lit(1 << 30)))
    stored, _ = settings.materialize(rows, f"labelled-{uuid.uuid4().hex[:12]}")
    return stored, taken


def bias_shift(taken: dict) -> float:
    """What to add to the log odds of label 1 learned from a sample, so that
    they hold for all rows."""
    return math.log(taken.get(0, 1.0) / taken.get(1, 1.0))


def sample_labelled(docs: DataFrame, labels: DataFrame, label: str, learn: Column, limit: int) -> tuple[DataFrame, dict]:
    """A sample of the texts that ``learn`` admits, with their label as ``y``
    (0 or 1), and the share taken of each label's rows.

    Ids are sampled first, so that only the texts picked are moved.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("int").alias("y"))
    picked, taken = sample(docs.where(learn).select("doc_id").join(known, "doc_id"), limit, "y")
    rows = docs.where(learn).select("doc_id", "text").join(F.broadcast(picked.distinct()), "doc_id")
    stored, _ = settings.materialize(rows, f"labelled-{uuid.uuid4().hex[:12]}")
    return stored, taken


def fit_logistic(rows: list[np.ndarray], y: np.ndarray, scale: np.ndarray, ridge: float = 1e-3, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and bias over present features, each ``scale[f]`` when present.

    Adam on the whole sample; returned weights include the scale.
    """
    lengths = np.array([len(r) for r in rows], np.int64)
    features = np.concatenate(rows).astype(np.int64) if len(rows) else np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(rows)), lengths)
    theta = np.zeros(len(scale) + 1)
    theta[-1] = np.log((y.sum() + 1) / (len(y) - y.sum() + 1))
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for t in range(1, steps + 1):
        z = np.bincount(owner, (theta[:-1] * scale)[features], len(rows)) + theta[-1]
        error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - y
        g = np.r_[np.bincount(features, error[owner], len(scale)) * scale, error.sum()] / max(len(y), 1)
        g[:-1] += ridge * theta[:-1]
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        theta -= 0.05 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-9)
    return theta[:-1] * scale, float(theta[-1])
