import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import language_model as lm

# Made-up texts: two "languages" whose words share no ending.
RNG = np.random.default_rng(3)


def invented(kind, n):
    return " ".join(f"{RNG.choice(['ba', 'do', 'ke', 'mi'])}{kind}" for _ in range(n))


@pytest.fixture(scope="module")
def docs():
    rows = [(i, invented("ar" if i % 2 else "ox", 30 + i % 7)) for i in range(120)]
    return rows + [(120, None), (121, ""), (122, "One\tONE\none two"), (5, "again"), (None, "no id"), (123, "x " * 3000)]


@pytest.fixture(scope="module")
def scored(spark, docs):
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("clash"))
    return lm.score_texts(df, F.col("doc_id") % 5 == 0).toPandas()


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def test_baseline_matches_direct_counts(docs, scored):
    held = lambda i: i is not None and i % 5 == 0
    c = Counter(t for i, x in docs if not held(i) for t in tokens(x))
    n, v = sum(c.values()), len(c)
    expected = sorted(
        (-1 if i is None else i, held(i), len(tokens(x)), sum(c[t] > 0 for t in tokens(x)), n,
         round(sum(math.log10((c[t] + 1) / (n + v + 1)) for t in tokens(x)), 6))
        for i, x in docs
    )
    got = scored.assign(doc_id=scored["doc_id"].fillna(-1).astype(int), base_score=scored["base_score"].round(6))
    assert sorted(got.drop(columns="score").itertuples(index=False, name=None)) == expected


def test_context_helps_on_held_out_texts(scored):
    unseen = scored[scored["held_out"] & (scored["n_tokens"] > 20)]
    assert (unseen["score"] > unseen["base_score"]).mean() > 0.9


def test_class_probabilities_sum_to_one():
    weights = RNG.normal(size=(lm.BUCKETS, lm.CLASSES)).astype(np.float32)
    features = [RNG.integers(0, lm.BUCKETS, 50).astype(np.uint16) for _ in range(3)]
    assert np.allclose(lm._softmax(weights, features).sum(axis=1), 1, atol=1e-5)


def test_empty_table_and_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert lm.score_texts(df.limit(0), F.lit(False)).collect() == []
    row, = lm.score_texts(df, F.lit(True)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)


def test_context_tells_words_of_one_class_apart(spark):
    """Made-up phrases: both second words are equally frequent and end alike."""
    texts = [f"{a} {b}" for a, b in [("new", "york"), ("old", "fork")] for _ in range(2000)]
    asked = ["new york", "new fork", "old fork", "old york"]
    rows = [(i, t, i >= len(texts)) for i, t in enumerate(texts + asked)]
    scored = lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held boolean"), F.col("held"))
    score = {asked[r.doc_id - len(texts)]: r.score for r in scored.where("held_out").collect()}
    assert score["new york"] > score["new fork"] + 0.3 and score["old fork"] > score["old york"] + 0.3


def test_probabilities_of_all_words_sum_to_one(spark):
    """Over the known words and, in each class, one for those never seen."""
    words = [f"w{i}".encode() for i in range(3000)] + [lm.END]
    keys, endings = lm.hash_words(words), np.array([int.from_bytes(w[-2:], "big") for w in words], np.uint16)
    c = np.arange(len(words)) % 50 + 1
    rows = list(zip(keys.view(np.int64).tolist(), c.tolist(), endings.tolist()))
    model = lm._start(spark.createDataFrame(rows, "key long, c long, ending int"))
    model.weights[:-1] = RNG.normal(size=(lm.BUCKETS - 1, lm.CLASSES))
    unseen = [np.flatnonzero(model.class_of == k)[0] for k in range(lm.CLASSES)]
    keys = np.r_[keys, np.arange(1, lm.CLASSES + 1, dtype=np.uint64)]
    endings, c = np.r_[endings, unseen].astype(np.uint16), np.r_[c, np.zeros(lm.CLASSES, int)]
    numbers = np.column_stack([np.full(len(keys), 7), np.full(len(keys), 8), np.arange(len(keys))]).ravel()
    assert np.isclose((10 ** model.word_scores(numbers, keys, endings, c)[2::3]).sum(), 1, atol=1e-4)
