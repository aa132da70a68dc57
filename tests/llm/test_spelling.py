from collections import Counter

import numpy as np

from strata.llm import spelling


def edits(a, b):
    """Whether two words differ by exactly one letter, tried out in full."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def brute(counts, times=5):
    """Usual forms from a comparison of all words."""
    near = {w: [v for v in counts if edits(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= times * counts[w]}
    rows = []
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, n, len(near[w]), counts[form[w]] if w in form else None))
    return sorted(rows)


def made_up(rng, size):
    """Words of few letters, many of them near each other, with accents and long runs."""
    letters = np.array(list("aaabbeiorstéÉñÿ×"))
    bases = ["".join(rng.choice(letters, rng.integers(6, 10))) for _ in range(size)]
    words = set(bases) | {"x" * 300, "x" * 299, "y" + "x" * 299, "x" * 301 + "y"}
    for w in bases:
        at = rng.integers(0, len(w))
        words |= {w[:at] + w[at + 1 :], w[:at] + "z" + w[at:], w[:at] + "q" + w[at + 1 :], w[:at] + w[at:][::-1]}
    return {w: int(n) for w, n in zip(sorted(w for w in words if len(w) >= 6), rng.choice([5, 6, 25, 30, 150, 900, 5000], len(words)))}


def test_forms_equal_a_comparison_of_all_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CELL_WORDS", 40)  # many cells, so that words visit others
    monkeypatch.setattr(spelling, "LEAF_WORDS", 4)
    monkeypatch.setattr(spelling, "PAIRS_AT_ONCE", 100)
    counts = made_up(np.random.default_rng(3), 250)
    df = spark.createDataFrame(list(counts.items()), "word string, n long").withColumn("form", spelling.F.lit("other column"))
    got = sorted(map(tuple, spelling.usual_forms(df).collect()))
    assert got == brute(counts)
    assert any(root not in (word, form) for word, form, root, *_ in got)


def test_words_of_odd_texts(spark):
    texts = ["Encore encore ENCORE, Éncore!\n", "encore× short encore", "", None, "éncore " * 3000, "encore2encore"] * 2
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "word long, text string")
    want = Counter(encore=12, **{"Éncore": 2, "encore×": 2, "éncore": 6000})
    assert dict(map(tuple, spelling.word_counts(docs, fewest=1).collect())) == want
    assert dict(map(tuple, spelling.word_counts(docs).collect())) == {"encore": 12, "éncore": 6000}


def test_no_words_and_no_near_words(spark):
    empty = spark.createDataFrame([], "text string")
    assert spelling.usual_forms(spelling.word_counts(empty)).collect() == []
    one = spark.createDataFrame([("lonely", 7)], "word string, n long")
    assert [tuple(r) for r in spelling.usual_forms(one).collect()] == [("lonely", None, "lonely", 7, 0, None)]
