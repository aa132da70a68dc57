import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import labelled, language_id, quality, toxicity

# Made-up texts of two invented languages; some hold an invented insult.
RNG = np.random.default_rng(9)
PARTS = {"aa": ["kel", "mor", "tis", "van"], "bb": ["ózu", "iri", "pey", "uqo"]}


def text(lang, n=25):
    return " ".join("".join(RNG.choice(PARTS[lang], 3)) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark):
    rows, labels = [], []
    for i in range(400):
        lang, toxic, good = ("aa", "bb")[i % 2], i % 5 == 0, i % 3 > 0
        own = text(lang) + (" Grumblewit! " + text(lang, 5) if toxic else "")
        rows.append((i, own if good else own.upper().replace(" ", "!! "), lang, "clash"))
        labels.append((i, int(good), int(toxic)))
    odd = [(900, None, None, ""), (901, "", "aa", ""), (902, "12 !?", "bb", ""), (903, "kelmor " * 20000, None, ""), (None, "izu", "bb", "")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, y string")
    return docs, spark.createDataFrame(labels + [(900, None, None), (5, 0, 1)], "doc_id long, quality int, toxic int")


def accuracy(scored, column, expected):
    held = [(r[column] >= 0.5) == expected(r.doc_id) for r in scored if r.doc_id is not None and r.doc_id < 400 and r.doc_id % 4 == 1 and r.doc_id != 5]
    return sum(held) / len(held)


@pytest.mark.parametrize(
    ("module", "column", "expected"), [(toxicity, "toxicity", lambda i: i % 5 == 0), (quality, "quality_score", lambda i: i % 3 > 0)]
)
def test_held_out_accuracy_and_odd_texts(tables, module, column, expected):
    docs, labels = tables
    model = module.train(docs, labels, F.col("doc_id") % 4 != 1)
    scored = module.score_texts(docs, model).collect()
    assert len(scored) == docs.count() and all(0 <= r[column] <= 1 for r in scored)
    assert accuracy(scored, column, expected) > 0.9
    untrained = module.train(docs, labels.limit(0), F.lit(True))
    assert module.score_texts(docs.limit(0), untrained).collect() == []
    assert abs(module.score_texts(docs.limit(1), untrained).first()[column] - 0.5) < 0.2


def test_pair_sum_identity():
    model = quality.FactorisationMachine(6)
    model.theta = RNG.normal(size=model.theta.shape)
    x = RNG.normal(size=6)
    w, v = model.theta[:, 0], model.theta[:, 1:]
    z = w @ x + sum(v[i] @ v[j] * x[i] * x[j] for i in range(6) for j in range(i))
    assert np.isclose(model.score(x[None])[0], 1 / (1 + np.exp(-z)))


def test_languages_and_texts_without_letters(tables):
    docs, _ = tables
    model = language_id.train(docs, F.col("doc_id") % 4 != 1)
    got = {r.doc_id: r.language for r in language_id.identify_texts(docs, model).collect()}
    assert all(got[i].lang == ("aa", "bb")[i % 2] for i in range(400))
    assert [got[i].lang for i in (900, 901, 902, 903)] == ["und", "und", "und", "aa"]
    none = language_id.train(docs.limit(0), F.lit(True))
    assert language_id.identify_texts(docs.limit(1), none).first().language.lang == "und"


def test_phrases_are_longest_matches():
    automaton = language_id.SuffixAutomaton("abcabd")
    assert [automaton.phrases(w) for w in ("abcab", "abdabc", "x", "axb", "")] == [1, 2, 1, 3, 0]


def test_rare_labels_are_sampled_whole(spark):
    rows = spark.range(20_000).selectExpr("id AS doc_id", "if(id % 2000 = 7, 1, 0) AS y")
    found, taken = labelled.sample(rows, 1000, "y")
    counts = {r.y: r["count"] for r in found.groupBy("y").count().collect()}
    assert counts[1] == 10 and 850 < counts[0] < 1130
    assert np.isclose(labelled.bias_shift(taken), np.log(990 / 19_990))
    assert labelled.shares({"a": 3, "b": 4}, 10) == {"a": 1, "b": 1}


def test_a_rare_language_is_learned(spark):
    rows = [(i, text("aa"), "aa") for i in range(3000)] + [(3000 + i, text("bb"), "bb") for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language_id.train(docs, F.lit(True), sample_rows=100).identify(text("bb"))[0] == "bb"


def test_phrases_of_long_texts_and_words_with_little_memory():
    references = [" the then other ", " der die das "]
    found = ["the", "das", "then", "x" * 150, "other", "the", "dies"] * 9
    want = [sum(language_id.SuffixAutomaton(r).phrases(w) for w in found) for r in references]
    counts = language_id.PhraseCounts(references, limit=4)
    assert [counts.total(found).tolist() for _ in range(2)] == [want, want] and len(counts) <= 4
    assert counts.total([]).tolist() == [0, 0]
