import corpus_pipeline

# Made-up texts.
CLEAN = ["the river runs past the old mill", "an old boat lay by the river", "the miller had a boat and a mill", "mill", "A b c."]
DUMP = " ".join(f"{i * 2654435761 % 2**32:08x}" for i in range(1, 60))


def kept(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()}


def test_texts_without_any_language_label_stay(spark):
    assert kept(spark, [(i, t, None) for i, t in enumerate([*CLEAN, "12 !?", None])]) == set(range(len(CLEAN)))


def test_text_in_no_language_goes(spark):
    assert kept(spark, [(i, t, "en") for i, t in enumerate(CLEAN * 5)] + [(100, DUMP, None)]) == set(range(len(CLEAN) * 5))


def test_rows_repeated_under_one_id_stay_once(spark):
    rows = [(1, CLEAN[0], "en")] * 3 + [(2, CLEAN[0], "en"), (3, CLEAN[1], "en"), (3, CLEAN[2], "en"), (4, None, "en"), (4, None, "en"), (None, "mill", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    found = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert found.columns == docs.columns
    expected = [(1, CLEAN[0]), (3, CLEAN[1]), (3, CLEAN[2]), (4, None), (None, "mill")]
    assert sorted(((r.doc_id, r.text) for r in found.collect()), key=str) == sorted(expected, key=str)
