import numpy as np

from strata.llm.decontamination import find_leaks


def test_finds_planted_items_and_leaves_clean_texts(spark):
    rng = np.random.default_rng(4)
    word = lambda n: [f"w{min(i, 3000)}" for i in rng.zipf(1.3, n)]  # made-up words, some very common
    items = {i: [*word(int(k)), "end.", *word(12)] for i, k in enumerate(rng.integers(15, 130, 60))}
    docs, planted = [], set()
    for d in range(200):
        text = word(int(rng.integers(0, 900)))
        if d % 4 == 0:
            item, at = int(rng.integers(0, 60)), int(rng.integers(0, len(text) + 1))
            copy = list(items[item])
            copy[3] = "changed"
            text[at:at] = copy
            planted.add((d, item))
        docs.append((d, " ".join(text).title()))
    docs += [(1000, None), (1001, ""), (None, " ".join(items[7]))]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(90, None), (91, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(df, bench).collect()} == planted | {(None, 7)}
    assert find_leaks(df, bench.limit(0)).collect() == find_leaks(df.limit(0), bench).collect() == []


def test_a_question_without_its_answer_is_no_leak(spark):
    question, answer = [f"q{i}" for i in range(30)], [f"a{i}" for i in range(10)]
    df = spark.createDataFrame([(1, " ".join(question + ["x"] * 50)), (2, " ".join(question + answer))], "doc_id long, text string")
    bench = spark.createDataFrame([(5, " ".join(question) + ". " + " ".join(answer)), (6, "other words here")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in find_leaks(df, bench).collect()] == [(2, 5)]


def test_a_partial_quote_does_not_hide_a_later_copy(spark):
    item = [f"w{i}" for i in range(50)] + ["end."] + [f"a{i}" for i in range(20)]
    copy = item[:20] + ["changed"] + item[21:]
    df = spark.createDataFrame([(1, " ".join(item[:48] + ["x"] * 500 + copy)), (2, " ".join(item[:48] + ["x"] * 500))], "doc_id long, text string")
    bench = spark.createDataFrame([(5, " ".join(item)), (6, "other words here")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in find_leaks(df, bench).collect()] == [(1, 5)]


def test_one_changed_word_in_a_short_part_hides_no_copy(spark):
    long = [f"q{i}" for i in range(30)]
    items = {5: long + ["sum?", "twelve"], 6: ["why?", *(f"r{i}" for i in range(30))]}
    texts = {1: long + ["sum?", "dozen"], 2: ["how?", *items[6][1:]], 3: long[:20] + ["sum?", "twelve"]}
    rows = lambda of: [(i, " ".join(w)) for i, w in of.items()]
    df, bench = spark.createDataFrame(rows(texts), "doc_id long, text string"), spark.createDataFrame(rows(items), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(df, bench).collect()} == {(1, 5), (2, 6)}
