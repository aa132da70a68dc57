import numpy as np

from strata.llm.near_duplicates import _bitmap, _bitmaps_allow, near_duplicate_groups


def brute(rows):
    """Groups by comparing all pairs."""
    sets = []
    for _, text in rows:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    low = {g: min(r[0] for r, h in zip(rows, group) if h == g) for g in set(group)}
    return sorted((r[0], len(s), low[g]) for r, s, g in zip(rows, sets, group))


def test_matches_all_pairs_on_copies_passages_and_odd_texts(spark):
    rng = np.random.default_rng(2)
    word = lambda n: [f"w{i}" for i in rng.integers(0, 5000, n)]
    passage, rows = word(40), []
    for base in (word(60), word(200), word(25)):
        for _ in range(45):  # made-up near copies with up to 8 changed words
            copy = list(base)
            for at in rng.integers(0, len(copy), rng.integers(0, 9)):
                copy[at] = word(1)[0]
            rows.append(" ".join(copy))
    rows += [" ".join(word(int(k)) + passage) for k in rng.integers(0, 60, 60)]
    rows += ["", None, " \n", "One two", "one\tTWO", "one two three", "x " * 5000, "x " * 5, "é\xa0É a b c d", "É\xa0É a b c d"]
    ids = rng.permutation(len(rows)).tolist()
    df = spark.createDataFrame(list(zip(ids, rows, rows)), "doc_id long, text string, n string")
    assert sorted(map(tuple, near_duplicate_groups(df).collect())) == brute(list(zip(ids, rows)))


def test_repeated_ids_null_ids_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, "A B C")], "doc_id long, text string")
    assert sorted(map(str, map(tuple, near_duplicate_groups(df).collect()))) == ["(1, 1, 1)", "(1, 1, 1)", "(2, 1, 1)", "(None, 1, None)"]
    assert near_duplicate_groups(df.limit(0)).collect() == []


def test_copies_of_one_text_around_the_threshold(spark):
    rng = np.random.default_rng(5)
    base, rows = [f"w{i}" for i in range(150)], []
    for changes in rng.integers(1, 9, 250):  # made-up copies; most pairs just miss the threshold
        copy = list(base)
        for at in rng.integers(0, len(copy), changes):
            copy[at] = f"v{rng.integers(1 << 40)}"
        rows.append((len(rows), " ".join(copy)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, near_duplicate_groups(df).collect())) == brute(rows)


def test_bitmaps_keep_every_link_and_drop_most_other_pairs(spark):
    rng = np.random.default_rng(6)
    pairs, similar = [], []
    for size in (1, 2, 5, 40, 150, 1000, 20000):
        for share in np.linspace(0.5, 1, 41):
            a = rng.integers(0, 1 << 63, size, dtype=np.uint64)
            b = np.concatenate([a[: round(share * size)], rng.integers(0, 1 << 63, rng.integers(0, size // 4 + 1), dtype=np.uint64)])
            if len(b):
                both = len(np.intersect1d(a, b))
                similar.append(100 * both >= 75 * (len(a) + len(b) - both))
                pairs.append((len(pairs), (len(a), _bitmap(a).tolist()), (len(b), _bitmap(b).tolist())))
    df = spark.createDataFrame(pairs, "i int, x struct<n: int, bitmap: array<long>>, y struct<n: int, bitmap: array<long>>")
    allowed = [r[0] for r in df.orderBy("i").select(_bitmaps_allow("x", "y")).collect()]
    assert all(ok for ok, link in zip(allowed, similar) if link)
    short = [ok for ok, link, (_, x, _) in zip(allowed, similar, pairs) if not link and x[0] in (40, 150)]
    assert len(short) > 20 and sum(short) < len(short) / 4
