import numpy as np
from pyspark.sql import functions as F

from strata.llm.vector_search import quantize, top_k


def brute(rows, k):
    out = set()
    for i, v in rows.items():
        if i % 3 == 0:
            s = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in rows.items() if j != i)[:k]
            out |= {(i, r + 1, j, -x) for r, (x, j) in enumerate(s)}
    return out


def test_matches_brute_force_over_many_blocks_with_ties(spark):
    rng = np.random.default_rng(7)
    rows = {i: rng.integers(-9, 9, 40).tolist() for i in range(150)}
    rows |= {i: rows[3] for i in range(150, 170)}
    df = spark.createDataFrame([(i, v, "x") for i, v in rows.items()], "vec_id long, vector array<long>, score string")
    got = top_k(df, F.col("vec_id") % 3 == 0, k=5, query_rows=20, block_rows=30)
    assert {tuple(r) for r in got.collect()} == brute(rows, 5)


def test_large_components_stay_exact(spark):
    rows = {0: [2**31, 1], 1: [2**31, 1], 2: [2**31, 0], 3: [-(2**31), 5]}
    df = spark.createDataFrame(list(rows.items()), "vec_id long, vector array<long>")
    assert {tuple(r) for r in top_k(df, F.col("vec_id") % 3 == 0).collect()} == brute(rows, 5)


def test_rows_that_take_no_part(spark):
    nan = float("nan")
    data = [(0, [0.5, 1.0]), (1, [0.25, -0.001]), (2, None), (3, [nan, 1.0]), (4, [None, 1.0]), (None, [1.0, 1.0]),
            (5, [float("inf"), 0.0]), (6, [1.0]), (1, [0.25, -0.001])]
    df = spark.createDataFrame(data, "vec_id long, embedding array<float>").select("vec_id", quantize("embedding").alias("vector"))
    assert [tuple(r) for r in top_k(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 128 * 64 - 256)]
    assert top_k(df.limit(0), F.col("vec_id") == 0).collect() == []
