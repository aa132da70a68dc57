"""Literal cases for name matching, match rates and connected components."""

import random

from pyspark.sql import functions as F

from strata.operators.graph import connected_components
from strata.plans.reports import audit_match_rate

BANKS = "CNPJ string, Nome string"


def test_match_rate_without_employers(spark):
    banks = spark.createDataFrame([("00000001", "CAIXA")], BANKS)
    row = audit_match_rate(spark.createDataFrame([], "Nome string"), banks).first()
    assert (row.joined_rows, row.matched_rows, row.match_rate) == (0, 0, None)


def test_components_match_union_find(spark):
    rng = random.Random(1)
    edges = [("id:0", "name:A"), ("id:3", "name:A"), ("id:3", "name:B"), ("id:2", "name:B")]
    for g in range(150):  # many small random graphs side by side
        n = rng.randint(2, 9)
        edges += [(f"{g:03}-{rng.randrange(n)}", f"{g:03}-{rng.randrange(n)}") for _ in range(rng.randint(1, n + 1))]
    parent = {v: v for e in edges for v in e}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    got = connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()
    assert sorted((r.node, r.component) for r in got) == sorted((v, root(v)) for v in parent)
