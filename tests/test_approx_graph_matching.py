"""Approximate reports within their stated error, graph components against
a recursive SQL statement, and name matching against brute force."""

import math

import pytest

from strata import jobs
from strata.plans import reports, resolution
from tests.compare import assert_same, duck, rows_of


@pytest.fixture(params=["odd", "sf01"])
def root(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_within_bound(spark, root):
    got = {(r[0], r[1]): r[2] for r in rows_of(jobs.approx_distinct_institutions_per_quarter(spark, root))}
    _, exact = duck(root, reports.EXACT_INSTITUTIONS_PER_QUARTER_SQL)
    exact = {(r[0], r[1]): r[2] for r in exact}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(0.05 * n, 2), (k, got[k], n)


def test_approx_percentiles_within_rank_bound(spark, root):
    got = {(r[0], r[1]): r[2:] for r in rows_of(jobs.approx_index_percentiles(spark, root))}
    _, values = duck(root, reports.INDEX_VALUES_PER_QUARTER_SQL)
    assert set(got) == {(r[0], r[1]) for r in values}
    for ano, tri, v in values:
        n, *qs = got[(ano, tri)]
        assert n == len(v)
        slack = max(1, math.floor(0.01 * n))
        for p, q in zip((0.5, 0.9, 0.99), qs):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(v) if abs(x - q) < 1e-9]
            assert ranks, (q, "not a value of the group")
            assert min(ranks) - slack <= target <= max(ranks) + slack


def test_heavy_hitters(spark, root):
    assert_same(jobs.approx_heavy_hitters(spark, root), root, reports.HEAVY_HITTERS_SQL)


def test_entity_components_match_recursive_sql(spark, root):
    assert_same(jobs.name_entity_resolution(spark, root), root, resolution.NAME_ENTITY_RESOLUTION_SQL)


def test_components_of_a_long_chain(spark):
    # Made-up chain graph: one component whose diameter forces many rounds.
    from strata.operators.graph import connected_components

    edges = spark.createDataFrame([(f"n{i:04d}", f"n{i + 1:04d}") for i in range(300)] + [("x", "y")], "src string, dst string")
    lone = spark.createDataFrame([("z",)], "node string")
    out = {r["node"]: (r["component"], r["component_size"]) for r in connected_components(edges, lone).collect()}
    assert out["n0300"] == ("n0000", 301)
    assert out["y"] == ("x", 2)
    assert out["z"] == ("z", 1)


def test_fuzzy_match_agrees_with_precomputed_names(spark, sf01):
    # The scrape's own Nome column is the held-out label of the match.
    got = jobs.fuzzy_employer_bank_match(spark, sf01)
    assert got.where("match_percent < 65 OR match_percent > 100").count() == 0
    labelled = spark.read.parquet(f"{sf01}/employer_ratings.parquet").selectExpr("employer_name", "trim(Nome) AS label")
    joined = got.join(labelled, "employer_name").collect()
    agree = sum(1 for r in joined if r["Nome"] == r["label"])
    assert joined and agree / len(joined) >= 0.8
