import hashlib

import numpy as np
import pytest

from strata.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """Root of a list of digests and the siblings of each, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            path.append(nodes[i - i % 16 : i] + nodes[i + 1 : i - i % 16 + 16])
        nodes = [sha("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
        at = [i // 16 for i in at]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 2, 3, 4, 5])
def test_every_node_has_an_address_and_subtrees_lie_together(levels):
    places = [merkle.address(levels, depth, np.arange(16**depth)) for depth in range(levels)]
    assert sorted(np.concatenate(places)) == list(range(sum(16**d for d in range(levels))))
    if levels == 4:
        # A node of the third level is followed by its sixteen leaves.
        assert (places[3].reshape(-1, 16) == places[2][:, None] + np.arange(1, 17)).all()


@pytest.mark.parametrize("count", [1, 2, 16, 17, 256, 257, 300])
def test_small_subtrees_equal_a_plain_tree(monkeypatch, count):
    monkeypatch.setattr(merkle, "LEVELS", 2)  # subtrees of 16 leaves
    monkeypatch.setattr(merkle, "SUBTREE_LEAVES", 16)
    leaves = [sha(f"leaf {i}") for i in range(count)]
    build = [merkle.build("".join(leaves[i : i + 16]), count <= 16) for i in range(0, count, 16)]
    roots = [root for _, root in build]
    if count > 16:
        assert roots == [sha("".join(leaves[i : i + 16])) for i in range(0, count, 16)]
    else:
        assert roots == [tree(leaves)[0]]
    for start, (nodes, _) in zip(range(0, count, 16), build):
        part = leaves[start : start + 16]
        for i, (texts, places) in enumerate(merkle.siblings(nodes, len(part), count <= 16)):
            assert texts == ([] if count == 1 else ["".join(part[:i] + part[i + 1 :])]) and places == [i] * (count > 1)


def expected(rows):
    """Root, subroots and siblings of (id, source, digest) rows, all at once."""
    by_source = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        by_source.setdefault(row[1], []).append(row)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([r[2] for r in by_source[s]]) for s in names}
    root, above = tree([trees[s][0] for s in names])
    found = []
    for s, upper in zip(names, above):
        for row, path in zip(by_source[s], trees[s][1]):
            found.append((*row, trees[s][0], root, ["".join(level) for level in path + upper]))
    return sorted(found, key=str)


def test_large_and_small_groups_nulls_and_repeated_rows(spark):
    # One source has more leaves than a subtree holds; the rest are small.
    rows = [(i, "large", sha(str(i))) for i in range(4096 * 2 + 37)]
    rows += [(i, f"s{i % 20}", sha(str(i))) for i in range(60)] + [(5, "", sha("a")), (6, None, sha("b")), (None, None, sha("c")), (None, "é", sha("d"))]
    rows += [(1, "copies", sha("same"))] * 40
    df = spark.createDataFrame(rows, "doc_id long, source string, leaf string").withColumn("roots", merkle.F.lit("replaced")).repartition(7)
    got = merkle.prove(df, "leaf", "source", "doc_id").withColumn("folded", merkle.fold("leaf")).collect()
    assert sorted([(r.doc_id, r.source, r.leaf, r.roots[0], r.folded, r.siblings) for r in got], key=str) == expected(rows)
    assert {r.roots[1] for r in got} == {r.folded for r in got}


def test_empty_table_and_single_row(spark):
    df = spark.createDataFrame([(1, "a", sha("x"))], "doc_id long, source string, leaf string")
    assert [tuple(r) for r in merkle.prove(df, "leaf", "source", "doc_id").collect()] == [(1, "a", sha("x"), [], [], [sha("x")] * 2)]
    assert merkle.prove(df.limit(0), "leaf", "source", "doc_id").collect() == []


def test_changed_values_fail_and_nulls_are_told_from_empty_text(spark):
    df = spark.createDataFrame([(i, "s", t) for i, t in enumerate(["A", "a", "", None, "é"] * 9)], "id long, source string, text string")
    proofs = merkle.prove(df.withColumn("leaf", merkle.digest("id", "text")), "leaf", "source", "id")
    changed = proofs.withColumn("folded", merkle.fold(merkle.digest("id", merkle.F.lower("text")))).collect()
    assert {r.id for r in changed if r.folded != r.roots[1]} == set(range(0, 45, 5))
    assert {r.leaf for r in changed if r.id < 5} == {sha(t) for t in ("1:01:A", "1:11:a", "1:20:", "1:3-", "1:42:é")}
