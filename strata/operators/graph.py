"""Connected components of a large undirected graph held as an edge table.

The alternating large-star / small-star algorithm (Kiveris et al.,
"Connected Components in MapReduce and Beyond", SoCC 2014) runs as rounds
of DataFrame joins and aggregations. Each round shrinks every component
towards a star around its smallest node; it stops when every edge points
at a root. Each round's edges are written once to the session's shared
checkpoint folder and read back, which keeps the plan short and lets a
lost executor's work be redone from the last round rather than from the
start; a round's folder is removed once the next round is stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import settings


def _orient(edges: DataFrame) -> DataFrame:
    """Undirected edges as (v, u) with v > u, self-loops and repeats dropped."""
    return (
        edges.select(F.greatest("src", "dst").alias("v"), F.least("src", "dst").alias("u"))
        .where(F.col("v") != F.col("u"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    """Link every larger neighbour of x to the smallest of x and its neighbours."""
    sym = e.select(F.col("v").alias("x"), F.col("u").alias("y")).unionByName(
        e.select(F.col("u").alias("x"), F.col("v").alias("y"))
    )
    low = sym.groupBy("x").agg(F.min("y").alias("low"))
    return (
        sym.where(F.col("y") > F.col("x"))
        .join(low, "x")
        .select(F.col("y").alias("v"), F.least("x", "low").alias("u"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    low = e.groupBy("v").agg(F.min("u").alias("low"))
    moved = e.join(low, "v").select(F.col("u").alias("v"), F.col("low").alias("u")).where(F.col("v") != F.col("u"))
    return moved.unionByName(low.select("v", F.col("low").alias("u"))).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every node that points does so once, at a node that does not
    point further."""
    parents = e.select(F.col("v").alias("u")).distinct()
    if not e.join(parents, "u", "left_semi").isEmpty():
        return False
    return e.groupBy("v").count().where("count > 1").isEmpty()


def connected_components(edges: DataFrame, nodes: DataFrame | None = None, max_rounds: int = 64) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``edges`` has string columns ``src`` and ``dst``; ``nodes`` (column
    ``node``) adds nodes that may have no edge. Returns ``node``,
    ``component`` and ``component_size``.
    """
    spark = edges.sparkSession
    run = f"components-{uuid.uuid4().hex[:12]}"
    edges, _ = settings.materialize(edges.select("src", "dst").distinct(), run, "edges")
    e, path = settings.materialize(_orient(edges), run, "round-0")
    for k in range(1, max_rounds + 1):
        e, next_path = settings.materialize(_small_star(_large_star(e)), run, f"round-{k}")
        settings.remove_own_folder(spark, path)
        path = next_path
        if _is_star_forest(e):
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    # Every node of an edge is now either a root (u) or points at one (v).
    labels = e.select(F.col("v").alias("node"), F.col("u").alias("component")).unionByName(
        e.select(F.col("u").alias("node"), F.col("u").alias("component"))
    ).distinct()
    alone = edges.where(F.col("src") == F.col("dst")).select(F.col("src").alias("node"))
    if nodes is not None:
        alone = alone.unionByName(nodes.select("node"))
    alone = alone.where(F.col("node").isNotNull()).distinct().join(labels, "node", "left_anti")
    out = labels.unionByName(alone.select("node", F.col("node").alias("component")))
    sizes = out.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return out.join(sizes, "component").select("node", "component", "component_size")
