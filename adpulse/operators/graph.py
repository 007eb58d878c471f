"""Connected components with alternating large-star and small-star rounds.

The method (Kiveris et al., "Connected Components in MapReduce and Beyond",
SoCC 2014) keeps an undirected edge set, each edge stored as (big, small),
and rewires it towards each component's smallest vertex:

* large-star: every vertex links its larger neighbours to the smallest
  vertex of its closed neighbourhood;
* small-star: every vertex links itself and its smaller neighbours to the
  smallest of them.

Both steps need the minimum at each vertex: a window over its edges, or, once some vertex has a
large share of all edges, partial aggregates joined back, by broadcast for such vertices, so that their edges
are never gathered in one task. The process stops when the edges form a
star per component (every vertex points at its component's minimum); it
needs O(log^2 n) rounds, against one round per hop for label propagation.
Each round's edges are checkpointed to the session's checkpoint folder, so
the lineage stays short and a lost executor costs one round.

Vertex ids may be any orderable type; the label is the smallest id in code
point order for strings and numeric order for numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from adpulse.session import checkpoint_root

# A vertex with more than this share of all edge ends is joined by broadcast; there are at most 1 / share of them.
HOT_SHARE = 0.001


def canonical_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct undirected edges as (big, small), self-loops and NULL ends dropped."""
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))
    )
    return e.select(F.greatest("a", "b").alias("big"), F.least("a", "b").alias("small")).distinct()


def _with_minimum(edges: DataFrame, key: str, other: str, hot_degree: int | None) -> DataFrame:
    """``edges`` with ``m``, the smallest ``other`` end at their ``key`` vertex.

    Without hot vertices one shuffle brings each vertex's edges together. With ``hot_degree``, minima are aggregated
    first, and the edges of vertices that have more edges than that stay where they are.
    """
    if hot_degree is None:
        return edges.withColumn("m", F.min(other).over(Window.partitionBy(key)))
    minima = edges.groupBy(key).agg(F.min(other).alias("m"), F.count(F.lit(1)).alias("degree"))
    hot = F.broadcast(minima.where(F.col("degree") > hot_degree).drop("degree"))
    rest = edges.join(hot.select(key), key, "left_anti").join(minima.where(F.col("degree") <= hot_degree).drop("degree"), key)
    return edges.join(hot, key).unionByName(rest)


def _large_star(e: DataFrame, hot_degree: int | None) -> DataFrame:
    ends = F.array(F.struct(F.col("big").alias("node"), F.col("small").alias("nbr")), F.struct(F.col("small").alias("node"), F.col("big").alias("nbr")))
    both = e.select(F.inline(ends))
    return (
        _with_minimum(both, "node", "nbr", hot_degree)
        .where(F.col("nbr") > F.col("node"))
        .select(F.col("nbr").alias("big"), F.least("node", "m").alias("small"))
    )


def _small_star(e: DataFrame, hot_degree: int | None) -> DataFrame:
    """Small-star over possibly repeated edges; the result is de-duplicated."""
    moved = F.array(F.struct("big", F.col("m").alias("small")), F.struct(F.col("small").alias("big"), F.col("m").alias("small")))
    return _with_minimum(e, "big", "small", hot_degree).select(F.inline(moved)).where(F.col("big") != F.col("small")).distinct()


def _shape(e: DataFrame) -> Row:
    """How far the edges are from a star forest, their number, and the most edges of a vertex.

    In a star forest every vertex with a smaller neighbour has exactly one edge, to a root; ``bad`` counts the others.
    """
    ends = F.array(F.struct(F.col("big").alias("node"), F.lit(1).alias("as_big")), F.struct(F.col("small").alias("node"), F.lit(0).alias("as_big")))
    stats = e.select(F.inline(ends)).groupBy("node").agg(F.sum("as_big").alias("nb"), F.count(F.lit(1)).alias("n"))
    bad = (F.col("nb") > 1) | ((F.col("nb") >= 1) & (F.col("n") > F.col("nb")))
    return stats.agg(
        F.count_if(bad).alias("bad"), F.coalesce(F.sum("nb"), F.lit(0)).alias("edges"),
        F.coalesce(F.max("n"), F.lit(0)).alias("most"), F.coalesce(F.max("nb"), F.lit(0)).alias("most_smaller"),
    ).first()


def _materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the written copy."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def star_edges(edges: DataFrame) -> DataFrame:
    """(big, small) edges where small is the minimum vertex of big's component."""
    e = _materialize(edges)
    shape = _shape(e)
    hot = max(1000, int(2 * shape["edges"] * HOT_SHARE))
    while shape["bad"]:
        # Large-star hands each vertex one edge for each smaller neighbour, which bounds the degrees in small-star.
        large = _large_star(e, hot if shape["most"] > hot else None)
        e = _materialize(_small_star(large, hot if shape["most_smaller"] > hot else None))
        shape = _shape(e)
    return e


def connected_components(
    vertices: DataFrame | None, edges: DataFrame, src: str = "src", dst: str = "dst", id_col: str = "id"
) -> DataFrame:
    """``(id, component)`` for every vertex and every edge end.

    ``component`` is the smallest id connected to the vertex; a vertex
    without edges (or with only a self-loop) labels itself.
    """
    stars = star_edges(canonical_edges(edges, src, dst))
    ends = edges.select(F.col(src).alias("id")).unionByName(edges.select(F.col(dst).alias("id")))
    all_ids = ends if vertices is None else vertices.select(F.col(id_col).alias("id")).unionByName(ends)
    all_ids = all_ids.where(F.col("id").isNotNull()).distinct()
    labels = stars.select(F.col("big").alias("id"), F.col("small").alias("component"))
    return all_ids.join(labels, "id", "left").select(
        "id", F.coalesce(F.col("component"), F.col("id")).alias("component")
    )


def component_members(components: DataFrame, vertices: DataFrame, id_col: str = "id") -> DataFrame:
    """Each vertex row with its component: the long form, safe for giant components."""
    rows = vertices.withColumnRenamed(id_col, "id") if id_col != "id" else vertices
    return components.select("id", "component").join(rows, "id", "inner")
