"""Graph operators over *membership* tables.

Many graphs here are defined by shared membership: two actors are co-stars
when they share a film, two customer records are linked when they share an
address or an e-mail.  Materialising such edges emits every pair within a
group, which is quadratic in the group size (a film with thousands of
actors, or one address shared by a third of all customers, would explode).
These operators work on the bipartite graph (vertex, group) instead, which
has one row per membership:

* ``connected_components``: each member is linked to its group's smallest
  member, and ``edge_components`` labels what these edges connect;
* ``bfs_hops``: breadth-first search from one vertex, one hop being
  vertex -> group -> vertex.

Each iteration is a few aggregations and joins over the memberships; its
result is checkpointed (to the session's checkpoint folder) so the lineage
stays short however many iterations run.  Group-level aggregates are
partially aggregated map-side, so a hot group costs no more than its rows.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import checkpoint_root, new_work_dir


def edge_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Component of every vertex that the edge list names: rows of ``id`` and
    ``component``, the smallest id reachable from it.

    Alternates two star steps until the edges stand still.  The first links
    the larger neighbours of each vertex to its smallest neighbour, the second
    does so with the smaller ones.  Both keep the number of edges in check and
    the number of rounds near the logarithm of a component's width."""
    current = _stored(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                      .where("u != v").distinct(), "component-edges")
    state = None
    while True:
        both = current.union(current.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("m", "u").alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        current = _stored(small.union(lowest).distinct(), "component-edges")
        before, state = state, current.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
    return current.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        current.select("v", "v").distinct())


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def connected_components(vertices: DataFrame, memberships: DataFrame, vertex: str = "id",
                         group: str = "grp") -> DataFrame:
    """Component of each vertex: the smallest vertex id it is connected to
    through shared groups.  Vertices without groups are their own component.

    ``vertices`` has column ``vertex``; ``memberships`` has ``vertex`` and
    ``group``.  Memberships naming unknown vertices are ignored."""
    v = vertices.select(F.col(vertex).alias("v")).distinct()
    m = (memberships.select(F.col(vertex).alias("v"), F.col(group).alias("g"))
         .where(F.col("g").isNotNull()).join(v, "v", "left_semi"))
    first = m.groupBy("g").agg(F.min("v").alias("first"))
    labels = edge_components(m.join(first, "g"), "v", "first")
    return (v.join(labels, F.col("v") == F.col("id"), "left")
            .select(F.col("v").alias(vertex), F.coalesce("component", "v").alias("component")))


def bfs_hops(vertices: DataFrame, memberships: DataFrame, source, vertex: str = "id",
             group: str = "grp") -> DataFrame:
    """Fewest vertex -> group -> vertex steps from ``source`` to every
    reachable vertex (0 for the source itself).  Unreachable vertices are
    absent."""
    spark = vertices.sparkSession
    checkpoint_root(spark)
    v = vertices.select(F.col(vertex).alias("v")).distinct()
    m = (memberships.select(F.col(vertex).alias("v"), F.col(group).alias("g"))
         .where(F.col("g").isNotNull())
         .join(v, "v", "left_semi").distinct()).checkpoint(eager=True)
    frontier = v.where(F.col("v") == F.lit(source)).select("v", F.lit(0).alias("hops"))
    visited = frontier.checkpoint(eager=True)
    frontier = visited
    for hop in count(1):
        groups = m.join(frontier.select("v"), "v", "left_semi").select("g").distinct()
        reached = (m.join(groups, "g", "left_semi").select("v").distinct()
                   .join(visited.select("v"), "v", "left_anti")
                   .select("v", F.lit(hop).alias("hops"))).checkpoint(eager=True)
        if reached.limit(1).count() == 0:
            break
        visited = visited.unionByName(reached).checkpoint(eager=True)
        frontier = reached
    return visited.select(F.col("v").alias(vertex), F.col("hops").cast("int").alias("hops"))
