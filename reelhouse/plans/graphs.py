"""Graph reports: co-star components and distances, renter households.

All three are built on memberships (actor in film, renter at address or
e-mail), never on materialised pairs; see ``reelhouse.operators.graph``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import email_norm
from reelhouse.operators.graph import bfs_hops, connected_components
from reelhouse.tables import RentalTables


def _film_memberships(t: RentalTables) -> DataFrame:
    return t.film_actor.select(F.col("actor_id").alias("id"), F.col("film_id").alias("grp"))


def actor_costar_components(t: RentalTables) -> DataFrame:
    """Per actor: the smallest actor id of its co-star component."""
    vertices = t.actor.select(F.col("actor_id").alias("id"))
    comps = connected_components(vertices, _film_memberships(t))
    return comps.select(F.col("id").alias("actor_id"), "component")


def actor_costar_distance(t: RentalTables, source: int | None = None) -> DataFrame:
    """Co-star steps from ``source`` (default: the smallest actor id) to
    every reachable actor."""
    vertices = t.actor.select(F.col("actor_id").alias("id"))
    if source is None:
        source = vertices.agg(F.min("id")).first()[0]
    if source is None:
        return vertices.select(F.col("id").alias("actor_id"), F.lit(0).alias("hops")).limit(0)
    hops = bfs_hops(vertices, _film_memberships(t), source)
    return hops.select(F.col("id").alias("actor_id"), "hops")


def renter_household_groups(t: RentalTables) -> DataFrame:
    """Renters linked by a shared address or normalised e-mail, transitively:
    customer_id, group_id (smallest id in the group), group_size."""
    r = t.renter
    vertices = r.select(F.col("customer_id").alias("id"))
    by_address = r.where(F.col("address_id").isNotNull()).select(
        F.col("customer_id").alias("id"), F.concat(F.lit("a:"), F.col("address_id").cast("string")).alias("grp"))
    by_email = r.select(F.col("customer_id").alias("id"), email_norm("email").alias("e")) \
        .where(F.col("e").isNotNull()).select("id", F.concat(F.lit("e:"), F.col("e")).alias("grp"))
    comps = connected_components(vertices, by_address.unionByName(by_email))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (comps.join(sizes, "component")
            .select(F.col("id").alias("customer_id"), F.col("component").alias("group_id"),
                    F.col("group_size").cast("bigint").alias("group_size")))


# Reference SQL (DuckDB): reachability over explicit co-star edges.  Fine for
# a test oracle on small tables; the library itself never builds the pairs.

_COSTAR_EDGES = """e AS (SELECT DISTINCT a.actor_id AS s, b.actor_id AS d
  FROM film_actor a JOIN film_actor b ON a.film_id = b.film_id AND a.actor_id <> b.actor_id
  WHERE a.actor_id IN (SELECT actor_id FROM actor) AND b.actor_id IN (SELECT actor_id FROM actor))"""

ACTOR_COSTAR_COMPONENTS_SQL = f"""
WITH RECURSIVE {_COSTAR_EDGES},
reach(s, d) AS (SELECT actor_id, actor_id FROM actor
                UNION SELECT reach.s, e.d FROM reach JOIN e ON reach.d = e.s)
SELECT s AS actor_id, min(d) AS component FROM reach GROUP BY s
"""

ACTOR_COSTAR_DISTANCE_SQL = f"""
WITH RECURSIVE {_COSTAR_EDGES},
bfs(id, hops) AS (SELECT min(actor_id), 0 FROM actor
                  UNION SELECT e.d, bfs.hops + 1 FROM bfs JOIN e ON e.s = bfs.id
                  WHERE bfs.hops < (SELECT count(*) FROM actor))
SELECT id AS actor_id, CAST(min(hops) AS INTEGER) AS hops FROM bfs WHERE id IS NOT NULL GROUP BY id
"""

RENTER_HOUSEHOLD_GROUPS_SQL = """
WITH RECURSIVE r AS (SELECT customer_id, address_id,
    nullif(lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')), '') AS em FROM renter),
e AS (SELECT DISTINCT a.customer_id AS s, b.customer_id AS d FROM r a JOIN r b
      ON (a.address_id = b.address_id OR a.em = b.em) AND a.customer_id <> b.customer_id),
reach(s, d) AS (SELECT customer_id, customer_id FROM renter
                UNION SELECT reach.s, e.d FROM reach JOIN e ON reach.d = e.s),
g AS (SELECT s AS customer_id, min(d) AS group_id FROM reach GROUP BY s)
SELECT customer_id, group_id, CAST(count(*) OVER (PARTITION BY group_id) AS BIGINT) AS group_size FROM g
"""

GRAPH_SQL = {
    "actor_costar_components": ACTOR_COSTAR_COMPONENTS_SQL,
    "actor_costar_distance": ACTOR_COSTAR_DISTANCE_SQL,
    "renter_household_groups": RENTER_HOUSEHOLD_GROUPS_SQL,
}
