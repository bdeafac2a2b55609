"""Iterative graph operators. Each iteration is materialized to shared storage to truncate lineage."""

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    first,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
)

from syllabase.operators.joins import lookup_join
from syllabase.operators.keyed import union_by_name
from syllabase.scratch import materialize, stored_result


def find_connected_components(
    memberships: DataFrame, member_col: str, link_col: str, component_col: str
) -> DataFrame:
    """Return one row per member, with the smallest member of its component in `component_col`.

    Members that share a non-null link are connected. Each is connected to the link's smallest
    member rather than pairwise, so there are never more edges than rows. Alternating large-star
    and small-star steps then reduce each component to a star (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014), so long chains converge in few iterations. The
    input is read several times.
    """
    linked = memberships.filter(isnotnull(link_col)).select(
        link_col, col(member_col).alias("high")
    )
    min_members = linked.groupBy(link_col).agg(F.min("high").alias("low"))
    edges = (
        lookup_join(linked, min_members, link_col, "inner")
        .select("high", "low")
        .filter("high != low")
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    roots = edges.select(col("high").alias(member_col), "low")
    members = memberships.select(member_col).distinct().join(roots, member_col, "left")
    return members.select(member_col, coalesce("low", member_col).alias(component_col))


@stored_result
def unlock_levels(nodes: DataFrame, key: str, needs: str, gives: str) -> DataFrame:
    """Assign topological levels, given each node's sets of required `needs` and provided `gives`.

    `level` is 1 for a node with no dependencies, otherwise the smallest n such that every
    dependency is provided by some node below level n. If there is no such n, `level` is null and
    `blocked` counts the unsatisfied dependencies.

    Each level takes one iteration, which reads only the pending nodes and counts the ready ones
    during the write.
    """
    unmet_count = array_size("open").alias("blocked")
    pending = nodes.select(key, col(needs).alias("open"), col(gives).alias("gives"))
    level_dfs = []
    for level in count(1):
        observation = Observation()
        pending = materialize(
            pending.observe(observation, count_if(unmet_count == 0).alias("unlocked"))
        )
        if not observation.get["unlocked"]:
            unresolved = pending.select(
                key, lit(None).cast("int").alias("level"), unmet_count
            )
            return union_by_name([*level_dfs, unresolved])
        ready = pending.filter(unmet_count == 0)
        level_dfs.append(ready.select(key, lit(level).alias("level"), unmet_count))
        pending = _remove_satisfied_dependencies(
            pending.filter(unmet_count > 0), ready, key
        )


def _remove_satisfied_dependencies(
    pending: DataFrame, ready: DataFrame, key: str
) -> DataFrame:
    provided = ready.select(
        explode("gives").alias("need"), lit(True).alias("met")
    ).distinct()
    dependencies = pending.select(
        key, "gives", posexplode("open").alias("at", "need")
    ).select(key, "need", when(col("at") == 0, col("gives")).alias("gives"))
    unmet = collect_list(when(isnull("met"), col("need")))
    return (
        lookup_join(dependencies, provided, "need")
        .groupBy(key)
        .agg(unmet.alias("open"), first("gives", ignorenulls=True).alias("gives"))
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, "low").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = lookup_join(edges, _min_neighbours(edges), "high", "inner")
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.max("is_high").alias("leaf")
    )
    return degrees.filter("leaf = 1 AND edges > 1").isEmpty()
