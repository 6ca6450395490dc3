"""Pools: connected components of the graph of teams linked by matches.

Rating points only move within a pool, so pools are rated independently of each other, and ratings
can only be compared within one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.scaling.components import connected_components
from pitchledger.scaling.joins import lookup_join
from pitchledger.scaling.scratch import materialize
from pitchledger.schema import TEAM_COLUMNS

POOLS_SCHEMA = {"team": "string", "pool": "string"}


def team_pools(matches: DataFrame) -> DataFrame:
    """Return each `team` with its `pool`, which is named after an arbitrary member."""
    return connected_components(matches.select(*TEAM_COLUMNS)).toDF(*POOLS_SCHEMA)


def with_pool_id(matches: DataFrame, pools: DataFrame | None = None) -> DataFrame:
    """Add a numeric `pool` ID to each match, using the `pools` mapping if provided.

    Otherwise components are computed on hashed team names, so tasks hold no strings. A hash
    collision can give two pools the same ID, but it never splits a pool or duplicates a match.
    """
    if pools is not None:
        pool_ids = pools.select("team", F.xxhash64("pool")).toDF("home_team", "pool")
        return lookup_join(matches, pool_ids, ["home_team"])
    home_hash, away_hash = (F.xxhash64(side).alias(side) for side in TEAM_COLUMNS)
    pool_ids = connected_components(matches.select(home_hash, away_hash)).toDF(
        "_host", "pool"
    )
    return lookup_join(
        matches.withColumn("_host", home_hash), pool_ids, ["_host"]
    ).drop("_host")


def find_affected_pools(matches: DataFrame, existing_pools: DataFrame) -> DataFrame:
    """Return each `team` in a pool affected by `matches`, with its new `pool` and its `old_pool`.

    `matches` should be materialized, and `existing_pools` is the mapping before these matches. Each
    existing pool is collapsed to one node, so the graph size depends only on the new matches.
    """
    active_teams = matches.select(F.explode(F.array(*TEAM_COLUMNS)).alias("team"))
    active_team_pools = materialize(
        existing_pools.join(active_teams, "team", "left_semi").select(*POOLS_SCHEMA)
    )
    edges = matches.select(*TEAM_COLUMNS).distinct()
    for side in TEAM_COLUMNS:
        edges = lookup_join(edges, active_team_pools.toDF(side, f"{side}_pool"), [side])
    endpoints = (F.coalesce(f"{side}_pool", side).alias(side) for side in TEAM_COLUMNS)
    pool_mapping = connected_components(edges.select(*endpoints)).toDF(
        "old_pool", "pool"
    )

    members = lookup_join(
        existing_pools.select(*POOLS_SCHEMA).toDF("team", "old_pool"),
        pool_mapping,
        ["old_pool"],
        "inner",
    )
    old_pool_names = active_team_pools.select(
        F.col("pool").alias("old_pool")
    ).distinct()
    new_teams = pool_mapping.join(old_pool_names, "old_pool", "left_anti").toDF(
        *POOLS_SCHEMA
    )
    return members.unionByName(new_teams, allowMissingColumns=True)


def describe_pools(matches: DataFrame) -> DataFrame:
    """Return each team with its pool's name (the minimum team name), team count and match count."""
    pools = team_pools(matches)
    home_match_counts = matches.groupBy(F.col("home_team").alias("team")).count()
    pool_stats = (
        pools.join(home_match_counts, "team", "left")
        .groupBy("pool")
        .agg(
            F.min("team").alias("pool_name"),
            F.count("*").alias("pool_teams"),
            F.sum("count").alias("pool_matches"),
        )
    )
    return lookup_join(pools, materialize(pool_stats), ["pool"]).drop("pool")
