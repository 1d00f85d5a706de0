"""Connected components of the teammate graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.operators.hot_groups import with_summary
from creaseline.runtime.scratch import materialize


def _min_by_random_order(player_col: str, draw: int) -> Column:
    """Select the player with the lowest hash, using ``draw`` to seed the pseudo-random order."""
    return F.expr(f"min_by({player_col}, xxhash64({draw}, {player_col}))")


def _replace_with_representatives(
    df: DataFrame, column: str, mapping: DataFrame
) -> DataFrame:
    """Replace player IDs in ``column`` with their representatives, keeping unmapped IDs as is."""
    lookup = mapping.toDF(column, "followed")
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.coalesce("followed", column))
        .select(*df.columns)
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.where("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(canonical_edges.distinct(), "teammates")


def _choose_representatives(edges: DataFrame, draw: int) -> DataFrame:
    """Map each player to the lowest-hash node among itself and its neighbours.

    The mapping is then applied to itself once (pointer jumping).
    """
    mapping = (
        edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (player_id, candidate)")
        .groupBy("player_id")
        .agg(_min_by_random_order("candidate", draw).alias("leader"))
    )
    mapping = materialize(mapping, "leaders")
    return _replace_with_representatives(mapping, "leader", mapping)


def find_teammate_groups(appearances: DataFrame) -> DataFrame:
    """Return each player's connected component, labelled by its smallest player ID, and its size.

    Each squad is connected as a star to avoid pairwise edges. The graph is then contracted
    repeatedly by merging players into a random neighbour. A constant fraction of nodes merges per
    iteration, so the iteration count is logarithmic regardless of graph diameter, and each
    iteration processes a smaller graph.
    """
    squad_key = ["match_id", "team"]
    star_centers = appearances.groupBy(*squad_key).agg(
        _min_by_random_order("player_id", 0).alias("b"), F.count("*").alias("entries")
    )
    star_edges = with_summary(
        appearances, star_centers, squad_key, size="entries", salt_by="player_id"
    )
    edges = _deduplicate_edges(star_edges.selectExpr("player_id AS a", "b"))
    mappings = []
    while not edges.isEmpty():
        mapping = _choose_representatives(edges, draw=len(mappings))
        edges = _deduplicate_edges(
            _replace_with_representatives(
                _replace_with_representatives(edges, "a", mapping), "b", mapping
            )
        )
        mappings.append(mapping)

    # Compose the mappings in reverse order, smallest first, so that each is joined only once.
    players = appearances.selectExpr("player_id", "player_id AS leader").distinct()
    membership, *earlier_mappings = reversed([players, *mappings])
    for mapping in earlier_mappings:
        membership = _replace_with_representatives(mapping, "leader", membership)
    membership = materialize(membership, "groups")
    components = membership.groupBy("leader").agg(
        F.min("player_id").alias("group_id"), F.count("*").alias("group_size")
    )
    player_groups = with_summary(
        membership, components, ["leader"], size="group_size", salt_by="player_id"
    )
    return player_groups.drop("leader")
