"""Delete matches from a warehouse, producing the same tables as a full rebuild without them."""

from pyspark.sql import DataFrame

from creaseline.errors import ConfigurationError
from creaseline.operators import people
from creaseline.operators.quality import Thresholds, Validation
from creaseline.plans.changes import ChangeSet
from creaseline.plans.merges import BATTING_TOTALS, refresh_batting_totals
from creaseline.plans.recount import begin_incremental_release, recount
from creaseline.plans.tables import MATCH_TABLES, MENTIONS
from creaseline.runtime.parallel import parallel_map
from creaseline.runtime.scratch import materialize
from creaseline.sinks.upserts import Upsert
from creaseline.sinks.warehouse import Warehouse
from creaseline.sources.policies import Policies


def require_mentions(warehouse: Warehouse) -> None:
    """Raise if the warehouse lacks the mentions table needed to recompute the player register."""
    if MENTIONS not in warehouse:
        raise ConfigurationError(
            f"{warehouse.root} was not rebuilt with its mentions kept."
        )


def recompute_register_entries(
    change: ChangeSet, mentions: DataFrame | None = None
) -> DataFrame:
    """Recompute the register entries of the players in the changed matches.

    The matches' stored mentions are replaced by ``mentions``, or deleted if none are given.
    Returns the ids of players who were added, renamed or removed.
    """
    incoming_ids = None if mentions is None else mentions.select("player_id")
    player_upsert = change.touching(
        people.extract_player_refs(change.departed()).select("player_id"), incoming_ids
    )
    mentions = (
        player_upsert.old_rows(MENTIONS).limit(0) if mentions is None else mentions
    )
    current_mentions = change.matches.replace_within(player_upsert, MENTIONS, mentions)
    register = player_upsert.replace("players", people.build_register(current_mentions))
    name_groups = (
        player_upsert.old_rows("players")
        .unionByName(register)
        .groupBy("player_id", "display_name")
    )
    return change.release.stage(
        name_groups.count().where("count = 1").select("player_id").distinct()
    )


def withdraw_matches(
    match_ids: DataFrame,
    warehouse: Warehouse,
    policies: Policies,
    thresholds: Thresholds,
) -> Validation:
    """Delete all rows of the matches in the ``match_id`` column and refresh affected aggregates.

    Totals decrease, leaderboards are refilled, a player's display name may switch to another
    spelling, and players, venues and seasons with no remaining match are dropped. All writes form
    one atomic release, so an interrupted run changes nothing. Unknown ids are ignored.
    """
    require_mentions(warehouse)
    ids = materialize(match_ids.select("match_id").dropna().distinct(), "withdrawn")
    with begin_incremental_release(warehouse, policies, thresholds) as release:
        match_upsert = Upsert(release, ids, distinct=True)

        def delete_match_rows(name: str) -> DataFrame:
            return match_upsert.replace(
                name, match_upsert.old_rows(name).limit(0)
            ).limit(0)

        empty_tables = parallel_map(warehouse.spark, delete_match_rows, MATCH_TABLES)
        if BATTING_TOTALS in release:
            refresh_batting_totals(match_upsert, empty_tables["deliveries"])
        change = ChangeSet(
            match_upsert,
            empty_tables,
            recompute_register_entries(ChangeSet(match_upsert, empty_tables)),
        )
        validation = recount(change, policies, thresholds)
    warehouse.register()
    validation.log()
    return validation
