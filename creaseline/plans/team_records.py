"""Incrementally maintain the franchise, venue and season tables.

They are derived from match counts per result, and per venue and pair of innings totals. The size
of these count tables is bounded by the policies and the calendar regardless of archive size, and a
deleted match can be subtracted from them.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.functions.labels import season_year
from creaseline.operators import dimensions, results
from creaseline.plans.changes import ChangeSet
from creaseline.runtime.parallel import parallel_map
from creaseline.sinks.warehouse import Release
from creaseline.sources.policies import Policies

RESULT_COUNTS = "result_counts"
GROUND_COUNTS = "ground_counts"

_RESULT_COLUMNS = (
    "season",
    "team1",
    "team2",
    "winner",
    "eliminator_winner",
    "result_type",
)


def _get_weighted_outcomes(
    tables: Mapping[str, DataFrame], weight: int
) -> dict[str, DataFrame]:
    outcomes = {
        RESULT_COUNTS: tables["matches"].select(
            *_RESULT_COLUMNS, season_year().alias("season_year")
        ),
        GROUND_COUNTS: results.get_match_venue_totals(
            tables["matches"], tables["innings"]
        ),
    }
    return {
        name: df.withColumn("times", F.lit(weight)) for name, df in outcomes.items()
    }


def _write_counts(
    release: Release, *sources: Mapping[str, DataFrame]
) -> list[DataFrame]:
    def write_table(name: str) -> DataFrame:
        df = reduce(DataFrame.unionByName, (source[name] for source in sources))
        counts = df.groupBy(*df.drop("times").columns).agg(
            F.sum("times").alias("times")
        )
        return release.write(name, counts.where("times > 0"))

    return list(
        parallel_map(
            release.spark, write_table, [RESULT_COUNTS, GROUND_COUNTS]
        ).values()
    )


def initialize_team_records(release: Release) -> None:
    """Write the initial outcome counts for all matches in the release."""
    _write_counts(release, _get_weighted_outcomes(release, 1))


def refresh_team_records(change: ChangeSet, policies: Policies) -> None:
    """Apply the changed matches to the counts as deltas, and recompute the derived tables."""
    release = change.release
    deltas = _get_weighted_outcomes(change.arrived, 1), _get_weighted_outcomes(
        change.departed(), -1
    )
    result_counts, venue_counts = _write_counts(release, release.published, *deltas)
    derived = {
        "team_records": results.team_records(
            result_counts, policies.teams, times="times"
        ),
        "head_to_head": results.head_to_head(
            result_counts, policies.teams, times="times"
        ),
        "venue_stats": results.aggregate_venue_stats(
            venue_counts, policies.venues, times="times"
        ),
        "seasons": dimensions.seasons(result_counts, times="times"),
        "teams": dimensions.teams(result_counts, policies.teams),
        "venues": dimensions.venues(venue_counts, policies.venues),
    }
    tables_to_refresh = [name for name in derived if name in release]
    parallel_map(
        release.spark,
        lambda name: release.write(name, derived[name]),
        tables_to_refresh,
    )
