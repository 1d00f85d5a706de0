"""Incrementally update the data quality checks from stored per-match counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.operators import quality
from creaseline.operators.quality import BATTER_COUNTS, Thresholds, sum_check_counts
from creaseline.plans.changes import ChangeSet
from creaseline.runtime.parallel import ActionPool
from creaseline.sinks.upserts import Upsert
from creaseline.sinks.warehouse import Release

# Tables with each check's counts per match, and summed over all matches.
MATCH_CHECKS = "match_checks"
CHECK_TOTALS = "check_totals"
# Maps each batter missing from the register to the matches that registering them would fix.
UNRESOLVED_BATTERS = "unresolved_batters"


def initialize_check_counts(
    release: Release, teams: DataFrame, thresholds: Thresholds
) -> None:
    """Compute the check counts from scratch for every published match."""
    published = release.published
    tables = {
        name: published[name] for name in quality.CHECKED_TABLES if name != "teams"
    }
    tables[BATTER_COUNTS] = release.stage(quality.batter_counts(tables["deliveries"]))
    counts = quality.count_checks_by_match(tables | {"teams": teams}, thresholds)
    write_args = quality.unresolved_batters(tables), published.bucketed_like(
        "players", "player_id"
    )
    with ActionPool(published.spark) as pool:
        unresolved_future = pool.submit(release.write, UNRESOLVED_BATTERS, *write_args)
        counts = release.write(
            MATCH_CHECKS, counts, published.bucketed_like("matches", "match_id")
        )
        release.write(CHECK_TOTALS, sum_check_counts([counts.drop("match_id")]))
        unresolved_future.result()


def refresh_check_counts(
    change: ChangeSet, teams: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Update the counts and return the quality report, reading only changed matches' deliveries.

    The changed matches are rechecked. Any other match can only be affected by the registration of
    one of its unresolved batters.
    """
    release, matches = change.release, change.matches
    batter_counts = release.stage(quality.batter_counts(change.arrived["deliveries"]))
    # Of the matches' previous batters, only the unresolved ones have rows to retract.
    old_batter_ids = matches.among(release.published[UNRESOLVED_BATTERS]).select(
        "player_id"
    )
    new_batter_ids = batter_counts.selectExpr("batter_id AS player_id")
    batters = change.touching(old_batter_ids, new_batter_ids, change.renamed)
    tables = {**change.arrived, "players": batters.new_rows("players"), "teams": teams}
    tables[BATTER_COUNTS] = batter_counts

    unresolved = matches.apart_from(batters.old_rows(UNRESOLVED_BATTERS))
    still_unresolved = unresolved.join(tables["players"], "player_id", "left_anti")
    resolved = unresolved.join(tables["players"], "player_id", "left_semi")
    batters.replace(
        UNRESOLVED_BATTERS, quality.unresolved_batters(tables).union(still_unresolved)
    )

    stale = sum_check_counts(
        [matches.old_rows(MATCH_CHECKS), resolved.drop("player_id")], "match_id"
    )
    retractions = stale.withColumns(
        {name: F.negative(name) for name in stale.columns[1:]}
    )
    deltas = sum_check_counts(
        [quality.count_checks_by_match(tables, thresholds), retractions], "match_id"
    )
    deltas = release.stage(deltas)
    affected = Upsert(release, deltas.select("match_id"))
    counts = sum_check_counts([affected.old_rows(MATCH_CHECKS), deltas], "match_id")
    affected.replace(
        MATCH_CHECKS, counts.where("matches_present + deliveries_present > 0")
    )
    totals = sum_check_counts(
        [release.published[CHECK_TOTALS], deltas.drop("match_id")]
    )
    return quality.build_report_from_totals(
        [release.write(CHECK_TOTALS, totals)], teams, thresholds
    )
