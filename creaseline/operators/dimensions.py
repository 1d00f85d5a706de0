"""Season, franchise and venue dimension tables, built from the match table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def seasons(matches: DataFrame, times: str = "1") -> DataFrame:
    """Return each season's year and match count, weighting rows by the SQL expression ``times``."""
    return matches.groupBy("season", "season_year").agg(
        F.expr(f"sum({times}) AS num_matches")
    )


def teams(matches: DataFrame, team_policy: DataFrame) -> DataFrame:
    """Add each franchise's first and last season to ``team_policy``, null if it never played."""
    season_ranges = (
        matches.selectExpr(
            "explode(array(team1, team2)) AS franchise_id", "season_year"
        )
        .groupBy("franchise_id")
        .agg(
            F.min("season_year").alias("first_season"),
            F.max("season_year").alias("last_season"),
        )
    )
    return team_policy.join(season_ranges, "franchise_id", "left")


def venues(matches: DataFrame, venue_policy: DataFrame) -> DataFrame:
    """Return the venues in ``venue_policy`` that hosted at least one match."""
    used_venue_ids = matches.select("venue_id").distinct()
    return venue_policy.drop("name_variants").join(
        used_venue_ids, "venue_id", "left_semi"
    )
