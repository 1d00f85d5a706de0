"""Compute Elo ratings by processing each competition's matches in chronological order."""

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.functions import rules
from creaseline.operators.hot_groups import with_summary
from creaseline.operators.timeline import MATCH_ORDER, assign_time_buckets
from creaseline.runtime.scratch import materialize

INITIAL_RATING = 1500.0
K_FACTOR = 20.0
MATCHES_PER_BATCH = 1_000_000

_RATINGS_SCHEMA = (
    "event_name string, team string, matches bigint, rating double, peak_rating double"
)


def _update_ratings(results: DataFrame, ratings: DataFrame) -> DataFrame:
    """Apply a batch of match results to each competition's current ratings."""

    # Nested functions are pickled by value, so executors don't need this package installed.
    def update_competition(
        key: tuple, results: pa.Table, ratings: pa.Table
    ) -> pa.Table:
        def iter_rows(table, *columns):
            return zip(*(table[name].to_pylist() for name in columns))

        match_counts, current, peak = {}, {}, {}
        for team, *team_state in iter_rows(
            ratings, "team", "matches", "rating", "peak_rating"
        ):
            match_counts[team], current[team], peak[team] = team_state
        results = results.sort_by([(name, "ascending") for name in MATCH_ORDER])
        for team1, team2, score in iter_rows(results, "team1", "team2", "score"):
            rating1 = current.get(team1, INITIAL_RATING)
            rating2 = current.get(team2, INITIAL_RATING)
            delta = K_FACTOR * (score - 1 / (1 + 10 ** ((rating2 - rating1) / 400)))
            for team, new_rating in (
                (team1, rating1 + delta),
                (team2, rating2 - delta),
            ):
                match_counts[team] = match_counts.get(team, 0) + 1
                current[team] = new_rating
                peak[team] = max(peak.get(team, new_rating), new_rating)
        return pa.table(
            {
                "event_name": pa.repeat(key[0], len(match_counts)),
                "team": list(match_counts),
                "matches": list(match_counts.values()),
                "rating": list(current.values()),
                "peak_rating": list(peak.values()),
            }
        )

    competitions = results.groupBy("event_name").cogroup(ratings.groupBy("event_name"))
    return competitions.applyInArrow(update_competition, _RATINGS_SCHEMA)


def competition_elo(matches: DataFrame, leg_size: int = MATCHES_PER_BATCH) -> DataFrame:
    """Return each team's match count, final rating and peak rating in each competition.

    Each update depends on the previous one, so a competition must be processed sequentially. Large
    competitions are split into batches of about ``leg_size`` matches, and only the ratings carry
    over between batches. This limits both task memory and recomputation after an executor failure
    to one batch.
    """
    results = (
        matches.where(rules.has_known_date() & ~rules.is_no_result())
        .where("event_name IS NOT NULL AND team1 != team2")
        .withColumn("victor", rules.victor())
        .selectExpr(
            "event_name",
            *MATCH_ORDER,
            "team1",
            "team2",
            "CASE victor WHEN team1 THEN 1D WHEN team2 THEN 0D ELSE 0.5D END AS score",
        )
    )
    results = assign_time_buckets(results, leg_size, first_by=["event_name"])
    batch_ranges = results.groupBy("event_name").agg(
        F.count("*").alias("games"),
        F.min("era").alias("first_era"),
        F.expr("max(era) - min(era) AS last_leg"),
    )
    last_batch = batch_ranges.agg(F.max("last_leg")).first()[0] or 0
    previous_ratings = matches.sparkSession.createDataFrame([], _RATINGS_SCHEMA).limit(
        0
    )
    if last_batch == 0:
        return _update_ratings(results, previous_ratings)

    batch_ranges = materialize(batch_ranges, "spans")
    results = with_summary(
        results, batch_ranges, ["event_name"], size="games", salt_by="match_id"
    )
    # Range-partition by batch so that each batch's scan can skip the other batches' files.
    results = results.withColumn("leg", F.expr("era - first_era")).repartitionByRange(
        "leg", "era"
    )
    results = materialize(results, "legs")
    final_ratings = []
    for batch in range(last_batch + 1):
        ratings = materialize(
            _update_ratings(results.where(f"leg = {batch}"), previous_ratings), "elo"
        )
        pending_competitions = batch_ranges.where(f"last_leg > {batch}")
        final_ratings.append(
            ratings.join(pending_competitions, "event_name", "left_anti")
        )
        previous_ratings = ratings.join(pending_competitions, "event_name", "left_semi")
    return reduce(DataFrame.unionByName, final_ratings)
