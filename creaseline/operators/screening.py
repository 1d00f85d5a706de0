"""Validate match files before a build and record the reason for each rejection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.operators.hot_groups import with_summary
from creaseline.operators.identity import with_policy_entry
from creaseline.operators.parsing import parse_files
from creaseline.runtime.scratch import materialize
from creaseline.sources.policies import Policies

_FOREIGN_TEAM = """get(array_except(
    concat(
        innings.team,
        coalesce(filter(map_entries(info.players), s -> s.value IS NOT NULL).key, array())),
    info.teams), 0)"""

_VERDICT = """CASE
    WHEN status != 'readable' THEN (status, reason)
    WHEN foreign_team IS NOT NULL THEN
        ('foreign_team' AS status, concat('not one of the two teams: ', foreign_team) AS reason)
    WHEN side1 IS NULL OR side2 IS NULL THEN (
        'unknown_team' AS status,
        concat('unknown team: ', get(info.teams, if(side1 IS NULL, 0, 1))) AS reason)
    WHEN venue IS NULL THEN
        ('unknown_venue' AS status, concat('unknown venue: ', info.venue) AS reason)
    ELSE ('accepted' AS status, reason)
END"""


def screen_files(files: DataFrame, policies: Policies) -> DataFrame:
    """Parse every file and validate it against the document schema and the team and venue policies.

    ``status`` is 'accepted', or the first that applies of 'ignored', 'bad_json', 'bad_field',
    'foreign_team', 'unknown_team' and 'unknown_venue'. Besides its document, an accepted file has
    the franchise ids ``team1`` and ``team2`` and its venue policy entry as ``venue``.
    """
    parsed = parse_files(files).withColumn("foreign_team", F.expr(_FOREIGN_TEAM))
    parsed = with_policy_entry(
        parsed, F.expr("get(info.teams, 0)"), policies.teams, "side1"
    )
    parsed = with_policy_entry(
        parsed, F.expr("get(info.teams, 1)"), policies.teams, "side2"
    )
    parsed = with_policy_entry(parsed, F.expr("info.venue"), policies.venues, "venue")
    return parsed.withColumn("verdict", F.expr(_VERDICT)).selectExpr(
        *files.columns,
        "match_id",
        "verdict.status",
        "verdict.reason",
        "season_year",
        "side1.franchise_id AS team1",
        "side2.franchise_id AS team2",
        "venue",
        "info",
        "innings",
    )


def accepted(screened: DataFrame) -> DataFrame:
    """Return the accepted, resolved documents from which the base tables are built."""
    return screened.where("status = 'accepted'").drop("status", "reason")


def get_rejected_files(screened: DataFrame) -> DataFrame:
    """Return the files to quarantine, each with its rejection reason and raw body."""
    return screened.where("status != 'accepted'").select(
        "file_name", "modified_at", "status", "reason", "body"
    )


def with_body_digests(files: DataFrame) -> DataFrame:
    """Add ``body_digest`` if it is missing, so duplicates can be compared without their bodies."""
    if "body_digest" in files.columns:
        return files
    return files.withColumn("body_digest", F.sha2("body", 256))


def find_duplicate_files(documents: DataFrame) -> DataFrame:
    """Find accepted files that describe the same match, and identify which one to keep.

    The deduplication key is the first date, venue, franchise pair, competition and match number.
    Files without dates are never duplicates. The earliest file is kept. Bodies are compared by
    SHA-256, so only a short digest is shuffled.
    """
    dated_documents = with_body_digests(documents).where(
        "get(info.dates, 0) IS NOT NULL"
    )
    fixtures = dated_documents.selectExpr(
        "match_id",
        "modified_at",
        "body_digest AS digest",
        """struct(
            get(info.dates, 0) AS first_date, venue.venue_id, least(team1, team2) AS one_side,
            greatest(team1, team2) AS other_side, info.event.name, info.event.match_number
        ) AS fixture""",
    )
    fixtures = materialize(fixtures, "fixtures")
    duplicate_groups = (
        fixtures.groupBy("fixture")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct("modified_at", "match_id", "digest")).alias("kept"),
        )
        .where("copies > 1")
    )
    duplicates = with_summary(
        fixtures, duplicate_groups, ["fixture"], size="copies", salt_by="match_id"
    )
    return duplicates.selectExpr(
        "match_id",
        "kept.match_id AS keep_match_id",
        "copies",
        "digest = kept.digest AS same_body",
    )
