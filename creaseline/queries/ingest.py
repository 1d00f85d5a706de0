"""Queries on incoming match files: validation, entity resolution and the ten base tables."""

from pyspark.sql import DataFrame, SparkSession

from creaseline.operators import (
    dimensions,
    flatten,
    identity,
    parsing,
    people,
    screening,
    suggestions,
)
from creaseline.operators.field_profile import profile_fields
from creaseline.plans.intake import QUARANTINE, screen_dry_run
from creaseline.runtime.scratch import materialize, create_scratch_folder
from creaseline.sinks.warehouse import Warehouse
from creaseline.sources.dataset import Dataset
from creaseline.sources.match_files import open_match_files


def _load_readable_documents(data: Dataset) -> DataFrame:
    return parsing.parse_readable_documents(data.match_files)


def _load_accepted_documents(data: Dataset) -> DataFrame:
    return screening.accepted(screening.screen_files(data.match_files, data.policies))


def screen_match_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every incoming file and quarantine those that would break a build."""
    data = Dataset(spark, data_dir)
    screened_files = screen_dry_run(data.match_files, data.policies)
    with Warehouse(
        spark, create_scratch_folder(spark, "screening")
    ).release() as release:
        release.write(QUARANTINE, screening.get_rejected_files(screened_files))
    return screened_files.select("file_name", "match_id", "status")


def read_match_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the readable files as typed, nested rows, and summarize each staged document."""
    files = open_match_files(spark, Dataset(spark, data_dir).match_files_path)
    staged = materialize(parsing.parse_readable_documents(files), "documents")
    return parsing.summarize_documents(staged)


def unknown_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team and venue spellings that are missing from the policies."""
    data = Dataset(spark, data_dir)
    return identity.find_unknown_identities(
        _load_readable_documents(data), data.policies
    )


def suggest_policy_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the likely franchise or venue for each unknown spelling, or flag it as new."""
    data = Dataset(spark, data_dir)
    return suggestions.suggest_policy_entries(
        _load_readable_documents(data), data.policies
    )


def resolve_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each match's two team names to canonical franchises."""
    data = Dataset(spark, data_dir)
    return identity.resolve_teams(_load_readable_documents(data), data.teams)


def resolve_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each match's venue spelling to a canonical venue."""
    data = Dataset(spark, data_dir)
    return identity.resolve_venues(_load_readable_documents(data), data.venues)


def resolve_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every player name in each match to a canonical player id."""
    return people.mentions_by_match(
        _load_accepted_documents(Dataset(spark, data_dir))
    ).drop("match_date")


def player_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usage count and last-seen date for each spelling of each player's name."""
    return people.player_spellings(_load_accepted_documents(Dataset(spark, data_dir)))


def duplicate_match_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches duplicated under several file names, which a rebuild would double-count."""
    return screening.find_duplicate_files(
        _load_accepted_documents(Dataset(spark, data_dir))
    )


def link_fallback_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each stored fallback id to a registered player when there is exactly one candidate."""
    return people.link_fallback_players(Dataset(spark, data_dir).players)


def profile_match_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field and type in the match files, and whether the schema declares it."""
    return profile_fields(Dataset(spark, data_dir).match_files)


def find_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the players named in record claims by display name or alias."""
    data = Dataset(spark, data_dir)
    return people.find_players(
        data.players, data.record_claims.selectExpr("holder AS name")
    )


def ingest_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per accepted match, with resolved teams, venue, toss, outcome and award."""
    return flatten.matches(_load_accepted_documents(Dataset(spark, data_dir)))


def ingest_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per squad entry in each accepted match."""
    return flatten.appearances(_load_accepted_documents(Dataset(spark, data_dir)))


def ingest_innings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per innings, with its teams, totals, target and powerplay."""
    return flatten.innings(_load_accepted_documents(Dataset(spark, data_dir)))


def ingest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per delivery, with resolved ids and the scoring rules applied."""
    return flatten.deliveries(_load_accepted_documents(Dataset(spark, data_dir)))


def ingest_dismissals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per wicket entry, including whether the bowler is credited with it."""
    return flatten.dismissals(_load_accepted_documents(Dataset(spark, data_dir)))


def ingest_fielding_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per named fielder involved in each wicket."""
    return flatten.fielding_events(_load_accepted_documents(Dataset(spark, data_dir)))


def ingest_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the player register from the accepted files."""
    return people.players(_load_accepted_documents(Dataset(spark, data_dir)))


def ingest_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every franchise, with its first and last season in the accepted files."""
    data = Dataset(spark, data_dir)
    return dimensions.teams(flatten.matches(_load_accepted_documents(data)), data.teams)


def ingest_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the venues that appear in the accepted files."""
    data = Dataset(spark, data_dir)
    return dimensions.venues(
        flatten.matches(_load_accepted_documents(data)), data.venues
    )


def ingest_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season label in the accepted files, with its year and match count."""
    return dimensions.seasons(
        flatten.matches(_load_accepted_documents(Dataset(spark, data_dir)))
    )
