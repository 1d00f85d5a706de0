"""Read a data folder with one ``<name>.parquet`` per stored table, policy or other input."""

from pyspark.sql import DataFrame, SparkSession

from creaseline.runtime.filesystem import Folder
from creaseline.sources import schemas
from creaseline.sources.match_files import scan_match_files
from creaseline.sources.policies import Policies

# Maps each base table written by previous loads to the name it is stored under.
STORED_TABLE_NAMES = {
    "matches": "stored_matches",
    "innings": "stored_innings",
    "deliveries": "stored_deliveries",
    "dismissals": "stored_dismissals",
    "fielding_events": "stored_fielding",
    "appearances": "stored_appearances",
    "players": "stored_players",
}


def _table(stored_name: str, schema: str) -> property:
    def read_table(dataset: "Dataset") -> DataFrame:
        return dataset.spark.read.schema(schema).parquet(
            f"{dataset.folder}/{stored_name}.parquet"
        )

    return property(read_table, doc=f"The rows of ``{stored_name}.parquet``.")


class Dataset:
    """Loads tables lazily, so the folder only needs to contain those that a job reads."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    matches = _table("stored_matches", schemas.MATCHES)
    innings = _table("stored_innings", schemas.INNINGS)
    deliveries = _table("stored_deliveries", schemas.DELIVERIES)
    dismissals = _table("stored_dismissals", schemas.DISMISSALS)
    fielding_events = _table("stored_fielding", schemas.FIELDING_EVENTS)
    appearances = _table("stored_appearances", schemas.APPEARANCES)
    players = _table("stored_players", schemas.PLAYERS)
    teams = _table("team_policy", schemas.TEAM_POLICY)
    venues = _table("venue_policy", schemas.VENUE_POLICY)
    ball_feed = _table("ball_feed", schemas.BALL_FEED)
    record_claims = _table("record_claims", schemas.RECORD_CLAIMS)

    @property
    def match_files_path(self) -> str:
        """The path of the ``match_files`` JSON folder if it exists, else of the packed table."""
        json_folder = Folder(self.spark, f"{self.folder}/match_files")
        return (
            json_folder.path if json_folder.exists() else f"{json_folder.path}.parquet"
        )

    @property
    def match_files(self) -> DataFrame:
        """The incoming match files, one row per file."""
        return scan_match_files(self.spark, self.match_files_path)

    @property
    def policies(self) -> Policies:
        """The team and venue identity policies."""
        return Policies(self.teams, self.venues)

    def base_tables(self) -> dict[str, DataFrame]:
        """Return the stored tables by base name, plus the policies as ``teams`` and ``venues``."""
        return {
            name: getattr(self, name)
            for name in (*STORED_TABLE_NAMES, "teams", "venues")
        }

    def stored_tables(self) -> dict[str, DataFrame]:
        """Return the seven stored tables, keyed by file name."""
        return {
            stored_name: getattr(self, name)
            for name, stored_name in STORED_TABLE_NAMES.items()
        }
