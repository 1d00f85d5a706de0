"""Identity policies: lookup tables that map name variants to canonical franchises and venues."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from creaseline.sources import schemas


@dataclass(frozen=True)
class Policies:
    """A league's team and venue policies. They are input data, so any league can supply its own."""

    teams: DataFrame
    venues: DataFrame

    def as_tables(self) -> dict[str, DataFrame]:
        """Return the policies by table name, also aliased as the team and venue dimensions."""
        policy_tables = {"team_policy": self.teams, "venue_policy": self.venues}
        return policy_tables | {"teams": self.teams, "venues": self.venues}


def _read_policy(spark: SparkSession, path: str, schema: str) -> DataFrame:
    reader = spark.read.schema(schema)
    if path.endswith(".json"):
        return reader.json(path, multiLine=True, mode="FAILFAST")
    return reader.parquet(path)


def read_policies(spark: SparkSession, teams_path: str, venues_path: str) -> Policies:
    """Read both policies, each from Parquet or a manually maintained ``.json`` array of objects."""
    return Policies(
        teams=_read_policy(spark, teams_path, schemas.TEAM_POLICY),
        venues=_read_policy(spark, venues_path, schemas.VENUE_POLICY),
    )
