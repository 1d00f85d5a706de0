"""Builders for small test match documents and tables. All names and matches are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creaseline.operators import screening
from creaseline.plans.intake import Intake, take_in
from creaseline.sources import schemas
from creaseline.sources.policies import Policies

NOON = datetime(2019, 12, 20, 12, tzinfo=UTC)

TEAMS = [
    {
        "franchise_id": "owl",
        "franchise_name": "Owls",
        "name_variants": ["Owls", "Old Owls"],
    },
    {"franchise_id": "yak", "franchise_name": "Yaks", "name_variants": ["Yaks"]},
    {
        "franchise_id": "eel",
        "franchise_name": "Electric Eels",
        "name_variants": ["Eels"],
    },
]
VENUES = [
    {
        "venue_id": "dell",
        "venue_name": "The Dell",
        "city": "Ay",
        "name_variants": ["Dell", "Del"],
    },
    {
        "venue_id": "moor",
        "venue_name": "The Moor",
        "city": "Bee",
        "name_variants": ["Moor"],
    },
]

_INNINGS_DEFAULTS = {"match_id": "1", "innings_no": 1, "is_super_over": False}
_TEAM_DEFAULTS = {"batting_team": "owl", "bowling_team": "yak"}
_ZERO_RUNS = dict.fromkeys(
    ["runs_batter", "runs_extras", "runs_total"]
    + [f"extra_{kind}" for kind in ("wides", "noballs", "byes", "legbyes", "penalty")],
    0,
)

# Each table's schema and default column values, which tests can override per row.
TABLES = {
    "match_files": (schemas.MATCH_FILES, {"modified_at": NOON}),
    "team_policy": (schemas.TEAM_POLICY, {}),
    "venue_policy": (schemas.VENUE_POLICY, {}),
    "stored_matches": (
        schemas.MATCHES,
        {
            "match_id": "1",
            "season": "2019",
            "match_date": "2019-04-01",
            "venue_id": "dell",
        }
        | {"team1": "owl", "team2": "yak", "team1_name": "Owls", "team2_name": "Yaks"},
    ),
    "stored_innings": (
        schemas.INNINGS,
        _INNINGS_DEFAULTS
        | _TEAM_DEFAULTS
        | {"total_runs": 0, "wickets": 0, "legal_balls": 0},
    ),
    "stored_deliveries": (
        schemas.DELIVERIES,
        {
            "delivery_seq": 1,
            "over_no": 0,
            "ball_in_over": 1,
            **_INNINGS_DEFAULTS,
            **_TEAM_DEFAULTS,
            **_ZERO_RUNS,
        }
        | {"batter_id": "ana", "bowler_id": "zed", "non_striker_id": "bo"},
    ),
    "stored_dismissals": (
        schemas.DISMISSALS,
        {"over_no": 0, "delivery_seq": 1, **_INNINGS_DEFAULTS, **_TEAM_DEFAULTS}
        | {"player_out_id": "ana", "kind": "bowled", "bowler_id": "zed"},
    ),
    "stored_fielding": (
        schemas.FIELDING_EVENTS,
        _INNINGS_DEFAULTS
        | {"fielder_id": "yan", "fielding_team": "yak", "kind": "caught"},
    ),
    "stored_appearances": (
        schemas.APPEARANCES,
        {"match_id": "1", "team": "owl", "season": "2019"},
    ),
    "stored_players": (schemas.PLAYERS, {"display_name": "Someone", "aliases": []}),
    "ball_feed": (
        schemas.BALL_FEED,
        {"match_id": "1", "innings_no": 1, "delivery_seq": 1, "received_at": NOON},
    ),
    "record_claims": (schemas.RECORD_CLAIMS, {}),
}


def ball(
    runs=0, *wickets, batter="Ana", bowler="Zed", non_striker="Bo", **extras
) -> dict:
    """Build a delivery with ``runs`` off the bat and extras such as ``wides=1``."""
    extra_runs = sum(extras.values())
    return {
        "batter": batter,
        "bowler": bowler,
        "non_striker": non_striker,
        "runs": {"batter": runs, "extras": extra_runs, "total": runs + extra_runs},
        **({"extras": extras} if extras else {}),
        **({"wickets": list(wickets)} if wickets else {}),
    }


def wicket(kind: str, *fielders: str, out: str = "Ana") -> dict:
    return {
        "kind": kind,
        "player_out": out,
        "fielders": [{"name": name} for name in fielders],
    }


def turn(*overs: list, team: str = "Owls", **fields) -> dict:
    """Build an innings from one list of deliveries per over."""
    numbered_overs = [
        {"over": over_no, "deliveries": over} for over_no, over in enumerate(overs)
    ]
    return {"team": team, "overs": numbered_overs, **fields}


def match_document(*innings: dict, **info) -> dict:
    default_info = {
        "teams": ["Owls", "Yaks"],
        "venue": "Dell",
        "season": 2019,
        "dates": ["2019-04-01"],
        "registry": {
            "people": {"Ana": "ana", "Bo": "bo", "Zed": "zed", "Umpire": "ump"}
        },
    }
    return {
        "meta": {"revision": 1},
        "info": default_info | info,
        "innings": list(innings),
    }


def file_rows(bodies: Mapping[str, dict | str]) -> list[dict]:
    """Build ``match_files`` rows with modification times one day apart."""
    return [
        {
            "file_name": name,
            "modified_at": NOON + timedelta(days=day),
            "body": body if isinstance(body, str) else json.dumps(body, indent=1),
        }
        for day, (name, body) in enumerate(bodies.items())
    ]


def write_match_files(folder: Path, bodies: Mapping[str, dict | str]) -> str:
    """Write match files to disk and return the folder path."""
    folder.mkdir(exist_ok=True)
    for row in file_rows(bodies):
        (folder / row["file_name"]).write_text(row["body"], encoding="utf-8")
    return str(folder)


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    schema, defaults = TABLES[name]
    rows_with_defaults = [defaults | row for row in rows]
    return pa.Table.from_pylist(
        rows_with_defaults, to_arrow_schema(StructType.fromDDL(schema))
    )


def write_data_folder(folder: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write every table to the folder as Parquet. Omitted tables are written empty."""
    for name in TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples, or as scalars if there is only one column."""
    selected_df = df.select(*columns) if columns else df
    rows = sorted(
        selected_df.collect(), key=lambda row: [(value is None, value) for value in row]
    )
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


class DataFrameFactory:
    """Creates test DataFrames from builder rows."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.policies = Policies(
            self("team_policy", *TEAMS), self("venue_policy", *VENUES)
        )

    def __call__(self, table: str, *rows: dict) -> DataFrame:
        name = table if table in TABLES else f"stored_{table}"
        return self.spark.createDataFrame(arrow_table(name, rows))

    def deliveries(self, *rows: dict) -> DataFrame:
        """Build deliveries, defaulting to sequential numbering and a total equal to the batter's runs."""
        rows_with_defaults = [
            {"delivery_seq": seq, "runs_total": row.get("runs_batter", 0)} | row
            for seq, row in enumerate(rows, start=1)
        ]
        return self("deliveries", *rows_with_defaults)

    def players(self, *ids: str) -> DataFrame:
        return self(
            "players", *({"player_id": i, "display_name": i.title()} for i in ids)
        )

    def files(self, bodies: Mapping[str, dict | str]) -> DataFrame:
        return self("match_files", *file_rows(bodies))

    def intake(self, bodies: Mapping[str, dict | str]) -> Intake:
        return take_in(self.files(bodies), self.policies)

    def documents(self, *documents: dict) -> DataFrame:
        """Assign match ids '1', '2', ... and return the documents that pass validation."""
        bodies = {
            f"{number}.json": body for number, body in enumerate(documents, start=1)
        }
        return screening.accepted(
            screening.screen_files(self.files(bodies), self.policies)
        )
