"""Flatten accepted documents into the match table and the five fact tables.

No shuffles are needed: sequence numbers come from array positions, and names are resolved to IDs
while the match's registry is still on the row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions import rules
from creaseline.functions.labels import player_id

MATCH_DATE = f"coalesce(get(info.dates, 0), '{rules.UNKNOWN_DATE}')"

ROLES = ("batter", "bowler", "non_striker")
EXTRAS = ("wides", "noballs", "byes", "legbyes", "penalty")
_INNINGS_COLUMNS = (
    "match_id",
    "innings_no",
    "is_super_over",
    "batting_team",
    "bowling_team",
)


def _franchise_id_sql(team_name: str) -> str:
    """Return SQL mapping a team name to its franchise ID, or null if it is not in the match."""
    return f"get(array(team1, team2), int(array_position(info.teams, {team_name})) - 1)"


def matches(documents: DataFrame) -> DataFrame:
    """Return one row per match with its teams, venue, toss, outcome and player of the match."""
    player_of_match_sql = player_id(
        "get(info.player_of_match, 0)", "info.registry.people"
    )
    return documents.selectExpr(
        "match_id",
        "info.season",
        "season_year",
        f"{MATCH_DATE} AS match_date",
        "venue.venue_id",
        "venue.city",
        "team1",
        "team2",
        "get(info.teams, 0) AS team1_name",
        "get(info.teams, 1) AS team2_name",
        f"{_franchise_id_sql('info.toss.winner')} AS toss_winner",
        "info.toss.decision AS toss_decision",
        f"{_franchise_id_sql('info.outcome.winner')} AS winner",
        "info.outcome.winner AS winner_name",
        "info.outcome.result AS result_type",
        "info.outcome.method AS result_method",
        "info.outcome.eliminator IS NOT NULL AS is_eliminator",
        f"{_franchise_id_sql('info.outcome.eliminator')} AS eliminator_winner",
        "info.outcome.by.runs AS win_by_runs",
        "info.outcome.by.wickets AS win_by_wickets",
        f"{player_of_match_sql} AS player_of_match",
        "info.event.name AS event_name",
        "info.event.match_number",
        "info.event.stage",
        "info.gender",
    )


def appearances(documents: DataFrame) -> DataFrame:
    """Return one row per squad entry, whether or not the player batted or bowled."""
    return (
        documents.selectExpr("*", "explode(info.players) AS (team_name, squad)")
        .selectExpr(
            "match_id",
            f"{_franchise_id_sql('team_name')} AS team",
            "info.season",
            "season_year",
            "info.registry.people AS registry",
            "squad",
        )
        .selectExpr("*", "explode(squad) AS name")
        .withColumn("player_id", F.expr(player_id("name")))
        .select("match_id", "player_id", "team", "season", "season_year")
    )


def _build_innings_summary(unpacked: Column) -> Column:
    entry = unpacked["entry"]
    balls = unpacked["balls"]
    over_nos = unpacked["over_nos"]

    def is_legal(extras: Column) -> Column:
        return rules.is_legal_ball(extras["wides"], extras["noballs"])

    def build_wicket_struct(index: Column) -> Column:
        return F.struct(
            (index + 1).cast("bigint").alias("delivery_seq"),
            F.get(over_nos, index).alias("over_no"),
            *(F.get(balls, index)[name].alias(name) for name in ("bowler", "wickets")),
        )

    wicket_indices = F.transform(
        balls["wickets"], lambda wickets, index: F.when(wickets.isNotNull(), index)
    )
    return F.struct(
        *(
            entry[name].alias(name)
            for name in ("team", "super_over", "target", "powerplays")
        ),
        F.array_remove(balls["runs"]["total"], 0).alias("scores"),
        F.size(F.filter(balls["extras"], is_legal)).cast("bigint").alias("legal_balls"),
        F.transform(F.array_compact(wicket_indices), build_wicket_struct).alias(
            "falls"
        ),
    )


def with_summaries(documents: DataFrame) -> DataFrame:
    """Add the ``summaries`` column if missing: per-innings data without the full delivery list.

    Storing it with the documents lets the smaller tables be built without flattening every
    delivery again.
    """
    if "summaries" in documents.columns:
        return documents
    unpacked = """transform(innings, entry -> named_struct(
        'entry', entry,
        'balls', coalesce(flatten(entry.overs.deliveries), array()),
        'over_nos', flatten(transform(entry.overs, o -> array_repeat(o.over, size(o.deliveries))))
    ))"""
    return documents.withColumn(
        "summaries", F.transform(F.expr(unpacked), _build_innings_summary)
    )


def explode_innings(documents: DataFrame, array_col: str = "innings") -> DataFrame:
    """Explode ``array_col`` into one row per innings with its teams, target and powerplay.

    The array element is kept as ``item``. Any non-null ``super_over`` value, even false, marks a
    super over. The powerplay is the first mandatory one, falling back to the first listed; its
    bounds use over.ball notation and are copied unchanged.
    """
    return (
        documents.selectExpr("*", f"posexplode_outer({array_col}) AS (index, entry)")
        .where("index IS NOT NULL")
        .selectExpr(
            "*",
            """coalesce(
                get(filter(entry.powerplays, p -> p.type = 'mandatory'), 0),
                get(entry.powerplays, 0)) AS powerplay""",
        )
        .selectExpr(
            "match_id",
            "index + 1L AS innings_no",
            "entry.super_over IS NOT NULL AS is_super_over",
            "if(entry.team = get(info.teams, 0), team1, team2) AS batting_team",
            "if(entry.team = get(info.teams, 0), team2, team1) AS bowling_team",
            "entry.team AS batting_team_name",
            "entry.target.runs AS target_runs",
            "entry.target.overs AS target_overs",
            "powerplay.from AS powerplay_from",
            "powerplay.to AS powerplay_to",
            "entry AS item",
            "info.registry.people AS registry",
        )
    )


def innings(documents: DataFrame) -> DataFrame:
    """Return one row per innings with its totals, which are 0 if no ball was bowled."""
    return explode_innings(with_summaries(documents), "summaries").selectExpr(
        *_INNINGS_COLUMNS,
        "batting_team_name",
        "aggregate(item.scores, 0L, (so_far, runs) -> so_far + runs) AS total_runs",
        "bigint(size(flatten(item.falls.wickets))) AS wickets",
        "item.legal_balls",
        "target_runs",
        "target_overs",
        "powerplay_from",
        "powerplay_to",
    )


def _player_id_in_over_sql(role: str) -> str:
    """Return SQL for the ID of the player in ``role``, reusing IDs from the over's first ball.

    Players rarely change within an over, so the registry lookup is only a fallback.
    """
    lookup_order = sorted(ROLES, key=lambda other: other != role)
    when_clauses = " ".join(
        f"WHEN opening.{other} THEN opening_{other}" for other in lookup_order
    )
    return f"CASE ball.{role} {when_clauses} ELSE {player_id(f'ball.{role}')} END"


def balls(documents: DataFrame) -> DataFrame:
    """Return one row per raw delivery with a sequence number, leaving wicket entries nested."""
    return (
        explode_innings(documents)
        .selectExpr(*_INNINGS_COLUMNS, "registry", "item.overs")
        .selectExpr(
            "*",
            """aggregate(overs, array(0L), (starts, o) ->
                array_append(starts, element_at(starts, -1) + size(o.deliveries))) AS starts""",
        )
        .selectExpr("*", "posexplode(overs) AS (over_index, entry)")
        .selectExpr("*", "get(entry.deliveries, 0) AS opening")
        .selectExpr(
            "*",
            *(f"{player_id(f'opening.{role}')} AS opening_{role}" for role in ROLES),
        )
        .selectExpr("*", "posexplode(entry.deliveries) AS (ball_index, ball)")
        .selectExpr(
            *_INNINGS_COLUMNS,
            "starts[over_index] + ball_index + 1 AS delivery_seq",
            "entry.over AS over_no",
            "ball_index + 1L AS ball_in_over",
            *(f"{_player_id_in_over_sql(role)} AS {role}_id" for role in ROLES),
            *(
                f"ball.runs.{field} AS runs_{field}"
                for field in ("batter", "extras", "total")
            ),
            *(f"coalesce(ball.extras.{kind}, 0) AS extra_{kind}" for kind in EXTRAS),
            "ball.wickets",
            "registry",
        )
    )


def deliveries(documents: DataFrame) -> DataFrame:
    """Return one row per delivery with columns derived from the scoring rules.

    The wicket columns describe only the first wicket entry; ``dismissals`` has all of them.
    """
    first_wicket_kind = F.expr("get(wickets, 0).kind")
    derived_cols = {
        "is_wide": F.expr("extra_wides > 0"),
        "is_noball": F.expr("extra_noballs > 0"),
        "is_legal_ball": rules.is_legal_ball(),
        "balls_faced": rules.is_faced().cast("bigint"),
        "bowler_runs": rules.bowler_runs(),
        "is_four": rules.is_four(),
        "is_six": rules.is_six(),
        "is_wicket": F.isnotnull(first_wicket_kind),
        "wicket_kind": first_wicket_kind,
        "is_bowler_wicket": rules.credits_bowler(first_wicket_kind),
    }
    return balls(documents).withColumns(derived_cols).drop("wickets", "registry")


def _explode_wickets(documents: DataFrame) -> DataFrame:
    return (
        explode_innings(with_summaries(documents), "summaries")
        .selectExpr(*_INNINGS_COLUMNS, "registry", "inline(item.falls)")
        .selectExpr("*", f"{player_id('bowler')} AS bowler_id", "inline(wickets)")
    )


def dismissals(documents: DataFrame) -> DataFrame:
    """Return one row per wicket entry, including retirements.

    ``bowler_id`` is null unless the bowler is credited with the wicket.
    """
    return (
        _explode_wickets(documents)
        .withColumn("bowler_credited", rules.credits_bowler(F.col("kind")))
        .selectExpr(
            "match_id",
            "innings_no",
            "is_super_over",
            "over_no",
            "delivery_seq",
            f"if(player_out = '', NULL, {player_id('player_out')}) AS player_out_id",
            "kind",
            "if(bowler_credited, bowler_id, NULL) AS bowler_id",
            "bowler_credited",
            "batting_team",
            "bowling_team",
        )
    )


def fielding_events(documents: DataFrame) -> DataFrame:
    """Return one row per named fielder in a wicket entry. Identical rows are separate events."""
    return (
        _explode_wickets(documents)
        .selectExpr("*", "explode(fielders.name) AS fielder")
        .where("fielder != ''")
        .select(
            "match_id",
            "innings_no",
            "is_super_over",
            F.expr(player_id("fielder")).alias("fielder_id"),
            F.col("bowling_team").alias("fielding_team"),
            "kind",
            rules.is_catch().alias("is_catch"),
            rules.is_stumping().alias("is_stumping"),
            rules.is_runout().alias("is_runout"),
        )
    )
