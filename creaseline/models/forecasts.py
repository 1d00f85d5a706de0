"""In-play forecasts: chase win probability and projected first-innings total."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.functions import rules
from creaseline.functions.rules import BALL_KEY, BALLS_PER_OVER
from creaseline.models import training
from creaseline.operators.scorecards import innings_progress

OVERS_PER_INNINGS = 20
WICKETS_PER_INNINGS = 10
HALFWAY_OVER = 10

# The standard deviation of the remaining runs scales with the square root of the balls left, so
# the gap between required and expected runs is normalised by that factor.
_CHASE_FEATURES = (
    "greatest(runs_needed, 0) / sqrt(balls_left + 6)",
    "sqrt(balls_left)",
    "sqrt(balls_left * wickets_left)",
    "ln(greatest(runs_needed, 0) + 6)",
    "ln(balls_left + 6)",
    "ln(wickets_left + 1)",
    "ln((greatest(runs_needed, 0) + 1) / (balls_left + 1))",
    "int(runs_needed <= 0)",
    "int(runs_needed > 0 AND least(balls_left, wickets_left) = 0)",
)

_TOTAL_FEATURES = ("halfway_runs", "outs", "outs * outs", "boundaries", "dots")


def _filter_regular_innings(df: DataFrame, innings_no: int) -> DataFrame:
    return rules.exclude_super_overs(df).where(f"innings_no = {innings_no}")


def _get_fallen_wickets(dismissals: DataFrame, innings_no: int) -> DataFrame:
    """Return the deduplicated wickets for the given innings, excluding retirements."""
    wickets = _filter_regular_innings(dismissals, innings_no).where(rules.is_out())
    return wickets.select(*BALL_KEY, "over_no", "player_out_id").distinct()


def chase_win_probability(
    deliveries: DataFrame,
    dismissals: DataFrame,
    innings: DataFrame,
    matches: DataFrame,
    learn_before: str = training.TRAIN_CUTOFF_DATE,
) -> DataFrame:
    """Predict the chasing team's win probability after each over.

    Scores matches on or after ``learn_before`` that had a winner. Features are derived only from
    the runs needed, balls left and wickets left at the end of the over.
    """
    chases = (
        _filter_regular_innings(innings, 2)
        .join(matches, "match_id")
        .where("winner IS NOT NULL AND target_runs IS NOT NULL")
        .selectExpr(
            "match_id",
            "match_date",
            "target_runs",
            f"if(target_overs BETWEEN 0.1 AND 1000, target_overs, {OVERS_PER_INNINGS}) AS overs",
            "winner = batting_team AS chase_won",
        )
    )
    # A target of 17.3 overs is 17 overs and 3 balls.
    balls_allowed = f"floor(overs) * {BALLS_PER_OVER} + round(overs % 1 * 10)"
    chase_states = (
        innings_progress(
            _filter_regular_innings(deliveries, 2), _get_fallen_wickets(dismissals, 2)
        )
        .join(chases, "match_id")
        .selectExpr(
            "match_id",
            "match_date",
            "over_no",
            "chase_won",
            "target_runs - score AS runs_needed",
            f"greatest({balls_allowed} - balls_bowled, 0) AS balls_left",
            f"greatest({WICKETS_PER_INNINGS} - wickets_down, 0) AS wickets_left",
        )
    )
    split = training.split_by_date(
        chase_states, "chase_won", _CHASE_FEATURES, learn_before
    )
    return training.predict_probability(
        split, "win_probability", untrained=F.lit(0.5)
    ).select("match_id", "over_no", "runs_needed", "chase_won", "win_probability")


def projected_total(
    deliveries: DataFrame,
    dismissals: DataFrame,
    innings: DataFrame,
    matches: DataFrame,
    learn_before: str = training.TRAIN_CUTOFF_DATE,
) -> DataFrame:
    """Predict the total of each completed first innings from its first ten overs.

    Scores matches on or after ``learn_before``.
    """
    completed_innings = (
        _filter_regular_innings(innings, 1)
        .where(
            f"legal_balls >= {OVERS_PER_INNINGS * BALLS_PER_OVER} OR wickets >= {WICKETS_PER_INNINGS}"
        )
        .select("match_id", "total_runs")
    )
    is_first_half = F.col("over_no") < HALFWAY_OVER
    outs = (
        _get_fallen_wickets(dismissals, 1)
        .where(is_first_half)
        .groupBy("match_id")
        .agg(F.count("*").alias("outs"))
    )
    halfway_stats = (
        _filter_regular_innings(deliveries, 1)
        .groupBy("match_id")
        .agg(
            F.sum(F.when(is_first_half, F.col("runs_total"))).alias("halfway_runs"),
            F.count_if(is_first_half & (rules.is_four() | rules.is_six())).alias(
                "boundaries"
            ),
            F.count_if(is_first_half & rules.is_dot_ball()).alias("dots"),
            F.bool_or(~is_first_half).alias("went_on"),
        )
        .where("went_on AND halfway_runs IS NOT NULL")
        .join(completed_innings, "match_id")
        .join(matches.select("match_id", "match_date"), "match_id")
        .join(outs, "match_id", "left")
        .fillna(0, ["outs"])
    )
    split = training.split_by_date(
        halfway_stats, "total_runs", _TOTAL_FEATURES, learn_before
    )
    fallback_total = F.expr("2D * halfway_runs")
    return training.predict_value(
        split, "projected_runs", untrained=fallback_total
    ).select("match_id", "halfway_runs", "total_runs", "projected_runs")
