"""Cricket scoring rules shared by the batch and streaming jobs.

The expressions assume the standard column names of the deliveries and matches tables.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dismissal kinds credited to the bowler.
BOWLER_WICKET_KINDS = (
    "caught",
    "bowled",
    "lbw",
    "stumped",
    "caught and bowled",
    "hit wicket",
)
# Dismissal kinds after which the batter is still not out.
NOT_OUT_KINDS = ("retired hurt", "retired not out")
# Dismissal kinds that credit the named fielder with a catch.
CATCH_KINDS = ("caught", "caught and bowled")
# Sentinel match date for documents without dates. It sorts before every real date.
UNKNOWN_DATE = "0000-00-00"

BALLS_PER_OVER = 6
MIDDLE_OVERS_START = 6
DEATH_OVERS_START = 15

INNINGS_KEY = ("match_id", "innings_no")
BALL_KEY = (*INNINGS_KEY, "delivery_seq")


def exclude_super_overs(df: DataFrame) -> DataFrame:
    """Filter out super overs. These tie-breakers are stored but excluded from all statistics."""
    return df.where("NOT is_super_over")


def is_legal_ball(
    wides: Column | str = "extra_wides", noballs: Column | str = "extra_noballs"
) -> Column:
    """True if the ball counts towards the over, meaning it is neither a wide nor a no-ball."""
    return F.greatest(wides, noballs, F.lit(0)) == 0


def is_faced() -> Column:
    """True if the ball counts as faced by the batter. No-balls count; wides do not."""
    return F.expr("extra_wides <= 0")


def is_dot_ball() -> Column:
    """True for a legal ball with no runs of any kind, so a bye is not a dot ball."""
    return is_legal_ball() & F.expr("runs_total = 0")


def is_four() -> Column:
    """True for exactly four runs off the bat, whether a boundary or all run."""
    return F.expr("runs_batter = 4")


def is_six() -> Column:
    """True for exactly six runs off the bat."""
    return F.expr("runs_batter = 6")


def bowler_runs() -> Column:
    """Return the runs conceded by the bowler, excluding byes, leg byes and penalties."""
    return F.expr("runs_batter + extra_wides + extra_noballs")


def phase() -> Column:
    """Return the innings phase of the over: early, middle or late."""
    return F.expr(
        f"CASE WHEN over_no < {MIDDLE_OVERS_START} THEN 'early' "
        f"WHEN over_no < {DEATH_OVERS_START} THEN 'middle' ELSE 'late' END"
    )


def credits_bowler(kind: Column) -> Column:
    """True if the dismissal kind is credited to the bowler; false for a null kind."""
    return F.coalesce(kind.isin(*BOWLER_WICKET_KINDS), F.lit(False))


def is_out() -> Column:
    """True if the dismissal counts as out for the batter."""
    return ~F.col("kind").isin(*NOT_OUT_KINDS)


def is_catch() -> Column:
    """True if the dismissal is a catch."""
    return F.col("kind").isin(*CATCH_KINDS)


def is_stumping() -> Column:
    """True if the dismissal is a stumping."""
    return F.expr("kind = 'stumped'")


def is_runout() -> Column:
    """True if the dismissal is a run-out."""
    return F.expr("kind = 'run out'")


def victor() -> Column:
    """Return the team that won, outright or by tie-breaker, or null if there is no winner."""
    return F.expr("coalesce(winner, eliminator_winner)")


def is_no_result() -> Column:
    """True if the match was abandoned. Null-safe, since ``result_type`` is usually null."""
    return F.expr("result_type <=> 'no result'")


def has_known_date() -> Column:
    """True if the match has a known date and can therefore be ordered chronologically."""
    return F.expr(f"match_date != '{UNKNOWN_DATE}'")
