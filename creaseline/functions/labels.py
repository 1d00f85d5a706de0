"""Expressions for season labels, player ids and score formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FALLBACK_PREFIX = "x_"


def season_year(season: Column | str = "season") -> Column:
    """Parse the end year from a season label, returning null if the label is invalid.

    '2005' gives 2005, '2006/2007' gives 2007 and '2003/04' gives 2004. A two-digit suffix always
    uses the century of the start year, so '1999/00' gives 1900. Different labels can map to the
    same year, so group by the label.
    """
    return (
        F.when(
            F.rlike(season, F.lit(r"\A\d{4}(/\d{4})?\z")), F.substring(season, -4, 4)
        )
        .when(
            F.rlike(season, F.lit(r"\A\d{4}/\d{2}\z")),
            F.concat(F.substring(season, 1, 2), F.substring(season, -2, 2)),
        )
        .cast("bigint")
    )


def fallback_id(name: str) -> str:
    """Return SQL for a stable id for a name not in the registry: 'A. B Cee' gives 'x_A_B_Cee'."""
    return f"concat('{FALLBACK_PREFIX}', translate({name}, ' .', '_'))"


def player_id(name: str, registry: str = "registry") -> str:
    """Return SQL for a name's id in the match registry, or its fallback id. Null gives null."""
    return f"coalesce({registry}[{name}], {fallback_id(name)})"


def format_bowling_figures(wickets: str, runs: str) -> Column:
    """Format bowling figures as wickets/runs, such as '5/21'."""
    return F.concat_ws("/", wickets, runs)


def format_batting_score(runs: str, is_out: str) -> Column:
    """Format a batting score as '88', or '88*' if not out."""
    return F.concat_ws("", runs, F.when(~F.col(is_out), "*"))
