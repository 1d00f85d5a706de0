"""Resolve team and venue names to stable ids using the identity policies.

Names must match exactly. A policy row lists all former names, so a rebranded team keeps its id.
There is no fuzzy matching, so different clubs from the same city are never merged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.errors import UnknownIdentityError
from creaseline.runtime.sizing import is_small
from creaseline.sources.policies import Policies

MAX_SPELLINGS_IN_ERROR = 20


def build_spelling_lookup(policy: DataFrame) -> DataFrame:
    """Map each spelling listed by exactly one policy row to that row, as the ``entry`` struct."""
    attribute_columns = [name for name in policy.columns if name != "name_variants"]
    return (
        policy.select(
            F.expr("explode(array_distinct(name_variants)) AS spelling"),
            F.struct(*attribute_columns).alias("entry"),
        )
        .groupBy("spelling")
        .agg(F.expr("any_value(entry) AS entry"), F.expr("count(*) AS claims"))
        .where("claims = 1")
    )


def with_policy_entry(
    df: DataFrame, name_col: Column, policy: DataFrame, output_col: str
) -> DataFrame:
    """Add the policy row matching ``name_col`` as a struct, or null if unmatched or ambiguous.

    The lookup has at most one row per spelling, so an invalid policy can't cause join fan-out.
    A small policy, the usual case, is broadcast to avoid shuffling large documents on a skewed key.
    """
    lookup = build_spelling_lookup(policy)
    lookup = F.broadcast(lookup) if is_small(policy) else lookup
    return df.join(lookup, name_col == F.col("spelling"), "left").selectExpr(
        "* EXCEPT (spelling, entry, claims)", f"entry AS {output_col}"
    )


def resolve_teams(documents: DataFrame, team_policy: DataFrame) -> DataFrame:
    """Return both teams of each match with their franchise, which is null for unresolved names."""
    raw_teams = documents.selectExpr(
        "match_id", "posexplode(info.teams) AS (index, raw_name)"
    )
    return with_policy_entry(
        raw_teams, F.col("raw_name"), team_policy, "team"
    ).selectExpr(
        "match_id",
        "index + 1L AS side",
        "raw_name",
        "team.franchise_id",
        "team.franchise_name",
    )


def resolve_venues(documents: DataFrame, venue_policy: DataFrame) -> DataFrame:
    """Return each match's canonical venue. The city comes from the policy, never the document."""
    raw_venues = documents.selectExpr("match_id", "info.venue AS raw_name")
    return with_policy_entry(
        raw_venues, F.col("raw_name"), venue_policy, "venue"
    ).selectExpr(
        "match_id", "raw_name", "venue.venue_id", "venue.venue_name", "venue.city"
    )


def find_unknown_identities(
    documents: DataFrame, policies: Policies, strict: bool = False
) -> DataFrame:
    """Return unresolved team and venue names, each with its file count and first match id.

    With ``strict``, any unresolved name raises ``UnknownIdentityError``, listing the most frequent.
    """
    name_usage = (
        documents.selectExpr(
            "match_id",
            """inline(array_distinct(array(
                ('team' AS entity, get(info.teams, 0) AS raw_name),
                ('team' AS entity, get(info.teams, 1) AS raw_name),
                ('venue' AS entity, info.venue AS raw_name))))""",
        )
        .groupBy("entity", "raw_name")
        .agg(F.count("*").alias("n"), F.min("match_id").alias("first_match"))
    )
    known_teams, known_venues = (
        build_spelling_lookup(policy).selectExpr(
            f"'{entity}' AS entity", "spelling AS raw_name"
        )
        for entity, policy in (("team", policies.teams), ("venue", policies.venues))
    )
    unknown = name_usage.join(
        known_teams.unionByName(known_venues), ["entity", "raw_name"], "left_anti"
    )
    if strict:
        most_frequent = unknown.orderBy(F.desc("n"), "entity", "raw_name").take(
            MAX_SPELLINGS_IN_ERROR
        )
        if most_frequent:
            formatted_names = "; ".join(
                f"{row.entity} {row.raw_name!r}" for row in most_frequent
            )
            raise UnknownIdentityError(
                f"Add these spellings to the policies: {formatted_names}"
            )
    return unknown
