"""Suggest policy entries for unknown team and venue names. Policies are never modified."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creaseline.functions.labels import player_id
from creaseline.operators.identity import find_unknown_identities, with_policy_entry
from creaseline.runtime.scratch import materialize
from creaseline.sources.policies import Policies

# Minimum score, and minimum lead over the runner-up, to classify a spelling as 'known'.
KNOWN_SCORE_THRESHOLD = 0.75
MIN_SCORE_MARGIN = 0.15
# Spellings that score below this are classified as 'new'.
REVIEW_SCORE_THRESHOLD = 0.5

_UNKNOWN_SPELLING_KEY = ["entity", "raw_name"]


def _trigrams_sql(name_col: str) -> str:
    """Return SQL for the distinct trigrams of a name, ignoring case, punctuation and word order."""
    words_expr = (
        rf"regexp_extract_all(lower({name_col}), r'[\p{{L}}\p{{M}}\p{{N}}]+', 0)"
    )
    return f"""array_distinct(flatten(transform({words_expr}, word ->
        transform(sequence(1, len(word)), at -> substring(concat(' ', word, ' '), at, 3)))))"""


def _entries(policies: Policies) -> DataFrame:
    teams = policies.teams.selectExpr(
        "'team'", "franchise_id", "franchise_name", "name_variants"
    )
    venues = policies.venues.selectExpr(
        "'venue'", "venue_id", "venue_name", "name_variants"
    )
    return teams.union(venues).toDF(
        "entity", "suggested_id", "suggested_name", "name_variants"
    )


def _score_spelling_similarity(
    unknown_names: DataFrame, entries: DataFrame
) -> DataFrame:
    """Compute the weighted Dice similarity between unknown and known spellings.

    Trigrams shared by many entries are down-weighted, so 'Cricket Ground' contributes little.
    Spellings are joined on trigram, so the size of the policy bounds the fan-out per unknown name.
    """
    known_trigrams = entries.selectExpr(
        "entity",
        "suggested_id",
        "explode(array_union(name_variants, array(suggested_name))) AS spelling",
    ).selectExpr("*", f"explode({_trigrams_sql('spelling')}) AS trigram")
    weights = known_trigrams.groupBy("entity", "trigram").agg(
        F.expr("1 / sqrt(count(DISTINCT suggested_id)) AS weight")
    )
    known_trigrams = known_trigrams.join(weights, ["entity", "trigram"]).select(
        *known_trigrams.columns,
        F.expr(
            "sum(weight) OVER (PARTITION BY entity, suggested_id, spelling) AS known_weight"
        ),
    )
    return (
        unknown_names.selectExpr(
            *_UNKNOWN_SPELLING_KEY, f"explode({_trigrams_sql('raw_name')}) AS trigram"
        )
        .join(weights, ["entity", "trigram"], "left")
        .fillna(1.0, ["weight"])
        .withColumn(
            "own_weight",
            F.sum("weight").over(Window.partitionBy(*_UNKNOWN_SPELLING_KEY)),
        )
        .join(known_trigrams, ["entity", "trigram"])
        .groupBy(*_UNKNOWN_SPELLING_KEY, "suggested_id", "spelling")
        .agg(F.expr("2 * sum(weight) / max(own_weight + known_weight) AS score"))
        .selectExpr(
            *_UNKNOWN_SPELLING_KEY, "suggested_id", "'spelling' AS evidence", "score"
        )
    )


def _score_squad_overlap(documents: DataFrame, team_policy: DataFrame) -> DataFrame:
    """Compute the share of an unknown team's players who played for each franchise in the same season.

    This detects rebrands where the new name does not resemble the old one.
    """
    squads = (
        documents.selectExpr(
            "info.season", "info.registry.people AS registry", "info.players"
        )
        .selectExpr("*", "explode(players) AS (raw_name, squad)")
        .selectExpr("*", "explode(squad) AS name")
        .selectExpr("raw_name", "season", f"{player_id('name')} AS id")
        .distinct()
    )
    squads = with_policy_entry(squads, F.col("raw_name"), team_policy, "team")
    unknown_squads = squads.where("team IS NULL").drop("team")
    known_squads = (
        squads.where("team IS NOT NULL")
        .selectExpr("season", "id", "team.franchise_id AS suggested_id")
        .distinct()
    )
    return (
        unknown_squads.join(known_squads, ["season", "id"])
        .groupBy("raw_name", "suggested_id")
        .agg(F.count("*").alias("shared"))
        .join(
            unknown_squads.groupBy("raw_name").agg(F.count("*").alias("players")),
            "raw_name",
        )
        .selectExpr(
            "'team' AS entity",
            "raw_name",
            "suggested_id",
            "'squad' AS evidence",
            "shared / players AS score",
        )
    )


def suggest_policy_entries(documents: DataFrame, policies: Policies) -> DataFrame:
    """Return one row per unknown spelling in the readable documents, classified by ``verdict``.

    'known' means it is very likely the suggested franchise or venue, 'review' that the suggestion
    is only plausible or has a close runner-up, and 'new' that no existing entry is similar.
    ``score`` ranges from 0 to 1, and ``evidence`` says whether it is based on spelling or squads.
    """
    headers = materialize(documents.select("match_id", "info"), "headers")
    unknown_names = find_unknown_identities(headers, policies)
    entries = _entries(policies)
    rank_window = Window.partitionBy(*_UNKNOWN_SPELLING_KEY).orderBy(
        F.desc("score"), "suggested_id"
    )
    best_candidates = (
        _score_spelling_similarity(unknown_names, entries)
        .unionByName(_score_squad_overlap(headers, policies.teams))
        .groupBy(*_UNKNOWN_SPELLING_KEY, "suggested_id")
        .agg(F.expr("max((round(score, 4) AS score, evidence)) AS strongest"))
        .select(*_UNKNOWN_SPELLING_KEY, "suggested_id", "strongest.*")
        .withColumns(
            {
                "place": F.row_number().over(rank_window),
                "rival": F.lead("score", 1, 0.0).over(rank_window),
            }
        )
        .where(f"place = 1 AND score >= {REVIEW_SCORE_THRESHOLD}")
        .join(entries, ["entity", "suggested_id"])
    )
    return unknown_names.join(
        best_candidates, _UNKNOWN_SPELLING_KEY, "left"
    ).selectExpr(
        *_UNKNOWN_SPELLING_KEY,
        "n AS files",
        f"""CASE WHEN score IS NULL THEN 'new'
            WHEN score >= {KNOWN_SCORE_THRESHOLD} AND score - rival >= {MIN_SCORE_MARGIN} THEN 'known'
            ELSE 'review' END AS verdict""",
        "suggested_id",
        "suggested_name",
        "evidence",
        "score",
    )
