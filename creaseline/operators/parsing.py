"""Parse match files with the declared schema and flag invalid ones.

Each body is parsed once and validated within its own row, with no shuffle. Only malformed or
possibly mistyped files are parsed again, to determine the exact rejection reason.
"""

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.functions.documents import (
    all_balls,
    all_overs,
    all_squad_names,
    all_wickets,
    concat_arrays,
)
from creaseline.functions.labels import season_year
from creaseline.sources import schemas

# Spark's JSON parser ignores anything after the first value. To detect trailing content, wrap the
# body in a two-element array that ends with a sentinel. The array's key and the sentinel are random,
# so a body that closes the array or opens another can't forge a valid envelope.
_SENTINEL_KEY = f"k{secrets.token_hex(12)}"
_ENVELOPE = (
    f"""concat('{{"{_SENTINEL_KEY}":[', body, ',{{"{_SENTINEL_KEY}":true}}]}}')"""
)

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'corrupt')"""

# Matches a JSON number, boolean, array or object that Spark has coerced to a string.
_NON_STRING_PATTERN = r"^([-0-9\[{]|true$|false$)"


def _from_json_sql(document_schema: str) -> str:
    element_schema = f"{document_schema.removesuffix('>')}, {_SENTINEL_KEY}: boolean>"
    return f"from_json({_ENVELOPE}, '{_SENTINEL_KEY} array<{element_schema}>, corrupt string', {_STRICT_JSON_OPTIONS})"


def _is_well_formed_sql(envelope: str) -> str:
    elements = f"{envelope}.{_SENTINEL_KEY}"
    return (
        f"({envelope}.corrupt IS NULL AND size({elements}) = 2"
        f" AND get({elements}, 0) IS NOT NULL AND get({elements}, 1).{_SENTINEL_KEY}) IS TRUE"
    )


def _get_required_text_fields(info: str, innings: str, balls: str) -> dict[str, str]:
    """Map each required text field to a SQL expression for the array of its values in a document."""
    return {
        "info.teams": f"{info}.teams",
        "info.venue": f"array({info}.venue)",
        "info.player_of_match": f"{info}.player_of_match",
        "info.players": all_squad_names(info),
        "innings.team": f"{innings}.team",
        "deliveries.batter": f"{balls}.batter",
        "deliveries.bowler": f"{balls}.bowler",
        "deliveries.non_striker": f"{balls}.non_striker",
        "wickets.kind": f"{all_wickets(balls)}.kind",
    }


def _has_mistyped_text_sql() -> str:
    """Build a SQL predicate that detects non-string JSON values in required text fields.

    Spark reads ``5`` and ``"5"`` as the same string, so files with such values are reparsed
    with variant types.
    """
    as_strings = concat_arrays(
        *_get_required_text_fields("info", "innings", "balls").values()
    )
    as_variants = concat_arrays(
        *_get_required_text_fields(
            "d.info", "d.innings", all_balls("d.innings")
        ).values()
    )
    return f"""
        exists(array_distinct({as_strings}), text -> text RLIKE r'{_NON_STRING_PATTERN}')
        AND exists(
            {_from_json_sql(schemas.match_document_schema("variant"))}.{_SENTINEL_KEY},
            d -> exists({as_variants}, value -> schema_of_variant(value) != 'STRING'))"""


def _get_rejection_rules() -> dict[str, str]:
    """Map each reason to reject a well-formed document to its SQL condition, in precedence order."""
    required_fields = {
        **_get_required_text_fields("info", "innings", "balls"),
        "innings": "array(innings)",
        "overs.over": f"{all_overs('innings')}.over",
        "overs.deliveries": f"{all_overs('innings')}.deliveries",
        "runs.batter": "balls.runs.batter",
        "runs.extras": "balls.runs.extras",
        "runs.total": "balls.runs.total",
    }
    return {
        "info.teams is not a list of two names": "array_size(info.teams) IS DISTINCT FROM 2",
        "info.season is not a season label": "season_year IS NULL",
        "info.dates is an empty list": "array_size(info.dates) = 0",
        **{
            f"{field} is missing or of the wrong type": f"exists({values}, value -> value IS NULL)"
            for field, values in required_fields.items()
        },
        "an optional field is of the wrong type": "NOT is_clean",
        "a name or a dismissal kind is not text": _has_mistyped_text_sql(),
    }


def _parse_status_sql() -> str:
    is_object = f"exists(array({_from_json_sql('struct<unread: string>')}), e -> {_is_well_formed_sql('e')})"
    status_rules = [
        ("ignored", "the name does not end in .json", "match_id IS NULL"),
        (
            "bad_json",
            "the body is not one JSON object",
            f"NOT is_clean AND NOT {is_object}",
        ),
        *(
            ("bad_field", reason, condition)
            for reason, condition in _get_rejection_rules().items()
        ),
    ]
    when_clauses = " ".join(
        f"WHEN {condition} THEN ('{status}' AS status, '{reason}' AS reason)"
        for status, reason, condition in status_rules
    )
    return (
        f"CASE {when_clauses} ELSE ('readable' AS status, string(NULL) AS reason) END"
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file, adding its typed document, a validation ``status`` and a ``reason``.

    The document columns are ``match_id``, ``season_year``, ``info`` and ``innings``. The status is
    'readable', or the first that applies of 'ignored', 'bad_json' and 'bad_field'. A JSON null
    counts as missing. A mistyped optional number or array also rejects the file, because treating
    it as missing would silently change the score.
    """
    # Wrap the parse and the status in single-element generators to block predicate pushdown.
    # Otherwise the optimizer would re-evaluate them for each filter condition that uses them.
    parsed = files.selectExpr(
        "*", f"explode(array({_from_json_sql(schemas.match_document_schema())})) AS e"
    )
    documents = parsed.selectExpr(
        *files.columns,
        "if(endswith(file_name, '.json'), left(file_name, len(file_name) - 5), NULL) AS match_id",
        f"get(e.{_SENTINEL_KEY}, 0).info AS info",
        f"get(e.{_SENTINEL_KEY}, 0).innings AS innings",
        f"{_is_well_formed_sql('e')} AS is_clean",
    ).withColumns(
        {
            "season_year": season_year("info.season"),
            "balls": F.expr(all_balls("innings")),
        }
    )
    return documents.selectExpr(
        *files.columns,
        "match_id",
        "season_year",
        "info",
        "innings",
        f"inline(array({_parse_status_sql()}))",
    )


def parse_readable_documents(files: DataFrame) -> DataFrame:
    """Return the typed, nested documents of readable files, whether or not their teams are known."""
    return (
        parse_files(files).where("status = 'readable'").drop("body", "status", "reason")
    )


def summarize_documents(documents: DataFrame) -> DataFrame:
    """Return one row per document with its match metadata and element counts."""
    array_exprs = {
        "registry_size": "array_compact(map_values(info.registry.people))",
        "squad_entries": all_squad_names("info"),
        "innings": "innings",
        "deliveries": all_balls("innings"),
    }
    return documents.selectExpr(
        "match_id",
        "info.season",
        "info.dates",
        "info.teams",
        "info.venue",
        *(
            f"coalesce(array_size({values}), 0L) AS {name}"
            for name, values in array_exprs.items()
        ),
    )
