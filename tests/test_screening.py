"""Tests for reading, parsing and validating match files."""

import copy
import json

import pytest

from creaseline.errors import (
    NoMatchFilesError,
    RejectedFilesError,
    UnknownIdentityError,
)
from creaseline.operators import identity, parsing, screening, suggestions
from creaseline.operators.field_profile import profile_fields
from creaseline.plans.intake import take_in
from creaseline.sources.match_files import open_match_files
from creaseline.sources.policies import Policies
from tests.builders import (
    TEAMS,
    ball,
    match_document,
    turn,
    values,
    wicket,
    write_match_files,
)

VALID_DOCUMENT = match_document(
    turn([ball(4), ball(0, wicket("caught", "Yan"), wides=1)]),
    players={"Owls": ["Ana", "Bo"]},
    player_of_match=["Ana"],
)
VALID_JSON = json.dumps(VALID_DOCUMENT)
BALL_PATH = "innings.0.overs.0.deliveries.1"
REQUIRED_TEXT_PATHS = [
    *("info.venue", "info.teams.1", "info.players.Owls.0", "info.player_of_match.0"),
    *(
        "innings.0.team",
        f"{BALL_PATH}.batter",
        f"{BALL_PATH}.bowler",
        f"{BALL_PATH}.non_striker",
    ),
    f"{BALL_PATH}.wickets.0.kind",
]
REQUIRED_NUMBER_PATHS = ["innings.0.overs.0.over"] + [
    f"{BALL_PATH}.runs.{field}" for field in ("batter", "extras", "total")
]
REQUIRED_CONTAINER_PATHS = [
    *("info", "info.teams", "innings", "innings.0", "innings.0.overs.0"),
    *(
        "innings.0.overs.0.deliveries",
        BALL_PATH,
        f"{BALL_PATH}.runs",
        f"{BALL_PATH}.wickets.0",
    ),
]


def changed(path: str, value) -> dict:
    """Return a copy of the valid document with the value at the dotted path replaced."""
    parent = result = copy.deepcopy(VALID_DOCUMENT)
    *parent_keys, leaf_key = [
        int(key) if key.isdigit() else key for key in path.split(".")
    ]
    for key in parent_keys:
        parent = parent[key]
    parent[leaf_key] = value
    return result


def get_screening_statuses(make, bodies) -> list[str]:
    files_df = make.files(
        {f"{index:03}.json": body for index, body in enumerate(bodies)}
    )
    results = values(
        screening.screen_files(files_df, make.policies), "file_name", "status"
    )
    return [status for _, status in results]


def test_body_must_be_exactly_one_json_object(make):
    # These bodies are deliberately corrupted for the test.
    malformed = [
        "",
        " ",
        "null",
        "7",
        "<html>",
        VALID_JSON[:-1],
        f"[{VALID_JSON}]",
        f"{VALID_JSON} x",
        VALID_JSON + VALID_JSON,
    ]
    malformed += [
        f"{VALID_JSON},{VALID_JSON}",
        f"{VALID_JSON}]}}",
        VALID_JSON.replace('"', "'"),
        VALID_JSON[:-1] + ",}",
    ]
    malformed += [
        VALID_JSON + suffix
        for suffix in ('],"x":[', '],"closed":true} junk', ",{}]}", ",")
    ]
    assert get_screening_statuses(make, malformed) == ["bad_json"] * len(malformed)


def test_validates_required_fields_at_every_nesting_level(make):
    invalid_cases = [
        *(
            (path, value)
            for path in REQUIRED_TEXT_PATHS
            for value in (None, 7, -1.5, True, ["A"], {"a": 1})
        ),
        *(
            (path, value)
            for path in REQUIRED_NUMBER_PATHS
            for value in (None, "1", 1.5, [1])
        ),
        *(
            (path, value)
            for path in REQUIRED_CONTAINER_PATHS
            for value in (None, "text", 3)
        ),
        *(("info.season", value) for value in (None, "TBC", 2019.5, "2019/2", [2019])),
        *(("info.teams", value) for value in ([], ["Owls"], ["Owls", "Yaks", "Eels"])),
        ("info.dates", []),
        (f"{BALL_PATH}.extras.wides", "one"),
    ]
    statuses = get_screening_statuses(make, [changed(*case) for case in invalid_cases])
    assert [
        case for case, status in zip(invalid_cases, statuses) if status != "bad_field"
    ] == []


def test_accepts_optional_nulls_unknown_keys_and_json_like_names(make):
    optional_paths = [
        "info.dates",
        "info.registry",
        "info.players",
        "info.players.Owls",
        "info.event",
    ]
    optional_paths += [
        "innings.0.overs",
        f"{BALL_PATH}.extras",
        f"{BALL_PATH}.wickets",
        "info.players.Strangers",
    ]
    bodies = [
        *(changed(path, None) for path in optional_paths),
        *(
            changed(f"{BALL_PATH}.batter", name)
            for name in ("7", "true", "{}", "[1]", "")
        ),
        changed(f"{BALL_PATH}.review", {"batter": 7, "by": [None]}),
        changed("innings", []),
        f"\r\n {VALID_JSON}\n",
    ]
    assert get_screening_statuses(make, bodies) == ["accepted"] * len(bodies)


def test_first_failed_check_sets_status_and_reason(make):
    files_df = make.files(
        {
            "a.JSON": VALID_DOCUMENT,
            "b.json": changed(f"{BALL_PATH}.bowler", None),
            "c.json": match_document(turn(team="Eels"), teams=["Owls", "Gnus"]),
            "d.json": match_document(teams=["Owls", "yaks"], venue="Bog"),
            "e.json": match_document(venue="The Dell"),
        }
    )
    assert values(
        screening.screen_files(files_df, make.policies), "match_id", "status", "reason"
    ) == [
        ("b", "bad_field", "deliveries.bowler is missing or of the wrong type"),
        ("c", "foreign_team", "not one of the two teams: Eels"),
        ("d", "unknown_team", "unknown team: yaks"),
        ("e", "unknown_venue", "unknown venue: The Dell"),
        (None, "ignored", "the name does not end in .json"),
    ]


def test_strict_mode_reports_file_and_reason_but_ignores_other_extensions(make):
    take_in(
        make.files({"1.json": VALID_DOCUMENT, "notes.txt": "hello"}),
        make.policies,
        strict=True,
    )
    with pytest.raises(
        RejectedFilesError, match=r"2\.json: unknown_venue \(unknown venue: Bog\)"
    ):
        take_in(
            make.files({"2.json": match_document(venue="Bog")}),
            make.policies,
            strict=True,
        )


def test_name_variant_shared_by_two_policy_rows_is_unresolved(make):
    conflicting_team = {
        "franchise_id": "z",
        "franchise_name": "Z",
        "name_variants": ["Yaks", "Zs", "Zs"],
    }
    policies = Policies(
        make("team_policy", *TEAMS, conflicting_team), make.policies.venues
    )
    documents_df = parsing.parse_readable_documents(
        make.files({"1.json": match_document(teams=["Zs", "Yaks"])})
    )
    assert values(
        identity.resolve_teams(documents_df, policies.teams), "side", "franchise_id"
    ) == [
        (1, "z"),
        (2, None),
    ]
    with pytest.raises(UnknownIdentityError, match="team 'Yaks'"):
        identity.find_unknown_identities(documents_df, policies, strict=True)


def test_reads_directory_and_derives_match_ids_from_file_names(spark, tmp_path):
    file_names = [
        ".a.json",
        "1.json",
        "2 (1).json",
        "3+b.v2.json",
        "4%20é.json",
        "_a.json",
        "a:b.json",
    ]
    write_match_files(
        tmp_path,
        dict.fromkeys(file_names, VALID_DOCUMENT)
        | {"notes.txt": "hi", "empty.json": ""},
    )
    write_match_files(tmp_path / "older", {"9.json": VALID_DOCUMENT})
    write_match_files(tmp_path / "year=2019", {"8.json": VALID_DOCUMENT})
    files_df = open_match_files(spark, str(tmp_path))
    assert "binaryFile" in files_df._jdf.queryExecution().executedPlan().toString()
    assert values(parsing.parse_files(files_df), "match_id", "status") == [
        *((name.removesuffix(".json"), "readable") for name in file_names),
        ("empty", "bad_json"),
        (None, "ignored"),
    ]


def test_reads_directory_on_hadoop_only_filesystem(spark, tmp_path, caplog):
    match_dir = write_match_files(tmp_path / "with space", {"1.json": VALID_DOCUMENT})
    mount_key = "fs.viewfs.mounttable.league.link./mounted"
    spark._jsc.hadoopConfiguration().set(mount_key, f"file://{tmp_path}")
    for path in (match_dir, "viewfs://league/mounted/with space"):
        assert values(open_match_files(spark, path), "file_name") == ["1.json"]
    assert caplog.text.count("Hidden and empty files") == 1


def test_field_profile_handles_arbitrary_json_objects_and_skips_invalid_files(make):
    irregular_json = r'{"a": 1, "a": [[], [null, 1e999]], "\u00e9": {}, "info": {"players": {"X": [true]}}}'
    bodies = {
        "2.json": irregular_json,
        "1.json": '{"a": []}',
        "3.json": '{"b": NaN}',
        "4.txt": '{"c": 1}',
    }
    profile_df = profile_fields(make.files(bodies | {"5.json": '[{"d": 1}]'}))
    assert values(profile_df.drop("first_seen", "last_seen")) == [
        ("$.a", "array", 2, 2, "1.json", False),
        ("$.a[]", "array", 2, 1, "2.json", False),
        ("$.a[][]", "null", 1, 1, "2.json", False),
        ("$.a[][]", "number", 1, 1, "2.json", False),
        ("$.info", "object", 1, 1, "2.json", True),
        ("$.info.players", "object", 1, 1, "2.json", True),
        ("$.info.players.*", "array", 1, 1, "2.json", True),
        ("$.info.players.*[]", "boolean", 1, 1, "2.json", True),
        ("$.é", "object", 1, 1, "2.json", False),
    ]


def test_directory_without_match_files_raises(spark, tmp_path):
    for bodies in ({}, {"notes.txt": "hi"}):
        with pytest.raises(NoMatchFilesError):
            open_match_files(spark, write_match_files(tmp_path, bodies))
    with pytest.raises(NoMatchFilesError):
        open_match_files(spark, str(tmp_path / "missing"))


def test_finds_duplicate_matches_across_name_variants(make):
    documents_df = make.documents(
        match_document(),
        match_document(),
        match_document(teams=["Yaks", "Old Owls"], venue="Del"),
        match_document(dates=["2019-04-02"]),
        match_document(dates=None),
        match_document(dates=None),
    )
    assert values(screening.find_duplicate_files(documents_df)) == [
        ("1", "1", 3, True),
        ("2", "1", 3, True),
        ("3", "1", 3, False),
    ]


def test_suggestions_match_misspellings_by_similarity_and_rebrands_by_squad_overlap(
    make,
):
    squad = ["Ana", "Bo", "Cy", "Di"]
    bodies = [
        match_document(players={"Owls": squad}),
        match_document(
            teams=["Night Hunters", "EELS, Electric"], players={"Night Hunters": squad}
        ),
        match_document(
            teams=["Gnus", "Electrik Eels"], venue="the moor ", players={"Gnus": ["Ed"]}
        ),
        match_document(venue="?"),
    ]
    files_df = make.files({f"{index}.json": body for index, body in enumerate(bodies)})
    suggestions_df = suggestions.suggest_policy_entries(
        parsing.parse_readable_documents(files_df), make.policies
    )
    assert values(
        suggestions_df, "raw_name", "verdict", "suggested_id", "evidence"
    ) == [
        ("?", "new", None, None),
        ("EELS, Electric", "known", "eel", "spelling"),
        ("Electrik Eels", "known", "eel", "spelling"),
        ("Gnus", "new", None, None),
        ("Night Hunters", "known", "owl", "squad"),
        ("the moor ", "known", "moor", "spelling"),
    ]
