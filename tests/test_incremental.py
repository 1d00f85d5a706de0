"""Test that incremental updates match a full recompute and read only the affected data."""

import logging
import random

import pyarrow.parquet as pq
import pytest

from creaseline.errors import ConfigurationError
from creaseline.operators import movements, reserves, tallies
from creaseline.operators.quality import Thresholds, count_checks_by_match, validate
from creaseline.plans import boards, merges, recount, withdrawal
from creaseline.plans.check_counts import MATCH_CHECKS, UNRESOLVED_BATTERS
from creaseline.plans.player_records import PLAYER_MATCHES
from creaseline.plans.rebuild import build_stat_tables, load_tables
from creaseline.plans.tables import (
    BASE_TABLES,
    INNINGS_TABLES,
    MATCH_TABLES,
    MENTIONS_TABLE,
    STAT_TABLES,
    build_innings_tables,
)
from creaseline.runtime.parallel import parallel_map
from creaseline.sinks.layout import Layout
from creaseline.sinks.warehouse import Warehouse
from creaseline.sources.dataset import STORED_TABLE_NAMES, Dataset
from creaseline.sources.policies import Policies
from tests.builders import ball, match_document, turn, values, wicket, write_data_folder

THRESHOLDS = Thresholds(3, "owl")
ALL_TABLES = BASE_TABLES | STAT_TABLES | MENTIONS_TABLE


def collect_tables(tables, names) -> dict[str, list]:
    spark = tables["matches"].sparkSession
    return parallel_map(spark, lambda name: values(tables[name]), names)


@pytest.fixture
def opened(monkeypatch) -> dict[str, set]:
    """Record the folders read from each warehouse table, excluding reads that only register it."""
    folders_by_table, original_read = {}, Layout.read

    def spy_read(layout: Layout, spark, table_folder: str):
        table_name = table_folder.rpartition("/")[2]
        folders_by_table.setdefault(table_name, set()).update(
            layout.folders(table_folder)
        )
        return original_read(layout, spark, table_folder)

    monkeypatch.setattr(Layout, "read", spy_read)
    monkeypatch.setattr(Warehouse, "_name", lambda *_: None)
    return folders_by_table


def read_distinct_values(folders: set, column: str) -> set:
    return {
        value
        for folder in folders
        for value in pq.read_table(folder)[column].to_pylist()
    }


def test_reserve_matches_exact_top_n_until_depleted(spark):
    rng, depth, board_size = random.Random(3), 8, 4
    scores = {player: rng.randrange(12) for player in range(16)}

    def top_n(players) -> list[tuple]:
        ranked = sorted((-scores[player], player) for player in players)
        return list(enumerate(ranked[:depth], start=1))

    def to_df(rows: list[tuple], extra_column: str = ""):
        values_sql = ", ".join(
            map(str, [(0, (0, 0), *[False] * bool(extra_column)), *rows])
        )
        df = spark.sql(
            f"SELECT * FROM VALUES {values_sql} AS t(position, standing{extra_column})"
        )
        return df.where("position > 0")

    reserve, rescans = reserves.opened(to_df(top_n(scores)), depth), 0
    for _ in range(14):
        changed = {
            *rng.sample(range(20), 2),
            *(player for _, (_, player) in top_n(scores)[:2]),
        }
        scores = {
            player: score for player, score in scores.items() if player not in changed
        }
        scores |= {player: rng.randrange(9) for player in changed if rng.random() < 0.7}
        rows = [
            (row.position, tuple(row.standing), row.is_bound)
            for row in reserve.collect()
        ]
        unchanged = to_df(
            [r for r in rows if r[2] or r[1][1] not in changed], ", is_bound"
        )
        reserve = reserves.updated(
            unchanged, to_df(top_n(changed & scores.keys())), depth
        )
        if reserves.is_depleted(reserve, board_size):
            reserve, rescans = reserves.opened(to_df(top_n(scores)), depth), rescans + 1
        entries = values(reserve.where("NOT is_bound"), "position", "standing")
        assert entries == top_n(scores)[: max(board_size, len(entries))]
    assert 0 < rescans < 6


def test_diff_leaderboards_classifies_movements_and_pairs_repeated_entries(spark):
    def make_leaderboard(*entries: str):
        rows = [
            ("runs", n, *entry.split(), None, None)
            for n, entry in enumerate(entries, start=1)
        ]
        entry_schema = (
            "holder_id string, figure string, match_id string, innings_no bigint"
        )
        return spark.createDataFrame(
            rows, f"board string, position bigint, {entry_schema}"
        )

    before = make_leaderboard("ana 90", "bo 80", "cy 70", "di 60", "ed 50", "ed 40")
    after = make_leaderboard("ana 95", "bo 80", "di 75", "cy 70", "ed 50", "flo 45")
    assert values(
        movements.diff_leaderboards(before, after).drop(
            "board", "match_id", "innings_no"
        )
    ) == [
        ("ana", 1, 1, "90", "95", "restated"),
        ("cy", 3, 4, "70", "70", "fell"),
        ("di", 4, 3, "60", "75", "rose"),
        ("ed", 6, None, "40", None, "left"),
        ("flo", None, 6, None, "45", "entered"),
    ]
    assert movements.diff_leaderboards(before, before).isEmpty()


def test_merge_lowers_highest_score_without_reading_unaffected_buckets(
    spark, make, tmp_path, opened
):
    scores = {"100": 30, "101": 90, "102": 7, "200": 40, "300": 5}
    balls = [
        {"match_id": match_id, "runs_batter": runs} for match_id, runs in scores.items()
    ]
    balls.append({"match_id": "101", "delivery_seq": 2, "batter_id": "cy"})
    data = Dataset(spark, write_data_folder(tmp_path, {"stored_deliveries": balls}))
    warehouse = Warehouse(spark, tmp_path / "tables")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("creaseline.sinks.layout.BUCKET_BYTES", 1)
        merges.publish_batting_totals(data.deliveries, warehouse)

    opened.clear()
    correction = match_document(turn([ball(1), ball(2, batter="Bo")]))
    merges.merge(make.intake({"101.json": correction}), warehouse)
    assert read_distinct_values(opened[merges.BATTER_SCORES], "match_id") == {
        "100",
        "101",
        "102",
    }
    assert values(warehouse[merges.BATTING_TOTALS]) == [
        ("ana", 5, 83, 5, 40),
        ("bo", 1, 2, 1, 2),
    ]


def test_merged_partial_aggregates_match_direct_aggregation(spark, awkward_dir):
    tables = Dataset(spark, awkward_dir).base_tables()
    tables |= build_innings_tables(tables)
    season_totals = tallies.merge_tallies(tallies.aggregate_by_match(tables), "season")
    for name in tallies.PLAYER_TABLES:
        tables[name] = STAT_TABLES[name].build(
            *(tables[i] for i in STAT_TABLES[name].inputs)
        )
    derived = {
        n: derive(season_totals, tables["players"])
        for n, derive in tallies.PLAYER_TABLES.items()
    }
    assert all(df.dtypes == tables[name].dtypes for name, df in derived.items())
    assert collect_tables(tables | derived, derived) == collect_tables(tables, derived)


def test_correction_reads_only_affected_match_and_season(
    spark, make, tmp_path, opened, caplog
):
    def make_match(season_offset: int, runs: int) -> dict:
        over = [ball(runs, wicket("caught", "Yan"))] + [
            ball(n, batter=f"B{n}") for n in range(9)
        ]
        return match_document(
            turn(over), season=2000 + season_offset, players={"Owls": ["Ana"]}
        )

    archive = {
        f"{number}00.json": make_match(number, 50 + number) for number in range(1, 16)
    }
    correction = {"1500.json": make_match(15, 0)}
    merged = Warehouse(spark, tmp_path / "a")
    rebuilt = Warehouse(spark, tmp_path / "b")
    load_tables(make.files(archive), make.policies, merged, ALL_TABLES, buckets=4000)
    load_tables(make.files(archive | correction), make.policies, rebuilt, ALL_TABLES)
    with pytest.MonkeyPatch.context() as patch, caplog.at_level(
        logging.INFO, boards.logger.name
    ):
        patch.setattr(boards, "RESERVE_DEPTH", 110)
        recount.open_ledgers(merged, make.policies, THRESHOLDS)
        opened.clear()
        validation = merges.merge_and_refresh(
            make.intake(correction), merged, make.policies, THRESHOLDS
        )

    for name in (*MATCH_TABLES, *INNINGS_TABLES, MATCH_CHECKS):
        assert read_distinct_values(opened[name], "match_id") == {"1500"}, name
    assert read_distinct_values(opened[PLAYER_MATCHES], "season") == {"2015"}
    assert "spent" not in caplog.text
    assert collect_tables(merged, ALL_TABLES) == collect_tables(rebuilt, ALL_TABLES)
    assert values(merged["lb_highest_scores"].where("position = 1"), "score") == ["64"]
    rank_changes = merged[boards.BOARD_MOVEMENTS].where("board = 'lb_highest_scores'")
    top_changes = rank_changes.where("position_before <= 2").select(
        "match_id", "position_after", "movement"
    )
    assert values(top_changes) == [("1400", 1, "rose"), ("1500", None, "left")]
    assert merged.damaged() == {} and validation == validate(rebuilt, THRESHOLDS)


def test_late_arriving_batter_updates_checks_and_leaderboards(
    spark, make, tmp_path, opened
):
    tables = {
        "stored_matches": [{"match_id": "100"}, {"match_id": "200", "team1": "gnu"}],
        "stored_deliveries": [
            {"match_id": "100", "batter_id": "bo", "runs_batter": 99},
            {"match_id": "200", "batter_id": "ghost"},
            {"match_id": "300", "batter_id": "ghost"},
        ],
        "stored_players": [{"player_id": "ana"}],
    }
    data = Dataset(spark, write_data_folder(tmp_path, tables))
    warehouse = Warehouse(spark, tmp_path / "tables")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("creaseline.sinks.layout.BUCKET_BYTES", 5)
        merges.import_tables(
            {name: getattr(data, name) for name in STORED_TABLE_NAMES}, warehouse
        )
    build_stat_tables({**make.policies.as_tables(), **warehouse}, warehouse)
    recount.open_ledgers(warehouse, make.policies, THRESHOLDS)
    batch = make.intake({"300.json": match_document(turn([ball(4)]))})

    opened.clear()
    validation = merges.merge_and_refresh(batch, warehouse, make.policies, THRESHOLDS)
    assert read_distinct_values(opened["deliveries"], "match_id") == {"300"}
    assert values(warehouse[UNRESOLVED_BATTERS]) == [("ghost", "200", 1)]
    assert values(warehouse["lb_highest_scores"], "position", "score") == [
        (1, "99*"),
        (2, "4*"),
    ]
    assert validation == validate(
        {**warehouse, "teams": make.policies.teams}, THRESHOLDS
    )

    # Merge the same batch again after adding the missing franchise to the team policy.
    new_team = make(
        "team_policy",
        {"franchise_id": "gnu", "franchise_name": "G", "name_variants": []},
    )
    policies = Policies(make.policies.teams.union(new_team), make.policies.venues)
    validation = merges.merge_and_refresh(batch, warehouse, policies, THRESHOLDS)
    full_tables = {**warehouse, "teams": policies.teams}
    assert validation.failed == ["franchise_count", "unresolved_batters"]
    assert values(warehouse[MATCH_CHECKS]) == values(
        count_checks_by_match(full_tables, THRESHOLDS)
    )


def test_withdrawal_is_atomic_idempotent_and_matches_rebuild(
    spark, make, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(boards, "RESERVE_DEPTH", 103)
    alias_registry = {"people": {"Annie": "ana"}}
    many_batters_match = match_document(
        turn([ball(1, batter=f"B{n}") for n in range(110)] + [ball(2)])
    )
    top_scorer_balls = [ball(6, batter="Annie")] * 3 + [
        ball(9, batter=f"Star {n}") for n in range(5)
    ]
    away_info = {
        "teams": ["Eels", "Yaks"],
        "venue": "Moor",
        "season": 2020,
        "dates": ["2020-02-02"],
    }
    withdrawn_match = match_document(
        turn(top_scorer_balls, team="Eels"), registry=alias_registry, **away_info
    )
    updated = Warehouse(spark, tmp_path / "a")
    rebuilt = Warehouse(spark, tmp_path / "b")
    retained_files = {"1.json": many_batters_match}
    load_tables(
        make.files(retained_files | {"2.json": withdrawn_match}),
        make.policies,
        updated,
        ALL_TABLES,
    )
    load_tables(make.files(retained_files), make.policies, rebuilt, ALL_TABLES)
    job_args = (
        spark.sql("VALUES ('2'), ('7'), (NULL) AS t(match_id)"),
        updated,
        make.policies,
        THRESHOLDS,
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(withdrawal, "recount", lambda *_: 1 / 0)
        withdrawal.withdraw_matches(*job_args)
    players = Warehouse(spark, updated.root)["players"]
    assert values(players.where("player_id = 'ana'"), "display_name") == ["Annie"]

    expected = collect_tables(rebuilt, ALL_TABLES)
    for expected_rescans in (2, 0):
        caplog.clear()
        with caplog.at_level(logging.INFO, boards.logger.name):
            assert withdrawal.withdraw_matches(*job_args) == validate(
                rebuilt, THRESHOLDS
            )
        assert caplog.text.count("is spent") == expected_rescans
        assert collect_tables(updated, ALL_TABLES) == expected


def test_withdrawal_requires_mentions_table(spark, make, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    with pytest.raises(ConfigurationError, match="mentions"):
        withdrawal.withdraw_matches(
            make("matches"), warehouse, make.policies, THRESHOLDS
        )
