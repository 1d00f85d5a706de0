"""Streams must produce the same tables regardless of event order, batching and restarts."""

import os
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from creaseline.plans.intake import QUARANTINE
from creaseline.sinks.warehouse import Warehouse
from creaseline.sources.ball_feed import read_ball_feed_stream
from creaseline.sources.match_files import read_match_file_stream
from creaseline.streaming import ball_feed, leaderboards, match_files
from creaseline.streaming.replay import replay
from creaseline.streaming.upkeep import start_incremental_query
from tests.builders import NOON, ball, match_document, turn, values, write_match_files


def event(
    event_id: int, seq: int, minute: int, runs: int, bowler: str = "zed", **overrides
) -> dict:
    bowled_at = NOON + timedelta(minutes=minute)
    return {
        **{
            "event_id": event_id,
            "delivery_seq": seq,
            "bowler_id": bowler,
            "batting_team": "owl",
        },
        **{"runs_batter": runs, "runs_total": runs},
        **{"bowled_at": bowled_at, "received_at": bowled_at, **overrides},
    }


def delete_last_commit(warehouse_dir) -> None:
    """Simulate a crash after a batch is published but before Spark commits it to the checkpoint."""
    commits_dir = warehouse_dir / "_checkpoint/commits"
    last_batch_id = max(
        path.name for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.glob(f"*{last_batch_id}*"):
        path.unlink()


def test_feed_handles_duplicates_corrections_late_events_and_crashes(
    spark, make, tmp_path
):
    landing_dir = str(tmp_path / "feed")
    warehouse_dir = tmp_path / "tables"
    views = [
        ball_feed.current_balls,
        ball_feed.live_scores(make.policies.teams),
        ball_feed.bowling_figures,
        ball_feed.play_sessions,
        ball_feed.feed_health,
    ]

    def append_events(*events: dict) -> None:
        make("ball_feed", *events).write.parquet(landing_dir, mode="append")

    def run_stream(*extra_views) -> Warehouse:
        warehouse = Warehouse(spark, warehouse_dir)
        feed_df = read_ball_feed_stream(spark, landing_dir)
        ball_feed.start(
            feed_df, warehouse, [*views, *extra_views], buckets=4
        ).awaitTermination()
        return warehouse

    incorrect_event = event(1, seq=1, minute=0, runs=6, bowler="wrong")
    append_events(
        incorrect_event,
        event(4, seq=4, minute=20, runs=1, wickets=[{"kind": "bowled"}]),
    )
    tables = run_stream()
    assert values(tables[ball_feed.SCORES]) == [("1", 1, "Owls", 7, 1, 2, 4, 2)]
    assert values(tables[ball_feed.BOWLING], "bowler_id") == ["wrong", "zed"]
    assert values(tables[ball_feed.PLAY_SESSIONS], "balls") == [1, 1]

    late_arrival = {"received_at": NOON + timedelta(days=1)}
    correction = event(5, seq=1, minute=0, runs=4)
    append_events(
        incorrect_event,
        correction,
        event(2, 2, 10, 0, **late_arrival),
        event(3, 4, 20, 3, **late_arrival),
    )
    with pytest.raises(StreamingQueryException, match="division by zero"):
        run_stream(lambda events: 1 / 0)
    run_stream()
    delete_last_commit(warehouse_dir)
    tables = run_stream()

    deliveries = values(
        tables[ball_feed.BALLS], "delivery_seq", "event_id", "runs_batter", "versions"
    )
    assert deliveries == [(1, 5, 4, 2), (2, 2, 0, 1), (4, 4, 1, 2)]
    assert values(tables[ball_feed.SCORES]) == [("1", 1, "Owls", 5, 1, 3, 4, 1)]
    assert values(tables[ball_feed.BOWLING]) == [("zed", 1, 3, 5, 1, 10.0)]
    assert values(tables[ball_feed.PLAY_SESSIONS], "balls") == [3]
    max_lag_micros = timedelta(days=1, minutes=-10) // timedelta(microseconds=1)
    assert values(tables[ball_feed.FEED_HEALTH].drop("hour_start")) == [
        (6, 5, 0, 2, max_lag_micros)
    ]


def test_match_files_are_ingested_exactly_once_regardless_of_age(spark, make, tmp_path):
    landing_dir = tmp_path / "files"
    warehouse_dir = tmp_path / "tables"

    def run_stream() -> Warehouse:
        warehouse = Warehouse(spark, warehouse_dir)
        files_df = read_match_file_stream(spark, str(landing_dir))
        match_files.start(
            files_df, make.policies, warehouse, buckets=2
        ).awaitTermination()
        return warehouse

    match = match_document(
        turn([ball(6), ball(0, wides=1)]), turn([ball(4)], super_over=True)
    )
    write_match_files(landing_dir, {"1.json": match, "2.json": "{"})
    run_stream()
    write_match_files(landing_dir, {"1 (copy).json": match})
    os.utime(landing_dir / "1 (copy).json", (1e9, 1e9))
    run_stream()
    delete_last_commit(warehouse_dir)
    tables = run_stream()

    assert values(tables[match_files.SEASON_TOTALS]) == [("2019", "ana", 2, 12, 2, 2)]
    assert tables[match_files.DELIVERIES].count() == 6
    assert values(tables[QUARANTINE], "status", "body") == [("bad_json", "{")]


def test_special_file_names_are_ingested_and_compaction_merges_small_files(
    spark, make, tmp_path
):
    landing_dir = tmp_path / "files"
    warehouse_dir = tmp_path / "tables"
    warehouse = Warehouse(spark, warehouse_dir)
    match_ids = ["_a", ".a", "a:b", "c", "d"]
    write_match_files(landing_dir, {"empty.json": ""})
    for match_id in match_ids:
        source_dir = write_match_files(
            landing_dir, {f"{match_id}.json": match_document(turn([ball(6)]))}
        )
        query = match_files.start(
            read_match_file_stream(spark, source_dir), make.policies, warehouse
        )
        query.awaitTermination()

    assert values(warehouse[match_files.DELIVERIES], "match_id") == sorted(match_ids)
    assert values(warehouse[match_files.SEASON_TOTALS]) == [
        ("2019", "ana", 5, 30, 5, 5)
    ]
    assert values(warehouse[QUARANTINE], "file_name", "status") == [
        ("empty.json", "bad_json")
    ]
    fallback_files = [".a.json", "_a.json", "a:b.json", "empty.json"]
    assert values(warehouse[match_files.SEEN_FILES]) == fallback_files
    assert (
        len([*warehouse_dir.glob("_releases/0*")])
        == len([*warehouse_dir.glob("*/latest_files/*")])
        == 2
    )
    warehouse.compact()
    assert len(
        [*warehouse_dir.glob("*/deliveries/*/*/*.parquet")]
    ) == 1 and warehouse.has_applied(4)
    assert warehouse.leftovers() == []


def test_corrected_delivery_restores_displaced_leaderboard_entries(
    spark, make, tmp_path
):
    landing_dir = str(tmp_path / "feed")
    warehouse_dir = tmp_path / "tables"
    batters = [f"p{index:03}" for index in range(101)]
    archive = {name: make(name) for name in ("innings", "dismissals")} | {
        "matches": make("matches", {}),
        "deliveries": make.deliveries(
            *({"batter_id": b, "runs_batter": 3} for b in batters)
        ),
        "players": make.players(*batters, "new", "zed"),
        "teams": make.policies.teams,
    }

    def ingest_and_get_standings(*events: dict) -> dict:
        make("ball_feed", *events).write.parquet(landing_dir, mode="append")
        warehouse = Warehouse(spark, warehouse_dir)
        updater = leaderboards.make_leaderboard_updater(archive["teams"])
        leaderboards.publish_archive(archive, warehouse)
        ball_feed.start(
            read_ball_feed_stream(spark, landing_dir), warehouse, [updater]
        ).awaitTermination()
        return {
            row[:2]: row[2:] for row in values(leaderboards.read_standings(warehouse))
        }

    wickets = [{"kind": "caught", "player_out_id": "new"}]
    live_match, archived_match = (
        {"match_id": match_id, "batter_id": "new"} for match_id in ("9", "1")
    )
    standings = ingest_and_get_standings(
        event(1, 1, 0, 6, wickets=wickets, **live_match),
        event(2, 1, 0, 50, **archived_match),
    )
    assert standings["lb_highest_scores", 1] == ("new", "6", "9")
    assert standings["lb_best_bowling", 1] == ("zed", "1/6", "9")
    assert standings["lb_most_runs", 100] == ("p098", "3", None)

    delete_last_commit(warehouse_dir)
    standings = ingest_and_get_standings(event(3, 1, 0, 1, **live_match))
    assert standings["lb_most_runs", 100] == ("p099", "3", None)
    assert standings["lb_highest_scores", 100] == ("p099", "3*", "1")
    assert standings["lb_highest_totals", 1] == ("owl", "1", "9")
    assert ("lb_best_bowling", 1) not in standings and not [
        *warehouse_dir.glob("*/staged/*")
    ]


def test_replay_delivers_each_row_once_in_arrival_order(spark, make, tmp_path):
    batches = []

    def start_query(landing_dir: str):
        return start_incremental_query(
            read_ball_feed_stream(spark, landing_dir),
            Warehouse(spark, tmp_path),
            lambda batch_df, release: batches.append(values(batch_df, "event_id")),
        )

    archive_df = make(
        "ball_feed", *(event(n, seq=n, minute=-n, runs=0) for n in range(6))
    )
    replay(archive_df, "received_at", start_query, batches=3)
    assert batches == [[4, 5], [2, 3], [0, 1]]
