"""A live micro-batch must not recompute its deliveries or rescan the archive for each table."""

from creaseline.operators import live
from creaseline.sinks import warehouse as sink
from creaseline.sinks.warehouse import Warehouse
from creaseline.sources.ball_feed import read_ball_feed_stream
from creaseline.streaming import ball_feed, leaderboards
from tests.builders import values

CAUGHT_WICKETS = [{"kind": "caught", "player_out_id": "ana"}]
# Synthetic events: a duplicate, corrections, super overs, and deliveries with missing fields.
EVENTS = [
    (1, "9", 1, {"runs_batter": 4, "runs_total": 4}),
    (1, "9", 1, {"runs_batter": 4, "runs_total": 4}),
    (2, "9", 2, {"runs_batter": 6, "runs_total": 6}),
    (3, "9", 2, {"runs_batter": None, "runs_total": None, "wickets": CAUGHT_WICKETS}),
    (
        4,
        "9",
        3,
        {"runs_batter": 1, "runs_total": 1, "batter_id": None, "bowler_id": None},
    ),
    (5, "9", 4, {"runs_batter": 2, "runs_total": 2}),
    (
        6,
        "9",
        4,
        {
            "runs_total": 2,
            "is_super_over": True,
            "batting_team": "yak",
            "wickets": CAUGHT_WICKETS,
        },
    ),
    (7, "8", 1, {"runs_batter": 6, "runs_total": 6, "is_super_over": True}),
    (8, None, 1, {"runs_batter": 6, "runs_total": 6}),
]


def feed(make):
    defaults = {"batting_team": "owl", "batter_id": "ana", "bowler_id": "zed"}
    rows = [
        defaults
        | {"event_id": event_id, "match_id": match_id, "delivery_seq": seq}
        | overrides
        for event_id, match_id, seq, overrides in EVENTS
    ]
    return make("ball_feed", *rows)


def test_super_overs_add_match_but_no_innings_or_team(make):
    tables = live.build_match_tables(
        live.without_repeats(live.flatten_feed(feed(make)))
    )
    assert values(tables["matches"], "match_id") == ["8", "9", None]
    totals = values(
        tables["innings"], "match_id", "batting_team", "total_runs", "wickets"
    )
    assert totals == [("9", "owl", 5, 1), (None, "owl", 6, 0)]
    assert values(tables["deliveries"], "delivery_seq") == [1, 1, 2, 3]
    assert values(tables["dismissals"], "delivery_seq", "bowler_id") == [(2, "zed")]


def test_micro_batch_scans_events_and_stored_innings_once(
    spark, make, tmp_path, monkeypatch
):
    archive = {name: make(name) for name in ("innings", "dismissals")} | {
        "matches": make("matches", {}),
        "deliveries": make.deliveries({"batter_id": "bo", "runs_batter": 3}),
        "players": make.players("ana", "bo", "zed"),
        "teams": make.policies.teams,
    }
    landing_dir = str(tmp_path / "feed")
    warehouse = Warehouse(spark, tmp_path / "tables")
    leaderboards.publish_archive(archive, warehouse)
    feed(make).write.parquet(landing_dir)
    scanned_tables = []
    original_counted = sink.counted

    def spy_counted(df):
        scanned_tables.extend({file.split("/")[-4] for file in df.inputFiles()})
        return original_counted(df)

    monkeypatch.setattr(sink, "counted", spy_counted)
    updater = leaderboards.make_leaderboard_updater(archive["teams"])
    ball_feed.start(
        read_ball_feed_stream(spark, landing_dir), warehouse, [updater]
    ).awaitTermination()
    for name in (ball_feed.EVENTS, "batting_innings", "bowling_innings"):
        assert scanned_tables.count(name) == 1, name
    leaders_df = (
        leaderboards.read_standings(warehouse).where("position = 1").drop("position")
    )
    assert values(leaders_df) == [
        ("lb_best_bowling", "zed", "1/4", "9"),
        ("lb_highest_scores", "ana", "4", "9"),
        ("lb_highest_totals", "owl", "5", "9"),
        ("lb_most_runs", "ana", "4", None),
        ("lb_most_wickets", "zed", "1", None),
    ]
