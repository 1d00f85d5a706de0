"""Withdrawing matches must avoid redundant parsing, writes and scans."""

import pytest

from creaseline.operators import people, screening
from creaseline.plans import withdrawal
from creaseline.plans.changes import ChangeSet
from creaseline.plans.rebuild import load_tables
from creaseline.plans.tables import BASE_TABLES, MATCH_TABLES, MENTIONS, MENTIONS_TABLE
from creaseline.queries import jobs
from creaseline.sinks import warehouse as sink
from creaseline.sinks.layout import Bucketing
from creaseline.sinks.upserts import Upsert
from creaseline.sinks.warehouse import Warehouse
from tests.builders import (
    TEAMS,
    VENUES,
    ball,
    match_document,
    file_rows,
    turn,
    values,
    write_data_folder,
)


def test_finds_duplicates_without_reparsing_files(spark, tmp_path, monkeypatch):
    match = match_document(turn([ball(1)]))
    undated_match = match_document(turn([ball(1)]), dates=None)
    bodies = {
        "1.json": match,
        "2.json": match,
        "3.json": match_document(turn([ball(2)])),
    }
    # The malformed body and the null body are synthetic test cases.
    files = file_rows(
        bodies | {"4.json": undated_match, "5.json": undated_match, "6.json": "{"}
    )
    files += [files[1], files[0] | {"file_name": "7.json", "body": None}]
    parse_calls = []
    original_parse_files = screening.parse_files

    def spy_parse_files(files_df):
        parse_calls.append(files_df)
        return original_parse_files(files_df)

    def assert_and_abort(duplicates_df, warehouse, *_):
        assert values(duplicates_df) == [
            ("2", "1", 4, True),
            ("2", "1", 4, True),
            ("3", "1", 4, False),
        ]
        assert len(parse_calls) == 1
        assert warehouse.bucketing("deliveries") == Bucketing("match_id", 1)
        raise InterruptedError

    tables = {"match_files": files, "team_policy": TEAMS, "venue_policy": VENUES}
    monkeypatch.setattr(screening, "parse_files", spy_parse_files)
    monkeypatch.setattr(jobs, "STAT_TABLES", {})
    monkeypatch.setattr(jobs, "open_ledgers", lambda *_: None)
    monkeypatch.setattr(withdrawal, "withdraw_matches", assert_and_abort)
    with pytest.raises(InterruptedError):
        jobs.withdraw_matches(spark, write_data_folder(tmp_path, tables))


@pytest.mark.parametrize("buckets", [None, 3])
def test_deletes_mentions_in_single_scan(spark, make, tmp_path, monkeypatch, buckets):
    alias_match = match_document(
        turn([ball(6, batter="Annie")] * 3), registry={"people": {"Annie": "ana"}}
    )
    intake = make.intake(
        {"100.json": match_document(turn([ball(1)])), "200.json": alias_match}
    )
    warehouse = Warehouse(spark, tmp_path)
    table_builders = {
        name: BASE_TABLES[name] for name in (*MATCH_TABLES, "players")
    } | MENTIONS_TABLE
    load_tables(intake, make.policies, warehouse, table_builders, buckets=buckets)
    scan_counts, original_counted = [], sink.counted

    def spy_counted(df):
        plan_leaves = (
            df._jdf.queryExecution().optimizedPlan().collectLeaves().toString()
        )
        scan_counts.append(plan_leaves.count("is_fallback"))
        return original_counted(df)

    monkeypatch.setattr(sink, "ROWS_WORTH_A_JOB", 1)
    monkeypatch.setattr(sink, "counted", spy_counted)
    with warehouse.release() as release:
        match_upsert = Upsert(
            release, spark.sql("VALUES ('200'), ('200'), (NULL) AS t(match_id)")
        )
        withdrawal.recompute_register_entries(
            ChangeSet(match_upsert, {n: warehouse[n].limit(0) for n in MATCH_TABLES})
        )
    assert max(scan_counts) == 1
    remaining_df = intake.documents.where("match_id = '100'")
    assert values(warehouse[MENTIONS]) == values(people.mentions_by_match(remaining_df))
    assert values(warehouse["players"]) == values(people.players(remaining_df))
