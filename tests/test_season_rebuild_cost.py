"""Rebuilding seasons and reporting the changes must not reprocess every delivery."""

import pytest

from creaseline.operators import screening
from creaseline.queries import jobs
from creaseline.sinks.layout import Bucketing
from tests.builders import values

SCHEMA = "match_id string, runs bigint, extras bigint, overs double"


def test_late_season_rebuild_parses_once_and_buckets_deliveries(
    spark, awkward_dir, monkeypatch
):
    parse_calls = []
    original_parse_files = screening.parse_files

    def spy_parse_files(files_df):
        parse_calls.append(files_df)
        return original_parse_files(files_df)

    def assert_and_abort(intake, seasons, warehouse, *_):
        assert len(parse_calls) == 1
        assert warehouse.bucketing("deliveries") == Bucketing("match_id", 1)
        raise InterruptedError

    monkeypatch.setattr(screening, "parse_files", spy_parse_files)
    monkeypatch.setattr(jobs, "open_ledgers", lambda *_: None)
    monkeypatch.setattr(jobs, "rebuild_seasons", assert_and_abort)
    with pytest.raises(InterruptedError):
        jobs.rebuild_late_seasons(spark, awkward_dir)
