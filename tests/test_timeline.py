"""Time bucketing must not change results. The reference SQL uses one window per full history."""

import pytest

from creaseline.operators import histories, timeline
from creaseline.queries import analysis_sql
from creaseline.sources.dataset import Dataset
from tests.builders import values
from tests.duck import assert_same_rows, run_sql

INPUTS = {
    histories.record_progression: ["innings", "matches"],
    histories.batting_form: ["deliveries", "matches"],
    histories.team_streaks: ["matches"],
    histories.player_team_spells: ["appearances", "matches"],
}


@pytest.mark.parametrize("history", INPUTS)
@pytest.mark.parametrize(
    ("data_dir", "era_size"),
    [("sample_dir", 25), ("awkward_dir", 3)],
    indirect=["data_dir"],
)
def test_small_time_buckets_match_reference_sql(spark, data_dir, era_size, history):
    dataset = Dataset(spark, data_dir)
    actual_df = history(
        *(getattr(dataset, name) for name in INPUTS[history]), era_size=era_size
    )
    expected = run_sql(data_dir, getattr(analysis_sql, history.__name__.upper()))
    assert_same_rows(actual_df.toArrow(), expected)


def test_single_skewed_date_is_split_into_ordered_time_buckets(spark):
    matches_df = spark.range(4000).selectExpr(
        "'0000-00-00' AS match_date", "string(id) AS match_id"
    )
    buckets = [
        bucket
        for _, bucket in values(
            timeline.assign_time_buckets(matches_df, era_size=500), "match_id", "era"
        )
    ]
    assert buckets == sorted(buckets)
    assert max(map(buckets.count, set(buckets))) < 1000
