"""Test the predictive models for holdout accuracy and data leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from creaseline.models import awards, forecasts
from creaseline.queries.ratings_sql import CHASE_OVERS, FIRST_INNINGS, TOP_SCORERS
from creaseline.sources.dataset import Dataset
from tests.builders import values
from tests.duck import as_tuples, run_sql


def train_test_rows(data_dir, sql) -> tuple[list, list]:
    rows = as_tuples(run_sql(data_dir, sql))
    return [row[1:] for row in rows if row[0]], sorted(
        row[1:] for row in rows if not row[0]
    )


def mean_squared_error(predictions, rows) -> float:
    return np.mean((np.array(predictions) - [row[-1] for row in rows]) ** 2)


def modify_test_period(df, data: Dataset, column: str, new_value: str):
    """Overwrite a column for matches in the test period (2020 onwards)."""
    period_flags = data.matches.selectExpr(
        "match_id", "match_date >= '2020' AS is_later"
    )
    modified_col = F.expr(f"if(is_later, {new_value}, {column})")
    return (
        df.join(period_flags, "match_id")
        .withColumn(column, modified_col)
        .drop("is_later")
    )


@pytest.fixture(scope="module")
def sample(spark, sample_dir) -> Dataset:
    return Dataset(spark, sample_dir)


@pytest.fixture(scope="module")
def awkward(spark, awkward_dir) -> Dataset:
    return Dataset(spark, awkward_dir)


def run_forecast(model, data: Dataset, **overrides) -> list[tuple]:
    extra_table = "fielding_events" if model is awards.player_of_match else "innings"
    inputs = {
        name: getattr(data, name)
        for name in ("deliveries", "dismissals", extra_table, "matches")
    }
    return values(model(**inputs | overrides))


def test_chase_model_beats_base_rate_without_leaking_results_or_later_overs(sample):
    train_rows, test_rows = train_test_rows(sample.folder, CHASE_OVERS)
    actual = run_forecast(forecasts.chase_win_probability, sample)
    assert [row[:-1] for row in actual] == test_rows
    base_rate = np.mean(list({match: won for match, *_, won in train_rows}.values()))
    assert mean_squared_error(
        [row[-1] for row in actual], test_rows
    ) <= 0.7 * mean_squared_error(base_rate, test_rows)

    masked_result = run_forecast(
        forecasts.chase_win_probability,
        sample,
        matches=modify_test_period(
            sample.matches, sample, "winner", "'not ' || winner"
        ),
        innings=modify_test_period(sample.innings, sample, "total_runs", "0"),
        deliveries=modify_test_period(
            sample.deliveries, sample, "runs_total", "if(over_no > 9, 0, runs_total)"
        ),
    )
    assert [row[-1] for row in masked_result if row[1] <= 9] == pytest.approx(
        [row[-1] for row in actual if row[1] <= 9], abs=1e-3
    )


def test_projection_beats_mean_baseline_without_leaking_second_half(sample):
    train_rows, test_rows = train_test_rows(sample.folder, FIRST_INNINGS)
    actual = run_forecast(forecasts.projected_total, sample)
    assert [row[:-1] for row in actual] == test_rows
    train_mean = np.mean([row[-1] for row in train_rows])
    projections = [row[-1] for row in actual]
    assert mean_squared_error(projections, test_rows) <= 0.8**2 * mean_squared_error(
        train_mean, test_rows
    )

    masked_result = run_forecast(
        forecasts.projected_total,
        sample,
        innings=modify_test_period(sample.innings, sample, "total_runs", "0"),
        deliveries=modify_test_period(
            sample.deliveries, sample, "runs_total", "if(over_no > 9, 0, runs_total)"
        ),
    )
    assert [row[-1] for row in masked_result] == pytest.approx(projections)


def test_award_model_beats_top_scorer_baseline_without_leaking_test_labels(sample):
    def accuracy(rows):
        return np.mean(
            [label == predicted for _, label, predicted in rows if label is not None]
        )

    _, baseline_rows = train_test_rows(sample.folder, TOP_SCORERS)
    actual = run_forecast(awards.player_of_match, sample)
    assert [row[:2] for row in actual] == [row[:2] for row in baseline_rows]
    assert accuracy(actual) >= accuracy(baseline_rows) + 0.1

    masked_matches = modify_test_period(
        sample.matches, sample, "player_of_match", "NULL"
    )
    masked_result = run_forecast(awards.player_of_match, sample, matches=masked_matches)
    assert [row[-1] for row in masked_result] == [row[-1] for row in actual]


def test_predicts_award_for_unlabelled_match_in_training_period(make):
    matches = make("matches", {"player_of_match": "ana"}, {"match_id": "2"})
    deliveries = make.deliveries(
        {"runs_batter": 6}, {"match_id": "2", "runs_batter": 6}
    )
    actual = awards.player_of_match(
        deliveries, make("dismissals"), make("fielding"), matches
    )
    assert values(actual) == [("2", None, "ana")]


def test_models_return_valid_predictions_for_dirty_data(awkward):
    probabilities = run_forecast(forecasts.chase_win_probability, awkward)
    assert [row[:-1] for row in probabilities] == train_test_rows(
        awkward.folder, CHASE_OVERS
    )[1]
    assert all(0 <= row[-1] <= 1 for row in probabilities)

    totals = run_forecast(forecasts.projected_total, awkward)
    assert [row[:-1] for row in totals] == train_test_rows(
        awkward.folder, FIRST_INNINGS
    )[1]
    assert np.isfinite([row[-1] for row in totals]).all()

    participants = run_sql(
        awkward.folder,
        """SELECT match_id, unnest([batter_id, bowler_id]) FROM stored_deliveries
        WHERE NOT is_super_over""",
    )
    predicted_awards = {
        (match, player)
        for match, _, player in run_forecast(awards.player_of_match, awkward)
    }
    assert predicted_awards and predicted_awards <= set(as_tuples(participants))


def test_models_fall_back_to_baselines_without_training_data(awkward):
    matches = awkward.matches.where("match_date >= '2020'")
    probabilities = run_forecast(
        forecasts.chase_win_probability, awkward, matches=matches
    )
    assert {row[-1] for row in probabilities} == {0.5}
    totals = run_forecast(forecasts.projected_total, awkward, matches=matches)
    assert totals and all(
        projected == 2 * halfway for _, halfway, _, projected in totals
    )
    without_train_labels = awkward.matches.where(
        "match_date >= '2020' OR player_of_match IS NULL"
    )
    predicted_awards = run_forecast(
        awards.player_of_match, awkward, matches=without_train_labels
    )
    assert predicted_awards == train_test_rows(awkward.folder, TOP_SCORERS)[1]


def test_projection_trains_on_single_innings(make):
    balls = [{"match_id": match, "over_no": over} for match in "12" for over in (0, 10)]
    innings = [
        {"match_id": match, "legal_balls": 120, "total_runs": 150} for match in "12"
    ]
    projected = forecasts.projected_total(
        make.deliveries(*balls),
        make("dismissals"),
        make("innings", *innings),
        make(
            "matches", {"match_id": "1"}, {"match_id": "2", "match_date": "2020-01-01"}
        ),
    )
    assert values(projected) == [("2", 0, 150, 150.0)]
