"""Tests that forecasts are accurate on held-out matches and free of data leakage."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import coalesce, col, explode, lit, sequence, when

from scorebox.functions.scoring import is_format, opponent_of
from scorebox.models import forecasts, queries
from scorebox.sources.store import read_tables
from tests.support.tables import assert_same_rows, rows_of, run_sql, sorted_rows

CHASE_STATES_SQL = """
    WITH balls AS (
        SELECT *, coalesce(runs_total, 0) AS runs
        FROM dw_match_innings JOIN dw_match_info USING (match_id)
        WHERE upper(match_type) = 'T20' AND match_date >= '2022-01-01'
            AND match_winner_id IS NOT NULL
    ), targets AS (
        SELECT match_id, sum(runs) + 1 AS target FROM balls WHERE inning_id = 1 GROUP BY ALL
    ), breaks AS (
        SELECT DISTINCT match_id, over_no AS after FROM balls
        WHERE inning_id = 2 AND over_no BETWEEN 1 AND 19
    )
    SELECT match_id, after, (target - sum(runs) FILTER (over_no <= after))::BIGINT,
        count(dismissal_kind) FILTER (over_no <= after), match_winner_id = min(batting_team_id)
    FROM breaks JOIN targets USING (match_id) JOIN balls USING (match_id)
    WHERE inning_id = 2
    GROUP BY match_id, after, target, match_winner_id
"""

FIRST_INNINGS_SQL = """
    SELECT match_id, coalesce(sum(runs_total) FILTER (over_no <= 10), 0)::BIGINT,
        count(dismissal_kind) FILTER (over_no <= 10), coalesce(sum(runs_total), 0)::BIGINT
    FROM dw_match_innings JOIN dw_match_info USING (match_id)
    WHERE upper(match_type) = 'T20' AND inning_id = 1 AND over_no IS NOT NULL
        AND match_date {} '2022-01-01'
    GROUP BY match_id
    HAVING min(over_no) <= 10 AND max(over_no) > 10
"""


def load_t20_inputs(spark, folder):
    deliveries, matches = read_tables(
        spark, folder, "dw_match_innings", "dw_match_info"
    )
    return deliveries, matches.filter(is_format("T20"))


@pytest.fixture(
    params=["as stored", "with a hot match", "with matches loaded many times"]
)
def many_matches(request, spark, large_sample):
    """Enough T20 matches to measure accuracy. The hot key holds a third of the training rows."""
    deliveries, matches = load_t20_inputs(spark, large_sample)
    if request.param == "as stored":
        return deliveries, matches
    train_matches = matches.filter(col("match_date") < forecasts.SCORING_START_DATE)
    decided = sorted_rows(train_matches.dropna(subset="match_winner_id"), "match_id")
    sampled_ids = [match_id for (match_id,) in decided[::3]]
    if request.param == "with matches loaded many times":
        copies = when(
            col("match_id").isin(sampled_ids), 2 + col("match_id") % 7
        ).otherwise(1)
        duplicated = deliveries.withColumn("copy", explode(sequence(lit(1), copies)))
        return duplicated.drop("copy"), matches
    return deliveries.replace(sampled_ids, sampled_ids[0], "match_id"), matches


def run_chase_forecast(store, deliveries, matches):
    return forecasts.predict_chase_win_probability(
        store, forecasts.build_chase_states(deliveries, matches)
    )


def run_first_innings_forecast(store, deliveries, matches):
    return forecasts.forecast_first_innings(
        store, forecasts.build_halfway_states(deliveries, matches)
    )


def with_altered_outcomes(deliveries, matches, inning_id: int):
    """In held-out matches, flip the winner and score 6 per ball after over 10 of `inning_id`."""
    is_holdout = col("match_date") >= forecasts.SCORING_START_DATE
    is_future_ball = (
        is_holdout & (col("inning_id") == inning_id) & (col("over_no") > 10)
    )
    flipped_winner = when(is_holdout, opponent_of("match_winner_id"))
    return (
        deliveries.join(matches, "match_id")
        .withColumn("runs_total", when(is_future_ball, 6).otherwise(col("runs_total")))
        .select(deliveries.columns),
        matches.withColumn(
            "match_winner_id", coalesce(flipped_winner, "match_winner_id")
        ),
    )


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_predicts_win_probability_after_each_over_of_holdout_chases(
    request, spark, tables
):
    folder = request.getfixturevalue(tables)

    scored = sorted_rows(queries.chase_win_probability(spark, folder))

    assert [row[:-1] for row in scored] == sorted_rows(
        run_sql(folder, CHASE_STATES_SQL)
    )
    assert all(0 <= row[-1] <= 1 for row in scored)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_forecasts_every_holdout_first_innings(request, spark, tables):
    folder = request.getfixturevalue(tables)

    scored = sorted_rows(queries.first_innings_score_forecast(spark, folder))

    assert [row[:-1] for row in scored] == sorted_rows(
        run_sql(folder, FIRST_INNINGS_SQL.format(">="))
    )
    assert all(
        runs_at_10 <= predicted < np.inf for _, runs_at_10, _, _, predicted in scored
    )


def test_win_probability_model_is_accurate_and_saved(spark, store, many_matches):
    scored = run_chase_forecast(store, *many_matches)

    won, probability = np.array(rows_of(scored, "chase_won", "win_probability")).T
    mse = np.mean((probability - won) ** 2)
    assert mse < 0.19
    metrics = store.report("chase_win_probability_error").first()
    assert metrics.mean_squared_error == pytest.approx(mse)
    (model_path,) = Path(store.path("models/chase_win_probability")).iterdir()
    assert (
        PipelineModel.load(str(model_path)).stages[0].getInputCols()
        == forecasts.CHASE_FEATURES
    )


def test_forecast_totals_beat_mean_and_run_rate_baselines(
    spark, store, many_matches, large_sample
):
    train_totals = [
        row[-1] for row in rows_of(run_sql(large_sample, FIRST_INNINGS_SQL.format("<")))
    ]

    scored = run_first_innings_forecast(store, *many_matches)

    _, runs_at_10, _, final_runs, predicted = np.array(rows_of(scored)).T
    mae = np.abs(predicted - final_runs).mean()
    assert mae < 0.8 * np.abs(np.mean(train_totals) - final_runs).mean()
    assert mae < np.abs(2 * runs_at_10 - final_runs).mean()
    metrics = store.report("first_innings_forecast_error").first()
    assert metrics.mean_absolute_error == pytest.approx(mae)


def test_win_probability_has_no_leakage_from_later_overs_or_result(
    spark, store, sample
):
    tables = load_t20_inputs(spark, sample)

    baseline, altered = (
        sorted_rows(
            run_chase_forecast(store, *inputs).filter("over_no <= 10").drop("chase_won")
        )
        for inputs in (tables, with_altered_outcomes(*tables, inning_id=2))
    )

    assert_same_rows(altered, baseline)


def test_forecast_total_has_no_leakage_from_later_overs_or_result(spark, store, sample):
    tables = load_t20_inputs(spark, sample)

    baseline, altered = (
        sorted_rows(run_first_innings_forecast(store, *inputs).drop("final_runs"))
        for inputs in (tables, with_altered_outcomes(*tables, inning_id=1))
    )

    assert_same_rows(altered, baseline)


@pytest.mark.parametrize("earlier_matches", [0, 1])
def test_forecasts_handle_empty_or_minimal_training_data(
    spark, store, sample, earlier_matches
):
    deliveries, matches = load_t20_inputs(spark, sample)
    chase_matches = matches.join(
        deliveries.filter("inning_id = 2"), "match_id", "left_semi"
    )
    decided = chase_matches.dropna(subset="match_winner_id")
    is_train = col("match_date") < forecasts.SCORING_START_DATE
    train_matches = decided.filter(is_train).orderBy("match_id").limit(earlier_matches)
    matches = train_matches.union(decided.filter(~is_train))

    probabilities = rows_of(
        run_chase_forecast(store, deliveries, matches), "win_probability"
    )
    totals = rows_of(
        run_first_innings_forecast(store, deliveries, matches),
        "runs_at_10",
        "predicted_runs",
    )

    assert probabilities and all(
        0 <= probability <= 1 for (probability,) in probabilities
    )
    assert totals and all(
        runs_at_10 <= predicted < np.inf for runs_at_10, predicted in totals
    )
