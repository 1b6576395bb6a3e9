"""In-play T20 forecasts, trained on earlier matches and evaluated on later ones."""

import datetime
import logging
import uuid

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    lit,
    sqrt,
    when,
    zeroifnull,
)

from scorebox.functions import scoring
from scorebox.functions.scoring import T20_OVERS, WICKETS_PER_INNINGS, total
from scorebox.operators.joins import skew_safe_join
from scorebox.schemas import BALL_KEY, INNINGS_KEY
from scorebox.sources.scratch import materialize
from scorebox.sources.store import Store

log = logging.getLogger(__name__)

# Train/test cutoff: matches before this date are used for training, and the rest are scored.
SCORING_START_DATE = datetime.date(2022, 1, 1)

HALFWAY_OVERS = T20_OVERS // 2

CHASE_FEATURES = ["pressure", "time_in_hand", "wickets_cost", "collapse"]
SCORE_FEATURES = ["true_runs_at_10", "true_wickets_at_10", "balls_at_10"]

_METRIC_COLUMNS = ("runs", "wickets", "true_runs", "true_wickets")


def build_chase_states(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Build the state and `CHASE_FEATURES` of each decided chase after every over but the last."""
    is_chase = col("inning_id") == 2
    match_window = Window.partitionBy("match_id")
    decided_matches = matches.select(
        "match_id", "match_date", "match_winner_id"
    ).dropna()

    def running_total(column: str) -> Column:
        over_window = match_window.orderBy(asc_nulls_last("over_no"))
        return F.sum(when(is_chase, col(column))).over(over_window)

    def runs_needed(column: str) -> Column:
        return (
            F.sum(when(~is_chase, col(column))).over(match_window)
            + 1
            - running_total(column)
        )

    chasing_team = F.min(when(is_chase, col("team_id"))).over(match_window)
    states = (
        _aggregate_by_ball(
            deliveries.filter(col("inning_id").isin(1, 2)), decided_matches
        )
        .groupBy(*INNINGS_KEY, when(is_chase, col("over_no")).alias("over_no"))
        .agg(
            *(F.sum(name).alias(name) for name in _METRIC_COLUMNS),
            F.min("team_id").alias("team_id"),
        )
        .join(decided_matches, "match_id")
        .select(
            "match_id",
            "over_no",
            runs_needed("runs").alias("runs_needed"),
            running_total("wickets").alias("wickets_lost"),
            (col("match_winner_id") == chasing_team).alias("chase_won"),
            "match_date",
            runs_needed("true_runs").alias("truly_needed"),
            (running_total("true_wickets") / WICKETS_PER_INNINGS).alias("share_out"),
        )
        .filter(col("over_no").between(1, T20_OVERS - 1) & isnotnull("runs_needed"))
    )
    # The standard deviation of remaining runs grows with sqrt(overs left); scale features to match.
    scale = sqrt(T20_OVERS - col("over_no"))
    return states.withColumns(
        {
            "pressure": col("truly_needed") / scale,
            "time_in_hand": scale,
            "wickets_cost": col("share_out") * scale,
            "collapse": col("share_out") ** 3,
        }
    )


def predict_chase_win_probability(
    store: Store,
    states: DataFrame,
    scoring_start_date: datetime.date = SCORING_START_DATE,
) -> DataFrame:
    """Train on earlier `build_chase_states` rows and predict `win_probability` for later ones.

    Saves the model and publishes the mean squared error as `chase_win_probability_error`.
    Falls back to a probability of 0.5 if there is no training data.
    """
    model_name = "chase_win_probability"
    labelled = states.withColumn("label", col("chase_won").cast("double"))
    train_df, test_df = _split(labelled, scoring_start_date)
    if train_df.isEmpty():
        test_df = test_df.withColumn("win_probability", lit(0.5))
    else:
        estimator = LogisticRegression(regParam=0.01, family="binomial")
        predictions = _train_and_save(
            store, model_name, estimator, CHASE_FEATURES, train_df
        ).transform(test_df)
        test_df = predictions.withColumn(
            "win_probability", 1 - vector_to_array("probability")[0]
        )
    error = col("win_probability") - col("label")
    _publish_metrics(store, model_name, test_df, mean_squared_error=error**2)
    return test_df.select(
        "match_id",
        "over_no",
        "runs_needed",
        "wickets_lost",
        "chase_won",
        "win_probability",
    )


def build_halfway_states(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Build `SCORE_FEATURES` and `final_runs` for each first innings that went past halfway."""
    is_first_half = col("over_no") <= HALFWAY_OVERS
    match_dates = matches.select("match_id", "match_date").dropna()
    return (
        _aggregate_by_ball(
            deliveries.filter((col("inning_id") == 1) & isnotnull("over_no")),
            match_dates,
        )
        .groupBy("match_id")
        .agg(
            *(
                total(when(is_first_half, col(name))).alias(f"{name}_at_10")
                for name in _METRIC_COLUMNS
            ),
            count_if(is_first_half).alias("balls_at_10"),
            avg(when(is_first_half, col("copies"))).alias("copies"),
            F.sum("runs").alias("final_runs"),
            F.sum(when(~is_first_half, col("true_runs"))).alias("true_runs_to_come"),
        )
        .dropna(subset=["copies", "true_runs_to_come"])
        .join(match_dates, "match_id")
    )


def forecast_first_innings(
    store: Store,
    states: DataFrame,
    scoring_start_date: datetime.date = SCORING_START_DATE,
) -> DataFrame:
    """Train on earlier `build_halfway_states` rows and add `predicted_runs` to later ones.

    Saves the model and publishes the mean absolute error as `first_innings_forecast_error`.
    If there is no training data, assumes the second half scores as many runs as the first.
    """
    model_name = "first_innings_forecast"
    labelled = states.withColumn("label", col("true_runs_to_come"))
    train_df, test_df = _split(labelled, scoring_start_date)
    if train_df.isEmpty():
        test_df = test_df.withColumn("prediction", col("true_runs_at_10"))
    else:
        estimator = LinearRegression(regParam=0.1, solver="normal")
        test_df = _train_and_save(
            store, model_name, estimator, SCORE_FEATURES, train_df
        ).transform(test_df)
    # Assume the rest of the innings has the same duplication factor as the first half.
    remaining_runs = col("copies") * greatest("prediction", lit(0.0))
    test_df = test_df.withColumn("predicted_runs", col("runs_at_10") + remaining_runs)
    abs_error = F.abs(col("predicted_runs") - col("final_runs"))
    _publish_metrics(store, model_name, test_df, mean_absolute_error=abs_error)
    return test_df.select(
        "match_id", "runs_at_10", "wickets_at_10", "final_runs", "predicted_runs"
    )


def _aggregate_by_ball(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Aggregate to one row per ball in `matches`, with the source row count in `copies`.

    `runs` and `wickets` sum over duplicates, consistent with the reports. The models use only the
    `true_` columns, which average over duplicates, so repeated loads of a match do not bias them.
    """
    runs = zeroifnull("runs_total")
    wicket = scoring.is_wicket().cast("int")
    return (
        skew_safe_join(deliveries, matches, "match_id", "left_semi")
        .groupBy(*BALL_KEY)
        .agg(
            F.sum(runs).alias("runs"),
            F.sum(wicket).alias("wickets"),
            avg(runs).alias("true_runs"),
            avg(wicket).alias("true_wickets"),
            count("*").alias("copies"),
            F.min("batting_team_id").alias("team_id"),
        )
    )


def _split(
    states: DataFrame, scoring_start_date: datetime.date
) -> tuple[DataFrame, DataFrame]:
    states = materialize(states, "match-states")
    is_train = col("match_date") < scoring_start_date
    return states.filter(is_train), states.filter(~is_train)


def _train_and_save(
    store: Store,
    model_name: str,
    estimator: Estimator,
    features: list[str],
    train_df: DataFrame,
) -> PipelineModel:
    """Fit `estimator` and save the model in a new folder under `models/<model_name>`."""
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    model = Pipeline(stages=[assembler, estimator]).fit(train_df)
    now = datetime.datetime.now(datetime.UTC)
    path = store.path(f"models/{model_name}/{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}")
    model.save(path)
    log.info("Saved %s", path)
    return model


def _publish_metrics(
    store: Store, model_name: str, predictions: DataFrame, **losses: Column
) -> None:
    """Publish and log the mean of each loss over `predictions`."""
    metrics = predictions.agg(
        count_distinct("match_id").alias("matches"),
        *(avg(loss).alias(metric_name) for metric_name, loss in losses.items()),
    )
    log.info(
        "%s: %s",
        model_name,
        store.publish(f"{model_name}_error", metrics).first().asDict(),
    )
