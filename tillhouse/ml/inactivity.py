"""User inactivity (churn) prediction.

Training labels are derived from the event history: features are computed as of one horizon ago, and users
are labelled by whether they have been active since. The fitted model then scores their current features.
"""

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    floor,
    isnotnull,
    least,
    lit,
    log1p,
    when,
)

from tillhouse.functions.times import days_between
from tillhouse.operators.events import latest_time
from tillhouse.sources.scratch import materialize

HORIZON_DAYS = 28


def _aggregate_user_features(days_ago: int, horizon: int) -> Column:
    """Aggregate a user's daily activity into features as of `days_ago`, or null if they had no events by then."""
    before_cutoff = col("age") >= days_ago
    recency_days = F.min(when(before_cutoff, col("idle"))) - days_ago
    active_days = count_if(before_cutoff)
    recently_active_days = count_if(before_cutoff & (col("age") < days_ago + horizon))
    event_count = F.sum(when(before_cutoff, col("events")))
    log_features = map(
        log1p, [recency_days, active_days, recently_active_days, event_count]
    )
    return when(active_days > 0, array(recency_days / horizon, *log_features))


def _fit_logistic_score(training_data: DataFrame, features: Column) -> Column:
    """Fit a logistic regression on `label` and return the predicted probability as an expression of `features`.

    Falls back to the smoothed base rate if the training data is empty or has only one class.
    """
    num_users, num_inactive = training_data.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if num_inactive in (0, num_users):
        return lit((num_inactive + 1) / (num_users + 2))
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(training_data)
    # Round to remove floating-point noise from nondeterministic gradient summation order across tasks.
    intercept, *weights = (
        round(float(weight), 6) for weight in [model.intercept, *model.coefficients]
    )
    margin = intercept + sum(features[i] * weight for i, weight in enumerate(weights))
    return 1 / (1 + exp(-margin))


def predict_inactivity(events: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Return each known user's `score`: the probability of no activity in the `horizon` days after `events` ends."""
    days_since_event = days_between(col("event_time"), latest_time(events))
    user_features = materialize(
        events.where(isnotnull("user_id"))
        .withColumn("idle", days_since_event)
        .groupBy("user_id", floor("idle").alias("age"))
        .agg(F.min("idle").alias("idle"), count("*").alias("events"))
        .groupBy("user_id")
        .agg(
            _aggregate_user_features(horizon, horizon).alias("then"),
            _aggregate_user_features(0, horizon).alias("now"),
            (F.min("age") >= horizon).cast("double").alias("label"),
        )
    )
    training_data = user_features.where(isnotnull("then")).select(
        array_to_vector("then").alias("features"), "label"
    )
    return user_features.select(
        "user_id", _fit_logistic_score(training_data, col("now")).alias("score")
    )


def with_outcome(
    scores: DataFrame,
    history: DataFrame,
    holdout: DataFrame,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Add `stayed_away`: true if the user has no `holdout` events in the `horizon` days after `history` ends."""
    elapsed = col("event_time") - latest_time(history)
    in_horizon = (elapsed > lit(timedelta(0))) & (
        elapsed <= lit(timedelta(days=horizon))
    )
    active_users = (
        holdout.where(in_horizon)
        .select("user_id", lit(False).alias("stayed_away"))
        .distinct()
    )
    return scores.join(active_users, "user_id", "left").fillna({"stayed_away": True})


def compute_calibration(outcomes: DataFrame, num_bins: int = 10) -> DataFrame:
    """Return the user count, mean score and observed inactivity rate for each `score` bin."""
    score_bin = least(floor(col("score") * num_bins) + 1, lit(num_bins)).cast("int")
    return outcomes.groupBy(score_bin.alias("band")).agg(
        count("*").alias("users"),
        avg("score").alias("mean_score"),
        avg(col("stayed_away").cast("double")).alias("stayed_away_share"),
    )
