"""Churn prediction: the probability that a viewer has no plays within a given horizon.

The model needs no future labels. It trains on features as of one horizon earlier, labelled by whether each viewer then
churned, and scores the current features.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstats.scratch import materialize, materialize_with_aggregates


def predict_churn(plays: DataFrame, as_of: date, horizon_days: int = 14) -> DataFrame:
    """Return `idle_days` and the probability of no play within the horizon, for viewers with a play before `as_of`."""
    active_days = materialize(
        plays.filter(F.col("folder_date") < as_of)
        .select("user_id", "folder_date")
        .distinct()
    )
    train_df, label_stats = materialize_with_aggregates(
        _build_churn_features(active_days, as_of - timedelta(horizon_days)),
        rate=F.avg("label"),
    )
    viewers_df = _build_churn_features(active_days, as_of)
    if 0 < (label_stats.rate or 0) < 1:
        viewers_df = (
            LogisticRegression(regParam=0.002, maxIter=50, tol=1e-4)
            .fit(train_df)
            .transform(viewers_df)
        )
        probability = vector_to_array("probability")[1]
    else:
        # The training set is empty or has only one class, so fall back to a Poisson model at each viewer's own rate.
        probability = F.exp(-F.col("rate") * horizon_days)
    return viewers_df.select(
        "user_id", "idle_days", probability.alias("lapse_probability")
    )


def _build_churn_features(active_days: DataFrame, as_of: date) -> DataFrame:
    """Build each viewer's `features` from activity before `as_of`. `label` is 1 if there is none on or after it."""
    days_ago = F.when(
        F.col("folder_date") < as_of, F.datediff(F.lit(as_of), "folder_date")
    )
    idle_days = F.col("idle_days")
    visit_rate = F.col("rate")
    # The third feature is based on the expected number of missed visits, given the viewer's historical visit rate.
    features = F.array(
        F.log(idle_days),
        F.log(visit_rate),
        F.log1p(visit_rate * idle_days),
        F.log1p("recent_days"),
    )
    return (
        active_days.groupBy("user_id")
        .agg(
            F.min(days_ago).alias("idle_days"),
            (F.count(days_ago) / (F.max(days_ago) - F.min(days_ago) + 7)).alias("rate"),
            F.sum(F.exp(-days_ago / 7)).alias("recent_days"),
            (F.max("folder_date") < as_of).cast("double").alias("label"),
        )
        .filter(idle_days.isNotNull())
        .withColumn("features", array_to_vector(features))
    )
