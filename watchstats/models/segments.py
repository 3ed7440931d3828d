"""Segment viewers by the local hours at which they watch."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstats.functions.aggregates import HOURS, hour_counts
from watchstats.scratch import materialize_with_aggregates

# Squared distances below this are floating-point error from averaging identical vectors.
_DISTANCE_EPSILON = 1e-24


def cluster_viewers_by_hour(
    plays: DataFrame, segments: int = 5, restarts: int = 3
) -> DataFrame:
    """Cluster viewers by the share of their plays in each hour, keeping the best of `restarts` runs of k-means.

    Returns one row per viewer with `plays`, `segment` and the `squared_distance` to the segment's centroid. No segment
    is empty unless there are fewer distinct hourly distributions than segments.
    """
    shares = F.transform("hours", lambda count: count / F.col("plays"))
    hourly_counts = plays.groupBy("user_id").agg(
        F.count("*").alias("plays"), hour_counts().alias("hours")
    )
    viewers, totals = materialize_with_aggregates(
        hourly_counts.select("user_id", "plays", shares.alias("shares")),
        rows=F.count("*"),
    )

    assignments = viewers.withColumn("segment", F.lit(0))
    if totals.rows > 1:
        features_df = viewers.withColumn("features", array_to_vector("shares"))
        models = [
            KMeans(k=segments, seed=seed, maxIter=60, predictionCol="segment").fit(
                features_df
            )
            for seed in range(restarts)
        ]
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        assignments = _fill_empty_segments(
            best_model.transform(features_df).drop("features"), segments
        )
    return _with_centroid_distance(assignments).select(
        "user_id", "plays", "segment", "squared_distance"
    )


def _with_centroid_distance(assignments: DataFrame) -> DataFrame:
    centroids = assignments.groupBy("segment").agg(
        F.array(*[F.avg(F.col("shares")[h]) for h in HOURS]).alias("centre")
    )
    squared_diffs = F.zip_with(
        "shares", "centre", lambda share, mean: (share - mean) * (share - mean)
    )
    squared_distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    # There is one centroid per segment, so the table is small enough to broadcast.
    return assignments.join(F.broadcast(centroids), "segment").withColumn(
        "squared_distance", squared_distance
    )


def _fill_empty_segments(assignments: DataFrame, segments: int) -> DataFrame:
    """Fill each cluster that k-means left empty with the viewers at the point farthest from its current centroid."""
    used_segments = {
        row.segment for row in assignments.select("segment").distinct().collect()
    }
    for segment in sorted(set(range(segments)) - used_segments):
        farthest = (
            _with_centroid_distance(assignments)
            .orderBy(F.desc("squared_distance"), "user_id")
            .first()
        )
        if farthest.squared_distance < _DISTANCE_EPSILON:
            break
        should_reassign = F.col("shares") == F.lit(farthest.shares)
        assignments = assignments.withColumn(
            "segment", F.when(should_reassign, segment).otherwise(F.col("segment"))
        )
    return assignments
