"""Cluster users into behavioral segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatehouse.operators.ordering import with_row_number
from slatehouse.plans.dimensions import VERB
from slatehouse.sources.scratch import materialize


def segment_users(
    events: DataFrame, verbs: DataFrame, num_segments: int = 4, seed: int = 7
) -> DataFrame:
    """Assign each user a k-means ``segment`` based on their share of events per verb category.

    ``distance`` is the Euclidean distance from the user's feature vector to the segment centroid.
    """
    categories = verbs.select("verb_category").dropna().distinct()
    categories = with_row_number(categories, ["verb_category"], "axis", start=0)
    feature_indices = F.transform(
        F.array_repeat(F.lit(0), categories.count()), lambda _, i: i
    )
    counts = F.col("counts")
    total = F.col("event_count")
    shares = F.transform(feature_indices, lambda i: F.zeroifnull(counts[i]) / total)
    profiles = materialize(
        VERB.look_up(events, verbs.join(categories, "verb_category", "left"), "axis")
        .dropna(subset=["user_id", "axis"])
        .groupBy("user_id", "axis")
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("event_count"),
            F.map_from_entries(F.collect_list(F.struct("axis", "count"))).alias(
                "counts"
            ),
        )
        .select("user_id", total, shares.alias("profile"))
    )
    if profiles.isEmpty():
        return profiles.drop("profile").withColumns(
            {"segment": F.lit(0), "distance": F.lit(0.0)}
        )
    profiles = profiles.withColumn("features", array_to_vector("profile"))
    model = KMeans(k=num_segments, seed=seed, tol=1e-3, predictionCol="segment").fit(
        profiles
    )
    assignments = model.transform(profiles)

    # Recompute the centroids, because the model's cluster centers predate the final assignment.
    centroid = vector_to_array(Summarizer.mean(F.col("features")))
    centroids = F.broadcast(assignments.groupBy("segment").agg(centroid.alias("mean")))
    squared_diffs = F.zip_with("profile", "mean", lambda x, mean: (x - mean) ** 2)
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assignments.join(centroids, "segment").select(
        "user_id", "event_count", "segment", distance.alias("distance")
    )
