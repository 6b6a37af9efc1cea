"""Recommend products using item-based collaborative filtering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatehouse.operators.keyed import skew_join, top_n_per_key
from slatehouse.operators.ordering import with_row_number
from slatehouse.operators.overlap import count_cooccurrences, with_item_counts
from slatehouse.plans.dimensions import PRODUCT
from slatehouse.sources.scratch import materialize

_SCORE_TYPE = "decimal(18, 15)"


def recommend(events: DataFrame, products: DataFrame, top_n: int = 3) -> DataFrame:
    """Recommend to each user the ``top_n`` highest-scoring active products they haven't used.

    Products are compared by the cosine similarity of their user sets. A candidate's score is the
    sum of its similarities to the products the user has used, with ties broken by popularity.
    Users with the same products get the same recommendations, so each distinct product set is
    scored only once.
    """
    active_products = products.filter("is_active")
    interactions = PRODUCT.only_known(
        events.select("user_id", "product").dropna(), active_products
    )
    interactions = materialize(interactions.distinct())
    user_baskets = interactions.groupBy("user_id").agg(
        F.sort_array(F.collect_set("product")).alias("used")
    )
    baskets = materialize(user_baskets.select("used").distinct())

    cosine = F.col("shared") / F.sqrt("holders_a") / F.sqrt("holders_b")
    similarities = with_item_counts(
        count_cooccurrences(interactions, ["user_id"], "product")
    )
    # Cast to decimal so that scores don't depend on summation order.
    similarities = similarities.select(
        "item_a", F.col("item_b").alias("product"), cosine.cast(_SCORE_TYPE)
    )
    related = skew_join(
        baskets.withColumn("item_a", F.explode("used")), similarities, ["item_a"]
    )

    # Fall back to popular products if too few are related. Taking the top size(used) + top_n
    # leaves enough candidates after used products are filtered out.
    popularity_ranks = _rank_by_popularity(PRODUCT.names(active_products), interactions)
    fallback_ranks = F.explode(
        F.sequence(F.lit(1), F.size("used") + top_n).cast("array<long>")
    )
    popular = skew_join(
        baskets.withColumn("rank", fallback_ranks), popularity_ranks, ["rank"]
    )
    scored = (
        popular.select("used", "product", F.lit(0).cast(_SCORE_TYPE).alias("score"))
        .union(related.drop("item_a"))
        .filter(~F.array_contains("used", F.col("product")))
        .groupBy("used", "product")
        .agg(F.sum("score").cast("double").alias("score"))
    )
    ranked = skew_join(scored, popularity_ranks, ["product"]).withColumnRenamed(
        "product", "product_name"
    )
    top_products = top_n_per_key(ranked, ["used"], [F.desc("score"), "rank"], top_n)
    return skew_join(user_baskets, top_products, ["used"]).select(
        "user_id", "place", "product_name", "score"
    )


def _rank_by_popularity(product_names: DataFrame, interactions: DataFrame) -> DataFrame:
    """Assign each ``product`` a 1-based ``rank`` by descending user count, then by name."""
    user_counts = product_names.join(
        interactions.groupBy("product").count(), "product", "left"
    )
    return with_row_number(user_counts, [F.desc("count"), "product"], "rank").drop(
        "count"
    )
