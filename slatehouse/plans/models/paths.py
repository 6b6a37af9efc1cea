"""Models of learners' transitions between consecutive events within a session."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatehouse.operators.graph import page_rank
from slatehouse.operators.keyed import skew_join
from slatehouse.operators.ordering import pair_consecutive_events
from slatehouse.operators.sessions import SESSION_GAP
from slatehouse.sources.scratch import materialize


def verb_transitions(events: DataFrame, max_gap: timedelta = SESSION_GAP) -> DataFrame:
    """Compute verb transition counts and probabilities per product.

    ``is_prediction`` flags the most likely next verb for each product and verb.
    """
    state_columns = ["product", "verb"]
    transition_counts = materialize(
        pair_consecutive_events(events, ["user_id", "product"], ["verb"], max_gap)
        .groupBy(
            "product",
            F.col("this.verb").alias("verb"),
            F.col("next.verb").alias("next_verb"),
        )
        .agg(F.count("*").alias("transition_count"))
    )
    state_stats = transition_counts.groupBy(*state_columns).agg(
        F.sum("transition_count").alias("total"),
        F.min_by("next_verb", F.struct(-F.col("transition_count"), "next_verb")).alias(
            "likeliest"
        ),
    )
    return skew_join(transition_counts, state_stats, state_columns).select(
        *transition_counts.columns,
        (F.col("transition_count") / F.col("total")).alias("probability"),
        (F.col("next_verb") == F.col("likeliest")).alias("is_prediction"),
    )


def content_rank(
    events: DataFrame, max_gap: timedelta = SESSION_GAP, iterations: int = 20
) -> DataFrame:
    """Compute the PageRank of each (product, object) pair in the learner transition graph."""
    node_columns = ["product", "object"]

    def to_node(event_column: str) -> Column:
        return F.col(event_column).dropFields("time_stamp")

    nodes = (
        events.dropna(subset=["user_id", *node_columns])
        .select(*node_columns)
        .distinct()
    )
    edges = (
        pair_consecutive_events(events, ["user_id"], node_columns, max_gap)
        .select(to_node("this").alias("source"), to_node("next").alias("target"))
        .filter(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    nodes = nodes.select(F.struct(*node_columns).alias("node"))
    return page_rank(nodes, materialize(edges), iterations).select("node.*", "score")
