"""Iterative graph algorithms implemented with joins and aggregations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatehouse.operators.keyed import skew_join
from slatehouse.sources.scratch import materialize

_ITERATIONS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``component``) for an undirected graph of (``source``, ``target``) edges.

    Each component is identified by its minimum node, which is omitted from the output. Alternates
    the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014): the edge count never grows, and a path graph converges in O(log n) iterations.
    """
    node = F.col("node")
    lower = F.col("lower")
    min_neighbour = F.col("least")
    links = edges.select(
        F.greatest("source", "target").alias("node"),
        F.least("source", "target").alias("lower"),
    )
    links = materialize(links.filter(node != lower).distinct())
    while not _is_star_forest(links):
        # Large-star: redirect each edge to the minimum neighbour of its lower endpoint.
        parents = _min_neighbours(links).withColumnRenamed("node", "lower")
        links = skew_join(links, parents, ["lower"], "left")
        links = links.select(node, F.coalesce(min_neighbour, lower).alias("lower"))
        # Small-star: connect each node and its lower neighbours to the minimum among them.
        links = skew_join(links, _min_neighbours(links), ["node"]).select(
            F.when(lower == min_neighbour, node).otherwise(lower).alias("node"),
            min_neighbour.alias("lower"),
        )
        links = materialize(links.distinct())
    return links.withColumnRenamed("lower", "component")


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("lower").alias("least"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with an edge to a lower node has degree one."""
    endpoints = links.select(
        F.posexplode(F.array("node", "lower")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("links") > 1)).isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Return (``node``, ``score``) after ``iterations`` of weighted PageRank from uniform scores.

    ``nodes`` must hold unique, non-null ``node`` values, and ``edges`` unique (``source``,
    ``target``) pairs with a ``weight``. Dangling nodes distribute their score across all nodes.

    A node's score is the sum of its incoming contributions plus a base score common to all nodes.
    A virtual teleport node holds the base score, so each iteration is a single join and sum.
    """
    nodes = materialize(nodes)
    num_nodes = max(nodes.count(), 1)
    teleport = _null_safe_key(F.lit(None).cast(nodes.schema["node"].dataType))
    transitions = materialize(
        _build_transition_weights(nodes, edges, teleport, num_nodes, damping)
    )
    ranks = (
        nodes.sparkSession.range(1)
        .select(teleport, F.lit(1 / num_nodes))
        .toDF("source", "amount")
    )
    for iteration in range(1, iterations + 1):
        ranks = (
            skew_join(transitions, ranks, ["source"])
            .groupBy(F.col("target").alias("source"))
            .agg(F.sum(F.col("amount") * F.col("share")).alias("amount"))
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
            ranks = materialize(ranks)
    (base_score,) = (
        ranks.filter(F.col("source") == teleport).agg(F.sum("amount")).first()
    )
    score = F.coalesce("amount", F.lit(0.0)) + (base_score or 0.0)
    contributions = ranks.select("source.node", "amount")
    return nodes.join(contributions, "node", "left").select(
        "node", score.alias("score")
    )


def _build_transition_weights(
    nodes: DataFrame, edges: DataFrame, teleport: Column, num_nodes: int, damping: float
) -> DataFrame:
    """Return the ``share`` of its rank each ``source`` passes to each ``target`` per iteration."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    edge_shares = skew_join(edges, out_weights, ["source"]).select(
        _null_safe_key(F.col("source")).alias("source"),
        _null_safe_key(F.col("target")).alias("target"),
        (damping * F.col("weight") / F.col("total")).alias("share"),
    )
    teleport_prob = F.when(F.col("total").isNull(), 1.0).otherwise(1 - damping)
    sources = nodes.toDF("source").join(out_weights, "source", "left")
    node_shares = edge_shares.union(
        sources.select(
            _null_safe_key(F.col("source")), teleport, teleport_prob / num_nodes
        )
    )
    # Every node has the base score, so the teleport node's shares are the sum over all nodes.
    teleport_shares = node_shares.groupBy(teleport, "target").agg(F.sum("share"))
    return node_shares.union(teleport_shares)


def _null_safe_key(node: Column) -> Column:
    """Wrap ``node`` in a struct so that null matches in joins and can denote the teleport node."""
    return F.struct(node.alias("node"))
