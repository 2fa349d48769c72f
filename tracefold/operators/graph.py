"""Connected groups: senders who wrote in the same conversation blocks.

Listing every pair of co-writers would grow with the square of a block's
sender count.  Each block instead links its senders to the block's smallest
sender (a star), which connects exactly the same sets with one edge per
sender and block.  ``connected_components`` then contracts the links with
alternating large-star and small-star steps, which need a number of steps
that grows with the logarithm of the group sizes, also on long chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracefold.sources.storage import checkpoint_root

BLOCK_KEY = ["export_id", "conv_seq"]


def _reattach(links: DataFrame, with_self: bool) -> DataFrame:
    """Link each node's neighbours ``b`` (and the node) to the smallest of them all."""
    smallest = links.groupBy("a").agg(F.min("b").alias("_least"))
    smallest = smallest.select(F.col("a").alias("_node"), F.least("a", "_least").alias("_least"))
    smallest = smallest.checkpoint()  # as a stored table, so that Spark can split a node with many links in the join
    moved = links.join(smallest, F.col("a") == F.col("_node"))
    if with_self:  # every link has a > b, so the smallest neighbour is below the node
        moved = moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("_least").alias("b"))
    else:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b"))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component``: every node of ``links(a, b)`` with the smallest node it reaches.

    Direction, repeats, self-links and nulls in ``links`` do not matter; a node
    that has links to itself only is not returned.  Each step rewrites at most
    two links per link and is checkpointed; the driver sees counts only.
    """
    checkpoint_root(links.sparkSession)
    links = (
        links.where("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    mark = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark or seen[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        mark = seen
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _reattach(_reattach(both, with_self=False), with_self=True).checkpoint()


def sender_star_edges(messages: DataFrame) -> DataFrame:
    """Links ``(a, b)``: each block's senders linked to its smallest sender."""
    writers = messages.select(*BLOCK_KEY, "sender_email").distinct()
    hubs = writers.groupBy(*BLOCK_KEY).agg(F.min("sender_email").alias("b"))
    return writers.join(hubs, BLOCK_KEY).select(F.col("sender_email").alias("a"), "b")


def sender_network_components(messages: DataFrame) -> DataFrame:
    """``sender_email, component_id, component_size`` for every sender.

    ``component_id`` is the smallest address (by code point) in the sender's
    component; a sender linked to nobody forms a component of one.
    """
    linked = connected_components(sender_star_edges(messages))
    senders = messages.select(F.col("sender_email").alias("node")).distinct()
    labels = senders.join(linked, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("sender_email"),
        F.col("component").alias("component_id"),
        "component_size",
    )
