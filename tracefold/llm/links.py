"""Links between similar rows, found inside groups of candidates.

A group may hold any number of rows.  It is cut into parts of bounded size, and
each pair of parts is one block for one task, so a very large group spreads over
many tasks.  A block returns one row per linked member, not one per link: how
many rows it links with, and the smallest id it reaches there.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracefold.operators.graph import connected_components

PART_ROWS = 1000


def _roots(links: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id that each row and each column of ``links`` reaches."""
    while True:
        low = np.minimum(left, np.where(links, right, left[:, None]).min(axis=1, initial=np.iinfo(np.int64).max))
        up = np.minimum(right, np.where(links, low[:, None], right).min(axis=0, initial=np.iinfo(np.int64).max))
        if (low == left).all() and (up == right).all():
            return low, up
        left, right = low, up


def links_in_groups(
    members: DataFrame,
    linked: Callable[[pd.DataFrame, pd.DataFrame], np.ndarray],
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """``id, root, links`` for members with links; a member can come from several blocks.

    ``members`` has the columns ``group`` (long), ``id`` (long, not null, once in a
    group), ``weight`` (rows that the member stands for) and what ``linked`` compares.
    ``linked`` returns a truth matrix for two frames of members; ``links`` sums the
    weights of the members linked.
    """

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        first, second = rows["first"].iloc[0], rows["second"].iloc[0]
        rows = rows.sort_values("id")
        left, right = rows[rows["part"] == first], rows[rows["part"] == second]
        if not len(left) or not len(right):
            return pd.DataFrame({"id": [], "root": [], "links": []}, dtype="int64")
        found = linked(left, right)
        if first == second:
            np.fill_diagonal(found, False)
        low, up = _roots(found, left["id"].to_numpy(), right["id"].to_numpy())
        counts = found @ right["weight"].to_numpy()
        result = pd.DataFrame({"id": left["id"], "root": low, "links": counts})
        if first != second:
            back = left["weight"].to_numpy() @ found
            result = pd.concat([result, pd.DataFrame({"id": right["id"], "root": up, "links": back})])
        return result[result["links"] > 0]

    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("_size")).where("_size > 1")
    sizes = sizes.checkpoint()  # as a stored table, so that Spark can split a large group in the join below
    parts = F.ceil(F.col("_size") / part_rows).cast("int")
    blocks = (
        members.join(sizes, "group")
        .withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumn("first", F.least("part", "_other"))
        .withColumn("second", F.greatest("part", "_other"))
        .drop("_other", "_size")
    )
    return blocks.groupBy("group", "first", "second").applyInPandas(block, "id long, root long, links long")


def groups_of_links(found: DataFrame) -> DataFrame:
    """``id, links, component``: each linked member's links and the smallest id it reaches."""
    found = found.checkpoint()
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    reached = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    return counts.join(reached.withColumnRenamed("node", "id"), "id")
