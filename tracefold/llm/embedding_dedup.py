"""Near-duplicate embeddings by spherical k-means cells.

Centroids are fitted on a bounded sample.  Every vector joins its ``PROBES``
nearest cells, and cosines are computed in double precision between the vectors
of a cell, block by block.  A pair that shares several cells counts in the first
of them.  A link is missed only if two vectors share none of their nearest
cells, which is very rare for cosines near 1.

Identical vectors are merged first and counted, so many copies of one vector
cost no more than one.  Vectors that are null, empty, zero or hold null or
non-finite components link with nothing; neither do vectors of different length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracefold.llm.links import groups_of_links, links_in_groups
from tracefold.sources.storage import checkpoint_root

#: Vectors that the centroids are fitted on, and cells that each vector joins.
SAMPLE_ROWS, PROBES = 20_000, 4


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.array(vectors.tolist(), dtype=np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of tiny or huge values stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_centroids(vectors: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Unit centroids of unit ``vectors``; starts from evenly spaced rows."""
    centroids = vectors[np.linspace(0, len(vectors) - 1, cells).astype(int)]
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centroids)
    return centroids


def embedding_duplicates(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    similarity: float = 0.95,
    sample_rows: int = SAMPLE_ROWS,
    probes: int = PROBES,
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    ``n_links`` counts the other rows with a cosine of at least ``similarity``,
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks the
    row with that id.  A row without an id links with nothing and is kept.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    classes = rows.where(usable).groupBy("vector").agg(
        F.min("vec_id").cast("long").alias("id"), F.count(F.lit(1)).alias("weight")
    )
    classes = classes.checkpoint()
    sample = classes.orderBy(F.xxhash64("id")).limit(sample_rows).select("vector").toPandas()["vector"]
    cells = int(np.clip(np.sqrt(classes.count()), 1, max(1, sample_rows // 8)))
    centroids = {}
    for length, same in sample.groupby(sample.map(len)):
        centroids[length] = spherical_centroids(_unit(same), min(cells, len(same)))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, same in batch.groupby(batch["vector"].map(len)):
                known = centroids.get(length)
                if known is None:  # a length so rare that the sample missed it: one cell for all
                    nearest = np.zeros((len(same), 1), int)
                else:
                    near = _unit(same["vector"]) @ known.T
                    nearest = np.argpartition(-near, min(probes, near.shape[1]) - 1, axis=1)[:, :probes]
                yield same.assign(cells=list(np.sort(nearest) + length * 1_000_000))

    assigned = classes.mapInPandas(assign, "vector array<double>, id long, weight long, cells array<long>")
    members = assigned.withColumn("group", F.explode("cells"))

    def linked(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
        close = _unit(left["vector"]) @ _unit(right["vector"]).T >= similarity
        here, a, b = left["group"].iloc[0], np.stack(left["cells"]), np.stack(right["cells"])
        for k in range(a.shape[1]):
            for j in range(b.shape[1]):
                earlier = np.where(a[:, k] < here, a[:, k], -1)
                close &= earlier[:, None] != b[None, :, j]
        return close

    found = groups_of_links(links_in_groups(members, linked))
    copies = classes.join(found, "id", "left").select(
        F.col("vector").alias("_vector"),
        (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    repeated = copies.where("n_links > 0").checkpoint()
    joined = rows.join(repeated, F.when(usable, F.col("vector")) == F.col("_vector"), "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
