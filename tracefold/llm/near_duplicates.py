"""Near-duplicate documents: Jaccard join of word shingles with banded MinHash signatures.

A signature gives each of several bands a string of MinHash values.  All strings have
one length, the longest at which two texts of the wanted similarity share a string in
some band with at least the target probability.  Texts that share one are candidates;
overlapping groups of them form a family.  Inside the families the shingle sets are
compared exactly, so every link returned is real.

Texts with equal shingles are merged first and counted.  Texts without words
link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracefold.llm.links import groups_of_links, links_in_groups
from tracefold.llm.shingles import mix, shingle_hashes
from tracefold.operators.graph import connected_components
from tracefold.sources.storage import checkpoint_root

SIMILARITY, TREES, DEPTH, RECALL = 0.8, 24, 12, 0.999


def prefix_length(similarity: float, trees: int, depth: int, recall: float) -> int:
    """Longest prefix at which a pair of that similarity meets with probability ``recall``."""
    for length in range(depth, 1, -1):
        if 1 - (1 - similarity**length) ** trees >= recall:
            return length
    return 1


def trie_nodes(hashes: np.ndarray, counts: np.ndarray, trees: int, length: int) -> np.ndarray:
    """Node of each tree (columns) for each text (rows); every text needs a shingle."""
    starts = np.cumsum(counts) - counts
    factors = mix(np.arange(1, trees * length + 1, dtype=np.uint64)) | np.uint64(1)
    nodes = np.zeros((len(counts), trees), np.uint64)
    scratch = np.empty_like(hashes)
    for k, factor in enumerate(factors):
        np.multiply(hashes, factor, out=scratch)
        least = np.minimum.reduceat(scratch, starts)
        nodes[:, k // length] = mix(nodes[:, k // length] + least + np.uint64(k // length + 1))
    return nodes


def _with_shared_shingles(left: pd.DataFrame, right: pd.DataFrame, similarity: float) -> np.ndarray:
    """Which pairs have at least ``similarity``: shared shingles counted by matrix products."""
    same = left is right or left["id"].equals(right["id"])
    frames = [left] if same else [left, right]
    sets = [np.frombuffer(x, "<u8") for frame in frames for x in frame["shingles"]]
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.bincount(column) > 1
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    split = 0 if same else len(left)
    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        held = np.zeros((len(sets), min(4096, int(shared.sum()) - start)), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        common += held[: len(left)] @ held[split:].T
    total = sizes[: len(left), None] + sizes[None, split:] - common
    return common >= similarity * total - 1e-6


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = SIMILARITY,
    trees: int = TREES,
    depth: int = DEPTH,
    recall: float = RECALL,
) -> DataFrame:
    """``doc_id, class_id, n_links`` for every row of ``docs``.

    ``n_links`` counts the other documents whose five-word shingles have a Jaccard
    similarity of at least ``similarity``; ``class_id`` is the smallest id reachable
    by such links.  A row without an id links with nothing.
    """
    checkpoint_root(docs.sparkSession)
    length = prefix_length(similarity, trees, depth, recall)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    named = texts.where("doc_id IS NOT NULL")

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for first, hashes, counts in shingle_hashes(batch["text"].tolist()):
                full = counts > 0
                if not full.any():
                    continue
                starts = (np.cumsum(counts) - counts)[full]
                prints = [np.add.reduceat(mix(hashes + np.uint64(n)), starts).view(np.int64) for n in (0, 1)]
                nodes = trie_nodes(hashes, counts[full], trees, length).view(np.int64)
                yield pd.DataFrame(
                    {"doc_id": ids[first : first + len(counts)][full], "print": prints[0], "check": prints[1], "nodes": list(nodes)}
                )

    signed = named.mapInPandas(sign, "doc_id long, print long, check long, nodes array<long>").checkpoint()
    classes = signed.groupBy("print", "check").agg(
        F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("weight"), F.min_by("nodes", "doc_id").alias("nodes")
    ).checkpoint()

    placed = classes.select("id", F.explode("nodes").alias("node"))
    hubs = placed.groupBy("node").agg(F.min("id").alias("b"), F.max("id").alias("_last")).where("b < _last")
    hubs = hubs.select("node", "b").checkpoint()  # stored, so that Spark can split a large node in the join
    family = connected_components(placed.join(hubs, "node").select(F.col("id").alias("a"), "b"))
    family = family.select(F.col("node").alias("id"), F.col("component").alias("group"))

    def collect_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for first, hashes, counts in shingle_hashes(batch["text"].tolist()):
                ends = np.cumsum(counts)
                sets = [np.unique(hashes[b - n : b]).tobytes() for b, n in zip(ends, counts, strict=True)]
                yield pd.DataFrame({"id": ids[first : first + len(counts)], "shingles": sets})

    # Only members of a family need their text again.  Ids repeat only where rows do.
    members = family.join(classes.select("id", "weight"), "id")
    wanted = named.join(members.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    sets = wanted.mapInPandas(collect_shingles, "id long, shingles binary")
    members = members.join(sets, "id").dropDuplicates(["id"])
    found = groups_of_links(
        links_in_groups(members, lambda left, right: _with_shared_shingles(left, right, similarity), part_rows=500)
    )
    result = classes.join(found, "id", "left").select(
        "print", "check", F.coalesce("component", "id").alias("class_id"),
        (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    result = result.where("n_links > 0").checkpoint()
    linked = signed.join(result, ["print", "check"]).select("doc_id", "class_id", "n_links")
    alone = texts.select("doc_id").join(linked.dropDuplicates(["doc_id"]), "doc_id", "left")
    return alone.select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id."""
    found = near_duplicates(docs, id_col, text_col, **settings)
    dropped = found.where("class_id != doc_id").select(F.col("doc_id").alias(id_col))
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)
