"""Connected components of a graph represented as a DataFrame of edges.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), whose iteration count grows with the logarithm of the graph size rather than its diameter. Before each
iteration, every batch of edges is contracted locally, which removes most edges of a dense graph without a shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from tickerlake.operators.skew import skew_safe_left_join
from tickerlake.sources.workspace import materialize

# A parent with more children (e.g. a giant component's hub) is a hot key, so its edges are not shuffled to one task.
MAX_CHILDREN = 100_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each connected `node` with its component's minimum node as `component`."""
    parent_edges_df = edges_df.toDF("node", "parent").filter(
        col("node") != col("parent")
    )
    while True:
        parent_edges_df = materialize(
            parent_edges_df.mapInPandas(_contract_batches, parent_edges_df.schema)
        )
        if _is_star_forest(parent_edges_df):
            break
        parent_edges_df = _small_star(_large_star(parent_edges_df))
    members_df = parent_edges_df.select("node", col("parent").alias("component"))
    return members_df.union(members_df.select("component", "component")).distinct()


def contract_edges(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge list with the same connectivity, linking each non-root node to its component's minimum."""
    endpoint_codes, nodes = pd.factorize(np.concatenate([first, second]), sort=True)
    first, second = endpoint_codes.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[first] != root[second]).any():
        np.minimum.at(
            root,
            np.maximum(root[first], root[second]),
            np.minimum(root[first], root[second]),
        )
        while (root != root[root]).any():
            root = root[root]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def _contract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        nodes, parents = contract_edges(
            batch["node"].to_numpy(), batch["parent"].to_numpy()
        )
        yield pd.DataFrame({"node": nodes, "parent": parents})


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node has exactly one parent, treating each parent as its own parent."""
    assignments_df = edges_df.union(edges_df.select("parent", "parent"))
    return (
        assignments_df.groupBy("node")
        .agg((F.min("parent") != F.max("parent")).alias("torn"))
        .filter("torn")
        .isEmpty()
    )


def _get_min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to that parent's minimum parent, if it has one."""
    grandparents_df = _get_min_parents(edges_df).withColumnRenamed("node", "parent")
    joined_df = skew_safe_left_join(edges_df, grandparents_df, "parent", MAX_CHILDREN)
    return joined_df.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    child_node = when(col("parent") == col("least"), col("node")).otherwise(
        col("parent")
    )
    joined_df = edges_df.join(_get_min_parents(edges_df), "node")
    return joined_df.select(
        child_node.alias("node"), col("least").alias("parent")
    ).distinct()
