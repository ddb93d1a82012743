"""Connected components of an edge list, in Spark or, for bounded graphs within a single task, in NumPy."""

import numpy as np
from pyspark.sql import DataFrame

from wiresift.llm.corpus import store
from wiresift.operators import graphs


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node from 0 to `n_nodes - 1` with the smallest node id in its connected component."""
    roots = np.arange(n_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    return roots


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Run `graphs.connected_components`, freeing each step's shuffle files as soon as its result is materialized."""
    return graphs.connected_components(edges_df, store)
