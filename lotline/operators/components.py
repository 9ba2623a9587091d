"""Connected components of a graph of any size and diameter."""

from collections.abc import Iterator
from functools import partial
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.operators.partitioning import skew_join
from lotline.session import register_module_by_value
from lotline.sources.scratch import materialize

register_module_by_value(__name__)

# Arrow batches that a task holds in memory at a time: one million edges with Spark's defaults.
BATCHES_PER_CHUNK = 100


def with_components(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a `component` column that is equal for two rows if and only if `edges` connects their nodes.

    `edges` has two columns of the same type as `node_col`. Each component is labelled with one of its nodes.
    """
    labels = _component_labels(edges).toDF(node_col, "component")
    return skew_join(df, labels, node_col, "left").withColumn(
        "component", F.coalesce("component", node_col)
    )


def _component_labels(edges: DataFrame) -> DataFrame:
    """Contract the graph until no edges remain, then propagate the final labels back to the original nodes.

    Each step range-partitions the edges, which splits the edges of a high-degree node and co-locates
    similar node ids. Every task contracts each of its local components into one root. A node that
    appears in several tasks connects their roots, and those edges form the next, much smaller graph.
    """
    node_type = edges.dtypes[0][1]
    root_mappings = []
    for step in count():
        edges = edges.toDF("a", "b").where("a != b").distinct()
        sorted_edges = edges.repartitionByRange("a", "b").sortWithinPartitions("a", "b")
        contracted = sorted_edges.mapInPandas(
            partial(_contract, step), f"node {node_type}, root {node_type}"
        )
        roots = materialize(
            contracted.groupBy("node").agg(
                F.expr("sort_array(collect_set(root)) AS roots")
            )
        )
        root_mappings.append(roots.selectExpr("node", "roots[0] AS root"))
        edges = roots.where("size(roots) > 1").selectExpr("roots[0]", "explode(roots)")
        if edges.isEmpty():
            break
    labels = root_mappings.pop()
    for parents in reversed(root_mappings):
        joined = skew_join(parents, labels.toDF("root", "label"), "root", "left")
        labels = joined.selectExpr("node", "coalesce(label, root) AS root")
    return labels


def _contract(step: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map nodes to local roots, chosen by a hash salted with `step` so node id order cannot slow convergence."""
    batches = iter(batches)
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        endpoints, nodes = pd.factorize(pd.concat(chunk).to_numpy().ravel())
        by_priority = np.argsort(
            pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(step)),
            kind="stable",
        )
        endpoints = np.argsort(by_priority)[endpoints]
        nodes = nodes[by_priority]
        yield pd.DataFrame(
            {
                "node": nodes,
                "root": nodes[
                    find_component_roots(endpoints[::2], endpoints[1::2], len(nodes))
                ],
            }
        )


def find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the lowest node id in the component of each node in `range(n_nodes)`."""
    parent = np.arange(n_nodes)
    while (parent[src] != parent[dst]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[src], parent[dst]),
            np.minimum(parent[src], parent[dst]),
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return parent
