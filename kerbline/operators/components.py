"""Connected components of a graph of any size and diameter."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.operators.kernels import make_component_finder
from kerbline.sources.scratch import materialize

# Number of edges that a task holds in memory at a time.
CHUNK_EDGES = 1_000_000


def connected_components(edges: DataFrame, near: Sequence[str] = ()) -> DataFrame:
    """Label each `node` in the undirected edges (a, b) with its `component`, identified by a representative node.

    Edges are sorted into chunks, and each chunk contracts its local components to root nodes. A node shared by
    two chunks creates an edge between its roots, and these edges form the next, much smaller graph.
    The number of passes does not depend on the graph's diameter. Passing sort columns in `near` that co-locate
    neighbouring edges keeps chunks compact, so two passes are usually enough.
    """
    contractions = []
    chunked_edges = edges.orderBy(*near, "a", "b").select("a", "b")
    for seed in count():
        roots = chunked_edges.mapInArrow(
            make_component_finder(CHUNK_EDGES, seed), "node bigint, root bigint"
        )
        # A node has one row per chunk that it occurs in, regardless of its degree.
        node_window = Window.partitionBy("node").orderBy("root")
        roots = materialize(
            roots.withColumns(
                {
                    "component": F.first("root").over(node_window),
                    "copy": F.row_number().over(node_window),
                }
            )
        )
        contractions.append(roots.filter("copy = 1").select("node", "component"))
        root_edges = roots.filter("root != component")
        if not (n_root_edges := root_edges.count()):
            break
        # Fuller chunks contract more per pass, so avoid spreading a small graph over many partitions.
        sorted_edges = (
            root_edges.selectExpr("component AS a", "root AS b")
            .distinct()
            .orderBy("a", "b")
        )
        chunked_edges = sorted_edges.coalesce(math.ceil(n_root_edges / CHUNK_EDGES))

    labels = contractions.pop()
    for contraction in reversed(contractions):
        merges = labels.selectExpr("node AS component", "component AS merged_into")
        labels = contraction.join(merges, "component", "left").selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return labels


def with_component(
    df: DataFrame, node: str, edges: DataFrame, near: Sequence[str] = ()
) -> DataFrame:
    """Add the `component` of each row's `node`. An isolated node forms its own component."""
    labels = connected_components(edges, near).withColumnRenamed("node", node)
    return df.join(labels, node, "left").withColumn(
        "component", F.coalesce("component", node)
    )
