"""Connected components for small in-memory graphs and distributed edge DataFrames."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.session import save_state


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components connected by edges ``(left, right)``, updating ``roots`` in place.

    ``roots`` maps each node to the smallest node in its component.
    """
    while True:
        left, right = roots[left], roots[right]
        disconnected = left != right
        if not disconnected.any():
            return
        left = left[disconnected]
        right = right[disconnected]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges ``(node, root)``, return one row per node with its component's smallest node.

    The smallest node itself has no output row. In each iteration, every node picks its smallest
    neighbour as its parent, shortcuts to its grandparent, and rewires its other edges to the
    parents of their endpoints (based on Liu and Tarjan, 2019). The number of iterations is
    logarithmic in component size, and no component is ever collected into a single task.
    """
    edges = input_edges.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    ).where("node <> root")
    edges = save_state(edges.distinct())
    while True:
        parents = save_state(edges.groupBy("node").agg(F.min("root").alias("parent")))
        joined_df = edges.join(parents, "node").join(
            parents.toDF("root", "above"), "root", "left"
        )
        src = F.when(F.expr("root = parent"), F.col("node")).otherwise(F.col("parent"))
        dst = F.coalesce("above", "root")
        rewired_edges = joined_df.select(
            F.greatest(src, dst).alias("node"),
            F.least(src, dst).alias("root"),
            F.expr("root <> parent OR above IS NOT NULL").alias("moved"),
        ).where("node <> root")
        edges = save_state(
            rewired_edges.groupBy("node", "root").agg(F.max("moved").alias("moved"))
        )
        if not edges.where("moved").count():
            return edges.drop("moved")
