"""Connected components, within a task and across a cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, when

from glossmill.operators.joins import join_lookup
from glossmill.scratch import checkpoint


def merge_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Link pairs of rows. Before and after, a row's label is the first row of its component."""
    while (apart := labels[left] != labels[right]).any():
        left = labels[left[apart]]
        right = labels[right[apart]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((jumped := labels[labels]) != labels).any():
            labels = jumped
    return labels


def component_roots(links: DataFrame) -> DataFrame:
    """Turn links (node, other) with ``other < node`` into (node, root), for all nodes but roots.

    The root is the smallest node of a component. In each pass a node takes its smallest neighbour
    as its parent. Its link to that parent jumps on to the grandparent, and its other links move
    to the parents of their two ends, until only stars are left. Links never multiply, paths halve,
    and no step gathers the neighbours of a node.
    """
    links = checkpoint(links.select("node", "other").distinct())
    while True:
        parents = links.groupBy("node").agg(F.min("other").alias("parent"))
        linked = join_lookup(links, parents, ["node"])
        linked = join_lookup(linked, parents.toDF("other", "above"), ["other"], "left")
        near = when(col("other") == col("parent"), col("node")).otherwise(col("parent"))
        far = coalesce("above", "other")
        moved = (col("other") != col("parent")) | isnotnull("above")
        links = checkpoint(
            linked.filter(near != far)
            .select(
                greatest(near, far).alias("node"),
                least(near, far).alias("other"),
                moved.alias("moved"),
            )
            .groupBy("node", "other")
            .agg(F.max("moved").alias("moved"))
        )
        if not links.filter("moved").count():
            return links.select("node", col("other").alias("root"))
