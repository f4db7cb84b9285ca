"""Connected components by alternating large-star and small-star steps.

Each step is an aggregation and a join, so the edges of a high-degree node are never collected in
one task. The method follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyadlake.llm.steps import store


def _min_parents(edges: DataFrame) -> DataFrame:
    return store(edges.groupBy("node").agg(F.min("parent").alias("least")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined = edges.join(_min_parents(edges), "node")
    return joined.selectExpr(
        "IF(parent = least, node, parent) AS node", "least AS parent"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(
        _min_parents(edges).withColumnRenamed("node", "parent"), "parent", "left"
    )
    return joined.selectExpr("node", "coalesce(least, parent) AS parent")


def _count_star_violations(edges: DataFrame) -> tuple[int, int]:
    """Count the nodes with multiple parents and the nodes with both a parent and a child."""
    nodes = edges.selectExpr("stack(2, node, 1, parent, 0) AS (node, parents)")
    degrees = nodes.groupBy("node").agg(
        F.sum("parents").alias("parents"), F.count("*").alias("n")
    )
    violation_exprs = ("count_if(parents > 1)", "count_if(parents BETWEEN 1 AND n - 1)")
    return degrees.selectExpr(*violation_exprs).first()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column `edge_list` to `root`, the minimum node in its component.

    Roots have no row of their own. The iteration count is logarithmic in the longest path length.
    """
    edges = edge_list.toDF("a", "b").where("a != b")
    edges = store(
        edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS parent").distinct()
    )
    while any(violations := _count_star_violations(edges)):
        if violations[0]:
            edges = store(_small_star(edges))
        edges = store(_large_star(edges).distinct())
    return edges.withColumnRenamed("parent", "root")
