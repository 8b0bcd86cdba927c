"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The
number of iterations grows logarithmically with path length, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickloom.plans.reuse import materialize, materialize_with_metrics
from tickloom.plans.skew import join_lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (``node``, ``other``), label each connected ``node`` with the minimum node of its ``component``."""
    edges = edges.filter("node <> other")
    while True:
        symmetric_edges = materialize(
            edges.selectExpr(
                "inline(array(struct(node, other), struct(other AS node, node AS other)))"
            ).distinct()
        )
        nodes, metrics = materialize_with_metrics(
            _min_neighbours(symmetric_edges),
            tangled=expr("count_if(component < node AND degree > 1)"),
        )
        # Converged once every node is a local minimum or a leaf: each component is then a single star.
        if metrics["tangled"] == 0:
            return nodes.select("node", "component")
        edges = _small_star(materialize(_large_star(symmetric_edges, nodes)))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        expr("least(node, min(other)) AS component"), expr("count(*) AS degree")
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    ascending_edges = join_lookup(
        edges.filter("other > node"), nodes, ["node"], size="degree"
    )
    return ascending_edges.selectExpr("other AS node", "component AS other").distinct()


def _small_star(descending_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = join_lookup(
        descending_edges, _min_neighbours(descending_edges), ["node"], size="degree"
    )
    return joined_df.selectExpr(
        "IF(other = component, node, other) AS node", "component AS other"
    )
