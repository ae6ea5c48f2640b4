"""Connected components by alternating star contractions (Kiveris et al., 2014), in a logarithmic number of steps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, least

from modelyard.plans.sizing import skew_join
from modelyard.plans.workspace import materialize_as_parquet, discard


def component_roots(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    ``input_edges`` has two columns of non-null nodes. Each step aggregates a node's minimum neighbour and joins it
    back instead of collecting adjacency lists. Every step is materialized, so executor loss recomputes at most one.
    """
    node_columns = input_edges.columns
    edges = materialize_as_parquet(
        input_edges.select(
            greatest(*node_columns).alias("high"), least(*node_columns).alias("low")
        ).filter("high > low")
    )
    while not _is_forest_of_stars(edges):
        # Connect each node's larger neighbours to its minimum neighbour (large-star), then the smaller ones (small-star).
        edges = _rewire_edges(edges, "low", high="high", low="coalesce(lowest, low)")
        edges = _rewire_edges(
            edges, "high", high="if(low = lowest, high, low)", low="lowest"
        )
    return edges.toDF("node", "root")


def _rewire_edges(edges: DataFrame, join_key: str, high: str, low: str) -> DataFrame:
    """Replace the materialized edges with new ones computed by the SQL expressions ``high`` and ``low``.

    The expressions may reference ``lowest``, the minimum of the smaller neighbours of the ``join_key`` endpoint.
    """
    min_neighbours = materialize_as_parquet(
        edges.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("lowest"))
    )
    new_edges = skew_join(
        edges, min_neighbours, [join_key], ["high", "low"]
    ).selectExpr(f"{high} AS high", f"{low} AS low")
    rewired = materialize_as_parquet(new_edges.distinct())
    discard(edges)
    discard(min_neighbours)
    return rewired


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    nodes = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, hangs)"
    ).groupBy("node")
    return (
        nodes.agg((bool_or("hangs") & (count("*") > 1)).alias("unsettled"))
        .filter("unsettled")
        .count()
        == 0
    )
