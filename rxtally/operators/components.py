"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. The number of iterations
grows with the logarithm of a component's size, not with its diameter, and the number of edges
never grows.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, least, struct, when

from rxtally.sinks.tables import overwrite_table
from rxtally.storage import reliable_checkpoint, scratch_folder


def find_connected_components(edge_list_df: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the smallest node in its component.

    Roots and isolated nodes are omitted from the result.
    """
    endpoint_cols = edge_list_df.columns
    edges = edge_list_df.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    steps = (_large_star, _small_star)
    with scratch_folder(edge_list_df.sparkSession) as scratch_dir:
        for iteration in count():
            edges = overwrite_table(
                edges.filter("high != low").distinct(),
                scratch_dir,
                f"edges-{iteration}",
            )
            # A high-degree node's edges are partially aggregated before this shuffle. Materializing
            # the result makes it a plain join input, so Spark can split skewed nodes across tasks.
            nodes = overwrite_table(
                _min_neighbours(edges), scratch_dir, f"nodes-{iteration}"
            )
            if _is_star_forest(nodes):
                return reliable_checkpoint(edges.toDF("node", "root"))
            edges = steps[iteration % 2](edges, nodes)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `degree` and its smallest neighbour (`least`)."""
    directed_edges = (
        struct(col(src).alias("node"), col(dst).alias("neighbour"))
        for src, dst in (("high", "low"), ("low", "high"))
    )
    grouped = edges.select(inline(array(*directed_edges))).groupBy("node")
    return grouped.agg(F.count("*").alias("degree"), F.min("neighbour").alias("least"))


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = edges.join(nodes, col("low") == col("node"))
    return joined_df.select("high", least("least", "low").alias("low"))


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = edges.join(nodes, col("high") == col("node"))
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined_df.select(new_high.alias("high"), col("least").alias("low"))


def _is_star_forest(nodes: DataFrame) -> bool:
    """Return whether every node is a root or has exactly one edge, which leads to a root."""
    return nodes.filter("least < node AND degree > 1").isEmpty()
