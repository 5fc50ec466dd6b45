"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count
never increases, and even a long chain converges in a logarithmic number of steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.grouping import join_totals, with_salt, salt_bitmask
from tillhouse.session import scratch_folder
from tillhouse.sources.tables import save_with_metrics, set_aside


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, component_id)`` for each node that has a path to a node with a smaller id.

    ``input_edges`` has two id columns, in either order. ``component_id`` is the smallest reachable id;
    that node has no row itself. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    valid_edges = input_edges.toDF("one", "other").filter("one <> other")
    edges = valid_edges.selectExpr(
        "greatest(one, other) as node", "least(one, other) as other"
    )
    while True:
        edges = set_aside(edges.distinct(), "links")
        symmetric_edges = with_salt(
            edges.selectExpr("stack(2, node, other, other, node) as (node, other)"),
            "other",
        )
        neighbourhoods, metrics = save_with_metrics(
            _aggregate_neighbourhoods(symmetric_edges),
            scratch_folder(input_edges.sparkSession, "neighbourhoods"),
            F.expr("count_if(smallest < node and degree > 1) as unsettled"),
        )
        if not metrics["unsettled"]:
            return edges.withColumnRenamed("other", "component_id")
        edges = _small_star(_large_star(symmetric_edges, neighbourhoods))


def _aggregate_neighbourhoods(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.min("other").alias("smallest"), F.count("*").alias("degree"), salt_bitmask()
    )


def _large_star(symmetric_edges: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest id among the node and its neighbours."""
    larger_neighbours = join_totals(
        symmetric_edges.filter("other > node"), neighbourhoods, ["node"]
    )
    return larger_neighbours.select(F.col("other"), F.least("node", "smallest")).toDF(
        "node", "other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them. Edges must point to the smaller id."""
    edges = with_salt(edges, "other")
    joined = join_totals(edges, _aggregate_neighbourhoods(edges), ["node"])
    return joined.selectExpr("if(other = smallest, node, other)", "smallest").toDF(
        "node", "other"
    )


def with_components(df: DataFrame, id_column: str, components: DataFrame) -> DataFrame:
    """Add ``component_id`` from ``components``, defaulting to the row's own id when there is no match."""
    joined = df.join(components.withColumnRenamed("node", id_column), id_column, "left")
    return joined.withColumn("component_id", F.coalesce("component_id", id_column))
