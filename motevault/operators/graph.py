"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motevault.scratch import materialize, materialize_with_count, release_tables


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in a ``source``/``target`` edge list.

    Self-loops are ignored. Each iteration contracts every node into the node with the lowest hash
    among itself and its neighbours. This shrinks the graph by a constant factor on average, so the
    iteration count is logarithmic in the graph size regardless of diameter (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020). Each component is labelled with the
    ID of one of its nodes.
    """
    mappings = []
    current_edges, edge_count = materialize_with_count(_symmetrize_edges(edges))
    while edge_count:
        mapping = materialize(
            current_edges.selectExpr(
                "source AS node", "explode(array(source, target)) AS choice"
            )
            .groupBy("node")
            .agg(
                F.expr(
                    f"min_by(choice, xxhash64(choice, {len(mappings)})) AS component"
                )
            )
        )
        mappings.append(mapping)
        previous_edges = current_edges
        for endpoint in ("source", "target"):
            lookup = mapping.selectExpr(f"node AS {endpoint}", "component")
            current_edges = (
                current_edges.join(lookup, endpoint)
                .drop(endpoint)
                .withColumnRenamed("component", endpoint)
            )
        current_edges, edge_count = materialize_with_count(
            current_edges.filter("source != target").distinct()
        )
        release_tables(previous_edges)

    if not mappings:
        return current_edges.selectExpr("source AS node", "target AS component")
    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        labels = mapping.join(final_labels, "component", "left").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    bidirectional_sql = "stack(2, source, target, target, source) AS (source, target)"
    return edges.filter("source != target").selectExpr(bidirectional_sql).distinct()
