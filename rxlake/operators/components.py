"""Connected components for graphs of arbitrary size and topology."""

from pyspark.sql import DataFrame

from rxlake.operators.frames import observe_counts, summarize
from rxlake.operators.joins import lookup
from rxlake.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node linked to another by a (source, target) edge with its component's representative node.

    Returns the columns node and label. The graph is contracted until no edges remain: each iteration
    merges every node into the lowest-hash node among itself and its neighbors (local contraction, Lacki,
    Mirrokni and Wlodarczyk, 2018). This shrinks the graph by a constant factor, so even long chains
    converge in O(log n) iterations.
    """
    merge_mappings = []
    edges, edge_count = _materialize_edges(edges)
    while edge_count:
        merge_mappings.append(
            materialize(_select_merge_targets(edges, seed=len(merge_mappings)))
        )
        for endpoint in ("source", "target"):
            endpoint_labels = merge_mappings[-1].selectExpr(
                f"node AS {endpoint}", "label"
            )
            edges = (
                lookup(edges, endpoint_labels, [endpoint])
                .drop(endpoint)
                .withColumnRenamed("label", endpoint)
            )
        edges, edge_count = _materialize_edges(edges)

    labels = (
        merge_mappings.pop()
        if merge_mappings
        else edges.selectExpr("source AS node", "target AS label")
    )
    for mapping in reversed(merge_mappings):
        final_labels = labels.selectExpr("node AS label", "label AS final")
        labels = lookup(mapping, final_labels, ["label"]).selectExpr(
            "node", "coalesce(final, label) AS label"
        )
    return labels


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    endpoint_exprs = (
        "least(source, target) AS source",
        "greatest(source, target) AS target",
    )
    distinct_edges, observation = observe_counts(
        edges.filter("source <> target").selectExpr(*endpoint_exprs).distinct(),
        edges="count(*)",
    )
    return materialize(distinct_edges), observation.get["edges"]


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def build_rank_struct(node_col: str) -> str:
        return f"named_struct('rank', xxhash64({seed}, {node_col}), 'node', {node_col})"

    candidates = edges.selectExpr(
        "explode(array(source, target)) AS node",
        f"least({build_rank_struct('source')}, {build_rank_struct('target')}) AS best",
    )
    return summarize(candidates, ["node"], label="min(best).node")
