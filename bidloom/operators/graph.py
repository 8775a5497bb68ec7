"""Graph algorithms implemented as joins and aggregations, without collecting adjacency lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.operators.joins import lookup_join
from bidloom.sources.scratch import materialize, materialize_counted


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node with an edge ``(src, dst)`` to another node.

    Each component is labelled with one of its nodes. Uses randomised contraction (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020): each node merges into the node with the lowest hash
    among itself and its neighbours. Each iteration removes a constant fraction of the nodes, so even a long
    chain converges in a logarithmic number of iterations, each on a smaller graph. Alternate iterations compare
    node IDs instead, which lets a large component, whose label is small, absorb all its neighbours at once.
    """
    edges, edge_count = materialize_counted(_to_undirected(edges), "edges")
    mappings = []
    while edge_count or not mappings:
        iteration = len(mappings)
        src_key, dst_key = (
            f"struct(xxhash64({iteration}, {endpoint}), {endpoint} AS node)"
            for endpoint in ("src", "dst")
        )
        label_sql = (
            f"min(least({src_key}, {dst_key})).node"
            if iteration % 2
            else "min(least(src, dst))"
        )
        mapping = edges.groupBy("src").agg(F.expr(label_sql)).toDF("node", "component")
        mappings.append(mapping)
        for endpoint in ("src", "dst"):
            edges = _relabel(edges, endpoint, mapping)
        edges, edge_count = materialize_counted(_to_undirected(edges), "edges")

    labels = mappings.pop()
    for previous_mapping in reversed(mappings):
        labels = _relabel(previous_mapping, "component", labels)
    return labels


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float = 0.85,
    checkpoint_interval: int = 5,
) -> DataFrame:
    """Run a fixed number of PageRank iterations on undirected edges ``(src, dst, weight)``.

    Returns ``(node, score)``. Scores start uniform and sum to 1. They are materialized every
    ``checkpoint_interval`` iterations, which bounds both the plan size and the recomputation after executor loss.
    """
    arcs = _add_reverse_edges(edges, "weight")
    weighted_degrees = arcs.groupBy("src").agg(
        F.sum("weight").cast("double").alias("strength")
    )
    transition_prob = F.col("weight").cast("double") / F.col("strength")
    arcs = materialize(
        lookup_join(arcs, weighted_degrees, "src").select(
            "src", "dst", transition_prob.alias("share")
        ),
        "arcs",
    )

    # Scores are scaled by the node count, so the count is needed only for the final normalisation.
    scored_arcs = arcs.withColumn("score", F.lit(1.0))
    scores = scored_arcs.select("src", "score").distinct()
    for iteration in range(1, iterations + 1):
        contributions = F.sum(F.col("score") * F.col("share"))
        scores = scored_arcs.groupBy(F.col("dst").alias("src")).agg(
            (1 - damping + damping * contributions).alias("score")
        )
        if iteration % checkpoint_interval == 0 or iteration == iterations:
            scores = materialize(scores, "scores")
        scored_arcs = lookup_join(arcs, scores, "src")
    node_count = scores.select(F.count("*")).scalar()
    return scores.select(
        F.col("src").alias("node"), (F.col("score") / node_count).alias("score")
    )


def _add_reverse_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    return edges.selectExpr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))", *extra_cols
    )


def _to_undirected(edges: DataFrame) -> DataFrame:
    return _add_reverse_edges(edges.where("src != dst")).distinct()


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` with their component labels, leaving unmatched nodes unchanged."""
    joined = lookup_join(df, labels.toDF(column, "_label"), column, "left")
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")
