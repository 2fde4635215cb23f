"""Graph traversal. Each iteration joins a materialized table, and the iteration count is logarithmic in the depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, when

from yieldmill.plans.joins import lookup_join
from yieldmill.plans.lineage import materialize_and_count


def resolve_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Resolve each node to its terminal node, given `edges(node, next)` with at most one outgoing edge per node.

    Returns `node`, `end` (the first node on its path with no outgoing edge) and `hops`; the last two are null for
    paths that enter a cycle. Uses pointer jumping, so each iteration doubles the distance covered. Terminating paths
    exist at every length up to the longest, so once an iteration resolves none, all remaining paths enter cycles.
    """
    paths, n_unresolved = materialize_and_count(
        edges.select(
            "node",
            "next",
            lit(1).cast("bigint").alias("hops"),
            lit(False).alias("done"),
        )
    )
    prev_n_unresolved = None
    while n_unresolved not in (0, prev_n_unresolved):
        successors = paths.select(
            col("node").alias("next"), struct("next", "hops", "done").alias("onward")
        )
        extended = lookup_join(
            paths.filter(~col("done")), successors, ["next"], "left"
        ).select(
            "node",
            coalesce("onward.next", "next").alias("next"),
            (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
            coalesce("onward.done", lit(True)).alias("done"),
        )
        prev_n_unresolved = n_unresolved
        paths, n_unresolved = materialize_and_count(
            paths.filter("done").unionByName(extended), ~col("done")
        )
    done = col("done")
    return paths.select(
        "node",
        when(done, col("next")).alias("end"),
        when(done, col("hops")).alias("hops"),
    )


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Compute the transitive closure of `edges(node, next, weight)`, given at most one outgoing edge per node.

    Returns `node`, `ancestor`, `hops`, `weight` (the product of the weights along the path) and `via` (the node
    immediately before the ancestor). Raises `ValueError` if the graph contains a cycle.
    """
    paths = edges.select(
        "node",
        col("next").alias("ancestor"),
        lit(1).alias("hops"),
        "weight",
        col("node").alias("via"),
    )
    paths, n_edges = materialize_and_count(paths)
    max_hops, frontier_size = 1, n_edges
    while frontier_size:
        if max_hops > n_edges:
            raise ValueError("the links contain a loop")
        successors = paths.select(
            col("node").alias("ancestor"),
            struct("ancestor", "hops", "weight", "via").alias("onward"),
        )
        extended = lookup_join(
            paths.filter(col("hops") == max_hops), successors, ["ancestor"]
        ).select(
            "node",
            "onward.ancestor",
            (col("hops") + col("onward.hops")).alias("hops"),
            (col("weight") * col("onward.weight")).alias("weight"),
            "onward.via",
        )
        max_hops *= 2
        extended, frontier_size = materialize_and_count(
            extended, col("hops") == max_hops
        )
        paths = paths.unionByName(extended)
    return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of the undirected `edges(a, b)` to its `root`, the smallest node in its component.

    Roots and isolated nodes are omitted. Implements the alternating large-star and small-star algorithm
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows,
    and a node's adjacency list is never collected in one place.
    """
    directed = edges.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    graph, n_changed = materialize_and_count(directed.distinct())
    while n_changed:
        graph, n_changed = materialize_and_count(
            _small_star(_large_star(graph), graph), col("moved")
        )
    return graph.select(col("high").alias("node"), col("low").alias("root"))


def _large_star(graph: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's smallest neighbour, if it has a smaller one."""
    min_neighbours = graph.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("smallest")
    )
    return lookup_join(graph, min_neighbours, ["low"], "left", sized_by=graph).select(
        "high",
        coalesce("smallest", "low").alias("low"),
        col("smallest").isNotNull().alias("moved"),
    )


def _small_star(graph: DataFrame, materialized: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest lower neighbour, and reconnect its other lower neighbours to that one.

    `materialized` is a materialized table with the same `high` endpoints as `graph`, used to estimate size and skew.
    """
    min_neighbours = graph.groupBy("high").agg(F.min("low").alias("smallest"))
    needs_relink = col("low") != col("smallest")
    relinked = lookup_join(
        graph, min_neighbours, ["high"], sized_by=materialized, skewed_like=materialized
    ).select(
        when(needs_relink, col("low")).otherwise(col("high")).alias("high"),
        col("smallest").alias("low"),
        (col("moved") | needs_relink).alias("moved"),
    )
    return relinked.groupBy("high", "low").agg(F.max("moved").alias("moved"))
