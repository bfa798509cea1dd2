"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Neither step adds edges, a chain of n nodes takes about log n iterations, and all edges stay on the
executors. Each iteration is stored, so losing an executor only reruns its active tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.relations import lookup_join, store_compactly


def _find_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("id").alias(join_key)).agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    joined_df = lookup_join(
        edges, _find_min_neighbours(edges, "root"), "root", n_edges, spread_by="id"
    )
    return joined_df.select("id", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = lookup_join(
        edges, _find_min_neighbours(edges, "id"), "id", n_edges, spread_by="root"
    )
    return joined_df.selectExpr(
        "IF(root = lowest, id, root) AS id", "lowest AS root"
    ).distinct()


def _check_convergence(edges: DataFrame) -> tuple[int, bool]:
    """Return the edge count and whether every node is either a root or a leaf with one root."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "id")).alias("is_upper", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_upper").alias("n_lower"), F.count("*").alias("n")
    )
    n_edges, n_unconverged = degrees.agg(
        F.sum("n_lower"), F.expr("count_if(n_lower > 0 AND n > 1)")
    ).first()
    return n_edges or 0, not n_unconverged


def connected_components(links: DataFrame) -> DataFrame:
    """Return (id, root) for each non-root node in the two-column edge list `links`.

    The root of a component is its smallest node.
    """
    endpoints = [
        F.greatest(*links.columns).alias("id"),
        F.least(*links.columns).alias("root"),
    ]
    edges = store_compactly(
        links.select(*endpoints).filter("id > root").distinct(), links.count()
    )
    while True:
        n_edges, has_converged = _check_convergence(edges)
        if has_converged:
            return edges
        edges = store_compactly(
            _small_star(_large_star(edges, n_edges), n_edges), n_edges
        )
