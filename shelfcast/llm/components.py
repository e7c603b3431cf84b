"""Compute connected components and tree roots in a logarithmic number of join iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from shelfcast.session import MaterializeFn


def find_roots(parents: DataFrame, materialize: MaterializeFn) -> DataFrame:
    """Return the `root` and `depth` of every non-root node in a forest of (`node`, `parent`) rows.

    Uses pointer jumping, which doubles the distance covered in each iteration. Nodes that have reached their
    root are not updated again, so one long chain does not force all other nodes to be rejoined and rewritten.
    """
    pending_df = materialize(
        parents.selectExpr("node", "parent AS root", "1L AS depth", "false AS arrived")
    )
    resolved_df = pending_df.limit(0)
    while not pending_df.isEmpty():
        ancestors_df = resolved_df.union(pending_df).toDF(
            "root", "higher", "further", "arrives"
        )
        updated_df = pending_df.join(ancestors_df, "root", "left").select(
            "node",
            coalesce("higher", "root").alias("root"),
            (col("depth") + coalesce("further", lit(0))).alias("depth"),
            coalesce("arrives", lit(True)).alias("arrived"),
        )
        materialized_df = materialize(updated_df)
        resolved_df = resolved_df.union(materialized_df.filter("arrived"))
        pending_df = materialized_df.filter("NOT arrived")
    return resolved_df.drop("arrived")


def replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in `column` with its root. Nodes missing from `roots` are left unchanged."""
    lookup_df = roots.select(col("node").alias(column), col("root").alias("_root"))
    return (
        df.join(lookup_df, column, "left")
        .withColumn(column, coalesce("_root", column))
        .select(*df.columns)
    )


def filter_unconnected_pairs(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the pairs whose `left` and `right` nodes have different roots."""
    endpoints_df = pairs.withColumns({"_left": col("left"), "_right": col("right")})
    return (
        replace_with_roots(
            replace_with_roots(endpoints_df, "_left", roots), "_right", roots
        )
        .filter("_left != _right")
        .select(*pairs.columns)
    )


def find_connected_components(
    edges: DataFrame, materialize: MaterializeFn, roots: DataFrame | None = None
) -> DataFrame:
    """Map each `node` to the smallest node (`root`) in its connected component, given (`left`, `right`) edges.

    Roots have no row of their own. Pass a previous result as `roots` to add edges incrementally. Each
    iteration links every node to its smallest neighbour and contracts the resulting trees to their roots.
    """
    edges = edges.select("left", "right")
    if roots is None:
        roots = edges.toDF("node", "root").limit(0)
    elif not edges.isEmpty():
        edges = _contract_edges(edges, roots, materialize)
    while not edges.isEmpty():
        edges_by_node = edges.groupBy(greatest("left", "right").alias("node"))
        new_roots = find_roots(
            edges_by_node.agg(F.min(least("left", "right")).alias("parent")),
            materialize,
        ).drop("depth")
        roots = materialize(
            replace_with_roots(roots, "root", new_roots).union(new_roots)
        )
        edges = _contract_edges(edges, new_roots, materialize)
    return roots


def _contract_edges(
    edges: DataFrame, roots: DataFrame, materialize: MaterializeFn
) -> DataFrame:
    contracted_df = replace_with_roots(
        replace_with_roots(edges, "left", roots), "right", roots
    )
    return materialize(contracted_df.filter(col("left") != col("right")))
