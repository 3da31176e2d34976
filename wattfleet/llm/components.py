"""Connected components by iterative graph contraction, using only DataFrame operations."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from wattfleet.llm.joins import find_skewed_keys, salted_left_join
from wattfleet.scaling.skew import find_skewed_groups
from wattfleet.workspace import materialize, scratch_folder


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to another by the undirected edges ``(a, b)``.

    Each component is labeled deterministically with one of its nodes. Self-loops, duplicate edges and edges with a
    null endpoint are ignored.

    Each iteration maps every node to the lowest-hash node among itself and its neighbors, then merges nodes with the
    same label. Rehashing in each iteration shrinks even a path graph by a constant factor, so the iteration count is
    logarithmic in the size of the largest component. Adjacency lists are never built: the edges of high-degree nodes
    are partially aggregated before the shuffle that finds the minima, and are salted in the joins.
    """
    contractions = []
    with scratch_folder(edges_df.sparkSession) as scratch:
        remaining_df = edges_df
        for iteration in itertools.count():
            remaining_df = _materialize_edges(
                remaining_df, f"{scratch.path}/edges-{iteration}"
            )
            if remaining_df.isEmpty():
                break
            nodes_df = materialize(_find_min_neighbors(remaining_df, iteration))
            labels_df, skewed_keys = nodes_df.drop("count"), find_skewed_keys(
                nodes_df, "node"
            )
            contractions.append((labels_df, skewed_keys))
            remaining_df = _relabel_nodes(
                _relabel_nodes(remaining_df, "a", labels_df, skewed_keys),
                "b",
                labels_df,
                skewed_keys,
            )
    if not contractions:
        return edges_df.selectExpr("a AS node", "b AS component").limit(0)

    # Propagate labels in reverse order, so that each join is only as large as its own iteration.
    components_df, _ = contractions.pop()
    for labels_df, skewed_keys in reversed(contractions):
        components_df = materialize(
            _relabel_nodes(labels_df, "component", components_df, skewed_keys)
        )
    return components_df


def with_component(df: DataFrame, node_col: str, components_df: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's node using a skew-safe join. An isolated node is its own component."""
    return _relabel_nodes(
        df.withColumn("component", col(node_col)),
        "component",
        components_df,
        find_skewed_groups(df, [node_col]),
    )


def _materialize_edges(edges_df: DataFrame, path: str) -> DataFrame:
    """Deduplicate the edges, write them to Parquet and read them back.

    A checkpoint would inherit the size estimate of the upstream joins, whose digit count triples with each iteration.
    """
    deduplicated_df = (
        edges_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    deduplicated_df.write.parquet(path)
    return edges_df.sparkSession.read.schema(deduplicated_df.schema).parquet(path)


def _find_min_neighbors(edges_df: DataFrame, iteration: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(lit(iteration), name).alias("rank"), col(name).alias("node"))
        for name in "ab"
    ]
    candidates_df = edges_df.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("lower")
    )
    return candidates_df.groupBy("node").agg(
        F.min("lower")["node"].alias("component"), count("*").alias("count")
    )


def _relabel_nodes(
    df: DataFrame, column: str, labels_df: DataFrame, skewed_keys: DataFrame | None
) -> DataFrame:
    joined_df = salted_left_join(
        df, labels_df.toDF(column, "moved_to"), column, skewed_keys
    )
    return joined_df.withColumn(column, coalesce("moved_to", column)).select(
        *df.columns
    )
