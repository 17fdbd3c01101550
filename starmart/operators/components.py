"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from starmart.operators.joins import lookup_join
from starmart.sources.scratch import ScratchSpace, materialize


def connected_components(raw_edges_df: DataFrame) -> DataFrame:
    """Return each connected ``node`` and its ``component``, given a two-column edge list.

    A component is labelled by the ID of one of its nodes. Each iteration maps every node to the
    neighbour with the lowest hash, itself included, and relabels the edges accordingly. This
    shrinks any graph by a constant fraction in expectation, so long chains need few iterations
    and the total work is linear in the number of edges.
    """
    with ScratchSpace(raw_edges_df.sparkSession, "components") as scratch:
        edges_df, metrics = scratch.store_measured(
            _normalize_edges(raw_edges_df), edges=count("*")
        )
        mappings = []
        while metrics["edges"]:
            mapping_df = _find_min_neighbours(edges_df, seed=len(mappings))
            mappings.append(mapping_df)
            relabelled_df = lookup_join(edges_df, mapping_df.toDF("a", "new_a"), "a")
            relabelled_df = lookup_join(
                relabelled_df, mapping_df.toDF("b", "new_b"), "b"
            ).select("new_a", "new_b")
            edges_df, metrics = scratch.store_measured(
                _normalize_edges(relabelled_df), edges=count("*")
            )

        labels_df = edges_df.toDF("node", "component")
        for mapping_df in reversed(mappings):
            labels_df = lookup_join(
                mapping_df, labels_df.toDF("name", "final_name"), "name"
            ).select("node", coalesce("final_name", "name").alias("component"))
        return materialize(labels_df, "components")


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    """Return distinct undirected edges as ``a < b``, dropping self-loops."""
    ordered_df = edges_df.select(
        least(*edges_df.columns), greatest(*edges_df.columns)
    ).toDF("a", "b")
    return ordered_df.where("a < b").distinct()


def _find_min_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_column: str) -> Column:
        return xxhash64(lit(seed), node_column)

    min_endpoint = (
        when(hash_node("a") < hash_node("b"), col("a"))
        .otherwise(col("b"))
        .alias("name")
    )
    candidates_df = edges_df.select(
        explode(array("a", "b")).alias("node"), min_endpoint
    )
    return candidates_df.groupBy("node").agg(
        min_by("name", hash_node("name")).alias("name")
    )
