"""Connected components labelled by minimum id, for the shallow graphs of duplicate detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from starmart.operators.joins import lookup_join
from starmart.sources.scratch import ScratchSpace


def find_connected_components(pairs: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Given a two-column edge list, return each ``node`` that is connected to a smaller id, with
    the minimum id of its component as ``component_id``.

    Each iteration hooks every node to its smallest neighbour, compresses paths, and contracts the
    edges to those between trees. A star of any size takes one iteration, and every two iterations
    at least halve the number of trees in a component. No task has to hold a whole component.
    """
    edges, metrics = scratch.store_measured(_orient_edges(pairs), edges=count("*"))
    labels = edges.limit(0)
    while metrics["edges"]:
        min_neighbours = edges.groupBy("node").agg(F.min("component_id"))
        labels = _compress_paths(labels.union(min_neighbours), scratch)
        for endpoint in edges.columns:
            with_roots = lookup_join(edges, labels.toDF(endpoint, "root"), endpoint)
            edges = with_roots.withColumn(endpoint, coalesce("root", endpoint)).drop(
                "root"
            )
        edges, metrics = scratch.store_measured(_orient_edges(edges), edges=count("*"))
    return labels


def _orient_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.select(greatest(*edges.columns), least(*edges.columns))
    return oriented.toDF("node", "component_id").where("node > component_id")


def _compress_paths(parents: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map every node of a forest to its root by pointer jumping; each join halves the depth."""
    while True:
        ancestors = lookup_join(
            parents, parents.toDF("component_id", "grandparent"), "component_id"
        )
        ancestors, metrics = scratch.store_measured(
            ancestors, moved=count("grandparent")
        )
        parents = ancestors.select(
            "node", coalesce("grandparent", "component_id").alias("component_id")
        )
        if not metrics["moved"]:
            return parents
