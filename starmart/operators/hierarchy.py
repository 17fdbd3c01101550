"""Traverse parent-child hierarchies of any depth, handling missing parents and cycles.

Both operators use pointer jumping: in each iteration, a node replaces its pointer with that of
the node it points to. A chain of length n takes about log2(n) iterations with one row per node,
so the transitive closure is never materialized.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    try_add,
    try_sum,
    when,
)

from starmart.functions.numbers import null_to_zero
from starmart.operators.joins import flag_matches, lookup_join
from starmart.sources.scratch import ScratchSpace, materialize


def resolve_chains(nodes: DataFrame) -> DataFrame:
    """Return ``status``, ``top`` and ``depth`` for nodes with a unique ``id`` and a ``parent``.

    A chain is ``rooted`` if it ends at a node with no parent, ``broken`` if it ends at a node whose
    parent is missing, and ``cyclic`` if it never ends. Cyclic chains have null top and depth.
    """
    status = when(isnull("parent"), "rooted").otherwise("broken")
    terminal = struct(
        status.alias("status"), col("id").alias("top"), lit(0).alias("depth")
    )
    initial = _init_next_pointers(nodes).select(
        "id", "next", when(isnull("next"), terminal).alias("end")
    )

    with ScratchSpace(nodes.sparkSession, "chains") as scratch:
        state, counts = scratch.store_measured(initial, open=count("next"))
        stride, prev_unresolved = 1, None
        # Each iteration resolves at least one acyclic chain. If none resolves, the rest are cyclic.
        while counts["open"] not in (0, prev_unresolved):
            ancestors = state.toDF("next", "after_next", "end_ahead")
            next_end = col("end_ahead").withField(
                "depth", col("end_ahead.depth") + stride
            )
            next_state = lookup_join(state, ancestors, "next").select(
                "id",
                col("after_next").alias("next"),
                coalesce("end", next_end).alias("end"),
            )
            stride, prev_unresolved = 2 * stride, counts["open"]
            state, counts = scratch.store_measured(next_state, open=count("next"))
        return materialize(
            state.select("id", "end.*").fillna({"status": "cyclic"}), "chains"
        )


def sum_subtrees(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum measures over each node's subtree, for nodes with a unique ``id`` and a ``parent``.

    After k iterations, a node holds the sums of all nodes fewer than 2^k levels below it. Nodes
    on a cycle would accumulate from each other indefinitely, so they instead get the totals of
    all nodes that lead into their cycle. A cycle is identified by its minimum id.
    """
    types = {name: nodes.schema[name].dataType for name in measures}
    own_values = struct(*measures).alias("own")
    initial = _init_next_pointers(nodes).select(
        "id", "next", col("id").alias("lowest"), own_values, *measures
    )

    with ScratchSpace(nodes.sparkSession, "subtrees") as scratch:
        state, prev_collecting = scratch.store(initial), None
        while True:
            state, counts = scratch.store_measured(
                _propagate_sums(state, measures),
                open=count("next"),
                collecting=count_if("collecting"),
                lowered=count_if("lowered"),
            )
            # The set of nodes still receiving sums only stops shrinking on cycles.
            converged = (
                counts["collecting"] == prev_collecting and not counts["lowered"]
            )
            if converged or not counts["open"]:
                break
            prev_collecting = counts["collecting"]

        is_cyclic = isnotnull("next")
        totals = struct(*(F.sum(f"own.{name}").alias(name) for name in measures))
        cycles = state.where(is_cyclic).groupBy("cycle").agg(totals.alias("totals"))
        labeled = state.withColumn(
            "cycle", when(is_cyclic & col("collecting"), col("cycle"))
        )
        sums = [
            coalesce(f"totals.{name}", name).cast(data_type).alias(name)
            for name, data_type in types.items()
        ]
        return materialize(
            lookup_join(labeled, cycles, "cycle").select("id", *sums), "subtrees"
        )


def _init_next_pointers(nodes: DataFrame) -> DataFrame:
    """Add a ``next`` column with the parent id, or null if that parent does not exist."""
    flagged = flag_matches(nodes, "parent", nodes.select("id"), "has_parent")
    return flagged.withColumn("next", when(col("has_parent"), col("parent")))


def _propagate_sums(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Run one iteration: add each node's sums to its ``next`` node, then double the stride."""
    # Sums on a cycle double in each iteration and are discarded, so overflow must not raise.
    sums = struct(*(try_sum(name).alias(name) for name in measures)).alias("below")
    descendant_sums = (
        state.where("next is not null").groupBy(col("next").alias("id")).agg(sums)
    )
    ancestors = state.select("id", "next", "lowest").toDF("next", "after_next", "cycle")
    return (
        lookup_join(state.drop("cycle"), ancestors, "next")
        .join(descendant_sums, "id", "left")
        .select(
            "id",
            col("after_next").alias("next"),
            least("lowest", "cycle").alias("lowest"),
            "cycle",
            (col("cycle") < col("lowest")).alias("lowered"),
            isnotnull("below").alias("collecting"),
            "own",
            *(
                try_add(name, null_to_zero(f"below.{name}")).alias(name)
                for name in measures
            ),
        )
    )
