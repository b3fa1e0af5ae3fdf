"""Group linked rows into near-duplicate clusters using connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.components import connected_components
from starmart.storage.scratch import Workspace


def assign_component_ids(edges_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``node`` to a ``component_id``, the smallest id in its connected component.

    ``edges_df`` holds ``(a, b)`` pairs. Nodes with no edge to another node are omitted. The result
    is only valid for the lifetime of ``workspace``.
    """
    components_df = connected_components(edges_df)
    # Materialize first: Spark only splits a skewed key if both sides are shuffled for the join.
    min_ids_df = workspace.materialize(
        components_df.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    return components_df.join(min_ids_df, "component").selectExpr(
        "node", "smallest AS component_id"
    )
