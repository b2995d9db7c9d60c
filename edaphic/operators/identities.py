"""Connected components of lab IDs and sample IDs.

Nodes are lab IDs and sample IDs (two kinds, exact text); each roster pair is an edge. A component is
labelled by its least node text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edaphic.operators.components import component_labels


def sample_identity_groups(roster: DataFrame) -> DataFrame:
    """node, node_kind ('lab' or 'sample'), group_id for every node of the roster graph."""
    def node(column: str, kind: str):
        return F.struct(F.col(column).alias("node"), F.lit(kind).alias("node_kind"))

    edges = roster.filter(F.col("lab_id").isNotNull() & F.col("sample_id").isNotNull()).select(
        node("lab_id", "lab").alias("a"), node("sample_id", "sample").alias("b"))
    return component_labels(edges).select("node.node", "node.node_kind", F.col("component.node").alias("group_id"))
