"""Connected components by joins and aggregates alone (after Liu and Tarjan, 2019).

In each round every node takes its least neighbour as its parent. The edge to the parent moves up to the grandparent,
and every other edge moves to the parents of its ends. Edges never grow in number, and a path halves in each round.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.scratch import ScratchTable


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it is connected to, for edges given as two columns of ids.

    A node that is the least of its component has no row. Loops and repeated edges change nothing.
    """
    table = ScratchTable(_canonicalize_edges(edges), moved=F.count("*"))
    while table.totals["moved"]:
        # Joined as a stored table, the parents can be broadcast if few, and a hub's edges can be split if many.
        parents = ScratchTable(
            table.rows.groupBy("node").agg(F.min("component").alias("parent"))
        )
        above = parents.rows.toDF("component", "above")
        joined = table.rows.join(parents.rows, "node").join(above, "component", "left")
        to_parent = F.col("component") == F.col("parent")
        moved = joined.select(
            F.when(to_parent, F.col("node")).otherwise(F.col("parent")).alias("one"),
            F.coalesce("above", "component").alias("other"),
            (~to_parent | F.col("above").isNotNull()).alias("moved"),
        )
        earlier = table
        table = ScratchTable(_canonicalize_edges(moved), moved=F.count_if("moved"))
        earlier.drop()
        parents.drop()
    return table.rows.select("node", "component")


def with_component(
    rows: DataFrame, node: str, components: DataFrame, name: str
) -> DataFrame:
    """Add the component of the column ``node`` as ``name``, which may be the same column."""
    joined = rows.join(components.toDF(node, "_component"), node, "left")
    return joined.withColumn(name, F.coalesce("_component", node)).drop("_component")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger end to its smaller one. Further columns are flags, and are united."""
    one, other, *flags = edges.columns
    ends = F.greatest(one, other).alias("node"), F.least(one, other).alias("component")
    grouped = edges.filter(F.col(one) != F.col(other)).groupBy(*ends)
    return grouped.agg(
        F.count("*").alias("copies"), *(F.bool_or(flag).alias(flag) for flag in flags)
    ).drop("copies")
