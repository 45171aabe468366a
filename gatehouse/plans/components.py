"""Connected components by contraction, in few rounds however long the chains.

In each round every node points to the neighbour that comes first in a random
order, and pointers are followed twice more. Nodes with the same target become
one, and links inside it vanish. That leaves a fraction of the nodes, so a
chain of ten thousand takes about half a dozen rounds, and all rounds together
cost little more than the first. Each round is written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.session import run_folder


def _written(df: DataFrame, name: str) -> DataFrame:
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _moved(df: DataFrame, column: str, targets: DataFrame) -> DataFrame:
    """``df`` with the nodes in ``column`` replaced by their targets."""
    to = targets.select(F.col("node").alias(column), F.col("target").alias("_to"))
    return df.join(to, column).withColumn(column, F.col("_to")).drop("_to")


def contract(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected links ``(a, b)``.

    ``component`` is the name of one node of the component. Links that hold a
    null are ignored; a node linked to itself alone is its own component.
    """
    known = links.filter("a IS NOT NULL AND b IS NOT NULL")
    edges = _written(known.unionByName(known.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    rounds: list[DataFrame] = []
    while not edges.isEmpty():
        order = F.struct(F.xxhash64("b", F.lit(len(rounds))), F.col("b"))
        own = F.struct(F.xxhash64("a", F.lit(len(rounds))), F.col("a").alias("b"))
        first = _written(edges.groupBy("a").agg(F.min(F.least(order, own)).alias("m")).select(
            F.col("a").alias("node"), F.col("m.b").alias("target")), "pointers")
        targets = _written(_moved(_moved(first, "target", first), "target", first), "pointers")
        rounds.append(targets)
        moved = _moved(_moved(edges, "a", targets), "b", targets)
        edges = _written(moved.filter("a <> b").distinct(), "links")
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = rounds.pop()
    while rounds:
        # A target without a row in the later round has lost all its links: it is a whole component.
        later = found.select(F.col("node").alias("target"), F.col("target").alias("_end"))
        found = _written(rounds.pop().join(later, "target", "left").select(
            "node", F.coalesce("_end", "target").alias("target")), "pointers")
    return found.withColumnRenamed("target", "component")
