"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskstar.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` of every id that an edge ``(a, b)`` names; ``component`` is the smallest id
    reachable.

    Alternates two steps that keep components and draw them closer to their smallest id: each id
    sends its larger neighbours, then its smaller ones, to the smallest among them. Every round is
    a few joins and aggregations and halves long chains about; results are written after each.
    """
    edges = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    edges, last = materialize(edges, "edges"), None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        moved = edges.join(least, "u")
        edges = materialize(moved.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                            .unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "edges")
        seen = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if seen == last:
            roots = edges.select(F.col("v").alias("id")).distinct().withColumn("component", F.col("id"))
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)
        last = seen
