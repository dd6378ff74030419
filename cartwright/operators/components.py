"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.session import work_folder


def _is_star(edges: DataFrame) -> bool:
    """Whether every node points to one other node and nothing points on from there."""
    repeated = edges.groupBy("node").count().where("count > 1").select("node")
    roots = edges.select(F.col("root").alias("node")).distinct()
    return repeated.unionByName(edges.select("node").join(roots, "node", "left_semi")).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Point every node that has an edge to the smallest node it is connected with.

    ``edges`` has two columns of one type; their order, repeats and loops do not
    matter.  Returns node and root, without the smallest nodes themselves.  Each
    round links the larger neighbours of a node, then its smaller ones, to the
    smallest of them; the number of edges never grows and chains shorten fast.
    Every round is written to the shared work folder.
    """
    spark, folder = edges.sparkSession, work_folder(edges.sparkSession, "components")
    a, b = (F.col(f"`{name}`") for name in edges.columns)
    found = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node > root").distinct()
    number = 0
    while True:
        found.write.parquet(f"{folder}/{number}")
        found = spark.read.parquet(f"{folder}/{number}")
        if _is_star(found):
            return found
        number += 1
        both = found.unionByName(found.select(F.col("root").alias("node"), F.col("node").alias("root")))
        smallest = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        large = (both.join(smallest, "node").where("root > node")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        smallest = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(smallest, "node").where("root > least").select(F.col("root").alias("node"), "least")
        found = small.unionByName(smallest).distinct().withColumnRenamed("least", "root")
