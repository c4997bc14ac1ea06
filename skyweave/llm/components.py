"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours to the smallest of them: the larger neighbours of each node, or the smaller ones and itself."""
    ends = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    ends = ends.union(ends.select("v", "u")) if large else ends.where("u > v").union(ends.where("u < v").select("v", "u"))
    least = ends.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("m")).withColumn("m", F.least("m", "node"))
    joined = ends.join(least, F.col("u") == F.col("node"))
    if large:
        return joined.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
    smaller = joined.where("v > m").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return smaller.union(least.select(F.col("node").alias("a"), F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, path: str) -> DataFrame:
    """`node` and `component`, the smallest node that it is connected with, for all but those smallest nodes.

    `edges` has columns `a` and `b`; edges from a node to itself and nulls don't count. Each
    round makes every component flatter and stores its edges in a new folder under `path`,
    until a round changes nothing; their number never grows beyond that of edges and nodes.
    """
    spark, before, number = edges.sparkSession, None, 0
    edges.where("a != b").write.parquet(f"{path}/0")
    while True:
        current = spark.read.parquet(f"{path}/{number}")
        state = tuple(current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, number = state, number + 1
        _stars(_stars(current, large=True), large=False).write.parquet(f"{path}/{number}")
