"""Groups of nodes that links connect, however long the chain between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsebay.session import run_folder
from pulsebay.sources.sinks import materialise


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The smallest node that each linked node reaches: columns ``node`` and ``root``.

    Links are undirected. Every pass makes each node's neighbours point at the smallest
    node among them (first the larger neighbours, then the smaller ones), which keeps the
    number of links and halves the paths, so the number of passes grows with the
    logarithm of the longest chain. Each pass is written to the shared work folder.
    Aggregates combine map-side, so a node with very many links loads no single task."""
    both = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b")
    edges = _written(both.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        mirrored = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = mirrored.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = (mirrored.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        large = _written(large.where("a <> b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct())
        small = _written(small)
        settled = _digest(small) == _digest(edges)
        edges = small
        if settled:
            break
    roots = edges.select("b").distinct().select(F.col("b").alias("a"), "b")
    return edges.unionByName(roots).select(F.col("a").alias("node"), F.col("b").alias("root"))


def _written(links: DataFrame) -> DataFrame:
    return materialise(links, run_folder(links.sparkSession, "links"))


def _digest(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
