"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portlens.session import shared_dir


def _toward_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Connect each node's neighbours (``v``) to the least node next to it or itself."""
    least = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
    rows = edges.join(least, "u")
    if larger_only:
        rows = rows.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        rows = rows.select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v"))
    return rows.where("u <> v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, its smallest connected id, of every node of ``edges`` (``u``, ``v``).

    Alternates two steps until nothing changes: neighbours larger than a node
    move to the least node it knows, then a node and its smaller neighbours do.
    The number of steps grows with the logarithm of the number of nodes, and no
    step makes more edges than there were. A node without an edge to another one
    has no row; NULLs must be gone.
    """
    shared_dir(edges.sparkSession)
    edges = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u <> v").distinct().checkpoint()
    print_of = lambda e: tuple(e.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
    before = print_of(edges)
    while before[0]:
        both = edges.union(edges.select("v", "u"))
        edges = _toward_least(_toward_least(both, True), False).checkpoint()
        now = print_of(edges)
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(roots)
