"""Ranks over a whole table, with ties sharing their mean rank, and the correlation of such ranks.

Values are counted first, so a value on a third of all rows is one row here. The
distinct values are dealt into ranges; ranks within a range need only how many
rows the ranges before it hold. No task sees more than its range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portlens.operators.stats import correlation_matrix
from portlens.session import shared_dir


def value_ranks(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column``, ``value`` and ``rank`` (mean rank, from 1) of every distinct value of each column; NULLs have none."""
    shared_dir(rows.sparkSession)
    named = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])
    counts = rows.select(F.inline(named)).where("value IS NOT NULL").groupBy("column", "value").agg(F.count("*").alias("n"))
    # Kept, since ranges are drawn from a sample that a second run could draw differently.
    counts = counts.repartitionByRange("column", "value").withColumn("range", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy("column").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # a row per range
    before = counts.groupBy("column", "range").agg(F.sum("n").alias("held")).select("column", "range", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    upto = F.sum("n").over(Window.partitionBy("column", "range").orderBy("value"))
    ranked = counts.withColumn("upto", upto).join(before, ["column", "range"])
    return ranked.select("column", "value", (F.col("before") + F.col("upto") - (F.col("n") - 1) / 2).alias("rank"))


def rank_correlation_matrix(rows: DataFrame, features: Sequence[str], **names: str) -> DataFrame:
    """Spearman correlation of every ordered pair of ``features``, as ``correlation_matrix`` gives Pearson's.

    Rows with a NULL in any feature are dropped first.
    """
    rows = rows.select(*[F.col(c).cast("double").alias(c) for c in features]).na.drop("any")
    ranks = value_ranks(rows, features)
    for c in features:
        own = ranks.where(F.col("column") == c).select(F.col("value").alias(c), F.col("rank").alias("_rank"))
        rows = rows.join(own, c).drop(c).withColumnRenamed("_rank", c)
    return correlation_matrix(rows, features, **names)
