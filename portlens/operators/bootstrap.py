"""Intervals for correlations from redraws of whole clusters of rows.

Each redraw takes as many clusters as there are, with replacement, each with all
its rows. Clusters are first summed up into moments, so a redraw is a weighted
sum of these, and all redraws are one aggregation. Draws come from a hash of
their number: the same input gives the same intervals.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portlens.session import shared_dir


def correlation_intervals(rows: DataFrame, features: Sequence[str], clusters: Sequence[str], redraws: int = 2000, share: float = 0.95) -> DataFrame:
    """``feature_x, feature_y, low, high`` for each pair of features: the middle ``share`` of Pearson's correlation over redraws.

    Rows with a NULL in any feature are left out. Redraws in which a feature is
    constant have no correlation and don't count; without any other, the interval is
    NULL. Clusters are numbered in one task, from one row each.
    """
    shared_dir(rows.sparkSession)
    features, pairs = list(features), list(combinations(features, 2))
    rows = rows.select(*clusters, *[F.col(c).cast("double").alias(c) for c in features]).na.drop("any", subset=features).checkpoint()
    centre = rows.agg(*[F.avg(c).alias(c) for c in features]).first()  # sums of products stay small around it
    away = {c: F.col(c) - F.lit(centre[c]) for c in features}
    sums = {"n": F.lit(1)} | {f"s_{c}": away[c] for c in features} | {f"q_{c}": away[c] * away[c] for c in features} | {f"p_{x}_{y}": away[x] * away[y] for x, y in pairs}
    ends = lambda: [f(f"{name}_{c}").alias(f"{name}_{c}") for c in features for name, f in (("low", F.min), ("high", F.max))]
    moments = rows.withColumns({f"{name}_{c}": F.col(c) for c in features for name in ("low", "high")}).groupBy(*clusters).agg(
        *[F.sum(value).alias(name) for name, value in sums.items()], *ends()
    ).withColumn("cluster", F.row_number().over(Window.orderBy(*clusters)) - 1).checkpoint()
    n = moments.count()
    draws = rows.sparkSession.range(redraws * n).select(F.floor(F.col("id") / max(n, 1)).alias("redraw"), F.pmod(F.xxhash64("id"), F.lit(max(n, 1))).alias("cluster"))
    drawn = draws.groupBy("redraw", "cluster").agg(F.count("*").alias("times")).join(moments, "cluster")
    total = drawn.groupBy("redraw").agg(*[F.sum(F.col("times") * F.col(name)).alias(name) for name in sums], *ends())
    spread = lambda c: F.when(F.col(f"low_{c}") < F.col(f"high_{c}"), F.col(f"q_{c}") - F.pow(f"s_{c}", F.lit(2)) / F.col("n"))
    together = lambda x, y: F.col(f"p_{x}_{y}") - F.col(f"s_{x}") * F.col(f"s_{y}") / F.col("n")
    # Rounded, since sums of floats depend in their last digits on the order of tasks.
    value = lambda x, y: F.round(F.try_divide(together(x, y), F.sqrt(spread(x) * spread(y))), 10)
    cells = F.array(*[F.struct(F.lit(x).alias("feature_x"), F.lit(y).alias("feature_y"), value(x, y).alias("corr")) for x, y in pairs])
    tail = (1 - share) / 2
    bound = lambda at: F.percentile_approx("corr", F.lit(at), F.lit(100 * redraws))
    return total.select(F.inline(cells)).groupBy("feature_x", "feature_y").agg(bound(tail).alias("low"), bound(1 - tail).alias("high"))
