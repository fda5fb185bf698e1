"""Statistical operators: concentration index, medians, distinct counts, correlation, top-k.

Every operator here is a plain DataFrame function built from Spark's own
aggregates, so partial (map-side) aggregation applies and no group's rows are
ever gathered in one task: medians gather only a group's histogram, one
entry per distinct value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def herfindahl(weight: Column | str) -> Column:
    """Herfindahl concentration index of a group's weights: sum of squared shares.

    ``sum(n_i^2) / (sum n_i)^2`` equals ``sum((n_i / N)^2)``; it lies in [1/k, 1]
    for k positive weights, and 1 means a single category (least diverse). Weights
    are widened to double before squaring so large counts cannot overflow. The
    result is NULL when any weight is NULL or the total is zero.
    """
    n = (F.col(weight) if isinstance(weight, str) else weight).cast("double")
    index = F.try_divide(F.sum(n * n), F.pow(F.sum(n), 2))
    return F.when(F.count(n) == F.count(F.lit(1)), index)


def lower_median_of_pairs(pairs: Column | str, value: str = "v", weight: str = "n") -> Column:
    """Lower median of a histogram held in one array of (value, count) structs.

    The lower median of n values is the ceil(n/2)-th smallest, an observed value
    (10, 20, 30, 40 gives 20). The array is sorted by value and walked once,
    carrying the running count; NULL values are ignored and an empty histogram
    gives NULL. The array holds one entry per distinct value, so its size is
    bounded by the value domain (ages, day counts), never by the row count.
    """
    arr = F.col(pairs) if isinstance(pairs, str) else pairs
    ordered = F.array_sort(F.filter(arr, lambda p: p[value].isNotNull()))
    total = F.aggregate(ordered, F.lit(0).cast("bigint"), lambda acc, p: acc + p[weight].cast("bigint"))
    half = F.ceil(total / F.lit(2))
    start = F.struct(
        F.lit(0).cast("bigint").alias("cum"),
        F.element_at(ordered, 1)[value].alias("med"),
        F.lit(False).alias("found"),
    )

    def step(acc: Column, p: Column) -> Column:
        cum = acc["cum"] + p[weight].cast("bigint")
        reached = ~acc["found"] & (cum >= half)
        return F.struct(
            cum.alias("cum"),
            F.when(reached, p[value]).otherwise(acc["med"]).alias("med"),
            (acc["found"] | reached).alias("found"),
        )

    return F.when(total > 0, F.aggregate(ordered, start, step)["med"])


def lower_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, out_col: str = "median"
) -> DataFrame:
    """Exact lower median of ``value_col`` per group, through a per-group histogram.

    Rows are first counted per (group, value), combined map-side before the
    shuffle, so a group holding a third of all rows costs no more than its
    number of distinct values; each group's histogram is then walked once.
    """
    hist = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_n"))
    pairs = F.collect_list(F.struct(F.col(value_col).alias("v"), F.col("_n").alias("n")))
    return hist.groupBy(*group_cols).agg(lower_median_of_pairs(pairs).alias(out_col))


def approx_median(value: Column | str, accuracy: int = 10000) -> Column:
    """Approximate lower median: an observed value whose rank is within n/accuracy of ceil(n/2)."""
    return F.percentile_approx(value, F.lit(0.5), F.lit(accuracy))


def correlation_matrix(
    df: DataFrame,
    features: Sequence[str],
    x_name: str = "feature_x",
    y_name: str = "feature_y",
    value_name: str = "corr",
) -> DataFrame:
    """Pearson correlation of every ordered pair of ``features`` as long-form rows.

    Rows with a NULL in any feature are dropped first. One aggregation pass
    computes the population covariances and variances; a pair is NULL when it is
    undefined (fewer than two rows, or a constant column) and the diagonal is 1.0.
    The result has ``len(features)**2`` rows.
    """
    features = list(features)
    complete = F.lit(True)
    for c in features:
        complete = complete & F.col(c).isNotNull()
    rows = df.where(complete).select(*[F.col(c).cast("double").alias(c) for c in features])
    aggs = []
    for i, a in enumerate(features):
        # Partial sums can leave a constant column a tiny variance; its range stays zero.
        aggs.append(F.when(F.min(a) < F.max(a), F.var_pop(a)).alias(f"_v{i}"))
        for j in range(i + 1, len(features)):
            aggs.append(F.covar_pop(a, features[j]).alias(f"_c{i}_{j}"))
    moments = rows.agg(*aggs)

    def cell(i: int, j: int) -> Column:
        if i == j:
            return F.lit(1.0)
        lo, hi = min(i, j), max(i, j)
        return F.try_divide(F.col(f"_c{lo}_{hi}"), F.sqrt(F.col(f"_v{lo}") * F.col(f"_v{hi}")))

    cells = [
        F.struct(
            F.lit(a).alias(x_name),
            F.lit(b).alias(y_name),
            cell(i, j).cast("double").alias(value_name),
        )
        for i, a in enumerate(features)
        for j, b in enumerate(features)
    ]
    return moments.select(F.inline(F.array(*cells)))


def top_k(
    df: DataFrame,
    k: int,
    order: Sequence[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows in ``order`` (a total order), numbered 1..k in ``rank_col``.

    ``orderBy(...).limit(k)`` plans as a distributed top-k (each partition keeps
    its own best k), so only k rows per partition reach the final merge.
    """
    best = df.orderBy(*order).limit(k)
    numbered = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(rank_col, *df.columns)


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    k: int,
    order: Sequence[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k per group.

    Uses a window limited to row numbers <= k, which Spark evaluates with a
    per-partition group limit before the shuffle.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
