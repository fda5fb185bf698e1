"""Ordinary least squares from one aggregation over the rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INTERCEPT = "intercept"
#: Terms are dependent when their correlation matrix has an eigenvalue below this.
LEAST_EIGENVALUE = 1e-10


def solve(n: int, means: np.ndarray, covariances: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients and standard errors (NaN without degrees of freedom), the intercept first.

    The last variable is the outcome. None when the terms are dependent.
    """
    terms = len(means) - 1
    spread = np.sqrt(np.diag(covariances))[:terms]
    if n <= terms or not (spread > 0).all():
        return None
    alike = covariances[:terms, :terms] / np.outer(spread, spread)
    if np.linalg.eigvalsh(alike)[0] < LEAST_EIGENVALUE:
        return None
    inverse = np.linalg.inv(alike) / np.outer(spread, spread)
    slopes = inverse @ covariances[:terms, terms]
    intercept = means[terms] - slopes @ means[:terms]
    left = n * max(covariances[terms, terms] - slopes @ covariances[:terms, terms], 0)
    variance = left / (n - terms - 1) if n > terms + 1 else np.nan
    errors = np.sqrt(variance * np.append(1 + means[:terms] @ inverse @ means[:terms], np.diag(inverse)) / n)
    return np.append(intercept, slopes), errors


def least_squares(rows: DataFrame, outcome: str, terms: Sequence[str], count: str = "n") -> DataFrame:
    """One row per term, the intercept first: ``term, coefficient, std_error`` and the number of rows used.

    Rows with a NULL in any column are left out. Errors are taken as equally
    spread. ``coefficient`` and ``std_error`` are NULL when there are fewer rows
    than terms or the terms depend on each other; ``std_error`` also when there are
    as many. The rows are read once, for means and covariances; these few numbers
    are solved in one task.
    """
    names = [*terms, outcome]
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    # Sums can leave a constant column a tiny variance; its range stays zero.
    spread = lambda i, j: F.covar_pop(names[i], names[j]) if i != j else F.when(F.min(names[i]) < F.max(names[i]), F.var_pop(names[i])).otherwise(0.0)
    complete = rows.select(*[F.col(c).cast("double").alias(c) for c in names]).na.drop()
    moments = complete.agg(
        F.count("*").alias("n"), F.array(*[F.avg(c) for c in names]).alias("means"), F.array(*[spread(*pair) for pair in pairs]).alias("covariances")
    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            found = None
            if row["n"]:
                covariances = np.zeros((len(names), len(names)))
                for (i, j), value in zip(pairs, row["covariances"], strict=True):
                    covariances[i, j] = covariances[j, i] = value
                found = solve(row["n"], np.array(row["means"]), covariances)
            values = found or [np.full(len(names), np.nan)] * 2
            columns = [pa.array([INTERCEPT, *terms]), *(pa.array(v, from_pandas=True) for v in values), pa.array([row["n"]] * len(names))]
            yield pa.RecordBatch.from_arrays(columns, ["term", "coefficient", "std_error", count])

    return moments.mapInArrow(fit, f"term string, coefficient double, std_error double, {count} bigint")
