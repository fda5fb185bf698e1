"""Python extension points, for rules the built-in expressions cannot state.

The jobs never use these: their built-in counterparts (``region_code``,
``herfindahl``) stay inside the JVM and whole-stage code generation. They are
here for teams adding custom per-value or per-group rules, and they agree
with the built-in forms on every input (see the tests). Both run on Arrow
batches, never row by row through pickling.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def python_column(fn: Callable, return_type: str = "string") -> Callable[..., Column]:
    """A per-value Python function as an Arrow-batched UDF (it receives None for NULL)."""
    return F.udf(fn, return_type, useArrow=True)


def _second_token(value: str | None) -> str | None:
    if value is None or "-" not in value:
        return None
    return value.split("-")[1]


def region_code_udf(iso_region: Column | str) -> Column:
    """The region code rule as a Python UDF; same results as ``columns.region_code``."""
    return python_column(_second_token)(iso_region)


def _herfindahl(weights: pd.Series) -> float:
    if weights.isna().any():
        return None
    total = float(weights.astype("float64").sum())
    if total == 0:
        return None
    shares = weights.astype("float64") / total
    return float((shares * shares).sum())


def herfindahl_udf(weights: Column | str) -> Column:
    """Herfindahl index of one group's weights as a grouped-aggregate pandas UDF.

    A grouped-aggregate UDF receives the whole group at once and cannot be
    combined map-side, so apply it to pre-aggregated counts (one row per
    category), never to raw rows. NULL for a NULL weight or a zero total.
    """
    return F.pandas_udf(_herfindahl, "double")(weights)
