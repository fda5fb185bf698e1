"""Row filters and projections of the three cleaning builds.

Each function takes a raw DataFrame and returns a cleaned one; none of them
reads or writes storage, so callers decide where the rows come from and go.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portlens.functions.columns import region_code, to_double, to_int, to_long, truncated_long
from portlens.schemas import (
    BUSINESS_VISA,
    CITY_COUNT_COLUMNS,
    CITY_SHEET_COLUMNS,
    INVALID_ORIGIN_CODES,
)


def is_business(visa: str = "i94visa") -> Column:
    """Visa class 1: business travel."""
    return F.col(visa) == F.lit(BUSINESS_VISA)


def has_invalid_origin(origin: str = "i94cit", deny: Iterable[int] = INVALID_ORIGIN_CODES) -> Column:
    """Origin code on the deny list. NULL for a NULL origin, which is therefore in neither set."""
    return F.col(origin).isin(list(deny))


def has_valid_origin(origin: str = "i94cit", deny: Iterable[int] = INVALID_ORIGIN_CODES) -> Column:
    """Origin code present and not on the deny list."""
    return F.col(origin).isNotNull() & ~F.col(origin).isin(list(deny))


def kept_traveller(deny: Iterable[int] = INVALID_ORIGIN_CODES) -> Column:
    """Condition under which the traveller build keeps a raw arrival row."""
    return is_business() & has_valid_origin(deny=deny) & F.col("i94bir").isNotNull()


def rejection_reason(deny: Iterable[int] = INVALID_ORIGIN_CODES) -> Column:
    """First cleaning rule a business arrival fails, or NULL when it is kept."""
    deny = list(deny)
    return (
        F.when(F.col("i94cit").isNull(), F.lit("null_origin"))
        .when(F.col("i94cit").isin(deny), F.lit("invalid_origin"))
        .when(F.col("i94bir").isNull(), F.lit("null_age"))
    )


def project_travellers(arrivals: DataFrame) -> DataFrame:
    """Rename and type raw arrival columns into the lake's traveller columns."""
    return arrivals.select(
        to_long("cicid").alias("cicid"),
        to_int("i94yr").alias("year"),
        to_int("i94mon").alias("month"),
        F.col("i94port").alias("port"),
        to_int("i94cit").alias("origin"),
        to_int("i94bir").alias("age"),
        F.col("gender"),
    )


def clean_travellers(arrivals: DataFrame, deny: Iterable[int] = INVALID_ORIGIN_CODES) -> DataFrame:
    """Business travellers with a valid origin and a known age, in lake columns.

    Repeats stay repeated, NULL genders and NULL ports are kept, and ages are not
    range-checked. The filter only touches raw columns, so it reaches the scan.
    """
    return project_travellers(arrivals.where(kept_traveller(deny)))


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL in any of ``columns`` (all columns by default).

    Empty strings are values, not NULLs, and stay.
    """
    columns = list(columns or df.columns)
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with a NULL in any of ``columns``: the complement of :func:`drop_incomplete`."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def conform(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select ``mapping``'s source columns by name and give them their new names."""
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])


def clean_cities(sheet: DataFrame, mapping: Mapping[str, str] = CITY_SHEET_COLUMNS) -> DataFrame:
    """City demographics rows: nine columns, complete rows only, numbers typed.

    ``median_age`` becomes a double; the population counts and ``count`` become
    integers with any fraction dropped. Junk numbers become NULL and the row
    stays, because completeness is checked on the text before conversion.
    """
    picked = drop_incomplete(conform(sheet, mapping))
    return picked.select(
        "city",
        "state",
        to_double("median_age").alias("median_age"),
        *[truncated_long(c).alias(c) for c in CITY_COUNT_COLUMNS if c != "count"],
        "race",
        truncated_long("count").alias("count"),
    )


def clean_airports(sheet: DataFrame) -> DataFrame:
    """Airport bridge rows: code, state code from ``iso_region``, municipality; complete rows only.

    Text is kept exactly as given; repeated codes stay repeated; other sheet
    columns play no part.
    """
    return drop_incomplete(
        sheet.select(
            F.col("iata_code"),
            region_code("iso_region").alias("region"),
            F.col("municipality"),
        )
    )


def incomplete_airports(sheet: DataFrame) -> DataFrame:
    """Airport rows the bridge build drops, with the first missing part as the reason."""
    region = region_code("iso_region")
    reason = (
        F.when(F.col("iata_code").isNull(), F.lit("no_iata_code"))
        .when(region.isNull(), F.lit("no_region"))
        .when(F.col("municipality").isNull(), F.lit("no_municipality"))
    )
    return (
        sheet.select("ident", "iata_code", "iso_region", "municipality", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
