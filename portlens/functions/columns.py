"""Column-level building blocks: pure ``Column -> Column`` expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from portlens.schemas import DELIVERY_FILE_PREFIX, DELIVERY_FILE_SUFFIX, MONTH_ABBREVIATIONS

# Day zero of the date numbers in the arrival records.
SAS_EPOCH = "1960-01-01"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def region_code(iso_region: Column | str) -> Column:
    """Second ``-``-separated token of an ISO region: ``US-CA`` -> ``CA``.

    ``ZZ-U-A`` gives ``U``, ``US-`` gives the empty string, and a value without a
    hyphen (or NULL) gives NULL, so the airport build drops it as incomplete.
    """
    return F.get(F.split(_col(iso_region), "-", -1), 1)


def token_count(value: Column | str, sep: str = "-") -> Column:
    """Number of ``sep``-separated tokens, empty tokens included."""
    return F.size(F.split(_col(value), sep, -1)).cast("int")


def truncated_long(text: Column | str) -> Column:
    """Read text as a number and drop any fraction: ``'1234.0'`` -> 1234, ``'12.5'`` -> 12.

    Text that is not a number, and numbers out of the 64-bit range, give NULL
    instead of failing the job.
    """
    return _col(text).try_cast("double").try_cast("bigint")


def to_double(text: Column | str) -> Column:
    """Text or number as a double; junk gives NULL."""
    return _col(text).try_cast("double")


def to_int(value: Column | str) -> Column:
    """Number as a 32-bit integer, truncating a fraction; out-of-range gives NULL."""
    return _col(value).try_cast("int")


def to_long(value: Column | str) -> Column:
    """Number as a 64-bit integer, truncating a fraction; out-of-range gives NULL."""
    return _col(value).try_cast("bigint")


def sas_date(days: Column | str) -> Column:
    """Date from a day number counted from 1960-01-01."""
    return F.date_add(F.lit(SAS_EPOCH).cast("date"), _col(days).try_cast("int"))


def month_abbreviation(month: Column | str) -> Column:
    """Lower-case English month abbreviation of a month number 1-12, else NULL."""
    months = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    m = _col(month).try_cast("int")
    return F.when(m.between(1, 12), F.element_at(months, m))


def month_token(year: Column | str, month: Column | str) -> Column:
    """Delivery month token such as ``apr16``: month abbreviation plus two-digit year."""
    y = _col(year).try_cast("int")
    two_digits = F.lpad(F.pmod(y, F.lit(100)).cast("string"), 2, "0")
    return F.concat(month_abbreviation(month), two_digits)


def delivery_file_name(year: int, month: int) -> str:
    """Name of the monthly delivery file of ``year`` and ``month`` (1-12)."""
    return f"{DELIVERY_FILE_PREFIX}{MONTH_ABBREVIATIONS[month - 1]}{year % 100:02d}{DELIVERY_FILE_SUFFIX}"


def delivery_file_names(year: int) -> list[str]:
    """The twelve monthly delivery file names of ``year``, January first."""
    return [delivery_file_name(year, m) for m in range(1, 13)]


_DELIVERY_PATTERN = (
    "^" + DELIVERY_FILE_PREFIX + "([a-z]{3})([0-9]{2})" + DELIVERY_FILE_SUFFIX.replace(".", "[.]") + "$"
)


def delivery_month(file_name: Column | str) -> Column:
    """Month number (1-12) named by a delivery file name, NULL when it names none."""
    token = F.regexp_extract(_col(file_name), _DELIVERY_PATTERN, 1)
    months = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    pos = F.array_position(months, token).cast("int")
    return F.when(pos > 0, pos)


def delivery_year(file_name: Column | str, century: int = 2000) -> Column:
    """Year named by a delivery file name (``century`` plus its two digits), else NULL."""
    digits = F.regexp_extract(_col(file_name), _DELIVERY_PATTERN, 2)
    return F.when(digits != "", (F.lit(century) + digits.try_cast("int")).cast("int"))


def normalised_text(text: Column | str) -> Column:
    """Text with leading and trailing white space removed, lower-cased (accents kept)."""
    return F.lower(F.regexp_replace(_col(text), r"^\s+|\s+$", ""))
