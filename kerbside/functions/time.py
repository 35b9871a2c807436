"""Time expressions: UTC days, months, extract periods and their order.

Jobs pin the session time zone to UTC (see ``kerbside.session``), so
``to_date`` gives the UTC calendar day of an instant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of an instant (NULL stays NULL)."""
    return F.to_date(_c(ts))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(F.to_date(_c(ts)), "month")


def period_label(ts: str | Column, grain: str = "month") -> Column:
    """Year (``yyyy``) or year-month (``yyyy-MM``) label of an instant."""
    pattern = {"year": "yyyy", "month": "yyyy-MM"}[grain]
    return F.date_format(_c(ts), pattern)


def month_start(month: str) -> Column:
    """First instant (UTC) of a ``YYYY-MM`` month, as a timestamp literal."""
    return F.to_timestamp(F.lit(f"{month}-01 00:00:00"))


def extract_published(extract: str | Column) -> Column:
    """When an extract was taken, read from its name.

    ``snapshot_YYYY-MM-DD`` is taken on that day; ``monthly_YYYY-MM`` after
    its month ends, on the first day of the next month; a yearly archive
    ``YYYY`` on the first day of the next year.  Other names give NULL.  Ordering extracts by this date puts a snapshot before the monthly
    extract of the same month.
    """
    e = _c(extract)
    snap = F.try_to_date(F.regexp_extract(e, r"^snapshot_(\d{4}-\d{2}-\d{2})$", 1), "yyyy-MM-dd")
    month = F.try_to_date(F.regexp_extract(e, r"^monthly_(\d{4}-\d{2})$", 1), "yyyy-MM")
    year = F.try_to_date(F.regexp_extract(e, r"^(\d{4})$", 1), "yyyy")
    return F.coalesce(snap, F.add_months(month, 1), F.add_months(year, 12))


def extract_rank(extract: str | Column, order: Sequence[str] | None = None) -> Column:
    """Sortable age of an extract: larger is newer.

    With ``order`` (oldest first) the position in that list is used;
    otherwise the publication date from :func:`extract_published`.  An extract
    whose age is unknown fails the job: leaving it out would lose its readings.
    """
    e = _c(extract)
    if order:
        expr = F.lit(None).cast("int")
        for i, name in enumerate(order):
            expr = F.when(e == name, F.lit(i)).otherwise(expr)
    else:
        expr = F.datediff(extract_published(e), F.lit("1970-01-01").cast("date"))
    unknown = F.concat(F.lit("extract of unknown age: "), F.coalesce(e, F.lit("NULL")))
    return F.coalesce(expr, F.raise_error(unknown).cast("int"))


def extract_period_start(extract: str | Column) -> Column:
    """First instant of the month a monthly extract covers; NULL for snapshots."""
    e = _c(extract)
    month = F.regexp_extract(e, r"^monthly_(\d{4}-\d{2})$", 1)
    return F.when(month != "", F.to_timestamp(F.concat(month, F.lit("-01 00:00:00"))))
