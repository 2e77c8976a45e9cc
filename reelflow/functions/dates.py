"""Date expressions: strict ISO validation, half-open day ranges, month buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A request date is exactly ten characters yyyy-mm-dd with a year in 2000-2099.
# ``\z`` anchors at the very end, so a trailing line break does not slip through.
ISO_DATE_PATTERN = r"^20[0-9]{2}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(text) -> Column:
    """The date named by ``text`` when it is a strict ``yyyy-mm-dd`` in 2000-2099, else NULL.

    The text is taken as is (no trimming); impossible days such as 2023-02-29
    or month 13 give NULL rather than an error, even under ANSI mode.
    """
    text = _col(text)
    parsed = F.call_function("try_to_date", text, F.lit("yyyy-MM-dd"))
    return F.when(text.rlike(ISO_DATE_PATTERN), parsed)


def is_iso_date(text) -> Column:
    """True exactly when :func:`iso_date` gives a date; false for NULL text."""
    return F.coalesce(iso_date(text).isNotNull(), F.lit(False))


def date_range_days(start, end) -> Column:
    """The array of days ``d`` with ``start <= d < end``; empty when ``end <= start``.

    ``sequence`` counts backwards for a reversed range, so it is guarded.
    """
    start, end = _col(start), _col(end)
    return F.when(
        start < end, F.sequence(start, F.date_sub(end, 1), F.expr("INTERVAL 1 DAY"))
    ).otherwise(F.array().cast("array<date>"))


def month_start(ts) -> Column:
    """First day of the calendar month of a date or timestamp, as a DATE."""
    return F.trunc(F.to_date(_col(ts)), "month")
