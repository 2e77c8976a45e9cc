"""Column expressions shared by the reports and jobs (JVM-side, codegen friendly)."""

from reelflow.functions.dates import date_range_days, is_iso_date, iso_date, month_start
from reelflow.functions.feed import (
    body_array,
    body_kind,
    is_valid_response,
    item_date,
    item_product_id,
    parsed_body,
)
from reelflow.functions.names import first_last, last_first

__all__ = [
    "body_array",
    "body_kind",
    "date_range_days",
    "first_last",
    "is_iso_date",
    "is_valid_response",
    "iso_date",
    "item_date",
    "item_product_id",
    "last_first",
    "month_start",
    "parsed_body",
]
