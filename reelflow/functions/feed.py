"""Expressions over out-of-stock feed responses.

A response body is landable when it is valid JSON that is either an array of
items or an object carrying a ``"message"`` key (the "no items" reply). Bodies
are parsed once, between the start of an array and an end mark: anything after
the JSON value then breaks the array or moves the mark. Repeated keys are
valid JSON and are accepted whatever the session's settings are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelflow.functions.dates import ISO_DATE_PATTERN, iso_date

_ARRAY_START = r"^\s*\["
_OBJECT_START = r"^\s*\{"
_DIGITS = r"^[0-9]+\z"
#: Plain JSON only: no single quotes and no NaN or Infinity.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parsed_body(body="body") -> Column:
    """The body as normalised JSON text, or NULL when it is not valid JSON."""
    end = F.md5(_col(body).cast("binary"))  # no body holds its own digest
    parts = F.from_json(F.concat(F.lit("["), _col(body), F.lit(',"'), end, F.lit('"]')), "array<string>", _STRICT)
    # inside the transform the parts are parsed already, however often they are named
    whole = F.transform(F.array(parts), lambda p: F.when((F.size(p) == 2) & (F.get(p, F.lit(1)) == end), F.get(p, F.lit(0))))
    return F.get(whole, F.lit(0))


def body_kind(body="body") -> Column:
    """'array' or 'message' for a landable body, 'other' for other JSON, NULL if not JSON."""
    body, value = _col(body), parsed_body(body)
    has_message = F.map_contains_key(F.from_json(value, "map<string,string>", _STRICT), "message")
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(body.rlike(_ARRAY_START), F.lit("array"))
        .when(body.rlike(_OBJECT_START) & has_message, F.lit("message"))
        .otherwise(F.lit("other"))
    )


def body_array(body="body") -> Column:
    """The JSON texts of the body's elements (NULL unless the body is a JSON array)."""
    return F.when(_col(body).rlike(_ARRAY_START), F.from_json(parsed_body(body), "array<string>", _STRICT))


def body_message(body="body") -> Column:
    """The text under ``"message"`` if the body is a JSON object that has one."""
    return F.when(_col(body).rlike(_OBJECT_START), F.from_json(parsed_body(body), "message string", _STRICT)["message"])


def is_valid_response(status="status", request_date="request_date", body="body") -> Column:
    """Status 200, a strict ISO request date and a landable body."""
    return (
        (_col(status) == 200)
        & iso_date(request_date).isNotNull()
        & body_kind(body).isin("array", "message")
    )


def item_product_id(item) -> Column:
    """An item's ``product_id`` when it is a JSON integer or a string of decimal digits."""
    as_text = F.from_json(_col(item), "product_id string", _STRICT)["product_id"]
    return F.coalesce(F.from_json(_col(item), "product_id bigint", _STRICT)["product_id"],
                      F.when(as_text.rlike(_DIGITS), as_text.try_cast("bigint")))


def item_date(item) -> Column:
    """An item's ``date`` when it names a day as yyyy-mm-dd, else NULL."""
    as_text = F.from_json(_col(item), "date string", _STRICT)["date"]
    return F.when(as_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), as_text.try_cast("date"))


__all__ = [
    "ISO_DATE_PATTERN",
    "body_array",
    "body_kind",
    "body_message",
    "is_valid_response",
    "item_date",
    "item_product_id",
    "parsed_body",
]
