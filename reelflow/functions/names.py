"""Person-name expressions. ``concat`` yields NULL when any part is NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_first(last="last_name", first="first_name") -> Column:
    """``last_name || ' ' || first_name`` exactly as stored; NULL if a part is NULL."""
    return F.concat(F.col(last), F.lit(" "), F.col(first))


def first_last(first="first_name", last="last_name") -> Column:
    """``first_name || ' ' || last_name`` exactly as stored; NULL if a part is NULL."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))
