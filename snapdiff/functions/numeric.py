"""Null-aware numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_int(value: Column) -> Column:
    """An integer from text or a number: 0 for NULL or text that is not an integer.

    Surrounding spaces are allowed; ``3.7`` as text gives 0, as a number 3.
    """
    text = F.trim(value.cast("string"))
    number = F.when(F.typeof(value) != "string", text.try_cast("double").try_cast("bigint"))
    whole = F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))
    return F.coalesce(whole, number, F.lit(0).cast("bigint"))


def strict_greatest(*cols: Column) -> Column:
    """The largest argument, or NULL when any argument is NULL.

    Spark's ``greatest`` skips NULLs; a change that cannot be computed for one
    window must not be hidden by the others.
    """
    all_known = cols[0].isNotNull()
    for c in cols[1:]:
        all_known = all_known & c.isNotNull()
    return F.when(all_known, F.greatest(*cols))
