"""Words as runs of characters other than ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(text: str | Column) -> Column:
    """The words ``[^\\x20\\x09-\\x0D]+`` of a text, in order; NULL for NULL."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def word_count(text: str | Column) -> Column:
    """How many words a text has; 0 for NULL."""
    return F.coalesce(F.size(words(text)), F.lit(0)).cast("long")
