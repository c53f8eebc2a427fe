"""Text functions for URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_file_name(url: Column) -> Column:
    """Text after the last '/' of a URL: '' when it ends in '/', the whole text without one."""
    return F.substring_index(url, "/", -1)


def endpoint_account_name(url: Column) -> Column:
    """Text between the first '//' and the next '.', e.g. the account of ``https://acct.blob.host/``.

    NULL when the URL has no '//' or no '.' follows it.
    """
    return F.when(url.rlike(r"//[^.]*\."), F.regexp_extract(url, r"//([^.]*)\.", 1))
