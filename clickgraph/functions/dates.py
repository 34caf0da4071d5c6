"""Dates and hours encoded in dump file names such as
``dumps/pageviews/2018/2018-03/pageviews-20180308-140000.gz``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_token(path: Column) -> Column:
    """The second-to-last '-' token of the path: ``yyyyMMdd`` when well formed."""
    return F.substring_index(F.substring_index(path, "-", -2), "-", 1)


def date_from_path(path: Column) -> Column:
    """The date in the second-to-last '-' token of the path (yyyyMMdd), or null.

    Built by slicing and a plain cast (no pattern formatter per row); a token
    that is not eight digits, or not a real date, gives null.
    """
    token = date_token(path)
    iso = F.concat_ws("-", F.substring(token, 1, 4), F.substring(token, 5, 2), F.substring(token, 7, 2))
    return F.when(token.rlike(r"^[0-9]{8}\z"), iso.try_cast("date"))


def date_token_between(path: Column, first: str, last: str) -> Column:
    """Cheap window pre-test on the ``yyyyMMdd`` token, compared as text.

    Every path dated inside ``first``..``last`` passes (eight-digit tokens
    compare as text exactly as their dates do); a few malformed tokens may
    pass too, so the exact date rule must still follow.
    """
    return date_token(path).between(first.replace("-", ""), last.replace("-", ""))


def hour_from_path(path: Column) -> Column:
    """Hour of day from the first two digits of the last '-' token (HHmmss)."""
    token = F.split_part(path, F.lit("-"), F.lit(-1))
    return F.substring(token, 1, 2).try_cast("int")
