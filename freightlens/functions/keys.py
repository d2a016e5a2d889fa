"""Stable keys: hashes of natural keys, identical on every run and in every engine."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "|"


def _text(col: Column | str) -> Column:
    return (F.col(col) if isinstance(col, str) else col).cast("string")


def row_key(*cols: Column | str) -> Column:
    """A 32-character hex key (md5) of the given values."""
    return F.md5(F.concat_ws(SEPARATOR, *[F.coalesce(_text(c), F.lit("")) for c in cols]))


def surrogate_key(*cols: Column | str) -> Column:
    """A non-negative BIGINT key: the first 60 bits of the md5 of the values.

    Pass times as epoch microseconds, not text, so any engine reproduces it.

    It needs no global ordering (unlike a sequence or ``row_number``), so it
    is computed per row in parallel and reproduced by any engine with md5.
    """
    return F.conv(F.substring(row_key(*cols), 1, 15), 16, 10).cast("bigint")
