"""Selecting rows by a verdict computed in an expensive projection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_where(df: DataFrame, flag: Column, columns: Sequence[str]) -> DataFrame:
    """Rows of ``df`` where ``flag`` is true, projected to ``columns``.

    A plain ``where`` on a verdict computed from parsed JSON would be pushed
    below the parsing projections and inlined, parsing every row twice; a
    generator over a one-element array keeps the verdict computed once.
    """
    return df.select(F.inline(F.when(flag, F.array(F.struct(*columns)))))
