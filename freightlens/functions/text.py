"""String helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of identifiers and codes: space and tab.
TRIM_CHARS = " \t"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing spaces and tabs (``trim`` alone keeps tabs)."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(TRIM_CHARS))


def is_blank(col: Column | str) -> Column:
    """True when the value is null or the empty string."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (c == F.lit(""))


def error_list(rules: dict[str, Column]) -> Column:
    """An array of the rule names whose condition holds, in ascending name order.

    Each condition must be a non-null boolean; rules are evaluated side by
    side in one projection, so validation costs a single pass.
    """
    return F.array_compact(F.array(*[F.when(rules[name], F.lit(name)) for name in sorted(rules)]))
