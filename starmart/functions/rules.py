"""Rule helpers: two-valued flags, bands and range repairs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(predicate: Column) -> Column:
    """A flag is true or false, never NULL: an unknown comparison counts as false."""
    return F.coalesce(predicate, F.lit(False))


def band(c, cuts, labels, default: str) -> Column:
    """First threshold with ``c < cut`` wins; NULL and larger values get ``default``."""
    c = _col(c)
    expr = None
    for cut, label in zip(cuts, labels):
        cond = c < F.lit(cut)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def null_out_of_range(c, lo, hi) -> Column:
    """NULL outside the inclusive bounds; NULL stays NULL."""
    c = _col(c)
    return F.when(c.between(F.lit(lo), F.lit(hi)), c)


def null_if_negative(c) -> Column:
    c = _col(c)
    return F.when(c >= 0, c)


def floor_at_zero(c) -> Column:
    """Negative becomes 0; NULL stays NULL."""
    c = _col(c)
    return F.when(c < 0, F.lit(0)).otherwise(c)


def is_missing(c) -> Column:
    """NULL, or a text that is empty after trimming; 0 and false are present."""
    c = _col(c)
    return c.isNull() | (F.trim(c.cast("string")) == "")
