"""Closed-set labels: seasons, temperature bands and the reporting bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Southern-hemisphere seasons: (label, first month-day, last month-day), MMDD inclusive.
#: Summer wraps the year end (21 Dec - 20 Mar).
SOUTHERN_SEASONS = (
    ("VERAO", 1221, 320),
    ("OUTONO", 321, 620),
    ("INVERNO", 621, 921),
    ("PRIMAVERA", 922, 1220),
)

#: Daily mean temperature bands, left-closed: label and upper edge in degrees C.
TEMPERATURE_BANDS = (
    ("MUITO_FRIO", 10.0),
    ("FRIO", 17.0),
    ("AGRADAVEL", 24.0),
    ("QUENTE", 30.0),
    ("MUITO_QUENTE", None),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season(c: Column | str, seasons=SOUTHERN_SEASONS) -> Column:
    """Season label of a date from its month and day."""
    c = _col(c)
    md = F.month(c) * 100 + F.dayofmonth(c)
    expr = None
    for label, start, end in seasons:
        cond = (md >= start) & (md <= end) if start <= end else (md >= start) | (md <= end)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def temperature_band(c: Column | str, bands=TEMPERATURE_BANDS) -> Column:
    """Band of a (rounded) mean temperature; NULL and NaN give NULL."""
    c = _col(c)
    expr = None
    valid = c.isNotNull() & ~F.isnan(c)
    for label, upper in bands:
        cond = valid & (c < F.lit(upper)) if upper is not None else valid
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def band(c: Column | str, bands) -> Column:
    """Label a number by ``(label, low, high)`` bands, both ends inclusive, None open."""
    c = _col(c)
    expr = None
    for label, low, high in bands:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (c >= F.lit(low))
        if high is not None:
            cond = cond & (c <= F.lit(high))
        cond = c.isNotNull() & cond
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
