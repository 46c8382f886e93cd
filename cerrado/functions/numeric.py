"""Numbers written as text with a decimal comma, sentinels and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Value that automatic stations write for "no reading".
SENTINEL = -9999.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank_number(c: Column | str) -> Column:
    """True when the text means "no value": NULL, empty or ``nan`` (any case)."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "") | (F.lower(F.trim(c)) == "nan")


def parse_decimal_comma(c: Column | str) -> Column:
    """Text with a decimal comma to double.

    Every comma becomes a dot (``12,4`` -> 12.4, ``,4`` -> 0.4). NULL, empty and
    ``nan`` give NULL; text that is not a number gives NULL as well (see
    :func:`is_bad_number` to find such values). NaN never leaves this function.
    The text is parsed once: a plain ``replace`` and a ``try_cast``.
    """
    c = _col(c)
    return F.nanvl(F.replace(c, F.lit(","), F.lit(".")).try_cast("double"), F.lit(None).cast("double"))


def is_bad_number(c: Column | str, parsed: Column | None = None) -> Column:
    """True when the text is present but is not a number after the comma rule.

    Pass ``parsed`` (the column holding :func:`parse_decimal_comma` of ``c``)
    to avoid parsing the text a second time.
    """
    c = _col(c)
    value = parse_decimal_comma(c) if parsed is None else parsed
    return ~is_blank_number(c) & value.isNull()


def replace_sentinel(c: Column | str, sentinel: float = SENTINEL, value: float | None = 0.0) -> Column:
    """A number equal to ``sentinel`` becomes ``value`` (0.0 by default, NULL with None).

    The comparison is numeric, so ``-9999`` and ``-9999,0`` are both caught.
    """
    c = _col(c)
    return F.when(c == F.lit(sentinel), F.lit(value).cast("double")).otherwise(c)


def measure(c: Column | str, sentinel: float = SENTINEL, value: float | None = 0.0) -> Column:
    """Station measure text to double: decimal comma, blanks to NULL, sentinel to ``value``.

    This nests the parse inside a conditional; over many columns prefer
    :func:`cerrado.operators.columns.with_measures`, which parses each text
    once in its own projection.
    """
    return replace_sentinel(parse_decimal_comma(c), sentinel, value)


def measure_or_missing(c: Column | str, sentinel: float = SENTINEL) -> Column:
    """Station measure text to double where the sentinel also means missing (NULL)."""
    return F.nullif(parse_decimal_comma(c), F.lit(sentinel))


def is_sentinel(c: Column | str, sentinel: float = SENTINEL) -> Column:
    """True when the text, read with the comma rule, equals the sentinel."""
    return F.coalesce(parse_decimal_comma(c) == F.lit(sentinel), F.lit(False))


def round_half_even(c: Column | str, scale: int = 2, snap: int = 9) -> Column:
    """Round a double to ``scale`` decimals, ties to even.

    Scale, round to the nearest integer with ties to even (``rint``), scale
    back: 81.125 -> 81.12, 81.375 -> 81.38. The value is first snapped to
    ``snap`` decimals so that a floating-point sum that should be a tie (for
    example 649.0000000001 / 8) is treated as one, whatever order the sum
    was taken in.
    """
    c = _col(c)
    factor = float(10 ** scale)
    snapped = F.round(c, snap) if snap is not None else c
    return F.rint(snapped * F.lit(factor)) / F.lit(factor)
