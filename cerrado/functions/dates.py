"""Parsing and formatting of the dates, hours and timestamps found in raw exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Day formats accepted for station readings.
READING_DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd")

#: Portuguese weekday names, upper case with accents, Monday first.
WEEKDAYS_PT = (
    "SEGUNDA-FEIRA",
    "TERÇA-FEIRA",
    "QUARTA-FEIRA",
    "QUINTA-FEIRA",
    "SEXTA-FEIRA",
    "SÁBADO",
    "DOMINGO",
)

# ISO-8601 date and time, optional fraction, optional Z or numeric offset.
_ISO_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$"
# Month-first day: one or two digits for month and day, four-digit year.
_MONTH_FIRST_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
# Hour of day: H:MM, HH:MM or HHMM UTC.
_HOUR_COLON_PATTERN = r"^(\d{1,2}):(\d{2})$"
_HOUR_UTC_PATTERN = r"^(\d{2})(\d{2}) UTC$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_lenient(c: Column | str, formats=READING_DATE_FORMATS) -> Column:
    """Text to date, trying each format in turn; text no format accepts gives NULL."""
    c = _col(c)
    return F.coalesce(*[F.try_to_date(c, f) for f in formats])


def reading_date(c: Column | str) -> Column:
    """A station reading's day: a real calendar date written yyyy-MM-dd or yyyy/MM/dd."""
    return parse_date_lenient(c, READING_DATE_FORMATS)


def reading_date_style(c: Column | str) -> Column:
    """Which of the two reading formats the text uses (NULL when it is no reading date)."""
    c = _col(c)
    return (
        F.when(F.try_to_date(c, "yyyy-MM-dd").isNotNull(), F.lit("yyyy-MM-dd"))
        .when(F.try_to_date(c, "yyyy/MM/dd").isNotNull(), F.lit("yyyy/MM/dd"))
    )


def hour_of_day(c: Column | str) -> Column:
    """Hour 0-23 from ``H:MM``, ``HH:MM`` or ``HHMM UTC``; anything else gives NULL."""
    c = _col(c)
    colon_h = F.regexp_extract(c, _HOUR_COLON_PATTERN, 1)
    colon_m = F.regexp_extract(c, _HOUR_COLON_PATTERN, 2)
    utc_h = F.regexp_extract(c, _HOUR_UTC_PATTERN, 1)
    utc_m = F.regexp_extract(c, _HOUR_UTC_PATTERN, 2)
    h = F.when(c.rlike(_HOUR_COLON_PATTERN), colon_h).when(c.rlike(_HOUR_UTC_PATTERN), utc_h)
    m = F.when(c.rlike(_HOUR_COLON_PATTERN), colon_m).when(c.rlike(_HOUR_UTC_PATTERN), utc_m)
    hi = h.cast("int")
    mi = m.cast("int")
    return F.when((hi >= 0) & (hi <= 23) & (mi >= 0) & (mi <= 59), hi)


def parse_time_of_day(c: Column | str) -> Column:
    """``H:MM`` or ``HH:MM`` (00:00-23:59) to ``HH:mm:ss`` text; other text gives NULL."""
    c = _col(c)
    h = F.regexp_extract(c, _HOUR_COLON_PATTERN, 1).cast("int")
    m = F.regexp_extract(c, _HOUR_COLON_PATTERN, 2).cast("int")
    ok = c.rlike(_HOUR_COLON_PATTERN) & (h <= 23) & (m <= 59)
    return F.when(ok, F.format_string("%02d:%02d:00", h, m))


def is_iso_timestamp(c: Column | str) -> Column:
    """True when the text is an ISO-8601 date-time with a valid calendar date and clock."""
    return iso_wall_clock(c).isNotNull()


def iso_wall_clock(c: Column | str) -> Column:
    """ISO-8601 text to the wall-clock time as written (TIMESTAMP_NTZ).

    Any ``Z`` or offset is ignored: ``2020-07-09T08:01:02-03:00`` gives
    08:01:02 on 9 July 2020. Text that is not ISO-8601, or names an impossible
    date or time, gives NULL.
    """
    c = _col(c)
    parts = [F.regexp_extract(c, _ISO_PATTERN, i).cast("int") for i in range(1, 7)]
    ts = F.try_make_timestamp_ntz(
        years=parts[0], months=parts[1], days=parts[2], hours=parts[3], mins=parts[4], secs=parts[5]
    )
    return F.when(c.rlike(_ISO_PATTERN), ts)


def iso_wall_date(c: Column | str) -> Column:
    """The wall-clock date of ISO-8601 text, offsets ignored; NULL when not ISO-8601."""
    return F.to_date(iso_wall_clock(c))


def standardize_timestamp(c: Column | str) -> Column:
    """ISO-8601 text to ``dd/MM/yyyy HH:mm:ss`` text of the wall clock, no zone shift."""
    return F.date_format(iso_wall_clock(c), "dd/MM/yyyy HH:mm:ss")


def parse_month_first(c: Column | str) -> Column:
    """Month-first ``M/d/yyyy`` text (one or two digits each) to a date; NULL otherwise."""
    c = _col(c)
    mo = F.regexp_extract(c, _MONTH_FIRST_PATTERN, 1).cast("int")
    d = F.regexp_extract(c, _MONTH_FIRST_PATTERN, 2).cast("int")
    y = F.regexp_extract(c, _MONTH_FIRST_PATTERN, 3).cast("int")
    ts = F.try_make_timestamp_ntz(years=y, months=mo, days=d, hours=F.lit(0), mins=F.lit(0), secs=F.lit(0))
    return F.when(c.rlike(_MONTH_FIRST_PATTERN), F.to_date(ts))


def format_date(c: Column | str) -> Column:
    """Date to ``dd/MM/yyyy`` text."""
    return F.date_format(_col(c), "dd/MM/yyyy")


def standardize_date(c: Column | str) -> Column:
    """Month-first ``M/d/yyyy`` text to day-first ``dd/MM/yyyy`` text; NULL when it does not parse."""
    return format_date(parse_month_first(c))


def parse_day_first_short(c: Column | str, pivot: int = 30) -> Column:
    """``dd/MM/yy`` with a two-digit year (20yy up to ``pivot``, else 19yy), or ``yyyy-MM-dd``."""
    c = _col(c)
    pat = r"^(\d{2})/(\d{2})/(\d{2})$"
    d = F.regexp_extract(c, pat, 1).cast("int")
    mo = F.regexp_extract(c, pat, 2).cast("int")
    yy = F.regexp_extract(c, pat, 3).cast("int")
    y = F.when(yy <= pivot, yy + 2000).otherwise(yy + 1900)
    short = F.to_date(
        F.try_make_timestamp_ntz(years=y, months=mo, days=d, hours=F.lit(0), mins=F.lit(0), secs=F.lit(0))
    )
    return F.when(c.rlike(pat), short).otherwise(F.try_to_date(c, "yyyy-MM-dd"))


def shift_years(c: Column | str, years: int = -1) -> Column:
    """Calendar shift by whole years; 29 February falls back to the 28th."""
    return F.add_months(_col(c), 12 * years)


def weekday_name(c: Column | str, names=WEEKDAYS_PT) -> Column:
    """Weekday label of a date, Monday first (``F.weekday`` is 0 on Monday)."""
    return F.get(F.array(*[F.lit(n) for n in names]), F.weekday(_col(c)))


def month_start(c: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(c), "month")


def end_of_day_ntz(c: Column | str) -> Column:
    """The midnight that ends a date, as TIMESTAMP_NTZ."""
    d = F.date_add(_col(c), 1)
    return F.make_timestamp_ntz(
        years=F.year(d), months=F.month(d), days=F.dayofmonth(d), hours=F.lit(0), mins=F.lit(0), secs=F.lit(0)
    )


def hours_between_ntz(later: Column | str, earlier: Column | str) -> Column:
    """Hours from ``earlier`` to ``later`` (both TIMESTAMP_NTZ) as a double, microsecond exact."""
    micros = F.timestamp_diff("MICROSECOND", _col(earlier), _col(later))
    return micros.cast("double") / F.lit(3600.0 * 1e6)
