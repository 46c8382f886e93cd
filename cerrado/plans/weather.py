"""Weather: raw hourly station lines to typed readings and labelled daily tables.

A *reading* is a line whose ``DATA`` is a real calendar date written
``yyyy-MM-dd`` or ``yyyy/MM/dd``; preamble, header and junk lines are not.
Measures are decimal-comma text: NULL, empty and ``nan`` are missing and the
station sentinel ``-9999`` counts as 0.0 in the trusted roll-up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cerrado.functions.classify import season, temperature_band
from cerrado.functions.dates import format_date, hour_of_day, parse_time_of_day, reading_date, weekday_name
from cerrado.functions.numeric import is_bad_number
from cerrado.operators.columns import bad_measure_flag, with_measures
from cerrado.operators.joins import prior_year_join
from cerrado.operators.rollup import daily_max, daily_mean, daily_min, daily_rollup, daily_sum, round_columns
from cerrado.sources.tables import STATION_MEASURES, read_table

#: Output measures of the daily roll-up, in file order.
DAILY_MEASURES = (
    "PRECIPITACAO_TOTAL_MM",
    "TEMP_MEDIA_C",
    "TEMP_MAXIMA_C",
    "TEMP_MINIMA_C",
    "UMIDADE_MEDIA",
    "VENTO_VELOCIDADE_MEDIA_MS",
)
#: Day labels appended after the measures.
DAY_LABELS = ("CLASSIFICACAO_ESTACAO", "CLASSIFICACAO_TEMP_MEDIA", "DIA_SEMANA")
#: Measures carried by the prior-year join (rainfall is not).
PRIOR_YEAR_MEASURES = ("TEMP_MEDIA_C", "TEMP_MAXIMA_C", "TEMP_MINIMA_C", "UMIDADE_MEDIA", "VENTO_VELOCIDADE_MEDIA_MS")

# "D" and digits, standing alone between non-alphanumeric characters (lookarounds keep the
# match cheap: the engine only tries positions where a "D" starts).
_INSTRUMENT_PATTERN = r"(?<![A-Za-z0-9])D[0-9]+(?![A-Za-z0-9])"


def instrument(source_file: Column | str = "source_file") -> Column:
    """The instrument token of a station file name: ``D`` followed by digits."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    token = F.regexp_extract(c, _INSTRUMENT_PATTERN, 0)
    return F.when(token != "", token)


def station_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw station lines table."""
    return read_table(spark, source_dir, "station_hourly")


def readings(lines: DataFrame) -> DataFrame:
    """Keep reading lines and add ``reading_date``."""
    return lines.withColumn("reading_date", reading_date("DATA")).where(F.col("reading_date").isNotNull())


def not_readings(lines: DataFrame) -> DataFrame:
    """The lines that are not readings (preamble, header, junk dates)."""
    return lines.where(reading_date("DATA").isNull())


#: Hourly measures the daily roll-up reads.
DAILY_INPUTS = ("PRECIPITACAO_MM", "TEMP_AR_C", "UMIDADE_RELATIVA", "VENTO_VELOCIDADE_MS")


def daily_aggregates(prefix: str = "__m_") -> dict[str, Column]:
    """The trusted daily measures (before rounding) over typed hourly columns ``prefix + name``."""
    rain = F.col(f"{prefix}PRECIPITACAO_MM")
    temp = F.col(f"{prefix}TEMP_AR_C")
    return {
        "PRECIPITACAO_TOTAL_MM": daily_sum(rain),
        "TEMP_MEDIA_C": daily_mean(temp),
        "TEMP_MAXIMA_C": daily_max(temp),
        "TEMP_MINIMA_C": daily_min(temp),
        "UMIDADE_MEDIA": daily_mean(F.col(f"{prefix}UMIDADE_RELATIVA")),
        "VENTO_VELOCIDADE_MEDIA_MS": daily_mean(F.col(f"{prefix}VENTO_VELOCIDADE_MS")),
    }


def label_days(df: DataFrame, date: str = "DATA") -> DataFrame:
    """Add season, temperature band (from the rounded mean) and Portuguese weekday."""
    return df.select(
        "*",
        season(F.col(date)).alias("CLASSIFICACAO_ESTACAO"),
        temperature_band(F.col("TEMP_MEDIA_C")).alias("CLASSIFICACAO_TEMP_MEDIA"),
        weekday_name(F.col(date)).alias("DIA_SEMANA"),
    )


def daily_weather(reading_rows: DataFrame, keys=("station_code",)) -> DataFrame:
    """Roll readings up to one labelled row per ``keys`` and day.

    ``DATA`` is the reading date (a date value). Every reading counts,
    repeated lines included. The six measures are rounded to two decimals,
    ties to even, and the band is taken from the rounded mean.
    """
    keys = list(keys)
    typed = with_measures(reading_rows.select(*keys, "reading_date", *DAILY_INPUTS), DAILY_INPUTS, prefix="__m_")
    daily = daily_rollup(typed, "reading_date", daily_aggregates(), keys=keys)
    daily = daily.withColumnRenamed("reading_date", "DATA")
    daily = round_columns(daily, DAILY_MEASURES)
    return label_days(daily).select(*keys, "DATA", *DAILY_MEASURES, *DAY_LABELS)


def pooled_daily_file(reading_rows: DataFrame) -> DataFrame:
    """The trusted daily weather table: all stations pooled, ascending date, ``DATA`` as dd/MM/yyyy."""
    daily = daily_weather(reading_rows, keys=())
    return daily.orderBy("DATA").select(format_date("DATA").alias("DATA"), *DAILY_MEASURES, *DAY_LABELS)


def weather_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw hourly station lines to the trusted daily weather table, one row per date."""
    return pooled_daily_file(readings(station_lines(spark, source_dir)))


def weather_daily_by_station(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily roll-up per station and date (``DATA`` a date value)."""
    return daily_weather(readings(station_lines(spark, source_dir)), keys=("station_code",))


def with_prior_year(daily: DataFrame, keys=("station_code",)) -> DataFrame:
    """Daily rows beside the same keys' values twelve calendar months earlier."""
    base = daily.select(*keys, "DATA", *DAILY_MEASURES)
    return prior_year_join(base, "DATA", PRIOR_YEAR_MEASURES, keys=list(keys), prior_date="DATA_ANO_ANTERIOR")


def weather_daily_prior_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station and day, the rounded measures beside the same day a year earlier.

    The small daily table is written to the checkpoint folder first, so that the raw lines are
    read once and not for each side of the join.
    """
    return with_prior_year(weather_daily_by_station(spark, source_dir).checkpoint())


# --- typed readings -------------------------------------------------------------------------


def has_bad_measure(measures=STATION_MEASURES) -> Column:
    """True when some measure text is present but not a number (parses the texts)."""
    flag = F.lit(False)
    for m in measures:
        flag = flag | is_bad_number(m)
    return flag


def _typed(lines: DataFrame) -> DataFrame:
    rows = readings(lines)
    typed = with_measures(rows, STATION_MEASURES, prefix="__m_")
    return typed.withColumn("__bad", bad_measure_flag(STATION_MEASURES))


def typed_readings(lines: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Reading lines with typed measures; lines with non-numeric measure text are left out.

    Columns: file, line, station, ``reading_date``, ``hour_utc`` (``HH:mm:ss``
    or NULL), the 17 measures as doubles (sentinel as 0.0) and ``ingested_at``.
    ``carried`` columns of ``lines`` stand after the station.
    """
    typed = _typed(lines).where(~F.col("__bad"))
    return typed.select(
        "source_file",
        "line_no",
        "station_code",
        *carried,
        "reading_date",
        parse_time_of_day("HORA_UTC").alias("hour_utc"),
        *[F.col(f"__m_{m}").alias(m) for m in STATION_MEASURES],
        "ingested_at",
    )


def quarantined_readings(lines: DataFrame) -> DataFrame:
    """Reading lines whose measure text is not a number, with file, line and the failing measures."""
    typed = _typed(lines).where(F.col("__bad"))
    bad = [F.when(bad_measure_flag([m]), F.lit(m)) for m in STATION_MEASURES]
    return typed.select(
        "source_file", "line_no", "station_code", "DATA", F.concat_ws(",", *bad).alias("bad_measures")
    )


def station_readings_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reading lines set aside because some measure text is not a number, with file and line."""
    return quarantined_readings(station_lines(spark, source_dir))


def station_readings_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, validated hourly readings, one row per reading line (copies kept)."""
    return typed_readings(station_lines(spark, source_dir))


def hourly_readings(lines: DataFrame) -> DataFrame:
    """Readings with ``hour`` (0-23) and ``instrument``; lines without a valid hour are left out."""
    return (
        readings(lines)
        .withColumn("hour", hour_of_day("HORA_UTC"))
        .where(F.col("hour").isNotNull())
        .withColumn("instrument", instrument())
    )
