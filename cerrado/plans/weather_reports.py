"""Climate reports built on the per-station daily roll-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cerrado.functions.dates import month_start
from cerrado.functions.numeric import measure_or_missing, round_half_even
from cerrado.operators.ranking import top_k_per_group
from cerrado.operators.runs import consecutive_runs
from cerrado.plans import weather
from cerrado.sources.tables import read_table


def monthly_climate(daily: DataFrame) -> DataFrame:
    """Monthly summary per station from rounded daily rows; no further rounding."""
    return (
        daily.groupBy("station_code", month_start("DATA").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.sum("PRECIPITACAO_TOTAL_MM").alias("rain_mm"),
            F.avg("TEMP_MEDIA_C").alias("temp_mean"),
            F.max("TEMP_MAXIMA_C").alias("temp_max"),
            F.min("TEMP_MINIMA_C").alias("temp_min"),
            F.avg("UMIDADE_MEDIA").alias("humidity_mean"),
            F.count(F.when(F.col("TEMP_MEDIA_C").isNull(), 1)).alias("days_without_temp"),
        )
    )


def monthly_climate_by_station(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly climate summary per station built from the rounded daily roll-up."""
    return monthly_climate(weather.weather_daily_by_station(spark, source_dir))


def season_band_day_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station-days per season and temperature band (a NULL band is its own group)."""
    daily = weather.weather_daily_by_station(spark, source_dir)
    return daily.groupBy("CLASSIFICACAO_ESTACAO", "CLASSIFICACAO_TEMP_MEDIA").agg(
        F.count(F.lit(1)).alias("station_days"), F.countDistinct("station_code").alias("stations")
    )


def temperature_anomaly(prior: DataFrame) -> DataFrame:
    """Difference of the daily mean from the same day a year earlier, with its direction."""
    anomaly = round_half_even(F.col("TEMP_MEDIA_C") - F.col("TEMP_MEDIA_C_ANO_ANTERIOR"), 2)
    rows = prior.where(F.col("TEMP_MEDIA_C").isNotNull() & F.col("TEMP_MEDIA_C_ANO_ANTERIOR").isNotNull())
    rows = rows.select("station_code", "DATA", "TEMP_MEDIA_C", "TEMP_MEDIA_C_ANO_ANTERIOR", anomaly.alias("anomaly_c"))
    direction = (
        F.when(F.col("anomaly_c") > 0, "WARMER").when(F.col("anomaly_c") < 0, "COLDER").otherwise("SAME")
    )
    return rows.withColumn("direction", direction)


def prior_year_temperature_anomaly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station and day, how much warmer or colder than the same day a year earlier."""
    return temperature_anomaly(weather.weather_daily_prior_year(spark, source_dir))


def hottest_days_per_station(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Each station's ``k`` hottest days by daily maximum, ties at place ``k`` kept."""
    daily = weather.weather_daily_by_station(spark, source_dir).where(F.col("TEMP_MAXIMA_C").isNotNull())
    ranked = top_k_per_group(daily, k, ["station_code"], [F.col("TEMP_MAXIMA_C").desc()])
    return ranked.select("station_code", "DATA", "TEMP_MAXIMA_C", "rank")


def dry_spell_runs(daily: DataFrame, min_days: int = 7) -> DataFrame:
    dry = daily.where(F.col("PRECIPITACAO_TOTAL_MM") == 0).select("station_code", "DATA")
    runs = consecutive_runs(dry, ["station_code"], "DATA")
    return runs.where(F.col("days") >= min_days).select("station_code", "start_date", "end_date", "days")


def dry_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each station's runs of at least seven consecutive days without rain."""
    return dry_spell_runs(weather.weather_daily_by_station(spark, source_dir))


def heat_wave_spans(daily: DataFrame, threshold: float = 30.0, min_days: int = 3) -> DataFrame:
    hot = daily.where(F.col("TEMP_MAXIMA_C") >= threshold).select("station_code", "DATA", "TEMP_MAXIMA_C")
    runs = consecutive_runs(
        hot,
        ["station_code"],
        "DATA",
        {"peak_c": F.max("TEMP_MAXIMA_C"), "mean_max_c": F.avg("TEMP_MAXIMA_C")},
    )
    return runs.where(F.col("days") >= min_days).select(
        "station_code", "start_date", "end_date", "days", "peak_c", "mean_max_c"
    )


def heat_wave_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of three or more consecutive days whose maximum reached 30 degrees."""
    return heat_wave_spans(weather.weather_daily_by_station(spark, source_dir))


def rolling_rain(daily: DataFrame, days: int = 7) -> DataFrame:
    """Rain over the ``days`` calendar days ending each day (range frame on the day number)."""
    day_no = F.unix_date(F.col("DATA"))
    w = Window.partitionBy("station_code").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily.select(
        "station_code",
        "DATA",
        "PRECIPITACAO_TOTAL_MM",
        F.sum("PRECIPITACAO_TOTAL_MM").over(w).alias("rain_7d_mm"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_present"),
    )


def rolling_7day_rain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station and day, the rainfall total over the seven calendar days ending that day."""
    return rolling_rain(weather.weather_daily_by_station(spark, source_dir))


def _extreme(value: str, largest: bool):
    # Ties go to the earliest date: order by value, then by the negated day number.
    day = F.unix_date(F.col("DATA"))
    key = F.col(value) if largest else -F.col(value)
    best = F.max(F.when(F.col(value).isNotNull(), F.struct(key.alias("k"), (-day).alias("d"), F.col("DATA").alias("day"), F.col(value).alias("v"))))
    return best


def yearly_extremes(daily: DataFrame) -> DataFrame:
    agg = daily.groupBy("station_code", F.year("DATA").alias("year")).agg(
        F.count(F.lit(1)).alias("days"),
        _extreme("TEMP_MAXIMA_C", True).alias("hot"),
        _extreme("TEMP_MINIMA_C", False).alias("cold"),
        _extreme("PRECIPITACAO_TOTAL_MM", True).alias("wet"),
        F.sum("PRECIPITACAO_TOTAL_MM").alias("rain_total_mm"),
    )
    return agg.select(
        "station_code",
        "year",
        "days",
        F.col("hot.v").alias("temp_max_c"),
        F.col("hot.day").alias("hottest_day"),
        F.col("cold.v").alias("temp_min_c"),
        F.col("cold.day").alias("coldest_day"),
        F.col("wet.v").alias("rain_max_mm"),
        F.col("wet.day").alias("wettest_day"),
        "rain_total_mm",
    )


def station_yearly_extremes(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each station and year, the hottest, coldest and wettest day with their values."""
    return yearly_extremes(weather.weather_daily_by_station(spark, source_dir))


def outage_runs(lines: DataFrame) -> DataFrame:
    """Maximal runs of dark days per station between its first and last reading date.

    A day is dark when no reading has a usable air temperature (the sentinel
    counts as missing here); days without any line in the station's span are
    dark and silent. Each day with lines also stands for the silent days up to the
    next one, so the lines are read once and no calendar is joined.
    """
    rows = weather.readings(lines)
    days = rows.groupBy("station_code", "reading_date").agg(
        F.count(measure_or_missing("TEMP_AR_C")).alias("usable")
    )
    following = F.lead("reading_date").over(Window.partitionBy("station_code").orderBy("reading_date"))
    until = days.withColumn("until", F.coalesce(F.date_sub(following, 1), "reading_date"))
    calendar = until.select("*", F.explode(F.sequence("reading_date", "until")).alias("DATA"))
    silent = F.col("DATA") > F.col("reading_date")
    dark = calendar.where(silent | (F.col("usable") == 0)).select("station_code", "DATA", silent.alias("silent"))
    runs = consecutive_runs(dark, ["station_code"], "DATA", {"silent_days": F.count(F.when(F.col("silent"), 1)).cast("int")})
    return runs.select("station_code", "start_date", "end_date", "days", "silent_days")


def station_outage_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each station's outages: maximal runs of days without usable air temperature."""
    return outage_runs(weather.station_lines(spark, source_dir))


def regional_daily(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Station-days joined to the registry, summarised per region and day."""
    registry = stations.select("station_code", F.upper(F.trim("region")).alias("region"))
    joined = daily.join(registry, "station_code", "left")
    return joined.groupBy("region", "DATA").agg(
        F.count(F.lit(1)).alias("stations"),
        F.avg("PRECIPITACAO_TOTAL_MM").alias("rain_mean_mm"),
        F.avg("TEMP_MEDIA_C").alias("temp_mean_c"),
        F.max("TEMP_MAXIMA_C").alias("temp_max_c"),
        F.min("TEMP_MINIMA_C").alias("temp_min_c"),
    )


def regional_daily_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily weather per region, combining station roll-ups with the registry."""
    return regional_daily(weather.weather_daily_by_station(spark, source_dir), read_table(spark, source_dir, "stations"))
