"""Daily mean temperatures of stations: what a station missed, and its usual course over the year."""

from __future__ import annotations

from math import pi

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cerrado.functions.numeric import measure_or_missing
from cerrado.plans import weather
from cerrado.sources.tables import read_table

#: How much of a deviation is still there a day later.
PERSISTENCE = 0.7
#: Weight of the assumption that a station follows the others one to one, as a sum of squares (°C²).
PRIOR = 20.0
#: Calendar months with a value that a yearly curve needs.
MIN_MONTHS = 6


def known_temperatures(lines: DataFrame) -> DataFrame:
    """``temp_known`` per station and reading day: the mean of all usable air temperatures, NULL without any."""
    days = weather.readings(lines).groupBy("station_code", "reading_date")
    return days.agg(F.avg(measure_or_missing("TEMP_AR_C")).alias("temp_known"))


def with_silent_days(days: DataFrame) -> DataFrame:
    """Add the days without any reading between a station's first and last one."""
    following = F.lead("reading_date").over(Window.partitionBy("station_code").orderBy("reading_date"))
    until = days.withColumn("until", F.coalesce(F.date_sub(following, 1), "reading_date"))
    calendar = until.select("station_code", "reading_date", "temp_known", F.explode(F.sequence("reading_date", "until")).alias("day"))
    known = F.when(F.col("day") == F.col("reading_date"), F.col("temp_known"))
    return calendar.select("station_code", F.col("day").alias("reading_date"), known.alias("temp_known"))


def estimate_missing(days: DataFrame) -> DataFrame:
    """Add ``temp_est`` to every station-day, as if the station had no reading on that day.

    ``days`` has one row per ``station_code`` and ``reading_date`` with ``temp_known`` and is read twice. A station's
    temperature follows, by a straight line fitted to its other days, how far the other stations are from
    their own means that day; what the line misses on the nearest known days before and after carries over in part. A
    station without other days takes the mean of the others on that day, or else of all days. Only
    if no other station-day is known, the estimate is NULL.
    """
    station, known = Window.partitionBy("station_code"), F.col("y").isNotNull()
    rows = days.withColumn("y", F.col("temp_known"))
    rows = rows.withColumn("off", F.col("y") - F.avg("y").over(station))
    per_day = rows.where(known).groupBy("reading_date").agg(F.count("*").alias("day_n"), F.sum("off").alias("day_off"), F.sum("y").alias("day_y"))
    total = rows.agg(F.count("y").alias("all_n"), F.sum("y").alias("all_y"))
    rows = rows.join(per_day, "reading_date", "left").join(F.broadcast(total))

    # x: how far the other stations are from their means; 0 on a day without others.
    own = known.cast("int")
    without = lambda amount, value: F.coalesce(amount, F.lit(0)) - F.coalesce(value, F.lit(0))
    others = F.nullif(without(F.col("day_n"), own), F.lit(0))
    rows = rows.withColumn("x", F.coalesce(without(F.col("day_off"), F.col("off")) / others, F.lit(0.0)))
    rows = rows.withColumn("day_mean", without(F.col("day_y"), F.col("y")) / others)
    rows = rows.withColumn("all_mean", without(F.col("all_y"), F.col("y")) / F.nullif(F.col("all_n") - own, F.lit(0)))

    # Sums over the station's other known days.
    def other_days(value: Column) -> Column:
        value = F.when(known, value)
        return without(F.sum(value).over(station), value)

    x, y = F.col("x"), F.col("y")
    sums = {"n": other_days(F.lit(1)), "sx": other_days(x), "sy": other_days(y), "sxx": other_days(x * x), "sxy": other_days(x * y)}
    rows = rows.withColumns(sums).withColumn("m", F.nullif("n", F.lit(0)))
    slope = (F.col("sxy") - F.col("sx") * F.col("sy") / F.col("m") + PRIOR) / (F.col("sxx") - F.col("sx") ** 2 / F.col("m") + PRIOR)
    rows = rows.withColumn("slope", slope).withColumn("level", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("m"))

    # The nearest known day on either side. Both windows run from their first row, which is cheap.
    day = F.when(known, F.struct("reading_date", "x", "y"))
    for name, order in (("before", F.asc("reading_date")), ("after", F.desc("reading_date"))):
        passed = station.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        rows = rows.withColumn(name, F.last(day, ignorenulls=True).over(passed))

    def side(name: str) -> tuple[Column, Column]:
        near = F.col(name)
        weight = F.coalesce(F.pow(F.lit(PERSISTENCE), F.abs(F.datediff("reading_date", near["reading_date"]))), F.lit(0.0))
        return weight, F.coalesce(near["y"] - F.col("level") - F.col("slope") * near["x"], F.lit(0.0))

    (before, miss_before), (after, miss_after) = side("before"), side("after")
    carried = F.greatest(before, after) * (before * miss_before + after * miss_after) / F.nullif(before + after, F.lit(0.0))
    estimate = F.coalesce(F.col("level") + F.col("slope") * x + F.coalesce(carried, F.lit(0.0)), "day_mean", "all_mean")
    return rows.select("station_code", "reading_date", "temp_known", estimate.alias("temp_est"))


def station_outage_estimates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known and estimated mean temperature of every station and day between its first and last reading."""
    # The small daily table is written first, so that the raw lines are read once.
    return estimate_missing(with_silent_days(known_temperatures(read_table(spark, source_dir, "station_hourly"))).checkpoint())


def climate_curve(days: DataFrame) -> DataFrame:
    """Least-squares fit of one yearly wave to each station's known daily temperatures.

    ``days`` (see :func:`known_temperatures`) is read twice. The five numbers are NULL for stations whose
    values fall in fewer than ``MIN_MONTHS`` calendar months.
    """
    angle = (F.dayofyear("reading_date") - 1) * F.lit(2 * pi / 365.25)
    rows = days.where("temp_known is not null").select(
        "station_code", F.month("reading_date").alias("month"), F.cos(angle).alias("c"), F.sin(angle).alias("s"), F.col("temp_known").alias("y")
    )
    c, s, y = F.col("c"), F.col("s"), F.col("y")
    means = {"mc": c, "ms": s, "my": y, "mcc": c * c, "mss": s * s, "mcs": c * s, "mcy": c * y, "msy": s * y}
    fit = rows.groupBy("station_code").agg(F.count("*").alias("days"), F.count_distinct("month").alias("months"), *[F.avg(v).alias(k) for k, v in means.items()])
    # Centred sums leave two equations for the two waves.
    co = lambda product, a, b: F.col(product) - F.col(a) * F.col(b)
    cc, ss, cs, cy, sy = co("mcc", "mc", "mc"), co("mss", "ms", "ms"), co("mcs", "mc", "ms"), co("mcy", "mc", "my"), co("msy", "ms", "my")
    enough, det = F.col("months") >= MIN_MONTHS, cc * ss - cs * cs
    fit = fit.withColumns({"cos_c": F.when(enough, (cy * ss - sy * cs) / det), "sin_c": F.when(enough, (sy * cc - cy * cs) / det)})
    fit = fit.withColumn("mean_c", F.col("my") - F.col("cos_c") * F.col("mc") - F.col("sin_c") * F.col("ms"))
    fit = fit.select("station_code", "days", "mean_c", "cos_c", "sin_c")
    miss = y - F.col("mean_c") - F.col("cos_c") * c - F.col("sin_c") * s
    spread = rows.join(fit, "station_code").groupBy("station_code").agg(F.sqrt(F.avg(miss * miss)).alias("spread_c"))
    amplitude = F.sqrt(F.col("cos_c") ** 2 + F.col("sin_c") ** 2).alias("amplitude_c")
    return fit.join(spread, "station_code").select("station_code", "days", "mean_c", "cos_c", "sin_c", amplitude, "spread_c")


def station_climate_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each station's usual course of temperature over the year."""
    return climate_curve(known_temperatures(read_table(spark, source_dir, "station_hourly")).checkpoint())
