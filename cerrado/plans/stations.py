"""The station registry: trusted form and neighbour search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cerrado.functions.dates import parse_day_first_short
from cerrado.functions.numeric import parse_decimal_comma
from cerrado.functions.text import normalize_name
from cerrado.operators.geo import k_nearest
from cerrado.sources.tables import read_table


def registry_trusted(stations: DataFrame) -> DataFrame:
    """Numeric coordinates, a real founding date, standard names and states."""
    lat = parse_decimal_comma("latitude")
    return stations.select(
        "station_code",
        normalize_name("station_name").alias("station_name"),
        F.upper(F.trim("uf")).alias("uf"),
        "region",
        lat.alias("latitude"),
        parse_decimal_comma("longitude").alias("longitude"),
        parse_decimal_comma("altitude").alias("altitude"),
        parse_day_first_short("founded_on").alias("founded_on"),
        F.when(lat < 0, "S").when(lat >= 0, "N").alias("hemisphere"),
        "operating",
    )


def station_registry_trusted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the station registry."""
    return registry_trusted(read_table(spark, source_dir, "stations"))


def nearest_stations(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """Each station's three nearest neighbours by great-circle distance (haversine, 6371 km)."""
    reg = registry_trusted(read_table(spark, source_dir, "stations"))
    return k_nearest(reg, "station_code", "latitude", "longitude", k=k)
