"""Named raw tables stored as ``<name>.parquet`` under one source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: The 17 hourly measures of a station file, in file order (fields 3-19).
STATION_MEASURES = (
    "PRECIPITACAO_MM",
    "PRESSAO_ESTACAO_MB",
    "PRESSAO_MAX_MB",
    "PRESSAO_MIN_MB",
    "RADIACAO_KJ_M2",
    "TEMP_AR_C",
    "TEMP_ORVALHO_C",
    "TEMP_MAX_C",
    "TEMP_MIN_C",
    "TEMP_ORVALHO_MAX_C",
    "TEMP_ORVALHO_MIN_C",
    "UMIDADE_MAX",
    "UMIDADE_MIN",
    "UMIDADE_RELATIVA",
    "VENTO_DIRECAO_GRAUS",
    "VENTO_RAJADA_MAX_MS",
    "VENTO_VELOCIDADE_MS",
)

#: The 20 positional fields of a station file: day, hour, 17 measures, trailing empty field.
STATION_FIELDS = ("DATA", "HORA_UTC", *STATION_MEASURES, "DESCARTAR")


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the raw table ``name`` from ``source_dir``."""
    return spark.read.parquet(table_path(source_dir, name))
