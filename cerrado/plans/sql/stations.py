"""Reference SQL for the station jobs (DuckDB)."""


def measure(col: str, sentinel_value: str = "0.0") -> str:
    """Decimal-comma text to double: blanks and nan are NULL, -9999 becomes ``sentinel_value``."""
    v = (
        f"(CASE WHEN {col} IS NULL OR TRIM({col}) = '' OR LOWER(TRIM({col})) = 'nan' THEN NULL "
        f"ELSE TRY_CAST(REPLACE({col}, ',', '.') AS DOUBLE) END)"
    )
    return f"(CASE WHEN {v} = -9999 THEN {sentinel_value} ELSE {v} END)"


def round2(expr: str) -> str:
    """Two decimals, ties to even, after snapping float noise at nine decimals."""
    return f"(ROUND_EVEN(ROUND({expr}, 9) * 100, 0) / 100)"


READING_DATE = "COALESCE(TRY_STRPTIME(DATA, '%Y-%m-%d'), TRY_STRPTIME(DATA, '%Y/%m/%d'))::DATE"

HOUR = (
    "(CASE WHEN regexp_full_match(HORA_UTC, '\\d{1,2}:\\d{2}') "
    "AND CAST(split_part(HORA_UTC, ':', 1) AS INT) <= 23 AND CAST(split_part(HORA_UTC, ':', 2) AS INT) <= 59 "
    "THEN CAST(split_part(HORA_UTC, ':', 1) AS INT) "
    "WHEN regexp_full_match(HORA_UTC, '\\d{4} UTC') "
    "AND CAST(substr(HORA_UTC, 1, 2) AS INT) <= 23 AND CAST(substr(HORA_UTC, 3, 2) AS INT) <= 59 "
    "THEN CAST(substr(HORA_UTC, 1, 2) AS INT) END)"
)

INSTRUMENT = "NULLIF(regexp_extract(source_file, '(^|[^A-Za-z0-9])(D[0-9]+)([^A-Za-z0-9]|$)', 2), '')"

READINGS = f"(SELECT *, {READING_DATE} AS reading_date FROM station_hourly WHERE {READING_DATE} IS NOT NULL)"

SEASON = (
    "CASE WHEN MONTH({d}) * 100 + DAY({d}) >= 1221 OR MONTH({d}) * 100 + DAY({d}) <= 320 THEN 'VERAO' "
    "WHEN MONTH({d}) * 100 + DAY({d}) <= 620 THEN 'OUTONO' "
    "WHEN MONTH({d}) * 100 + DAY({d}) <= 921 THEN 'INVERNO' ELSE 'PRIMAVERA' END"
)
BAND = (
    "CASE WHEN {t} IS NULL OR isnan({t}) THEN NULL WHEN {t} < 10 THEN 'MUITO_FRIO' WHEN {t} < 17 THEN 'FRIO' "
    "WHEN {t} < 24 THEN 'AGRADAVEL' WHEN {t} < 30 THEN 'QUENTE' ELSE 'MUITO_QUENTE' END"
)
WEEKDAY = (
    "['SEGUNDA-FEIRA', 'TERÇA-FEIRA', 'QUARTA-FEIRA', 'QUINTA-FEIRA', 'SEXTA-FEIRA', 'SÁBADO', 'DOMINGO']"
    "[ISODOW({d})]"
)


def daily(keys: str, readings: str = READINGS) -> str:
    """Labelled daily roll-up grouped by ``keys`` (may be empty) and reading date."""
    key_sel = f"{keys}, " if keys else ""
    rolled = f"""
        SELECT {key_sel}reading_date AS DATA,
               {round2(f"COALESCE(SUM({measure('PRECIPITACAO_MM')}), 0.0)")} AS PRECIPITACAO_TOTAL_MM,
               {round2(f"AVG({measure('TEMP_AR_C')})")} AS TEMP_MEDIA_C,
               {round2(f"MAX({measure('TEMP_AR_C')})")} AS TEMP_MAXIMA_C,
               {round2(f"MIN({measure('TEMP_AR_C')})")} AS TEMP_MINIMA_C,
               {round2(f"AVG({measure('UMIDADE_RELATIVA')})")} AS UMIDADE_MEDIA,
               {round2(f"AVG({measure('VENTO_VELOCIDADE_MS')})")} AS VENTO_VELOCIDADE_MEDIA_MS
        FROM {readings} r GROUP BY {key_sel}reading_date"""
    return f"""
        SELECT *, {SEASON.format(d='DATA')} AS CLASSIFICACAO_ESTACAO,
               {BAND.format(t='TEMP_MEDIA_C')} AS CLASSIFICACAO_TEMP_MEDIA,
               {WEEKDAY.format(d='DATA')} AS DIA_SEMANA
        FROM ({rolled}) x"""


BY_STATION = daily("station_code")

WEATHER_DAILY = f"""
SELECT strftime(DATA, '%d/%m/%Y') AS DATA, PRECIPITACAO_TOTAL_MM, TEMP_MEDIA_C, TEMP_MAXIMA_C, TEMP_MINIMA_C,
       UMIDADE_MEDIA, VENTO_VELOCIDADE_MEDIA_MS, CLASSIFICACAO_ESTACAO, CLASSIFICACAO_TEMP_MEDIA, DIA_SEMANA
FROM ({daily('')}) d ORDER BY d.DATA
"""

PRIOR_YEAR = f"""
WITH d AS ({BY_STATION})
SELECT a.station_code, a.DATA, a.PRECIPITACAO_TOTAL_MM, a.TEMP_MEDIA_C, a.TEMP_MAXIMA_C, a.TEMP_MINIMA_C,
       a.UMIDADE_MEDIA, a.VENTO_VELOCIDADE_MEDIA_MS, (a.DATA - INTERVAL 1 YEAR)::DATE AS DATA_ANO_ANTERIOR,
       b.TEMP_MEDIA_C AS TEMP_MEDIA_C_ANO_ANTERIOR, b.TEMP_MAXIMA_C AS TEMP_MAXIMA_C_ANO_ANTERIOR,
       b.TEMP_MINIMA_C AS TEMP_MINIMA_C_ANO_ANTERIOR, b.UMIDADE_MEDIA AS UMIDADE_MEDIA_ANO_ANTERIOR,
       b.VENTO_VELOCIDADE_MEDIA_MS AS VENTO_VELOCIDADE_MEDIA_MS_ANO_ANTERIOR
FROM d a LEFT JOIN d b ON a.station_code = b.station_code AND b.DATA = (a.DATA - INTERVAL 1 YEAR)::DATE
"""

ANOMALY = f"""
SELECT station_code, DATA, TEMP_MEDIA_C, TEMP_MEDIA_C_ANO_ANTERIOR, {round2('TEMP_MEDIA_C - TEMP_MEDIA_C_ANO_ANTERIOR')} AS anomaly_c,
       CASE WHEN {round2('TEMP_MEDIA_C - TEMP_MEDIA_C_ANO_ANTERIOR')} > 0 THEN 'WARMER'
            WHEN {round2('TEMP_MEDIA_C - TEMP_MEDIA_C_ANO_ANTERIOR')} < 0 THEN 'COLDER' ELSE 'SAME' END AS direction
FROM ({PRIOR_YEAR}) p WHERE TEMP_MEDIA_C IS NOT NULL AND TEMP_MEDIA_C_ANO_ANTERIOR IS NOT NULL
"""

MONTHLY_CLIMATE = f"""
SELECT station_code, date_trunc('month', DATA)::DATE AS month, COUNT(*) AS days, SUM(PRECIPITACAO_TOTAL_MM) AS rain_mm,
       AVG(TEMP_MEDIA_C) AS temp_mean, MAX(TEMP_MAXIMA_C) AS temp_max, MIN(TEMP_MINIMA_C) AS temp_min,
       AVG(UMIDADE_MEDIA) AS humidity_mean, COUNT(*) FILTER (WHERE TEMP_MEDIA_C IS NULL) AS days_without_temp
FROM ({BY_STATION}) d GROUP BY 1, 2
"""

SEASON_BAND = f"""
SELECT CLASSIFICACAO_ESTACAO, CLASSIFICACAO_TEMP_MEDIA, COUNT(*) AS station_days, COUNT(DISTINCT station_code) AS stations
FROM ({BY_STATION}) d GROUP BY 1, 2
"""

HOTTEST = f"""
SELECT station_code, DATA, TEMP_MAXIMA_C, rank FROM (
  SELECT station_code, DATA, TEMP_MAXIMA_C,
         CAST(RANK() OVER (PARTITION BY station_code ORDER BY TEMP_MAXIMA_C DESC) AS INT) AS rank
  FROM ({BY_STATION}) d WHERE TEMP_MAXIMA_C IS NOT NULL) WHERE rank <= 5
"""


def runs(filter_sql: str, extra: str = "") -> str:
    return f"""
WITH q AS (SELECT * FROM ({BY_STATION}) d WHERE {filter_sql}),
g AS (SELECT *, DATA - CAST(ROW_NUMBER() OVER (PARTITION BY station_code ORDER BY DATA) AS INT) AS grp FROM q)
SELECT station_code, MIN(DATA) AS start_date, MAX(DATA) AS end_date, CAST(COUNT(*) AS INT) AS days{extra}
FROM g GROUP BY station_code, grp"""


DRY_SPELLS = f"SELECT * FROM ({runs('PRECIPITACAO_TOTAL_MM = 0')}) WHERE days >= 7"
HEAT_WAVES = f"""SELECT * FROM ({runs('TEMP_MAXIMA_C >= 30', ', MAX(TEMP_MAXIMA_C) AS peak_c, AVG(TEMP_MAXIMA_C) AS mean_max_c')})
WHERE days >= 3"""

ROLLING_RAIN = f"""
SELECT a.station_code, a.DATA, a.PRECIPITACAO_TOTAL_MM, SUM(b.PRECIPITACAO_TOTAL_MM) AS rain_7d_mm,
       CAST(COUNT(*) AS INT) AS days_present
FROM ({BY_STATION}) a JOIN ({BY_STATION}) b
  ON a.station_code = b.station_code AND b.DATA BETWEEN a.DATA - 6 AND a.DATA
GROUP BY 1, 2, 3
"""

YEARLY_EXTREMES = f"""
WITH d AS ({BY_STATION})
SELECT station_code, CAST(YEAR(DATA) AS INT) AS year, COUNT(*) AS days,
       MAX(TEMP_MAXIMA_C) AS temp_max_c, arg_max(DATA, (TEMP_MAXIMA_C, -epoch(DATA))) FILTER (WHERE TEMP_MAXIMA_C IS NOT NULL) AS hottest_day,
       MIN(TEMP_MINIMA_C) AS temp_min_c, arg_min(DATA, (TEMP_MINIMA_C, epoch(DATA))) FILTER (WHERE TEMP_MINIMA_C IS NOT NULL) AS coldest_day,
       MAX(PRECIPITACAO_TOTAL_MM) AS rain_max_mm, arg_max(DATA, (PRECIPITACAO_TOTAL_MM, -epoch(DATA))) FILTER (WHERE PRECIPITACAO_TOTAL_MM IS NOT NULL) AS wettest_day,
       SUM(PRECIPITACAO_TOTAL_MM) AS rain_total_mm
FROM d GROUP BY 1, 2
"""

REGIONAL = f"""
SELECT UPPER(TRIM(s.region)) AS region, d.DATA, COUNT(*) AS stations, AVG(PRECIPITACAO_TOTAL_MM) AS rain_mean_mm,
       AVG(TEMP_MEDIA_C) AS temp_mean_c, MAX(TEMP_MAXIMA_C) AS temp_max_c, MIN(TEMP_MINIMA_C) AS temp_min_c
FROM ({BY_STATION}) d LEFT JOIN stations s ON s.station_code = d.station_code GROUP BY 1, 2
"""

OUTAGES = f"""
WITH days AS (
  SELECT station_code, reading_date, COUNT({measure('TEMP_AR_C', 'NULL')}) AS usable FROM {READINGS} r GROUP BY 1, 2),
span AS (SELECT station_code, MIN(reading_date) AS f, MAX(reading_date) AS l FROM days GROUP BY 1),
cal AS (SELECT station_code, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS reading_date FROM span),
dark AS (
  SELECT c.station_code, c.reading_date AS DATA, d.usable IS NULL AS silent
  FROM cal c LEFT JOIN days d USING (station_code, reading_date) WHERE COALESCE(d.usable, 0) = 0),
g AS (SELECT *, DATA - CAST(ROW_NUMBER() OVER (PARTITION BY station_code ORDER BY DATA) AS INT) AS grp FROM dark)
SELECT station_code, MIN(DATA) AS start_date, MAX(DATA) AS end_date, CAST(COUNT(*) AS INT) AS days,
       CAST(COUNT(*) FILTER (WHERE silent) AS INT) AS silent_days
FROM g GROUP BY station_code, grp
"""

DAY_QUALITY = f"""
SELECT station_code, reading_date, COUNT(*) AS lines, CAST(COUNT(DISTINCT {HOUR}) AS INT) AS hours_covered,
       COUNT(*) FILTER (WHERE TEMP_AR_C IS NULL OR TRIM(TEMP_AR_C) = '' OR LOWER(TRIM(TEMP_AR_C)) = 'nan') AS temp_missing,
       COUNT(*) FILTER (WHERE TRY_CAST(REPLACE(TEMP_AR_C, ',', '.') AS DOUBLE) = -9999) AS temp_sentinel,
       COUNT(*) - COUNT(DISTINCT (source_file, line_no)) AS repeated_lines, COUNT(DISTINCT source_file) AS files
FROM {READINGS} r GROUP BY 1, 2
"""

MANIFEST = f"""
WITH l AS (SELECT *, {READING_DATE} AS d,
  CASE WHEN TRY_STRPTIME(DATA, '%Y-%m-%d') IS NOT NULL THEN 'yyyy-MM-dd'
       WHEN TRY_STRPTIME(DATA, '%Y/%m/%d') IS NOT NULL THEN 'yyyy/MM/dd' END AS style,
  ['REGIAO:', 'UF:', 'ESTACAO:', 'CODIGO (WMO):', 'LATITUDE:', 'LONGITUDE:', 'ALTITUDE:', 'DATA DE FUNDACAO:', 'Data'][line_no] AS expected
  FROM station_hourly)
SELECT source_file, MIN(station_code) AS station_code, COUNT(*) AS lines, COUNT(DISTINCT line_no) AS distinct_lines,
       COUNT(DISTINCT line_no) FILTER (WHERE line_no BETWEEN 1 AND 9 AND DATA = expected) = 9 AS preamble_ok,
       COUNT(d) AS readings, COUNT(*) FILTER (WHERE line_no >= 10 AND d IS NULL) AS bad_dates,
       MIN(d) AS first_date, MAX(d) AS last_date,
       CASE WHEN COUNT(style) = 0 THEN NULL WHEN MIN(style) = MAX(style) THEN MIN(style) ELSE 'mixed' END AS date_style,
       MIN(ingested_at) AS first_ingested, MAX(ingested_at) AS last_ingested
FROM l GROUP BY source_file
"""

LATE_ARRIVALS = f"""
WITH r AS (SELECT station_code, reading_date,
  epoch_us(ingested_at - (reading_date + 1)::TIMESTAMP) / 3600e6 AS delay FROM {READINGS} x)
SELECT station_code, reading_date, COUNT(*) AS lines, COUNT(*) FILTER (WHERE delay > 48) AS late_lines,
       MAX(delay) AS worst_delay_hours
FROM r GROUP BY 1, 2 HAVING COUNT(*) FILTER (WHERE delay > 48) > 0
"""

COVERAGE = f"""
WITH d AS (SELECT DISTINCT station_code, reading_date FROM {READINGS} r)
SELECT station_code, CAST(YEAR(reading_date) AS INT) AS year,
  {', '.join(f"CAST(COUNT(*) FILTER (WHERE MONTH(reading_date) = {m}) AS INT) AS m{m:02d}" for m in range(1, 13))},
  CAST(COUNT(*) AS INT) AS total_days
FROM d GROUP BY 1, 2
"""

TEMPS = f"(SELECT *, {HOUR} AS hour, {measure('TEMP_AR_C', 'NULL')} AS temp FROM {READINGS} r WHERE {HOUR} IS NOT NULL)"

DIURNAL = f"""
SELECT station_code, hour, COUNT(*) AS values, AVG(temp) AS mean_temp_c, MIN(temp) AS min_temp_c, MAX(temp) AS max_temp_c
FROM {TEMPS} t WHERE temp IS NOT NULL GROUP BY 1, 2
"""

CONFLICTS = f"""
SELECT station_code, {INSTRUMENT} AS instrument, reading_date, hour, COUNT(DISTINCT temp) AS versions,
       MIN(temp) AS temp_low, MAX(temp) AS temp_high, COUNT(*) AS lines
FROM {TEMPS} t GROUP BY 1, 2, 3, 4 HAVING COUNT(DISTINCT temp) >= 2
"""

CONSISTENCY = f"""
WITH c AS (
  SELECT station_code, reading_date, 'dew_above_air' AS "check" FROM {TEMPS} t
    WHERE {measure('TEMP_ORVALHO_C', 'NULL')} > {measure('TEMP_AR_C', 'NULL')}
  UNION ALL SELECT station_code, reading_date, 'humidity_out_of_range' FROM {TEMPS} t
    WHERE {measure('UMIDADE_RELATIVA', 'NULL')} < 0 OR {measure('UMIDADE_RELATIVA', 'NULL')} > 100
  UNION ALL SELECT station_code, reading_date, 'min_above_max' FROM {TEMPS} t
    WHERE {measure('TEMP_MIN_C', 'NULL')} > {measure('TEMP_MAX_C', 'NULL')}
  UNION ALL SELECT station_code, reading_date, 'gust_below_speed' FROM {TEMPS} t
    WHERE {measure('VENTO_RAJADA_MAX_MS', 'NULL')} < {measure('VENTO_VELOCIDADE_MS', 'NULL')})
SELECT station_code, "check", COUNT(*) AS failing_lines, MIN(reading_date) AS first_date, MAX(reading_date) AS last_date
FROM c GROUP BY 1, 2
"""

REGISTRY_GAPS = f"""
WITH r AS (SELECT station_code, COUNT(*) AS n FROM {READINGS} x GROUP BY 1)
SELECT s.station_code, 'no_readings' AS issue, 0::BIGINT AS readings FROM stations s
  WHERE s.station_code NOT IN (SELECT station_code FROM r)
UNION ALL SELECT r.station_code, 'not_registered', r.n FROM r WHERE r.station_code NOT IN (SELECT station_code FROM stations WHERE station_code IS NOT NULL)
UNION ALL SELECT s.station_code, 'inactive_reporting', r.n FROM stations s JOIN r USING (station_code) WHERE s.operating = false
"""

ANOMALY_FLAGS = f"""
WITH t AS (SELECT *, date_trunc('month', reading_date) AS m FROM {TEMPS} x WHERE temp IS NOT NULL),
md AS (SELECT station_code, m, hour, MEDIAN(temp) AS median_c FROM t GROUP BY 1, 2, 3),
dev AS (SELECT t.*, md.median_c FROM t JOIN md USING (station_code, m, hour)),
mad AS (SELECT station_code, m, hour, MEDIAN(ABS(temp - median_c)) AS mad_c FROM dev GROUP BY 1, 2, 3)
SELECT DISTINCT source_file, line_no, station_code, reading_date, hour, temp AS temp_c, median_c, mad_c
FROM dev JOIN mad USING (station_code, m, hour)
WHERE mad_c > 0 AND ABS(temp - median_c) > 5 * mad_c
"""

MEASURES = (
    "PRECIPITACAO_MM", "PRESSAO_ESTACAO_MB", "PRESSAO_MAX_MB", "PRESSAO_MIN_MB", "RADIACAO_KJ_M2", "TEMP_AR_C",
    "TEMP_ORVALHO_C", "TEMP_MAX_C", "TEMP_MIN_C", "TEMP_ORVALHO_MAX_C", "TEMP_ORVALHO_MIN_C", "UMIDADE_MAX",
    "UMIDADE_MIN", "UMIDADE_RELATIVA", "VENTO_DIRECAO_GRAUS", "VENTO_RAJADA_MAX_MS", "VENTO_VELOCIDADE_MS",
)


def bad(col: str) -> str:
    """Text present (not blank, not nan) that is not a number after the comma rule."""
    return (
        f"(NOT ({col} IS NULL OR TRIM({col}) = '' OR LOWER(TRIM({col})) = 'nan') "
        f"AND TRY_CAST(REPLACE({col}, ',', '.') AS DOUBLE) IS NULL)"
    )


ANY_BAD = " OR ".join(bad(m) for m in MEASURES)

HOUR_TEXT = (
    "(CASE WHEN regexp_full_match(HORA_UTC, '\\d{1,2}:\\d{2}') "
    "AND CAST(split_part(HORA_UTC, ':', 1) AS INT) <= 23 AND CAST(split_part(HORA_UTC, ':', 2) AS INT) <= 59 "
    "THEN lpad(split_part(HORA_UTC, ':', 1), 2, '0') || ':' || split_part(HORA_UTC, ':', 2) || ':00' END)"
)

TYPED = f"""
SELECT source_file, line_no, station_code, reading_date, {HOUR_TEXT} AS hour_utc,
       {', '.join(f"{measure(m)} AS {m}" for m in MEASURES)}, ingested_at
FROM {READINGS} r WHERE NOT ({ANY_BAD})
"""

CURRENT = f"""
SELECT station_code, instrument, reading_date, hour, source_file, line_no, TEMP_AR_C, UMIDADE_RELATIVA,
       VENTO_VELOCIDADE_MS, PRECIPITACAO_MM, ingested_at, temp_value
FROM (
  SELECT station_code, {INSTRUMENT} AS instrument, reading_date, {HOUR} AS hour, source_file, line_no,
         {measure('TEMP_AR_C')} AS TEMP_AR_C, {measure('UMIDADE_RELATIVA')} AS UMIDADE_RELATIVA,
         {measure('VENTO_VELOCIDADE_MS')} AS VENTO_VELOCIDADE_MS, {measure('PRECIPITACAO_MM')} AS PRECIPITACAO_MM,
         ingested_at, {measure('TEMP_AR_C', 'NULL')} AS temp_value
  FROM {READINGS} r WHERE {HOUR} IS NOT NULL AND NOT ({ANY_BAD})
) v
QUALIFY ROW_NUMBER() OVER (PARTITION BY station_code, instrument, reading_date, hour
                           ORDER BY ingested_at DESC, source_file DESC, line_no DESC) = 1
"""

UPSERT = f"""
SELECT station_code, instrument, reading_date, hour, source_file, line_no, TEMP_AR_C, UMIDADE_RELATIVA,
       VENTO_VELOCIDADE_MS, PRECIPITACAO_MM, ingested_at
FROM ({CURRENT}) c
"""

GAPS = f"""
WITH p AS (
  SELECT station_code, instrument, CAST(reading_date AS TIMESTAMP) + hour * INTERVAL 1 HOUR AS ts, temp_value AS v
  FROM ({CURRENT}) c WHERE temp_value IS NOT NULL),
n AS (
  SELECT *, LEAD(ts) OVER w AS next_ts, LEAD(v) OVER w AS v1
  FROM p WINDOW w AS (PARTITION BY station_code, instrument ORDER BY ts)),
g AS (SELECT *, date_diff('hour', ts, next_ts) AS gap FROM n WHERE next_ts IS NOT NULL),
k AS (SELECT *, unnest(generate_series(1, gap - 1)) AS step FROM g WHERE gap BETWEEN 2 AND 6)
SELECT station_code, instrument, ts + step * INTERVAL 1 HOUR AS ts, ts AS prev_ts, next_ts,
       v + (v1 - v) * step / gap AS temp_filled_c
FROM k
"""

COMPLETENESS = f"""
SELECT station_code, reading_date,
       CAST(COUNT(DISTINCT CASE WHEN {measure('PRECIPITACAO_MM', 'NULL')} IS NOT NULL THEN hour END) AS INT) AS rain_hours,
       CAST(COUNT(DISTINCT CASE WHEN {measure('TEMP_AR_C', 'NULL')} IS NOT NULL THEN hour END) AS INT) AS temp_hours,
       CAST(COUNT(DISTINCT CASE WHEN {measure('UMIDADE_RELATIVA', 'NULL')} IS NOT NULL THEN hour END) AS INT) AS humidity_hours,
       CAST(COUNT(DISTINCT CASE WHEN {measure('VENTO_VELOCIDADE_MS', 'NULL')} IS NOT NULL THEN hour END) AS INT) AS wind_hours,
       COUNT(DISTINCT CASE WHEN {measure('TEMP_AR_C', 'NULL')} IS NOT NULL THEN hour END) / 24.0 AS temp_share
FROM {TEMPS} t GROUP BY 1, 2
"""

STATION_QUERIES = {
    "station_readings_typed": TYPED,
    "station_readings_upsert": UPSERT,
    "hourly_gap_interpolation": GAPS,
    "weather_daily": WEATHER_DAILY,
    "weather_daily_by_station": BY_STATION,
    "weather_daily_prior_year": PRIOR_YEAR,
    "prior_year_temperature_anomaly": ANOMALY,
    "monthly_climate_by_station": MONTHLY_CLIMATE,
    "season_band_day_counts": SEASON_BAND,
    "hottest_days_per_station": HOTTEST,
    "dry_spells": DRY_SPELLS,
    "heat_wave_runs": HEAT_WAVES,
    "rolling_7day_rain": ROLLING_RAIN,
    "station_yearly_extremes": YEARLY_EXTREMES,
    "regional_daily_weather": REGIONAL,
    "station_outage_runs": OUTAGES,
}
