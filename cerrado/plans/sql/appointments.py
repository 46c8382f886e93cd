"""Reference SQL for the appointment jobs (DuckDB)."""


def wall_clock(col: str) -> str:
    """ISO-8601 text to its wall-clock timestamp, offsets ignored; NULL when not ISO-8601."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?(Z|[+-]\\d{{2}}:?\\d{{2}})?') "
        f"THEN TRY_STRPTIME(substr({col}, 1, 19), '%Y-%m-%dT%H:%M:%S') END)"
    )


def wall_date(col: str) -> str:
    return f"CAST({wall_clock(col)} AS DATE)"


DEDUP = "(SELECT * FROM appointments QUALIFY ROW_NUMBER() OVER (PARTITION BY AppointmentID) = 1)"
LABELLED = f"(SELECT * FROM {DEDUP} d WHERE No_show IN ('Yes', 'No'))"

APPOINTMENTS_DEDUP = f"SELECT * FROM {DEDUP} d"

PER_DAY = f"""
SELECT {wall_date('AppointmentDay')} AS day,
       ['SEGUNDA-FEIRA', 'TERÇA-FEIRA', 'QUARTA-FEIRA', 'QUINTA-FEIRA', 'SEXTA-FEIRA', 'SÁBADO', 'DOMINGO'][ISODOW({wall_date('AppointmentDay')})] AS DIA_SEMANA,
       COUNT(*) AS appointments, COUNT(*) FILTER (WHERE No_show = 'Yes') AS no_shows,
       COUNT(*) FILTER (WHERE No_show = 'No') AS shows, COUNT(*) FILTER (WHERE SMS_received = 1) AS sms_sent
FROM {DEDUP} d WHERE {wall_date('AppointmentDay')} IS NOT NULL GROUP BY 1, 2
"""

WAIT = f"date_diff('day', {wall_date('ScheduledDay')}, {wall_date('AppointmentDay')})"

WAIT_BAND = f"""
SELECT CASE WHEN w < 0 THEN 'NEGATIVE' WHEN w = 0 THEN 'SAME_DAY' WHEN w <= 2 THEN '1-2' WHEN w <= 7 THEN '3-7'
            WHEN w <= 15 THEN '8-15' WHEN w <= 30 THEN '16-30' ELSE '31+' END AS wait_band,
       COUNT(*) AS appointments, COUNT(*) FILTER (WHERE No_show = 'Yes') AS no_shows,
       COUNT(*) FILTER (WHERE No_show = 'Yes') / COUNT(*) AS rate,
       COUNT(*) FILTER (WHERE SMS_received = 1) / COUNT(*) AS sms_share
FROM (SELECT *, {WAIT} AS w FROM {LABELLED} l) x WHERE w IS NOT NULL GROUP BY 1
"""

AGE_SMS = f"""
SELECT CASE WHEN Age <= 11 THEN '0-11' WHEN Age <= 17 THEN '12-17' WHEN Age <= 29 THEN '18-29' WHEN Age <= 44 THEN '30-44'
            WHEN Age <= 59 THEN '45-59' ELSE '60+' END AS age_band, SMS_received,
       COUNT(*) AS appointments, COUNT(*) FILTER (WHERE No_show = 'Yes') AS no_shows,
       COUNT(*) FILTER (WHERE No_show = 'Yes') / COUNT(*) AS rate
FROM {LABELLED} l WHERE Age BETWEEN 0 AND 110 GROUP BY CUBE (1, 2)
HAVING NOT (GROUPING(SMS_received) = 0 AND SMS_received IS NULL)
"""

PRIOR = f"""
WITH d AS (SELECT AppointmentID, PatientId, {wall_date('AppointmentDay')} AS appointment_date, No_show FROM {DEDUP} x)
SELECT a.AppointmentID, a.PatientId, a.appointment_date,
       (SELECT COUNT(*) FROM d b WHERE b.PatientId = a.PatientId AND b.appointment_date < a.appointment_date) AS prior_appointments,
       (SELECT COUNT(*) FROM d b WHERE b.PatientId = a.PatientId AND b.appointment_date < a.appointment_date AND b.No_show = 'Yes') AS prior_no_shows
FROM d a WHERE a.appointment_date IS NOT NULL
"""

TOPK = f"""
WITH p AS (SELECT PatientId, COUNT(*) AS appointments, COUNT(*) FILTER (WHERE No_show = 'Yes') AS no_shows FROM {DEDUP} d GROUP BY 1)
SELECT * FROM (SELECT *, CAST(RANK() OVER (ORDER BY appointments DESC) AS INT) AS rank FROM p) WHERE rank <= 20
"""

SEX = """
SELECT Gender, CASE WHEN UPPER(TRIM(Gender)) IN ('F', 'FEM', 'FEMININO') THEN 'F'
                    WHEN UPPER(TRIM(Gender)) IN ('M', 'MASC', 'MASCULINO') THEN 'M' END AS SEX, COUNT(*) AS rows
FROM appointments GROUP BY 1
"""

SPACES = """
SELECT Neighbourhood, TRIM(regexp_replace(Neighbourhood, '\\s+', ' ', 'g')) AS cleaned, COUNT(*) AS rows
FROM appointments WHERE Neighbourhood IS NOT NULL GROUP BY 1
"""

PREVIEW = "SELECT * FROM appointments ORDER BY AppointmentID LIMIT 5"

ROW_INDEX = """
SELECT ROW_NUMBER() OVER (ORDER BY AppointmentID) - 1 AS row_index, AppointmentID
FROM (SELECT DISTINCT AppointmentID FROM appointments)
"""

QUARANTINE = f"""
WITH r AS (SELECT *, {wall_date('ScheduledDay')} AS s, {wall_date('AppointmentDay')} AS a FROM appointments),
v AS (
  SELECT AppointmentID, 'bad_scheduled' AS reason FROM r WHERE s IS NULL
  UNION ALL SELECT AppointmentID, 'bad_appointment_day' FROM r WHERE a IS NULL
  UNION ALL SELECT AppointmentID, 'unknown_no_show' FROM r WHERE No_show IS NULL OR No_show NOT IN ('Yes', 'No')
  UNION ALL SELECT AppointmentID, 'age_out_of_range' FROM r WHERE Age IS NULL OR Age < 0 OR Age > 110
  UNION ALL SELECT AppointmentID, 'day_before_booking' FROM r WHERE a < s)
SELECT AppointmentID, reason, COUNT(*) AS rows FROM v GROUP BY 1, 2
UNION ALL
SELECT AppointmentID, 'duplicate_id', COUNT(*) FROM appointments GROUP BY 1 HAVING COUNT(*) > 1
"""

APPOINTMENT_QUERIES = {
    "appointments_dedup": APPOINTMENTS_DEDUP,
    "appointments_per_day": PER_DAY,
    "no_show_rate_by_wait_band": WAIT_BAND,
    "no_show_by_age_band_sms": AGE_SMS,
    "patient_prior_no_shows": PRIOR,
    "frequent_patients_topk": TOPK,
    "standardize_sex": SEX,
    "collapse_spaces": SPACES,
    "top_rows_preview": PREVIEW,
    "row_index": ROW_INDEX,
    "appointments_quarantine": QUARANTINE,
}
