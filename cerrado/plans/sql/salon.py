"""Reference SQL for the salon jobs (DuckDB)."""


def month_first(col: str) -> str:
    """Month-first M/d/yyyy text to a date; NULL when it does not parse."""
    return f"(CASE WHEN regexp_full_match({col}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN TRY_STRPTIME({col}, '%m/%d/%Y')::DATE END)"


def client(col: str = "Code") -> str:
    return f"NULLIF(UPPER(TRIM({col})), '')"


UNION = """
SELECT 'cancellation' AS kind, Cancel_Date, Code, Service, Staff, Booking_Date, Canceled_By, Days, NULL::VARCHAR AS Date FROM cancellations
UNION ALL
SELECT 'no_show', NULL, Code, Service, Staff, NULL, NULL, NULL::INT, Date FROM no_shows
"""

STAFF_MONTH = f"""
WITH c AS (SELECT UPPER(TRIM(Staff)) AS staff, date_trunc('month', {month_first('Cancel_Date')})::DATE AS month,
                  UPPER(TRIM(Canceled_By)) AS cb FROM cancellations WHERE {month_first('Cancel_Date')} IS NOT NULL)
SELECT staff, month, COUNT(*) AS cancellations, COUNT(*) FILTER (WHERE cb = staff) AS by_self,
       COUNT(*) FILTER (WHERE cb IS DISTINCT FROM staff AND cb = 'ADMIN') AS by_admin,
       COUNT(*) FILTER (WHERE cb IS DISTINCT FROM staff AND cb IS DISTINCT FROM 'ADMIN') AS by_other
FROM c GROUP BY 1, 2
"""

LEAD = f"""
WITH c AS (SELECT *, date_diff('day', {month_first('Cancel_Date')}, {month_first('Booking_Date')}) AS lead FROM cancellations)
SELECT s.Cate AS category,
       CASE WHEN lead < 0 THEN 'NEGATIVE' WHEN lead = 0 THEN '0' WHEN lead = 1 THEN '1' WHEN lead <= 3 THEN '2-3'
            WHEN lead <= 7 THEN '4-7' WHEN lead <= 14 THEN '8-14' ELSE '15+' END AS lead_band,
       COUNT(*) AS cancellations
FROM c LEFT JOIN services s ON s.Code = UPPER(TRIM(c.Service)) WHERE lead IS NOT NULL GROUP BY 1, 2
"""

LOST = f"""
WITH c AS (SELECT *, date_trunc('month', {month_first('Booking_Date')})::DATE AS month FROM cancellations)
SELECT month, COUNT(*) AS cancellations, COUNT(*) FILTER (WHERE s.Code IS NOT NULL AND s.Price IS NOT NULL) AS priced,
       CAST(COALESCE(SUM(s.Price), 0) AS DECIMAL(22, 3)) AS lost_revenue, COUNT(*) FILTER (WHERE s.Code IS NULL) AS unmatched
FROM c LEFT JOIN services s ON s.Code = UPPER(TRIM(c.Service)) WHERE month IS NOT NULL GROUP BY 1
"""

REPEAT = f"""
SELECT {client()} AS client, COUNT(*) AS cancellations, MIN({month_first('Cancel_Date')}) AS first_cancel,
       MAX({month_first('Cancel_Date')}) AS last_cancel, COUNT(DISTINCT UPPER(TRIM(Service))) AS services
FROM cancellations WHERE {client()} IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 3
"""

NO_SHOW_CATEGORY = f"""
SELECT s.Cate AS category, COUNT(*) AS no_shows, COUNT(DISTINCT {client('n.Code')}) AS clients,
       COUNT(*) FILTER (WHERE {client('n.Code')} IS NULL) AS unknown_client
FROM no_shows n LEFT JOIN services s ON s.Code = UPPER(TRIM(n.Service)) GROUP BY 1
"""

CLIENT_ACTIVITY = f"""
WITH e AS ({UNION})
SELECT {client()} AS client, COUNT(*) FILTER (WHERE kind = 'cancellation') AS cancellations,
       COUNT(*) FILTER (WHERE kind = 'no_show') AS no_shows,
       MIN(CASE WHEN kind = 'cancellation' THEN {month_first('Cancel_Date')} ELSE {month_first('Date')} END) AS first_event,
       MAX(CASE WHEN kind = 'cancellation' THEN {month_first('Cancel_Date')} ELSE {month_first('Date')} END) AS last_event
FROM e WHERE {client()} IS NOT NULL GROUP BY 1
"""

REORDER = """
SELECT Code, Description, On_Hand, Minimum, Maximum, CAST(GREATEST(Maximum - On_Hand, 0) AS INT) AS order_qty,
       CAST(GREATEST(Maximum - On_Hand, 0) * Cost AS DECIMAL(22, 3)) AS order_cost
FROM products WHERE IsActive AND On_Hand IS NOT NULL AND On_Hand < Minimum
"""

COG = """
WITH p AS (SELECT Code, On_Hand, Cost, COG, CAST(On_Hand * Cost AS DECIMAL(22, 3)) AS expected_cog FROM products)
SELECT *, CAST(COG - expected_cog AS DECIMAL(23, 3)) AS difference FROM p WHERE COG IS DISTINCT FROM expected_cog
"""

MARGIN = """
SELECT Code, Cate, Price, Cost, CAST(Price - Cost AS DECIMAL(13, 3)) AS margin,
       CASE WHEN Price <> 0 THEN CAST(Price - Cost AS DOUBLE) / CAST(Price AS DOUBLE) END AS margin_pct
FROM services
"""

DAYS_CHECK = f"""
WITH c AS (SELECT *, {month_first('Cancel_Date')} AS cd, {month_first('Booking_Date')} AS bd FROM cancellations),
i AS (
  SELECT 'bad_date' AS issue FROM c WHERE cd IS NULL OR bd IS NULL
  UNION ALL SELECT 'days_null' FROM c WHERE cd IS NOT NULL AND bd IS NOT NULL AND Days IS NULL
  UNION ALL SELECT 'days_mismatch' FROM c WHERE cd IS NOT NULL AND bd IS NOT NULL AND Days IS NOT NULL AND Days <> date_diff('day', cd, bd)
  UNION ALL SELECT 'negative_lead' FROM c WHERE cd IS NOT NULL AND bd IS NOT NULL AND bd < cd)
SELECT issue, COUNT(*) AS rows FROM i GROUP BY 1
"""

DEDUP = """
SELECT Cancel_Date, Code, Service, Staff, Booking_Date, Canceled_By, Days, COUNT(*) AS copies
FROM cancellations GROUP BY ALL
"""

FREQUENT = f"""
SELECT {client()} AS client, COUNT(*) AS cancellations_est FROM cancellations WHERE {client()} IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
"""

SALON_QUERIES = {
    "salon_visits_union": UNION,
    "cancellations_by_staff_month": STAFF_MONTH,
    "cancellation_lead_time_histogram": LEAD,
    "cancellation_lost_revenue": LOST,
    "repeat_cancellers": REPEAT,
    "no_shows_by_service_category": NO_SHOW_CATEGORY,
    "client_activity_summary": CLIENT_ACTIVITY,
    "product_reorder_list": REORDER,
    "product_cog_mismatches": COG,
    "service_margin": MARGIN,
    "cancellation_days_check": DAYS_CHECK,
    "cancellations_dedup": DEDUP,
    "frequent_cancellers_approx": FREQUENT,
}
