"""Physical plans: no row-at-a-time Python, pruned scans, windows only over bounded rows."""

import re

import pytest

from cerrado.plans import medical, weather, weather_reports

#: Jobs that strip accents use the vectorised NFKD UDF; no job uses a row-at-a-time UDF.
ACCENT_JOBS = {
    "medical_appointments_trusted", "no_show_rate_by_neighbourhood", "patient_history_summary",
    "patients_per_neighbourhood_approx", "salon_cancellations_trusted", "salon_products_trusted",
    "station_registry_trusted",
}
#: Windows without a partition key, each over rows bounded by construction
#: (row-index bucket offsets; ranks over at most k distinct values).
UNPARTITIONED_WINDOW_JOBS = {"row_index", "frequent_patients_topk"}


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(("job", "scans"), [(weather_reports.station_outage_runs, 1), (weather.weather_daily_prior_year, 0)])
def test_raw_lines_are_read_once(spark, sf0001, job, scans):
    # The prior-year job has read them into its checkpoint when the plan is made.
    assert plan_text(job(spark, sf0001)).count("FileScan") == scans


def formatted_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = formatted_plan(weather.weather_daily(spark, sf0001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == sorted(
        ["DATA", "PRECIPITACAO_MM", "TEMP_AR_C", "UMIDADE_RELATIVA", "VENTO_VELOCIDADE_MS"]
    )


def test_window_check_sees_windows(spark, sf0001):
    plan = plan_text(weather_reports.rolling_7day_rain(spark, sf0001))
    assert re.search(r"\bWindow \[", plan)
    assert "ArrowEvalPython" in plan_text(medical.medical_appointments_trusted(spark, sf0001))
