"""The joint daily table and the strict release of appointments. All rows here are made up."""

import datetime as dt
from pathlib import Path

from cerrado.plans import  visits_weather, weather
from cerrado.sources.tables import read_table


def test_visits_meet_the_weather(spark):
    appointments = spark.createDataFrame(
        [(1, "2024-01-01T00:00:00Z", "Yes", 1), (1, "2024-01-01T00:00:00Z", "Yes", 1), (2, "2024-01-01T00:00:00Z", "No", 0)],
        "AppointmentID long, AppointmentDay string, No_show string, SMS_received int",
    )
    cancellations = spark.createDataFrame([("1/2/2024",), ("1/2/2024",), ("13/1/2024",)], "Booking_Date string")
    no_shows = spark.createDataFrame([("1/1/2024",), ("7/4/2024",), (None,)], "Date string")
    lines = spark.createDataFrame(
        [("2024-01-01", "1,5", "30,0", None, None), ("2024/01/01", "2", "20,0", "", "1"), ("2024-03-03", "9", "9", "9", "9")],
        "DATA string, PRECIPITACAO_MM string, TEMP_AR_C string, UMIDADE_RELATIVA string, VENTO_VELOCIDADE_MS string",
    )
    rows = sorted(tuple(r) for r in visits_weather.visits_and_weather(appointments, cancellations, no_shows, lines).collect())
    band = weather.daily_weather(weather.readings(lines), keys=()).where("DATA = '2024-01-01'").first().CLASSIFICACAO_TEMP_MEDIA
    assert rows == [
        (dt.date(2024, 1, 1), 2, 1, 0, 1, 3.5, 25.0, band, "VERAO", "SEGUNDA-FEIRA"),
        (dt.date(2024, 1, 2), 0, 0, 2, 0, None, None, None, "VERAO", "TERÇA-FEIRA"),
        (dt.date(2024, 7, 4), 0, 0, 0, 1, None, None, None, "INVERNO", "QUINTA-FEIRA"),
    ]


def test_salon_counts_add_up(spark, odd_dir):
    daily = visits_weather.daily_visits_weather(spark, odd_dir)
    sums = daily.selectExpr("sum(salon_no_shows)", "count(*)", "count(distinct day)").first()
    no_shows = read_table(spark, odd_dir, "no_shows")
    assert sums[0] == no_shows.where("try_to_date(Date, 'M/d/yyyy') is not null").count()
    assert sums[1] == sums[2]
