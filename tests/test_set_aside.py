"""Rows set aside and rows kept, against results written by hand. All rows are made up."""

from decimal import Decimal

from cerrado.plans import salon, weather
from cerrado.sources.tables import STATION_FIELDS

LINE = "source_file string, line_no int, station_code string, ingested_at string, " + ", ".join(f"{f} string" for f in STATION_FIELDS)


def line(no, day, **measures):
    return ("f", no, "S1", None, *[measures.get(f, day if f == "DATA" else None) for f in STATION_FIELDS])


def test_lines_with_bad_measures(spark):
    lines = spark.createDataFrame(
        [
            line(10, "2024-01-01", TEMP_AR_C="ERRO", VENTO_RAJADA_MAX_MS="12,4,1"),
            line(11, "2024-01-01", TEMP_AR_C="nan", PRECIPITACAO_MM=" ", UMIDADE_MAX="-9999"),
            line(12, "Data", TEMP_AR_C="ERRO"),
            line(13, "2024/02/30", TEMP_AR_C="ERRO"),
        ],
        LINE,
    )
    assert [tuple(r) for r in weather.quarantined_readings(lines).collect()] == [
        ("f", 10, "S1", "2024-01-01", "TEMP_AR_C,VENTO_RAJADA_MAX_MS")
    ]
    kept = weather.typed_readings(lines).collect()
    assert [(r.line_no, r.TEMP_AR_C, r.PRECIPITACAO_MM, r.UMIDADE_MAX) for r in kept] == [(11, None, None, 0.0)]


def test_cancellations_with_unreadable_dates(spark):
    rows = [("1/31/2024", "2/1/2024", "Straße é"), ("31/1/2024", "2/1/2024", "a"), (None, "x", None), ("", "12/25/2023", "b")]
    raw = spark.createDataFrame(rows, "Cancel_Date string, Booking_Date string, Staff string")
    assert [tuple(r) for r in salon.clean_dated(raw, salon.CANCELLATION_DATES).collect()] == [("31/01/2024", "01/02/2024", "STRASSE E")]
    rejected = salon.quarantine_dated(raw, salon.CANCELLATION_DATES).collect()
    assert [r.quarantine_reason for r in rejected] == ["Cancel_Date", "Cancel_Date,Booking_Date", "Cancel_Date"]
    assert [tuple(r)[:3] for r in rejected] == rows[1:]


def test_no_shows(spark, tmp_path):
    rows = [("7/4/2024", "ana01", "Corte"), ("2/30/2024", None, "x"), ("7/4/2024", "", None)]
    spark.createDataFrame(rows, "Date string, Code string, Service string").coalesce(1).write.parquet(f"{tmp_path}/no_shows.parquet")
    kept = salon.salon_no_shows_trusted(spark, str(tmp_path))
    assert kept.columns == ["DATE", "CODE", "SERVICE"]
    assert [tuple(r) for r in kept.collect()] == [("04/07/2024", "ANA01", "CORTE"), ("04/07/2024", "", None)]
    assert [tuple(r) for r in salon.salon_no_shows_rejected(spark, str(tmp_path)).collect()] == [(*rows[1], "Date")]


def test_services_and_products(spark, tmp_path):
    rows = [("COR1", "Corte  à máquina ", Decimal("10.500"), True), (None, "", None, None)]
    schema = "Code string, Desc string, Price decimal(12,3), IsActive boolean"
    for name in ("services", "products"):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    services = salon.salon_services_trusted(spark, str(tmp_path))
    assert services.columns == ["CODE", "DESC", "PRICE", "ISACTIVE"]
    assert [tuple(r) for r in services.collect()] == [("COR1", "CORTE  A MAQUINA ", Decimal("10.500"), True), (None, "", None, None)]
    assert [r.DESC for r in salon.salon_products_trusted(spark, str(tmp_path)).collect()] == ["CORTE A MAQUINA", ""]
