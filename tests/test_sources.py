"""Readers and writers: exact round trips through files the tests write."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cerrado.plans import weather
from cerrado.sources.sinks import commit_dataframe, write_indexed_csv, write_trusted_csv

# Made-up station file contents for the test: a preamble, an accented header and readings.
PREAMBLE = [
    "REGIAO:;S", "UF:;SC", "ESTACAO:;SÃO JOSÉ", "CODIGO (WMO):;S00009", "LATITUDE:;-27,6",
    "LONGITUDE:;-48,6", "ALTITUDE:;12,5", "DATA DE FUNDACAO:;01/02/03",
]
HEADER = "Data;Hora UTC;" + ";".join(f"MEDIDA {i} (ºC)" for i in range(1, 18)) + ";"


def reading(day, hour, rain="0", temp="20,0", hum="80", wind="1,5"):
    fields = [day, hour, rain] + ["1000,0"] * 4 + [temp] + ["15,0"] * 7 + [hum, "90", "3,0", wind]
    return ";".join(fields) + ";"


def write_station_file(path: Path, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(("\r\n".join(PREAMBLE + [HEADER] + rows) + "\r\n").encode("latin-1"))


@pytest.fixture()
def station_dir(scratch):
    root = Path(scratch) / "raw"
    write_station_file(root / "2024" / "S00009_D0000001_20240101_A_20241231.csv", [
        reading("2024-01-01", "00:00", temp="20,0"),
        reading("2024-01-01", "01:00", temp="-9999"),
        reading("2024-01-02", "00:00", temp="", hum="", wind=""),
    ])
    write_station_file(root / "2024" / "S00009_D0000002_20240101_A_20241231.CSV", [
        reading("2024/01/01", "0200 UTC", rain="1,5", temp="21,0"),
        reading("####", "03:00"),
    ])
    write_station_file(root / "notes.txt", [reading("2024-01-01", "04:00", temp="99,0")])
    return str(root)


def test_indexed_csv_has_leading_index(spark, scratch):
    df = spark.createDataFrame([("b", 2), ("a", 1), ("c", None)], "K string, V int")
    out = os.path.join(scratch, "indexed")
    write_indexed_csv(df, out, order_by=["K"], single_file=True)
    part = next(Path(out).glob("part-*.csv")).read_bytes()
    assert not part.startswith(b"\xef\xbb\xbf")
    assert part.decode().splitlines() == [",K,V", "0,a,1", "1,b,2", "2,c,"]


def test_outputs_are_never_overwritten(spark, scratch):
    df = spark.createDataFrame([(1,)], "a int")
    out = os.path.join(scratch, "once")
    write_trusted_csv(df, out, bom=False)
    with pytest.raises(FileExistsError):
        write_trusted_csv(df, out, bom=False)


def test_failed_write_leaves_nothing(spark, scratch):
    df = spark.createDataFrame([(1,)], "a int")
    out = os.path.join(scratch, "failed")

    def failing(path):
        df.write.parquet(path)
        raise RuntimeError("simulated failure after writing")

    with pytest.raises(RuntimeError):
        commit_dataframe(df, out, failing)
    assert not os.path.exists(out)
    assert not [p for p in os.listdir(scratch) if p.startswith("failed")]


def _write_raw_csv(df, folder):
    (
        df.coalesce(2).write.option("header", True).option("escape", '"').option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder)
    )


def test_medical_file_job_round_trip(spark, data_dir, scratch):
    from cerrado.plans import files, medical

    source = str(data_dir / "odd")
    raw_dir = os.path.join(scratch, "raw_appointments")
    _write_raw_csv(medical.appointments(spark, source), raw_dir)
    out = os.path.join(scratch, "trusted_appointments")
    files.medical_appointments_files(spark, raw_dir, out)
    back = spark.read.option("header", True).schema(
        "idx long, " + ", ".join(f"{c} {t}" for c, t in [
            ("APPOINTMENTID", "bigint"), ("PATIENTID", "bigint"), ("GENDER", "string"), ("SCHEDULEDDAY", "string"),
            ("APPOINTMENTDAY", "string"), ("AGE", "int"), ("NEIGHBOURHOOD", "string"), ("SCHOLARSHIP", "int"),
            ("HIPERTENSION", "int"), ("DIABETES", "int"), ("ALCOHOLISM", "int"), ("HANDCAP", "int"),
            ("SMS_RECEIVED", "int"), ("NO_SHOW", "int")])
    ).csv(out)
    expected = medical.medical_appointments_trusted(spark, source)
    idx = sorted(r[0] for r in back.select("idx").collect())
    assert len(idx) == expected.count(), (len(idx), expected.count())
    assert idx == list(range(len(idx)))
    # Empty text and NULL are both written as an empty field, so compare with blanks read as NULL.
    got = back.drop("idx")
    expected = expected.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c)
                                 for c, t in expected.dtypes])
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    quarantined = spark.read.parquet(out + "_quarantine").count()
    assert quarantined + len(idx) == medical.appointments(spark, source).count()


def test_salon_file_job_round_trip(spark, data_dir, scratch):
    from cerrado.plans import files, salon

    source = str(data_dir / "odd")
    raw_dir = os.path.join(scratch, "raw_cancellations")
    _write_raw_csv(salon._table(spark, source, "cancellations"), raw_dir)
    out = os.path.join(scratch, "trusted_cancellations")
    files.salon_cancellations_files(spark, raw_dir, out)
    header = next(Path(out).glob("part-*.csv")).read_text().splitlines()[0]
    assert header == ",CANCEL_DATE,CODE,SERVICE,STAFF,BOOKING_DATE,CANCELED_BY,DAYS"
    n = spark.read.option("header", True).csv(out).count()
    assert n == salon.salon_cancellations_trusted(spark, source).count()


def test_command_line_runs_a_job(spark, sf0001, scratch):
    from cerrado.__main__ import jobs, main

    assert "weather_daily_by_station" in jobs() and "salon_products_trusted" in jobs()
    out = os.path.join(scratch, "cli_out")
    assert main(["run", "weather_daily_by_station", "--source", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == weather.weather_daily_by_station(spark, sf0001).count()


SERVICES = "Code string, `Sold On` date, Price decimal(12,3), Stock int"


def write_exports(scratch, **files):
    for name, text in files.items():
        Path(scratch, f"{name}.csv").write_text(text, encoding="utf-8")
