"""Jobs without reference SQL, checked against brute-force Python over the same rows."""

import datetime as dt
import math
import os
import re
import unicodedata

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cerrado.functions.text import strip_then_upper
from cerrado.operators.columns import map_columns
from cerrado.plans import current_readings, medical, no_show_model, refresh, salon, stations, weather


def nfkd_ascii(s):
    return None if s is None else unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode()


def norm_name(s):
    return None if s is None else re.sub(r"\s+", " ", nfkd_ascii(s).upper()).strip()


def table(source, name):
    return pd.read_parquet(os.path.join(source, f"{name}.parquet"))


def iso_wall(s):
    m = None if s is None else re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:?\d{2})?", s)
    if not m:
        return None
    try:
        return dt.datetime(*[int(m.group(i)) for i in range(1, 7)])
    except ValueError:
        return None


@pytest.fixture(params=["sf0.01", "odd"])
def source(request, data_dir):
    return str(data_dir / request.param)


def test_medical_trusted_matches_python(spark, source):
    raw = table(source, "appointments")
    expected = []
    for r in raw.itertuples(index=False):
        s, a = iso_wall(r.ScheduledDay), iso_wall(r.AppointmentDay)
        if s is None or a is None:
            continue
        text = lambda v: None if v is None else nfkd_ascii(v).upper()
        expected.append((
            r.AppointmentID, r.PatientId, text(r.Gender), s.strftime("%d/%m/%Y %H:%M:%S"),
            a.strftime("%d/%m/%Y %H:%M:%S"), None if pd.isna(r.Age) else int(r.Age), text(r.Neighbourhood),
            {"Yes": 1, "No": 0}.get(r.No_show),
        ))
    got = medical.medical_appointments_trusted(spark, source).select(
        "APPOINTMENTID", "PATIENTID", "GENDER", "SCHEDULEDDAY", "APPOINTMENTDAY", "AGE", "NEIGHBOURHOOD", "NO_SHOW"
    ).collect()
    key = lambda t: tuple("" if v is None else str(v) for v in t)
    assert sorted(map(tuple, got), key=key) == sorted(expected, key=key)
    rejected = medical.medical_appointments_rejected(spark, source).count()
    assert rejected + len(got) == len(raw)


def test_trusted_text_rule_is_idempotent(spark, source):
    once = medical.medical_appointments_trusted(spark, source)
    again = map_columns(once, strip_then_upper, exclude=("SCHEDULEDDAY", "APPOINTMENTDAY"))
    assert once.exceptAll(again).count() == 0


def test_no_show_rate_by_neighbourhood_matches_python(spark, source):
    raw = table(source, "appointments").drop_duplicates("AppointmentID")
    raw = raw[raw.No_show.isin(["Yes", "No"])]
    raw = raw.assign(n=[norm_name(v) for v in raw.Neighbourhood])
    exp = {}
    for n, g in raw.groupby("n", dropna=False):
        exp[None if pd.isna(n) else n] = (len(g), int((g.No_show == "Yes").sum()))
    got = {r["neighbourhood"]: (r["appointments"], r["no_shows"]) for r in medical.no_show_rate_by_neighbourhood(spark, source).collect()}
    assert got == exp


def test_patient_history_matches_python(spark, source):
    raw = table(source, "appointments").drop_duplicates("AppointmentID")
    got = {r["PatientId"]: tuple(r)[1:] for r in medical.patient_history_summary(spark, source).collect()}
    assert len(got) == raw.PatientId.nunique()
    for pid, g in raw.groupby("PatientId"):
        days = [d.date() for d in (iso_wall(v) for v in g.AppointmentDay) if d is not None]
        names = {norm_name(v) for v in g.Neighbourhood if v is not None}
        exp = (
            len(g), int((g.No_show == "Yes").sum()), int((~g.No_show.isin(["Yes", "No"])).sum()),
            min(days) if days else None, max(days) if days else None, len(names),
        )
        assert got[pid] == exp


def test_patients_per_neighbourhood_within_five_percent(spark, source):
    raw = table(source, "appointments")
    raw = raw.assign(n=[norm_name(v) for v in raw.Neighbourhood])
    exact = {(None if pd.isna(n) else n): (g.PatientId.nunique(), len(g)) for n, g in raw.groupby("n", dropna=False)}
    for r in medical.patients_per_neighbourhood_approx(spark, source).collect():
        patients, rows = exact[r["neighbourhood"]]
        assert r["appointments"] == rows
        assert abs(r["patients_est"] - patients) <= 0.05 * patients


def test_salon_trusted_matches_python(spark, source):
    raw = table(source, "cancellations")

    def md(s):
        m = None if s is None else re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", s)
        if not m:
            return None
        try:
            return dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2))).strftime("%d/%m/%Y")
        except ValueError:
            return None

    text = lambda v: None if v is None else nfkd_ascii(v.upper())
    expected = []
    for r in raw.itertuples(index=False):
        c, b = md(r.Cancel_Date), md(r.Booking_Date)
        if c is None or b is None:
            continue
        expected.append((c, text(r.Code), text(r.Service), text(r.Staff), b, text(r.Canceled_By),
                         None if pd.isna(r.Days) else int(r.Days)))
    got = [tuple(r) for r in salon.salon_cancellations_trusted(spark, source).collect()]
    key = lambda t: tuple("" if v is None else str(v) for v in t)
    assert sorted(got, key=key) == sorted(expected, key=key)


def test_station_registry_matches_python(spark, source):
    raw = table(source, "stations")
    got = {r["station_code"]: r for r in stations.station_registry_trusted(spark, source).collect()}
    for r in raw.itertuples(index=False):
        g = got[r.station_code]
        assert g["station_name"] == norm_name(r.station_name)
        assert g["uf"] == (None if r.uf is None else r.uf.strip().upper())
        lat = None if r.latitude is None else float(r.latitude.replace(",", "."))
        assert g["latitude"] == lat
        assert g["hemisphere"] == (None if lat is None else ("S" if lat < 0 else "N"))


def test_nearest_stations_brute_force(spark, source):
    reg = [r for r in stations.station_registry_trusted(spark, source).collect() if r["latitude"] is not None and r["longitude"] is not None]

    def hav(a, b):
        p1, p2 = math.radians(a["latitude"]), math.radians(b["latitude"])
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b["longitude"] - a["longitude"]) / 2) ** 2
        return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))

    got = {(r["station_code"], r["rank"]): (r["neighbour_code"], r["distance_km"]) for r in stations.nearest_stations(spark, source).collect()}
    expected = {}
    for a in reg:
        others = sorted((hav(a, b), b["station_code"]) for b in reg if b["station_code"] != a["station_code"])[:3]
        for rank, (d, code) in enumerate(others, 1):
            expected[(a["station_code"], rank)] = (code, d)
    assert got.keys() == expected.keys()
    for k, (code, d) in expected.items():
        assert got[k][0] == code and abs(got[k][1] - d) < 1e-6


def test_upsert_batches_in_any_order(spark, sf001):
    lines = weather.station_lines(spark, sf001)
    whole = current_readings.station_readings_upsert(spark, sf001)
    parts = lines.randomSplit([1.0, 1.0, 1.0], seed=11)
    current = current_readings.current_table(parts[2])
    for p in (parts[0], parts[1], parts[0]):  # the repeated batch changes nothing
        current = current_readings.merge_batch(current, p)
    merged = current.select(*current_readings.UPSERT_COLUMNS)
    assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0


def test_gap_interpolation_brute_force(spark, source):
    current = current_readings.current_table(weather.station_lines(spark, source))
    pts = current.where(F.col("temp_value").isNotNull()).select(
        "station_code", "instrument", "reading_date", "hour", "temp_value").toPandas()
    pts["ts"] = pd.to_datetime(pts.reading_date) + pd.to_timedelta(pts.hour, unit="h")
    expected = {}
    for (s, i), g in pts.groupby(["station_code", "instrument"]):
        g = g.sort_values("ts")
        ts, vs = list(g.ts), list(g.temp_value)
        for a in range(len(ts) - 1):
            gap = int((ts[a + 1] - ts[a]) / pd.Timedelta(hours=1))
            if 2 <= gap <= 6:
                for k in range(1, gap):
                    expected[(s, i, ts[a] + pd.Timedelta(hours=k))] = vs[a] + (vs[a + 1] - vs[a]) * k / gap
    got = current_readings.interpolate_gaps(current).toPandas()
    assert len(got) == len(expected)
    for r in got.itertuples(index=False):
        assert abs(expected[(r.station_code, r.instrument, pd.Timestamp(r.ts))] - r.temp_filled_c) < 1e-9


def test_frequent_cancellers_bounds(spark, source):
    raw = table(source, "cancellations")
    clients = raw.Code.dropna().str.strip().str.upper()
    counts = clients[clients != ""].value_counts()
    got = {r["client"]: r["cancellations_est"] for r in salon.frequent_cancellers_approx(spark, source).collect()}
    assert len(got) == min(10, len(counts))
    for c, est in got.items():
        assert est == counts[c]
    tenth = sorted(counts.values, reverse=True)[min(9, len(counts) - 1)]
    assert all(c in got for c, n in counts.items() if n > tenth)


def test_no_show_model_held_out_auc(spark, sf001):
    scored = no_show_model.no_show_model(spark, sf001).toPandas()
    raw = table(sf001, "appointments").drop_duplicates("AppointmentID")
    assert len(scored) == len(raw) and scored.p_no_show.between(0, 1).all()
    held = raw[(raw.AppointmentID % 2 == 1) & raw.No_show.isin(["Yes", "No"])].merge(scored, on="AppointmentID")
    pos = held[held.No_show == "Yes"].p_no_show.values
    neg = held[held.No_show == "No"].p_no_show.values
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert wins / (len(pos) * len(neg)) >= 0.60


def test_refresh_reports_and_writes(spark, sf0001, scratch):
    out = os.path.join(scratch, "trusted")
    report = {r["job"]: tuple(r)[1:] for r in refresh.run_refresh(spark, sf0001, out).collect()}
    lines = weather.station_lines(spark, sf0001)
    assert report["weather_daily"] == (lines.count(), weather.weather_daily(spark, sf0001).count(), weather.not_readings(lines).count())
    n = table(sf0001, "appointments").shape[0]
    kept = medical.medical_appointments_trusted(spark, sf0001).count()
    assert report["medical_appointments_trusted"] == (n, kept, n - kept)
    for name in report:
        assert os.path.exists(os.path.join(out, name, "_SUCCESS"))


def test_refresh_goes_on_after_a_failure(spark, sf0001, scratch, monkeypatch):
    out = os.path.join(scratch, "trusted")
    write = refresh.write_parquet

    def broken(df, path):
        raise OSError("made-up failure of the quarantine write")

    monkeypatch.setattr(refresh, "write_parquet", broken)
    with pytest.raises(OSError):
        refresh.run_refresh(spark, sf0001, out)
    assert os.listdir(out) == ["weather_daily"]
    monkeypatch.setattr(refresh, "write_parquet", write)
    report = {r["job"]: r["rows_rejected"] for r in refresh.run_refresh(spark, sf0001, out).collect()}
    assert len(report) == 4
    rejected = spark.read.parquet(os.path.join(out, "salon_no_shows_trusted", "_quarantine"))
    assert rejected.count() == report["salon_no_shows_trusted"]


def test_upsert_batches_written_as_versions(spark, sf0001, scratch):
    lines = weather.station_lines(spark, sf0001)
    first, second = lines.randomSplit([1.0, 1.0], seed=5)
    v1 = current_readings.upsert_batch(spark, None, first, os.path.join(scratch, "v1"))
    v2 = current_readings.upsert_batch(spark, os.path.join(scratch, "v1"), second, os.path.join(scratch, "v2"))
    v3 = current_readings.upsert_batch(spark, os.path.join(scratch, "v2"), second, os.path.join(scratch, "v3"))
    whole = current_readings.current_table(lines)
    for table in (v2, v3):
        assert table.exceptAll(whole).count() == 0 and whole.exceptAll(table).count() == 0
    assert v1.count() <= v2.count()
