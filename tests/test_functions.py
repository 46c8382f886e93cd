"""Column functions on hand-written values, including odd ones."""

import datetime as dt
import unicodedata

import pytest
from pyspark.sql import functions as F

from cerrado.functions import classify, dates, numeric, text


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_decimal_comma(spark):
    got = one_col(spark, ["12,5", ",2", "", "nan", "NaN", None, "0", "-3,25"], numeric.parse_decimal_comma)
    assert got == [12.5, 0.2, None, None, None, None, 0.0, -3.25]


def test_decimal_comma_rejects_thousands(spark):
    assert one_col(spark, ["1.234,5"], numeric.is_bad_number) == [True]
    assert one_col(spark, ["1.234,5"], numeric.parse_decimal_comma) == [None]


def test_sentinel_is_numeric(spark):
    got = one_col(spark, ["-9999", "-9999,0", "-99990", None], numeric.measure)
    assert got == [0.0, 0.0, -99990.0, None]
    assert one_col(spark, ["-9999", "-9999,0", "20,0"], numeric.measure_or_missing) == [None, None, 20.0]


def test_round_half_even(spark):
    got = one_col(spark, [81.125, 81.375, 1.015, 16.996, None], lambda c: numeric.round_half_even(c, 2), "double")
    assert got == [81.12, 81.38, 1.01, 17.0, None]


def test_round_snaps_float_noise_to_tie(spark):
    noisy = sum([0.1] * 10) * 81.125  # slightly off an exact tie
    assert one_col(spark, [noisy], lambda c: numeric.round_half_even(c, 2), "double") == [81.12]


def test_reading_date(spark):
    got = one_col(spark, ["2024-03-05", "2024/03/05", "junk", "2024-13-45", "2024-1-5", " 2024-03-05", None], dates.reading_date)
    d = dt.date(2024, 3, 5)
    assert got == [d, d, None, None, None, None, None]


def test_hour_of_day(spark):
    got = one_col(spark, ["01:00", "1:00", "0100 UTC", "2300 UTC", "24:00", "23:59", "1:5", None], dates.hour_of_day)
    assert got == [1, 1, 1, 23, None, 23, None, None]


def test_parse_time_of_day(spark):
    got = one_col(spark, ["01:05", "1:05", "24:00", "0100 UTC"], dates.parse_time_of_day)
    assert got == ["01:05:00", "01:05:00", None, None]


def test_standardize_timestamp_ignores_offsets(spark):
    got = one_col(
        spark,
        ["2020-07-09T08:01:02Z", "2020-07-09T08:01:02-03:00", "2020-07-09T08:01:02", "09/07/2020 08:01", "2020-02-30T00:00:00Z"],
        dates.standardize_timestamp,
    )
    assert got == ["09/07/2020 08:01:02"] * 3 + [None, None]


def test_month_first_dates(spark):
    got = one_col(spark, ["03/04/2019", "3/4/2019", "03/04/19", "13/01/2019", None], dates.standardize_date)
    assert got == ["04/03/2019", "04/03/2019", None, None, None]


def test_day_first_short_year(spark):
    got = one_col(spark, ["30/01/17", "17/06/98", "2016-03-21", "31/02/20", "x"], dates.parse_day_first_short)
    assert got == [dt.date(2017, 1, 30), dt.date(1998, 6, 17), dt.date(2016, 3, 21), None, None]


def test_shift_years_leap_day(spark):
    got = one_col(spark, [dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2025, 2, 28)], lambda c: dates.shift_years(c, -1), "date")
    assert got == [dt.date(2023, 2, 28), dt.date(2023, 2, 28), dt.date(2024, 2, 28)]


def test_weekday_name(spark):
    got = one_col(spark, [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 6), dt.date(2024, 1, 7)], dates.weekday_name, "date")
    assert got == ["SEGUNDA-FEIRA", "TERÇA-FEIRA", "SÁBADO", "DOMINGO"]


@pytest.mark.parametrize(
    "day,label",
    [
        ((3, 20), "VERAO"), ((3, 21), "OUTONO"), ((6, 20), "OUTONO"), ((6, 21), "INVERNO"),
        ((9, 21), "INVERNO"), ((9, 22), "PRIMAVERA"), ((12, 20), "PRIMAVERA"), ((12, 21), "VERAO"), ((1, 1), "VERAO"),
    ],
)
def test_season_boundaries(spark, day, label):
    assert one_col(spark, [dt.date(2024, *day)], classify.season, "date") == [label]


def test_season_day_counts_2024(spark):
    days = spark.sql("SELECT explode(sequence(DATE'2024-01-01', DATE'2024-12-31')) AS d")
    counts = {r[0]: r[1] for r in days.groupBy(classify.season("d")).count().collect()}
    assert counts == {"VERAO": 91, "OUTONO": 92, "INVERNO": 93, "PRIMAVERA": 90}


def test_temperature_band(spark):
    got = one_col(spark, [9.99, 10.0, 17.0, 24.0, 30.0, None, float("nan")], classify.temperature_band, "double")
    assert got == ["MUITO_FRIO", "FRIO", "AGRADAVEL", "QUENTE", "MUITO_QUENTE", None, None]


def nfkd_ascii(s):
    return None if s is None else unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode()


def test_strip_accents_matches_unicodedata(spark):
    # Made-up strings with accents, ligatures and letters that have no ASCII form.
    values = ["Ação", "ﬁm", "søn", None, "Straße nº", "Crème brûlée", "Łódź", "plain", "", "  twó  spaces "]
    got = one_col(spark, values, text.strip_accents)
    assert got == [nfkd_ascii(v) for v in values]


def test_text_orders_differ(spark):
    assert one_col(spark, ["Straße nº"], text.strip_then_upper) == ["STRAE NO"]
    assert one_col(spark, ["Straße nº"], text.upper_then_strip) == ["STRASSE No"]


def test_text_rule_is_idempotent(spark):
    values = ["Ação  Vila", "ﬁm", "Straße nº", None]
    once = one_col(spark, values, text.strip_then_upper)
    assert one_col(spark, once, text.strip_then_upper) == once


def test_to_binary(spark):
    assert one_col(spark, ["Yes", "No", "YES", "no", None, "Sim"], text.to_binary) == [1, 0, None, None, None, None]


def test_standardize_sex(spark):
    got = one_col(spark, ["F", " f", "fem", "Feminino", "MASCULINO", "m", "masc", "", None, "X"], text.standardize_sex)
    assert got == ["F", "F", "F", "F", "M", "M", "M", None, None, None]


def test_collapse_spaces(spark):
    got = one_col(spark, ["  Vila   Nova ", "a\tb", None, "x"], text.collapse_spaces)
    assert got == ["Vila Nova", "a b", None, "x"]
    assert one_col(spark, got, text.collapse_spaces) == got


def test_sentinel_drags_daily_mean_and_min(spark):
    from cerrado.operators.columns import with_measures

    rows = [("S", "2024-01-01", "20,0"), ("S", "2024-01-01", "-9999")]
    df = spark.createDataFrame(rows, "station_code string, DATA string, TEMP_AR_C string")
    as_zero = with_measures(df, ["TEMP_AR_C"]).groupBy("station_code").agg(F.avg("TEMP_AR_C"), F.min("TEMP_AR_C")).first()
    assert (as_zero[1], as_zero[2]) == (10.0, 0.0)
    as_null = with_measures(df, ["TEMP_AR_C"], value=None).groupBy("station_code").agg(F.avg("TEMP_AR_C"), F.min("TEMP_AR_C")).first()
    assert (as_null[1], as_null[2]) == (20.0, 20.0)


def test_native_accent_stripping_matches_nfkd_on_latin1(spark, sf001):
    import os

    import pandas as pd

    values = list(pd.read_parquet(os.path.join(sf001, "appointments.parquet")).Neighbourhood.dropna().unique())
    values += ["Straße nº", "ªÿ", "Ação"]
    assert one_col(spark, values, lambda c: text.strip_accents(c, exact=False)) == [nfkd_ascii(v) for v in values]
    assert one_col(spark, ["ﬁm", "š"], lambda c: text.strip_accents(c, exact=False)) == ["m", ""]
