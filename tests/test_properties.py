"""Properties that hold for any input: partitioning, bounds, row counts, laws."""


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cerrado.operators.columns import drop_columns, drop_null_keys, rename_columns, rename_positional, union_all, upper_headers
from cerrado.plans import weather

measure_text = st.one_of(
    st.none(),
    st.sampled_from(["", "nan", "-9999", "-9999,0", ",5"]),
    st.decimals(min_value=-40, max_value=60, places=1).map(lambda d: str(d).replace(".", ",")),
)
line = st.tuples(
    st.sampled_from(["S1", "S2"]),
    st.sampled_from(["2024-02-28", "2024/02/29", "2024-03-01", "junk", None]),
    measure_text, measure_text, measure_text, measure_text,
)
SCHEMA = "station_code string, DATA string, PRECIPITACAO_MM string, TEMP_AR_C string, UMIDADE_RELATIVA string, VENTO_VELOCIDADE_MS string"


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=40))
def test_daily_rollup_properties(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    daily = weather.daily_weather(weather.readings(df.coalesce(1)))
    one = daily.collect()
    many = weather.daily_weather(weather.readings(df.repartition(7))).collect()
    key = lambda r: (r["station_code"], r["DATA"])
    assert sorted(one, key=key) == sorted(many, key=key)
    for r in one:
        if r["TEMP_MEDIA_C"] is not None:
            assert r["TEMP_MINIMA_C"] - 0.01 <= r["TEMP_MEDIA_C"] <= r["TEMP_MAXIMA_C"] + 0.01
        assert r["PRECIPITACAO_TOTAL_MM"] is not None
    days = {(s, d) for s, d, *_ in rows if d in ("2024-02-28", "2024/02/29", "2024-03-01")}
    assert len(one) == len(days)
    prior = weather.with_prior_year(spark.createDataFrame(one, daily.schema))
    assert prior.count() == len(one)


def test_column_helpers(spark):
    df = spark.createDataFrame([(1, "a", None)], "`Cancel Date` int, `No-show` string, k string")
    assert upper_headers(df).columns == ["CANCEL DATE", "NO-SHOW", "K"]
    assert rename_positional(df, ["a", "b", "c"]).columns == ["a", "b", "c"]
    assert rename_columns(df, {"k": "key"}).columns == ["Cancel Date", "No-show", "key"]
    assert drop_columns(df, ["k"]).columns == ["Cancel Date", "No-show"]
    assert drop_null_keys(df, ["k"]).count() == 0
    for bad in (lambda: rename_positional(df, ["a"]), lambda: drop_columns(df, ["zz"]), lambda: rename_columns(df, {"zz": "y"})):
        try:
            bad()
            raise AssertionError("expected an error")
        except (ValueError, KeyError):
            pass
    collide = spark.createDataFrame([(1, 2)], "a int, A2 int").toDF("a", "A")
    try:
        upper_headers(collide)
        raise AssertionError("expected an error")
    except ValueError:
        pass


def test_union_all_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "id int, a string")
    b = spark.createDataFrame([("y", 2), ("y", 2)], "b string, id int")
    got = union_all([a, b], "kind", ["A", "B"]).orderBy("kind").collect()
    assert [tuple(r) for r in got] == [(1, "x", "A", None), (2, None, "B", "y"), (2, None, "B", "y")]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(
    st.none(),
    st.from_regex(r"\A-?[0-9]{0,4},?[0-9]{0,3}\Z"),
    st.sampled_from(["nan", "NaN", "", " ", "abc", "1.2,3", "-9999", "-9999,0"]),
), min_size=1, max_size=30))
def test_measure_matches_python(spark, texts):
    from cerrado.functions.numeric import measure

    def expected(t):
        if t is None or t.strip() == "" or t.strip().lower() == "nan":
            return None
        try:
            v = float(t.replace(",", "."))
        except ValueError:
            return None
        return 0.0 if v == -9999 else v

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(measure("t")).collect()]
    assert got == [expected(t) for t in texts]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.from_regex(r"\A[0-9]{1,3}:[0-9]{1,3}\Z"), st.from_regex(r"\A[0-9]{3,5} UTC\Z")), min_size=1, max_size=30))
def test_hour_of_day_matches_python(spark, texts):
    import re

    from cerrado.functions.dates import hour_of_day

    def expected(t):
        m = t is not None and (re.fullmatch(r"(\d{1,2}):(\d{2})", t) or re.fullmatch(r"(\d{2})(\d{2}) UTC", t))
        if not m:
            return None
        h, mi = int(m.group(1)), int(m.group(2))
        return h if h <= 23 and mi <= 59 else None

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(hour_of_day("t")).collect()] == [expected(t) for t in texts]
