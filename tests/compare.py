"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import datetime as dt
import decimal
import math

import duckdb

RAW_TABLES = ("station_hourly", "stations", "appointments", "cancellations", "no_shows", "services", "products")


def duck(source_dir: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def rows_equal(a, b, tol=1e-9):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x is None or y is None:
            if x is not y:
                return False
        elif isinstance(x, float) or isinstance(y, float):
            if not math.isclose(float(x), float(y), rel_tol=tol, abs_tol=tol):
                return False
        elif x != y:
            return False
    return True


def compare(spark_df, con, sql, ordered=False):
    """Return a list of differences (empty when the results agree)."""
    cols = spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    rel = con.sql(sql)
    names = [c for c in rel.columns]
    if sorted(names) != sorted(cols):
        return [f"columns differ: {cols} vs {names}"]
    rel = con.sql(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql}) q")
    exp = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    if not ordered:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    problems = []
    if len(got) != len(exp):
        problems.append(f"row count {len(got)} vs {len(exp)}")
    for g, e in zip(got, exp):
        if not rows_equal(g, e):
            problems.append(f"{g} != {e}")
            if len(problems) > 5:
                break
    return problems
