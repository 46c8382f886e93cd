"""Command line: run a job and write its result, or refresh the whole trusted zone.

Examples (with ``spark-submit`` or plain ``python -m`` on a machine with PySpark)::

    python -m cerrado list
    python -m cerrado run weather_daily_by_station --source /data/raw --output /data/trusted/by_station
    python -m cerrado refresh --source /data/raw --output /data/trusted/2027-01-10
    python -m cerrado weather-files --raw /data/raw/stations --output /data/trusted/weather_daily
"""

from __future__ import annotations

import argparse
import sys

from cerrado.plans import (
    current_readings,
    medical,
    no_show_model,
    salon,
    station_quality,
    stations,
    weather,
    weather_files,
    weather_reports,
)

#: Batch jobs runnable by name: each takes (spark, source_dir).
JOB_MODULES = (weather, weather_reports, station_quality, current_readings, stations, medical, no_show_model, salon)


def jobs() -> dict:
    found = {}
    for module in JOB_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
                params = list(getattr(fn, "__code__", None).co_varnames[:2]) if hasattr(fn, "__code__") else []
                if params == ["spark", "source_dir"]:
                    found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="cerrado")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch jobs")
    run = sub.add_parser("run", help="run one batch job and write its result as parquet")
    run.add_argument("job")
    run.add_argument("--source", required=True, help="folder holding the raw <table>.parquet files")
    run.add_argument("--output", required=True, help="new folder for the result")
    ref = sub.add_parser("refresh", help="run the trusted jobs and write the trusted zone")
    ref.add_argument("--source", required=True)
    ref.add_argument("--output", required=True)
    wf = sub.add_parser("weather-files", help="raw station CSV files to the trusted daily weather CSV")
    wf.add_argument("--raw", required=True)
    wf.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(jobs())))
        return 0

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"cerrado-{args.command}").config("spark.ui.enabled", "false").getOrCreate()
    if args.command == "run":
        from cerrado.sources.sinks import write_parquet

        table = jobs()[args.job](spark, args.source)
        write_parquet(table, args.output)
    elif args.command == "refresh":
        from cerrado.plans.refresh import run_refresh

        run_refresh(spark, args.source, args.output).show(truncate=False)
    else:
        weather_files.weather_daily_files(spark, args.raw, args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
