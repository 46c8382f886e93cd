"""cerrado: Spark-native raw-to-trusted data preparation.

Composable DataFrame operators for ingesting awkward CSV exports, cleaning
text, dates, flags and decimal-comma numbers, rolling hourly weather readings
up to days and labelling them, plus ready-made jobs for weather stations,
clinic appointments and a hair salon's booking system.

Layout:

* ``cerrado.functions`` -- ``Column -> Column`` helpers (numbers, dates, text,
  classifiers).
* ``cerrado.operators`` -- ``DataFrame -> DataFrame`` building blocks usable
  with ``df.transform``.
* ``cerrado.sources`` -- readers and writers (parquet tables, raw CSV files,
  trusted-zone CSV).
* ``cerrado.plans`` -- the jobs: each takes ``(spark, source_dir)`` and returns
  a DataFrame.
* ``cerrado.streaming`` -- the Structured Streaming and incremental jobs.
"""

__version__ = "0.1.0"
