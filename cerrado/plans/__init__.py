"""The jobs. Each public job takes ``(spark, source_dir)``, reads the raw tables
it needs from ``source_dir`` and returns a lazy DataFrame."""
