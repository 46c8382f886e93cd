"""The salon's catalogue: service and retail product exports as one trusted table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cerrado.functions.text import collapse_spaces, upper_then_strip
from cerrado.sources.csv import read_csv_folder
from cerrado.sources.sinks import write_parquet, write_trusted_csv

SERVICES_SCHEMA = "IsActive boolean, Code string, Desc string, Cate string, Price decimal(12,3), Cost decimal(12,3)"
PRODUCTS_SCHEMA = (
    "IsActive boolean, Code string, Description string, Supplier string, Brand string, Category string, "
    "Price decimal(12,3), On_Hand int, Minimum int, Maximum int, Cost decimal(12,3), COG decimal(12,3), "
    "YTD decimal(12,3), Package boolean"
)


def salon_catalogue_files(spark: SparkSession, raw_dir: str, output_dir: str) -> DataFrame:
    """Write one trusted CSV of all services and products exported to ``raw_dir``, and return its rows.

    Text is upper case, without accents and single-spaced. Records with an unreadable field go to
    ``output_dir`` + ``_quarantine`` with their file and raw text. Columns are found by header name, and a
    file that lacks one stops the job.
    """
    services = read_csv_folder(spark, raw_dir, SERVICES_SCHEMA, "services_*.csv", multi_line=True, rejects=True)
    products = read_csv_folder(spark, raw_dir, PRODUCTS_SCHEMA, "products_*.csv", multi_line=True, rejects=True)
    services = services.withColumnsRenamed({"Desc": "Description", "Cate": "Category"})
    common = ["source_file", "raw_line", "Code", "Description", "Category", "Price", "Cost", "IsActive"]
    both = services.select(F.lit("SERVICE").alias("kind"), *common).union(products.select(F.lit("PRODUCT").alias("kind"), *common))
    trusted = both.where("raw_line is null").select(
        "kind",
        *[collapse_spaces(upper_then_strip(F.col(c))).alias(c.upper()) for c in ("Code", "Description", "Category")],
        *[F.col(c).alias(c.upper()) for c in ("Price", "Cost", "IsActive")],
    )
    write_parquet(both.where("raw_line is not null").select("source_file", "raw_line"), f"{output_dir.rstrip('/')}_quarantine")
    write_trusted_csv(trusted, output_dir)
    return trusted
