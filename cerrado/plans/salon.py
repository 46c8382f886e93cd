"""Hair salon: trusted cleaning of the booking exports and business reports.

Dates are month-first ``M/d/yyyy`` text. Client and service codes are typed
by hand, so reports match them after trimming and upper-casing. The service
and product lists are small fixed-size dimension tables; Spark's size
estimate from the parquet footer lets it broadcast them in joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cerrado.functions.classify import band
from cerrado.functions.dates import format_date, month_start, parse_month_first
from cerrado.functions.text import collapse_spaces, trim_upper, upper_then_strip
from cerrado.operators.columns import map_columns, upper_headers
from cerrado.sources.tables import read_table

#: Lead-time bands (booking date minus cancel date, days), inclusive bounds.
LEAD_BANDS = (
    ("NEGATIVE", None, -1),
    ("0", 0, 0),
    ("1", 1, 1),
    ("2-3", 2, 3),
    ("4-7", 4, 7),
    ("8-14", 8, 14),
    ("15+", 15, None),
)

#: Who cancelled a booking, besides the stylist: the front desk.
FRONT_DESK = "ADMIN"


def _table(spark, source_dir, name):
    return read_table(spark, source_dir, name)


# --- trusted tables -------------------------------------------------------------------------


def clean_dated(raw: DataFrame, date_columns) -> DataFrame:
    """Rows whose month-first dates all parse, rewritten day-first; upper-case headers and text.

    Text is upper-cased first and then stripped of accents (so ``ß`` becomes
    ``SS``); white space and punctuation are kept, NULL stays NULL.
    """
    ok = F.lit(True)
    for c in date_columns:
        ok = ok & parse_month_first(c).isNotNull()
    rows = raw.where(ok).select(
        *[format_date(parse_month_first(c)).alias(c) if c in date_columns else F.col(c) for c in raw.columns]
    )
    return map_columns(upper_headers(rows), upper_then_strip)


def quarantine_dated(raw: DataFrame, date_columns) -> DataFrame:
    """Rows with a month-first date that does not parse, unchanged, with the failing columns."""
    bad = F.lit(False)
    for c in date_columns:
        bad = bad | parse_month_first(c).isNull()
    reason = F.concat_ws(",", *[F.when(parse_month_first(c).isNull(), F.lit(c)) for c in date_columns])
    return raw.where(bad).withColumn("quarantine_reason", reason)


CANCELLATION_DATES = ("Cancel_Date", "Booking_Date")
NO_SHOW_DATES = ("Date",)


def salon_cancellations_trusted(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trusted cancellation table: day-first dates, upper-case headers and text."""
    return clean_dated(_table(spark, source_dir, "cancellations"), CANCELLATION_DATES)


def salon_no_shows_trusted(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trusted no-show report, cleaned the same way as cancellations."""
    return clean_dated(_table(spark, source_dir, "no_shows"), NO_SHOW_DATES)


def salon_cancellations_rejected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancellation rows kept out of the trusted table: a date does not parse month-first."""
    return quarantine_dated(_table(spark, source_dir, "cancellations"), CANCELLATION_DATES)


def salon_no_shows_rejected(spark: SparkSession, source_dir: str) -> DataFrame:
    """No-show rows kept out of the trusted table: the date does not parse month-first."""
    return quarantine_dated(_table(spark, source_dir, "no_shows"), NO_SHOW_DATES)


def salon_services_trusted(spark: SparkSession, source_dir: str) -> DataFrame:
    """The service list with upper-case headers and accent-free upper-case text."""
    return map_columns(upper_headers(_table(spark, source_dir, "services")), upper_then_strip)


def clean_products(raw: DataFrame) -> DataFrame:
    """Upper-case headers; text upper case, accent-free, single-spaced and trimmed."""
    return map_columns(upper_headers(raw), lambda c: collapse_spaces(upper_then_strip(c)))


def salon_products_trusted(spark: SparkSession, source_dir: str) -> DataFrame:
    """The retail product list in trusted form; numbers and decimals unchanged."""
    return clean_products(_table(spark, source_dir, "products"))


# --- union ----------------------------------------------------------------------------------

VISIT_COLUMNS = ("kind", "Cancel_Date", "Code", "Service", "Staff", "Booking_Date", "Canceled_By", "Days", "Date")


def visits(cancellations: DataFrame, no_shows: DataFrame) -> DataFrame:
    """Cancellations and no-shows stacked by column name; absent columns are NULL."""
    a = cancellations.withColumn("kind", F.lit("cancellation"))
    b = no_shows.withColumn("kind", F.lit("no_show"))
    return a.unionByName(b, allowMissingColumns=True).select(*VISIT_COLUMNS)


def salon_visits_union(spark: SparkSession, source_dir: str) -> DataFrame:
    """One salon events table from both reports, repeated rows kept."""
    return visits(_table(spark, source_dir, "cancellations"), _table(spark, source_dir, "no_shows"))


# --- reports --------------------------------------------------------------------------------


def _client() -> Column:
    code = trim_upper("Code")
    return F.when(code != "", code)


def by_staff_month(cancellations: DataFrame) -> DataFrame:
    rows = cancellations.withColumn("month", month_start(parse_month_first("Cancel_Date"))).where(
        F.col("month").isNotNull()
    )
    rows = rows.withColumn("staff", trim_upper("Staff")).withColumn("__by", trim_upper("Canceled_By"))
    by_self = F.col("__by") == F.col("staff")
    by_admin = F.col("__by") == F.lit(FRONT_DESK)
    return rows.groupBy("staff", "month").agg(
        F.count(F.lit(1)).alias("cancellations"),
        F.count(F.when(by_self, 1)).alias("by_self"),
        F.count(F.when(~F.coalesce(by_self, F.lit(False)) & by_admin, 1)).alias("by_admin"),
        F.count(F.when(~F.coalesce(by_self, F.lit(False)) & ~F.coalesce(by_admin, F.lit(False)), 1)).alias("by_other"),
    )


def cancellations_by_staff_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cancellations per stylist, split by who cancelled."""
    return by_staff_month(_table(spark, source_dir, "cancellations"))


def _with_service(rows: DataFrame, services: DataFrame) -> DataFrame:
    dim = services.select(F.col("Code").alias("__code"), F.col("Cate").alias("__cate"), F.col("Price").alias("__price"))
    return rows.join(dim, trim_upper("Service") == F.col("__code"), "left")


def lead_time_histogram(cancellations: DataFrame, services: DataFrame) -> DataFrame:
    lead = F.datediff(parse_month_first("Booking_Date"), parse_month_first("Cancel_Date"))
    rows = cancellations.withColumn("__lead", lead).where(F.col("__lead").isNotNull())
    rows = _with_service(rows, services)
    return rows.groupBy(F.col("__cate").alias("category"), band("__lead", LEAD_BANDS).alias("lead_band")).agg(
        F.count(F.lit(1)).alias("cancellations")
    )


def cancellation_lead_time_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far ahead bookings are cancelled, per service category, from the two dates."""
    return lead_time_histogram(_table(spark, source_dir, "cancellations"), _table(spark, source_dir, "services"))


def lost_revenue(cancellations: DataFrame, services: DataFrame) -> DataFrame:
    rows = cancellations.withColumn("month", month_start(parse_month_first("Booking_Date"))).where(
        F.col("month").isNotNull()
    )
    rows = _with_service(rows, services)
    matched = F.col("__code").isNotNull()
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("cancellations"),
        F.count(F.when(matched & F.col("__price").isNotNull(), 1)).alias("priced"),
        F.coalesce(F.sum("__price"), F.lit(0).cast("decimal(22,3)")).cast("decimal(22,3)").alias("lost_revenue"),
        F.count(F.when(~matched, 1)).alias("unmatched"),
    )


def cancellation_lost_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue lost to cancellations per booking month, priced from the service list."""
    return lost_revenue(_table(spark, source_dir, "cancellations"), _table(spark, source_dir, "services"))


def repeat_clients(cancellations: DataFrame, min_cancellations: int = 3) -> DataFrame:
    rows = cancellations.withColumn("client", _client()).where(F.col("client").isNotNull())
    day = parse_month_first("Cancel_Date")
    agg = rows.groupBy("client").agg(
        F.count(F.lit(1)).alias("cancellations"),
        F.min(day).alias("first_cancel"),
        F.max(day).alias("last_cancel"),
        F.countDistinct(trim_upper("Service")).alias("services"),
    )
    return agg.where(F.col("cancellations") >= min_cancellations)


def repeat_cancellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clients who cancelled at least three times."""
    return repeat_clients(_table(spark, source_dir, "cancellations"))


def no_shows_by_category(no_shows: DataFrame, services: DataFrame) -> DataFrame:
    rows = _with_service(no_shows.withColumn("client", _client()), services)
    return rows.groupBy(F.col("__cate").alias("category")).agg(
        F.count(F.lit(1)).alias("no_shows"),
        F.countDistinct("client").alias("clients"),
        F.count(F.when(F.col("client").isNull(), 1)).alias("unknown_client"),
    )


def no_shows_by_service_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """No-shows per service category with the distinct clients who missed."""
    return no_shows_by_category(_table(spark, source_dir, "no_shows"), _table(spark, source_dir, "services"))


def client_activity(cancellations: DataFrame, no_shows: DataFrame) -> DataFrame:
    events = visits(cancellations, no_shows).withColumn("client", _client()).where(F.col("client").isNotNull())
    day = F.when(F.col("kind") == "cancellation", parse_month_first("Cancel_Date")).otherwise(parse_month_first("Date"))
    return events.groupBy("client").agg(
        F.count(F.when(F.col("kind") == "cancellation", 1)).alias("cancellations"),
        F.count(F.when(F.col("kind") == "no_show", 1)).alias("no_shows"),
        F.min(day).alias("first_event"),
        F.max(day).alias("last_event"),
    )


def client_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per client, cancellations and no-shows together with first and last event."""
    return client_activity(_table(spark, source_dir, "cancellations"), _table(spark, source_dir, "no_shows"))


def frequent_cancellers(cancellations: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` clients by cancellations.

    Counts are exact: the aggregation is partial per partition, then one
    shuffle of one row per client and partition, and ``orderBy().limit()``
    keeps ``k`` rows per partition before the final merge -- one pass over
    the data with no sketch error at all.
    """
    rows = cancellations.withColumn("client", _client()).where(F.col("client").isNotNull())
    counts = rows.groupBy("client").agg(F.count(F.lit(1)).alias("cancellations_est"))
    return counts.orderBy(F.col("cancellations_est").desc(), F.col("client")).limit(k)


def frequent_cancellers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten clients with the most cancellations."""
    return frequent_cancellers(_table(spark, source_dir, "cancellations"))


def reorder_list(products: DataFrame) -> DataFrame:
    rows = products.where(
        (F.col("IsActive") == F.lit(True)) & F.col("On_Hand").isNotNull() & (F.col("On_Hand") < F.col("Minimum"))
    )
    qty = F.greatest(F.col("Maximum") - F.col("On_Hand"), F.lit(0)).cast("int")
    return rows.select(
        "Code", "Description", "On_Hand", "Minimum", "Maximum", qty.alias("order_qty"),
        (qty.cast("decimal(10,0)") * F.col("Cost")).cast("decimal(22,3)").alias("order_cost"),
    )


def product_reorder_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active products below their minimum stock, with the quantity and cost to refill."""
    return reorder_list(_table(spark, source_dir, "products"))


def cog_mismatches(products: DataFrame) -> DataFrame:
    expected = (F.col("On_Hand").cast("decimal(10,0)") * F.col("Cost")).cast("decimal(22,3)")
    rows = products.select("Code", "On_Hand", "Cost", "COG", expected.alias("expected_cog"))
    differs = ~F.col("COG").eqNullSafe(F.col("expected_cog"))
    return rows.where(differs).withColumn(
        "difference", (F.col("COG") - F.col("expected_cog")).cast("decimal(23,3)")
    )


def product_cog_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products whose stored stock value disagrees with stock times unit cost."""
    return cog_mismatches(_table(spark, source_dir, "products"))


def margins(services: DataFrame) -> DataFrame:
    margin = (F.col("Price") - F.col("Cost")).cast("decimal(13,3)")
    pct = F.when(F.col("Price") != 0, margin.cast("double") / F.col("Price").cast("double"))
    return services.select("Code", "Cate", "Price", "Cost", margin.alias("margin"), pct.alias("margin_pct"))


def service_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Margin of each service: price minus cost and the share of price it keeps."""
    return margins(_table(spark, source_dir, "services"))


def days_check(cancellations: DataFrame) -> DataFrame:
    cancel, booking = parse_month_first("Cancel_Date"), parse_month_first("Booking_Date")
    parsed = cancel.isNotNull() & booking.isNotNull()
    lead = F.datediff(booking, cancel)
    issues = {
        "bad_date": ~parsed,
        "days_null": parsed & F.col("Days").isNull(),
        "days_mismatch": parsed & F.col("Days").isNotNull() & (F.col("Days") != lead),
        "negative_lead": parsed & (booking < cancel),
    }
    found = F.filter(
        F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in issues.items()]), lambda x: x.isNotNull()
    )
    return cancellations.select(F.explode(found).alias("issue")).groupBy("issue").agg(F.count(F.lit(1)).alias("rows"))


def cancellation_days_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored lead-day count checked against the two dates, per kind of problem."""
    return days_check(_table(spark, source_dir, "cancellations"))


def collapse_copies(raw: DataFrame) -> DataFrame:
    """One row per distinct combination of all columns (NULL equals NULL) with its copy count."""
    return raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))


def cancellations_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeated cancellation rows collapsed, keeping how many copies each had."""
    return collapse_copies(_table(spark, source_dir, "cancellations"))
