"""Reference SQL (DuckDB dialect) stating what jobs return, used by the tests.

Each constant is a query over the raw tables registered as views under their
names (``station_hourly``, ``appointments``, ...). The tests run the Spark job
and the SQL over the same data and compare the results.
"""

from cerrado.plans.sql.appointments import APPOINTMENT_QUERIES
from cerrado.plans.sql.salon import SALON_QUERIES
from cerrado.plans.sql.stations import STATION_QUERIES


def reference_queries() -> dict[str, str]:
    """All reference queries by job name."""
    return {**STATION_QUERIES, **APPOINTMENT_QUERIES, **SALON_QUERIES}
