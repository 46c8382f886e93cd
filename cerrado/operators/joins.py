"""The prior-year self-join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cerrado.functions.dates import shift_years

PRIOR_SUFFIX = "_ANO_ANTERIOR"


def prior_year_join(
    df: DataFrame,
    date: str,
    measures,
    keys=(),
    years: int = 1,
    suffix: str = PRIOR_SUFFIX,
    prior_date: str | None = None,
) -> DataFrame:
    """Left self-join each row to the same keys' row ``years`` earlier.

    The earlier date is the same calendar day shifted by whole years, with
    29 February mapped to the 28th, so 28 and 29 February 2024 both match
    28 February 2023. The right side must hold one row per keys and date, so
    the row count is unchanged; a missing earlier day gives NULLs. The join
    is an equi-join on the keys and the shifted date: both sides hash
    partition on the same keys, or the smaller side is broadcast by adaptive
    execution when its measured size allows.
    """
    prior_col = prior_date or f"{date}{suffix}"
    left = df.withColumn(prior_col, shift_years(F.col(date), -years))
    right = df.select(
        *keys,
        F.col(date).alias(prior_col),
        *[F.col(m).alias(f"{m}{suffix}") for m in measures],
    )
    return left.join(right, [*keys, prior_col], "left").select(
        *df.columns, prior_col, *[f"{m}{suffix}" for m in measures]
    )
