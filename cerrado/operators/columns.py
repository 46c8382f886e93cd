"""Column-set operators: renames, drops, header standardisation and per-type maps."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def q(name: str) -> Column:
    """A column by name, quoted so that spaces, hyphens and dots are safe."""
    return F.col("`" + name.replace("`", "``") + "`")


def rename_positional(df: DataFrame, names) -> DataFrame:
    """Replace every column name by position; a wrong count is an error."""
    names = list(names)
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)


def drop_columns(df: DataFrame, names) -> DataFrame:
    """Drop columns by name; an unknown name is an error (Spark would ignore it)."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise KeyError(f"unknown columns: {missing}")
    return df.drop(*names)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename by name; an unknown name is an error."""
    missing = [n for n in mapping if n not in df.columns]
    if missing:
        raise KeyError(f"unknown columns: {missing}")
    return df.withColumnsRenamed(mapping)


def drop_null_keys(df: DataFrame, keys) -> DataFrame:
    """Drop rows where any key is NULL (grouping would otherwise keep a NULL group)."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & q(k).isNotNull()
    return df.where(cond)


def union_all(dfs, kind_column: str | None = None, kinds=None) -> DataFrame:
    """Stack tables by column name, keeping duplicates; absent columns are NULL.

    With ``kind_column`` each table's rows are tagged with the matching entry
    of ``kinds``.
    """
    dfs = list(dfs)
    if kind_column:
        dfs = [d.withColumn(kind_column, F.lit(k)) for d, k in zip(dfs, kinds)]
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def upper_headers(df: DataFrame) -> DataFrame:
    """Upper-case every column name; names that collide once upper-cased are an error."""
    upper = [c.upper() for c in df.columns]
    if len(set(upper)) != len(upper):
        raise ValueError(f"column names collide when upper-cased: {df.columns}")
    return df.select(*[q(c).alias(u) for c, u in zip(df.columns, upper)])


def map_columns(
    df: DataFrame,
    fn: Callable[[Column], Column],
    columns=None,
    dtype: type[T.DataType] | None = T.StringType,
    exclude=(),
) -> DataFrame:
    """Apply ``fn`` to the chosen columns in one projection.

    By default every column of type ``dtype`` (text) is mapped; pass
    ``columns`` to choose by name. Names in ``exclude`` are left alone.
    Column order and names are kept.
    """
    if columns is None:
        chosen = {f.name for f in df.schema.fields if dtype is None or isinstance(f.dataType, dtype)}
    else:
        chosen = set(columns)
    chosen -= set(exclude)
    return df.select(*[fn(q(c)).alias(c) if c in chosen else q(c) for c in df.columns])


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def with_measures(df: DataFrame, names, sentinel: float = -9999.0, value: float | None = 0.0, prefix: str = "") -> DataFrame:
    """Add typed doubles for decimal-comma text columns, each text parsed once.

    The first projection converts every text once (``__num_<name>``: the
    ``try_cast`` result, NaN for ``nan`` text, NULL for blanks and non-numbers).
    The second applies the NaN and sentinel rules to those plain columns,
    named ``prefix + name`` (replacing the text column when ``prefix`` is
    empty). Spark keeps the projections apart because the converted values are
    used more than once, so no text is converted twice per row.
    """
    names = list(names)
    parsed = df.select(
        "*", *[F.replace(q(n), F.lit(","), F.lit(".")).try_cast("double").alias(f"__num_{n}") for n in names]
    )
    out_names = {f"{prefix}{n}" for n in names}
    keep = [q(c) for c in df.columns if c not in out_names]
    typed = []
    for n in names:
        raw = F.col(f"__num_{n}")
        clean = F.when(~F.isnan(raw), raw)
        typed.append(F.when(raw == F.lit(sentinel), F.lit(value).cast("double")).otherwise(clean).alias(f"{prefix}{n}"))
    return parsed.select(*keep, *[F.col(f"__num_{n}") for n in names], *typed)


def bad_measure_flag(names) -> Column:
    """After :func:`with_measures`: true when some text is present but is not a number.

    A blank text or ``nan`` is missing, not bad; any other text whose
    conversion failed is bad.
    """
    flag = F.lit(False)
    for n in names:
        flag = flag | (F.col(f"__num_{n}").isNull() & (F.length(F.trim(q(n))) > 0))
    return F.coalesce(flag, F.lit(False))


def drop_parsed(df: DataFrame) -> DataFrame:
    """Drop the helper ``__num_`` columns left by :func:`with_measures`."""
    return df.drop(*[c for c in df.columns if c.startswith("__num_")])
