"""Null cleaning of the crash tables.

Cleaning drops rows in which every value is missing, then replaces missing values by ``''`` in text columns and by
zero in number columns (booleans become false and timestamps the epoch; other types stay null). Missing means null,
and NaN in columns of floating-point numbers. Nothing else changes:
no trimming, no case folding, and repeated rows stay. Because ``CRASH_ID`` is filled too, null keys become 0
and join each other.

The all-missing test needs every column of a row, which stops Spark from pruning columns at the scan. Analyses
that only look at a few columns use :func:`cleaned_columns`: when the caller's own filter rejects a row whose
selected columns all hold the fill values, dropping all-missing rows cannot change the result, and the scan
reads only the selected columns.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fill_value(data_type: T.DataType) -> Column | None:
    if isinstance(data_type, T.StringType):
        return F.lit("")
    if isinstance(data_type, T.NumericType):
        return F.lit(0).cast(data_type)
    if isinstance(data_type, T.BooleanType):
        return F.lit(False)
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.lit(0).cast("timestamp").cast(data_type)
    return None


def is_missing(df: DataFrame, column: str) -> Column:
    """True for null and, in a column of floating-point numbers, for NaN."""
    missing = F.col(column).isNull()
    return missing | F.isnan(column) if isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType)) else missing


def any_present(df: DataFrame, columns: Iterable[str]) -> Column:
    """True when at least one of the columns holds a value."""
    return reduce(lambda a, b: a | b, [~is_missing(df, c) for c in columns])


def all_missing(df: DataFrame, columns: Iterable[str]) -> Column:
    """True when none of the columns holds a value."""
    return reduce(lambda a, b: a & b, [is_missing(df, c) for c in columns])


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows in which every value is missing."""
    return df.where(any_present(df, df.columns))


def fill_missing(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace missing values by the fill value of each column's type, in one projection.

    With ``columns``, only those columns are kept (in that order); otherwise all are.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    keep = list(columns) if columns is not None else df.columns
    out = []
    for name in keep:
        fill = _fill_value(types[name])
        out.append(F.col(name) if fill is None else F.when(is_missing(df, name), fill).otherwise(F.col(name)).alias(name))
    return df.select(*out)


def clean(df: DataFrame) -> DataFrame:
    """Drop rows without any value, then fill what is missing: the cleaning every report analysis starts from."""
    return fill_missing(drop_empty_rows(df))


#: Filled in nearly every row of the tables that have it, so that looking at it first leaves few rows undecided.
DENSE_COLUMN = "UNIT_NBR"


def cleaned_columns(df: DataFrame, columns: Iterable[str], filled_row_can_match: bool = True) -> DataFrame:
    """The cleaned table restricted to ``columns``.

    Pass ``filled_row_can_match=False`` only when the caller's filter rejects a row whose ``columns`` hold
    nothing but fill values. Then rows without any value cannot reach the result, the test for them is skipped and the
    scan reads only ``columns``. Otherwise the other columns are read only for the rows whose ``columns`` are
    all missing.
    """
    columns = list(columns)
    if not filled_row_can_match:
        return fill_missing(df, columns)
    tested = [*columns, *({DENSE_COLUMN} & set(df.columns) - set(columns))]
    others = [c for c in df.columns if c not in set(tested)]
    if not others:
        return fill_missing(drop_empty_rows(df), columns)
    # A row has no value only if its tested columns have none, so rows with a value there are kept on those
    # alone; the other columns are read just for rows whose tested columns are all missing, which the pushed-down
    # IsNull filters let Parquet skip wherever a tested column has no nulls.
    with_value = df.where(any_present(df, tested)).select(*columns)
    only_elsewhere = df.where(all_missing(df, tested) & any_present(df, others)).select(*columns)
    return fill_missing(with_value.unionByName(only_elsewhere))
