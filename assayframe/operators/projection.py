"""Operators that select, rename and cast columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
)

from assayframe.functions.columns import column, quoted
from assayframe.functions.numeric import finite_or_null


def columns_of_type(df: DataFrame, *types: type) -> list[str]:
    """Return the names of columns matching any of the given Spark types, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for consistent arithmetic."""
    decimal_cols = columns_of_type(df, DecimalType)
    return (
        df.withColumns({c: column(c).cast("double") for c in decimal_cols})
        if decimal_cols
        else df
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, the only missing-value marker used downstream."""
    float_cols = columns_of_type(df, DoubleType, FloatType)
    return (
        df.withColumns({c: finite_or_null(column(c)) for c in float_cols})
        if float_cols
        else df
    )


def empty_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null, matching the CSV reader."""
    string_cols = columns_of_type(df, StringType)
    return df.withColumns({c: F.nullif(quoted(c), F.lit("")) for c in string_cols})


def with_non_inlined_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns in order, wrapping each in a single-row generator.

    Spark would otherwise inline their expressions into every filter and loop that references them.
    """
    for name, expr in columns.items():
        df = df.withColumn(name, F.explode(F.array(expr)))
    return df


def select_numeric(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Select the numeric columns not listed in `exclude`, in schema order."""
    return df.select(
        *[quoted(c) for c in columns_of_type(df, NumericType) if c not in exclude]
    )


def find_column(df: DataFrame, candidates: Sequence[str]) -> str | None:
    """Return the actual name of the first candidate found in `df`, ignoring case as Spark does."""
    names = {name.lower(): name for name in df.columns}
    return next((names[c.lower()] for c in candidates if c.lower() in names), None)


def resolve_columns(
    df: DataFrame, candidates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Rename the first matching candidate column to its target name, for each target."""
    resolved = {target: find_column(df, names) for target, names in candidates.items()}
    if missing := [target for target, name in resolved.items() if name is None]:
        raise ValueError(f"no column for {missing} among {df.columns}")
    return df.withColumnsRenamed({name: target for target, name in resolved.items()})


def melt(df: DataFrame, columns: Sequence[str], data_type: str) -> DataFrame:
    """Unpivot the columns into `column_name` and `value` rows, dropping null values."""
    if not columns:
        return df.limit(0).selectExpr(
            "'' AS column_name", f"CAST(NULL AS {data_type}) AS value"
        )
    cast_df = df.selectExpr(
        *[f"CAST({quoted(c)} AS {data_type}) AS {quoted(c)}" for c in columns]
    )
    return cast_df.unpivot([], None, "column_name", "value").filter(
        F.isnotnull("value")
    )


def fill_missing_categories(
    df: DataFrame, col_name: str, categories: Sequence[str], zeros: Sequence[str]
) -> DataFrame:
    """Ensure a report has a row for each category, filling nulls in the `zeros` columns with 0."""
    single_row_df = df.sparkSession.range(1, numPartitions=1)
    categories_df = single_row_df.select(
        F.explode(F.lit(list(categories))).alias(col_name)
    )
    return categories_df.join(df, col_name, "left").fillna(0, list(zeros))
