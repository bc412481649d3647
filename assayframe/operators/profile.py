"""Data profiling: value counts, null counts, table shape and key uniqueness."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayframe.functions.columns import quoted
from assayframe.functions.numeric import percent
from assayframe.sources.scratch import create_literal_df, materialize


def count_where(df: DataFrame, **predicates: Column) -> DataFrame:
    """Return a single row with the number of rows matching each named predicate."""
    return df.agg(
        *[F.count_if(predicate).alias(name) for name, predicate in predicates.items()]
    )


def distinct_values(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct values of the columns, including null."""
    return df.select(*columns).distinct()


def value_counts(df: DataFrame, *columns: str, dropna: bool = True) -> DataFrame:
    """Return the `row_count` per distinct value, excluding nulls unless `dropna` is False."""
    filtered_df = df.dropna(subset=list(columns)) if dropna else df
    return filtered_df.groupBy(*columns).agg(F.count("*").alias("row_count"))


def frequent_values(df: DataFrame, col_name: str, min_count: int = 1000) -> DataFrame:
    """Return the values that occur strictly more than `min_count` times."""
    return value_counts(df, col_name).filter(F.col("row_count") > min_count)


def top_categories(df: DataFrame, col_name: str, n: int = 5) -> DataFrame:
    """Return the `n` most frequent values, breaking ties by ascending value."""
    return value_counts(df, col_name).orderBy(F.desc("row_count"), col_name).limit(n)


def category_shares(df: DataFrame, col_name: str) -> DataFrame:
    """Return the `row_count` and `share_percent` of each value, including null."""
    counts_df = materialize(value_counts(df, col_name, dropna=False), "category-counts")
    total_rows = counts_df.agg(F.sum("row_count")).first()[0] or 0
    return counts_df.withColumn(
        "share_percent", percent(F.col("row_count"), F.lit(total_rows))
    )


def completeness_report(df: DataFrame) -> DataFrame:
    """Report each column's data type, non-null and null counts, and rank by null count."""
    dtypes = sorted(df.dtypes)
    count_exprs = ", ".join(
        f"(count({quoted(name)}) AS filled_count, {position} AS position)"
        for position, (name, _) in enumerate(dtypes)
    )
    counts_df = df.selectExpr(
        "count(*) AS rows", f"sort_array(array({count_exprs})) AS emptiest_first"
    )
    ranked_df = counts_df.select("rows", F.posexplode("emptiest_first")).select(
        "rows", "pos", "col.*"
    )
    schema_df = create_literal_df(
        df.sparkSession,
        [(position, *entry) for position, entry in enumerate(dtypes)],
        "position int, column_name string, data_type string",
    )
    null_count = F.col("rows") - F.col("filled_count")
    return ranked_df.join(schema_df, "position").select(
        "column_name",
        "data_type",
        "filled_count",
        null_count.alias("null_count"),
        F.bround(percent(null_count, F.col("rows")), 2).alias("null_percent"),
        (F.col("pos") + 1).alias("null_rank"),
    )


def null_counts(df: DataFrame, only_nonzero: bool = False) -> DataFrame:
    """Return the `null_count` of each column, in descending order."""
    counts_df = (
        completeness_report(df).orderBy("null_rank").select("column_name", "null_count")
    )
    return counts_df.filter(F.col("null_count") > 0) if only_nonzero else counts_df


def shape_summary(df: DataFrame) -> DataFrame:
    """Return one row per data type, with its columns and the table's row and column counts."""
    columns_by_type: dict[str, list[str]] = {}
    for name, data_type in df.dtypes:
        columns_by_type.setdefault(data_type, []).append(name)
    type_map = F.create_map(
        *[F.lit(item) for entry in columns_by_type.items() for item in entry]
    )
    return (
        df.agg(
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
        )
        .select("*", F.explode(type_map).alias("data_type", "column_names"))
        .withColumn("columns_of_type", F.size("column_names"))
    )


def check_key_uniqueness(df: DataFrame, *keys: Sequence[str]) -> DataFrame:
    """Report uniqueness and duplicate counts for each candidate key. Nulls compare as equal."""
    rows_per_key = F.col("row_count")
    reports = [
        value_counts(df, *key, dropna=False).agg(
            F.lit(",".join(key)).alias("key_columns"),
            F.zeroifnull(F.sum(rows_per_key)).alias("row_count"),
            F.count("*").alias("distinct_keys"),
            F.count_if(rows_per_key > 1).alias("repeated_keys"),
            F.zeroifnull(F.max(rows_per_key)).alias("max_repeats"),
        )
        for key in keys
    ]
    return reduce(DataFrame.union, reports).withColumn(
        "is_unique", F.col("repeated_keys") == 0
    )
