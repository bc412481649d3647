"""One-hot encoding into named 0/1 columns.

Each indicator column stores its group (`family`) and original name in its column metadata. Parquet
preserves this metadata, so the encoding can be recovered from a saved dataset.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayframe.defaults import INDICATOR_PREFIXES, OTHER
from assayframe.functions.columns import column, quoted
from assayframe.functions.numeric import percent
from assayframe.operators.profile import distinct_values
from assayframe.operators.projection import melt

# Default limit on indicator columns, so that encoding a free-text column cannot exhaust memory.
MAX_INDICATORS = 10_000


def bucket_top_n(
    df: DataFrame, name: str, top: Sequence[str], other: str = OTHER
) -> DataFrame:
    """Add `<name>_group`, which keeps the values in `top` and maps the rest to `other`."""
    group = F.when(column(name).isin(*top), column(name)).otherwise(other)
    return df.withColumn(f"{name}_group", group)


def fit_vocabularies(
    df: DataFrame, columns: Sequence[str], max_indicators: int = MAX_INDICATORS
) -> dict[str, list[str]]:
    """Return the sorted distinct values of each column.

    Raises `ValueError` instead of truncating if the total exceeds `max_indicators`.
    """
    values = distinct_values(melt(df, columns, "string"), "column_name", "value")
    rows = values.orderBy("value").take(max_indicators + 1)
    if len(rows) > max_indicators:
        raise ValueError(
            f"{list(columns)} need more than {max_indicators} indicator columns; "
            "raise max_indicators if that is intended"
        )
    return {
        name: [row.value for row in rows if row.column_name == name] for name in columns
    }


def one_hot(
    df: DataFrame,
    vocabularies: Mapping[str, Sequence[str]],
    prefixes: Mapping[str, str] = INDICATOR_PREFIXES,
    keep_source: bool = False,
) -> DataFrame:
    """Append a 0/1 column `<prefix>_<value>` for each value of each vocabulary.

    Spark column names are case-insensitive, so underscores are appended to resolve collisions.
    """
    passthrough_cols = [
        name for name in df.columns if keep_source or name not in vocabularies
    ]
    used_names = {name.lower() for name in passthrough_cols}
    indicators = []
    for source_col, values in vocabularies.items():
        string_col = column(source_col).cast("string")
        for value in values:
            col_name = name = f"{prefixes[source_col]}_{value}"
            while col_name.lower() in used_names:
                col_name += "_"
            used_names.add(col_name.lower())
            metadata = {"family": prefixes[source_col], "indicator": name}
            indicators.append(
                string_col.eqNullSafe(value)
                .cast("bigint")
                .alias(col_name, metadata=metadata)
            )
    return df.select(*map(quoted, passthrough_cols), *indicators)


def get_indicator_groups(encoded: DataFrame) -> dict[str, dict[str, str]]:
    """Return a mapping of indicator column names to original names for each prefix."""
    groups: dict[str, dict[str, str]] = {}
    for field in encoded.schema:
        if "indicator" in field.metadata:
            group = groups.setdefault(field.metadata["family"], {})
            group[field.name] = field.metadata["indicator"]
    return groups


def get_indicator_names(encoded: DataFrame) -> dict[str, str]:
    """Return an ordered mapping of all indicator column names to their original names."""
    groups = get_indicator_groups(encoded).values()
    return {col_name: name for group in groups for col_name, name in group.items()}


def indicator_columns(encoded: DataFrame) -> list[str]:
    """Return all indicator column names in order, quoted for use in `select`."""
    return [quoted(name) for name in get_indicator_names(encoded)]


def get_active_indicators(
    encoded: DataFrame, prefixes: Sequence[str] = tuple(INDICATOR_PREFIXES.values())
) -> list[Column]:
    """Return a `<prefix>_column` for each prefix, naming the indicator set to 1, if any."""
    groups = get_indicator_groups(encoded)

    def decode(group: Mapping[str, str]) -> Column:
        flags = F.array(*map(quoted, group)).cast("array<bigint>")
        active_index = F.array_position(flags, F.lit(1).cast("bigint")).cast("int") - 1
        return F.get(F.lit(list(group.values())), active_index).cast("string")

    return [
        decode(groups.get(prefix, {})).alias(f"{prefix}_column") for prefix in prefixes
    ]


def decode_one_hot(encoded: DataFrame, prefix: str) -> Column | None:
    """Decode the columns named `<prefix>_*` to their category, or return None if there are none.

    Trailing underscores that `one_hot` would have added to resolve name collisions are stripped.
    """
    cases, used_names = [], set()
    for col_name in encoded.columns:
        name = col_name
        while name.endswith("_") and name[:-1].lower() in used_names:
            name = name[:-1]
        used_names.add(col_name.lower())
        if name.startswith(f"{prefix}_"):
            cases.append(
                F.when(
                    column(col_name).try_cast("double") == 1, name[len(prefix) + 1 :]
                )
            )
    return F.coalesce(*cases) if cases else None


def indicator_shares(encoded: DataFrame, prefix: str) -> DataFrame:
    """Return `value`, `row_count` and `share_percent` for each indicator with the given prefix."""
    group = get_indicator_groups(encoded).get(prefix, {})
    values = F.lit([name.removeprefix(f"{prefix}_") for name in group.values()])
    sums = F.map_from_arrays(values, F.array(*[F.sum(column(name)) for name in group]))
    return (
        encoded.agg(
            sums.cast("map<string,bigint>").alias("sums"), F.count("*").alias("rows")
        )
        .filter(F.col("rows") > 0)
        .select(F.explode("sums").alias("value", "row_count"), "rows")
        .withColumn("share_percent", percent(F.col("row_count"), F.col("rows")))
        .drop("rows")
    )
